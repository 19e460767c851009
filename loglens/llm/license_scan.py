"""Finding license notices with ordered signature rules.

A rule runs only on texts that contain its keyword. Where detections overlap,
the rule that stands first wins: a later detection inside an earlier one says
nothing new and is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.documents import text_function
from loglens.llm.license_rules import NAMES, NOTICES, PHRASES, TEXTS, parsed
from loglens.llm.words import words

DETECTIONS = "array<struct<label:string,first:long,end:long,phrase:boolean,weight:double>>"


@dataclass(frozen=True)
class Signature:
    """An expression over words; ``phrase`` marks those that are never suppressed."""

    label: str
    keyword: bytes
    expression: re.Pattern
    weight: float
    phrase: bool = False


def _signature(label: str, keyword: str, pattern: str, weight: float, phrase=False) -> Signature:
    # Words are separated by single spaces, also at both ends of the text. The
    # look-ahead leaves the last one to the next match.
    bounded = f" (?:{pattern.removesuffix('$')})(?= {'$' if pattern.endswith('$') else ''})"
    return Signature(label, keyword.encode(), re.compile(bounded.encode()), weight, phrase)


@cache
def signatures() -> tuple[Signature, ...]:
    """All rules in order of priority: license texts, notices naming a license, phrases."""
    return (
        *(_signature(*rule, 1.0) for rule in parsed(TEXTS)),
        *(
            _signature(label, keyword, notice.format(f"(?:{name})"), 0.8)
            for label, keyword, name in parsed(NAMES)
            for notice in NOTICES
        ),
        *(_signature(*rule, 0.5, phrase=True) for rule in parsed(PHRASES)),
    )


class Covered:
    """Intervals in order, none of them inside another."""

    def __init__(self):
        self.starts: list[int] = []
        self.ends: list[int] = []

    def holds(self, start: int, end: int) -> bool:
        """Whether one of the intervals contains this one."""
        before = bisect_right(self.starts, start)
        return before > 0 and end <= self.ends[before - 1]

    def add(self, start: int, end: int) -> None:
        """Adds an interval that no other contains, and drops those inside it."""
        first, last = bisect_left(self.starts, start), bisect_right(self.ends, end)
        self.starts[first:last], self.ends[first:last] = [start], [end]


def detect(text: bytes, rules: tuple[Signature, ...]) -> list[tuple]:
    """(label, first word, end word, phrase, weight) of what the rules find in normalised text."""
    kept: list[tuple[int, int, Signature]] = []
    covered = Covered()
    present = {keyword for keyword in {rule.keyword for rule in rules} if keyword in text}
    for rule in rules if present else ():
        if rule.keyword in present:
            for match in rule.expression.finditer(text):
                start, end = match.span()
                if rule.phrase:
                    kept.append((start, end, rule))
                elif not covered.holds(start, end):
                    covered.add(start, end)
                    kept.append((start, end, rule))
    if not kept:
        return []
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    places = np.searchsorted(spaces, [span[:2] for span in kept]).tolist()
    return sorted(
        (r.label, first, end, r.phrase, r.weight) for (first, end), (*_, r) in zip(places, kept)
    )


def find_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with the number of words and the license ``detections`` of each whole text.

    A detection has a label, its words from ``first`` to ``end`` (exclusive), a
    ``weight`` from 0 to 1, and says whether it is one of the phrases that are
    reported wherever they stand. A null or empty text has no words and no
    detections; repeated rows are treated alike; columns of ``docs`` named
    ``n_words`` and ``detections`` are replaced.
    """

    def find(texts: list[str]) -> list[tuple]:
        rules, rows = signatures(), []
        for text in texts:
            found = words(text)
            rows.append((len(found), detect(b" ".join([b"", *found, b""]), rules)))
        return rows

    found = text_function(docs.sparkSession, find, f"struct<n_words:long,detections:{DETECTIONS}>")
    docs = docs.withColumn("detections", found(F.col("text")))
    return docs.withColumns(
        {"n_words": F.col("detections.n_words"), "detections": F.col("detections.detections")}
    )
