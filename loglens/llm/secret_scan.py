"""Finding credentials in texts with an inverted index of trigrams.

From each rule's regular expression a Boolean query over trigrams is derived:
alternatives, each a set of trigrams that a match must contain. For a batch of
texts the index has one posting list per trigram that occurs in any query.
Intersecting them leaves few candidates, on which the expression itself runs.
A rule without mandatory trigrams runs on every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from re import _constants as op
from re import _parser as parser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.documents import text_function

SPANS = "array<struct<kind:string,start:long,end:long>>"

#: Alternatives; each is a set of lower-case trigrams that must all occur.
Query = frozenset[frozenset[str]]
ANYTHING: Query = frozenset([frozenset()])


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0

    @cached_property
    def expression(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)

    @cached_property
    def query(self) -> Query:
        return trigram_query(parser.parse(self.pattern, re.ASCII))

    def find(self, text: str) -> list[tuple[int, int]]:
        return [
            match.span()
            for match in self.expression.finditer(text)
            if match.end(self.group) - match.start(self.group) >= self.least
        ]


#: Order settles which of two secrets with the same start comes first. Where a rule begins with a run
#: of letters, it looks back for the run's start, so that a long run is read once.
RULES = (
    Rule(
        "assign",
        r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"(?<![a-z])[a-z]+://[^\s/:@]+:[^\s/:@]+@"),
)


def trigram_query(sequence) -> Query:
    """The trigrams that every match of a parsed expression contains, letters in lower case."""
    query, run = ANYTHING, ""
    for code, value in [*sequence, (None, None)]:
        if code is op.LITERAL:
            run += chr(value).lower()
            continue
        trigrams = frozenset(run[i : i + 3] for i in range(len(run) - 2))
        query, run = _both(query, frozenset([trigrams])), ""
        if code is op.SUBPATTERN:
            query = _both(query, trigram_query(value[-1]))
        elif code is op.BRANCH:
            query = _both(query, frozenset().union(*map(trigram_query, value[1])))
        elif code in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[0]:
            query = _both(query, trigram_query(value[2]))
    return query


def _both(a: Query, b: Query) -> Query:
    return frozenset(x | y for x, y in product(a, b))


class SecretFinder:
    """Runs rules over batches of texts by way of a trigram index."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.trigrams = sorted({t for rule in rules for need in rule.query for t in need})
        self.number = {trigram: i for i, trigram in enumerate(self.trigrams)}
        #: Number of each indexed trigram plus one, by its three bytes.
        self.slots = np.zeros(1 << 24, np.uint16)
        for trigram, i in self.number.items():
            self.slots[int.from_bytes(trigram.encode("latin-1"), "big")] = i + 1

    def index(self, texts: list[str]) -> np.ndarray:
        """Posting lists: for each trigram, which texts contain it in any case."""
        encoded = [text.encode().lower() for text in texts]
        data = np.frombuffer(b"\0".join([*encoded, b"\0\0"]), np.uint8).astype(np.uint32)
        slots = self.slots[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]]
        places = np.flatnonzero(slots)
        ends = np.cumsum([len(text) + 1 for text in encoded])
        postings = np.zeros((len(self.trigrams), len(texts)), bool)
        postings[slots[places] - 1, np.searchsorted(ends, places, side="right")] = True
        return postings

    def candidates(self, rule: Rule, postings: np.ndarray) -> np.ndarray:
        """Which texts can contain a match of the rule."""
        chosen = np.zeros(postings.shape[1], bool)
        for need in rule.query:
            chosen |= postings[[self.number[trigram] for trigram in need]].all(axis=0)
        return chosen

    def find(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """(kind, start, end) of the secrets of each text, by start and then by rule."""
        found: list[list[tuple]] = [[] for _ in texts]
        postings = self.index(texts)
        for order, rule in enumerate(self.rules):
            for i in np.flatnonzero(self.candidates(rule, postings)):
                found[i] += [(start, order, end) for start, end in rule.find(texts[i])]
        return [
            [(self.rules[order].kind, start, end) for start, order, end in sorted(spans)]
            for spans in found
        ]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the ``secrets`` of each whole text: kind, start and end (exclusive).

    Positions are in code points; the array is sorted by start and then by the
    order of the rules. Matches of one rule do not overlap, those of different
    rules may. A null or empty text has none; repeated rows are treated alike. A
    column of ``docs`` named ``secrets`` is replaced.
    """
    finders: list[SecretFinder] = []

    def find(texts: list[str]) -> list[list[tuple[str, int, int]]]:
        if not finders:
            finders.append(SecretFinder(rules))
        return finders[0].find(texts)

    return docs.withColumn("secrets", text_function(docs.sparkSession, find, SPANS)(F.col("text")))
