"""Finding passages of benchmark items in documents with one Aho-Corasick automaton.

A passage counts when ``window`` consecutive words of an item stand in the
document, or the whole item if it has fewer words. Any such passage contains a
whole block of ``(window + 1) // 2`` words from the item's own division into
blocks, so the automaton holds only these blocks, one state per word, and a
document is scanned once. Around each block found, the text common to item and
document is measured and, if long enough, mapped back to the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.documents import text_function
from loglens.llm.words import word_offsets, words

#: Words of benchmark text in one automaton, about 100 MB in a worker.
AUTOMATON_WORDS = 1_000_000

PASSAGES = "array<struct<first:long,end:long,start:long,stop:long,item_id:string>>"

Item = tuple[str | None, str]


class PassageFinder:
    """Finds passages of items in texts."""

    def __init__(self, items: tuple[Item, ...], window: int):
        self.window, self.names = window, [name for name, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        number = self.vocabulary.setdefault
        self.items = [
            [number(word, len(self.vocabulary) + 1) for word in words(text)] for _, text in items
        ]
        blocks: dict[tuple[int, ...], list[tuple[int, int]]] = defaultdict(list)
        for i, item in enumerate(self.items):
            size = (window + 1) // 2 if len(item) >= window else len(item)
            for start in range(0, len(item) - size + 1, size or 1):
                if size:
                    blocks[tuple(item[start : start + size])].append((i, start))
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for block, places in blocks.items():
            self.automaton.add_word(block, (len(block), places))
        if blocks:
            self.automaton.make_automaton()

    def find(self, text: str) -> tuple[int, list[tuple[int, int, int]]]:
        """Number of words, and (first word, end word, item number) of each passage."""
        document = tuple(map(self.vocabulary.get, words(text), repeat(0)))
        # An item may match at one alignment several times, with other words in between.
        found: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
        if not len(self.automaton):
            return len(document), []
        for last, (size, places) in self.automaton.iter(document):
            for i, position in places:
                shift = last + 1 - size - position  # where the item would begin
                ranges = found[i, shift]
                if not ranges or ranges[-1][1] <= last:
                    ranges.append(self._common(document, i, shift, position))
        return len(document), [
            (first, end, i)
            for (i, _), ranges in found.items()
            for first, end in ranges
            if end - first >= min(self.window, len(self.items[i]))
        ]

    def _common(self, document: tuple[int, ...], i: int, shift: int, at: int) -> tuple[int, int]:
        """The widest range of document words around ``at`` equal to the item's."""
        item = self.items[i]
        first = end = at
        while first > 0 and first + shift > 0 and item[first - 1] == document[first + shift - 1]:
            first -= 1
        most = min(len(item), len(document) - shift)
        while end < most and item[end] == document[end + shift]:
            end += 1
        return first + shift, end + shift


@lru_cache(maxsize=1)
def _finder(items: tuple[Item, ...], window: int) -> PassageFinder:
    return PassageFinder(items, window)


def _parts(benchmark: DataFrame) -> Iterator[tuple[Item, ...]]:
    """The items in groups of ``AUTOMATON_WORDS`` words; the driver holds one group at a time."""
    part, size = [], 0
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string"), "text")
    for item in items.toLocalIterator():
        part.append(tuple(item))
        size += len(words(item.text))
        if size >= AUTOMATON_WORDS:
            yield tuple(part)
            part, size = [], 0
    yield tuple(part)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` with the number of words and the benchmark passages of each whole text.

    Adds ``n_words`` and ``passages``: for each item and place, the words
    ``first`` to ``end`` (exclusive) that item and text have in common, their
    position ``start`` to ``stop`` in the text in code points, and the item's id
    as text. Columns of ``docs`` with these two names are replaced.

    A null text has no words, an item without words occurs nowhere, and an item
    with a null id gives passages with a null id. Repeated rows are treated
    alike; with an empty benchmark no document has passages.

    An automaton holds ``AUTOMATON_WORDS`` words or little more. A larger
    benchmark is searched for in several scans, one after the other.
    """
    docs = docs.withColumn("passages", F.array().cast(PASSAGES))
    for scan, items in enumerate(_parts(benchmark)):
        found = _search(docs.sparkSession, items, window)
        docs = (docs.checkpoint() if scan else docs).withColumn("n_words", found(F.col("text")))
        docs = docs.withColumns(
            {
                "passages": F.concat("passages", "n_words.passages"),
                "n_words": F.col("n_words.n_words"),
            }
        )
    return docs


def _search(spark: SparkSession, items: tuple[Item, ...], window: int):
    shared = spark.sparkContext.broadcast(items)

    def search(texts: list[str]) -> list[tuple]:
        finder, rows = _finder(shared.value, window), []
        for text in texts:
            n_words, found = finder.find(text)
            at = word_offsets(text) if found else []
            rows.append(
                (
                    n_words,
                    [(a, b, at[a][0], at[b - 1][1], finder.names[i]) for a, b, i in sorted(found)],
                )
            )
        return rows

    return text_function(spark, search, f"struct<n_words:long,passages:{PASSAGES}>")


def words_covered(passages: Column) -> Column:
    """Number of words that lie in at least one of the passages, which begin in ascending order."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("covered"))

    def add(state: Column, passage: Column) -> Column:
        new = passage["end"] - F.greatest(passage["first"], state["end"])
        return F.struct(
            F.greatest(passage["end"], state["end"]).alias("end"),
            (state["covered"] + F.greatest(new, F.lit(0))).alias("covered"),
        )

    return F.aggregate(F.array_sort(passages), start, add, lambda state: state["covered"])


def contaminated(covered: Column, n_words: Column) -> Column:
    """Whether passages cover a twentieth of a text's words or more."""
    return (covered > 0) & (20 * covered >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their columns unchanged."""
    found = find_passages(docs.select(F.struct("*").alias("row"), "text"), benchmark, window)
    clean = ~contaminated(words_covered(F.col("passages")), F.col("n_words"))
    return found.where(clean).select("row.*")
