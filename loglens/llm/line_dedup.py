"""Removing lines that repeat, exactly or nearly, across all documents.

Lines are compared by their words. Equal ones are counted first; the distinct
ones get eight keys, each made of two minimum hashes over their pairs of
neighbouring words. Lines that share a key are verified by the edit similarity
of their words. Of every connected group of lines, the first occurrence stays.

An edit changes two of a line's word pairs at most, so similar lines have most
of them in common: with a tenth of the words replaced, about one pair of lines
in a hundred shares no key, and fewer with less replaced.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.documents import id_and_text, map_rows
from loglens.llm.expressions import let
from loglens.llm.linking import link_groups, shared_buckets
from loglens.llm.words import words
from loglens.plans.workspace import materialize, temporary_tables

#: Least share of equal words, and the fewest words at which a line can differ and still reach it:
#: nine are similar to ten.
SIMILARITY, FUZZY_WORDS = 0.9, 9
KEYS = 8
#: Odd factors, each of which puts hashes in another order; a key takes two.
_ORDERS = [np.uint64(xxhash.xxh3_64_intdigest(bytes([i])) | 1) for i in range(2 * KEYS)]
_FACTOR, _HALF = np.uint64(0x9E3779B97F4A7C15), np.uint64(32)
#: Lines that are sent to the scan for their words, 40 bytes each; more are joined.
BROADCAST_LINES = 1_000_000


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number, and of its inverse, that fit 64 bits."""
    base = int(_FACTOR)
    return tuple(
        np.cumprod(np.insert(np.full(count, x, np.uint64), 0, 1), dtype=np.uint64)
        for x in (base, pow(base, -1, 2**64))
    )


_POWERS = _powers(1 << 16)


def word_hashes(lines: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, one line after the other, and the number of words in each line.

    A word's hash is a polynomial of its bytes, taken from running sums over all text.
    """
    sizes = np.array([len(line) for line in lines], np.int64)
    text = np.frombuffer(b" ".join(map(b" ".join, lines)) + b" ", np.uint8)
    ends = np.flatnonzero(text == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    hashes, block = np.empty(len(ends), np.uint64), len(_POWERS[0]) - 1
    first = 0
    while first < len(ends):
        last = max(np.searchsorted(ends, starts[first] + block, side="right"), first + 1)
        start, end = starts[first], ends[last - 1]
        power, inverse = _POWERS if end - start <= block else _powers(end - start)
        terms = text[start:end] * power[: end - start]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        from_start = starts[first:last] - start
        hashes[first:last] = (sums[ends[first:last] - start] - sums[from_start]) * inverse[from_start]
        first = last
    return _mixed(_mixed(hashes)), sizes


def parities(hashes: np.ndarray, sizes: np.ndarray) -> list[list[int]]:
    """128 bits for each line, each the parity of the number of words that fall on it.

    An edit takes away a word, adds one, or both, so it changes at most two bits.
    """
    bit, is_high = np.uint64(1) << (hashes >> np.uint64(58)), hashes & np.uint64(1)
    halves = np.stack([bit * (np.uint64(1) - is_high), bit * is_high], axis=1)
    return np.bitwise_xor.reduceat(halves, np.cumsum(sizes) - sizes).view(np.int64).tolist()


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> _HALF)) * _FACTOR
    return hashes ^ (hashes >> _HALF)


def line_keys(hashes: np.ndarray, sizes: np.ndarray) -> list[list[int]]:
    """``KEYS`` numbers for each line of two words or more; similar lines share one at the same place."""
    line = np.repeat(np.arange(len(sizes)), sizes)
    inside = line[1:] == line[:-1]
    pairs, line = _mixed(_mixed(hashes[:-1]) + hashes[1:])[inside], line[1:][inside]
    # The copies of a pair within a line are numbered, so that each of them counts.
    of_line = pairs ^ _mixed(line.astype(np.uint64) + _FACTOR)
    order = np.argsort(of_line, kind="stable")
    place, new = np.arange(len(order)), np.diff(of_line[order], prepend=~of_line[order[:1]]) != 0
    copy = np.empty(len(order), np.uint64)
    copy[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    pairs, starts = _mixed(pairs + copy), np.cumsum(sizes - 1) - (sizes - 1)
    least = [np.minimum.reduceat(pairs * factor, starts) for factor in _ORDERS]
    keys = [_mixed(_mixed(a) + b) >> _HALF for a, b in zip(least[::2], least[1::2])]
    return np.stack(keys, axis=1).astype(np.uint32).view(np.int32).tolist()


def edit_distance(a: list, b: list) -> int:
    """Levenshtein distance of what differs, for all of ``a`` at once by Myers' bit vectors."""
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[same:], b[same:]
    same = next((i for i, (x, y) in enumerate(zip(a[::-1], b[::-1])) if x != y), min(len(a), len(b)))
    a, b = a[: len(a) - same], b[: len(b) - same]
    if not a or not b:
        return len(a) + len(b)
    places, full, last = defaultdict(int), (1 << len(a)) - 1, 1 << (len(a) - 1)
    for i, x in enumerate(a):
        places[x] |= 1 << i
    up, down, distance = full, 0, len(a)
    for x in b:
        equal = places.get(x, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        more, less = down | ~(horizontal | up) & full, up & horizontal
        distance += bool(more & last) - bool(less & last)
        more, less = more << 1 | 1, less << 1
        up, down = (less | ~(vertical | more)) & full, more & vertical & full
    return distance


def _lines(columns: dict[str, list]) -> list[tuple]:
    """Place and key of every line with a word; if long enough, also what to compare first."""
    rows, fuzzy = [], []
    for doc_id, text_key, text in zip(*columns.values()):
        for number, line in enumerate(text.split("\n")):
            if found := words(line):
                key = xxhash.xxh3_128_digest(b" ".join(found))
                rows.append([doc_id, text_key, number, key, None])
                if len(found) >= FUZZY_WORDS:
                    fuzzy.append((len(rows) - 1, found))
    if fuzzy:
        hashes = word_hashes([found for _, found in fuzzy])
        for (row, found), (low, high), keys in zip(fuzzy, parities(*hashes), line_keys(*hashes)):
            rows[row][4] = {"words": len(found), "low": low, "high": high, "keys": keys}
    return rows


def _texts(columns: dict[str, list]) -> list[tuple]:
    """Key and words of every line that can differ from a similar one."""
    found = (words(line) for text in columns["text"] for line in text.split("\n"))
    lines = {b" ".join(line) for line in found if len(line) >= FUZZY_WORDS}
    return [(xxhash.xxh3_128_digest(line), line.decode()) for line in lines]


def _similar(columns: dict[str, list]) -> list[tuple]:
    pairs = []
    for a, b, one, other in zip(*columns.values()):
        one, other = one.split(" "), other.split(" ")
        if edit_distance(one, other) <= (1 - SIMILARITY) * max(len(one), len(other)) + 1e-6:
            pairs.append((a, b))
    return pairs


def _alike(a: Column, b: Column) -> Column:
    """Neither lengths nor words differ by too many edits.

    Edits are whole, and one that changes the length changes a single parity.
    """
    edits = F.floor((1 - SIMILARITY) * F.greatest(a["words"], b["words"]) + 1e-6)
    longer = F.abs(a["words"] - b["words"])
    bits = F.bit_count(a["low"].bitwiseXOR(b["low"])) + F.bit_count(a["high"].bitwiseXOR(b["high"]))
    return (longer <= edits) & (bits <= 2 * edits - longer)


def _similar_lines(lines: DataFrame, texts: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The distinct lines that are similar to others, with their ``group``."""
    hashed = lines.where("trait IS NOT NULL")
    keys = hashed.select("id", F.posexplode("trait.keys").alias("place", "key"))
    members = shared_buckets(keys.select(F.xxhash64("place", "key").alias("bucket"), "id"))
    # Most lines share no key, and the steps that follow leave them out.
    trait = F.struct("trait.words", "trait.low", "trait.high").alias("trait")
    near = hashed.select("id", "key", "first", trait)
    near = keep(near.join(members.select("id").distinct(), "id", "left_semi"))

    def verify(pairs: DataFrame) -> DataFrame:
        pairs = pairs.checkpoint()
        ids = pairs.select("a").union(pairs.select("b")).distinct().toDF("id")
        found = _words_of(near.join(ids, "id"), texts)
        a, b = found.toDF("a", "words_a"), found.toDF("b", "words_b")
        both = pairs.join(a, "a").join(b, "b").select("a", "b", "words_a", "words_b")
        return map_rows(both, _similar, "a long, b long")

    groups = link_groups(members, near.select("id", "trait"), _alike, verify)
    return near.join(groups, "id").select("id", "key", "first", "group")


def _words_of(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """``id`` and ``words`` of distinct lines, read again from the texts where they stand first."""
    lines = lines.select("id", "key", "first.text_key").checkpoint()
    wanted, found_in = lines.select("id", "key"), lines.select("text_key").distinct()
    if lines.count() <= BROADCAST_LINES:
        wanted, found_in = F.broadcast(wanted), F.broadcast(found_in)
    texts = texts.join(found_in, "text_key", "left_semi").select("text")
    found = map_rows(texts, _texts, "key binary, words string").join(wanted, "key")
    return found.select("id", "words").dropDuplicates(["id"]).checkpoint()


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first of all equal or similar lines left in ``text``.

    Adds ``n_removed``, the number of lines taken out; a column of that name is
    replaced. The first occurrence is the one with the smallest ``doc_id``, then
    the smallest line number; rows without an id come last. Lines are similar
    when their words, A-Z in lower case, differ by edits of at most a tenth of
    them. Lines without a word stay. A document may lose all its lines; its row
    stays, with an empty text. A null text stays null. Rows equal in id and text
    are one document and keep the same lines.
    """
    # Written first, so that Spark knows its size and need not shuffle the texts for a small one.
    with temporary_tables(docs.sparkSession, "line-dedup") as keep:
        removed = materialize(docs.sparkSession, _removed_lines(docs, keep), "removed-lines")
    return _without(docs, removed)


def _removed_lines(docs: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``doc_id``, ``text_key`` and the ``numbers`` of the lines that go, for documents that have any."""
    texts = id_and_text(docs).withColumn("text_key", F.xxhash64("text"))
    lines = map_rows(
        texts.select("doc_id", "text_key", "text"),
        _lines,
        "doc_id long, text_key long, number int, key binary, "
        "trait struct<words:int,low:long,high:long,keys:array<int>>",
    )
    lines = keep(lines)
    # Nulls are greatest here, though Spark sorts them first.
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "number")
    lines = lines.select("key", "trait", place.alias("place"))
    distinct = lines.groupBy("key").agg(
        F.min("place").alias("first"), F.count("*").alias("copies"), F.min("trait").alias("trait")
    )
    distinct = keep(distinct.withColumn("id", F.monotonically_increasing_id()))
    similar = _similar_lines(distinct, texts, keep).checkpoint()
    kept = similar.groupBy("group").agg(F.min("first").alias("kept"))
    equal = distinct.where("copies > 1").join(similar, "id", "left_anti").select("key", F.col("first").alias("kept"))
    repeated = similar.join(kept, "group").select("key", "kept").union(equal)
    return (
        lines.join(repeated, "key")
        .where("place <> kept")
        .groupBy(F.col("place.doc_id").alias("doc_id"), F.col("place.text_key").alias("text_key"))
        .agg(F.collect_set("place.number").alias("numbers"))
    )


def _without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` without the lines whose ``numbers`` are listed for a document."""
    lines = F.split(F.col("doc.text"), "\n")
    left = let(
        lines,
        lambda x: F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("removed.numbers")),
            lambda i: x[i],
        ),
    )
    same = F.col("doc.doc_id").eqNullSafe(F.col("removed.doc_id")) & (
        F.xxhash64("doc.text") == F.col("removed.text_key")
    )
    text = F.when(F.col("removed.numbers").isNull(), F.col("doc.text")).otherwise(F.array_join(left, "\n"))
    columns = [text.alias(c) if c == "text" else F.col(f"doc.{c}") for c in docs.columns if c != "n_removed"]
    n_removed = F.coalesce(F.size("removed.numbers"), F.lit(0)).cast("long").alias("n_removed")
    return docs.alias("doc").join(removed.alias("removed"), same, "left").select(*columns, n_removed)
