"""Joining documents by the Jaccard similarity of their word n-grams.

An n-gram's 64-bit hash gives it a place in one global order. That order is cut
into fragments of equal width, and every document's set with it. The overlap of
two documents is counted fragment by fragment, in separate rows, and summed per
pair, so no task ever needs the whole of two long documents at once.

Documents with equal sets are one item. Which items to compare is decided by
buckets: ``BANDS`` keys per item, each made of ``ROWS`` minimum hashes. Two items
at a similarity of 0.8 miss every common bucket once in a billion cases, and less
often above.
"""

from __future__ import annotations

from functools import partial
from hashlib import blake2b

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.documents import id_and_text, map_rows
from loglens.llm.linking import link_groups, shared_buckets

FRAGMENTS = 8
BANDS, ROWS = 40, 4
#: Items that are sent to the scan of the texts, 50 bytes each; more are joined.
BROADCAST_ITEMS = 1_000_000
_SKETCH_WORDS = 8
_AT_ONCE = 4096
_FACTORS = np.random.default_rng(11).integers(1 << 62, size=(3 + BANDS * ROWS,), dtype=np.uint64) * 2 + 1


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _FACTORS[0]
    return values ^ (values >> np.uint64(29))


def ngrams(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of the n-grams; a shorter text is one n-gram, an empty one none.

    Words are runs of anything but white space, with A-Z in lower case.
    """
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - size + 1
    if count < 1 and words:
        size, count = len(words), 1
    total = np.full(max(count, 0), size, np.uint64)
    for i in range(size if words else 0):
        total = _mixed(total * _FACTORS[1] + hashes[i : i + count])
    return np.unique(total)


def bands(grams: np.ndarray) -> list[int]:
    """The item's buckets."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max)
    for at in range(0, len(grams), _AT_ONCE):
        moved = _mixed(grams[at : at + _AT_ONCE, None] * _FACTORS[3:])
        least = np.minimum(least, moved.min(axis=0))
    keys, least = np.arange(BANDS, dtype=np.uint64), least.reshape(BANDS, ROWS)
    for row in range(ROWS):
        keys = _mixed(keys * _FACTORS[2] + least[:, row])
    return keys.view(np.int64).tolist()


def sketch(grams: np.ndarray) -> list[int]:
    """512 bits, each the parity of the number of n-grams that fall on it.

    Two sketches differ in at most as many bits as the sets differ in n-grams.
    """
    odd = np.bincount((grams >> np.uint64(20)) % np.uint64(64 * _SKETCH_WORDS), minlength=64 * _SKETCH_WORDS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _key(grams: np.ndarray) -> bytes:
    return blake2b(grams.tobytes(), digest_size=16).digest()


def _profiles(size: int, columns: dict[str, list]) -> list[tuple]:
    rows = []
    for doc_id, text in zip(columns["doc_id"], columns["text"]):
        grams = ngrams(text, size)
        rows.append((doc_id, len(grams), _key(grams), bands(grams), sketch(grams)) if len(grams) else (doc_id, 0, None, [], []))
    return rows


def _fragments(size: int, columns: dict[str, list]) -> list[tuple]:
    rows = []
    width = np.uint64(2**64 // FRAGMENTS)
    for item, key, text in zip(*columns.values()):
        grams = ngrams(text, size)
        if _key(grams) == key:
            cuts = np.searchsorted(grams, np.arange(1, FRAGMENTS, dtype=np.uint64) * width)
            for fragment, part in enumerate(np.split(grams, cuts)):
                if len(part):
                    rows.append((item, fragment, len(grams), part.view(np.int64)))
    return rows


def _fragments_of(items: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """The n-grams of items by fragment, read again from the texts."""
    items = items.select("id", "key", "doc_id").checkpoint()
    wanted = F.broadcast(items) if items.count() <= BROADCAST_ITEMS else items
    found = map_rows(
        texts.alias("text")
        .join(wanted.alias("item"), F.col("item.doc_id").eqNullSafe(F.col("text.doc_id")))
        .select("id", "key", "text.text"),
        partial(_fragments, size),
        "id long, fragment int, size long, grams array<long>",
    )
    return found.dropDuplicates(["id", "fragment"]).checkpoint()


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``n_shingles`` counts the distinct n-grams of ``size`` words of the whole text.
    Two documents are linked when their common n-grams are at least ``percent``
    percent (80 or more) of all n-grams of both; ``component_id`` is the smallest
    ``doc_id`` that links lead to. A text with fewer words is one n-gram. A text
    that is null or has no words has none and is linked with nothing. Repeated
    rows are linked with each other; a null id counts only if a group has no other.
    """
    texts = id_and_text(docs)
    schema = "doc_id long, n_shingles long, key binary, bands array<long>, sketch array<long>"
    profiles = map_rows(texts, partial(_profiles, size), schema).checkpoint()
    items = (
        profiles.where("n_shingles > 0")
        .groupBy("key")
        .agg(*(F.min(c).alias(c) for c in ("doc_id", "n_shingles", "bands", "sketch")))
        .withColumn("id", F.monotonically_increasing_id())
        .checkpoint()
    )
    members = shared_buckets(items.select(F.explode("bands").alias("bucket"), "id"))

    def linked(common: Column, a: Column, b: Column) -> Column:
        return 100 * common >= percent * (a + b - common)

    def alike(a: Column, b: Column) -> Column:
        """The sets differ in no fewer n-grams than their sketches in bits."""
        bits = sum((F.bit_count(a["sketch"][i].bitwiseXOR(b["sketch"][i])) for i in range(_SKETCH_WORDS)), F.lit(0))
        return linked((a["size"] + b["size"] - bits) / 2, a["size"], b["size"])

    def verify(pairs: DataFrame) -> DataFrame:
        pairs = pairs.checkpoint()
        ids = pairs.select("a").union(pairs.select("b")).distinct().toDF("id")
        fragments = _fragments_of(items.join(ids, "id"), texts, size)
        one, other = fragments.alias("one"), fragments.alias("other")
        partial_overlaps = (
            pairs.join(one, F.col("a") == F.col("one.id"))
            .join(other, (F.col("b") == F.col("other.id")) & (F.col("one.fragment") == F.col("other.fragment")))
            .select("a", "b", F.col("one.size").alias("size_a"), F.col("other.size").alias("size_b"),
                    F.size(F.array_intersect("one.grams", "other.grams")).alias("common"))
        )
        overlaps = partial_overlaps.groupBy("a", "b", "size_a", "size_b").agg(F.sum("common").alias("common"))
        return overlaps.where(linked(F.col("common"), F.col("size_a"), F.col("size_b"))).select("a", "b")

    traits = items.select("id", F.struct(F.col("n_shingles").alias("size"), "sketch").alias("trait"))
    groups = link_groups(members, traits, alike, verify)
    grouped = items.join(groups, "id", "left").select("key", "doc_id", F.coalesce("group", "id").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    component = grouped.join(smallest, "group").select("key", "component_id")
    return profiles.join(component, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_per_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of their group, columns unchanged.

    An id stands for one document, so repeated rows stay or go together. Rows
    without an id or without words stay.
    """
    groups = similar_documents(docs, size, percent)
    gone = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
