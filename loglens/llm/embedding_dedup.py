"""Near-duplicate vectors: signs of random projections, exact cosines, connected groups.

Vectors at a small angle lie on the same side of most random hyperplanes. Each of
several tables puts vectors with the same signs into one bucket; their number and
length follow from the number of vectors, so that buckets stay small and a link at the
threshold is missed about once in ``1 / MISSED`` cases, closer ones less often.

Buckets alone would compare copies of one vector again and again, pair by pair. So each
vector first joins one cell, led by the earliest vector of its buckets that has nearly
the same signs. A vector then visits the other cells in its buckets that may hold a
neighbour. Every link is found in exactly one cell, by a matrix product over a block of
its members, and leaves only a count and what connects the two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.documents import share_package
from loglens.llm.linking import components
from loglens.plans.workspace import materialize

#: Least cosine of a link.
SIMILARITY = 0.98
#: Share of links at the threshold that no table finds, about.
MISSED = 1e-3
#: Vectors that a bucket holds on average, about; and the fewest signs that make one.
IN_BUCKET, FEWEST_SIGNS = 16, 8
#: Signs by which cells are chosen. Linked vectors differ in 4 of them on average, and in more than
#: ``FAR`` less than once in a million cases; unlike ones in 32. A cell's members differ less from its first.
SKETCH, FAR, CLOSE = 64, 18, 12
#: Members of a cell that one task compares with others at once.
BLOCK = 4096
_SEED = 11
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def tables(vectors: int) -> tuple[int, int]:
    """How many tables to use for so many vectors, and how many signs for a bucket of each."""
    signs = max(FEWEST_SIGNS, math.ceil(math.log2(max(vectors, 1) / IN_BUCKET)))
    together = (1 - math.acos(SIMILARITY) / math.pi) ** signs
    return math.ceil(math.log(MISSED) / math.log(1 - together)), signs


def unit_vectors(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and unit vectors of the valid ones, in double precision, by their length.

    Null and zero vectors, and those with a null or non-finite component, are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        matrix = values[starts[rows][:, None] + np.arange(length)]
        with np.errstate(all="ignore"):
            matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
            matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        valid = np.isfinite(matrix).all(axis=1)
        yield rows[valid], matrix[valid]


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(32))) * _FACTOR
    return numbers ^ (numbers >> np.uint64(32))


def sign_keys(vectors: np.ndarray, n_tables: int, signs: int) -> tuple[np.ndarray, np.ndarray]:
    """A sketch of each vector's signs, and its bucket in each table."""
    size = vectors.shape[1]
    planes = np.random.default_rng([_SEED, size]).standard_normal((n_tables * signs + SKETCH, size))
    above = vectors @ planes.T > 0
    sketch = np.packbits(above[:, :SKETCH], axis=1).view(np.int64)[:, 0]
    values = above[:, SKETCH:].reshape(-1, n_tables, signs) @ (np.uint64(1) << np.arange(signs, dtype=np.uint64))
    return sketch, _mixed(_mixed(values) + np.arange(n_tables, dtype=np.uint64) + np.uint64(size << 16))


def _signed(vectors: DataFrame, n_tables: int, signs: int) -> DataFrame:
    """``row``, ``sketch`` and ``buckets`` of every valid vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, label = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("row", "label_key"))
            for places, units in unit_vectors(batch.column("embedding")):
                sketch, buckets = sign_keys(units, n_tables, signs)
                buckets = _mixed(buckets + label[places].view(np.uint64)[:, None]).view(np.int64)
                lists = pa.ListArray.from_arrays(
                    np.arange(len(places) + 1, dtype=np.int32) * n_tables, buckets.ravel()
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[places]), pa.array(sketch), lists], ["row", "sketch", "buckets"]
                )

    labelled = vectors.where("label IS NOT NULL AND vec_id IS NOT NULL")
    labelled = labelled.select("row", F.xxhash64("label").alias("label_key"), "embedding")
    return labelled.mapInArrow(run, "row long, sketch long, buckets array<long>")


def _apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _cells(signed: DataFrame) -> DataFrame:
    """``cell``, ``row`` and ``visits``: each vector's own cell and those it visits, if they hold others."""
    buckets = signed.select("row", "sketch", F.explode("buckets").alias("bucket"))
    first = buckets.groupBy("bucket").agg(F.min(F.struct("row", "sketch")).alias("first"), F.max("row").alias("last"))
    first = first.where("first.row < last").select("bucket", "first")
    led = buckets.join(first, "bucket").where((F.col("first.row") < F.col("row")) & (_apart("first.sketch", "sketch") <= CLOSE))
    homes = led.groupBy("row").agg(F.min("first").alias("home"))
    homed = signed.join(homes, "row", "left").withColumn("home", F.coalesce("home", F.struct("row", "sketch")))
    homed = materialize(signed.sparkSession, homed, "vector-cells")

    inside = homed.select("row", "sketch", "home", F.explode("buckets").alias("bucket"))
    cells = inside.groupBy("bucket", F.col("home.row").alias("cell")).agg(
        F.min("home.sketch").alias("centre"), F.max(_apart("home.sketch", "sketch")).alias("radius")
    )
    visits = inside.join(cells, "bucket").where(
        (F.col("cell") != F.col("home.row")) & (_apart("centre", "sketch") <= FAR + F.col("radius"))
    )
    visits = visits.select("cell", "row").distinct().withColumn("visits", F.lit(True))
    own = homed.select(F.col("home.row").alias("cell"), "row", F.lit(False).alias("visits"))
    return visits.union(own)


def _blocks(placed: DataFrame) -> DataFrame:
    """The members of each block of a cell, and everything that is compared with them.

    Cells without a pair are left out. Members are spread over as many blocks as the cell needs.
    """
    sizes = placed.groupBy("cell").agg(F.count_if(~F.col("visits")).alias("members"), F.count("*").alias("all"))
    sizes = sizes.where(F.col("all") > 1).select("cell", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"))
    sized = placed.join(sizes, "cell")
    members = sized.where("NOT visits").select(
        "cell", F.pmod(F.xxhash64("row"), "blocks").cast("int").alias("block"), F.lit(False).alias("compared"), "row"
    )
    compared = sized.select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("compared"), "row"
    )
    return members.union(compared)


class _Block:
    """Members of one block, gathered and then compared with vectors in turn."""

    def __init__(self, key: tuple[int, int]):
        self.key, self.parts, self.group = key, [], None

    def add(self, ids: np.ndarray, rows: np.ndarray, labels: np.ndarray, units: np.ndarray) -> None:
        self.parts.append((ids, rows, labels, units))

    def links(self, ids, rows, labels, units) -> Iterator[tuple[int, int, int, list[int]]]:
        """Row, id, number of links, and one linked member of each group that was apart, for each vector."""
        if self.group is None:
            self.parts = [tuple(map(np.concatenate, zip(*self.parts)))]
            self.group = np.arange(len(self.parts[0][0]))
        their_ids, their_rows, their_labels, theirs = self.parts[0]
        near = (units @ theirs.T >= SIMILARITY) & (labels[:, None] == their_labels)
        near &= rows[:, None] != their_rows
        for i in np.flatnonzero(near.any(axis=1)):
            linked = np.flatnonzero(near[i])
            groups, where = np.unique(self.group[linked], return_index=True)
            if len(groups) > 1:
                self.group[np.isin(self.group, groups)] = groups[0]
            yield rows[i], ids[i], len(linked), their_ids[linked[where]].tolist()


def _compare(blocks: DataFrame, vectors: DataFrame) -> DataFrame:
    """``row``, ``vec_id``, ``links`` and ``linked`` of vectors with links in a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in chain.from_iterable(
            (b.slice(at, 1024) for at in range(0, len(b), 1024)) for b in batches
        ):
            cell, number, compared, row, vec_id = (
                batch.column(i).to_numpy(zero_copy_only=False) for i in range(5)
            )
            labels = np.array(batch.column("label").to_pylist(), object)
            found = []
            for places, units in unit_vectors(batch.column("embedding")):
                new = np.flatnonzero(
                    (np.diff(cell[places]) != 0) | (np.diff(number[places]) != 0) | (np.diff(compared[places].astype(int)) != 0)
                ) + 1
                for part, of_part in zip(np.split(places, new), np.split(units, new)):
                    key = (cell[part[0]], number[part[0]])
                    if block is None or block.key != key:
                        block = _Block(key)
                    values = vec_id[part], row[part], labels[part], of_part
                    if not compared[part[0]]:
                        block.add(*values)
                    elif block.parts:
                        found.extend(block.links(*values))
            columns = list(zip(*found)) or [()] * 4
            kinds = pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds)], ["row", "vec_id", "links", "linked"]
            )

    order = ["cell", "block", "compared", "row"]
    rows = blocks.join(vectors, "row").select(*order, "vec_id", "label", "embedding")
    rows = rows.repartition("cell", "block").sortWithinPartitions(*order)
    return rows.mapInArrow(run, "row long, vec_id long, links long, linked array<long>")


def link_vectors(vectors: DataFrame) -> DataFrame:
    """One row for each vector: ``vec_id``, ``n_links`` and ``component_id``.

    Vectors with the same ``label`` are linked when the cosine of their ``embedding``,
    in double precision, is ``SIMILARITY`` or more. ``component_id`` is the smallest id
    that links lead to, itself included. Vectors that are null, empty or zero, have a
    null or infinite component, no id or no label, or another length are linked with
    nothing. Rows that repeat an id are vectors of their own, with one component. Extra
    columns are ignored.
    """
    spark = vectors.sparkSession
    share_package(spark)
    numbered = vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("string").alias("label"), "embedding",
    )
    numbered = materialize(spark, numbered, "vectors")
    signed = materialize(spark, _signed(numbered, *tables(numbered.count())), "vector-signs")
    found = materialize(spark, _compare(_blocks(_cells(signed)), numbered), "vector-links")
    links = found.select(F.col("vec_id").alias("a"), F.explode("linked").alias("b"))
    groups = components(links).select(F.col("id").alias("vec_id"), "group")
    counts = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    joined = numbered.select("row", "vec_id").join(counts, "row", "left").join(groups, "vec_id", "left")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("group", "vec_id").alias("component_id"),
    )
