"""A Merkle manifest of a dataset: one root digest, and a proof for every document.

The manifest is content-addressed. Each node of its tree is stored as a record from its
digest to its children's. A proof is found by descending from the root: the digits of a
leaf's rank say which child comes next, and the children that were not taken are
collected on the way. Read from the leaf up, these segments are the proof.

Every language has a tree of its own, so that changing one leaves the others' roots
alone; a tree over their roots gives the root of all. Leaves that share the first digits
of their ranks descend together, as one row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.plans.workspace import materialize

#: Children of a node.
WIDTH = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: What a level of the tree adds to a proof: the digests before and after the chosen child.
_NO_SEGMENTS = "array<struct<before:string,after:string>>"


def digest(*texts: Column) -> Column:
    return F.sha2(F.concat(*texts), 256)


def leaf_digest(**changed: Column) -> Column:
    """The digest of a document's fields, each with its length, or ``-`` for a null.

    ``changed`` gives other values for some of the fields.
    """

    def field(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        sized = F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        return F.coalesce(sized, F.lit("-"))

    return digest(*map(field, FIELDS))


@dataclass(frozen=True)
class Manifest:
    """``leaves`` with their ranks, the ``records`` of each level from the leaves up, and ``root``.

    ``trees`` has a row for each language: its number, subroot, height and own proof.
    """

    leaves: DataFrame
    records: list[DataFrame]
    trees: DataFrame
    root: str | None


def _height(leaves: Column, most: int) -> Column:
    """Levels above the leaves until one node remains."""
    return sum((leaves > WIDTH**level).cast("int") for level in range(_levels(most))) + F.lit(0)


def _levels(leaves: int) -> int:
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // WIDTH), levels + 1
    return levels


def _grow(spark: SparkSession, nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Records of the levels above ``nodes``, which have ``tree``, ``height``, ``rank`` and ``digest``."""
    records = []
    for level in range(1, levels + 1):
        run = F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"]
        grouped = nodes.where(F.col("height") >= level).groupBy(
            "tree", "height", F.floor(F.col("rank") / WIDTH).alias("parent")
        )
        record = grouped.agg(run.alias("children")).withColumnRenamed("parent", "rank")
        record = record.withColumn("digest", digest(F.array_join("children", "")))
        records.append(materialize(spark, record, f"manifest-level-{level}"))
        nodes = records[-1]
    return records


def _ranked(spark: SparkSession, leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``leaves`` with ``tree``, ``height`` and ``rank``, and the trees: ``tree``, ``lang``, ``leaves``.

    Sorted ranges of leaves are written in order. A leaf's rank is its place in its
    range, plus the sizes of its language's earlier ranges: one row for each.
    """
    order = ["lang", "doc_id", "leaf"]
    in_order = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = in_order.withColumn("place", F.monotonically_increasing_id())
    placed = materialize(spark, placed, "manifest-leaves")
    part = F.shiftright("place", 33).alias("part")
    ranges = placed.groupBy("lang", part).agg(F.min("place").alias("first"), F.count("*").alias("size"))
    ranges = materialize(spark, ranges, "manifest-ranges")
    trees = ranges.groupBy("lang").agg(F.sum("size").alias("leaves"))
    trees = trees.withColumn("tree", F.row_number().over(Window.orderBy("lang")) - 1)
    most = trees.agg(F.max("leaves")).first()[0] or 0
    trees = trees.withColumn("height", _height(F.col("leaves"), most))
    before = F.sum("size").over(Window.partitionBy("lang").orderBy("part")) - F.col("size")
    starts = ranges.withColumn("before", before).alias("range").join(
        trees.alias("of"), F.col("range.lang").eqNullSafe(F.col("of.lang"))
    )
    starts = starts.select("part", "tree", "height", "range.lang", "first", "before")
    joined = placed.withColumn("part", part).alias("leaf").join(
        starts.alias("start"),
        (F.col("leaf.part") == F.col("start.part")) & F.col("leaf.lang").eqNullSafe(F.col("start.lang")),
    )
    rank = F.col("place") - F.col("first") + F.col("before")
    columns = [F.col(f"leaf.{c}") for c in leaves.columns]
    return joined.select(*columns, "tree", "height", rank.alias("rank")), trees


def build_manifest(docs: DataFrame, **carried: Column) -> Manifest:
    """The manifest of all rows of ``docs``, which needs the columns in ``FIELDS``.

    Leaves stand in order of ``doc_id`` within their language, null ids first, and
    those of one id in order of their digests, so repeated rows each have a leaf.
    ``carried`` are further columns to keep with the leaves. Without rows there is no
    root.
    """
    spark = docs.sparkSession
    leaves = docs.select("doc_id", "lang", leaf_digest().alias("leaf"), *(
        value.alias(name) for name, value in carried.items()))
    # Sorting reads its rows twice, so it gets digests instead of texts.
    leaves, trees = _ranked(spark, materialize(spark, leaves, "manifest-digests"))
    leaves = materialize(spark, leaves, "manifest-ranks")
    most = trees.agg(F.max("leaves"), F.count("*")).first()
    records = _grow(spark, leaves.withColumnRenamed("leaf", "digest"), _levels(most[0] or 0))

    tops = leaves.where("height = 0").select("tree", F.col("leaf").alias("subroot"))
    for level, record in enumerate(records, 1):
        tops = tops.union(record.where(F.col("height") == level).select("tree", "digest"))
    trees = materialize(spark, trees.join(tops, "tree").select("tree", "height", "subroot"), "manifest-trees")

    above = trees.select(
        F.lit(0).alias("tree"), F.lit(_levels(most[1])).alias("height"),
        F.col("tree").alias("rank"), F.col("subroot").alias("digest"),
    )
    upper = _grow(spark, above, _levels(most[1]))
    top = (upper[-1] if upper else above).select("digest").first()
    start = above.limit(1).select(F.lit(0).alias("tree"), "height", F.lit(0).alias("rank"), F.lit(top and top[0]).alias("digest"))
    proofs = _descend(start, upper, 0).select(F.col("rank").alias("tree"), "segments")
    return Manifest(leaves, records, trees.join(proofs, "tree"), top and top[0])


def _descend(start: DataFrame, records: list[DataFrame], to_level: int) -> DataFrame:
    """Every node at ``to_level`` (or the top of a lower tree), with the segments of its proof.

    ``start`` has the trees' tops, and their ``segments`` so far if there are any.
    """
    if "segments" not in start.columns:
        start = start.withColumn("segments", F.array().cast(_NO_SEGMENTS))
    columns = ["tree", "rank", "digest", "segments"]
    here = start.where("height < 0").select(*columns)
    for level in range(len(records), to_level, -1):
        here = here.union(start.where(F.col("height") == level).select(*columns))
        record = records[level - 1].groupBy("digest").agg(F.any_value("children").alias("children"))
        opened = here.join(record, "digest").select("*", F.posexplode("children").alias("digit", "child"))
        here = opened.select(
            "tree",
            (F.col("rank") * WIDTH + F.col("digit")).alias("rank"),
            F.col("child").alias("digest"),
            F.array_append("segments", _segment(F.col("children"), F.col("digit"))).alias("segments"),
        )
    return here.union(start.where(F.col("height") <= to_level).select(*columns))


def _segment(children: Column, digit: Column) -> Column:
    """The digests of the children that are not taken."""
    before = F.array_join(F.slice(children, F.lit(1), digit), "")
    after = F.array_join(F.slice(children, digit + 2, F.lit(WIDTH)), "")
    return F.struct(before.alias("before"), after.alias("after"))


def prove(manifest: Manifest) -> DataFrame:
    """The manifest's leaves with their ``subroot`` and their ``proof``, from the leaf to the root."""
    trees = manifest.trees
    start = trees.select("tree", "height", F.lit(0).alias("rank"), F.col("subroot").alias("digest"), "segments")
    runs = _descend(start, manifest.records, 1)
    if manifest.records:
        record = manifest.records[0].groupBy("digest").agg(F.any_value("children").alias("children"))
        runs = runs.join(record, "digest", "left")
    else:
        runs = runs.withColumn("children", F.lit(None).cast("array<string>"))
    runs = runs.select("tree", F.col("rank").alias("run"), "children", "segments")
    leaves = manifest.leaves.withColumn("run", F.floor(F.col("rank") / WIDTH))
    found = leaves.join(runs, ["tree", "run"]).join(trees.select("tree", "subroot"), "tree")
    last = _segment(F.col("children"), (F.col("rank") % WIDTH).cast("int"))
    segments = F.when(F.col("children").isNull(), F.col("segments")).otherwise(
        F.array_append("segments", last)
    )
    return found.withColumn("proof", F.reverse(segments)).drop(
        "tree", "run", "rank", "height", "children", "segments"
    )


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, s: digest(s["before"], node, s["after"]))


def proof_text(proof: Column) -> Column:
    """All digests of a proof in order."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), "")
