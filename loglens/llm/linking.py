"""Grouping items by links between pairs, without listing all pairs of a group.

Items that may be linked share a bucket. Most members of a large bucket are
copies of one another, so all are compared with three hubs of the bucket first: the
member that shares the most buckets with others, which is the one that the
copies have changed least, and two that a hash picks, for copies that have changed
in other places. Of the other members, only those that this leaves apart from the first
hub meet each other and the rest, and only where they still belong to different groups.
Every link lies inside a bucket, so the groups are exactly those of all links.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.plans.workspace import materialize


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The distinct rows ``bucket``, ``id`` of buckets with several members, and each bucket's ``hubs``."""
    of_bucket = Window.partitionBy("bucket")
    ends = {"least": F.min("id").over(of_bucket), "last": F.max("id").over(of_bucket)}
    shared = buckets.withColumns(ends).where("least < last").select("bucket", "id")
    shared = materialize(buckets.sparkSession, shared, "shared-buckets")
    degrees = shared.groupBy("id").agg(F.count("*").alias("degree"))
    picked = F.struct(F.xxhash64("id"), "id")
    hubs = shared.join(degrees, "id").groupBy("bucket").agg(
        F.array(F.max(F.struct("degree", "id"))["id"], F.min(picked)["id"], F.max(picked)["id"]).alias("hubs")
    )
    return materialize(buckets.sparkSession, shared.join(hubs, "bucket"), "bucket-hubs")


def hub_pairs(members: DataFrame, traits: DataFrame, alike: Callable[[Column, Column], Column]) -> DataFrame:
    """The pairs ``a``, ``b`` of a hub and another member of its bucket whose traits are alike."""
    stars = members.select("id", F.explode(F.array_distinct("hubs")).alias("hub")).where("id <> hub")
    stars = stars.select(F.least("hub", "id").alias("a"), F.greatest("hub", "id").alias("b"))
    near = (
        stars.distinct()
        .join(traits.select(F.col("id").alias("a"), F.col("trait").alias("trait_a")), "a")
        .join(traits.select(F.col("id").alias("b"), F.col("trait").alias("trait_b")), "b")
        .where(alike(F.col("trait_a"), F.col("trait_b")))
    )
    return near.select("a", "b")


def divided_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``bucket``, ``id``, ``group`` and the first hub's ``hub_group`` where members are apart from it.

    Hubs are left out, as they have met all others of their bucket.
    """
    rest = members.where(~F.array_contains("hubs", F.col("id"))).withColumn("hub", F.col("hubs")[0])
    hubs = rest.select("bucket", "hub").distinct().join(groups.toDF("hub", "group"), "hub", "left")
    hubs = hubs.select("bucket", F.coalesce("group", "hub").alias("hub_group"))
    grouped = rest.select("bucket", "id").join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    grouped = grouped.join(hubs, "bucket")
    divided = grouped.where("group <> hub_group").select("bucket").distinct()
    return grouped.join(divided, "bucket", "left_semi").checkpoint()


def pairs_between_groups(
    divided: DataFrame, traits: DataFrame, alike: Callable[[Column, Column], Column]
) -> DataFrame:
    """The pairs ``a``, ``b`` in divided buckets that belong to different groups and have traits alike.

    A pair is made once, in the smallest bucket that both have.
    """
    buckets = divided.groupBy("id").agg(F.collect_set("bucket").alias("buckets"))
    found = divided.join(buckets, "id").join(traits, "id")
    one, other = found.where("group <> hub_group").alias("one"), found.alias("other")
    pairs = one.join(
        other,
        (F.col("one.bucket") == F.col("other.bucket"))
        & (F.col("one.group") != F.col("other.group"))
        & ((F.col("other.group") == F.col("other.hub_group")) | (F.col("one.id") < F.col("other.id")))
        & alike(F.col("one.trait"), F.col("other.trait"))
        & (F.array_min(F.array_intersect("one.buckets", "other.buckets")) == F.col("one.bucket")),
    )
    return pairs.select(F.least("one.id", "other.id").alias("a"), F.greatest("one.id", "other.id").alias("b"))


def link_groups(
    members: DataFrame,
    traits: DataFrame,
    alike: Callable[[Column, Column], Column],
    verify: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """``id`` and ``group`` of every item that is linked to another; ``group`` is its smallest id.

    ``members`` are the shared buckets and ``traits`` has a ``trait`` for each
    ``id`` in them. ``alike`` rules out pairs by their traits cheaply; ``verify``
    keeps the pairs ``a``, ``b`` that are linked.
    """
    links = verify(hub_pairs(members, traits, alike)).checkpoint()
    groups = components(links).checkpoint()
    more = verify(pairs_between_groups(divided_buckets(members, groups), traits, alike)).checkpoint()
    return components(links.union(more)) if more.take(1) else groups


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``group``, the smallest id reachable, for every end of the links ``a``, ``b``.

    Each round links the larger neighbours of every item, and then the smaller
    ones, to its smallest neighbour, until every item is linked to the smallest
    of its group alone. Rounds grow with the logarithm of the number of links.
    """
    edges = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to"))
    edges, state = edges.where("id <> to").distinct(), None
    while True:
        both = edges.union(edges.select("to", "id"))
        least = both.groupBy("id").agg(F.least(F.min("to"), "id").alias("least"))
        large = both.where("to > id").join(least, "id").select(F.col("to").alias("id"), "least")
        large = large.distinct()
        least = large.groupBy("id").agg(F.min("least").alias("to"))
        small = large.join(least, "id").select(F.col("least").alias("id"), "to")
        edges = small.union(least).where("id <> to").distinct().checkpoint()
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "to"))).first()
        if state == before:
            return edges.union(edges.select("to", "to")).distinct().toDF("id", "group")
