"""Rank correlation over host points, without putting all hosts in one task.

Ranks need the order of all values. The values are counted, cut into ranges of about
equally many distinct values, and numbered within each range; what lies below a range
comes from the sums per range, a few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.stats import correlation_stats

#: Ranges that the values are cut into.
RANGES = 256
#: A value is common when more than one in this many points has it, so there are fewer common ones.
COMMON_SHARE = 1000


def doubled_ranks(points: DataFrame, value: str) -> DataFrame:
    """``value``, the ``points`` that have it, and ``rank``, twice their mean rank from 1 up.

    Equal values share the mean of the ranks they span, which may end in a half.
    """
    counts = points.groupBy(value).agg(F.count(F.lit(1)).alias("points"))
    cuts = [i / RANGES for i in range(1, RANGES)]
    bounds = counts.agg(F.percentile_approx(value, cuts, 10_000)).first()[0] or []
    bounds = F.array(*[F.lit(b) for b in sorted(set(bounds))]).cast("array<bigint>")
    below = F.size(F.filter(bounds, lambda b: b < F.col(value)))
    ranged = counts.withColumn("range", below)
    sums = ranged.groupBy("range").agg(F.sum("points").alias("in_range"))
    lower = F.sum("in_range").over(Window.orderBy("range")) - F.col("in_range")
    sums = sums.select("range", lower.alias("lower"))
    up_to = F.sum("points").over(Window.partitionBy("range").orderBy(value))
    placed = ranged.withColumn("up_to", up_to).join(F.broadcast(sums), "range")
    rank = 2 * (F.col("lower") + F.col("up_to")) - F.col("points") + 1
    return placed.select(value, "points", rank.alias("rank"))


def _with_rank(points: DataFrame, value: str, out: str, n: int) -> DataFrame:
    """``points`` with the doubled rank of ``value``; the few common values are broadcast."""
    ranks = doubled_ranks(points, value).withColumnRenamed("rank", out)
    is_common = F.col("points") * COMMON_SHARE > n
    common = F.broadcast(ranks.where(is_common).drop("points"))
    rare = ranks.where(~is_common).drop("points")
    others = points.join(common.select(value), value, "left_anti")
    return points.join(common, value).unionByName(others.join(rare, value))


def rank_correlation(
    points: DataFrame, x: str = "requests", y: str = "total_bytes"
) -> DataFrame:
    """Spearman's rank correlation as one row: ``n, rho``; rho is NaN where it is undefined.

    ``points`` should be a written table, as it is read several times.
    """
    n = points.count()
    ranked = _with_rank(_with_rank(points.select(x, y), x, "rank_x", n), y, "rank_y", n)
    stats = correlation_stats(ranked, "rank_x", "rank_y", undefined_as_nan=True)
    return stats.select(F.col("n").cast("bigint").alias("n"), F.col("r").alias("rho"))
