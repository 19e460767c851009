"""Sketch-based estimates for sizing and quick looks at very large stores.

Distinct counts use Spark's HyperLogLog sketch aggregate (Apache
DataSketches): each task builds a fixed-size sketch and only sketches cross
the shuffle, so memory and shuffle stay bounded however many distinct values
there are. With ``lg_k = 14`` the relative standard error is about 0.8 %, so
an estimate stays within 5 % far more often than 95 % of the time; small
cardinalities are kept as exact coupon lists and come out exact.

Hosts shared by two days need sketches that can be intersected: theta sketches, which
keep the smallest hashes of a set. With 2**14 of them the error is below 1 % of the two
days' hosts together, and days with fewer hosts are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.lines import event_day
from loglens.operators.stats import correlation_report

HLL_LG_K = 14
THETA_LG_K = 14


def approx_distinct_by(df: DataFrame, value: str, key: str, total_label=None) -> DataFrame:
    """Estimated distinct ``value`` per ``key`` plus one total row, in one pass.

    ``rollup`` feeds each row to its key group and to the grand total; both
    are sketch aggregates combined map-side. The total row's key is NULL, or
    ``total_label`` when given.
    """
    rolled = df.rollup(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), HLL_LG_K)).alias("estimate")
    )
    label = F.col(key) if total_label is None else F.coalesce(F.col(key), F.lit(total_label))
    return rolled.select(label.alias(key), F.col("estimate").cast("bigint").alias("estimate"))


def approx_quantiles(values: DataFrame, column: str, probs=(0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """``p`` and a value of ``column`` whose rank is within 0.01 % of ``p`` times the count.

    ``percentile_approx`` keeps a bounded summary per task and returns actual
    values of the column. No rows when there are no values.
    """
    probs = [float(p) for p in probs]
    summary = values.agg(
        F.percentile_approx(F.col(column), probs, 10_000).alias("q")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("v"))
    return (
        summary.where(F.col("q").isNotNull())
        .select(F.inline(pairs))
        .select(F.col("p"), F.col("v").alias(column))
    )


def sample_hosts(totals: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """A Bernoulli sample of hosts, decided by a hash of the host name.

    The same host is always in or out for a given seed, so the filter can run
    on raw rows before any shuffle and still keep whole hosts.
    """
    u = F.xxhash64(F.col("host"), F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFF).cast("bigint")) / float(1 << 31)
    return totals.where(u < F.lit(fraction))


def sampled_correlation_report(rows: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Correlation report over a hash sample of hosts.

    ``rows`` are parsed rows (``host, bytes``); they are sampled by host before
    totals are built, so only the sampled hosts are shuffled. n and the sums
    describe the sample; r estimates the store's r.
    """
    from loglens.operators.totals import host_totals

    sampled = sample_hosts(rows.where(F.col("host").isNotNull()), fraction, seed)
    return correlation_report(host_totals(sampled))


def daily_host_sketches(rows: DataFrame) -> DataFrame:
    """One small summary per UTC day of parsed rows: ``day, sketch`` of its distinct hosts."""
    dated = rows.where(F.col("host").isNotNull() & F.col("date_ms").isNotNull())
    return dated.groupBy(event_day("date_ms").alias("day")).agg(
        F.theta_sketch_agg("host", THETA_LG_K).alias("sketch")
    )


def returning_hosts(sketches: DataFrame) -> DataFrame:
    """``day, hosts, returning``: how many of a day's hosts had also come on the day before.

    Reads the daily summaries alone. A day after one without requests has none returning.
    """
    before = sketches.select(F.date_add("day", 1).alias("day"), F.col("sketch").alias("before"))
    both = sketches.join(before, "day", "left")
    hosts = F.theta_sketch_estimate("sketch")
    shared = F.theta_sketch_estimate(F.theta_intersection("sketch", "before"))
    returning = F.when(F.col("before").isNull(), 0).otherwise(F.least(shared, hosts))
    return both.select(
        "day", hosts.cast("bigint").alias("hosts"), returning.cast("bigint").alias("returning")
    )
