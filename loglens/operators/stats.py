"""Correlation of requests with bytes over host points.

Each host is one unweighted point, x = requests and y = total bytes. The
report gives n, the five moment sums and Pearson's r with r squared.

The sums are exact: operands are widened to 38-digit decimals before they are
multiplied and added, then rounded to double once. r comes from Spark's
centered aggregates (``covar_pop`` and ``stddev_pop``), which do not lose the
variance to cancellation as the raw-sum formula does for large, close values.
r is undefined, NULL in frames and NaN in the report, when there are fewer
than two points or either coordinate is constant; that test is exact (min
against max), not a floating-point comparison with zero.

All of it is one aggregate: partial per task, one row per task to merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Report labels, in report order.
STAT_LABELS = ["n", "Sx", "Sx2", "Sy", "Sy2", "Sxy", "r", "r2"]

_DEC = "decimal(38,0)"


def _moment_aggs(x: Column, y: Column) -> list[Column]:
    dx, dy = x.cast(_DEC), y.cast(_DEC)
    fx, fy = x.cast("double"), y.cast("double")
    return [
        F.count(F.lit(1)).alias("_n"),
        F.sum(dx).alias("_sx"),
        F.sum(dx * dx).alias("_sx2"),
        F.sum(dy).alias("_sy"),
        F.sum(dy * dy).alias("_sy2"),
        F.sum(dx * dy).alias("_sxy"),
        F.covar_pop(fx, fy).alias("_cov"),
        F.stddev_pop(fx).alias("_sdx"),
        F.stddev_pop(fy).alias("_sdy"),
        F.var_pop(fx).alias("_varx"),
        F.avg(fx).alias("_mx"),
        F.avg(fy).alias("_my"),
        F.min(x).alias("_minx"),
        F.max(x).alias("_maxx"),
        F.min(y).alias("_miny"),
        F.max(y).alias("_maxy"),
    ]


def _sum_double(name: str) -> Column:
    """A sum as a number: 0 without points, and NULL when it overflowed."""
    return F.when(F.col("_n") > 0, F.col(name).cast("double")).otherwise(0.0)


def _defined() -> Column:
    return (
        (F.col("_n") >= 2)
        & (F.col("_minx") < F.col("_maxx"))
        & (F.col("_miny") < F.col("_maxy"))
    )


def _r() -> Column:
    raw = F.try_divide(F.col("_cov"), F.col("_sdx") * F.col("_sdy"))
    clipped = F.least(F.greatest(raw, F.lit(-1.0)), F.lit(1.0))
    return F.when(_defined(), clipped)


def correlation_stats(
    points: DataFrame,
    x: str = "requests",
    y: str = "total_bytes",
    by: list[str] | None = None,
    names: list[str] | None = None,
    undefined_as_nan: bool = False,
) -> DataFrame:
    """The eight statistics as one row (per group of ``by``), all doubles.

    ``names`` renames the eight columns (default n, sx, sx2, sy, sy2, sxy, r,
    r2). Undefined r and r2 are NULL, or NaN with ``undefined_as_nan``. With
    no points (and no grouping) n and the sums are 0.
    """
    by = list(by or [])
    names = names or ["n", "sx", "sx2", "sy", "sy2", "sxy", "r", "r2"]
    agg = points.groupBy(*by).agg(*_moment_aggs(F.col(x), F.col(y)))
    r = _r()
    if undefined_as_nan:
        r = F.coalesce(r, F.lit(float("nan")))
    agg = agg.withColumn("_r", r)
    values = [
        F.col("_n").cast("double"),
        _sum_double("_sx"),
        _sum_double("_sx2"),
        _sum_double("_sy"),
        _sum_double("_sy2"),
        _sum_double("_sxy"),
        F.col("_r"),
        F.col("_r") * F.col("_r"),
    ]
    return agg.select(*by, *[v.alias(n) for v, n in zip(values, names)])


def moment_sums(points: DataFrame, x: str = "requests", y: str = "total_bytes") -> DataFrame:
    """n and the five exact moment sums as one row of doubles."""
    stats = correlation_stats(points, x, y, names=STAT_LABELS)
    return stats.select(*STAT_LABELS[:6])


def unpivot_stats(stats: DataFrame) -> DataFrame:
    """The one-row statistics as eight ``pos, stat, value`` rows in report order.

    Input columns are the eight statistics under their labels (any case). A
    NULL statistic becomes NaN.
    """
    cols = {c.lower(): c for c in stats.columns}
    wide = stats.select(
        *[F.coalesce(F.col(cols[s.lower()]).cast("double"), F.lit(float("nan"))).alias(s)
          for s in STAT_LABELS]
    )
    long = wide.unpivot([], STAT_LABELS, "stat", "value")
    labels = F.array(*[F.lit(s) for s in STAT_LABELS])
    return long.select(
        F.array_position(labels, F.col("stat")).cast("int").alias("pos"), "stat", "value"
    )


def correlation_report(points: DataFrame, x: str = "requests", y: str = "total_bytes") -> DataFrame:
    """The eight-row report, ``pos, stat, value``; undefined r and r2 are NaN."""
    return unpivot_stats(correlation_stats(points, x, y, names=STAT_LABELS))


def regression(points: DataFrame, x: str = "requests", y: str = "total_bytes") -> DataFrame:
    """Least-squares line y = slope * x + intercept, with n and r2.

    slope and intercept are NULL with fewer than two points or constant x;
    r2 is NaN where r is undefined, as in the report.
    """
    agg = points.agg(*_moment_aggs(F.col(x), F.col(y)))
    fit = (F.col("_n") >= 2) & (F.col("_minx") < F.col("_maxx"))
    slope = F.when(fit, F.try_divide(F.col("_cov"), F.col("_varx")))
    return agg.select(
        F.col("_n").alias("n"),
        slope.alias("slope"),
        F.when(fit, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.coalesce(_r() * _r(), F.lit(float("nan"))).alias("r2"),
    )
