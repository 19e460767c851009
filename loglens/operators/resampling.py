"""How far a correlation can be trusted: bootstrap intervals from mergeable sums.

In each replicate every point is drawn as often as a Poisson number with mean one says,
which is how often it turns up among n draws with replacement. The number comes from a
hash of point and replicate, so no task needs to know the others' draws, and a repeated
task draws the same. A replicate is a handful of sums, combined map-side.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.stats import correlation_stats

#: Draws above this many have a probability below 1e-16.
_MOST_DRAWS = 17


def draws(*key: Column | str) -> Column:
    """A Poisson number with mean one that the key alone determines."""
    uniform = F.shiftrightunsigned(F.xxhash64(*key), 11) * F.lit(2.0**-53)
    total, at_most = F.lit(0), 0.0
    for k in range(_MOST_DRAWS):
        at_most += math.exp(-1) / math.factorial(k)
        total = total + (uniform >= at_most).cast("int")
    return total


def bootstrap_correlation(
    points: DataFrame,
    replicates: int = 1000,
    seed: int = 17,
    key: str = "host",
    x: str = "requests",
    y: str = "total_bytes",
) -> DataFrame:
    """A 95% bootstrap interval around r as one row: ``n, r, low, high``.

    ``points`` have distinct keys and should be a written table. Replicates whose r is
    undefined are left out; where r itself is undefined, all three values are NaN.
    """
    whole = correlation_stats(points, x, y, undefined_as_nan=True).first()
    scale = points.agg(F.avg(x), F.avg(y), F.stddev_pop(x), F.stddev_pop(y)).first()
    mean_x, mean_y, sd_x, sd_y = (float(v or 0) for v in scale)
    # Sums of centred values keep their digits, however large the totals are.
    drawn = (
        points.select(
            key, x, y,
            ((F.col(x) - mean_x) / (sd_x or 1.0)).alias("dx"),
            ((F.col(y) - mean_y) / (sd_y or 1.0)).alias("dy"),
            F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate"),
        )
        .withColumn("w", draws(key, "replicate", F.lit(seed)))
        .where("w > 0")
    )
    sums = drawn.groupBy("replicate").agg(
        F.sum("w").alias("n"),
        F.sum(F.expr("w * dx")).alias("sx"),
        F.sum(F.expr("w * dy")).alias("sy"),
        F.sum(F.expr("w * dx * dx")).alias("sxx"),
        F.sum(F.expr("w * dy * dy")).alias("syy"),
        F.sum(F.expr("w * dx * dy")).alias("sxy"),
        (F.min(x) < F.max(x)).alias("x_varies"),
        (F.min(y) < F.max(y)).alias("y_varies"),
    )
    r = F.expr("(n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy))")
    defined = sums.where("x_varies AND y_varies AND n * sxx > sx * sx AND n * syy > sy * sy")
    low_high = defined.select(F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)).alias("r")).agg(
        F.percentile("r", F.lit(0.025)).alias("low"), F.percentile("r", F.lit(0.975)).alias("high")
    )
    # Without a point whose draws vary, no replicate has an r.
    return low_high.select(
        F.lit(int(whole["n"])).cast("bigint").alias("n"),
        F.lit(whole["r"]).alias("r"),
        *[F.coalesce(F.col(end), F.lit(float("nan"))).alias(end) for end in ("low", "high")],
    )
