"""Whether hosts ask again for what a server error denied them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import STATUS_PATTERN, row_key
from loglens.operators.lines import PARSED, event_day, parse_lines

_TARGET = ["host", "path"]


def retries_after_errors(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Each server error with the same host's next request for the same path.

    Columns ``row_key, host, path, error_ms, retry_ms, recovered``, one row per distinct
    line with a status of 5xx. ``retry_ms`` is the first later time at which the host
    asked for the path again, NULL if it never did; ``recovered`` says whether any
    request at that time was no error.

    Requests are first reduced to one row per host, path and time, told apart by the digest
    of host and path. The next time is looked up within a day, and for a day's last time
    among the first times of later days, so a host that asks for one path all year is not
    put in order at once. Only errors are joined with what was found for them.
    """
    parsed = parse_lines(lines.select("line"), tz).where(F.col("outcome") == PARSED)
    status = F.regexp_extract("line", STATUS_PATTERN, 1)
    requests = parsed.select(
        row_key("line").alias("row_key"),
        *_TARGET,
        # Neither a host nor a path holds a space.
        F.unhex(F.md5(F.concat_ws(" ", *_TARGET))).alias("target"),
        "date_ms",
        status.rlike(r"^5\d\d\z").alias("is_error"),
    )
    times = requests.groupBy("target", "date_ms").agg(
        F.bool_or(~F.col("is_error")).alias("served"), F.bool_or("is_error").alias("failed")
    )
    times = times.withColumn("day", event_day("date_ms"))
    time = F.struct("date_ms", "served")
    in_day = Window.partitionBy("target", "day").orderBy("date_ms")
    following = times.select(
        "target",
        "date_ms",
        "served",
        "failed",
        F.when(F.col("failed"), F.lead(time).over(in_day)).alias("next"),
        F.lag("date_ms").over(in_day).isNull().alias("opens_day"),
    )
    # Errors with a retry on their own day each stand alone here, not in their target's order.
    alone = F.when(~F.col("opens_day") & F.col("next").isNotNull(), F.col("date_ms"))
    over_days = Window.partitionBy("target", "alone").orderBy("date_ms")
    ends = following.where("opens_day OR failed").withColumn("alone", alone)
    found = ends.select(
        "target", "date_ms", "failed", F.coalesce("next", F.lead(time).over(over_days)).alias("next")
    ).where("failed")
    errors = requests.where("is_error").drop("is_error").distinct()
    return errors.join(found, ["target", "date_ms"]).select(
        "row_key",
        *_TARGET,
        F.col("date_ms").alias("error_ms"),
        F.col("next.date_ms").alias("retry_ms"),
        F.col("next.served").alias("recovered"),
    )
