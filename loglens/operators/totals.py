"""Per-host (and per-day, per-hour) request and byte totals.

Totals are plain grouped aggregates: Spark combines them map-side before the
shuffle, so a host that makes a large share of all requests (a caching proxy)
reaches the reducers as one partial row per map task, not as a hot key.
Byte sums run in 38-digit decimals and are checked against the 64-bit range
explicitly, so overflow fails the job whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import MILLIS_PER_DAY, path_segment
from loglens.operators.lines import event_day

LONG_MAX = 2**63 - 1


def checked_bytes(bytes_col: Column | str = "bytes") -> Column:
    """The size of a parsed row; fails the job when it is NULL (beyond 64 bits)."""
    bytes_col = F.col(bytes_col) if isinstance(bytes_col, str) else bytes_col
    return F.coalesce(
        bytes_col,
        F.raise_error(F.lit("a parsed log row has no 64-bit size (size above 2^63-1)")),
    )


def checked_byte_sum(bytes_col: Column | str = "bytes") -> Column:
    """Exact sum of sizes as BIGINT; fails the job when it exceeds 2^63-1."""
    total = F.sum(checked_bytes(bytes_col).cast("decimal(38,0)"))
    return F.when(
        total > F.lit(LONG_MAX).cast("decimal(38,0)"),
        F.raise_error(F.lit("a byte total exceeds 2^63-1")),
    ).otherwise(total).cast("bigint")


def project_host_bytes(rows: DataFrame) -> DataFrame:
    """Parsed rows as ``row_key, host, bytes``; fails on a size beyond 64 bits."""
    parsed = rows.where(F.col("host").isNotNull())
    return parsed.select("row_key", "host", checked_bytes().alias("bytes"))


def host_totals(rows: DataFrame, by: list[str] | None = None, host: Column | None = None) -> DataFrame:
    """Per host (and optional extra keys): ``requests`` (rows) and ``total_bytes``.

    Only parsed rows (host not NULL) count; zero-byte responses and any status
    count. ``host`` may be an expression, e.g. a case-folded host name.
    """
    by = list(by or [])
    host = F.col("host") if host is None else host
    parsed = rows.where(F.col("host").isNotNull()).select(
        *by, host.alias("host"), "bytes"
    )
    return parsed.groupBy(*by, "host").agg(
        F.count(F.lit(1)).alias("requests"), checked_byte_sum().alias("total_bytes")
    )


def daily_host_totals(rows: DataFrame) -> DataFrame:
    """Per UTC event day and host: ``day, host, requests, total_bytes``."""
    dated = rows.where(F.col("host").isNotNull()).withColumn("day", event_day("date_ms"))
    return host_totals(dated, by=["day"]).select("day", "host", "requests", "total_bytes")


def hour_of(date_ms: Column | str = "date_ms") -> Column:
    """The instant truncated to its UTC hour, as a zone-free timestamp."""
    date_ms = F.col(date_ms) if isinstance(date_ms, str) else date_ms
    hours_into_day = F.floor(F.pmod(date_ms, F.lit(MILLIS_PER_DAY)) / 3_600_000).cast("int")
    midnight = event_day(date_ms).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), hours_into_day)


def hourly_traffic(rows: DataFrame) -> DataFrame:
    """Per UTC hour: ``hour, requests, total_bytes, hosts`` (distinct, case-sensitive)."""
    parsed = rows.where(F.col("host").isNotNull()).select(
        hour_of("date_ms").alias("hour"), "host", "bytes"
    )
    return parsed.groupBy("hour").agg(
        F.count(F.lit(1)).alias("requests"),
        checked_byte_sum().alias("total_bytes"),
        F.count_distinct("host").alias("hosts"),
    )


def status_totals(rows: DataFrame) -> DataFrame:
    """Per host and status class: ``host, status_class, requests, total_bytes``.

    ``rows`` are parsed requests with their ``status_class``. One grouped
    aggregate, combined map-side, so a host or class holding most rows is no hot
    key.
    """
    totals = host_totals(rows, by=["status_class"])
    return totals.select("host", "status_class", "requests", "total_bytes")


def path_totals(rows: DataFrame) -> DataFrame:
    """Per first path segment: ``segment, requests, total_bytes, hosts`` (distinct hosts).

    The distinct host count is planned as a grouped aggregate on segment and
    host first, combined map-side, then counted per segment.
    """
    parsed = rows.where(F.col("host").isNotNull()).select(
        path_segment("path").alias("segment"), "host", "bytes"
    )
    return parsed.groupBy("segment").agg(
        F.count(F.lit(1)).alias("requests"),
        checked_byte_sum().alias("total_bytes"),
        F.count_distinct("host").alias("hosts"),
    )


def host_share(totals: DataFrame) -> DataFrame:
    """Each host's share of all requests and of all bytes.

    ``totals`` should be materialized (a written table or a checkpoint): the
    grand totals are read from it as one small aggregate, then applied as
    literals, so the store is not scanned again and no row moves to a single
    partition. ``byte_share`` is NULL when no bytes were sent at all.
    """
    bytes_ = F.col("total_bytes").cast("decimal(38,0)")  # all hosts together may exceed 64 bits
    grand = totals.agg(F.sum("requests").alias("r"), F.sum(bytes_).alias("b")).first()
    all_requests = float(grand["r"] or 0)
    all_bytes = float(grand["b"] or 0)
    byte_share = F.col("total_bytes") / F.lit(all_bytes) if all_bytes else F.lit(None)
    return totals.select(
        "host",
        "requests",
        "total_bytes",
        (F.col("requests") / F.lit(all_requests or float("nan"))).alias("request_share"),
        byte_share.cast("double").alias("byte_share"),
    )


def top_hosts(totals: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` hosts with most requests: ``rank, host, requests, total_bytes``.

    Ties go to more bytes, then to the host name in code-point order. Planned
    as a per-partition top-k followed by one merge of at most ``k`` rows per
    partition; the rank is numbered over those ``k`` rows only.
    """
    order = [F.col("requests").desc(), F.col("total_bytes").desc(), F.col("host").asc()]
    best = totals.orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "host", "requests", "total_bytes")


def heavy_hitters(totals: DataFrame, phi: float = 0.01) -> DataFrame:
    """Hosts with at least ``phi`` of all requests: ``host, est_requests``.

    Counts come from the grouped totals, which Spark combines map-side, so the
    pass over the rows is a single one and the counts are exact (well within
    any error allowance). ``totals`` should be materialized; the threshold is
    one small aggregate over it, applied as a literal.
    """
    all_requests = totals.agg(F.sum("requests")).first()[0] or 0
    return totals.where(F.col("requests") >= F.lit(phi * all_requests)).select(
        "host", F.col("requests").alias("est_requests")
    )
