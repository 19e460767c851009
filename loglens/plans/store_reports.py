"""Read-only jobs over the exported log store of a data folder.

Each job takes ``(spark, data_dir)`` plus its own parameters and returns a
DataFrame. Jobs that only need parsed fields read only those cells, so the
raw lines, the bulk of the store, are skipped at the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import fold_case, path_segment
from loglens.operators import store as st
from loglens.operators import totals as tot
from loglens.operators.approx import (
    approx_distinct_by,
    approx_quantiles,
    sampled_correlation_report,
)
from loglens.operators.lines import event_day
from loglens.operators.ranks import rank_correlation as spearman
from loglens.operators.resampling import bootstrap_correlation as bootstrap
from loglens.operators.stats import (
    STAT_LABELS,
    correlation_report,
    correlation_stats as stats_row,
    moment_sums as sums_row,
    regression,
    unpivot_stats as unpivot,
)
from loglens.plans.data import store
from loglens.plans.store import correlate_store
from loglens.plans.workspace import materialize, new_workdir
from loglens.sources.cells import read_cells
from loglens.sources.tables import read_text_report, write_text_report

DEFAULT_AS_OF = dt.datetime(2031, 7, 22, 0, 0, 0)
_UTC = dt.timezone.utc
DEFAULT_RANGE_START_MS = int(dt.datetime(2031, 7, 8, tzinfo=_UTC).timestamp() * 1000)
DEFAULT_RANGE_END_MS = int(dt.datetime(2031, 7, 15, tzinfo=_UTC).timestamp() * 1000)
DEFAULT_EXCLUDED_HOSTS = ("gw-proxy.cachefarm.example",)


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cells(spark, *store(data_dir))


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return tot.host_totals(st.parsed_store_rows(_cells(spark, data_dir)))


def latest_cell_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every stored cell."""
    return st.latest_cell_versions(_cells(spark, data_dir))


def flatten_log_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store as flat keyed log rows."""
    return st.flatten_log_cells(_cells(spark, data_dir))


def scan_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored keys with parsed fields, without their raw lines."""
    return st.scan_parsed(_cells(spark, data_dir))


def store_raw_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored keys that hold only a raw line."""
    return st.store_raw_only(_cells(spark, data_dir))


def store_host_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored host: requests (keys) and total bytes."""
    return _totals(spark, data_dir)


def project_host_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``(row_key, host, bytes)`` per stored request; fails on a size beyond 64 bits."""
    return tot.project_host_bytes(st.parsed_store_rows(_cells(spark, data_dir)).select(
        "row_key", "host", "bytes"))


def moment_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """n and the five exact moment sums over the store's host points."""
    return sums_row(_totals(spark, data_dir))


def correlation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight statistics as one wide row; r and r2 NULL where undefined."""
    return stats_row(_totals(spark, data_dir))


def unpivot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics row as eight labeled report rows."""
    return unpivot(stats_row(_totals(spark, data_dir), names=STAT_LABELS))


def correlate_logs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The eight-row correlation report over the store, also written as a text file."""
    out = out or f"{new_workdir(spark, 'correlate_logs')}/report"
    return correlate_store(spark, store(data_dir), out)


def write_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes the store's report file and returns its lines: ``line_no, text``."""
    out = out or f"{new_workdir(spark, 'write_report')}/report"
    report = correlation_report(_totals(spark, data_dir))
    write_text_report(report, out)
    return read_text_report(spark, out)


def correlate_time_range(
    spark: SparkSession,
    data_dir: str,
    start_ms: int = DEFAULT_RANGE_START_MS,
    end_ms: int = DEFAULT_RANGE_END_MS,
) -> DataFrame:
    """The host correlation over requests with ``start_ms <= date_ms < end_ms``."""
    rows = st.parsed_store_rows(_cells(spark, data_dir), ("host", "date_ms", "bytes"))
    in_range = rows.where((F.col("date_ms") >= start_ms) & (F.col("date_ms") < end_ms))
    return correlation_report(tot.host_totals(in_range))


def correlate_without_hosts(
    spark: SparkSession, data_dir: str, excluded=DEFAULT_EXCLUDED_HOSTS
) -> DataFrame:
    """The host correlation after leaving out the listed hosts (exact, case-sensitive).

    The list is a literal ``IN`` filter applied to rows before the totals, so
    the left-out hosts never reach the shuffle.
    """
    rows = st.parsed_store_rows(_cells(spark, data_dir))
    excluded = list(excluded)
    if excluded:
        rows = rows.where(~F.col("host").isin(excluded))
    return correlation_report(tot.host_totals(rows))


def correlate_case_folded_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host correlation with host names compared without case."""
    rows = st.parsed_store_rows(_cells(spark, data_dir))
    return correlation_report(tot.host_totals(rows, host=fold_case("host")))


def rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman's rank correlation of requests with bytes, which a few huge hosts can't decide."""
    return spearman(materialize(spark, _totals(spark, data_dir), "rank_correlation"))


def bootstrap_correlation(spark: SparkSession, data_dir: str, replicates: int = 1000) -> DataFrame:
    """The host correlation with a 95% bootstrap interval around it."""
    return bootstrap(materialize(spark, _totals(spark, data_dir), "bootstrap_correlation"), replicates)


def host_bytes_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of a host's total bytes on its request count."""
    return regression(_totals(spark, data_dir))


def top_hosts_by_requests(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` hosts with most stored requests."""
    return tot.top_hosts(_totals(spark, data_dir), k)


def host_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored host's share of all requests and all bytes."""
    return tot.host_share(materialize(spark, _totals(spark, data_dir), "host_share"))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, bytes and distinct hosts per UTC hour of event time."""
    rows = st.parsed_store_rows(_cells(spark, data_dir), ("host", "date_ms", "bytes"))
    return tot.hourly_traffic(rows)


def hourly_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host request/byte correlation of each UTC hour of event time, one row per hour.

    Host points are counted per hour (one grouped aggregate on hour and host,
    combined map-side), then the eight statistics per hour in a second
    aggregate; a dominant proxy shows up as the hours where r jumps.
    """
    rows = st.parsed_store_rows(_cells(spark, data_dir), ("host", "date_ms", "bytes"))
    hourly = rows.withColumn("hour", tot.hour_of("date_ms"))
    points = tot.host_totals(hourly, by=["hour"])
    return stats_row(points, by=["hour"], names=STAT_LABELS, undefined_as_nan=True)


def path_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first path segment over the store: requests, bytes and distinct hosts.

    Shows which content drives the bytes; reads only the host, path and
    bytes cells.
    """
    rows = st.parsed_store_rows(_cells(spark, data_dir), ("host", "path", "bytes"))
    return tot.path_totals(rows)


def path_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host request/byte correlation within each first path segment, one row per segment.

    Host points are counted per segment (one grouped aggregate on segment and
    host, combined map-side), then the eight statistics per segment, NaN
    where r is undefined; shows which kind of content carries the relation.
    """
    rows = st.parsed_store_rows(_cells(spark, data_dir), ("host", "path", "bytes"))
    points = tot.host_totals(rows.withColumn("segment", path_segment("path")), by=["segment"])
    return stats_row(points, by=["segment"], names=STAT_LABELS, undefined_as_nan=True)


def store_as_of(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The store as it stood at ``as_of``: newest versions written by then, flattened."""
    return st.flatten_log_cells(st.as_of(_cells(spark, data_dir), as_of))


def correlate_as_of(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The host correlation over the store as it stood at ``as_of``."""
    cells = st.as_of(_cells(spark, data_dir), as_of)
    return correlation_report(tot.host_totals(st.parsed_store_rows(cells)))


def store_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose date cell was written more than once, with first and newest dates."""
    return st.version_history(_cells(spark, data_dir))


def store_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key that breaks a store rule, with the rule."""
    return st.integrity_violations(_cells(spark, data_dir))


def store_reparse_diff(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Stored keys whose fields differ from reading their raw line again."""
    return st.reparse_diff(st.flatten_log_cells(_cells(spark, data_dir)), tz)


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct hosts per UTC event day, plus a NULL-day row for all days."""
    rows = st.parsed_store_rows(_cells(spark, data_dir), ("host", "date_ms"))
    dated = rows.select(event_day("date_ms").alias("day"), "host")
    return approx_distinct_by(dated, "host", "day").select(
        "day", F.col("estimate").alias("hosts")
    )


def approx_host_bytes_quantiles(
    spark: SparkSession, data_dir: str, probs=(0.5, 0.9, 0.99, 0.999)
) -> DataFrame:
    """Approximate quantiles of total bytes per host, to see how skewed traffic is."""
    return approx_quantiles(_totals(spark, data_dir), "total_bytes", probs)


def heavy_hitter_hosts(spark: SparkSession, data_dir: str, phi: float = 0.01) -> DataFrame:
    """Hosts making at least ``phi`` of all stored requests."""
    totals = materialize(spark, _totals(spark, data_dir), "heavy_hitter_hosts")
    return tot.heavy_hitters(totals, phi)


def sampled_correlation(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 17
) -> DataFrame:
    """The host correlation estimated from a hash sample of hosts (``fraction`` of them)."""
    rows = st.parsed_store_rows(_cells(spark, data_dir))
    return sampled_correlation_report(rows, fraction, seed)
