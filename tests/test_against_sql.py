"""Each job against an independent DuckDB statement of its result, on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import math

import duckdb
import pyarrow as pa
import pytest

from loglens.operators.store import integrity_violations

from loglens.plans import delivery_reports as dr
from loglens.plans import delivery_sql as ds
from loglens.plans import loads as ld
from loglens.plans import store_reports as sr
from loglens.plans import store_sql as ss
from loglens.plans import visitor_reports as vr
from loglens.plans import visitor_sql as vs
from loglens.sources.cells import CELLS_SCHEMA
from loglens.streaming import jobs as streams

CASES = {
    "read_log_lines": (dr.read_log_lines, ds.READ_LOG_LINES_SQL),
    "union_inputs": (dr.union_inputs, ds.UNION_INPUTS_SQL),
    "with_row_key": (dr.with_row_key, ds.WITH_ROW_KEY_SQL),
    "dedup_lines": (dr.dedup_lines, ds.DEDUP_LINES_SQL),
    "parse_log_fields": (dr.parse_log_fields, ds.PARSE_LOG_FIELDS_SQL),
    "lenient_event_time": (dr.lenient_event_time, ds.LENIENT_EVENT_TIME_SQL),
    "build_log_rows": (dr.build_log_rows, ds.BUILD_LOG_ROWS_SQL),
    "raw_only_lines": (dr.raw_only_lines, ds.RAW_ONLY_LINES_SQL),
    "load_outcome_counts": (dr.load_outcome_counts, ds.LOAD_OUTCOME_COUNTS_SQL),
    "late_written_lines": (dr.late_written_lines, ds.LATE_WRITTEN_LINES_SQL),
    "host_totals_deliveries": (dr.host_totals_deliveries, ds.HOST_TOTALS_DELIVERIES_SQL),
    "daily_host_totals": (dr.daily_host_totals, ds.DAILY_HOST_TOTALS_SQL),
    "ingest_logs": (ld.ingest_logs, ds.INGEST_LOGS_SQL),
    "quarantine_bad_dates": (ld.quarantine_bad_dates, ds.QUARANTINE_BAD_DATES_SQL),
    "correlate_deliveries": (ld.correlate_deliveries, ds.CORRELATE_DELIVERIES_SQL),
    "host_totals_incremental": (ld.host_totals_incremental, ds.HOST_TOTALS_DELIVERIES_SQL),
    "ingest_stream": (streams.ingest_stream_job, ds.INGEST_LOGS_SQL),
    "correlate_stream": (streams.correlate_stream_job, ds.CORRELATE_DELIVERIES_SQL),
    "load_counts_stream": (streams.load_counts_stream_job, ds.LOAD_COUNTS_BY_POSITION_SQL),
    "merge_into_store": (ld.merge_into_store, ds.MERGE_INTO_STORE_SQL),
    "merge_store_stream": (streams.merge_store_stream_job, ds.MERGE_INTO_STORE_SQL),
    "merge_and_correlate": (ld.merge_and_correlate, ds.MERGE_AND_CORRELATE_SQL),
    "delivery_overlap": (dr.delivery_overlap, ds.DELIVERY_OVERLAP_SQL),
    "duplicate_input_rows": (dr.duplicate_input_rows, ds.DUPLICATE_INPUT_ROWS_SQL),
    "store_reparse_diff": (sr.store_reparse_diff, ds.STORE_REPARSE_DIFF_SQL),
    "dedup_lines_stream": (streams.dedup_lines_stream_job, ds.WITH_ROW_KEY_SQL),
    "host_totals_stream": (streams.host_totals_stream_job, ds.HOST_TOTALS_DELIVERIES_SQL),
    "daily_host_totals_stream": (streams.daily_host_totals_stream_job, ds.DAILY_HOST_TOTALS_SQL),
    "quarantine_stream": (streams.quarantine_stream_job, ds.QUARANTINE_BAD_DATES_SQL),
    "skip_bad_dates": (ld.skip_bad_dates, ds.INGEST_LOGS_SQL),
    "unpivot_stats": (sr.unpivot_stats, ss.STORE_CORRELATION_REPORT_SQL),
    "flatten_log_cells": (sr.flatten_log_cells, ss.FLATTEN_LOG_CELLS_SQL),
    "latest_cell_versions": (sr.latest_cell_versions, ss.LATEST_CELL_VERSIONS_SQL),
    "scan_parsed": (sr.scan_parsed, ss.SCAN_PARSED_SQL),
    "store_raw_only": (sr.store_raw_only, ss.STORE_RAW_ONLY_SQL),
    "store_host_totals": (sr.store_host_totals, ss.STORE_HOST_TOTALS_SQL),
    "project_host_bytes": (sr.project_host_bytes, ss.PROJECT_HOST_BYTES_SQL),
    "moment_sums": (sr.moment_sums, ss.STORE_MOMENT_SUMS_SQL),
    "correlation_stats": (sr.correlation_stats, ss.STORE_CORRELATION_STATS_SQL),
    "correlate_logs": (sr.correlate_logs, ss.STORE_CORRELATION_REPORT_SQL),
    "correlate_time_range": (sr.correlate_time_range, ss.CORRELATE_FIRST_JULY_WEEK_SQL),
    "correlate_without_hosts": (sr.correlate_without_hosts, ss.CORRELATE_WITHOUT_PROXY_SQL),
    "correlate_case_folded_hosts": (sr.correlate_case_folded_hosts, ss.CORRELATE_CASE_FOLDED_SQL),
    "top_hosts_by_requests": (sr.top_hosts_by_requests, ss.TOP_HOSTS_BY_REQUESTS_SQL),
    "host_share": (sr.host_share, ss.HOST_SHARE_SQL),
    "hourly_traffic": (sr.hourly_traffic, ss.HOURLY_TRAFFIC_SQL),
    "store_as_of": (sr.store_as_of, ss.STORE_AS_OF_JULY_22_SQL),
    "correlate_as_of": (sr.correlate_as_of, ss.CORRELATE_AS_OF_JULY_22_SQL),
    "store_version_history": (sr.store_version_history, ss.STORE_VERSION_HISTORY_SQL),
    "host_bytes_regression": (sr.host_bytes_regression, ss.HOST_BYTES_REGRESSION_SQL),
    "hourly_correlation": (sr.hourly_correlation, ss.HOURLY_CORRELATION_SQL),
    "path_totals": (sr.path_totals, ss.PATH_TOTALS_SQL),
    "path_correlation": (sr.path_correlation, ss.PATH_CORRELATION_SQL),
    "status_breakdown": (dr.status_breakdown, ds.STATUS_BREAKDOWN_SQL),
    "status_correlation": (dr.status_correlation, ds.STATUS_CORRELATION_SQL),
    "heavy_hitter_hosts": (sr.heavy_hitter_hosts, ss.HEAVY_HITTER_HOSTS_SQL),
    "store_integrity_check": (sr.store_integrity_check, ss.STORE_INTEGRITY_SQL),
    "daily_correlation": (dr.daily_correlation, ds.DAILY_CORRELATION_SQL),
    "upsert_deliveries": (ld.upsert_deliveries, ds.UPSERT_DELIVERIES_SQL),
    "rezone_reload": (ld.rezone_reload, ds.REZONE_RELOAD_SQL),
    "backfill_by_day": (ld.backfill_by_day, ds.BACKFILL_BY_DAY_SQL),
    "host_sessions": (vr.host_sessions, vs.HOST_SESSIONS_SQL),
    "host_sessions_stream": (streams.host_sessions_stream_job, vs.HOST_SESSIONS_OF_DELIVERIES_SQL),
    "page_transitions": (vr.page_transitions, vs.PAGE_TRANSITIONS_SQL),
    "returning_hosts": (vr.returning_hosts, vs.RETURNING_HOSTS_SQL),
    "retries_after_errors": (vr.retries_after_errors, vs.RETRIES_AFTER_ERRORS_SQL),
    "rank_correlation": (sr.rank_correlation, ss.RANK_CORRELATION_SQL),
    "erase_hosts": (ld.erase_hosts, ss.ERASE_PROXY_SQL),
    "unmatched_line_causes": (dr.unmatched_line_causes, ds.UNMATCHED_LINE_CAUSES_SQL),
    "raw_line_templates": (dr.raw_line_templates, ds.RAW_LINE_TEMPLATES_SQL),
    "reparse_store_dates": (ld.reparse_store_dates, ds.REPARSE_STORE_DATES_SQL),
}


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return int(v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for name in ("access_lines", "late_lines", "log_cells", "events"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{sf001}/{name}.parquet'")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, duck, name):
    job, sql = CASES[name]
    assert _rows(job(spark, sf001).collect()) == _rows(duck.sql(sql).fetchall())


ODD_CASES = [
    "ingest_logs", "rezone_reload", "backfill_by_day", "daily_correlation", "dedup_lines", "load_outcome_counts", "raw_only_lines", "quarantine_bad_dates",
    "flatten_log_cells", "store_host_totals", "correlate_logs", "correlate_deliveries",
    "store_version_history", "merge_into_store", "status_breakdown", "path_totals",
    "status_correlation", "path_correlation", "host_sessions", "page_transitions", "host_sessions_stream",
    "returning_hosts", "retries_after_errors", "rank_correlation", "erase_hosts",
    "unmatched_line_causes", "raw_line_templates",
]


@pytest.fixture(scope="module")
def odd_duck(data_root):
    con = duckdb.connect()
    for name in ("access_lines", "late_lines", "log_cells", "events"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{data_root / 'odd'}/{name}.parquet'")
    yield con
    con.close()


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_sql_on_odd_rows(spark, data_root, odd_duck, name):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    job, sql = CASES[name]
    got = job(spark, str(data_root / "odd")).collect()
    assert _rows(got) == _rows(odd_duck.sql(sql).fetchall())


def test_integrity_sql_on_broken_store(spark):
    """Spark rules and the SQL statement agree on a store that breaks every rule."""
    def key(text):
        return hashlib.md5(text.encode()).digest()

    # Made-up cells: one clean key and keys breaking each rule.
    line = 'b.example - - [02/Jul/2031:00:00:00 +0000] "GET /x HTTP/1.0" 200 5'
    t1, t2 = dt.datetime(2031, 7, 10), dt.datetime(2031, 7, 20)
    rows = [
        (key(line), "raw", "line", t1, line.encode()),
        (key(line), "struct", "host", t1, b"b.example"),
        (key(line), "struct", "date", t1, b"12x"),
        (key(line), "struct", "date", t2, b"-17"),  # the newest version is clean
        (key(line), "struct", "path", t1, b"/x"),
        (key(line), "struct", "bytes", t1, b"5"),
        (key(line), "struct", "bytes", t1, b"5"),  # an exact copy is no violation
        (key("gone"), "struct", "host", t1, b"h"),
        (key("a"), "raw", "line", t1, b"not a"),
        (key("a"), "struct", "date", t1, b"1.5"),
        (key("a"), "struct", "bytes", t1, b"-5"),
        (key("a"), "meta", "note", t1, b"?"),
    ]
    got = integrity_violations(spark.createDataFrame(rows, CELLS_SCHEMA)).collect()
    con = duckdb.connect()
    cols = list(zip(*rows))
    con.register("log_cells", pa.table({
        "row_key": pa.array(cols[0], pa.binary()), "family": cols[1], "qualifier": cols[2],
        "ts": pa.array(cols[3], pa.timestamp("us")), "value": pa.array(cols[4], pa.binary()),
    }))
    expected = con.sql(ss.STORE_INTEGRITY_SQL).fetchall()
    assert _rows(got) == _rows(expected)
    assert {r.rule for r in got} == {
        "no_line", "partial_struct", "bad_key", "bad_date", "bad_bytes", "unknown_cell"}
