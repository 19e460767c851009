"""Jobs with no single SQL statement, checked against brute-force computations.

Base relations come from the DuckDB statements; the checks themselves are
plain Python over them: per-group statistics, exact distinct counts, rank
bounds, round trips and set arithmetic.
"""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from loglens.operators.approx import sample_hosts
from loglens.operators.stats import correlation_report
from loglens.operators.store import flatten_log_cells, parsed_store_rows
from loglens.operators.totals import host_totals
from loglens.plans import delivery_reports as dr
from loglens.plans import delivery_sql as ds
from loglens.plans import ingest as ing
from loglens.plans import loads as ld
from loglens.plans import store_reports as sr
from loglens.plans import store_sql as ss
from loglens.sources.cells import read_cells
from loglens.sources.lines import read_log_lines


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for name in ("access_lines", "late_lines", "log_cells"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{sf001}/{name}.parquet'")
    yield con
    con.close()


def pearson(points):
    x = np.array([p[0] for p in points], dtype=float)
    y = np.array([p[1] for p in points], dtype=float)
    if len(x) < 2 or x.min() == x.max() or y.min() == y.max():
        return float("nan")
    return float(np.corrcoef(x, y)[0, 1])


def same(a, b, tol=1e-9):
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= tol * max(1.0, abs(b))


def test_daily_correlation(spark, sf001, duck):
    points = defaultdict(list)
    for day, _, requests, total in duck.sql(ds.DAILY_HOST_TOTALS_SQL).fetchall():
        points[day].append((requests, total))
    got = {r.day: r for r in dr.daily_correlation(spark, sf001).collect()}
    assert set(got) == set(points)
    for day, pts in points.items():
        row = got[day]
        assert row.n == len(pts)
        assert row.Sx == sum(p[0] for p in pts)
        assert row.Sxy == float(sum(p[0] * p[1] for p in pts))
        assert same(row.r, pearson(pts))


def test_hourly_correlation(spark, sf001, duck):
    rows = duck.sql(
        "WITH " + ss.STORE_ROWS_CTE + " SELECT date_ms // 3600000, host, bytes FROM store_rows "
        "WHERE host IS NOT NULL"
    ).fetchall()
    per = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for hour, host, size in rows:
        per[hour][host][0] += 1
        per[hour][host][1] += size
    result = sr.hourly_correlation(spark, sf001).collect()
    assert len(result) == len(per)
    import datetime as dt

    for r in result:
        hour = int((r.hour - dt.datetime(1970, 1, 1)).total_seconds()) // 3600
        pts = [tuple(v) for v in per[hour].values()]
        assert r.n == len(pts) and same(r.r, pearson(pts))


def test_regression_matches_least_squares(spark, sf001, duck):
    pts = [(r[1], r[2]) for r in duck.sql(ss.STORE_HOST_TOTALS_SQL).fetchall()]
    slope, intercept = np.polyfit([p[0] for p in pts], [p[1] for p in pts], 1)
    row = sr.host_bytes_regression(spark, sf001).first()
    assert row.n == len(pts)
    assert same(row.slope, float(slope), 1e-7) and same(row.intercept, float(intercept), 1e-6)
    assert same(row.r2, pearson(pts) ** 2, 1e-9)


def test_distinct_estimates_within_five_percent(spark, sf001, duck):
    exact = dict(duck.sql(
        "SELECT 'access_lines', count(DISTINCT line) FROM access_lines UNION ALL "
        "SELECT 'late_lines', count(DISTINCT line) FROM late_lines UNION ALL "
        "SELECT 'both', count(DISTINCT line) FROM (SELECT line FROM access_lines "
        "UNION ALL SELECT line FROM late_lines)"
    ).fetchall())
    for row in dr.approx_distinct_lines(spark, sf001).collect():
        # BOM removal can merge a line with its unmarked copy, so allow for it.
        assert abs(row.lines - exact[row.delivery]) <= 0.05 * exact[row.delivery]
    hosts = defaultdict(set)
    for day, host in duck.sql(
        "WITH " + ss.STORE_ROWS_CTE + " SELECT CAST(make_timestamp(date_ms * 1000) AS DATE), host "
        "FROM store_rows WHERE host IS NOT NULL"
    ).fetchall():
        hosts[day].add(host)
        hosts[None].add(host)
    for row in sr.approx_distinct_hosts(spark, sf001).collect():
        want = len(hosts[row.day])
        if want < 100:
            assert row.hosts == want
        else:
            assert abs(row.hosts - want) <= 0.05 * want


def test_quantiles_within_rank_bound(spark, sf001, duck):
    values = sorted(r[2] for r in duck.sql(ss.STORE_HOST_TOTALS_SQL).fetchall())
    n = len(values)
    for row in sr.approx_host_bytes_quantiles(spark, sf001).collect():
        assert row.total_bytes in values
        below = sum(v < row.total_bytes for v in values)
        at_most = sum(v <= row.total_bytes for v in values)
        target = row.p * n
        assert below - 0.01 * n <= target <= at_most + 0.01 * n


def test_heavy_hitters_exact_set(spark, sf001, duck):
    totals = {r[0]: r[1] for r in duck.sql(ss.STORE_HOST_TOTALS_SQL).fetchall()}
    n = sum(totals.values())
    got = {r.host: r.est_requests for r in sr.heavy_hitter_hosts(spark, sf001).collect()}
    assert {h for h, c in totals.items() if c >= 0.01 * n} <= set(got)
    assert all(totals[h] >= 0.009 * n and abs(c - totals[h]) <= 0.001 * n for h, c in got.items())


def test_sampled_correlation_is_report_over_sampled_hosts(spark, sf001):
    cells = read_cells(spark, f"{sf001}/log_cells.parquet")
    totals = host_totals(parsed_store_rows(cells))
    kept = {r.host for r in sample_hosts(totals, 0.1).collect()}
    pts = [(r.requests, r.total_bytes) for r in totals.collect() if r.host in kept]
    report = {r.stat: r.value for r in sr.sampled_correlation(spark, sf001).collect()}
    assert report["n"] == len(pts) and 0 < len(pts) < totals.count()
    assert same(report["r"], pearson(pts))
    full = {r.stat: r.value for r in correlation_report(totals).collect()}
    assert full["n"] > report["n"]


def test_cells_round_trip(spark, sf001, workdir):
    lines = read_log_lines(spark, f"{sf001}/access_lines.parquet", f"{sf001}/late_lines.parquet")
    rows, _ = ing.load_rows(lines)
    from loglens.plans.store import write_rows_as_cells

    write_rows_as_cells(rows, f"{workdir}/cells")
    cells = spark.read.parquet(f"{workdir}/cells")
    assert cells.select("ts").distinct().count() == 1
    back = sorted(tuple(r) for r in flatten_log_cells(cells).collect())
    assert back == sorted(tuple(r) for r in rows.collect())


def _with_deliveries(duck, access: str, late: str, sql: str):
    duck.sql(f"CREATE OR REPLACE TEMP VIEW access_lines AS {access}")
    duck.sql(f"CREATE OR REPLACE TEMP VIEW late_lines AS {late}")
    try:
        return duck.sql(sql).fetchall()
    finally:
        duck.sql("DROP VIEW access_lines")
        duck.sql("DROP VIEW late_lines")


def test_upsert_counts_by_set_arithmetic(spark, sf001, duck):
    empty = f"SELECT * FROM '{sf001}/late_lines.parquet' WHERE false"
    access = f"SELECT * FROM '{sf001}/access_lines.parquet'"
    late = f"SELECT * FROM '{sf001}/late_lines.parquet'"
    first = {r[0] for r in _with_deliveries(duck, access, empty, ds.INGEST_LOGS_SQL)}
    second = {r[0] for r in _with_deliveries(duck, late, empty, ds.INGEST_LOGS_SQL)}
    got = sorted(tuple(r) for r in ld.upsert_deliveries(spark, sf001).collect())
    union = len(first | second)
    assert got == [(1, len(first), len(first)), (2, union - len(first), union), (3, 0, union)]


def test_rezone_takes_late_delivery_in_new_york_time(spark, sf001, duck):
    empty = f"SELECT * FROM '{sf001}/late_lines.parquet' WHERE false"
    access = f"SELECT * FROM '{sf001}/access_lines.parquet'"
    late = f"SELECT * FROM '{sf001}/late_lines.parquet'"
    v1 = {r[0]: r[3] for r in _with_deliveries(duck, access, empty, ds.INGEST_LOGS_SQL)}
    v2 = {r[0]: r[3] for r in _with_deliveries(duck, late, empty, ds.INGEST_LOGS_SQL)}
    got = {r.row_key: r.date_ms for r in ld.rezone_reload(spark, sf001).collect()}
    assert set(got) == set(v1) | set(v2)
    for key, utc in v2.items():
        if utc is not None:
            assert got[key] == utc + 4 * 3600 * 1000  # July clock times are EDT
    for key in set(v1) - set(v2):
        assert got[key] == v1[key]


def test_backfill_adds_each_line_on_its_first_day(spark, sf001, duck):
    kept = {r[1] for r in duck.sql(ds.INGEST_LOGS_SQL).fetchall()}
    first_day = {}
    for source, line in duck.sql(
        "SELECT source, CASE WHEN \"offset\" = 0 AND starts_with(line, chr(65279)) "
        "THEN substr(line, 2) ELSE line END FROM access_lines UNION ALL "
        "SELECT source, CASE WHEN \"offset\" = 0 AND starts_with(line, chr(65279)) "
        "THEN substr(line, 2) ELSE line END FROM late_lines"
    ).fetchall():
        day = source[-10:]
        if line in kept and (line not in first_day or day < first_day[line]):
            first_day[line] = day
    want = defaultdict(int)
    for day in first_day.values():
        want[day] += 1
    got = {str(r.day): r.added for r in ld.backfill_by_day(spark, sf001).collect()}
    assert got == dict(want)


def test_clean_store_breaks_no_rule(spark, sf001):
    assert sr.store_integrity_check(spark, sf001).count() == 0


def test_report_file_matches_report(spark, sf001, duck):
    want = {r[1]: r[2] for r in duck.sql(ss.STORE_CORRELATION_REPORT_SQL).fetchall()}
    lines = sorted(sr.write_report(spark, sf001).collect())
    assert [r.line_no for r in lines] == list(range(1, 9))
    def significant(text: str) -> str:
        mantissa = text.upper().split("E")[0]
        return mantissa.replace("-", "").replace(".", "").strip("0")

    for r in lines:
        stat, text = r.text.split("\t")
        if math.isnan(want[stat]):
            assert text == "NaN"
            continue
        assert float(text) == pytest.approx(want[stat], rel=1e-12)
        assert significant(text) == significant(repr(float(text)))
