"""Cell-store reads: newest versions, time travel, integrity rules and repairs."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from loglens.operators import store as st
from loglens.operators.totals import host_totals
from loglens.plans import store as stp
from loglens.plans.ingest import load_rows
from loglens.sources.cells import CELLS_SCHEMA, read_cells

# Made-up stored lines and hosts for the test.
LINE_A = 'a.example - - [01/Jul/2031:00:00:00 +0000] "GET / HTTP/1.0" 200 0010'
LINE_B = 'b.example - - [02/Jul/2031:00:00:00 +0000] "GET /x HTTP/1.0" 200 5'
RAW = 'c.example - u1 [02/Jul/2031:00:00:00 +0000] "GET /x HTTP/1.0" 200 5'
T1, T2, T3 = dt.datetime(2031, 7, 10), dt.datetime(2031, 7, 20), dt.datetime(2031, 7, 25)


def key(line: str) -> bytes:
    return hashlib.md5(line.encode("utf-8")).digest()


def cells_for(line: str, host: str, date_ms: int, path: str, size: str, ts: dt.datetime):
    k = key(line)
    return [
        (k, "raw", "line", ts, line.encode()),
        (k, "struct", "host", ts, host.encode()),
        (k, "struct", "date", ts, str(date_ms).encode()),
        (k, "struct", "path", ts, path.encode()),
        (k, "struct", "bytes", ts, size.encode()),
    ]


def make_store(spark, path: str):
    rows = (
        cells_for(LINE_A, "a.example", 1940630400000, "/", "0010", T1)
        # A reload four hours later, exported twice, then the raw-only key.
        + [(key(LINE_A), "struct", "date", T2, b"1940644800000")] * 2
        + cells_for(LINE_B, "b.example", 1940716800000, "/x", "5", T3)
        + [(key(RAW), "raw", "line", T1, RAW.encode())]
    )
    spark.createDataFrame(rows, CELLS_SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def test_flatten_takes_newest_versions(spark, workdir):
    cells = make_store(spark, f"{workdir}/cells")
    rows = {r.line: r for r in st.flatten_log_cells(cells).collect()}
    assert len(rows) == 3
    assert rows[LINE_A].date_ms == 1940644800000
    assert rows[LINE_A].bytes == 10
    assert rows[LINE_A].row_key == hashlib.md5(LINE_A.encode()).hexdigest()
    assert rows[RAW].host is None and rows[RAW].date_ms is None


def test_as_of_sees_earlier_values(spark, workdir):
    cells = make_store(spark, f"{workdir}/cells")
    rows = {r.line: r for r in st.flatten_log_cells(st.as_of(cells, dt.datetime(2031, 7, 15))).collect()}
    assert LINE_B not in rows
    assert rows[LINE_A].date_ms == 1940630400000


def test_latest_versions_collapse_exported_repeats(spark, workdir):
    cells = make_store(spark, f"{workdir}/cells")
    latest = st.latest_cell_versions(cells).collect()
    assert len(latest) == 11
    date_a = [r for r in latest if r.qualifier == "date" and r.row_key == key(LINE_A).hex()]
    assert date_a[0].ts == T2 and bytes(date_a[0].value) == b"1940644800000"


def test_version_history(spark, workdir):
    cells = make_store(spark, f"{workdir}/cells")
    rows = st.version_history(cells).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.versions, r.first_ts, r.last_ts) == (2, T1, T2)
    assert r.shift_ms == 4 * 3600 * 1000


def test_raw_only_and_parsed_scans(spark, workdir):
    cells = make_store(spark, f"{workdir}/cells")
    assert [r.line for r in st.store_raw_only(cells).collect()] == [RAW]
    assert sorted(r.host for r in st.scan_parsed(cells).collect()) == ["a.example", "b.example"]


def test_parsed_scan_prunes_raw_cells(spark, workdir):
    cells = make_store(spark, f"{workdir}/cells")
    plan = host_totals(st.parsed_store_rows(cells))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(family,struct)" in plan


def test_integrity_rules(spark, workdir):
    good = cells_for(LINE_B, "b.example", 1, "/x", "5", T1)
    k = key("missing line")
    rows = good + [
        (k, "struct", "host", T1, b"h"),  # no raw line, partial struct
        (key(LINE_A), "raw", "line", T1, b"not the keyed line"),  # bad key
        (key(LINE_A), "struct", "host", T1, b"a"),
        (key(LINE_A), "struct", "date", T1, b"12x"),
        (key(LINE_A), "struct", "path", T1, b"/"),
        (key(LINE_A), "struct", "bytes", T1, b"-5"),
        (key(LINE_A), "meta", "note", T1, b"?"),
    ]
    cells = spark.createDataFrame(rows, CELLS_SCHEMA)
    got = {(r.row_key, r.rule) for r in st.integrity_violations(cells).collect()}
    assert got == {
        (k.hex(), "no_line"),
        (k.hex(), "partial_struct"),
        (key(LINE_A).hex(), "bad_key"),
        (key(LINE_A).hex(), "bad_date"),
        (key(LINE_A).hex(), "bad_bytes"),
        (key(LINE_A).hex(), "unknown_cell"),
    }


def test_invalid_utf8_becomes_replacement_character(spark):
    rows = [(key("x"), "raw", "line", T1, b"d\xffe")]
    row = st.flatten_log_cells(spark.createDataFrame(rows, CELLS_SCHEMA)).first()
    assert row.line == "d�e"


def test_reparse_diff_and_repair(spark, workdir):
    base = f"{workdir}/cells"
    make_store(spark, base)
    diff = st.reparse_diff(st.flatten_log_cells(spark.read.parquet(base))).collect()
    assert [(r.fields, r.stored_date_ms, r.reparsed_date_ms) for r in diff] == [
        ("date_ms", 1940644800000, 1940630400000)
    ]
    delta = f"{workdir}/delta"
    assert stp.reparse_store(spark, [base], delta) == 1
    assert stp.reparse_store(spark, [base], delta) == 0
    rows = {r.line: r for r in st.flatten_log_cells(stp.store_cells(spark, [base], delta)).collect()}
    assert rows[LINE_A].date_ms == 1940630400000
    assert spark.read.parquet(base).count() == 13  # old versions kept


def test_merge_adds_only_absent_keys(spark, workdir):
    base = f"{workdir}/cells"
    make_store(spark, base)
    new = 'd.example - - [03/Jul/2031:00:00:00 +0000] "GET / HTTP/1.0" 200 1'
    lines = spark.createDataFrame([(LINE_A,), (new,), (new,)], "line string")
    delta = f"{workdir}/delta"
    assert stp.merge_lines_into_store(spark, [base], delta, lines) == 1
    assert stp.merge_lines_into_store(spark, [base], delta, lines) == 0
    rows = {r.line: r for r in st.flatten_log_cells(stp.store_cells(spark, [base], delta)).collect()}
    assert len(rows) == 4
    assert rows[LINE_A].date_ms == 1940644800000  # stored value kept


def test_merge_reads_only_the_keys_of_line_cells(spark, sf001):
    new = 'd.example - - [03/Jul/2031:00:00:00 +0000] "GET / HTTP/1.0" 200 1'
    rows, _ = load_rows(spark.createDataFrame([(LINE_A,), (new,)], "line string"))
    absent = stp.rows_absent_from_store(rows, read_cells(spark, f"{sf001}/log_cells.parquet"))
    assert sorted(r.line for r in absent.collect()) == sorted([LINE_A, new])
    plan = absent._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(qualifier,line)" in plan
    assert "ReadSchema: struct<row_key:binary,family:string,qualifier:string>" in plan


def test_only_the_delta_may_be_absent(spark, workdir):
    make_store(spark, f"{workdir}/base/one")
    make_store(spark, f"{workdir}/base/two")
    assert stp.store_cells(spark, [f"{workdir}/base/*"], f"{workdir}/delta").count() == 26
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        stp.store_cells(spark, [f"{workdir}/mistyped"])


def test_stored_text_is_not_sorted_before_the_shuffle(spark, workdir):
    make_store(spark, f"{workdir}/cells")
    rows = st.flatten_log_cells(read_cells(spark, f"{workdir}/cells"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Aggregate" not in plan.split("Exchange ")[1]
