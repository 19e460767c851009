"""Moment sums, Pearson's r, the regression line and the report file."""

from __future__ import annotations

import math

import pytest

from loglens.functions import fold_case, status_class
from loglens.operators.stats import (
    STAT_LABELS,
    correlation_report,
    correlation_stats,
    moment_sums,
    regression,
    unpivot_stats,
)
from loglens.operators.totals import host_share
from loglens.plans.store import read_report
from loglens.sources.tables import read_text_report, write_text_report


def points(spark, pairs):
    return spark.createDataFrame(pairs, "requests bigint, total_bytes bigint")


def stats_of(spark, pairs):
    return correlation_stats(points(spark, pairs)).first()


def test_sample_report_values(spark):
    row = stats_of(spark, [(1, 1839), (2, 0)])
    assert (row.n, row.sx, row.sx2, row.sy, row.sy2, row.sxy) == (2.0, 3.0, 5.0, 1839.0, 3381921.0, 1839.0)
    assert row.r == pytest.approx(-1.0) and row.r2 == pytest.approx(1.0)


def test_edge_host_points(spark):
    row = stats_of(spark, [(1, 7), (2, 200), (3, 300)])
    assert (row.n, row.sx, row.sx2, row.sy, row.sy2, row.sxy) == (3.0, 6.0, 14.0, 507.0, 130049.0, 1307.0)
    assert round(row.r, 6) == 0.983620 and round(row.r2, 6) == 0.967509


@pytest.mark.parametrize(
    "pairs",
    [[], [(1, 1)], [(1, 1), (1, 2)], [(1, 2), (3, 2)]],
    ids=["empty", "one-host", "constant-x", "constant-y"],
)
def test_undefined_r_is_null(spark, pairs):
    row = stats_of(spark, pairs)
    assert row.r is None and row.r2 is None
    assert row.n == float(len(pairs))


def test_empty_sums_are_zero(spark):
    row = moment_sums(points(spark, [])).first()
    assert tuple(row) == (0.0,) * 6


def test_cancellation_keeps_r(spark):
    row = stats_of(spark, [(1, 1000000001), (2, 1000000002), (3, 1000000003)])
    assert row.r == pytest.approx(1.0, abs=1e-12)


def test_large_product_is_exact(spark):
    row = stats_of(spark, [(10000000, 1000000000000)])
    assert row.sxy == 1e19 and row.sy2 == 1e24


def test_report_rows_in_order_with_nan(spark):
    rows = correlation_report(points(spark, [(1, 1)])).orderBy("pos").collect()
    assert [r.stat for r in rows] == STAT_LABELS
    assert [r.pos for r in rows] == list(range(1, 9))
    assert math.isnan(rows[6].value) and math.isnan(rows[7].value)


def test_unpivot_maps_null_to_nan(spark):
    wide = correlation_stats(points(spark, []), names=STAT_LABELS)
    rows = unpivot_stats(wide).orderBy("pos").collect()
    assert [r.value for r in rows[:6]] == [0.0] * 6
    assert math.isnan(rows[6].value)


def test_regression_line(spark):
    row = regression(points(spark, [(1, 3), (2, 5), (3, 7)])).first()
    assert row.n == 3 and row.slope == pytest.approx(2.0) and row.intercept == pytest.approx(1.0)
    assert row.r2 == pytest.approx(1.0)
    flat = regression(points(spark, [(2, 3), (2, 5)])).first()
    assert flat.slope is None and flat.intercept is None and math.isnan(flat.r2)


def test_report_file_text(spark, workdir):
    out = f"{workdir}/report"
    write_text_report(correlation_report(points(spark, [(1, 1839), (2, 0)])), out)
    lines = [r.text for r in read_text_report(spark, out).orderBy("line_no").collect()]
    assert lines == [
        "n\t2.0", "Sx\t3.0", "Sx2\t5.0", "Sy\t1839.0",
        "Sy2\t3381921.0", "Sxy\t1839.0", "r\t-1.0", "r2\t1.0",
    ]
    import os

    files = [f for f in os.listdir(out) if not f.startswith((".", "_"))]
    assert len(files) == 1 and os.path.exists(f"{out}/_SUCCESS")
    back = {r.stat: r.value for r in read_report(spark, out).collect()}
    assert back["Sy2"] == 3381921.0


def test_report_refuses_existing_folder(spark, workdir):
    out = f"{workdir}/report"
    report = correlation_report(points(spark, [(1, 1)]))
    write_text_report(report, out)
    with pytest.raises(Exception):
        write_text_report(report, out)


def test_report_number_forms(spark, workdir):
    out = f"{workdir}/report"
    write_text_report(correlation_report(points(spark, [(1, 10000000), (1, 0)])), out)
    text = dict(r.text.split("\t") for r in read_text_report(spark, out).collect())
    assert text["Sy"] == "1.0E7" and text["r"] == "NaN" and text["Sy2"] == "1.0E14"


def test_shortest_double_text(spark):
    from loglens.functions import with_java_double_text

    values = [1839.0, 1e7, 0.9836204, 2e23, 1e-5, 0.001, 0.00099, -2.5, 1 / 3, 9999999.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in with_java_double_text(df, "v", "t").collect()]
    assert got == ["1839.0", "1.0E7", "0.9836204", "2.0E23", "1.0E-5", "0.001", "9.9E-4",
                   "-2.5", "0.3333333333333333", "9999999.0"]


def test_host_names_fold_character_by_character(spark):
    names = ["\u039f\u0394\u039f\u03a3", "\u03bf\u03b4\u03bf\u03c3", "\u0130X.Example"]
    frame = spark.createDataFrame([(n,) for n in names], "host string")
    assert [r[0] for r in frame.select(fold_case("host")).collect()] == [names[1], names[1], "ix.example"]


def test_shares_of_more_bytes_than_a_long_holds(spark):
    rows = [("a", 1, 2**63 - 1), ("b", 3, 2**63 - 1)]
    totals = spark.createDataFrame(rows, "host string, requests long, total_bytes long")
    assert [(r.request_share, r.byte_share) for r in host_share(totals).orderBy("host").collect()] == [(0.25, 0.5), (0.75, 0.5)]


def test_status_classes(spark):
    line = 'h - - [01/Jul/2031:00:00:00 +0000] "GET / HTTP/1.0" {} 1'
    frame = spark.createDataFrame([(line.format(c),) for c in (100, 200, 599, 600, 20)], "line string")
    assert [r[0] for r in frame.select(status_class("line")).collect()] == ["other", "2xx", "5xx", "other", "other"]
