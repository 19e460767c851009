"""Line parsing, keys, lenient dates and the bad-date policies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from line_frames import lines_frame
from loglens.functions import path_segment, status_class
from loglens.operators import lines as ops
from loglens.plans import ingest as ing
from loglens.sources.tables import path_exists

# Three sample lines in the NASA server log format (dated 1 August 1995).
SAMPLE = [
    'in24.inetnebr.com - - [01/Aug/1995:00:00:01 -0400] "GET /shuttle/missions/sts-68/news/sts-68-mcc-05.txt HTTP/1.0" 200 1839',
    'uplherc.upl.com - - [01/Aug/1995:00:00:07 -0400] "GET / HTTP/1.0" 304 0',
    'uplherc.upl.com - - [01/Aug/1995:00:00:08 -0400] "GET /images/ksclogo-medium.gif HTTP/1.0" 304 0',
]

# Edge cases of the accepted form; the hosts are made up for the test.
EDGE = [
    'a.example - - [01/Aug/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 100',
    'a.example - - [01/Aug/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 100',
    'a.example - - [01/Aug/1995:00:00:01 +0900] "GET /a HTTP/1.0" 200 100',
    'A.example - - [01/Aug/1995:00:00:02 -0400] "POST /b?q=%20 HTTP/1.1" 404 007',
    'b.example - - [01/Aug/1995:00:00:03 -0400] "GET / HTTP/1.0" 304 0',
    'b.example - - [32/Aug/1995:00:00:01 -0400] "GET /c HTTP/1.0" 200 50',
    'b.example - - [1/august/1995:0:0:1xyz -0400] "GET /d HTTP/1.0" 200 250',
    'c.example - - [01/Aug/1995:00:00:04 -0400] "GET /e HTTP/1.0" 404 -',
    'c.example - u1 [01/Aug/1995:00:00:05 -0400] "GET /e HTTP/1.0" 200 1',
    'c.example - - [01/Aug/1995:00:00:06 -0400] "get /e HTTP/1.0" 200 1',
    'c.example - - [01/Aug/1995:00:00:07 -0400] "GET /e" 200 1',
    'c.example - - [01/Aug/1995:00:00:08 -0400] "GET /e f HTTP/1.0" 200 1',
    'c.example - - [01/Aug/1995:00:00:09 -0400] "GET /e HTTP/2" 200 1',
    'c.example - - [01/Aug/1995:00:00:10 -0400] "GET /e HTTP/1.0" 200 1 "-" "agent"',
    "",
    'd.example - - [01/Foo/1995:00:00:11 -0400] "GET /g HTTP/1.0" 200 -',
    'd.example - - [01/Foo/1995:00:00:12 -0400] "GET /g HTTP/1.0" 200 1',
]
BAD_DATE_LINE = EDGE[-1]


def test_sample_keys_dates_and_sizes(spark):
    rows = {r.line: r for r in ops.build_log_rows(lines_frame(spark, SAMPLE)).collect()}
    assert rows[SAMPLE[0]].row_key == "b82ad31e8c8e350a5970b31a842da54f"
    assert rows[SAMPLE[1]].row_key == "8c093d191f04ba6a4737b409f35dcaa2"
    assert rows[SAMPLE[2]].row_key == "4ba1a67dfe1618163783453cdf16e744"
    assert [rows[s].date_ms for s in SAMPLE] == [807235201000, 807235207000, 807235208000]
    assert [rows[s].bytes for s in SAMPLE] == [1839, 0, 0]
    assert rows[SAMPLE[0]].host == "in24.inetnebr.com"
    assert rows[SAMPLE[2]].path == "/images/ksclogo-medium.gif"


def test_zone_reads_clock_time_and_ignores_offset(spark):
    rows = ops.build_log_rows(lines_frame(spark, SAMPLE[:1]), tz="America/New_York").collect()
    assert rows[0].date_ms == 807249601000


def test_edge_lines(spark):
    rows = ops.build_log_rows(lines_frame(spark, EDGE)).collect()
    by_line = {r.line: r for r in rows}
    assert len(rows) == 16  # two identical lines collapse
    assert by_line[EDGE[0]].date_ms == 807235201000
    assert by_line[EDGE[2]].date_ms == 807235201000  # offset ignored
    assert by_line[EDGE[3]].bytes == 7 and by_line[EDGE[3]].path == "/b?q=%20"
    assert by_line[EDGE[4]].bytes == 0
    assert by_line[EDGE[5]].date_ms == 809913601000  # 32 August rolls into September
    assert by_line[EDGE[6]].date_ms == 807235201000  # lenient numbers, month name, trailer
    for raw in EDGE[7:15]:
        assert by_line[raw].host is None, raw
    assert by_line[EDGE[15]].host is None
    bad = by_line[BAD_DATE_LINE]
    assert bad.host == "d.example" and bad.date_ms is None


def test_skip_policy_keeps_fifteen_rows(spark):
    rows, observation = ing.load_rows(lines_frame(spark, EDGE))
    result = rows.collect()
    assert len(result) == 15
    assert sum(r.host is not None for r in result) == 6
    assert observation.get["dropped"] == 1


def test_fail_policy_raises_naming_the_line(spark):
    rows, _ = ing.load_rows(lines_frame(spark, EDGE), on_bad_date=ing.FAIL)
    with pytest.raises(Exception, match="01/Foo/1995:00:00:12"):
        rows.collect()


def test_strict_load_leaves_no_table(spark, workdir):
    table = f"{workdir}/table"
    with pytest.raises(Exception):
        ing.ingest_lines(spark, lines_frame(spark, EDGE), table, on_bad_date=ing.FAIL)
    assert not path_exists(spark, table)


def test_strict_load_keeps_existing_table(spark, workdir):
    table = f"{workdir}/table"
    ing.ingest_lines(spark, lines_frame(spark, SAMPLE), table)
    with pytest.raises(Exception):
        ing.ingest_lines(spark, lines_frame(spark, EDGE), table, on_bad_date=ing.FAIL)
    assert spark.read.parquet(table).count() == 3


def test_lenient_dates(spark):
    texts = {
        "31/Jun/2031:00:00:00": "2031-07-01 00:00:00",
        "0/Jul/2031:00:00:00": "2031-06-30 00:00:00",
        "5/jul/2031:3:4:5": "2031-07-05 03:04:05",
        "05/JULY/2031:10:00:00.250": "2031-07-05 10:00:00",
        "58/Jun/2031:25:61:61": "2031-07-29 02:02:01",
    }
    unreadable = ["2031-07-05T10:00:00", "05/Juil/2031:10:00:00", "05/Jul/2031:10:00:00000",
                  "05/M07/2031:10:00:00", "05/Ju1/2031:10:00:00"]
    lines = [f'h - - [{t} +0000] "GET / HTTP/1.0" 200 1' for t in list(texts) + unreadable]
    got = {r.date_text: r.date_ms for r in ops.lenient_event_time(lines_frame(spark, lines)).collect()}
    import datetime as dt

    for text, expected in texts.items():
        want = int(dt.datetime.fromisoformat(expected).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        assert got[text] == want, text
    for text in unreadable:
        assert got[text] is None, text


def test_size_beyond_64_bits_loads_as_null(spark):
    line = 'h.example - - [01/Jul/2031:00:00:00 +0000] "GET / HTTP/1.0" 200 9223372036854775808'
    row = ops.build_log_rows(lines_frame(spark, [line])).first()
    assert row.host == "h.example" and row.bytes is None and row.date_ms is not None


def test_bom_removed_only_at_offset_zero(spark):
    df = spark.createDataFrame(
        [("f", 0, "\ufeffx"), ("f", 5, "\ufeffy")], "source string, offset bigint, line string"
    )
    from loglens.functions import strip_bom

    got = sorted(r.line for r in df.select(strip_bom().alias("line")).collect())
    assert got == ["x", "\ufeffy"]


def test_outcome_counts_sum_to_rows(spark):
    counts = ops.load_outcome_counts(lines_frame(spark, EDGE)).first()
    assert counts.rows == 17
    assert counts.distinct_lines == 16
    assert (counts.parsed, counts.raw_only, counts.bad_date) == (7, 9, 1)


def test_raw_only_and_quarantine(spark):
    frame = lines_frame(spark, EDGE)
    raw = {r.line: r.sources for r in ops.raw_only_lines(frame).collect()}
    assert set(raw) == set(EDGE[7:16])
    bad = ops.quarantine_bad_dates(frame).collect()
    assert [(r.line, r.date_text) for r in bad] == [(BAD_DATE_LINE, "01/Foo/1995:00:00:12")]


def test_parse_is_one_regex_pass_per_pattern(spark):
    rows, _ = ing.load_rows(lines_frame(spark, SAMPLE))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_replace") == 2
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_dedup_counts_copies(spark):
    got = {r.line: r.copies for r in ops.dedup_lines(lines_frame(spark, EDGE)).collect()}
    assert got[EDGE[0]] == 2 and got[""] == 1 and len(got) == 16
    keys = {r.line: r.row_key for r in ops.with_row_key(lines_frame(spark, EDGE)).collect()}
    assert keys[""] == "d41d8cd98f00b204e9800998ecf8427e"


def test_late_written_lines(spark):
    early = 'h - - [03/Jul/2031:10:00:00 +0000] "GET / HTTP/1.0" 200 1'
    same = 'h - - [05/Jul/2031:10:00:00 +0000] "GET / HTTP/1.0" 200 1'
    frame = lines_frame(spark, [early, same, early], source="/logs/x/access.log.2031-07-05")
    row = ops.late_written_lines(frame).first()
    assert (row.lines, row.late, row.max_days_late) == (3, 2, 2)
    assert str(row.file_day) == "2031-07-05"


def test_columns_kept_through_parse(spark):
    frame = lines_frame(spark, SAMPLE).withColumn("extra", F.lit(1))
    parsed = ops.parse_lines(frame)
    assert {"source", "offset", "line", "extra", "host", "date_ms", "bytes", "outcome"} <= set(parsed.columns)


def test_status_class_and_path_segment(spark):
    # Made-up lines and paths covering odd status codes and path shapes.
    lines = [
        'a.example - - [01/Jul/2031:00:00:00 +0000] "GET / HTTP/1.0" 200 10',
        'a.example - - [01/Jul/2031:00:00:00 +0000] "GET /x HTTP/1.0" 404 0',
        'a.example - - [01/Jul/2031:00:00:00 +0000] "GET /x HTTP/1.0" 2000 7',
        'a.example - - [01/Jul/2031:00:00:00 +0000] "GET /x HTTP/1.0" 5 7',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(status_class("line")).collect()]
    assert got == ["2xx", "4xx", "other", "other"]
    paths = ["/", "/images/a.gif", "/search?q=a/b", "//api/v1", "/ключ/x.html", "noslash/y", "/a#b"]
    df = spark.createDataFrame([(x,) for x in paths], "path string")
    got = [r[0] for r in df.select(path_segment("path")).collect()]
    assert got == ["", "images", "search", "api", "ключ", "noslash", "a"]


@pytest.mark.parametrize(
    "step", [ops.with_row_key, ops.dedup_lines, ops.parse_log_fields, ops.lenient_event_time, ops.build_log_rows]
)
def test_lines_move_once_and_are_combined_after_that(spark, step):
    """So no task has to hold the text of a whole input split, and no key is shuffled."""
    lines = lines_frame(spark, [SAMPLE[0], SAMPLE[0], "", SAMPLE[1]])
    plan = step(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
    assert "Aggregate" not in plan.split("Exchange ")[1]
    assert step(lines).count() == (2 if step is ops.lenient_event_time else 3)
