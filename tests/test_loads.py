"""Keyed loads: idempotent upserts, versions, day-by-day backfill and restarts."""

from __future__ import annotations

import hashlib
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as hs

from line_frames import lines_frame
from loglens.plans import ingest as ing
from loglens.plans import loads as ld
from loglens.plans import store as stp
from loglens.sources.lines import read_log_text
from loglens.sources.tables import read_keyed_table

# Made-up log lines for the test.
DAY1 = [
    'a.example - - [01/Jul/2031:10:00:00 +0000] "GET / HTTP/1.0" 200 10',
    'b.example - - [01/Jul/2031:11:00:00 +0000] "GET /x HTTP/1.0" 200 20',
    'raw line that does not match',
]
DAY2 = [
    'a.example - - [01/Jul/2031:10:00:00 +0000] "GET / HTTP/1.0" 200 10',
    'c.example - - [02/Jul/2031:09:00:00 +0000] "GET /y HTTP/1.0" 200 30',
    'c.example - - [02/Foo/2031:09:00:00 +0000] "GET /y HTTP/1.0" 200 30',
]


def test_reload_adds_nothing(spark, workdir):
    table = f"{workdir}/table"
    day1, day2 = lines_frame(spark, DAY1), lines_frame(spark, DAY2)
    report = ing.upsert_loads(spark, [day1, day2, day2], table)
    assert report == [(1, 3, 3), (2, 1, 4), (3, 0, 4)]
    assert read_keyed_table(spark, table).count() == 4


def test_newest_version_wins(spark, workdir):
    out = f"{workdir}/rezoned"
    ing.rezone_reload(spark, [(lines_frame(spark, DAY1), "UTC"),
                              (lines_frame(spark, DAY2), "America/New_York")], out)
    rows = {r.line: r for r in spark.read.parquet(out).collect()}
    assert len(rows) == 4
    ten_utc = 1940630400000 + 10 * 3600 * 1000  # 2031-07-01 10:00 UTC
    assert rows[DAY1[0]].date_ms == ten_utc + 4 * 3600 * 1000
    assert rows[DAY1[1]].date_ms == ten_utc + 3600 * 1000


def test_backfill_by_day_resumes(spark, workdir):
    src = f"{workdir}/lines"
    day1 = lines_frame(spark, DAY1, source="/logs/x/access.log.2031-07-01")
    day2 = lines_frame(spark, DAY2, source="/logs/x/access.log.2031-07-02")
    day1.unionByName(day2).write.parquet(src)
    table, progress = f"{workdir}/table", f"{workdir}/progress"
    first = ing.backfill_by_day(spark, [src], table, progress)
    got = sorted((str(r.day), r.added, r.held) for r in first.collect())
    assert got == [("2031-07-01", 3, 3), ("2031-07-02", 1, 4)]
    again = ing.backfill_by_day(spark, [src], table, progress)
    assert sorted((r.added, r.held) for r in again.collect()) == [(0, 4), (0, 4)]
    assert read_keyed_table(spark, table).count() == 4


def _two_day_source(spark, workdir):
    src = f"{workdir}/lines"
    day1 = lines_frame(spark, DAY1, source="/logs/x/access.log.2031-07-01")
    day2 = lines_frame(spark, DAY2, source="/logs/x/access.log.2031-07-02")
    day1.unionByName(day2).write.parquet(src)
    return src


def test_backfill_into_a_table_holding_rows(spark, workdir):
    src = _two_day_source(spark, workdir)
    table, progress = f"{workdir}/table", f"{workdir}/progress"
    ing.ingest_lines(spark, lines_frame(spark, [DAY2[1]]), table)
    got = sorted((str(r.day), r.added, r.held) for r in
                 ing.backfill_by_day(spark, [src], table, progress).collect())
    assert got == [("2031-07-01", 3, 4), ("2031-07-02", 0, 4)]
    keys = [r.row_key for r in read_keyed_table(spark, table).collect()]
    assert len(keys) == len(set(keys)) == 4


def test_backfill_resumes_after_a_day_written_but_not_recorded(spark, workdir, monkeypatch):
    src = _two_day_source(spark, workdir)
    table, progress = f"{workdir}/table", f"{workdir}/progress"
    original = ing.ingest_lines
    calls = []

    def stop_after_second_write(*args, **kwargs):
        result = original(*args, **kwargs)
        calls.append(result)
        if len(calls) == 2:
            raise RuntimeError("stopped before the day was recorded")
        return result

    monkeypatch.setattr(ing, "ingest_lines", stop_after_second_write)
    try:
        ing.backfill_by_day(spark, [src], table, progress)
    except RuntimeError:
        pass
    monkeypatch.setattr(ing, "ingest_lines", original)
    assert calls[1].added == 1 and read_keyed_table(spark, table).count() == 4
    got = sorted((str(r.day), r.added, r.held) for r in
                 ing.backfill_by_day(spark, [src], table, progress).collect())
    assert got == [("2031-07-01", 0, 4), ("2031-07-02", 0, 4)]
    keys = [r.row_key for r in read_keyed_table(spark, table).collect()]
    assert len(keys) == len(set(keys)) == 4


def test_backfill_resumed_after_another_load(spark, workdir, monkeypatch):
    src = _two_day_source(spark, workdir)
    table, progress = f"{workdir}/table", f"{workdir}/progress"
    original = ing.ingest_lines

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the first day")

    monkeypatch.setattr(ing, "ingest_lines", stop)
    with pytest.raises(RuntimeError):
        ing.backfill_by_day(spark, [src], table, progress)
    monkeypatch.setattr(ing, "ingest_lines", original)
    loaded = ing.ingest_logs(spark, [src], table).added
    added = [r.added for r in ing.backfill_by_day(spark, [src], table, progress).collect()]
    assert added == [0, 0] and read_keyed_table(spark, table).count() == loaded


def test_backfill_stages_a_replaced_file_anew(spark, workdir):
    table, progress, src = f"{workdir}/table", f"{workdir}/progress", f"{workdir}/in"
    source = "/logs/a.log.2031-07-01"
    for text, held in (("one", 1), ("another line", 2)):
        lines_frame(spark, [text], source=source).coalesce(1).write.mode("overwrite").parquet(src)
        part = next(Path(src).glob("part-*"))
        part.rename(f"{workdir}/delivery.parquet")
        days = ing.backfill_by_day(spark, [f"{workdir}/delivery.parquet"], table, progress)
        assert [r.held for r in days.collect()] == [held]


def test_incremental_totals_survive_a_repeat(spark, workdir):
    keyed, totals = f"{workdir}/table", f"{workdir}/totals"
    day1, day2 = lines_frame(spark, DAY1), lines_frame(spark, DAY2)
    loads = [("one", day1), ("two", day2), ("two again", day2)]
    ld.incremental_totals(spark, loads, keyed, totals)
    # Running the same loads again, as after a restart, changes nothing.
    newest = ld.incremental_totals(spark, loads, keyed, totals)
    got = {r.host: (r.requests, r.total_bytes) for r in spark.read.parquet(newest).collect()}
    assert got == {"a.example": (1, 10), "b.example": (1, 20), "c.example": (1, 30)}


def test_partial_commit_then_rerun(spark, workdir):
    table = f"{workdir}/table"
    lines = lines_frame(spark, DAY1 + DAY2)
    rows, _ = ing.load_rows(lines)
    rows.limit(2).write.parquet(table)
    ing.ingest_lines(spark, lines, table)
    keys = [r.row_key for r in read_keyed_table(spark, table).collect()]
    assert len(keys) == len(set(keys)) == 4


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(order=hs.permutations(DAY1 + DAY2), parts=hs.integers(min_value=1, max_value=4))
def test_result_ignores_order_and_partitioning(spark, order, parts):
    frame = lines_frame(spark, list(order)).repartition(parts)
    rows, _ = ing.load_rows(frame)
    got = sorted(r.row_key for r in rows.collect())
    want = sorted(
        hashlib.md5(line.encode()).hexdigest()
        for line in set(DAY1 + DAY2)
        if "Foo" not in line
    )
    assert got == want


def test_later_deliveries_are_loaded(spark, workdir):
    keyed, totals = f"{workdir}/table", f"{workdir}/totals"
    day1, day2 = lines_frame(spark, DAY1), lines_frame(spark, DAY2)
    ld.incremental_totals(spark, [("one", day1)], keyed, totals)
    newest = ld.incremental_totals(spark, [("two", day2)], keyed, totals)
    assert {r.host for r in spark.read.parquet(newest).collect()} == {"a.example", "b.example", "c.example"}

    table, progress = f"{workdir}/backfilled", f"{workdir}/progress"
    for number, lines in enumerate((day1, lines_frame(spark, DAY2, source="/logs/access.log"))):
        lines.write.parquet(f"{workdir}/delivery{number}")
        report = ing.backfill_by_day(spark, [f"{workdir}/delivery{number}"], table, progress)
    assert [tuple(r) for r in report.collect()] == [(None, 1, 4)]


def test_loads_that_add_nothing(spark, workdir):
    """With joins that adaptive execution removes once it knows that a side is empty."""
    table = f"{workdir}/table"
    ing.ingest_lines(spark, lines_frame(spark, DAY1), table)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        bad = 'a.example - - [03/Foo/2031:00:00:00 +0000] "GET / HTTP/1.0" 200 1'
        for lines, dropped in (([], 0), ([bad], 1), (DAY1[:1], 0)):
            assert ing.ingest_lines(spark, lines_frame(spark, lines), table) == ing.LoadResult(0, dropped)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_from_text_files_to_the_report(spark, workdir):
    files = Path(workdir, "logs")
    files.mkdir()
    (files / "access.log").write_text("\n".join(DAY1 + DAY2))
    ing.ingest_logs(spark, [str(files)], f"{workdir}/table", text=True)
    report = stp.correlate_table(spark, f"{workdir}/table", f"{workdir}/report")
    assert {r.stat: r.value for r in report.collect()}["n"] == 3 and report.count() == 8
    (files / "good.log").write_text(DAY2[1])
    source = {r.source for r in read_log_text(spark, str(files)).collect() if r.source.endswith("good.log")}.pop()
    assert ing.load_one_file(spark, [str(files)], source, f"{workdir}/one", text=True).added == 1


def _not_compressed_with_zstd(folder: str) -> list[str]:
    files = [p.name for p in Path(folder).rglob("*.parquet") if p.is_file()]
    assert files
    return [name for name in files if not name.endswith(".zstd.parquet")]


def test_loaded_tables_take_little_space(spark, workdir):
    ing.ingest_lines(spark, lines_frame(spark, DAY1), f"{workdir}/table")
    assert not _not_compressed_with_zstd(f"{workdir}/table")


def test_staged_loads_take_little_space(spark, workdir):
    ld.incremental_totals(spark, [("one", lines_frame(spark, DAY1))], f"{workdir}/table", f"{workdir}/totals")
    assert not _not_compressed_with_zstd(f"{workdir}/totals/_added")


def test_first_days_move_each_line_once(spark):
    day1 = lines_frame(spark, DAY1, source="/logs/x/access.log.2031-07-01")
    day2 = lines_frame(spark, DAY2, source="/logs/x/access.log.2031-07-02")
    days = ing.first_days(day2.unionByName(day1))
    plan = days._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Aggregate" not in plan.split("Exchange ")[1]
    assert {r.line: r.day.day for r in days.collect()} == dict.fromkeys(DAY2, 2) | dict.fromkeys(DAY1, 1)
