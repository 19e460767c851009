"""Visits, retries, ranks, intervals and erasure on small made-up rows, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from line_frames import lines_frame
from loglens.operators.ranks import rank_correlation
from loglens.operators.resampling import bootstrap_correlation
from loglens.operators.retries import retries_after_errors
from loglens.operators.store import flatten_log_cells
from loglens.operators.unmatched import line_templates, unmatched_line_causes
from loglens.operators.lines import load_outcome_counts
from loglens.operators.visits import host_visits, page_transitions
from loglens.plans import store as stp
from loglens.sources.cells import CELLS_SCHEMA, read_cells
from loglens.streaming import jobs
from loglens.streaming.files import deliver, run_until_caught_up

ROWS = "row_key string, host string, date_ms bigint, path string, bytes bigint"


def plain_visits(requests, gap):
    """Visits by one walk through each host's sorted requests."""
    by_host = defaultdict(list)
    for host, ms, size in requests:
        by_host[host].append((ms, size))
    visits = []
    for host, times in by_host.items():
        last = None
        for ms, size in sorted(times):
            if last is None or ms - last > gap:
                visits.append([host, ms, ms, 0, 0])
            visits[-1][2:] = ms, visits[-1][3] + 1, visits[-1][4] + size
            last = ms
    return sorted(map(tuple, visits))


@pytest.mark.parametrize("gap", [0, 1, 10, 1000])
def test_visits_against_a_walk(spark, gap):
    rng = random.Random(gap)
    requests = [("a", 0, 1), ("a", gap, 1), ("a", 2 * gap + 1, 1), ("b", -5, 2), ("b", gap - 5, 2)]
    requests += [(rng.choice("cd"), rng.randrange(-2000, 9000), rng.randrange(9)) for _ in range(400)]
    rows = [(str(i), h, ms, "/", size) for i, (h, ms, size) in enumerate(requests)]
    rows += [("x", None, 5, "/", None), ("y", "a", None, "/", None)]  # neither is a dated request
    got = host_visits(spark.createDataFrame(rows, ROWS), gap).collect()
    assert sorted(map(tuple, got)) == plain_visits(requests, gap)


def test_visits_fail_without_a_size(spark):
    rows = spark.createDataFrame([("1", "a", 0, "/", None)], ROWS)
    with pytest.raises(Exception, match="no 64-bit size"):
        host_visits(rows).collect()


def test_transitions_number_requests_minus_visits(spark):
    rng = random.Random(5)
    rows = [
        (f"{i:04}", rng.choice("ab"), rng.randrange(3000), rng.choice(["/x?q=1", "/x", "/y", None]), None)
        for i in range(300)
    ]
    got = page_transitions(spark.createDataFrame(rows, ROWS), 20).collect()
    steps = Counter()
    for host in "ab":
        mine = sorted((r for r in rows if r[1] == host), key=lambda r: (r[2], r[0]))
        for one, other in zip(mine, mine[1:]):
            if other[2] - one[2] <= 20:
                steps[tuple(p and p.split("?")[0] for p in (one[3], other[3]))] += 1
    assert {(r.from_page, r.to_page): r.transitions for r in got} == steps
    for page in {r.from_page for r in got}:
        assert sum(r.next_share for r in got if r.from_page == page) == pytest.approx(1)


def test_no_rows_give_no_visits(spark):
    empty = spark.createDataFrame([], ROWS)
    assert host_visits(empty).count() == page_transitions(empty).count() == 0


def line(host, second, path="/", status=200, size=1):
    return (f"{host} - - [01/Jul/2031:00:{second // 60:02}:{second % 60:02} +0000] "
            f'"GET {path} HTTP/1.0" {status} {size}')


def test_visit_stream_corrects_visits_whatever_the_order(spark, tmp_path):
    # Late lines open, lengthen and join visits that were reported as finished.
    waves = [[line("a", 0), line("a", 300), line("b", 2000), line("a", 3000)],
             [line("a", 100), line("c", 10), line("a", 3000)],
             [line("a", 200), line("b", 2050), line("a", 0)],
             [line("a", 1500)]]
    want = [("a", 0, 300, 4, 4), ("a", 1500, 1500, 1, 1), ("a", 3000, 3000, 1, 1),
            ("b", 2000, 2050, 2, 2), ("c", 10, 10, 1, 1)]
    start = int(dt.datetime(2031, 7, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    for number, order in enumerate([waves, waves[::-1]]):
        landing, out, ckpt = (f"{tmp_path}/{number}/{x}" for x in ("in", "visits", "ckpt"))
        for wave in order:
            deliver(lines_frame(spark, wave), landing)
            run_until_caught_up(jobs.visits_stream(spark, landing, out, ckpt, gap_ms=100_000, batch_bytes=1))
            assert jobs.reported_visits(spark, out).count() > 0
        got = [(r.host, (r.first_ms - start) // 1000, (r.last_ms - start) // 1000, r.requests, r.total_bytes)
               for r in jobs.reported_visits(spark, out).collect()]
        assert sorted(got) == want
    still_open = [r.host for r in spark.read.parquet(f"{out}_open/1").collect()]
    assert still_open == ["a"]  # the finished visits have left the working table


def test_visit_stream_reads_reports_once_and_writes_only_changes(spark, tmp_path, monkeypatch):
    rows_read, reported = spark.sparkContext.accumulator(0), jobs.reported_visits
    counted = F.udf(lambda host: rows_read.add(1) or host, "string").asNondeterministic()
    monkeypatch.setattr(jobs, "reported_visits",
                        lambda *a, **more: reported(*a, **more).withColumn("host", counted("host")))
    landing, out, ckpt = (f"{tmp_path}/{x}" for x in ("in", "visits", "ckpt"))
    for wave in ([line("a", 0), line("a", 150), line("b", 2000), line("a", 3000)], [line("a", 75)]):
        deliver(lines_frame(spark, wave), landing)
        run_until_caught_up(jobs.visits_stream(spark, landing, out, ckpt, gap_ms=100_000))
    assert rows_read.value == 4
    start = int(dt.datetime(2031, 7, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    changes = [(r.host, (r.first_ms - start) // 1000, (r.last_ms - start) // 1000, r.requests, r.total_bytes)
               for r in spark.read.parquet(f"{out}/batch_id=1").collect()]
    assert sorted(changes) == [("a", 0, 150, 3, 3), ("a", 150, 150, 0, 0)]


@pytest.mark.parametrize("seconds", [range(200), range(0, 590_000, 10_000)])  # minutes, a week
def test_retries_against_all_pairs(spark, seconds):
    rng = random.Random(2)
    requests = {(rng.choice("ab"), rng.choice(seconds), rng.choice(["/x", "/y?z"]),
                 rng.choice([200, 500, 503, 5000]), rng.randrange(3)) for _ in range(150)}
    requests.add(("c", 1, "/", 500, 1))
    is_error = {500: True, 503: True}
    want = set()
    for host, second, path, status, size in requests:
        if is_error.get(status):
            again = [r for r in requests if r[0] == host and r[2] == path and r[1] > second]
            first = min((r[1] for r in again), default=None)
            served = any(not is_error.get(r[3]) for r in again if r[1] == first) if again else None
            want.add((line(host, second, path, status, size), host, path, second, first, served))
    lines = [line(*r) for r in requests] + ["not a request 500 1"]
    frame = lines_frame(spark, [*lines, *lines])
    text = {r.row_key: r.line for r in frame.selectExpr("md5(line) row_key", "line").collect()}
    start = int(dt.datetime(2031, 7, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    got = [(text[r.row_key], r.host, r.path, (r.error_ms - start) // 1000,
            r.retry_ms and (r.retry_ms - start) // 1000, r.recovered)
           for r in retries_after_errors(frame).collect()]
    assert len(got) == len(want) > 10 and set(got) == want


def test_retries_shuffle_texts_of_errors_only(spark, tmp_path):
    lines_frame(spark, [line("a", 1, status=500), line("a", 2)]).write.parquet(f"{tmp_path}/lines")
    found = retries_after_errors(spark.read.parquet(f"{tmp_path}/lines"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2  # one reads all requests, one the errors
    assert not re.search(r"hashpartitioning\([^)]*(host|path)#\d+, date_ms", plan)
    assert found.count() == 1


def mean_ranks(values):
    values = np.array(values)
    return np.array([(values < v).sum() + ((values == v).sum() + 1) / 2 for v in values])


def test_rank_correlation_with_many_ties(spark):
    rng = random.Random(8)
    points = [(rng.choice([1, 1, 1, 2, 3, rng.randrange(900)]), rng.choice([0, 0, rng.randrange(10**12)]))
              for _ in range(3000)]
    frame = spark.createDataFrame(points, "requests bigint, total_bytes bigint")
    got = rank_correlation(frame).first()
    want = np.corrcoef(*(mean_ranks(column) for column in zip(*points)))[0, 1]
    assert got.n == 3000 and got.rho == pytest.approx(want, abs=1e-9)
    for few in ([], [(1, 2)], [(1, 2), (1, 5)]):
        row = rank_correlation(spark.createDataFrame(few, "requests bigint, total_bytes bigint")).first()
        assert row.n == len(few) and np.isnan(row.rho)


def test_bootstrap_interval_lies_where_endless_replicates_put_it(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(1, 500, 80)
    y = x * rng.integers(1, 90, 80) + rng.integers(0, 20_000, 80)
    rows = [(f"h{i}", int(a), int(b)) for i, (a, b) in enumerate(zip(x, y))]
    frame = spark.createDataFrame(rows, "host string, requests bigint, total_bytes bigint")
    picks = rng.integers(0, 80, (40_000, 80))
    dx, dy = (v[picks] - v[picks].mean(1, keepdims=True) for v in (x, y))
    r = (dx * dy).sum(1) / np.sqrt((dx**2).sum(1) * (dy**2).sum(1))
    got = bootstrap_correlation(frame).first()
    assert got.n == 80 and got.r == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert np.quantile(r, 0.005) < got.low < np.quantile(r, 0.06)
    assert np.quantile(r, 0.94) < got.high < np.quantile(r, 0.995)
    one = bootstrap_correlation(frame.limit(1)).first()
    assert one.n == 1 and np.isnan([one.r, one.low, one.high]).all()


def test_erasing_hosts(spark, tmp_path):
    old, new = dt.datetime(2031, 7, 1), dt.datetime(2031, 7, 2)
    # Made-up cells; the first host was renamed later, two lines were never parsed.
    cells = [
        (b"1", "struct", "host", old, b"Gone.example"), (b"1", "struct", "host", new, b"other"),
        (b"1", "raw", "line", old, b"whatever"),
        (b"2", "raw", "line", old, b"gone.EXAMPLE\tx"), (b"3", "raw", "line", old, b"gone.example"),
        (b"4", "raw", "line", old, b"stays gone.example"), (b"4", "raw", "line", new, b"stays"),
        (b"5", "raw", "line", old, b"gone.example2 - -"), (b"5", "raw", "line", old, b"gone.example2 - -"),
    ]
    spark.createDataFrame(cells, CELLS_SCHEMA).write.parquet(f"{tmp_path}/store")
    hosts = ["GONE.example", "never.seen"]
    erased = stp.erase_hosts(spark, [f"{tmp_path}/store"], hosts, f"{tmp_path}/left")
    assert erased == {"gone.example": 3, "never.seen": 0}
    left = sorted(map(tuple, read_cells(spark, f"{tmp_path}/left").collect()))
    assert [(bytes(r[0]), r[3]) for r in left] == [(b"4", old), (b"4", new), (b"5", old)]
    assert stp.erase_hosts(spark, [f"{tmp_path}/left"], hosts, f"{tmp_path}/again")["gone.example"] == 0
    assert sorted(map(tuple, read_cells(spark, f"{tmp_path}/again").collect())) == left
    stp.erase_hosts(spark, [f"{tmp_path}/store"], [], f"{tmp_path}/all")
    assert read_cells(spark, f"{tmp_path}/all").count() == 8


def test_causes_add_up_and_name_the_part(spark):
    good = line("a", 1)
    cases = {
        "host": ["", "alone", " leading"], "identity": ["a b - x"], "user": ["a - bob x"],
        "time": ["a - - 01/Jul"], "offset": ["a - - [x 1] y"], "method": [good.replace("GET", "get")],
        "path": ['a - - [x +1] "GET '], "protocol": [good.replace("HTTP/1.0", "HTTP/2")],
        "status": [good.replace("200", "-")], "size": [good[:-1] + "-"], "end": [good + " ", good + "\n"],
    }
    lines = [text for texts in cases.values() for text in texts] + [good, good.replace("Jul", "Foo"), ""]
    frame = lines_frame(spark, lines)
    got = {r.part: r.rows for r in unmatched_line_causes(frame).collect()}
    assert got == {part: len(texts) + (part == "host") for part, texts in cases.items()}
    assert sum(got.values()) == load_outcome_counts(frame).first().raw_only


def test_templates_hold_what_most_lines_share(spark):
    lines = ["a b c", "a x  c", "\ta y d", "a z e ", "", "  ", "one", "a b c", line("a", 1)]
    got = {r.template: r.lines for r in line_templates(lines_frame(spark, lines)).collect()}
    assert got == {"a * c": 2, "a * *": 2, "": 2, "one": 1}
    exact = line_templates(lines_frame(spark, lines), share=1.0).collect()
    assert {r.template: r.lines for r in exact} == {"a * *": 4, "": 2, "one": 1}
    assert line_templates(lines_frame(spark, [line("a", 1)])).count() == 0


def test_recovering_rejected_requests(spark, tmp_path):
    when, old = "[02/Jul/2031:00:00:01 +0200]", dt.datetime(2031, 7, 1)
    start = int(dt.datetime(2031, 7, 2, 0, 0, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    # Made-up lines, each with what it should give.
    lines = {
        f'a - bob {when} "get /x y HTTP/2" 200 -': ("a", start, "/x y", 0),
        f'b\t- - {when} "GET /q" 404 7 "-" "agent \\"x\\""  ': ("b", start, "/q", 7),
        f'c - - {when} "GET / HTTP/1.0" 200 {2**63} "-"': ("c", start, "/", None),
        'd - - [02/Foo/2031:00:00:01 +0000] "GET / HTTP/2" 200 1': None,
        "no request": None, "": None,
    }
    cells = [(text.encode(), "raw", "line", old, text.encode()) for text in lines]
    spark.createDataFrame(cells, CELLS_SCHEMA).write.parquet(f"{tmp_path}/store")
    store, delta = [f"{tmp_path}/store"], f"{tmp_path}/delta"
    rows, remaining = stp.recover_raw_lines(spark, store, delta)
    got = {r.line: (r.host, r.date_ms, r.path, r.bytes) for r in rows.collect()}
    assert got == {text: want for text, want in lines.items() if want} and remaining == 3
    again, still = stp.recover_raw_lines(spark, store, delta)
    assert again.count() == 0 and still == 3
    stored = {r.host: (r.date_ms, r.path, r.bytes) for r in flatten_log_cells(
        stp.store_cells(spark, store, delta)).where("host IS NOT NULL").collect()}
    assert stored == {want[0]: want[1:] for want in lines.values() if want}
