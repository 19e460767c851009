"""Streams over arriving log files: a stop and restart must neither lose nor repeat."""

from __future__ import annotations

from pathlib import Path

from line_frames import lines_frame
from loglens.operators import lines as ops
from loglens.plans import ingest as ing
from loglens.sources.tables import read_keyed_table
from loglens.streaming import jobs
from loglens.streaming.files import deliver, run_until_caught_up

# Made-up log lines; the second wave repeats a line and re-sends a file.
WAVE1 = [
    'a.example - - [01/Jul/2031:10:00:00 +0000] "GET / HTTP/1.0" 200 10',
    'b.example - - [01/Jul/2031:11:00:00 +0000] "GET /x HTTP/1.0" 200 20',
    'a.example - - [01/Foo/2031:10:00:00 +0000] "GET / HTTP/1.0" 200 10',
]
WAVE2 = [
    'a.example - - [01/Jul/2031:10:00:00 +0000] "GET / HTTP/1.0" 200 10',
    'c.example - - [09/Jul/2031:09:00:00 +0000] "GET /y HTTP/1.0" 200 30',
    "unmatched",
]


def waves(spark):
    first = lines_frame(spark, WAVE1, source="/logs/e/access.log.2031-07-01")
    second = lines_frame(spark, WAVE2, source="/logs/e/access.log.2031-07-09").unionByName(first)
    return first, second


def run_waves(spark, landing, start):
    for wave in waves(spark):
        deliver(wave, landing)
        run_until_caught_up(start())


def test_ingest_stream_equals_batch(spark, workdir):
    landing, table, ckpt = f"{workdir}/in", f"{workdir}/table", f"{workdir}/ckpt"
    run_waves(spark, landing, lambda: jobs.ingest_stream(spark, landing, table, ckpt, batch_bytes=1))
    streamed = sorted(
        tuple(r) for r in read_keyed_table(spark, table).select(*ops.LOG_ROW_COLUMNS).collect()
    )
    batch, _ = ing.load_rows(lines_frame(spark, WAVE1 + WAVE2))
    assert streamed == sorted(tuple(r) for r in batch.collect())


def test_first_seen_emits_each_line_once(spark, workdir):
    landing, out, ckpt = f"{workdir}/in", f"{workdir}/out", f"{workdir}/ckpt"
    run_waves(spark, landing, lambda: jobs.dedup_lines_stream(spark, landing, out, ckpt))
    got = [r.line for r in spark.read.parquet(out).collect()]
    assert sorted(got) == sorted(set(WAVE1 + WAVE2))


def test_totals_stream_counts_each_line_once(spark, workdir):
    landing, totals, ckpt = f"{workdir}/in", f"{workdir}/totals", f"{workdir}/ckpt"
    run_waves(spark, landing, lambda: jobs.totals_stream(spark, landing, totals, ckpt))
    got = {r.host: (r.requests, r.total_bytes) for r in jobs.newest_totals(spark, totals).collect()}
    assert got == {"a.example": (1, 10), "b.example": (1, 20), "c.example": (1, 30)}


def test_quarantine_stream_keeps_one_row_per_position(spark, workdir):
    landing, quarantine, ckpt = f"{workdir}/in", f"{workdir}/q", f"{workdir}/ckpt"
    run_waves(spark, landing, lambda: jobs.quarantine_stream(spark, landing, quarantine, ckpt))
    rows = spark.read.parquet(quarantine).collect()
    assert [(r.source, r.offset) for r in rows] == [("/logs/e/access.log.2031-07-01", rows[0].offset)]


def test_load_counts_stream(spark, workdir):
    landing, out, ckpt = f"{workdir}/in", f"{workdir}/rows", f"{workdir}/ckpt"
    run_waves(spark, landing, lambda: jobs.load_counts_stream(spark, landing, out, ckpt))
    got = {r.source: (r.rows, r.parsed, r.raw_only, r.bad_date)
           for r in jobs.newest_totals(spark, out, ("source",)).collect()}
    assert got == {
        "/logs/e/access.log.2031-07-01": (3, 2, 0, 1),
        "/logs/e/access.log.2031-07-09": (3, 2, 1, 0),
    }
    assert ops.PARSED == "parsed"


def test_streams_and_loads_share_a_table(spark, workdir):
    landing, table, ckpt = f"{workdir}/in", f"{workdir}/table", f"{workdir}/ckpt"
    first, second = waves(spark)
    before = ing.ingest_lines(spark, first, table).added
    deliver(second, landing)
    run_until_caught_up(jobs.ingest_stream(spark, landing, table, ckpt))
    extra = lines_frame(spark, [*WAVE1, *WAVE2, "one more line"])
    assert before > 0 and ing.ingest_lines(spark, extra, table).added == 1
    keys = [r.row_key for r in read_keyed_table(spark, table).collect()]
    batch, _ = ing.load_rows(extra)
    assert sorted(keys) == sorted(r.row_key for r in batch.collect())


def test_two_streams_and_a_load_keep_each_key_once(spark, workdir):
    landings, table = [f"{workdir}/in{i}" for i in (1, 2)], f"{workdir}/table"
    first, second = waves(spark)
    ing.ingest_lines(spark, lines_frame(spark, ["loaded before", WAVE1[0]]), table)
    for number, (landing, wave) in enumerate(zip(landings, (first, second))):
        deliver(wave, landing)
        run_until_caught_up(jobs.ingest_stream(spark, landing, table, f"{workdir}/ckpt{number}"))
    everything = lines_frame(spark, [*WAVE1, *WAVE2, "loaded before"])
    stored = sorted(r.row_key for r in read_keyed_table(spark, table).collect())
    assert stored == sorted(r.row_key for r in ing.load_rows(everything)[0].collect())


def test_a_replayed_batch_replaces_its_own_rows(spark, workdir):
    landing, table, ckpt = f"{workdir}/in", f"{workdir}/table", f"{workdir}/ckpt"
    deliver(waves(spark)[0], landing)
    run_until_caught_up(jobs.ingest_stream(spark, landing, table, ckpt))
    before = sorted(map(tuple, read_keyed_table(spark, table).collect()))
    for path in [*Path(ckpt).glob("commits/0"), *Path(ckpt).glob("commits/.0.crc")]:
        path.unlink()  # as if the stream had stopped before it noted the batch as done
    run_until_caught_up(jobs.ingest_stream(spark, landing, table, ckpt))
    assert sorted(map(tuple, read_keyed_table(spark, table).collect())) == before


def test_delivered_and_streamed_files_take_little_space(spark, workdir):
    landing, table = f"{workdir}/in", f"{workdir}/table"
    run_waves(spark, landing, lambda: jobs.ingest_stream(spark, landing, table, f"{workdir}/ckpt"))
    files = [p.name for folder in (landing, table) for p in Path(folder).rglob("part-*.parquet")]
    assert files and all(name.endswith(".zstd.parquet") for name in files)
