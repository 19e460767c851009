"""Streaming jobs over log files arriving in a landing folder.

Every job is a Structured Streaming query with a checkpoint. Lines already
seen are remembered in the stream's deduplication state (keyed, partitioned
across the shuffle partitions and checkpointed with each batch), so a
micro-batch costs work in proportion to its own size. Outputs are written so
that a replayed batch cannot land twice: Parquet file sinks with their commit
log, or ``foreachBatch`` writing each batch to its own ``batch_id=N`` folder
with overwrite. The store merge and the loader also check arriving keys against
what was stored by other means, with an anti join in each batch. For
long-running streams, use the RocksDB state store provider.

The ``(spark, data_dir)`` functions at the end deliver the first delivery,
run the stream until it has caught up, stop it, deliver the late delivery
and start it again from the same checkpoint.
"""

from __future__ import annotations

import json
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.operators import lines as ops
from loglens.operators.stats import correlation_report
from loglens.operators.totals import daily_host_totals, host_totals
from loglens.operators.visits import DEFAULT_GAP_MS, host_visits, join_visits, with_visit_start
from loglens.plans import store as stp
from loglens.plans.data import ACCESS_LINES, LATE_LINES, store, table
from loglens.plans.workspace import new_workdir
from loglens.sources.tables import observed, path_exists, read_keyed_table, write_text_report
from loglens.streaming.files import (
    BATCH_BYTES,
    arriving_lines,
    deliver,
    first_seen,
    run_until_caught_up,
)


def _foreach(
    lines: DataFrame, checkpoint: str, step: Callable[[DataFrame, int], None], mode: str = "append"
) -> StreamingQuery:
    return (
        lines.writeStream.foreachBatch(step)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _file_sink(rows: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Appends to a Parquet folder whose commit log makes each batch land exactly once."""
    return (
        rows.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gives a stream when it creates its checkpoint; a restart keeps it."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def new_log_rows(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Keyed, parsed log rows of lines not seen before in the stream (bad dates kept).

    The seen keys are the stream's deduplication state, so each micro-batch
    costs work in proportion to its own size, not to the table's.
    """
    parsed = ops.parse_lines(first_seen(lines), tz)
    return parsed.select(*ops.LOG_ROW_COLUMNS)


def ingest_stream(
    spark: SparkSession, landing: str, table_path: str, checkpoint: str, tz: str = "UTC",
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Keys, parses and appends lines that neither the stream nor a load has stored before.

    Each micro-batch is written to a folder of its own, named after the stream's id
    and the batch, with overwrite: a replayed batch replaces its own output, and
    streams with other checkpoints never meet it. Lines that anything else has
    stored are left out. Bad-date lines are dropped; their count per batch goes to
    ``<table>_metrics``.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        folder = _batch_path(f"stream={stream_id(session, checkpoint)}", batch_id)
        stored = read_keyed_table(session, table_path, without=folder).select("row_key")
        kept, bad_dates = ops.skip_bad_dates(batch)
        new = kept.join(stored, "row_key", "left_anti")
        new.write.mode("overwrite").option("compression", "zstd").parquet(f"{table_path}/{folder}")
        dropped = session.createDataFrame(
            [(batch_id, observed(bad_dates, "dropped"))], "batch_id bigint, dropped bigint"
        )
        dropped.write.mode("overwrite").parquet(f"{table_path}_metrics/{folder}")

    rows = new_log_rows(arriving_lines(spark, landing, batch_bytes), tz)
    return _foreach(rows, checkpoint, step)


def dedup_lines_stream(
    spark: SparkSession, landing: str, out: str, checkpoint: str, batch_bytes: int = BATCH_BYTES
) -> StreamingQuery:
    """Writes each distinct line once, the first time it arrives, to a Parquet sink."""
    deduped = first_seen(arriving_lines(spark, landing, batch_bytes))
    return _file_sink(deduped, out, checkpoint)


def totals_stream(
    spark: SparkSession, landing: str, totals: str, checkpoint: str,
    by: list[str] | None = None, tz: str = "UTC", batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Per-host (or per ``by`` key and host) totals of distinct parsed lines, kept as state.

    Deduplication by key and the grouped totals are both stateful operators
    of one query; each micro-batch writes the totals that it changed to its own
    ``batch_id=N`` folder (overwrite, so a replay is harmless).
    ``newest_totals`` reads the current ones.
    """
    rows = new_log_rows(arriving_lines(spark, landing, batch_bytes), tz)
    parsed = rows.where(F.col("date_ms").isNotNull())
    return _changes(daily_host_totals(parsed) if by else host_totals(parsed), totals, checkpoint)


def _changes(grouped: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Writes the groups that each micro-batch changed to a folder of its own."""

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(out, batch_id))

    return _foreach(grouped, checkpoint, step, mode="update")


def newest_totals(
    spark: SparkSession, totals: str, keys: tuple[str, ...] = ("host",), before: int | None = None
) -> DataFrame:
    """The latest row of each group that a stream's batches (``before`` one) have written."""
    changes = spark.read.parquet(totals)
    if before is not None:
        changes = changes.where(F.col("batch_id") < before)
    values = [c for c in changes.columns if c not in (*keys, "batch_id")]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("newest"))
    return newest.select(*keys, "newest.*")


def visits_stream(
    spark: SparkSession, landing: str, visits: str, checkpoint: str,
    gap_ms: int = DEFAULT_GAP_MS, tz: str = "UTC", batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Reports each host's visits while lines arrive, and corrects them when late lines do.

    Each micro-batch writes what it changed to a folder of its own: new and longer
    visits, and those that became part of another one, with no requests left.
    ``reported_visits`` reads the current ones.

    The stream works on the open visits alone, which may still go on: those within a
    gap of the newest request. Finished ones leave the working table. Only for hosts
    with lines from that long ago are they read again from the reports.
    """
    rows = new_log_rows(arriving_lines(spark, landing, batch_bytes), tz)

    def working(batch_id: int) -> str:
        # Two folders in turn: a replayed batch still finds what the one before it left.
        return f"{visits}_open/{batch_id % 2}"

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = host_visits(batch, gap_ms).persist()
        known = fresh.limit(0)
        if batch_id and path_exists(session, working(batch_id - 1)):
            known = session.read.parquet(working(batch_id - 1))
            newest = known.agg(F.max("last_ms")).first()[0] or 0
            late = fresh.where(F.col("first_ms") < newest).select("host").distinct()
            if late.take(1):
                reported = reported_visits(session, visits, before=batch_id)
                finished = reported.where(F.col("last_ms") < newest - gap_ms)
                known = known.unionByName(finished.join(late, "host", "left_semi"))
        parts = known.withColumn("reported", F.lit(True)).unionByName(
            fresh.withColumn("reported", F.lit(False))
        )
        parts = with_visit_start(parts, gap_ms).persist()
        # A visit is as it was reported when that report is its only part.
        as_reported = F.bool_and("reported") & (F.count(F.lit(1)) == 1)
        current = join_visits(parts, as_reported.alias("as_reported"))
        changed = current.where(~F.col("as_reported")).drop("as_reported")
        gone = parts.where(F.col("reported") & (F.col("first_ms") > F.col("visit_ms")))
        gone = gone.withColumns({"requests": F.lit(0), "total_bytes": F.lit(0)})
        changed.unionByName(gone.select(changed.columns)).write.mode("overwrite").parquet(
            _batch_path(visits, batch_id)
        )
        newest = parts.agg(F.max("last_ms")).first()[0] or 0
        still_open = current.drop("as_reported").where(F.col("last_ms") >= newest - gap_ms)
        still_open.write.mode("overwrite").parquet(working(batch_id))
        fresh.unpersist()
        parts.unpersist()

    return _foreach(rows, checkpoint, step)


def reported_visits(spark: SparkSession, visits: str, before: int | None = None) -> DataFrame:
    """The visits as the latest reports (of batches ``before`` one) have them."""
    latest = newest_totals(spark, visits, ("host", "first_ms"), before)
    return latest.where("requests > 0").select(
        "host", "first_ms", "last_ms", "requests", "total_bytes"
    )


def quarantine_stream(
    spark: SparkSession, landing: str, quarantine: str, checkpoint: str,
    tz: str = "UTC", batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Routes every input row whose date cannot be read to the quarantine table.

    These rows alone are deduplicated by ``(source, offset)`` in the stream's
    state, so a re-sent file or a replayed batch adds no duplicate; the file sink's commit
    log makes each batch land once. The other lines go to the loader, which
    reads the same landing folder with its own checkpoint (``ingest_stream``).
    """
    bad = ops.parse_lines(arriving_lines(spark, landing, batch_bytes), tz).where(ops.is_bad_date())
    first = bad.select("source", "offset", "line", "date_text").dropDuplicates(["source", "offset"])
    return _file_sink(first, quarantine, checkpoint)


def merge_store_stream(
    spark: SparkSession, landing: str, base: list[str], delta: str, checkpoint: str,
    tz: str = "UTC", batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Upserts arriving lines into the log store as new cells; stored keys never change.

    Each micro-batch looks its keys up in the store and adds the rows whose
    key is absent, which makes a replay harmless. Every batch reads the keys of
    the store, so batches should be large; ``batch_bytes`` sets their size.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        stp.merge_lines_into_store(batch.sparkSession, base, delta, batch, tz)

    return _foreach(arriving_lines(spark, landing, batch_bytes), checkpoint, step)


def load_counts_stream(
    spark: SparkSession, landing: str, counts: str, checkpoint: str, tz: str = "UTC",
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Keeps per-file counts of positions, distinct lines and load outcomes as rows arrive.

    Positions and line digests of each file are deduplicated in the stream's
    state, and the counts are state too; each micro-batch writes the counts of
    the files it changed. ``newest_totals`` with ``source`` as key reads them.
    """
    rows = arriving_lines(spark, landing, batch_bytes)
    outcomes = ops.parse_lines(rows, tz).select("source", "offset", "outcome")
    lines = rows.select("source", F.unhex(F.md5("line")).alias("digest")).dropDuplicates()
    both = (
        outcomes.dropDuplicates(["source", "offset"])
        .select("source", "outcome")
        .unionByName(lines.select("source", F.lit(None).cast("string").alias("outcome")))
    )
    grouped = both.groupBy("source").agg(
        F.count("outcome").alias("rows"),
        F.count_if(F.col("outcome").isNull()).alias("distinct_lines"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in (ops.PARSED, ops.RAW_ONLY, ops.BAD_DATE)
        ),
    )
    return _changes(grouped, counts, checkpoint)


def _deliver_and_run(
    spark: SparkSession, data_dir: str, landing: str, start: Callable[[], StreamingQuery]
) -> None:
    """First delivery, run until caught up, stop; late delivery, restart, run until caught up."""
    for name in (ACCESS_LINES, LATE_LINES):
        deliver(spark.read.parquet(table(data_dir, name)), landing)
        run_until_caught_up(start())


def ingest_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both deliveries ingested as arriving files with a stop and restart: the keyed table."""
    work = new_workdir(spark, "ingest_stream")
    landing, keyed, ckpt = f"{work}/landing", f"{work}/table", f"{work}/checkpoint"
    _deliver_and_run(spark, data_dir, landing, lambda: ingest_stream(spark, landing, keyed, ckpt))
    return read_keyed_table(spark, keyed).select(*ops.LOG_ROW_COLUMNS)


def dedup_lines_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line emitted once over both arriving deliveries: ``row_key, line``."""
    work = new_workdir(spark, "dedup_lines_stream")
    landing, out, ckpt = f"{work}/landing", f"{work}/lines", f"{work}/checkpoint"
    _deliver_and_run(spark, data_dir, landing, lambda: dedup_lines_stream(spark, landing, out, ckpt))
    return spark.read.parquet(out)


def _totals_job(spark: SparkSession, data_dir: str, name: str, by=None) -> DataFrame:
    work = new_workdir(spark, name)
    landing, totals, ckpt = f"{work}/landing", f"{work}/totals", f"{work}/checkpoint"
    _deliver_and_run(
        spark, data_dir, landing, lambda: totals_stream(spark, landing, totals, ckpt, by=by)
    )
    return newest_totals(spark, totals, (*(by or ()), "host"))


def host_totals_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-host totals kept while both deliveries stream in: ``host, requests, total_bytes``."""
    return _totals_job(spark, data_dir, "host_totals_stream").select(
        "host", "requests", "total_bytes"
    )


def daily_host_totals_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day and host totals kept while lines stream in, late lines included."""
    return _totals_job(spark, data_dir, "daily_host_totals_stream", by=["day"]).select(
        "day", "host", "requests", "total_bytes"
    )


def correlate_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host correlation report from totals kept over the stream, written once input ends."""
    work = new_workdir(spark, "correlate_stream")
    totals = _totals_job(spark, data_dir, "correlate_stream_totals")
    write_text_report(correlation_report(totals), f"{work}/report")
    return stp.read_report(spark, f"{work}/report")


def quarantine_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table kept while both deliveries stream in; other lines go to the loader."""
    work = new_workdir(spark, "quarantine_stream")
    landing, quarantine, keyed = f"{work}/landing", f"{work}/quarantine", f"{work}/table"

    def start_both() -> StreamingQuery:
        loader = ingest_stream(spark, landing, keyed, f"{work}/checkpoint-loader")
        run_until_caught_up(loader)
        return quarantine_stream(spark, landing, quarantine, f"{work}/checkpoint-quarantine")

    _deliver_and_run(spark, data_dir, landing, start_both)
    return spark.read.parquet(quarantine)


def merge_store_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log store after both deliveries streamed into it: flat keyed rows."""
    from loglens.operators.store import flatten_log_cells

    work = new_workdir(spark, "merge_store_stream")
    landing, delta, ckpt = f"{work}/landing", f"{work}/cells", f"{work}/checkpoint"
    base = store(data_dir)
    _deliver_and_run(
        spark, data_dir, landing, lambda: merge_store_stream(spark, landing, base, delta, ckpt)
    )
    return flatten_log_cells(stp.store_cells(spark, base, delta))


def load_counts_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file load outcome counts kept while both deliveries stream in."""
    work = new_workdir(spark, "load_counts_stream")
    landing, counts, ckpt = f"{work}/landing", f"{work}/counts", f"{work}/checkpoint"
    _deliver_and_run(spark, data_dir, landing, lambda: load_counts_stream(spark, landing, counts, ckpt))
    return newest_totals(spark, counts, ("source",))


def host_sessions_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's visits, reported and corrected while both deliveries stream in."""
    work = new_workdir(spark, "host_sessions_stream")
    landing, visits, ckpt = f"{work}/landing", f"{work}/visits", f"{work}/checkpoint"
    _deliver_and_run(spark, data_dir, landing, lambda: visits_stream(spark, landing, visits, ckpt))
    return reported_visits(spark, visits)
