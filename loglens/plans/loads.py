"""Jobs that write: loads into the keyed table, store merges and repairs.

Each job takes ``(spark, data_dir)``, runs its writes under a fresh folder in
the shared checkpoint location, and returns a DataFrame over what it wrote.
"""

from __future__ import annotations

import hashlib
import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import lines as ops
from loglens.operators.stats import correlation_report
from loglens.operators.store import flatten_log_cells
from loglens.operators.totals import checked_byte_sum, host_totals
from loglens.plans import ingest as ing
from loglens.plans import store as stp
from loglens.plans.data import ACCESS_LINES, LATE_LINES, deliveries, store, table
from loglens.plans.workspace import new_workdir
from loglens.sources.cells import read_cells
from loglens.sources.lines import read_log_lines
from loglens.sources.tables import (
    LOG_ROWS_SCHEMA,
    path_exists,
    read_keyed_table,
    upsert_rows,
    write_text_report,
)

log = logging.getLogger(__name__)


def _write_metrics(spark: SparkSession, path: str, metrics: dict) -> None:
    """Keeps a load's counters as a one-line JSON file next to its output."""
    spark.createDataFrame([(json.dumps(metrics),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def ingest_logs(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Loads both deliveries into a new keyed table; bad-date lines are dropped and counted."""
    work = new_workdir(spark, "ingest_logs")
    result = ing.ingest_logs(spark, deliveries(data_dir), f"{work}/table", tz)
    log.info("ingest_logs added %d rows, dropped %d bad-date lines", result.added, result.dropped)
    _write_metrics(spark, f"{work}/metrics", {"added": result.added, "dropped": result.dropped})
    return read_keyed_table(spark, f"{work}/table")


def ingest_logs_strict(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Loads both deliveries, failing the whole load on any matched line with an unreadable date."""
    work = new_workdir(spark, "ingest_logs_strict")
    ing.ingest_logs(spark, deliveries(data_dir), f"{work}/table", tz, on_bad_date=ing.FAIL)
    return read_keyed_table(spark, f"{work}/table")


def skip_bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed rows of both deliveries without bad-date lines; the drop count is kept beside them."""
    work = new_workdir(spark, "skip_bad_dates")
    result = ing.ingest_logs(spark, deliveries(data_dir), f"{work}/table")
    log.info("skip_bad_dates dropped %d lines", result.dropped)
    _write_metrics(spark, f"{work}/dropped", {"dropped": result.dropped})
    return read_keyed_table(spark, f"{work}/table")


def quarantine_bad_dates(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Writes the quarantine table of input rows whose date cannot be read, and returns it."""
    out = f"{new_workdir(spark, 'quarantine')}/quarantine"
    lines = read_log_lines(spark, *deliveries(data_dir))
    ops.quarantine_bad_dates(lines, tz).write.parquet(out)
    return spark.read.parquet(out)


def upsert_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the first delivery, the late one, then the late one again; rows added and held."""
    work = new_workdir(spark, "upsert_deliveries")
    access = read_log_lines(spark, table(data_dir, ACCESS_LINES))
    late = read_log_lines(spark, table(data_dir, LATE_LINES))
    report = ing.upsert_loads(spark, [access, late, late], f"{work}/table")
    return spark.createDataFrame(report, "load_no int, added bigint, total bigint")


def rezone_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivery read in UTC as version 1, late delivery in New York time as version 2."""
    out = f"{new_workdir(spark, 'rezone_reload')}/table"
    access = read_log_lines(spark, table(data_dir, ACCESS_LINES))
    late = read_log_lines(spark, table(data_dir, LATE_LINES))
    ing.rezone_reload(spark, [(access, "UTC"), (late, "America/New_York")], out)
    return spark.read.schema(LOG_ROWS_SCHEMA).parquet(out)


def backfill_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads both deliveries one file day at a time: ``day, added, held`` per day."""
    work = new_workdir(spark, "backfill_by_day")
    return ing.backfill_by_day(spark, deliveries(data_dir), f"{work}/table", f"{work}/progress")


def load_one_file(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Loads one log file (default: the first by name) strictly into a new keyed table."""
    access = table(data_dir, ACCESS_LINES)
    if source is None:
        source = spark.read.parquet(access).agg(F.min("source")).first()[0]
    work = new_workdir(spark, "load_one_file")
    ing.load_one_file(spark, [access], source, f"{work}/table")
    return read_keyed_table(spark, f"{work}/table")


def host_totals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keeps a per-host totals table current across three loads; the repeated load adds nothing.

    For each load, the rows it adds are first staged (once: a staged load is
    reused on restart), then the totals table gets a new version folder made
    from the previous version plus the staged rows' totals, then the staged
    rows are appended to the keyed table by key. A restart at any point
    repeats the unfinished steps without counting a row twice.
    """
    work = new_workdir(spark, "host_totals_incremental")
    keyed, totals = f"{work}/table", f"{work}/totals"
    access = read_log_lines(spark, table(data_dir, ACCESS_LINES))
    late = read_log_lines(spark, table(data_dir, LATE_LINES))
    loads = [(ACCESS_LINES, access), (LATE_LINES, late), (f"{LATE_LINES} again", late)]
    last = incremental_totals(spark, loads, keyed, totals)
    return spark.read.parquet(last)


def incremental_totals(
    spark: SparkSession,
    loads: list[tuple[str, DataFrame]],
    keyed: str,
    totals: str,
    tz: str = "UTC",
) -> str:
    """Runs named loads in order, keeping versioned host totals; returns the newest totals folder.

    A load is known by its name: one that was finished under this name, in this
    or an earlier call, is skipped.
    """
    for name, lines in loads:
        apply_load(spark, lines, keyed, totals, name, tz)
    return f"{totals}/v={max(finished_loads(spark, totals).values())}"


def finished_loads(spark: SparkSession, totals: str) -> dict[str, int]:
    """The version that each finished load wrote, by the load's name."""
    done = f"{totals}/_finished"
    if not path_exists(spark, done):
        return {}
    return {r.name: r.version for r in spark.read.parquet(done).collect()}


def apply_load(
    spark: SparkSession, lines: DataFrame, keyed: str, totals: str, name: str, tz: str = "UTC"
) -> None:
    """Applies the load called ``name`` to the keyed table and the versioned totals.

    Steps, each safe to repeat: (1) stage the rows this load adds (keys the
    table lacks), kept once staged; (2) write the next version of the totals,
    the newest one plus the staged rows' totals per host; (3) append the
    staged rows to the keyed table by key; (4) record the load as finished. A
    finished load is skipped, so a repeat adds nothing.
    """
    finished = finished_loads(spark, totals)
    if name in finished:
        return
    newest = max(finished.values(), default=0)
    staged = f"{totals}/_added/{hashlib.md5(name.encode()).hexdigest()}"
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        rows, _ = ing.load_rows(lines, tz)
        stored = read_keyed_table(spark, keyed).select("row_key")
        new = rows.join(stored, "row_key", "left_anti")
        new.write.mode("overwrite").option("compression", "zstd").parquet(staged)
    added = spark.read.schema(LOG_ROWS_SCHEMA).parquet(staged)
    merged = host_totals(added)
    if newest:
        merged = merged.unionByName(spark.read.parquet(f"{totals}/v={newest}"))
    merged = merged.groupBy("host").agg(
        F.sum("requests").alias("requests"), checked_byte_sum("total_bytes").alias("total_bytes")
    )
    merged.write.mode("overwrite").parquet(f"{totals}/v={newest + 1}")
    upsert_rows(spark, added, keyed)
    record = spark.createDataFrame([(name, newest + 1)], "name string, version int")
    record.write.mode("append").parquet(f"{totals}/_finished")


def merge_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts both deliveries into the store as new cells; returns the merged store's rows."""
    delta = f"{new_workdir(spark, 'merge_into_store')}/cells"
    lines = read_log_lines(spark, *deliveries(data_dir))
    added = stp.merge_lines_into_store(spark, store(data_dir), delta, lines)
    log.info("merge_into_store added %d keys", added)
    return flatten_log_cells(stp.store_cells(spark, store(data_dir), delta))


def merge_and_correlate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly job: merge both deliveries into the store, then report its host correlation."""
    work = new_workdir(spark, "merge_and_correlate")
    delta = f"{work}/cells"
    lines = read_log_lines(spark, *deliveries(data_dir))
    stp.merge_lines_into_store(spark, store(data_dir), delta, lines)
    return stp.correlate_store(spark, store(data_dir) + [delta], f"{work}/report")


def reparse_store_dates(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Rereads every stored line in ``tz``, writes changed fields as new versions, returns the store."""
    delta = f"{new_workdir(spark, 'reparse_store_dates')}/cells"
    changed = stp.reparse_store(spark, store(data_dir), delta, tz)
    log.info("reparse_store_dates changed %d keys", changed)
    return flatten_log_cells(stp.store_cells(spark, store(data_dir), delta))


def erase_hosts(
    spark: SparkSession, data_dir: str, hosts: tuple[str, ...] = ("gw-proxy.cachefarm.example",)
) -> DataFrame:
    """Writes the store without the listed hosts and returns its cells; the counts are kept beside them."""
    work = new_workdir(spark, "erase_hosts")
    erased = stp.erase_hosts(spark, store(data_dir), hosts, f"{work}/cells")
    log.info("erase_hosts erased %d keys of %d hosts", sum(erased.values()), len(erased))
    _write_metrics(spark, f"{work}/erased", erased)
    return read_cells(spark, f"{work}/cells")


def recover_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovers stored requests that the log form rejected; the counts are kept beside their cells."""
    work = new_workdir(spark, "recover_raw_lines")
    rows, remaining = stp.recover_raw_lines(spark, store(data_dir), f"{work}/cells")
    recovered = rows.count()
    log.info("recover_raw_lines recovered %d lines, %d remain", recovered, remaining)
    _write_metrics(spark, f"{work}/metrics", {"recovered": recovered, "remaining": remaining})
    return rows


def write_log_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes both deliveries' keyed rows in the store's cell form and returns the cells."""
    out = f"{new_workdir(spark, 'write_log_cells')}/cells"
    rows, _ = ing.load_rows(read_log_lines(spark, *deliveries(data_dir)))
    stp.write_rows_as_cells(rows, out)
    return spark.read.parquet(out)


def correlate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end from both deliveries' lines to the eight-row report, written as a file."""
    work = new_workdir(spark, "correlate_deliveries")
    rows = ops.distinct_requests(read_log_lines(spark, *deliveries(data_dir)))
    write_text_report(correlation_report(host_totals(rows)), f"{work}/report")
    return stp.read_report(spark, f"{work}/report")
