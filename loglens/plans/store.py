"""Jobs that read and extend the log store in cell form.

The store is a list of cell-table paths: the exported base table plus the
delta folders that merges and repairs append to. New data is only ever added
as new cells or newer cell versions; no stored file is rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loglens.functions import ntz_literal
from loglens.operators.erasure import folded_names, keys_of_hosts, without_keys
from loglens.operators.lines import LOG_ROW_COLUMNS, parse_lines
from loglens.operators.stats import correlation_report
from loglens.operators.store import parsed_store_rows, store_raw_only, store_rows
from loglens.operators.totals import host_totals
from loglens.operators.unmatched import recovered_requests
from loglens.plans.ingest import load_rows
from loglens.plans.workspace import materialize
from loglens.sources.cells import FIELD_CELLS, LINE_CELL, append_cells, log_rows_to_cells, read_cells
from loglens.sources.tables import observed, path_exists, read_keyed_table, write_text_report


def store_cells(
    spark: SparkSession, paths: list[str] | tuple[str, ...], delta: str | None = None
) -> DataFrame:
    """Cells of a store given as cell tables (paths, folders or globs).

    ``delta`` is a folder that a merge or repair appends to, and may not exist
    yet; every other path must.
    """
    added = [delta] if delta and path_exists(spark, delta) else []
    return read_cells(spark, *paths, *added)


def correlate_store(
    spark: SparkSession, store: list[str] | tuple[str, ...], out: str | None = None
) -> DataFrame:
    """Correlation report over the hosts of a store; written to ``out`` when given.

    Reads only the host and size cells. When ``out`` is given the report is
    written as one text file and the returned frame reads it back, so the
    store is scanned once.
    """
    cells = store_cells(spark, store)
    return _reported(spark, correlation_report(host_totals(parsed_store_rows(cells))), out)


def correlate_table(spark: SparkSession, table: str, out: str | None = None) -> DataFrame:
    """Correlation report over the hosts of a keyed log table; written to ``out`` when given."""
    if not path_exists(spark, table):
        raise FileNotFoundError(f"no keyed log table at {table}")
    rows = read_keyed_table(spark, table)
    return _reported(spark, correlation_report(host_totals(rows)), out)


def _reported(spark: SparkSession, report: DataFrame, out: str | None) -> DataFrame:
    if out is None:
        return report
    write_text_report(report, out)
    return read_report(spark, out)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A written report as ``pos, stat, value`` rows."""
    from loglens.operators.stats import STAT_LABELS

    parts = F.split(F.col("value"), "\t", 2)
    labels = F.array(*[F.lit(s) for s in STAT_LABELS])
    return spark.read.text(path).select(
        F.array_position(labels, parts[0]).cast("int").alias("pos"),
        parts[0].alias("stat"),
        parts[1].cast("double").alias("value"),
    )


def rows_absent_from_store(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Keyed log rows whose key has no cell in the store.

    Every stored key has a raw line cell, so the keys of those cells, one per
    version, are all that the anti join reads of the store.
    """
    stored = cells.where((F.col("family") == LINE_CELL[0]) & (F.col("qualifier") == LINE_CELL[1]))
    keys = stored.select(F.lower(F.hex("row_key")).alias("row_key"))
    return rows.join(keys, "row_key", "left_anti")


def merge_lines_into_store(
    spark: SparkSession,
    store: list[str] | tuple[str, ...],
    delta: str,
    lines: DataFrame,
    tz: str = "UTC",
) -> int:
    """Adds the keyed rows of ``lines`` whose key the store lacks, as cells in ``delta``.

    Stored keys keep their values even where a fresh load would differ. Bad-date
    lines add nothing. Running it again adds nothing. Returns the number of
    keys added.
    """
    rows, _ = load_rows(lines, tz)
    added = Observation()
    fresh = rows_absent_from_store(rows, store_cells(spark, store, delta))
    fresh = fresh.select(*LOG_ROW_COLUMNS).observe(added, F.count(F.lit(1)).alias("keys"))
    append_cells(log_rows_to_cells(fresh), delta)
    return observed(added, "keys") or 0


def reparse_store(
    spark: SparkSession, store: list[str] | tuple[str, ...], delta: str, tz: str = "UTC"
) -> int:
    """Reads every stored line again in ``tz`` and writes changed fields as newer versions.

    Only keys whose line matches and whose date reads are considered; a field
    gets a new cell version when its fresh value differs from the stored one.
    The new version's time is the current time, or one microsecond after the
    key's newest cell if that is later, so it is always the newest. Old
    versions stay. Returns the number of keys changed; a second run changes
    none.
    """
    cells = store_cells(spark, store, delta)
    rows = store_rows(cells, with_last_ts=True)
    stored_names = ["host", "date_ms", "path", "bytes"]
    stored = rows.select(
        "row_key", "line", "last_ts", *[F.col(c).alias(f"old_{c}") for c in stored_names]
    )
    fresh = parse_lines(stored, tz).where(F.col("outcome") == "parsed")
    differs = {c: ~F.col(f"old_{c}").eqNullSafe(F.col(c)) for c in stored_names}
    any_change = differs["host"] | differs["date_ms"] | differs["path"] | differs["bytes"]
    changed = fresh.where(any_change)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    new_ts = F.greatest(
        ntz_literal(now), F.col("last_ts") + F.expr("INTERVAL 1 MICROSECOND")
    )
    counted = Observation()
    changed = changed.observe(counted, F.count(F.lit(1)).alias("keys"))
    new_cells = F.array_compact(
        F.array(
            *[
                F.when(
                    differs[c],
                    F.struct(
                        F.lit(FIELD_CELLS[c][0]).alias("family"),
                        F.lit(FIELD_CELLS[c][1]).alias("qualifier"),
                        F.col(c).cast("string").cast("binary").alias("value"),
                    ),
                )
                for c in stored_names
            ]
        )
    )
    out = changed.select(
        F.unhex("row_key").alias("row_key"), new_ts.alias("ts"), F.explode(new_cells).alias("c")
    ).select("row_key", "c.family", "c.qualifier", "ts", "c.value")
    append_cells(out, delta)
    return observed(counted, "keys") or 0


def erase_hosts(
    spark: SparkSession, store: list[str] | tuple[str, ...], hosts: list[str] | tuple[str, ...], out: str
) -> dict[str, int]:
    """Writes the store without anything it holds about listed hosts to the new table ``out``.

    All versions of an erased key go, its raw line included. Returns the number of keys
    erased for each host, in small letters. The old store is left to its owner to delete,
    once nobody reads it any more.
    """
    cells = read_cells(spark, *store)
    erased = materialize(spark, keys_of_hosts(cells, hosts), "erased-keys")
    without_keys(cells, erased).write.mode("errorifexists").parquet(out)
    counts = {r.host: r["count"] for r in erased.groupBy("host").count().collect()}
    return {host: counts.get(host, 0) for host in folded_names(hosts)}


def recover_raw_lines(
    spark: SparkSession, store: list[str] | tuple[str, ...], delta: str, tz: str = "UTC"
) -> tuple[DataFrame, int]:
    """Adds the fields of requests that the accepted form rejected to the store, as cells in ``delta``.

    Returns the recovered rows and how many lines remain without fields. Stored cells
    stay as they are, and a second run finds nothing to recover.
    """
    raw_only = materialize(spark, store_raw_only(store_cells(spark, store, delta)), "raw-only")
    found = materialize(spark, recovered_requests(raw_only, tz), "recovered")
    fields = log_rows_to_cells(found.withColumnRenamed("size_text", "bytes"))
    append_cells(fields.where(F.col("family") != LINE_CELL[0]), delta)
    rows = found.withColumn("bytes", F.col("size_text").try_cast("bigint")).drop("size_text")
    return rows, raw_only.count() - found.count()


def write_rows_as_cells(rows: DataFrame, out: str, ts: dt.datetime | None = None) -> None:
    """Writes keyed log rows in the store's cell form to a new cell table."""
    log_rows_to_cells(rows, ts).write.mode("errorifexists").parquet(out)
