"""Loading log deliveries into the keyed log table.

One load is one Spark plan: read the line tables, strip the byte-order mark,
deal the lines out by their key, keep one copy of each, parse each distinct line once, apply the bad-date policy, anti-join against the stored
keys and append. Because only absent keys are appended, a load can be
repeated, resumed after a stop, or split into parts (by day, by file) and the
table ends up the same.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.lines import (
    LOG_ROW_COLUMNS,
    build_log_rows,
    dealt_by_key,
    fail_on_bad_dates,
    file_day,
    is_bad_date,
    skip_bad_dates,
)
from loglens.sources.lines import delivered_files, read_lines, read_log_lines
from loglens.sources.tables import observed, path_exists, read_keyed_table, upsert_rows

SKIP, FAIL = "skip", "fail"
#: Files that a backfill stages for each day, at most.
_FILES_PER_DAY = 32


@dataclass
class LoadResult:
    """What one load did: keys added, and bad-date lines dropped (skip policy)."""

    added: int
    dropped: int | None = None


def load_rows(lines: DataFrame, tz: str = "UTC", on_bad_date: str = SKIP):
    """Keyed log rows of the distinct lines, with the bad-date policy applied.

    Returns ``(rows, observation)``; the observation, read after an action,
    holds ``dropped`` under the skip policy and is None under the fail policy.
    """
    rows = build_log_rows(lines, tz)
    if on_bad_date == SKIP:
        return skip_bad_dates(rows)
    if on_bad_date == FAIL:
        return fail_on_bad_dates(rows), None
    raise ValueError(f"on_bad_date must be {SKIP!r} or {FAIL!r}, not {on_bad_date!r}")


def ingest_lines(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    tz: str = "UTC",
    on_bad_date: str = SKIP,
    check_keys: bool = True,
) -> LoadResult:
    """Loads a frame of lines (``line`` and, for BOM removal upstream, ``offset``).

    Under the fail policy a bad-date line fails the Spark job, which then
    commits nothing; if this load created the table folder, it removes it.
    ``check_keys=False`` appends without looking up stored keys, for callers
    that know the table holds none of these lines.
    """
    created = not path_exists(spark, table)
    rows, observation = load_rows(lines, tz, on_bad_date)
    try:
        added = upsert_rows(spark, rows, table, check_keys)
    except Exception:
        if created and on_bad_date == FAIL:
            _remove_own_folder(spark, table)
        raise
    if observation is None:
        return LoadResult(added)
    dropped = observed(observation, "dropped")
    if dropped is None:
        dropped = build_log_rows(lines, tz).where(is_bad_date()).count()
    return LoadResult(added, dropped)


def ingest_logs(
    spark: SparkSession,
    paths: list[str] | tuple[str, ...],
    table: str,
    tz: str = "UTC",
    on_bad_date: str = SKIP,
    text: bool = False,
) -> LoadResult:
    """Loads line tables (paths, folders or globs) into the keyed table at ``table``.

    With ``text`` the paths are raw log files instead.

    ``tz`` is the zone the clock times in the lines are read in; the offset
    written in each line is ignored. ``on_bad_date='skip'`` drops lines whose
    date cannot be read and reports how many; ``'fail'`` aborts the load.
    """
    return ingest_lines(spark, read_lines(spark, *paths, text=text), table, tz, on_bad_date)


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path):
        fs.delete(hadoop_path, True)


def upsert_loads(
    spark: SparkSession, loads: list[DataFrame], table: str, tz: str = "UTC"
) -> list[tuple[int, int, int]]:
    """Runs loads in order into one table: ``(load_no, added, total)`` per load."""
    total = read_keyed_table(spark, table).count()
    report = []
    for number, lines in enumerate(loads, start=1):
        result = ingest_lines(spark, lines, table, tz)
        total += result.added
        report.append((number, result.added, total))
    return report


def newest_version_wins(versions: list[tuple[int, DataFrame]]) -> DataFrame:
    """One row per key from versioned row sets; a key takes all columns of its newest version.

    A union and one aggregate on the key (``max_by`` over the version), so
    the versions are not joined pairwise.
    """
    tagged = None
    for version, rows in versions:
        part = rows.select(F.lit(version).alias("_version"), *LOG_ROW_COLUMNS)
        tagged = part if tagged is None else tagged.unionByName(part)
    fields = F.struct(*LOG_ROW_COLUMNS[1:])
    newest = tagged.groupBy("row_key").agg(F.max_by(fields, F.col("_version")).alias("v"))
    return newest.select("row_key", *[F.col(f"v.{c}").alias(c) for c in LOG_ROW_COLUMNS[1:]])


def rezone_reload(
    spark: SparkSession, versions: list[tuple[DataFrame, str]], out: str
) -> None:
    """Loads line sets as successive versions, each read in its own zone, into a new table.

    ``versions`` lists ``(lines, tz)`` oldest first. Every key keeps the
    columns of the newest version that holds it. The result goes to the new
    location ``out``; no existing table is modified.
    """
    tagged = []
    for version, (lines, tz) in enumerate(versions, start=1):
        rows, _ = load_rows(lines, tz)
        tagged.append((version, rows))
    newest_version_wins(tagged).write.mode("errorifexists").parquet(out)


def load_one_file(
    spark: SparkSession,
    paths: list[str] | tuple[str, ...],
    source: str,
    table: str,
    text: bool = False,
) -> LoadResult:
    """Loads the lines of one log file, failing the whole load on an unreadable date.

    The file is selected with a filter on ``source`` that reaches the scan; other
    files are not read. With ``text`` the paths are raw log files, and ``source``
    is a file's full path as Spark names it. After a failure the table is as
    before.
    """
    lines = read_lines(spark, *paths, text=text).where(F.col("source") == source)
    return ingest_lines(spark, lines, table, on_bad_date=FAIL)


def first_days(lines: DataFrame) -> DataFrame:
    """Every distinct line with its key and the first file day it appears on."""
    dated = dealt_by_key(lines.select("line", file_day("source").alias("day")))
    return dated.groupBy("row_key").agg(F.any_value("line").alias("line"), F.min("day").alias("day"))


def backfill_by_day(
    spark: SparkSession,
    paths: list[str] | tuple[str, ...],
    table: str,
    progress: str,
    tz: str = "UTC",
) -> DataFrame:
    """Loads deliveries one file day at a time, oldest first, resumable after any day.

    A file's day is the date ending its path; files without one come last, as a
    NULL day. Returns ``day, added, held`` for every day of the deliveries:
    the rows this run added, and the rows of the table after that day. A day
    that an earlier run finished adds 0.

    The distinct lines are staged once with the first day they appear on,
    partitioned by that day, so each day's load reads only its own partition.
    Staging and the record of finished days belong to the delivered files, known by
    path, size and time of change: the same files resume, other or replaced ones are
    staged anew in the same ``progress`` folder.

    Stored keys are looked up once in a run that is not stopped: the staged days
    hold disjoint lines, and what the table already held is removed at staging, so
    each day is a plain append. After a stop, others may have loaded the same lines,
    and the last day's rows may be in the table, so a resumed run checks every day's
    keys.
    """
    lines = read_log_lines(spark, *paths)
    files = "\n".join(delivered_files(spark, *paths))
    progress = f"{progress}/{hashlib.md5(files.encode()).hexdigest()}"
    staged, file_days, log = (f"{progress}/{name}" for name in ("lines", "file_days", "finished"))
    resuming = path_exists(spark, f"{staged}/_SUCCESS")
    if not resuming:
        stored = read_keyed_table(spark, table).select("row_key")
        new = first_days(lines).join(stored, "row_key", "left_anti")
        spread = F.pmod(F.xxhash64("line"), F.lit(_FILES_PER_DAY))
        new.select("line", "day").repartition("day", spread).write.mode("overwrite").partitionBy(
            "day"
        ).parquet(staged)
    if not path_exists(spark, f"{file_days}/_SUCCESS"):
        days = lines.select(file_day("source").alias("day")).distinct()
        days.write.mode("overwrite").parquet(file_days)
    done = set()
    if path_exists(spark, log):
        done = {r.day for r in spark.read.parquet(log).select("day").collect()}
    held = read_keyed_table(spark, table).count()
    report = []
    for day in [r.day for r in spark.read.parquet(file_days).orderBy(F.asc_nulls_last("day")).collect()]:
        added = 0
        if day not in done:
            of_day = spark.read.schema("line string, day date").parquet(staged)
            of_day = of_day.where(F.col("day").eqNullSafe(F.lit(day).cast("date"))).select("line")
            added = ingest_lines(spark, of_day, table, tz, check_keys=resuming).added
            held += added
            spark.createDataFrame([(day,)], "day date").write.mode("append").parquet(log)
        report.append((day, added, held))
    return spark.createDataFrame(report, "day date, added bigint, held bigint")
