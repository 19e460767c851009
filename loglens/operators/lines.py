"""Operators over log lines: dedup, keys, parsing and load outcomes.

Input frames carry at least ``line``; frames read from deliveries also carry
``source`` (the log file) and ``offset`` (byte offset of the line in it).
Every operator is a DataFrame-in, DataFrame-out function built from Spark
expressions, so it composes with ``DataFrame.transform``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import (
    MILLIS_PER_DAY,
    epoch_millis,
    matches_log_form,
    row_key,
    with_local_millis,
    with_log_fields,
)

LOG_ROW_COLUMNS = ["row_key", "line", "host", "date_ms", "path", "bytes"]

PARSED, RAW_ONLY, BAD_DATE = "parsed", "raw_only", "bad_date"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line text (exact comparison; the empty line counts).

    A NULL is no line and is left out. Planned as a hash aggregate with
    map-side combine, so repeated rows and a hot line collapse before the
    shuffle.
    """
    return lines.select("line").where(F.col("line").isNotNull()).distinct()


def dealt_by_key(lines: DataFrame) -> DataFrame:
    """The rows with their line's content key, ``row_key``, dealt to the tasks by that key.

    Only the rows themselves are shuffled: the key is made again where they arrive.
    Copies of a line meet in one task. Grouping by the key, or joining on it, needs no
    further shuffle, and no task holds the text of a whole input split before the first.
    """
    return lines.repartition(row_key("line")).select(row_key("line").alias("row_key"), "*")


def keyed_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line text with its content key: ``row_key, line``.

    The comparison is exact, and the empty line counts; a NULL is no line and is left out.
    A join on the key that follows finds the rows where they are, so the text moves once.
    """
    keyed = dealt_by_key(lines.select("line").where(F.col("line").isNotNull()))
    return keyed.groupBy("row_key").agg(F.any_value("line").alias("line"))


def with_row_key(lines: DataFrame) -> DataFrame:
    """Distinct lines with their content key: ``row_key, line``."""
    return keyed_lines(lines)


def dedup_lines(lines: DataFrame) -> DataFrame:
    """One keyed row per distinct line with ``copies``, the input rows carrying it."""
    return dealt_by_key(lines.select("line")).groupBy("row_key").agg(
        F.any_value("line").alias("line"), F.count(F.lit(1)).alias("copies")
    )


def _parsed(df: DataFrame, tz: str) -> DataFrame:
    """Adds ``host, date_text, path, size_text, date_ms`` to a frame with ``line``.

    Each regular expression runs once per row; filters on the parsed fields
    stay above the parse instead of repeating it.
    """
    parsed = with_local_millis(with_log_fields(df), "date_text", "_local_ms")
    date_ms = F.when(F.col("host").isNotNull(), epoch_millis(F.col("_local_ms"), tz))
    return parsed.withColumn("date_ms", date_ms).drop("_local_ms")


def parse_log_fields(lines: DataFrame) -> DataFrame:
    """Distinct lines split into their four text fields, without reading the date.

    Columns ``row_key, line, host, date_text, path, size_text``; the fields
    are NULL for a line that does not wholly match the accepted form.
    """
    fields = with_log_fields(keyed_lines(lines))
    return fields.select("row_key", "line", "host", "date_text", "path", "size_text")


def parse_lines(df: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per input row: the parsed fields, ``bytes`` and the load ``outcome``.

    Keeps the input columns. ``outcome`` is ``parsed`` (matches and the date
    reads), ``bad_date`` (matches, date unreadable) or ``raw_only`` (no match).
    """
    parsed = _parsed(df, tz)
    return parsed.withColumn("bytes", F.col("size_text").try_cast("bigint")).withColumn(
        "outcome", outcome(F.col("host"), F.col("date_ms"))
    )


def outcome(host: Column, date_ms: Column) -> Column:
    """Load outcome of a parsed line: parsed, bad_date or raw_only."""
    return (
        F.when(host.isNull(), F.lit(RAW_ONLY))
        .when(date_ms.isNull(), F.lit(BAD_DATE))
        .otherwise(F.lit(PARSED))
    )


def lenient_event_time(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Matching distinct lines with their date text read leniently.

    Columns ``row_key, date_text, date_ms``; ``date_ms`` is NULL when the date
    text cannot be read.
    """
    parsed = _parsed(keyed_lines(lines), tz)
    return parsed.where(F.col("host").isNotNull()).select("row_key", "date_text", "date_ms")


def build_log_rows(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """One keyed log row per distinct line, bad-date lines included.

    ``row_key, line`` always; ``host, path, bytes`` when the line matches;
    ``date_ms`` when its date also reads. ``bytes`` is NULL for a size beyond
    a 64-bit integer, which the totals operators reject.
    """
    return parse_lines(keyed_lines(lines), tz).select(*LOG_ROW_COLUMNS)


def distinct_requests(lines: DataFrame, tz: str = "UTC", *more: Column) -> DataFrame:
    """The parsed rows of distinct lines without their text: ``host, date_ms, bytes``.

    ``more`` are further columns made from a parsed line. Lines are parsed where
    they are read, and told apart by their 16-byte digest, so reports that need no
    text shuffle none.
    """
    parsed = parse_lines(lines.select("line"), tz).where(F.col("outcome") == PARSED)
    digest = F.unhex(F.md5("line")).alias("digest")
    return parsed.select(digest, "host", "date_ms", "bytes", *more).distinct().drop("digest")


def is_bad_date(host: Column | str = "host", date_ms: Column | str = "date_ms") -> Column:
    host = F.col(host) if isinstance(host, str) else host
    date_ms = F.col(date_ms) if isinstance(date_ms, str) else date_ms
    return host.isNotNull() & date_ms.isNull()


def skip_bad_dates(rows: DataFrame):
    """Drops rows whose line matches but whose date does not read.

    Returns ``(rows, observation)``; after an action on the rows,
    ``observation.get["dropped"]`` is the number of rows left out. Raw-only
    rows are never dropped.
    """
    from pyspark.sql import Observation

    observation = Observation()
    observed = rows.observe(
        observation, F.count_if(is_bad_date()).alias("dropped")
    )
    return observed.where(~is_bad_date()), observation


def fail_on_bad_dates(rows: DataFrame) -> DataFrame:
    """The rows unchanged, but any action fails on a matched line with an unreadable date.

    The check sits inside the filter, so it cannot be pruned away, and the
    error names the offending line.
    """
    check = F.when(
        is_bad_date(),
        F.raise_error(F.concat(F.lit("unreadable date in log line: "), F.col("line"))),
    )
    return rows.where(check.isNull())


def raw_only_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines that do not match the accepted form: ``row_key, line, sources``.

    ``sources`` counts the distinct files carrying the line. Grouping on
    ``(line, source)`` first keeps the per-line work map-side combined.
    """
    per_source = lines.select("line", "source").distinct()
    unmatched = per_source.where(~matches_log_form("line"))
    return unmatched.groupBy("line").agg(F.count(F.lit(1)).alias("sources")).select(
        row_key("line").alias("row_key"), "line", "sources"
    )


def quarantine_bad_dates(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Input rows that match but whose date does not read: ``source, offset, line, date_text``.

    One row per ``(source, offset)``: rows repeated by a doubly listed file are
    copies and give one row. The rare bad rows are filtered before the dedup
    shuffle.
    """
    parsed = _parsed(lines.select("source", "offset", "line"), tz)
    bad = parsed.where(is_bad_date())
    return bad.select("source", "offset", "line", "date_text").dropDuplicates(
        ["source", "offset"]
    )


def load_outcome_counts(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per source file: rows, distinct lines and rows per load outcome.

    Lines are parsed where they are read, then counted per file and digest, so
    no text is shuffled, and summed per file.
    """
    parsed = parse_lines(lines.select("source", "line"), tz)
    digest = F.unhex(F.md5("line")).alias("digest")
    per_line = parsed.groupBy("source", digest, "outcome").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("source").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum(F.when(F.col("outcome") == PARSED, F.col("n")).otherwise(0)).alias(PARSED),
        F.sum(F.when(F.col("outcome") == RAW_ONLY, F.col("n")).otherwise(0)).alias(RAW_ONLY),
        F.sum(F.when(F.col("outcome") == BAD_DATE, F.col("n")).otherwise(0)).alias(BAD_DATE),
    )


def file_day(source: Column | str = "source") -> Column:
    """The date in ``yyyy-mm-dd`` form that ends a log file's path; NULL where there is none."""
    source = F.col(source) if isinstance(source, str) else source
    return F.regexp_extract(source, r"(\d{4}-\d{2}-\d{2})$", 1).try_cast("date")


def event_day(date_ms: Column | str = "date_ms") -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    date_ms = F.col(date_ms) if isinstance(date_ms, str) else date_ms
    return F.date_from_unix_date(F.floor(date_ms / MILLIS_PER_DAY).cast("int"))


def late_written_lines(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per file day: dated lines, lines whose event day is earlier, and the largest lag in days.

    Every input row counts, repeats included. One shuffle on the file day,
    with map-side partial aggregation.
    """
    parsed = _parsed(lines.select("source", "line"), tz).where(F.col("date_ms").isNotNull())
    lag = F.datediff(file_day("source"), event_day("date_ms"))
    return (
        parsed.select(file_day("source").alias("file_day"), lag.alias("lag"))
        .groupBy("file_day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("lag") > 0).alias("late"),
            F.greatest(F.max("lag"), F.lit(0)).cast("int").alias("max_days_late"),
        )
    )
