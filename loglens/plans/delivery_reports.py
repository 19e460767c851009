"""Read-only jobs over the two log deliveries of a data folder.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; nothing runs
until the caller acts on it. Lines are read with the byte-order mark removed
unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import lines as ops
from loglens.operators.approx import approx_distinct_by
from loglens.functions import status_class
from loglens.operators.stats import STAT_LABELS, correlation_report, correlation_stats
from loglens.operators.totals import daily_host_totals as daily_totals
from loglens.operators.totals import host_totals, status_totals
from loglens.operators.unmatched import line_templates
from loglens.operators.unmatched import unmatched_line_causes as causes
from loglens.plans.data import ACCESS_LINES, LATE_LINES, deliveries, store, table
from loglens.sources.cells import read_cells
from loglens.sources.lines import read_log_lines as read_lines
from loglens.sources.lines import union_inputs as union_all


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, *deliveries(data_dir))


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of both deliveries, repeats kept, text as the file reader gives it."""
    return _lines(spark, data_dir)


def union_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both deliveries as one input, every row kept and no column changed."""
    return union_all(
        spark.read.parquet(table(data_dir, ACCESS_LINES)),
        spark.read.parquet(table(data_dir, LATE_LINES)),
    )


def with_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct line with its MD5 content key."""
    return ops.with_row_key(_lines(spark, data_dir))


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct line, keyed, with the number of input rows carrying it."""
    return ops.dedup_lines(_lines(spark, data_dir))


def parse_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct line split into host, date text, path and size text."""
    return ops.parse_log_fields(_lines(spark, data_dir))


def lenient_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching distinct lines with their date text read leniently (UTC)."""
    return ops.lenient_event_time(_lines(spark, data_dir))


def build_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One keyed log row per distinct line, bad-date lines kept with NULL date."""
    return ops.build_log_rows(_lines(spark, data_dir))


def raw_only_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines outside the accepted form, with how many files carry each."""
    return ops.raw_only_lines(_lines(spark, data_dir))


def load_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: rows, distinct lines, and rows parsed, raw-only and with bad dates."""
    return ops.load_outcome_counts(_lines(spark, data_dir))


def late_written_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file day: dated lines, how many belong to an earlier day, and the largest lag."""
    return ops.late_written_lines(_lines(spark, data_dir))


def host_totals_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, distinct requests and bytes over both deliveries, from the raw lines."""
    rows = ops.distinct_requests(_lines(spark, data_dir))
    return host_totals(rows).select("host", "requests", "total_bytes")


def daily_host_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event day and host, distinct requests and bytes over both deliveries."""
    return daily_totals(ops.distinct_requests(_lines(spark, data_dir)))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and status class, distinct requests and bytes over both deliveries.

    Counts the same rows as ``host_totals_deliveries`` (distinct lines, bad
    dates left out), split by the class of the response status, so error
    responses can be told apart from served bytes.
    """
    return status_totals(_with_status(spark, data_dir))


def status_correlation(spark: SparkSession, data_dir: str, status: str = "2xx") -> DataFrame:
    """The eight-row host correlation over both deliveries, counting only one status class.

    With the default, error and redirect responses are left out, to see
    whether they distort r. The class is read from each parsed line; the
    rows, totals and report are those of ``correlate_deliveries`` otherwise.
    """
    rows = _with_status(spark, data_dir).where(F.col("status_class") == status)
    return correlation_report(host_totals(rows))


def _with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    status = status_class("line").alias("status_class")
    return ops.distinct_requests(_lines(spark, data_dir), "UTC", status)


def daily_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host correlation statistics of each event day, one row per day."""
    points = daily_host_totals(spark, data_dir)
    return correlation_stats(points, by=["day"], names=STAT_LABELS, undefined_as_nan=True)


def duplicate_input_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than once: repeated offsets, and resent copies of earlier files.

    ``repeated`` is rows minus distinct offsets. ``resend_of`` names the first
    delivery's file a ``/resend/`` file copies, when that file exists and
    holds every ``(offset, line)`` of the resend. Only such files are compared,
    by an anti join on file, offset and the line's digest.
    """
    access = spark.read.parquet(table(data_dir, ACCESS_LINES))
    late = spark.read.parquet(table(data_dir, LATE_LINES))
    rows = access.unionByName(late)
    per_source = rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("offset").alias("offsets")
    )
    original = F.regexp_replace(F.col("source"), "/resend/", "/")
    digest = F.unhex(F.md5("line")).alias("digest")
    resent = (
        rows.where(F.col("source").contains("/resend/"))
        .select("source", original.alias("orig"), "offset", digest)
        .distinct()
    )
    first = access.select(F.col("source").alias("orig"), "offset", digest)
    first = first.join(resent.select("orig").distinct(), "orig", "left_semi")
    missing = (
        resent.join(first, ["orig", "offset", "digest"], "left_anti")
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("missing"))
    )
    first_sources = access.select(F.col("source").alias("orig")).distinct()
    copies = (
        resent.select("source", "orig")
        .distinct()
        .join(first_sources, "orig", "left_semi")
        .join(missing, "source", "left_anti")
        .select("source", F.col("orig").alias("resend_of"))
    )
    result = per_source.join(copies, "source", "left").select(
        "source",
        "rows",
        (F.col("rows") - F.col("offsets")).alias("repeated"),
        "resend_of",
    )
    return result.where((F.col("repeated") > 0) | F.col("resend_of").isNotNull())


OVERLAP_CLASSES = ["in_both", "first_only", "store_only", "new"]


def delivery_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the late delivery's distinct lines split against the first delivery and the store.

    All three key sets go through one aggregate on the 16-byte key (union,
    then group), instead of two joins; each key learns which sets hold it.
    The four class counts are one row unpivoted, so empty classes show 0.
    """
    access = read_lines(spark, table(data_dir, ACCESS_LINES))
    late = read_lines(spark, table(data_dir, LATE_LINES))
    cells = read_cells(spark, *store(data_dir))

    def keys(df: DataFrame, tag: str) -> DataFrame:
        return df.select(F.unhex(F.md5("line")).alias("k"), F.lit(tag).alias("t"))

    tagged = keys(late, "L").unionByName(keys(access, "A")).unionByName(
        cells.select(F.col("row_key").alias("k"), F.lit("S").alias("t"))
    )
    per_key = tagged.groupBy("k").agg(
        F.max(F.col("t") == "L").alias("late"),
        F.max(F.col("t") == "A").alias("first"),
        F.max(F.col("t") == "S").alias("stored"),
    ).where(F.col("late"))
    first, stored = F.col("first"), F.col("stored")
    counts = per_key.agg(
        F.count_if(first & stored).alias("in_both"),
        F.count_if(first & ~stored).alias("first_only"),
        F.count_if(~first & stored).alias("store_only"),
        F.count_if(~first & ~stored).alias("new"),
    )
    return counts.unpivot([], OVERLAP_CLASSES, "class", "lines")


def approx_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct lines per delivery and over both, to size a load."""
    access = read_lines(spark, table(data_dir, ACCESS_LINES))
    late = read_lines(spark, table(data_dir, LATE_LINES))
    tagged = access.select(F.lit(ACCESS_LINES).alias("delivery"), "line").unionByName(
        late.select(F.lit(LATE_LINES).alias("delivery"), "line")
    )
    est = approx_distinct_by(tagged, "line", "delivery", total_label="both")
    return est.select("delivery", F.col("estimate").alias("lines"))


def unmatched_line_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file, the part of the log form at which its unparsed lines break."""
    return causes(_lines(spark, data_dir))


def raw_line_templates(spark: SparkSession, data_dir: str, share: float = 0.5) -> DataFrame:
    """The few shapes that the lines outside the log form have, with counts and examples."""
    return line_templates(_lines(spark, data_dir), share)
