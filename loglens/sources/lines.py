"""Readers for log deliveries.

A delivery is either a Parquet table of ``source, offset, line`` rows (how
collectors land log files) or the raw text files themselves. Both readers
return the same columns and remove the byte-order mark a file may start with.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from loglens.functions import strip_bom

LINES_SCHEMA = StructType(
    [
        StructField("source", StringType()),
        StructField("offset", LongType()),
        StructField("line", StringType()),
    ]
)


def read_log_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Rows of one or more line tables (paths, folders or globs), repeats kept.

    The schema is given, not inferred, so listing a large delivery needs no
    footer scan. ``line`` loses one leading U+FEFF when ``offset`` is 0.
    """
    if not paths:
        raise ValueError("read_log_lines needs at least one path")
    df = spark.read.schema(LINES_SCHEMA).parquet(*paths)
    return df.select("source", "offset", strip_bom().alias("line"))


def delivered_files(spark: SparkSession, *paths: str) -> list[str]:
    """Path, size and time of change of every file with rows, as text, sorted."""
    file = F.concat_ws(
        " ", "_metadata.file_path", "_metadata.file_size", F.unix_micros("_metadata.file_modification_time")
    )
    files = spark.read.schema(LINES_SCHEMA).parquet(*paths).select(file.alias("file")).distinct()
    return sorted(row.file for row in files.collect())


def read_log_text(spark: SparkSession, *paths: str) -> DataFrame:
    """Raw log files as ``source, line`` rows, one per text line.

    Lines end at LF, CR LF or CR. A UTF-8 byte-order mark opening a file is
    dropped by the reader, and bytes that are not valid UTF-8 become U+FFFD,
    so the content key is that of the decoded text. Accepts files, folders with
    all below them, globs and compressed files.
    """
    if not paths:
        raise ValueError("read_log_text needs at least one path")
    df = spark.read.option("recursiveFileLookup", True).text(list(paths))
    return df.select(
        F.col("_metadata.file_path").alias("source"),
        F.make_valid_utf8("value").alias("line"),
    )


def read_lines(spark: SparkSession, *paths: str, text: bool = False) -> DataFrame:
    """``source`` and ``line`` of a delivery: line tables, or raw log files with ``text``."""
    lines = read_log_text(spark, *paths) if text else read_log_lines(spark, *paths)
    return lines.select("source", "line")


def union_inputs(*inputs: DataFrame) -> DataFrame:
    """UNION ALL of any number of line inputs, columns matched by name."""
    if not inputs:
        raise ValueError("union_inputs needs at least one input")
    return reduce(lambda a, b: a.unionByName(b), inputs)
