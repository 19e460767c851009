"""The keyed log table and the report file.

The keyed table is a Parquet folder of log rows, one per ``row_key``. Writes
are keyed upserts: only keys the table lacks are appended, found with a left
anti join on the key, so loading the same lines again adds nothing and a
load that was stopped part-way can simply be run again. Stored rows are never
rewritten. One writer per table at a time. Files are compressed with Zstandard, as log
text takes much less space that way.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

LOG_ROWS_SCHEMA = StructType(
    [
        StructField("row_key", StringType()),
        StructField("line", StringType()),
        StructField("host", StringType()),
        StructField("date_ms", LongType()),
        StructField("path", StringType()),
        StructField("bytes", LongType()),
    ]
)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Parquet table."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_keyed_table(spark: SparkSession, path: str, without: str | None = None) -> DataFrame:
    """The keyed log table's rows (empty when the table does not exist yet).

    Loads write files into the table's folder and streams into folders below it; all
    are read alike. ``without`` names one such folder that is left out.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], LOG_ROWS_SCHEMA)
    rows = spark.read.schema(LOG_ROWS_SCHEMA).option("recursiveFileLookup", True).parquet(path)
    if without is None:
        return rows
    # File paths are URIs, in which "=" may stand as it is or escaped.
    file = F.replace(F.col("_metadata.file_path"), F.lit("%3D"), F.lit("="))
    return rows.where(~file.contains(f"/{without}/"))


def observed(observation: Observation, name: str) -> int | None:
    """An observed count after its action, or None when Spark had no rows to observe.

    Adaptive execution drops a part of the plan, and what it observes, once it
    finds that the part has no effect on the result.
    """
    try:
        return int(observation.get[name])
    except (KeyError, Py4JJavaError):  # Spark cannot convert the row that is missing
        return None


def upsert_rows(spark: SparkSession, rows: DataFrame, path: str, check_keys: bool = True) -> int:
    """Appends the rows whose ``row_key`` the table lacks; returns how many were added.

    The table is created on first use. The anti join reads only the stored
    keys (column pruning) and lets Spark pick the join: a broadcast when the
    stored keys are small by its size estimate, else a sort-merge join on
    evenly spread MD5 keys. ``check_keys=False`` skips the join, for callers
    that know the table holds none of the keys. The count comes from an
    observation on the write itself, not a second pass.
    """
    added = Observation()
    if check_keys and path_exists(spark, path):
        rows = rows.join(read_keyed_table(spark, path).select("row_key"), "row_key", "left_anti")
    rows = rows.select(*LOG_ROWS_SCHEMA.fieldNames()).observe(
        added, F.count(F.lit(1)).alias("rows")
    )
    rows.write.mode("append").option("compression", "zstd").parquet(path)
    return observed(added, "rows") or 0


def write_text_report(report: DataFrame, path: str) -> None:
    """Writes the ``pos, stat, value`` report as one ``stat<TAB>value`` text file.

    Values are printed in their shortest round-trip form (``1839.0``,
    ``1.0E7``, ``NaN``). The report has eight rows, so it is gathered into a
    single task to make a single file. Fails if ``path`` already exists; a
    ``_SUCCESS`` marker is written with the file.
    """
    from loglens.functions import with_java_double_text

    texts = with_java_double_text(report, "value", "_text")
    (
        texts.repartition(1)
        .sortWithinPartitions("pos")
        .select(F.concat_ws("\t", F.col("stat"), F.col("_text")).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def read_text_report(spark: SparkSession, path: str) -> DataFrame:
    """A written report file's lines in file order: ``line_no, text``."""
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("text")
    )
    from pyspark.sql import Window

    numbered = lines.withColumn("line_no", F.row_number().over(Window.orderBy("_id")).cast("int"))
    return numbered.select("line_no", "text")
