"""The log store in cell form.

The keyed log store holds one cell per present field: ``raw:line`` for every
key and ``struct:host``, ``struct:date``, ``struct:path``, ``struct:bytes`` for
lines that parsed. Each cell may have several versions, told apart by their
write time ``ts``; readers take the newest. A store is one or more cell tables
read together: the exported base table plus any folders of cells appended
later by merges and repairs. Appending new versions never rewrites old files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from loglens.functions import ntz_literal

CELLS_SCHEMA = StructType(
    [
        StructField("row_key", BinaryType()),
        StructField("family", StringType()),
        StructField("qualifier", StringType()),
        StructField("ts", TimestampNTZType()),
        StructField("value", BinaryType()),
    ]
)

# The cells a stored log row may have, as (family, qualifier), and the log-row
# column each one fills.
LINE_CELL = ("raw", "line")
FIELD_CELLS = {
    "line": ("raw", "line"),
    "host": ("struct", "host"),
    "date_ms": ("struct", "date"),
    "path": ("struct", "path"),
    "bytes": ("struct", "bytes"),
}


def read_cells(spark: SparkSession, *paths: str) -> DataFrame:
    """Cell versions of a store made of one or more cell tables."""
    if not paths:
        raise ValueError("read_cells needs at least one path")
    return spark.read.schema(CELLS_SCHEMA).parquet(*paths)


def log_rows_to_cells(rows: DataFrame, ts: dt.datetime | Column | None = None) -> DataFrame:
    """Log rows as store cells, one per present field, all with one write time.

    ``raw:line`` for every row; the four ``struct`` cells for parsed rows.
    The cells of a row come from that row alone, so they are written by the
    same task into the same file: all of a key's struct cells land together.
    ``bytes`` is written as decimal text without leading zeros.
    """
    if ts is None:
        ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    ts_col = ts if isinstance(ts, Column) else ntz_literal(ts)
    present = F.col("host").isNotNull()
    cells = F.array(
        F.struct(F.lit("raw").alias("family"), F.lit("line").alias("qualifier"),
                 F.col("line").alias("text")),
        *[
            F.when(present, F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"),
                                     F.col(col).cast("string").alias("text")))
            for col, (fam, qual) in FIELD_CELLS.items()
            if col != "line"
        ],
    )
    exploded = rows.select(
        F.unhex("row_key").alias("row_key"), ts_col.alias("ts"), F.explode(cells).alias("c")
    ).where(F.col("c").isNotNull())
    return exploded.select(
        "row_key",
        F.col("c.family").alias("family"),
        F.col("c.qualifier").alias("qualifier"),
        "ts",
        F.col("c.text").cast("binary").alias("value"),
    )


def append_cells(cells: DataFrame, path: str) -> None:
    """Appends cell versions to a cell folder (created on first use)."""
    cells.write.mode("append").option("compression", "zstd").parquet(path)
