"""Delivery frames built from lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def lines_frame(
    spark: SparkSession, lines: list[str], source: str = "/logs/t/access.log.2031-07-01"
) -> DataFrame:
    """A delivery frame of the given lines in one file, offsets counted in UTF-8 bytes."""
    rows, offset = [], 0
    for line in lines:
        rows.append((source, offset, line))
        offset += len(line.encode("utf-8")) + 1
    return spark.createDataFrame(rows, "source string, offset bigint, line string")
