"""Reading document frames and running Arrow functions over them."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PACKAGE = Path(__file__).resolve().parents[1]
#: Rows that a function gets at once; an Arrow batch may hold 10,000 texts.
ROWS_AT_ONCE = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text as the empty one; other columns stay unread."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def text_function(
    spark: SparkSession, function: Callable[[list[str]], list], kind: str
) -> Callable[[str], Column]:
    """A column function from one that takes a few whole texts at once; null texts arrive as empty."""
    share_package(spark)
    arrow_type = to_arrow_schema(StructType.fromDDL(f"value {kind}")).field(0).type

    @F.arrow_udf(kind)
    def run(texts: pa.Array) -> pa.Array:
        parts = [
            pa.array(function(texts.slice(at, ROWS_AT_ONCE).to_pylist()), arrow_type)
            for at in range(0, len(texts), ROWS_AT_ONCE)
        ]
        return pa.concat_arrays(parts) if parts else pa.array([], arrow_type)

    return lambda column: run(F.coalesce(column, F.lit("")))


def map_arrow(
    frame: DataFrame,
    function: Callable[[Iterator[dict[str, list]]], Iterator[Iterable[tuple]]],
    schema: str,
) -> DataFrame:
    """Applies ``function`` to a task's rows, a few at a time with columns as lists.

    It yields output rows by the batch. Rows stream through a task, so memory
    never holds a whole partition.
    """
    share_package(frame.sparkSession)
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        few = (
            batch.slice(at, ROWS_AT_ONCE).to_pydict()
            for batch in batches
            for at in range(0, len(batch), ROWS_AT_ONCE)
        )
        for rows in function(few):
            columns = list(zip(*rows)) or [()] * len(arrow)
            arrays = [pa.array(c, field.type) for c, field in zip(columns, arrow)]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return frame.mapInArrow(run, schema)


def map_rows(
    frame: DataFrame, function: Callable[[dict[str, list]], Iterable[tuple]], schema: str
) -> DataFrame:
    """``map_arrow`` for a function that treats each batch by itself."""
    return map_arrow(frame, partial(map, function), schema)


def share_package(spark: SparkSession) -> None:
    """Sends this package's code to the executors, which may not have it installed."""
    archive = _archive()
    if Path(archive).name not in spark.sparkContext._python_includes:
        spark.sparkContext.addPyFile(archive)


@lru_cache(maxsize=1)
def _archive() -> str:
    base = Path(tempfile.mkdtemp(prefix=f"{PACKAGE.name}-")) / f"{PACKAGE.name}_code"
    return shutil.make_archive(str(base), "zip", PACKAGE.parent, PACKAGE.name)
