"""Log files arriving in a landing folder, read as a Structured Streaming source.

Collectors drop each delivery into the landing folder as Parquet files of
``source, offset, line`` rows. A stream lists new files on every trigger;
its checkpoint records which files it has taken, so a stopped stream picks up
exactly where it left off when it is started again with the same checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions import strip_bom
from loglens.sources.lines import LINES_SCHEMA


#: Size of the files that a micro-batch takes, unless a job says otherwise.
BATCH_BYTES = 1 << 30


def deliver(lines: DataFrame, landing: str) -> None:
    """Drops a delivery of ``source, offset, line`` rows into the landing folder as new files."""
    lines.select("source", "offset", "line").write.mode("append").option(
        "compression", "zstd"
    ).parquet(landing)


def arriving_lines(spark: SparkSession, landing: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream of the landing folder's rows, byte-order mark removed.

    ``batch_bytes`` bounds the files of each micro-batch by their size (a larger
    file comes alone), so a backlog is worked off in steps of known size.
    """
    stream = (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(landing)
    )
    return stream.select("source", "offset", strip_bom().alias("line"))


def run_until_caught_up(query: StreamingQuery) -> None:
    """Waits for an available-now query to take everything present, then stops it."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def first_seen(lines: DataFrame) -> DataFrame:
    """Emits each distinct line once, the first time it arrives: ``row_key, line``.

    Streaming deduplication keeps the seen keys as keyed state in the
    checkpoint, partitioned across the shuffle partitions, so a restart
    remembers them. The state holds the 16-byte binary digest of each
    distinct line, so it grows with the number of distinct lines; for
    long-running streams use the RocksDB state store provider. The hex key is
    made only for emitted rows.
    """
    keyed = lines.select(F.unhex(F.md5("line")).alias("_digest"), "line")
    first = keyed.dropDuplicates(["_digest"])
    return first.select(F.lower(F.hex("_digest")).alias("row_key"), "line")
