"""Where jobs keep the tables and files they write.

Jobs that write (keyed tables, reports, stream checkpoints) place their output
under the shared folder the cluster names in ``spark.checkpoint.dir``, never
in a machine-local temporary folder, so any executor and a restarted job see
the same files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, else a folder in its table warehouse.

    Both are locations every executor reaches; the checkpoint folder is the
    one a cluster names for job state, so it is preferred.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_loglens_work"
    return base.rstrip("/")


def new_workdir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/loglens/{job}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df, job: str):
    """Writes ``df`` once to a fresh folder under the shared folder and reads it back.

    Used where a result feeds several later steps, so its upstream plan runs
    once, and to cut long lineage; the copy lives in shared storage, so a lost
    executor does not lose it.
    """
    path = f"{new_workdir(spark, job)}/data"
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that writes a frame once and reads it back; the copies go when the block ends.

    They lie in a new folder of their own, and only that folder is removed.
    """
    made = new_workdir(spark, job)
    count = 0

    def keep(df: DataFrame) -> DataFrame:
        nonlocal count
        count += 1
        df.write.parquet(f"{made}/{count}")
        return spark.read.parquet(f"{made}/{count}")

    try:
        yield keep
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
