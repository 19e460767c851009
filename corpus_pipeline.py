"""From raw documents to packed training windows, one stage after another.

Every stage is written as Parquet to the shared folder and read again by the
next, so a stage runs once, and a lost executor costs only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import decontamination, line_dedup, ngram_join, packing, quality
from loglens.llm.documents import read_table
from loglens.llm.queries import vocabulary
from loglens.plans.workspace import materialize


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject; those without words, or with a null text, are among them."""
    return quality.drop_low_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves the first of all equal or similar lines; ``n_chars`` is counted anew where lines go.

    A document that loses all its words this way goes too. Null and empty texts stay.
    """
    left = line_dedup.dedup_lines(docs)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    n_chars = n_chars.cast(docs.schema["n_chars"].dataType)
    emptied = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"\S")
    left = left.where(~F.coalesce(emptied, F.lit(False)))
    return left.withColumn("n_chars", n_chars).select(*docs.columns)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares most of its five-word n-grams, and all without words."""
    return ngram_join.keep_one_per_group(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more stands in benchmark items; a null text has none."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places every token in a window of 2,048; a null or empty text is a lone end token."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", select_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram join", drop_similar_documents),
    ("decontamination", drop_benchmark_documents),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents that pass every stage."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
