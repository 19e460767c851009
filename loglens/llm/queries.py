"""One job per corpus operator: each takes ``(spark, data_dir)`` and returns its result.

``data_dir`` holds ``documents``, for decontamination ``benchmark``, and for
near-duplicate vectors ``embeddings`` as Parquet tables. Vocabulary files are looked up in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import (
    decontamination,
    embedding_dedup,
    language,
    license_scan,
    line_dedup,
    ngram_join,
    packing,
    pseudonyms,
    quality,
    secret_scan,
    token_counts,
)
from loglens.llm.documents import read_table


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 4,096 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, vocabulary("piece_bpe_32k.model")).drop("text")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in windows of 2,048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in 13-word passages of benchmark items.

    ``n_items`` counts the items found and ``items_sha256`` is a digest of their
    ids; a twentieth of a document's words makes it contaminated.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, data_dir, "benchmark"))
    ids = F.array_sort(F.array_compact(F.array_distinct("passages.item_id")))
    n_hit = decontamination.words_covered(F.col("passages"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        decontamination.contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in each document as ``kind:start:end``, and counts of the common kinds.

    ``base_sha256`` is a digest of the assigned credentials, access keys and
    hexadecimal keys alone, so that a change of other rules leaves it as it is.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    common = ("assign", "access", "hex")
    secrets = F.col("secrets")
    base = F.filter(secrets, lambda s: s["kind"].isin(*common))

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    def count(kind: str) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long")

    return secret_scan.find_secrets(docs).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in common),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(secrets).alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of each document, and where the plain license phrases stand."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    detections = F.col("detections")
    phrases = F.filter(detections, lambda d: d["phrase"])

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")

    return license_scan.find_licenses(docs).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["first"]).alias("first_word"),
        F.array_max(phrases["first"]).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(detections).alias("labels"),
        F.coalesce(F.array_max(detections["weight"]), F.lit(0.0)).alias("score"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    measured = quality.measure(docs).select("doc_id", "lang", "source", "n_lines", *quality.MEASURES)
    return quality.judge(measured.checkpoint()).select(
        "doc_id", *quality.MEASURES, "base_failed", "kept"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with pseudonyms for personal data, and how many of each kind it has.

    The key comes from the environment variable ``PSEUDONYM_KEY``; without it, a
    fixed key for trial runs is used, which protects nobody.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    key = os.environ.get("PSEUDONYM_KEY", "trial run")
    return pseudonyms.pseudonymise(docs, key).select(
        "doc_id",
        "text",
        F.size("replaced").cast("long").alias("n_replaced"),
        F.array_join("replaced", ",").alias("kinds"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document; a fifth of them is never learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = language.identify_languages(docs, vocabulary("byte_bpe_multi_50k.tiktoken"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word n-grams, by smallest id."""
    docs = read_table(spark, data_dir, "documents")
    return ngram_join.similar_documents(docs, size=3, percent=90)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that stand earlier in it or in another one."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every vector; the first of each group is the one to keep."""
    linked = embedding_dedup.link_vectors(read_table(spark, data_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
