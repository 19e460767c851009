"""The pipeline on a small folder, and its stages on odd rows."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_run(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    pieces = corpus_pipeline.run(spark, sf0001)
    ids = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert 0 < len(ids) < docs.count()
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_stages(spark, tmp_path):
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choices("abcdefg", k=rng.randrange(2, 8))) for _ in range(n))
    one, item, notice = prose(80), prose(30), prose(12)
    body = prose(50)
    rows = [
        (1, one, "en", "a", 1),
        (2, "\n".join([one[:200], one[200:]]) + " and more", "en", "a", 1),  # similar to 1, but not line by line
        (3, prose(40) + " " + item, "en", "a", 1),  # has a benchmark item
        (4, f"{body}\n{notice}", "en", "a", 1),
        (5, f"{prose(50)}\n{notice}", None, None, 1),  # repeats a line of 4
        (6, "too short", "en", "a", 1),
        (7, None, "en", None, None),
        (8, f"{notice}\n{body}", "en", "a", 1),  # nothing but lines of 4
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        columns = docs.schema
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        assert docs.schema == columns
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[1, 2, 3, 4, 5, 8], [1, 2, 3, 4, 5], [1, 3, 4, 5], [1, 4, 5]]
    last = {r.doc_id: r for r in docs.collect()}
    assert notice in last[4].text and notice not in last[5].text
    assert last[5].n_chars == len(last[5].text) and last[4].n_chars == 1


def test_an_empty_table_gives_no_pieces(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
