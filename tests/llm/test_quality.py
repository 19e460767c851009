"""Quality measures against a plain count, and fences per language and source."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from loglens.llm import quality

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_lines string"


def plain_measures(text):
    words = WORDS.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_measures(spark):
    rng = random.Random(6)
    parts = ["a", "b", " ", " ", "\n", "\t", "\x0b", "\x1c", "\xa0", "é|", "#$", "🙂 ", "a b a b a b a b ", "\\", "\r\n"]
    texts = [None, "", "a " * 8, "a " * 9, "word " * 5000] + ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "en", None, "x") for i, t in enumerate(texts)], SCHEMA)
    for row in quality.measure(docs).collect():
        assert tuple(row[m] for m in quality.MEASURES) == plain_measures(row.text), repr(row.text)


def prose(rng, extra=""):
    return " ".join("".join(rng.choices("abcde", k=rng.randrange(2, 9))) + extra for _ in range(60))


def test_fences_follow_the_group(spark):
    rng = random.Random(7)
    rows = [(i, prose(rng), "en", "plain", "") for i in range(60)]
    rows += [(100 + i, prose(rng, "|"), "en", None, "") for i in range(60)]
    rows += [(200, prose(rng, "|"), "en", "plain", ""), (201, None, None, None, ""), (202, "too few words", "en", "plain", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = quality.drop_low_quality(docs)
    assert kept.columns == docs.columns
    # Bars are usual in the source without a name, and unheard of in the plain one.
    assert {r.doc_id for r in kept.collect()} == {*range(60), *range(100, 160)}
    assert quality.drop_low_quality(docs.limit(0)).count() == 0


def test_many_groups_join_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(quality, "BROADCAST_GROUPS", 0)
    rng = random.Random(8)
    rows = [(i, prose(rng), "en", None if i % 2 else "s", "") for i in range(20)] * 2
    assert quality.judge(quality.measure(spark.createDataFrame(rows, SCHEMA))).where("kept").count() == 40


def test_runs_no_python(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s", "")], SCHEMA)
    plan = quality.drop_low_quality(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert quality.measure(docs).select(F.max("n_words")).first()[0] == 1
