"""The manifest's root and proofs against a plain recursive tree."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from loglens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]]
    return sha(*fields)


def proofs(nodes):
    """Top of a tree, and for each node the digests beside its path upwards."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
    top, above = proofs([sha(*run) for run in runs])
    return top, [run[:i] + run[i + 1 :] + path for run, path in zip(runs, above) for i in range(len(run))]


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9}, {"de": 70, None: 1, "en": 8, "fr": 65, "é": 2},
                                   {f"l{i:02}": 2 for i in range(10)}])
def test_against_a_plain_tree(spark, sizes):
    rng = random.Random(3)
    rows = []
    for lang, size in sizes.items():
        for _ in range(size):
            rows.append((len(rows), rng.choice(["web", None]), lang, 5, rng.choice(["Ab ç", "", None]), "x"))
    rng.shuffle(rows)
    made = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = {r.doc_id: r for r in manifest.prove(made).withColumn(
        "folded", manifest.fold(F.col("leaf"), F.col("proof"))).withColumn(
        "beside", manifest.proof_text(F.col("proof"))).collect()}
    assert len(got) == len(rows)
    langs = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: sorted((r for r in rows if r[2] == x), key=lambda r: r[0]) for x in langs}
    found = {x: proofs([leaf(r) for r in trees[x]]) for x in langs}
    root, above = proofs([found[x][0] for x in langs])
    assert made.root == root
    for lang, up in zip(langs, above):
        subroot, paths = found[lang]
        for row, path in zip(trees[lang], paths):
            r = got[row[0]]
            assert (r.leaf, r.subroot, r.folded) == (leaf(row), subroot, root)
            assert r.beside == "".join(path + up)


def test_repeated_and_missing_ids(spark):
    rows = [(None, None, None, None, None, "x"), (1, "a", "en", 1, "t", "x")] + [(2, "a", "en", 1, "t", "x")] * 20
    made = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA))
    folded = manifest.prove(made).select(manifest.fold(F.col("leaf"), F.col("proof")))
    assert [r[0] for r in folded.collect()] == [made.root] * 22
    none = manifest.build_manifest(spark.createDataFrame([], SCHEMA))
    assert none.root is None and manifest.prove(none).count() == 0


def test_a_changed_document_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame([(i, "a", "en", 1, f"Text {i}", "x") for i in range(30)], SCHEMA)
    changed = manifest.leaf_digest(text=F.lower("text"))
    made = manifest.build_manifest(docs, other=changed)
    other = manifest.fold(F.col("other"), F.col("proof"))
    assert manifest.prove(made).where(other == made.root).count() == 0
