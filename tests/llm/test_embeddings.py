"""Linked vectors against all pairs, and on odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from loglens.llm import embedding_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, row string, n_links int"


def all_pairs(rows):
    """Links and smallest reachable id of each vector, from every pair."""
    ids = [r[0] for r in rows]
    units = np.array([r[1] for r in rows], np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    near = (units @ units.T >= embedding_dedup.SIMILARITY) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    group = np.array(ids)
    while True:
        least = np.minimum(group, np.where(near, group, max(ids) + 1).min(axis=1))
        if (least == group).all():
            return {i: (int(n), int(g)) for i, n, g in zip(ids, near.sum(axis=1), group)}
        group = least


def cloud(rng, size, dims, spread):
    centre = rng.standard_normal(dims)
    return centre / np.linalg.norm(centre) + spread * rng.standard_normal((size, dims))


@pytest.mark.parametrize("block", [7, 4096])
def test_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rng = np.random.default_rng(block)
    parts = [cloud(rng, 1, 32, 0) for _ in range(150)] + [cloud(rng, 2, 32, 0.01) for _ in range(40)]
    # Clouds whose members are partly above and partly below the threshold, and plain copies.
    parts += [cloud(rng, 120, 32, s) for s in (0.015, 0.022, 0.03)] + [np.repeat(cloud(rng, 1, 32, 0), 30, axis=0) * 3]
    vectors = np.concatenate(parts)
    ids = rng.permutation(len(vectors)) * 3
    rows = [(int(i), v.tolist(), int(i) % 2, "x", 5) for i, v in zip(ids, vectors)]
    got = embedding_dedup.link_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    want = all_pairs(rows)
    assert len(got) == len(rows)
    wrong = [r.vec_id for r in got if want[r.vec_id] != (r.n_links, r.component_id)]
    assert len(wrong) <= 0.01 * len(rows)
    assert all(r.n_links <= want[r.vec_id][0] for r in got)


def test_vectors_that_link_with_nothing(spark):
    inf, nan = float("inf"), float("nan")
    rows = [
        (1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 2), (4, [1.0, 0.0], None), (5, None, 1),
        (6, [0.0, 0.0], 1), (7, [1.0, None], 1), (8, [1.0, nan], 1), (9, [inf, 0.0], 1), (10, [], 1),
        (11, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.0], 1), (12, [-1.0, 0.0], 1), (2, [2.0, 0.0], 1),
    ]
    frame = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)
    got = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in embedding_dedup.link_vectors(frame).collect())
    alone = [(i, 0, i) for i in range(3, 13)]
    assert got == [(0, 0, None), (1, 2, 1), (2, 2, 1), (2, 2, 1), *alone]
    assert embedding_dedup.link_vectors(frame.limit(0)).count() == 0
    assert [tuple(r) for r in embedding_dedup.link_vectors(frame.where("vec_id = 12")).collect()] == [(12, 0, 12)]
