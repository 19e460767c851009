"""Groups of similar documents and lines against versions that compare all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from loglens.llm import line_dedup, linking, ngram_join
from loglens.llm.words import words


def smallest_reachable(ids, links):
    """Smallest id in each item's group."""
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return group


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 440)]
    frame = spark.createDataFrame(links, "a long, b long")
    ids = {i for link in links if link[0] != link[1] for i in link}
    want = smallest_reachable(ids, [x for x in links if x[0] != x[1]])
    assert {r.id: r.group for r in linking.components(frame).collect()} == want
    assert linking.components(frame.limit(0)).count() == 0


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_documents_against_all_pairs(spark, monkeypatch, size, percent):
    monkeypatch.setattr(ngram_join, "BROADCAST_ITEMS", 10**6 if size == 3 else 0)
    rng = random.Random(2)
    texts = [None, "", " \t", "one", "One", "one two", "a b c", "a b c", "A\nb c"]
    for length in (12, 40, 200):
        for _ in range(3):
            base = [f"w{rng.randrange(5000)}" for _ in range(length)]
            texts += [edited(rng, base, rng.randrange(1 + length // 20)) for _ in range(25)]
    texts += ["The same notice stands in many documents that share nothing else at all " + edited(rng, "x" * 30, 30) for _ in range(40)]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    sets = [shingles(t, size) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = smallest_reachable(range(len(texts)), links)
    assert len(links) > 100
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs, size, percent).collect()}
    assert got == {i: (len(s), want[i]) for i, s in enumerate(sets)}


def test_documents_with_odd_ids(spark):
    rows = [(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (None, "x y z z"), (7, "a b c d"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, ngram_join.similar_documents(docs, 3, 90).collect()), key=str)
    assert got == sorted([(5, 2, 5), (5, 2, 5), (None, 2, 5), (None, 2, None), (7, 2, 5), (7, 0, 7)], key=str)
    assert ngram_join.similar_documents(docs.limit(0)).count() == 0


def test_sketches_never_exceed_the_difference():
    rng = np.random.default_rng(4)
    for _ in range(200):
        a, b = (np.unique(rng.integers(5000, size=rng.integers(1, 900)).astype(np.uint64) << np.uint64(20)) for _ in range(2))
        bits = sum((x ^ y).bit_count() if x ^ y >= 0 else ((x ^ y) % 2**64).bit_count() for x, y in zip(ngram_join.sketch(a), ngram_join.sketch(b)))
        assert bits <= len(np.setxor1d(a, b))


def distance(a, b):
    """The textbook table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_edit_distance():
    rng = random.Random(8)
    for _ in range(2000):
        a, b = (rng.choices("abc", k=rng.randrange(90 if rng.random() < 0.1 else 8)) for _ in range(2))
        assert line_dedup.edit_distance(a, b) == distance(a, b)


@pytest.mark.parametrize("broadcast", [0, 1_000_000])
def test_lines_against_all_pairs(spark, monkeypatch, broadcast):
    monkeypatch.setattr(line_dedup, "BROADCAST_LINES", broadcast)
    rng = random.Random(9)
    bases = [[f"w{rng.randrange(900)}" for _ in range(length)] for length in (3, 12, 60, 300)]
    lines = [edited(rng, base, rng.choice([0, 0, 1, 1, 2, 9])) for base in bases for _ in range(30)]
    texts = ["\n".join(rng.choices([*lines, "", "#", "Ab c!", "ab C"], k=rng.randrange(1, 9))) for _ in range(150)]
    texts += [None, "", "\n", "\n".join(["again and again"] * 40)]
    rng.shuffle(texts)
    rows = [(i, t, "z") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed string")

    places = [(i, n, tuple(words(line))) for i, t in enumerate(texts) for n, line in enumerate((t or "").split("\n"))]
    distinct = list(dict.fromkeys(w for *_, w in places if w))
    links = [
        (i, j)
        for i, j in combinations(range(len(distinct)), 2)
        if 10 * distance(distinct[i], distinct[j]) <= max(len(distinct[i]), len(distinct[j]))
    ]
    assert len(links) > 20
    group = smallest_reachable(range(len(distinct)), links)
    number, seen, want = {w: i for i, w in enumerate(distinct)}, set(), {i: [] for i in range(len(texts))}
    for i, n, found in places:
        line = (texts[i] or "").split("\n")[n]
        if not found or group[number[found]] not in seen:
            want[i].append(line)
        if found:
            seen.add(group[number[found]])
    for row in line_dedup.dedup_lines(docs).collect():
        before = texts[row.doc_id]
        assert row.text == (None if before is None else "\n".join(want[row.doc_id]))
        assert row.n_removed == (before or "").count("\n") + 1 - len(want[row.doc_id])


def test_parities_bound_the_distance():
    rng = random.Random(3)
    for _ in range(500):
        a, b = (rng.choices([b"a", b"b", b"c", b"d"], k=rng.randrange(1, 12)) for _ in range(2))
        one, other = line_dedup.parities(*line_dedup.word_hashes([a, b]))
        bits = sum(((x ^ y) % 2**64).bit_count() for x, y in zip(one, other))
        assert bits <= 2 * distance(a, b)


def test_pairs_between_groups_are_made_once(spark):
    members = [(b, i, group, 1) for b in (7, 8, 9) for i, group in ((2, 1), (3, 1), (4, 4), (5, 5))]
    divided = spark.createDataFrame(members, "bucket long, id long, group long, hub_group long")
    traits = spark.createDataFrame([(i, i) for i in range(2, 6)], "id long, trait long")
    pairs = linking.pairs_between_groups(divided, traits, lambda a, b: a + b != 9)
    assert sorted(map(tuple, pairs.collect())) == [(2, 4), (2, 5), (3, 4), (3, 5)]


def test_similar_lines_share_a_key():
    rng = random.Random(5)
    lines = [[b"%d" % rng.randrange(900) for _ in range(rng.choice([10, 15, 20, 50, 200]))] for _ in range(3000)]
    changed = [edited(rng, line, len(line) // 10).encode().split() for line in [[w.decode() for w in x] for x in lines]]
    keys = [np.array(line_dedup.line_keys(*line_dedup.word_hashes(x))) for x in (lines, changed)]
    assert (keys[0] == keys[1]).any(axis=1).mean() > 0.99


def test_replaced_words_are_found(spark):
    rng = random.Random(6)
    lines = [" ".join(f"w{rng.randrange(5000)}" for _ in range(50)) for _ in range(300)]
    texts = [*lines, *(edited(rng, line.split(), 5) for line in lines), "a b c d e f g h i", "a b c d e x f g h i"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    removed = {r.doc_id for r in line_dedup.dedup_lines(docs).where("n_removed = 1").collect()}
    assert removed <= {*range(300, 600), 601} and len(removed) > 297 and 601 in removed


def test_lines_with_odd_ids(spark):
    rows = [(None, "a b\nc"), (4, "x\na b"), (4, "x\na b"), (4, "c\nx"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in line_dedup.dedup_lines(docs).orderBy("doc_id", "n_removed").collect()]
    assert len(got) == 5 and sum(t.split("\n").count("a b") for _, t, _ in got if t) == 2
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0
