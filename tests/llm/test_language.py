"""Language models against a sum over listed segmentations, and their accuracy on held-out texts."""

from __future__ import annotations

import os
import zlib
from base64 import b64encode
from collections import Counter

import numpy as np
import pytest

from loglens.llm import language

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def likelihood(word: bytes, chance: dict[bytes, float]) -> float:
    """Tries every first piece of every rest."""
    rest = {len(word): 1.0}
    for at in range(len(word) - 1, -1, -1):
        rest[at] = sum(p * rest[at + len(t)] for t, p in chance.items() if word.startswith(t, at))
    return rest[0]


def test_forward_sums_all_segmentations():
    tokens = [b" a", b"ab", b"b", b"ba", b"\x00b", b" ", b"aba", b"\xc3\xa9", b"abcabcabcabc", b" abababababab", b"x" * 40]
    vocabulary = language.Vocabulary(b"\n".join(b64encode(t) + b" 0" for t in tokens))
    words = ["aba", "b", "é", "abab", "c\x00b", "aba", "abcabcabcabcabc", "ababababababab", "abc" * 25, "x" * 90 + "ab"]
    found = language.learn(vocabulary, Counter(words))
    assert found.sum() == pytest.approx(1) and found[-1] == 0 and vocabulary.size == len(tokens) - 2 + 256
    chance = {}
    for piece in {*tokens, *(bytes([b]) for b in range(256))}:
        number = vocabulary.find(np.frombuffer(piece, np.uint8).reshape(1, -1))[len(piece)][0, 0]
        chance[piece] = found[number]
    assert len(chance) == vocabulary.size and sum(chance.values()) == pytest.approx(1)
    for lattice in vocabulary.lattices(words):
        for row, got in zip(lattice.rows, lattice.scores(found[:, None])):
            assert np.exp(got[0]) == pytest.approx(likelihood(b" " + words[row].encode(), chance))


def test_expected_uses_agree_for_short_and_long_words(monkeypatch):
    tokens = [b"ab", b"ba", b" a", b"abab", b"babababab"]
    vocabulary = language.Vocabulary(b"\n".join(b64encode(t) + b" 0" for t in tokens))
    words = Counter({"ababab": 3, "abababababb": 1, "b": 2})
    short = language.learn(vocabulary, words)
    monkeypatch.setattr(language, "SHORT_WORD", 1)
    assert language.learn(vocabulary, words) == pytest.approx(short)


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = language.identify_languages(docs, RANKS, sample_texts=60).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    tested = [r for r in rows if r.held_out]
    assert len(tested) > 100 and np.mean([r.lang == r.lang_pred for r in tested]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    english, german = "the cat and the dog " * 9, "der Hund und die Katze " * 9
    long = english * 3000 + "x" * 5000
    rows = [(i, t, lang, 0) for i in range(20) for t, lang in ((english, "en"), (german, "de"))]
    rows += [(100, None, "en", 0), (101, "", None, 0), (102, "12 34!", "de", 0), (None, "die Katze", None, 0), (103, long, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = language.identify_languages(docs, RANKS).collect()
    assert all(r.lang_pred == r.lang for r in got[:40])
    assert [(r.lang_pred, r.score) for r in got[40:43]] == [("und", 0.0)] * 3
    assert [r.lang_pred for r in got[43:]] == ["de", "en"]
    for nothing in (docs.limit(0), docs.where("lang IS NULL")):
        assert {r.lang_pred for r in language.identify_languages(nothing, RANKS).collect()} <= {"und"}
