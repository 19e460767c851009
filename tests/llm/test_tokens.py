"""Token counts and packing against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib
from array import array
from collections import defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from loglens.llm import packing, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
MODEL = os.path.join(FOLDER, "piece_bpe_32k.model")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
# Parts of made-up texts that tokenizers treat in special ways.
PARTS = ["a", " ", "  ", "▁", "\n", "é", "word", "</s>", "<unk>", "½", "\t", "　", "\x00", "\xa0",
         "<0x0A>", "<|endoftext|>", "'s", "12", "!", "\x1f", "\x85", "漢", "🙂"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    odd = ["".join(rng.choices(PARTS, k=rng.randrange(12))) for _ in range(3000)]
    return [None, "", "the cat " * 20_000, *odd, *odd[:50]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i % 7 else None, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_counts_equal_the_library(docs, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    got = token_counts.count_tokens(docs, MODEL, limit=5).collect()
    assert [r.text for r in got] == texts
    assert [r.n_tokens for r in got] == [len(model.encode(t or "")) for t in texts]
    assert [r.n_bytes for r in got] == [len((t or "").encode()) for t in texts]
    assert all(r.over_limit == (r.n_tokens > 5) for r in got)


def test_empty_table(docs):
    none = docs.limit(0)
    assert token_counts.count_tokens(none, MODEL).count() == 0
    assert packing.pack_documents(none, RANKS).count() == 0


@pytest.mark.parametrize("capacity", [7, 2048])
def test_pieces_rebuild_every_document(docs, texts, capacity):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    encoded = tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    want = [[*e.ids, 1] for e in encoded]
    pieces = packing.pack_documents(docs, RANKS, capacity).collect()
    windows = defaultdict(list)
    for p in pieces:
        windows[p.sequence_id].append((p.offset, p.length))
    for window in windows.values():
        end = 0
        for offset, length in sorted(window):
            assert offset == end and length > 0
            end += length
        assert end <= capacity
    total = sum(map(len, want))
    assert sum(p.length for p in pieces) == total
    assert len(windows) * capacity < 1.02 * total + 5 * capacity
    by_id = defaultdict(list)
    for p in pieces:
        by_id[p.doc_id].append(p)
    for doc_id, found in by_id.items():
        if doc_id is not None:
            ids, start = want[doc_id], 0
            for p in sorted(found, key=lambda p: p.start):
                part = array("I", ids[p.start : p.start + p.length]).tobytes()
                assert (p.start, p.ids_crc32, p.doc_tokens) == (start, zlib.crc32(part), len(ids))
                start += p.length
            assert start == len(ids)


def test_every_character_splits_alike():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    with open(RANKS, "rb") as file:
        encoding = packing.byte_level_encoding(file.read())
    characters = map(chr, (i for i in range(0x30000) if not 0xD800 <= i < 0xE000))
    texts = [f"a{c}b1{c} {c}{c}" for c in characters]
    for text, want in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert packing.token_bytes(encoding, text) == array("I", want.ids).tobytes(), text


def test_differencing_balances():
    parts = packing.difference([8, 7, 6, 5, 4], 2)
    assert sorted(total for total, _ in parts) == [14, 16]
    assert sorted(i for _, items in parts for i in items) == [0, 1, 2, 3, 4]
    assert len(packing.deal([5, 5, 5], 9)) == 3  # two windows would overflow
