"""Packing token sequences into training windows of one length.

Documents are cut into pieces of a quarter window at most, or whole windows
where a document is long enough. Pieces gather in groups of about 64 windows'
worth of tokens and are dealt to windows by Karmarkar-Karp differencing: partial
partitions merge so that the fullest windows of one meet the emptiest of the
other, until one partition with nearly equal windows is left. When its fullest
window exceeds the capacity, the group gets one window more.
"""

from __future__ import annotations

import heapq
import zlib
from array import array
from base64 import b64decode
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from loglens.llm.documents import id_and_text, map_arrow

#: How the byte-level vocabulary splits text before merging; possessive, so that nothing is tried twice.
SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
#: The one special token; its text in a document stands for the token.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)
_GROUP_WINDOWS = 64
_GROUP_SLACK = 0.01


@lru_cache(maxsize=2)
def byte_level_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content: lines of a base64 token and its id."""
    return tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks={b64decode(t): int(n) for t, n in map(bytes.split, ranks.splitlines())},
        special_tokens=SPECIAL_TOKENS,
    )


def token_bytes(encoding: tiktoken.Encoding, text: str) -> bytes:
    """Ids of the whole text as unsigned 32-bit little-endian numbers."""
    return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


def difference(sizes: list[int], windows: int) -> list[tuple[int, list[int]]]:
    """Karmarkar-Karp partition of ``sizes`` into ``windows`` sets: (sum, item numbers) each.

    Every partial partition is a list of (sum, items) in ascending order; the
    two with the widest spread merge in opposite order. Item sets are kept as
    nested pairs, so that a merge copies none of them.
    """
    empty = [(0, None)] * (windows - 1)
    heap = [(-size, i, [*empty, (size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    for order in range(len(sizes), 2 * len(sizes) - 1):
        wide, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        merged = [
            (a + b, y if x is None else x if y is None else (x, y))
            for (a, x), (b, y) in zip(wide, reversed(other))
        ]
        merged.sort(key=lambda window: window[0])
        heapq.heappush(heap, (merged[0][0] - merged[-1][0], order, merged))
    return [(total, _items(nested)) for total, nested in heap[0][2]]


def _items(nested) -> list[int]:
    found, open_ = [], [nested]
    while open_:
        x = open_.pop()
        if isinstance(x, tuple):
            open_.extend(x)
        elif x is not None:
            found.append(x)
    return found


def deal(sizes: list[int], capacity: int) -> list[list[int]]:
    """Item numbers per window, none above ``capacity``, in as few windows as differencing fits."""
    windows = -(-sum(sizes) // capacity)
    while True:
        parts = difference(sizes, windows)
        if parts[-1][0] <= capacity:
            return [items for _, items in parts if items]
        windows += 1


class Packer:
    """Cuts one task's documents into pieces and places them; ``sequence`` numbers its windows."""

    def __init__(self, capacity: int, sequence: int):
        self.capacity, self.sequence = capacity, sequence
        self.goal = int(_GROUP_WINDOWS * capacity * (1 - _GROUP_SLACK))
        self.pool: list[tuple] = []
        self.pooled = 0

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Takes a document; yields the pieces whose places are settled."""
        total, start, view = len(ids) // 4, 0, memoryview(ids)
        while start < total:
            left = total - start
            if left >= self.capacity:
                length = self.capacity
            else:
                length = min(left, max(1, self.capacity // 4), self.goal - self.pooled)
            crc = zlib.crc32(view[4 * start : 4 * (start + length)])
            piece = (doc_id, start, length, crc, total)
            start += length
            if length == self.capacity:
                yield (*piece, self._next(), 0)
                continue
            self.pool.append(piece)
            self.pooled += length
            if self.pooled == self.goal:
                yield from self.flush()

    def flush(self) -> Iterator[tuple]:
        """Deals the pooled pieces to windows."""
        if self.pool:
            for items in deal([piece[2] for piece in self.pool], self.capacity):
                sequence, offset = self._next(), 0
                for i in sorted(items):
                    yield (*self.pool[i], sequence, offset)
                    offset += self.pool[i][2]
        self.pool, self.pooled = [], 0

    def _next(self) -> int:
        self.sequence += 1
        return self.sequence - 1


def pack_documents(
    docs: DataFrame, ranks_path: str, capacity: int = 2048, end_id: int = 1
) -> DataFrame:
    """One row per piece of a document, with its place in a window of ``capacity`` tokens.

    A document is its token ids followed by ``end_id``; an empty or null text is
    ``end_id`` alone. Each id lies in exactly one piece: ``start`` counts the
    document's ids before the piece, ``sequence_id`` and ``offset`` place it, and
    the offsets of a window have no gaps. Repeated rows and null ids are packed
    like any others; an empty table gives no pieces; columns other than
    ``doc_id`` and ``text`` are ignored.

    Each task packs the documents it reads, so nothing is shuffled, and a task
    that runs again places every piece as before. Memory holds one batch of
    texts and the lengths of one group of pieces.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())
    end = array("I", [end_id]).tobytes()

    def pack(batches: Iterator[dict[str, list]]) -> Iterator[Iterable[tuple]]:
        encoding = byte_level_encoding(ranks.value)
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            yield [
                piece
                for doc_id, text in zip(batch["doc_id"], batch["text"])
                for piece in packer.add(doc_id, token_bytes(encoding, text) + end)
            ]
        yield packer.flush()

    return map_arrow(id_and_text(docs), pack, PIECES)
