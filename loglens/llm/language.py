"""Language identification by unigram models that sum over all segmentations.

Every language gives each piece of a fixed public vocabulary a probability. A
word's likelihood is the sum over all ways to cut it into pieces, found by a
forward pass over its bytes; a text's is the product over its words. All single
bytes are pieces, so every text has a likelihood. Words of one length are read
together; long ones, whose likelihoods no float can hold, one by one in logarithms. The probabilities come from
expectation maximisation over a bounded sample of labelled texts.
"""

from __future__ import annotations

from base64 import b64decode
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.documents import text_function

UNKNOWN = "und"
#: Bytes of the longest words whose likelihoods a float can hold.
SHORT_WORD = 32
_ROUNDS = 4
_SMOOTHING = 0.01
#: Characters of the words whose scores a task remembers.
_REMEMBERED = 8_000_000
_WORDS_AT_ONCE = 20_000
#: Numbers a piece by its bytes; 64 bits tell all pieces and all that stands in texts apart.
_BASE = np.uint64(0x9E3779B97F4A7C15)


def stretches(text: str) -> list[str]:
    """The words of a text in lower case, each with the space before it."""
    return text.lower().split()


@dataclass(frozen=True)
class Lattice:
    """Words of one length and the pieces in them.

    ``pieces[size]`` has the number of the piece of ``size`` bytes that begins at
    each position of each word, or the number of pieces where there is none.
    """

    rows: np.ndarray
    length: int
    pieces: dict[int, np.ndarray]

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Likelihood of the first n bytes of each word: position, word, language."""
        sums = np.zeros((self.length + 1, len(self.rows), chances.shape[1]))
        sums[0] = 1
        for end in range(1, self.length + 1):
            for size, pieces in self.pieces.items():
                if size <= end:
                    sums[end] += sums[end - size] * chances[pieces[:, end - size]]
        return sums

    def scores(self, chances: np.ndarray) -> np.ndarray:
        """Logarithm of each word's likelihood in each language."""
        return np.log(self.forward(chances)[-1])

    def expected(self, chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations; for one language."""
        before = self.forward(chances)[:, :, 0]
        after = np.zeros_like(before)
        after[self.length] = weights[self.rows] / before[self.length]
        used = np.zeros(len(chances))
        for start in range(self.length - 1, -1, -1):
            for size, found in self.pieces.items():
                if size <= self.length - start:
                    pieces = found[:, start]
                    share = chances[pieces, 0] * after[start + size]
                    after[start] += share
                    used += np.bincount(pieces, before[start] * share, len(used))
        return used


class LongWord:
    """One word and all pieces in it, by their places; sums are kept as logarithms."""

    def __init__(self, row: int, length: int, pieces: dict[int, np.ndarray], nothing: int):
        self.rows, self.length = np.array([row]), length
        found = [(np.flatnonzero(numbers[0] != nothing), size) for size, numbers in pieces.items()]
        self.starts = np.concatenate([starts for starts, _ in found])
        self.ends = np.concatenate([starts + size for starts, size in found])
        self.pieces = np.concatenate([pieces[size][0, starts] for starts, size in found])

    def _sums(self, logs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Logarithm of the sum over all ways from 0 to each place."""
        order = np.argsort(ends, kind="stable")
        starts, logs = starts[order], logs[order]
        first = np.searchsorted(ends[order], np.arange(self.length + 2))
        sums = np.zeros((self.length + 1, logs.shape[1]))
        for end in range(1, self.length + 1):
            part = slice(first[end], first[end + 1])
            sums[end] = np.logaddexp.reduce(sums[starts[part]] + logs[part])
        return sums

    def scores(self, chances: np.ndarray) -> np.ndarray:
        return self._sums(np.log(chances[self.pieces]), self.starts, self.ends)[-1:]

    def expected(self, chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is used, as in a lattice."""
        logs = np.log(chances[self.pieces])
        before = self._sums(logs, self.starts, self.ends)[:, 0]
        after = self._sums(logs, self.length - self.ends, self.length - self.starts)[::-1, 0]
        share = np.exp(before[self.starts] + logs[:, 0] + after[self.ends] - before[-1])
        return np.bincount(self.pieces, share * weights[self.rows[0]], len(chances))


class Vocabulary:
    """All pieces, looked up for many words at once."""

    def __init__(self, ranks: bytes):
        tokens = {b64decode(line.split()[0]) for line in ranks.splitlines()}
        by_size = defaultdict(list)
        for token in tokens | {bytes([b]) for b in range(256)}:
            by_size[len(token)].append(token)
        self.keys: dict[int, np.ndarray] = {}
        self.first: dict[int, int] = {}
        self.size = 0
        for size, pieces in sorted(by_size.items()):
            letters = np.frombuffer(b"".join(pieces), np.uint8).reshape(-1, size)
            self.keys[size] = np.sort(next(self._values(letters, [size]))[1][:, 0])
            self.first[size] = self.size
            self.size += len(pieces)

    @staticmethod
    def _values(letters: np.ndarray, sizes: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Each size with the numbers of the byte strings of that size, by where they begin."""
        values = np.zeros((len(letters), letters.shape[1] + 1), np.uint64)
        size = 0
        for wanted in sizes:
            while size < wanted:
                values = values[:, :-1] * _BASE + letters[:, size:] + np.uint64(1)
                size += 1
            yield size, values

    def find(self, letters: np.ndarray) -> dict[int, np.ndarray]:
        """By size, the number of the piece that begins at each place, or ``size`` for none."""
        found = {}
        for size, values in self._values(letters, [s for s in self.keys if s <= letters.shape[1]]):
            at = np.minimum(np.searchsorted(self.keys[size], values), len(self.keys[size]) - 1)
            numbers = np.where(self.keys[size][at] == values, at + self.first[size], self.size)
            if (numbers != self.size).any():
                found[size] = numbers
        return found

    def lattices(self, words: list[str]) -> Iterator[Lattice | LongWord]:
        """The words by length; ``rows`` are positions in ``words``."""
        by_length: dict[int, tuple[list[int], list[bytes]]] = defaultdict(lambda: ([], []))
        for row, word in enumerate(words):
            data = b" " + word.encode()
            rows, parts = by_length[len(data)]
            rows.append(row)
            parts.append(data)
        for length, (rows, parts) in by_length.items():
            if length <= SHORT_WORD:
                letters = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, length)
                yield Lattice(np.array(rows), length, self.find(letters))
            else:
                for row, part in zip(rows, parts):
                    pieces = self.find(np.frombuffer(part, np.uint8).reshape(1, -1))
                    yield LongWord(row, length, pieces, self.size)


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


def learn(vocabulary: Vocabulary, counts: Counter[str]) -> np.ndarray:
    """Probability of each piece in a language with these word counts, and 0 for no piece."""
    lattices = list(vocabulary.lattices(list(counts)))
    weights = np.array(list(counts.values()), float)
    used = np.ones(vocabulary.size + 1)
    for _ in range(_ROUNDS):
        used[-1] = 0
        chances = (used / used.sum())[:, None]
        used = sum(x.expected(chances, weights) for x in lattices) + _SMOOTHING
    used[-1] = 0
    return used / used.sum()


class LanguageModel:
    """Scores texts; ``chances`` has a row for each piece and a column for each language."""

    def __init__(self, vocabulary: Vocabulary, languages: list[str], chances: np.ndarray):
        self.vocabulary, self.languages, self.chances = vocabulary, languages, chances
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._characters = 0
        self._scores = np.zeros((0, len(self.languages)))

    def _read(self, words: list[str]) -> None:
        for some in batched(words, _WORDS_AT_ONCE):
            scores = np.zeros((len(some), len(self.languages)))
            for lattice in self.vocabulary.lattices(list(some)):
                scores[lattice.rows] = lattice.scores(self.chances)
            self._characters += sum(map(len, some))
            self._known.update(zip(some, range(len(self._known), len(self._known) + len(some))))
            self._scores = np.concatenate([self._scores, scores])

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its share of the likelihood."""
        split = [stretches(text) for text in texts]
        if self._characters > _REMEMBERED:
            self._forget()
        self._read(list(set(chain.from_iterable(split)).difference(self._known)))
        return [self._best(words) for words in split]

    def _best(self, words: list[str]) -> tuple[str, float]:
        rows = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
        total = self._scores[rows].sum(axis=0)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def sample(docs: DataFrame, texts: int, longest: int) -> DataFrame:
    """About ``texts`` labelled texts of each language, none of them held out.

    Which ones depends on a hash of the id alone. Texts above ``longest``
    characters are left out, so that the sample has a size bound.
    """
    labelled = docs.where(
        "lang IS NOT NULL AND doc_id IS NOT NULL AND text IS NOT NULL"
    ).where(~held_out() & (F.length("text") <= longest))
    shares = {r.lang: texts / r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for language, value in shares.items():
        share = F.when(F.col("lang") == language, value).otherwise(share)
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    return labelled.where(chance < share).select("lang", "text")


def identify_languages(
    docs: DataFrame, ranks_path: str, sample_texts: int = 500, sample_longest: int = 20_000
) -> DataFrame:
    """``docs`` with the predicted language of every whole text.

    Adds ``held_out``, ``lang_pred`` and ``score``, the language's share of the
    text's likelihood; columns with these names are replaced. The models are
    learned from about ``sample_texts`` texts of each ``lang``, of up to
    ``sample_longest`` characters, that are not held out. A text that is null or
    has no letter is ``und`` with score 0, as is every text when there is nothing
    to learn from.
    """
    context = docs.sparkSession.sparkContext
    ranks = context.broadcast(Path(ranks_path).read_bytes())
    counts: dict[str, Counter[str]] = defaultdict(Counter)
    for row in sample(docs, sample_texts, sample_longest).toLocalIterator():
        counts[row.lang].update(stretches(row.text))
    languages = sorted(language for language, words in counts.items() if words)
    learned = [learn(_vocabulary(ranks.value), counts[language]) for language in languages]
    chances = context.broadcast(np.stack(learned, axis=1) if learned else None)
    models: list[LanguageModel] = []

    def predict(texts: list[str]) -> list[tuple[str, float]]:
        if not models:
            models.append(LanguageModel(_vocabulary(ranks.value), languages, chances.value))
        return models[0].predict(texts)

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    found = unknown
    if languages:
        found = text_function(docs.sparkSession, predict, "struct<lang:string,score:double>")(F.col("text"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumns({"held_out": held_out(), "score": found}).withColumns(
        {
            "lang_pred": F.when(lettered, F.col("score.lang")).otherwise(UNKNOWN),
            "score": F.when(lettered, F.col("score.score")).otherwise(0.0),
        }
    )
