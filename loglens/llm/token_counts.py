"""Token counts of a SentencePiece BPE model, mostly by dictionary lookup.

A merge never joins a character to a space that follows it when no piece of the
vocabulary has a space after another character. Texts may then be cut before
each run of spaces, and the counts of the words add up to the count of the text.
Words that are one token by themselves are proven so beforehand, by encoding the
vocabulary's own pieces; only the other words go through the merge procedure,
once per distinct word while the worker remembers it.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.documents import text_function

SPACE = "▁"
#: A cut: the first space of a run. The model treats its space symbol as a space.
_CUT = re.compile(f"(?<=[^ {SPACE}]) ")
_REMEMBERED_WORDS = 400_000


class WordTokenCounter:
    """Counts tokens of texts word by word; exact for models that pass ``_check``."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self._check(pieces)
        words = [p[1:].replace(SPACE, " ") for p in pieces if p.startswith(SPACE)]
        self.single = {w for w, ids in zip(words, self._model.encode(words)) if len(ids) == 1}
        self.single.add("")  # a space at the end of a text
        self._counts = dict.fromkeys(self.single, 1)

    def _check(self, pieces: list[str]) -> None:
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("the vocabulary has pieces with a space after another character")
        if self._model.encode("a  b ", out_type=str) != self._model.encode(
            "a", out_type=str
        ) + self._model.encode(" b", out_type=str) + [SPACE]:
            raise ValueError("the model changes or drops spaces")

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each whole text, without begin and end tokens."""
        split = [_words(text) for text in texts]
        if len(self._counts) > _REMEMBERED_WORDS:
            self._counts = dict.fromkeys(self.single, 1)
        counts = self._counts
        rest = list(set().union(*split).difference(counts))
        counts.update(zip(rest, map(len, self._model.encode(rest, num_threads=1))))
        return [sum(map(counts.__getitem__, words)) for words in split]


def _words(text: str) -> list[str]:
    if not text:
        return []
    spaced = text[0] == " " or "  " in text or SPACE in text
    return _CUT.split(text) if spaced else text.split(" ")  # the same, but faster


@lru_cache(maxsize=2)
def _counter(model: bytes) -> WordTokenCounter:
    return WordTokenCounter(model)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``docs`` with the UTF-8 length and the token count of every whole text.

    Adds ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens);
    columns of ``docs`` with these names are replaced. A null text counts as
    empty: 0 bytes, 0 tokens. Repeated rows and null ids are counted like any
    others. The model file is read here and sent to the workers, which need no
    copy of it.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(Path(model_path).read_bytes())

    def count(texts: list[str]) -> list[int]:
        return _counter(model.value).count(texts)

    return docs.withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
            "n_tokens": text_function(spark, count, "long")(F.col("text")),
        }
    ).withColumn("over_limit", F.col("n_tokens") > limit)
