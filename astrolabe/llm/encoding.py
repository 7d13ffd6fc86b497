"""Byte-pair encoding to token ids and back, for vocabularies with word ends.

A word's parts and the ranks of its adjacent pairs lie in two short arrays. The
smallest rank is looked up, its boundary deleted and the neighbouring ranks
refreshed, until no pair has a rank.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolabe.llm.characters import Normalizer, Pattern
from astrolabe.llm.text import limit_batches, with_fields
from astrolabe.llm.tokens import LONGEST, REMEMBERED, Vocabulary, byte_characters, merge

#: Contractions, words, single digits and runs of other marks; white space is dropped.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"""
WORD_END = "</w>"
_NONE = 1 << 62


def merge_short(parts: list[int], merges: dict[int, int], size: int) -> None:
    """Merge a word's parts in place, lowest rank first, then leftmost."""
    ranks = [merges.get(a * size + b, _NONE) for a, b in zip(parts, parts[1:])]
    while ranks and (least := min(ranks)) != _NONE:
        i = ranks.index(least)
        parts[i] = least % size
        del parts[i + 1], ranks[i]
        if i:
            ranks[i - 1] = merges.get(parts[i - 1] * size + parts[i], _NONE)
        if i < len(ranks):
            ranks[i] = merges.get(parts[i] * size + parts[i + 1], _NONE)


class Codec(dict):
    """Token ids by word, as little-endian 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.pattern, self.normal = Pattern(WORDS), Normalizer(vocabulary.file)
        self.inner = [vocabulary.ids[c] for c in byte_characters()]
        self.last = [vocabulary.ids[c + WORD_END] for c in byte_characters()]
        self.names = [""] * vocabulary.size
        for name, i in (vocabulary.ids | vocabulary.special).items():
            self.names[i] = name

    def __missing__(self, word: str) -> bytes:
        raw = word.encode()
        parts = [*(self.inner[b] for b in raw[:-1]), self.last[raw[-1]]]
        if len(parts) <= LONGEST:
            merge_short(parts, self.vocabulary.merges, self.vocabulary.size)
        else:  # scanning for the minimum takes the square of a word's length
            merge(parts, self.vocabulary.merges, self.vocabulary.size)
            parts = [p for p in parts if p >= 0]
        ids = np.array(parts, "<u4").tobytes()
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def words(self, text: str) -> list[str]:
        """Words in composed form and lower case, letter by letter."""
        return self.pattern.findall(self.normal(text))

    def encode(self, text: str) -> bytes:
        """Ids of a text. A special token's string gives that token."""
        out, at = [], 0
        for mark in self.vocabulary.marks.finditer(text):
            out += map(self.__getitem__, self.words(text[at:mark.start()]))
            out.append(np.array([self.vocabulary.special[mark[0]]], "<u4").tobytes())
            at = mark.end()
        out += map(self.__getitem__, self.words(text[at:] if at else text))
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        """The tokens' texts, parted by blanks. Numbers outside the vocabulary are left out."""
        try:
            return " ".join(map(self.names.__getitem__, ids))
        except IndexError:
            return " ".join(self.names[i] for i in ids if i < len(self.names))


@lru_cache(maxsize=1)
def _codec(file: Broadcast) -> Codec:
    return Codec(Vocabulary(file.value))


def _shared(spark: SparkSession, tokenizer: str) -> Broadcast:
    limit_batches()
    with open(tokenizer, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def decoded(spark: SparkSession, ids: Column, tokenizer: str) -> Column:
    """Text of a column of token ids: the tokens with their word ends, parted by blanks. Missing ids give none."""
    file = _shared(spark, tokenizer)

    def run(rows: pa.Array) -> pa.Array:
        codec = _codec(file)
        return pa.array([None if r is None else codec.decode(r) for r in rows.to_pylist()], pa.string())

    return F.arrow_udf(run, "string").asNondeterministic()(ids)


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``ids`` and ``decoded``, the ids' text, for a tokenizer file (JSON) on the driver.

    Whole texts are encoded. Missing and empty texts have no ids and decode to an empty text. Repeated rows are encoded
    each, and an empty table gives an empty result. Columns of ``docs`` that have these names are replaced.
    """
    file = _shared(docs.sparkSession, tokenizer)

    def run(texts: pa.Array) -> pa.Array:
        codec = _codec(file)
        made = [np.frombuffer(codec.encode(t) if t else b"", "<i4") for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, made)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *made])))
        return pa.StructArray.from_arrays(
            [ids, pa.array([codec.decode(m.tolist()) for m in made], pa.string())], ["ids", "decoded"])

    return with_fields(docs, F.arrow_udf(run, "ids array<int>, decoded string").asNondeterministic()(text))
