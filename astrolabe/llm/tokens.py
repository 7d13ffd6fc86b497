"""Count byte-pair tokens without making them.

A piece of text starts as one symbol a byte. The adjacent pair of lowest rank is
merged again and again: a heap gives the next pair, a linked list the neighbours.
The number of tokens is the number of symbols less the number of merges.
"""

from __future__ import annotations

import json
from functools import lru_cache
from heapq import heapify, heappop, heappush

import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrolabe.llm.characters import Pattern
from astrolabe.llm.text import text_function, with_fields

#: Contractions, words, numbers and other marks with the blank before them, and white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose counts a worker remembers, and their greatest length.
REMEMBERED, LONGEST = 150_000, 64


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes for U+0100 onwards.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class Vocabulary:
    """Merge ranks of a tokenizer file (JSON) over symbol numbers.

    ``merges`` leads from a pair, ``left * size + right``, to ``rank * size + merged``,
    so that the smallest value has the lowest rank.
    """

    def __init__(self, file: bytes):
        self.file, tokenizer = file, json.loads(file)
        model = tokenizer["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.special: dict[str, int] = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.size = max([*self.ids.values(), *self.special.values()]) + 1
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[self.ids[left] * self.size + self.ids[right]] = rank * self.size + self.ids[left + right]
        longest_first = sorted(self.special, key=len, reverse=True)
        self.marks = regex.compile("|".join(map(regex.escape, longest_first)) or r"(?!)")


def merge(symbols: list[int], merges: dict[int, int], size: int) -> int:
    """Merge pairs in place, lowest rank first, then leftmost. Merged-away symbols become -1. Returns their number."""
    n, done = len(symbols), 0
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(m, i) for i in range(n - 1) if (m := merges.get(symbols[i] * size + symbols[i + 1])) is not None]
    heapify(heap)
    while heap:
        m, i = heappop(heap)
        j = after[i]
        if symbols[i] < 0 or j >= n or merges.get(symbols[i] * size + symbols[j]) != m:
            continue  # a neighbour was merged meanwhile
        symbols[i], symbols[j], done = m % size, -1, done + 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (m := merges.get(symbols[i] * size + symbols[k])) is not None:
                heappush(heap, (m, i))
        if (k := before[i]) >= 0 and (m := merges.get(symbols[k] * size + symbols[i])) is not None:
            heappush(heap, (m, k))
    return done


class Counts(dict):
    """Number of tokens by piece of text."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.pieces = Pattern(PIECES)
        self.bytes = [vocabulary.ids[c] for c in byte_characters()]

    def __missing__(self, piece: str) -> int:
        symbols = [self.bytes[b] for b in piece.encode()]
        n = len(symbols) - merge(symbols, self.vocabulary.merges, self.vocabulary.size)
        if len(piece) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = n
        return n

    def of(self, text: str) -> int:
        """Tokens of a text. A special token's string counts as that one token."""
        parts = self.vocabulary.marks.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.pieces.findall(part))) for part in parts)


@lru_cache(maxsize=1)
def _counts(file: Broadcast) -> Counts:
    return Counts(Vocabulary(file.value))


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for a byte-level BPE tokenizer file (JSON) on the driver.

    Texts are counted whole. Missing and empty texts have no bytes and no tokens. Repeated rows are counted each, and an
    empty table gives an empty result. Columns of ``docs`` that have these names are replaced.
    """
    with open(tokenizer, "rb") as f:
        file = docs.sparkSession.sparkContext.broadcast(f.read())

    def row(raw: bytes | None) -> tuple:
        return len(raw or b""), _counts(file).of((raw or b"").decode())

    return with_fields(docs, text_function(row, "n_bytes long, n_tokens long", F.col(text)))
