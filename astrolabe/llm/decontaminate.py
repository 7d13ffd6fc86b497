"""Find passages of benchmark questions and answers in training documents.

All word windows of the benchmark items form one Aho-Corasick automaton over
word numbers. A document is normalised and scanned once; hits are word ranges,
which map back to character offsets of the original text.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrolabe.llm.text import PLAIN_WORD, plain_words, text_function, with_fields
from astrolabe.session import materialize

WINDOW = 10
#: Benchmark text in one automaton. A larger benchmark is scanned for in blocks of this size.
BLOCK_BYTES = 1 << 20

SCHEMA = ("n_words long, n_hit long, items array<string>, "
          "passages array<struct<first_word:long,last_word:long,start:long,end:long>>")


class Windows:
    """The automaton of a block of items, with the items that each window belongs to."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in plain_words(text)]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[i:i + window]), set()).update([] if item is None else [item])
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for ids, names in owners.items():
            self.automaton.add_word(ids, (len(ids), names))
        self.automaton.make_automaton()

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges (end exclusive, in order of their ends) that are windows, and the items they come from."""
        found, items = [], set()
        if self.numbers and words:
            number = self.numbers.get
            for last, (size, names) in self.automaton.iter(tuple([number(w, 0) for w in words])):
                found.append((last + 1 - size, last + 1))
                items |= names
        return found, items


@lru_cache(maxsize=1)
def _windows(block: Broadcast, window: int) -> Windows:
    return Windows(block.value, window)


def joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Unite ranges that overlap or touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _scanner(block: Broadcast, window: int):
    def row(text: bytes | None, before: dict | None = None) -> tuple:
        words = plain_words(text)
        found, items = _windows(block, window).scan(words)
        if before:
            found += [(p["first_word"], p["last_word"] + 1) for p in before["passages"]]
            items |= set(before["items"])
        if not found:
            return len(words), 0, [], []
        ranges = joined(found)
        places = [m.span() for m in re.finditer(PLAIN_WORD, text.decode())]
        passages = [{"first_word": a, "last_word": b - 1, "start": places[a][0], "end": places[b - 1][1]}
                    for a, b in ranges]
        return len(words), sum(b - a for a, b in ranges), sorted(items), passages
    return row


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text",
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Mark each document with the benchmark windows that occur in it.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window`` consecutive
    words of an item; a shorter item is one window. Added columns: ``n_words``,
    ``n_hit`` (words inside any occurrence), ``items`` (sorted ids of the items
    found) and ``passages`` (united occurrences, with word numbers and character
    offsets, end exclusive).

    Missing and empty texts have no words and no hits, and items without words
    match nothing. An item without an id marks passages but is not listed.
    Repeated documents are marked alike; repeated items count once. Columns of
    ``docs`` that have the names of added columns are replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text")).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    out = docs
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        block = spark.sparkContext.broadcast([(r[0], r[1] and r[1].encode()) for r in part.collect()])
        if k:
            before = F.struct("items", "passages")
            out = with_fields(materialize(out), text_function(_scanner(block, window), SCHEMA, F.col(text), before))
        else:
            out = with_fields(out, text_function(_scanner(block, window), SCHEMA, F.col(text)))
    return out


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents in which no benchmark window occurs, unchanged."""
    marked = find_contamination(docs.select(F.struct("*").alias("_doc"), F.col(options.pop("text", "text"))),
                                benchmark, **options)
    return marked.where("n_hit = 0").select("_doc.*")
