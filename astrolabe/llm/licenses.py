"""Find license notices: an exact set-similarity join of text blocks with notice templates.

Words are ordered by how often they occur in all documents, rarest first. A block
can only contain enough of a template if it holds one of the template's first
(rarest) words, has enough template words at all, and still has enough of them
left after the first common one. Only blocks that pass are compared in full.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrolabe.llm.text import plain_words, text_function, with_fields

#: Phrases whose words must stand together, with their labels.
PHRASES = (
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
)
#: Notices of which a block must hold the threshold's share of distinct words, with their labels.
NOTICES = (
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files to deal in the software without restriction", "mit"),
    ("licensed under the apache license version", "apache"),
    ("unless required by applicable law or agreed to in writing software distributed under the license is "
     "distributed on an as is basis without warranties or conditions of any kind", "apache"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that "
     "the following conditions are met", "bsd"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general "
     "public license as published by the free software foundation", "gpl"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("licensed under cc by nc", "cc-by-nc"),
    ("this work is licensed under a creative commons attribution international license", "cc-by"),
    ("this is free and unencumbered software released into the public domain", "public-domain"),
)
THRESHOLD = 0.9

SCHEMA = ("n_words long, phrases array<struct<label:string,first_word:long>>, "
          "notices array<struct<label:string,first_word:long,containment:double>>, score double")


@dataclass
class Template:
    words: list[bytes]
    label: str
    exact: bool
    need: int = 0
    tokens: list[int] = field(default_factory=list)


class Index:
    """Templates of one block width, by the words of their prefixes."""

    def __init__(self, width: int, templates: list[Template], rank: dict[bytes, int], threshold: float):
        self.width, self.rank = width, rank
        self.prefix: dict[int, list[tuple[Template, int]]] = {}
        for t in templates:
            t.tokens = sorted({rank[w] for w in t.words})
            t.need = len(t.tokens) if t.exact else ceil(threshold * len(t.tokens) - 1e-9)
            for i, token in enumerate(t.tokens[:len(t.tokens) - t.need + 1]):
                self.prefix.setdefault(token, []).append((t, i))

    def matches(self, at: list[tuple[int, int]]):
        """(template, block start, containment) of blocks that hold enough of a template.

        ``at`` has the position and rank of each template word of a text, in order.
        Blocks start at every multiple of the width and are twice as long.
        """
        blocks: dict[int, set[int]] = {}
        wanted = {b for position, token in at if token in self.prefix
                  for b in (position // self.width, position // self.width - 1) if b >= 0}
        if not wanted:
            return
        for position, token in at:
            b = position // self.width
            for x in (b, b - 1):
                if x in wanted:
                    blocks.setdefault(x, set()).add(token)
        for b, found in sorted(blocks.items()):
            tokens, seen = sorted(found), set()
            for j, token in enumerate(tokens):
                for t, i in self.prefix.get(token, ()):
                    if id(t) in seen:
                        continue
                    seen.add(id(t))
                    if min(len(t.tokens) - i, len(tokens) - j) < t.need:
                        continue
                    common = len(found.intersection(t.tokens))
                    if common >= t.need:
                        yield t, b * self.width, common / len(t.tokens)


def _templates(phrases, notices) -> list[Template]:
    return [Template(plain_words(text.encode()), label, exact)
            for texts, exact in ((phrases, True), (notices, False)) for text, label in texts]


def word_counts(docs: DataFrame, words: set[bytes], text: str = "text") -> dict[bytes, int]:
    """How often each of the given words occurs in all documents."""
    def count(batches):
        found: Counter = Counter()
        for batch in batches:
            for raw in batch.column(0).cast(pa.binary()).to_pylist():
                found.update(filter(words.__contains__, plain_words(raw)))
        yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in found], pa.string()),
                                          pa.array(found.values(), pa.int64())], ["word", "n"])

    rows = docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n")).collect()
    return {r[0].encode(): r[1] for r in rows}


def find_licenses(docs: DataFrame, phrases=PHRASES, notices=NOTICES, threshold: float = THRESHOLD,
                  text: str = "text") -> DataFrame:
    """Mark license phrases and notices in every document.

    Added columns: ``n_words``; ``phrases``, every place where a phrase's words stand
    together; ``notices``, every block that holds enough of a notice, by label and
    place (blocks overlap by half), and ``score``, the largest containment (1 for a
    phrase, 0 if nothing was found).

    Texts are whole; missing and empty ones have no words and no matches. Words that
    no document holds count as rarest, equally frequent ones are ordered by spelling.
    Repeated rows are marked alike. Columns with the names of added ones are replaced.
    """
    templates = _templates(phrases, notices)
    vocabulary = {w for t in templates for w in t.words}
    counts = word_counts(docs, vocabulary, text)
    rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}
    widths: dict[int, list[Template]] = {}
    for t in templates:
        widths.setdefault(1 << (len(t.words) - 1).bit_length(), []).append(t)
    indexes = [Index(w, group, rank, threshold) for w, group in widths.items()]

    def row(raw: bytes | None) -> tuple:
        words = plain_words(raw)
        at = [(i, rank[w]) for i, w in enumerate(words) if w in rank]
        places, blocks = set(), {}
        for index in indexes:
            for t, start, share in index.matches(at):
                if t.exact:
                    places.update((i, t.label) for i in range(start, start + index.width)
                                  if words[i:i + len(t.words)] == t.words)
                else:
                    blocks[t.label, start] = max(share, blocks.get((t.label, start), 0.0))
        score = 1.0 if places else max(blocks.values(), default=0.0)
        return (len(words), [{"label": label, "first_word": i} for i, label in sorted(places)],
                [{"label": k, "first_word": i, "containment": s} for (k, i), s in sorted(blocks.items())], score)

    return with_fields(docs, text_function(row, SCHEMA, F.col(text)))
