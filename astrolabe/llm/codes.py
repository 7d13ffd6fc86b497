"""Compress vectors to short codes: each part of a vector becomes the number of the nearest entry of a codebook.

Codebooks are fitted to all vectors in rounds. A round seldom changes a part's entry, so each part keeps two
bounds, each with the round it was measured in: the distance to its own entry, and the least distance to any other.
The driver keeps the codebooks of all rounds. Between two rounds an entry has moved by the length of the difference of
its two positions, which is never more than the lengths of its single steps added up. Where the bounds, moved that far,
still keep the own entry nearest, nothing is measured; else the own distance is, and only then all entries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrolabe.llm.text import beside, latest
from astrolabe.llm.vectors import lists, matrix, whole_vectors
from astrolabe.session import materialize

BOUNDS = "entry array<tinyint>, own array<double>, own_round array<tinyint>, others array<double>, others_round array<tinyint>"
#: Bounds are widened by this share, far more than rounding can add to a distance.
SLACK = 1e-9


class Codebooks:
    """Codebooks of all rounds so far: ``rounds[r][part, entry]`` is an entry's position in round r."""

    def __init__(self, rounds: list[np.ndarray]):
        self.rounds, self.now = rounds, rounds[-1]
        #: How far each entry, and the farthest of all other entries, has moved since each round.
        self.moved = np.stack([np.sqrt(((self.now - old) ** 2).sum(axis=2)) for old in rounds])
        entries = self.moved.shape[2]
        without = np.where(np.eye(entries, dtype=bool), 0.0, self.moved[:, :, None, :])
        self.others_moved = without.max(axis=3, initial=0.0)

    def distance(self, vectors: np.ndarray, entry: np.ndarray) -> np.ndarray:
        """Squared distance of each vector's parts to the given entries."""
        return ((vectors - self.now[np.arange(entry.shape[1]), entry]) ** 2).sum(axis=2)

    def assign(self, vectors: np.ndarray, entry: np.ndarray, own: np.ndarray, own_round: np.ndarray, others: np.ndarray,
               others_round: np.ndarray) -> int:
        """Bring each part's nearest entry and its bounds up to date, in place; gives the number of full searches."""
        part = np.arange(entry.shape[1])
        least = others - self.others_moved[others_round, part, entry]
        doubtful = (own + self.moved[own_round, part, entry]) * (1 + SLACK) >= least * (1 - SLACK)
        searches, latest = 0, len(self.rounds) - 1
        for p in part:
            rows = np.flatnonzero(doubtful[:, p])
            exact = np.sqrt(((vectors[rows, p] - self.now[p, entry[rows, p]]) ** 2).sum(axis=1))
            own[rows, p], own_round[rows, p] = exact, latest
            rows = rows[exact * (1 + SLACK) >= least[rows, p] * (1 - SLACK)]
            searches += len(rows)
            found = ((vectors[rows, p, None] - self.now[p]) ** 2).sum(axis=2)
            best = found.argmin(axis=1)
            entry[rows, p], own[rows, p] = best, np.sqrt(found[np.arange(len(rows)), best])
            found = found.astype(float)
            found[np.arange(len(rows)), best] = np.inf
            others[rows, p], others_round[rows, p] = np.sqrt(found.min(axis=1)), latest
        return searches


def _parts(column: pa.ListArray, parts: int) -> np.ndarray:
    return matrix(column).reshape(len(column), parts, -1)


def _assign(books: Codebooks, key: str, vector: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that brings stored bounds up to date; vectors without bounds get their first ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = len(books.now)
        for batch in batches:
            vectors, n = _parts(batch[vector], parts), len(batch)
            if "entry" in batch.schema.names:
                bounds = [matrix(batch[c], t) for c, t in zip(
                    ("entry", "own", "own_round", "others", "others_round"), (int, float, int, float, int))]
            else:
                bounds = [np.zeros((n, parts), t) for t in (int, float, int, float, int)]
            if n:
                books.assign(vectors, *bounds)
            made = [lists(b.astype(np.int8) if b.dtype == int else b) for b in bounds]
            yield pa.RecordBatch.from_arrays([batch[key], batch["label"], batch[vector], *made],
                                             [key, "label", vector, "entry", "own", "own_round", "others", "others_round"])
    return run


def _sums(entries: int, parts: int, vector: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that adds up its vectors' parts by entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = None, np.zeros(parts * entries, np.int64)
        for batch in batches:
            vectors, entry = _parts(batch[vector], parts), matrix(batch["entry"], int)
            if total is None:
                total = np.zeros((parts * entries, vectors.shape[2]), np.int64)
            place = entry + np.arange(parts) * entries
            np.add.at(total, place.ravel(), vectors.reshape(-1, vectors.shape[2]))
            count += np.bincount(place.ravel(), minlength=len(count))
        if total is not None:
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), lists(total[used])],
                                             ["place", "n", "sums"])
    return run


def _next_codebook(assigned: DataFrame, book: np.ndarray, vector: str) -> np.ndarray:
    """Each entry at the rounded-down mean of the parts assigned to it; an entry without parts stays."""
    parts, entries, width = book.shape
    sums = assigned.select(vector, "entry").mapInArrow(_sums(entries, parts, vector), "place long, n long, sums array<long>")
    made = sums.groupBy("place").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("s"))
    out = book.copy()
    for place, n, s in made.collect():
        out[place // entries, place % entries] = np.array(s) // n
    return out


def _finish(history: list[np.ndarray], key: str, vector: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that gives the last nearest entries and the distance to them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = Codebooks(history)
        for batch in _assign(books, key, vector)(b for b in batches if len(b)):
            error = books.distance(_parts(batch[vector], len(books.now)), matrix(batch["entry"], int)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch[key], batch["label"], batch["entry"], pa.array(error)],
                                             [key, "label", "entry", "error"])
    return run


def first_codebook(vectors: DataFrame, parts: int) -> np.ndarray:
    """The parts of the given few vectors as codebooks [part, entry, component]."""
    first = np.array([v for (v,) in vectors.collect()], np.int64)
    if not len(first):
        return np.empty((parts, 0, 0), np.int64)
    if first.shape[1] % parts:
        raise ValueError(f"vectors of {first.shape[1]} components have no {parts} equal parts")
    return first.reshape(len(first), parts, -1).transpose(1, 0, 2)


def compress_vectors(rows: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                     key: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Code of every vector, and the codebooks that give the codes their meaning.

    Components are taken as ``floor(scale * x)``, and a vector is cut into ``parts`` equal pieces. A codebook starts
    with the pieces of the vectors with the smallest keys. Returns ``key``, ``label``, ``entry`` (an entry's number for
    each part) and ``error`` (squared distance to the entries), and the codebooks as an array [part, entry, component].
    Distances are whole numbers; of equally near entries the first is taken.

    Rows without a vector, with a missing or infinite component, or with another length than most, are left out. Repeated
    rows and keys are coded each for itself. An empty table gives an empty result and codebooks without entries. Other
    columns are dropped. The length of the vectors must be a multiple of ``parts``; ``entries`` is at most 128.
    """
    named = rows.select(key, vector, F.col(label).alias("label"))
    with latest(rows.sparkSession) as keep:
        assigned = keep(whole_vectors(named, scale, key, vector, "label"))
        book = first_codebook(assigned.orderBy(key, vector).limit(entries).select(vector), parts)
        ids = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in assigned.select(key, "label").schema)
        history = [book]
        for _ in range(rounds if book.size else 0):
            assigned = keep(assigned.mapInArrow(_assign(Codebooks(history), key, vector), f"{ids}, `{vector}` array<int>, {BOUNDS}"))
            history.append(_next_codebook(assigned, history[-1], vector))
        coded = materialize(assigned.mapInArrow(_finish(history, key, vector), f"{ids}, entry array<tinyint>, error long"))
    return coded, history[-1]


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add ``label_error``: the error summed over all vectors of the same label; those without one count together."""
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(beside(sums), F.col("label").eqNullSafe(F.col("_label")), "left").drop("_label")
