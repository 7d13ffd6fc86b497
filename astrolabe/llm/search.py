"""Exact search for the vectors with the largest inner products with each query.

Every vector is cut in two, so a score is the sum of two partial scores, and each half gives a list of its own. Three
passes find the best sums without handing around more than the lists' upper ends:

1. Every task gathers the upper ends of both lists. The full scores of the vectors named there give a cutoff for each query
   that its k-th best score cannot be below.
2. The cutoff is broadcast. A vector that reaches it must have at least half of it in one of the lists, so each task collects
   just these entries.
3. Their score in the other list is added, and what reaches the cutoff leaves the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from astrolabe.llm.vectors import matrix, whole_vectors
from astrolabe.session import materialize, scratch

#: Queries that tasks hold in memory at once; more are answered in turns.
QUERIES = 4096
#: Vectors scored at once.
BLOCK = 512
FOUND = "query_id long, vec_id long, score long"
#: Whole numbers up to this size are exact as floating-point numbers, which multiply faster.
EXACT = float(1 << 53)
#: Below every score.
NONE = -(1 << 62)


class Queries:
    """Queries of one turn: ids and vectors, cut in two."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.largest = float(np.abs(vectors).max(initial=0))

    def lists(self, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Partial scores [query, vector] of both halves, and which pairs are a query and its own row."""
        half, width = vectors.shape[1] // 2, vectors.shape[1]
        exact = self.largest * float(np.abs(vectors).max(initial=0)) * width < EXACT
        q, v = (self.vectors.astype(float), vectors.astype(float)) if exact else (self.vectors, vectors)
        return q[:, :half] @ v[:, :half].T, q[:, half:] @ v[:, half:].T, self.ids[:, None] == ids

    def table(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.ids[query]), pa.array(ids), pa.array(scores.astype(np.int64))],
                                          ["query_id", "vec_id", "score"])


def _blocks(batches: Iterator[pa.RecordBatch], key: str, vector: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            some = batch.slice(at, BLOCK)
            yield some[key].to_numpy(zero_copy_only=False), matrix(some[vector])


def _largest(k: int, scores: np.ndarray, *more: np.ndarray) -> list[np.ndarray]:
    """The k largest scores of each row, and what further matrices hold at their places."""
    if scores.shape[1] <= k:
        return [scores, *more]
    best = np.argpartition(scores, -k, axis=1)[:, -k:]
    return [np.take_along_axis(m, best, axis=1) for m in (scores, *more)]


def _upper_ends(shared, k: int, key: str, vector: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that gives, with their full scores, the k vectors with the largest partial scores in each list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        ends: dict[int, list[np.ndarray]] = {}
        for ids, vectors in _blocks(batches, key, vector):
            first, second, self_pair = queries.lists(ids, vectors)
            for side, (scores, rest) in enumerate(((first, second), (second, first))):
                partial, other, at = _largest(k, np.where(self_pair, NONE, scores), rest,
                                              np.broadcast_to(np.arange(len(ids)), scores.shape))
                new = [partial, partial + other, ids[at]]
                ends[side] = _largest(k, *map(np.hstack, zip(ends[side], new))) if side in ends else new
        for _, score, ids in ends.values():
            query = np.broadcast_to(np.arange(len(ids))[:, None], ids.shape)
            other = queries.ids[query] != ids
            yield queries.table(query[other], ids[other], score[other])
    return run


def _reaching(shared, cutoffs, k: int, key: str, vector: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that gives its vectors whose score reaches the query's cutoff."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, cutoff = shared.value, cutoffs.value[:, None]
        for ids, vectors in _blocks(batches, key, vector):
            first, second, self_pair = queries.lists(ids, vectors)
            query, at = np.nonzero(((2 * first >= cutoff) | (2 * second >= cutoff)) & ~self_pair)
            score = first[query, at] + second[query, at]
            enough = score >= cutoff[query, 0]
            yield queries.table(query[enough], ids[at[enough]], score[enough])
    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(rows: DataFrame, asks: Column, k: int = 10, scale: int = 1024, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner products with each row for which ``asks`` holds, itself excepted.

    Components are taken as ``floor(scale * x)``, so scores are whole numbers. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; of equal scores the smaller key comes first. A query with fewer than ``k`` other rows gets all.

    Rows without a vector, with a missing or infinite component, with another length than most, or without a key take no
    part. Where rows share a key, the smallest vector asks for all of them, and each of them can be found by others. An
    empty table gives an empty result. Other columns are dropped.
    """
    spark = rows.sparkSession
    answers = []
    with scratch(spark) as keep:
        vectors = keep(whole_vectors(rows.withColumn("_asks", asks).where(F.col(key).isNotNull()), scale, key, vector, "_asks"))
        asking = keep(vectors.where("_asks").groupBy(key).agg(F.min(vector).alias(vector)))
        turns = -(-asking.count() // QUERIES)
        pool = vectors.select(F.col(key).cast("long").alias(key), vector)
        for turn in range(turns):
            mine = asking.where(F.pmod(F.xxhash64(key), F.lit(turns)) == turn).toArrow()
            if not len(mine):
                continue
            queries = Queries(mine[key].to_numpy().astype(np.int64), matrix(mine[vector].combine_chunks()))
            shared = spark.sparkContext.broadcast(queries)
            ends = pool.mapInArrow(_upper_ends(shared, k, key, vector), FOUND).distinct()
            least = {r.query_id: r.score for r in _best(ends, k).where(F.col("rank") == k).select("query_id", "score").collect()}
            cutoffs = spark.sparkContext.broadcast(np.array([least.get(q, NONE) for q in queries.ids.tolist()]))
            found = pool.mapInArrow(_reaching(shared, cutoffs, k, key, vector), FOUND)
            answers.append(materialize(_best(found, k).select("query_id", "rank", "vec_id", "score")))
            shared.destroy()
            cutoffs.destroy()
    if not answers:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    out = answers[0]
    for answer in answers[1:]:
        out = out.unionByName(answer)
    return out
