"""Embeddings as whole numbers, so that sums and comparisons are exact on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components are held within this size, so that squares and products of 64 of them add up within a long.
LARGEST = 1 << 27


def whole_components(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of every component x; null for a missing vector or one with a missing or infinite component."""
    x = F.col(vector)
    fit = F.forall(x, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    whole = F.transform(x, lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(float(LARGEST))),
                                                        F.lit(float(-LARGEST)))).cast("int"))
    return F.when(fit & (F.size(x) > 0), whole)


def whole_vectors(rows: DataFrame, scale: int, key: str, vector: str, *more: str) -> DataFrame:
    """``key``, ``vector`` as whole numbers and further columns, without rows that have no usable vector.

    Vectors must have one length to be compared: those of another length than most have are left out.
    """
    whole = rows.select(key, *more, whole_components(vector, scale).alias(vector)).where(F.col(vector).isNotNull())
    width = whole.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), "width").first()
    return whole.where(F.size(vector) == (width["width"] if width else 0))


def matrix(column: pa.ListArray, kind: type = np.int64) -> np.ndarray:
    """A list column as a matrix with one row for each list."""
    return column.flatten().to_numpy().astype(kind).reshape(len(column), -1) if len(column) else np.empty((0, 0), kind)


def lists(values: np.ndarray) -> pa.ListArray:
    """A matrix as a list column."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))
