"""Helpers shared by the text operators: words, and functions over a text column."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from astrolabe.session import scratch

#: UTF-8 bytes as matching sees them: A-Z in lower case, other ASCII but digits and letters as a blank.
PLAIN_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))
#: The words of ``plain_words`` in an original text.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text; punctuation and blanks part them. A missing text has none."""
    return text.translate(PLAIN_BYTES).split() if text else []


def limit_batches() -> None:
    """Hand texts to Python in batches of some megabytes, as a thousand of them can be long."""
    conf = SparkSession.active().conf
    if int(conf.get(BATCH_ROWS)) > 1000:
        conf.set(BATCH_ROWS, "1000")


def text_function(row: Callable[..., tuple], schema: str, text: Column, *more: Column) -> Column:
    """A struct column made by ``row`` from each text's UTF-8 bytes (None if missing) and further columns.

    Only these columns travel to Python, in Arrow batches. The column counts as
    nondeterministic so that Spark evaluates it once however often it is used.
    """
    limit_batches()
    fields = StructType.fromDDL(schema).fields
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(*columns: pa.Array) -> pa.Array:
        inputs = [columns[0].cast(pa.binary()).to_pylist(), *(c.to_pylist() for c in columns[1:])]
        made = [row(*values) for values in zip(*inputs)]
        arrays = [pa.array(values, t) for values, t in zip(zip(*made), types)] if made else [
            pa.array([], t) for t in types]
        return pa.StructArray.from_arrays(arrays, [f.name for f in fields])

    def one(a: pa.Array) -> pa.Array:
        return run(a)

    def two(a: pa.Array, b: pa.Array) -> pa.Array:
        return run(a, b)

    return F.arrow_udf({0: one, 1: two}[len(more)], StructType(fields)).asNondeterministic()(text, *more)


def with_fields(docs: DataFrame, made: Column) -> DataFrame:
    """Add the fields of a struct column to the rows; they replace columns of the same names."""
    wide = docs.select(F.struct("*").alias("_row"), made.alias("_made"))
    new = wide.schema["_made"].dataType.names
    old = [c for c in docs.columns if c not in new]
    return wide.select(*(F.col("_row")[c].alias(c) for c in old), *(F.col("_made")[c].alias(c) for c in new))


#: Rows of a table of keys that every executor can hold.
BROADCAST_ROWS = 1_000_000


def beside(keys: DataFrame) -> DataFrame:
    """A narrow, cheaply computed table as one side of a join with wide rows.

    Up to ``BROADCAST_ROWS`` rows it is broadcast, so that the wide rows stay where they are; beyond that
    both sides are merged.
    """
    few = keys.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return F.broadcast(keys) if few else keys.hint("merge")


@contextmanager
def latest(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Store results one after another inside the ``with`` block; each takes the place of the one before."""
    with ExitStack() as held:
        def keep(df: DataFrame) -> DataFrame:
            with ExitStack() as new:
                made = new.enter_context(scratch(spark))(df)
                held.pop_all().close()
                held.push(new.pop_all())
            return made
        yield keep


def without(docs: DataFrame, rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """The documents but those that ``rows`` names by key and ``row_hash``, the hash of these columns.

    Rows of the same key but other values stay. Keys and values may be missing.
    """
    drop = beside(rows.select(F.col(key).alias("_key"), F.col("row_hash").alias("_hash")).distinct())
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(*columns) == F.col("_hash"))
    return docs.join(drop, same, "left_anti").select(*docs.columns)
