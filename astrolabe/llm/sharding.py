"""Cut documents into shards of nearly equal bytes, with equal texts in one shard.

Equal texts are atomic groups, ordered by a hash of the text. The smallest capacity
with which a greedy cut needs no more than the wanted number of shards is found by
binary search. The driver holds the sums of at most a few thousand key ranges: where
the position of a cut is still open, ranges are split further, down to single groups.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from astrolabe.session import materialize

#: Key ranges that are summed in one job, about.
RANGES = 1 << 13
#: Rows numbered in one task, about.
NUMBERED = 50_000


class Ranges:
    """Consecutive key ranges: (first key, bits of the key below its prefix, bytes, groups, largest group)."""

    def __init__(self, rows: list[tuple[int, int, int, int, int]]):
        self.rows = sorted(rows)
        self.ends = [0, *accumulate(r[2] for r in self.rows)]
        self.total, self.largest = self.ends[-1], max((r[4] for r in self.rows), default=0)

    def cuts(self, capacity: int, shards: int, inside: bool) -> list[int]:
        """Ends of the shards in bytes. inside: ranges of several groups may be cut anywhere, else nowhere."""
        out = [0]
        for _ in range(shards):
            end = min(out[-1] + capacity, self.total)
            i = bisect_right(self.ends, end) - 1
            out.append(end if inside and i < len(self.rows) and self.rows[i][3] > 1 else max(self.ends[i], out[-1]))
        return out

    def capacity(self, shards: int, inside: bool) -> int:
        """Smallest capacity that needs no more than so many shards."""
        low, high = max(self.largest, -(-self.total // shards)), self.total
        while low < high:
            middle = (low + high) // 2
            if self.cuts(middle, shards, inside)[-1] == self.total:
                high = middle
            else:
                low = middle + 1
        return low


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """First keys of all shards but the first, for ``groups`` of key (uniform over all longs) and size."""
    def sums(rows: DataFrame, bits: int) -> list[tuple[int, int, int, int, int]]:
        made = rows.groupBy(F.shiftright("key", bits).alias("p")).agg(F.sum("size"), F.count("*"), F.max("size"))
        return [(r[0] << bits, bits, *r[1:]) for r in made.collect()]

    bits = 64 - (RANGES.bit_length() - 1)
    ranges = Ranges(sums(groups, bits))
    while (low := ranges.capacity(shards, True)) < (high := ranges.capacity(shards, False)):
        open_ranges = set()
        for least, most in zip(ranges.cuts(low, shards, False), ranges.cuts(high, shards, True)):
            i = bisect_right(ranges.ends, least) - 1
            while i < len(ranges.rows) and ranges.ends[i] < most:
                if ranges.rows[i][3] > 1:
                    open_ranges.add(i)
                i += 1
        coarsest = max(ranges.rows[i][1] for i in open_ranges)
        split = [ranges.rows[i] for i in open_ranges if ranges.rows[i][1] == coarsest]
        bits = max(0, coarsest - max(1, (RANGES // len(split)).bit_length() - 1))
        wanted = groups.where(F.shiftright("key", coarsest).isin([r[0] >> coarsest for r in split]))
        ranges = Ranges([r for r in ranges.rows if r not in split] + sums(wanted, bits))
    ends = ranges.cuts(high, shards, False)[1:-1]
    last = [r[0] for r in ranges.rows] + [None]
    return [last[bisect_right(ranges.ends, e) - 1] for e in ends]


def numbered(rows: DataFrame, within: str, order: list[Column], name: str) -> DataFrame:
    """Number the rows of each value of ``within`` from 0, without gaps, by many tasks."""
    parts = rows.count() // NUMBERED + 1
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(within, "_part").count().select(
        within, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return (rows.withColumn("_n", F.row_number().over(Window.partitionBy(within, "_part").orderBy(*order)))
            .join(starts, [within, "_part"]).withColumn(name, F.col("_start") + F.col("_n") - 1)
            .drop("_part", "_start", "_n"))


def assign_shards(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every document in a shard.

    Returns ``key``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` from 0 and
    ``slot``, the position in the shard from 0. The largest shard is as small as it can be
    for the groups' order; a group of equal texts is never split, so it bounds the capacity.

    Missing texts count as empty. Repeated rows and keys each get a slot of their own. An
    empty table gives an empty result; with few groups, shards at the end may be empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    slim = materialize(docs.select(F.col(key), (F.octet_length(body) + 1).cast("long").alias("size"),
                                   F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
                                   F.xxhash64(body).alias("_group")))
    groups = materialize(slim.groupBy(F.col("_group").alias("key")).agg(F.sum("size").alias("size")))
    cuts = [c for c in minimax_cuts(groups, shards) if c is not None]
    shard = sum(((F.col("_group") >= c).cast("int") for c in cuts), F.lit(0))
    return numbered(slim.withColumn("shard", shard), "shard", [F.col("_group"), F.col(key)], "slot").select(
        key, "size", "text_crc32", "shard", "slot")
