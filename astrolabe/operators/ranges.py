"""Statistics and quantiles of a parameter over many time ranges, which may overlap.

Samples are summed up once, by time bins of several widths, each width from the one below. A range is made of the widest
bins that fit into it; single samples are looked at only in the bins that it covers in part. So a range costs a few dozen
rows however many samples it holds, and samples are not repeated for each range around them.

Quantiles need the samples themselves. Ranges that begin close together are looked at by one task, which gets the samples
around them once. Where these are too many, the values around the wanted rank are narrowed down by counting, so no task
ever holds all values of a long range.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from astrolabe.functions.values import numeric_value
from astrolabe.operators.telemetry import current_samples
from astrolabe.session import materialize, scratch

MICROS = 1_000_000
#: Widths of time bins in seconds. Each is a multiple of the one before.
WIDTHS = (300, 3600, 43_200, 864_000)
#: Values of one range that a task may hold to sort them.
HELD = 10_000
#: How many times as many samples a task may hold to look at neighbouring ranges.
TOGETHER = 100
#: Steps into which a value range is cut to narrow it down.
STEPS = 1000

RANGE = ["pid", "lo", "hi"]
PIECE = ("n", "sum", "t", "vv", "tt", "tv", "min", "max", "first", "last")


def spanned(ranges: DataFrame) -> Row:
    """Parameters of the ranges, the time from the first to the last, and the length of the longest in seconds."""
    seconds = (F.unix_micros("hi") - F.unix_micros("lo")) / MICROS
    return ranges.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.collect_set("pid").alias("pids"),
                      F.coalesce(F.max(seconds), F.lit(0)).alias("longest")).first()


def relevant_samples(samples: DataFrame, span: Row, width: int) -> DataFrame:
    """Current samples of these parameters in this time: ``pid``, ``us``, ``value`` and ``bin``, of the given width.

    Both limits reach the Parquet scan. Samples without a number are left out.
    """
    wanted = F.col("pid").isin(span.pids) & (F.col("ts") >= F.lit(span.lo)) & (F.col("ts") < F.lit(span.hi)) if span.pids \
        else F.lit(False)
    us = F.unix_micros("ts")
    return current_samples(samples.where(wanted), ("v_long", "v_double")).select(
        "pid", us.alias("us"), numeric_value().alias("value"), F.floor(us / (width * MICROS)).alias("bin")).where("value IS NOT NULL")


def held_samples(samples: DataFrame, span: Row, width: int, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``relevant_samples``, stored unless the samples are current ones already."""
    current = relevant_samples(samples, span, width)
    return keep(current) if "storage_ts" in samples.columns else current


def _summed(value: Column, us: Column, origin: int) -> list[Column]:
    """Aggregates that make one piece of single samples. Times count in seconds from ``origin``.

    All of them work on plain numbers, so Spark adds up samples in a hash table and need not sort them first.
    """
    t = (us - origin) / MICROS
    return [F.count(value).alias("n"), F.sum(value).alias("sum"), F.avg(t).alias("t"),
            (F.var_pop(value) * F.count(value)).alias("vv"), (F.var_pop(t) * F.count(t)).alias("tt"),
            (F.covar_pop(t, value) * F.count(value)).alias("tv"), F.min(value).alias("min"), F.max(value).alias("max"),
            F.struct(F.min(us).alias("us"), F.min_by(value, us).alias("value")).alias("first"),
            F.struct(F.max(us).alias("us"), F.max_by(value, us).alias("value")).alias("last")]


def merged(pieces: DataFrame, *key: str) -> DataFrame:
    """Add up pieces of the same key: few for each key, as wider bins stand for many narrow ones.

    Squared deviations are taken from the common mean, not from sums of squares, so they lose no digits.
    """
    def total(of) -> Column:
        return F.aggregate("p", F.lit(0.0), lambda so_far, x: so_far + of(x))

    def apart(x: Column) -> Column:
        return x["sum"] / x["n"] - F.col("mean")

    def later(x: Column) -> Column:
        return x["t"] - F.col("t")

    out = pieces.groupBy(*key).agg(F.collect_list(F.struct(*PIECE)).alias("p"))
    out = out.withColumns({"n": total(lambda x: x["n"]).cast("long"), "sum": total(lambda x: x["sum"])})
    out = out.withColumns({"mean": F.col("sum") / F.col("n"), "t": total(lambda x: x["t"] * x["n"]) / F.col("n")})
    return out.select(
        *key, "n", "sum", "t", total(lambda x: x["vv"] + x["n"] * apart(x) * apart(x)).alias("vv"),
        total(lambda x: x["tt"] + x["n"] * later(x) * later(x)).alias("tt"),
        total(lambda x: x["tv"] + x["n"] * later(x) * apart(x)).alias("tv"), F.array_min("p.min").alias("min"),
        F.array_max("p.max").alias("max"), F.array_min("p.first").alias("first"), F.array_max("p.last").alias("last"))


def _bins(first: Column, end: Column) -> Column:
    """Numbers from first up to but without end; none if end is not larger."""
    return F.when(first < end, F.sequence(first, end - 1)).otherwise(F.array().cast("array<bigint>"))


def cut(ranges: DataFrame, widths: tuple[int, ...]) -> tuple[DataFrame, DataFrame]:
    """Whole bins of each range (``level``, ``bin``), and the narrowest bins that it covers only in part (``bin``)."""
    lo, hi = F.unix_micros("lo"), F.unix_micros("hi")
    inner = [(F.ceil(lo / (w * MICROS)), F.floor(hi / (w * MICROS))) for w in widths]
    inner = ranges.withColumns({f"_{side}{k}": v for k, pair in enumerate(inner) for side, v in zip("ab", pair)})
    levels = []
    for k in range(len(widths)):
        a, b = F.col(f"_a{k}"), F.col(f"_b{k}")
        bins = _bins(a, b)
        if k + 1 < len(widths):
            ratio, up_a, up_b = widths[k + 1] // widths[k], F.col(f"_a{k + 1}"), F.col(f"_b{k + 1}")
            bins = F.when(up_a < up_b, F.concat(_bins(a, up_a * ratio), _bins(up_b * ratio, b))).otherwise(bins)
        levels.append(F.arrays_zip(F.transform(bins, lambda _: F.lit(k)).alias("level"), bins.alias("bin")))
    width = widths[0] * MICROS
    ends = F.array_distinct(F.array(F.floor(lo / width), F.floor((hi - 1) / width)))
    part = F.filter(ends, lambda n: ~((n >= F.col("_a0")) & (n < F.col("_b0"))))
    return inner.select(*RANGE, F.inline(F.concat(*levels))), inner.select(*RANGE, F.explode(part).alias("bin"))


def range_stats(ranges: DataFrame, samples: DataFrame, widths: tuple[int, ...] = WIDTHS) -> DataFrame:
    """Statistics of each distinct range ``pid``, ``lo``, ``hi`` (half-open) that holds a numeric sample.

    Returns ``n``, ``sum``, ``avg``, ``std``, ``var`` (of the population), ``min``, ``max``, ``first``, ``last`` (in time
    order), and of the least-squares line over the seconds since ``lo``: ``slope``, ``intercept`` and ``r2``, null for
    fewer than two samples; ``r2`` is null for equal values too.
    """
    live = ranges.select(*RANGE).where(F.col("pid").isNotNull() & (F.col("hi") > F.col("lo"))).distinct()
    with scratch(ranges.sparkSession) as keep:
        span, value, us = spanned(live), F.col("value"), F.col("us")
        widths = [w for w in widths if w <= span.longest] or widths[:1]
        origin = int(span.lo.timestamp()) * MICROS if span.lo else 0
        current = held_samples(samples, span, widths[0], keep)
        level, bins = current.groupBy("pid", "bin").agg(*_summed(value, us, origin)), []
        for k, width in enumerate(widths):
            if k:
                level = merged(level.withColumn("bin", F.floor(F.col("bin") / (width // widths[k - 1]))), "pid", "bin")
            level = keep(level) if len(widths) > 1 else level
            bins.append(level.withColumn("level", F.lit(k)))
        bins = reduce(DataFrame.unionByName, bins)
        whole, part = cut(live, widths)
        inside = (us >= F.unix_micros("lo")) & (us < F.unix_micros("hi"))
        pieces = whole.join(bins, ["pid", "level", "bin"]).select(*RANGE, *PIECE).unionByName(
            part.join(current, ["pid", "bin"]).where(inside).groupBy(*RANGE).agg(*_summed(value, us, origin)))
        found = merged(pieces, *RANGE)
        n, same, fit = F.col("n"), F.col("min") == F.col("max"), F.col("n") >= 2
        slope = F.when(same, 0.0).otherwise(F.col("tv") / F.col("tt"))
        since = F.col("t") - (F.unix_micros("lo") - origin) / MICROS
        var = F.when(same, 0.0).otherwise(F.col("vv") / n)
        return materialize(found.select(
            *RANGE, "n", "sum", (F.col("sum") / n).alias("avg"), F.sqrt(var).alias("std"), var.alias("var"), "min", "max",
            F.col("first.value").alias("first"), F.col("last.value").alias("last"), F.when(fit, slope).alias("slope"),
            F.when(fit, F.col("sum") / n - slope * since).alias("intercept"),
            F.when(fit & ~same, F.col("tv") * F.col("tv") / (F.col("tt") * F.col("vv"))).alias("r2")))


def values_at(values: DataFrame, ranks: DataFrame, key: list[str]) -> DataFrame:
    """The value at each wanted ``rank`` (from 0) of each key's sorted ``value`` column.

    A key's values are cut into steps between their smallest and largest, which are counted; those of the step with the
    wanted rank go on, until few enough are left to sort, or all are equal.
    """
    key = [*key, "rank"]
    steps = Window.partitionBy(*key).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    answers = []
    with scratch(values.sparkSession) as keep:
        rows = keep(values.join(ranks, key[:-1]).select(*key, F.col("rank").alias("left"), "value"))
        while not rows.isEmpty():
            ends = rows.groupBy(*key).agg(F.min("value").alias("least"), F.max("value").alias("most"))
            # Halves, so that the difference of the largest numbers stays finite.
            v, least, most = F.col("value"), F.col("least"), F.col("most")
            place = F.floor((v / 2 - least / 2) / (most / 2 - least / 2) * STEPS) + 1
            step = F.when(v == least, 0).when(v == most, STEPS + 2).otherwise(F.coalesce(F.nanvl(place, F.lit(None)), F.lit(1)))
            placed = keep(rows.join(ends, key).select(*key, "left", "value", step.cast("int").alias("step")))
            counted = placed.groupBy(*key, "step").agg(F.count("*").alias("n"), F.min("left").alias("left"), F.min("value").alias("least"),
                                                       F.max("value").alias("most"))
            before = F.coalesce(F.sum("n").over(steps), F.lit(0))
            hit = keep(counted.withColumn("before", before).where(
                (F.col("left") >= F.col("before")) & (F.col("left") < F.col("before") + F.col("n"))).withColumn(
                "left", F.col("left") - F.col("before")))
            equal, few = F.col("least") == F.col("most"), F.col("n") <= HELD
            answers.append(materialize(hit.where(equal).select(*key, F.col("least").alias("value"))))
            onward = placed.drop("left").join(hit.where(~equal).select(*key, "step", "left", few.alias("few")), [*key, "step"])
            sorted_few = onward.where("few").groupBy(*key).agg(F.sort_array(F.collect_list("value")).alias("v"), F.min("left").alias("left"))
            answers.append(materialize(sorted_few.select(*key, F.get("v", F.col("left").cast("int")).alias("value"))))
            rows = keep(onward.where("NOT few").select(*key, "left", "value"))
    return reduce(DataFrame.unionByName, answers, values.limit(0).join(ranks.limit(0), key[:-1]).select(*key, "value"))


GROUP = ["x", "y", "width", "chunk"]


def neighbours(ranges: DataFrame, current: DataFrame, bin_seconds: int, answer: Callable[..., dict], schema: str,
               keep: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Answers for ranges of one or two parameters, from tasks that hold the samples around neighbouring ranges.

    ``ranges`` has the parameters ``x`` and ``y`` (equal for one), ``lo`` and ``hi``, and ``current`` their samples as of
    ``relevant_samples``. Ranges of similar length that begin in the same stretch of time form a group, and each group gets
    its samples once. So what is sent grows with the samples, not with the samples of each range. ``answer`` gets the
    values of both parameters in time order and the range's row, and returns columns to add to it, as in ``schema``.
    Returns the answers, and the ranges of groups with more than ``TOGETHER * HELD`` samples, which are not answered.
    """
    lo, hi = F.unix_micros("lo"), F.unix_micros("hi")
    width = reduce(lambda wider, w: F.when(hi - lo <= w * MICROS, w).otherwise(wider), WIDTHS[-2::-1],
                   F.lit(WIDTHS[-1])).cast("long")
    ranges = keep(ranges.withColumns({"width": width, "chunk": F.floor(lo / (width * MICROS)), "_lo": lo, "_hi": hi}))
    spans = ranges.groupBy(*GROUP).agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    size = bin_seconds * MICROS
    spans = keep(spans.select("*", F.explode(F.array_distinct(F.array("x", "y"))).alias("pid")).select("*", F.explode(
        F.sequence(F.floor(F.col("_lo") / size), F.floor((F.col("_hi") - 1) / size))).alias("bin")))
    near = spans.join(current, ["pid", "bin"]).where((F.col("us") >= F.col("_lo")) & (F.col("us") < F.col("_hi"))).select(
        *GROUP, "pid", "us", "value")
    crowded = keep(near.groupBy(*GROUP).count().where(F.col("count") > TOGETHER * HELD).select(*GROUP))
    few = ranges
    if not crowded.isEmpty():
        few, near = (df.join(crowded, GROUP, "left_anti") for df in (ranges, near))
    fields = [f for f in ranges.schema.fields if f.name not in (*GROUP[2:], "_lo", "_hi")]
    out = T.StructType([*fields, *T.StructType.fromDDL(schema)])
    arrow, names = to_arrow_schema(out), [f.name for f in fields]

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return arrow.empty_table()
        held = held.sort_by("us")
        pid, us, value = (held[c].to_numpy() for c in ("pid", "us", "value"))
        series = [(us[pid == p], value[pid == p]) for p in (asked["x"][0].as_py(), asked["y"][0].as_py())]
        rows = asked.select([n for n in asked.column_names if n not in ("lo", "hi")]).to_pylist()
        found = [answer(*(v[slice(*np.searchsorted(t, (row["_lo"], row["_hi"])))] for t, v in series), row) for row in rows]
        added = pa.Table.from_pylist(found, pa.schema(list(arrow)[len(names):]))
        return pa.Table.from_arrays([*(asked[n] for n in names), *added.columns], names=arrow.names).cast(arrow)

    found = few.groupBy(*GROUP).cogroup(near.groupBy(*GROUP)).applyInArrow(run, out)
    return found, ranges.join(crowded, GROUP, "left_semi").select(*names)


def quantile(values: np.ndarray, _: np.ndarray, row: dict) -> dict:
    """The quantile ``p`` of some values; between two of them it lies on the straight line."""
    place = float(np.nan_to_num(row["p"] / 100 * (len(values) - 1)))
    low, high = floor(place), ceil(place)
    if low < 0 or high >= len(values):
        return {"quantile": None, "n": len(values)}
    a, b = np.partition(values, (low, high))[[low, high]].tolist()
    return {"quantile": a if a == b else a + (place - low) * (b - a), "n": len(values)}


def range_quantiles(ranges: DataFrame, samples: DataFrame, width: int = 3600) -> DataFrame:
    """Exact quantile ``p`` (0 to 100) of each distinct range ``pid``, ``lo``, ``hi``, ``p`` that holds a numeric sample.

    Between two values, the quantile lies on the straight line. Returns the range, ``p`` and ``quantile``.
    """
    key = [*RANGE, "p"]
    live = ranges.select(*key).where(F.col("pid").isNotNull() & F.col("p").isNotNull() & (F.col("hi") > F.col("lo"))).distinct()
    with scratch(ranges.sparkSession) as keep:
        us, span = F.col("us"), spanned(live)
        if not span.pids:
            return ranges.select(*key, F.lit(0.0).alias("quantile")).limit(0)
        current = held_samples(samples, span, width, keep)
        asked = live.select(F.col("pid").alias("x"), F.col("pid").alias("y"), "lo", "hi", "p")
        found, left = neighbours(asked, current, width, quantile, "quantile double, n long", keep)
        found = materialize(found.where("n > 0").select(F.col("x").alias("pid"), "lo", "hi", "p", "quantile"))
        live = keep(left.select(F.col("x").alias("pid"), "lo", "hi", "p"))
        if live.isEmpty():
            return found
        whole = live.select(*RANGE).distinct()
        touched = F.sequence(F.floor(F.unix_micros("lo") / (width * MICROS)), F.floor((F.unix_micros("hi") - 1) / (width * MICROS)))
        values = keep(whole.select("*", F.explode(touched).alias("bin")).join(current, ["pid", "bin"]).where(
            (us >= F.unix_micros("lo")) & (us < F.unix_micros("hi"))).select(*RANGE, "value"))
        place = F.col("p") / 100 * (F.col("n") - 1)
        wanted = keep(live.join(values.groupBy(*RANGE).count().withColumnRenamed("count", "n"), RANGE).select(
            *key, "n", F.floor(place).alias("low"), F.ceil(place).alias("high"), (place - F.floor(place)).alias("share")))
        few = F.col("n") <= HELD
        lists = values.join(wanted.where(few).select(*RANGE).distinct(), RANGE, "left_semi").groupBy(*RANGE).agg(
            F.sort_array(F.collect_list("value")).alias("v"))
        short = wanted.where(few).join(lists, RANGE).select(
            *key, "share", F.get("v", F.col("low").cast("int")).alias("a"), F.get("v", F.col("high").cast("int")).alias("b"))
        many = wanted.where(~few)
        if not many.isEmpty():
            at = values_at(values, many.select(*RANGE, F.explode(F.array("low", "high")).alias("rank")).distinct(), RANGE)
            low, high = (at.select(*RANGE, F.col("rank").alias(r), F.col("value").alias(v)) for r, v in (("low", "a"), ("high", "b")))
            short = short.unionByName(many.join(low, [*RANGE, "low"]).join(high, [*RANGE, "high"]).select(*short.columns))
        a, b = F.col("a"), F.col("b")
        return found.unionByName(materialize(short.select(
            *key, F.when(a == b, a).otherwise(a + F.col("share") * (b - a)).alias("quantile"))))
