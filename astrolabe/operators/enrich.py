"""Product enrichment: telemetry statistics inside each product's time windows.

The job has four stages, all plain DataFrame operations:

1. ``product_windows`` pairs each product with the enrichment requests of its
   instrument and computes one half-open window ``[lo, hi)`` per request and
   parameter slot.
2. ``window_samples`` is an interval join of those windows with the current
   samples. Spark has no range join, and a join on ``pid`` alone would compare
   every window of a parameter with every one of its samples. Instead the time
   axis is cut into fixed bins: each sample gets one bin, each window is
   exploded over the bins it touches, and the equi-join on ``(pid, bin)`` is
   followed by the exact ``lo <= ts < hi`` test. Every (window, sample) pair
   meets in exactly one bin, so nothing is counted twice, and a hot parameter
   is spread over as many join keys as it has bins.
3. Aggregates: single-series statistics and quantiles come from ``ranges``, which
   adds up time bins instead of joining samples to windows. Modes that need the
   samples in order number each series bin by bin and add the count of the bins
   before, so a long window is the work of many tasks.
4. ``enrich_products`` turns the statistics into one row per result item, with
   a status for empty windows, unequal pairs and unknown parameters.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from astrolabe.functions.values import numeric_value
from astrolabe.operators.products import exposure_span
from astrolabe.operators.ranges import RANGE, held_samples, neighbours, range_quantiles, range_stats, spanned
from astrolabe.operators.telemetry import current_samples
from astrolabe.session import materialize, scratch

MICROS = 1_000_000
DEFAULT_BIN_SECONDS = 3600

SINGLE_MODES = ("summary", "count", "sum", "avg", "stdev", "var", "min", "max", "median", "first", "last",
                "first_last", "percentile")
PAIR_MODES = ("corr", "dist", "absdist", "sumprod")
SAMPLE_MODES = ("compressed", "table")

WINDOW_KEY = ("product_id", "request")
SERIES = (*WINDOW_KEY, "slot")
#: Blocks of up to so many values are multiplied directly; longer ones go through a Fourier transform.
DIRECT = 256
#: Products with equal windows that a window may carry with it.
OWNERS = 100


def _plus_seconds(ts: Column, secs: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + secs * F.lit(MICROS))


def request_slots(requests: DataFrame, catalog: DataFrame | None = None, sys_elem: str = "TM") -> DataFrame:
    """One row per request and parameter slot, with the slot's pid when a catalog is given.

    ``n_unknown`` counts the request's parameters missing from the catalog
    (exact name within one element). Requests and catalog are configuration
    of fixed size, so this is a small table that later joins broadcast.
    A column ``function`` names the registered function of requests of mode ``custom``.
    """
    reqs = requests.dropDuplicates(["creator", "request"])
    function = F.col("function") if "function" in requests.columns else F.lit(None).cast("string").alias("function")
    slots = reqs.select("creator", "request", "ordinal", "mode", "arg", function, "span_type", "begin_s", "end_s",
                        F.size("params").alias("n_params"), F.posexplode("params").alias("_pos", "param"))
    slots = slots.withColumn("slot", (F.col("_pos") + 1).cast("int")).drop("_pos")
    if catalog is None:
        return slots.withColumn("pid", F.lit(None).cast("long")).withColumn("n_unknown", F.lit(None).cast("long"))
    names = catalog.where(F.col("sys_elem") == sys_elem).select(
        F.col("name").alias("param"), F.col("pid")).dropDuplicates(["param"])
    j = slots.join(F.broadcast(names), "param", "left")
    flags = j.groupBy("creator", "request").agg((F.count(F.lit(1)) - F.count("pid")).alias("n_unknown"))
    return j.join(flags, ["creator", "request"])


def product_windows(products: DataFrame, requests: DataFrame, catalog: DataFrame | None = None,
                    sys_elem: str = "TM") -> DataFrame:
    """Windows of every product for every request of its instrument.

    ``products`` needs ``product_id``, ``creator`` and ``hdus``. The request
    slots are configuration of fixed size, so they are broadcast and the
    windows are produced map-side, without a shuffle. Observation spans run
    from the exposure start to its end; ``modified`` spans add signed offsets
    to start and end; ``user`` spans are absolute epoch seconds. Inverted or
    empty windows are kept; they simply select no samples. With a catalog,
    each window carries its parameter's pid (null when unknown) and the
    request's count of unknown parameters.
    """
    start, end = exposure_span("hdus")
    prods = products.select("product_id", "creator", start.alias("_start"), end.alias("_end")).where(
        F.col("_start").isNotNull() & F.col("_end").isNotNull())
    slots = request_slots(requests, catalog, sys_elem)
    j = prods.join(F.broadcast(slots), "creator")
    span = F.col("span_type")
    lo = (F.when(span == "observation", F.col("_start"))
          .when(span == "modified", _plus_seconds(F.col("_start"), F.col("begin_s")))
          .when(span == "user", F.timestamp_seconds(F.col("begin_s"))))
    hi = (F.when(span == "observation", F.col("_end"))
          .when(span == "modified", _plus_seconds(F.col("_end"), F.col("end_s")))
          .when(span == "user", F.timestamp_seconds(F.col("end_s"))))
    return j.select("product_id", "creator", "request", "ordinal", "mode", "arg", "slot", "param",
                    lo.alias("lo"), hi.alias("hi"), "n_params", "pid", "n_unknown", "function")


def window_samples(windows: DataFrame, samples: DataFrame, bin_seconds: int = DEFAULT_BIN_SECONDS,
                   carry: Sequence[str] = (), tasks: int | None = None, more: Sequence[str] = ()) -> DataFrame:
    """Interval join of resolved windows with the current samples of their parameters.

    Returns one row per window slot and sample with ``lo <= ts < hi``, and the
    time bin ``bin`` in which they met. The samples are first narrowed to the requested pids and to the overall time
    span of the windows; both bounds are pushed into the Parquet scan.
    ``carry`` names extra window columns to keep on each row, ``more`` extra columns of the samples. ``tasks`` fixes how many tasks share the join, where many
    windows overlap: a few windows and samples then make so many rows that their own size says little of the work.
    """
    live = windows.where(F.col("pid").isNotNull() & (F.col("hi") > F.col("lo")))
    bounds = live.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                      F.collect_set("pid").alias("pids")).first()
    keep = ["product_id", "request", "slot", "param", "pid", "lo", "hi", *carry]
    if bounds is None or bounds["lo"] is None:
        sel = samples.where(F.lit(False))
    else:
        sel = samples.where(F.col("pid").isin(list(bounds["pids"])) & (F.col("ts") >= F.lit(bounds["lo"]))
                            & (F.col("ts") < F.lit(bounds["hi"])))
    cur = current_samples(sel, ("validity", "v_long", "v_double", "v_string", *more))
    width = int(bin_seconds) * MICROS
    cur = cur.select("pid", "ts", F.floor(F.unix_micros("ts") / width).alias("bin"),
                     numeric_value().alias("value"), F.col("v_string").alias("text"), "validity", *more)
    wb = live.select(*keep, F.explode(F.sequence(
        F.floor(F.unix_micros("lo") / width), F.floor((F.unix_micros("hi") - 1) / width))).alias("bin"))
    if tasks is not None:
        wb, cur = wb.repartition(tasks, "pid", "bin"), cur.repartition(tasks, "pid", "bin")
    j = wb.join(cur, ["pid", "bin"]).where((F.col("ts") >= F.col("lo")) & (F.col("ts") < F.col("hi")))
    return j.select("product_id", "request", "slot", "param", "pid", "ts", "value", "text", "validity",
                    "lo", "hi", "bin", *carry, *more)


def shared_windows(windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Windows of one product for all that have the same ones for a request, and who shares them.

    The second table has ``product_id``, ``request`` and the product ``_by`` whose windows stand for it.
    """
    spans = F.sort_array(F.collect_list(F.struct("creator", "slot", "pid", "lo", "hi"))).alias("spans")
    sets = materialize(windows.groupBy(*WINDOW_KEY).agg(spans))
    first = sets.groupBy("request", "spans").agg(F.min("product_id").alias("_by"))
    owners = materialize(sets.join(first, ["request", "spans"]).select(*WINDOW_KEY, "_by"))
    return windows.join(owners.where(F.col("product_id") == F.col("_by")), list(WINDOW_KEY), "left_semi"), owners


def single_stats(windows: DataFrame, samples: DataFrame) -> DataFrame:
    """Per single-parameter window: its statistics, zero counts for empty windows.

    Windows of the same parameter and time are evaluated once, whatever product or request they belong to.
    """
    base = windows.where((F.col("slot") == 1) & (F.col("n_params") == 1) & F.col("pid").isNotNull())
    half = F.col("mode").isin("median", "summary")
    base = materialize(base.withColumn("p", F.when(half, 50.0).when(F.col("mode") == "percentile", F.col("arg"))))
    out = base.join(range_stats(base, samples), RANGE, "left").join(range_quantiles(base, samples), [*RANGE, "p"], "left")
    return out.withColumns({"n": F.coalesce("n", F.lit(0)), "median": F.when(half, F.col("quantile")),
                            "pct": F.when(F.col("mode") == "percentile", F.col("quantile"))})


def in_bins(ws: DataFrame, made: Column, name: str) -> DataFrame:
    """One row for each time bin of a series, with the given aggregate of its samples."""
    return ws.groupBy(*SERIES, "bin").agg(made.alias(name))


def numbered(ws: DataFrame) -> DataFrame:
    """Number the non-null values of each series from 1 in time order, as ``position``, bin by bin."""
    vals = ws.where(F.col("value").isNotNull()).select(*SERIES, "bin", "ts", "value")
    earlier = Window.partitionBy(*SERIES).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    before = in_bins(vals, F.count("*"), "n").select(*SERIES, "bin", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy(*SERIES, "bin").orderBy("ts"))
    return vals.withColumn("place", place).join(before, [*SERIES, "bin"]).select(
        *SERIES, "ts", "value", (F.col("before") + F.col("place")).alias("position"))


def aligned_pairs(ws: DataFrame) -> DataFrame:
    """Two series of a window paired by position in time order, not by timestamp.

    Each side is numbered from 1 over its non-null values; a full outer join on
    the position keeps the longer side's tail with nulls opposite.
    """
    num = numbered(ws)
    xs = num.where(F.col("slot") == 1).select(*WINDOW_KEY, "position", F.col("ts").alias("x_ts"),
                                              F.col("value").alias("x"))
    ys = num.where(F.col("slot") == 2).select(*WINDOW_KEY, "position", F.col("ts").alias("y_ts"),
                                              F.col("value").alias("y"))
    return xs.join(ys, [*WINDOW_KEY, "position"], "full")


def pair_stats(windows: DataFrame, ws: DataFrame) -> DataFrame:
    """Position-paired statistics of every two-parameter window, with a status."""
    pairs = aligned_pairs(ws)
    x, y = F.col("x"), F.col("y")
    agg = pairs.groupBy(*WINDOW_KEY).agg(
        F.count(x).alias("nx"), F.count(y).alias("ny"),
        F.sum(x * y).alias("sumprod"), F.sqrt(F.sum((x - y) * (x - y))).alias("dist"),
        F.sum(F.abs(x - y)).alias("absdist"),
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("_r2"), F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"))
    return with_pair_status(windows, agg)


def with_pair_status(windows: DataFrame, agg: DataFrame) -> DataFrame:
    """Status of every two-parameter window, and those of its statistics that are defined."""
    base = (windows.where((F.col("n_params") == 2) & (F.col("slot") == 1))
            .select(*WINDOW_KEY, "ordinal", "mode"))
    out = base.join(agg, list(WINDOW_KEY), "left").fillna(0, ["nx", "ny"])
    equal = F.col("nx") == F.col("ny")
    fit = equal & (F.col("nx") >= 2) & (F.col("_vx") > 0)
    return out.select(
        *WINDOW_KEY, "ordinal", "mode", "nx", "ny",
        F.when(~equal, "length_mismatch").when(F.col("nx") == 0, "no_data").otherwise("ok").alias("status"),
        F.when(equal & (F.col("nx") >= 1), F.col("sumprod")).alias("sumprod"),
        F.when(equal & (F.col("nx") >= 1), F.col("dist")).alias("dist"),
        F.when(equal & (F.col("nx") >= 1), F.col("absdist")).alias("absdist"),
        F.when(fit, F.col("slope")).alias("slope"), F.when(fit, F.col("intercept")).alias("intercept"),
        F.when(fit & (F.col("_vy") > 0), F.col("_r2")).alias("r2"))


def regression_status(ps: DataFrame) -> Column:
    """Pair regression needs equal lengths of at least two points."""
    return (F.when(F.col("nx") != F.col("ny"), "length_mismatch")
            .when(F.col("nx") < 2, "no_data").otherwise("ok"))


def products_by_shift(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Dot products of two blocks at every shift at which they overlap.

    Long blocks go through a Fourier transform, whose error is about 1e-15 of the product of the blocks' lengths as vectors.
    """
    n = len(x) + len(y) - 1
    size = 1 << n.bit_length()
    return np.correlate(x, y, "full") if min(len(x), len(y)) <= DIRECT else \
        np.fft.irfft(np.fft.rfft(x, size) * np.fft.rfft(y[::-1], size), size)[:n]


def sliding_products(long: pa.Array, short: pa.Array) -> pa.Array:
    """``products_by_shift`` of many pairs of blocks."""
    return pa.array([products_by_shift(x.values.to_numpy(), y.values.to_numpy()) for x, y in zip(long, short)], pa.list_(pa.float64()))


def cross_correlation(windows: DataFrame, ws: DataFrame, block: int = 4096) -> DataFrame:
    """Sliding dot product of two series: one sum per full-overlap lag.

    With series lengths n and m, the shorter series slides along the longer one over ``|n - m| + 1`` lags. Both are cut into
    blocks of consecutive values. Two blocks that meet at some lag give their part of all its neighbours at once, and
    the parts of a lag are added up. Equal lengths give the single lag 0, for which each block meets one or two.
    """
    base = windows.where((F.col("n_params") == 2) & (F.col("slot") == 1)).select(*WINDOW_KEY)
    num = numbered(ws).withColumn("at", F.col("position") - 1)
    counts = num.groupBy(*WINDOW_KEY).agg(
        F.count(F.when(F.col("slot") == 1, 1)).alias("n"), F.count(F.when(F.col("slot") == 2, 1)).alias("m"))
    blocks = num.groupBy(*SERIES, F.floor(F.col("at") / block).alias("block")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("at", "value"))), lambda v: v["value"]).alias("values"))
    blocks = blocks.join(counts, list(WINDOW_KEY))
    is_long = (F.col("slot") == 1) == (F.col("n") >= F.col("m"))
    lags = F.abs(F.col("n") - F.col("m"))
    shifts = F.sequence(F.lit(0), F.floor((lags + block - 1) / block))
    short = blocks.where(~is_long).select(*WINDOW_KEY, "n", "m", F.col("values").alias("short"), F.explode(shifts).alias("shift"),
                                          (F.col("block") + F.col("shift")).alias("block"))
    long = blocks.where(is_long).select(*WINDOW_KEY, "block", F.col("values").alias("long"))
    parts = short.join(long, [*WINDOW_KEY, "block"]).select(
        *WINDOW_KEY, "n", "m", (F.col("shift") * block - F.size("short") + 1).alias("first"),
        F.posexplode(F.arrow_udf(sliding_products, "array<double>")("long", "short")).alias("k", "xy"))
    j = F.col("first") + F.col("k")
    sums = parts.where(j.between(0, lags)).groupBy(*WINDOW_KEY, F.when(F.col("n") >= F.col("m"), j).otherwise(lags - j).cast(
        "int").alias("lag")).agg(F.sum("xy").alias("value")).select(*WINDOW_KEY, "lag", "value", F.lit("ok").alias("status"))
    empty = base.join(counts.where((F.col("n") > 0) & (F.col("m") > 0)), list(WINDOW_KEY), "left_anti").select(
        *WINDOW_KEY, F.lit(None).cast("int").alias("lag"), F.lit(None).cast("double").alias("value"),
        F.lit("no_data").alias("status"))
    return sums.join(base, list(WINDOW_KEY), "left_semi").unionByName(empty)


PAIRED = ("nx long, ny long, sumprod double, dist double, absdist double, slope double, intercept double, _r2 double, _vx double, "
          "_vy double, lags array<double>")


def paired(x: np.ndarray, y: np.ndarray, row: dict) -> dict:
    """Statistics of two series paired by position, and their dot product at every lag if the row asks for it."""
    n, m = len(x), len(y)
    out = {"nx": n, "ny": m}
    if row["corr"] and n and m:
        full = min(n, m) > DIRECT and abs(n - m) > DIRECT
        out["lags"] = products_by_shift(x, y)[min(n, m) - 1:max(n, m)] if full else np.correlate(x, y, "valid")
    if n != m or not n:
        return out
    with np.errstate(all="ignore"):
        apart, u, v = x - y, x - x.mean(), y - y.mean()
        vx, vy = (0.0 if (s == s[0]).all() else d @ d for s, d in ((x, u), (y, v)))
        slope = u @ v / vx if vx else np.nan
        return out | {"sumprod": x @ y, "dist": np.sqrt(apart @ apart), "absdist": np.abs(apart).sum(), "slope": slope,
                      "intercept": y.mean() - slope * x.mean(), "_r2": slope * (u @ v) / vy if vy else np.nan, "_vx": vx, "_vy": vy}


def pair_results(windows: DataFrame, samples: DataFrame, bin_seconds: int = DEFAULT_BIN_SECONDS) -> tuple[DataFrame, DataFrame]:
    """``pair_stats`` and, for windows of mode ``corr``, ``cross_correlation`` of the two-parameter windows.

    Windows that begin close together are evaluated by one task, which gets their samples once; equal windows share one
    evaluation. Only windows among too many samples for that are joined with each of their samples.
    """
    windows = windows.where(F.col("n_params") == 2)
    pids = [F.max(F.when(F.col("slot") == slot, F.col("pid"))).alias(name) for slot, name in ((1, "x"), (2, "y"))]
    each, is_corr = ["x", "y", "lo", "hi"], F.col("mode") == "corr"
    base = materialize(windows.groupBy(*WINDOW_KEY, "mode", "lo", "hi").agg(*pids))
    live = base.where("x IS NOT NULL AND y IS NOT NULL AND hi > lo")
    with scratch(windows.sparkSession) as keep:
        span = spanned(live.select("lo", "hi", F.explode(F.array("x", "y")).alias("pid")))
        current = held_samples(samples, span, bin_seconds, keep)
        found, left = neighbours(live.groupBy(*each).agg(F.max(is_corr).alias("corr")), current, bin_seconds, paired, PAIRED, keep)
        found, left = materialize(found.drop("corr")), materialize(left)
    found = base.join(found, each).drop(*each, "mode")
    crowded = windows.limit(0)
    if not left.isEmpty():
        crowded = windows.join(base.join(left, each, "left_semi").select(*WINDOW_KEY), list(WINDOW_KEY), "left_semi")
    rest = windows.join(crowded.select(*WINDOW_KEY), list(WINDOW_KEY), "left_anti") if not left.isEmpty() else windows
    stats = with_pair_status(rest.where(~is_corr), found)
    request = [*WINDOW_KEY, "ordinal", "mode"]
    lags = rest.where(is_corr & (F.col("slot") == 1)).select(*request).join(found, list(WINDOW_KEY), "left").select(
        *request, F.posexplode_outer("lags").alias("lag", "value")).select(
        "*", F.when(F.col("lag").isNull(), "no_data").otherwise("ok").alias("status"))
    if not left.isEmpty():
        ws = materialize(window_samples(crowded, samples, bin_seconds, carry=("mode",)))
        stats = stats.unionByName(pair_stats(crowded.where(~is_corr), ws.where(~is_corr)))
        lags = lags.unionByName(cross_correlation(crowded.where(is_corr), ws.where(is_corr)).join(
            crowded.where(F.col("slot") == 1).select(*request), list(WINDOW_KEY)))
    return stats, lags


def change_points(ws: DataFrame) -> DataFrame:
    """First sample of each window and every sample whose (value, text) differs from its predecessor.

    The first sample of a time bin follows the last one of the nearest earlier bin that has any.
    """
    now = F.struct("value", "text")
    bins = in_bins(ws, F.max_by(now, "ts"), "last")
    carried = bins.select(*SERIES, "bin", F.lag("last").over(Window.partitionBy(*SERIES).orderBy("bin")).alias("carried"))
    before = F.coalesce(F.lag(now).over(Window.partitionBy(*SERIES, "bin").orderBy("ts")), F.col("carried"))
    kept = ws.join(carried, [*SERIES, "bin"]).withColumn("before", before).where(~F.col("before").eqNullSafe(now))
    return kept.select(*WINDOW_KEY, "ts", "value", "text")


# ---------------------------------------------------------------------------
# Registered window functions of several time-ordered value arrays.
# ---------------------------------------------------------------------------

_REGISTRY: dict[str, Callable[..., float | None]] = {}


def register_window_function(name: str):
    """Register a function of 1..n time-ordered value arrays returning one number.

    Only registered callables can be named by requests; request text is never
    evaluated as code.
    """
    def deco(fn):
        _REGISTRY[name] = fn
        return fn
    return deco


def registered_functions() -> dict[str, Callable[..., float | None]]:
    return dict(_REGISTRY)


@register_window_function("net_change")
def net_change(*arrays) -> float | None:
    """Sum over series of (last value - first value); null if any series is empty."""
    if any(len(a) == 0 for a in arrays):
        return None
    return float(sum(a[-1] - a[0] for a in arrays))


def custom_aggregate(windows: DataFrame, ws: DataFrame, function: str) -> DataFrame:
    """Apply a registered function to each window's per-slot value arrays.

    The arrays of one window are put together in one row; a window is bounded by its time span, so a row never
    holds more than one window's telemetry, and Python is called for batches of windows.
    """
    if function not in _REGISTRY:
        raise ValueError(f"unknown window function {function!r}; registered: {sorted(_REGISTRY)}")
    fn = _REGISTRY[function]
    known = windows.groupBy(*WINDOW_KEY).agg(
        F.max("n_params").alias("n_params"), F.count("pid").alias("n_known"), F.first("mode").alias("mode"))
    known = known.where((F.col("n_known") == F.col("n_params")) & ~F.col("mode").isin(*SAMPLE_MODES))
    points = ws.where(F.col("value").isNotNull()).groupBy(*WINDOW_KEY).agg(
        F.sort_array(F.collect_list(F.struct("slot", "ts", "value"))).alias("points"))

    def apply(n_params: pa.Array, points: pa.Array) -> pa.Array:
        out = []
        for n, window in zip(n_params.to_pylist(), points):
            slots, values = (window.values.field(f).to_numpy() if window.is_valid else np.array([]) for f in ("slot", "value"))
            out.append(fn(*(values[slots == slot] for slot in range(1, n + 1))))
        return pa.array(out, pa.float64())

    value = F.arrow_udf(apply, "double")("n_params", "points").alias("value")
    return known.join(points, list(WINDOW_KEY), "left").select(*WINDOW_KEY, value)


# ---------------------------------------------------------------------------
# The mixed request table.
# ---------------------------------------------------------------------------

RESULT_SCHEMA = ("product_id", "request", "ordinal", "mode", "item", "lag", "ts", "value", "text", "status")


def _items(*pairs: tuple[str, Column]) -> Column:
    return F.array(*[F.struct(F.lit(k).alias("item"), c.cast("double").alias("value")) for k, c in pairs])


def _result(df: DataFrame, item: Column, value: Column, status: Column, lag: Column | None = None,
            ts: Column | None = None, text: Column | None = None) -> DataFrame:
    return df.select(
        F.col("product_id"), F.col("request"), F.col("ordinal").cast("int").alias("ordinal"), F.col("mode"),
        item.cast("string").alias("item"), (lag if lag is not None else F.lit(None)).cast("int").alias("lag"),
        (ts if ts is not None else F.lit(None)).cast("timestamp").alias("ts"), value.cast("double").alias("value"),
        (text if text is not None else F.lit(None)).cast("string").alias("text"), status.alias("status"))


def enrich(windows: DataFrame, samples: DataFrame, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Evaluate every request of every product window; one row per result item. See ``evaluate``."""
    return evaluate(materialize(windows), samples, bin_seconds).select(*RESULT_SCHEMA)


def requested_samples(windows: DataFrame, samples: DataFrame, bin_seconds: int) -> DataFrame:
    """Current samples of all parameters of the windows, from the first window's start to the last one's end, stored once.

    Samples of one parameter and time bin lie together, so what is added up for a window comes from few tasks.
    """
    span = spanned(windows.where(F.col("pid").isNotNull() & (F.col("hi") > F.col("lo"))))
    wanted = F.col("pid").isin(span.pids) & (F.col("ts") >= F.lit(span.lo)) & (F.col("ts") < F.lit(span.hi)) if span.pids \
        else F.lit(False)
    columns = ["validity", "v_long", "v_double", "v_string"]
    order = ["storage_ts"] if "storage_ts" in samples.columns else []
    rows = samples.where(wanted).select("pid", "ts", *columns, *order).withColumn(
        "_bin", F.floor(F.unix_micros("ts") / (bin_seconds * MICROS))).repartition("pid", "_bin")
    if order:
        latest = F.max_by(F.struct(*columns), "storage_ts").alias("_row")
        rows = rows.groupBy("pid", "_bin", "ts").agg(latest).select("pid", "ts", "_row.*")
    return materialize(rows.select("pid", "ts", *columns))


def with_previous(samples: DataFrame, bin_seconds: int) -> DataFrame:
    """Current samples with the time of the one before (``since``), and whether value or text differ from it (``changed``).

    The first sample of a time bin follows the last one of the nearest earlier bin that has any.
    """
    rows = samples.withColumns({"_bin": F.floor(F.unix_micros("ts") / (bin_seconds * MICROS)),
                                "_now": F.struct("ts", numeric_value().alias("value"), F.col("v_string").alias("text"))})
    bins = rows.groupBy("pid", "_bin").agg(F.max_by("_now", "ts").alias("last"))
    carried = bins.select("pid", "_bin", F.lag("last").over(Window.partitionBy("pid").orderBy("_bin")).alias("carried"))
    before = F.coalesce(F.lag("_now").over(Window.partitionBy("pid", "_bin").orderBy("ts")), F.col("carried"))
    same = [F.col(f"before.{c}").eqNullSafe(F.col(f"_now.{c}")) for c in ("value", "text")]
    return rows.join(carried, ["pid", "_bin"]).withColumn("before", before).select(
        *samples.columns, F.col("before.ts").alias("since"), (~(same[0] & same[1])).alias("changed"))


def listed_samples(windows: DataFrame, samples: DataFrame, bin_seconds: int) -> DataFrame:
    """Samples that windows of modes ``table`` and ``compressed`` list; ``first`` marks the first one of each window.

    ``samples`` are current ones. Whether a window lists a sample follows from the sample and the one before it, and a window
    carries the products that have it. So the rows, many for each window, leave the join as they are and are neither sorted
    nor sent on. Only windows of more than ``OWNERS`` products are listed once and then joined with these.
    """
    wanted = [pid for (pid,) in windows.select("pid").distinct().collect()]
    series = materialize(with_previous(samples.where(F.col("pid").isin(wanted)), bin_seconds))
    mine, owners = shared_windows(windows)
    few = owners.join(owners.groupBy("_by", "request").count().where(F.col("count") <= OWNERS), ["_by", "request"]).groupBy(
        F.col("_by").alias("product_id"), "request").agg(F.collect_list("product_id").alias("owners"))
    mine = materialize(mine.join(few, list(WINDOW_KEY), "left"))
    ws = window_samples(mine, series, bin_seconds, carry=("ordinal", "mode", "owners"), more=("since", "changed"))
    first = F.col("since").isNull() | (F.col("since") < F.col("lo"))
    ws = ws.withColumn("first", first).where((F.col("mode") == "table") | F.col("changed") | F.col("first"))
    row = ["request", "ordinal", "mode", "ts", "value", "text", "first"]
    listed = ws.where(F.col("owners").isNotNull()).select(F.explode("owners").alias("product_id"), *row)
    if mine.where("owners IS NULL").isEmpty():
        return listed
    return listed.unionByName(ws.where("owners IS NULL").select(F.col("product_id").alias("_by"), *row).join(
        owners, ["_by", "request"]).select("product_id", *row))


def evaluate(windows: DataFrame, samples: DataFrame, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Evaluate every given window by itself.

    ``windows`` come from ``product_windows`` with a catalog. Status is ``ok``,
    ``no_data`` for a window without numeric values (counts are then 0) or a custom function without a result,
    ``length_mismatch`` for pair modes whose series differ in length, and
    ``unknown_parameter`` when a requested name is not catalogued.

    The windows are read several times, so they should be stored. The samples of all requested parameters are stored here once.
    Products whose windows are equal, as with absolute ``user`` spans, share one evaluation.
    """
    if "function" not in windows.columns:
        windows = windows.withColumn("function", F.lit(None).cast("string"))
    known_w = windows.where(F.col("n_unknown") == 0)
    m, n_par = F.col("mode"), F.col("n_params")
    single_c = (m.isin(*SINGLE_MODES) | (m == "linear")) & (n_par == 1)
    pair_c = (m.isin(*PAIR_MODES) | (m == "linear")) & (n_par == 2)
    sample_c = m.isin(*SAMPLE_MODES)
    samples = requested_samples(known_w, samples, bin_seconds)

    req = windows.where(F.col("slot") == 1).select(*WINDOW_KEY, "ordinal", "mode", "n_params", "n_unknown", "function")
    parts = [_result(req.where(F.col("n_unknown") > 0), F.lit(None), F.lit(None), F.lit("unknown_parameter"))]

    st = single_stats(known_w.where(single_c), samples)
    n = F.col("n").cast("double")
    items = (
        F.when(m == "summary", _items(("cnt", n), ("sum", F.col("sum")), ("avg", F.col("avg")),
                                      ("std", F.col("std")), ("var", F.col("var")), ("min", F.col("min")),
                                      ("max", F.col("max")), ("median", F.col("median"))))
        .when(m == "count", _items(("value", n)))
        .when(m == "sum", _items(("value", F.col("sum"))))
        .when(m == "avg", _items(("value", F.col("avg"))))
        .when(m == "stdev", _items(("value", F.col("std"))))
        .when(m == "var", _items(("value", F.col("var"))))
        .when(m == "min", _items(("value", F.col("min"))))
        .when(m == "max", _items(("value", F.col("max"))))
        .when(m == "median", _items(("value", F.col("median"))))
        .when(m == "first", _items(("value", F.col("first"))))
        .when(m == "last", _items(("value", F.col("last"))))
        .when(m == "percentile", _items(("value", F.col("pct"))))
        .when(m == "first_last", _items(("first", F.col("first")), ("last", F.col("last"))))
        .when(m == "linear", _items(("slope", F.col("slope")), ("intercept", F.col("intercept")),
                                    ("r2", F.col("r2"))))
    )
    exploded = st.select(*WINDOW_KEY, "ordinal", "mode", "n", F.inline(items))
    parts.append(_result(exploded, F.col("item"), F.col("value"),
                         F.when(F.col("n") == 0, "no_data").otherwise("ok")))

    ps, cc = pair_results(known_w.where(pair_c), samples, bin_seconds)
    lin = ps.where(F.col("mode") == "linear")
    lin_items = lin.select(*WINDOW_KEY, "ordinal", "mode", regression_status(lin).alias("st"),
                           F.inline(_items(("slope", F.col("slope")), ("intercept", F.col("intercept")),
                                           ("r2", F.col("r2")))))
    parts.append(_result(lin_items, F.col("item"), F.col("value"), F.col("st")))
    scalar = ps.where(F.col("mode").isin("dist", "absdist", "sumprod"))
    sval = (F.when(F.col("mode") == "dist", F.col("dist")).when(F.col("mode") == "absdist", F.col("absdist"))
            .otherwise(F.col("sumprod")))
    parts.append(_result(scalar, F.lit("value"), sval, F.col("status")))
    parts.append(_result(cc, F.lit("corr"), F.col("value"), F.col("status"), lag=F.col("lag")))

    kept = listed_samples(known_w.where(sample_c), samples, bin_seconds)
    parts.append(_result(kept, F.lit("sample"), F.col("value"), F.lit("ok"), ts=F.col("ts"), text=F.col("text")))
    smp_req = req.where(sample_c & (F.col("n_unknown") == 0))
    no_smp = smp_req.join(kept.where("first").select(*WINDOW_KEY).distinct(), list(WINDOW_KEY), "left_anti")
    parts.append(_result(no_smp, F.lit(None), F.lit(None), F.lit("no_data")))

    custom_c = (m == "custom") & F.col("function").isin(list(_REGISTRY))
    custom = known_w.where(custom_c)
    for (name,) in custom.select("function").distinct().collect():
        mine, owners = shared_windows(custom.where(F.col("function") == name))
        values = custom_aggregate(mine, window_samples(mine, samples, bin_seconds), name).withColumnRenamed("product_id", "_by").join(
            owners, ["_by", "request"]).join(req.select(*WINDOW_KEY, "ordinal", "mode"), list(WINDOW_KEY))
        parts.append(_result(values, F.lit("value"), F.col("value"),
                             F.when(F.col("value").isNull(), "no_data").otherwise("ok")))

    other = req.where((F.col("n_unknown") == 0) & ~single_c & ~pair_c & ~sample_c & ~F.coalesce(custom_c, F.lit(False)))
    parts.append(_result(other, F.lit(None), F.lit(None), F.lit("unsupported_request")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
