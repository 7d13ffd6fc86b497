"""Analysis of telemetry as wide frames: pivot, bucket statistics, gap filling and derived channels."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from astrolabe.functions.values import numeric_value, numeric_value_keep_nan
from astrolabe.operators.telemetry import select_samples

log = logging.getLogger(__name__)

MICROS = 1_000_000

# Type codes whose values are text (UNKNOWN, STRING, DATETIME, JOB, LOG).
TEXT_TYPES = (0, 12, 13, 14, 15)


def pivot_wide(samples: DataFrame, catalog: DataFrame, names: Sequence[str], start, end,
               sys_elem: str = "TM", nan_as_null: bool = False) -> DataFrame:
    """Long samples to one row per timestamp and one column per named parameter.

    Numeric parameters hold the double slot, else the integer slot; text
    parameters hold the text slot. Each cell holds the current sample of its
    ``(pid, ts)`` key (latest storage time; repeats at that time are exact
    copies), so the key reduction and the pivot share a single shuffle on
    ``ts``: one hash aggregate with a ``max_by`` per column, combined
    partially before the exchange. The names are given, so no extra job
    discovers pivot values.
    """
    cat = catalog.where(F.col("name").isin(list(names)) & (F.col("sys_elem") == sys_elem)).select(
        "pid", "name", "type").collect()
    by_name = {r.name: r for r in cat}
    pids = [r.pid for r in cat]
    sel = samples.where(F.col("pid").isin(pids) & (F.col("ts") >= F.lit(start).cast("timestamp"))
                        & (F.col("ts") < F.lit(end).cast("timestamp")))
    num = numeric_value() if nan_as_null else numeric_value_keep_nan()
    sel = sel.select("pid", "ts", "storage_ts", num.alias("_num"), F.col("v_string").alias("_txt"))
    aggs = []
    for n in names:
        r = by_name.get(n)
        if r is None:
            aggs.append(F.lit(None).cast("double").alias(n))
            continue
        mine = F.col("pid") == r.pid
        value = F.col("_txt") if r.type in TEXT_TYPES else F.col("_num")
        aggs.append(F.max_by(F.when(mine, value), F.when(mine, F.col("storage_ts"))).alias(n))
    return sel.groupBy("ts").agg(*aggs)


def bucket_start(ts: Column, width_seconds: float) -> Column:
    """Start of the epoch-aligned bucket of the given width holding ``ts``."""
    w = int(round(width_seconds * MICROS))
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / w).cast("long") * w)


def parse_width(width: str | int | float) -> float:
    """Bucket width in seconds from ``5m``, ``1h``, ``1d``, ``30s`` or a number of microseconds."""
    if isinstance(width, (int, float)):
        return float(width) / MICROS
    units = {"s": 1, "m": 60, "h": 3600, "d": 86400}
    w = width.strip()
    if w and w[-1] in units:
        return float(w[:-1]) * units[w[-1]]
    return float(w) / MICROS


def bucket_stats(wide: DataFrame, columns: Sequence[str], width: str | int | float = "5m") -> DataFrame:
    """Per bucket and column: sum, min, max, count, mean, sample deviation and variance, skewness, kurtosis.

    Skewness and kurtosis use population central moments (excess kurtosis);
    they are null when the variance is zero. All columns share one aggregate.
    """
    secs = parse_width(width)
    aggs = [F.max("ts").alias("max_ts")]
    for c in columns:
        v = F.col(f"`{c}`")
        aggs += [F.sum(v).alias(f"sum_{c}"), F.min(v).alias(f"min_{c}"), F.max(v).alias(f"max_{c}"),
                 F.count(v).alias(f"count_{c}"), F.avg(v).alias(f"mean_{c}"),
                 F.stddev_samp(v).alias(f"stddev_{c}"), F.var_samp(v).alias(f"var_{c}"),
                 F.skewness(v).alias(f"skewness_{c}"), F.kurtosis(v).alias(f"kurtosis_{c}")]
    return wide.groupBy(bucket_start(F.col("ts"), secs).alias("interval_start")).agg(*aggs)


def _current_by_bucket(samples: DataFrame, width_seconds: float, columns: Sequence[str]) -> DataFrame:
    """Current samples with their bucket, reduced inside a partitioning by ``(pid, bucket)``.

    The key reduction groups by ``(pid, bucket, ts)``; with the rows already
    hash-partitioned by ``(pid, bucket)`` both that reduction and the
    per-bucket aggregate that follows need no further shuffle.
    """
    b = bucket_start(F.col("ts"), width_seconds).alias("interval_start")
    rows = samples.select("pid", "ts", b, "storage_ts", *columns).repartition("pid", "interval_start")
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("storage_ts")).alias("_row")
    return rows.groupBy("pid", "interval_start", "ts").agg(latest).select("pid", "interval_start", "ts", "_row.*")


def validity_stats(samples: DataFrame, width: str = "1h") -> DataFrame:
    """Per pid and bucket: valid and invalid counts, and statistics of the valid numeric values."""
    cur = _current_by_bucket(samples, parse_width(width), ("validity", "v_long", "v_double"))
    valid = F.col("validity") == 0
    v = F.when(valid, numeric_value())
    return cur.groupBy("pid", "interval_start").agg(
        F.count_if(valid).alias("valid_count"), F.count_if(~valid).alias("invalid_count"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"), F.avg(v).alias("avg_value"),
        F.stddev_pop(v).alias("std_value"))


def approx_bucket_quantiles(samples: DataFrame, width: str = "1h", accuracy: int = 1000) -> DataFrame:
    """Approximate median and 99th percentile of valid values per pid and bucket.

    Uses quantile sketches (``percentile_approx``); with accuracy ``A`` the
    rank error is at most ``n / A``.
    """
    cur = _current_by_bucket(samples, parse_width(width), ("validity", "v_long", "v_double"))
    v = numeric_value()
    cur = cur.where((F.col("validity") == 0) & v.isNotNull()).select("pid", "interval_start", v.alias("v"))
    q = F.percentile_approx("v", [0.5, 0.99], accuracy)
    return cur.groupBy("pid", "interval_start").agg(F.count("v").alias("n"), q.alias("_q")).select(
        "pid", "interval_start", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))


def fill_gaps(wide: DataFrame, columns: Sequence[str], period_seconds: int = 3600) -> DataFrame:
    """Fill nulls forward in time, then leading nulls backward with each column's first value.

    A window over the whole series would run in a single task. Instead rows are
    filled inside fixed periods (one window partition per period); the value
    carried into each period comes from a table of one row per period, and the
    first value of each column from one global aggregate.
    """
    per = F.floor(F.unix_micros("ts") / (period_seconds * MICROS)).alias("_per")
    df = wide.select("*", per)
    w_in = Window.partitionBy("_per").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    cols = [F.col(f"`{c}`") for c in columns]
    filled = df.select("ts", "_per", *[F.last(c, ignorenulls=True).over(w_in).alias(n)
                                       for c, n in zip(cols, columns)])
    lasts = df.groupBy("_per").agg(*[F.max_by(c, F.when(c.isNotNull(), F.col("ts"))).alias(n)
                                     for c, n in zip(cols, columns)])
    w_carry = Window.orderBy("_per").rowsBetween(Window.unboundedPreceding, -1)
    carry = lasts.select("_per", *[F.last(F.col(f"`{n}`"), ignorenulls=True).over(w_carry).alias(f"_c_{n}")
                                   for n in columns])
    firsts = df.agg(*[F.min_by(c, F.when(c.isNotNull(), F.col("ts"))).alias(f"_f_{n}")
                      for c, n in zip(cols, columns)]).first()
    out = filled.join(F.broadcast(carry), "_per", "left")
    return out.select("ts", *[F.coalesce(F.col(f"`{n}`"), F.col(f"`_c_{n}`"),
                                         F.lit(firsts[f"_f_{n}"]).cast("double")).alias(n) for n in columns])


def _deg_proj(angle: Column, shift: float = 0.0) -> Column:
    return F.when(angle.isNotNull(), F.greatest(F.lit(0.0), F.cos(F.radians(angle) + F.lit(shift))))


def solar_projections(wide: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``proj_c = max(0, cos c)`` and ``proj_pi_c = max(0, cos(c + 180 degrees))`` per angle column."""
    out = []
    for c in columns:
        a = F.col(f"`{c}`")
        out += [_deg_proj(a).alias(f"proj_{c}"), _deg_proj(a, math.pi).alias(f"proj_pi_{c}")]
    return wide.select("ts", *out)


def illumination(wide: DataFrame, x: str, y: str, z: str, umbra: str, penumbra: str,
                 umbra_factor: float = 0.0, penumbra_factor: float = 0.3) -> DataFrame:
    """Illumination of six panel faces from solar aspect angles (degrees), and an eclipse factor."""
    X, Y, Z = F.col(f"`{x}`"), F.col(f"`{y}`"), F.col(f"`{z}`")
    eclipse = (F.when(F.col(f"`{umbra}`") == 1, F.lit(float(umbra_factor)))
               .when(F.col(f"`{penumbra}`") == 1, F.lit(float(penumbra_factor))).otherwise(F.lit(1.0)))
    return wide.select("ts", _deg_proj(X).alias("front"), _deg_proj(X, math.pi).alias("back"),
                       _deg_proj(Y).alias("left"), _deg_proj(Y, math.pi).alias("right"),
                       _deg_proj(Z).alias("up"), _deg_proj(Z, math.pi).alias("down"), eclipse.alias("eclipse"))


def encode_states(wide: DataFrame, a: str, x: str, y: str) -> DataFrame:
    """Derived channels: constant offset, column sum, sine and a threshold state code."""
    A, X, Y = F.col(f"`{a}`"), F.col(f"`{x}`"), F.col(f"`{y}`")
    state = F.when(X >= 30, 1).when((X < 30) & (Y >= 86), 2).when((X < 30) & (Y < 86), 0)
    return wide.select("ts", (A + 100).alias("add100_a"), (A + X).alias("addcols_ax"), F.sin(A).alias("sin_a"),
                       state.cast("int").alias("state"))


# ---------------------------------------------------------------------------
# Derived columns from user functions.
# ---------------------------------------------------------------------------

@dataclass
class Derived:
    """One derived column: ``fn`` applied to ``inputs``; ``kind`` is ``int``, ``float`` or anything else (text).

    ``fn`` is first called with Columns, so arithmetic and ``pyspark.sql``
    functions become native expressions. A function that cannot take Columns
    runs as a vectorised pandas UDF over Arrow batches.
    """
    name: str
    fn: Callable
    inputs: Sequence[str]
    kind: object = float
    options: dict = field(default_factory=dict)


def _spark_type(kind) -> T.DataType:
    if kind is int or kind == "int":
        return T.IntegerType()
    if kind is float or kind == "float":
        return T.DoubleType()
    return T.StringType()


def _as_column(entry: Derived, cols: list[Column]) -> Column:
    out_type = _spark_type(entry.kind)
    try:
        expr = entry.fn(*cols)
        if isinstance(expr, Column):
            return expr.try_cast(out_type)
    except Exception:
        pass
    import pandas as pd
    fn = entry.fn

    def run(*series: pd.Series) -> pd.Series:
        try:
            res = fn(*series)
            if isinstance(res, pd.Series):
                return res
        except Exception:
            pass
        return pd.Series([fn(*vals) for vals in zip(*series)], dtype=object)

    return F.pandas_udf(run, out_type)(*cols)


def derive_columns(wide: DataFrame, entries: Sequence[Derived]) -> DataFrame:
    """Apply derived-column entries in order; later entries may use earlier ones.

    An entry whose inputs are missing is logged and skipped. A null input gives
    a null output. The result holds ``ts`` and the derived columns only.
    """
    df = wide
    made: list[str] = []
    for e in entries:
        missing = [c for c in e.inputs if c not in df.columns]
        if missing:
            log.warning("skipping derived column %s: missing inputs %s", e.name, missing)
            continue
        cols = [F.col(f"`{c}`") for c in e.inputs]
        present = F.lit(True)
        for c in cols:
            present = present & c.isNotNull()
        df = df.withColumn(e.name, F.when(present, _as_column(e, cols)))
        made.append(e.name)
    return df.select("ts", *made)
