"""Selection of stored telemetry samples.

Samples are keyed by ``(pid, ts)``. The store may hold exact repeats and later
corrections of a key; the *current* sample of a key is its row of greatest
``storage_ts``. Every selection filters on pid and time first so that the
predicates reach the Parquet scan, and only then reduces keys, which is a
shuffle on ``(pid, ts)`` with map-side partial aggregation. Time ranges are
half-open ``[start, end)``; pid ranges are closed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from astrolabe.session import materialize

SAMPLE_COLUMNS = ("validity", "type", "v_long", "v_double", "v_string", "storage_ts", "source_file")


def time_filter(start=None, end=None, col: str = "ts") -> Column:
    """Half-open time predicate; either bound may be omitted."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col(col) < F.lit(end).cast("timestamp"))
    return cond


def day_filter(start=None, end=None, col: str = "day") -> Column:
    """Bound on a day partition column matching a half-open time range.

    Spark does not derive partition bounds from a timestamp predicate, so
    tables partitioned by day get this extra predicate for partition pruning.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.to_date(F.lit(start).cast("timestamp")))
    if end is not None:
        cond = cond & (F.col(col) <= F.to_date(F.lit(end).cast("timestamp")))
    return cond


def current_samples(samples: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Reduce each ``(pid, ts)`` to its latest stored row.

    ``max_by`` over a struct keeps the whole winning row and aggregates
    partially before the shuffle, so a hot parameter costs no more than its
    share of keys. Ties in ``storage_ts`` are exact copies by contract of the
    store, so any of them is the answer.
    """
    cols = [c for c in (columns or SAMPLE_COLUMNS) if c in samples.columns and c not in ("pid", "ts")]
    if "storage_ts" not in samples.columns:
        # An imported samples table already holds one row per key.
        return samples.select("pid", "ts", *cols)
    if "storage_ts" not in cols:
        cols = cols + ["storage_ts"]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("storage_ts")).alias("_row")
    return samples.groupBy("pid", "ts").agg(latest).select("pid", "ts", "_row.*")


def select_samples(samples: DataFrame, pids: Iterable[int] | None = None, start=None, end=None,
                   pid_range: tuple[int, int] | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Current samples of some pids in a half-open time range.

    ``pids`` is a small explicit list (resolved from the catalog); a closed
    ``pid_range`` may be given instead or as well.
    """
    cond = time_filter(start, end)
    if "day" in samples.columns:
        cond = cond & day_filter(start, end)
    if pids is not None:
        cond = cond & F.col("pid").isin(list(pids))
    if pid_range is not None:
        cond = cond & F.col("pid").between(int(pid_range[0]), int(pid_range[1]))
    return current_samples(samples.where(cond), columns)


def resolve_names(catalog: DataFrame, names: Sequence[str], sys_elem: str | None = None) -> DataFrame:
    """Catalog rows of exactly these names, within one element or any."""
    cond = F.col("name").isin(list(names))
    if sys_elem is not None:
        cond = cond & (F.col("sys_elem") == sys_elem)
    return catalog.where(cond)


def catalog_pids(catalog: DataFrame, names: Sequence[str], sys_elem: str | None = None) -> list[int]:
    """Pids of the named parameters; the catalog is small, so this is a driver-side lookup."""
    return [r.pid for r in resolve_names(catalog, names, sys_elem).select("pid").distinct().collect()]


def samples_by_name(samples: DataFrame, catalog: DataFrame, names: Sequence[str], start, end,
                    sys_elem: str | None = None) -> DataFrame:
    """Current samples of named parameters, labelled with name and element."""
    chosen = resolve_names(catalog, names, sys_elem).select("pid", "name", "sys_elem")
    pids = [r.pid for r in chosen.select("pid").collect()]
    sel = select_samples(samples, pids, start, end, columns=("validity", "type", "v_long", "v_double", "v_string"))
    return sel.join(F.broadcast(chosen), "pid").select(
        "pid", "name", "sys_elem", "ts", "validity", "type", "v_long", "v_double", "v_string")


def samples_by_name_element(samples: DataFrame, catalog: DataFrame, pairs: Sequence[tuple[str, str]],
                            start, end) -> DataFrame:
    """Current samples of parameters given as ``(name, element)`` pairs."""
    spark = catalog.sparkSession
    keys = spark.createDataFrame(list(pairs), "name string, sys_elem string")
    chosen = catalog.join(keys, ["name", "sys_elem"], "left_semi").select("pid", "name", "sys_elem")
    pids = [r.pid for r in chosen.select("pid").collect()]
    sel = select_samples(samples, pids, start, end, columns=("validity", "type", "v_long", "v_double", "v_string"))
    return sel.join(F.broadcast(chosen), "pid").select(
        "pid", "name", "sys_elem", "ts", "validity", "type", "v_long", "v_double", "v_string")


def samples_by_pid_range(samples: DataFrame, catalog: DataFrame, lo: int, hi: int, start, end) -> DataFrame:
    """Current samples of every catalogued pid in the closed range ``[lo, hi]``."""
    chosen = catalog.where(F.col("pid").between(lo, hi)).select("pid", "name")
    sel = select_samples(samples, None, start, end, pid_range=(lo, hi),
                         columns=("validity", "v_long", "v_double", "v_string"))
    return sel.join(F.broadcast(chosen), "pid").select(
        "pid", "name", "ts", "validity", "v_long", "v_double", "v_string")


def near_keys(samples: DataFrame, keys: DataFrame) -> DataFrame:
    """Sample rows in the pid range, the time range and, where samples have a day column, the days of some keys.

    The bounds come from one pass over the keys and are constants in the plan, so days without a key are not
    listed and row groups outside the ranges are not read. Without keys nothing is.
    """
    by_day = "day" in samples.columns
    days = F.collect_set(F.to_date("ts")) if by_day else F.array()
    lo_pid, hi_pid, lo_ts, hi_ts, days = keys.where(F.col("pid").isNotNull() & F.col("ts").isNotNull()).agg(
        F.min("pid"), F.max("pid"), F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts")), days).first()
    if lo_pid is None:
        return samples.where(F.lit(False))
    near = F.col("pid").between(lo_pid, hi_pid) & F.col("ts").between(
        F.timestamp_micros(F.lit(lo_ts)), F.timestamp_micros(F.lit(hi_ts)))
    return samples.where(near & F.col("day").isin(days) if by_day else near)


def samples_by_key(samples: DataFrame, keys: DataFrame) -> DataFrame:
    """Point lookups: the current sample at each ``(pid, ts)`` key.

    The keys are stored once: they bound what is read of the samples, then become a semi-join filter before the
    reduction, so only the looked-up keys are shuffled.
    """
    wanted = materialize(keys.select("pid", "ts").distinct())
    hits = near_keys(samples, wanted).join(wanted, ["pid", "ts"], "left_semi")
    return current_samples(hits, ("validity", "v_long", "v_double", "v_string", "storage_ts")).select(
        "pid", "ts", "validity", "v_long", "v_double", "v_string", "storage_ts")


def label_samples(samples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every sample row with its parameter's name and element (left join on pid)."""
    return samples.join(F.broadcast(catalog.select("pid", "name", "sys_elem")), "pid", "left").select(
        "pid", "ts", "storage_ts", "name", "sys_elem", "v_long", "v_double", "v_string")


def ordered_series(samples: DataFrame) -> DataFrame:
    """Current samples numbered from 1 in time order within each pid.

    A window per pid would put a hot parameter's whole series into one task.
    Instead all current samples are ranked in ``(pid, ts)`` order with range
    partitioning, which splits a long series across many partitions, and each
    row's position is its global rank minus the number of samples of all
    smaller pids (a table of one row per pid).
    """
    from pyspark.sql import Window

    from astrolabe.operators.ranking import global_rank
    cur = current_samples(samples, ("v_long", "v_double", "v_string"))
    ranked = global_rank(cur, [F.col("pid").asc(), F.col("ts").asc()], name="_g")
    per_pid = cur.groupBy("pid").count()
    offs = per_pid.select("pid", F.coalesce(F.sum("count").over(
        Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return ranked.join(F.broadcast(offs), "pid").select(
        "pid", "ts", (F.col("_g") - F.col("_off")).cast("long").alias("position"), "v_long", "v_double", "v_string")


def sample_latency(samples: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per pid and UTC day of generation: how long stored rows took to reach the store.

    Delays are ``storage_ts - ts`` in seconds over every stored row. The
    median comes from a mergeable quantile sketch (rank error at most
    ``n / accuracy``), so a parameter-day of any size is summarised partially
    before the shuffle.
    """
    delay = (F.unix_micros("storage_ts") - F.unix_micros("ts")) / F.lit(1e6)
    d = samples.select("pid", F.to_date("ts").alias("day"), delay.alias("delay_s"))
    return d.groupBy("pid", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.min("delay_s").alias("min_delay_s"),
        F.percentile_approx("delay_s", 0.5, accuracy).alias("median_delay_s"), F.max("delay_s").alias("max_delay_s"),
        F.count_if(F.col("delay_s") > 86400).alias("late_rows"))


def sample_corrections(samples: DataFrame) -> DataFrame:
    """Per pid and UTC day: keys stored, keys stored more than once, and keys whose stored values differ.

    Two aggregates: one per ``(pid, ts)`` key, then one per parameter-day over
    those key summaries. Values are told apart by two 64-bit hashes, so that both add up numbers before they
    shuffle, and a busy parameter-day is spread over all tasks.
    """
    value = F.struct("v_long", F.when(~F.isnan("v_double"), F.col("v_double")).alias("v_double"),
                     F.isnan("v_double").alias("nan"), "v_string")
    rows = samples.select("pid", "ts", F.to_date("ts").alias("day"), F.to_json(value).alias("_v")).select(
        "pid", "day", "ts", F.xxhash64("_v").alias("_a"), F.xxhash64(F.lit("value"), "_v").alias("_b"))
    per_key = rows.groupBy("pid", "day", "ts").agg(
        F.count(F.lit(1)).alias("n"), *(f(c).alias(f"{c}{i}") for c in ("_a", "_b") for i, f in enumerate((F.min, F.max))))
    changed = (F.col("_a0") != F.col("_a1")) | (F.col("_b0") != F.col("_b1"))
    return per_key.groupBy("pid", "day").agg(
        F.count(F.lit(1)).alias("keys"), F.count_if(F.col("n") > 1).alias("repeated_keys"),
        F.count_if(changed).alias("changed_keys"))
