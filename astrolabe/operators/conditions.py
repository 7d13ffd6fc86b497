"""Telemetry conditions of observations over the merged time of all their exposures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from astrolabe.functions.values import numeric_value
from astrolabe.operators.enrich import MICROS
from astrolabe.operators.products import exposure_span
from astrolabe.operators.telemetry import current_samples
from astrolabe.session import materialize


def exposed_spans(products: DataFrame) -> DataFrame:
    """(obs_id, lo, hi) in microseconds: the exposures of each observation, united where they overlap or touch.

    ``products`` needs ``obs_id`` and ``hdus``. Exposures without a time, a length or an observation do not count.
    """
    start, end = exposure_span("hdus")
    spans = products.select(F.col("obs_id").try_cast("long").alias("obs_id"), F.unix_micros(start).alias("lo"),
                            F.unix_micros(end).alias("hi")).where("obs_id IS NOT NULL AND lo < hi")
    spans = spans.groupBy("obs_id", "lo").agg(F.max("hi").alias("hi"))
    order = Window.partitionBy("obs_id").orderBy("lo")
    reach = F.max("hi").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach >= F.col("lo"), 0).otherwise(1)
    return (spans.withColumn("opens", opens).withColumn("part", F.sum("opens").over(order))
            .groupBy("obs_id", "part").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("part"))


def _measures(value: str = "value") -> list:
    ts = F.when(F.col(value).isNotNull(), F.col("ts"))
    return [F.count(value).alias("n"), F.sum(value).alias("total"), F.min(value).alias("min"),
            F.max(value).alias("max"), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")]


def observation_conditions(products: DataFrame, params: DataFrame, samples: DataFrame, bin_seconds: int = 60) -> DataFrame:
    """Statistics of each parameter over the time in which each observation was exposed.

    ``params`` has ``param`` and ``pid`` and is of configuration size. Samples are summed up by parameter and
    time bin once. An observation adds up the bins that lie wholly in its spans and looks at single
    samples only at their edges, so observations of the same time do not each read all of its samples.
    """
    width = bin_seconds * MICROS
    spans = materialize(exposed_spans(products))
    names = [(r.param, r.pid) for r in params.select("param", "pid").collect()]
    bounds = spans.agg(F.timestamp_micros(F.min("lo")).alias("lo"), F.timestamp_micros(F.max("hi")).alias("hi")).first()
    wanted = samples.where(F.col("pid").isin([pid for _, pid in names]))
    if bounds.lo is not None:
        wanted = wanted.where((F.col("ts") >= F.lit(bounds.lo)) & (F.col("ts") < F.lit(bounds.hi)))
    current = materialize(current_samples(wanted, ("v_long", "v_double")).select(
        "pid", "ts", F.floor(F.unix_micros("ts") / width).alias("bin"), numeric_value().alias("value")))
    bins = current.groupBy("pid", "bin").agg(*_measures())

    pieces = spans.select("*", F.explode(F.sequence(
        F.floor(F.col("lo") / width), F.floor((F.col("hi") - 1) / width))).alias("bin"))
    whole = (F.col("lo") <= F.col("bin") * width) & (F.col("hi") >= (F.col("bin") + 1) * width)
    columns = ["obs_id", "pid", "n", "total", "min", "max", "first_ts", "last_ts"]
    inner = pieces.where(whole).select("obs_id", "bin").join(bins, "bin").select(*columns)
    at = F.unix_micros("ts")
    edges = (pieces.where(~whole).join(current, "bin").where((at >= F.col("lo")) & (at < F.col("hi")))
             .groupBy("obs_id", "pid").agg(*_measures()).select(*columns))
    found = inner.unionByName(edges).groupBy("obs_id", "pid").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))

    every = spans.groupBy("obs_id").agg((F.sum(F.col("hi") - F.col("lo")) / MICROS).alias("exposed_s")).select(
        "*", F.inline(F.array(*(F.struct(F.lit(n).alias("param"), F.lit(p).cast("long").alias("pid")) for n, p in names))
                      if names else F.array().cast("array<struct<param:string,pid:bigint>>")))
    return every.join(found, ["obs_id", "pid"], "left").select(
        "obs_id", "param", "exposed_s", F.coalesce("n", F.lit(0)).alias("n"), F.try_divide("total", "n").alias("avg"),
        "min", "max", "first_ts", "last_ts")
