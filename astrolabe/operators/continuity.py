"""What was known of a parameter at a moment, and when it stayed silent.

Both look from one sample to the one before, which may be months away. Series are cut into time bins, each the work of
its own task, and a table of one row per parameter and bin carries the last or first sample over to the next bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from astrolabe.functions.values import numeric_value
from astrolabe.operators.ranges import MICROS, values_at
from astrolabe.operators.telemetry import current_samples
from astrolabe.session import materialize

HOUR, DAY = 3600 * MICROS, 86_400 * MICROS
#: An interval of more than so many times a parameter's median interval is a gap.
GAP_FACTOR = 10


def intervals(samples: DataFrame) -> DataFrame:
    """``pid``, ``us`` and ``next``: each time with a sample and the following one of the same parameter, in microseconds."""
    times = samples.where(F.col("ts").isNotNull()).select("pid", F.unix_micros("ts").alias("us")).distinct()
    times = materialize(times.withColumn("bin", F.floor(F.col("us") / DAY)))
    first = times.groupBy("pid", "bin").agg(F.min("us").alias("first"))
    following = first.select("pid", "bin", F.lead("first").over(Window.partitionBy("pid").orderBy("bin")).alias("following"))
    inside = F.lead("us").over(Window.partitionBy("pid", "bin").orderBy("us"))
    both = times.withColumn("inside", inside).join(following, ["pid", "bin"])
    return both.select("pid", "us", F.coalesce("inside", "following").alias("next")).where("next IS NOT NULL")


def telemetry_gaps(samples: DataFrame, catalog: DataFrame, factor: int = GAP_FACTOR) -> DataFrame:
    """Spans in which a parameter was silent for more than ``factor`` times its exact median interval ``usual_s``."""
    spans = materialize(intervals(samples).withColumn("value", (F.col("next") - F.col("us")).cast("double")))
    middle = (F.col("n") - 1) / 2
    ranks = spans.groupBy("pid").agg(F.count("*").alias("n")).where("n > 1").select(
        "pid", F.explode(F.array_distinct(F.array(F.floor(middle), F.ceil(middle)))).alias("rank"))
    usual = values_at(spans.select("pid", "value"), ranks, ["pid"]).groupBy("pid").agg(F.avg("value").alias("usual"))
    names = catalog.select("pid", "name", "sys_elem").dropDuplicates(["pid"])
    return spans.join(usual, "pid").where(F.col("value") > factor * F.col("usual")).join(names, "pid", "left").select(
        "pid", "name", "sys_elem", F.timestamp_micros("us").alias("gap_start"), F.timestamp_micros("next").alias("gap_end"),
        (F.col("value") / MICROS).alias("gap_s"), (F.col("usual") / MICROS).alias("usual_s"))


def last_known(moments: DataFrame, samples: DataFrame) -> DataFrame:
    """The latest sample with a value at or before each distinct moment ``pid``, ``at``, however old it is.

    Returns the moment and ``ts``, ``value``, ``text`` and ``validity`` of its sample; moments without one are left out.
    """
    asked = materialize(moments.select("pid", "at").where("pid IS NOT NULL AND at IS NOT NULL").distinct())
    bounds = asked.agg(F.collect_set("pid").alias("pids"), F.max("at").alias("end")).first()
    wanted = F.col("pid").isin(bounds.pids) & (F.col("ts") <= F.lit(bounds.end)) if bounds.pids else F.lit(False)
    current = current_samples(samples.where(wanted), ("validity", "v_long", "v_double", "v_string"))
    sample = F.struct("ts", numeric_value().alias("value"), F.col("v_string").alias("text"), "validity")
    known = materialize(current.select("pid", F.unix_micros("ts").alias("us"), sample.alias("sample")).where(
        "sample.value IS NOT NULL OR sample.text IS NOT NULL").withColumn("bin", F.floor(F.col("us") / HOUR)))

    points = asked.select("pid", F.unix_micros("at").alias("us"), "at").withColumn("bin", F.floor(F.col("us") / HOUR))
    bins = points.select("pid", "bin").distinct()
    last = known.groupBy("pid", "bin").agg(F.max_by("sample", "us").alias("sample")).unionByName(bins, allowMissingColumns=True)
    last = last.groupBy("pid", "bin").agg(F.first("sample", ignorenulls=True).alias("sample"))
    before = Window.partitionBy("pid").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("pid", "bin", F.last("sample", ignorenulls=True).over(before).alias("carried"))

    # A sample of the very moment counts, so at equal times samples come first.
    events = known.join(bins, ["pid", "bin"], "left_semi").unionByName(points, allowMissingColumns=True)
    so_far = Window.partitionBy("pid", "bin").orderBy("us", F.col("at").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    inside = events.withColumn("inside", F.last("sample", ignorenulls=True).over(so_far)).where("at IS NOT NULL")
    found = inside.join(carried, ["pid", "bin"]).select("pid", "at", F.coalesce("inside", "carried").alias("sample"))
    return found.where("sample IS NOT NULL").select("pid", "at", "sample.*")


def exposure_start_state(products: DataFrame, requests: DataFrame, catalog: DataFrame, samples: DataFrame,
                         sys_elem: str = "TM") -> DataFrame:
    """Last known value of every parameter that a product's instrument asks for, when its exposure began.

    ``products`` has ``product_id``, ``creator`` and ``start``. Parameters without an earlier sample have nulls.
    """
    params = requests.select("creator", F.explode("params").alias("param")).distinct()
    known = catalog.where(F.col("sys_elem") == sys_elem).select(F.col("name").alias("param"), "pid").dropDuplicates(["param"])
    asked = products.where("start IS NOT NULL").select("product_id", "creator", F.col("start").alias("at")).distinct().join(
        params.join(known, "param"), "creator")
    return asked.join(last_known(asked, samples), ["pid", "at"], "left").select(
        F.col("product_id").alias("path"), "param", F.col("at").alias("start"), "ts",
        ((F.unix_micros("at") - F.unix_micros("ts")) / MICROS).alias("age_s"), "value", "text", "validity")
