"""Distributed ranking and source selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from astrolabe.session import materialize


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number rows 1..n in a total order without moving all rows into one task.

    The rows are range-partitioned and sorted by the order, and the result is
    pinned with a checkpoint so partition boundaries are fixed. Each row's
    number is its position inside its partition plus the row count of all
    earlier partitions, taken from a table of one row per partition.
    """
    sorted_df = materialize(df.orderBy(*order).withColumn("_part", F.spark_partition_id()))
    counts = sorted_df.groupBy("_part").count()
    w_off = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("count").over(w_off), F.lit(0)).alias("_off"))
    w_in = Window.partitionBy("_part").orderBy(*order)
    ranked = sorted_df.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.row_number().over(w_in) + F.col("_off")).cast("long"))
    return ranked.drop("_part", "_off")


def select_sources(sources: DataFrame, min_flux: float = 10.0, top_k: int | None = None) -> DataFrame:
    """Non-stellar sources brighter than ``min_flux`` in VIS, ranked by H flux (descending, nulls last)."""
    kept = sources.where((F.col("star_flag") == 0) & (F.col("flux_vis") > min_flux)).select(
        "source_id", "ra", "dec", "flux_vis", "flux_h")
    ranked = global_rank(kept, [F.col("flux_h").desc_nulls_last(), F.col("source_id").asc()])
    if top_k is not None:
        ranked = ranked.where(F.col("rank") <= top_k)
    return ranked.select("source_id", "ra", "dec", "flux_vis", "flux_h", F.col("rank").cast("int").alias("rank"))
