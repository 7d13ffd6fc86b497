"""Parameter catalog lookups.

The catalog is configuration of fixed size (thousands of rows), so joins
against it broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrolabe.functions.values import type_name

CATALOG_COLUMNS = ("pid", "name", "sys_elem", "description", "unit", "type", "raw_type", "active")


def load_catalog(catalog: DataFrame) -> DataFrame:
    """All definitions, unchanged, one row per pid."""
    return catalog.select(*CATALOG_COLUMNS)


def catalog_names(catalog: DataFrame, sys_elem: str = "TM") -> DataFrame:
    """Names of one system element."""
    return catalog.where(F.col("sys_elem") == sys_elem).select("name")


def catalog_lookup(keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolve ``key_name`` values to pid, element and description (exact, any element).

    A key without a match keeps one row with nulls; a name defined in two
    elements gives two rows.
    """
    cat = catalog.select(F.col("name").alias("key_name"), "pid", "sys_elem", "description")
    return keys.select("key_name").join(F.broadcast(cat), "key_name", "left")


def catalog_like(catalog: DataFrame, pattern: str, sys_elem: str | None = None) -> DataFrame:
    """Every parameter whose name matches a SQL LIKE pattern (``%`` and ``_`` wildcards)."""
    cond = F.col("name").like(pattern)
    if sys_elem is not None:
        cond = cond & (F.col("sys_elem") == sys_elem)
    return catalog.where(cond).select("pid", "name", "sys_elem")


def catalog_pid_range(catalog: DataFrame, lo: int, hi: int, sys_elem: str | None = None) -> DataFrame:
    """Names and elements of a closed pid range, optionally within one element."""
    cond = F.col("pid").between(lo, hi)
    if sys_elem is not None:
        cond = cond & (F.col("sys_elem") == sys_elem)
    return catalog.where(cond).select("pid", "name", "sys_elem")


def catalog_with_types(catalog: DataFrame) -> DataFrame:
    """The catalog with value-type and raw-type names, numbered in pid order.

    The position comes from a global ordering; the catalog is small, so the
    single ordered partition this needs is bounded.
    """
    from pyspark.sql import Window
    w = Window.orderBy("pid")
    return catalog.select(
        F.row_number().over(w).cast("int").alias("position"), "pid", "name", "sys_elem", "description", "unit",
        type_name(F.col("type")).alias("type_name"), type_name(F.col("raw_type")).alias("raw_type_name"))


def missing_parameters(names: DataFrame, catalog: DataFrame, samples: DataFrame, start, end,
                       sys_elem: str = "TM") -> DataFrame:
    """Requested names that are unknown, or known but without samples in ``[start, end)``."""
    cat = catalog.where(F.col("sys_elem") == sys_elem).select(F.col("name"), "pid")
    req = names.select("name").distinct()
    known = req.join(F.broadcast(cat), "name", "left")
    pids = known.where(F.col("pid").isNotNull()).select("pid").distinct()
    have = (samples.where((F.col("ts") >= F.lit(start).cast("timestamp")) & (F.col("ts") < F.lit(end).cast("timestamp")))
            .join(F.broadcast(pids), "pid", "left_semi").select("pid").distinct())
    with_data = known.join(have.withColumn("_has", F.lit(True)), "pid", "left")
    per_name = with_data.groupBy("name").agg(F.count("pid").alias("_known"), F.max("_has").alias("_has"))
    return per_name.where((F.col("_known") == 0) | F.col("_has").isNull()).select(
        "name", F.when(F.col("_known") == 0, "unknown").otherwise("no_data").alias("reason"))
