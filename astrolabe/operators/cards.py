"""FITS header cards from enrichment results.

Request number ``nn`` (its ordinal, two digits) gives keyword ``HMSnn``
holding the request name. Values go under that keyword plus a suffix:
``CNT SUM AVG STD VAR MIN MAX MED`` for summaries, ``_M _B _R2`` for line
fits, ``_1 _2`` for first and last, and ``VAL`` for any other request with a
single result row. Multi-row results (several lags, sample lists) give no
value card, and null results give no card.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrolabe.session import materialize

# Keyword suffixes of summary items, linear-fit items and first/last items.
SUMMARY_SUFFIX = {"cnt": "CNT", "sum": "SUM", "avg": "AVG", "std": "STD", "var": "VAR", "min": "MIN",
                  "max": "MAX", "median": "MED"}
LINEAR_SUFFIX = {"slope": "_M", "intercept": "_B", "r2": "_R2"}
FIRST_LAST_SUFFIX = {"first": "_1", "last": "_2"}

ROW_MODES = ("compressed", "table")


def _suffix_map(d: dict[str, str]):
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


def one_row_each(results: DataFrame) -> DataFrame:
    """Results with one row, ``_rows`` strong, for all samples or further lags of a request, which give no cards of their own."""
    alone = ~F.col("mode").isin(*ROW_MODES) & (F.coalesce("lag", F.lit(0)) == 0)
    return results.select("product_id", "request", "ordinal", "mode", *(F.when(alone, F.col(c)).alias(c) for c in (
        "item", "value", "status"))).groupBy("product_id", "request", "ordinal", "mode", "item", "value", "status").agg(
        F.count("*").alias("_rows"))


def header_cards(results: DataFrame) -> DataFrame:
    """One card per product and keyword from enrichment result rows.

    The results are read once. Requests that list samples can have very many rows; they are counted where they arise.
    """
    key = ["product_id", "request"]
    prefix = F.format_string("HMS%02d", F.col("ordinal"))
    results = materialize(one_row_each(results))
    names = results.select(*key, "ordinal").distinct().select(
        "product_id", prefix.alias("keyword"), F.col("request").alias("text_value"),
        F.lit(None).cast("double").alias("num_value"))
    per_req = results.groupBy(*key).agg(F.sum("_rows").alias("_all"))
    r = results.join(per_req, key)
    m = F.col("mode")
    suffix = (F.when(m == "summary", F.element_at(_suffix_map(SUMMARY_SUFFIX), F.col("item")))
              .when(m == "linear", F.element_at(_suffix_map(LINEAR_SUFFIX), F.col("item")))
              .when(m == "first_last", F.element_at(_suffix_map(FIRST_LAST_SUFFIX), F.col("item")))
              .when(~m.isin(*ROW_MODES) & (F.col("_all") == 1), F.lit("VAL")))
    values = r.where(F.col("value").isNotNull() & F.col("status").isin("ok", "no_data")).select(
        "product_id", F.concat(prefix, suffix).alias("keyword"), F.lit(None).cast("string").alias("text_value"),
        F.col("value").alias("num_value"), F.explode(F.sequence(F.lit(1), "_rows"))).where(F.col("keyword").isNotNull()).drop("col")
    return names.unionByName(values)
