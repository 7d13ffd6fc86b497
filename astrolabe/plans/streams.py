"""Streaming reports: each runs its stream over all available input and returns the final table.

Sinks and checkpoints go to a fresh folder under the session's shared
checkpoint folder unless ``out_root`` is given; running again with the same
``out_root`` resumes from the checkpoint and adds nothing already processed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolabe.operators import enrich as E
from astrolabe.operators.products import product_catalog
from astrolabe.session import checkpoint_root
from astrolabe.sources.tables import read_table
from astrolabe.streaming import flows as S


def _out(spark: SparkSession, out_root: str | None) -> str:
    return out_root or f"{checkpoint_root(spark)}/streams/{uuid.uuid4().hex}"


def stream_arrivals(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = _out(spark, out_root)
    S.stream_arrivals(S.table_stream(spark, root, "file_arrivals"), out, f"{out}/_ckpt_arrivals")
    return S.read_batches(spark, f"{out}/arrivals", "path string, modified timestamp, name string, source string, "
                                                    "flow string, length bigint").drop("batch_id")


def _controller(spark, root, out_root):
    out = _out(spark, out_root)
    S.run_flow_controller(S.table_stream(spark, root, "file_arrivals"), read_table(spark, root, "flow_routes"),
                          out, f"{out}/_ckpt_controller")
    return out


def stream_route(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = _controller(spark, root, out_root)
    return S.read_batches(spark, f"{out}/deliveries", "path string, modified timestamp, source string, flow string, "
                                                      "target string, delivered_path string, length bigint").select(
        "path", "modified", "source", "flow", "target", "delivered_path", "length")


def stream_archive(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = _controller(spark, root, out_root)
    return S.read_batches(spark, f"{out}/archive", "path string, modified timestamp, length bigint, md5 string, "
                                                   "content binary").drop("batch_id")


def size_kb(df: DataFrame) -> DataFrame:
    return df.withColumn("size_kb", F.col("length") / 1024.0)


# Ordered steps per flow: parameter files keep only non-trivial sizes; product
# flow files keep JSON and log files; both gain their size in kilobytes.
FLOW_STEPS = {
    "prm": [lambda df: df.where(F.col("length") > 100), size_kb],
    "le1": [lambda df: df.where(F.col("name").endswith(".json") | F.col("name").endswith(".log")), size_kb],
}


def stream_hooks(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = _out(spark, out_root)
    S.stream_hooks(S.table_stream(spark, root, "file_arrivals"), FLOW_STEPS, {"size_kb": "double"},
                   out, f"{out}/_ckpt_hooks")
    return S.read_batches(spark, f"{out}/hooked", "path string, modified timestamp, flow string, length bigint, "
                                                  "size_kb double").drop("batch_id")


def stream_ingest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = _out(spark, out_root)
    S.stream_ingest(S.table_stream(spark, root, "import_lines"), read_table(spark, root, "param_defs"),
                    out, f"{out}/_ckpt_ingest")
    return S.ingested_samples(spark, out).select(
        "pid", "ts", "type", "v_long", "v_double", "v_string", "day", "source_file")


def stream_latest_values(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Newest value of every parameter, with its name and unit."""
    out = _out(spark, out_root)
    S.stream_latest_values(S.table_stream(spark, root, "tm_samples"), out, f"{out}/_ckpt_board")
    names = read_table(spark, root, "param_defs").select("pid", "name", "sys_elem", "unit").dropDuplicates(["pid"])
    return S.latest_values(spark, out).join(names, "pid", "left").select(
        "pid", "name", "sys_elem", "unit", "ts", "storage_ts", "value", "text", "validity")


STREAM_LATEST_VALUES_SQL = """SELECT DISTINCT ON (s.pid) s.pid, d.name, d.sys_elem, d.unit, s.ts, s.storage_ts,
  coalesce(CASE WHEN NOT isnan(s.v_double) THEN s.v_double END, CAST(s.v_long AS DOUBLE)) AS value, s.v_string AS text, s.validity
FROM tm_samples s LEFT JOIN (SELECT DISTINCT ON (pid) * FROM param_defs) d ON d.pid = s.pid
ORDER BY s.pid, s.ts DESC, s.storage_ts DESC"""


def stream_enrich(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = _out(spark, out_root)
    requests = read_table(spark, root, "enh_requests")
    catalog = read_table(spark, root, "param_defs")
    samples = read_table(spark, root, "tm_samples")

    def enrich_batch(listing: DataFrame) -> DataFrame:
        products = product_catalog(listing, keep=("hdus",))
        windows = E.product_windows(products, requests, catalog)
        return E.enrich(windows, samples).select(*E.RESULT_SCHEMA)

    S.stream_enrich(S.table_stream(spark, root, "product_files"), enrich_batch, f"{out}/enriched",
                    f"{out}/_ckpt_enrich")
    schema = ("product_id string, request string, ordinal int, mode string, item string, lag int, ts timestamp, "
              "value double, text string, status string")
    return S.latest_enrichment(spark, f"{out}/enriched", schema).select(*E.RESULT_SCHEMA)


# ---------------------------------------------------------------------------
# Final results of the streams stated in SQL (DuckDB dialect) over the listing.
# ---------------------------------------------------------------------------

ARRIVALS_SQL = r"""kept AS (
  SELECT DISTINCT ON (path, modified) path, modified, length, content, regexp_extract(path, '([^/]*)$', 1) AS name
  FROM file_arrivals WHERE NOT ends_with(path, '/')),
arr AS (
  SELECT path, modified, name,
    CASE WHEN regexp_matches(path, '^/flows/(.+?)/in/([^/]+)/(.+)$')
         THEN replace(regexp_extract(path, '^/flows/(.+?)/in/([^/]+)/(.+)$', 1), '/', '_') END AS source,
    CASE WHEN regexp_matches(path, '^/flows/(.+?)/in/([^/]+)/(.+)$')
         THEN regexp_extract(path, '^/flows/(.+?)/in/([^/]+)/(.+)$', 2) END AS flow,
    CASE WHEN regexp_matches(path, '^/flows/(.+?)/in/([^/]+)/(.+)$')
         THEN regexp_extract(path, '^/flows/(.+?)/in/([^/]+)/(.+)$', 3) END AS rest,
    length, content
  FROM kept
  WHERE NOT (ends_with(name, '.part') OR name = 'actions.json' OR starts_with(name, 'log.')
             OR starts_with(name, 'err.')))"""

STREAM_ARRIVALS_SQL = f"""WITH {ARRIVALS_SQL}
SELECT path, modified, name, source, flow, length FROM arr"""

STREAM_ARCHIVE_SQL = f"""WITH {ARRIVALS_SQL}
SELECT path, modified, length, md5(content) AS md5, content FROM arr"""

STREAM_ROUTE_SQL = f"""WITH {ARRIVALS_SQL},
r AS (SELECT DISTINCT flow, source, target FROM flow_routes)
SELECT a.path, a.modified, a.source, a.flow, r.target,
       '/flows/' || replace(r.target, '_', '/') || '/out/' || a.flow || '/' || a.rest AS delivered_path, a.length
FROM arr a JOIN r ON r.flow = a.flow AND r.source = a.source"""

STREAM_HOOKS_SQL = f"""WITH {ARRIVALS_SQL}
SELECT path, modified, flow, length,
  CASE WHEN flow IN ('prm', 'le1') THEN length / 1024.0 END AS size_kb
FROM arr
WHERE flow IS NULL OR flow NOT IN ('prm', 'le1')
   OR (flow = 'prm' AND length > 100)
   OR (flow = 'le1' AND (ends_with(name, '.json') OR ends_with(name, '.log')))"""
