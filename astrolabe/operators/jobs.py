"""Analysis runs and their stored results.

A run searches parameters over a time range, pivots them to a wide frame,
computes bucket statistics of the searched columns and applies derived-column
functions. Each result is stored as Parquet under ``<root>/<run_id>/<kind>``
with kind ``search``, ``stat`` or ``udf``; storing a kind again appends.
Stored results of earlier runs can be joined to a new search on ``ts``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from astrolabe.operators.analysis import Derived, bucket_stats, derive_columns, pivot_wide

KINDS = ("search", "stat", "udf")


class ResultStore:
    """Results of analysis runs, by run id and kind."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @staticmethod
    def check_kind(kind: str) -> None:
        if kind not in KINDS:
            raise ValueError(f"unknown result kind {kind!r}; expected one of {KINDS}")

    def path(self, run_id: str, kind: str) -> str:
        self.check_kind(kind)
        return f"{self.root}/{run_id}/{kind}"

    def store(self, run_id: str, kind: str, df: DataFrame) -> str:
        p = self.path(run_id, kind)
        df.write.mode("append").parquet(p)
        return p

    def load(self, run_id: str, kind: str) -> DataFrame:
        return self.spark.read.parquet(self.path(run_id, kind))


def join_results(search: DataFrame, previous: Sequence[DataFrame], how: str = "inner") -> DataFrame:
    """Join earlier results to a search on ``ts``.

    Results without ``ts`` (bucket statistics) cannot take part, and a column
    name present on both sides is refused rather than silently renamed.
    """
    out = search
    for prev in previous:
        if "ts" not in prev.columns:
            raise ValueError("a result without ts (such as a stat result) cannot be joined on timestamp")
        clash = (set(out.columns) & set(prev.columns)) - {"ts"}
        if clash:
            raise ValueError(f"clashing column names: {sorted(clash)}")
        out = out.join(prev, "ts", how)
    return out


@dataclass
class AnalysisRun:
    """Definition of one analysis run."""
    run_id: str
    names: Sequence[str]
    start: object
    end: object
    functions: Sequence[Derived] = ()
    resolution: str | None = "5m"
    previous: dict[str, Sequence[str]] = field(default_factory=dict)
    persist_search: bool = True
    sys_elem: str = "TM"


def run_analysis(spark: SparkSession, samples: DataFrame, catalog: DataFrame, store: ResultStore,
                 run: AnalysisRun) -> dict[str, DataFrame]:
    """Execute one run: search, pivot, join earlier results, statistics, derived columns.

    Statistics cover the searched columns only, never this run's derived
    columns. The wide frame feeds several writes, so it is computed once and
    read back from the store. A run without parameters is refused.
    """
    if not run.names:
        raise ValueError("an analysis run needs at least one parameter")
    for kinds in run.previous.values():
        for k in kinds:
            ResultStore.check_kind(k)
    wide = pivot_wide(samples, catalog, run.names, run.start, run.end, run.sys_elem, nan_as_null=True)
    out: dict[str, DataFrame] = {}
    if run.persist_search:
        store.store(run.run_id, "search", wide)
        wide = store.load(run.run_id, "search")
    out["search"] = wide
    frame = join_results(wide, [store.load(rid, k) for rid, kinds in run.previous.items() for k in kinds])
    if run.resolution:
        store.store(run.run_id, "stat", bucket_stats(wide, list(run.names), run.resolution))
        out["stat"] = store.load(run.run_id, "stat")
    if run.functions:
        store.store(run.run_id, "udf", derive_columns(frame, run.functions))
        out["udf"] = store.load(run.run_id, "udf")
    return out
