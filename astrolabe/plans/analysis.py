"""Wide-frame analysis reports over a folder of tables.

Each function takes ``(spark, root)``; results of analysis runs are stored
under the session's shared checkpoint folder unless a store root is given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolabe.operators import analysis as A
from astrolabe.operators.jobs import AnalysisRun, ResultStore, join_results, run_analysis as _run
from astrolabe.plans.telemetry import CURRENT_SQL
from astrolabe.session import checkpoint_root
from astrolabe.sources.tables import read_table

ANGLES = ["AOC_SUNASP_A", "AOC_SUNASP_X", "AOC_SUNASP_Y", "AOC_SUNASP_Z"]
DAY_START, DAY_END = "2031-05-03 00:00:00", "2031-05-04 00:00:00"
SPAN_START, SPAN_END = "2031-05-01 00:00:00", "2031-05-15 00:00:00"


def _tables(spark, root):
    return read_table(spark, root, "tm_samples"), read_table(spark, root, "param_defs")


def _wide(spark, root, names, start, end, nan_as_null=False):
    s, c = _tables(spark, root)
    return A.pivot_wide(s, c, names, start, end, nan_as_null=nan_as_null)


def pivot_wide(spark: SparkSession, root: str) -> DataFrame:
    names = ANGLES + ["PLD_SHUT_STAT"]
    return _wide(spark, root, names, DAY_START, DAY_END)


PIVOT_WIDE_SQL = f"""WITH {CURRENT_SQL},
sel AS (SELECT c.ts, d.name, coalesce(c.v_double, CAST(c.v_long AS DOUBLE)) AS num, c.v_string AS txt
        FROM cur c JOIN param_defs d ON c.pid = d.pid AND d.sys_elem = 'TM'
        WHERE d.name IN ('AOC_SUNASP_A', 'AOC_SUNASP_X', 'AOC_SUNASP_Y', 'AOC_SUNASP_Z', 'PLD_SHUT_STAT')
          AND c.ts >= TIMESTAMPTZ '2031-05-03 00:00:00+00' AND c.ts < TIMESTAMPTZ '2031-05-04 00:00:00+00')
SELECT ts,
  sum(num) FILTER (WHERE name = 'AOC_SUNASP_A') AS AOC_SUNASP_A,
  sum(num) FILTER (WHERE name = 'AOC_SUNASP_X') AS AOC_SUNASP_X,
  sum(num) FILTER (WHERE name = 'AOC_SUNASP_Y') AS AOC_SUNASP_Y,
  sum(num) FILTER (WHERE name = 'AOC_SUNASP_Z') AS AOC_SUNASP_Z,
  max(txt) FILTER (WHERE name = 'PLD_SHUT_STAT') AS PLD_SHUT_STAT
FROM sel GROUP BY ts"""


def bucket_stats(spark: SparkSession, root: str) -> DataFrame:
    cols = ["AOC_SUNASP_A", "AOC_SUNASP_X"]
    wide = _wide(spark, root, cols, SPAN_START, SPAN_END, nan_as_null=True)
    return A.bucket_stats(wide, cols, "5m")


def _moment_sql(c: str) -> str:
    m2 = f"(avg(({c} - mu_{c}) ^ 2))"
    m3 = f"(avg(({c} - mu_{c}) ^ 3))"
    m4 = f"(avg(({c} - mu_{c}) ^ 4))"
    return (f"sum({c}) AS sum_{c}, min({c}) AS min_{c}, max({c}) AS max_{c}, count({c}) AS count_{c}, "
            f"avg({c}) AS mean_{c}, stddev_samp({c}) AS stddev_{c}, var_samp({c}) AS var_{c}, "
            f"CASE WHEN {m2} > 0 THEN {m3} / {m2} ^ 1.5 END AS skewness_{c}, "
            f"CASE WHEN {m2} > 0 THEN {m4} / {m2} ^ 2 - 3 END AS kurtosis_{c}")


BUCKET_STATS_SQL = f"""WITH {CURRENT_SQL},
sel AS (SELECT c.ts, d.name, CASE WHEN isnan(c.v_double) THEN NULL ELSE c.v_double END AS v
        FROM cur c JOIN param_defs d ON c.pid = d.pid AND d.sys_elem = 'TM'
        WHERE d.name IN ('AOC_SUNASP_A', 'AOC_SUNASP_X')
          AND c.ts >= TIMESTAMPTZ '2031-05-01 00:00:00+00' AND c.ts < TIMESTAMPTZ '2031-05-15 00:00:00+00'),
wide AS (SELECT ts, sum(v) FILTER (WHERE name = 'AOC_SUNASP_A') AS AOC_SUNASP_A,
                sum(v) FILTER (WHERE name = 'AOC_SUNASP_X') AS AOC_SUNASP_X FROM sel GROUP BY ts),
b AS (SELECT *, make_timestamptz(CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) * 300000000) AS interval_start
      FROM wide),
m AS (SELECT *, avg(AOC_SUNASP_A) OVER (PARTITION BY interval_start) AS mu_AOC_SUNASP_A,
             avg(AOC_SUNASP_X) OVER (PARTITION BY interval_start) AS mu_AOC_SUNASP_X FROM b)
SELECT interval_start, max(ts) AS max_ts, {_moment_sql('AOC_SUNASP_A')}, {_moment_sql('AOC_SUNASP_X')}
FROM m GROUP BY interval_start"""


def validity_stats(spark: SparkSession, root: str) -> DataFrame:
    return A.validity_stats(read_table(spark, root, "tm_samples"), "1h")


VALIDITY_STATS_SQL = f"""WITH {CURRENT_SQL},
v AS (SELECT pid, date_trunc('hour', ts) AS interval_start, validity,
             CASE WHEN validity = 0 THEN coalesce(CASE WHEN isnan(v_double) THEN NULL ELSE v_double END,
                                                  CAST(v_long AS DOUBLE)) END AS x
      FROM cur)
SELECT pid, interval_start, count(*) FILTER (WHERE validity = 0) AS valid_count,
       count(*) FILTER (WHERE validity <> 0) AS invalid_count, min(x) AS min_value, max(x) AS max_value,
       avg(x) AS avg_value, stddev_pop(x) AS std_value
FROM v GROUP BY pid, interval_start"""


def approx_bucket_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_bucket_quantiles(read_table(spark, root, "tm_samples"), "1h", accuracy=1000)


def fill_gaps(spark: SparkSession, root: str) -> DataFrame:
    cols = ["AOC_SUNASP_A", "THM_FPA_TEMP", "PWR_BUS_VOLT"]
    wide = _wide(spark, root, cols, "2031-05-03 00:00:00", "2031-05-05 00:00:00")
    return A.fill_gaps(wide, cols)


FILL_GAPS_SQL = f"""WITH {CURRENT_SQL},
sel AS (SELECT c.ts, d.name, coalesce(c.v_double, CAST(c.v_long AS DOUBLE)) AS v
        FROM cur c JOIN param_defs d ON c.pid = d.pid AND d.sys_elem = 'TM'
        WHERE d.name IN ('AOC_SUNASP_A', 'THM_FPA_TEMP', 'PWR_BUS_VOLT')
          AND c.ts >= TIMESTAMPTZ '2031-05-03 00:00:00+00' AND c.ts < TIMESTAMPTZ '2031-05-05 00:00:00+00'),
wide AS (SELECT ts, sum(v) FILTER (WHERE name = 'AOC_SUNASP_A') AS a, sum(v) FILTER (WHERE name = 'THM_FPA_TEMP') AS t,
                sum(v) FILTER (WHERE name = 'PWR_BUS_VOLT') AS p FROM sel GROUP BY ts)
SELECT ts,
  coalesce(last_value(a IGNORE NULLS) OVER w, first_value(a IGNORE NULLS) OVER a_all) AS AOC_SUNASP_A,
  coalesce(last_value(t IGNORE NULLS) OVER w, first_value(t IGNORE NULLS) OVER a_all) AS THM_FPA_TEMP,
  coalesce(last_value(p IGNORE NULLS) OVER w, first_value(p IGNORE NULLS) OVER a_all) AS PWR_BUS_VOLT
FROM wide
WINDOW w AS (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       a_all AS (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""


def derive_columns(spark: SparkSession, root: str) -> DataFrame:
    wide = _wide(spark, root, ["PWR_BUS_VOLT", "PWR_BUS_CURR"], "2031-05-02 00:00:00", "2031-05-03 00:00:00")
    entries = [
        A.Derived("power", lambda v, c: v * c / 1000, ["PWR_BUS_VOLT", "PWR_BUS_CURR"], float),
        A.Derived("power_int", lambda p: p, ["power"], int),
        A.Derived("level", lambda p: F.when(p > 5, "HIGH").otherwise("LOW"), ["power"], "text"),
        A.Derived("ghost", lambda g: g + 1, ["NO_SUCH_COLUMN"], float),
    ]
    return A.derive_columns(wide, entries)


def encode_states(spark: SparkSession, root: str) -> DataFrame:
    wide = _wide(spark, root, ["AOC_SUNASP_A", "AOC_SUNASP_X", "AOC_SUNASP_Y"], DAY_START, DAY_END)
    return A.encode_states(wide, "AOC_SUNASP_A", "AOC_SUNASP_X", "AOC_SUNASP_Y")


def illumination(spark: SparkSession, root: str) -> DataFrame:
    cols = ["AOC_SUNASP_X", "AOC_SUNASP_Y", "AOC_SUNASP_Z", "AOC_ECL_UMBRA", "AOC_ECL_PENUM"]
    wide = A.fill_gaps(_wide(spark, root, cols, DAY_START, DAY_END), cols)
    return A.illumination(wide, *cols)


def projection_functions(columns=ANGLES) -> list[A.Derived]:
    """Derived entries of panel projections: proj_c and proj_pi_c per angle column."""
    import math
    out = []
    for c in columns:
        out.append(A.Derived(f"proj_{c}", lambda a: F.greatest(F.lit(0.0), F.cos(F.radians(a))), [c], float))
        out.append(A.Derived(f"proj_pi_{c}", lambda a: F.greatest(F.lit(0.0), F.cos(F.radians(a) + math.pi)),
                             [c], float))
    return out


def sunlit_functions() -> list[A.Derived]:
    """Derived entries of the second chained run: sum of the projections and a sunlit flag."""
    proj = [f"proj_{c}" for c in ANGLES]
    return projection_functions() + [
        A.Derived("sum_proj", lambda *p: sum(p[1:], p[0]), proj, float),
        A.Derived("sunlit", lambda p: F.when(p > 0, 1).otherwise(0), ["proj_AOC_SUNASP_A"], int),
    ]


def _store(spark: SparkSession, store_root: str | None) -> ResultStore:
    root = store_root or f"{checkpoint_root(spark)}/analysis-results/{uuid.uuid4().hex}"
    return ResultStore(spark, root)


def _first_run(spark, root, store, run_id="run1"):
    s, c = _tables(spark, root)
    run = AnalysisRun(run_id, ANGLES, DAY_START, DAY_END, projection_functions(), "5m")
    return _run(spark, s, c, store, run)


def run_analysis(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return _first_run(spark, root, _store(spark, store_root))["udf"]


def job_results(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    store = _store(spark, store_root)
    _first_run(spark, root, store, "run1")
    return store.load("run1", "udf")


def join_results_report(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    store = _store(spark, store_root)
    _first_run(spark, root, store, "run1")
    search = _wide(spark, root, ["AOC_SUNASP_A", "THM_FPA_TEMP"], DAY_START, DAY_END)
    return join_results(search, [store.load("run1", "udf")])


def merge_results(spark: SparkSession, root: str) -> DataFrame:
    first = _wide(spark, root, ["AOC_SUNASP_A"], DAY_START, DAY_END)
    second = _wide(spark, root, ["AOC_SUNASP_X", "PWR_BUS_VOLT"], DAY_START, DAY_END)
    return join_results(first, [second], how="left")


def chained_analysis(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    store = _store(spark, store_root)
    _first_run(spark, root, store, "run1")
    s, c = _tables(spark, root)
    run2 = AnalysisRun("run2", ANGLES, DAY_START, DAY_END, sunlit_functions(), "5m")
    second = _run(spark, s, c, store, run2)["udf"].select("ts", "sum_proj", "sunlit")
    return join_results(store.load("run1", "udf"), [second], how="left")


# ---------------------------------------------------------------------------
# Further results stated in SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

def wide_sql(names, start: str, end: str, nan_as_null: bool = False) -> str:
    """SQL text of a CTE ``wide``: the pivot of current samples of TM parameters over ``[start, end)``."""
    v = ("coalesce(CASE WHEN isnan(c.v_double) THEN NULL ELSE c.v_double END, CAST(c.v_long AS DOUBLE))"
         if nan_as_null else "coalesce(c.v_double, CAST(c.v_long AS DOUBLE))")
    listed = ", ".join(f"'{n}'" for n in names)
    cols = ", ".join(f"sum(v) FILTER (WHERE name = '{n}') AS {n}" for n in names)
    return f"""{CURRENT_SQL},
sel AS (SELECT c.ts, d.name, {v} AS v FROM cur c JOIN param_defs d ON c.pid = d.pid AND d.sys_elem = 'TM'
        WHERE d.name IN ({listed}) AND c.ts >= TIMESTAMPTZ '{start}+00' AND c.ts < TIMESTAMPTZ '{end}+00'),
wide AS (SELECT ts, {cols} FROM sel GROUP BY ts)"""


def _proj_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL ELSE greatest(0.0, cos(radians({c}))) END AS proj_{c}, "
            f"CASE WHEN {c} IS NULL THEN NULL ELSE greatest(0.0, cos(radians({c}) + pi())) END AS proj_pi_{c}")


ENCODE_STATES_SQL = f"""WITH {wide_sql(['AOC_SUNASP_A', 'AOC_SUNASP_X', 'AOC_SUNASP_Y'], DAY_START, DAY_END)}
SELECT ts, AOC_SUNASP_A + 100 AS add100_a, AOC_SUNASP_A + AOC_SUNASP_X AS addcols_ax, sin(AOC_SUNASP_A) AS sin_a,
  CAST(CASE WHEN AOC_SUNASP_X >= 30 THEN 1 WHEN AOC_SUNASP_X < 30 AND AOC_SUNASP_Y >= 86 THEN 2
            WHEN AOC_SUNASP_X < 30 AND AOC_SUNASP_Y < 86 THEN 0 END AS INTEGER) AS state
FROM wide"""

MERGE_RESULTS_SQL = f"""WITH {wide_sql(['AOC_SUNASP_A', 'AOC_SUNASP_X', 'PWR_BUS_VOLT'], DAY_START, DAY_END)},
first AS (SELECT ts, AOC_SUNASP_A FROM wide WHERE AOC_SUNASP_A IS NOT NULL OR ts IN (
            SELECT ts FROM sel WHERE name = 'AOC_SUNASP_A')),
second AS (SELECT ts, AOC_SUNASP_X, PWR_BUS_VOLT FROM wide WHERE ts IN (
            SELECT ts FROM sel WHERE name IN ('AOC_SUNASP_X', 'PWR_BUS_VOLT')))
SELECT f.ts, f.AOC_SUNASP_A, s.AOC_SUNASP_X, s.PWR_BUS_VOLT FROM first f LEFT JOIN second s ON s.ts = f.ts"""

DERIVE_COLUMNS_SQL = f"""WITH {wide_sql(['PWR_BUS_VOLT', 'PWR_BUS_CURR'], '2031-05-02 00:00:00', '2031-05-03 00:00:00')},
p AS (SELECT ts, PWR_BUS_VOLT * PWR_BUS_CURR / 1000 AS power FROM wide)
SELECT ts, power, CASE WHEN isnan(power) THEN NULL ELSE CAST(trunc(power) AS INTEGER) END AS power_int,
  CASE WHEN power IS NULL THEN NULL WHEN power > 5 THEN 'HIGH' ELSE 'LOW' END AS level
FROM p"""

RUN_ANALYSIS_SQL = f"""WITH {wide_sql(ANGLES, DAY_START, DAY_END, nan_as_null=True)}
SELECT ts, {', '.join(_proj_sql(c) for c in ANGLES)} FROM wide"""

JOB_RESULTS_SQL = RUN_ANALYSIS_SQL

JOIN_RESULTS_SQL = f"""WITH {wide_sql(ANGLES + ['THM_FPA_TEMP'], DAY_START, DAY_END)},
search AS (SELECT ts, AOC_SUNASP_A, THM_FPA_TEMP FROM wide
           WHERE ts IN (SELECT ts FROM sel WHERE name IN ('AOC_SUNASP_A', 'THM_FPA_TEMP'))),
angles AS (SELECT ts, {', '.join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in ANGLES)} FROM wide
           WHERE ts IN (SELECT ts FROM sel WHERE name IN ({', '.join(f"'{c}'" for c in ANGLES)}))),
udf AS (SELECT ts, {', '.join(_proj_sql(c) for c in ANGLES)} FROM angles)
SELECT s.ts, s.AOC_SUNASP_A, s.THM_FPA_TEMP, {', '.join(f'u.proj_{c}, u.proj_pi_{c}' for c in ANGLES)}
FROM search s JOIN udf u ON u.ts = s.ts"""

CHAINED_ANALYSIS_SQL = f"""WITH {wide_sql(ANGLES, DAY_START, DAY_END, nan_as_null=True)},
udf AS (SELECT ts, {', '.join(_proj_sql(c) for c in ANGLES)} FROM wide)
SELECT *, proj_AOC_SUNASP_A + proj_AOC_SUNASP_X + proj_AOC_SUNASP_Y + proj_AOC_SUNASP_Z AS sum_proj,
  CAST(CASE WHEN proj_AOC_SUNASP_A IS NULL THEN NULL WHEN proj_AOC_SUNASP_A > 0 THEN 1 ELSE 0 END AS INTEGER) AS sunlit
FROM udf"""

_ILLUM_COLS = ["AOC_SUNASP_X", "AOC_SUNASP_Y", "AOC_SUNASP_Z", "AOC_ECL_UMBRA", "AOC_ECL_PENUM"]

ILLUMINATION_SQL = f"""WITH {wide_sql(_ILLUM_COLS, DAY_START, DAY_END)},
filled AS (SELECT ts, {', '.join(f"coalesce(last_value({c} IGNORE NULLS) OVER w, first_value({c} IGNORE NULLS) OVER a) AS {c}"
                                  for c in _ILLUM_COLS)}
           FROM wide WINDOW w AS (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                            a AS (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT ts,
  CASE WHEN AOC_SUNASP_X IS NULL THEN NULL ELSE greatest(0.0, cos(radians(AOC_SUNASP_X))) END AS front,
  CASE WHEN AOC_SUNASP_X IS NULL THEN NULL ELSE greatest(0.0, cos(radians(AOC_SUNASP_X) + pi())) END AS back,
  CASE WHEN AOC_SUNASP_Y IS NULL THEN NULL ELSE greatest(0.0, cos(radians(AOC_SUNASP_Y))) END AS "left",
  CASE WHEN AOC_SUNASP_Y IS NULL THEN NULL ELSE greatest(0.0, cos(radians(AOC_SUNASP_Y) + pi())) END AS "right",
  CASE WHEN AOC_SUNASP_Z IS NULL THEN NULL ELSE greatest(0.0, cos(radians(AOC_SUNASP_Z))) END AS up,
  CASE WHEN AOC_SUNASP_Z IS NULL THEN NULL ELSE greatest(0.0, cos(radians(AOC_SUNASP_Z) + pi())) END AS down,
  CASE WHEN AOC_ECL_UMBRA = 1 THEN 0.0 WHEN AOC_ECL_PENUM = 1 THEN 0.3 ELSE 1.0 END AS eclipse
FROM filled"""
