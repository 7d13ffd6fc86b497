"""Telemetry selection and catalog reports over a folder of tables.

Each function takes ``(spark, root)``. The ``*_SQL`` constants state the same
results in plain SQL over the tables (DuckDB dialect); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolabe.operators import catalog as C
from astrolabe.operators import continuity
from astrolabe.operators import telemetry as T
from astrolabe.sources.tables import read_table

# Parameters and range of the named selection reports.
SELECTED_NAMES = ["THM_FPA_TEMP", "PWR_BUS_VOLT", "AOC_SUNASP_A", "NO_SUCH_PARAM"]
SELECTED_PAIRS = [("THM_FPA_TEMP", "SIM"), ("PWR_BUS_VOLT", "TM"), ("AOC_SUNASP_A", "SIM")]
SELECT_START, SELECT_END = "2031-05-03 06:00:00", "2031-05-04 18:00:00"
PID_RANGE = (1001, 2500)
PID_RANGE_START, PID_RANGE_END = "2031-05-02 00:00:00", "2031-05-02 12:00:00"
SPAN_START, SPAN_END = "2031-05-01 00:00:00", "2031-05-15 00:00:00"

CURRENT_SQL = """cur AS (
  SELECT * FROM tm_samples
  QUALIFY row_number() OVER (PARTITION BY pid, ts ORDER BY storage_ts DESC) = 1
)"""


def _tables(spark, root):
    return read_table(spark, root, "tm_samples"), read_table(spark, root, "param_defs")


def samples_by_name(spark: SparkSession, root: str) -> DataFrame:
    s, c = _tables(spark, root)
    return T.samples_by_name(s, c, SELECTED_NAMES, SELECT_START, SELECT_END)


SAMPLES_BY_NAME_SQL = f"""WITH {CURRENT_SQL}
SELECT c.pid, d.name, d.sys_elem, c.ts, c.validity, c.type, c.v_long, c.v_double, c.v_string
FROM cur c JOIN param_defs d ON c.pid = d.pid
WHERE d.name IN ('THM_FPA_TEMP', 'PWR_BUS_VOLT', 'AOC_SUNASP_A', 'NO_SUCH_PARAM')
  AND c.ts >= TIMESTAMPTZ '2031-05-03 06:00:00+00' AND c.ts < TIMESTAMPTZ '2031-05-04 18:00:00+00'"""


def samples_by_name_element(spark: SparkSession, root: str) -> DataFrame:
    s, c = _tables(spark, root)
    return T.samples_by_name_element(s, c, SELECTED_PAIRS, SELECT_START, SELECT_END)


SAMPLES_BY_NAME_ELEMENT_SQL = f"""WITH {CURRENT_SQL}
SELECT c.pid, d.name, d.sys_elem, c.ts, c.validity, c.type, c.v_long, c.v_double, c.v_string
FROM cur c JOIN param_defs d ON c.pid = d.pid
WHERE (d.name, d.sys_elem) IN (('THM_FPA_TEMP', 'SIM'), ('PWR_BUS_VOLT', 'TM'), ('AOC_SUNASP_A', 'SIM'))
  AND c.ts >= TIMESTAMPTZ '2031-05-03 06:00:00+00' AND c.ts < TIMESTAMPTZ '2031-05-04 18:00:00+00'"""


def samples_by_pid_range(spark: SparkSession, root: str) -> DataFrame:
    s, c = _tables(spark, root)
    return T.samples_by_pid_range(s, c, PID_RANGE[0], PID_RANGE[1], PID_RANGE_START, PID_RANGE_END)


SAMPLES_BY_PID_RANGE_SQL = f"""WITH {CURRENT_SQL}
SELECT c.pid, d.name, c.ts, c.validity, c.v_long, c.v_double, c.v_string
FROM cur c JOIN param_defs d ON c.pid = d.pid
WHERE c.pid BETWEEN 1001 AND 2500
  AND c.ts >= TIMESTAMPTZ '2031-05-02 00:00:00+00' AND c.ts < TIMESTAMPTZ '2031-05-02 12:00:00+00'"""


def label_samples(spark: SparkSession, root: str) -> DataFrame:
    s, c = _tables(spark, root)
    return T.label_samples(s, c)


LABEL_SAMPLES_SQL = """SELECT s.pid, s.ts, s.storage_ts, d.name, d.sys_elem, s.v_long, s.v_double, s.v_string
FROM tm_samples s LEFT JOIN param_defs d ON s.pid = d.pid"""


def ordered_series(spark: SparkSession, root: str) -> DataFrame:
    return T.ordered_series(read_table(spark, root, "tm_samples"))


ORDERED_SERIES_SQL = f"""WITH {CURRENT_SQL}
SELECT pid, ts, row_number() OVER (PARTITION BY pid ORDER BY ts) AS position, v_long, v_double, v_string
FROM cur"""


def load_catalog(spark: SparkSession, root: str) -> DataFrame:
    return C.load_catalog(read_table(spark, root, "param_defs"))


LOAD_CATALOG_SQL = "SELECT pid, name, sys_elem, description, unit, type, raw_type, active FROM param_defs"


def catalog_like(spark: SparkSession, root: str) -> DataFrame:
    return C.catalog_like(read_table(spark, root, "param_defs"), "AOC_SUN%", "TM")


CATALOG_LIKE_SQL = "SELECT pid, name, sys_elem FROM param_defs WHERE name LIKE 'AOC_SUN%' AND sys_elem = 'TM'"


def catalog_pid_range(spark: SparkSession, root: str) -> DataFrame:
    return C.catalog_pid_range(read_table(spark, root, "param_defs"), 1005, 2200, "SIM")


CATALOG_PID_RANGE_SQL = "SELECT pid, name, sys_elem FROM param_defs WHERE pid BETWEEN 1005 AND 2200 AND sys_elem = 'SIM'"


def catalog_with_types(spark: SparkSession, root: str) -> DataFrame:
    return C.catalog_with_types(read_table(spark, root, "param_defs"))


CATALOG_WITH_TYPES_SQL = """WITH names(code, nm) AS (VALUES (0, 'UNKNOWN'), (1, 'BIT'), (2, 'UTINYINT'), (3, 'STINYINT'),
  (4, 'USMALLINT'), (5, 'SSMALLINT'), (6, 'UMEDIUMINT'), (7, 'SMEDIUMINT'), (8, 'SINT'), (9, 'UINT'), (10, 'FLOAT'),
  (11, 'DOUBLE'), (12, 'STRING'), (13, 'DATETIME'), (14, 'JOB'), (15, 'LOG'))
SELECT CAST(row_number() OVER (ORDER BY d.pid) AS INTEGER) AS position, d.pid, d.name, d.sys_elem, d.description,
       d.unit, t.nm AS type_name, r.nm AS raw_type_name
FROM param_defs d LEFT JOIN names t ON d.type = t.code LEFT JOIN names r ON d.raw_type = r.code"""


def missing_parameters(spark: SparkSession, root: str) -> DataFrame:
    s, c = _tables(spark, root)
    names = read_table(spark, root, "enh_requests").select(F.explode("params").alias("name"))
    return C.missing_parameters(names, c, s, SPAN_START, SPAN_END)


MISSING_PARAMETERS_SQL = """WITH req AS (SELECT DISTINCT unnest(params) AS name FROM enh_requests),
known AS (SELECT r.name, d.pid FROM req r LEFT JOIN param_defs d ON d.name = r.name AND d.sys_elem = 'TM'),
has AS (SELECT DISTINCT pid FROM tm_samples
        WHERE ts >= TIMESTAMPTZ '2031-05-01 00:00:00+00' AND ts < TIMESTAMPTZ '2031-05-15 00:00:00+00')
SELECT name, CASE WHEN count(k.pid) = 0 THEN 'unknown' ELSE 'no_data' END AS reason
FROM known k LEFT JOIN has h ON k.pid = h.pid
GROUP BY name HAVING count(k.pid) = 0 OR count(h.pid) = 0"""


def sample_latency(spark: SparkSession, root: str) -> DataFrame:
    return T.sample_latency(read_table(spark, root, "tm_samples"))


def sample_corrections(spark: SparkSession, root: str) -> DataFrame:
    return T.sample_corrections(read_table(spark, root, "tm_samples"))


def telemetry_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Spans in which a parameter was silent far longer than usual."""
    return continuity.telemetry_gaps(read_table(spark, root, "tm_samples"), read_table(spark, root, "param_defs"))


TELEMETRY_GAPS_SQL = """WITH t AS (SELECT DISTINCT pid, ts FROM tm_samples),
i AS (SELECT pid, ts, lead(ts) OVER (PARTITION BY pid ORDER BY ts) AS later FROM t),
s AS (SELECT *, (epoch_us(later) - epoch_us(ts)) / 1e6 AS gap_s FROM i WHERE later IS NOT NULL),
u AS (SELECT pid, median(gap_s) AS usual_s FROM s GROUP BY pid HAVING count(*) > 1)
SELECT s.pid, d.name, d.sys_elem, s.ts AS gap_start, s.later AS gap_end, s.gap_s, u.usual_s
FROM s JOIN u USING (pid) LEFT JOIN (SELECT DISTINCT ON (pid) * FROM param_defs) d ON d.pid = s.pid
WHERE s.gap_s > 10 * u.usual_s"""


SAMPLE_CORRECTIONS_SQL = """WITH k AS (SELECT pid, ts, count(*) AS n,
    count(DISTINCT coalesce(CAST(v_long AS VARCHAR), '~') || '|' ||
                   coalesce(CASE WHEN isnan(v_double) THEN 'NaN' ELSE CAST(v_double AS VARCHAR) END, '~') || '|' ||
                   coalesce(v_string, '~')) AS vals
  FROM tm_samples GROUP BY pid, ts)
SELECT pid, CAST(ts AS DATE) AS day, count(*) AS keys, count(*) FILTER (WHERE n > 1) AS repeated_keys,
       count(*) FILTER (WHERE vals > 1) AS changed_keys
FROM k GROUP BY pid, CAST(ts AS DATE)"""


def telemetry_inventory(spark: SparkSession, root: str) -> DataFrame:
    """What the archive holds of every pid that is catalogued or has samples: number, days and time span.

    Repeated and corrected samples count once. Keys are counted by pid and day first, so a parameter
    with very many samples is spread over its days.
    """
    keys = read_table(spark, root, "tm_samples").select("pid", F.to_date("ts").alias("day"), "ts")
    days = keys.groupBy("pid", "day", "ts").agg(F.lit(1).alias("one")).groupBy("pid", "day").agg(
        F.count("*").alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    held = days.groupBy("pid").agg(F.sum("n").alias("n"), F.count("*").alias("days"), F.min("first_ts").alias("first_ts"),
                                   F.max("last_ts").alias("last_ts"))
    names = read_table(spark, root, "param_defs").select("pid", "name", "sys_elem", "description")
    return held.join(names, "pid", "full").select(
        "pid", "name", "sys_elem", "description", F.coalesce("n", F.lit(0)).alias("n_samples"),
        F.coalesce("days", F.lit(0)).alias("n_days"), "first_ts", "last_ts")


TELEMETRY_INVENTORY_SQL = """
SELECT pid, name, sys_elem, description, count(DISTINCT ts) AS n_samples,
       count(DISTINCT CAST(ts AS DATE)) AS n_days, min(ts) AS first_ts, max(ts) AS last_ts
FROM param_defs FULL JOIN (SELECT pid, ts FROM tm_samples) s USING (pid)
GROUP BY pid, name, sys_elem, description"""
