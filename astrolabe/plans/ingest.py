"""Import reports over a folder of tables.

Outputs that an import writes (samples, catalog, rejects, per-file status)
go under an output folder; by default a fresh folder inside the session's
shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolabe.functions.timefmt import render
from astrolabe.operators import ingest as I
from astrolabe.operators.telemetry import current_samples
from astrolabe.session import checkpoint_root
from astrolabe.sources.tables import read_table


def _out(spark: SparkSession, out_root: str | None, what: str) -> str:
    return out_root or f"{checkpoint_root(spark)}/{what}/{uuid.uuid4().hex}"


def ingest_samples(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = _out(spark, out_root, "ingest")
    res = I.ingest_samples(read_table(spark, root, "import_lines"), read_table(spark, root, "param_defs"))
    I.write_samples(res["samples"], f"{out}/samples")
    res["rejects"].write.mode("append").parquet(f"{out}/rejects")
    return I.read_samples(spark, f"{out}/samples")


def ingest_definitions(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = _out(spark, out_root, "definitions")
    res = I.ingest_definitions(read_table(spark, root, "import_lines"), read_table(spark, root, "param_defs"))
    res["rejects"].write.mode("append").parquet(f"{out}/rejects")
    res["catalog"].write.mode("overwrite").parquet(f"{out}/catalog")
    return spark.read.parquet(f"{out}/catalog")


def run_import(spark: SparkSession, root: str, out_root: str | None = None, folder: str | None = None,
               kind: str | None = None) -> dict[str, DataFrame]:
    """One import over all delivered files; writes samples, catalog, rejects, status and summary."""
    out = _out(spark, out_root, "import")
    lines = read_table(spark, root, "import_lines")
    catalog = read_table(spark, root, "param_defs")
    smp = I.ingest_samples(lines, catalog)
    dfs = I.ingest_definitions(lines, catalog)
    rules = [r.asDict() for r in read_table(spark, root, "import_rules").collect()]
    I.write_samples(smp["samples"], f"{out}/samples")
    dfs["catalog"].write.mode("overwrite").parquet(f"{out}/catalog")
    smp["rejects"].unionByName(dfs["rejects"]).write.mode("append").parquet(f"{out}/rejects")
    status = I.import_status(lines, rules, smp["counts"], dfs["counts"], folder, kind)
    status.write.mode("overwrite").parquet(f"{out}/status")
    status = spark.read.parquet(f"{out}/status")
    summary = I.import_summary(status)
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    return {"status": status, "summary": spark.read.parquet(f"{out}/summary")}


def import_files(spark: SparkSession, root: str) -> DataFrame:
    return run_import(spark, root)["status"]


def import_summary(spark: SparkSession, root: str) -> DataFrame:
    return run_import(spark, root)["summary"]


def calendar_to_epoch(spark: SparkSession, root: str) -> DataFrame:
    return I.calendar_to_epoch(read_table(spark, root, "import_lines"))


def render_times(spark: SparkSession, root: str) -> DataFrame:
    cat = read_table(spark, root, "param_defs").where(F.col("type") == 13).select("pid")
    pids = [r.pid for r in cat.collect()]
    s = read_table(spark, root, "tm_samples").where(F.col("pid").isin(pids))
    cur = current_samples(s, ("v_string",))
    r = render(F.col("ts"))
    return cur.select("pid", "ts", r["ts_text"].alias("ts_text"), r["iso"].alias("iso"), r["ydoy"].alias("ydoy"),
                      F.col("v_string").alias("value_text"))


RENDER_TIMES_SQL = """WITH cur AS (SELECT * FROM tm_samples
  QUALIFY row_number() OVER (PARTITION BY pid, ts ORDER BY storage_ts DESC) = 1)
SELECT c.pid, c.ts, strftime(c.ts, '%Y-%m-%d %H:%M:%S.%f') AS ts_text, strftime(c.ts, '%Y-%m-%dT%H:%M:%S.%fZ') AS iso,
       strftime(c.ts, '%Y.%j') AS ydoy, c.v_string AS value_text
FROM cur c WHERE c.pid IN (SELECT pid FROM param_defs WHERE type = 13)"""

CALENDAR_TO_EPOCH_SQL = r"""WITH heads AS (SELECT file_name, max(regexp_replace(line, '[ \t]', '', 'g')) AS h
                FROM import_lines WHERE line_no = 1 GROUP BY file_name),
b AS (SELECT l.file_name, l.line_no,
        regexp_replace(regexp_replace(string_split(l.line, ',')[2], '^[ \t]+', ''), '[ \t]+$', '') AS t
      FROM import_lines l JOIN heads h ON h.file_name = l.file_name
      WHERE h.h = 'Parameter,Time,Value' AND l.line_no > 1),
m AS (SELECT file_name, line_no, CAST(substr(t, 1, 4) AS INTEGER) AS year, CAST(substr(t, 6, 3) AS INTEGER) AS doy,
        CAST(substr(t, 10, 2) AS INTEGER) AS hh, CAST(substr(t, 13, 2) AS INTEGER) AS mi,
        CAST(substr(t, 16, 2) AS INTEGER) AS ss, CASE WHEN length(t) = 21 THEN CAST(substr(t, 19, 3) AS INTEGER) ELSE 0 END AS ms
      FROM b WHERE regexp_matches(t, '^[0-9]{4}-[0-9]{3}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?$')),
e AS (SELECT *, CASE WHEN doy >= 1 AND doy <= CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0
                                                   THEN 366 ELSE 365 END
                       AND hh <= 23 AND mi <= 59 AND ss <= 59
                  THEN ((date_diff('day', DATE '1970-01-01', make_date(year, 1, 1)) + doy - 1) * 86400
                        + hh * 3600 + mi * 60 + ss) * 1000 + ms END AS epoch_ms
      FROM m)
SELECT file_name, line_no, year, doy, epoch_ms, make_timestamptz(epoch_ms * 1000) AS ts FROM e"""

SAMPLE_LINES_SQL = r"""l AS (SELECT DISTINCT ON (file_name, line_no) * FROM import_lines),
heads AS (SELECT file_name, max(regexp_replace(line, '[ \t]', '', 'g')) AS h FROM l WHERE line_no = 1 GROUP BY file_name),
b AS (SELECT l.file_name, l.line_no, l.line FROM l JOIN heads h ON h.file_name = l.file_name
      WHERE h.h = 'Parameter,Time,Value' AND l.line_no > 1 AND length(regexp_replace(l.line, '^[ \t]+|[ \t]+$', '', 'g')) > 0),
p AS (SELECT file_name, line_no, len(string_split(line, ',')) AS nf, regexp_replace(string_split(line, ',')[1], '^[ \t]+|[ \t]+$', '', 'g') AS f1,
        regexp_replace(string_split(line, ',')[2], '^[ \t]+|[ \t]+$', '', 'g') AS f2, regexp_replace(string_split(line, ',')[3], '^[ \t]+|[ \t]+$', '', 'g') AS f3 FROM b),
c AS (SELECT p.*, d.pid, d.type FROM p
      LEFT JOIN (SELECT DISTINCT ON (name) name, pid, type FROM param_defs WHERE sys_elem = 'TM') d ON d.name = p.f1),
m AS (SELECT *, CASE WHEN regexp_matches(f2, '^[0-9]{4}-[0-9]{3}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?$') THEN 1 END AS shape
      FROM c),
e AS (SELECT *, CASE WHEN shape = 1 THEN CAST(substr(f2, 1, 4) AS INTEGER) END AS yy,
        CASE WHEN shape = 1 THEN CAST(substr(f2, 6, 3) AS INTEGER) END AS dd,
        CASE WHEN shape = 1 THEN CAST(substr(f2, 10, 2) AS INTEGER) END AS hh,
        CASE WHEN shape = 1 THEN CAST(substr(f2, 13, 2) AS INTEGER) END AS mi,
        CASE WHEN shape = 1 THEN CAST(substr(f2, 16, 2) AS INTEGER) END AS ss,
        CASE WHEN shape = 1 AND length(f2) = 21 THEN CAST(substr(f2, 19, 3) AS INTEGER) ELSE 0 END AS ms
      FROM m),
t AS (SELECT *, CASE WHEN dd >= 1 AND dd <= CASE WHEN (yy % 4 = 0 AND yy % 100 <> 0) OR yy % 400 = 0 THEN 366 ELSE 365 END
                       AND hh <= 23 AND mi <= 59 AND ss <= 59
                  THEN ((date_diff('day', DATE '1970-01-01', make_date(yy, 1, 1)) + dd - 1) * 86400
                        + hh * 3600 + mi * 60 + ss) * 1000 + ms END AS epoch_ms
      FROM e),
v AS (SELECT *,
        CASE WHEN type = 1 AND f3 IN ('0', '1') THEN CAST(f3 AS BIGINT)
             WHEN type BETWEEN 2 AND 9 AND regexp_matches(f3, '^[+-]?[0-9]+$') THEN TRY_CAST(f3 AS BIGINT) END AS v_long,
        CASE WHEN type IN (10, 11) AND regexp_matches(f3, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             THEN TRY_CAST(f3 AS DOUBLE) END AS v_double,
        CASE WHEN type NOT BETWEEN 1 AND 11 THEN f3 END AS v_string
      FROM t),
ok AS (SELECT * FROM v WHERE nf = 3 AND pid IS NOT NULL AND epoch_ms IS NOT NULL
         AND CASE WHEN type BETWEEN 1 AND 9 THEN v_long IS NOT NULL WHEN type IN (10, 11) THEN v_double IS NOT NULL
                  ELSE TRUE END)"""

INGEST_SAMPLES_SQL = f"""WITH {SAMPLE_LINES_SQL}
SELECT pid, make_timestamptz(epoch_ms * 1000) AS ts, type, v_long, v_double, v_string,
       CAST(make_timestamptz(epoch_ms * 1000) AS DATE) AS day, file_name AS source_file
FROM ok QUALIFY row_number() OVER (PARTITION BY pid, epoch_ms ORDER BY file_name DESC, line_no DESC) = 1"""

DEFINITION_LINES_SQL = r"""l AS (SELECT DISTINCT ON (file_name, line_no) * FROM import_lines),
heads AS (SELECT file_name, max(regexp_replace(line, '[ \t]', '', 'g')) AS h FROM l WHERE line_no = 1 GROUP BY file_name),
b AS (SELECT l.file_name, l.line_no, l.line FROM l JOIN heads h ON h.file_name = l.file_name
      WHERE h.h = 'Parameter,Type,Description,Unit,Active' AND l.line_no > 1
        AND length(regexp_replace(l.line, '^[ \t]+|[ \t]+$', '', 'g')) > 0),
p AS (SELECT file_name, line_no, len(string_split(line, ',')) AS nf,
        regexp_replace(string_split(line, ',')[1], '^[ \t]+|[ \t]+$', '', 'g') AS f1,
        regexp_replace(string_split(line, ',')[2], '^[ \t]+|[ \t]+$', '', 'g') AS f2,
        regexp_replace(string_split(line, ',')[3], '^[ \t]+|[ \t]+$', '', 'g') AS f3,
        regexp_replace(string_split(line, ',')[4], '^[ \t]+|[ \t]+$', '', 'g') AS f4,
        regexp_replace(string_split(line, ',')[5], '^[ \t]+|[ \t]+$', '', 'g') AS f5 FROM b),
codes(nm, code) AS (VALUES ('UNKNOWN', 0), ('BIT', 1), ('UTINYINT', 2), ('STINYINT', 3), ('USMALLINT', 4),
  ('SSMALLINT', 5), ('UMEDIUMINT', 6), ('SMEDIUMINT', 7), ('SINT', 8), ('UINT', 9), ('FLOAT', 10), ('DOUBLE', 11),
  ('STRING', 12), ('DATETIME', 13), ('JOB', 14), ('LOG', 15)),
ok AS (SELECT p.*, c.code FROM p JOIN codes c ON c.nm = upper(p.f2)
       WHERE p.nf = 5 AND length(p.f1) > 0 AND p.f5 IN ('0', '1'))"""

INGEST_DEFINITIONS_SQL = f"""WITH {DEFINITION_LINES_SQL},
latest AS (SELECT f1 AS name, code AS n_type, f3 AS n_desc, CASE WHEN length(f4) > 0 THEN f4 END AS n_unit,
             f5 = '1' AS n_active FROM ok
           QUALIFY row_number() OVER (PARTITION BY f1 ORDER BY file_name DESC, line_no DESC) = 1),
tm AS (SELECT * FROM param_defs WHERE sys_elem = 'TM'),
upd AS (SELECT t.pid, t.name, t.sys_elem,
          CASE WHEN n.n_type IS NOT NULL THEN n.n_desc ELSE t.description END AS description,
          CASE WHEN n.n_type IS NOT NULL THEN n.n_unit ELSE t.unit END AS unit,
          CASE WHEN n.n_type IS NOT NULL THEN n.n_type ELSE t.type END AS type, t.raw_type,
          CASE WHEN n.n_type IS NOT NULL THEN n.n_active ELSE t.active END AS active,
          CASE WHEN n.n_type IS NOT NULL AND NOT (t.type IS NOT DISTINCT FROM n.n_type
                 AND t.description IS NOT DISTINCT FROM n.n_desc AND t.unit IS NOT DISTINCT FROM n.n_unit
                 AND t.active IS NOT DISTINCT FROM n.n_active) THEN 'updated' ELSE 'unchanged' END AS change
        FROM tm t LEFT JOIN latest n ON n.name = t.name),
fresh AS (SELECT * FROM latest WHERE name NOT IN (SELECT name FROM tm))
SELECT * FROM upd
UNION ALL
SELECT pid, name, sys_elem, description, unit, type, raw_type, active, 'unchanged' FROM param_defs WHERE sys_elem IS DISTINCT FROM 'TM'
UNION ALL
SELECT (SELECT max(pid) FROM param_defs) + row_number() OVER (ORDER BY name), name, 'TM', n_desc, n_unit, n_type,
       n_type, n_active, 'new' FROM fresh"""

IMPORT_FILES_SQL = f"""WITH sc AS (WITH {SAMPLE_LINES_SQL}
    SELECT v.file_name, count(*) AS n_all, count(o.line_no) AS n_ok FROM v
    LEFT JOIN ok o ON o.file_name = v.file_name AND o.line_no = v.line_no GROUP BY v.file_name),
dc AS (WITH {DEFINITION_LINES_SQL}
    SELECT p.file_name, count(*) AS n_all, count(o.line_no) AS n_ok FROM p
    LEFT JOIN ok o ON o.file_name = p.file_name AND o.line_no = p.line_no GROUP BY p.file_name),
counts AS (SELECT * FROM sc UNION ALL SELECT * FROM dc),
files AS (SELECT DISTINCT file_name FROM import_lines),
cls AS (SELECT f.file_name, r.rule, r.dir, row_number() OVER (PARTITION BY f.file_name ORDER BY r.priority) AS k
        FROM files f LEFT JOIN import_rules r ON regexp_matches(f.file_name, r.pattern)),
j AS (SELECT c.file_name, c.rule, c.dir, coalesce(n.n_ok, 0) AS lines_ok, coalesce(n.n_all - n.n_ok, 0) AS lines_rejected
      FROM cls c LEFT JOIN counts n ON n.file_name = c.file_name WHERE c.k = 1)
SELECT file_name, rule, dir,
  CASE WHEN dir IS NULL THEN 'unclassified' WHEN lines_ok > 0 THEN 'imported' ELSE 'failed' END AS status,
  lines_ok, lines_rejected
FROM j"""

IMPORT_SUMMARY_SQL = f"""WITH s AS ({IMPORT_FILES_SQL})
SELECT count(*) FILTER (WHERE status = 'imported') AS imported, count(*) FILTER (WHERE status <> 'imported') AS failed,
       count(*) AS total FROM s"""
