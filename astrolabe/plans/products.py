"""Product, survey and file reports over a folder of tables.

Each function takes ``(spark, root)``. SQL constants state the same results
over the tables (DuckDB dialect) where that is straightforward.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolabe.operators import fields as FD
from astrolabe.operators import files as FL
from astrolabe.operators import products as PR
from astrolabe.operators import ranking as RK
from astrolabe.operators import survey as SV
from astrolabe.session import checkpoint_root, materialize
from astrolabe.sources.images import image_lines
from astrolabe.sources.tables import read_table

FIRST_DAY = "2031-05-01"


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return PR.product_catalog(read_table(spark, root, "product_files"))


def calendar_columns(spark: SparkSession, root: str) -> DataFrame:
    return PR.calendar_columns(product_catalog(spark, root))


def scan_product_headers(spark: SparkSession, root: str) -> DataFrame:
    return PR.scan_product_headers(read_table(spark, root, "product_files"))


def scan_fits_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Header units of whole FITS files. Files that are cut short or not FITS are listed in ``out_dir``."""
    units = materialize(PR.scan_fits_files(read_table(spark, root, "fits_files")))
    broken = F.when(F.size("units") == 0, "not FITS").when(F.exists("units", lambda u: ~u["complete"]), "cut short")
    units.select("path", broken.alias("reason")).where("reason IS NOT NULL").write.parquet(
        out_dir or f"{checkpoint_root(spark)}/broken_fits/{uuid.uuid4().hex}")
    return units.select("path", F.inline("units"))


def scan_images(spark: SparkSession, root: str) -> DataFrame:
    """Lines of all images in whole FITS files, as physical values."""
    return image_lines(read_table(spark, root, "fits_files"))


def scan_json_metadata(spark: SparkSession, root: str) -> DataFrame:
    return PR.scan_json_metadata(read_table(spark, root, "product_files"))


def classify_images(spark: SparkSession, root: str) -> DataFrame:
    return PR.classify_images(read_table(spark, root, "product_files"))


CLASSIFY_IMAGES_SQL = """WITH u AS (SELECT path, unnest(hdus) AS h FROM product_files WHERE hdus IS NOT NULL),
e AS (SELECT path, h.hdu AS hdu, h.dims[2] AS rows, h.dims[1] AS cols FROM u
      WHERE h.hdu >= 1 AND len(h.dims) = 2)
SELECT path, hdu, rows, cols,
  CASE WHEN rows = 2066 AND cols = 2119 THEN 'QPhys' WHEN rows = 2086 AND cols = 2119 THEN 'QPhys_'
       WHEN rows = 4132 AND cols = 4096 THEN 'CcdData' WHEN rows = 4136 AND cols = 4096 THEN 'CcdData_'
       WHEN rows = 4132 AND cols = 4238 THEN 'CcdPhys' WHEN rows = 4172 AND cols = 4238 THEN 'CcdPhys_'
       WHEN cols = 2048 THEN 'QData' ELSE 'Unknown' END AS geometry
FROM e"""


def scan_observations(spark: SparkSession, root: str) -> DataFrame:
    return SV.scan_observations(read_table(spark, root, "survey_plan"))


def flatten_observations(spark: SparkSession, root: str) -> DataFrame:
    return SV.flatten_observations(read_table(spark, root, "survey_plan"))


def observation_items(products: DataFrame, items: DataFrame) -> DataFrame:
    """The flattened survey records of the observations that products are named after."""
    named = products.select("product_id", F.col("obs_id").try_cast("long").alias("obs_id")).where("obs_id IS NOT NULL")
    return named.join(items, "obs_id").select("product_id", "obs_id", "item", "value")


def product_observation_items(spark: SparkSession, root: str) -> DataFrame:
    return observation_items(product_catalog(spark, root), flatten_observations(spark, root))


def checksum_audit(spark: SparkSession, root: str) -> DataFrame:
    return FL.checksum_audit(read_table(spark, root, "file_arrivals"), read_table(spark, root, "product_files"))


CHECKSUM_AUDIT_SQL = """WITH c AS (SELECT DISTINCT ON (path, modified) regexp_extract(path, '([^/]*)$', 1) AS name,
    path AS copy_path, modified, length, md5(content) AS md5, sha1(content) AS sha1
  FROM file_arrivals WHERE content IS NOT NULL),
p AS (SELECT regexp_extract(path, '([^/]*)$', 1) AS name, path AS product_path, size AS reg_size, md5 AS reg_md5
      FROM product_files)
SELECT coalesce(c.name, p.name) AS name, copy_path, modified, length, c.md5, sha1, product_path, reg_size, reg_md5,
  CASE WHEN c.md5 IS NOT NULL AND reg_md5 IS NOT NULL THEN lower(reg_md5) = c.md5 END AS md5_ok,
  CASE WHEN length IS NOT NULL AND reg_size IS NOT NULL THEN length = reg_size END AS size_ok
FROM c FULL OUTER JOIN p ON c.name = p.name"""


def select_sources(spark: SparkSession, root: str) -> DataFrame:
    return RK.select_sources(read_table(spark, root, "sky_sources"), 10.0)


SELECT_SOURCES_SQL = """SELECT source_id, ra, dec, flux_vis, flux_h,
  CAST(row_number() OVER (ORDER BY flux_h DESC NULLS LAST, source_id ASC) AS INTEGER) AS rank
FROM sky_sources WHERE star_flag = 0 AND flux_vis > 10"""


def new_files(spark: SparkSession, root: str) -> DataFrame:
    return FL.new_files(read_table(spark, root, "file_arrivals"), FIRST_DAY)


NEW_FILES_SQL = """SELECT CAST(min(modified) AS DATE) AS day, path FROM file_arrivals
WHERE NOT ends_with(path, '/') GROUP BY path HAVING CAST(min(modified) AS DATE) > DATE '2031-05-01'"""


def classify_files(spark: SparkSession, root: str) -> DataFrame:
    return FL.classify_files(read_table(spark, root, "file_arrivals"), read_table(spark, root, "import_rules"))


CLASSIFY_FILES_SQL = """WITH f AS (SELECT DISTINCT path FROM file_arrivals WHERE NOT ends_with(path, '/')),
n AS (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name FROM f),
m AS (SELECT n.path, n.name, r.rule, r.dir,
             row_number() OVER (PARTITION BY n.path ORDER BY r.priority) AS k
      FROM n LEFT JOIN import_rules r ON regexp_matches(n.name, r.pattern))
SELECT path, name, rule, dir, rule IS NOT NULL AS ok FROM m WHERE k = 1"""


# Product names restated in SQL: the same pattern and token rules.
PRODUCT_CATALOG_SQL = r"""WITH p AS (SELECT path AS product_id, regexp_extract(path, '([^/]*)$', 1) AS name FROM product_files),
m AS (SELECT product_id, name, regexp_extract(name, '\.([^.]*)$', 1) AS ext,
        regexp_extract(name, '^([A-Z]{3})_([A-Z0-9]{3})_([^_]+)_([0-9]+T[.0-9]+Z)_*([0-9]*\.*[0-9]*)', 1) AS mission,
        regexp_extract(name, '^([A-Z]{3})_([A-Z0-9]{3})_([^_]+)_([0-9]+T[.0-9]+Z)_*([0-9]*\.*[0-9]*)', 2) AS proc_func,
        regexp_extract(name, '^([A-Z]{3})_([A-Z0-9]{3})_([^_]+)_([0-9]+T[.0-9]+Z)_*([0-9]*\.*[0-9]*)', 3) AS instance,
        regexp_extract(name, '^([A-Z]{3})_([A-Z0-9]{3})_([^_]+)_([0-9]+T[.0-9]+Z)_*([0-9]*\.*[0-9]*)', 4) AS d,
        regexp_extract(name, '^([A-Z]{3})_([A-Z0-9]{3})_([^_]+)_([0-9]+T[.0-9]+Z)_*([0-9]*\.*[0-9]*)', 5) AS v
      FROM p),
t AS (SELECT *, string_split(instance, '-') AS tokens FROM m WHERE mission <> ''),
f AS (SELECT *,
        coalesce(list_filter(tokens, lambda x: length(x) > 1 AND x IN ('NIR', 'SIR', 'VIS'))[-1], proc_func) AS creator,
        list_filter(tokens, lambda x: length(x) <> 1 AND NOT regexp_matches(x, '^[0-9]+$')
                    AND x NOT IN ('NIR', 'SIR', 'VIS')
                    AND x NOT IN ('CAT', 'TRANS', 'STACK', 'MASK', 'MAP', 'PSF', 'SPE1D', 'MAP2DCOR', 'TIPS')) AS extra
      FROM t)
SELECT product_id, name,
  CASE WHEN upper(ext) IN ('FITS', 'JSON', 'LOG', 'CSV', 'HDF', 'DAT') THEN upper(ext) ELSE 'UNKNOWN' END AS format,
  mission, proc_func, instance, creator,
  CASE WHEN creator = proc_func THEN proc_func ELSE proc_func || '_' || creator END AS type,
  list_filter(tokens, lambda x: length(x) > 1 AND regexp_matches(x, '^[0-9]+$'))[-1] AS obs_id,
  CASE list_filter(tokens, lambda x: x IN ('W', 'D', 'C', '?'))[-1]
    WHEN 'W' THEN 'Wide' WHEN 'D' THEN 'Deep' WHEN 'C' THEN 'Calib' WHEN '?' THEN 'Unknown' END AS obs_mode,
  CAST(list_filter(tokens, lambda x: regexp_matches(x, '^[0-9]$'))[-1] AS INTEGER) AS exposure,
  list_filter(tokens, lambda x: length(x) = 1 AND strpos('UBVRIJHKLMNQGZY', x) > 0)[-1] AS spectral_band,
  list_filter(tokens, lambda x: x IN ('CAT', 'TRANS', 'STACK', 'MASK', 'MAP', 'PSF', 'SPE1D', 'MAP2DCOR', 'TIPS'))[-1]
    AS data_type,
  CASE WHEN len(extra) > 0 THEN array_to_string(extra, '-') END AS additional,
  CASE WHEN regexp_matches(v, '[0-9]') THEN v END AS version,
  CAST(try_strptime(d, ['%Y%m%dT%H%M%S.%fZ', '%Y%m%dT%H%M%SZ']) AS TIMESTAMPTZ) AS name_ts
FROM f"""

CALENDAR_COLUMNS_SQL = f"""WITH c AS ({PRODUCT_CATALOG_SQL})
SELECT product_id, name_ts, CAST(year(name_ts) AS INTEGER) AS year, CAST(month(name_ts) AS INTEGER) AS month,
  CAST(day(name_ts) AS INTEGER) AS day, CAST(dayofyear(name_ts) AS INTEGER) AS doy,
  (year(name_ts) % 4 = 0 AND year(name_ts) % 100 <> 0) OR year(name_ts) % 400 = 0 AS leap
FROM c WHERE name_ts IS NOT NULL"""

SCAN_JSON_METADATA_SQL = """WITH j AS (SELECT path, json_text, TRY_CAST(json_text AS JSON) AS doc FROM product_files
                                       WHERE json_text IS NOT NULL),
s AS (SELECT path, doc,
        CASE WHEN json_exists(doc, '$.METADATA') THEN 'METADATA' WHEN json_exists(doc, '$.Metadata') THEN 'Metadata'
             WHEN json_exists(doc, '$.metadata') THEN 'metadata' WHEN json_exists(doc, '$.HEADER') THEN 'HEADER'
             WHEN json_exists(doc, '$.Header') THEN 'Header' WHEN json_exists(doc, '$.header') THEN 'header' END AS section
      FROM j)
SELECT path, section, CAST(json_extract(doc, '$."' || section || '"') AS VARCHAR) AS meta FROM s"""

SCAN_PRODUCT_HEADERS_SQL = """WITH u AS (SELECT path, len(hdus) AS n, unnest(hdus) AS h FROM product_files WHERE hdus IS NOT NULL),
c AS (SELECT path, n, h.hdu AS hdu, h.dims AS dims,
        list_filter(h.cards, lambda c, i: c.key IS NOT NULL
          AND NOT list_contains(list_transform(h.cards[i + 1:], lambda d: d.key), c.key)) AS cards
      FROM u)
SELECT path, hdu, dims, map_from_entries(list_transform(cards, lambda c: {'k': c.key, 'v': c.value})) AS header,
       CAST(n AS INTEGER) AS n_hdus, CASE WHEN n > 1 THEN 1 ELSE 0 END AS data_hdu
FROM c"""


def survey_progress(spark: SparkSession, root: str) -> DataFrame:
    """Survey plan against archive: the products of every observation that is planned or named by a product.

    ``n_instrument`` counts products of the planned instrument. Products are counted by observation and
    creator before the join with the plan.
    """
    plan = SV.parse_observations(read_table(spark, root, "survey_plan")).select(
        "obs_id", F.lit(True).alias("planned"), F.trim("obs.Exposure.Instrument", F.lit(" \t\r\n")).alias("instrument"),
        F.trim("obs.Exposure.Duration", F.lit(" \t\r\n")).try_cast("double").alias("duration_s"))
    named = product_catalog(spark, root).select(
        F.col("obs_id").try_cast("long").alias("obs_id"), "creator", "name_ts").where("obs_id IS NOT NULL")
    counts = named.groupBy("obs_id", "creator").agg(
        F.count("*").alias("n"), F.min("name_ts").alias("first_ts"), F.max("name_ts").alias("last_ts"))
    return (counts.join(plan, "obs_id", "full")
            .groupBy("obs_id", F.coalesce("planned", F.lit(False)).alias("planned"), "instrument", "duration_s")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_products"),
                 F.coalesce(F.sum(F.when(F.col("creator") == F.col("instrument"), F.col("n"))), F.lit(0)).alias("n_instrument"),
                 F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")))


def pointing_sources(spark: SparkSession, root: str) -> DataFrame:
    """Catalogued sources within half a degree of every planned pointing: how many, how many stars, the brightest."""
    return FD.field_sources(FD.pointings(read_table(spark, root, "survey_plan")), read_table(spark, root, "sky_sources"))


POINTING_SOURCES_SQL = r"""WITH doc AS (
  SELECT obs_id, unnest(regexp_extract_all(xml, '(?s)<Pointing.*?</Pointing>')) AS p,
    generate_subscripts(regexp_extract_all(xml, '(?s)<Pointing.*?</Pointing>'), 1) AS pointing FROM survey_plan),
point AS (SELECT obs_id, pointing::INT AS pointing,
    try_cast(trim(regexp_extract(p, '<Ra[^>]*>([^<]*)<', 1), E' \t\r\n') AS DOUBLE) AS ra,
    try_cast(trim(regexp_extract(p, '<Dec[^>]*>([^<]*)<', 1), E' \t\r\n') AS DOUBLE) AS dec FROM doc),
near AS (SELECT obs_id, pointing, source_id, star_flag, CASE WHEN flux_vis >= 0 AND NOT isnan(flux_vis) THEN flux_vis END AS flux
  FROM point p JOIN sky_sources s ON s.dec BETWEEN p.dec - 0.51 AND p.dec + 0.51 AND s.dec BETWEEN -90 AND 90
  WHERE 2 * degrees(asin(least(1, sqrt(pow(sin(radians(s.dec - p.dec) / 2), 2)
    + cos(radians(s.dec)) * cos(radians(p.dec)) * pow(sin(radians(s.ra - p.ra) / 2), 2))))) <= 0.5),
found AS (SELECT obs_id, pointing, count(*) AS n, count(*) FILTER (star_flag = 1) AS stars,
    first(source_id ORDER BY flux DESC, source_id) FILTER (flux IS NOT NULL) AS id, max(flux) AS flux
  FROM near GROUP BY ALL)
SELECT obs_id, pointing, ra, dec, coalesce(n, 0) AS n_sources, coalesce(stars, 0) AS n_stars, id AS brightest_id,
  flux AS brightest_flux
FROM point LEFT JOIN found USING (obs_id, pointing) WHERE isfinite(ra) AND dec BETWEEN -90 AND 90"""
