"""Product enrichment reports over a folder of tables.

Every function takes ``(spark, root)``: ``root`` holds the tables
``product_files``, ``enh_requests``, ``param_defs`` and ``tm_samples``.
Products come from the archive listing (names that follow the convention),
their windows from the primary header's ``DATE_OBS`` and ``EXPTIME``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolabe.operators import continuity
from astrolabe.operators import enrich as E
from astrolabe.operators.products import exposure_span, product_catalog
from astrolabe.plans.products import PRODUCT_CATALOG_SQL
from astrolabe.sources.tables import read_table

KEY = list(E.WINDOW_KEY)


def resolved_windows(spark: SparkSession, root: str) -> DataFrame:
    """Windows of all products and requests, with the pid of each parameter (null if unknown)."""
    products = product_catalog(read_table(spark, root, "product_files"), keep=("hdus",))
    return E.product_windows(products, read_table(spark, root, "enh_requests"), read_table(spark, root, "param_defs"))


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tm_samples")


def _known(windows: DataFrame) -> DataFrame:
    """Windows of requests whose parameters are all catalogued."""
    return windows.where(F.col("n_unknown") == 0)


def _mode_windows(spark, root, modes) -> DataFrame:
    return _known(resolved_windows(spark, root)).where(F.col("mode").isin(*modes))


def _mode_samples(spark, root, modes) -> tuple[DataFrame, DataFrame]:
    w = _mode_windows(spark, root, modes)
    ws = E.window_samples(w, _samples(spark, root), carry=("mode", "arg"))
    return w, ws


def product_windows(spark: SparkSession, root: str) -> DataFrame:
    products = product_catalog(read_table(spark, root, "product_files"), keep=("hdus",))
    w = E.product_windows(products, read_table(spark, root, "enh_requests"))
    return w.select("product_id", "creator", "request", "ordinal", "mode", "arg", "slot", "param", "lo", "hi")


def window_samples(spark: SparkSession, root: str) -> DataFrame:
    ws = E.window_samples(resolved_windows(spark, root), _samples(spark, root), bin_seconds=600,
                          tasks=int(spark.conf.get("spark.sql.shuffle.partitions")))
    return ws.select("product_id", "request", "slot", "param", "pid", "ts", "value", "text", "validity")


def _single(spark, root, modes):
    return E.single_stats(_mode_windows(spark, root, modes), _samples(spark, root))


def window_summary(spark: SparkSession, root: str) -> DataFrame:
    s = _single(spark, root, ["summary"])
    return s.select(*KEY, F.col("n").alias("cnt"), "sum", "avg", "std", "var", "min", "max", "median")


def window_count_sum(spark: SparkSession, root: str) -> DataFrame:
    s = _single(spark, root, ["count", "sum"])
    value = F.when(F.col("mode") == "count", F.col("n").cast("double")).otherwise(F.col("sum"))
    return s.select(*KEY, "mode", value.alias("value"))


def window_avg(spark: SparkSession, root: str) -> DataFrame:
    return _single(spark, root, ["avg"]).select(*KEY, F.col("avg").alias("value"))


def window_spread(spark: SparkSession, root: str) -> DataFrame:
    s = _single(spark, root, ["stdev", "var"])
    return s.select(*KEY, "mode", F.when(F.col("mode") == "stdev", F.col("std")).otherwise(F.col("var")).alias("value"))


def window_extremes(spark: SparkSession, root: str) -> DataFrame:
    s = _single(spark, root, ["min", "max"])
    return s.select(*KEY, "mode", F.when(F.col("mode") == "min", F.col("min")).otherwise(F.col("max")).alias("value"))


def window_median(spark: SparkSession, root: str) -> DataFrame:
    return _single(spark, root, ["median"]).select(*KEY, F.col("median").alias("value"))


def window_first_last(spark: SparkSession, root: str) -> DataFrame:
    s = _single(spark, root, ["first", "last", "first_last"])
    first = F.struct(F.lit("first").alias("item"), F.col("first").alias("value"))
    last = F.struct(F.lit("last").alias("item"), F.col("last").alias("value"))
    items = (F.when(F.col("mode") == "first", F.array(first)).when(F.col("mode") == "last", F.array(last))
             .otherwise(F.array(first, last)))
    return s.select(*KEY, F.inline(items))


def window_percentile(spark: SparkSession, root: str) -> DataFrame:
    return _single(spark, root, ["percentile"]).select(*KEY, F.col("arg").alias("p"), F.col("pct").alias("value"))


def window_trend(spark: SparkSession, root: str) -> DataFrame:
    s = _single(spark, root, ["linear"])
    return s.select(*KEY, F.col("n").cast("long").alias("n"), "slope", "intercept", "r2")


def align_series(spark: SparkSession, root: str) -> DataFrame:
    w = _known(resolved_windows(spark, root)).where(F.col("n_params") == 2)
    ws = E.window_samples(w, _samples(spark, root))
    return E.aligned_pairs(ws).select(*KEY, F.col("position").cast("long").alias("position"),
                                      "x_ts", "x", "y_ts", "y")


def _pairs(spark, root, mode):
    return E.pair_results(_mode_windows(spark, root, [mode]), _samples(spark, root))[0]


def pair_regression(spark: SparkSession, root: str) -> DataFrame:
    ps = _pairs(spark, root, "linear")
    return ps.select(*KEY, "slope", "intercept", "r2", E.regression_status(ps).alias("status"))


def pair_distance(spark: SparkSession, root: str) -> DataFrame:
    return _pairs(spark, root, "dist").select(*KEY, F.col("dist").alias("value"), "status")


def pair_abs_distance(spark: SparkSession, root: str) -> DataFrame:
    return _pairs(spark, root, "absdist").select(*KEY, F.col("absdist").alias("value"), "status")


def pair_sum_product(spark: SparkSession, root: str) -> DataFrame:
    return _pairs(spark, root, "sumprod").select(*KEY, F.col("sumprod").alias("value"), "status")


def pair_cross_correlation(spark: SparkSession, root: str) -> DataFrame:
    return E.pair_results(_mode_windows(spark, root, ["corr"]), _samples(spark, root))[1].select(*KEY, "lag", "value", "status")


def change_points(spark: SparkSession, root: str) -> DataFrame:
    w, ws = _mode_samples(spark, root, ["compressed"])
    return E.change_points(ws)


def custom_aggregate(spark: SparkSession, root: str, function: str = "net_change") -> DataFrame:
    w, owners = E.shared_windows(resolved_windows(spark, root))
    ws = E.window_samples(w, _samples(spark, root))
    values = E.custom_aggregate(w, ws, function).withColumnRenamed("product_id", "_by")
    return values.join(owners, ["_by", "request"]).select(*KEY, "value")


def enrich_products(spark: SparkSession, root: str) -> DataFrame:
    return E.enrich(resolved_windows(spark, root), _samples(spark, root)).select(*E.RESULT_SCHEMA)


def header_cards(spark: SparkSession, root: str) -> DataFrame:
    from astrolabe.operators.cards import header_cards as cards
    return cards(enrich_products(spark, root))


def annotate_products(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Annotated copies of every FITS product under ``out_dir`` (default: under the checkpoint folder)."""
    import uuid

    from astrolabe.operators.annotate import annotate_products as annotate
    from astrolabe.plans.products import product_observation_items
    from astrolabe.session import checkpoint_root
    out = out_dir or f"{checkpoint_root(spark)}/annotated/{uuid.uuid4().hex}"
    products = product_catalog(read_table(spark, root, "product_files"), keep=("hdus",))
    return annotate(products, header_cards(spark, root), product_observation_items(spark, root), out)


def enhance_fits_files(spark: SparkSession, root: str, requests: DataFrame | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Enhanced copies of whole FITS products, described by the header units read back from them.

    ``requests`` replaces the folder's request table; its column ``function`` names the functions of mode ``custom``.
    Copies go to ``files`` under ``out_dir`` (default: under the checkpoint folder), and the paths of products that
    cannot be enhanced, because they are not FITS or cut short, to the table ``not_enhanced``.
    """
    import uuid

    from astrolabe.operators.annotate import enhance_files
    from astrolabe.operators.cards import header_cards as cards
    from astrolabe.operators.products import scan_fits_files
    from astrolabe.plans.products import flatten_observations, observation_items
    from astrolabe.session import checkpoint_root, materialize
    out = out_dir or f"{checkpoint_root(spark)}/enhanced/{uuid.uuid4().hex}"
    files = read_table(spark, root, "fits_files")
    primary = F.expr("array(struct(0 AS hdu, map_entries(units[0].header) AS cards))")
    headers = scan_fits_files(files).where("size(units) > 0").select("path", primary.alias("hdus"))
    products = materialize(product_catalog(headers, keep=("hdus",)))
    windows = E.product_windows(products, requests if requests is not None else read_table(spark, root, "enh_requests"),
                                read_table(spark, root, "param_defs"))
    found = enhance_files(product_catalog(files, keep=("content",)), cards(E.enrich(windows, _samples(spark, root))),
                          observation_items(products, flatten_observations(spark, root)), f"{out}/files")
    found.where("units IS NULL").select("product_id").write.parquet(f"{out}/not_enhanced")
    return found.select(F.col("product_id").alias("path"), F.inline("units")).select(
        "path", "hdu", "data_md5", "n_added", "n_items", F.col("header")["HMS27VAL"].try_cast("double").alias("temp_change"))


def observation_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Every requested parameter over the merged exposures of each observation, also where it has no samples."""
    from astrolabe.operators.conditions import observation_conditions as conditions
    products = product_catalog(read_table(spark, root, "product_files"), keep=("hdus",))
    named = read_table(spark, root, "enh_requests").select(F.explode("params").alias("param")).distinct()
    known = read_table(spark, root, "param_defs").where("sys_elem = 'TM'").groupBy(F.col("name").alias("param")).agg(
        F.min("pid").alias("pid"))
    return conditions(products, named.join(known, "param"), _samples(spark, root))


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect) over the raw tables.
# ---------------------------------------------------------------------------

WINDOWS_SQL = r"""prod AS (
  SELECT path AS product_id, regexp_extract(path, '([^/]*)$', 1) AS name, hdus FROM product_files),
named AS (
  SELECT product_id, hdus,
    regexp_extract(name, '^([A-Z]{3})_([A-Z0-9]{3})_([^_]+)_([0-9]+T[.0-9]+Z)_*([0-9]*\.*[0-9]*)', 1) AS mission,
    regexp_extract(name, '^([A-Z]{3})_([A-Z0-9]{3})_([^_]+)_([0-9]+T[.0-9]+Z)_*([0-9]*\.*[0-9]*)', 2) AS proc_func,
    string_split(regexp_extract(name, '^([A-Z]{3})_([A-Z0-9]{3})_([^_]+)_([0-9]+T[.0-9]+Z)_*([0-9]*\.*[0-9]*)', 3),
                 '-') AS tokens
  FROM prod),
hdr AS (
  SELECT product_id,
    coalesce(list_filter(tokens, lambda t: length(t) > 1 AND t IN ('NIR', 'SIR', 'VIS'))[-1], proc_func) AS creator,
    list_filter(hdus, lambda h: h.hdu = 0)[1].cards AS cards
  FROM named WHERE mission <> ''),
span AS (
  SELECT product_id, creator,
    epoch_us(try_strptime(trim(list_filter(cards, lambda c: c.key = 'DATE_OBS')[-1].value),
                          ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S'])) AS start_us,
    TRY_CAST(trim(list_filter(cards, lambda c: c.key = 'EXPTIME')[-1].value) AS DOUBLE) AS secs
  FROM hdr),
obs AS (
  SELECT product_id, creator, start_us, start_us + CAST(round(secs * 1000000) AS BIGINT) AS end_us FROM span
  WHERE start_us IS NOT NULL AND secs IS NOT NULL AND NOT isnan(secs) AND abs(secs) < 1e12),
req AS (SELECT DISTINCT ON (creator, request) * FROM enh_requests),
slots AS (SELECT *, unnest(generate_series(1, len(params))) AS slot, len(params) AS n_params FROM req),
win AS (
  SELECT o.product_id, o.creator, s.request, s.ordinal, s.mode, s.arg, CAST(s.slot AS INTEGER) AS slot,
    s.params[s.slot] AS param, s.n_params,
    CASE s.span_type WHEN 'observation' THEN o.start_us WHEN 'modified' THEN o.start_us + s.begin_s * 1000000
                     WHEN 'user' THEN s.begin_s * 1000000 END AS lo_us,
    CASE s.span_type WHEN 'observation' THEN o.end_us WHEN 'modified' THEN o.end_us + s.end_s * 1000000
                     WHEN 'user' THEN s.end_s * 1000000 END AS hi_us
  FROM obs o JOIN slots s ON s.creator = o.creator),
rwin AS (
  SELECT w.*, d.pid, count(d.pid) OVER (PARTITION BY w.product_id, w.request) AS n_known
  FROM win w LEFT JOIN (SELECT DISTINCT ON (name) name, pid FROM param_defs WHERE sys_elem = 'TM') d
    ON d.name = w.param),
cur AS (SELECT * FROM tm_samples QUALIFY row_number() OVER (PARTITION BY pid, ts ORDER BY storage_ts DESC) = 1),
ws AS (
  SELECT w.product_id, w.request, w.slot, w.param, w.pid, c.ts, w.mode, w.arg, w.lo_us,
    coalesce(CASE WHEN isnan(c.v_double) THEN NULL ELSE c.v_double END, CAST(c.v_long AS DOUBLE)) AS value,
    c.v_string AS text, c.validity
  FROM rwin w JOIN cur c ON c.pid = w.pid AND epoch_us(c.ts) >= w.lo_us AND epoch_us(c.ts) < w.hi_us),
single AS (
  SELECT w.product_id, w.request, w.ordinal, w.mode, w.arg, count(s.value) AS n, sum(s.value) AS s_sum, avg(s.value) AS s_avg,
    stddev_pop(s.value) AS s_std, var_pop(s.value) AS s_var, min(s.value) AS s_min, max(s.value) AS s_max,
    quantile_cont(s.value, 0.5) AS s_median, arg_min(s.value, s.ts) FILTER (WHERE s.value IS NOT NULL) AS s_first,
    arg_max(s.value, s.ts) FILTER (WHERE s.value IS NOT NULL) AS s_last,
    list_sort(list(s.value) FILTER (WHERE s.value IS NOT NULL)) AS s_sorted,
    regr_slope(s.value, (epoch_us(s.ts) - w.lo_us) / 1e6) AS s_slope,
    regr_intercept(s.value, (epoch_us(s.ts) - w.lo_us) / 1e6) AS s_intercept,
    regr_r2(s.value, (epoch_us(s.ts) - w.lo_us) / 1e6) AS s_r2
  FROM rwin w LEFT JOIN ws s ON s.product_id = w.product_id AND s.request = w.request AND s.slot = w.slot
  WHERE w.n_params = 1 AND w.n_known = 1
  GROUP BY w.product_id, w.request, w.ordinal, w.mode, w.arg)"""

PRODUCT_WINDOWS_SQL = f"""WITH {WINDOWS_SQL}
SELECT product_id, creator, request, ordinal, mode, arg, slot, param, make_timestamptz(lo_us) AS lo,
       make_timestamptz(hi_us) AS hi FROM win"""

OBSERVATION_CONDITIONS_SQL = f"""WITH {WINDOWS_SQL}, cat AS ({PRODUCT_CATALOG_SQL}),
exposure AS (SELECT DISTINCT try_cast(cat.obs_id AS BIGINT) AS obs_id, start_us AS lo, end_us AS hi
  FROM obs JOIN cat USING (product_id) WHERE start_us < end_us AND try_cast(cat.obs_id AS BIGINT) IS NOT NULL),
stop AS (SELECT *, max(hi) OVER (PARTITION BY obs_id ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM exposure),
exposed AS (SELECT obs_id, sum(greatest(0, hi - greatest(lo, coalesce(reach, lo)))) / 1e6 AS exposed_s FROM stop GROUP BY 1),
wanted AS (SELECT name AS param, min(pid) AS pid FROM param_defs WHERE sys_elem = 'TM'
    AND name IN (SELECT unnest(params) FROM enh_requests) GROUP BY 1),
sample AS (SELECT pid, ts, epoch_us(ts) AS us, coalesce(CASE WHEN isnan(v_double) THEN NULL ELSE v_double END,
    CAST(v_long AS DOUBLE)) AS value FROM cur WHERE pid IN (SELECT pid FROM wanted)),
hit AS (SELECT DISTINCT e.obs_id, s.pid, s.ts, s.value FROM exposure e JOIN sample s ON s.us >= e.lo AND s.us < e.hi
  WHERE s.value IS NOT NULL)
SELECT e.obs_id, w.param, any_value(exposed_s) AS exposed_s, count(h.value) AS n, avg(h.value) AS avg, min(h.value) AS min,
  max(h.value) AS max, min(h.ts) AS first_ts, max(h.ts) AS last_ts
FROM exposed e CROSS JOIN wanted w LEFT JOIN hit h ON h.obs_id = e.obs_id AND h.pid = w.pid GROUP BY e.obs_id, w.param"""

WINDOW_SAMPLES_SQL = f"""WITH {WINDOWS_SQL}
SELECT product_id, request, slot, param, pid, ts, value, text, validity FROM ws"""

WINDOW_SUMMARY_SQL = f"""WITH {WINDOWS_SQL}
SELECT product_id, request, n AS cnt, s_sum AS sum, s_avg AS avg, s_std AS std, s_var AS var, s_min AS min,
       s_max AS max, s_median AS median FROM single WHERE mode = 'summary'"""

WINDOW_COUNT_SUM_SQL = f"""WITH {WINDOWS_SQL}
SELECT product_id, request, mode, CASE WHEN mode = 'count' THEN CAST(n AS DOUBLE) ELSE s_sum END AS value
FROM single WHERE mode IN ('count', 'sum')"""

WINDOW_AVG_SQL = f"""WITH {WINDOWS_SQL}
SELECT product_id, request, s_avg AS value FROM single WHERE mode = 'avg'"""

WINDOW_SPREAD_SQL = f"""WITH {WINDOWS_SQL}
SELECT product_id, request, mode, CASE WHEN mode = 'stdev' THEN s_std ELSE s_var END AS value
FROM single WHERE mode IN ('stdev', 'var')"""

WINDOW_EXTREMES_SQL = f"""WITH {WINDOWS_SQL}
SELECT product_id, request, mode, CASE WHEN mode = 'min' THEN s_min ELSE s_max END AS value
FROM single WHERE mode IN ('min', 'max')"""

WINDOW_MEDIAN_SQL = f"""WITH {WINDOWS_SQL}
SELECT product_id, request, s_median AS value FROM single WHERE mode = 'median'"""

WINDOW_PERCENTILE_SQL = f"""WITH {WINDOWS_SQL},
p AS (SELECT product_id, request, arg, s_sorted, arg / 100.0 * (n - 1) AS r, n FROM single WHERE mode = 'percentile')
SELECT product_id, request, arg AS p,
  CASE WHEN n > 0 THEN s_sorted[CAST(floor(r) AS BIGINT) + 1]
       + (r - floor(r)) * (s_sorted[CAST(ceil(r) AS BIGINT) + 1] - s_sorted[CAST(floor(r) AS BIGINT) + 1]) END AS value
FROM p"""

WINDOW_FIRST_LAST_SQL = f"""WITH {WINDOWS_SQL},
items AS (SELECT product_id, request, 'first' AS item, s_first AS value FROM single WHERE mode IN ('first', 'first_last')
          UNION ALL
          SELECT product_id, request, 'last', s_last FROM single WHERE mode IN ('last', 'first_last'))
SELECT * FROM items"""

WINDOW_TREND_SQL = f"""WITH {WINDOWS_SQL}
SELECT product_id, request, n, CASE WHEN n >= 2 THEN s_slope END AS slope,
       CASE WHEN n >= 2 THEN s_intercept END AS intercept,
       CASE WHEN n >= 2 AND s_var > 0 THEN s_r2 END AS r2
FROM single WHERE mode = 'linear'"""

_PAIRS_SQL = """num AS (
  SELECT product_id, request, slot, ts, value, row_number() OVER (PARTITION BY product_id, request, slot ORDER BY ts)
    AS position FROM ws WHERE value IS NOT NULL),
pairs AS (
  SELECT coalesce(x.product_id, y.product_id) AS product_id, coalesce(x.request, y.request) AS request,
    coalesce(x.position, y.position) AS position, x.ts AS x_ts, x.value AS x, y.ts AS y_ts, y.value AS y
  FROM (SELECT * FROM num WHERE slot = 1) x FULL OUTER JOIN (SELECT * FROM num WHERE slot = 2) y
    ON x.product_id = y.product_id AND x.request = y.request AND x.position = y.position),
base AS (SELECT DISTINCT product_id, request, ordinal, mode FROM rwin WHERE n_params = 2 AND n_known = 2),
agg AS (SELECT b.product_id, b.request, b.mode, count(p.x) AS nx, count(p.y) AS ny, sum(p.x * p.y) AS sp,
          sqrt(sum((p.x - p.y) * (p.x - p.y))) AS dist, sum(abs(p.x - p.y)) AS absd
        FROM base b LEFT JOIN pairs p ON p.product_id = b.product_id AND p.request = b.request
        GROUP BY b.product_id, b.request, b.mode),
st AS (SELECT *, CASE WHEN nx <> ny THEN 'length_mismatch' WHEN nx = 0 THEN 'no_data' ELSE 'ok' END AS status
       FROM agg)"""

ALIGN_SERIES_SQL = f"""WITH {WINDOWS_SQL}, {_PAIRS_SQL}
SELECT p.product_id, p.request, p.position, p.x_ts, p.x, p.y_ts, p.y FROM pairs p
JOIN base b ON b.product_id = p.product_id AND b.request = p.request"""

PAIR_DISTANCE_SQL = f"""WITH {WINDOWS_SQL}, {_PAIRS_SQL}
SELECT product_id, request, CASE WHEN status = 'ok' THEN dist END AS value, status FROM st WHERE mode = 'dist'"""

PAIR_ABS_DISTANCE_SQL = f"""WITH {WINDOWS_SQL}, {_PAIRS_SQL}
SELECT product_id, request, CASE WHEN status = 'ok' THEN absd END AS value, status FROM st WHERE mode = 'absdist'"""

PAIR_SUM_PRODUCT_SQL = f"""WITH {WINDOWS_SQL}, {_PAIRS_SQL}
SELECT product_id, request, CASE WHEN status = 'ok' THEN sp END AS value, status FROM st WHERE mode = 'sumprod'"""

CHANGE_POINTS_SQL = f"""WITH {WINDOWS_SQL},
o AS (SELECT product_id, request, ts, value, text,
        row_number() OVER (PARTITION BY product_id, request, slot ORDER BY ts) AS k,
        lag(value) OVER (PARTITION BY product_id, request, slot ORDER BY ts) AS pv,
        lag(text) OVER (PARTITION BY product_id, request, slot ORDER BY ts) AS pt
      FROM ws WHERE mode = 'compressed')
SELECT product_id, request, ts, value, text FROM o
WHERE k = 1 OR value IS DISTINCT FROM pv OR text IS DISTINCT FROM pt"""

PAIR_REGRESSION_SQL = f"""WITH {WINDOWS_SQL}, {_PAIRS_SQL},
fit AS (SELECT b.product_id, b.request, count(p.x) AS nx, count(p.y) AS ny, regr_slope(p.y, p.x) AS slope,
          regr_intercept(p.y, p.x) AS intercept, regr_r2(p.y, p.x) AS r2, var_pop(p.x) AS vx, var_pop(p.y) AS vy
        FROM base b LEFT JOIN pairs p ON p.product_id = b.product_id AND p.request = b.request
        WHERE b.mode = 'linear' GROUP BY b.product_id, b.request),
st2 AS (SELECT *, CASE WHEN nx <> ny THEN 'length_mismatch' WHEN nx < 2 THEN 'no_data' ELSE 'ok' END AS status
        FROM fit)
SELECT product_id, request, CASE WHEN status = 'ok' AND vx > 0 THEN slope END AS slope,
       CASE WHEN status = 'ok' AND vx > 0 THEN intercept END AS intercept,
       CASE WHEN status = 'ok' AND vx > 0 AND vy > 0 THEN r2 END AS r2, status
FROM st2"""

PAIR_CROSS_CORRELATION_SQL = f"""WITH {WINDOWS_SQL}, {_PAIRS_SQL},
cnt AS (SELECT b.product_id, b.request, count(nm.value) FILTER (WHERE nm.slot = 1) AS n,
          count(nm.value) FILTER (WHERE nm.slot = 2) AS m
        FROM base b LEFT JOIN num nm ON nm.product_id = b.product_id AND nm.request = b.request
        WHERE b.mode = 'corr' GROUP BY b.product_id, b.request),
lags AS (SELECT *, unnest(range(0, abs(n - m) + 1)) AS k FROM cnt WHERE n > 0 AND m > 0)
SELECT l.product_id, l.request, CAST(l.k AS INTEGER) AS lag, sum(xs.value * ys.value) AS value, 'ok' AS status
FROM lags l
JOIN num xs ON xs.product_id = l.product_id AND xs.request = l.request AND xs.slot = 1
JOIN num ys ON ys.product_id = l.product_id AND ys.request = l.request AND ys.slot = 2
 AND ((l.n >= l.m AND xs.position = ys.position + l.k) OR (l.n < l.m AND ys.position = xs.position + (l.m - l.n - l.k)))
GROUP BY l.product_id, l.request, l.k
UNION ALL
SELECT product_id, request, NULL, NULL, 'no_data' FROM cnt WHERE n = 0 OR m = 0"""

CUSTOM_AGGREGATE_SQL = f"""WITH {WINDOWS_SQL},
base AS (SELECT DISTINCT product_id, request, slot FROM rwin
         WHERE n_known = n_params AND mode NOT IN ('compressed', 'table')),
per AS (SELECT b.product_id, b.request, b.slot, count(s.value) AS c,
          arg_max(s.value, s.ts) FILTER (WHERE s.value IS NOT NULL)
            - arg_min(s.value, s.ts) FILTER (WHERE s.value IS NOT NULL) AS d
        FROM base b LEFT JOIN ws s ON s.product_id = b.product_id AND s.request = b.request AND s.slot = b.slot
        GROUP BY b.product_id, b.request, b.slot)
SELECT product_id, request, CASE WHEN min(c) > 0 THEN sum(d) END AS value FROM per GROUP BY product_id, request"""

ENRICH_PRODUCTS_SQL = f"""WITH {WINDOWS_SQL}, {_PAIRS_SQL},
reqs AS (SELECT DISTINCT product_id, request, ordinal, mode, n_params, n_known FROM rwin),
sv AS (SELECT *, CASE WHEN n = 0 THEN 'no_data' ELSE 'ok' END AS st, arg / 100.0 * (n - 1) AS r FROM single),
items AS (
  SELECT product_id, request, ordinal, mode, u.item, u.value, st FROM sv,
    (SELECT unnest(['cnt', 'sum', 'avg', 'std', 'var', 'min', 'max', 'median']) AS item,
            unnest([CAST(n AS DOUBLE), s_sum, s_avg, s_std, s_var, s_min, s_max, s_median]) AS value) u
  WHERE mode = 'summary'
  UNION ALL
  SELECT product_id, request, ordinal, mode, 'value',
    CASE mode WHEN 'count' THEN CAST(n AS DOUBLE) WHEN 'sum' THEN s_sum WHEN 'avg' THEN s_avg WHEN 'stdev' THEN s_std
              WHEN 'var' THEN s_var WHEN 'min' THEN s_min WHEN 'max' THEN s_max WHEN 'median' THEN s_median
              WHEN 'first' THEN s_first WHEN 'last' THEN s_last
              WHEN 'percentile' THEN CASE WHEN n > 0 THEN s_sorted[CAST(floor(r) AS BIGINT) + 1]
                + (r - floor(r)) * (s_sorted[CAST(ceil(r) AS BIGINT) + 1] - s_sorted[CAST(floor(r) AS BIGINT) + 1]) END
    END, st
  FROM sv WHERE mode IN ('count', 'sum', 'avg', 'stdev', 'var', 'min', 'max', 'median', 'first', 'last', 'percentile')
  UNION ALL
  SELECT product_id, request, ordinal, mode, 'first', s_first, st FROM sv WHERE mode = 'first_last'
  UNION ALL
  SELECT product_id, request, ordinal, mode, 'last', s_last, st FROM sv WHERE mode = 'first_last'
  UNION ALL
  SELECT product_id, request, ordinal, mode, u.item, u.value, st FROM sv,
    (SELECT unnest(['slope', 'intercept', 'r2']) AS item,
            unnest([CASE WHEN n >= 2 THEN s_slope END, CASE WHEN n >= 2 THEN s_intercept END,
                    CASE WHEN n >= 2 AND s_var > 0 THEN s_r2 END]) AS value) u
  WHERE mode = 'linear'),
pfit AS (SELECT b.product_id, b.request, b.ordinal, count(p.x) AS nx, count(p.y) AS ny, regr_slope(p.y, p.x) AS slope,
           regr_intercept(p.y, p.x) AS intercept, regr_r2(p.y, p.x) AS r2, var_pop(p.x) AS vx, var_pop(p.y) AS vy
         FROM base b LEFT JOIN pairs p ON p.product_id = b.product_id AND p.request = b.request
         WHERE b.mode = 'linear' GROUP BY b.product_id, b.request, b.ordinal),
pst AS (SELECT *, CASE WHEN nx <> ny THEN 'length_mismatch' WHEN nx < 2 THEN 'no_data' ELSE 'ok' END AS status FROM pfit),
pitems AS (
  SELECT product_id, request, ordinal, 'linear' AS mode, u.item, u.value, status FROM pst,
    (SELECT unnest(['slope', 'intercept', 'r2']) AS item,
            unnest([CASE WHEN status = 'ok' AND vx > 0 THEN slope END, CASE WHEN status = 'ok' AND vx > 0 THEN intercept END,
                    CASE WHEN status = 'ok' AND vx > 0 AND vy > 0 THEN r2 END]) AS value) u
  UNION ALL
  SELECT a.product_id, a.request, b.ordinal, a.mode, 'value',
    CASE WHEN a.status = 'ok' THEN CASE a.mode WHEN 'dist' THEN a.dist WHEN 'absdist' THEN a.absd ELSE a.sp END END,
    a.status
  FROM st a JOIN base b ON b.product_id = a.product_id AND b.request = a.request
  WHERE a.mode IN ('dist', 'absdist', 'sumprod')),
cnt AS (SELECT b.product_id, b.request, b.ordinal, count(nm.value) FILTER (WHERE nm.slot = 1) AS n,
          count(nm.value) FILTER (WHERE nm.slot = 2) AS m
        FROM base b LEFT JOIN num nm ON nm.product_id = b.product_id AND nm.request = b.request
        WHERE b.mode = 'corr' GROUP BY b.product_id, b.request, b.ordinal),
lags AS (SELECT *, unnest(range(0, abs(n - m) + 1)) AS k FROM cnt WHERE n > 0 AND m > 0),
citems AS (
  SELECT l.product_id, l.request, l.ordinal, CAST(l.k AS INTEGER) AS lag, sum(xs.value * ys.value) AS value, 'ok' AS status
  FROM lags l
  JOIN num xs ON xs.product_id = l.product_id AND xs.request = l.request AND xs.slot = 1
  JOIN num ys ON ys.product_id = l.product_id AND ys.request = l.request AND ys.slot = 2
   AND ((l.n >= l.m AND xs.position = ys.position + l.k) OR (l.n < l.m AND ys.position = xs.position + (l.m - l.n - l.k)))
  GROUP BY l.product_id, l.request, l.ordinal, l.k
  UNION ALL
  SELECT product_id, request, ordinal, NULL, NULL, 'no_data' FROM cnt WHERE n = 0 OR m = 0),
cp AS (SELECT s.product_id, s.request, s.ts, s.value, s.text, s.mode,
         row_number() OVER (PARTITION BY s.product_id, s.request, s.slot ORDER BY s.ts) AS k,
         lag(s.value) OVER (PARTITION BY s.product_id, s.request, s.slot ORDER BY s.ts) AS pv,
         lag(s.text) OVER (PARTITION BY s.product_id, s.request, s.slot ORDER BY s.ts) AS pt
       FROM ws s WHERE s.mode IN ('compressed', 'table')),
sitems AS (
  SELECT c.product_id, c.request, r.ordinal, c.mode, c.ts, c.value, c.text FROM cp c
  JOIN reqs r ON r.product_id = c.product_id AND r.request = c.request
  WHERE c.mode = 'table' OR c.k = 1 OR c.value IS DISTINCT FROM c.pv OR c.text IS DISTINCT FROM c.pt),
sempty AS (SELECT r.* FROM reqs r WHERE r.mode IN ('compressed', 'table') AND r.n_known = r.n_params
           AND NOT EXISTS (SELECT 1 FROM ws s WHERE s.product_id = r.product_id AND s.request = r.request))
SELECT product_id, request, ordinal, mode, NULL AS item, CAST(NULL AS INTEGER) AS lag, CAST(NULL AS TIMESTAMPTZ) AS ts,
       CAST(NULL AS DOUBLE) AS value, CAST(NULL AS VARCHAR) AS text, 'unknown_parameter' AS status
FROM reqs WHERE n_known < n_params
UNION ALL
SELECT product_id, request, ordinal, mode, item, NULL, NULL, value, NULL, st FROM items
UNION ALL
SELECT product_id, request, ordinal, mode, item, NULL, NULL, value, NULL, status FROM pitems
UNION ALL
SELECT product_id, request, ordinal, 'corr', 'corr', lag, NULL, value, NULL, status FROM citems
UNION ALL
SELECT product_id, request, ordinal, mode, 'sample', NULL, ts, value, text, 'ok' FROM sitems
UNION ALL
SELECT product_id, request, ordinal, mode, NULL, NULL, NULL, NULL, NULL, 'no_data' FROM sempty"""

HEADER_CARDS_SQL = f"""WITH res AS ({ENRICH_PRODUCTS_SQL}),
per AS (SELECT product_id, request, count(*) AS nrows FROM res GROUP BY product_id, request),
r AS (SELECT res.*, per.nrows FROM res JOIN per USING (product_id, request)),
v AS (SELECT *, CASE
        WHEN mode = 'summary' THEN CASE item WHEN 'cnt' THEN 'CNT' WHEN 'sum' THEN 'SUM' WHEN 'avg' THEN 'AVG'
          WHEN 'std' THEN 'STD' WHEN 'var' THEN 'VAR' WHEN 'min' THEN 'MIN' WHEN 'max' THEN 'MAX'
          WHEN 'median' THEN 'MED' END
        WHEN mode = 'linear' THEN CASE item WHEN 'slope' THEN '_M' WHEN 'intercept' THEN '_B' WHEN 'r2' THEN '_R2' END
        WHEN mode = 'first_last' THEN CASE item WHEN 'first' THEN '_1' WHEN 'last' THEN '_2' END
        WHEN mode NOT IN ('compressed', 'table') AND nrows = 1 THEN 'VAL' END AS suffix
      FROM r WHERE value IS NOT NULL AND status IN ('ok', 'no_data'))
SELECT DISTINCT product_id, printf('HMS%02d', ordinal) AS keyword, request AS text_value,
       CAST(NULL AS DOUBLE) AS num_value FROM res
UNION ALL
SELECT product_id, printf('HMS%02d', ordinal) || suffix, NULL, value FROM v WHERE suffix IS NOT NULL"""


def exposure_start_state(spark: SparkSession, root: str) -> DataFrame:
    """Last known values of an instrument's parameters at the start of each exposure."""
    products = product_catalog(read_table(spark, root, "product_files"), keep=("hdus",))
    return continuity.exposure_start_state(
        products.select("product_id", "creator", exposure_span("hdus")[0].alias("start")), read_table(spark, root, "enh_requests"),
        read_table(spark, root, "param_defs"), read_table(spark, root, "tm_samples"))


EXPOSURE_START_STATE_SQL = f"""WITH cat AS ({PRODUCT_CATALOG_SQL}),
card AS (SELECT path, list_filter(list_filter(hdus, lambda h: h.hdu = 0)[1].cards, lambda c: c.key = 'DATE_OBS')[-1].value AS text
  FROM product_files),
exposure AS (SELECT DISTINCT c.product_id AS path, c.creator, try_cast(trim(card.text) || '+00' AS TIMESTAMPTZ) AS start
  FROM cat c JOIN card ON card.path = c.product_id
  WHERE regexp_full_match(trim(card.text), '\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d(\\.\\d{{1,6}})?')),
asked AS (SELECT DISTINCT e.path, e.start, d.name AS param, d.pid FROM exposure e
  JOIN (SELECT DISTINCT creator, unnest(params) AS name FROM enh_requests) r USING (creator)
  JOIN param_defs d ON d.name = r.name AND d.sys_elem = 'TM' WHERE e.start IS NOT NULL),
sample AS (SELECT pid, ts, coalesce(CASE WHEN NOT isnan(v_double) THEN v_double END, CAST(v_long AS DOUBLE)) AS value,
    v_string AS text, validity
  FROM tm_samples QUALIFY row_number() OVER (PARTITION BY pid, ts ORDER BY storage_ts DESC) = 1)
SELECT a.path, a.param, a.start, s.ts, (epoch_us(a.start) - epoch_us(s.ts)) / 1e6 AS age_s, s.value, s.text, s.validity
FROM asked a ASOF LEFT JOIN (SELECT * FROM sample WHERE value IS NOT NULL OR text IS NOT NULL) s
  ON s.pid = a.pid AND s.ts <= a.start"""
