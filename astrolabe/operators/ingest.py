"""Import of delivered text files: telemetry samples and parameter definitions.

Files arrive as lines (``file_name, line_no, line``). A file's first line
names its kind. Every later non-blank line is split, validated and either
accepted or written to a rejects table with a reason. Accepted samples keep
one row per ``(pid, ts)``: the line of the greatest file name, then line
number, wins. All of this is columnar: parsing is regular expressions and
``try_*`` casts, kinds and rules are joins against small tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from astrolabe.functions.timefmt import ydoy_epoch_ms, ydoy_fields
from astrolabe.functions.values import TYPE_NAMES

# First line of each delivered file kind, with blanks removed.
SAMPLE_HEADER = "Parameter,Time,Value"
DEFINITION_HEADER = "Parameter,Type,Description,Unit,Active"

BLANKS = "[ \\t]"
INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

SAMPLE_COLUMNS = ("pid", "ts", "type", "v_long", "v_double", "v_string", "day", "source_file")
REJECT_COLUMNS = ("file_name", "line_no", "line", "reason")


def _trim(c: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(c, r"^[ \t]+", ""), r"[ \t]+$", "")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Lines with repeated deliveries of the same ``(file_name, line_no)`` removed."""
    return lines.dropDuplicates(["file_name", "line_no"])


def file_kinds(lines: DataFrame) -> DataFrame:
    """Kind of each file from its first line: ``samples``, ``definitions`` or null."""
    head = F.regexp_replace(F.col("line"), BLANKS, "")
    firsts = lines.where(F.col("line_no") == 1).groupBy("file_name").agg(F.max(head).alias("_head"))
    kind = (F.when(F.col("_head") == SAMPLE_HEADER, "samples")
            .when(F.col("_head") == DEFINITION_HEADER, "definitions"))
    return firsts.select("file_name", kind.alias("kind"))


def body_lines(lines: DataFrame, kinds: DataFrame, kind: str) -> DataFrame:
    """Non-blank lines after line 1 of files of one kind."""
    files = kinds.where(F.col("kind") == kind).select("file_name")
    body = lines.where((F.col("line_no") > 1) & (F.length(_trim(F.col("line"))) > 0))
    return body.join(files, "file_name", "left_semi")


def parse_time(text: Column) -> Column:
    """Timestamp of ``yyyy-DDDTHH:mm:ss[.SSS]`` text; null when malformed or impossible."""
    return F.timestamp_millis(ydoy_epoch_ms(ydoy_fields(text)))


def _typed_value(code: Column, text: Column) -> dict[str, Column]:
    is_bit, is_int = code == 1, code.between(2, 9)
    is_real = code.isin(10, 11)
    v_long = (F.when(is_bit & text.isin("0", "1"), text.cast("long"))
              .when(is_int & text.rlike(INTEGER), text.try_cast("long")))
    v_double = F.when(is_real & text.rlike(DECIMAL), text.try_cast("double"))
    v_string = F.when(~is_bit & ~is_int & ~is_real, text)
    ok = F.when(is_bit | is_int, v_long.isNotNull()).when(is_real, v_double.isNotNull()).otherwise(F.lit(True))
    return {"v_long": v_long, "v_double": v_double, "v_string": v_string, "ok": ok}


def parse_samples(body: DataFrame, catalog: DataFrame, sys_elem: str = "TM") -> DataFrame:
    """Validate sample lines; every line gets its typed value or a reject reason."""
    parts = F.split(F.col("line"), ",", -1)
    cat = catalog.where(F.col("sys_elem") == sys_elem).select(
        F.col("name").alias("_param"), "pid", F.col("type"))
    df = body.select("file_name", "line_no", "line", F.size(parts).alias("_n"),
                     _trim(parts[0]).alias("_param"), _trim(F.try_element_at(parts, F.lit(2))).alias("_time"),
                     _trim(F.try_element_at(parts, F.lit(3))).alias("_value"))
    df = df.join(F.broadcast(cat), "_param", "left")
    ts = parse_time(F.col("_time"))
    typed = _typed_value(F.col("type"), F.col("_value"))
    reason = (F.when(F.col("_n") != 3, "field_count")
              .when(F.col("pid").isNull(), "unknown_parameter")
              .when(ts.isNull(), "bad_time")
              .when(~typed["ok"], "bad_value"))
    return df.select("file_name", "line_no", "line", "pid", ts.alias("ts"), "type",
                     typed["v_long"].alias("v_long"), typed["v_double"].alias("v_double"),
                     typed["v_string"].alias("v_string"), reason.alias("reason"))


def latest_per_key(rows: DataFrame, key: list[str]) -> DataFrame:
    """One row per key: the greatest ``(file_name, line_no)`` wins, aggregated partially before the shuffle."""
    cols = [c for c in rows.columns if c not in key]
    order = F.struct(F.col("file_name"), F.col("line_no"))
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_row")
    return rows.groupBy(*key).agg(best).select(*key, "_row.*")


def ingest_samples(lines: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """Accepted samples (one per ``(pid, ts)``), rejected lines, and per-file line counts."""
    lines = distinct_lines(lines)
    kinds = file_kinds(lines)
    parsed = parse_samples(body_lines(lines, kinds, "samples"), catalog)
    good = parsed.where(F.col("reason").isNull())
    samples = latest_per_key(good.drop("line", "reason"), ["pid", "ts"]).select(
        "pid", "ts", "type", "v_long", "v_double", "v_string", F.to_date("ts").alias("day"),
        F.col("file_name").alias("source_file"))
    rejects = parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    counts = parsed.groupBy("file_name").agg(F.count_if(F.col("reason").isNull()).alias("lines_ok"),
                                             F.count_if(F.col("reason").isNotNull()).alias("lines_rejected"))
    return {"samples": samples, "rejects": rejects, "counts": counts, "kinds": kinds}


# Type names accepted in definition files (case ignored), in code order.
TYPE_CODES = {name: code for code, name in enumerate(TYPE_NAMES)}


def parse_definitions(body: DataFrame) -> DataFrame:
    """Validate definition lines: five fields, a known type name and an active flag of 0 or 1."""
    parts = F.split(F.col("line"), ",", -1)
    codes = F.create_map(*[x for n, c in TYPE_CODES.items() for x in (F.lit(n), F.lit(c))])
    f = [_trim(F.try_element_at(parts, F.lit(i))) for i in range(1, 6)]
    code = F.element_at(codes, F.upper(f[1]))
    reason = (F.when(F.size(parts) != 5, "field_count")
              .when(code.isNull(), "bad_type")
              .when(~f[4].isin("0", "1"), "bad_active"))
    return body.select("file_name", "line_no", "line", f[0].alias("name"), code.alias("type"),
                       f[2].alias("description"), F.when(F.length(f[3]) > 0, f[3]).alias("unit"),
                       (f[4] == "1").alias("active"), reason.alias("reason"))


CATALOG_COLUMNS = ("pid", "name", "sys_elem", "description", "unit", "type", "raw_type", "active")


def ingest_definitions(lines: DataFrame, catalog: DataFrame, sys_elem: str = "TM") -> dict[str, DataFrame]:
    """Merge definition lines into the catalog: update known names, number new ones.

    New names get ``max(pid) + 1, + 2, ...`` in name order. The new-name
    table is catalog-sized, so its numbering window is bounded.
    """
    from pyspark.sql import Window
    lines = distinct_lines(lines)
    kinds = file_kinds(lines)
    parsed = parse_definitions(body_lines(lines, kinds, "definitions"))
    good = parsed.where(F.col("reason").isNull()).drop("line", "reason")
    latest = latest_per_key(good, ["name"]).select(
        "name", F.col("type").alias("n_type"), F.col("description").alias("n_desc"),
        F.col("unit").alias("n_unit"), F.col("active").alias("n_active"))
    base = catalog.select(*CATALOG_COLUMNS)
    in_elem = base.where(F.col("sys_elem") == sys_elem)
    upd = in_elem.join(latest, "name", "left")
    changed = ~(F.col("type").eqNullSafe(F.col("n_type")) & F.col("description").eqNullSafe(F.col("n_desc"))
                & F.col("unit").eqNullSafe(F.col("n_unit")) & F.col("active").eqNullSafe(F.col("n_active")))
    has_new = F.col("n_type").isNotNull()
    updated = upd.select(
        "pid", "name", "sys_elem",
        F.when(has_new, F.col("n_desc")).otherwise(F.col("description")).alias("description"),
        F.when(has_new, F.col("n_unit")).otherwise(F.col("unit")).alias("unit"),
        F.when(has_new, F.col("n_type")).otherwise(F.col("type")).alias("type"), "raw_type",
        F.when(has_new, F.col("n_active")).otherwise(F.col("active")).alias("active"),
        F.when(has_new & changed, "updated").otherwise("unchanged").alias("change"))
    others = base.where(~F.col("sys_elem").eqNullSafe(sys_elem)).withColumn("change", F.lit("unchanged"))
    max_pid = base.agg(F.max("pid")).first()[0] or 0
    fresh = latest.join(in_elem.select("name"), "name", "left_anti")
    w = Window.orderBy("name")
    new_rows = fresh.select(
        (F.lit(max_pid) + F.row_number().over(w)).cast("long").alias("pid"), "name",
        F.lit(sys_elem).alias("sys_elem"), F.col("n_desc").alias("description"), F.col("n_unit").alias("unit"),
        F.col("n_type").alias("type"), F.col("n_type").alias("raw_type"), F.col("n_active").alias("active"),
        F.lit("new").alias("change"))
    merged = updated.unionByName(others).unionByName(new_rows)
    rejects = parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    counts = parsed.groupBy("file_name").agg(F.count_if(F.col("reason").isNull()).alias("lines_ok"),
                                             F.count_if(F.col("reason").isNotNull()).alias("lines_rejected"))
    return {"catalog": merged, "rejects": rejects, "counts": counts, "kinds": kinds}


def import_status(lines: DataFrame, rules: list, sample_counts: DataFrame, definition_counts: DataFrame,
                  folder: str | None = None, kind: str | None = None) -> DataFrame:
    """Per-file outcome of one import: rule, folder, status and line counts."""
    from astrolabe.operators.files import classify_names
    files = lines.select("file_name").distinct().withColumn("name", F.col("file_name"))
    classified = classify_names(files, rules, folder, kind)
    counts = sample_counts.unionByName(definition_counts)
    j = classified.join(counts, "file_name", "left").fillna(0, ["lines_ok", "lines_rejected"])
    status = (F.when(~F.col("ok"), "unclassified").when(F.col("lines_ok") > 0, "imported").otherwise("failed"))
    return j.select("file_name", "rule", "dir", status.alias("status"), F.col("lines_ok").cast("long"),
                    F.col("lines_rejected").cast("long"))


def import_summary(status: DataFrame) -> DataFrame:
    """Files imported, failed (including unclassified) and in total."""
    return status.agg(F.count_if(F.col("status") == "imported").alias("imported"),
                      F.count_if(F.col("status") != "imported").alias("failed"),
                      F.count(F.lit(1)).alias("total"))


def calendar_to_epoch(lines: DataFrame) -> DataFrame:
    """Day-of-year times of sample lines as epoch milliseconds and timestamps.

    Every delivered line counts, repeats included. Lines whose time field does
    not have the day-of-year shape give no row; impossible dates give nulls.
    """
    kinds = file_kinds(lines)
    files = kinds.where(F.col("kind") == "samples").select("file_name")
    body = lines.where(F.col("line_no") > 1).join(files, "file_name", "left_semi")
    text = _trim(F.try_element_at(F.split(F.col("line"), ",", -1), F.lit(2)))
    f = ydoy_fields(text)
    ms = ydoy_epoch_ms(f)
    return body.where(text.rlike(r"^[0-9]{4}-[0-9]{3}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?$")).select(
        "file_name", "line_no", f["year"].alias("year"), f["doy"].alias("doy"), ms.alias("epoch_ms"),
        F.timestamp_millis(ms).alias("ts"))


def write_samples(samples: DataFrame, path: str, mode: str = "append") -> None:
    """Write samples partitioned by day, each file sorted by pid and time for row-group skipping."""
    (samples.sortWithinPartitions("day", "pid", "ts").write.mode(mode)
     .partitionBy("day").parquet(path))


def read_samples(spark, path: str) -> DataFrame:
    """Read a day-partitioned samples table written by :func:`write_samples`."""
    schema = ("pid bigint, ts timestamp, type int, v_long bigint, v_double double, v_string string, "
              "source_file string, day date")
    return spark.read.schema(schema).parquet(path).select(*SAMPLE_COLUMNS)
