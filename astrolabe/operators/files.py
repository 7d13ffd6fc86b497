"""Delivered and arriving files: classification, inventories and checksums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from astrolabe.functions.names import base_name

# Names of control and partial files that are never treated as arrivals.
CONTROL_SUFFIXES = (".part",)
CONTROL_NAMES = ("actions.json",)
CONTROL_PREFIXES = ("log.", "err.")

# Flow folders: /flows/<source folder>/in/<flow>/<rest>; '_' in a source id became '/'.
FLOW_PATH = r"^/flows/(.+?)/in/([^/]+)/(.+)$"


def is_control_file(name: Column) -> Column:
    cond = F.lit(False)
    for s in CONTROL_SUFFIXES:
        cond = cond | name.endswith(s)
    for n in CONTROL_NAMES:
        cond = cond | (name == n)
    for p in CONTROL_PREFIXES:
        cond = cond | name.startswith(p)
    return cond


def flow_parts(path: Column) -> dict[str, Column]:
    """Source id, flow and remaining path of a flow-folder path (nulls when it does not fit)."""
    fits = path.rlike(FLOW_PATH)
    return {
        "source": F.when(fits, F.regexp_replace(F.regexp_extract(path, FLOW_PATH, 1), "/", "_")),
        "flow": F.when(fits, F.regexp_extract(path, FLOW_PATH, 2)),
        "rest": F.when(fits, F.regexp_extract(path, FLOW_PATH, 3)),
    }


def kept_arrivals(listing: DataFrame) -> DataFrame:
    """Arrivals worth acting on: distinct ``(path, modified)``, no folders, partial or control files."""
    name = base_name(F.col("path"))
    parts = flow_parts(F.col("path"))
    kept = listing.where(~F.col("path").endswith("/") & ~is_control_file(name))
    return kept.select("path", "modified", name.alias("name"), parts["source"].alias("source"),
                       parts["flow"].alias("flow"), "length", *[c for c in ("content",) if c in listing.columns])


def classify_names(files: DataFrame, rules: list, folder: str | None = None, kind: str | None = None) -> DataFrame:
    """Add ``rule``, ``dir`` and ``ok`` to rows with a ``name``.

    ``rules`` are ``(rule, pattern, dir, priority)`` rows of the fixed rule
    table; they become one ``CASE`` expression tried in priority order, so
    classification is a projection with no join. A pattern may match anywhere
    in the name. An explicit folder wins over everything; an explicit type
    picks its rule's folder.
    """
    ordered = sorted(rules, key=lambda r: (r["priority"], r["rule"]))
    rule_e, dir_e = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in reversed(ordered):
        hit = F.col("name").rlike(r["pattern"])
        rule_e = F.when(hit, F.lit(r["rule"])).otherwise(rule_e)
        dir_e = F.when(hit, F.lit(r["dir"])).otherwise(dir_e)
    if kind is not None:
        match = [r for r in ordered if r["rule"] == kind]
        rule_e = F.lit(kind)
        dir_e = F.lit(match[0]["dir"] if match else None).cast("string")
    if folder is not None:
        dir_e = F.lit(folder)
    out = files.withColumn("rule", rule_e).withColumn("dir", dir_e)
    return out.withColumn("ok", F.col("dir").isNotNull())


def classify_files(listing: DataFrame, rules: DataFrame, folder: str | None = None,
                   kind: str | None = None) -> DataFrame:
    """Type and destination of each distinct arrived file (folders excluded)."""
    files = listing.where(~F.col("path").endswith("/")).select("path").distinct()
    files = files.withColumn("name", base_name(F.col("path")))
    return classify_names(files, [r.asDict() for r in rules.collect()], folder, kind).select(
        "path", "name", "rule", "dir", "ok")


def new_files(listing: DataFrame, first_day: str) -> DataFrame:
    """Paths that each day's inventory adds to the previous day's.

    Inventories are cumulative (everything modified before the end of the
    day), so a path is new on the day of its earliest listing; the first day
    is the baseline. This needs one aggregate per path and no per-day
    inventory tables.
    """
    files = listing.where(~F.col("path").endswith("/"))
    first_seen = files.groupBy("path").agg(F.min("modified").alias("_first"))
    day = F.to_date("_first")
    return first_seen.where(day > F.lit(first_day).cast("date")).select(day.alias("day"), "path")


def checksum_audit(listing: DataFrame, products: DataFrame) -> DataFrame:
    """Size and digests of every arrived copy against the registered size and checksum.

    Copies and products are matched by file name in a full outer join, so
    copies without a product and products without a copy both appear. Contents
    are hashed where they are read; only the digests are shuffled.
    """
    copies = (listing.where(F.col("content").isNotNull())
              .select(base_name(F.col("path")).alias("name"), F.col("path").alias("copy_path"), "modified",
                      "length", F.md5("content").alias("md5"), F.sha1("content").alias("sha1"))
              .dropDuplicates(["copy_path", "modified"]))
    reg = products.select(base_name(F.col("path")).alias("name"), F.col("path").alias("product_path"),
                          F.col("size").alias("reg_size"), F.col("md5").alias("reg_md5"))
    j = copies.join(reg, "name", "full")
    md5_ok = F.when(F.col("md5").isNotNull() & F.col("reg_md5").isNotNull(),
                    F.lower(F.col("reg_md5")) == F.col("md5"))
    size_ok = F.when(F.col("length").isNotNull() & F.col("reg_size").isNotNull(),
                     F.col("length") == F.col("reg_size"))
    return j.select("name", "copy_path", "modified", "length", "md5", "sha1", "product_path", "reg_size", "reg_md5",
                    md5_ok.alias("md5_ok"), size_ok.alias("size_ok"))
