"""Product catalogs from an archive listing: names, formats and file headers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from astrolabe.functions.names import base_name, extension, file_format, parse_product_name
from astrolabe.sources.fits import header_units

PRODUCT_COLUMNS = ("product_id", "name", "format", "mission", "proc_func", "instance", "creator", "type",
                   "obs_id", "obs_mode", "exposure", "spectral_band", "data_type", "additional", "version",
                   "name_ts")


def product_catalog(listing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per listed file whose name follows the naming convention.

    ``product_id`` is the archive path, which is unique in a listing. Columns
    named in ``keep`` (such as ``hdus``) are carried along for later jobs.
    """
    name = base_name(F.col("path"))
    named = listing.select(F.col("path").alias("product_id"), name.alias("name"), *keep)
    fields = parse_product_name("name")
    out = named.select(
        "product_id", "name", file_format(F.col("name")).alias("format"),
        *[fields[k].alias(k) for k in PRODUCT_COLUMNS[3:]], fields["matched"].alias("_matched"), *keep)
    return out.where("_matched").drop("_matched")


def last_card(cards: str, key: str) -> str:
    """SQL text: value of the last card with this key in an array of header cards."""
    return f"try_element_at(filter({cards}, c -> c.key = '{key}'), -1).value"


def primary_cards(hdus: str = "hdus") -> str:
    """SQL text: header cards of HDU 0."""
    return f"try_element_at(filter({hdus}, h -> h.hdu = 0), 1).cards"


# Accepted text of the observation start card: ISO date and time, optional fraction.
DATE_OBS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def exposure_span(hdus: str = "hdus") -> tuple[Column, Column]:
    """Start and end instants of an exposure from its primary header.

    Start is ``DATE_OBS`` read as UTC; end adds ``EXPTIME`` seconds, to the
    microsecond. Unreadable cards give nulls.
    """
    cards = primary_cards(hdus)
    start = f"try_to_timestamp(trim({last_card(cards, 'DATE_OBS')}), \"{DATE_OBS_FORMAT}\")"
    secs = f"try_cast(trim({last_card(cards, 'EXPTIME')}) AS DOUBLE)"
    end = (f"CASE WHEN NOT isnan({secs}) AND abs({secs}) < 1e12 "
           f"THEN timestamp_micros(unix_micros({start}) + CAST(round({secs} * 1000000) AS BIGINT)) END")
    return F.expr(start), F.expr(end)


def calendar_columns(products: DataFrame) -> DataFrame:
    """Year, month, day, day of year and leap-year flag of each product's name time."""
    y = F.year("name_ts")
    return products.where(F.col("name_ts").isNotNull()).select(
        "product_id", "name_ts", y.alias("year"), F.month("name_ts").alias("month"),
        F.dayofmonth("name_ts").alias("day"), F.dayofyear("name_ts").alias("doy"),
        (((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)).alias("leap"))


def scan_product_headers(listing: DataFrame) -> DataFrame:
    """One row per FITS product and header unit: shape, header map (last card wins), unit count.

    Only the header column is read; data starts at unit 1 when a product has
    several units, else at 0.
    """
    fits = listing.where(F.col("hdus").isNotNull()).select("path", "hdus", F.size("hdus").alias("n_hdus"))
    dedup = ("filter(h.cards, (c, i) -> c.key IS NOT NULL AND "
             "NOT exists(slice(h.cards, i + 2, size(h.cards)), d -> d.key = c.key))")
    header = F.expr(f"transform(hdus, h -> struct(h.hdu AS hdu, h.dims AS dims, "
                    f"map_from_entries(transform({dedup}, c -> struct(c.key, c.value))) AS header))")
    return fits.select("path", "n_hdus", F.inline(header)).select(
        "path", "hdu", "dims", "header", F.col("n_hdus").cast("int").alias("n_hdus"),
        F.when(F.col("n_hdus") > 1, 1).otherwise(0).alias("data_hdu"))


UNITS = ("array<struct<hdu:int,kind:string,dims:array<int>,data_offset:bigint,data_bytes:bigint,complete:boolean,"
         "header:map<string,string>>>")


def scan_fits_files(files: DataFrame) -> DataFrame:
    """``path`` and ``units``, the header units of each whole FITS file; empty if the content is not FITS."""
    kind = to_arrow_type(StructType.fromDDL(f"units {UNITS}")["units"].dataType)

    def run(contents: pa.Array) -> pa.Array:
        return pa.array([header_units(c) for c in contents.to_pylist()], kind)

    return files.select("path", F.arrow_udf(run, UNITS).asNondeterministic()("content").alias("units"))


# Top-level JSON section names, in rising priority: the last present wins.
JSON_SECTIONS = ["header", "Header", "HEADER", "metadata", "Metadata", "METADATA"]


def scan_json_metadata(listing: DataFrame) -> DataFrame:
    """Metadata section of every JSON product, as compact JSON text with its section name.

    A section that holds null is present; text that is not one valid JSON value has no sections.
    """
    js = listing.where(F.col("json_text").isNotNull()).select("path", "json_text")
    section, meta = F.lit(None).cast("string"), F.lit(None).cast("string")
    valid = F.json_array_length(F.concat(F.lit("["), "json_text", F.lit("]"))) == 1
    for key in JSON_SECTIONS:
        text = F.to_json(F.try_variant_get(F.try_parse_json("json_text"), f"$.{key}", "variant"))
        nested = F.substring(text, 1, 1).isin("{", "[")  # keeps the order of keys, which a variant does not
        val = F.when(valid, F.when(nested, F.get_json_object("json_text", f"$['{key}']")).otherwise(text))
        section = F.when(val.isNotNull(), F.lit(key)).otherwise(section)
        meta = F.when(val.isNotNull(), val).otherwise(meta)
    return js.select("path", section.alias("section"), meta.alias("meta"))


# Detector geometries by (rows, cols); quadrant data products have any number of rows and 2048 columns.
GEOMETRIES = [
    ("QPhys", 2066, 2119), ("QPhys_", 2086, 2119), ("CcdData", 4132, 4096), ("CcdData_", 4136, 4096),
    ("CcdPhys", 4132, 4238), ("CcdPhys_", 4172, 4238),
]
QDATA_COLS = 2048


def geometry(rows: Column, cols: Column) -> Column:
    """Geometry name of an image shape; ``Unknown`` when none fits."""
    g = F.when(cols == QDATA_COLS, F.lit("QData"))
    for name, r, c in GEOMETRIES:
        g = F.when((rows == r) & (cols == c), F.lit(name)).otherwise(g)
    return F.coalesce(g, F.lit("Unknown"))


def classify_images(listing: DataFrame) -> DataFrame:
    """Geometry of every two-dimensional image extension (unit 1 and later)."""
    units = listing.where(F.col("hdus").isNotNull()).select("path", F.inline("hdus"))
    two = units.where((F.col("hdu") >= 1) & (F.size("dims") == 2))
    cols, rows = F.col("dims")[0], F.col("dims")[1]
    return two.select("path", "hdu", rows.alias("rows"), cols.alias("cols"), geometry(rows, cols).alias("geometry"))


__all__ = ["product_catalog", "calendar_columns", "exposure_span", "last_card", "primary_cards", "extension"]
