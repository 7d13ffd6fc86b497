"""Product file-name conventions as column expressions.

A product name reads ``<mission>_<function>_<instance>_<date>[_<version>].<ext>``.
The instance is a ``-``-separated list of tokens, each of which sets one field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name pattern, matched at the start of the name only: mission, processing
# function, instance, date, then an optional version.
NAME_PATTERN = r"^([A-Z]{3})_([A-Z0-9]{3})_([^_]+)_([0-9]+T[.0-9]+Z)_*([0-9]*\.*[0-9]*)"

# Known file formats, from the upper-cased extension.
FORMATS = ["FITS", "JSON", "LOG", "CSV", "HDF", "DAT"]

# One-letter instance tokens naming a spectral band.
SPECTRAL_BANDS = "UBVRIJHKLMNQGZY"

# One-letter instance tokens naming an observation mode.
OBS_MODES = {"W": "Wide", "D": "Deep", "C": "Calib", "?": "Unknown"}

# Instance tokens naming the creating instrument.
CREATORS = ["NIR", "SIR", "VIS"]

# Instance tokens naming the data type.
DATA_TYPES = ["CAT", "TRANS", "STACK", "MASK", "MAP", "PSF", "SPE1D", "MAP2DCOR", "TIPS"]

# Timestamp pattern of the date field.
NAME_DATE_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]'Z'"


def base_name(path: Column) -> Column:
    """Last segment of a slash-separated path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def extension(name: Column) -> Column:
    """Text after the last dot of a name, empty when there is none."""
    return F.regexp_extract(name, r"\.([^.]*)$", 1)


def file_format(name: Column) -> Column:
    ext = F.upper(extension(name))
    return F.when(ext.isin(FORMATS), ext).otherwise(F.lit("UNKNOWN"))


def _sql_list(values) -> str:
    return ", ".join("'" + v + "'" for v in values)


def parse_product_name(name: str = "name") -> dict[str, Column]:
    """Fields of a product name column; ``matched`` is false when the pattern misses.

    The expressions are written as SQL text so each field is a single
    expression tree built in one call.
    """
    pat = NAME_PATTERN.replace("\\", "\\\\")
    grp = {i: f"regexp_extract({name}, '{pat}', {i})" for i in range(1, 6)}
    tokens = f"split({grp[3]}, '-')"
    band = f"(length(t) = 1 AND instr('{SPECTRAL_BANDS}', t) > 0)"
    creators, types = _sql_list(CREATORS), _sql_list(DATA_TYPES)
    modes = ", ".join(f"'{k}', '{v}'" for k, v in OBS_MODES.items())
    one_digit = f"NOT {band} AND t RLIKE '^[0-9]$'"

    def last(pred: str) -> str:
        return f"try_element_at(filter({tokens}, t -> {pred}), -1)"

    creator = f"coalesce({last(f'length(t) > 1 AND t IN ({creators})')}, {grp[2]})"
    additional = (f"filter({tokens}, t -> length(t) <> 1 AND NOT t RLIKE '^[0-9]+$' "
                  f"AND NOT t IN ({creators}) AND NOT t IN ({types}))")
    exprs = {
        "matched": f"length({grp[1]}) > 0",
        "mission": grp[1],
        "proc_func": grp[2],
        "instance": grp[3],
        "creator": creator,
        "type": f"CASE WHEN {creator} = {grp[2]} THEN {grp[2]} ELSE concat({grp[2]}, '_', {creator}) END",
        "obs_id": last("length(t) > 1 AND t RLIKE '^[0-9]+$'"),
        "obs_mode": f"element_at(map({modes}), {last(f'length(t) = 1 AND t IN ({_sql_list(OBS_MODES)})')})",
        "exposure": f"CAST({last(one_digit)} AS INT)",
        "spectral_band": last(band),
        "data_type": last(f"length(t) > 1 AND t IN ({types})"),
        "additional": f"CASE WHEN size({additional}) > 0 THEN array_join({additional}, '-') END",
        "version": f"CASE WHEN {grp[5]} RLIKE '[0-9]' THEN {grp[5]} END",
        "name_ts": f"try_to_timestamp({grp[4]}, \"{NAME_DATE_FORMAT}\")",
    }
    return {k: F.expr(v) for k, v in exprs.items()}
