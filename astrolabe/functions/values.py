"""Expressions over telemetry sample values and type codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value type codes of the parameter catalog, in code order 0..15.
TYPE_NAMES = [
    "UNKNOWN", "BIT", "UTINYINT", "STINYINT", "USMALLINT", "SSMALLINT", "UMEDIUMINT",
    "SMEDIUMINT", "SINT", "UINT", "FLOAT", "DOUBLE", "STRING", "DATETIME", "JOB", "LOG",
]

# Validity codes of a stored sample.
VALID, INVALID, UNKNOWN_VALIDITY, EXPIRED = 0, 1, 2, 3


def numeric_value(v_double: str = "v_double", v_long: str = "v_long") -> Column:
    """The numeric reading of a sample: the double slot, else the integer slot.

    NaN doubles count as missing, as the statistics jobs require.
    """
    d = F.col(v_double)
    return F.coalesce(F.when(~F.isnan(d), d), F.col(v_long).cast("double"))


def numeric_value_keep_nan(v_double: str = "v_double", v_long: str = "v_long") -> Column:
    """The double slot, else the integer slot, with NaN kept as a value."""
    return F.coalesce(F.col(v_double), F.col(v_long).cast("double"))


def type_name(code: Column) -> Column:
    """Name of a value type code; unknown codes give null."""
    names = F.array(*[F.lit(n) for n in TYPE_NAMES])
    return F.when((code >= 0) & (code < len(TYPE_NAMES)), F.element_at(names, code + 1))
