"""Survey-plan observations: nested rows from XML and flat ``(obs_id, item, value)`` records."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections import Counter
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared shape of one Observation element: attributes carry a leading underscore,
# element text with attributes sits in _VALUE.
OBSERVATION_SCHEMA = (
    "_id STRING, _type STRING, Field STRING, Mode STRING, "
    "Pointing ARRAY<STRUCT<_n: STRING, Ra: STRUCT<_VALUE: STRING, _unit: STRING>, "
    "Dec: STRUCT<_VALUE: STRING, _unit: STRING>, PA: STRING>>, "
    "Dither ARRAY<STRUCT<_step: STRING, Dx: STRING, Dy: STRING>>, "
    "Exposure STRUCT<Instrument: STRING, Duration: STRING>, Comment STRING, Note STRING, _unreadable STRING"
)

# Text is kept literally: no trimming of surrounding blanks.
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_unreadable"}


def _count(arr: Column) -> Column:
    return F.coalesce(F.when(arr.isNotNull(), F.size(arr)), F.lit(0))


def parse_observations(plan: DataFrame) -> DataFrame:
    """Each ``xml`` value parsed natively into a nested struct column ``obs``."""
    return plan.select("obs_id", "xml", F.from_xml("xml", OBSERVATION_SCHEMA, XML_OPTIONS).alias("obs"))


def scan_observations(plan: DataFrame, ids: Sequence[int] | None = None) -> DataFrame:
    """One nested row per observation, optionally limited to given ids.

    An unparsable document keeps its row with only the table's ``obs_id``; an id attribute that is
    missing or not a number gives null.
    """
    if ids is not None:
        plan = plan.where(F.col("obs_id").isin(list(ids)))
    o = F.col("obs")
    parsed = parse_observations(plan)
    ok = o.isNotNull() & o["_unreadable"].isNull()
    return parsed.select(
        F.when(ok, o["_id"].try_cast("long")).otherwise(F.col("obs_id")).alias("obs_id"),
        o["_type"].alias("obs_type"), o["Field"].alias("field"), o["Mode"].alias("mode"),
        F.when(ok, _count(o["Pointing"])).cast("int").alias("n_pointing"),
        F.when(ok, _count(o["Dither"])).cast("int").alias("n_dither"),
        F.when(ok, F.coalesce(o["Pointing"]["Ra"]["_VALUE"], F.array().cast("array<string>"))).alias("ra"))


_BLANKS = re.compile(r"[ \t\n\r\f\v]")


def flatten_document(text: str | None) -> list[tuple[str, str]]:
    """``(item, value)`` pairs of one Observation document.

    Child tags join with ``.``, attributes with ``:``; a tag repeated under one
    parent gets ``.1``, ``.2``... in document order. Element text loses its
    blanks and is kept only when something remains; attribute values are kept
    as they are. The observation's own attributes are left out and an
    ``ObsId`` item holds its id.
    """
    if text is None:
        return []
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return []
    out: list[tuple[str, str]] = []
    if root.get("id") is not None:
        out.append(("ObsId", root.get("id")))

    def walk(node, prefix: str) -> None:
        counts = Counter(c.tag for c in node)
        seen: Counter = Counter()
        for child in node:
            if counts[child.tag] > 1:
                seen[child.tag] += 1
                path = f"{prefix}{child.tag}.{seen[child.tag]}"
            else:
                path = f"{prefix}{child.tag}"
            body = _BLANKS.sub("", child.text or "")
            if body:
                out.append((path, body))
            for k, v in child.attrib.items():
                out.append((f"{path}:{k}", v))
            walk(child, path + ".")

    walk(root, "")
    return out


ITEMS_TYPE = T.ArrayType(T.StructType([T.StructField("item", T.StringType()), T.StructField("value", T.StringType())]))


@F.pandas_udf(ITEMS_TYPE)
def _flatten_udf(xml: pd.Series) -> pd.Series:
    return xml.map(lambda t: [{"item": i, "value": v} for i, v in flatten_document(t)])


def flatten_observations(plan: DataFrame) -> DataFrame:
    """``(obs_id, item, value)`` rows of every observation.

    Documents are independent, so this is a per-row step over Arrow batches
    (one document per row), spread over all partitions of the plan table.
    """
    return plan.select("obs_id", F.inline(_flatten_udf("xml"))).select("obs_id", "item", "value")
