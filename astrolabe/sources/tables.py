"""Access to the Parquet tables of a data folder.

Every job takes the folder as an argument; nothing here names a particular
location. Reads are lazy, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from astrolabe.session import prepare

TABLES = (
    "param_defs", "tm_samples", "import_lines", "product_files", "survey_plan", "raw_files",
    "image_rows", "file_arrivals", "sky_sources", "enh_requests", "flow_routes", "import_rules",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    prepare(spark)
    return spark.read.parquet(table_path(root, name))
