"""Session set-up shared by jobs, tests and tools."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


_SHIPPED: set[str] = set()
PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Jobs with Arrow-batched Python steps run package code on executors, so the
    package is zipped on the driver and distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import zipfile
    folder = tempfile.mkdtemp(prefix="astrolabe-pkg-")
    archive = os.path.join(folder, "astrolabe.zip")
    pkg = os.path.join(PACKAGE_ROOT, "astrolabe")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, PACKAGE_ROOT))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def prepare(spark: SparkSession) -> None:
    """Session settings every job relies on: UTC times, and in local mode the package on the workers.

    On a cluster the package is shipped with the application (``--py-files``).
    """
    ensure_utc(spark)
    if spark.sparkContext.master.startswith("local"):
        ship_package(spark)


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "astrolabe",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs in this package.

    Times in every table are UTC instants, so the session zone is pinned to UTC.
    Adaptive execution is on so that joins against small dimension tables become
    broadcasts only once their runtime size is known to be below the threshold,
    and skewed shuffle partitions are split. The number of shuffle partitions is
    the cluster's own setting unless one is given.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("ASTROLABE_DRIVER_MEMORY", "8g"))
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    prepare(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC; day and hour buckets are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def is_local(spark: SparkSession) -> bool:
    """Whether driver and executors share one process, and so one disk."""
    return re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master) is not None


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and default outputs, named by ``spark.checkpoint.dir``.

    In local mode a private scratch folder stands in when the setting is missing.
    On a cluster a missing setting is an error: other machines could not read
    what one of them writes to its own disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="astrolabe-scratch-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and read it back from Parquet in the shared folder.

    Used where one intermediate result feeds several branches of a job. A lost
    executor costs a re-read, later reads prune columns, and the plan starts
    anew at the stored table.
    """
    return stored(df, f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}")


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like ``materialize``, for results that are needed only inside the ``with`` block; its folder is removed."""
    folder = f"{checkpoint_root(spark)}/scratch/{uuid.uuid4().hex}"
    try:
        yield lambda df: stored(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
