"""Structured Streaming jobs over arriving files and lines.

Sources are Parquet listings read as streams; every job keeps its progress
in a checkpoint folder, so a restart continues where it stopped. Each
micro-batch writes folders of its own, named by batch id: a batch that is
replayed after a failure overwrites what it wrote and touches nothing else.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolabe.functions.values import numeric_value
from astrolabe.operators.files import flow_parts, kept_arrivals
from astrolabe.session import materialize


def _file_status(spark: SparkSession, path: str):
    """What the path's file system knows of it; None if nothing is there."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(p) if fs.exists(p) else None


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream of the rows of one Parquet table: a folder of part files, to which files may be added, or one file."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _file_status(spark, path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


#: State is kept on disk, and a batch saves only what it changed.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside the block keep their state on disk, unless the session names another store."""
    own = [k for k in STATE_SETTINGS if spark.conf.get(k, None) is None]
    if "spark.sql.streaming.stateStore.providerClass" not in own:
        own = []
    for k in own:
        spark.conf.set(k, STATE_SETTINGS[k])
    try:
        yield
    finally:
        for k in own:
            spark.conf.unset(k)


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes all available input, then stops."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of all batch folders under ``root``, or of those before a batch, with their ``batch_id``."""
    schema = f"{schema}, batch_id long"
    if _file_status(spark, root) is None:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", root).parquet(root)
    return df if before is None else df.where(F.col("batch_id") < before)


def on_new_arrivals(listing: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Call ``handle`` with each micro-batch's kept arrivals that no earlier batch had.

    An arrival is a distinct ``(path, modified)``, however late it is listed. The stream's keyed state remembers
    all of them for as long as its checkpoint exists, so a batch looks up its own arrivals only, whatever came before.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.persist()
        try:
            handle(fresh, batch_id)
        finally:
            fresh.unpersist()

    fresh = kept_arrivals(listing).dropDuplicates(["path", "modified"])
    with state_on_disk(listing.sparkSession):
        run_available(fresh.writeStream.foreachBatch(run), checkpoint)


def stream_arrivals(listing: DataFrame, out_root: str, checkpoint: str) -> None:
    """Write the new arrivals of each batch to ``arrivals``."""
    def handle(fresh: DataFrame, batch_id: int) -> None:
        fresh.select("path", "modified", "name", "source", "flow", "length").write.mode("overwrite").parquet(
            _batch_path(f"{out_root}/arrivals", batch_id))

    on_new_arrivals(listing, checkpoint, handle)


def route(arrived: DataFrame, routes: DataFrame) -> DataFrame:
    """Deliveries: each arrival to every target of its flow and source."""
    r = routes.select("flow", "source", "target").dropDuplicates(["flow", "source", "target"])
    parts = flow_parts(F.col("path"))
    j = arrived.withColumn("_rest", parts["rest"]).join(F.broadcast(r), ["flow", "source"])
    delivered = F.concat(F.lit("/flows/"), F.regexp_replace("target", "_", "/"), F.lit("/out/"), F.col("flow"),
                         F.lit("/"), F.col("_rest"))
    cols = ["path", "modified", "source", "flow", "target", delivered.alias("delivered_path"), "length"]
    cols += [c for c in ("content",) if c in arrived.columns]
    return j.select(*cols)


def run_flow_controller(listing: DataFrame, routes: DataFrame, out_root: str, checkpoint: str) -> None:
    """Archive every new arrival, then route it to its flow's targets.

    The archive copy (content and MD5) of a batch is written first, then its deliveries, and last the
    files at their delivered paths, where the newest version of a path stays.
    """
    def handle(fresh: DataFrame, batch_id: int) -> None:
        fresh.select("path", "modified", "length", F.md5("content").alias("md5"), "content").write.mode(
            "overwrite").parquet(_batch_path(f"{out_root}/archive", batch_id))
        deliveries = route(fresh, routes)
        deliveries.write.mode("overwrite").partitionBy("target", "flow").parquet(
            _batch_path(f"{out_root}/deliveries", batch_id))
        copy_files(deliveries, f"{out_root}/files")

    on_new_arrivals(listing, checkpoint, handle)


def copy_files(deliveries: DataFrame, files_root: str) -> int:
    """Write the content of the newest delivery of each path under ``files_root`` (executors write, atomically).

    Copies keep the time at which their original was modified. A copy that is newer than the delivery stays, so
    the order in which versions arrive does not matter.
    """
    import pandas as pd

    from astrolabe.sources.fits import AtomicFile, local_path

    def run(batches):
        n = 0
        for pdf in batches:
            for path, modified, content in zip(pdf["delivered_path"], pdf["micros"], pdf["content"]):
                target = f"{files_root}/{path.lstrip('/')}"
                there = local_path(target)
                if os.path.exists(there) and os.stat(there).st_mtime_ns > modified * 1000:
                    continue
                af = AtomicFile(target)
                af.fh.write(bytes(content))
                af.commit(modified * 1000)
                n += 1
        yield pd.DataFrame({"n": [n]})

    micros = F.coalesce(F.unix_micros("modified"), F.lit(0))
    rows = deliveries.where(F.col("content").isNotNull()).select("delivered_path", micros.alias("micros"), "content")
    newest = rows.groupBy("delivered_path").agg(F.max("micros").alias("micros"))
    last = rows.join(newest, ["delivered_path", "micros"], "left_semi")
    return sum(r.n for r in last.mapInPandas(run, "n long").collect())


FlowStep = Callable[[DataFrame], DataFrame]


def apply_flow_steps(arrived: DataFrame, steps: dict[str, Sequence[FlowStep]], extra: dict[str, str]) -> DataFrame:
    """Run each flow's ordered steps on that flow's rows only; other flows pass unchanged.

    ``extra`` names columns steps may add, with their types; flows that do not
    add them get nulls.
    """
    def fill(df: DataFrame) -> DataFrame:
        for c, t in extra.items():
            if c not in df.columns:
                df = df.withColumn(c, F.lit(None).cast(t))
        return df

    base_cols = arrived.columns
    parts = [fill(arrived.where(~F.col("flow").isin(list(steps)) | F.col("flow").isNull()))]
    for flow, chain in steps.items():
        df = arrived.where(F.col("flow") == flow)
        for step in chain:
            df = step(df)
        parts.append(fill(df).select(*base_cols, *extra))
    out = parts[0].select(*base_cols, *extra)
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_hooks(listing: DataFrame, steps: dict[str, Sequence[FlowStep]], extra: dict[str, str], out_root: str,
                 checkpoint: str) -> None:
    """Apply per-flow user steps to the new arrivals of each batch and write the results to ``hooked``."""
    def handle(fresh: DataFrame, batch_id: int) -> None:
        apply_flow_steps(fresh.drop("content"), steps, extra).write.mode("overwrite").parquet(
            _batch_path(f"{out_root}/hooked", batch_id))

    on_new_arrivals(listing, checkpoint, handle)


LINES = "file_name string, line_no int, line string"
SAMPLES = ("pid bigint, ts timestamp, type int, v_long bigint, v_double double, v_string string, file_name string, "
           "line_no int, day date")


def stream_ingest(lines: DataFrame, catalog: DataFrame, out_root: str, checkpoint: str) -> None:
    """Ingest sample lines as they arrive, with the batch import's rules.

    Lines of files whose kind is not yet known wait: each batch stores all lines that wait after it, and the
    next one starts from them. Accepted samples are appended by day, rejects beside them; ``ingested_samples``
    reduces repeated keys when it reads. No batch changes what another one wrote.
    """
    from astrolabe.operators import ingest as I

    spark = lines.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = _batch_path(f"{out_root}/pending", batch_id - 1)
        waited = spark.read.schema(LINES).parquet(before) if batch_id else spark.createDataFrame([], LINES)
        all_lines = I.distinct_lines(batch.select("file_name", "line_no", "line").unionByName(waited)).persist()
        try:
            I.file_kinds(all_lines).write.mode("overwrite").parquet(_batch_path(f"{out_root}/kinds", batch_id))
            known = read_batches(spark, f"{out_root}/kinds", "file_name string, kind string", batch_id + 1).select(
                "file_name", "kind").dropDuplicates(["file_name"])
            waiting = all_lines.join(known, "file_name", "left_anti").select("file_name", "line_no", "line")
            waiting.write.mode("overwrite").parquet(_batch_path(f"{out_root}/pending", batch_id))
            parsed = I.parse_samples(I.body_lines(all_lines, known, "samples"), catalog).persist()
            parsed.where(F.col("reason").isNotNull()).select(*I.REJECT_COLUMNS).write.mode("overwrite").parquet(
                _batch_path(f"{out_root}/rejects", batch_id))
            parsed.where(F.col("reason").isNull()).select(
                "pid", "ts", "type", "v_long", "v_double", "v_string", "file_name", "line_no", F.to_date("ts").alias("day")
            ).write.mode("overwrite").partitionBy("day").parquet(_batch_path(f"{out_root}/samples", batch_id))
            parsed.unpersist()
        finally:
            all_lines.unpersist()

    run_available(lines.where(F.col("file_name").isNotNull()).writeStream.foreachBatch(handle), checkpoint)


def ingested_samples(spark: SparkSession, out_root: str) -> DataFrame:
    """The samples of all batches, one for each ``(pid, ts)``: that of the last file and line."""
    from astrolabe.operators import ingest as I

    rows = read_batches(spark, f"{out_root}/samples", SAMPLES).drop("batch_id")
    return I.latest_per_key(rows, ["pid", "ts"]).withColumnRenamed("file_name", "source_file")


def stream_enrich(listing: DataFrame, enrich_batch: Callable[[DataFrame], DataFrame], out_root: str,
                  checkpoint: str) -> None:
    """Enrich products as their listings arrive; each batch also logs the products it had."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        enrich_batch(batch).write.mode("overwrite").parquet(_batch_path(f"{out_root}/rows", batch_id))
        batch.select(F.col("path").alias("product_id")).distinct().write.mode("overwrite").parquet(
            _batch_path(f"{out_root}/products", batch_id))

    run_available(listing.writeStream.foreachBatch(handle), checkpoint)


def latest_enrichment(spark: SparkSession, out_root: str, schema: str) -> DataFrame:
    """Each product's rows of the last batch that had it; a product listed again replaces its rows.

    Only batches that have listed their products count. Few products are listed again, so their earlier rows are left out by
    a table of these products; where there are none, the rows are read as they are.
    """
    listed = read_batches(spark, f"{out_root}/products", "product_id string")
    batches, last = F.collect_set("batch_id").alias("batches"), F.max("batch_id").alias("last")
    replaced = materialize(listed.groupBy("product_id").agg(batches, last).select("product_id", F.explode(F.filter(
        "batches", lambda b: b < F.col("last"))).alias("batch_id")))
    done = [r.batch_id for r in listed.select("batch_id").distinct().collect()]
    rows = read_batches(spark, f"{out_root}/rows", schema).where(F.col("batch_id").isin(done))
    if not replaced.isEmpty():
        rows = rows.join(replaced, ["product_id", "batch_id"], "left_anti")
    return rows.drop("batch_id")


def stream_latest_values(samples: DataFrame, out_root: str, checkpoint: str) -> None:
    """Keep a board of every parameter's newest sample; each batch writes the whole board, one row per parameter.

    The newest sample is that of greatest ``ts``, then ``storage_ts``, so neither order nor repeats matter.
    """
    newest = F.max(F.struct("ts", "storage_ts", numeric_value().alias("value"), F.col("v_string").alias("text"), "validity"))
    board = samples.groupBy("pid").agg(newest.alias("newest")).select("pid", "newest.*")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(f"{out_root}/board", batch_id))

    with state_on_disk(samples.sparkSession):
        run_available(board.writeStream.outputMode("complete").foreachBatch(handle), checkpoint)


def latest_values(spark: SparkSession, out_root: str) -> DataFrame:
    """The board after the last batch."""
    boards = read_batches(spark, f"{out_root}/board", "pid bigint, ts timestamp, storage_ts timestamp, value double, text string, "
                                                      "validity int")
    last = boards.agg(F.max("batch_id")).first()[0]
    return boards.where(F.col("batch_id") == F.lit(last)).drop("batch_id")
