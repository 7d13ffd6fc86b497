"""Streams over several batches: late files, part files, replays and rewritten files. All rows are made up."""

import datetime as dt
import os

import pytest

from astrolabe.streaming import flows

LISTING = "path string, length long, modified timestamp, content binary"


def day(n):
    return dt.datetime(2031, 5, n)


def listing(spark, folder, rows):
    spark.createDataFrame([(f"/flows/a/in/f/{p}", len(c), m, c) for p, m, c in rows], LISTING).coalesce(1).write.mode(
        "append").parquet(f"{folder}/file_arrivals.parquet")


def run(spark, folder, routes):
    out = f"{folder}/out"
    flows.run_flow_controller(flows.table_stream(spark, folder, "file_arrivals"), routes, out, f"{out}/progress")
    return flows.read_batches(spark, f"{out}/archive", "path string, modified timestamp")


@pytest.fixture
def routes(spark):
    return spark.createDataFrame([("f", "a", "b_c")], "flow string, source string, target string")


def test_late_files_are_archived_once_and_the_newest_version_is_delivered(spark, tmp_path, routes):
    folder = str(tmp_path)
    listing(spark, folder, [("x", day(14), b"new"), ("y", day(14), b"y"), ("y", day(14), b"y")])
    assert run(spark, folder, routes).count() == 2
    listing(spark, folder, [("x", day(1), b"old"), ("late", day(1), b"late"), ("y", day(14), b"y")])
    assert run(spark, folder, routes).count() == 4
    assert run(spark, folder, routes).count() == 4
    delivered = f"{folder}/out/files/flows/b/c/out/f"
    assert {n: open(os.path.join(delivered, n), "rb").read() for n in os.listdir(delivered)} == {
        "x": b"new", "y": b"y", "late": b"late"}


def test_a_batch_that_failed_is_replayed_without_gaps_or_repeats(spark, tmp_path, routes, monkeypatch):
    folder = str(tmp_path)
    listing(spark, folder, [("x", day(2), b"1"), ("y", day(3), b"2")])
    copy = flows.copy_files

    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr(flows, "copy_files", fail)
    with pytest.raises(Exception):
        run(spark, folder, routes)
    monkeypatch.setattr(flows, "copy_files", copy)
    assert run(spark, folder, routes).count() == 2


def test_lines_wait_for_their_header_over_batches(spark, tmp_path):
    folder, out = str(tmp_path), str(tmp_path / "out")
    catalog = spark.createDataFrame([(7, "P", "TM", 9)], "pid long, name string, sys_elem string, type int")

    def add(*lines):
        spark.createDataFrame(lines, flows.LINES).coalesce(1).write.mode("append").parquet(f"{folder}/import_lines.parquet")
        flows.stream_ingest(flows.table_stream(spark, folder, "import_lines"), catalog, out, f"{out}/progress")
        return sorted((r.v_long, r.source_file) for r in flows.ingested_samples(spark, out).collect())

    name = "TMImport_1.dat"
    assert add((name, 2, "P, 2031-121T00:00:00.000, 5")) == []
    assert add((name, 3, "P, 2031-122T00:00:00.000, 6")) == []
    assert add((name, 1, "Parameter, Time, Value")) == [(5, name), (6, name)]
    assert add((name, 4, "P, 2031-121T00:00:00.000, 8")) == [(6, name), (8, name)]


def test_enrichment_of_products_listed_once_is_read_without_a_shuffle(spark, tmp_path):
    from astrolabe.streaming import flows
    # Made-up results of three batches; the last one has product "a" again.
    for batch, products in enumerate((["a", "b"], ["c"], ["a"])):
        rows = spark.createDataFrame([(p, batch) for p in products], "product_id string, value int")
        rows.write.parquet(f"{tmp_path}/rows/batch_id={batch}")
        rows.select("product_id").write.parquet(f"{tmp_path}/products/batch_id={batch}")
        got = flows.latest_enrichment(spark, str(tmp_path), "product_id string, value int")
        assert {tuple(r) for r in got.collect()} == [{("a", 0), ("b", 0)}, {("a", 0), ("b", 0), ("c", 1)},
                                                     {("b", 0), ("c", 1), ("a", 2)}][batch]
        assert batch == 2 or "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
