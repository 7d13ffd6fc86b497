"""FITS round trips and stream restarts on small inputs."""

import os
import tempfile

import numpy as np


def test_stream_restart_adds_nothing(spark, data_dir):
    from astrolabe.plans import streams
    out = tempfile.mkdtemp(prefix="stream-test-")
    first = streams.stream_arrivals(spark, data_dir, out_root=out).count()
    again = streams.stream_arrivals(spark, data_dir, out_root=out).count()
    assert first == again > 0


def test_stream_ingest_equals_batch(spark, data_dir):
    from astrolabe.operators import ingest as I
    from astrolabe.plans import streams
    from astrolabe.sources.tables import read_table
    out = tempfile.mkdtemp(prefix="stream-ingest-")
    streamed = streams.stream_ingest(spark, data_dir, out_root=out)
    batch = I.ingest_samples(read_table(spark, data_dir, "import_lines"), read_table(spark, data_dir, "param_defs"))
    cols = ["pid", "ts", "v_long", "v_double", "v_string", "source_file"]
    assert streamed.select(*cols).exceptAll(batch["samples"].select(*cols)).count() == 0
    assert batch["samples"].select(*cols).exceptAll(streamed.select(*cols)).count() == 0
    again = streams.stream_ingest(spark, data_dir, out_root=out)
    assert again.count() == streamed.count()
