"""Packet framing on hand-written bytes, and image operators on small frames."""

import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from astrolabe.operators import images as IM
from astrolabe.operators import packets as PK


def header_bytes(layout="current", comp=0x6010):
    size = PK.HEADER_SIZE[layout]
    body = bytearray(size)
    body[0:4] = b"\xff\xff\xff\xff"
    body[4:8] = struct.pack(">I", 7)
    body[8:10] = struct.pack(">H", comp)
    body[10:16] = (123456).to_bytes(6, "big")
    for i in range(12):
        body[16 + 8 * i:24 + 8 * i] = struct.pack(">Q", 2 ** 33 + i)
    body[size - 4:size] = b"\xff\xff\xff\xff"
    return bytes(body)


def science_bytes(position, pixels):
    payload = struct.pack(f"<{len(pixels)}H", *pixels)
    return (b"\xee\xee\xee\xee" + struct.pack(">I", 9) + struct.pack(">I", position)
            + struct.pack(">H", len(payload)) + b"\x00\x01" + payload + b"\x00\x02" + b"\xee\xee\xee\xee")


def half_row(ccd, col, row, pixels):
    return science_bytes(ccd << 26 | col << 13 | row, pixels)


def raw_df(spark, files):
    return spark.createDataFrame(files, "file_name string, layout string, content binary")


def test_framing_and_typing(spark):
    # Made-up packet files for the test: one ends in a stray word, the other is cut short inside a packet.
    good = header_bytes("current", 0x0000) + science_bytes(0x0D0A0005, [1, 2, 65535]) + b"\x12\x34\x56\x78"
    cut = header_bytes("old", 0x6010) + science_bytes(1, [5, 6])[:-3]
    raw = raw_df(spark, [("a.raw", "current", bytearray(good)), ("b.raw", "old", bytearray(cut))])
    pk = PK.scan_packets(raw)
    rows = {(r.file_name, r.offset): r for r in pk.collect()}
    assert rows[("a.raw", 0)].kind == "header" and rows[("a.raw", 254)].kind == "science"
    assert rows[("a.raw", 254 + 22 + 6)].kind == "error"
    assert rows[("b.raw", 132)].kind == "error"
    hdr = {r.file_name: r for r in PK.exposure_headers(pk, raw).collect()}
    assert (hdr["b.raw"].comp_mode, hdr["b.raw"].comp_type, hdr["b.raw"].block_size) == (1, 2, 16)
    assert hdr["a.raw"].durations[11] == 2 ** 33 + 11 and hdr["b.raw"].end_time is None
    assert [(r.header_no, r.comp_type) for r in PK.packet_context(pk).collect()] == [(1, 0)]
    sci = PK.science_packets(pk).collect()
    assert len(sci) == 1
    s = sci[0]
    assert (s.ccd, s.col, s.row, s.compressed, list(s.pixels)) == (3, 2128, 5, False, [1, 2, 65535])
    acc = {r.file_name: r for r in PK.packet_accounting(raw, pk).collect()}
    assert (acc["a.raw"].n_headers, acc["a.raw"].n_science, list(acc["a.raw"].per_header)) == (1, 1, [1])
    assert acc["a.raw"].stop_offset == 282 and acc["a.raw"].error.startswith("unexpected")


def test_packets_follow_the_latest_header(spark):
    # Made-up packet files for the test: packets before any header, a header without packets, and an empty file.
    science = science_bytes(1, [5, 6])
    content = science + header_bytes(comp=0) + science * 2 + header_bytes(comp=0x6010) + header_bytes(comp=0x1020) + science
    raw = raw_df(spark, [("a.raw", "current", bytearray(content)), ("b.raw", "current", bytearray())])
    packets = PK.scan_packets(raw)
    got = PK.packet_context(packets).orderBy("offset").collect()
    assert [(r.header_no, r.comp_mode, r.comp_type, r.block_size) for r in got] == [
        (0, None, None, None), (1, 0, 0, 0), (1, 0, 0, 0), (3, 0, 1, 32)]
    assert [r.compressed for r in PK.science_packets(packets).orderBy("offset").collect()] == [None, False, False, True]
    acc = {r.file_name: r for r in PK.packet_accounting(raw, packets).collect()}
    assert (acc["a.raw"].n_headers, acc["a.raw"].n_science, acc["a.raw"].per_header, acc["a.raw"].orphans) == (3, 4, [2, 0, 1], 1)
    assert (acc["a.raw"].stop_offset, acc["a.raw"].error) == (len(content), None)
    assert (acc["b.raw"].n_headers, acc["b.raw"].per_header, acc["b.raw"].stop_offset) == (0, [], 0)


def frame_rows(spark, rows=4, cols=4):
    data = [(1, 0, y, [cols * y + x for x in range(cols)]) for y in range(rows)]
    return spark.createDataFrame(data, "image_id long, ext int, y int, pixels array<int>")


def as_grid(df, key):
    out = {}
    for r in df.collect():
        out.setdefault(r[key], {})[r.y] = list(r.pixels)
    return {k: [v[y] for y in sorted(v)] for k, v in out.items()}


def test_split_and_readout_examples(spark):
    f = frame_rows(spark)
    assert as_grid(IM.split_physical(f), "quadrant") == {0: [[0, 1], [4, 5]], 1: [[2, 3], [6, 7]],
                                                         2: [[8, 9], [12, 13]], 3: [[10, 11], [14, 15]]}
    assert as_grid(IM.readout_quadrants(f), "quadrant") == {"E": [[0, 1], [4, 5]], "F": [[3, 2], [7, 6]],
                                                            "H": [[12, 13], [8, 9]], "G": [[15, 14], [11, 10]]}


@settings(max_examples=4, deadline=None)
@given(h=st.integers(1, 3), w=st.integers(1, 3))
def test_assemble_physical_undoes_readout(spark, h, w):
    rows, cols = 2 * h, 2 * w
    frame = frame_rows(spark, rows, cols)
    quads = IM.readout_quadrants(frame)
    ext = {"E": 1, "F": 2, "H": 3, "G": 4}
    as_ext = spark.createDataFrame([(r.image_id, ext[r.quadrant], r.y, r.pixels) for r in quads.collect()],
                                   "image_id long, ext int, y int, pixels array<int>")
    back = as_grid(IM.assemble_physical(as_ext), "image_id")[1]
    assert back == [[cols * y + x for x in range(cols)] for y in range(rows)]


def test_split_data_and_assemble_science(spark):
    frame = frame_rows(spark, 8, 4)
    parts = IM.split_data(frame)
    as_ext = spark.createDataFrame([(r.image_id, r.quadrant + 1, r.y, r.pixels) for r in parts.collect()],
                                   "image_id long, ext int, y int, pixels array<int>")
    back = as_grid(IM.assemble_science(as_ext), "image_id")[1]
    expected = [[4 * y + x for x in range(4)] for y in range(8)]
    for y in (2, 3, 4, 5):
        expected[y] = [0, 0, 0, 0]
    assert back == expected


def test_histogram_counts_every_pixel(spark):
    f = frame_rows(spark, 3, 5)
    h = IM.pixel_histogram(f).collect()
    assert sum(r["count"] for r in h) == 15


@pytest.mark.parametrize("b,n,q,ext", [(1, 6, 1, 1), (1, 1, 3, 21), (1, 1, 1, 23), (6, 1, 2, 144)])
def test_focal_plane_numbers(spark, b, n, q, ext):
    from pyspark.sql import functions as F
    ccd = 6 * (b - 1) + n - 1
    quad = "EFGH"[q - 1]
    got = spark.range(1).select(IM.focal_plane_ext(F.lit(ccd), F.lit(quad)).alias("e")).first().e
    assert got == ext


def test_assemble_frames_against_direct_placement(spark, data_dir):
    """Frames equal a sequential placement of the same files' packets in NumPy."""
    import numpy as np
    import pandas as pd

    from astrolabe.plans import detector
    raw = pd.read_parquet(f"{data_dir}/raw_files.parquet")
    frames = {}
    for f in raw.itertuples():
        exposure, comp = 0, None
        for _, offset, kind, head, payload, _, _ in PK.frame_file(f.file_name, f.layout, bytes(f.content)):
            if kind == "header":
                exposure += 1
                comp = (int.from_bytes(head[8:10], "big") >> 12) & 3
            elif kind == "science" and comp == 0:
                pos = int.from_bytes(head[8:12], "big")
                ccd, col, row = pos >> 26, (pos >> 13) & 8191, pos & 8191
                px = np.frombuffer(payload[: len(payload) // 2 * 2], dtype="<u2").astype(np.int64)
                if row >= PK.FRAME_ROWS or len(px) != PK.HALF:
                    continue
                frame = frames.setdefault((f.file_name, exposure, ccd), np.zeros((PK.FRAME_ROWS, PK.FRAME_COLS), np.int64))
                if col < PK.HALF:
                    frame[row, :PK.HALF] = px
                else:
                    frame[row, PK.HALF:] = px[::-1]
    got = detector.assemble_frames(spark, data_dir).collect()
    assert len(got) == len(frames) * PK.FRAME_ROWS
    for r in got:
        assert list(r.pixels) == frames[(r.file_name, r.exposure, r.ccd)][r.y].tolist()


def test_packet_accounting_against_direct_framing(spark, data_dir):
    """Per-file counts equal a sequential reading of the same bytes."""
    import pandas as pd

    from astrolabe.plans import detector
    raw = pd.read_parquet(f"{data_dir}/raw_files.parquet")
    got = {r.file_name: r for r in detector.packet_accounting(spark, data_dir).collect()}
    for f in raw.itertuples():
        packets = PK.frame_file(f.file_name, f.layout, bytes(f.content))
        per_header, orphans, errors = [], 0, [p for p in packets if p[2] == "error"]
        for p in packets:
            if p[2] == "header":
                per_header.append(0)
            elif p[2] == "science":
                if per_header:
                    per_header[-1] += 1
                else:
                    orphans += 1
        g = got[f.file_name]
        assert (g.bytes, g.n_headers, g.n_science) == (len(f.content), len(per_header), sum(per_header) + orphans)
        assert list(g.per_header) == per_header and g.orphans == orphans
        assert g.stop_offset == (errors[0][1] if errors else len(f.content))
        assert g.error == (errors[0][6] if errors else None)


def test_science_packets_against_direct_framing(spark, data_dir):
    """Typed science packets equal a sequential reading: position fields, CRCs, flags and pixels."""
    import numpy as np
    import pandas as pd

    from astrolabe.plans import detector
    raw = pd.read_parquet(f"{data_dir}/raw_files.parquet")
    expected = {}
    for f in raw.itertuples():
        comp = None
        for _, offset, kind, head, payload, tail, _ in PK.frame_file(f.file_name, f.layout, bytes(f.content)):
            if kind == "header":
                comp = (int.from_bytes(head[8:10], "big") >> 12) & 3
            elif kind == "science":
                pos = int.from_bytes(head[8:12], "big")
                px = (np.frombuffer(payload[: len(payload) // 2 * 2], dtype="<u2").tolist() if comp == 0 else None)
                expected[(f.file_name, offset)] = (pos >> 26, (pos >> 13) & 8191, pos & 8191,
                                                   int.from_bytes(head[12:14], "big"), int.from_bytes(tail[:2], "big"),
                                                   None if comp is None else comp != 0, px)
    got = detector.science_packets(spark, data_dir).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r.file_name, r.offset)]
        assert (r.ccd, r.col, r.row, r.length, r.data_crc, r.compressed) == e[:6]
        assert (None if r.pixels is None else list(r.pixels)) == e[6]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_exposure_headers_against_direct_unpacking(spark, folder):
    """Typed header fields equal big-endian unpacking of the header bytes at each layout's offsets."""
    import os

    import pandas as pd

    from astrolabe.plans import detector
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    raw = pd.read_parquet(f"{data_dir}/raw_files.parquet")
    offsets = {"current": (126, 132, 248), "previous": (122, 128, 240), "old": (None, None, 126)}

    def u(b, o, n):
        return int.from_bytes(b[o:o + n], "big")

    expected = {}
    for f in raw.itertuples():
        end_o, seq_o, crc_o = offsets[f.layout]
        for _, offset, kind, head, _, _, _ in PK.frame_file(f.file_name, f.layout, bytes(f.content)):
            if kind == "header":
                comp = u(head, 8, 2)
                expected[(f.file_name, offset)] = (
                    u(head, 4, 4), comp >> 14, (comp >> 12) & 3, comp & 4095, u(head, 10, 6),
                    [u(head, 16 + 8 * i, 8) for i in range(12)], u(head, 112, 4),
                    None if end_o is None else u(head, end_o, 6), None if seq_o is None else u(head, seq_o, 2),
                    u(head, crc_o, 2))
    got = detector.exposure_headers(spark, data_dir).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r.file_name, r.offset)]
        assert (r.op_id, r.comp_mode, r.comp_type, r.block_size, r.start_time) == e[:5]
        assert [int(d) for d in r.durations] == e[5]
        assert (r.image_size, r.end_time, r.seq_id, r.crc) == e[6:]


def made_up_science(spark, packets):
    """Typed packets of one exposure with made-up pixels: (ccd, col, row, pixels)."""
    return spark.createDataFrame([("a.raw", i, 1, *p[:3], False, p[3]) for i, p in enumerate(packets)],
                                 "file_name string, offset long, header_no int, ccd int, col int, row int, compressed boolean, pixels array<int>")


def test_frames_of_few_packets_are_the_work_of_many_tasks(spark):
    from pyspark.sql import functions as F
    frames = PK.assemble_frames(made_up_science(spark, [(0, 0, 5, [1, 2]), (0, 2, 5, [3, 4])]), rows=400, half=2)
    lines = frames.withColumn("task", F.spark_partition_id()).collect()
    assert len(lines) == 400 and {r.y: list(r.pixels) for r in lines}[5] == [1, 2, 4, 3]
    assert len({r.task for r in lines}) > 1


def test_assembly_decodes_pixels_once(spark):
    # Made-up packet files for the test: half rows of the right size, with a byte too many, and of one pixel less and more.
    ramp = list(range(PK.HALF))
    odd = bytearray(half_row(0, 0, 2, [*ramp, 0]))
    odd[12:14] = struct.pack(">H", 2 * PK.HALF + 1)
    del odd[16 + 2 * PK.HALF]
    content = (header_bytes(comp=0) + half_row(0, 0, 1, ramp) + bytes(odd) + half_row(0, 0, 3, ramp[1:]) + half_row(1, 0, 4, [*ramp, 0])
               + header_bytes(comp=0x1000) + half_row(2, 0, 5, ramp))
    raw = raw_df(spark, [("a.raw", "current", bytearray(half_row(3, 0, 6, ramp) + content))])
    frames = PK.assemble_frames(PK.science_packets(PK.scan_packets(raw)))
    assert {(r.exposure, r.ccd, r.y) for r in frames.collect() if list(r.pixels[:PK.HALF]) == ramp} == {(1, 0, 1), (1, 0, 2)}
    assert frames.count() == PK.FRAME_ROWS
    assert frames._jdf.queryExecution().sparkPlan().toString().count("le_u16(") == 1


def test_empty_lines_are_stored_as_nulls_and_returned_as_zeros(spark, tmp_path):
    import glob

    from astrolabe.plans import detector
    from astrolabe.session import checkpoint_root
    # Made-up packet file for the test: a left half row twice, a right half row, and a half row of zeros.
    ramp = list(range(PK.HALF))
    content = (header_bytes(comp=0) + half_row(5, 0, 7, [9] * PK.HALF) + half_row(5, 0, 7, ramp) + half_row(5, PK.HALF, 4000, ramp)
               + half_row(5, 0, 8, [0] * PK.HALF))
    raw_df(spark, [("a.raw", "current", bytearray(content)), ("empty.raw", "current", bytearray())]).write.parquet(
        f"{tmp_path}/raw_files.parquet")
    earlier = set(glob.glob(f"{checkpoint_root(spark)}/tables/*"))
    lines = detector.raw_to_frames(spark, str(tmp_path), out_dir=f"{tmp_path}/out").collect()
    assert len(lines) == 2 * PK.FRAME_ROWS
    assert {(r.quadrant, r.y): list(r.pixels) for r in lines if any(r.pixels)} == {("E", 7): ramp, ("G", 171): ramp}
    assert all(len(r.pixels) == PK.HALF for r in lines)
    stored = [spark.read.parquet(t) for t in set(glob.glob(f"{checkpoint_root(spark)}/tables/*")) - earlier]
    frames, = (t for t in stored if t.columns == ["file_name", "exposure", "ccd", "y", "pixels"])
    assert {r.y for r in frames.where("pixels IS NOT NULL").collect()} == {7, 8, 4000} and frames.count() == PK.FRAME_ROWS
    sums = {r.ext: r.pixel_sum for r in spark.read.parquet(f"{tmp_path}/out/written").collect()}
    assert len(sums) == 4 and sorted(sums.values()) == [0, 0, sum(ramp), sum(ramp)]


def test_packets_leave_in_bounded_batches():
    import pyarrow as pa
    # Made-up packet file for the test: one header and many small packets.
    content = header_bytes(comp=0) + science_bytes(1, [5, 6]) * 2500
    files = pa.RecordBatch.from_pydict({"file_name": ["a.raw"] * 2, "layout": ["current"] * 2, "content": [content] * 2})
    sizes = [batch.num_rows for batch in PK._frame_batches(iter([files]))]
    assert sum(sizes) == 2 * 2501 and max(sizes) <= 1000


def test_files_of_almost_empty_frames_are_small(spark, tmp_path):
    import os

    from astrolabe.plans import detector
    # Made-up packet file for the test: one half row of one CCD.
    content = header_bytes(comp=0) + science_bytes(5, list(range(PK.HALF)))
    raw_df(spark, [("a.raw", "current", bytearray(content))]).write.parquet(f"{tmp_path}/raw_files.parquet")
    lines = detector.raw_to_frames(spark, str(tmp_path), out_dir=f"{tmp_path}/out")
    assert lines.count() == 2 * PK.FRAME_ROWS
    assert os.path.getsize(f"{tmp_path}/out/files/a_exp001.fits") < 1_000_000  # four images of 9 MB each
