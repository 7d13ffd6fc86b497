"""Raw detector packet files: framing, typed headers and packets, and frame assembly.

A raw file is a sequence of exposure headers (start mark ``FFFFFFFF``) and
science packets (start mark ``EEEEEEEE``). Framing a file is inherently
sequential, so it runs once per file inside a task (``mapInArrow``), which also
gives each packet the number and settings of the header before it; every later
step (typing headers and packets, placing half rows into frames) is built-in
column expressions and groupings per output line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from astrolabe.operators.images import focal_plane_ext, focal_plane_name

HEADER_MARK = 0xFFFFFFFF
SCIENCE_MARK = 0xEEEEEEEE

# Exposure header sizes in bytes by layout version.
HEADER_SIZE = {"current": 254, "previous": 246, "old": 132}

# Science packet: mark, operation id, position, length, header CRC before the payload; data CRC and end mark after.
SCIENCE_HEAD = 16
SCIENCE_TAIL = 6

#: Packets that leave a task in one batch.
PACKETS_AT_ONCE = 1000

PACKET_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("offset", T.LongType()),
    T.StructField("kind", T.StringType()), T.StructField("head", T.BinaryType()),
    T.StructField("payload", T.BinaryType()), T.StructField("tail", T.BinaryType()),
    T.StructField("error", T.StringType()), T.StructField("header_no", T.IntegerType()),
    T.StructField("settings", T.IntegerType()),
])


def frame_file(name: str, layout: str, data: bytes) -> list[tuple]:
    """Split one file's bytes into packet rows; framing stops at the first error."""
    out: list[tuple] = []
    size = HEADER_SIZE.get(layout)
    n = len(data)
    pos = 0
    while pos < n:
        if pos + 4 > n:
            out.append((name, pos, "error", None, None, None, "incomplete word at end of file"))
            break
        word = int.from_bytes(data[pos:pos + 4], "big")
        if word == HEADER_MARK:
            if size is None:
                out.append((name, pos, "error", None, None, None, f"unknown header layout {layout!r}"))
                break
            if pos + size > n:
                out.append((name, pos, "error", None, None, None, "header packet runs past end of file"))
                break
            out.append((name, pos, "header", data[pos:pos + size], None, None, None))
            pos += size
        elif word == SCIENCE_MARK:
            if pos + SCIENCE_HEAD > n:
                out.append((name, pos, "error", None, None, None, "science packet runs past end of file"))
                break
            length = int.from_bytes(data[pos + 12:pos + 14], "big")
            if length == 0:
                out.append((name, pos, "error", None, None, None, "science packet with zero data length"))
                break
            total = SCIENCE_HEAD + length + SCIENCE_TAIL
            if pos + total > n:
                out.append((name, pos, "error", None, None, None, "science packet runs past end of file"))
                break
            out.append((name, pos, "science", data[pos:pos + SCIENCE_HEAD],
                        data[pos + SCIENCE_HEAD:pos + SCIENCE_HEAD + length],
                        data[pos + SCIENCE_HEAD + length:pos + total], None))
            pos += total
        else:
            out.append((name, pos, "error", None, None, None, f"unexpected word {word:08X}"))
            break
    return out


def with_settings(packets: list[tuple]) -> list[tuple]:
    """Add the number of the latest header up to each packet (0 if none) and its compression word."""
    number, settings, out = 0, None, []
    for packet in packets:
        if packet[2] == "header":
            number, settings = number + 1, int.from_bytes(packet[3][8:10], "big")
        out.append((*packet, number, settings))
    return out


def _frame_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("file_name", pa.string()), ("offset", pa.int64()), ("kind", pa.string()),
                        ("head", pa.binary()), ("payload", pa.binary()), ("tail", pa.binary()),
                        ("error", pa.string()), ("header_no", pa.int32()), ("settings", pa.int32())])
    for batch in batches:
        for file in zip(batch["file_name"], batch["layout"], batch["content"]):
            name, layout, content = (v.as_py() for v in file)
            rows = with_settings(frame_file(name, layout, content or b""))
            for at in range(0, len(rows), PACKETS_AT_ONCE):
                yield pa.RecordBatch.from_arrays([pa.array(list(col), type=f.type) for col, f in
                                                  zip(zip(*rows[at:at + PACKETS_AT_ONCE]), schema)], schema=schema)


def scan_packets(raw: DataFrame) -> DataFrame:
    """One row per packet of every raw file (``header``, ``science`` or a final ``error``).

    ``header_no`` and ``settings`` are the number and the compression word of the header before it in its file.

    Files are spread over tasks by the scan; each task frames its files one at
    a time and streams their packets out as Arrow batches.
    """
    return raw.select("file_name", "layout", "content").mapInArrow(_frame_batches, PACKET_SCHEMA)


def be_uint(col: str, offset: int | str, nbytes: int, as_decimal: bool = False) -> str:
    """SQL text: big-endian unsigned integer of ``nbytes`` at a 0-based byte offset of a binary column."""
    pos = f"({offset}) + 1"
    text = f"conv(hex(substring({col}, {pos}, {nbytes})), 16, 10)"
    return f"CAST({text} AS DECIMAL(20,0))" if as_decimal else f"CAST({text} AS BIGINT)"


def _layout_offset(current: int | None, previous: int | None, old: int | None) -> str:
    parts = []
    for name, off in (("current", current), ("previous", previous), ("old", old)):
        if off is not None:
            parts.append(f"WHEN layout = '{name}' THEN {off}")
    return "CASE " + " ".join(parts) + " END"


def compression() -> list[Column]:
    """Mode, type and block size of compression from a header's compression word."""
    word = F.col("settings")
    return [F.shiftright(word, 14).alias("comp_mode"), F.shiftright(word, 12).bitwiseAND(3).alias("comp_type"),
            word.bitwiseAND(4095).alias("block_size")]


def exposure_headers(packets: DataFrame, raw: DataFrame) -> DataFrame:
    """Typed exposure headers of all three layouts; fields a layout lacks are null."""
    h = packets.where(F.col("kind") == "header").join(raw.select("file_name", "layout"), "file_name")

    def e(sql: str) -> Column:
        return F.expr(sql)

    end_off = _layout_offset(126, 122, None)
    seq_off = _layout_offset(132, 128, None)
    cfg3_off = _layout_offset(134, 130, None)
    ver_off = _layout_offset(136, 132, None)
    rc_off = _layout_offset(160, 156, None)
    tab_off = _layout_offset(162, 158, None)
    crc_off = _layout_offset(248, 240, 126)
    sw = (f"CASE WHEN layout = 'current' THEN {be_uint('head', 242, 4)} "
          f"WHEN layout = 'previous' THEN {be_uint('head', 238, 2)} END")
    return h.select(
        "file_name", "offset", "layout",
        e(be_uint("head", 4, 4)).alias("op_id"),
        *compression(),
        e(be_uint("head", 10, 6)).alias("start_time"),
        e(f"transform(sequence(0, 11), i -> {be_uint('head', '16 + 8 * i', 8, as_decimal=True)})").alias(
            "durations"),
        e(be_uint("head", 112, 4)).alias("image_size"),
        e(f"CAST({be_uint('head', 116, 2)} AS INT)").alias("v_start"),
        e(f"CAST({be_uint('head', 118, 2)} AS INT)").alias("v_end"),
        e(f"CAST({be_uint('head', 120, 2)} AS INT)").alias("mdu_size"),
        e(be_uint("head", end_off, 6)).alias("end_time"),
        e(f"CAST({be_uint('head', seq_off, 2)} AS INT)").alias("seq_id"),
        e(f"CAST({be_uint('head', cfg3_off, 2)} AS INT)").alias("config_3d"),
        e(f"CASE WHEN layout <> 'old' THEN transform(sequence(0, 11), i -> "
          f"CAST({be_uint('head', f'{ver_off} + 2 * i', 2)} AS INT)) END").alias("seq_versions"),
        e(f"CAST({be_uint('head', rc_off, 2)} AS INT)").alias("readout_count"),
        e(f"CASE WHEN layout <> 'old' THEN transform(sequence(0, 2), i -> "
          f"CAST({be_uint('head', f'{tab_off} + 2 * i', 2)} AS INT)) END").alias("config_tables"),
        e(sw).alias("sw_version"),
        e(f"CASE WHEN layout = 'current' THEN CAST({be_uint('head', 246, 2)} AS INT) END").alias("rsu_status"),
        e(f"CAST({be_uint('head', crc_off, 2)} AS INT)").alias("crc"),
    )


def packet_context(packets: DataFrame) -> DataFrame:
    """Each science packet with the compression settings of the latest header before it in its file."""
    return packets.where(F.col("kind") == "science").select("file_name", "offset", "header_no", *compression())


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def le_u16(payload: pa.Array) -> pa.Array:
    """Payload bytes read as little-endian unsigned 16-bit pixels (an odd last byte is ignored)."""
    whole = [None if b is None else b[: len(b) // 2 * 2] for b in payload.to_pylist()]
    pixels = np.frombuffer(b"".join(b or b"" for b in whole), dtype="<u2").astype(np.int32)
    ends = np.cumsum([0, *(len(b or b"") // 2 for b in whole)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pixels), mask=pa.array([b is None for b in whole], pa.bool_()))


def science_packets(packets: DataFrame) -> DataFrame:
    """Typed science packets; uncompressed payloads become 16-bit pixels."""
    s = packets.where(F.col("kind") == "science").select("*", *compression())
    pos = F.expr(be_uint("head", 8, 4))
    comp = F.col("comp_type")
    return s.select(
        "file_name", "offset", F.expr(be_uint("head", 4, 4)).alias("op_id"),
        F.shiftright(pos, 26).cast("int").alias("ccd"),
        F.shiftright(pos, 13).bitwiseAND(8191).cast("int").alias("col"), pos.bitwiseAND(8191).cast("int").alias("row"),
        F.expr(f"CAST({be_uint('head', 12, 2)} AS INT)").alias("length"),
        F.expr(f"CAST({be_uint('head', 14, 2)} AS INT)").alias("head_crc"),
        F.expr(f"CAST({be_uint('tail', 0, 2)} AS INT)").alias("data_crc"),
        F.when(comp.isNotNull(), comp != 0).alias("compressed"),
        F.when(comp == 0, le_u16("payload")).alias("pixels"),
        "header_no",
    )


def packet_accounting(raw: DataFrame, packets: DataFrame) -> DataFrame:
    """Per file: bytes, packet counts, science packets per header, orphans and where framing stopped."""
    kind, number, n = F.col("kind"), F.col("header_no"), F.col("n_science")
    per_header = packets.groupBy("file_name", "header_no").agg(
        F.count_if(kind == "science").alias("n_science"), F.max(F.when(kind == "error", F.col("offset"))).alias("stop_offset"),
        F.max("error").alias("error"))
    headers = F.sort_array(F.collect_list(F.when(number > 0, F.struct("header_no", "n_science"))))
    files = per_header.groupBy("file_name").agg(
        F.max(number).cast("long").alias("n_headers"), F.sum(n).alias("n_science"),
        F.transform(headers, lambda h: h["n_science"]).alias("per_header"), F.sum(F.when(number == 0, n)).alias("orphans"),
        F.max("stop_offset").alias("stop_offset"), F.max("error").alias("error"))
    size = raw.select("file_name", F.length("content").cast("long").alias("bytes"))
    return size.join(files, "file_name", "left").select(
        "file_name", "bytes", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_headers", "n_science")),
        F.coalesce("per_header", F.array().cast("array<bigint>")).alias("per_header"),
        F.coalesce("orphans", F.lit(0)).cast("long").alias("orphans"), F.coalesce("stop_offset", "bytes").alias("stop_offset"), "error")


# Frame geometry of packet data: 4172 rows of 4256 columns; each packet carries a half row.
FRAME_ROWS, FRAME_COLS, HALF = 4172, 4256, 2128


def fill_lines(frames: DataFrame, half: int = HALF) -> DataFrame:
    """Frames whose empty lines, kept as nulls, are lines of zeros."""
    return frames.withColumn("pixels", F.coalesce("pixels", F.array_repeat(F.lit(0), 2 * half)))


def assemble_frames(sci: DataFrame, rows: int = FRAME_ROWS, half: int = HALF, fill: bool = True) -> DataFrame:
    """Place uncompressed half rows into CCD frames: the left half as is, the right half reversed.

    Of several packets for one half row the greatest offset wins. Missing
    halves and rows are zeros; every CCD with at least one placed packet gets
    all its rows. Work is grouped per output line, never per frame. Few packets make many lines, so lines are
    dealt to a fixed number of tasks instead of one that follows from the size of the packets.
    Pixels are counted by the packet's ``length`` in bytes, where there is one, as their own size would need them decoded first.
    Without ``fill``, lines that got no packet have null pixels, which cost little to store; ``fill_lines`` completes them.
    """
    n_pixels = F.expr("length div 2") if "length" in sci.columns else F.size("pixels")
    placed = sci.where((F.col("compressed") == F.lit(False)) & (F.col("row") < rows) & (n_pixels == half)).select(
        "file_name", F.col("header_no").alias("exposure"), "ccd", F.col("row").alias("y"), "offset",
        (F.col("col") >= half).alias("_right"), "pixels")
    key = ["file_name", "exposure", "ccd", "y"]
    halves = placed.groupBy(*key).agg(
        F.max_by(F.when(~F.col("_right"), F.col("pixels")), F.when(~F.col("_right"), F.col("offset"))).alias("_l"),
        F.max_by(F.when(F.col("_right"), F.col("pixels")), F.when(F.col("_right"), F.col("offset"))).alias("_r"))
    ccds = placed.select("file_name", "exposure", "ccd").distinct()
    grid = ccds.select("file_name", "exposure", "ccd", F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("y"))
    tasks = int(sci.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grid, halves = grid.repartition(tasks, *key), halves.repartition(tasks, *key)
    zeros = F.array_repeat(F.lit(0), half)
    line = F.concat(F.coalesce("_l", zeros), F.coalesce(F.reverse("_r"), zeros))
    frames = grid.join(halves, key, "left").select(
        *key, F.when(F.col("_l").isNotNull() | F.col("_r").isNotNull(), line).alias("pixels"))
    return fill_lines(frames, half) if fill else frames


def focal_plane_layout(packets: DataFrame, sci: DataFrame, half_rows: int = FRAME_ROWS // 2, half: int = HALF) -> DataFrame:
    """Number, name and packet count of the 144 quadrant extensions of each exposure.

    CCD ``n`` of block ``b`` and its quadrants E, F, G and H make up names like ``CCD_1-6.1``. An exposure
    without packets has all extensions, with counts of 0. Packets before any header, or of a CCD
    that does not exist, count nowhere.
    """
    low, left = F.col("row") < half_rows, F.col("col") < half
    quadrant = F.when(low & left, "E").when(low, "F").when(left, "H").otherwise("G")
    counts = sci.groupBy("file_name", F.col("header_no").alias("exposure"), "ccd", quadrant.alias("quadrant")).agg(
        F.count("*").alias("n"))
    exposures = packets.where(F.col("kind") == "header").groupBy("file_name").agg(F.count("*").cast("int").alias("m")).select(
        "file_name", F.explode(F.sequence(F.lit(1), "m")).alias("exposure"))
    every = exposures.select("*", F.explode(F.sequence(F.lit(0), F.lit(35))).alias("ccd")).select(
        "*", F.explode(F.array(*map(F.lit, "EFGH"))).alias("quadrant"))
    place = F.col("ccd"), F.col("quadrant")
    return every.join(counts, ["file_name", "exposure", "ccd", "quadrant"], "left").select(
        "file_name", "exposure", focal_plane_ext(*place).alias("ext"), focal_plane_name(*place).alias("name"), "ccd", "quadrant",
        F.coalesce("n", F.lit(0)).alias("n_packets"))


def frames_to_readout(frames: DataFrame, rows: int = FRAME_ROWS, half: int = HALF) -> DataFrame:
    """Cut assembled CCD frames into readout-oriented quadrants with focal-plane extension numbers."""
    h = rows // 2
    low = F.col("y") < h
    qy = F.when(low, F.col("y")).otherwise(rows - 1 - F.col("y")).cast("int")
    left = F.slice("pixels", 1, half)
    right = F.reverse(F.slice("pixels", half + 1, half))
    parts = F.array(F.struct(F.when(low, "E").otherwise("H").alias("quadrant"), left.alias("qpixels")),
                    F.struct(F.when(low, "F").otherwise("G").alias("quadrant"), right.alias("qpixels")))
    q = frames.select("file_name", "exposure", "ccd", qy.alias("qy"), F.inline(parts))
    return q.select("file_name", "exposure", "ccd", "quadrant", focal_plane_ext(F.col("ccd"), F.col("quadrant")).alias(
        "ext"), F.col("qy").alias("y"), F.col("qpixels").alias("pixels"))


def assemble_reordered(decoded: DataFrame, half: int = HALF, rows: int = FRAME_ROWS, cols: int = FRAME_COLS
                       ) -> DataFrame:
    """Place decoded reordered packets: each spans four rows (two near the middle) of one quadrant.

    One output row per placed pixel; of two packets placing one pixel, the
    greater offset wins.
    """
    mid = rows // 2
    r0, c0 = F.col("row"), F.col("col")
    k = F.when(r0.between(mid - 1, mid + 2), 2).otherwise(4)
    w = (F.lit(half) / k).cast("int")
    px = decoded.select("file_name", F.col("header_no").alias("exposure"), "ccd", "row", "col", "offset",
                        F.posexplode("pixels").alias("i", "value"))
    px = px.withColumn("_k", k).withColumn("_w", w)
    r = (F.col("i") / F.col("_w")).cast("int")
    j = F.col("i") % F.col("_w")
    low, left = r0 < mid, c0 < half
    y = F.when(low, r0 + r).otherwise(r0 - r)
    x = F.when(left, c0 + j).otherwise(F.lit(cols - 1) - (c0 - half - F.col("_w") + 1 + j))
    placed = px.where(r < F.col("_k")).select("file_name", "exposure", "ccd", y.alias("y"), x.alias("x"),
                                              "offset", "value")
    placed = placed.where((F.col("y") >= 0) & (F.col("y") < rows) & (F.col("x") >= 0) & (F.col("x") < cols))
    key = ["file_name", "exposure", "ccd", "y", "x"]
    return placed.groupBy(*key).agg(F.max_by("value", "offset").alias("value")).select(
        "file_name", "exposure", "ccd", F.col("y").cast("int"), F.col("x").cast("int"), F.col("value").cast("int"))
