"""Decoding of stored sample cells: a row key plus a protobuf-encoded sample record.

The row key is a 3-byte big-endian pid followed by an 8-byte big-endian
microsecond time. The record carries storage time, validity, the value type
code and the value in the field its type selects. Cells are independent, so
decoding is a per-row step over Arrow batches on every executor; the wire
format is read directly (varints, zigzag integers and fixed-width floats).
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Field numbers of the sample record.
F_PID, F_GEN_TIME, F_STORAGE_TIME, F_VALIDITY, F_STATE, F_TYPE = 1, 2, 3, 4, 5, 6
F_BIT, F_LONG, F_FLOAT, F_DOUBLE, F_STRING = 7, 8, 9, 10, 11

DECODED_SCHEMA = T.StructType([
    T.StructField("pid", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("storage_ts", T.TimestampType()), T.StructField("validity", T.IntegerType()),
    T.StructField("type", T.IntegerType()), T.StructField("v_long", T.LongType()),
    T.StructField("v_double", T.DoubleType()), T.StructField("v_string", T.StringType()),
])


def _varint(buf: bytes, pos: int) -> tuple[int, int]:
    result, shift = 0, 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, pos
        shift += 7


def read_fields(buf: bytes) -> dict[int, object]:
    """Field number to raw value (int for varints, bytes for fixed and length-delimited fields)."""
    out: dict[int, object] = {}
    pos, n = 0, len(buf)
    while pos < n:
        key, pos = _varint(buf, pos)
        field, wire = key >> 3, key & 7
        if wire == 0:
            out[field], pos = _varint(buf, pos)
        elif wire == 1:
            out[field], pos = buf[pos:pos + 8], pos + 8
        elif wire == 5:
            out[field], pos = buf[pos:pos + 4], pos + 4
        elif wire == 2:
            length, pos = _varint(buf, pos)
            out[field], pos = buf[pos:pos + length], pos + length
        else:
            raise ValueError(f"unsupported wire type {wire}")
    return out


def _signed64(v: int) -> int:
    return v - (1 << 64) if v >= 1 << 63 else v


def decode_cell(key: bytes, cell: bytes) -> tuple:
    """One typed sample from a row key and its record."""
    pid = int.from_bytes(key[:3], "big")
    ts = int.from_bytes(key[3:11], "big", signed=True)
    f = read_fields(cell)
    code = int(f.get(F_TYPE, 0))
    v_long = v_double = v_string = None
    if 1 <= code <= 9 and F_LONG in f:
        z = int(f[F_LONG])
        v_long = (z >> 1) ^ -(z & 1)
    elif code in (10, 11):
        if code == 10 and F_FLOAT in f:
            v_double = struct.unpack("<f", f[F_FLOAT])[0]
        elif F_DOUBLE in f:
            v_double = struct.unpack("<d", f[F_DOUBLE])[0]
    elif F_STRING in f:
        v_string = bytes(f[F_STRING]).decode("utf-8")
    storage = _signed64(int(f[F_STORAGE_TIME])) if F_STORAGE_TIME in f else None
    return pid, ts, storage, int(f.get(F_VALIDITY, 0)), code, v_long, v_double, v_string


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("pid", pa.int64()), ("ts", pa.timestamp("us", tz="UTC")),
                        ("storage_ts", pa.timestamp("us", tz="UTC")), ("validity", pa.int32()),
                        ("type", pa.int32()), ("v_long", pa.int64()), ("v_double", pa.float64()),
                        ("v_string", pa.string())])
    for batch in batches:
        keys, cells = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        rows = [decode_cell(k, c) for k, c in zip(keys, cells)]
        if rows:
            cols = list(zip(*rows))
            yield pa.RecordBatch.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, schema)],
                                             schema=schema)


def decode_sample_cells(cells: DataFrame) -> DataFrame:
    """Typed samples from ``(row_key, cell)`` rows, one output row per cell."""
    return cells.select("row_key", "cell").mapInArrow(_decode_batches, DECODED_SCHEMA)
