"""Detector reports over a folder of tables: raw packet files and image lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolabe.operators import images as IM
from astrolabe.operators import packets as PK
from astrolabe.sources.tables import read_table


def _raw(spark, root):
    return read_table(spark, root, "raw_files")


def _packets(spark, root):
    return PK.scan_packets(_raw(spark, root))


def scan_packets(spark: SparkSession, root: str) -> DataFrame:
    return _packets(spark, root).drop("header_no", "settings")


def exposure_headers(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return PK.exposure_headers(PK.scan_packets(raw), raw)


def packet_context(spark: SparkSession, root: str) -> DataFrame:
    return PK.packet_context(_packets(spark, root))


def science_packets_typed(spark: SparkSession, root: str) -> DataFrame:
    """Science packets with their exposure number (``header_no``) kept for assembly."""
    return PK.science_packets(_packets(spark, root))


def science_packets(spark: SparkSession, root: str) -> DataFrame:
    return science_packets_typed(spark, root).drop("header_no")


def packet_accounting(spark: SparkSession, root: str) -> DataFrame:
    return PK.packet_accounting(_raw(spark, root), _packets(spark, root))


def assemble_frames(spark: SparkSession, root: str) -> DataFrame:
    return PK.assemble_frames(science_packets_typed(spark, root))


def focal_plane_layout(spark: SparkSession, root: str) -> DataFrame:
    """All quadrant extensions of every exposure, with the packets received for each."""
    packets = _packets(spark, root)
    return PK.focal_plane_layout(packets, PK.science_packets(packets))


def raw_to_frames(spark: SparkSession, root: str, out_dir: str | None = None, layout: str = "le1") -> DataFrame:
    """Raw packet files to readout quadrants; writes the FITS files, compressed-packet flags and framing errors.

    Frames are checkpointed once and feed both the returned quadrant lines and
    the file writer. Most of their lines are empty; they are stored as nulls and
    become zeros only in the returned lines.
    """
    import uuid

    from astrolabe.operators import export as X
    from astrolabe.session import checkpoint_root, materialize
    out = out_dir or f"{checkpoint_root(spark)}/raw_to_frames/{uuid.uuid4().hex}"
    sci = materialize(science_packets_typed(spark, root))
    frames = materialize(PK.assemble_frames(sci, fill=False))
    ext, rows, cols = X.frame_extensions(frames, layout)
    X.export_frames(ext, f"{out}/files", rows, cols).write.mode("overwrite").parquet(f"{out}/written")
    sci.where(F.col("compressed")).select("file_name", "offset", "ccd", "col", "row", "length").write.mode(
        "overwrite").parquet(f"{out}/not_decoded")
    packet_accounting(spark, root).write.mode("overwrite").parquet(f"{out}/framing")
    return PK.frames_to_readout(PK.fill_lines(frames))


def _rows(spark, root):
    return read_table(spark, root, "image_rows")


def readout_quadrants(spark: SparkSession, root: str) -> DataFrame:
    return IM.readout_quadrants(_rows(spark, root))


def split_physical(spark: SparkSession, root: str) -> DataFrame:
    return IM.split_physical(_rows(spark, root))


def split_data(spark: SparkSession, root: str) -> DataFrame:
    return IM.split_data(_rows(spark, root), remove_separation=True)


def assemble_physical(spark: SparkSession, root: str) -> DataFrame:
    return IM.assemble_physical(_rows(spark, root))


def assemble_science(spark: SparkSession, root: str) -> DataFrame:
    return IM.assemble_science(_rows(spark, root), separation_rows=True)


def pixel_histogram(spark: SparkSession, root: str) -> DataFrame:
    return IM.pixel_histogram(_rows(spark, root))


PIXEL_HISTOGRAM_SQL = """SELECT image_id, CAST(v AS INTEGER) AS value, count(*) AS count
FROM (SELECT image_id, unnest(pixels) AS v FROM image_rows) GROUP BY image_id, v"""


def trim_scan_regions(spark: SparkSession, root: str) -> DataFrame:
    return IM.trim_scan_regions(_rows(spark, root), prescan=2, overscan=1, postscan=1)


# ---------------------------------------------------------------------------
# Image results stated in SQL (DuckDB dialect) over image_rows.
# ---------------------------------------------------------------------------

_FRAMES_SQL = """f AS (SELECT * FROM image_rows WHERE ext = 0),
s AS (SELECT image_id, count(*) AS r, max(len(pixels)) AS c, min(len(pixels)) AS c0 FROM f GROUP BY image_id),
g AS (SELECT f.image_id, f.y, f.pixels, s.r, s.c FROM f JOIN s USING (image_id)
      WHERE s.r % 2 = 0 AND s.c % 2 = 0 AND s.c = s.c0)"""

SPLIT_PHYSICAL_SQL = f"""WITH {_FRAMES_SQL}
SELECT image_id, CAST(CASE WHEN y < r // 2 THEN 0 ELSE 2 END AS INTEGER) AS quadrant,
       CAST(CASE WHEN y < r // 2 THEN y ELSE y - r // 2 END AS INTEGER) AS y, pixels[1:c // 2] AS pixels FROM g
UNION ALL
SELECT image_id, CAST(CASE WHEN y < r // 2 THEN 1 ELSE 3 END AS INTEGER),
       CAST(CASE WHEN y < r // 2 THEN y ELSE y - r // 2 END AS INTEGER), pixels[c // 2 + 1:c] FROM g"""

READOUT_QUADRANTS_SQL = f"""WITH {_FRAMES_SQL}
SELECT image_id, CASE WHEN y < r // 2 THEN 'E' ELSE 'H' END AS quadrant,
       CAST(CASE WHEN y < r // 2 THEN y ELSE r - 1 - y END AS INTEGER) AS y, pixels[1:c // 2] AS pixels FROM g
UNION ALL
SELECT image_id, CASE WHEN y < r // 2 THEN 'F' ELSE 'G' END,
       CAST(CASE WHEN y < r // 2 THEN y ELSE r - 1 - y END AS INTEGER), list_reverse(pixels[c // 2 + 1:c]) FROM g"""

SPLIT_DATA_SQL = f"""WITH {_FRAMES_SQL},
d AS (SELECT * FROM g WHERE r >= 6 AND (y < r // 2 - 2 OR y > r // 2 + 1))
SELECT image_id, CAST(CASE WHEN y < r // 2 THEN 0 ELSE 2 END AS INTEGER) AS quadrant,
       CAST(CASE WHEN y < r // 2 THEN y ELSE y - r // 2 - 2 END AS INTEGER) AS y, pixels[1:c // 2] AS pixels FROM d
UNION ALL
SELECT image_id, CAST(CASE WHEN y < r // 2 THEN 1 ELSE 3 END AS INTEGER),
       CAST(CASE WHEN y < r // 2 THEN y ELSE y - r // 2 - 2 END AS INTEGER), pixels[c // 2 + 1:c] FROM d"""

TRIM_SCAN_REGIONS_SQL = """WITH s AS (SELECT image_id, ext, count(*) AS r, max(len(pixels)) AS c FROM image_rows
                                     GROUP BY image_id, ext)
SELECT i.image_id, i.ext, i.y, i.pixels[3:s.c - 1] AS pixels
FROM image_rows i JOIN s USING (image_id, ext)
WHERE i.ext BETWEEN 1 AND 4 AND i.y < s.r - 1 AND s.c - 3 > 0
UNION ALL
SELECT image_id, ext, y, pixels FROM image_rows WHERE ext = 0"""

_QUADRANTS_SQL = """q AS (SELECT * FROM image_rows WHERE ext BETWEEN 1 AND 4),
s AS (SELECT image_id, ext, count(*) AS h, max(len(pixels)) AS w, min(len(pixels)) AS w0 FROM q
      GROUP BY image_id, ext),
good AS (SELECT image_id, max(h) AS h, max(w) AS w FROM s WHERE w = w0 GROUP BY image_id
         HAVING count(*) = 4 AND count(DISTINCT h * 1000003 + w) = 1)"""

ASSEMBLE_PHYSICAL_SQL = f"""WITH {_QUADRANTS_SQL}
SELECT a.image_id, CAST(a.y AS INTEGER) AS y, list_concat(a.pixels, list_reverse(b.pixels)) AS pixels
FROM q a JOIN q b ON a.image_id = b.image_id AND a.y = b.y AND a.ext = 1 AND b.ext = 2
JOIN good g ON g.image_id = a.image_id
UNION ALL
SELECT a.image_id, CAST(2 * g.h - 1 - a.y AS INTEGER), list_concat(a.pixels, list_reverse(b.pixels))
FROM q a JOIN q b ON a.image_id = b.image_id AND a.y = b.y AND a.ext = 3 AND b.ext = 4
JOIN good g ON g.image_id = a.image_id"""

ASSEMBLE_SCIENCE_SQL = f"""WITH {_QUADRANTS_SQL}
SELECT a.image_id, CAST(a.y AS INTEGER) AS y, list_concat(a.pixels, b.pixels) AS pixels
FROM q a JOIN q b ON a.image_id = b.image_id AND a.y = b.y AND a.ext = 1 AND b.ext = 2
JOIN good g ON g.image_id = a.image_id
UNION ALL
SELECT a.image_id, CAST(a.y + g.h + 4 AS INTEGER), list_concat(a.pixels, b.pixels)
FROM q a JOIN q b ON a.image_id = b.image_id AND a.y = b.y AND a.ext = 3 AND b.ext = 4
JOIN good g ON g.image_id = a.image_id
UNION ALL
SELECT g.image_id, CAST(g.h + k AS INTEGER), CAST(list_transform(range(2 * g.w), lambda x: 0) AS INTEGER[])
FROM good g, range(4) t(k)"""
