"""Image operators on ``image_rows`` (one row per image line).

Images stay one row per line, so nearly every operator here is a projection,
``slice``/``reverse`` on arrays, or a group by output line; no operator
gathers a whole image into one row. Image sizes come from a small table of
one row per image and extension.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quadrant order of split and assembled frames: 0 E, 1 F, 2 H, 3 G.
QUADRANTS = ["E", "F", "H", "G"]

# Scan regions of the detector preset: prescan and overscan columns, postscan rows.
DETECTOR_PRESCAN, DETECTOR_OVERSCAN, DETECTOR_POSTSCAN = 51, 20, 20

SEPARATION_ROWS = 4


def shapes(rows: DataFrame, keys=("image_id", "ext")) -> DataFrame:
    """Rows (lines) and columns of each image extension."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n_rows"),
                                   F.max(F.size("pixels")).cast("int").alias("n_cols"),
                                   F.min(F.size("pixels")).cast("int").alias("_min_cols"))


def _half_slices(px: Column, half: Column):
    left = F.slice(px, F.lit(1), half)
    right = F.slice(px, half + 1, half)
    return left, right


def _frames(rows: DataFrame) -> DataFrame:
    frames = rows.where(F.col("ext") == 0)
    return frames.join(shapes(frames), ["image_id", "ext"]).where(
        (F.col("n_rows") % 2 == 0) & (F.col("n_cols") % 2 == 0) & (F.col("n_cols") == F.col("_min_cols")))


def split_physical(rows: DataFrame) -> DataFrame:
    """Cut whole frames (ext 0) into four quadrants at half height and width, without flips."""
    f = _frames(rows)
    h, w = F.col("n_rows") / 2, (F.col("n_cols") / 2).cast("int")
    left, right = _half_slices(F.col("pixels"), w)
    low = F.col("y") < h
    qy = F.when(low, F.col("y")).otherwise(F.col("y") - h).cast("int")
    parts = F.array(F.struct(F.when(low, 0).otherwise(2).alias("quadrant"), left.alias("pixels")),
                    F.struct(F.when(low, 1).otherwise(3).alias("quadrant"), right.alias("pixels")))
    return f.select("image_id", qy.alias("y"), F.inline(parts)).select(
        "image_id", F.col("quadrant").cast("int"), "y", "pixels")


def split_data(rows: DataFrame, remove_separation: bool = True) -> DataFrame:
    """Cut frames into data quadrants, first dropping the four middle separation rows."""
    if not remove_separation:
        return split_physical(rows)
    f = _frames(rows).where(F.col("n_rows") >= 6)
    half = (F.col("n_rows") / 2).cast("int")
    w = (F.col("n_cols") / 2).cast("int")
    f = f.where((F.col("y") < half - 2) | (F.col("y") > half + 1))
    left, right = _half_slices(F.col("pixels"), w)
    low = F.col("y") < half
    qy = F.when(low, F.col("y")).otherwise(F.col("y") - half - 2).cast("int")
    parts = F.array(F.struct(F.when(low, 0).otherwise(2).alias("quadrant"), left.alias("pixels")),
                    F.struct(F.when(low, 1).otherwise(3).alias("quadrant"), right.alias("pixels")))
    return f.select("image_id", qy.alias("y"), F.inline(parts)).select(
        "image_id", F.col("quadrant").cast("int"), "y", "pixels")


def readout_quadrants(rows: DataFrame) -> DataFrame:
    """Cut frames into readout orientation: E as is, F mirrored in x, H in y, G in both."""
    f = _frames(rows)
    n = F.col("n_rows")
    half = (n / 2).cast("int")
    w = (F.col("n_cols") / 2).cast("int")
    left, right = _half_slices(F.col("pixels"), w)
    low = F.col("y") < half
    qy = F.when(low, F.col("y")).otherwise(n - 1 - F.col("y")).cast("int")
    parts = F.array(F.struct(F.when(low, "E").otherwise("H").alias("quadrant"), left.alias("pixels")),
                    F.struct(F.when(low, "F").otherwise("G").alias("quadrant"), F.reverse(right).alias("pixels")))
    return f.select("image_id", qy.alias("y"), F.inline(parts)).select("image_id", "quadrant", "y", "pixels")


def _quadrant_sets(rows: DataFrame) -> DataFrame:
    """Quadrant lines (ext 1..4) of images whose four quadrants exist and share one shape."""
    q = rows.where(F.col("ext").between(1, 4))
    s = shapes(q)
    good = s.where(F.col("n_cols") == F.col("_min_cols")).groupBy("image_id").agg(
        F.count(F.lit(1)).alias("_n"), F.countDistinct("n_rows", "n_cols").alias("_shapes"),
        F.max("n_rows").alias("h"), F.max("n_cols").alias("w")).where(
        (F.col("_n") == 4) & (F.col("_shapes") == 1)).select("image_id", "h", "w")
    return q.join(good, "image_id")


def assemble_physical(rows: DataFrame) -> DataFrame:
    """Join four physical quadrants into one frame: 1 mirrored in x, 2 in y, 3 in both."""
    q = _quadrant_sets(rows)
    h = F.col("h")
    fy = F.when(F.col("ext") <= 2, F.col("y")).otherwise(2 * h - 1 - F.col("y"))
    left = F.when(F.col("ext").isin(1, 3), F.col("pixels"))
    right = F.when(F.col("ext").isin(2, 4), F.reverse("pixels"))
    g = q.groupBy("image_id", fy.cast("int").alias("y")).agg(
        F.first(left, ignorenulls=True).alias("_l"), F.first(right, ignorenulls=True).alias("_r"))
    return g.select("image_id", "y", F.concat("_l", "_r").alias("pixels"))


def assemble_science(rows: DataFrame, separation_rows: bool = True) -> DataFrame:
    """Join four data quadrants without flips, optionally with four zero rows between the halves."""
    q = _quadrant_sets(rows)
    h = F.col("h")
    gap = SEPARATION_ROWS if separation_rows else 0
    fy = F.when(F.col("ext") <= 2, F.col("y")).otherwise(F.col("y") + h + gap)
    left = F.when(F.col("ext").isin(1, 3), F.col("pixels"))
    right = F.when(F.col("ext").isin(2, 4), F.col("pixels"))
    g = q.groupBy("image_id", fy.cast("int").alias("y")).agg(
        F.first(left, ignorenulls=True).alias("_l"), F.first(right, ignorenulls=True).alias("_r"))
    out = g.select("image_id", "y", F.concat("_l", "_r").alias("pixels"))
    if gap:
        dims = q.select("image_id", "h", "w").distinct()
        zeros = dims.select("image_id", F.explode(F.sequence(h, h + gap - 1)).alias("y"),
                            F.array_repeat(F.lit(0), 2 * F.col("w")).alias("pixels"))
        out = out.unionByName(zeros.select("image_id", F.col("y").cast("int"), "pixels"))
    return out


def _count_pixels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        flat = pa.table({"image_id": batch["image_id"].take(pc.list_parent_indices(batch["pixels"])),
                         "value": pc.list_flatten(batch["pixels"])})
        counts = flat.group_by(["image_id", "value"]).aggregate([([], "count_all")])
        yield from counts.select(["image_id", "value", "count_all"]).rename_columns(["image_id", "value", "n"]).to_batches()


def pixel_histogram(rows: DataFrame) -> DataFrame:
    """Count of pixels at each value per image, over all extensions (sparse).

    Whole arrays of pixels are counted where they are read, so that only counts
    leave a task, not a row for each pixel.
    """
    counts = rows.select("image_id", "pixels").mapInArrow(_count_pixels, "image_id long, value int, n long")
    return counts.groupBy("image_id", "value").agg(F.sum("n").alias("count"))


def image_cutouts(rows: DataFrame, boxes: DataFrame) -> DataFrame:
    """Cut 0-based, half-open boxes ``[y0, y1) x [x0, x1)`` from image lines, clipped to the image."""
    j = rows.join(boxes, ["image_id", "ext"]).where((F.col("y") >= F.col("y0")) & (F.col("y") < F.col("y1")))
    x0 = F.greatest(F.col("x0"), F.lit(0))
    n = F.least(F.col("x1"), F.size("pixels")) - x0
    return j.where(n > 0).select("image_id", "ext", "y", F.slice("pixels", (x0 + 1).cast("int"), n.cast("int")).alias("pixels"))


def trim_scan_regions(rows: DataFrame, prescan: int = DETECTOR_PRESCAN, overscan: int = DETECTOR_OVERSCAN,
                      postscan: int = DETECTOR_POSTSCAN) -> DataFrame:
    """Cut prescan and overscan columns and postscan rows from quadrant extensions; frames pass unchanged."""
    s = shapes(rows)
    j = rows.join(s, ["image_id", "ext"])
    quad = F.col("ext").between(1, 4)
    keep_cols = F.col("n_cols") - prescan - overscan
    keep_row = F.col("y") < F.col("n_rows") - postscan
    trimmed = j.where(quad & keep_row & (keep_cols > 0)).select(
        "image_id", "ext", "y", F.slice("pixels", F.lit(prescan + 1), keep_cols).alias("pixels"))
    whole = j.where(F.col("ext") == 0).select("image_id", "ext", "y", "pixels")
    return trimmed.unionByName(whole)


def focal_plane_ext(ccd: Column, quadrant: Column) -> Column:
    """Extension number 1..144 of a CCD (0-based) and readout quadrant E, F, G or H.

    Block ``b`` and position ``n`` come from the CCD number; quadrant ``q`` is
    1..4 for E, F, G, H.
    """
    b = F.floor(ccd / 6) + 1
    n = ccd % 6 + 1
    q = (F.when(quadrant == "E", 1).when(quadrant == "F", 2).when(quadrant == "G", 3)
         .when(quadrant == "H", 4))
    d = F.when(n >= 4, 0).when(q <= 2, 2).otherwise(-2)
    return (24 * (b - 1) + 4 * (6 - n) + q + d).cast("int")


def focal_plane_name(ccd: Column, quadrant: Column) -> Column:
    """Extension name ``CCD_<b>-<n>.<q>``."""
    b = F.floor(ccd / 6) + 1
    n = ccd % 6 + 1
    q = (F.when(quadrant == "E", 1).when(quadrant == "F", 2).when(quadrant == "G", 3)
         .when(quadrant == "H", 4))
    return F.format_string("CCD_%d-%d.%d", b.cast("int"), n.cast("int"), q)
