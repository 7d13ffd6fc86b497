"""Sky sources in the circular fields of planned telescope pointings."""

from __future__ import annotations

from math import radians, sin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from astrolabe.operators.survey import parse_observations


def pointings(plan: DataFrame) -> DataFrame:
    """(obs_id, pointing, ra, dec) of every pointing, numbered from 1 in document order; unreadable numbers are null."""
    def degrees(name: str) -> Column:
        return F.trim(F.col(f"p.{name}._VALUE"), F.lit(" \t\r\n")).try_cast("double")

    read = parse_observations(plan).where("obs._unreadable IS NULL")
    return read.select("obs_id", F.posexplode("obs.Pointing").alias("i", "p")).select(
        "obs_id", (F.col("i") + 1).alias("pointing"), degrees("Ra").alias("ra"), degrees("Dec").alias("dec"))


def _placed(sky: DataFrame) -> DataFrame:
    """Rows with a usable position, with its point (x, y, z) on the unit sphere."""
    ra, dec = F.radians("ra"), F.radians("dec")
    finite = (F.abs("ra") < float("inf")) & F.col("dec").between(-90, 90)
    return sky.where(finite).select("*", (F.cos(dec) * F.cos(ra)).alias("x"), (F.cos(dec) * F.sin(ra)).alias("y"),
                                    F.sin(dec).alias("z"))


def field_sources(points: DataFrame, sources: DataFrame, radius: float = 0.5) -> DataFrame:
    """Number of sources and stars within ``radius`` degrees of each pointing, and the brightest source.

    The unit sphere lies in a grid of cubes as wide as the field's radius, so a source in the field is in the
    pointing's cube or one next to it. This holds at the poles and across right ascension 0 alike. Missing,
    NaN and negative fluxes cannot be the brightest; of equal ones the smallest ``source_id`` is taken.
    """
    reach = 2 * sin(radians(radius) / 2)
    width = reach * 1.001
    cell = [F.floor(F.col(c) / width) for c in "xyz"]
    near = F.array(*map(F.lit, (-1, 0, 1)))
    planned = _placed(points)
    looked = planned.select("*", *(c.alias(f"c{i}") for i, c in enumerate(cell)))
    for i in range(3):
        looked = looked.withColumn("step", F.explode(near)).withColumn(f"c{i}", F.col(f"c{i}") + F.col("step")).drop("step")
    stars = _placed(sources.select("source_id", "ra", "dec", "star_flag", "flux_vis")).select(
        "source_id", "star_flag", "flux_vis", *(F.col(c).alias(f"s{c}") for c in "xyz"),
        *(c.alias(f"c{i}") for i, c in enumerate(cell)))
    apart = sum(((F.col(c) - F.col(f"s{c}")) * (F.col(c) - F.col(f"s{c}")) for c in "xyz"), F.lit(0.0))
    flux = F.when((F.col("flux_vis") >= 0) & ~F.isnan("flux_vis"), F.col("flux_vis"))
    bright = F.max(F.when(flux.isNotNull(), F.struct(flux.alias("flux"), (-F.col("source_id")).alias("id"))))
    found = (looked.join(stars, ["c0", "c1", "c2"]).where(apart <= reach * reach).groupBy("obs_id", "pointing").agg(
        F.count("*").alias("n_sources"), F.count_if(F.col("star_flag") == 1).alias("n_stars"), bright.alias("b")))
    return planned.join(found, ["obs_id", "pointing"], "left").select(
        "obs_id", "pointing", "ra", "dec", F.coalesce("n_sources", F.lit(0)).alias("n_sources"),
        F.coalesce("n_stars", F.lit(0)).alias("n_stars"), (-F.col("b.id")).alias("brightest_id"),
        F.col("b.flux").alias("brightest_flux"))
