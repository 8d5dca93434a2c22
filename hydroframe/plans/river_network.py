"""Which basin drains into which.

A basin drains into the next larger one around its gauge. These links form trees that end at the outlets. They are followed by
doubling: each round knows the basin twice as many steps downstream, so a river with a thousand gauges takes ten rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.functions.geometry import NORTH_AMERICA_EQUAL_AREA, polygon_moments
from hydroframe.plans.data import BasinData
from hydroframe.plans.nested import gauges_inside
from hydroframe.session import materialize
from hydroframe.spec import KEY


def outline_areas(outlines: DataFrame) -> DataFrame:
    """Basin key, ``name`` (``<country>_<station_id>``) and the area of every outline, whatever the direction of its rings."""
    rings = NORTH_AMERICA_EQUAL_AREA.project_rings("rings")
    shapes = outlines.select(*KEY, F.concat_ws("_", *KEY).alias("name"), polygon_moments(rings).alias("shape"))
    return shapes.select(*KEY, "name", (F.abs("shape.area") / 1e6).alias("area_km2"))


def next_downstream(areas: DataFrame, inside: DataFrame) -> DataFrame:
    """``(name, next_basin)``: the smallest of the larger basins around a gauge; ties go to the smaller name.

    ``inside`` has a row ``(outer, inner)`` for every gauge within an outline.
    """
    around = areas.select(F.col("name").alias("outer"), F.col("area_km2").alias("outer_area"))
    own = areas.select(F.col("name").alias("inner"), "area_km2")
    larger = inside.join(around, "outer").join(own, "inner").where("outer_area > area_km2")
    nearest = larger.groupBy(F.col("inner").alias("name")).agg(F.min(F.struct("outer_area", "outer")).alias("nearest"))
    return nearest.select("name", F.col("nearest.outer").alias("next_basin"))


def follow_downstream(links: DataFrame) -> DataFrame:
    """``(name, outlet, n_upstream)`` for every row ``(name, next_basin)`` of a network without cycles.

    ``ahead`` is the basin 2^k steps downstream, NULL beyond the outlet, and ``n`` counts the basins fewer than 2^k steps upstream.
    """
    walk = links.select("name", F.col("next_basin").alias("ahead"), F.coalesce("next_basin", "name").alias("outlet"), F.lit(1).cast("long").alias("n"))
    while True:
        walk = materialize(walk, "downstream")
        if not walk.where("ahead IS NOT NULL").limit(1).count():
            return walk.select("name", "outlet", (F.col("n") - 1).alias("n_upstream"))
        arrived = walk.where("ahead IS NOT NULL").groupBy(F.col("ahead").alias("name")).agg(F.sum("n").alias("more"))
        there = walk.select(F.col("name").alias("outlet"), F.col("ahead").alias("further"), F.col("outlet").alias("end"))
        walk = walk.join(there, "outlet").join(arrived, "name", "left").select(
            "name", F.when(F.col("ahead").isNotNull(), F.col("further")).alias("ahead"), F.col("end").alias("outlet"),
            (F.col("n") + F.coalesce("more", F.lit(0))).alias("n"))


def drainage_network(outlines: DataFrame, sites: DataFrame) -> DataFrame:
    """Per outline: the next gauged basin downstream, its outlet, the basins upstream, and the area that no gauge upstream covers."""
    areas = materialize(outline_areas(outlines), "areas")
    links = areas.select("name").join(next_downstream(areas, gauges_inside(outlines, sites)), "name", "left")
    links = materialize(links, "drainage-links")
    direct = areas.join(links, "name").groupBy(F.col("next_basin").alias("name")).agg(F.sum("area_km2").alias("gauged_km2"))
    return areas.join(links, "name").join(follow_downstream(links), "name").join(direct, "name", "left").select(
        *KEY, "area_km2", "next_basin", "outlet", "n_upstream",
        (F.col("area_km2") - F.coalesce("gauged_km2", F.lit(0.0))).alias("local_area_km2"))


def river_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drainage network of all outlined basins."""
    data = BasinData(spark, data_dir)
    return drainage_network(data.outlines(), data.sites())
