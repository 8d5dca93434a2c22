"""Groups of nested basins.

A basin whose gauge lies inside another basin's outline drains into it. Flow
models must not be tested on a basin whose water they have seen, so nested
basins belong on the same side of a split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.functions.geometry import ring_segments
from hydroframe.functions.missing import nan_to_null
from hydroframe.operators.components import connected_components
from hydroframe.plans.data import BasinData
from hydroframe.session import materialize
from hydroframe.spec import KEY

# Outlines and gauges meet on cells of one degree.
CELL_LIMIT = 180


def _cell(value: Column) -> Column:
    return F.floor(F.greatest(F.lit(-CELL_LIMIT), F.least(F.lit(CELL_LIMIT), value))).cast("int")


def contains_point(rings: Column, x: Column, y: Column) -> Column:
    """Whether an odd number of rings enclose the point; a point on a ring is inside.

    Counts the segments that a ray from the point towards larger x crosses.
    Segments are read upwards, so the direction of a ring makes no difference.
    """

    def side(s: Column) -> Column:
        """Positive left of the segment read upwards, 0 on its line."""
        left = (s["x2"] - s["x1"]) * (y - s["y1"]) - (x - s["x1"]) * (s["y2"] - s["y1"])
        right = (s["x1"] - s["x2"]) * (y - s["y2"]) - (x - s["x2"]) * (s["y1"] - s["y2"])
        return F.when(s["y1"] <= s["y2"], left).otherwise(right)

    segments = F.flatten(F.transform(rings, ring_segments))
    crossed = F.filter(segments, lambda s: ((s["y1"] > y) != (s["y2"] > y)) & (side(s) > 0))
    touched = F.exists(segments, lambda s: (
        (side(s) == 0) & x.between(F.least(s["x1"], s["x2"]), F.greatest(s["x1"], s["x2"]))
        & y.between(F.least(s["y1"], s["y2"]), F.greatest(s["y1"], s["y2"]))))
    return (F.size(crossed) % 2 == 1) | F.coalesce(touched, F.lit(False))


def gauges_inside(outlines: DataFrame, sites: DataFrame) -> DataFrame:
    """Pairs ``(outer, inner)`` of basin names where the gauge of ``inner`` lies inside the outline of ``outer``.

    Bounding boxes are compared within grid cells first, so rings are only
    read for gauges near an outline.
    """
    name = F.concat_ws("_", *KEY)
    points = (outlines.select(name.alias("inner"), "station_id")
              .join(sites.select("station_id", nan_to_null("longitude").alias("x"), nan_to_null("latitude").alias("y")),
                    "station_id")
              .where("x IS NOT NULL AND y IS NOT NULL")
              .select("inner", "x", "y", _cell(F.col("x")).alias("cx"), _cell(F.col("y")).alias("cy")))
    vertices = F.flatten("rings")
    boxes = outlines.select(
        name.alias("outer"),
        *(f(vertices[axis]).alias(f"{axis}_{end}") for axis in "xy" for end, f in (("lo", F.array_min), ("hi", F.array_max))))
    boxes = (boxes.where("x_lo IS NOT NULL AND y_lo IS NOT NULL")
             .withColumn("cx", F.explode(F.sequence(_cell(F.col("x_lo")), _cell(F.col("x_hi")))))
             .withColumn("cy", F.explode(F.sequence(_cell(F.col("y_lo")), _cell(F.col("y_hi"))))))
    near = boxes.join(points, ["cx", "cy"]).where(
        "outer != inner AND x BETWEEN x_lo AND x_hi AND y BETWEEN y_lo AND y_hi").select("outer", "inner", "x", "y")
    shapes = outlines.select(name.alias("outer"), "rings")
    return near.join(shapes, "outer").where(contains_point(F.col("rings"), F.col("x"), F.col("y"))).select("outer", "inner")


def nested_groups(outlines: DataFrame, sites: DataFrame) -> DataFrame:
    """Per outline: how many other gauges lie inside it, and its group of nested basins with the group's size.

    A group holds every outline reachable over such links in either direction and is named by its
    smallest ``<country>_<station_id>``. An outline without links is a group of one.
    """
    pairs = materialize(gauges_inside(outlines, sites), "nested-pairs")
    inside = pairs.groupBy(F.col("outer").alias("name")).agg(F.count(F.lit(1)).cast("int").alias("n_inside"))
    groups = connected_components(pairs.select(F.col("outer").alias("a"), F.col("inner").alias("b")))
    basins = (outlines.select(*KEY, F.concat_ws("_", *KEY).alias("name"))
              .join(inside, "name", "left")
              .join(groups.withColumnRenamed("node", "name"), "name", "left")
              .select(*KEY, F.coalesce("n_inside", F.lit(0)).alias("n_inside"),
                      F.coalesce("component", "name").alias("group_id")))
    sizes = basins.groupBy("group_id").agg(F.count(F.lit(1)).cast("int").alias("group_size"))
    return basins.join(sizes, "group_id").select(*KEY, "n_inside", "group_id", "group_size")


def nested_basin_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of basins that share water."""
    data = BasinData(spark, data_dir)
    return nested_groups(data.outlines(), data.sites())


# Reference SQL (DuckDB, tables as views under their names).
NESTED_BASIN_GROUPS_SQL = """
WITH RECURSIVE ring AS (
    SELECT country || '_' || station_id AS name, unnest(rings) AS r FROM basin_outlines),
edge AS (
    SELECT name, r[i].x AS x1, r[i].y AS y1, r[i + 1].x AS x2, r[i + 1].y AS y2
    FROM (SELECT name, r, unnest(range(1, len(r))) AS i FROM ring)),
gauge AS (
    SELECT o.country || '_' || station_id AS name, longitude AS x, latitude AS y
    FROM basin_outlines o JOIN gauge_sites USING (station_id) WHERE isfinite(longitude) AND isfinite(latitude)),
link AS (
    SELECT e.name AS outline, g.name AS inside FROM edge e JOIN gauge g ON e.name != g.name GROUP BY e.name, g.name
    HAVING bool_or((x2 - x1) * (y - y1) = (x - x1) * (y2 - y1) AND x BETWEEN least(x1, x2) AND greatest(x1, x2)
            AND y BETWEEN least(y1, y2) AND greatest(y1, y2))
        OR count(*) FILTER ((y1 > y) != (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1),
linked AS (SELECT outline AS a, inside AS b FROM link UNION SELECT inside, outline FROM link),
reach AS (
    SELECT country || '_' || station_id AS a, country || '_' || station_id AS b FROM basin_outlines
    UNION SELECT reach.a, linked.b FROM reach JOIN linked ON reach.b = linked.a)
SELECT country, station_id,
    CAST((SELECT count(*) FROM link WHERE outline = country || '_' || station_id) AS INTEGER) AS n_inside,
    min(b) AS group_id, CAST(count(*) AS INTEGER) AS group_size
FROM basin_outlines JOIN reach ON a = country || '_' || station_id GROUP BY country, station_id
"""
