"""Basin outlines: projection, boundary segments, centroids, checks and ranking lookups.

Outline geometry stays inside its row as arrays processed by higher-order
functions (``transform``, ``aggregate``), evaluated in the JVM with no Python
and no explode; only ``outline_edges``, whose result is one row per segment,
explodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroframe.functions.geometry import (NORTH_AMERICA_EQUAL_AREA, AlbersEqualArea, polygon_moments,
                                           ring_segments, ring_signed_area)
from hydroframe.operators.stations import flag_unusable
from hydroframe.sources.stations import pad_ranking_ids
from hydroframe.spec import KEY


def project_outlines(outlines: DataFrame, projection: AlbersEqualArea = NORTH_AMERICA_EQUAL_AREA) -> DataFrame:
    """Every vertex projected to equal-area metres; ``crs`` names the projection.

    Input vertices are degrees; EPSG:4326 and EPSG:4269 are treated alike.
    """
    return outlines.select(*KEY, F.lit(projection.name).alias("crs"),
                           projection.project_rings("rings").alias("rings"))


def outline_edges(outlines: DataFrame) -> DataFrame:
    """One row per boundary segment: ring and segment index from 0 and both end points."""
    rings = outlines.select(*KEY, F.posexplode("rings").alias("ring_index", "ring"))
    segs = rings.select(*KEY, "ring_index", F.posexplode(ring_segments(F.col("ring"))).alias("seg_index", "s"))
    return segs.select(*KEY, F.col("ring_index").cast("int"), F.col("seg_index").cast("int"),
                       F.col("s.x1"), F.col("s.y1"), F.col("s.x2"), F.col("s.y2"))


def outline_centroids(outlines: DataFrame) -> DataFrame:
    """Signed area and area-weighted planar centroid of each outline, in degrees."""
    m = polygon_moments("rings")
    return (outlines.select(*KEY, m.alias("m"))
            .select(*KEY, F.col("m.area").alias("area"),
                    F.col("m.centroid_x").alias("centroid_x"), F.col("m.centroid_y").alias("centroid_y")))


def outline_checks(outlines: DataFrame, sites: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Per outline: ring and vertex counts, closure, smallest ring, holes, site match, usability."""
    def first_eq_last(r):
        return F.coalesce(F.get(r, 0) == F.get(r, F.size(r) - 1), F.lit(False))

    shape = outlines.select(
        *KEY,
        F.size("rings").cast("int").alias("n_rings"),
        F.aggregate("rings", F.lit(0).cast("long"), lambda acc, r: acc + F.size(r)).alias("n_vertices"),
        F.forall("rings", first_eq_last).alias("all_closed"),
        F.array_min(F.transform("rings", F.size)).cast("int").alias("min_ring_size"),
        F.size(F.filter("rings", lambda r: ring_signed_area(r) < 0)).cast("int").alias("n_holes"),
    )
    site_ids = sites.select("station_id").distinct().withColumn("has_site", F.lit(True))
    checked = (shape.join(site_ids, "station_id", "left")
               .withColumn("has_site", F.coalesce(F.col("has_site"), F.lit(False))))
    checked = flag_unusable(checked, exclusions)
    return checked.select(*KEY, "n_rings", "n_vertices", "all_closed", "min_ring_size", "n_holes",
                          "has_site", "unusable")


def normalize_counts(ranking: DataFrame) -> DataFrame:
    """Failure counts min-max scaled to [0, 1] over all rows; 0 when all counts are equal.

    The min and max are scalar subqueries, evaluated once and inlined.
    """
    lo = ranking.select(F.min("count")).scalar()
    hi = ranking.select(F.max("count")).scalar()
    norm = F.coalesce(F.try_divide((F.col("count") - lo).cast("double"), (hi - lo).cast("double")), F.lit(0.0))
    return ranking.select("basin", "count", norm.alias("norm_count"))


def locate_flagged(ranking: DataFrame, outlines: DataFrame) -> DataFrame:
    """Each ranked basin with the outline(s) whose station_id equals its zero-padded id."""
    padded = pad_ranking_ids(ranking)
    return (padded.join(outlines, "station_id")
            .select("station_id", "count", "country", "crs", "rings"))


def attach_cohort(outlines: DataFrame, coverage: DataFrame) -> DataFrame:
    """Outlines matched to their record's decade pair by basin key (never by position)."""
    return (outlines.select(*KEY, "crs")
            .join(coverage.select(*KEY, "start_decade", "end_decade"), list(KEY))
            .select(*KEY, "crs", "start_decade", "end_decade"))
