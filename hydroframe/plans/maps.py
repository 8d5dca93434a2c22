"""Tables behind the basin maps: projected outlines, flagged basins, decade cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroframe.functions.geometry import NORTH_AMERICA_EQUAL_AREA, polygon_moments
from hydroframe.operators import coverage as cov
from hydroframe.operators import outlines as ol
from hydroframe.operators.stations import drop_unusable
from hydroframe.plans import sql_text
from hydroframe.plans.data import BasinData
from hydroframe.session import materialize
from hydroframe.functions.keys import pad_station_id
from hydroframe.spec import COUNTRIES, KEY


def project_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlines with every vertex in North American equal-area metres."""
    return ol.project_outlines(BasinData(spark, data_dir).outlines())


def outline_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundary segments of every outline."""
    return ol.outline_edges(BasinData(spark, data_dir).outlines())


def outline_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed area and planar centroid of every outline, in degrees."""
    return ol.outline_centroids(BasinData(spark, data_dir).outlines())


def outline_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation of outlines before mapping."""
    data = BasinData(spark, data_dir)
    return ol.outline_checks(data.outlines(), data.sites(), data.exclusions())


def normalize_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure counts min-max scaled to [0, 1]."""
    return ol.normalize_counts(BasinData(spark, data_dir).ranking())


def locate_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ranked basin with its outline."""
    data = BasinData(spark, data_dir)
    return ol.locate_flagged(data.ranking(), data.outlines())


def attach_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlines with the decade pair of their flow record."""
    data = BasinData(spark, data_dir)
    return ol.attach_cohort(data.outlines(), cov.record_coverage(data.flow()))


def flagged_basin_points_of(ranking: DataFrame, outlines: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Centroid (degrees) and scaled failure count of each ranked, usable, outlined basin."""
    scaled = ol.normalize_counts(ranking)
    padded = scaled.select(pad_station_id("basin").alias("station_id"), "count", "norm_count")
    usable = drop_unusable(outlines.where(F.col("country").isin(*COUNTRIES)), exclusions)
    points = usable.select("station_id", polygon_moments("rings").alias("m"))
    return (padded.join(points, "station_id")
            .select("station_id", "count", "norm_count",
                    F.col("m.centroid_x").alias("centroid_x"), F.col("m.centroid_y").alias("centroid_y")))


def flagged_basin_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map points of the poorly modelled basins."""
    data = BasinData(spark, data_dir)
    return flagged_basin_points_of(data.ranking(), data.outlines(), data.exclusions())


def basin_cohort_map_of(outlines: DataFrame, flow: DataFrame, exclusions: DataFrame,
                        with_geometry: bool = False) -> DataFrame:
    """Usable outlined basins with their flow record's decade cohort, numbered and labelled.

    With ``with_geometry`` the outline comes along, projected to the
    equal-area frame the map is drawn in.
    """
    coverage = cov.record_coverage(flow)
    shapes = outlines.select(*KEY, NORTH_AMERICA_EQUAL_AREA.project_rings("rings").alias("rings"))
    basins = drop_unusable(shapes.join(coverage.select(*KEY, "start_decade", "end_decade"), list(KEY)),
                           exclusions)
    # Cohorts are decade pairs: a table bounded by the calendar, safe to broadcast.
    cohorts = basins.groupBy("start_decade", "end_decade").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy("start_decade", "end_decade")
    cohorts = cohorts.select(
        "start_decade", "end_decade",
        (F.row_number().over(w) - 1).cast("int").alias("cohort_index"),
        F.format_string("%d-%d (%d)", "start_decade", "end_decade", "n").alias("cohort_label"))
    out = basins.join(F.broadcast(cohorts), ["start_decade", "end_decade"])
    columns = [*KEY, "start_decade", "end_decade", "cohort_index", "cohort_label"]
    return out.select(*columns, "rings") if with_geometry else out.select(*columns)


def basin_cohort_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cohort map's basins with their projected outlines; return its table without the outlines."""
    data = BasinData(spark, data_dir)
    drawn = basin_cohort_map_of(data.outlines(), data.flow(), data.exclusions(), with_geometry=True)
    return materialize(drawn, "cohort-map").drop("rings")


# Reference SQL (DuckDB, tables as views under their names).
def _albers_sql(p: str) -> str:
    """DuckDB struct expression projecting vertex ``p`` (degrees) with the map projection."""
    pr = NORTH_AMERICA_EQUAL_AREA
    n, c, rho0 = pr.constants
    e2 = pr.e2
    e = e2 ** 0.5
    s = f"sin(radians({p}.y))"
    q = f"((1 - {e2!r}) * ({s} / (1 - {e2!r} * {s} * {s}) - (1 / (2 * {e!r})) * ln((1 - {e!r} * {s}) / (1 + {e!r} * {s}))))"
    rho = f"({pr.a!r} * sqrt({c!r} - {n!r} * {q}) / {n!r})"
    theta = f"({n!r} * (radians({p}.x) - radians({pr.lon0!r})))"
    return f"{{'x': {rho} * sin({theta}), 'y': {rho0!r} - {rho} * cos({theta})}}"


_EDGES = ("edges AS (SELECT country, station_id, CAST(ring_index AS INTEGER) AS ring_index, "
          "CAST(si - 1 AS INTEGER) AS seg_index, ring[si].x AS x1, ring[si].y AS y1, ring[si + 1].x AS x2, "
          "ring[si + 1].y AS y2 FROM (SELECT *, unnest(range(1, len(ring))) AS si FROM ("
          "SELECT country, station_id, ri - 1 AS ring_index, rings[ri] AS ring FROM ("
          "SELECT *, unnest(range(1, len(rings) + 1)) AS ri FROM basin_outlines))))")
_MOMENTS = ("moments AS (SELECT country, station_id, sum(x1 * y2 - x2 * y1) / 2 AS area, "
            "sum((x1 + x2) * (x1 * y2 - x2 * y1)) / (3 * sum(x1 * y2 - x2 * y1)) AS centroid_x, "
            "sum((y1 + y2) * (x1 * y2 - x2 * y1)) / (3 * sum(x1 * y2 - x2 * y1)) AS centroid_y "
            "FROM edges GROUP BY country, station_id)")
_RANK_NORM = ("ranked AS (SELECT basin, count, CASE WHEN length(basin) < 8 THEN lpad(basin, 8, '0') ELSE basin END "
              "AS station_id, coalesce(CAST(count - min(count) OVER () AS DOUBLE) / "
              "nullif(max(count) OVER () - min(count) OVER (), 0), 0.0) AS norm_count FROM failure_ranking)")

PROJECT_OUTLINES_SQL = (
    "SELECT country, station_id, 'ESRI:102008' AS crs, "
    f"list_transform(rings, lambda r: list_transform(r, lambda p: {_albers_sql('p')})) AS rings FROM basin_outlines"
)
OUTLINE_EDGES_SQL = f"WITH {_EDGES} SELECT * FROM edges"
OUTLINE_CENTROIDS_SQL = f"WITH {_EDGES}, {_MOMENTS} SELECT * FROM moments"
OUTLINE_CHECKS_SQL = sql_text.with_ctes(
    [sql_text.unusable_cte(), _EDGES,
     "holes AS (SELECT country, station_id, count(*) FILTER (WHERE a < 0) AS n_holes FROM ("
     "SELECT country, station_id, ring_index, sum(x1 * y2 - x2 * y1) AS a FROM edges "
     "GROUP BY country, station_id, ring_index) GROUP BY country, station_id)"],
    "SELECT o.country, o.station_id, CAST(len(rings) AS INTEGER) AS n_rings, "
    "CAST(list_sum(list_transform(rings, lambda r: len(r))) AS BIGINT) AS n_vertices, "
    "list_bool_and(list_transform(rings, lambda r: coalesce(r[1] = r[len(r)], false))) AS all_closed, "
    "CAST(list_min(list_transform(rings, lambda r: len(r))) AS INTEGER) AS min_ring_size, "
    "CAST(coalesce(h.n_holes, 0) AS INTEGER) AS n_holes, "
    "o.station_id IN (SELECT station_id FROM gauge_sites) AS has_site, "
    "o.station_id IN (SELECT station_id FROM unusable) AS unusable "
    "FROM basin_outlines o LEFT JOIN holes h ON h.country = o.country AND h.station_id = o.station_id",
)
NORMALIZE_COUNTS_SQL = f"WITH {_RANK_NORM} SELECT basin, count, norm_count FROM ranked"
LOCATE_FLAGGED_SQL = (
    "SELECT r.station_id, r.count, o.country, o.crs, o.rings FROM (SELECT count, CASE WHEN length(basin) < 8 "
    "THEN lpad(basin, 8, '0') ELSE basin END AS station_id FROM failure_ranking) r "
    "JOIN basin_outlines o ON o.station_id = r.station_id"
)
ATTACH_COHORT_SQL = sql_text.with_ctes(
    [sql_text.coverage_cte("flow_obs", "CAST(time AS DATE)")],
    "SELECT o.country, o.station_id, o.crs, c.start_decade, c.end_decade FROM basin_outlines o "
    "JOIN coverage c ON c.country = o.country AND c.station_id = o.station_id",
)
FLAGGED_BASIN_POINTS_SQL = sql_text.with_ctes(
    [sql_text.unusable_cte(), _EDGES, _MOMENTS, _RANK_NORM],
    "SELECT r.station_id, r.count, r.norm_count, m.centroid_x, m.centroid_y FROM ranked r JOIN moments m "
    "ON m.station_id = r.station_id WHERE m.country IN ('USA', 'CAN') "
    "AND m.station_id NOT IN (SELECT station_id FROM unusable)",
)
BASIN_COHORT_MAP_SQL = sql_text.with_ctes(
    [sql_text.unusable_cte(), sql_text.coverage_cte("flow_obs", "CAST(time AS DATE)"),
     "b AS (SELECT c.country, c.station_id, c.start_decade, c.end_decade FROM coverage c "
     "SEMI JOIN basin_outlines o ON o.country = c.country AND o.station_id = c.station_id "
     "WHERE c.station_id NOT IN (SELECT station_id FROM unusable))",
     "k AS (SELECT start_decade, end_decade, CAST(row_number() OVER (ORDER BY start_decade, end_decade) - 1 "
     "AS INTEGER) AS cohort_index, printf('%d-%d (%d)', start_decade, end_decade, count(*)) AS cohort_label "
     "FROM b GROUP BY start_decade, end_decade)"],
    "SELECT b.country, b.station_id, b.start_decade, b.end_decade, k.cohort_index, k.cohort_label FROM b "
    "JOIN k USING (start_decade, end_decade)",
)
