"""How poorly modelled basins differ from all others: size, height and flow record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.functions.missing import is_missing, nan_to_null
from hydroframe.operators.ranking import with_rank
from hydroframe.operators.stations import drop_unusable
from hydroframe.plans import sql_text
from hydroframe.plans.data import BasinData
from hydroframe.session import materialize
from hydroframe.sources.stations import normalize_country, pad_ranking_ids

COUNTRY = "USA"  # the ranking holds ids of this country only
SITE_MEASURES = ("drainage_area_km2", "elevation_m")
RECORD_MEASURES = ("n_obs", "missing_share", "ice_share", "estimated_share")


def site_measures(sites: DataFrame, exclusions: DataFrame, flow: DataFrame) -> DataFrame:
    """One row ``(station_id, measure, value)`` per usable site and measure; NULL where it has none."""
    def share(flag):
        return F.count_if(flag) / F.count(F.lit(1))

    record = flow.where(F.col("country") == COUNTRY).groupBy("station_id").agg(
        F.count(F.lit(1)).cast("double").alias("n_obs"),
        share(is_missing("q_obs")).alias("missing_share"),
        share(F.col("q_obs_is_ice_affected")).alias("ice_share"),
        share(F.col("q_obs_is_estimated_value")).alias("estimated_share"),
    )
    usable = drop_unusable(sites.where(normalize_country() == COUNTRY), exclusions)
    wide = (usable.select("station_id", *(nan_to_null(m).alias(m) for m in SITE_MEASURES))
            .join(record, "station_id", "left")
            .fillna(0.0, ["n_obs"]))
    return wide.unpivot("station_id", [*SITE_MEASURES, *RECORD_MEASURES], "measure", "value")


def flagged_profile(ranking: DataFrame, measures: DataFrame) -> DataFrame:
    """Each ranked basin's measures, with the share of all sites whose value is strictly smaller.

    All values are sorted once; the position of a value tells how many are smaller, however long the ranking is.
    """
    known = with_rank(measures.where("value IS NOT NULL").select("measure", "value"), [F.col("measure"), F.col("value")])
    first = materialize(known.groupBy("measure", "value").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("n")), "positions")
    whole = first.groupBy("measure").agg(F.min("first").alias("start"), F.sum("n").alias("all"))
    below = first.join(whole, "measure").select("measure", "value", ((F.col("first") - F.col("start")) / F.col("all")).alias("share_below"))
    return (pad_ranking_ids(ranking).join(measures, "station_id")
            .join(below, ["measure", "value"], "left")
            .select("basin", "station_id", "count", "measure", "value", "share_below"))


def flagged_basin_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of the poorly modelled basins and where they stand among all usable sites."""
    data = BasinData(spark, data_dir)
    return flagged_profile(data.ranking(), site_measures(data.sites(), data.exclusions(), data.flow()))


# Reference SQL (DuckDB, tables as views under their names).
FLAGGED_BASIN_PROFILE_SQL = sql_text.with_ctes(
    [sql_text.unusable_cte(),
     "site AS (SELECT * FROM gauge_sites WHERE upper(trim(country)) = 'USA' AND station_id NOT IN (FROM unusable))",
     "obs AS (SELECT s.station_id, f.* EXCLUDE (station_id) FROM site s JOIN flow_obs f ON f.station_id = s.station_id "
     "AND f.country = 'USA')",
     f"m AS (SELECT station_id, 'drainage_area_km2' AS measure, {sql_text.nan_null('drainage_area_km2')} AS value FROM site "
     f"UNION ALL SELECT station_id, 'elevation_m', {sql_text.nan_null('elevation_m')} FROM site "
     "UNION ALL SELECT station_id, 'n_obs', (SELECT count(*) FROM obs WHERE obs.station_id = site.station_id) FROM site "
     + " ".join(f"UNION ALL SELECT site.station_id, '{name}', avg(CASE WHEN obs.time IS NULL THEN NULL WHEN {flag} THEN 1 "
                "ELSE 0 END) FROM site LEFT JOIN obs USING (station_id) GROUP BY site.station_id"
                for name, flag in (("missing_share", "q_obs IS NULL OR isnan(q_obs)"),
                                   ("ice_share", "q_obs_is_ice_affected"),
                                   ("estimated_share", "q_obs_is_estimated_value"))) + ")"],
    "SELECT basin, station_id, count, measure, value, CASE WHEN value IS NOT NULL THEN "
    "(SELECT avg(CAST(o.value < m.value AS INTEGER)) FROM m o WHERE o.measure = m.measure AND o.value IS NOT NULL) END "
    "AS share_below FROM (SELECT basin, count, CASE WHEN length(basin) < 8 THEN lpad(basin, 8, '0') ELSE basin END "
    "AS station_id FROM failure_ranking) JOIN m USING (station_id)",
)
