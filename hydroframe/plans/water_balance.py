"""Water-balance check of the daily tables: runoff ratio per basin.

Before a flow model is trained, basins whose observed runoff exceeds their
precipitation (ratio above 1) or is implausibly small point at wrong drainage
areas, units or gauges. Runoff depth in mm/day is flow (m3/s) times 86.4
divided by the drainage area (km2); precipitation is the EM_Earth daily total
(mm/day), the source every buildable basin is most likely to have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.plans import sql_text
from hydroframe.plans.daily_table import build_daily_table_of
from hydroframe.plans.data import BasinData
from hydroframe.spec import KEY

# Seconds per day divided by 1e6 m2 per km2, times 1000 mm per m.
M3S_PER_KM2_TO_MM_DAY = 86.4
PRECIPITATION = "prcp_em_earth"


def runoff_ratio_of(daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Per basin: days with flow and precipitation, mean runoff and precipitation (mm/day), their ratio.

    Every basin of the daily table has a row: without a day that has both, ``n_days`` is 0 and the
    means are NULL. Basins without a positive drainage area get NULL runoff and ratio.
    """
    areas = (sites.where(F.col("drainage_area_km2") > 0)
             .groupBy("station_id").agg(F.min("drainage_area_km2").alias("area_km2")))
    both = F.col("q_obs").isNotNull() & F.col(PRECIPITATION).isNotNull()
    per_basin = daily.groupBy(*KEY).agg(F.count_if(both).alias("n_days"),
                                        F.avg(F.when(both, F.col("q_obs"))).alias("mean_q"),
                                        F.avg(F.when(both, F.col(PRECIPITATION))).alias("mean_prcp_mm_day"))
    runoff = F.col("mean_q") * M3S_PER_KM2_TO_MM_DAY / F.col("area_km2")
    return (per_basin.join(areas, "station_id", "left")
            .select(*KEY, "n_days", "area_km2", runoff.alias("mean_runoff_mm_day"), "mean_prcp_mm_day",
                    F.try_divide(runoff, F.col("mean_prcp_mm_day")).alias("runoff_ratio")))


def runoff_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runoff ratio of every basin in the model-ready daily table."""
    data = BasinData(spark, data_dir)
    return runoff_ratio_of(build_daily_table_of(data), data.sites())


# Reference SQL (DuckDB, tables as views under their names).
RUNOFF_RATIO_SQL = sql_text.with_ctes(
    sql_text.build_daily_ctes() + [
        "areas AS (SELECT station_id, min(drainage_area_km2) AS area_km2 FROM gauge_sites "
        "WHERE drainage_area_km2 > 0 GROUP BY station_id)",
        f"days AS (SELECT *, q_obs IS NOT NULL AND {PRECIPITATION} IS NOT NULL AS has_both FROM daily)",
        "b AS (SELECT country, station_id, count(*) FILTER (has_both) AS n_days, avg(q_obs) FILTER (has_both) "
        f"AS mean_q, avg({PRECIPITATION}) FILTER (has_both) AS mean_prcp_mm_day FROM days "
        "GROUP BY country, station_id)",
    ],
    f"SELECT b.country, b.station_id, b.n_days, a.area_km2, b.mean_q * {M3S_PER_KM2_TO_MM_DAY} / a.area_km2 "
    "AS mean_runoff_mm_day, b.mean_prcp_mm_day, CASE WHEN b.mean_prcp_mm_day = 0 THEN NULL ELSE "
    f"b.mean_q * {M3S_PER_KM2_TO_MM_DAY} / a.area_km2 / b.mean_prcp_mm_day END AS runoff_ratio "
    "FROM b LEFT JOIN areas a ON a.station_id = b.station_id",
)
