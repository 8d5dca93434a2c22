"""Station screening: unusable stations, configured countries, allow lists, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroframe.sources.stations import normalize_country, scan_id_list
from hydroframe.spec import COUNTRIES, UNUSABLE_REASON


def unusable_stations(exclusions: DataFrame) -> DataFrame:
    """Distinct station ids with a reason saying no discharge values are available.

    Case and surrounding spaces of the reason do not matter; the country is
    ignored and ids are compared exactly as stored.
    """
    return (exclusions
            .where(F.lower(F.col("reason")).contains(UNUSABLE_REASON))
            .select("station_id")
            .distinct())


def drop_unusable(df: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Rows of ``df`` whose station_id is not unusable (anti join on the id alone)."""
    return df.join(unusable_stations(exclusions), "station_id", "left_anti")


def flag_unusable(df: DataFrame, exclusions: DataFrame, name: str = "unusable") -> DataFrame:
    """``df`` with a boolean column telling whether its station_id is unusable."""
    bad = unusable_stations(exclusions).withColumn(name, F.lit(True))
    return (df.join(bad, "station_id", "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(False))))


def usable_sites(sites: DataFrame, exclusions: DataFrame, countries: tuple[str, ...] = COUNTRIES) -> DataFrame:
    """Gauge sites of the configured countries whose station is usable; country normalised."""
    kept = (sites
            .withColumn("country", normalize_country())
            .where(F.col("country").isin(*countries)))
    return (drop_unusable(kept, exclusions)
            .select("station_id", "country", "station_name", "latitude", "longitude"))


def keep_listed(sites: DataFrame, lists: DataFrame, list_name: str = "allow") -> DataFrame:
    """Gauge sites whose station id is on the named id list (semi join: listed twice, kept once)."""
    ids = scan_id_list(lists, (list_name,)).select("station_id")
    return sites.join(ids, "station_id", "left_semi").select("station_id", "country", "station_name")


def country_counts(sites: DataFrame) -> DataFrame:
    """Sites per normalised country (NULL is its own group) plus a total row, largest first."""
    counted = (sites
               .withColumn("country", normalize_country())
               .rollup("country")
               .agg(F.count(F.lit(1)).alias("n_sites"), F.grouping("country").alias("_g")))
    return (counted
            .select("country", (F.col("_g") == 1).alias("is_total"), "n_sites")
            .orderBy(F.desc("n_sites"), F.asc_nulls_first("country"), "is_total"))


def stations_by_country(basins: DataFrame) -> DataFrame:
    """Per country, its distinct station ids sorted by code point, and their number.

    Keys are made distinct first (a shuffle on both key columns), so the final
    per-country merge only sees each id once; the list itself is the result.
    """
    return (basins.select("country", "station_id").distinct()
            .groupBy("country")
            .agg(F.array_sort(F.collect_list("station_id")).alias("station_ids"))
            .select("country", "station_ids", F.size("station_ids").cast("int").alias("n_stations")))
