"""Jobs that read a dataset's tables into their canonical form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydroframe.plans import sql_text
from hydroframe.plans.data import BasinData
from hydroframe.sources.series import target_obs_columns
from hydroframe.sources.stations import scan_exclusions, scan_id_list
from hydroframe.spec import DAYMET, EM_EARTH, ERA5, RDRS


def scan_forcing_era5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly ERA5 series with a fixed schema, NaN as NULL, tagged with its source."""
    return BasinData(spark, data_dir).forcing(ERA5)


def scan_forcing_emearth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly EM_Earth series with a fixed schema, NaN as NULL, tagged with its source."""
    return BasinData(spark, data_dir).forcing(EM_EARTH)


def scan_forcing_rdrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly RDRS series with a fixed schema, NaN as NULL, tagged with its source."""
    return BasinData(spark, data_dir).forcing(RDRS)


def scan_forcing_daymet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily daymet series with a fixed schema, NaN as NULL, tagged with its source."""
    return BasinData(spark, data_dir).forcing(DAYMET)


def scan_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed flow with its stored position; only q_obs is kept (NaN as NULL)."""
    return BasinData(spark, data_dir).target()


def scan_exclusions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exclusion list exactly as stored, identifiers as text."""
    return scan_exclusions(BasinData(spark, data_dir).exclusions())


def scan_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id list's distinct ids, trimmed and without country prefix."""
    return scan_id_list(BasinData(spark, data_dir).id_lists())


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basin key, file name and kind of every file under a basin folder."""
    return BasinData(spark, data_dir).catalog()


def classify_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forcing files assigned to their source by case-sensitive tag, partial downloads dropped."""
    return BasinData(spark, data_dir).classified()


def target_obs_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, time and the observation columns (name contains 'obs') as stored."""
    return target_obs_columns(BasinData(spark, data_dir).flow())


# Reference SQL (DuckDB, tables as views under their names).
SCAN_FORCING_ERA5_SQL = sql_text.scan_forcing_select(ERA5)
SCAN_FORCING_EMEARTH_SQL = sql_text.scan_forcing_select(EM_EARTH)
SCAN_FORCING_RDRS_SQL = sql_text.scan_forcing_select(RDRS)
SCAN_FORCING_DAYMET_SQL = sql_text.scan_forcing_select(DAYMET)
SCAN_TARGET_SQL = (f"SELECT country, station_id, time, {sql_text.nan_null('q_obs')} AS q_obs, row_pos "
                   "FROM flow_obs")
SCAN_EXCLUSIONS_SQL = "SELECT country, station_id, missing, reason FROM station_exclusions"
SCAN_ID_LIST_SQL = (
    "SELECT DISTINCT list_name, station_id FROM (SELECT list_name, "
    "regexp_replace(regexp_replace(value, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '^[^_]*_', '') AS station_id "
    "FROM basin_lists) WHERE station_id <> ''"
)
FILE_CATALOG_SQL = sql_text.with_ctes([sql_text.catalog_cte()], "SELECT * FROM catalog")
CLASSIFY_SOURCE_FILES_SQL = sql_text.with_ctes([sql_text.catalog_cte(), sql_text.classified_cte()],
                                               "SELECT * FROM classified")
TARGET_OBS_COLUMNS_SQL = ("SELECT country, station_id, time, q_obs, q_obs_is_ice_affected, q_obs_is_partial_day, "
                          "q_obs_is_dry_day, q_obs_is_estimated_value FROM flow_obs")
