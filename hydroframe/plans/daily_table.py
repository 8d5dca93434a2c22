"""The model-ready daily table and its parts.

``build_daily_table`` is the library's main product: for every usable basin
and day, the four forcing sources reduced to days and aligned, joined with
the observed flow of that day. The plan:

1. A narrow pass over the keys finds the basins that may be built: usable,
   with one or all four sources, one unit each. They filter the scans.
2. Each source is reduced to days (``operators.daily``): one partial
   aggregation over (basin, unit, day), a lag over day rows for the cadence.
   The sources are stacked and collapsed per day (``operators.align``).
3. Midnight flow, deduplicated by stored position, is joined on (basin, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydroframe.operators.align import (
    admitted_basins, align_daily, attach_target, daily_flow, dedupe_target, source_units,
)
from hydroframe.operators.daily import reduce_to_daily
from hydroframe.operators.keys import restrict
from hydroframe.operators.stations import unusable_stations
from hydroframe.plans import sql_text
from hydroframe.plans.data import BasinData
from hydroframe.spec import DAILY_FORCING_COLUMNS, DAILY_VALUE_COLUMNS, DAYMET, EM_EARTH, ERA5, KEY, RDRS, SOURCES, ForcingSource

# Source counts a basin may have to be built: all of them, or exactly one.
BUILDABLE_SOURCE_COUNTS = (1, len(SOURCES))


def daily_of(data: BasinData, source: ForcingSource) -> DataFrame:
    return reduce_to_daily(data.forcing(source), source)


def reduce_to_daily_era5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly ERA5 forcing reduced to days per basin and unit."""
    return daily_of(BasinData(spark, data_dir), ERA5)


def reduce_to_daily_emearth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly EM_Earth forcing reduced to days per basin and unit."""
    return daily_of(BasinData(spark, data_dir), EM_EARTH)


def reduce_to_daily_rdrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly RDRS forcing reduced to days per basin and unit."""
    return daily_of(BasinData(spark, data_dir), RDRS)


def reduce_to_daily_daymet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily daymet forcing relabelled to its calendar day per basin and unit."""
    return daily_of(BasinData(spark, data_dir), DAYMET)


def admitted_daily(forcing: dict[ForcingSource, DataFrame], source_counts: tuple[int, ...],
                   columns: tuple[str, ...], excluded_ids: DataFrame | None = None) -> DataFrame:
    """Daily rows of the basins that may be built, aligned on (basin, day).

    Exclusion and admission filter the series before any value is reduced, so a
    large basin that is left out costs no more than reading its keys.
    """
    units = source_units(forcing)
    if excluded_ids is not None:
        units = units.join(excluded_ids, "station_id", "left_anti")
    keys = admitted_basins(units, source_counts)
    return align_daily({s: reduce_to_daily(restrict(df, keys), s) for s, df in forcing.items()}, columns=columns)


def align_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer alignment on (basin, day) of the four daily sources, for basins having all four."""
    forcing = BasinData(spark, data_dir).all_forcing()
    aligned = admitted_daily(forcing, (len(SOURCES),), DAILY_FORCING_COLUMNS)
    return aligned.select(*KEY, "date", *DAILY_FORCING_COLUMNS)


def attach_target_era5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ERA5 forcing (single-unit basins) joined with daily midnight flow."""
    data = BasinData(spark, data_dir)
    aligned = admitted_daily({ERA5: data.forcing(ERA5)}, (1,), ERA5.daily_columns)
    joined = attach_target(aligned, daily_flow(data.target()))
    return joined.select(*KEY, "date", *ERA5.daily_columns, "q_obs")


def build_daily_table_of(data: BasinData, basins: DataFrame | None = None) -> DataFrame:
    """The model-ready daily table of a dataset (see module docs).

    With ``basins`` (basin keys) only those basins are built: the keys filter
    the raw scans, so the work is proportional to the basins asked for.
    """
    forcing = {s: restrict(data.forcing(s), basins) for s in SOURCES}
    aligned = admitted_daily(forcing, BUILDABLE_SOURCE_COUNTS, DAILY_FORCING_COLUMNS,
                             unusable_stations(data.exclusions()))
    joined = attach_target(aligned, daily_flow(restrict(data.target(), basins)))
    return joined.select(*KEY, "date", *DAILY_VALUE_COLUMNS)


def build_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready daily table of every usable basin: 42 forcing columns and q_obs per day."""
    return build_daily_table_of(BasinData(spark, data_dir))


def dedupe_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First stored observation per basin and timestamp."""
    return dedupe_target(BasinData(spark, data_dir).target()).select(*KEY, "time", "q_obs", "row_pos")


# Reference SQL (DuckDB, tables as views under their names).
def _reduce_sql(source: ForcingSource) -> str:
    return sql_text.with_ctes(sql_text.daily_ctes(source), f"SELECT * FROM {sql_text.SHORT_NAMES[source.name]}")


REDUCE_TO_DAILY_ERA5_SQL = _reduce_sql(ERA5)
REDUCE_TO_DAILY_EMEARTH_SQL = _reduce_sql(EM_EARTH)
REDUCE_TO_DAILY_RDRS_SQL = _reduce_sql(RDRS)
REDUCE_TO_DAILY_DAYMET_SQL = _reduce_sql(DAYMET)
ALIGN_SOURCES_SQL = sql_text.with_ctes(sql_text.aligned_ctes((len(SOURCES),), drop_unusable=False),
                                       "SELECT * FROM aligned")
ATTACH_TARGET_SQL = sql_text.with_ctes(
    sql_text.daily_ctes(ERA5) + [
        "adm AS (SELECT country, station_id FROM era5 GROUP BY country, station_id HAVING count(DISTINCT hru) = 1)",
        sql_text.midnight_flow_cte(),
    ],
    f"SELECT country, station_id, date, {', '.join(ERA5.daily_columns)}, flow.q_obs "
    "FROM (SELECT * FROM era5 SEMI JOIN adm USING (country, station_id)) JOIN flow USING (country, station_id, date)",
)
BUILD_DAILY_TABLE_SQL = sql_text.with_ctes(sql_text.build_daily_ctes(), "SELECT * FROM daily")
DEDUPE_TARGET_SQL = (f"SELECT country, station_id, time, arg_min_null({sql_text.nan_null('q_obs')}, row_pos) AS q_obs, "
                     "min(row_pos) AS row_pos FROM flow_obs GROUP BY country, station_id, time")
