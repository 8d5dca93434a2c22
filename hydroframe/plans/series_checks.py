"""Jobs that inspect forcing series and flow records before a conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydroframe.operators import cadence, profiles
from hydroframe.plans.daily_table import build_daily_table_of
from hydroframe.plans.data import BasinData
from hydroframe.plans import sql_text
from hydroframe.spec import DAILY_VALUE_COLUMNS, ERA5, SOURCES, TARGET_FLAGS


def infer_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step of every forcing series (source, basin, unit) and whether it is daily."""
    return cadence.infer_cadence(BasinData(spark, data_dir).all_forcing())


def time_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap to the previous distinct timestamp of each ERA5 series."""
    return cadence.time_steps(BasinData(spark, data_dir).forcing(ERA5))


def forcing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of missing timestamps relative to each series' own step."""
    return cadence.forcing_gaps(BasinData(spark, data_dir).all_forcing())


def forcing_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamps stored more than once in a series, and whether the copies agree."""
    return cadence.forcing_repeats(BasinData(spark, data_dir).all_raw_forcing())


def multi_unit_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basins whose lumped forcing carries more than one spatial unit in a source."""
    return cadence.multi_unit_basins(BasinData(spark, data_dir).all_forcing())


def missing_target_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow observation rows without a value."""
    return profiles.missing_target_days(BasinData(spark, data_dir).flow())


def target_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column and basin in the observed flow."""
    return profiles.target_null_profile(BasinData(spark, data_dir).flow())


def target_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality-flag counts per basin over deduplicated daily observations."""
    return profiles.target_flag_counts(BasinData(spark, data_dir).flow())


def daily_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column and basin in the model-ready daily table."""
    return profiles.daily_null_profile(build_daily_table_of(BasinData(spark, data_dir)))


# Reference SQL (DuckDB, tables as views under their names).
def _times_union() -> str:
    return " UNION ALL ".join(
        f"SELECT DISTINCT '{s.name}' AS source, country, station_id, hru, time FROM {s.table}" for s in SOURCES)


_SERIES = "source, country, station_id, hru"
_CADENCE_CTES = [
    f"t AS ({_times_union()})",
    f"g AS (SELECT {_SERIES}, time, lag(time) OVER (PARTITION BY {_SERIES} ORDER BY time) AS prev, "
    f"epoch(time) - epoch(lag(time) OVER (PARTITION BY {_SERIES} ORDER BY time)) AS gap FROM t)",
    f"c AS (SELECT {_SERIES}, gap, count(*) AS n FROM g WHERE gap IS NOT NULL GROUP BY {_SERIES}, gap)",
    f"m AS (SELECT {_SERIES}, gap AS step FROM (SELECT *, row_number() OVER (PARTITION BY {_SERIES} "
    "ORDER BY n DESC, gap ASC) AS rk FROM c) WHERE rk = 1)",
]
INFER_CADENCE_SQL = sql_text.with_ctes(
    _CADENCE_CTES + [f"s AS (SELECT DISTINCT {_SERIES} FROM t)"],
    f"SELECT {_SERIES}, CAST(step AS BIGINT) AS step_seconds, coalesce(step = 86400, false) AS is_daily "
    f"FROM s LEFT JOIN m USING ({_SERIES})",
)
FORCING_GAPS_SQL = sql_text.with_ctes(
    _CADENCE_CTES,
    f"SELECT {_SERIES}, prev AS gap_start, time AS gap_end, CAST(floor(gap / step) - 1 AS BIGINT) AS n_missing "
    f"FROM g JOIN m USING ({_SERIES}) WHERE gap > step",
)
TIME_STEPS_SQL = (
    "SELECT country, station_id, hru, time, CAST(epoch(time) - epoch(lag(time) OVER "
    "(PARTITION BY country, station_id, hru ORDER BY time)) AS BIGINT) AS gap_seconds "
    f"FROM (SELECT DISTINCT country, station_id, hru, time FROM {ERA5.table})"
)


def _repeats_select(s) -> str:
    same = " AND ".join(f"count(DISTINCT coalesce(CAST({v} AS VARCHAR), '<null>')) = 1" for v in s.variables)
    return (f"SELECT '{s.name}' AS source, country, station_id, hru, time, count(*) AS n_rows, {same} AS identical "
            f"FROM {s.table} GROUP BY country, station_id, hru, time HAVING count(*) >= 2")


FORCING_REPEATS_SQL = " UNION ALL ".join(_repeats_select(s) for s in SOURCES)
MULTI_UNIT_BASINS_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS source, country, station_id, count(DISTINCT hru) AS n_units, count(*) AS n_rows "
    f"FROM {s.table} GROUP BY country, station_id HAVING count(DISTINCT hru) >= 2" for s in SOURCES)
MISSING_TARGET_DAYS_SQL = ("SELECT country, station_id, time, row_pos FROM flow_obs "
                           f"WHERE q_obs IS NULL OR {sql_text.is_nan('q_obs')}")
TARGET_NULL_PROFILE_SQL = (
    "SELECT country, station_id, count(*) AS n_rows, count(*) FILTER (WHERE time IS NULL) AS n_missing_time, "
    f"count(*) FILTER (WHERE q_obs IS NULL OR {sql_text.is_nan('q_obs')}) AS n_missing_q_obs, "
    + ", ".join(f"count(*) FILTER (WHERE {f} IS NULL) AS n_missing_{f}" for f in TARGET_FLAGS)
    + ", count(*) FILTER (WHERE row_pos IS NULL) AS n_missing_row_pos FROM flow_obs GROUP BY country, station_id"
)
TARGET_FLAG_COUNTS_SQL = (
    "SELECT country, station_id, count(*) AS n_days, "
    + ", ".join(f"count(*) FILTER (WHERE {f}) AS {n}" for f, n in profiles.FLAG_COUNT_NAMES.items())
    + f", count(*) FILTER (WHERE q_obs IS NULL OR {sql_text.is_nan('q_obs')}) AS n_missing_q FROM ("
    "SELECT country, station_id, time, arg_min_null(q_obs, row_pos) AS q_obs, "
    + ", ".join(f"arg_min_null({f}, row_pos) AS {f}" for f in TARGET_FLAGS)
    + " FROM flow_obs WHERE time = date_trunc('day', time) GROUP BY country, station_id, time) "
    "GROUP BY country, station_id"
)
DAILY_NULL_PROFILE_SQL = sql_text.with_ctes(
    sql_text.build_daily_ctes() + [
        "w AS (SELECT country, station_id, count(*) AS n_rows, "
        + ", ".join(f"count(*) - count({c}) AS {c}" for c in DAILY_VALUE_COLUMNS)
        + " FROM daily GROUP BY country, station_id)"
    ],
    f"SELECT country, station_id, column_name, n_rows, n_missing FROM (UNPIVOT w ON {', '.join(DAILY_VALUE_COLUMNS)} "
    "INTO NAME column_name VALUE n_missing)",
)
