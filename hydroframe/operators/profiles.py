"""Missing-data and quality-flag profiles per basin.

Each profile is one ``groupBy(basin)`` with a conditional count per column,
partial-aggregated before the shuffle; wide results are unpivoted after the
aggregate, on one row per basin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroframe.functions.missing import is_missing
from hydroframe.functions.timecols import is_midnight
from hydroframe.spec import DAILY_VALUE_COLUMNS, KEY, TARGET_FLAGS, TARGET_VARIABLE

FLAG_COUNT_NAMES = {
    "q_obs_is_ice_affected": "n_ice_affected",
    "q_obs_is_partial_day": "n_partial_day",
    "q_obs_is_dry_day": "n_dry_day",
    "q_obs_is_estimated_value": "n_estimated_value",
}


def missing_target_days(flow: DataFrame) -> DataFrame:
    """Observation rows whose ``q_obs`` is NULL or NaN, repeats included."""
    return (flow.where(is_missing(TARGET_VARIABLE))
            .select("country", "station_id", F.col("time").cast("timestamp_ntz").alias("time"), "row_pos"))


def target_null_profile(flow: DataFrame) -> DataFrame:
    """Per basin: row count and NULL count of every column (NULL or NaN for ``q_obs``)."""
    columns = ["time", TARGET_VARIABLE, *TARGET_FLAGS, "row_pos"]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in columns:
        cond = is_missing(c) if c == TARGET_VARIABLE else F.col(c).isNull()
        aggs.append(F.count_if(cond).alias(f"n_missing_{c}"))
    return flow.groupBy(*KEY).agg(*aggs)


def target_flag_counts(flow: DataFrame) -> DataFrame:
    """Per basin, over deduplicated midnight observations: days, days per flag, days without flow."""
    kept = (flow.where(is_midnight("time"))
            .groupBy(*KEY, "time")
            .agg(*[F.min_by(c, "row_pos").alias(c) for c in (TARGET_VARIABLE, *TARGET_FLAGS)]))
    aggs = [F.count(F.lit(1)).alias("n_days")]
    aggs += [F.count_if(F.col(f) == F.lit(True)).alias(n) for f, n in FLAG_COUNT_NAMES.items()]
    aggs.append(F.count_if(is_missing(TARGET_VARIABLE)).alias("n_missing_q"))
    return kept.groupBy(*KEY).agg(*aggs)


def daily_null_profile(daily: DataFrame, columns: tuple[str, ...] = DAILY_VALUE_COLUMNS) -> DataFrame:
    """Per basin and value column of a daily table: number of rows and of NULL values."""
    wide = daily.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.expr(f"count_if(`{c}` IS NULL) AS `{c}`") for c in columns],
    )
    return (wide.unpivot([*KEY, "n_rows"], list(columns), "column_name", "n_missing")
            .select(*KEY, "column_name", "n_rows", F.col("n_missing").cast("long")))
