"""Stretches of complete days in the daily table: what a sequence model can be trained on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroframe.functions.timecols import epoch_day
from hydroframe.operators.align import source_units
from hydroframe.plans import sql_text
from hydroframe.plans.daily_table import build_daily_table_of
from hydroframe.plans.data import BasinData
from hydroframe.spec import KEY, SOURCES, TARGET_VARIABLE


def complete_days(daily: DataFrame, units: DataFrame) -> DataFrame:
    """Basin and date of the days with flow and every forcing column of the sources the basin has.

    ``units`` names each basin's sources (see ``operators.align.source_units``).
    """
    sources = units.groupBy(*KEY).agg(F.collect_set("source").alias("_sources"))
    has_all = [
        ~F.array_contains("_sources", s.name) | F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in s.daily_columns))
        for s in SOURCES
    ]
    complete = reduce(lambda a, b: a & b, has_all, F.col(TARGET_VARIABLE).isNotNull())
    return daily.join(sources, list(KEY)).where(complete).select(*KEY, "date")


def unbroken_spans(days: DataFrame) -> DataFrame:
    """Longest runs of consecutive dates per basin: first and last date and number of days.

    Days of a run share the difference between their date and their position.
    A basin's days are bounded by the calendar.
    """
    position = F.row_number().over(Window.partitionBy(*KEY).orderBy("date"))
    return (days.withColumn("_run", epoch_day("date") - position)
            .groupBy(*KEY, "_run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count(F.lit(1)).cast("int").alias("n_days"))
            .drop("_run"))


def complete_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken stretches of complete days of every basin in the daily table."""
    data = BasinData(spark, data_dir)
    return unbroken_spans(complete_days(build_daily_table_of(data), source_units(data.all_forcing())))


# Reference SQL (DuckDB, tables as views under their names).
def _has_columns(source) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in source.daily_columns)


COMPLETE_SPANS_SQL = sql_text.with_ctes(
    sql_text.build_daily_ctes() + [
        "ok AS (SELECT country, station_id, date FROM daily WHERE q_obs IS NOT NULL AND " + " AND ".join(
            f"((country, station_id) NOT IN (SELECT (country, station_id) FROM {s.table}) OR ({_has_columns(s)}))"
            for s in SOURCES) + ")",
        "starts AS (SELECT * FROM ok WHERE (country, station_id, date - 1) NOT IN (SELECT (country, station_id, date) FROM ok))",
        "ends AS (SELECT * FROM ok WHERE (country, station_id, date + 1) NOT IN (SELECT (country, station_id, date) FROM ok))",
    ],
    "SELECT country, station_id, s.date AS start_date, min(e.date) AS end_date, "
    "CAST(min(e.date) - s.date + 1 AS INTEGER) AS n_days FROM starts s JOIN ends e USING (country, station_id) "
    "WHERE e.date >= s.date GROUP BY country, station_id, s.date",
)
