"""Alignment of daily sources and attachment of observed flow.

Sources are aligned with a stack-then-aggregate plan rather than a chain of
full outer joins: the daily rows of all sources are unioned (each source
filling only its own columns) and collapsed per (basin, day) by one
partial-aggregated shuffle. Per-basin admission rules -- how many sources
have rows, whether a source has more than one spatial unit -- come from the
distinct (basin, source, unit) triples, one small row set per basin, joined
back by key; no step gathers a basin's rows in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroframe.functions.timecols import is_midnight
from hydroframe.spec import KEY, TARGET_VARIABLE, ForcingSource


def dedupe_target(target: DataFrame) -> DataFrame:
    """One row per (basin, timestamp): the one stored first (smallest ``row_pos``).

    The kept row's ``q_obs`` is used even when it is missing. Times are not
    floored, so a noon row and a midnight row of the same day both remain.
    Partial aggregation removes repeats before the shuffle.
    """
    return (target
            .groupBy(*KEY, "time")
            .agg(F.min_by(TARGET_VARIABLE, "row_pos").alias(TARGET_VARIABLE),
                 F.min("row_pos").alias("row_pos")))


def daily_flow(target: DataFrame) -> DataFrame:
    """Deduplicated observations stamped exactly at midnight, with their ``date``."""
    return (target
            .where(is_midnight("time"))
            .groupBy(*KEY, F.to_date("time").alias("date"))
            .agg(F.min_by(TARGET_VARIABLE, "row_pos").alias(TARGET_VARIABLE)))


def stack_daily(dailies: dict[ForcingSource, DataFrame]) -> DataFrame:
    """Daily rows of all sources in one frame, tagged with ``source``."""
    parts = [df.withColumn("source", F.lit(s.name)) for s, df in dailies.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def source_units(series: dict[ForcingSource, DataFrame]) -> DataFrame:
    """Distinct (basin, source, unit) triples of scanned series: one narrow partial aggregate."""
    parts = [df.select(*KEY, F.lit(s.name).alias("source"), "hru") for s, df in series.items()]
    return reduce(DataFrame.unionByName, parts).distinct()


def admitted_basins(units: DataFrame, source_counts: tuple[int, ...]) -> DataFrame:
    """Basins whose number of sources with rows is in ``source_counts``, one unit per source.

    ``units`` are distinct (basin, source, unit) triples -- a handful of rows
    per basin -- so a basin with very many units or days never gathers its
    rows in one task.
    """
    per_basin = units.groupBy(*KEY).agg(F.count_distinct("source").alias("_n_sources"),
                                        F.count(F.lit(1)).alias("_n_series"))
    return (per_basin
            .where(F.col("_n_sources").isin(*source_counts) & (F.col("_n_series") == F.col("_n_sources")))
            .select(*KEY))


def align_daily(
    dailies: dict[ForcingSource, DataFrame],
    source_counts: tuple[int, ...] | None = None,
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """One row per (basin, day) present in any source.

    With ``source_counts`` only admitted basins are kept (see ``admitted_basins``); a
    build filters its series by admission before it reduces them, and leaves this out.
    Columns of a source without that day are NULL; ``hru`` is dropped.
    """
    if columns is None:
        columns = tuple(c for s in dailies for c in s.daily_columns)
    stacked = stack_daily(dailies)
    if source_counts is not None:
        units = stacked.select(*KEY, "source", "hru").distinct()
        stacked = stacked.join(admitted_basins(units, source_counts), list(KEY), "left_semi")
    # Each source holds at most one row per (basin, day) here, so max() just
    # picks that source's value (or NULL) for every column.
    return (stacked
            .groupBy(*KEY, "date")
            .agg(*[F.expr(f"max(`{c}`) AS `{c}`") for c in columns]))


def attach_target(aligned: DataFrame, flow: DataFrame) -> DataFrame:
    """Inner join of daily forcing with daily flow on basin and day."""
    return aligned.join(flow, [*KEY, "date"], "inner")
