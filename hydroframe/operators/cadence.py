"""Time steps of forcing series.

A series is the rows of one basin and spatial unit in one source. Its step
("cadence") is the most common gap between consecutive distinct timestamps.

Plan shape. Raw rows are first reduced to one row per series and calendar day
holding the day's sorted distinct times (a partial-aggregated shuffle on the
day, so a basin with a huge share of all rows is spread over its days). The
only ordered operation is then a ``lag`` over those day rows, partitioned by
series: its partitions hold one row per calendar day, bounded by the length
of the record, not by how many raw rows a basin has. Gaps inside a day come
from the sorted array itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydroframe.spec import SECONDS_PER_DAY, SERIES_KEY, ForcingSource

SOURCE_SERIES_KEY = ("source",) + SERIES_KEY


def day_times(series: DataFrame, keys: tuple[str, ...], time_col: str = "time") -> DataFrame:
    """One row per series key and calendar day: ``times``, the day's sorted distinct times."""
    return (series
            .groupBy(*keys, F.to_date(time_col).alias("date"))
            .agg(F.array_sort(F.collect_set(time_col)).alias("times")))


def with_steps(days: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Add ``steps``: for each distinct time of the day, its predecessor and the gap in seconds.

    The predecessor of a day's first time is the last time of the series'
    previous day with data; the very first time of a series has none.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    prev_last = F.lag(F.element_at("times", -1)).over(w)
    prev = "CASE WHEN i = 0 THEN _prev_last ELSE get(times, i - 1) END"
    steps = F.expr(
        f"transform(times, (t, i) -> named_struct('prev', {prev}, 'time', t, "
        f"'gap', CAST(unix_timestamp(t) - unix_timestamp({prev}) AS BIGINT)))")
    return (days.withColumn("_prev_last", prev_last)
            .withColumn("steps", steps)
            .drop("_prev_last"))


def step_rows(days_with_steps: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per distinct time: ``prev``, ``time`` and ``gap`` (NULL for a series' first time)."""
    return (days_with_steps
            .select(*keys, F.explode("steps").alias("s"))
            .select(*keys, F.col("s.prev").alias("prev"), F.col("s.time").alias("time"),
                    F.col("s.gap").alias("gap")))


def cadence_of(days_with_steps: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``step_seconds`` per series: the most common gap, the smaller one on ties; NULL for one time."""
    return (step_rows(days_with_steps, keys)
            .groupBy(*keys)
            .agg(F.mode("gap", True).alias("step_seconds")))


def is_daily(step_col: str = "step_seconds"):
    return F.coalesce(F.col(step_col) == SECONDS_PER_DAY, F.lit(False))


def _source_times(tables: dict[ForcingSource, DataFrame]) -> DataFrame:
    parts = [df.select(F.lit(s.name).alias("source"), *SERIES_KEY, "time") for s, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def time_steps(series: DataFrame) -> DataFrame:
    """Each distinct time of a series with ``gap_seconds`` to the previous distinct time."""
    days = with_steps(day_times(series, SERIES_KEY), SERIES_KEY)
    return step_rows(days, SERIES_KEY).select(*SERIES_KEY, "time", F.col("gap").alias("gap_seconds"))


def infer_cadence(tables: dict[ForcingSource, DataFrame]) -> DataFrame:
    """Step per (source, country, station_id, hru) and whether it is exactly one day."""
    days = with_steps(day_times(_source_times(tables), SOURCE_SERIES_KEY), SOURCE_SERIES_KEY)
    return (cadence_of(days, SOURCE_SERIES_KEY)
            .select(*SOURCE_SERIES_KEY, "step_seconds", is_daily().alias("is_daily")))


def forcing_gaps(tables: dict[ForcingSource, DataFrame]) -> DataFrame:
    """Stretches where consecutive distinct times are further apart than the series' own step.

    ``n_missing`` is how many whole steps fit strictly inside the gap.
    """
    days = with_steps(day_times(_source_times(tables), SOURCE_SERIES_KEY), SOURCE_SERIES_KEY)
    cadence = cadence_of(days, SOURCE_SERIES_KEY)
    # The step is joined to day rows (both sides keep the series partitioning
    # of the lag window) before the day's steps are exploded.
    steps = step_rows(days.join(cadence, list(SOURCE_SERIES_KEY)), SOURCE_SERIES_KEY + ("step_seconds",))
    return (steps
            .where(F.col("gap") > F.col("step_seconds"))
            .select(*SOURCE_SERIES_KEY,
                    F.col("prev").alias("gap_start"),
                    F.col("time").alias("gap_end"),
                    (F.floor(F.col("gap") / F.col("step_seconds")) - 1).cast("long").alias("n_missing")))


def value_fingerprint(columns: tuple[str, ...]):
    """64-bit hash of a row's values as stored, NULL and NaN told apart, all NaNs alike."""
    return F.xxhash64(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")) for c in columns])


def forcing_repeats(raw_tables: dict[ForcingSource, DataFrame]) -> DataFrame:
    """Timestamps stored more than once in a series, and whether the copies agree.

    Works on values as stored (NaN and NULL distinct). Each row carries a
    fingerprint of its variables, so the shuffle moves the key and three
    numbers per (series, time) instead of every value: copies agree when the
    smallest and largest fingerprint are equal. Equal copies always agree;
    differing copies are told apart unless their 64-bit hashes collide
    (probability 2^-64 per pair).
    """
    parts = []
    for s, df in raw_tables.items():
        fp = value_fingerprint(s.variables)
        parts.append(df.groupBy(*SERIES_KEY, F.col("time").cast("timestamp_ntz").alias("time"))
                     .agg(F.count(F.lit(1)).alias("n_rows"), F.min(fp).alias("_lo"), F.max(fp).alias("_hi"))
                     .where(F.col("n_rows") >= 2)
                     .select(F.lit(s.name).alias("source"), *SERIES_KEY, "time", "n_rows",
                             (F.col("_lo") == F.col("_hi")).alias("identical")))
    return reduce(DataFrame.unionByName, parts)


def series_units(tables: dict[ForcingSource, DataFrame]) -> DataFrame:
    """Per (source, country, station_id): number of distinct units and of rows."""
    parts = []
    for s, df in tables.items():
        per_unit = df.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_unit.groupBy("country", "station_id")
                     .agg(F.count(F.lit(1)).alias("n_units"), F.sum("n").alias("n_rows"))
                     .select(F.lit(s.name).alias("source"), "country", "station_id", "n_units", "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def multi_unit_basins(tables: dict[ForcingSource, DataFrame]) -> DataFrame:
    """Basins whose lumped forcing carries two or more spatial units in a source."""
    return series_units(tables).where(F.col("n_units") >= 2)
