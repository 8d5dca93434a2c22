"""Daily daymet forcing without gaps: missing values are taken from other sources and adjusted to daymet's distribution.

Two sources disagree in how large their values are, but much less in which days have large ones. So a substitute's value is replaced by the
daymet value of the same rank, on the days that both have (quantile mapping), by calendar month where there are enough of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.operators.align import stack_daily
from hydroframe.plans.daily_table import daily_of
from hydroframe.plans.data import BasinData
from hydroframe.spec import DAYMET, EM_EARTH, ERA5, KEY, RDRS, SOURCES, ForcingSource

UNIT = (*KEY, "hru")
# Substitutes for each daymet variable, the preferred one first.
SUBSTITUTES: dict[str, tuple[tuple[str, ForcingSource], ...]] = {
    "prcp_daymet": (("mtpr", ERA5), ("prcp_em_earth", EM_EARTH), ("rdrs_a_pr0_sfc", RDRS)),
    "tmax": (("t_max_era5", ERA5), ("tmean_max", EM_EARTH)),
    "tmin": (("t_min_era5", ERA5), ("tmean_min", EM_EARTH)),
    "pet_daymet": (("pet_rdrs", RDRS),),
}
LEAST_SHARED_DAYS = 10


def mapped(x: np.ndarray, substitute: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Values ``x`` of the substitute as values of the target with the same rank, given both on the same days.

    Equal substitute values count as one point with the mean of their targets; beyond the ends the end's value holds.
    """
    points, at = np.unique(np.sort(substitute), return_inverse=True)
    return np.interp(x, points, np.bincount(at, np.sort(target)) / np.bincount(at))


def filled(months: np.ndarray, target: np.ndarray, substitutes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``target`` with missing (NaN) values filled, and the number of the substitute that filled each, -1 for none."""
    value, source = target.copy(), np.full(len(target), -1)
    for number, other in enumerate(substitutes):
        shared = ~np.isnan(target) & ~np.isnan(other)
        if not shared.any():
            continue
        todo = np.isnan(value) & ~np.isnan(other)
        for month in np.unique(months[todo]):
            days = todo & (months == month)
            known = shared & (months == month)
            if known.sum() < LEAST_SHARED_DAYS:
                known = shared
            value[days] = mapped(other[days], other[known], target[known])
            source[days] = number
    return value, source


def fill_gaps(dailies: dict[ForcingSource, DataFrame]) -> DataFrame:
    """One row per unit that has daymet days, variable and day on which any source has a row.

    ``filled_from`` names the source of a filled value. Where nothing could fill a gap, ``value`` is NULL. A unit has one row for each day at
    most, so one task can hold a unit.
    """
    columns = [*SUBSTITUTES, *(c for options in SUBSTITUTES.values() for c, _ in options)]
    parts = {s: df.select(*UNIT, "date", *(c for c in columns if c in df.columns)) for s, df in dailies.items()}
    days = stack_daily(parts).groupBy(*UNIT, "date").agg(*(F.max(c).alias(c) for c in columns))
    days = days.join(parts[DAYMET].select(*UNIT).distinct(), list(UNIT), "left_semi")

    def fill(unit: pd.DataFrame) -> pd.DataFrame:
        months = pd.to_datetime(unit["date"]).dt.month.to_numpy()
        rows = []
        for variable, options in SUBSTITUTES.items():
            value, source = filled(months, unit[variable].to_numpy(float), [unit[c].to_numpy(float) for c, _ in options])
            names = np.array([*(s.name for _, s in options), None], object)
            rows.append(unit[[*UNIT, "date"]].assign(variable=variable, value=value, filled_from=names[source]))
        return pd.concat(rows)[[*UNIT, "variable", "date", "value", "filled_from"]]

    schema = "country string, station_id string, hru long, variable string, date date, value double, filled_from string"
    return days.groupBy(*UNIT).applyInPandas(fill, schema).withColumn("value", F.nanvl("value", F.lit(None).cast("double")))


def fill_forcing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily daymet values of all units, gaps filled."""
    data = BasinData(spark, data_dir)
    return fill_gaps({s: daily_of(data, s) for s in SOURCES})
