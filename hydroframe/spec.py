"""Variable rules of the basin conversion.

Which forcing sources exist, which variables each one carries, how each
variable is reduced to a day and how names that occur in several sources are
made unique. Everything downstream builds its Column expressions from these
declarations, so adding a variable is a one-line change here.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

# Basin key: a basin is a gauge station of a country.
KEY = ("country", "station_id")
# A forcing series is a basin's spatial unit ("hru"); lumped basins have one.
SERIES_KEY = ("country", "station_id", "hru")

# Countries whose basins are converted.
COUNTRIES = ("USA", "CAN")

# An exclusion reason containing this text (any case) marks a station whose
# flow cannot be used.
UNUSABLE_REASON = "no discharge values available"

# Variables summed over a day; every other input variable is averaged.
SUM_VARIABLES = frozenset({"prcp", "mtpr"})

# The observed streamflow variable of the target table.
TARGET_VARIABLE = "q_obs"

# Quality flags stored with each flow observation (not used as model input).
TARGET_FLAGS = (
    "q_obs_is_ice_affected",
    "q_obs_is_partial_day",
    "q_obs_is_dry_day",
    "q_obs_is_estimated_value",
)

# Columns exported with the series that are not configured variables.
UNCONFIGURED_COLUMNS = ("latitude", "longitude", "hruId")

SECONDS_PER_DAY = 86400


@dataclass(frozen=True)
class ForcingSource:
    """One weather source.

    ``name`` is the tag that appears in its file names and in ``source``
    columns; ``table`` the exported table; ``variables`` the configured inputs
    in the order of the daily table; ``extremes`` lists (variable, max name,
    min name) for variables that also give a daily maximum and minimum.
    """

    name: str
    table: str
    variables: tuple[str, ...]
    extremes: tuple[tuple[str, str, str], ...] = ()

    @property
    def suffix(self) -> str:
        return self.name.lower()

    def daily_name(self, variable: str) -> str:
        """Name of a variable in the daily table: shared names get the source suffix."""
        if variable in SHARED_VARIABLES:
            return f"{variable}_{self.suffix}"
        return variable

    @property
    def daily_columns(self) -> tuple[str, ...]:
        names = [self.daily_name(v) for v in self.variables]
        for _, hi, lo in self.extremes:
            names += [hi, lo]
        return tuple(names)


ERA5 = ForcingSource(
    name="ERA5",
    table="era5_hourly",
    variables=("mtpr", "msdwswrf", "msdwlwrf", "msnswrf", "msnlwrf", "mper",
               "t", "u", "v", "q", "sp", "e", "rh", "w", "phi"),
    extremes=(("t", "t_max_era5", "t_min_era5"),),
)
EM_EARTH = ForcingSource(
    name="EM_Earth",
    table="emearth_hourly",
    variables=("prcp", "tmean"),
    extremes=(("tmean", "tmean_max", "tmean_min"),),
)
RDRS = ForcingSource(
    name="RDRS",
    table="rdrs_hourly",
    variables=("rdrs_a_pr0_sfc", "rdrs_p_fb_sfc", "rdrs_p_fi_sfc", "rdrs_p_gz_sfc",
               "rdrs_p_hr_1_5m", "rdrs_p_hu_1_5m", "rdrs_p_p0_sfc", "rdrs_p_tt_1_5m",
               "rdrs_p_uuc_10m", "rdrs_p_uvc_10m", "rdrs_p_vvc_10m",
               "e", "pet", "phi"),
)
DAYMET = ForcingSource(
    name="daymet",
    table="daymet_daily",
    variables=("prcp", "tmax", "tmin", "srad", "vp", "dayl", "pet"),
)

# Sources in the order of the daily table's columns.
SOURCES: tuple[ForcingSource, ...] = (ERA5, EM_EARTH, RDRS, DAYMET)

# Variables configured for more than one source; they carry a source suffix.
SHARED_VARIABLES = frozenset(
    v for v, n in Counter(v for s in SOURCES for v in s.variables).items() if n > 1
)

# The 42 forcing columns of the model-ready daily table, in order.
DAILY_FORCING_COLUMNS: tuple[str, ...] = tuple(c for s in SOURCES for c in s.daily_columns)

# All value columns of the daily table.
DAILY_VALUE_COLUMNS: tuple[str, ...] = DAILY_FORCING_COLUMNS + (TARGET_VARIABLE,)
