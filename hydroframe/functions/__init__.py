"""Column-level helpers: every function returns a JVM-side Column expression."""

from hydroframe.functions.keys import pad_station_id, strip_list_line
from hydroframe.functions.missing import is_missing, nan_to_null
from hydroframe.functions.timecols import decade_of, epoch_day, is_midnight

__all__ = [
    "pad_station_id",
    "strip_list_line",
    "is_missing",
    "nan_to_null",
    "decade_of",
    "epoch_day",
    "is_midnight",
]
