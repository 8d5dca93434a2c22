"""Calendar helpers on zone-less timestamps and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_midnight(col: Column | str) -> Column:
    """True for a timestamp exactly at 00:00:00.000000."""
    c = _c(col)
    return c == F.to_date(c).cast("timestamp_ntz")


def epoch_day(col: Column | str) -> Column:
    """Days since 1970-01-01 of a date."""
    return F.unix_date(_c(col))


def decade_of(col: Column | str) -> Column:
    """Calendar decade of a date: floor(year / 10) * 10."""
    return (F.floor(F.year(_c(col)) / 10) * 10).cast("int")
