"""Missing values: exports mark them as NaN or NULL; the library uses NULL only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """The value as a double, with NaN turned into NULL."""
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(col: Column | str) -> Column:
    """True where the value is NULL or NaN."""
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    return c.isNull() | F.isnan(c)


def standardised(col: Column | str, mean: float | None, sd: float | None, most: float) -> Column:
    """Deviation from the mean in standard deviations, between ``-most`` and ``most``; NULL stays NULL, as does all without a spread."""
    if not sd or not sd < float("inf"):
        return F.lit(None).cast("double")
    away = ((F.col(col) if isinstance(col, str) else col) - mean) / sd
    # least and greatest pass over NULLs, so they would make a missing value an extreme one
    return F.when(away.isNotNull(), F.greatest(F.lit(-most), F.least(F.lit(most), away)))
