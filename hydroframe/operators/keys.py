"""Restricting work to a set of basins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hydroframe.spec import KEY


def restrict(df: DataFrame, keys: DataFrame | None) -> DataFrame:
    """Rows of ``df`` whose basin is among ``keys`` (all rows when ``keys`` is None).

    Keys are two short strings per basin, so the planner broadcasts them to the scan.
    """
    return df if keys is None else df.join(keys.select(*KEY), list(KEY), "left_semi")
