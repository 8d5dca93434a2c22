"""Small table helpers: previews and stacking per-country frames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREVIEW_ROWS = 5


def preview(df: DataFrame, order_by: list[str] | tuple[str, ...], n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows in key order: a top-n read, not a sample."""
    return df.orderBy(*order_by).limit(n)


def union_countries(frames: dict[str, DataFrame], column: str = "country") -> DataFrame:
    """Stack per-country frames into one, tagging each row with its country."""
    tagged = [df.withColumn(column, F.lit(country)) for country, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
