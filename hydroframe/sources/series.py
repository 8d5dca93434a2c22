"""Scans of forcing series and flow observations with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroframe.functions.missing import nan_to_null
from hydroframe.sources.tables import require_columns
from hydroframe.spec import SERIES_KEY, TARGET_VARIABLE, ForcingSource


def _ntz(col: str):
    return F.col(col).cast("timestamp_ntz")


def scan_forcing(raw: DataFrame, source: ForcingSource) -> DataFrame:
    """A source's series with key, unit, time and its configured variables.

    Variables become doubles with NaN as NULL; unconfigured columns (such as
    coordinates) are dropped and a ``source`` column names the source. Input
    without a key, time or configured variable column is rejected.
    """
    require_columns(raw, (*SERIES_KEY, "time", *source.variables), f"{source.name} forcing")
    # SQL text per column: one JVM call each, which keeps wide scans cheap to plan.
    values = [f"nanvl(CAST(`{v}` AS DOUBLE), CAST(NULL AS DOUBLE)) AS `{v}`" for v in source.variables]
    return raw.selectExpr(
        "country", "station_id", "CAST(hru AS BIGINT) AS hru", "CAST(time AS TIMESTAMP_NTZ) AS time",
        *values, f"'{source.name}' AS source",
    )


def scan_target(raw: DataFrame) -> DataFrame:
    """Flow observations with their stored position, keeping only ``q_obs`` (NaN as NULL)."""
    require_columns(raw, ("country", "station_id", "time", TARGET_VARIABLE, "row_pos"), "flow observations")
    return raw.select(
        "country",
        "station_id",
        _ntz("time").alias("time"),
        nan_to_null(TARGET_VARIABLE).alias(TARGET_VARIABLE),
        F.col("row_pos").cast("long").alias("row_pos"),
    )


def target_obs_columns(raw: DataFrame) -> DataFrame:
    """Key, time and every column whose name contains ``obs`` (case matters), values as stored."""
    return raw.select("country", "station_id", _ntz("time").alias("time"),
                      *[F.col(f"`{c}`") for c in raw.columns if "obs" in c])
