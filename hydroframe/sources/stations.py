"""Station tables: exclusion list, id lists, gauge sites and the failure ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroframe.functions.keys import pad_station_id, strip_list_line
from hydroframe.sources.tables import require_columns


def scan_exclusions(raw: DataFrame) -> DataFrame:
    """The exclusion list as stored: repeats kept, ids as text, no trimming or case change."""
    require_columns(raw, ("country", "station_id", "missing", "reason"), "exclusion list")
    return raw.select(*(F.col(c).cast("string").alias(c)
                        for c in ("country", "station_id", "missing", "reason")))


def scan_id_list(lines: DataFrame, list_names: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct non-empty ids per list, white space and any ``<CCC>_`` prefix removed.

    ``lines`` has one row per line of an id file: ``list_name, value``.
    """
    rows = lines
    if list_names:
        rows = rows.where(F.col("list_name").isin(*list_names))
    return (rows
            .select("list_name", strip_list_line("value").alias("station_id"))
            .where(F.col("station_id") != "")
            .distinct())


def normalize_country(col: str = "country"):
    """Country code upper-cased and trimmed; NULL stays NULL."""
    return F.upper(F.trim(F.col(col)))


def pad_ranking_ids(ranking: DataFrame) -> DataFrame:
    """Ranking rows with ``station_id``: the basin id left-padded with zeros to 8 characters."""
    return ranking.select("basin", pad_station_id("basin").alias("station_id"), "count")


def read_station_csv(spark, path: str, schema: str | None = None, id_columns: tuple[str, ...] = ("station_id",)):
    """Read a station CSV (exclusions, metadata, rankings, coverage) with a header.

    With a ``schema`` (DDL string) types are fixed; without one every column
    is read as text. Either way identifier columns are strings, so inference
    never strips their leading zeros.
    """
    reader = spark.read.option("header", True)
    df = reader.schema(schema).csv(path) if schema else reader.option("inferSchema", False).csv(path)
    return df.select(*[F.col(c).cast("string").alias(c) if c in id_columns else F.col(c) for c in df.columns])


def read_id_list_file(spark, path: str, list_name: str):
    """Read an id file (one id per line) as id-list lines named ``list_name``."""
    return spark.read.text(path).select(F.lit(list_name).alias("list_name"), F.col("value"))
