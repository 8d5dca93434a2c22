"""The file catalog: basins and their files, taken from file paths.

A dataset is laid out as ``basin_data/<CCC>_<id>/forcing/lumped/<files>`` and
``basin_data/<CCC>_<id>/observations/<file>``. The catalog turns a listing of
paths into a table keyed by basin, so that "which basins exist" and "which
sources does a basin have" are joins and aggregates instead of directory walks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.spec import SOURCES, ForcingSource

# A basin folder directly under basin_data/: three characters, '_', the station id.
BASIN_PATH_PATTERN = r"^basin_data/([^/_]{3})_([^/]+)/"
# Partial downloads carry this marker and are never read.
PARTIAL_MARKER = ".tmp"


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Listing of every file under ``root`` as ``path`` relative to it.

    Uses the binary-file source with only the path selected, so file contents
    are never read; the listing itself runs distributed over the file system.
    Like every Spark file listing it skips hidden names (starting with ``.``
    or ``_``), such as ``.DS_Store``.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(root).select("path"))
    # Listed paths are URIs (scheme added); cut everything up to the root itself.
    prefix = root.split(":", 1)[-1].rstrip("/") + "/"
    start = F.locate(prefix, F.col("path")) + len(prefix)
    return files.select(F.col("path").substr(start, F.length("path")).alias("path"))


def file_kind(path: Column) -> Column:
    return (F.when(path.contains("/forcing/"), F.lit("forcing"))
            .when(path.contains("/observations/"), F.lit("observations"))
            .otherwise(F.lit("other")))


def file_catalog(files: DataFrame) -> DataFrame:
    """One row per path under a ``basin_data/<CCC>_<id>/`` folder.

    Columns: path, country (the folder's first three characters), station_id
    (text after its first underscore), file_name (last path segment) and kind
    ('forcing', 'observations' or 'other'). Case is kept.
    """
    path = F.col("path")
    return (files
            .where(path.rlike(BASIN_PATH_PATTERN))
            .select(
                path,
                F.regexp_extract(path, BASIN_PATH_PATTERN, 1).alias("country"),
                F.regexp_extract(path, BASIN_PATH_PATTERN, 2).alias("station_id"),
                F.substring_index(path, "/", -1).alias("file_name"),
                file_kind(path).alias("kind"),
            ))


def source_of(file_name: Column, sources: tuple[ForcingSource, ...] = SOURCES) -> Column:
    """The first source whose tag occurs in the file name (case matters), else NULL."""
    expr = None
    for s in sources:
        cond = file_name.contains(s.name)
        expr = F.when(cond, F.lit(s.name)) if expr is None else expr.when(cond, F.lit(s.name))
    return expr


def classify_source_files(catalog: DataFrame) -> DataFrame:
    """Forcing files assigned to their source; partial downloads and unknown files left out."""
    name = F.col("file_name")
    return (catalog
            .where((F.col("kind") == "forcing") & ~name.contains(PARTIAL_MARKER))
            .select("path", "country", "station_id", "file_name", source_of(name).alias("source"))
            .where(F.col("source").isNotNull()))


def catalog_basins(catalog: DataFrame, countries: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct basin keys of the catalog, optionally limited to some countries."""
    keys = catalog.select("country", "station_id")
    if countries:
        keys = keys.where(F.col("country").isin(*countries))
    return keys.distinct()
