"""Catalog questions: files per source, first files, source completeness, resume sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroframe.operators.stations import unusable_stations
from hydroframe.sources.catalog import catalog_basins
from hydroframe.spec import KEY, SOURCES

SOURCE_NAMES = tuple(s.name for s in SOURCES)


def files_per_source(catalog: DataFrame, classified: DataFrame) -> DataFrame:
    """Usable forcing files per basin and each of the four sources, 0 where none."""
    cells = catalog_basins(catalog).select(
        *KEY, F.explode(F.array(*[F.lit(n) for n in SOURCE_NAMES])).alias("source"))
    counts = classified.groupBy(*KEY, "source").agg(F.count(F.lit(1)).alias("n_files"))
    return (cells.join(counts, [*KEY, "source"], "left")
            .select(*KEY, "source", F.coalesce(F.col("n_files"), F.lit(0)).cast("long").alias("n_files")))


def first_file_per_source(classified: DataFrame) -> DataFrame:
    """Smallest file name (code point order) of each basin and source, with its path."""
    first = F.min(F.struct("file_name", "path"))
    return (classified.groupBy(*KEY, "source").agg(first.alias("f"))
            .select(*KEY, "source", F.col("f.file_name").alias("file_name"), F.col("f.path").alias("path")))


def present_sources(catalog: DataFrame, classified: DataFrame) -> DataFrame:
    """Per catalog basin: number of sources with at least one usable file (0 if none)."""
    n = classified.groupBy(*KEY).agg(F.count_distinct("source").alias("n_sources"))
    return (catalog_basins(catalog).join(n, list(KEY), "left")
            .select(*KEY, F.coalesce(F.col("n_sources"), F.lit(0)).cast("int").alias("n_sources")))


def completeness_status(n_sources_col: str = "n_sources"):
    n = F.col(n_sources_col)
    return F.when(n == len(SOURCES), "all").when(n == 1, "single").otherwise("rejected")


def source_completeness(catalog: DataFrame, classified: DataFrame) -> DataFrame:
    """Whether a basin's sources allow a build: all of them ('all'), exactly one ('single')."""
    return present_sources(catalog, classified).select(*KEY, "n_sources", completeness_status().alias("status"))


def pending_basins(listed: DataFrame, exclusions: DataFrame, written: DataFrame) -> DataFrame:
    """Listed basins that are neither written nor unusable (by station id)."""
    return (listed.select(*KEY).distinct()
            .join(written.select(*KEY), list(KEY), "left_anti")
            .join(unusable_stations(exclusions), "station_id", "left_anti")
            .select(*KEY))


def stale_outputs(written: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Written basins whose station id is now unusable, to be retracted."""
    return (written.select(*KEY).distinct()
            .join(unusable_stations(exclusions), "station_id", "left_semi")
            .select(*KEY))
