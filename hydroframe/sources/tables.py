"""Access to the exported tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydroframe.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read exported table ``name`` (one Parquet dataset) from ``data_dir``.

    Parquet keeps column types, so identifiers stay strings with their leading
    zeros and zone-less times load as ``timestamp_ntz``.
    """
    return spark.read.parquet(table_path(data_dir, name))


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of exported table ``name``: of ``<name>*.parquet`` in ``data_dir``, each a file or a folder of files, as they arrive."""
    pattern = table_path(data_dir, f"{name}*")
    reader = spark.readStream.schema(spark.read.parquet(pattern).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def require_columns(df: DataFrame, required: list[str] | tuple[str, ...], what: str) -> None:
    """Fail early, naming the absent columns, when an input lacks what a job needs."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: input lacks column(s) {missing}; has {df.columns}")
