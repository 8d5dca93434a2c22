"""The written daily tables: one folder per basin, replaced only as a whole.

Layout under a root folder::

    <root>/daily/country=<CCC>/station_id=<id>/part-*.csv   daily rows, sorted by date
    <root>/status_log/                                       one row per basin and run (Parquet)

Rows are written with dynamic partition overwrite, so a write replaces exactly
the basins it contains and leaves every other basin's folder untouched; the
commit protocol moves a basin's folder into place only when its job commits,
so a basin folder that exists is committed output. The status log records
every decision, including tombstones for retracted basins: retraction is a
logged state that readers honour, and written files are never deleted by the
library itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydroframe.spec import DAILY_VALUE_COLUMNS, KEY

DAILY_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in DAILY_VALUE_COLUMNS]
    + [T.StructField("country", T.StringType()), T.StructField("station_id", T.StringType())]
)

STATUS_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_sources", T.IntegerType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("retracted", T.BooleanType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("run_seq", T.LongType()),
])

PARTITION_PATTERN = r"/country=([^/]+)/station_id=([^/]+)/"


def daily_dir(root: str) -> str:
    return f"{root.rstrip('/')}/daily"


def status_dir(root: str) -> str:
    return f"{root.rstrip('/')}/status_log"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


FORMATS = ("csv", "parquet")


def write_daily_tables(daily: DataFrame, root: str, fmt: str = "csv") -> None:
    """Write daily rows under their basin's folder, each basin sorted by date.

    One shuffle groups a basin's rows (bounded by its number of days) so each
    basin folder receives one sorted file. ``fmt`` is ``csv`` (with a header,
    one table per basin as modelling tools expect) or ``parquet`` (for large
    runs: typed, compressed, with row counts in the file footers).
    """
    if fmt not in FORMATS:
        raise ValueError(f"format {fmt!r} not in {FORMATS}")
    (daily.select("date", *DAILY_VALUE_COLUMNS, *KEY)
     .repartition(*KEY)
     .sortWithinPartitions(*KEY, "date")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("header", True)
     .partitionBy(*KEY)
     .format(fmt)
     .save(daily_dir(root)))


def written_basins(spark: SparkSession, root: str) -> DataFrame:
    """Basin keys that have a committed folder, from a listing of paths only."""
    d = daily_dir(root)
    if not path_exists(spark, d):
        return spark.createDataFrame([], "country string, station_id string")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(d).select("path")
    return (files.where(F.col("path").rlike(PARTITION_PATTERN))
            .select(F.regexp_extract("path", PARTITION_PATTERN, 1).alias("country"),
                    F.regexp_extract("path", PARTITION_PATTERN, 2).alias("station_id"))
            .distinct())


def read_status_log(spark: SparkSession, root: str) -> DataFrame:
    d = status_dir(root)
    if not path_exists(spark, d):
        return spark.createDataFrame([], STATUS_SCHEMA)
    return spark.read.schema(STATUS_SCHEMA).parquet(d)


def append_status(rows: DataFrame, root: str) -> None:
    """Add a run's decisions to the log; rewriting the same run replaces its rows."""
    (rows.select(*STATUS_SCHEMA.fieldNames())
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(status_dir(root)))


def latest_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest logged decision per basin."""
    log = read_status_log(spark, root)
    latest = F.max_by(F.struct("status", "retracted", "n_rows"), "run_seq")
    return (log.groupBy(*KEY).agg(latest.alias("s"))
            .select(*KEY, F.col("s.status").alias("status"), F.col("s.retracted").alias("retracted"),
                    F.col("s.n_rows").alias("n_rows")))


def basins_with_output(spark: SparkSession, root: str) -> DataFrame:
    """Every basin that has output (a committed folder or a logged build), and whether it is hidden.

    ``retracted`` is true while readers leave the basin's folder out. ``hidden`` is true if
    that is because the basin may not be built, so it counts as not committed; it is false for a
    basin whose latest build had no rows. A basin folder counts even if its run stopped before
    logging it; a logged build counts even when it had no rows to write.
    """
    latest = latest_status(spark, root)
    logged = latest.where(F.col("status").isin("written", "skipped")).select(*KEY)
    outputs = written_basins(spark, root).unionByName(logged).distinct()
    retracted = latest.where(F.col("retracted")).select(*KEY, "status", "retracted")
    barred = F.col("status").isin("excluded", "rejected")
    return (outputs.join(retracted, list(KEY), "left")
            .select(*KEY, F.coalesce(barred, F.lit(False)).alias("hidden"),
                    F.coalesce(F.col("retracted"), F.lit(False)).alias("retracted")))


def committed_basins(spark: SparkSession, root: str) -> DataFrame:
    """Basins with committed output, also one without rows, that has not been retracted."""
    return basins_with_output(spark, root).where(~F.col("hidden")).select(*KEY)


def read_daily_tables(spark: SparkSession, root: str, fmt: str = "csv") -> DataFrame:
    """Committed daily rows of all basins, key taken from each file's folder.

    The schema is explicit, so station ids keep their leading zeros and values
    keep their types; retracted basins are left out.
    """
    d = daily_dir(root)
    if not path_exists(spark, d):
        return spark.createDataFrame([], DAILY_SCHEMA).select(*KEY, "date", *DAILY_VALUE_COLUMNS)
    rows = spark.read.schema(DAILY_SCHEMA).option("header", True).format(fmt).load(d)
    retracted = latest_status(spark, root).where(F.col("retracted")).select(*KEY)
    return rows.join(retracted, list(KEY), "left_anti").select(*KEY, "date", *DAILY_VALUE_COLUMNS)
