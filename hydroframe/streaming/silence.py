"""Gauges that have stopped reporting, found while observations arrive.

A gauge is silent from one report to the next if that takes longer than its usual step, and since its latest report if other gauges have reported
later than that by more than its step. Each micro-batch stores its reports in a folder of its batch id and rewrites what is known of
the gauges it touches, in another. A late row therefore splits or ends the silence it falls into, and a
batch that is replayed after a stop replaces its own folders.

Which gauges are silent right now depends on the newest report of all. That is decided on reading, so
a gauge that sends nothing is reported although no row of it arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hydroframe.session import fresh_dir
from hydroframe.sources.tables import table_stream
from hydroframe.spec import KEY
from hydroframe.streaming.daily import checkpoint_dir

TABLE = "flow_obs"
SECOND = 1_000_000


def reports_dir(root: str) -> str:
    return f"{root.rstrip('/')}/reports"


def silences_dir(root: str) -> str:
    return f"{root.rstrip('/')}/silences"


def _between(start: str, end: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


def silences_of(reports: DataFrame) -> DataFrame:
    """Per gauge: its closed silences, and its latest report with ``next_report`` NULL; ``step`` is its most common gap in microseconds.

    Repeated reports count once; of equally common gaps the smallest is the step. A gauge with one report has no step.
    """
    in_time = Window.partitionBy(*KEY).orderBy("time")
    gaps = reports.select(*KEY, "time").distinct().withColumn("next_report", F.lead("time").over(in_time))
    gaps = gaps.withColumn("gap", _between("time", "next_report"))
    steps = gaps.groupBy(*KEY).agg(F.mode("gap", True).alias("step"))
    return gaps.join(steps, list(KEY)).where("next_report IS NULL OR gap > step").select(
        *KEY, F.col("time").alias("last_report"), "next_report", "step")


def _write_batch(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def save(rows: DataFrame, path: str) -> None:
            (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))

        save(batch.select(*KEY, "time").distinct(), reports_dir(root))
        reports = spark.read.parquet(reports_dir(root))
        touched = reports.where(F.col("batch_id") == batch_id).select(*KEY).distinct()
        save(silences_of(reports.join(touched, list(KEY), "left_semi")), silences_dir(root))
    return write


def start_silence_stream(observations: DataFrame, root: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep the silences of all gauges up to date below ``root`` from a stream of ``(country, station_id, time)``.

    With ``available_now`` the query handles what has arrived and stops; otherwise it runs at ``processing_time``.
    """
    writer = observations.writeStream.foreachBatch(_write_batch(root)).option("checkpointLocation", checkpoint_dir(root))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_silences(spark: SparkSession, root: str) -> DataFrame:
    """One row per silence as of now; ``next_report`` is NULL in one that still lasts."""
    versions = spark.read.parquet(silences_dir(root)).withColumn("batch_id", F.col("batch_id").cast("long"))
    newest = versions.groupBy(*KEY).agg(F.max("batch_id").alias("batch_id"))
    known = versions.join(newest, [*KEY, "batch_id"])
    now = known.select(F.max("last_report")).scalar()
    silent = known.withColumn("now", now).withColumn("silent", _between("last_report", "coalesce(next_report, now)"))
    return silent.where("silent > step").select(
        *KEY, "last_report", "next_report", F.expr(f"silent div {SECOND}").alias("silent_seconds"), F.expr(f"step div {SECOND}").alias("step_seconds"))


def observation_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the observation files that arrive in ``data_dir``."""
    return table_stream(spark, data_dir, TABLE, max_files_per_trigger)


def stream_silent_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over all observations that have arrived, then return the silences."""
    root = fresh_dir(spark, "silent-gauges")
    start_silence_stream(observation_stream(spark, data_dir), root).awaitTermination()
    return read_silences(spark, root)
