"""Daily forcing values maintained from a stream of raw rows.

Each micro-batch is reduced on its own to the *day state* of each (basin,
unit, day) it has rows of -- sums, counts, earliest-row values, extremes and
the day's distinct times -- and written to a folder of its batch id, which is
overwritten when the batch is replayed after a restart. Reading merges the states of
a day. They do not depend on arrival order, so rows can come late, repeated or
in any batching, each counts once per arrival, and the stream keeps no state:
its memory does not grow with the days it has seen.

The merged states are finished exactly like the batch job's (cadence per
series, then relabel or reduce), so the result equals ``reduce_to_daily`` over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hydroframe.operators.daily import day_state, finish_daily, merge_day_states
from hydroframe.session import fresh_dir
from hydroframe.sources.daily_tables import path_exists
from hydroframe.sources.series import scan_forcing
from hydroframe.sources.tables import table_stream
from hydroframe.spec import ERA5, ForcingSource


def state_dir(root: str) -> str:
    return f"{root.rstrip('/')}/day_state"


def checkpoint_dir(root: str) -> str:
    return f"{root.rstrip('/')}/checkpoint"


def _write_batch(source: ForcingSource, root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (day_state(scan_forcing(batch, source), source)
         .withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(state_dir(root)))
    return write


def start_daily_stream(raw_stream: DataFrame, source: ForcingSource, root: str,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start maintaining the day states of ``source`` from ``raw_stream`` into ``root``.

    ``raw_stream`` is a streaming DataFrame of the source's exported rows.
    With ``available_now`` the query processes what has arrived and stops;
    otherwise it runs with the given processing-time trigger.
    """
    writer = (raw_stream.writeStream
              .foreachBatch(_write_batch(source, root))
              .option("checkpointLocation", checkpoint_dir(root)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def snapshot_dir(root: str) -> str:
    return f"{root.rstrip('/')}/snapshots"


def _batches(spark: SparkSession, root: str) -> DataFrame:
    # Partition values are read as text when type inference is off; batch ids must compare as numbers.
    states = spark.read.parquet(state_dir(root))
    return states.withColumn("batch_id", F.col("batch_id").cast("long"))


def current_states(spark: SparkSession, root: str, source: ForcingSource) -> DataFrame:
    """Merged state of every day: the newest snapshot and the batches written after it."""
    states = _batches(spark, root)
    if path_exists(spark, snapshot_dir(root)):
        snaps = spark.read.parquet(snapshot_dir(root)).withColumn("upto", F.col("upto").cast("long"))
        upto = snaps.agg(F.max("upto")).first()[0]
        states = states.where(F.col("batch_id") > upto).drop("batch_id")
        states = states.unionByName(snaps.where(F.col("upto") == upto).drop("upto"))
    return merge_day_states(states, source)


def compact_daily_state(spark: SparkSession, root: str, source: ForcingSource) -> int:
    """Write the merged day states as a new snapshot; later reads skip the batches it covers.

    Run it while the stream is stopped. The snapshot is a new folder named by the last batch it
    includes; batch folders are left in place (readers prune them by batch id). Returns that batch id.
    """
    upto = _batches(spark, root).agg(F.max("batch_id")).first()[0]
    current_states(spark, root, source).write.mode("errorifexists").parquet(f"{snapshot_dir(root)}/upto={upto}")
    return upto


def read_daily(spark: SparkSession, root: str, source: ForcingSource) -> DataFrame:
    """Current daily values: the merged state of each day, finished like the batch job."""
    return finish_daily(current_states(spark, root, source), source)


def file_stream(spark: SparkSession, data_dir: str, source: ForcingSource,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the exported files of ``source`` arriving in ``data_dir``."""
    return table_stream(spark, data_dir, source.table, max_files_per_trigger)


def stream_daily_era5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ERA5 stream over everything that has arrived, then return the daily values."""
    root = fresh_dir(spark, "stream-era5")
    query = start_daily_stream(file_stream(spark, data_dir, ERA5), ERA5, root)
    query.awaitTermination()
    return read_daily(spark, root, ERA5)
