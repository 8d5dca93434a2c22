"""Conversion driven by file arrivals.

A stream of file-listing rows (``path``, as in the ``forcing_files`` export)
tells which basin folders received files. Each micro-batch converts exactly
the touched basins again -- their daily tables are rebuilt from all their
rows and each basin folder is replaced as a whole -- so a late chunk of an
already written basin updates that basin's table, and untouched basins are
never rewritten. Decisions are logged per batch (the batch's log partition
is overwritten if the batch is replayed after a restart).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hydroframe.plans.convert import STATUS_COLUMNS, apply_decisions, basin_decisions
from hydroframe.plans.data import BasinData
from hydroframe.session import fresh_dir, scratch_table, shared_dir
from hydroframe.sources import daily_tables as sink
from hydroframe.sources.catalog import file_catalog
from hydroframe.sources.tables import table_stream
from hydroframe.spec import KEY


def _convert_batch(spark: SparkSession, data_dir: str, out_root: str, run_prefix: str, retract: bool):
    def convert(batch: DataFrame, batch_id: int) -> None:
        touched = file_catalog(batch.select("path")).select(*KEY).distinct()
        if not touched.take(1):
            return
        data = BasinData(spark, data_dir)
        decided = basin_decisions(data, sink.basins_with_output(spark, out_root), rebuild_committed=True, basins=touched)
        with scratch_table(decided, "decisions") as decisions:
            apply_decisions(spark, data, out_root, decisions, f"{run_prefix}-{batch_id:08d}", retract)
    return convert


def start_convert_stream(spark: SparkSession, listing_stream: DataFrame, data_dir: str, out_root: str,
                         available_now: bool = True, processing_time: str | None = None,
                         retract: bool = True) -> StreamingQuery:
    """Convert basins of ``data_dir`` into ``out_root`` as listing rows arrive on ``listing_stream``."""
    shared_dir(spark)
    writer = (listing_stream.writeStream
              .foreachBatch(_convert_batch(spark, data_dir, out_root, "stream", retract))
              .option("checkpointLocation", f"{out_root.rstrip('/')}/listing_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def listing_stream(spark: SparkSession, listing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of file-listing exports (``forcing_files*.parquet``) arriving in ``listing_dir``."""
    return table_stream(spark, listing_dir, "forcing_files", max_files_per_trigger)


def stream_convert_new_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every basin announced by the listings that have arrived; return the logged decisions."""
    root = fresh_dir(spark, "stream-convert")
    start_convert_stream(spark, listing_stream(spark, data_dir), data_dir, root).awaitTermination()
    return (sink.read_status_log(spark, root)
            .select(*STATUS_COLUMNS, F.col("run_id").alias("batch")))
