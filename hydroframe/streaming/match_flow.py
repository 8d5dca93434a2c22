"""Training rows built while data comes in: forcing days wait for the flow that is observed on them.

Forcing is published within days, reviewed flow often months later. Both arrive as streams and meet in a join that keeps
each side's unmatched rows as state. A day leaves the state once both streams have passed it by more than
the allowed delay, so the state holds that many days a basin however long the stream runs; rows that come later still are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hydroframe.functions.timecols import is_midnight
from hydroframe.session import fresh_dir
from hydroframe.sources.series import scan_forcing, scan_target
from hydroframe.spec import DAYMET, KEY, TARGET_VARIABLE
from hydroframe.streaming.daily import checkpoint_dir, file_stream
from hydroframe.streaming.silence import observation_stream

DELAY = "365 days"


def matched_dir(root: str) -> str:
    return f"{root.rstrip('/')}/matched"


def match_flow(forcing: DataFrame, flow: DataFrame, delay: str = DELAY) -> DataFrame:
    """Join a stream of daymet rows with one of flow observations stamped at midnight, on basin and day."""
    day = F.date_trunc("day", "time")
    weather = scan_forcing(forcing, DAYMET).withColumn("day", day).drop("time", "source").withWatermark("day", delay)
    observed = scan_target(flow).where(is_midnight("time")).withColumn("day", day).drop("time").withWatermark("day", delay)
    return weather.join(observed, [*KEY, "day"])


def start_match_stream(forcing: DataFrame, flow: DataFrame, root: str, delay: str = DELAY,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append matched days below ``root``.

    With ``available_now`` the query handles what has arrived and stops; otherwise it runs at ``processing_time``.
    """
    writer = match_flow(forcing, flow, delay).writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", matched_dir(root)).option("checkpointLocation", checkpoint_dir(root))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_matched(spark: SparkSession, root: str) -> DataFrame:
    """One row per basin, unit and day that has forcing and an observation, whose flow may be NULL.

    Of repeated observations the one stored first counts, of repeated forcing rows the one with the smallest values.
    """
    rows = spark.read.parquet(matched_dir(root)).withColumn("date", F.to_date("day"))
    keys = [*KEY, "hru", "date"]
    values = [c for c in rows.columns if c not in (*keys, "day", "row_pos", TARGET_VARIABLE)]
    first = F.min(F.struct("row_pos", TARGET_VARIABLE, *values)).alias("first")
    return rows.groupBy(*keys).agg(first).select(*keys, *(f"first.{c}" for c in (*values, TARGET_VARIABLE)))


def stream_match_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over all forcing and flow that has arrived, then return the matched days."""
    root = fresh_dir(spark, "match-flow")
    start_match_stream(file_stream(spark, data_dir, DAYMET), observation_stream(spark, data_dir), root).awaitTermination()
    return read_matched(spark, root)
