"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroframe.llm.text import word_count
from hydroframe.session import materialize, table_path

MAX_EPOCHS = 3
LEAST_ROWS_PER_SLICE = 1_000
SHUFFLE_SEED = 7


def targets(sizes: DataFrame, share: float = 1.0, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target size of every source from ``(source, source_size, weight)``.

    ``share`` of all sizes is divided by weight. A source is repeated at most
    ``max_epochs`` times; what it cannot take goes to the others by weight until
    no target is above its limit. Sources fill up in order of limit by weight, so
    one pass over them in that order finds the level at which the rest share.
    """
    limit = F.col("source_size") * F.lit(max_epochs)
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = (
        sizes.withColumn("limit", limit)
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("left", F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(rest))
    )
    level = F.coalesce(
        F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(everything)["level"],
        F.lit(float("inf")),
    )
    return levels.select(
        "source",
        "source_size",
        F.least(F.col("limit").cast("double"), F.col("weight") * level).alias("target"),
    )


def fair_mix(
    rows: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SHUFFLE_SEED,
) -> DataFrame:
    """Decide how often each row is taken so that every source meets its target.

    ``rows`` has ``doc_id``, ``source``, ``size`` and any other columns but the ones added
    (``source_size, target, copies, finish``); ``weights`` has one row ``(source, weight)``
    per source. The rows of a source, in shuffled order and repeated
    ``max_epochs`` times, form its queue. The virtual finish time of a row is the
    size sent from its queue up to its end, divided by the source's target. All
    sources reach their targets at time 1, which is when the total budget is spent:
    ``copies`` counts the passes in which at least half of the row is sent by
    then, so a source misses its target by half a document at most. ``finish`` is
    the time of the first pass; sorted by it, the sources are interleaved in proportion.

    A queue is summed in slices of the shuffled order, so a source with a third
    of all rows is spread over many tasks. Beyond a million rows a queue has as many
    slices as a slice has rows, so neither sum outgrows a task. A source that is NULL is a source like
    any other. Rows of size 0 are taken no times.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    slim = materialize(rows.select("source", "size", order.alias("order")), "sizes")
    n_rows = slim.count()
    slices = max(1, n_rows // max(LEAST_ROWS_PER_SLICE, isqrt(n_rows)))
    place = F.pmod(F.shiftright("order", 20), F.lit(slices))
    per_slice = slim.groupBy("source", place.alias("slice")).agg(F.sum("size").alias("slice_size"))
    per_slice = materialize(per_slice, "slices")
    per_source = per_slice.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    goal = targets(
        per_source.join(weights, per_source["source"].eqNullSafe(weights["source"]))
        .select(per_source["source"], "source_size", "weight"),
        share,
        max_epochs,
    )
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.withColumn("sent_before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    offsets = offsets.join(goal, offsets["source"].eqNullSafe(goal["source"])).select(
        offsets["source"].alias("of_source"), F.col("slice").alias("of_slice"), "sent_before", "source_size", "target"
    )
    within = Window.partitionBy("source", "slice").orderBy("order", "doc_id", "size")
    queued = (
        rows.withColumn("order", order)
        .withColumn("slice", place)
        .withColumn("sent", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    )
    queued = queued.join(
        offsets, queued["source"].eqNullSafe(F.col("of_source")) & (queued["slice"] == F.col("of_slice"))
    )
    end = F.col("sent_before") + F.col("sent")
    passes = F.floor((F.col("target") - end + F.col("size") / 2) / F.col("source_size")) + 1
    copies = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(F.lit(max_epochs), passes))).otherwise(0)
    return queued.select(
        *rows.columns,
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
        F.when(F.col("target") > 0, end / F.col("target")).alias("finish"),
    )


def cyclic_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1 to ``cycle``, repeating over the sources in code-point order, NULL last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return docs.select("source").distinct().select("source", ((rank - 1) % cycle + 1).alias("weight"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix in training order, repeated as often as they are taken."""
    sized = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    mix = fair_mix(sized, cyclic_weights(docs)).where("copies > 0")
    passes = mix.select("row", "finish", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("epoch"), "source_size", "target")
    when = F.col("finish") + F.col("epoch") * F.col("source_size") / F.col("target")
    return passes.select("row", when.alias("finish")).orderBy("finish").select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    mix = fair_mix(sized, cyclic_weights(sized))
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "finish"
    )
