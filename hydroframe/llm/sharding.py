"""Shards of bounded size by extendible hashing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.session import materialize, table_path

SHARD_BYTES = 32 << 20
BITS_PER_ROUND = 12
HASH_BITS = 60


def extendible_shards(rows: DataFrame, id_col: str, bytes_col: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Assign rows to shards of at most ``limit`` bytes: ``(id, bytes, shard, shard_bytes)``.

    A shard is a directory entry: the leading bits of the id's hash, as text. Its
    depth is the shortest at which it fits, so only oversized buckets are split.
    Ids that repeat so often that they exceed a shard by themselves share all
    hash bits; their rows are split further by bits drawn from the row's position.
    A row above ``limit`` gets a shard of its own, named by its position.
    NULL ids hash like a value; NULL bytes count as 0.

    Bytes are summed per hash prefix of ``BITS_PER_ROUND`` more bits and rolled
    up to all shorter prefixes, so that one round over the rows splits a bucket
    up to 4096 ways; a further round only sees rows of buckets that are still too large.
    """
    size = F.coalesce(F.col(bytes_col), F.lit(0)).cast("long")
    slim = rows.select(F.col(id_col).alias("id"), size.alias("bytes"), F.monotonically_increasing_id().alias("slot"))
    bits = F.concat(
        F.substring(F.lpad(F.bin(F.xxhash64("id")), 64, "0"), 1, HASH_BITS),
        F.substring(F.lpad(F.bin(F.xxhash64("slot")), 64, "0"), 1, HASH_BITS),
    )
    slim = materialize(slim.withColumn("bits", bits), "shard-rows")
    done = [
        slim.where(F.col("bytes") > limit).select(
            "id", "bytes", F.concat(F.lit("row-"), F.col("slot")).alias("shard"), F.col("bytes").alias("shard_bytes")
        )
    ]
    open_rows, base = slim.where(F.col("bytes") <= limit), 0
    while base < 2 * HASH_BITS:
        cell = F.substring("bits", 1, base + BITS_PER_ROUND)
        cells = open_rows.groupBy(cell.alias("cell")).agg(F.sum("bytes").alias("bytes"))
        depths = F.explode(F.sequence(F.lit(base), F.lit(base + BITS_PER_ROUND)))
        buckets = (
            cells.withColumn("depth", depths)
            .groupBy(F.expr("substring(cell, 1, depth)").alias("shard"), "depth")
            .agg(F.sum("bytes").alias("shard_bytes"))
            .where(F.col("shard_bytes") <= limit)
        )
        fits = materialize(
            cells.select("cell", F.explode(F.sequence(F.lit(base), F.lit(base + BITS_PER_ROUND))).alias("depth"))
            .withColumn("shard", F.expr("substring(cell, 1, depth)"))
            .join(buckets, ["shard", "depth"])
            .groupBy("cell")
            .agg(F.min_by(F.struct("shard", "shard_bytes"), "depth").alias("entry")),
            "directory",
        )
        placed = open_rows.withColumn("cell", cell).join(fits, "cell", "left")
        done.append(placed.where("entry is not null").select("id", "bytes", "entry.shard", "entry.shard_bytes"))
        open_rows = materialize(placed.where("entry is null").select("id", "bytes", "slot", "bits"), "oversized")
        base += BITS_PER_ROUND
        if open_rows.isEmpty():
            break
    return reduce(DataFrame.union, done).withColumnsRenamed({"id": id_col, "bytes": bytes_col})


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, by the size of its text in UTF-8."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return extendible_shards(docs.select("doc_id", F.octet_length("text").alias("n_bytes")), "doc_id", "n_bytes")
