"""Positions in an order over all rows of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydroframe.session import materialize


def with_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with each row's position from 1 in ``order``, without gathering all rows in one task.

    Rows are range-partitioned and numbered within their partition; the sizes of
    the partitions before it, one row each, give the offset.
    """
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranged = materialize(ranged, "ranged")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.join(offsets, "_range").withColumn(name, within + F.col("_offset")).drop("_range", "_offset")
