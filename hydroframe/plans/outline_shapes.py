"""Shapes of basin outlines: simpler ones for maps, boundaries that cross themselves, and areas that two outlines share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.functions.planar import Segments, crossing_pairs, ring_segments, shared_area, simplify_ring
from hydroframe.operators.outlines import project_outlines
from hydroframe.plans.data import BasinData
from hydroframe.session import materialize
from hydroframe.spec import KEY

MAP_LIMIT = 1000.0
# Outlines that may overlap meet on square cells of this size, in metres.
CELL = 200_000


def _vertices() -> tuple[Column, Column, Column]:
    """All x, all y and the number of vertices of each ring of ``rings``."""
    flat = F.flatten("rings")
    return flat["x"], flat["y"], F.transform("rings", F.size)


def simplified(outlines: DataFrame, limit: float = MAP_LIMIT) -> DataFrame:
    """Projected outlines with as few vertices as ``limit`` metres allow, and the number of vertices before and after."""

    @F.pandas_udf("array<array<int>>")
    def kept(xs: pd.Series, ys: pd.Series, sizes: pd.Series) -> pd.Series:
        found = []
        for x, y, size in zip(xs, ys, sizes):
            ends = np.cumsum(size)[:-1]
            found.append([simplify_ring(a, b, limit) for a, b in zip(np.split(x, ends), np.split(y, ends))] if len(size) else [])
        return pd.Series(found, dtype=object)

    rows = project_outlines(outlines).withColumn("kept", kept(*_vertices()))
    rings = F.transform("rings", lambda ring, i: F.transform(F.col("kept")[i], lambda k: ring[k]))

    def total(lists: str) -> Column:
        return F.aggregate(lists, F.lit(0).cast("long"), lambda n, part: n + F.size(part))

    return rows.select(*KEY, "crs", rings.alias("rings"), total("rings").alias("n_vertices"), total("kept").alias("n_kept"))


def self_crossings(outlines: DataFrame) -> DataFrame:
    """Per outline: pairs of crossing segments from the same ring and from different rings, in stored coordinates."""

    @F.pandas_udf("n_within long, n_between long")
    def crossings(xs: pd.Series, ys: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        counts = []
        for x, y, size in zip(xs, ys, sizes):
            segments, ring = ring_segments(x, y, size)
            same = [ring[a] == ring[b] for a, b in crossing_pairs(segments)]
            counts.append((sum(int(s.sum()) for s in same), sum(int((~s).sum()) for s in same)))
        return pd.DataFrame(counts, columns=["n_within", "n_between"])

    return outlines.select(*KEY, crossings(*_vertices()).alias("n")).select(*KEY, "n.*")


def _closed(x: np.ndarray, y: np.ndarray, sizes: np.ndarray) -> Segments:
    """Segments of the rings, each with one back to its first vertex."""
    segments, _ = ring_segments(x, y, sizes)
    ends = np.cumsum(sizes)[np.asarray(sizes) > 0]
    first, last = np.concatenate([[0], ends[:-1]]).astype(int), ends - 1
    return segments.join(Segments(x[last], y[last], x[first], y[first]))


def overlapping(outlines: DataFrame) -> DataFrame:
    """Pairs of outlines that share an area, with both areas, the shared one and its share of their union."""

    @F.pandas_udf("double")
    def area(xs: pd.Series, ys: pd.Series, sizes: pd.Series) -> pd.Series:
        shapes = (_closed(*shape) for shape in zip(xs, ys, sizes))
        return pd.Series([shared_area(s, s) / 1e6 for s in shapes], dtype=float)

    @F.pandas_udf("double")
    def shared(ax: pd.Series, ay: pd.Series, a_sizes: pd.Series, bx: pd.Series, by: pd.Series, b_sizes: pd.Series) -> pd.Series:
        pairs = zip(zip(ax, ay, a_sizes), zip(bx, by, b_sizes))
        return pd.Series([shared_area(_closed(*a), _closed(*b)) / 1e6 for a, b in pairs], dtype=float)

    x, y, sizes = _vertices()
    shapes = project_outlines(outlines).select(F.concat_ws("_", *KEY).alias("basin"), x.alias("x"), y.alias("y"), sizes.alias("sizes")).where("size(x) > 0")
    shapes = materialize(shapes.withColumn("area_km2", area("x", "y", "sizes")), "shapes")
    box = [end(axis).alias(f"{axis}_{name}") for axis in "xy" for name, end in (("lo", F.array_min), ("hi", F.array_max))]

    def cell(place: str) -> Column:
        return F.floor(F.col(place) / CELL)

    cells = shapes.select("*", *box).withColumn("cx", F.explode(F.sequence(cell("x_lo"), cell("x_hi"))))
    cells = cells.withColumn("cy", F.explode(F.sequence(cell("y_lo"), cell("y_hi"))))
    # Each outline goes to its cells once, with its vertices; pairs are made and measured there and never moved.
    a, b = (cells.select("cx", "cy", *(F.col(c).alias(f"{c.removesuffix('_km2')}_{side}") for c in cells.columns if c not in ("cx", "cy"))) for side in "ab")
    meet = F.expr("x_lo_a < x_hi_b AND x_lo_b < x_hi_a AND y_lo_a < y_hi_b AND y_lo_b < y_hi_a")
    # two outlines meet in several cells; the first cell that both reach counts
    once = (F.col("cx") == F.greatest(cell("x_lo_a"), cell("x_lo_b"))) & (F.col("cy") == F.greatest(cell("y_lo_a"), cell("y_lo_b")))
    pairs = a.join(b, ["cx", "cy"]).where(meet & once & (F.col("basin_a") < F.col("basin_b")))
    found = pairs.withColumn("shared_km2", shared("x_a", "y_a", "sizes_a", "x_b", "y_b", "sizes_b")).where("shared_km2 > 0")
    union = F.col("area_a") + F.col("area_b") - F.col("shared_km2")
    return found.select("basin_a", "basin_b", F.col("area_a").alias("area_a_km2"), F.col("area_b").alias("area_b_km2"), "shared_km2",
                        F.least(F.lit(1.0), F.col("shared_km2") / union).alias("overlap"))


def simplified_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlines for maps of the continent."""
    return simplified(BasinData(spark, data_dir).outlines())


def outline_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each outline's boundary crosses itself."""
    return self_crossings(BasinData(spark, data_dir).outlines())


def outline_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlines that share an area."""
    return overlapping(BasinData(spark, data_dir).outlines())
