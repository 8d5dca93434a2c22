"""Daily runoff with an uncertainty band, by models that never saw the basin.

Predictions for ungauged basins can only be judged where flow is known. So every basin, gauged or not, is treated as ungauged: the basins are
dealt into folds, and a fold's runoff is predicted by a linear model of the others. How wide the band has to be comes from the same kind of
test among the other folds: each of them is predicted by a model of the rest, and the quantiles of those errors are the band.

A linear model needs only sums of products of its inputs. One pass over the days takes them for each fold; every model is solved from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroframe.functions.missing import nan_to_null, standardised
from hydroframe.functions.timecols import epoch_day
from hydroframe.operators.ranking import with_rank
from hydroframe.plans.daily_table import admitted_daily
from hydroframe.plans.data import BasinData
from hydroframe.session import fresh_dir, materialize
from hydroframe.spec import DAYMET, KEY

WEATHER = ("tmax", "tmin", "srad", "pet_daymet")
ATTRIBUTES = ("area_km2", "slope_m_per_km", "forest_frac", "cropland_frac", "clay_frac", "soil_depth_m")
# Precipitation is averaged over these many days; how much of it runs off depends on the attributes, most of all for MIXED.
WET_DAYS = (1, 2, 3, 5, 8, 15)
MIXED = (2, 5)
MAX_DEVIATIONS = 4.0
FOLDS = 5
PENALTY = 10.0
QUANTILES = {"q05": 0.05, "q50": 0.5, "q95": 0.95}


def runoff_inputs(forcing: DataFrame, attributes: DataFrame) -> DataFrame:
    """``(country, station_id, date, x)`` for each day of the forcing, ``x`` being the inputs of the models.

    Each input is scaled to its mean and standard deviation over all days; a missing, infinite or impossible value counts as the mean.
    """
    def finite(c: str, least: float = float("-inf")) -> Column:
        return F.when((nan_to_null(c) >= least) & (F.abs(c) < float("inf")), F.col(c))

    lookup = attributes.groupBy(*KEY).agg(*(F.avg(finite(c)).alias(c) for c in ATTRIBUTES))
    lookup = lookup.withColumn("area_km2", F.log(finite("area_km2", 0.0)))
    before = Window.partitionBy(*KEY).orderBy(epoch_day("date"))
    wet = {f"wet_{n}": F.sqrt(F.avg(finite("prcp_daymet", 0.0)).over(before.rangeBetween(1 - n, 0))) for n in WET_DAYS}
    days = forcing.select(*KEY, "date", *(c.alias(name) for name, c in wet.items()), *(finite(c).alias(c) for c in WEATHER)).join(lookup, list(KEY), "left")
    days = materialize(days, "runoff-inputs")
    columns = [*wet, *WEATHER, *ATTRIBUTES]
    stats = days.agg(*(f(c).alias(f"{c}_{n}") for c in columns for n, f in (("mean", F.avg), ("sd", F.stddev)))).first()

    def scaled(c: str) -> Column:
        return F.coalesce(standardised(c, stats[f"{c}_mean"], stats[f"{c}_sd"], MAX_DEVIATIONS), F.lit(0.0))

    days = days.select(*KEY, "date", *(scaled(c).alias(c) for c in columns))
    mixed = [F.col(f"wet_{n}") * F.col(c) for n in MIXED for c in ATTRIBUTES]
    return days.select(*KEY, "date", F.array(F.lit(1.0), *columns, *mixed).alias("x"))


def products_by_fold(days: DataFrame) -> dict[int, np.ndarray]:
    """For each ``fold`` with runoff, the sums of products of all pairs of inputs, ``root`` being the last."""

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = np.stack(batch["row"])
            for fold in batch["fold"].unique():
                some = rows[batch["fold"] == fold]
                total[fold] = total.get(fold, 0) + some.T @ some
        if total:
            yield pd.DataFrame({"fold": list(total), "products": [m.ravel() for m in total.values()]})

    known = days.where("root IS NOT NULL").select("fold", F.concat("x", F.array("root")).alias("row"))
    parts = known.mapInPandas(multiply, "fold long, products array<double>").select("fold", F.posexplode("products"))
    sums = parts.groupBy("fold", "pos").agg(F.sum("col").alias("total")).toPandas().sort_values("pos")
    return {int(k): g["total"].to_numpy().reshape(2 * [round(len(g) ** 0.5)]) for k, g in sums.groupby("fold")}


def solve(products: list[np.ndarray], inputs: int) -> list[float]:
    """Coefficients of the ridge regression on the given folds together; zeros without any."""
    if not products:
        return [0.0] * inputs
    total = sum(products)
    penalty = np.diag([0.0] + [PENALTY] * (inputs - 1))
    return np.linalg.solve(total[:-1, :-1] + penalty, total[:-1, -1]).tolist()


def _predicted() -> Column:
    return F.aggregate(F.zip_with("x", "model", lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)


def withheld_bands(days: DataFrame, basins: int) -> DataFrame:
    """``(country, station_id, date, q05, q50, q95)`` for each of the ``days``.

    ``days`` has the inputs ``x``, the square root of the runoff as ``root`` (NULL where unknown) and the basin's number ``rank``,
    below ``basins``. If all basins with runoff fall into one fold, its own basins are dealt into folds again, so that a
    basin has a band as soon as any other has runoff. With runoff in a single other fold no model can be tested; the band
    then holds the quantiles of that runoff.
    """
    nothing = [F.lit(None).cast("double").alias(q) for q in QUANTILES]
    spark = days.sparkSession
    days = days.withColumn("fold", F.col("rank") % FOLDS)
    products = products_by_fold(days) if basins > 1 else {}
    if not products:
        return days.select(*KEY, "date", *nothing)
    inputs = len(next(iter(products.values()))) - 1

    def model_without(*folds: int) -> list[float]:
        return solve([m for k, m in products.items() if k not in folds], inputs)

    tests = [(held, k, model_without(held, k)) for held, k in permutations(range(FOLDS), 2) if k in products]
    tests = spark.createDataFrame(tests, "held long, fold long, model array<double>")
    errors = days.where("root IS NOT NULL").join(F.broadcast(tests), "fold").select("held", (F.col("root") - _predicted()).alias("error"))
    off = errors.groupBy("held").agg(F.percentile_approx("error", list(QUANTILES.values()), 10_000).alias("off")).collect()
    models = [(r["held"], model_without(r["held"]) if len(products.keys() - {r["held"]}) > 1 else [0.0] * inputs, r["off"]) for r in off]
    models = spark.createDataFrame(models, "fold long, model array<double>, off array<double>")
    bands = days.join(F.broadcast(models), "fold").withColumn("root", _predicted())
    bands = bands.select(*KEY, "date", *(F.pow(F.greatest(F.col("root") + F.col("off")[i], F.lit(0.0)), 2).alias(q) for i, q in enumerate(QUANTILES)))
    if len(products) > 1:
        return bands
    rest = days.where(F.col("fold") == next(iter(products))).withColumn("rank", F.floor(F.col("rank") / FOLDS))
    return bands.union(withheld_bands(rest, -(-basins // FOLDS)))


def band_scores(bands: DataFrame, runoff: DataFrame) -> DataFrame:
    """One row: how the bands hold against the known runoff, whose basins no model has seen.

    ``share_inside`` should be near 0.9. ``error`` is the mean absolute error of ``q50``, ``error_of_median`` that of the median of all runoff.
    """
    both = bands.join(runoff, [*KEY, "date"]).where("q50 IS NOT NULL")
    median = both.agg(F.percentile_approx("runoff_mm", 0.5).alias("median")).first()["median"]
    return both.agg(
        F.count_distinct(*KEY).alias("n_basins"),
        F.count(F.lit(1)).alias("n_days"),
        F.avg(F.col("runoff_mm").between(F.col("q05"), F.col("q95")).cast("double")).alias("share_inside"),
        F.avg(F.col("q95") - F.col("q05")).alias("width"),
        F.avg(F.abs(F.col("runoff_mm") - F.col("q50"))).alias("error"),
        F.avg(F.abs(F.col("runoff_mm") - F.lit(median))).alias("error_of_median"),
    )


def predict_runoff(data: BasinData, out_dir: str) -> DataFrame:
    """Bands for every forcing day of the basins with one unit; their scores are written to ``<out_dir>/withheld_scores``."""
    forcing = admitted_daily({DAYMET: data.forcing(DAYMET)}, (1,), DAYMET.daily_columns)
    inputs = runoff_inputs(forcing, data.attributes())
    value = nan_to_null("runoff_mm")
    runoff = data.runoff().where((value >= 0) & (value < float("inf")))
    runoff = runoff.groupBy(*KEY, F.to_date("time").alias("date")).agg(F.min("runoff_mm").alias("runoff_mm"))
    basins = with_rank(inputs.select(*KEY).distinct(), [F.xxhash64(*KEY), *map(F.col, KEY)])
    days = inputs.join(basins.withColumn("rank", F.col("rank") - 1), list(KEY)).join(runoff, [*KEY, "date"], "left")
    days = materialize(days.withColumn("root", F.sqrt("runoff_mm")).drop("runoff_mm"), "runoff-days")
    bands = materialize(withheld_bands(days, basins.count()), "runoff-bands")
    band_scores(bands, runoff).coalesce(1).write.parquet(f"{out_dir.rstrip('/')}/withheld_scores")
    return bands


def flow_prediction_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted daily runoff of every basin: the 5%, 50% and 95% quantiles in mm."""
    return predict_runoff(BasinData(spark, data_dir), fresh_dir(spark, "runoff-prediction"))
