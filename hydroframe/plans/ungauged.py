"""Daily flow of basins without a usable flow record, estimated from their forcing.

One model is trained on all gauged basins. Which kind of model that is depends on
the data: each candidate is first tested on whole basins withheld from its training,
and the one with the smallest error there is trained again on all of them. The mean
flow is a candidate too, so the estimates never do worse than it in that test.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroframe.functions.missing import nan_to_null, standardised
from hydroframe.functions.timecols import epoch_day, is_midnight
from hydroframe.operators.align import attach_target, daily_flow
from hydroframe.operators.ranking import with_rank
from hydroframe.operators.stations import drop_unusable
from hydroframe.plans.daily_table import BUILDABLE_SOURCE_COUNTS, admitted_daily
from hydroframe.plans.data import BasinData
from hydroframe.session import fresh_dir, materialize
from hydroframe.spec import DAILY_FORCING_COLUMNS, KEY, TARGET_VARIABLE

# The same quantity in different sources and units: averaged over the sources that a basin has.
WETNESS = ("mtpr", "prcp_em_earth", "rdrs_a_pr0_sfc", "prcp_daymet")
WARMTH = ("t", "tmean", "rdrs_p_tt_1_5m", "tmax")
WET_DAYS = (3, 10)
FOLDS = 3
MAX_DEVIATIONS = 10.0
MEAN = "mean flow"


def _finite(c: str) -> Column:
    return F.when(F.abs(c) < float("inf"), F.col(c))


def flow_features(days: DataFrame, sites: DataFrame) -> DataFrame:
    """``days`` (daily forcing) with ``weather`` and ``everything``, the inputs of the candidates, as vectors.

    Each column is scaled to its mean and standard deviation over all days; a missing
    or infinite value counts as the mean. ``weather`` holds precipitation, also of the days before, temperature and
    precipitation times drainage area; ``everything`` adds all forcing columns and the sites' attributes.
    """
    area, height = F.log1p(F.when(nan_to_null("drainage_area_km2") >= 0, F.col("drainage_area_km2"))), nan_to_null("elevation_m")
    attributes = sites.groupBy("station_id").agg(F.min(area).alias("_area"), F.min(height).alias("_height"))
    days = days.join(attributes, "station_id", "left")
    columns = [*DAILY_FORCING_COLUMNS, "_area", "_height"]
    stats = days.agg(*(f(_finite(c)).alias(f"{c}_{n}") for c in columns for n, f in (("mean", F.avg), ("sd", F.stddev)))).first()

    def scaled(c: str) -> Column:
        return standardised(_finite(c), stats[f"{c}_mean"], stats[f"{c}_sd"], MAX_DEVIATIONS)

    def average(names: tuple[str, ...]) -> Column:
        known = F.array_compact(F.array(*map(scaled, names)))
        return F.coalesce(F.try_divide(F.aggregate(known, F.lit(0.0), lambda a, v: a + v), F.size(known)), F.lit(0.0))

    days = days.withColumns({"_wet": average(WETNESS), "_warm": average(WARMTH)})
    before = Window.partitionBy(*KEY).orderBy(epoch_day("date"))
    size = F.coalesce(scaled("_area"), F.lit(0.0))
    weather = [F.col("_wet"), F.col("_warm"), F.col("_wet") * size,
               *(F.avg("_wet").over(before.rangeBetween(1 - n, 0)) for n in WET_DAYS)]
    rest = [F.coalesce(scaled(c), F.lit(0.0)) for c in columns]
    return days.withColumn("_weather", F.array(*weather)).withColumns({
        "weather": array_to_vector("_weather"),
        "everything": array_to_vector(F.concat("_weather", F.array(*rest))),
    })


def candidates() -> dict[str, LinearRegression | RandomForestRegressor]:
    """Models to choose from, besides the mean flow."""
    return {
        "linear in weather": LinearRegression(featuresCol="weather", labelCol=TARGET_VARIABLE, regParam=0.01),
        "linear in everything": LinearRegression(featuresCol="everything", labelCol=TARGET_VARIABLE, regParam=0.1),
        "forest": RandomForestRegressor(featuresCol="everything", labelCol=TARGET_VARIABLE, numTrees=20, maxDepth=7,
                                        minInstancesPerNode=5, seed=1),
    }


def _estimates(name: str, train: DataFrame, days: DataFrame) -> DataFrame:
    """``days`` with ``q_est`` by the named model, kept between 0 and the largest flow of its training."""
    flow = train.agg(F.avg(TARGET_VARIABLE).alias("mean"), F.max(TARGET_VARIABLE).alias("most")).first()
    highest = max(flow["most"] or 0.0, 0.0)
    if name == MEAN:
        return days.withColumn("q_est", F.lit(min(max(flow["mean"] or 0.0, 0.0), highest)))
    predicted = candidates()[name].fit(train).transform(days)
    return predicted.withColumn("q_est", F.greatest(F.lit(0.0), F.least(F.lit(highest), F.col("prediction")))).drop("prediction")


def withheld_errors(gauged: DataFrame) -> DataFrame:
    """Mean squared error of every candidate on basins withheld from its training: ``(model, n_basins, n_days, mse)``.

    The basins are dealt into ``FOLDS`` parts, each withheld once. With a single basin there is no result.
    """
    basins = with_rank(gauged.select(*KEY).distinct(), [F.xxhash64(*KEY), *map(F.col, KEY)])
    gauged = materialize(gauged.join(basins.withColumn("fold", F.col("rank") % FOLDS).drop("rank"), list(KEY)), "folds")
    folds = [r["fold"] for r in gauged.select("fold").distinct().collect()]
    tested = [
        _estimates(name, gauged.where(F.col("fold") != k), gauged.where(F.col("fold") == k))
        .select(F.lit(name).alias("model"), *KEY, TARGET_VARIABLE, "q_est")
        for name in (MEAN, *candidates()) for k in folds if len(folds) > 1
    ]
    if not tested:
        return gauged.sparkSession.createDataFrame([], "model string, n_basins long, n_days long, mse double")
    error = F.col(TARGET_VARIABLE) - F.col("q_est")
    return reduce(DataFrame.union, tested).groupBy("model").agg(
        F.count_distinct(*KEY).alias("n_basins"), F.count(F.lit(1)).alias("n_days"), F.avg(error * error).alias("mse"))


def estimate_flow(data: BasinData, out_dir: str) -> DataFrame:
    """``(country, station_id, date, q_est)`` for every day with forcing of the basins without usable flow.

    These are basins that a daily table could be built for but whose station is unusable or has no
    midnight observation with a value. Writes the errors on withheld basins, the mean flow's
    among them, to ``<out_dir>/withheld_errors``. Without any gauged basin all estimates are 0.
    """
    forcing = admitted_daily(data.all_forcing(), BUILDABLE_SOURCE_COUNTS, DAILY_FORCING_COLUMNS)
    days = materialize(flow_features(materialize(forcing, "daily-forcing"), data.sites()), "flow-features")
    target = drop_unusable(data.target(), data.exclusions())
    gauged = attach_target(days, daily_flow(target)).where(F.abs(TARGET_VARIABLE) < float("inf"))
    gauged = materialize(gauged.select(*KEY, "date", "weather", "everything", TARGET_VARIABLE), "gauged-days")
    errors = f"{out_dir.rstrip('/')}/withheld_errors"
    withheld_errors(gauged).coalesce(1).write.parquet(errors)
    best = data.spark.read.parquet(errors).orderBy("mse", F.col("model") != MEAN, "model").first()
    observed = target.where(is_midnight("time") & F.col(TARGET_VARIABLE).isNotNull()).select(*KEY).distinct()
    ungauged = days.join(observed, list(KEY), "left_anti")
    return _estimates(best["model"] if best else MEAN, gauged, ungauged).select(*KEY, "date", "q_est")


def estimate_ungauged_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated daily flow of every basin that has forcing but no usable flow record."""
    return estimate_flow(BasinData(spark, data_dir), fresh_dir(spark, "ungauged-flow"))
