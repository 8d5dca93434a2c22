"""Streamflow model training on the daily tables.

The daily tables exist to train sequence models that predict a day's flow
from the forcing of the preceding days. This job builds those sequences and
fits a model, all on Spark:

* Sequences: for every basin-day with observed flow, the forcing of the last
  ``lookback`` calendar days (the day itself included) as one fixed-length
  vector; a missing value, also of a missing day, takes its variable's mean, which
  scaling turns to zero, and a flag per source and day tells the model which
  sources have values. One window over each basin's days, framed by calendar distance, so
  gaps in the record never shift a sequence.
* Split: per basin, the earliest ``train_fraction`` of its flow days train
  the model and the later days are held out, as in hydrological practice.
* Models: least squares and a random forest over the lagged inputs (Spark ML), shared
  by all basins and fitted on flow standardised per basin with the training period's mean
  and standard deviation. The one with the smaller error on the held-out days is
  kept. An LSTM needs a deep-learning runtime, which this library does not ship.
* Report: per basin, the better model's name, its held-out Nash-Sutcliffe efficiency and RMSE,
  the other model's efficiency on the same days, and that of taking
  each basin's previous observed flow as the forecast.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroframe.functions.timecols import epoch_day
from hydroframe.plans.daily_table import build_daily_table_of
from hydroframe.plans.data import BasinData
from hydroframe.session import materialize, shared_dir
from hydroframe.spec import DAILY_FORCING_COLUMNS, KEY, SOURCES, TARGET_VARIABLE

LOOKBACK_DAYS = 7
TRAIN_FRACTION = 0.7


def sequences(daily: DataFrame, lookback: int = LOOKBACK_DAYS,
              columns: tuple[str, ...] = DAILY_FORCING_COLUMNS) -> DataFrame:
    """Per basin-day with flow: ``features`` (lookback x (columns + sources) values) and ``q_obs``."""
    means = daily.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in columns]).first()
    flags = [F.greatest(*[F.col(c).isNotNull().cast("double") for c in s.daily_columns], F.lit(0.0)) for s in SOURCES]
    step = F.array(*[F.coalesce(F.col(c), F.lit(means[c])) for c in columns], *flags)
    days = daily.select(*KEY, "date", epoch_day("date").alias("_day"), step.alias("_x"), TARGET_VARIABLE)
    w = Window.partitionBy(*KEY).orderBy("_day").rangeBetween(-(lookback - 1), 0)
    window = F.collect_list(F.struct(F.col("_day").alias("d"), F.col("_x").alias("x"))).over(w)
    absent = F.array(*[F.lit(means[c]) for c in columns], *[F.lit(0.0) for _ in SOURCES])

    def at(k):
        hits = F.filter("_win", lambda s: s["d"] == F.col("_day") - k)
        return F.coalesce(F.get(hits, 0)["x"], absent)

    lagged = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(lookback - 1)), at))
    return (days.withColumn("_win", window)
            .where(F.col(TARGET_VARIABLE).isNotNull())
            .select(*KEY, "date", lagged.alias("features"), TARGET_VARIABLE))


def split_by_time(seqs: DataFrame, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``is_train``, the earliest ``train_fraction`` of each basin's days, and ``previous``, the flow observed last."""
    w = Window.partitionBy(*KEY).orderBy("date")
    return seqs.withColumns({"is_train": F.percent_rank().over(w) < train_fraction,
                             "previous": F.lag(TARGET_VARIABLE).over(w)})


def flow_scales(train: DataFrame) -> DataFrame:
    """Per basin: mean and standard deviation of its training flow (one row per basin)."""
    return train.groupBy(*KEY).agg(F.avg(TARGET_VARIABLE).alias("_mu"),
                                   F.coalesce(F.stddev(TARGET_VARIABLE), F.lit(0.0)).alias("_sd"))


def _standardised(seqs: DataFrame, scales: DataFrame) -> DataFrame:
    sd = F.when(F.col("_sd") > 0, F.col("_sd")).otherwise(F.lit(1.0))
    return (seqs.join(scales, list(KEY))
            .withColumn("_sd", sd)
            .withColumn("label", (F.col(TARGET_VARIABLE) - F.col("_mu")) / F.col("_sd")))


def flow_models() -> dict[str, list]:
    """The stages of each model to choose from. They read the vector ``raw`` and learn ``label``."""
    return {
        "linear": [
            StandardScaler(inputCol="raw", outputCol="x", withMean=True, withStd=True),
            LinearRegression(featuresCol="x", labelCol="label", regParam=1e-3, elasticNetParam=0.0, maxIter=50),
        ],
        "forest": [RandomForestRegressor(featuresCol="raw", labelCol="label", numTrees=30, maxDepth=8, minInstancesPerNode=3,
                                         featureSubsetStrategy="onethird", seed=1)],
    }


def fit_flow_model(train: DataFrame, name: str = "linear"):
    """Fit the named model on the training sequences, which carry ``features`` and the standardised flow as ``label``."""
    return Pipeline(stages=flow_models()[name]).fit(train.select(array_to_vector("features").alias("raw"), "label"))


def held_out_scores(model, test: DataFrame) -> DataFrame:
    """Per basin: days held out, efficiency and RMSE of the predictions, and the previous flow's efficiency.

    ``test`` carries ``features``, the flow, the previous flow and the basin's scaling columns.
    """
    scored = model.transform(test.select(*KEY, "date", array_to_vector("features").alias("raw"),
                                         TARGET_VARIABLE, "previous", "_mu", "_sd"))
    predicted = F.col("prediction") * F.col("_sd") + F.col("_mu")
    q = F.col(TARGET_VARIABLE)
    err = (scored.withColumn("_pred", predicted)
           .groupBy(*KEY)
           .agg(F.count(F.lit(1)).alias("n_test"),
                F.sum((q - F.col("_pred")) ** 2).alias("_sse"),
                F.sum((q - F.col("previous")) ** 2).alias("_sse_previous"),
                F.sum(q * q).alias("_sq"), F.sum(q).alias("_s")))
    # Sum of squares around the held-out mean, from one pass of sums.
    err = err.withColumn("_sst", F.col("_sq") - F.col("_s") * F.col("_s") / F.col("n_test"))
    return err.select(*KEY, "n_test",
                      (1 - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("nse"),
                      F.sqrt(F.col("_sse") / F.col("n_test")).alias("rmse"),
                      (1 - F.try_divide(F.col("_sse_previous"), F.col("_sst"))).alias("nse_previous_day"))


def train_and_evaluate(daily: DataFrame, lookback: int = LOOKBACK_DAYS,
                       train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Fit on each basin's early days, report held-out skill per basin (with training sizes)."""
    daily = materialize(daily, "daily-table")
    seqs = materialize(split_by_time(sequences(daily, lookback), train_fraction), "flow-sequences")
    train = seqs.where("is_train")
    if not train.take(1):
        return daily.sparkSession.createDataFrame(
            [], "country string, station_id string, n_train long, n_test long, nse double, rmse double, "
                "nse_previous_day double, model string, nse_other_model double")
    scaled = materialize(_standardised(seqs, flow_scales(train)), "scaled-sequences")
    learn, test = scaled.where("is_train"), scaled.where(~F.col("is_train"))
    scores, errors = {}, {}
    for name in flow_models():
        scores[name] = materialize(held_out_scores(fit_flow_model(learn, name), test), f"{name}-scores")
        spread = scaled.groupBy(*KEY).agg(F.first("_sd").alias("_sd"))
        error = F.sum(F.col("n_test") * (F.col("rmse") / F.col("_sd")) ** 2)
        errors[name] = scores[name].join(spread, list(KEY)).agg(error.alias("error")).first()["error"] or 0.0
    best, other = sorted(errors, key=errors.get)
    sizes = train.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_train"))
    return (scores[best].join(scores[other].select(*KEY, F.col("nse").alias("nse_other_model")), list(KEY))
            .join(sizes, list(KEY), "left")
            .select(*KEY, F.coalesce("n_train", F.lit(0)).alias("n_train"), "n_test", "nse", "rmse",
                    "nse_previous_day", F.lit(best).alias("model"), "nse_other_model"))


def flow_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the flow model on the dataset's daily table; per-basin held-out skill."""
    shared_dir(spark)
    return train_and_evaluate(build_daily_table_of(BasinData(spark, data_dir)))
