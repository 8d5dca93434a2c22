"""Scores of flow simulations: how well each model run reproduces each basin's observed flow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroframe.operators.align import daily_flow
from hydroframe.operators.ranking import with_rank
from hydroframe.session import materialize
from hydroframe.spec import KEY, TARGET_VARIABLE

RANKED_BASINS = 20


def observed_days(target: DataFrame) -> DataFrame:
    """Midnight observations per basin and day: the one stored first, left out if it has no value."""
    return daily_flow(target).where(F.col(TARGET_VARIABLE).isNotNull())


def run_scores(observed: DataFrame, simulated: DataFrame) -> DataFrame:
    """Nash-Sutcliffe efficiency per basin and run, over the days that have both values.

    ``simulated`` has one row ``(run, country, station_id, date, q_sim)`` per run and day, ``observed`` one
    per basin and day. The efficiency is NULL where all observed values are equal.

    The flow of a basin's quarter is one row, so a task sums whole quarters of each run and holds few sums at a time,
    and the simulated days, many times the observed ones, pass by unsorted.
    """
    quarter = F.trunc("date", "quarter").alias("quarter")
    flow = F.map_from_entries(F.collect_list(F.struct("date", TARGET_VARIABLE))).alias("flow")
    quarters = observed.groupBy(*KEY, quarter).agg(flow).hint("shuffle_hash")
    q, error = F.col(TARGET_VARIABLE), F.col(TARGET_VARIABLE) - F.col("q_sim")
    known = simulated.where(F.col("q_sim").isNotNull() & ~F.isnan("q_sim"))
    days = known.select("*", quarter).join(quarters, [*KEY, "quarter"])
    days = days.withColumn(TARGET_VARIABLE, F.try_element_at("flow", "date")).where(q.isNotNull())
    sums = days.groupBy(*KEY, "run").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum(error * error).alias("_error"),
        (F.var_pop(q) * F.count(F.lit(1))).alias("_spread"),
        (F.min(q) < F.max(q)).alias("_varies"),
    )
    nse = F.when(F.col("_varies"), 1 - F.try_divide(F.col("_error"), F.col("_spread")))
    return sums.select(*KEY, "run", "n_days", nse.alias("nse"))


def score_runs(target: DataFrame, simulated: DataFrame, out_dir: str) -> DataFrame:
    """Score every run and rank the basins by the number of runs that fail (efficiency below 0).

    Writes two tables below ``out_dir``: ``run_scores``, the efficiency of every basin and run, and
    ``failure_ranking``, the basins on which most runs fail, with their ids as text. Returns one
    row per basin that has an observed day.
    """
    observed = materialize(observed_days(target), "observed-days")
    path = f"{out_dir.rstrip('/')}/run_scores"
    run_scores(observed, simulated).write.parquet(path)
    scores = target.sparkSession.read.parquet(path)
    per_basin = scores.groupBy(*KEY).agg(
        F.count_if(F.col("nse") < 0).alias("n_failed"), F.median("nse").alias("median_nse")
    )
    days = observed.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_days"))
    basins = days.join(per_basin, list(KEY), "left").select(
        *KEY, "n_days", F.coalesce("n_failed", F.lit(0)).cast("int").alias("n_failed"), "median_nse"
    )
    ranked = with_rank(basins, [F.desc("n_failed"), *map(F.asc, KEY)], "failure_rank")
    ranked = materialize(ranked.withColumn("failure_rank", F.col("failure_rank").cast("int")), "ranked-basins")
    worst = ranked.where(F.col("failure_rank") <= RANKED_BASINS).orderBy("failure_rank")
    worst.select(F.col("station_id").alias("basin"), F.col("n_failed").alias("count"), "country").write.parquet(
        f"{out_dir.rstrip('/')}/failure_ranking"
    )
    return ranked
