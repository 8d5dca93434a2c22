"""Hand-computed cases for the jobs around flow models, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydroframe.operators.ranking import with_rank
from hydroframe.plans import ungauged
from hydroframe.plans.flagged import flagged_profile, site_measures
from hydroframe.plans.model_runs import run_scores, score_runs
from hydroframe.plans.nested import nested_groups
from hydroframe.plans.precipitation import source_agreement
from hydroframe.plans.spans import unbroken_spans
from hydroframe.spec import DAILY_FORCING_COLUMNS

D0 = dt.date(2000, 2, 27)
NAN = float("nan")


def day(n):
    return D0 + dt.timedelta(days=n)


def test_rank_is_the_position_over_all_partitions(spark):
    ranked = with_rank(spark.range(1000).repartition(7), [F.desc("id")])
    assert ranked.where("rank != 1000 - id").count() == 0 and ranked.count() == 1000


def test_spans_end_at_missing_days(spark):
    days = spark.createDataFrame([("USA", "1", day(n)) for n in (3, 0, 1, 2, 5, 9, 8)], "country string, station_id string, date date")
    got = sorted((r.start_date, r.end_date, r.n_days) for r in unbroken_spans(days).collect())
    assert got == [(day(0), day(3), 4), (day(5), day(5), 1), (day(8), day(9), 2)]


def test_shifted_source_agrees_on_the_neighbouring_day(spark):
    rain = [0.0, 3.0, 1.0, 0.0, 7.0, 2.0]
    rows = [("USA", "1", 1, day(n), "a", v) for n, v in enumerate(rain)]
    rows += [("USA", "1", 1, day(n + 1), "b", 2 * v) for n, v in enumerate(rain)]
    rows += [("USA", "1", 1, day(n), "c", 5.0) for n in range(6)]
    daily = spark.createDataFrame(rows, "country string, station_id string, hru long, date date, source string, value double")
    got = {(r.source_a, r.source_b): r for r in source_agreement(daily, ["a", "b", "c", "d"]).collect()}
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c")}
    assert got["a", "b"].n_days == 5 and got["a", "b"].r_after == pytest.approx(1)
    assert got["a", "b"].r_same < 0.9 and got["a", "c"].r_same is None and got["a", "c"].n_days == 6


def test_run_scores_rank_basins_by_failures(spark, scratch):
    target = spark.createDataFrame(
        [("USA", s, dt.datetime(2000, 1, n + 1), float(q), n) for s, flow in (("01", (1, 2, 3)), ("02", (1, 2, 3)), ("03", (4, 4, 4)))
         for n, q in enumerate(flow)] + [("USA", "04", dt.datetime(2000, 1, 1), None, 0)],
        "country string, station_id string, time timestamp_ntz, q_obs double, row_pos long")
    # run 1 is exact, run 2 is the mean for station 01 and far off for the others
    simulated = spark.createDataFrame(
        [(1, "USA", s, dt.date(2000, 1, n + 1), float(n + 1)) for s in ("01", "02", "03") for n in range(3)]
        + [(2, "USA", s, dt.date(2000, 1, n + 1), q) for s, q in (("01", 2.0), ("02", 9.0), ("03", 9.0)) for n in range(3)],
        "run int, country string, station_id string, date date, q_sim double")
    got = {r.station_id: r for r in score_runs(target, simulated, scratch).collect()}
    assert set(got) == {"01", "02", "03"}
    assert [got[s].n_failed for s in ("01", "02", "03")] == [0, 1, 0]
    assert [got[s].failure_rank for s in ("02", "01", "03")] == [1, 2, 3]
    assert got["01"].median_nse == pytest.approx(0.5) and got["03"].median_nse is None
    assert got["02"].median_nse == pytest.approx((1 + 1 - (64 + 49 + 36) / 2) / 2)
    written = spark.read.parquet(f"{scratch}/failure_ranking").orderBy(F.desc("count"), "basin").collect()
    assert [(r.basin, r["count"]) for r in written] == [("02", 1), ("01", 0), ("03", 0)]
    assert spark.read.parquet(f"{scratch}/run_scores").count() == 6


def square(x, y, size, clockwise=False):
    ring = [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]
    return ring[::-1] if clockwise else ring


def test_nested_basins_share_a_group(spark):
    outlines = spark.createDataFrame(
        [("USA", "1", "c", [square(0.0, 0.0, 4.0), square(1.0, 1.0, 1.0, True)]),  # with a hole
         ("USA", "2", "c", [square(2.5, 2.5, 1.0, True)]),  # gauge inside 1
         ("USA", "3", "c", [square(1.2, 1.2, 0.5)]),  # gauge in the hole of 1
         ("CAN", "4", "c", [square(9.0, 9.0, 1.0)]),  # gauge on the edge of 1
         ("USA", "5", "c", [square(20.0, 20.0, 1.0)])],  # no site
        "country string, station_id string, crs string, rings array<array<struct<x double, y double>>>")
    sites = spark.createDataFrame([("1", -5.0, -5.0), ("2", 3.0, 3.0), ("3", 1.5, 1.5), ("4", 4.0, 2.0), ("6", 3.0, 3.0)],
                                  "station_id string, longitude double, latitude double")
    got = {r.station_id: (r.n_inside, r.group_id, r.group_size) for r in nested_groups(outlines, sites).collect()}
    assert got == {"1": (2, "CAN_4", 3), "2": (0, "CAN_4", 3), "4": (0, "CAN_4", 3), "3": (0, "USA_3", 1), "5": (0, "USA_5", 1)}


def test_flagged_basins_stand_among_usable_sites(spark):
    sites = spark.createDataFrame(
        [("00000001", " usa", 10.0, 5.0), ("00000002", "USA", 20.0, NAN), ("00000003", "USA", 30.0, 1.0), ("00000004", "USA", 1.0, 1.0),
         ("00000005", "CAN", 1.0, 1.0)], "station_id string, country string, drainage_area_km2 double, elevation_m double")
    exclusions = spark.createDataFrame([("00000004", " No Discharge values available")], "station_id string, reason string")
    flow = spark.createDataFrame([("USA", "00000003", 1.0, True, None), ("USA", "00000003", NAN, False, True)],
                                 "country string, station_id string, q_obs double, q_obs_is_ice_affected boolean, "
                                 "q_obs_is_estimated_value boolean")
    ranking = spark.createDataFrame([("3", 9), ("2", 4), ("4", 1)], "basin string, count int")
    got = {(r.basin, r.measure): (r.value, r.share_below)
           for r in flagged_profile(ranking, site_measures(sites, exclusions, flow)).collect()}
    assert len(got) == 12
    assert got["3", "drainage_area_km2"] == (30.0, pytest.approx(2 / 3)) and got["3", "elevation_m"] == (1.0, 0.0)
    assert got["2", "elevation_m"] == (None, None) and got["2", "missing_share"] == (None, None)
    assert got["2", "n_obs"] == (0.0, 0.0) and got["3", "n_obs"] == (2.0, pytest.approx(2 / 3))
    assert got["3", "missing_share"] == got["3", "ice_share"] == got["3", "estimated_share"] == (0.5, 0.0)


def test_flow_that_follows_forcing_beats_the_mean_on_withheld_basins(spark):
    n = F.col("id")
    rain = F.pmod(F.xxhash64("id"), F.lit(100)) / 10
    days = spark.range(600).select(
        F.lit("USA").alias("country"), (n % 12).cast("string").alias("station_id"),
        F.date_add(F.lit(D0), (n / 12).cast("int")).alias("date"), rain.alias("rain"))
    # every third basin has daymet only, in another unit
    single = F.col("station_id").cast("int") % 3 == 0
    forcing = days.select("country", "station_id", "date", "rain", *(
        (F.when(single, F.col("rain") * 5) if c == "prcp_daymet" else F.when(~single, F.col("rain")) if c == "mtpr"
         else F.lit(None)).cast("double").alias(c) for c in DAILY_FORCING_COLUMNS))
    sites = spark.createDataFrame([("1", NAN, None)], "station_id string, drainage_area_km2 double, elevation_m double")
    gauged = ungauged.flow_features(forcing, sites).withColumn("q_obs", F.col("rain") * 3 + 2)
    errors = {r.model: r.mse for r in ungauged.withheld_errors(gauged.drop("rain", *DAILY_FORCING_COLUMNS)).collect()}
    assert min(errors.values()) < errors[ungauged.MEAN] / 10


def test_run_scores_over_several_quarters_without_sorting_the_runs(spark):
    rng = np.random.default_rng(3)
    days = [dt.date(1999, 12, 20) + dt.timedelta(days=int(d)) for d in rng.permutation(400)[:300]]
    flow = dict(zip(days, rng.gamma(2, 10, 300).tolist()))
    runs = {(run, day): q * run / 3 + run for run in (1, 2, 3) for day, q in flow.items()}
    observed = spark.createDataFrame([("USA", "1", d, q) for d, q in flow.items() if d.day != 5],
                                     "country string, station_id string, date date, q_obs double")
    simulated = spark.createDataFrame([(run, "USA", "1", d, q) for (run, d), q in runs.items() if d.day != 9],
                                      "run int, country string, station_id string, date date, q_sim double")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scores = run_scores(observed, simulated)
        plan = scores._jdf.queryExecution().executedPlan().toString()
        got = {r.run: r for r in scores.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    both = [d for d in days if d.day not in (5, 9)]
    q = np.array([flow[d] for d in both])
    assert set(got) == {1, 2, 3} and "SortMergeJoin" not in plan
    for run, r in got.items():
        error = q - np.array([runs[run, d] for d in both])
        assert r.n_days == len(both) and r.nse == pytest.approx(1 - (error**2).sum() / ((q - q.mean()) ** 2).sum())
