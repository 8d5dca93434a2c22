"""Runoff bands: skill on basins that no model saw, independence of a basin's own runoff, few gauged basins."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from hydroframe.plans import prediction_bands
from hydroframe.plans.data import BasinData
from hydroframe.plans.prediction_bands import flow_prediction_bands, predict_runoff
from tests.conftest import data_dir
from tests.datasets import read, variant


def by_day(df):
    return {(r.country, r.station_id, r.date): (r.q05, r.q50, r.q95) for r in df.collect()}


def test_bands_hold_on_basins_no_model_saw(spark, scratch):
    bands = predict_runoff(BasinData(spark, data_dir("sf0.1")), scratch)
    assert bands.where("NOT (0 <= q05 AND q05 <= q50 AND q50 <= q95 AND q95 < 1000)").count() == 0
    assert bands.count() == bands.select("country", "station_id", "date").distinct().count()
    score = spark.read.parquet(f"{scratch}/withheld_scores").first()
    runoff = read(data_dir("sf0.1"), "runoff_daily")["runoff_mm"].to_numpy()
    low, high = np.nanquantile(runoff, [0.05, 0.95])
    assert score.n_basins >= 50 and 0.8 <= score.share_inside <= 0.97
    assert score.width < (high - low) / 2 and score.error < 0.6 * score.error_of_median


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_own_runoff_has_no_influence(spark, folder):
    source = data_dir(folder)
    runoff = read(source, "runoff_daily")
    all_rows = by_day(flow_prediction_bands(spark, source))
    forced = {s for _, s, _ in all_rows}
    station = next(s for s in runoff["station_id"].to_pylist() if s in forced)
    own = pc.equal(runoff["station_id"], station)
    without = by_day(flow_prediction_bands(spark, variant(source, {"runoff_daily": runoff.filter(pc.invert(own))})))
    assert without.keys() == all_rows.keys() and all(None not in v for v in all_rows.values())
    assert all(without[k] == pytest.approx(v, abs=1e-6) for k, v in all_rows.items() if k[1] == station)
    assert any(without[k] != pytest.approx(v, abs=1e-6) for k, v in all_rows.items())
    # with this basin's runoff alone, all others have its quantiles and it has none
    alone = by_day(flow_prediction_bands(spark, variant(source, {"runoff_daily": runoff.filter(own)})))
    assert all((v == (None, None, None)) == (k[1] == station) for k, v in alone.items())
    assert len(set(tuple(np.round(v, 6)) for k, v in alone.items() if k[1] != station)) == 1


def test_models_equal_a_plain_regression(spark):
    rng = np.random.default_rng(1)
    x = np.column_stack([np.ones(600), rng.normal(size=(600, 3))])
    root = 3 + x[:, 1] + 0.1 * rng.normal(size=600)
    rank = np.repeat(np.arange(30), 20)
    rows = [("USA", str(b), i, v.tolist(), float(r), int(b)) for i, (b, v, r) in enumerate(zip(rank, x, root))]
    days = spark.createDataFrame(rows, "country string, station_id string, date int, x array<double>, root double, rank long").repartition(7)
    got = {r.date: (r.q05, r.q50, r.q95) for r in prediction_bands.withheld_bands(days, 30).collect()}

    def fit(some):
        return np.linalg.solve(x[some].T @ x[some] + np.diag([0, 10, 10, 10]), x[some].T @ root[some])

    fold = rank % 5
    for held in range(5):
        errors = np.concatenate([(root - x @ fit((fold != held) & (fold != k)))[fold == k] for k in range(5) if k != held])
        off = np.quantile(errors, [0.05, 0.5, 0.95], method="inverted_cdf")
        for i in np.flatnonzero(fold == held):
            want = np.maximum(x[i] @ fit(fold != held) + off, 0) ** 2
            assert got[i] == pytest.approx(want.tolist(), rel=1e-6)


def test_gauged_basins_of_one_fold_predict_each_other(spark):
    """Basins 0, 5 and 25 share the first fold, 0 and 25 the second one too."""
    rows = [("USA", str(b), 1, [1.0, 0.0], {0: 1.0, 25: 2.0}.get(b), b) for b in range(30)]
    days = spark.createDataFrame(rows, "country string, station_id string, date int, x array<double>, root double, rank long")
    got = {r.station_id: r.q50 for r in prediction_bands.withheld_bands(days, 30).collect()}
    assert len(got) == 30 and got["0"] == 4 and got["25"] == 1 and None not in got.values()
    none = prediction_bands.withheld_bands(days.withColumn("root", F.lit(None).cast("double")), 30)
    assert none.count() == none.where("q50 IS NULL").count() == 30


def test_missing_inputs_count_as_the_mean(spark):
    days = [("USA", "1", i, None if i == 3 else float(i), 1.0 * i, 2.0, 3.0, 4.0) for i in range(6)]
    forcing = spark.createDataFrame(days, "country string, station_id string, n int, prcp_daymet double, tmax double, tmin double, srad double, pet_daymet double")
    forcing = forcing.withColumn("date", F.date_add(F.lit("2000-01-01").cast("date"), F.col("n")))
    schema = "country string, station_id string, " + ", ".join(f"{c} double" for c in prediction_bands.ATTRIBUTES)
    attributes = spark.createDataFrame([("USA", "1", None, 1.0, float("nan"), float("inf"), 0.5, 0.5)], schema)
    rows = {r.date.day: r.x for r in prediction_bands.runoff_inputs(forcing, attributes).collect()}
    assert rows[4][1] == 0 and rows[1][1] < 0 < rows[6][1]
    assert all(set(x[1 + len(prediction_bands.WET_DAYS) + len(prediction_bands.WEATHER) :]) == {0.0} for x in rows.values())
