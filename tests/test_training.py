"""Flow model: sequences are built by calendar distance and held-out skill is real."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from hydroframe.plans.training import sequences, train_and_evaluate
from hydroframe.spec import DAILY_FORCING_COLUMNS, SOURCES, TARGET_VARIABLE


def _synthetic_daily(spark, n_days: int = 400, seed: int = 3, threshold: float | None = None):
    """Made-up daily tables of two basins whose flow is a lagged response to rain plus noise.

    With a ``threshold`` the day's rain only counts beyond it, and then as one flood of fixed size.
    """
    rng = np.random.default_rng(seed)
    rows = []
    start = dt.date(2001, 1, 1)
    for station, scale in (("00000001", 1.0), ("00000002", 2.0)):
        rain = rng.gamma(0.6, 4.0, n_days)
        temp = rng.normal(10, 5, n_days)
        for i in range(n_days):
            if i in (50, 51, 52):
                continue  # a gap in the record
            values = {c: None for c in DAILY_FORCING_COLUMNS}
            values["prcp_em_earth"] = float(rain[i])
            values["tmean"] = float(temp[i])
            lagged = sum(w * rain[i - k] for k, w in enumerate((0.2, 0.5, 0.2)) if i - k >= 0)
            if threshold is not None:
                lagged = 5.0 * (rain[i] > threshold)
            q = scale * (lagged + 0.05 * temp[i]) + rng.normal(0, 0.05)
            rows.append(("USA", station, start + dt.timedelta(days=i),
                         *[values[c] for c in DAILY_FORCING_COLUMNS], float(q)))
    schema = ("country string, station_id string, date date, "
              + ", ".join(f"{c} double" for c in DAILY_FORCING_COLUMNS) + f", {TARGET_VARIABLE} double")
    return spark.createDataFrame(rows, schema)


def test_sequences_follow_the_calendar(spark):
    daily = _synthetic_daily(spark, n_days=60)
    seqs = sequences(daily, lookback=3).where(F.col("date") == dt.date(2001, 2, 23))  # day 53, after the gap
    row = seqs.where(F.col("station_id") == "00000001").first()
    width = len(DAILY_FORCING_COLUMNS) + len(SOURCES)
    assert len(row.features) == 3 * width
    # days 52 and 51 are missing: their steps are the variables' means, and no source has values
    means = daily.agg(*[F.coalesce(F.avg(c), F.lit(0.0)) for c in DAILY_FORCING_COLUMNS]).first()
    assert row.features[width:] == [*means, *[0.0] * len(SOURCES)] * 2
    has_values = [any(c in ("prcp_em_earth", "tmean") for c in s.daily_columns) for s in SOURCES]
    assert row.features[width - len(SOURCES) : width] == [float(v) for v in has_values]


def test_held_out_skill_on_learnable_flow(spark):
    scores = train_and_evaluate(_synthetic_daily(spark), lookback=4).collect()
    assert len(scores) == 2
    for r in scores:
        assert r.n_train > r.n_test > 0
        assert r.nse > 0.9 > r.nse_previous_day, r
        assert r.model == "linear" and r.nse > r.nse_other_model


def test_nonlinear_flow_is_left_to_the_forest(spark):
    scores = train_and_evaluate(_synthetic_daily(spark, threshold=3.0), lookback=2).collect()
    assert len(scores) == 2 and all(r.model == "forest" and r.nse > max(r.nse_other_model, r.nse_previous_day) for r in scores)
