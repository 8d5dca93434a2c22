"""Baseflow, signatures, level shifts and similar basins against plain computations."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from hydroframe.plans import flow_regime
from tests.conftest import data_dir

START = dt.date(2001, 1, 1)


def days_of(spark, series):
    """Flow days of made-up series ``{station: values}``, None for a missing day."""
    rows = [("USA", s, START + dt.timedelta(days=i), float(q)) for s, values in series.items() for i, q in enumerate(values) if q is not None]
    return spark.createDataFrame(rows, "country string, station_id string, date date, q_obs double").repartition(5)


def plain_flow_days(spark, folder):
    rows = spark.read.parquet(f"{data_dir(folder)}/flow_obs.parquet").select("country", "station_id", "time", "q_obs", "row_pos").collect()
    first = {}
    for r in sorted(rows, key=lambda r: r.row_pos, reverse=True):
        first[r.country, r.station_id, r.time] = r.q_obs
    basins = defaultdict(dict)
    for (*basin, time), q in first.items():
        if time.time() == dt.time() and q is not None and q >= 0:
            basins[tuple(basin)][time.date()] = q
    return {b: sorted(d.items()) for b, d in basins.items()}


def plain_baseflow(days):
    runs, base = [], []
    for date, q in days:
        if not runs or date - runs[-1][-1][0] != dt.timedelta(days=1):
            runs.append([])
        runs[-1].append((date, q))
    for run in runs:
        v = [q for _, q in run]
        for _ in range(3):
            f, out = 0.0, [v[0]]
            for a, b in zip(v, v[1:]):
                f = min(max(0.925 * f + 0.9625 * (b - a), 0), b)
                out.append(b - f)
            v = out[::-1]
        base += v[::-1]  # the third pass ran forwards and was turned round once more
    return base


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_baseflow_and_signatures_of_a_dataset(spark, folder):
    basins = plain_flow_days(spark, folder)
    got = defaultdict(dict)
    for r in flow_regime.baseflow(spark, data_dir(folder)).collect():
        got[r.country, r.station_id][r.date] = r
    signatures = {(r.country, r.station_id): r for r in flow_regime.flow_signatures(spark, data_dir(folder)).collect()}
    assert set(got) == set(basins) == set(signatures)
    for basin, days in basins.items():
        base = plain_baseflow(days)
        rows = [got[basin][d] for d, _ in days]
        assert [r.q_obs for r in rows] == [q for _, q in days] and len(rows) == len(got[basin])
        assert [r.baseflow for r in rows] == pytest.approx(base) and min(min(r.baseflow, r.quickflow) for r in rows) >= 0
        q, s = np.array([q for _, q in days]), signatures[basin]
        high = [d for d, v in days if v > 9 * np.median(q)]
        runs = sum(d - dt.timedelta(days=1) not in high for d in high)
        q33, q66 = np.quantile(q, [0.33, 0.66])
        want = [len(q), q.mean(), *np.quantile(q, [0.05, 0.95]), math.log(q66 / q33) / 0.33 if q33 else None, len(high) * 365 / len(q),
                (q < 0.2 * q.mean()).sum() * 365 / len(q), len(high) / runs if runs else None, (q == 0).mean(), sum(base) / q.sum()]
        assert all(a is b is None or a == pytest.approx(b) for a, b in zip(tuple(s)[2:], want))


def test_constant_flow_is_baseflow(spark):
    rows = flow_regime.separate_baseflow(days_of(spark, {"1": [3, 3, 3, None, 5, 5], "2": [0, 0]})).collect()
    assert len(rows) == 7 and all(r.baseflow == r.q_obs and r.quickflow == 0 for r in rows)


def test_level_periods_match_all_divisions():
    rng = np.random.default_rng(4)
    for levels in ([0, 0, 0], [0, 3, 3], [0, 3, -2], [1, 1, 1.5]):
        x = np.concatenate([rng.normal(level, 0.6, 9) for level in levels])

        def cost(cuts):
            parts = np.split(x, cuts)
            return sum(((p - p.mean()) ** 2).sum() for p in parts) + 2 * len(cuts) * x.var() * math.log(len(x))

        options = [c for n in range(5) for c in combinations(range(5, 23), n) if all(b - a >= 5 for a, b in zip(c, c[1:]))]
        assert flow_regime.level_periods(x, 5, 2) == [0, *min(options, key=cost)]
    assert flow_regime.level_periods(np.full(1000, 0.1)) == [0]


def test_level_shifts_are_dated(spark):
    rng = np.random.default_rng(5)
    flow = np.exp(rng.normal(0, 0.3, 1500)) * np.where(np.arange(1500) < 700, 1, 4)
    series = {"1": flow, "2": flow * 1000, "3": [0, None, 2], "4": [0]}
    rows = defaultdict(list)
    for r in flow_regime.level_shifts(days_of(spark, series)).orderBy("start_date").collect():
        rows[r.station_id].append(r)
    assert set(rows) == {"1", "2", "3"} and len(rows["1"]) == 2 and rows["3"][0].level == pytest.approx(2)
    cut = (rows["1"][1].start_date - START).days
    assert abs(cut - 700) <= 2 and rows["1"][0].n_days == cut and rows["1"][0].ratio is None and 3.5 < rows["1"][1].ratio < 4.5
    assert [(r.start_date, r.end_date) for r in rows["1"]] == [(r.start_date, r.end_date) for r in rows["2"]]


def plain_warping(a, b):
    best = {(-1, -1): 0.0}
    for i in range(52):
        for j in range(max(0, i - 4), min(52, i + 5)):
            best[i, j] = abs(a[i] - b[j]) + min(best.get(p, math.inf) for p in ((i - 1, j - 1), (i - 1, j), (i, j - 1)))
    return best[51, 51]


def test_similar_basins_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    day = np.arange(800)
    series = {f"{i:02}": np.round(2 + np.sin((day + rng.integers(0, 90)) / 58) + rng.random(800) * rng.random(), 3) for i in range(30)}
    series |= {"30": series["03"], "31": np.ones(800), "32": series["04"][:200]}  # a copy, constant flow, half a year
    patterns = flow_regime.yearly_patterns(days_of(spark, series)).cache()
    known = {r.station_id: r.pattern for r in patterns.collect()}
    assert set(known) == set(series) - {"31", "32"}
    dates = [START + dt.timedelta(days=int(d)) for d in day]
    weeks = np.array([series["07"][[min(52, (d.timetuple().tm_yday + 6) // 7) == w for d in dates]].mean() for w in range(1, 53)])
    assert known["07"] == pytest.approx((weeks - weeks.mean()) / weeks.std())
    for rows in (2048, 7):  # one block, and several
        got = defaultdict(list)
        for r in flow_regime.similar_patterns(patterns, block_rows=rows).orderBy("similar_rank").collect():
            got[r.station_id].append((r.distance, r.similar_station_id))
        for a in known:
            want = sorted((plain_warping(known[a], known[b]), b) for b in known if b != a)[:5]
            assert [b for _, b in got[a]] == [b for _, b in want] and [d for d, _ in got[a]] == pytest.approx([d for d, _ in want])
