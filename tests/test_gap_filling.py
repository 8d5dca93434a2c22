"""Filled daymet gaps against a plain computation day by day."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from hydroframe.plans.daily_table import daily_of
from hydroframe.plans.data import BasinData
from hydroframe.plans.gap_filling import SUBSTITUTES, fill_forcing_gaps, filled
from hydroframe.spec import DAYMET, SOURCES
from tests.conftest import data_dir


def plain_value(day, days, variable, options):
    """The value of one day, as ``(value, source)``."""
    def get(column, d):
        return days[d].get(column)

    if get(variable, day) is not None:
        return get(variable, day), None
    for column, source in options:
        shared = [d for d in days if get(column, d) is not None and get(variable, d) is not None]
        if get(column, day) is None or not shared:
            continue
        month = [d for d in shared if d.month == day.month]
        shared = month if len(month) >= 10 else shared
        points = defaultdict(list)
        for a, b in zip(sorted(get(column, d) for d in shared), sorted(get(variable, d) for d in shared)):
            points[a].append(b)
        xs, ys = list(points), [sum(b) / len(b) for b in points.values()]
        x = get(column, day)
        if x <= xs[0] or x >= xs[-1]:
            return (ys[0] if x <= xs[0] else ys[-1]), source.name
        i = next(i for i, a in enumerate(xs) if a > x)
        return ys[i - 1] + (ys[i] - ys[i - 1]) * (x - xs[i - 1]) / (xs[i] - xs[i - 1]), source.name
    return None, None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gaps_of_a_dataset(spark, folder):
    data, units = BasinData(spark, data_dir(folder)), defaultdict(lambda: defaultdict(dict))
    with_daymet = set()
    for source in SOURCES:
        for r in daily_of(data, source).collect():
            units[r.country, r.station_id, r.hru][r.date].update(r.asDict())
            if source is DAYMET:
                with_daymet.add((r.country, r.station_id, r.hru))
    rows = fill_forcing_gaps(spark, data_dir(folder)).collect()
    assert len(rows) == 4 * sum(len(units[u]) for u in with_daymet) and any(r.filled_from for r in rows)
    for r in rows:
        value, source = plain_value(r.date, units[r.country, r.station_id, r.hru], r.variable, SUBSTITUTES[r.variable])
        assert r.filled_from == source and (r.value is value is None or r.value == pytest.approx(value, rel=1e-6))


def test_months_with_few_shared_days_use_all():
    months = np.repeat([1, 2], [12, 4])
    target = np.array([10.0 * i for i in range(11)] + [math.nan, 500, 600, math.nan, math.nan])
    other = np.array([*range(11), 4.5, 50, 60, 50, math.nan])
    value, source = filled(months, target, [np.full(16, math.nan), other])
    assert value[11] == pytest.approx(45) and value[14] == 500 and math.isnan(value[15]) and source.tolist()[11:] == [1, -1, -1, 1, -1]
