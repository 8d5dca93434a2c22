"""Properties over generated series: totals kept, keys unique, partitioning irrelevant, bins complete."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hydroframe.operators import coverage as cov
from hydroframe.operators.daily import reduce_to_daily
from hydroframe.sources.series import scan_forcing
from hydroframe.spec import EM_EARTH

T0 = dt.datetime(2001, 3, 1)

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["00000001", "00000002", "01AA002"]),
        st.integers(min_value=0, max_value=24 * 6),
        st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-50, max_value=50, width=32)),
    ),
    min_size=1, max_size=60,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _series(spark, rows):
    data = [("USA", st_, 1, T0 + dt.timedelta(hours=h), v, v) for st_, h, v in rows]
    raw = spark.createDataFrame(data, "country string, station_id string, hru long, time timestamp_ntz, "
                                      "prcp float, tmean float")
    return scan_forcing(raw, EM_EARTH)


@SETTINGS
@given(rows=rows_strategy)
def test_daily_totals_are_kept_and_keys_unique(spark, rows):
    series = _series(spark, rows)
    daily = reduce_to_daily(series, EM_EARTH)
    keys = daily.groupBy("country", "station_id", "hru", "date").count()
    assert keys.where("count > 1").count() == 0
    # Hourly-stepped series: daily totals of prcp add up to the raw total of each basin.
    cad = {r.station_id: r for r in series.groupBy("station_id").agg(F.sum("prcp").alias("raw")).collect()}
    got = {r.station_id: r.total for r in daily.groupBy("station_id").agg(F.sum("prcp_em_earth").alias("total"))
           .collect()}
    days = daily.select("station_id", "date").distinct().count()
    assert days == series.select("station_id", F.to_date("time")).distinct().count()
    steps = {r.station_id for r in daily.collect()}
    for station in steps:
        raw = cad[station].raw or 0.0
        if not _is_daily_step([h for s, h, _ in rows if s == station]):
            assert abs(got[station] - raw) <= 1e-6 * max(1.0, abs(raw))


def _is_daily_step(hours):
    ts = sorted(set(hours))
    gaps = [b - a for a, b in zip(ts, ts[1:])]
    if not gaps:
        return False
    counts = {g: gaps.count(g) for g in gaps}
    best = max(counts.values())
    return min(g for g, c in counts.items() if c == best) == 24


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=7))
def test_partitioning_does_not_change_results(spark, rows, parts):
    series = _series(spark, rows)
    a = reduce_to_daily(series, EM_EARTH)
    b = reduce_to_daily(series.repartition(parts), EM_EARTH)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@SETTINGS
@given(lengths=st.lists(st.integers(min_value=0, max_value=20000), min_size=1, max_size=40))
def test_histogram_bins_hold_every_basin(spark, lengths):
    rows = [("USA", f"{i:08d}", dt.date(1990, 1, 1), dt.date(1990, 1, 1) + dt.timedelta(days=n))
            for i, n in enumerate(lengths)]
    flow = spark.createDataFrame([(c, s, dt.datetime.combine(d, dt.time())) for c, s, a, b in rows for d in (a, b)],
                                 "country string, station_id string, time timestamp_ntz")
    h = cov.coverage_histogram(cov.record_coverage(flow)).groupBy("measure").agg(F.sum("n").alias("n"),
                                                                                 F.count("bin").alias("bins"))
    for r in h.collect():
        assert r.n == len(lengths) and r.bins == cov.HISTOGRAM_BINS
