"""Building a subset of basins gives the rows that a full build has for them."""

from __future__ import annotations

from hydroframe.plans.daily_table import build_daily_table_of
from hydroframe.plans.data import BasinData
from tests.conftest import data_dir


def test_subset_build_matches_full_build_on_those_basins(spark):
    data = BasinData(spark, data_dir("sf0.01"))
    full = build_daily_table_of(data)
    picked = full.select("country", "station_id").distinct().orderBy("station_id").limit(3).collect()
    keys = spark.createDataFrame(picked, "country string, station_id string")
    expected = full.join(keys, ["country", "station_id"], "left_semi")
    got = build_daily_table_of(data, keys)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert expected.count() > 0
