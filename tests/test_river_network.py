"""The drainage network: hand-made squares, and every basin followed one by one."""

from __future__ import annotations

import random

import pytest

from hydroframe.plans.nested import gauges_inside
from hydroframe.plans.river_network import drainage_network, follow_downstream, outline_areas, river_network
from tests.conftest import data_dir

OUTLINES = "country string, station_id string, crs string, rings array<array<struct<x:double,y:double>>>"


def square(x, y, side):
    x, y, side = float(x), float(y), float(side)
    return [[(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]]


def test_basins_drain_into_the_smallest_larger_one(spark):
    # 4 lies in 3, both in 2, all in 1; 5 stands alone; 6 is as large as 3 and lies on the same place
    shapes = {"1": (0, 0, 8), "2": (1, 1, 4), "3": (2, 2, 2), "4": (2.5, 2.5, 1), "5": (20, 0, 1), "6": (2, 2, 2)}
    outlines = spark.createDataFrame([("USA", i, "EPSG:4326", square(*s)) for i, s in shapes.items()], OUTLINES)
    sites = spark.createDataFrame([(i, x + s / 2, y + s / 2) for i, (x, y, s) in shapes.items()], "station_id string, longitude double, latitude double")
    rows = {r.station_id: r for r in drainage_network(outlines, sites).collect()}
    assert {i: r.next_basin for i, r in rows.items()} == {"1": None, "2": "USA_1", "3": "USA_2", "4": "USA_3", "5": None, "6": "USA_2"}
    assert {i: r.n_upstream for i, r in rows.items()} == {"1": 4, "2": 3, "3": 1, "4": 0, "5": 0, "6": 0}
    assert all(r.outlet == ("USA_5" if i == "5" else "USA_1") for i, r in rows.items())
    assert rows["2"].local_area_km2 == pytest.approx(rows["2"].area_km2 - rows["3"].area_km2 - rows["6"].area_km2)


def test_long_rivers_are_followed_to_their_outlets(spark):
    rng = random.Random(5)
    ahead = {i: None if i % 40 == 0 else i - rng.randint(1, i % 40) for i in range(200)}
    ahead |= {1000 + i: 1000 + i - 1 if i else None for i in range(70)}  # one river without tributaries
    upstream = dict.fromkeys(ahead, 0)
    outlet = {}
    for start in ahead:
        at = start
        while ahead[at] is not None:
            at = ahead[at]
            upstream[at] += 1
        outlet[start] = at
    links = spark.createDataFrame([(str(a), None if b is None else str(b)) for a, b in ahead.items()], "name string, next_basin string")
    got = {int(r["name"]): (int(r["outlet"]), r["n_upstream"]) for r in follow_downstream(links).collect()}
    assert got == {i: (outlet[i], upstream[i]) for i in ahead}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_network_of_a_dataset_matches_plain_search(spark, folder):
    d = data_dir(folder)
    outlines, sites = spark.read.parquet(f"{d}/basin_outlines.parquet"), spark.read.parquet(f"{d}/gauge_sites.parquet")
    area = {r["name"]: r.area_km2 for r in outline_areas(outlines).collect()}
    around = {}
    for r in gauges_inside(outlines, sites).collect():
        if area[r.outer] > area[r.inner]:
            around.setdefault(r.inner, []).append((area[r.outer], r.outer))
    rows = river_network(spark, d).collect()
    assert len(rows) == len(area) and sum(r.next_basin is None for r in rows) + sum(r.n_upstream for r in rows if r.next_basin is None) == len(rows)
    for r in rows:
        name = f"{r.country}_{r.station_id}"
        assert r.next_basin == (min(around[name])[1] if name in around else None)
        gauged = sum(area[o] for o, options in around.items() if min(options)[1] == name)
        assert r.local_area_km2 == pytest.approx(area[name] - gauged)
