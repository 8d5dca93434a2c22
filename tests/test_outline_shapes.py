"""Simplified, crossing and overlapping outlines: hand-made shapes and plain checks of whole datasets."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from hydroframe.functions import planar
from hydroframe.operators.outlines import project_outlines
from hydroframe.plans import outline_shapes
from tests.conftest import data_dir

OUTLINES = "country string, station_id string, crs string, rings array<array<struct<x:double,y:double>>>"


def ring(*points):
    return [(float(x), float(y)) for x, y in points]


def square(x, y, side):
    return ring((x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y))


def shape(*rings):
    x, y = np.array([p for r in rings for p in r]).T
    return outline_shapes._closed(x, y, np.array([len(r) for r in rings]))


def test_shared_areas_of_known_shapes():
    area = planar.shared_area
    a, frame = shape(square(0, 0, 4)), shape(square(0, 0, 4), square(1, 1, 2)[::-1])
    assert area(a, a) == area(a, shape(square(0, 0, 4)[::-1])) == pytest.approx(16)
    assert area(frame, frame) == area(a, frame) == pytest.approx(12)
    assert area(frame, shape(square(1, 1, 2))) == pytest.approx(0) == area(a, shape(square(4, 0, 1))) == area(a, shape(square(9, 9, 1)))
    assert area(a, shape(square(2, 3, 5))) == pytest.approx(2)
    diamond = shape(ring((2, -1), (5, 2), (2, 5), (-1, 2), (2, -1)))
    assert area(a, diamond) == pytest.approx(18 - 4 * 1)  # each tip outside the square has area 1
    bow = shape(ring((0, 0), (4, 4), (4, 0), (0, 4), (0, 0)))
    assert area(bow, a) == area(bow, bow) == pytest.approx(8)
    two = shape(square(0, 0, 1), square(3, 3, 1))
    assert area(two, a) == pytest.approx(2)


def test_chunks_make_no_difference(monkeypatch):
    angle = np.linspace(0, 2 * np.pi, 400)
    star = shape(list(zip((2 + np.cos(9 * angle)) * np.cos(angle), (2 + np.cos(9 * angle)) * np.sin(angle))))
    moved = planar.Segments(star.x1 + 0.3, star.y1, star.x2 + 0.3, star.y2)
    want = planar.shared_area(star, moved)
    monkeypatch.setattr(planar, "CHUNK", 50)
    assert planar.shared_area(star, moved) == pytest.approx(want)
    rng = np.random.default_rng(1)
    points = rng.uniform(-3.5, 3.5, (200_000, 2))

    def inside(s):
        odd = np.zeros(len(points), bool)
        for x1, y1, x2, y2 in zip(*s):
            if y1 != y2:
                odd ^= ((y1 > points[:, 1]) != (y2 > points[:, 1])) & (points[:, 0] < x1 + (points[:, 1] - y1) * (x2 - x1) / (y2 - y1))
        return odd

    assert want == pytest.approx(49 * (inside(star) & inside(moved)).mean(), rel=0.02)


def test_crossings_are_counted_once(spark):
    shapes = {
        "bow": [ring((0, 0), (2, 2), (2, 0), (0, 2), (0, 0))],
        "sound": [square(0, 0, 4), square(1, 1, 1)[::-1]],
        "between": [square(0, 0, 4), square(3, 3, 4)],
        "touching": [square(0, 0, 4), square(4, 0, 4), square(2, 4, 1), ring((0, 0), (2, 4), (0, 4), (0, 0))],
        "backtracking": [ring((0, 0), (4, 0), (1, 0), (3, 0), (0, 0))],
        "star": [ring(*((math.cos(4 * math.pi * i / 5), math.sin(4 * math.pi * i / 5)) for i in (0, 1, 2, 3, 4, 0)))],
        "empty": [],
    }
    rows = spark.createDataFrame([("USA", name, "EPSG:4326", rings) for name, rings in shapes.items()], OUTLINES)
    got = {r.station_id: (r.n_within, r.n_between) for r in outline_shapes.self_crossings(rows).collect()}
    assert got == {"bow": (1, 0), "sound": (0, 0), "between": (0, 2), "touching": (0, 0), "backtracking": (0, 0), "star": (5, 0), "empty": (0, 0)}


def test_crossings_of_random_segments_match_all_pairs():
    rng = np.random.default_rng(2)
    s = planar.Segments(*rng.integers(0, 12, (4, 150)).astype(float))

    def side(i, x, y):
        return np.sign((s.x2[i] - s.x1[i]) * (y - s.y1[i]) - (s.y2[i] - s.y1[i]) * (x - s.x1[i]))

    want = {(i, j) for i, j in combinations(range(150), 2)
            if side(i, s.x1[j], s.y1[j]) * side(i, s.x2[j], s.y2[j]) < 0 and side(j, s.x1[i], s.y1[i]) * side(j, s.x2[i], s.y2[i]) < 0}
    got = [tuple(sorted(p)) for a, b in planar.crossing_pairs(s) for p in zip(a.tolist(), b.tolist())]
    assert sorted(got) == sorted(want) and want


def far_off(points, i, j):
    """Largest distance of the points between two kept ones to the segment between these."""
    (ax, ay), (bx, by) = points[i], points[j]
    worst, length = 0.0, (bx - ax) ** 2 + (by - ay) ** 2
    for px, py in points[i + 1 : j]:
        t = min(1, max(0, ((px - ax) * (bx - ax) + (py - ay) * (by - ay)) / length)) if length else 0
        worst = max(worst, math.hypot(px - ax - t * (bx - ax), py - ay - t * (by - ay)))
    return worst


def check_ring(points, kept, limit):
    at, k = [], 0
    for i, p in enumerate(points):  # kept points appear in order and unmoved
        if k < len(kept) and p == kept[k] and (i != len(points) - 1 or k == len(kept) - 1) and (k < len(kept) - 1 or i == len(points) - 1):
            at.append(i)
            k += 1
    assert at[0] == 0 and at[-1] == len(points) - 1 and k == len(kept)
    assert all(far_off(points, i, j) <= limit + 1e-3 for i, j in zip(at, at[1:]))
    different = len(set(kept))
    assert different >= min(3, len(set(points)))
    for k in range(1, len(at) - 1):
        without = kept[:k] + kept[k + 1 :]
        assert len(set(without)) < 3 or far_off(points, at[k - 1], at[k + 1]) > limit - 1e-3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_simplified_outlines_keep_within_the_limit(spark, folder):
    outlines = spark.read.parquet(f"{data_dir(folder)}/basin_outlines.parquet")
    stored = {(r.country, r.station_id): r.rings for r in project_outlines(outlines).collect()}
    rows = outline_shapes.simplified_outlines(spark, data_dir(folder)).collect()
    assert len(rows) == len(stored) and sum(r.n_kept for r in rows) < sum(r.n_vertices for r in rows) / 3
    for r in rows:
        before = stored[r.country, r.station_id]
        assert r.crs == "ESRI:102008" and len(r.rings) == len(before)
        assert (r.n_vertices, r.n_kept) == (sum(map(len, before)), sum(map(len, r.rings)))
        for a, b in zip(before, r.rings):
            check_ring([tuple(p) for p in a], [tuple(p) for p in b], 1000)


def test_small_rings_stay():
    tiny = np.array(square(0, 0, 1) + square(0, 0, 1)).T
    assert len({tuple(tiny[:, k]) for k in planar.simplify_ring(*tiny, 1000)}) == 3
    line = np.array(ring((0, 0), (5, 0), (0, 0), (5, 0), (0, 0))).T
    assert planar.simplify_ring(*line, 1000) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_overlaps_of_a_dataset(spark, folder):
    outlines = spark.read.parquet(f"{data_dir(folder)}/basin_outlines.parquet")
    rows = {(r.basin_a, r.basin_b): r for r in outline_shapes.outline_overlaps(spark, data_dir(folder)).collect()}
    shapes = {f"{r.country}_{r.station_id}": shape(*r.rings) for r in project_outlines(outlines).collect()}
    for a, b in combinations(sorted(shapes), 2):
        p, q = shapes[a], shapes[b]
        apart = p.x1.max() < q.x1.min() or q.x1.max() < p.x1.min() or p.y1.max() < q.y1.min() or q.y1.max() < p.y1.min()
        area = 0 if apart else planar.shared_area(p, q) / 1e6
        r = rows.get((a, b))
        assert area < 1e-4 if r is None else r.shared_km2 == pytest.approx(area) and 0 < r.overlap <= 1 and r.shared_km2 <= min(r.area_a_km2, r.area_b_km2) * (1 + 1e-9)


def test_vertices_are_not_moved_for_each_pair(spark):
    outlines = spark.read.parquet(f"{data_dir('sf0.01')}/basin_outlines.parquet")
    plan = outline_shapes.overlapping(outlines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1, "outlines meet in their cells; pairs are joined with nothing afterwards"
