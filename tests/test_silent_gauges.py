"""Silent gauges: the stream against a plain computation, whatever the arrival, with late rows and a restart."""

from __future__ import annotations

import os
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from hydroframe.streaming.silence import observation_stream, read_silences, start_silence_stream, stream_silent_gauges
from tests.conftest import data_dir
from tests.datasets import in_folders, read

import datetime as dt

T0 = dt.datetime(2001, 3, 1)


def plain(rows):
    """Silences of ``(country, station_id, time)`` rows, one gauge after the other."""
    times = defaultdict(set)
    for *gauge, time in rows:
        times[tuple(gauge)].add(time)
    now, found = max(t for s in times.values() for t in s), set()
    for gauge, seen in times.items():
        seen = sorted(seen)
        gaps = Counter(b - a for a, b in zip(seen, seen[1:]))
        if gaps:
            step = min(gaps, key=lambda g: (-gaps[g], g))
            pairs = [(a, b, b - a) for a, b in zip(seen, seen[1:])] + [(seen[-1], None, now - seen[-1])]
            found |= {(*gauge, a, b, int(g.total_seconds()), int(step.total_seconds())) for a, b, g in pairs if g > step}
    return found


def stream(spark, arrivals, root, files=1):
    start_silence_stream(observation_stream(spark, arrivals, files), root).awaitTermination()
    return {tuple(r) for r in read_silences(spark, root).collect()}


def test_late_rows_correct_and_withdraw_silences(spark, scratch):
    arrivals = tempfile.mkdtemp(prefix="hydroframe-arrivals-")

    def arrive(number, gauge, days):
        rows = {"country": ["USA"] * len(days), "station_id": [gauge] * len(days), "time": [T0 + dt.timedelta(days=d) for d in days]}
        pq.write_table(pa.table(rows), os.path.join(arrivals, f"flow_obs-{number}.parquet"))

    def day(n):
        return T0 + dt.timedelta(days=n)

    arrive(0, "1", [0, 1, 2, 6, 7])
    assert stream(spark, arrivals, scratch) == {("USA", "1", day(2), day(6), 4 * 86400, 86400)}
    arrive(1, "2", [5, 6, 7, 8, 9])  # gauge 1 sends nothing, yet its silence shows
    assert stream(spark, arrivals, scratch) == {("USA", "1", day(2), day(6), 4 * 86400, 86400), ("USA", "1", day(7), None, 2 * 86400, 86400)}
    arrive(2, "1", [4, 8])
    assert stream(spark, arrivals, scratch) == {("USA", "1", day(2), day(4), 2 * 86400, 86400), ("USA", "1", day(4), day(6), 2 * 86400, 86400)}
    arrive(3, "1", [3, 5, 5, 8])
    arrive(4, "3", [9])  # a single report has no step
    assert stream(spark, arrivals, scratch) == set()


def test_arrival_order_makes_no_difference(spark, scratch):
    table = read(data_dir("sf0.01"), "flow_obs")
    want = plain(zip(*(table[c].to_pylist() for c in ("country", "station_id", "time"))))
    order = np.random.default_rng(1).permutation(table.num_rows)
    arrivals = tempfile.mkdtemp(prefix="hydroframe-arrivals-")
    for i, part in enumerate(np.array_split(np.concatenate([order, order[:200]]), 4)):
        pq.write_table(table.take(pa.array(part)), os.path.join(arrivals, f"flow_obs-{i}.parquet"))
        if i % 2:  # the query stops and starts again
            got = stream(spark, arrivals, scratch)
    assert got == want and want
    assert {tuple(r) for r in stream_silent_gauges(spark, data_dir("sf0.01")).collect()} == want


def test_observations_stored_as_a_folder(spark):
    table = read(data_dir("sf0.001"), "flow_obs")
    want = plain(zip(*(table[c].to_pylist() for c in ("country", "station_id", "time"))))
    assert {tuple(r) for r in stream_silent_gauges(spark, in_folders(data_dir("sf0.001"), ["flow_obs"])).collect()} == want
