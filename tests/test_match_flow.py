"""Forcing days matched with flow that arrives later: restarts, repeats, the allowed delay, and a whole dataset."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from hydroframe.spec import DAYMET
from hydroframe.streaming.daily import file_stream
from hydroframe.streaming.match_flow import read_matched, start_match_stream, stream_match_flow
from hydroframe.streaming.silence import observation_stream
from tests.conftest import data_dir
from tests.datasets import in_folders, read

T0 = dt.datetime(2001, 3, 1)


def test_flow_finds_the_forcing_that_came_before(spark, scratch):
    arrivals = tempfile.mkdtemp(prefix="hydroframe-arrivals-")
    schemas = {t: read(data_dir("sf0.001"), t).schema for t in ("daymet_daily", "flow_obs")}

    def arrive(table, number, days, hour, **values):
        rows = [{"country": "USA", "station_id": "1", "time": T0 + dt.timedelta(days=d, hours=hour), **{k: v[i] for k, v in values.items()}}
                for i, d in enumerate(days)]
        pq.write_table(pa.Table.from_pylist(rows, schema=schemas[table]), os.path.join(arrivals, f"{table}-{number}.parquet"))

    def matched():
        streams = file_stream(spark, arrivals, DAYMET), observation_stream(spark, arrivals)
        start_match_stream(*streams, scratch, delay="10 days").awaitTermination()
        return {((r.date - T0.date()).days, r.prcp, r.q_obs) for r in read_matched(spark, scratch).collect()}

    arrive("daymet_daily", 0, [0, 1, 2], 12, hru=[7, 7, 7], prcp=[1.0, 2.0, 3.0])
    arrive("flow_obs", 0, [0], 0, q_obs=[5.0], row_pos=[0])
    assert matched() == {(0, 1.0, 5.0)}
    arrive("flow_obs", 1, [1, 1, 3], 0, q_obs=[7.0, 6.0, 8.0], row_pos=[2, 1, 3])  # day 1 is stored twice
    assert matched() == {(0, 1.0, 5.0), (1, 2.0, 6.0)}
    arrive("daymet_daily", 1, [3, 40], 12, hru=[7, 7], prcp=[4.0, 5.0])  # forcing may come second, too
    arrive("flow_obs", 2, [40], 0, q_obs=[9.0], row_pos=[4])
    known = {(0, 1.0, 5.0), (1, 2.0, 6.0), (3, 4.0, 8.0), (40, 5.0, 9.0)}
    assert matched() == known
    arrive("flow_obs", 3, [2], 0, q_obs=[1.0], row_pos=[5])  # 38 days late, where 10 are allowed
    assert matched() == known


def test_whole_dataset_equals_a_plain_match(spark):
    for name in ("sf0.01", "odd"):
        flow = {}
        for r in sorted(read(data_dir(name), "flow_obs").to_pylist(), key=lambda r: r["row_pos"]):
            flow.setdefault((r["country"], r["station_id"], r["time"]), r["q_obs"])
        want = {}
        for r in read(data_dir(name), "daymet_daily").to_pylist():
            key = r["country"], r["station_id"], dt.datetime.combine(r["time"].date(), dt.time())
            if key in flow:
                q = flow[key]
                want[(*key[:2], r["hru"], key[2].date())] = None if q is None or math.isnan(q) else q
        rows = stream_match_flow(spark, data_dir(name)).collect()
        assert len(rows) == len(want) > 0
        assert rows[0].__fields__ == ["country", "station_id", "hru", "date", *DAYMET.variables, "q_obs"]
        assert {(r.country, r.station_id, r.hru, r.date): r.q_obs for r in rows} == want


def test_tables_stored_as_folders(spark):
    d = data_dir("sf0.001")
    one_file, folders = (stream_match_flow(spark, x).collect() for x in (d, in_folders(d, ["daymet_daily", "flow_obs"])))
    assert sorted(map(str, folders)) == sorted(map(str, one_file)) and folders
