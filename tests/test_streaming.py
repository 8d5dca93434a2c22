"""Streams: arrival order, batching, repeats and restarts do not change the result."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from hydroframe.plans.daily_table import build_daily_table_of
from hydroframe.operators.daily import reduce_to_daily
from hydroframe.plans.data import BasinData
from hydroframe.sources.daily_tables import read_daily_tables, read_status_log
from hydroframe.sources.series import scan_forcing
from hydroframe.spec import ERA5
from hydroframe.streaming.convert import listing_stream, start_convert_stream, stream_convert_new_basins
from hydroframe.streaming.daily import compact_daily_state, file_stream, read_daily, start_daily_stream, stream_daily_era5
from tests.conftest import data_dir
from tests.datasets import in_folders, read, variant


def _chunks(table: pa.Table, n: int, seed: int) -> list[pa.Table]:
    rng = np.random.default_rng(seed)
    order = rng.permutation(table.num_rows)
    repeats = rng.choice(table.num_rows, size=table.num_rows // 10, replace=False)
    rows = np.concatenate([order, repeats])
    return [table.take(pa.array(part)) for part in np.array_split(rows, n)]


def test_stream_equals_batch_whatever_the_arrival(spark):
    src = data_dir("sf0.01")
    table = read(src, ERA5.table)
    chunks = _chunks(table, 14, seed=7)
    arrivals = tempfile.mkdtemp(prefix="hydroframe-arrivals-")
    root = tempfile.mkdtemp(prefix="hydroframe-stream-")
    for i, c in enumerate(chunks[:3]):
        pq.write_table(c, os.path.join(arrivals, f"{ERA5.table}-{i:03d}.parquet"))
    start_daily_stream(file_stream(spark, arrivals, ERA5, max_files_per_trigger=1), ERA5, root).awaitTermination()
    before = read_daily(spark, root, ERA5)
    assert compact_daily_state(spark, root, ERA5) == 2
    after = read_daily(spark, root, ERA5)
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    # The query stops; later chunks arrive (including rows of days already seen); it restarts.
    for i, c in enumerate(chunks[3:], start=3):
        pq.write_table(c, os.path.join(arrivals, f"{ERA5.table}-{i:03d}.parquet"))
    query = start_daily_stream(file_stream(spark, arrivals, ERA5, max_files_per_trigger=1), ERA5, root)
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"], "the stream keeps no state"

    streamed = read_daily(spark, root, ERA5)
    everything = scan_forcing(spark.read.option("pathGlobFilter", f"{ERA5.table}*.parquet").parquet(arrivals), ERA5)
    batch = reduce_to_daily(everything, ERA5)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_convert_stream_rebuilds_touched_basins(spark):
    d = data_dir("sf0.01")
    files = read(d, "forcing_files")
    n = files.num_rows
    listings = tempfile.mkdtemp(prefix="hydroframe-listings-")
    root = tempfile.mkdtemp(prefix="hydroframe-stream-convert-")
    pq.write_table(files.slice(0, n // 2), os.path.join(listings, "forcing_files-000.parquet"))
    start_convert_stream(spark, listing_stream(spark, listings), d, root).awaitTermination()
    # The rest of the listing arrives later, repeating one already converted file (a late chunk).
    pq.write_table(pa.concat_tables([files.slice(n // 2), files.slice(0, 1)]),
                   os.path.join(listings, "forcing_files-001.parquet"))
    start_convert_stream(spark, listing_stream(spark, listings), d, root).awaitTermination()

    log = read_status_log(spark, root)
    assert log.select("run_id").distinct().count() == 2
    built = build_daily_table_of(BasinData(spark, d))
    written = log.where("status = 'written'").select("country", "station_id").distinct()
    expected = built.join(written, ["country", "station_id"], "left_semi")
    got = read_daily_tables(spark, root)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    first_path = files["path"][0].as_py()
    basin = first_path.split("/")[1]
    rebuilt = log.where(f"concat_ws('_', country, station_id) = '{basin}'").select("run_id").distinct().count()
    assert rebuilt == 2, "a basin touched again by a late file is converted again"


def test_convert_stream_reads_tables_stored_as_folders(spark):
    d = data_dir("sf0.001")
    names = ["forcing_files", "era5_hourly", "emearth_hourly", "rdrs_hourly", "daymet_daily", "flow_obs", "gauge_sites", "station_exclusions"]
    one_file, folders = (stream_convert_new_basins(spark, x).drop("batch").collect() for x in (d, in_folders(d, names)))
    assert sorted(map(str, folders)) == sorted(map(str, one_file)) and folders


def test_daily_stream_reads_a_table_stored_as_a_folder(spark):
    d = data_dir("sf0.001")
    streamed = stream_daily_era5(spark, in_folders(d, [ERA5.table]))
    batch = reduce_to_daily(BasinData(spark, d).forcing(ERA5), ERA5)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_variant_helper_keeps_other_tables(spark):
    d = data_dir("sf0.001")
    v = variant(d, {})
    assert sorted(os.listdir(v)) == sorted(f for f in os.listdir(d) if f.endswith(".parquet"))
