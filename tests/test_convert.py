"""Incremental conversion: first run, rerun, restart after a stop, retraction, read-back."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from hydroframe.plans.convert import convert_dataset_to
from hydroframe.plans.daily_table import build_daily_table
from hydroframe.sources.daily_tables import daily_dir, read_daily_tables
from tests.conftest import data_dir
from tests.datasets import read, variant


def _files(root: str) -> dict[str, float]:
    out = {}
    for d, _, names in os.walk(daily_dir(root)):
        for n in names:
            if n.endswith(".csv"):
                p = os.path.join(d, n)
                out[p] = os.path.getmtime(p)
    return out


def _status(df) -> dict[tuple[str, str], tuple]:
    return {(r.country, r.station_id): (r.status, r.n_sources, r.n_rows) for r in df.collect()}


def test_first_run_rerun_and_read_back(spark, scratch):
    d = data_dir("sf0.01")
    first = _status(convert_dataset_to(spark, d, scratch))
    assert {s for s, _, _ in first.values()} <= {"written", "excluded", "rejected"}
    assert all((n is None) == (s != "written") for s, _, n in first.values())
    back = read_daily_tables(spark, scratch)
    built = build_daily_table(spark, d)
    assert back.exceptAll(built).count() == 0 and built.exceptAll(back).count() == 0
    # station ids keep leading zeros on the way back
    assert back.where(F.col("country") == "USA").where(F.length("station_id") != 8).count() == 0
    per_basin = {(r.country, r.station_id): r["count"] for r in back.groupBy("country", "station_id").count().collect()}
    for key, (s, _, n) in first.items():
        if s == "written":
            assert per_basin.get(key, 0) == n

    files = _files(scratch)
    second = _status(convert_dataset_to(spark, d, scratch))
    assert _files(scratch) == files, "a rerun must not rewrite any basin"
    for key, (s, n_src, _) in first.items():
        assert second[key][0] == ("skipped" if s == "written" else s)
        assert second[key][1] == n_src


def test_restart_builds_only_missing_basins(spark, scratch):
    d = data_dir("sf0.01")
    files = read(d, "forcing_files")
    # A stop after part of the basins: the listing of the first run only has some folders.
    keep = pc.match_substring_regex(files["path"], r"^basin_data/(CAN|USA)_0[0-5]")
    partial = variant(d, {"forcing_files": files.filter(keep)})
    first = _status(convert_dataset_to(spark, partial, scratch))
    before = _files(scratch)
    full = _status(convert_dataset_to(spark, d, scratch))
    for key, (s, _, _) in full.items():
        if first.get(key, (None,))[0] == "written":
            assert s == "skipped"
    assert {p: t for p, t in _files(scratch).items() if p in before} == before
    assert read_daily_tables(spark, scratch).exceptAll(build_daily_table(spark, d)).count() == 0


def test_retraction_hides_newly_excluded_basin(spark, scratch):
    d = data_dir("sf0.01")
    first = _status(convert_dataset_to(spark, d, scratch))
    victim = sorted(k for k, (s, _, n) in first.items() if s == "written" and n)[0]
    ex = read(d, "station_exclusions")
    # Made-up exclusion row for the test: it marks one written station as unusable.
    extra = pa.table({"country": [victim[0]], "station_id": [victim[1]], "missing": ["dv"],
                      "reason": ["  No Discharge Values Available (stage only)"]}, schema=ex.schema)
    excluded = variant(d, {"station_exclusions": pa.concat_tables([ex, extra])})
    second = _status(convert_dataset_to(spark, excluded, scratch))
    assert second[victim][0] == "excluded"
    keys = {(r.country, r.station_id) for r in read_daily_tables(spark, scratch).select("country", "station_id")
            .distinct().collect()}
    assert victim not in keys
    third = _status(convert_dataset_to(spark, excluded, scratch))
    assert third[victim][0] == "excluded"
    keys = {(r.country, r.station_id) for r in read_daily_tables(spark, scratch).select("country", "station_id")
            .distinct().collect()}
    assert victim not in keys, "a retraction stays in force on later runs"


def test_parquet_output_round_trip(spark, scratch):
    d = data_dir("sf0.001")
    status = _status(convert_dataset_to(spark, d, scratch, fmt="parquet", batches=2))
    back = read_daily_tables(spark, scratch, "parquet")
    built = build_daily_table(spark, d)
    assert back.exceptAll(built).count() == 0 and built.exceptAll(back).count() == 0
    assert sum(n or 0 for s, _, n in status.values() if s == "written") == built.count()


def test_basin_usable_again_is_rebuilt_and_visible(spark, scratch):
    d = data_dir("sf0.01")
    first = _status(convert_dataset_to(spark, d, scratch))
    victim = sorted(k for k, (s, _, n) in first.items() if s == "written" and n)[0]
    ex = read(d, "station_exclusions")
    # Made-up exclusion row for the test, later withdrawn.
    extra = pa.table({"country": [victim[0]], "station_id": [victim[1]], "missing": ["dv"],
                      "reason": ["No discharge values available"]}, schema=ex.schema)
    convert_dataset_to(spark, variant(d, {"station_exclusions": pa.concat_tables([ex, extra])}), scratch).count()
    again = _status(convert_dataset_to(spark, d, scratch))
    assert again[victim] == first[victim], "a basin usable again is rebuilt with all its rows"
    keys = {(r.country, r.station_id) for r in read_daily_tables(spark, scratch).select("country", "station_id")
            .distinct().collect()}
    assert victim in keys


def test_pending_and_stale_from_an_output_folder(spark, scratch):
    from hydroframe.plans.convert import pending_in, stale_in

    d = data_dir("sf0.01")
    before = {(r.country, r.station_id) for r in pending_in(spark, d, scratch).collect()}
    status = _status(convert_dataset_to(spark, d, scratch))
    written = {k for k, (s, _, _) in status.items() if s == "written"}
    assert written <= before
    after = {(r.country, r.station_id) for r in pending_in(spark, d, scratch).collect()}
    assert after == before - written  # basins written with no rows count as committed too
    assert stale_in(spark, d, scratch).count() == 0


def _seen(spark, root) -> set[tuple[str, str]]:
    rows = read_daily_tables(spark, root).select("country", "station_id").distinct().collect()
    return {(r.country, r.station_id) for r in rows}


def test_written_output_follows_later_input(spark, scratch):
    """A rebuild without rows hides the earlier ones; a retraction holds in a run that does not retract."""
    from pyspark.sql import DataFrame

    from hydroframe.plans.convert import apply_decisions, basin_decisions
    from hydroframe.plans.data import BasinData
    from hydroframe.sources.daily_tables import basins_with_output

    d = data_dir("sf0.001")
    first = _status(convert_dataset_to(spark, d, scratch))
    era5 = read(d, "era5_hourly")
    with_era5 = set(zip(era5["country"].to_pylist(), era5["station_id"].to_pylist()))
    victim = sorted(k for k, (s, _, n) in first.items() if s == "written" and n and k in with_era5)[0]

    def rebuild(folder: str, run: str, retract: bool = True) -> DataFrame:
        touched = spark.createDataFrame([victim], "country string, station_id string")
        data = BasinData(spark, folder)
        decided = basin_decisions(data, basins_with_output(spark, scratch), rebuild_committed=True, basins=touched)
        return apply_decisions(spark, data, scratch, decided, run, retract)

    flow = read(d, "flow_obs")
    other = pc.or_(pc.not_equal(flow["station_id"], victim[1]), pc.not_equal(flow["country"], victim[0]))
    assert _status(rebuild(variant(d, {"flow_obs": flow.filter(other)}), "no-flow"))[victim][::2] == ("written", 0)
    assert victim not in _seen(spark, scratch)
    assert _status(rebuild(d, "flow-again"))[victim] == first[victim]
    assert victim in _seen(spark, scratch)

    # A made-up late row gives the basin a second spatial unit.
    mine = era5.filter(pc.and_(pc.equal(era5["station_id"], victim[1]), pc.equal(era5["country"], victim[0])))
    late = mine.slice(0, 1)
    late = late.set_column(late.schema.get_field_index("hru"), "hru", pc.add(late["hru"], 1).cast(era5["hru"].type))
    two_units = variant(d, {"era5_hourly": pa.concat_tables([era5, late])})
    assert _status(rebuild(two_units, "two-units"))[victim][0] == "rejected"
    assert victim not in _seen(spark, scratch)
    assert _status(rebuild(two_units, "keep", retract=False))[victim][0] == "rejected"
    assert victim not in _seen(spark, scratch), "a tombstone stays until the basin is written again"


def test_rerun_with_nothing_to_build_reads_no_forcing(spark, scratch):
    d = data_dir("sf0.001")
    data = variant(d, {"forcing_files": read(d, "forcing_files")})
    first = _status(convert_dataset_to(spark, data, scratch))
    for table in ("era5_hourly", "emearth_hourly", "rdrs_hourly", "daymet_daily"):
        os.rename(f"{data}/{table}.parquet", f"{data}/{table}.gone")
    second = _status(convert_dataset_to(spark, data, scratch))
    assert {k for k, (s, _, _) in second.items() if s == "skipped"} == {k for k, (s, _, _) in first.items() if s == "written"}


def test_strict_mode_names_rejected_basins(spark, scratch):
    import pytest

    d = data_dir("sf0.01")
    rejected = [k for k, (s, _, _) in _status(convert_dataset_to(spark, d, f"{scratch}/log")).items() if s == "rejected"]
    with pytest.raises(ValueError) as error:
        convert_dataset_to(spark, d, f"{scratch}/strict", strict=True)
    assert rejected and all(f"{c}_{i}" in str(error.value) for c, i in rejected)
    assert not os.path.exists(f"{scratch}/strict")
