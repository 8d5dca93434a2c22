"""Hand-computed cases for catalog, station, profile and series checks, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from hydroframe.operators import cadence, coverage, files, profiles, stations
from hydroframe.operators.outlines import normalize_counts
from hydroframe.sources.catalog import classify_source_files, file_catalog
from hydroframe.spec import ERA5
from tests.test_semantics import NAN, T0, forcing, hours


def test_gap_counts_the_steps_that_fit_inside(spark):
    # hourly, with 03:00 to 05:00 missing and the last time half a step late
    times = hours(0, 1, 2, 6, 7) + [T0 + dt.timedelta(hours=8, minutes=30)]
    series = forcing(spark, ERA5, [("00000001", 1, t, {}) for t in times])
    got = sorted((r.gap_start, r.gap_end, r.n_missing) for r in cadence.forcing_gaps({ERA5: series}).collect())
    assert got == [(*hours(2, 6), 3), (hours(7)[0], times[-1], 0)]


def test_basin_with_two_units_is_reported_with_all_its_rows(spark):
    series = forcing(spark, ERA5, [("1", 1, T0, {}), ("1", 2, T0, {}), ("1", 2, T0, {}), ("2", 1, T0, {}), ("2", 1, T0, {})])
    got = cadence.multi_unit_basins({ERA5: series}).collect()
    assert [(r.source, r.station_id, r.n_units, r.n_rows) for r in got] == [("ERA5", "1", 2, 3)]


def test_files_decide_source_completeness(spark):
    def path(basin, name):
        return (f"basin_data/{basin}/forcing/lumped/{basin}_lumped_{name}.nc", 1, T0)

    names = ["ERA5_2001", "ERA5_2000", "EM_Earth_2000", "RDRS_v2.1_2000", "daymet_2000"]
    rows = [path("USA_01", n) for n in names] + [path("USA_02", "era5_2000"), path("USA_02", "daymet_2000")]
    rows += [path("CAN_03", n) for n in names[:3]] + [("basin_data/CAN_04/forcing/lumped/CAN_04_lumped_ERA5_2000.nc.tmp", None, T0)]
    catalog = file_catalog(spark.createDataFrame(rows, "path string, size_bytes long, modified_at timestamp"))
    classified = classify_source_files(catalog)
    got = {r.station_id: (r.n_sources, r.status) for r in files.source_completeness(catalog, classified).collect()}
    assert got == {"01": (4, "all"), "02": (1, "single"), "03": (2, "rejected"), "04": (0, "rejected")}
    counts = {(r.station_id, r.source): r.n_files for r in files.files_per_source(catalog, classified).collect()}
    assert len(counts) == 16 and counts["01", "ERA5"] == 2 and counts["02", "ERA5"] == counts["04", "ERA5"] == 0
    first = {(r.station_id, r.source): r.file_name for r in files.first_file_per_source(classified).collect()}
    assert len(first) == 7 and first["01", "ERA5"] == "USA_01_lumped_ERA5_2000.nc"


def test_usable_and_listed_sites(spark):
    sites = spark.createDataFrame(
        [("01", " usa", "a", 1.0, 2.0), ("02", "USA", "b", 1.0, 2.0), ("03", "MEX", "c", 1.0, 2.0), ("04", None, "d", 1.0, 2.0)],
        "station_id string, country string, station_name string, latitude double, longitude double")
    reasons = spark.createDataFrame([("02", "NO DISCHARGE VALUES AVAILABLE "), ("01", "short record")], "station_id string, reason string")
    assert [(r.station_id, r.country) for r in stations.usable_sites(sites, reasons).collect()] == [("01", "USA")]
    lines = spark.createDataFrame([("allow", "USA_03 \r"), ("allow", "USA_03"), ("flagged", "01")], "list_name string, value string")
    assert [r.station_id for r in stations.keep_listed(sites, lines).collect()] == ["03"]


def test_profiles_count_missing_values_and_flags(spark):
    def row(time, q, ice, position):
        return ("USA", "1", time, q, ice, None, False, True, position)

    flow = spark.createDataFrame(
        [row(T0, NAN, True, 0), row(T0, 1.0, False, 1), row(hours(12)[0], 1.0, True, 2), row(hours(24)[0], None, None, 3)],
        "country string, station_id string, time timestamp_ntz, q_obs double, q_obs_is_ice_affected boolean, "
        "q_obs_is_partial_day boolean, q_obs_is_dry_day boolean, q_obs_is_estimated_value boolean, row_pos long")
    nulls = profiles.target_null_profile(flow).first()
    assert (nulls.n_rows, nulls.n_missing_q_obs, nulls.n_missing_q_obs_is_ice_affected) == (4, 2, 1)
    assert (nulls.n_missing_q_obs_is_partial_day, nulls.n_missing_time) == (4, 0)
    # the first stored copy of a time counts, and only at midnight
    flags = profiles.target_flag_counts(flow).first()
    assert (flags.n_days, flags.n_ice_affected, flags.n_partial_day, flags.n_estimated_value, flags.n_missing_q) == (2, 1, 0, 2, 2)
    daily = spark.createDataFrame([("USA", "1", 1.0, None), ("USA", "1", None, None)], "country string, station_id string, t double, u double")
    got = {r.column_name: (r.n_rows, r.n_missing) for r in profiles.daily_null_profile(daily, ("t", "u")).collect()}
    assert got == {"t": (2, 1), "u": (2, 2)}


def test_cohorts_are_numbered_and_the_grid_is_full(spark):
    basins = spark.createDataFrame([(1990, 2010), (1980, 2010), (1990, 2010), (1980, 2000)], "start_decade int, end_decade int")
    cohorts = coverage.cohort_index(coverage.cohort_counts(basins)).orderBy("cohort_index").collect()
    assert [(r.cohort_index, r.label) for r in cohorts] == [(0, "1980-2000 (1)"), (1, "1980-2010 (1)"), (2, "1990-2010 (2)")]
    grid = coverage.decade_grid(coverage.distinct_decades(basins)).orderBy("grid_index").collect()
    assert [(r.start_decade, r.end_decade, r.grid_index) for r in grid] == [
        (1980, 2000, 0), (1980, 2010, 1), (1990, 2000, 2), (1990, 2010, 3)]


def test_counts_are_scaled_between_smallest_and_largest(spark):
    ranking = spark.createDataFrame([("a", 2), ("b", 6), ("c", 3)], "basin string, count int")
    assert {r.basin: r.norm_count for r in normalize_counts(ranking).collect()} == {"a": 0.0, "b": 1.0, "c": 0.25}
    assert [r.norm_count for r in normalize_counts(ranking.where("basin = 'a'")).collect()] == [0.0]
