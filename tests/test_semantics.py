"""Hand-computed cases for the rules the jobs must get right, on rows the tests build."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from hydroframe.functions.geometry import AlbersEqualArea, NORTH_AMERICA_EQUAL_AREA
from hydroframe.functions.keys import pad_station_id, strip_list_line
from hydroframe.operators import coverage as cov
from hydroframe.operators.align import align_daily, daily_flow, dedupe_target
from hydroframe.operators.cadence import infer_cadence, time_steps
from hydroframe.operators.daily import reduce_to_daily
from hydroframe.operators.outlines import attach_cohort, outline_centroids, outline_checks, outline_edges
from hydroframe.operators.stations import country_counts, unusable_stations
from hydroframe.sources.series import scan_forcing, scan_target
from hydroframe.spec import DAYMET, EM_EARTH, ERA5, RDRS, SOURCES

NAN = float("nan")
T0 = dt.datetime(2000, 1, 1)


def forcing(spark, source, rows):
    """Raw export rows of ``source``: (station, hru, time, {variable: value}); other variables NULL."""
    cols = ["country", "station_id", "hru", "time", *source.variables]
    data = [("USA", st, hru, t, *[vals.get(v) for v in source.variables]) for st, hru, t, vals in rows]
    schema = "country string, station_id string, hru long, time timestamp_ntz, " + ", ".join(
        f"{v} float" for v in source.variables)
    return scan_forcing(spark.createDataFrame(data, schema).select(*cols), source)


def hours(*offsets):
    return [T0 + dt.timedelta(hours=h) for h in offsets]


def test_cadence_is_most_common_gap_smaller_on_ties(spark):
    # Steps of 1 h, 1 h, 24 h, 24 h: a tie between 3600 and 86400 goes to the smaller.
    times = hours(0, 1, 2, 26, 50)
    df = forcing(spark, ERA5, [("00000001", 1, t, {"t": 1.0}) for t in times])
    row = infer_cadence({ERA5: df}).first()
    assert row.step_seconds == 3600 and row.is_daily is False
    single = forcing(spark, ERA5, [("00000002", 1, T0, {"t": 1.0})])
    row = infer_cadence({ERA5: single}).first()
    assert row.step_seconds is None and row.is_daily is False


def test_time_steps_ignore_file_order_and_repeats(spark):
    times = hours(5, 0, 1, 1, 3)
    df = forcing(spark, ERA5, [("00000001", 1, t, {"t": 1.0}) for t in times])
    got = sorted((r.time, r.gap_seconds) for r in time_steps(df).collect())
    assert got == [(hours(0)[0], None), (hours(1)[0], 3600), (hours(3)[0], 7200), (hours(5)[0], 7200)]


def test_daily_source_is_relabelled_not_summed(spark):
    noon = [T0 + dt.timedelta(days=d, hours=12) for d in range(5)]
    rows = [("00000001", 1, t, {"prcp": 2.0, "tmax": 5.0}) for t in noon]
    rows[2] = ("00000001", 1, noon[2], {"prcp": None, "tmax": 6.0})
    rows.append(("00000001", 1, noon[3] + dt.timedelta(hours=3), {"prcp": 9.0, "tmax": 9.0}))
    daily = {r.date: r for r in reduce_to_daily(forcing(spark, DAYMET, rows), DAYMET).collect()}
    assert daily[dt.date(2000, 1, 3)].prcp_daymet is None  # missing stays missing, not 0
    assert daily[dt.date(2000, 1, 4)].prcp_daymet == 2.0  # earlier of two rows in a day
    assert daily[dt.date(2000, 1, 1)].tmax == 5.0


def test_hourly_reduction_skips_missing(spark):
    rows = [("00000001", 1, t, {"prcp": v, "tmean": v}) for t, v in zip(hours(0, 1, 2), (1.0, NAN, 3.0))]
    rows += [("00000001", 1, t, {"prcp": NAN, "tmean": None}) for t in hours(24, 25, 26)]
    daily = {r.date: r for r in reduce_to_daily(forcing(spark, EM_EARTH, rows), EM_EARTH).collect()}
    d1, d2 = daily[dt.date(2000, 1, 1)], daily[dt.date(2000, 1, 2)]
    assert (d1.prcp_em_earth, d1.tmean, d1.tmean_min, d1.tmean_max) == (4.0, 2.0, 1.0, 3.0)
    assert (d2.prcp_em_earth, d2.tmean, d2.tmean_min, d2.tmean_max) == (0.0, None, None, None)


def test_shared_names_carry_the_source():
    assert ERA5.daily_name("e") == "e_era5" and RDRS.daily_name("e") == "e_rdrs"
    assert EM_EARTH.daily_name("prcp") == "prcp_em_earth" and DAYMET.daily_name("pet") == "pet_daymet"
    assert ERA5.daily_name("t") == "t" and "t_max_era5" in ERA5.daily_columns
    assert sum(len(s.daily_columns) for s in SOURCES) == 42


def _one_row_sources(spark, station, sources, hrus=(1,)):
    out = {}
    for s in SOURCES:
        rows = []
        if s in sources:
            for hru in hrus if s is sources[0] else (1,):
                rows += [(station, hru, t, {v: 1.0 for v in s.variables}) for t in hours(0, 1)]
        out[s] = reduce_to_daily(forcing(spark, s, rows), s)
    return out


def test_admission_by_number_of_sources_and_units(spark):
    def admitted(sources, hrus=(1,)):
        dailies = _one_row_sources(spark, "00000001", sources, hrus)
        return align_daily(dailies, (1, 4)).count() > 0

    assert admitted(list(SOURCES))
    assert admitted([ERA5])
    assert not admitted([ERA5, DAYMET])
    assert not admitted([])
    assert not admitted([ERA5], hrus=(1, 2))


def test_target_keeps_first_stored_row_and_only_midnight(spark):
    midnight, noon = dt.datetime(2000, 1, 1), dt.datetime(2000, 1, 1, 12)
    rows = [("USA", "00000001", midnight, None, 0), ("USA", "00000001", midnight, 5.0, 1),
            ("USA", "00000001", noon, 7.0, 2), ("USA", "00000001", midnight + dt.timedelta(days=1), NAN, 3)]
    target = scan_target(spark.createDataFrame(
        rows, "country string, station_id string, time timestamp_ntz, q_obs double, row_pos long"))
    kept = {(r.time, r.q_obs) for r in dedupe_target(target).collect()}
    assert kept == {(midnight, None), (noon, 7.0), (midnight + dt.timedelta(days=1), None)}
    flow = {r.date: r.q_obs for r in daily_flow(target).collect()}
    assert flow == {dt.date(2000, 1, 1): None, dt.date(2000, 1, 2): None}


def test_exclusion_reason_any_case_counted_once(spark):
    rows = [("USA", "01234567", "dv", "No Discharge Values Available (stage only)"),
            ("CAN", "01234567", "iv", "no real-time record"),
            ("USA", "01234567", None, "  NO DISCHARGE VALUES AVAILABLE  "),
            ("USA", "07654321", "n/a", "Excluded to save storage")]
    ex = spark.createDataFrame(rows, "country string, station_id string, missing string, reason string")
    assert [r.station_id for r in unusable_stations(ex).collect()] == ["01234567"]


def test_ids_padded_never_cut_and_list_lines_stripped(spark):
    df = spark.createDataFrame([("1234567",), ("123456789",), ("12345678",), ("12345",)], "v string")
    assert [r[0] for r in df.select(pad_station_id("v")).collect()] == ["01234567", "123456789", "12345678",
                                                                        "00012345"]
    lines = spark.createDataFrame([("USA_01234567 \t\r",), ("\t01234567",), ("CAN_01AA002",)], "v string")
    assert [r[0] for r in lines.select(strip_list_line("v")).collect()] == ["01234567", "01234567", "01AA002"]


def test_years_decades_and_span(spark):
    flow = spark.createDataFrame([("USA", "00000001", dt.datetime(1951, 6, 1)),
                                  ("USA", "00000001", dt.datetime(1980, 6, 1, 12))],
                                 "country string, station_id string, time timestamp_ntz")
    c = cov.record_coverage(flow).first()
    assert (c.total_years, c.start_decade, c.end_decade) == (29.0, 1950, 1980)
    years = [r.year for r in cov.decades_spanned(cov.overall_span(cov.record_coverage(flow))).orderBy("i").collect()]
    assert years == [1951, 1961, 1971]


def test_rounding_is_half_away_from_zero(spark):
    # 0.05 years is 18.25 days: no whole-day span rounds on an exact half, so check both neighbours.
    flow = spark.createDataFrame([("USA", "a", dt.datetime(2000, 1, 1)), ("USA", "a", dt.datetime(2000, 1, 19)),
                                  ("USA", "b", dt.datetime(2000, 1, 1)), ("USA", "b", dt.datetime(2000, 1, 20))],
                                 "country string, station_id string, time timestamp_ntz")
    got = {r.station_id: r.total_years for r in cov.record_coverage(flow).collect()}
    assert got == {"a": round(18 / 365, 1), "b": 0.1}


def _coverage_with_lengths(spark, lengths):
    rows = [("USA", f"{i:08d}", dt.date(2000, 1, 1), dt.date(2001, 1, 1), float(x), 2000, 2000)
            for i, x in enumerate(lengths)]
    return spark.createDataFrame(rows, "country string, station_id string, start_date date, end_date date, "
                                       "total_years double, start_decade int, end_decade int")


def test_histogram_bins_close_the_last_bin_and_widen_constants(spark):
    h = cov.coverage_histogram(_coverage_with_lengths(spark, [0, 10, 20])).where("measure = 'length'")
    filled = {r.bin: r.n for r in h.collect() if r.n}
    assert filled == {1: 1, 11: 1, 20: 1} and h.count() == 20
    h = cov.coverage_histogram(_coverage_with_lengths(spark, [5, 5, 5])).where("measure = 'length'")
    rows = {r.bin: r for r in h.collect()}
    assert rows[11].n == 3 and rows[1].lower == 4.5 and rows[20].upper == 5.5


SQUARE_WITH_HOLE = [
    [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)],
    [(1.0, 1.0), (1.0, 2.0), (2.0, 2.0), (2.0, 1.0), (1.0, 1.0)],
]


def outlines_df(spark, items):
    rows = [(c, s, "EPSG:4326", [[{"x": x, "y": y} for x, y in ring] for ring in rings]) for c, s, rings in items]
    return spark.createDataFrame(rows, "country string, station_id string, crs string, "
                                       "rings array<array<struct<x:double,y:double>>>")


def test_centroid_of_square_with_hole(spark):
    r = outline_centroids(outlines_df(spark, [("USA", "00000001", SQUARE_WITH_HOLE)])).first()
    assert r.area == pytest.approx(15.0)
    assert r.centroid_x == pytest.approx(61 / 30) and r.centroid_y == pytest.approx(61 / 30)


def test_outline_edges_and_checks(spark):
    o = outlines_df(spark, [("USA", "00000001", SQUARE_WITH_HOLE), ("USA", "00000002", [[(0.0, 0.0)]])])
    assert outline_edges(o).count() == 8
    sites = spark.createDataFrame([("00000001",)], "station_id string")
    ex = spark.createDataFrame([("USA", "00000002", "dv", "No discharge values available")],
                               "country string, station_id string, missing string, reason string")
    checks = {r.station_id: r for r in outline_checks(o, sites, ex).collect()}
    a, b = checks["00000001"], checks["00000002"]
    assert (a.n_rings, a.n_vertices, a.all_closed, a.min_ring_size, a.n_holes, a.has_site, a.unusable) == \
        (2, 10, True, 5, 1, True, False)
    assert (b.n_rings, b.n_vertices, b.all_closed, b.n_holes, b.has_site, b.unusable) == (1, 1, True, 0, False, True)


def test_cohorts_join_by_key_not_position(spark):
    items = [("USA", f"0000000{i}", SQUARE_WITH_HOLE) for i in range(3)]
    cov_rows = spark.createDataFrame(
        [("USA", f"0000000{i}", 1950 + 10 * i, 2000) for i in range(3)],
        "country string, station_id string, start_decade int, end_decade int")
    forward = attach_cohort(outlines_df(spark, items), cov_rows).collect()
    backward = attach_cohort(outlines_df(spark, items[::-1]), cov_rows).collect()
    assert sorted(forward) == sorted(backward)
    assert {(r.station_id, r.start_decade) for r in forward} == {("00000000", 1950), ("00000001", 1960),
                                                                  ("00000002", 1970)}


def test_projection_origin_and_snyder_worked_example(spark):
    x, y = NORTH_AMERICA_EQUAL_AREA.project_point_py(-96.0, 40.0)
    assert abs(x) < 1e-6 and abs(y) < 1e-6
    # Snyder (1987), worked example for the ellipsoidal Albers: Clarke 1866, parallels 29.5 and 45.5,
    # origin 23N 96W; the point 35N 75W projects to (1,885,472.7 m, 1,535,925.0 m).
    clarke = AlbersEqualArea(a=6378206.4, inv_f=294.978698214, lat1=29.5, lat2=45.5, lat0=23.0, lon0=-96.0)
    x, y = clarke.project_point_py(-75.0, 35.0)
    assert x == pytest.approx(1885472.7, abs=1.0) and y == pytest.approx(1535925.0, abs=1.0)
    df = spark.createDataFrame([(-75.0, 35.0), (-96.0, 40.0)], "lon double, lat double")
    pts = df.select(clarke.project_point(F.col("lon"), F.col("lat")).alias("p")).collect()
    assert pts[0].p.x == pytest.approx(x, abs=1e-6) and pts[0].p.y == pytest.approx(y, abs=1e-6)


def test_country_counts_total_and_null_group(spark):
    sites = spark.createDataFrame([("1", "usa "), ("2", "USA"), ("3", None), ("4", "CAN")],
                                  "station_id string, country string")
    rows = [(r.country, r.is_total, r.n_sites) for r in country_counts(sites).collect()]
    assert rows[0] == (None, True, 4)
    assert set(rows[1:]) == {("USA", False, 2), (None, False, 1), ("CAN", False, 1)}


def test_nan_is_missing_for_every_bit_pattern(spark):
    import struct

    negative_nan = struct.unpack(">d", bytes.fromhex("fff8000000000000"))[0]
    assert math.isnan(negative_nan)
    df = forcing(spark, ERA5, [("00000001", 1, T0, {"t": negative_nan})])
    assert df.first().t is None


def test_repeats_tell_null_nan_and_values_apart(spark):
    from hydroframe.operators.cadence import forcing_repeats

    t1, t2, t3, t4 = hours(0, 1, 2, 3)
    rows = [(t1, NAN, 1.0), (t1, NAN, 1.0),      # identical, NaN equals NaN
            (t2, None, 1.0), (t2, NAN, 1.0),     # NULL is not NaN
            (t3, None, 1.0), (t3, 1.0, None),    # values swapped between columns
            (t4, 2.0, 3.0), (t4, 2.0, 3.0), (t4, 2.0, 3.0)]
    raw = spark.createDataFrame([("USA", "00000001", 1, t, a, b) for t, a, b in rows],
                                "country string, station_id string, hru long, time timestamp_ntz, "
                                "prcp float, tmean float")
    got = {r.time: (r.n_rows, r.identical) for r in forcing_repeats({EM_EARTH: raw}).collect()}
    assert got == {t1: (2, True), t2: (2, False), t3: (2, False), t4: (3, True)}


def test_obs_columns_are_chosen_by_case(spark):
    from hydroframe.sources.series import target_obs_columns

    raw = spark.sql("SELECT 'USA' country, '1' station_id, timestamp_ntz'2000-01-01' time, 1 q_obs, 2 OBSERVER")
    assert target_obs_columns(raw).columns == ["country", "station_id", "time", "q_obs"]


def test_longitudes_of_one_meridian_project_alike():
    from hydroframe.functions.geometry import NORTH_AMERICA_EQUAL_AREA as frame

    assert frame.project_point_py(179.9, 52.0) == pytest.approx(frame.project_point_py(-180.1, 52.0))


def test_runoff_ratio_keeps_basins_without_precipitation(spark):
    from hydroframe.plans.water_balance import runoff_ratio_of

    daily = spark.sql("SELECT 'USA' country, '1' station_id, 2D q_obs, 4D prcp_em_earth UNION ALL "
                      "SELECT 'USA', '2', 2D, CAST(NULL AS DOUBLE)")
    sites = spark.sql("SELECT '1' station_id, 86.4D drainage_area_km2 UNION ALL SELECT '2', 1D")
    rows = {r.station_id: (r.n_days, r.mean_runoff_mm_day, r.runoff_ratio) for r in runoff_ratio_of(daily, sites).collect()}
    assert rows == {"1": (1, 2.0, 0.5), "2": (0, None, None)}


def test_attribute_numbers_are_plain_decimals(spark):
    from hydroframe.plans.stations import copy_attributes_of

    row = copy_attributes_of(spark.sql("SELECT '007' id, 12345678.9D a, 0.0005D b, 12000000D c, 1.5D d")).first()
    assert tuple(row) == ("007", "12345678.9", "0.0005", "12000000.0", "1.5")
