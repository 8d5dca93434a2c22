"""Plan shape: work stays in the JVM, series data never funnels into one partition, scans are pruned."""

from __future__ import annotations

import pytest

from hydroframe.plans import coverage, daily_table, maps, series_checks, stations
from tests.conftest import data_dir

SERIES_JOBS = {
    "build_daily_table": daily_table.build_daily_table,
    "align_sources": daily_table.align_sources,
    "reduce_to_daily_era5": daily_table.reduce_to_daily_era5,
    "infer_cadence": series_checks.infer_cadence,
    "forcing_gaps": series_checks.forcing_gaps,
    "forcing_repeats": series_checks.forcing_repeats,
    "record_coverage": coverage.record_coverage,
    "basin_screening": stations.basin_screening,
    "outline_centroids": maps.outline_centroids,
    "flagged_basin_points": maps.flagged_basin_points,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(SERIES_JOBS))
def test_no_python_and_no_single_partition(spark, name):
    plan = _plan(SERIES_JOBS[name](spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, f"{name} evaluates Python ({node})"
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only a global aggregate's partial results (one row per partition) may be gathered.
            below = lines[i + 1] if i + 1 < len(lines) else ""
            assert "partial_" in below, f"{name} moves rows into a single partition:\n{line}\n{below}"


def test_scans_read_only_needed_columns(spark):
    plan = _plan(daily_table.reduce_to_daily_era5(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        assert "latitude" not in line and "hruId" not in line, line


def test_coverage_scan_reads_key_and_time_only(spark):
    plan = _plan(coverage.record_coverage(spark, data_dir("sf0.001")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "q_obs" not in scan and "row_pos" not in scan, scan
