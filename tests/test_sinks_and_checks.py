"""Written outputs read back exactly; input checks fail loudly; approximate quartiles meet their bound."""

from __future__ import annotations

import glob
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hydroframe.operators import coverage as cov
from hydroframe.plans import coverage as coverage_jobs
from hydroframe.plans.data import BasinData
from hydroframe.plans.stations import copy_attributes, write_attributes
from hydroframe.sources.series import scan_forcing
from hydroframe.spec import ERA5
from tests.conftest import data_dir


def _csv_folder(path: str) -> pd.DataFrame:
    parts = sorted(glob.glob(os.path.join(path, "part-*.csv")))
    return pd.concat([pd.read_csv(p, dtype=str, keep_default_na=False) for p in parts], ignore_index=True)


def test_coverage_written_sorted_with_row_count_in_name(spark, scratch):
    d = data_dir("sf0.01")
    paths = coverage_jobs.write_coverage_report(spark, d, scratch)
    expected = coverage_jobs.coverage_report(spark, d).collect()
    assert os.path.basename(paths["coverage"]) == f"coverage_{len(expected)}_dates_stats"
    table = _csv_folder(paths["coverage"])
    assert list(table.columns) == list(cov.COVERAGE_COLUMNS)
    assert list(zip(table.country, table.station_id)) == [(r.country, r.station_id) for r in expected]
    hist = _csv_folder(paths["histograms"])
    n_countries = len({r.country for r in expected})
    assert len(hist) == n_countries * 3 * cov.HISTOGRAM_BINS


def test_attributes_written_as_text(spark, scratch):
    d = data_dir("odd")
    data = BasinData(spark, d)
    path = write_attributes(data.sites(), scratch)
    back = spark.read.option("header", True).schema(copy_attributes(spark, d).schema).csv(path)
    assert back.exceptAll(copy_attributes(spark, d)).count() == 0
    assert copy_attributes(spark, d).exceptAll(back).count() == 0
    assert back.where(F.col("station_id").startswith("0")).count() > 0


def test_scan_rejects_missing_columns(spark):
    raw = BasinData(spark, data_dir("sf0.001")).raw(ERA5.table).drop("sp")
    with pytest.raises(ValueError, match="sp"):
        scan_forcing(raw, ERA5)


def test_quartiles_within_rank_bound(spark):
    coverage = cov.record_coverage(BasinData(spark, data_dir("sf0.1")).flow())
    rows = coverage.select("country", "total_years", F.year("start_date").alias("y")).toPandas()
    for r in cov.coverage_quantiles_approx(coverage).collect():
        group = rows[rows.country == r.country]
        n = len(group)
        for values, got in ((group.total_years, r.length_q), (group.y, r.start_year_q)):
            below = int((values < got).sum())
            at_most = int((values <= got).sum())
            target = r.q * n
            assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n + 1
