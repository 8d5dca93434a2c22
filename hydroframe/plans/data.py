"""Typed access to a dataset folder of exported basin tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydroframe.sources.catalog import classify_source_files, file_catalog
from hydroframe.sources.series import scan_forcing, scan_target
from hydroframe.sources.tables import read_table
from hydroframe.spec import SOURCES, ForcingSource


class BasinData:
    """The tables of one dataset folder; every accessor is a lazy DataFrame.

    Tables: ``era5_hourly``, ``emearth_hourly``, ``rdrs_hourly``,
    ``daymet_daily`` (forcing), ``flow_obs`` (observed flow), ``gauge_sites``,
    ``station_exclusions``, ``forcing_files`` (file listing),
    ``basin_outlines``, ``basin_attributes``, ``runoff_daily``,
    ``failure_ranking`` and ``basin_lists``.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._tables: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """The table as stored; read once per dataset object, so plans reuse one relation."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    def forcing(self, source: ForcingSource) -> DataFrame:
        """A source's series: fixed schema, NaN as NULL, unconfigured columns dropped."""
        return scan_forcing(self.raw(source.table), source)

    def all_forcing(self) -> dict[ForcingSource, DataFrame]:
        return {s: self.forcing(s) for s in SOURCES}

    def all_raw_forcing(self) -> dict[ForcingSource, DataFrame]:
        return {s: self.raw(s.table) for s in SOURCES}

    def flow(self) -> DataFrame:
        """Observed flow as stored (NaN kept), all columns."""
        return self.raw("flow_obs")

    def target(self) -> DataFrame:
        """Observed flow scanned: key, time, q_obs (NaN as NULL), row_pos."""
        return scan_target(self.flow())

    def exclusions(self) -> DataFrame:
        return self.raw("station_exclusions")

    def sites(self) -> DataFrame:
        return self.raw("gauge_sites")

    def attributes(self) -> DataFrame:
        return self.raw("basin_attributes")

    def runoff(self) -> DataFrame:
        """Reviewed daily runoff as stored (NaN kept)."""
        return self.raw("runoff_daily")

    def outlines(self) -> DataFrame:
        return self.raw("basin_outlines")

    def ranking(self) -> DataFrame:
        return self.raw("failure_ranking")

    def id_lists(self) -> DataFrame:
        return self.raw("basin_lists")

    def files(self) -> DataFrame:
        return self.raw("forcing_files")

    def catalog(self) -> DataFrame:
        return file_catalog(self.files())

    def classified(self) -> DataFrame:
        return classify_source_files(self.catalog())
