"""Station and catalog jobs: who can be converted, and what files they have."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.functions.timecols import is_midnight
from hydroframe.operators import files as fileops
from hydroframe.operators import stations as st
from hydroframe.plans import sql_text
from hydroframe.plans.data import BasinData
from hydroframe.session import fresh_dir
from hydroframe.sources.catalog import catalog_basins
from hydroframe.sources.stations import pad_ranking_ids
from hydroframe.spec import COUNTRIES, SOURCES


def unusable_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids whose exclusion reason says no discharge values are available."""
    return st.unusable_stations(BasinData(spark, data_dir).exclusions())


def usable_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gauge sites of the configured countries without unusable stations."""
    data = BasinData(spark, data_dir)
    return st.usable_sites(data.sites(), data.exclusions())


def keep_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gauge sites on the allow list."""
    data = BasinData(spark, data_dir)
    return st.keep_listed(data.sites(), data.id_lists())


def pad_ranking_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking ids with their leading zeros restored."""
    return pad_ranking_ids(BasinData(spark, data_dir).ranking())


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites per country, largest first, with a total row."""
    return st.country_counts(BasinData(spark, data_dir).sites())


def stations_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted station ids per country among basins with files."""
    return st.stations_by_country(catalog_basins(BasinData(spark, data_dir).catalog()))


def files_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable forcing files per basin and source, zero-filled."""
    data = BasinData(spark, data_dir)
    return fileops.files_per_source(data.catalog(), data.classified())


def first_file_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """First forcing file by name of each basin and source."""
    return fileops.first_file_per_source(BasinData(spark, data_dir).classified())


def source_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each basin has all sources, exactly one, or an unusable number."""
    data = BasinData(spark, data_dir)
    return fileops.source_completeness(data.catalog(), data.classified())


# Quotes, spaces around values, and empty text beside NULL survive the round trip.
ATTRIBUTE_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def copy_attributes_of(sites: DataFrame) -> DataFrame:
    """The attribute table with every value as text, columns and rows unchanged.

    Identifiers keep their leading zeros; numbers take their shortest
    round-trip text, as plain decimals; NULL stays NULL.
    """
    kinds = dict(sites.dtypes)
    return sites.select(*[(plain_decimal(F.col(c)) if kinds[c] in ("float", "double") else F.col(c).cast("string"))
                          .alias(c) for c in sites.columns])


def plain_decimal(number: Column) -> Column:
    """Shortest round-trip text of a number without an exponent (below 1e20 and to 18 decimals)."""
    text = number.cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(digits, text)).otherwise(text)


def copy_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the station attributes as text into a new shared folder; return them as read back."""
    path = write_attributes(BasinData(spark, data_dir).sites(), fresh_dir(spark, "attributes"))
    return read_attributes(spark, path)


def write_attributes(sites: DataFrame, out_dir: str) -> str:
    """Write the attribute table as CSV with a header; every value written as text."""
    path = f"{out_dir.rstrip('/')}/station_attributes"
    copy_attributes_of(sites).write.mode("errorifexists").options(**ATTRIBUTE_CSV).csv(path)
    return path


def read_attributes(spark: SparkSession, path: str) -> DataFrame:
    """A written attribute table, every value as text."""
    return spark.read.options(**ATTRIBUTE_CSV, multiLine=True).csv(path)


def basin_screening_of(data: BasinData) -> DataFrame:
    """Per station id: why its basin can or cannot be converted.

    Stations come from the gauge sites, the forcing tables and the flow
    records, so stations with data but no site row are reported too. All
    inputs are reduced per station id first (partial aggregates), then
    stacked and collapsed once.
    """
    parts = []
    for s in SOURCES:
        per_unit = data.forcing(s).groupBy("station_id", "hru").agg(F.min(F.upper("country")).alias("c"))
        per_station = per_unit.groupBy("station_id").agg(
            F.min("c").alias("data_country"), (F.count(F.lit(1)) >= 2).alias("multi_unit"))
        parts.append(per_station.select("station_id", "data_country", F.lit(1).alias("n_sources"),
                                        "multi_unit", F.lit(None).cast("boolean").alias("has_target")))
    flow = data.target().groupBy("station_id").agg(
        F.min(F.upper("country")).alias("data_country"), F.bool_or(is_midnight("time")).alias("has_target"))
    parts.append(flow.select("station_id", "data_country", F.lit(0).alias("n_sources"),
                             F.lit(None).cast("boolean").alias("multi_unit"), "has_target"))
    sites = data.sites().groupBy("station_id").agg(F.min(F.upper("country")).alias("site_country"))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                     parts + [sites.withColumn("n_sources", F.lit(0))])
    per_station = stacked.groupBy("station_id").agg(
        F.min("site_country").alias("site_country"),
        F.min("data_country").alias("data_country"),
        F.sum("n_sources").cast("int").alias("n_sources"),
        F.coalesce(F.bool_or("multi_unit"), F.lit(False)).alias("multi_unit"),
        F.coalesce(F.bool_or("has_target"), F.lit(False)).alias("has_target"),
    )
    flagged = st.flag_unusable(per_station, data.exclusions())
    usable = (~F.col("unusable") & F.col("n_sources").isin(1, len(SOURCES))
              & ~F.col("multi_unit") & F.col("has_target"))
    return flagged.select(
        "station_id",
        F.coalesce("site_country", "data_country").alias("country"),
        "unusable", "n_sources", "multi_unit", "has_target",
        usable.alias("usable"),
    )


def basin_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report per station before any conversion runs."""
    return basin_screening_of(BasinData(spark, data_dir))


def listed_basins(catalog: DataFrame) -> DataFrame:
    """Basins of the configured countries that have a folder in the catalog."""
    return catalog_basins(catalog, COUNTRIES)


# Reference SQL (DuckDB, tables as views under their names).
_BASINS = "basins AS (SELECT DISTINCT country, station_id FROM catalog)"
UNUSABLE_STATIONS_SQL = sql_text.with_ctes([sql_text.unusable_cte()], "SELECT * FROM unusable")
USABLE_SITES_SQL = sql_text.with_ctes(
    [sql_text.unusable_cte()],
    "SELECT station_id, upper(trim(country)) AS country, station_name, latitude, longitude FROM gauge_sites "
    "WHERE upper(trim(country)) IN ('USA', 'CAN') AND station_id NOT IN (SELECT station_id FROM unusable)",
)
KEEP_LISTED_SQL = (
    "SELECT station_id, country, station_name FROM gauge_sites WHERE station_id IN ("
    "SELECT regexp_replace(regexp_replace(value, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '^[^_]*_', '') "
    "FROM basin_lists WHERE list_name = 'allow')"
)
PAD_RANKING_IDS_SQL = ("SELECT basin, CASE WHEN length(basin) < 8 THEN lpad(basin, 8, '0') ELSE basin END "
                       "AS station_id, count FROM failure_ranking")
COUNTRY_COUNTS_SQL = (
    "SELECT * FROM (SELECT upper(trim(country)) AS country, false AS is_total, count(*) AS n_sites "
    "FROM gauge_sites GROUP BY upper(trim(country)) UNION ALL SELECT NULL, true, count(*) FROM gauge_sites) "
    "ORDER BY n_sites DESC, country ASC NULLS FIRST, is_total"
)
STATIONS_BY_COUNTRY_SQL = sql_text.with_ctes(
    [sql_text.catalog_cte()],
    "SELECT country, list_sort(list(DISTINCT station_id)) AS station_ids, "
    "CAST(count(DISTINCT station_id) AS INTEGER) AS n_stations FROM catalog GROUP BY country",
)
FILES_PER_SOURCE_SQL = sql_text.with_ctes(
    [sql_text.catalog_cte(), sql_text.classified_cte(), _BASINS],
    "SELECT b.country, b.station_id, s.source, coalesce(c.n, 0) AS n_files FROM basins b "
    f"CROSS JOIN (SELECT unnest({[s.name for s in SOURCES]}) AS source) s "
    "LEFT JOIN (SELECT country, station_id, source, count(*) AS n FROM classified "
    "GROUP BY country, station_id, source) c ON c.country = b.country AND c.station_id = b.station_id "
    "AND c.source = s.source",
)
FIRST_FILE_PER_SOURCE_SQL = sql_text.with_ctes(
    [sql_text.catalog_cte(), sql_text.classified_cte()],
    "SELECT country, station_id, source, min(file_name) AS file_name, arg_min(path, file_name) AS path "
    "FROM classified GROUP BY country, station_id, source",
)
SOURCE_COMPLETENESS_SQL = sql_text.with_ctes(
    [sql_text.catalog_cte(), sql_text.classified_cte(), _BASINS],
    "SELECT country, station_id, CAST(coalesce(n, 0) AS INTEGER) AS n_sources, "
    "CASE WHEN n = 4 THEN 'all' WHEN n = 1 THEN 'single' ELSE 'rejected' END AS status FROM basins "
    "LEFT JOIN (SELECT country, station_id, count(DISTINCT source) AS n FROM classified "
    "GROUP BY country, station_id) USING (country, station_id)",
)
COPY_ATTRIBUTES_SQL = (
    "SELECT " + ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in (
        "station_id", "country", "station_name", "latitude", "longitude", "drainage_area_km2", "elevation_m",
        "region", "notes")) + " FROM gauge_sites"
)
_UNITS = " UNION ALL ".join(f"SELECT '{s.name}' AS src, station_id, upper(country) AS c, hru FROM {s.table}"
                            for s in SOURCES)
BASIN_SCREENING_SQL = sql_text.with_ctes(
    [sql_text.unusable_cte(),
     f"fs AS (SELECT station_id, count(*) AS n_sources, bool_or(nh >= 2) AS multi, min(c) AS dc FROM ("
     f"SELECT src, station_id, count(DISTINCT hru) AS nh, min(c) AS c FROM ({_UNITS}) GROUP BY src, station_id) "
     "GROUP BY station_id)",
     "fl AS (SELECT station_id, bool_or(time = date_trunc('day', time)) AS has_target, min(upper(country)) AS dc "
     "FROM flow_obs GROUP BY station_id)",
     "si AS (SELECT station_id, min(upper(country)) AS sc FROM gauge_sites GROUP BY station_id)",
     "ids AS (SELECT station_id FROM si UNION SELECT station_id FROM fs UNION SELECT station_id FROM fl)",
     "r AS (SELECT ids.station_id, coalesce(si.sc, CASE WHEN fs.dc IS NULL THEN fl.dc WHEN fl.dc IS NULL "
     "THEN fs.dc ELSE least(fs.dc, fl.dc) END) AS country, ids.station_id IN (SELECT station_id FROM unusable) "
     "AS unusable, CAST(coalesce(fs.n_sources, 0) AS INTEGER) AS n_sources, coalesce(fs.multi, false) AS multi_unit, "
     "coalesce(fl.has_target, false) AS has_target FROM ids LEFT JOIN si USING (station_id) "
     "LEFT JOIN fs USING (station_id) LEFT JOIN fl USING (station_id))"],
    "SELECT *, (NOT unusable AND n_sources IN (1, 4) AND NOT multi_unit AND has_target) AS usable FROM r",
)
