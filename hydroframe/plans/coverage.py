"""Record-coverage jobs over the observed flow and over the daily tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.operators import coverage as cov
from hydroframe.plans.daily_table import build_daily_table_of
from hydroframe.plans import sql_text
from hydroframe.plans.data import BasinData
from hydroframe.session import fresh_dir, materialize, shared_dir

COVERAGE_SCHEMA = ("country string, station_id string, start_date date, end_date date, total_years double, "
                   "start_decade int, end_decade int")


def flow_coverage(data: BasinData) -> DataFrame:
    return cov.record_coverage(data.flow())


def record_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last day, length in years and decades of each basin's flow record."""
    return flow_coverage(BasinData(spark, data_dir))


def coverage_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country 20-bin histograms of record start, end and length."""
    return cov.coverage_histogram(flow_coverage(BasinData(spark, data_dir)))


def overall_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest record start and latest record end."""
    return cov.overall_span(flow_coverage(BasinData(spark, data_dir)))


def distinct_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct start and end decades of the records."""
    return cov.distinct_decades(flow_coverage(BasinData(spark, data_dir)))


def decades_spanned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years in steps of ten across the overall span, for axis labels."""
    return cov.decades_spanned(cov.overall_span(flow_coverage(BasinData(spark, data_dir))))


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basins per (start decade, end decade) pair."""
    return cov.cohort_counts(flow_coverage(BasinData(spark, data_dir)))


def cohort_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered and labelled decade cohorts for a legend."""
    return cov.cohort_index(cov.cohort_counts(flow_coverage(BasinData(spark, data_dir))))


def decade_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every start decade with every end decade, row-major indexed."""
    return cov.decade_grid(cov.distinct_decades(flow_coverage(BasinData(spark, data_dir))))


def sort_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage in publication order (country, then station)."""
    coverage = materialize(flow_coverage(BasinData(spark, data_dir)), "coverage")
    path = write_coverage(coverage, fresh_dir(spark, "sorted-coverage"))
    return cov.sort_coverage(read_coverage(spark, path))


def coverage_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles per country of record length and start year."""
    return cov.coverage_quantiles_approx(flow_coverage(BasinData(spark, data_dir)))


def daily_table_coverage(daily: DataFrame) -> DataFrame:
    """Coverage of a daily table, sorted by country and station."""
    return cov.sort_coverage(cov.coverage_from_dates(daily))


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the coverage report into a new shared folder; return its rows in publication order."""
    paths = write_coverage_report(spark, data_dir, fresh_dir(spark, "coverage-report"))
    return cov.sort_coverage(read_coverage(spark, paths["coverage"]).drop("n_in_name"))


def coverage_report_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written coverage table as read back, with the row count its folder's name holds."""
    paths = write_coverage_report(spark, data_dir, fresh_dir(spark, "coverage-report"))
    return read_coverage(spark, paths["coverage"])


def read_coverage(spark: SparkSession, path: str) -> DataFrame:
    """A written coverage table; ``n_in_name`` is the row count from its folder's name."""
    n_in_name = int(path.rsplit("/coverage_", 1)[1].split("_")[0])
    rows = spark.read.schema(COVERAGE_SCHEMA).option("header", True).csv(path)
    return rows.withColumn("n_in_name", F.lit(n_in_name).cast("long"))


def write_coverage(coverage: DataFrame, out_dir: str) -> str:
    """Write a coverage table as one sorted CSV table whose folder name holds its row count.

    The sort is a range partitioning, so part files are in key order and no
    single task has to hold the table. Returns the folder written,
    ``<out_dir>/coverage_<n>_dates_stats``.
    """
    n = coverage.count()
    path = f"{out_dir.rstrip('/')}/coverage_{n}_dates_stats"
    cov.sort_coverage(coverage).write.mode("errorifexists").option("header", True).csv(path)
    return path


def write_coverage_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Coverage report of the daily tables: the coverage table and its country histograms, written.

    The coverage is materialised in the cluster's shared folder so the daily
    tables are built once for both outputs.
    """
    shared_dir(spark)
    coverage = materialize(daily_table_coverage(build_daily_table_of(BasinData(spark, data_dir))), "coverage")
    table = write_coverage(coverage, out_dir)
    hist_path = f"{out_dir.rstrip('/')}/coverage_histograms"
    (cov.coverage_histogram(coverage).orderBy("country", "measure", "bin")
     .write.mode("errorifexists").option("header", True).csv(hist_path))
    return {"coverage": table, "histograms": hist_path}


# Reference SQL (DuckDB, tables as views under their names).
_FLOW_COVERAGE = sql_text.coverage_cte("flow_obs", "CAST(time AS DATE)")
_SPAN = "span AS (SELECT min(start_date) AS min_start, max(end_date) AS max_end FROM coverage)"
_DECADES = ("decades AS (SELECT kind, decade, CAST(row_number() OVER (PARTITION BY kind ORDER BY decade) - 1 "
            "AS INTEGER) AS rank FROM (SELECT DISTINCT 'start' AS kind, start_decade AS decade FROM coverage "
            "UNION SELECT DISTINCT 'end', end_decade FROM coverage))")
_COUNTS = ("counts AS (SELECT start_decade, end_decade, count(*) AS n_basins FROM coverage "
           "GROUP BY start_decade, end_decade)")

RECORD_COVERAGE_SQL = sql_text.with_ctes([_FLOW_COVERAGE], "SELECT * FROM coverage")
SORT_COVERAGE_SQL = sql_text.with_ctes([_FLOW_COVERAGE], "SELECT * FROM coverage ORDER BY country, station_id")
OVERALL_SPAN_SQL = sql_text.with_ctes([_FLOW_COVERAGE, _SPAN], "SELECT * FROM span")
DECADES_SPANNED_SQL = sql_text.with_ctes(
    [_FLOW_COVERAGE, _SPAN],
    "SELECT CAST(i AS INTEGER) AS i, CAST(y0 + 10 * i AS INTEGER) AS year FROM ("
    "SELECT unnest(range(0, CAST(floor((year(max_end) - year(min_start)) / 10) AS BIGINT) + 1)) AS i, "
    "year(min_start) AS y0 FROM span WHERE min_start IS NOT NULL)",
)
DISTINCT_DECADES_SQL = sql_text.with_ctes([_FLOW_COVERAGE, _DECADES], "SELECT * FROM decades")
COHORT_COUNTS_SQL = sql_text.with_ctes([_FLOW_COVERAGE, _COUNTS], "SELECT * FROM counts")
COHORT_INDEX_SQL = sql_text.with_ctes(
    [_FLOW_COVERAGE, _COUNTS],
    "SELECT start_decade, end_decade, n_basins, CAST(row_number() OVER (ORDER BY start_decade, end_decade) - 1 "
    "AS INTEGER) AS cohort_index, printf('%d-%d (%d)', start_decade, end_decade, n_basins) AS label FROM counts",
)
DECADE_GRID_SQL = sql_text.with_ctes(
    [_FLOW_COVERAGE, _DECADES],
    "SELECT s.decade AS start_decade, e.decade AS end_decade, "
    "CAST(s.rank * (SELECT count(*) FROM decades WHERE kind = 'end') + e.rank AS INTEGER) AS grid_index "
    "FROM decades s, decades e WHERE s.kind = 'start' AND e.kind = 'end'",
)
COVERAGE_HISTOGRAM_SQL = sql_text.with_ctes(
    [_FLOW_COVERAGE,
     "m AS (SELECT country, 'start' AS measure, CAST(date_diff('day', DATE '1970-01-01', start_date) AS DOUBLE) "
     "AS value FROM coverage UNION ALL SELECT country, 'end', CAST(date_diff('day', DATE '1970-01-01', end_date) "
     "AS DOUBLE) FROM coverage UNION ALL SELECT country, 'length', total_years FROM coverage)",
     "b AS (SELECT country, measure, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, "
     "CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM (SELECT country, measure, min(value) AS lo, "
     "max(value) AS hi FROM m GROUP BY country, measure))",
     "bins AS (SELECT country, measure, hi, CAST(i AS INTEGER) AS bin, lo + (i - 1) * ((hi - lo) / 20) AS lower, "
     "lo + i * ((hi - lo) / 20) AS upper FROM (SELECT *, unnest(range(1, 21)) AS i FROM b))"],
    "SELECT bins.country, bins.measure, bin, lower, upper, count(m.value) AS n FROM bins LEFT JOIN m "
    "ON m.country = bins.country AND m.measure = bins.measure AND m.value >= lower "
    "AND (m.value < upper OR (bin = 20 AND m.value <= hi)) GROUP BY bins.country, bins.measure, bin, lower, upper",
)
COVERAGE_REPORT_SQL = sql_text.with_ctes(
    sql_text.build_daily_ctes() + [sql_text.coverage_cte("daily", "date")],
    "SELECT * FROM coverage ORDER BY country, station_id",
)
