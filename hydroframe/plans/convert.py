"""Incremental conversion of every listed basin into written daily tables.

A run decides one status per listed basin, builds the daily rows of the
basins to write in one distributed plan, commits them basin by basin folder
(dynamic partition overwrite) and appends the decisions to the status log.

Statuses: ``excluded`` (station unusable; committed output is retracted when
``retract`` is on), ``skipped`` (already committed by an earlier run, left
untouched), ``rejected`` (0, 2 or 3 sources with files, or a source with two
spatial units), ``written`` (built in this run). A rerun on the same input
finds every basin committed and writes nothing; a restart after a stop only
builds basins without committed output.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.operators.align import source_units
from hydroframe.operators.files import pending_basins as pending_of
from hydroframe.operators.files import present_sources
from hydroframe.operators.files import stale_outputs as stale_of
from hydroframe.operators.keys import restrict
from hydroframe.operators.stations import flag_unusable
from hydroframe.plans import sql_text
from hydroframe.plans.daily_table import build_daily_table_of
from hydroframe.plans.data import BasinData
from hydroframe.plans.stations import listed_basins
from hydroframe.session import fresh_dir, materialize, scratch_table, shared_dir
from hydroframe.sources import daily_tables as sink
from hydroframe.spec import KEY, SOURCES

STATUS_COLUMNS = ("country", "station_id", "status", "n_sources", "n_rows")


def basin_decisions(data: BasinData, outputs: DataFrame, rebuild_committed: bool = False,
                    basins: DataFrame | None = None) -> DataFrame:
    """Status of every listed basin before building (``written`` means: to build now).

    ``outputs`` are the basins with output and whether it is hidden or retracted (see
    ``sources.daily_tables.basins_with_output``). With ``rebuild_committed`` committed
    basins are built again (their folder is replaced as a whole) instead of being
    skipped; with ``basins`` only those are decided. Forcing tables are read only for
    basins that file counts and exclusions leave open, and not at all if there are none.
    """
    catalog = data.catalog()
    listed = restrict(listed_basins(catalog), basins)
    n = present_sources(catalog, data.classified())
    done = outputs.select(*KEY, (~F.col("hidden")).alias("committed"), "retracted", F.lit(True).alias("has_output"))
    known = (flag_unusable(listed.join(n, list(KEY), "left"), data.exclusions())
             .join(done, list(KEY), "left"))
    n_src = F.coalesce(F.col("n_sources"), F.lit(0))
    skip = F.lit(False) if rebuild_committed else F.coalesce(F.col("committed"), F.lit(False))
    status = (F.when(F.col("unusable"), "excluded")
              .when(skip, "skipped")
              .when(~n_src.isin(1, len(SOURCES)), "rejected"))
    known = materialize(known.select(*KEY, status.alias("status"), n_src.cast("int").alias("n_sources"),
                                     *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("has_output", "retracted")]),
                        "basins")
    undecided = known.where(F.col("status").isNull()).select(*KEY)
    if undecided.isEmpty():
        return known
    forcing = {s: restrict(df, undecided) for s, df in data.all_forcing().items()}
    multi = (source_units(forcing).groupBy(*KEY, "source").count()
             .where(F.col("count") >= 2).select(*KEY).distinct().withColumn("multi", F.lit(True)))
    built = F.when(F.col("multi"), "rejected").otherwise("written")
    return (known.join(multi, list(KEY), "left")
            .select(*KEY, F.coalesce("status", built).alias("status"), "n_sources", "has_output", "retracted"))


def apply_decisions(spark: SparkSession, data: BasinData, out_root: str, decisions: DataFrame,
                    run_id: str, retract: bool = True, batches: int = 1, fmt: str = "csv") -> DataFrame:
    """Build and commit the basins marked ``written``, log every decision, return this run's rows.

    ``batches`` > 1 commits the basins to build in that many separate write
    jobs (basins bucketed by key hash), so a stop loses at most one bucket.
    The log write replaces this run's log partition, so replaying a run (a
    streaming batch after a restart) does not duplicate its rows.

    Readers leave out a basin with output that is now excluded or rejected (if ``retract`` is
    on), and one whose new build has no rows, since the folder then still holds the earlier ones.
    A basin that was left out stays so until it is written again.
    """
    run_seq = time.time_ns() // 1000
    to_build = decisions.where(F.col("status") == "written").select(*KEY)
    if to_build.isEmpty():
        _log(spark, decisions.withColumn("n_written", F.lit(None).cast("long")), out_root, run_id, run_seq, retract)
    else:
        with scratch_table(build_daily_table_of(data, to_build), "daily") as daily:
            for b in range(batches):
                part = daily.where(F.pmod(F.xxhash64(*KEY), F.lit(batches)) == b) if batches > 1 else daily
                if not part.isEmpty():
                    sink.write_daily_tables(part, out_root, fmt)
            counts = daily.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_written"))
            _log(spark, decisions.join(counts, list(KEY), "left"), out_root, run_id, run_seq, retract)
    log = sink.read_status_log(spark, out_root)
    return log.where(F.col("run_id") == run_id).select(*STATUS_COLUMNS)


def _log(spark: SparkSession, decisions: DataFrame, out_root: str, run_id: str, run_seq: int, retract: bool) -> None:
    status, n = F.col("status"), F.coalesce(F.col("n_written"), F.lit(0)).cast("long")
    barred = status.isin("excluded", "rejected") & F.col("has_output") & F.lit(retract)
    retracted = F.when(status == "written", F.col("has_output") & (n == 0)).otherwise(F.col("retracted") | barred)
    sink.append_status(
        decisions.select(*KEY, "status", "n_sources", F.when(status == "written", n).alias("n_rows"),
                         retracted.alias("retracted"), F.lit(run_id).alias("run_id"), F.lit(run_seq).alias("run_seq")),
        out_root)


def convert_dataset_to(spark: SparkSession, data_dir: str, out_root: str, retract: bool = True,
                       batches: int = 1, fmt: str = "csv", strict: bool = False) -> DataFrame:
    """Run one incremental conversion of ``data_dir`` into ``out_root``; return this run's status rows.

    ``fmt`` chooses the daily tables' file format (``csv`` or ``parquet``);
    keep one format per output folder. With ``strict`` a basin whose forcing sources do not
    allow a build is an error that names every such basin, raised before anything is written.
    """
    shared_dir(spark)
    data = BasinData(spark, data_dir)
    # Decisions are one row per basin; a table of them is computed once and
    # cuts the lineage before the write and the log reuse them.
    with scratch_table(basin_decisions(data, sink.basins_with_output(spark, out_root)), "decisions") as decisions:
        if strict:
            rejected = decisions.where(F.col("status") == "rejected").orderBy(*KEY).collect()
            if rejected:
                names = ", ".join(f"{r.country}_{r.station_id} ({r.n_sources} sources)" for r in rejected)
                raise ValueError(f"basin(s) whose forcing sources do not allow a build: {names}")
        return apply_decisions(spark, data, out_root, decisions, uuid.uuid4().hex, retract, batches, fmt)


def convert_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """First conversion run into a new folder under the cluster's shared folder."""
    return convert_dataset_to(spark, data_dir, fresh_dir(spark, "converted"))


def scan_daily_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert into a new folder, then read the written daily tables back."""
    root = fresh_dir(spark, "converted")
    convert_dataset_to(spark, data_dir, root).count()
    return sink.read_daily_tables(spark, root)


def pending_basins(data: BasinData, written: DataFrame) -> DataFrame:
    """Listed basins still to convert given the basins already ``written``."""
    return pending_of(listed_basins(data.catalog()), data.exclusions(), written)


def stale_outputs(data: BasinData, written: DataFrame) -> DataFrame:
    """Written basins that are now unusable and must be retracted."""
    return stale_of(written, data.exclusions())


def pending_in(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Basins a restart into ``out_root`` would build: listed, usable, without committed output."""
    return pending_basins(BasinData(spark, data_dir), sink.committed_basins(spark, out_root))


def stale_in(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Basins with visible output in ``out_root`` that the next run would retract."""
    return stale_outputs(BasinData(spark, data_dir), sink.committed_basins(spark, out_root))


# Reference SQL (DuckDB, tables as views under their names): the first run on an empty output.
_UNITS = " UNION ALL ".join(f"SELECT '{s.name}' AS src, country, station_id, hru FROM {s.table}" for s in SOURCES)
CONVERT_DATASET_SQL = sql_text.with_ctes(
    sql_text.build_daily_ctes() + [
        sql_text.catalog_cte(), sql_text.classified_cte(),
        "listed AS (SELECT DISTINCT country, station_id FROM catalog WHERE country IN ('USA', 'CAN'))",
        "nsrc AS (SELECT country, station_id, count(DISTINCT source) AS n FROM classified "
        "GROUP BY country, station_id)",
        f"multi AS (SELECT DISTINCT country, station_id FROM ({_UNITS}) GROUP BY src, country, station_id "
        "HAVING count(DISTINCT hru) >= 2)",
        "nrows AS (SELECT country, station_id, count(*) AS n FROM daily GROUP BY country, station_id)",
        "st AS (SELECT l.country, l.station_id, CASE WHEN l.station_id IN (SELECT station_id FROM unusable) "
        "THEN 'excluded' WHEN coalesce(s.n, 0) NOT IN (1, 4) OR m.station_id IS NOT NULL THEN 'rejected' "
        "ELSE 'written' END AS status, CAST(coalesce(s.n, 0) AS INTEGER) AS n_sources FROM listed l "
        "LEFT JOIN nsrc s ON s.country = l.country AND s.station_id = l.station_id "
        "LEFT JOIN multi m ON m.country = l.country AND m.station_id = l.station_id)",
    ],
    "SELECT st.country, st.station_id, st.status, st.n_sources, CASE WHEN st.status = 'written' "
    "THEN coalesce(r.n, 0) END AS n_rows FROM st LEFT JOIN nrows r "
    "ON r.country = st.country AND r.station_id = st.station_id",
)
SCAN_DAILY_TABLES_SQL = sql_text.with_ctes(sql_text.build_daily_ctes(), "SELECT * FROM daily")
