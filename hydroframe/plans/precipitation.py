"""Agreement of daily precipitation between forcing sources.

Two sources of the same basin should rise and fall together. If they agree
better with a day's shift than on the same day, one of them is dated wrongly;
if they don't agree at all, one holds wrong values.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroframe.operators.daily import reduce_to_daily
from hydroframe.plans import sql_text
from hydroframe.plans.data import BasinData
from hydroframe.spec import DAYMET, EM_EARTH, ERA5, RDRS, SERIES_KEY

# The precipitation variable of each source, in the order in which pairs are named.
PRECIPITATION = {ERA5: "mtpr", EM_EARTH: "prcp", RDRS: "rdrs_a_pr0_sfc", DAYMET: "prcp"}
# Offset in days of the second source's value.
SHIFTS = {"before": -1, "same": 0, "after": 1}


def _correlation(a: Column, b: Column) -> Column:
    """Pearson correlation over rows with both values; NULL unless both of them vary."""
    both = a.isNotNull() & b.isNotNull()
    x, y = F.when(both, a), F.when(both, b)
    # not corr(), which fails on constant values under ANSI rules
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when((F.min(x) < F.max(x)) & (F.min(y) < F.max(y)), r)


def source_agreement(daily: DataFrame, sources: list[str]) -> DataFrame:
    """Correlations of each pair of sources per spatial unit, on the same day and a day apart.

    ``daily`` has one row ``(country, station_id, hru, date, source, value)`` per day of a source.
    """
    value = [F.max(F.when(F.col("source") == s, F.col("value"))).alias(f"v{i}") for i, s in enumerate(sources)]
    days = daily.groupBy(*SERIES_KEY, "date").agg(F.collect_set("source").alias("present"), *value)
    series = Window.partitionBy(*SERIES_KEY).orderBy("date")
    values = F.struct("date", *(f"v{i}" for i in range(len(sources))))
    days = days.withColumn("same", values).withColumns(
        {"before": F.lag("same").over(series), "after": F.lead("same").over(series)}
    )

    def of_b(i: int, name: str) -> Column:
        # the neighbouring row counts only if it is the neighbouring day
        return F.when(F.col(f"{name}.date") == F.date_add("date", SHIFTS[name]), F.col(f"{name}.v{i}")).alias(name)

    pairs = F.array(*(
        F.struct(
            F.lit(sources[i]).alias("source_a"), F.lit(sources[j]).alias("source_b"),
            F.array_contains("present", sources[i]).alias("has_a"), F.array_contains("present", sources[j]).alias("has_b"),
            F.col(f"v{i}").alias("a"), *(of_b(j, name) for name in SHIFTS),
        )
        for i, j in combinations(range(len(sources)), 2)
    ))
    found = days.select(*SERIES_KEY, F.inline(pairs)).groupBy(*SERIES_KEY, "source_a", "source_b").agg(
        F.bool_or("has_a").alias("has_a"),
        F.bool_or("has_b").alias("has_b"),
        F.count_if(F.col("a").isNotNull() & F.col("same").isNotNull()).alias("n_days"),
        *(_correlation(F.col("a"), F.col(name)).alias(f"r_{name}") for name in SHIFTS),
    )
    return found.where("has_a AND has_b").drop("has_a", "has_b")


def precipitation_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How daily precipitation agrees between the sources of each basin and unit."""
    data = BasinData(spark, data_dir)
    daily = None
    for source, variable in PRECIPITATION.items():
        narrow = replace(source, variables=(variable,), extremes=())
        one = reduce_to_daily(data.forcing(narrow), narrow).select(
            *SERIES_KEY, "date", F.lit(source.name).alias("source"), F.col(source.daily_name(variable)).alias("value")
        )
        daily = one if daily is None else daily.union(one)
    return source_agreement(daily, [s.name for s in PRECIPITATION])


# Reference SQL (DuckDB, tables as views under their names).
def _pair_sql(a, b) -> str:
    def side(s):
        return f"(SELECT country, station_id, hru, date, {s.daily_name(PRECIPITATION[s])} AS v FROM {sql_text.SHORT_NAMES[s.name]})"

    def r(name):
        x, y = f"a.v) FILTER ({name}.v IS NOT NULL", f"{name}.v) FILTER (a.v IS NOT NULL"
        return f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr(a.v, {name}.v) END AS r_{name}"

    joins = " ".join(
        f"LEFT JOIN {side(b)} {name} ON {name}.country = a.country AND {name}.station_id = a.station_id "
        f"AND {name}.hru = a.hru AND {name}.date = a.date + ({shift})" for name, shift in SHIFTS.items())
    return (f"SELECT a.country, a.station_id, a.hru, '{a.name}' AS source_a, '{b.name}' AS source_b, "
            f"count(a.v) FILTER (same.v IS NOT NULL) AS n_days, {', '.join(map(r, SHIFTS))} FROM {side(a)} a {joins} "
            f"WHERE (a.country, a.station_id, a.hru) IN (SELECT (country, station_id, hru) FROM {side(b)}) "
            "GROUP BY a.country, a.station_id, a.hru")


PRECIPITATION_AGREEMENT_SQL = sql_text.with_ctes(
    [cte for s in PRECIPITATION for cte in sql_text.daily_ctes(s)],
    " UNION ALL ".join(_pair_sql(a, b) for a, b in combinations(PRECIPITATION, 2)),
)
