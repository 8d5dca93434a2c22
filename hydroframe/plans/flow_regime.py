"""How the flow of a basin behaves: baseflow, signatures, shifts of its level, and basins with a similar year.

All jobs start from flow days: midnight observations, the first stored of each, with a value that is not negative. A
basin has at most one row for each day of its record, so one task can hold all flow days of a basin.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroframe.plans.data import BasinData
from hydroframe.plans.model_runs import observed_days
from hydroframe.session import materialize
from hydroframe.spec import KEY

# The digital filter of Lyne and Hollick with its usual constant.
FILTER = 0.925
HIGH_FLOW = 9
LOW_FLOW = 0.2
YEAR_DAYS = 365
CUT_PENALTY = 20
WEEKS = 52
WARP_WEEKS = 4
SIMILAR = 5
BLOCK_ROWS = 2048
QUERY_ROWS = 64


def flow_days(target: DataFrame) -> DataFrame:
    """``(country, station_id, date, q_obs)`` of all days with flow 0 or more."""
    return observed_days(target).where("q_obs >= 0")


def slow_part(flow: np.ndarray) -> np.ndarray:
    """One pass of the filter: the flow without its quick part, which starts at 0 and stays between 0 and the flow."""
    slow, quick, before = flow.tolist(), 0.0, float(flow[0])
    for i, value in enumerate(slow):
        if i:
            quick = min(max(FILTER * quick + (1 + FILTER) / 2 * (value - before), 0.0), value)
            before = value
            slow[i] = value - quick
    return np.array(slow)


def baseflow_of(dates: np.ndarray, flow: np.ndarray) -> np.ndarray:
    """Baseflow of flow days in date order. Each unbroken run of days is filtered forwards, backwards and forwards again."""
    breaks = np.flatnonzero(np.diff(dates.astype("datetime64[D]").astype(np.int64)) != 1) + 1
    runs = [slow_part(slow_part(slow_part(run)[::-1])[::-1]) for run in np.split(flow, breaks) if len(run)]
    return np.concatenate(runs)


def separate_baseflow(days: DataFrame) -> DataFrame:
    """``days`` with ``baseflow`` and ``quickflow``, which add up to the flow."""

    def separate(basin: pd.DataFrame) -> pd.DataFrame:
        basin = basin.sort_values("date")
        slow = baseflow_of(pd.to_datetime(basin["date"]).to_numpy(), basin["q_obs"].to_numpy())
        return basin.assign(baseflow=slow, quickflow=basin["q_obs"] - slow)

    schema = "country string, station_id string, date date, q_obs double, baseflow double, quickflow double"
    return days.select(*KEY, "date", "q_obs").groupBy(*KEY).applyInPandas(separate, schema)


def flow_signatures_of(days: DataFrame) -> DataFrame:
    """Hydrological signatures per basin, from flow days with their baseflow.

    Apart from the mean and the 5% and 95% quantiles they do not depend on the unit of the flow.
    """
    quantiles = F.percentile("q_obs", F.array(*map(F.lit, (0.05, 0.33, 0.5, 0.66, 0.95)))).alias("q")
    sums = days.groupBy(*KEY).agg(
        F.count("*").alias("n_days"), F.avg("q_obs").alias("q_mean"), quantiles,
        F.avg((F.col("q_obs") == 0).cast("double")).alias("zero_share"), F.try_divide(F.sum("baseflow"), F.sum("q_obs")).alias("baseflow_index"))
    levels = sums.select(*KEY, (HIGH_FLOW * F.col("q")[2]).alias("high"), (LOW_FLOW * F.col("q_mean")).alias("low"))
    marked = days.select(*KEY, "date", "q_obs").join(levels, list(KEY))
    low = marked.where("q_obs < low").groupBy(*KEY).agg(F.count("*").alias("n_low"))
    before = F.lag("date").over(Window.partitionBy(*KEY).orderBy("date"))
    high = marked.where("q_obs > high").withColumn("starts", F.coalesce(F.datediff("date", before) > 1, F.lit(True)))
    high = high.groupBy(*KEY).agg(F.count("*").alias("n_high"), F.count_if("starts").alias("runs"))
    q = [F.col("q")[i] for i in range(5)]
    per_year = YEAR_DAYS / F.col("n_days")
    return sums.join(low, list(KEY), "left").join(high, list(KEY), "left").select(
        *KEY, "n_days", "q_mean", q[0].alias("q05"), q[4].alias("q95"),
        F.when(q[1] > 0, (F.log(q[3]) - F.log(q[1])) / 0.33).alias("fdc_slope"),
        (F.coalesce("n_high", F.lit(0)) * per_year).alias("high_days"), (F.coalesce("n_low", F.lit(0)) * per_year).alias("low_days"),
        (F.col("n_high") / F.col("runs")).alias("high_length"), "zero_share", "baseflow_index")


def level_periods(x: np.ndarray, least: int = YEAR_DAYS, penalty: float = CUT_PENALTY) -> list[int]:
    """Starts of the periods into which ``x`` is best cut, each of at least ``least`` values unless it is the only one.

    The best division has the smallest sum of squared deviations from the means of the periods plus ``penalty * variance * ln(n)``
    for each cut. It is built up from the best divisions of all beginnings of ``x``. Ties go to fewer, then to earlier cuts.
    """
    n = len(x)
    if n < 2 * least or x.min() == x.max():
        return [0]
    x = x - x.mean()
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    price, slack = penalty * squares[-1] / n * np.log(n), 1e-12 * squares[-1]
    best: list[tuple[int, ...]] = [(0,)] * (n + 1)
    cost = np.full(n + 1, np.inf)
    for end in range(least, n + 1):
        starts = np.concatenate([[0], np.arange(least, end - least + 1)])
        total = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total[1:] += cost[starts[1:]] + price
        cost[end] = total.min()
        tied = starts[total <= cost[end] + slack]
        best[end] = min(((*best[s], int(s)) if s else (0,) for s in tied), key=lambda cuts: (len(cuts), cuts))
    return list(best[n])


def level_shifts(days: DataFrame) -> DataFrame:
    """The periods between lasting changes of each basin's flow level, from days with flow above 0."""

    def cut(basin: pd.DataFrame) -> pd.DataFrame:
        basin = basin.sort_values("date")
        x = np.log(basin["q_obs"].to_numpy())
        starts = level_periods(x)
        ends = [*starts[1:], len(x)]
        level = np.exp([x[a:b].mean() for a, b in zip(starts, ends)])
        dates = basin["date"].to_numpy()
        return pd.DataFrame({
            "country": basin["country"].iloc[0], "station_id": basin["station_id"].iloc[0],
            "start_date": dates[starts], "end_date": dates[np.array(ends) - 1], "n_days": np.diff([*starts, len(x)]),
            "level": level, "ratio": [None, *(level[1:] / level[:-1])]})

    schema = "country string, station_id string, start_date date, end_date date, n_days long, level double, ratio double"
    return days.where("q_obs > 0").select(*KEY, "date", "q_obs").groupBy(*KEY).applyInPandas(cut, schema)


def yearly_patterns(days: DataFrame) -> DataFrame:
    """``(country, station_id, pattern)``: mean flow of the 52 weeks of the year, scaled to mean 0 and deviation 1.

    The last week also has the days left over. Basins with a week without flow days, or with the same flow in all weeks, are left out.
    """
    week = F.least(F.lit(WEEKS), F.ceil(F.dayofyear("date") / 7)).alias("week")
    weeks = days.groupBy(*KEY, week).agg(F.avg("q_obs").alias("q"))
    basins = weeks.groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.struct("week", "q")))["q"].alias("q"), F.avg("q").alias("mean"), F.stddev_pop("q").alias("spread"))
    varied = basins.where((F.size("q") == WEEKS) & (F.array_min("q") < F.array_max("q")))
    return varied.select(*KEY, F.transform("q", lambda q: (q - F.col("mean")) / F.col("spread")).alias("pattern"))


def warped_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dynamic time warping distance of each row of ``a`` to the same row of ``b``, at most ``WARP_WEEKS`` apart."""
    reach = 2 * WARP_WEEKS + 1
    before = np.full((reach + 1, len(a)), np.inf)
    for i in range(a.shape[1]):
        row = np.full((reach + 1, len(a)), np.inf)
        for o in range(reach):
            j = i + o - WARP_WEEKS
            if 0 <= j < b.shape[1]:
                way = np.minimum(np.minimum(before[o], before[o + 1]), row[o - 1] if o else np.inf)
                row[o] = np.abs(a[:, i] - b[:, j]) + (way if i or j else 0)
        before = row
    return before[WARP_WEEKS]


def nearest_patterns(queries: np.ndarray, others: np.ndarray, own: np.ndarray, k: int = SIMILAR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (query, other, distance) among which are the ``k`` nearest others of each query; ``own`` marks pairs to leave out.

    A warped pattern cannot be nearer than its distance to the band that the other one covers when shifted. Exact distances
    are only computed where that bound does not exceed the distance of k others already compared.
    """
    width = others.shape[1]
    shifted = np.stack([others[:, np.clip(np.arange(width) + s, 0, width - 1)] for s in range(-WARP_WEEKS, WARP_WEEKS + 1)])
    low, high = shifted.min(axis=0), shifted.max(axis=0)
    bound = np.maximum(np.maximum(queries[:, None] - high, low - queries[:, None]), 0).sum(axis=2)
    bound[own] = np.inf
    first = np.argsort(bound, axis=1)[:, :k]
    rows = np.arange(len(queries))[:, None]
    distance = warped_distance(np.repeat(queries, first.shape[1], axis=0), others[first.ravel()]).reshape(first.shape)
    worst = np.where(np.isinf(bound[rows, first]), np.inf, distance).max(axis=1) if first.shape[1] == k else np.full(len(queries), np.inf)
    q, o = np.nonzero((bound <= worst[:, None] * (1 + 1e-9) + 1e-9) & ~own)
    return q, o, warped_distance(queries[q], others[o])


def similar_patterns(patterns: DataFrame, k: int = SIMILAR, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` basins with the most similar year for each basin, by time warping.

    Basins are dealt into blocks, and every block is compared with every other in a task of its own.
    """
    patterns = materialize(patterns, "patterns")
    blocks = max(1, -(-patterns.count() // block_rows))
    dealt = patterns.withColumn("block", F.pmod(F.xxhash64(*KEY), F.lit(blocks)))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    asking = dealt.withColumn("other", every)
    asked = dealt.withColumnRenamed("block", "other").withColumn("block", every)

    def compare(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(others):
            names = pd.MultiIndex.from_frame(others[list(KEY)])
            theirs = np.stack(others["pattern"])
            for at in range(0, len(queries), QUERY_ROWS):
                some = queries.iloc[at : at + QUERY_ROWS]
                own = np.zeros((len(some), len(others)), bool)
                place = names.get_indexer(pd.MultiIndex.from_frame(some[list(KEY)]))
                own[np.flatnonzero(place >= 0), place[place >= 0]] = True
                q, o, distance = nearest_patterns(np.stack(some["pattern"]), theirs, own, k)
                pairs = pd.concat([some[list(KEY)].iloc[q].reset_index(drop=True), others[list(KEY)].iloc[o].reset_index(drop=True).add_prefix("similar_")], axis=1)
                found.append(pairs.assign(distance=distance).sort_values(["distance", "similar_country", "similar_station_id"]).groupby(list(KEY)).head(k))
        columns = [*KEY, *(f"similar_{c}" for c in KEY), "distance"]
        return pd.concat(found)[columns] if found else pd.DataFrame(columns=columns)

    pairs = asking.groupBy("block", "other").cogroup(asked.groupBy("block", "other")).applyInPandas(
        compare, "country string, station_id string, similar_country string, similar_station_id string, distance double")
    order = Window.partitionBy(*KEY).orderBy("distance", "similar_country", "similar_station_id")
    return pairs.withColumn("similar_rank", F.row_number().over(order)).where(F.col("similar_rank") <= k).select(
        *KEY, "similar_rank", "similar_country", "similar_station_id", "distance")


def baseflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseflow and quickflow of every flow day."""
    return separate_baseflow(flow_days(BasinData(spark, data_dir).target()))


def flow_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hydrological signatures of every basin with flow."""
    return flow_signatures_of(materialize(baseflow(spark, data_dir), "baseflow"))


def flow_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of constant flow level of every basin."""
    return level_shifts(flow_days(BasinData(spark, data_dir).target()))


def similar_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five basins whose flow takes the most similar course over the year, for each basin."""
    return similar_patterns(yearly_patterns(flow_days(BasinData(spark, data_dir).target())))
