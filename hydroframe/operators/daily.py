"""Reduction of a forcing series to calendar days.

One ``groupBy(series, day).agg(...)`` computes, for every variable at once,
both candidate daily values: the reduction (total for summed variables, mean
for the rest, plus max/min for temperature) and the value of the day's
earliest row. Which one a series uses depends on its own cadence, a
per-series property joined in as a column, so daily sources (stamped once a
day) are relabelled to their day without being aggregated while hourly
sources are reduced -- all in one plan over every basin.

The day-level aggregate ("day state") is kept as sums and counts rather than
means, so the states of separately arriving parts of a series can be merged
and finished the same way (see ``streaming.daily``).

Missing values (NULL, with NaN turned to NULL on read) are skipped: a day
whose values are all missing has total 0 and NULL mean, maximum and minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroframe.operators.cadence import cadence_of, with_steps
from hydroframe.spec import SECONDS_PER_DAY, SERIES_KEY, SUM_VARIABLES, ForcingSource


def _q(name: str) -> str:
    return f"`{name}`"


def day_state_columns(source: ForcingSource):
    """Aggregate expressions of the day state of ``source`` (order-independent, mergeable).

    Expressions are given as SQL text, one JVM call each, which keeps plan
    construction fast for wide sources.
    """
    exprs = []
    for v in source.variables:
        exprs += [f"sum({_q(v)}) AS {_q(f'_{v}_sum')}", f"count({_q(v)}) AS {_q(f'_{v}_n')}",
                  f"min_by({_q(v)}, time) AS {_q(f'_{v}_first')}"]
    for v, hi, lo in source.extremes:
        exprs += [f"max({_q(v)}) AS {_q(hi)}", f"min({_q(v)}) AS {_q(lo)}"]
    exprs.append("collect_set(time) AS times")
    return [F.expr(e) for e in exprs]


def day_state(series: DataFrame, source: ForcingSource, keys: tuple[str, ...] = SERIES_KEY) -> DataFrame:
    """Per series and calendar day: sums, counts, earliest-row values, extremes and distinct times."""
    return series.groupBy(*keys, F.to_date("time").alias("date")).agg(*day_state_columns(source))


def merge_day_states(states: DataFrame, source: ForcingSource, keys: tuple[str, ...] = SERIES_KEY) -> DataFrame:
    """One state per series and day from the states of separate parts of its rows."""
    exprs = []
    for v in source.variables:
        total, n, first = (_q(f"_{v}_{part}") for part in ("sum", "n", "first"))
        exprs += [f"sum({total}) AS {total}", f"sum({n}) AS {n}", f"min_by({first}, array_min(times)) AS {first}"]
    for _, hi, lo in source.extremes:
        exprs += [f"max({_q(hi)}) AS {_q(hi)}", f"min({_q(lo)}) AS {_q(lo)}"]
    exprs.append("array_distinct(flatten(collect_list(times))) AS times")
    return states.groupBy(*keys, "date").agg(*[F.expr(e) for e in exprs])


def daily_value_exprs(source: ForcingSource) -> list[str]:
    """SQL text of each daily column: the earliest row's value on a daily step, else the reduction."""
    out = []
    for v in source.variables:
        s, n, first = _q(f"_{v}_sum"), _q(f"_{v}_n"), _q(f"_{v}_first")
        reduced = f"coalesce({s}, 0D)" if v in SUM_VARIABLES else f"try_divide({s}, CAST({n} AS DOUBLE))"
        out.append(f"CAST(CASE WHEN coalesce(step_seconds = {SECONDS_PER_DAY}, false) THEN {first} "
                   f"ELSE {reduced} END AS DOUBLE) AS {_q(source.daily_name(v))}")
    for _, hi, lo in source.extremes:
        out += [f"CAST({_q(hi)} AS DOUBLE) AS {_q(hi)}", f"CAST({_q(lo)} AS DOUBLE) AS {_q(lo)}"]
    return out


def finish_daily(days: DataFrame, source: ForcingSource, keys: tuple[str, ...] = SERIES_KEY) -> DataFrame:
    """Daily values from a day state: cadence per series, then relabel or reduce each variable."""
    days = with_steps(days.withColumn("times", F.array_sort("times")), keys)
    cadence = cadence_of(days, keys)
    return (days.join(cadence, list(keys), "left")
            .selectExpr(*[_q(k) for k in keys], "date", *daily_value_exprs(source)))


def reduce_to_daily(series: DataFrame, source: ForcingSource, keys: tuple[str, ...] = SERIES_KEY) -> DataFrame:
    """Daily values of one source per series (``keys``) and day.

    ``series`` is a scanned source (see ``sources.series.scan_forcing``).
    Output columns: keys, ``date`` and the source's daily columns, named as in
    the model-ready table (shared variables suffixed with the source).
    """
    return finish_daily(day_state(series, source, keys), source, keys)
