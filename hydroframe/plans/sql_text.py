"""Building blocks for the DuckDB reference SQL of the jobs.

The reference SQL states each job's result the straightforward way (window
``lag`` over whole series, full outer join chains, range joins), so that
tests can compare the Spark plans with an independent formulation over the
same tables, registered as views under their table names.
"""

from __future__ import annotations

from hydroframe.spec import DAILY_FORCING_COLUMNS, SOURCES, SUM_VARIABLES, UNUSABLE_REASON, ForcingSource

SHORT_NAMES = {"ERA5": "era5", "EM_Earth": "emearth", "RDRS": "rdrs", "daymet": "daymet"}


def is_nan(v: str) -> str:
    """NaN test that holds for every NaN bit pattern (a NaN is neither finite nor infinite)."""
    return f"(NOT isfinite({v}) AND NOT isinf({v}))"


def nan_null(v: str) -> str:
    return f"CASE WHEN {is_nan(v)} THEN NULL ELSE CAST({v} AS DOUBLE) END"


def scan_forcing_select(s: ForcingSource) -> str:
    cols = ", ".join(f"{nan_null(v)} AS {v}" for v in s.variables)
    return (f"SELECT country, station_id, CAST(hru AS BIGINT) AS hru, CAST(time AS TIMESTAMP) AS time, "
            f"{cols}, '{s.name}' AS source FROM {s.table}")


def unusable_cte() -> str:
    return (f"unusable AS (SELECT DISTINCT station_id FROM station_exclusions "
            f"WHERE contains(lower(reason), '{UNUSABLE_REASON}'))")


def daily_ctes(s: ForcingSource, drop_unusable: bool = False) -> list[str]:
    """CTEs ending in ``<name>``: the source reduced to (country, station_id, hru, date)."""
    n = SHORT_NAMES[s.name]
    where = " WHERE station_id NOT IN (SELECT station_id FROM unusable)" if drop_unusable else ""
    vars_ = ", ".join(f"{nan_null(v)} AS {v}" for v in s.variables)
    aggs = []
    for v in s.variables:
        red = f"coalesce(sum({v}), 0.0)" if v in SUM_VARIABLES else f"avg({v})"
        aggs += [f"{red} AS {v}__r", f"arg_min_null({v}, time) AS {v}__f"]
    for v, hi, lo in s.extremes:
        aggs += [f"max({v}) AS {hi}", f"min({v}) AS {lo}"]
    picks = [f"CASE WHEN step = 86400 THEN {v}__f ELSE {v}__r END AS {s.daily_name(v)}" for v in s.variables]
    picks += [f"{x}" for _, hi, lo in s.extremes for x in (hi, lo)]
    return [
        f"{n}_s AS (SELECT country, station_id, hru, time, {vars_} FROM {s.table}{where})",
        f"{n}_t AS (SELECT DISTINCT country, station_id, hru, time FROM {n}_s)",
        f"{n}_g AS (SELECT country, station_id, hru, epoch(time) - epoch(lag(time) OVER "
        f"(PARTITION BY country, station_id, hru ORDER BY time)) AS gap FROM {n}_t)",
        f"{n}_c AS (SELECT country, station_id, hru, gap, count(*) AS n FROM {n}_g WHERE gap IS NOT NULL "
        f"GROUP BY country, station_id, hru, gap)",
        f"{n}_m AS (SELECT country, station_id, hru, gap AS step FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY country, station_id, hru ORDER BY n DESC, gap ASC) AS rk FROM {n}_c) WHERE rk = 1)",
        f"{n}_d AS (SELECT country, station_id, hru, CAST(time AS DATE) AS date, {', '.join(aggs)} "
        f"FROM {n}_s GROUP BY country, station_id, hru, CAST(time AS DATE))",
        f"{n} AS (SELECT country, station_id, hru, date, {', '.join(picks)} "
        f"FROM {n}_d LEFT JOIN {n}_m USING (country, station_id, hru))",
    ]


def midnight_flow_cte() -> str:
    return ("flow AS (SELECT country, station_id, CAST(time AS DATE) AS date, "
            f"arg_min_null({nan_null('q_obs')}, row_pos) AS q_obs FROM flow_obs "
            "WHERE time = date_trunc('day', time) GROUP BY country, station_id, time)")


def aligned_ctes(source_counts: tuple[int, ...], drop_unusable: bool) -> list[str]:
    """CTEs ending in ``aligned``: admitted basins' sources full-outer-joined on (basin, day)."""
    ctes = [unusable_cte()] if drop_unusable else []
    for s in SOURCES:
        ctes += daily_ctes(s, drop_unusable)
    units = " UNION ".join(f"SELECT '{s.name}' AS src, country, station_id, hru FROM {SHORT_NAMES[s.name]}"
                           for s in SOURCES)
    counts = ", ".join(str(c) for c in source_counts)
    ctes.append(f"adm AS (SELECT country, station_id FROM ({units}) GROUP BY country, station_id "
                f"HAVING count(DISTINCT src) IN ({counts}) AND count(*) = count(DISTINCT src))")
    joined = None
    for s in SOURCES:
        n = SHORT_NAMES[s.name]
        part = f"(SELECT * EXCLUDE (hru) FROM {n} SEMI JOIN adm USING (country, station_id)) AS {n}_a"
        joined = part if joined is None else f"{joined} FULL OUTER JOIN {part} USING (country, station_id, date)"
    ctes.append(f"aligned AS (SELECT country, station_id, date, {', '.join(DAILY_FORCING_COLUMNS)} FROM {joined})")
    return ctes


def build_daily_ctes() -> list[str]:
    """CTEs ending in ``daily``: the model-ready daily table."""
    ctes = aligned_ctes((1, len(SOURCES)), drop_unusable=True)
    ctes.append(midnight_flow_cte())
    ctes.append("daily AS (SELECT aligned.*, flow.q_obs FROM aligned JOIN flow USING (country, station_id, date))")
    return ctes


def with_ctes(ctes: list[str], body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


def coverage_cte(source: str, date_expr: str, name: str = "coverage") -> str:
    return (f"{name} AS (SELECT country, station_id, start_date, end_date, "
            "CAST(round(date_diff('day', start_date, end_date) / 365.0, 1) AS DOUBLE) AS total_years, "
            "CAST(floor(year(start_date) / 10) * 10 AS INTEGER) AS start_decade, "
            "CAST(floor(year(end_date) / 10) * 10 AS INTEGER) AS end_decade "
            f"FROM (SELECT country, station_id, min({date_expr}) AS start_date, max({date_expr}) AS end_date "
            f"FROM {source} GROUP BY country, station_id))")


def catalog_cte() -> str:
    pattern = "^basin_data/([^/_]{3})_([^/]+)/"
    return ("catalog AS (SELECT path, "
            f"regexp_extract(path, '{pattern}', 1) AS country, "
            f"regexp_extract(path, '{pattern}', 2) AS station_id, "
            "regexp_extract(path, '([^/]*)$', 1) AS file_name, "
            "CASE WHEN contains(path, '/forcing/') THEN 'forcing' "
            "WHEN contains(path, '/observations/') THEN 'observations' ELSE 'other' END AS kind "
            f"FROM forcing_files WHERE regexp_matches(path, '{pattern}'))")


def classified_cte() -> str:
    cases = " ".join(f"WHEN contains(file_name, '{s.name}') THEN '{s.name}'" for s in SOURCES)
    return ("classified AS (SELECT path, country, station_id, file_name, source FROM "
            f"(SELECT *, CASE {cases} END AS source FROM catalog "
            "WHERE kind = 'forcing' AND NOT contains(file_name, '.tmp')) WHERE source IS NOT NULL)")
