"""Record coverage: first and last day, length in years, decades and cohorts.

Coverage is one partial-aggregated ``groupBy(basin)`` of min/max day. Every
later step works on the coverage table (one row per basin) or on sets bounded
by the calendar (decades, 20 histogram bins), never on series rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydroframe.functions.timecols import decade_of, epoch_day
from hydroframe.spec import KEY

COVERAGE_COLUMNS = ("country", "station_id", "start_date", "end_date", "total_years",
                    "start_decade", "end_decade")
HISTOGRAM_BINS = 20
QUARTILES = (0.25, 0.5, 0.75)


def years_between(start: str, end: str):
    """(end - start in days) / 365 rounded to one decimal, halves away from zero.

    Computed in decimal arithmetic so the rounding is exact.
    """
    days = F.datediff(F.col(end), F.col(start)).cast("decimal(12,0)")
    return F.round(days / F.lit(365).cast("decimal(3,0)"), 1).cast("double")


def coverage_from_dates(dated: DataFrame, date_col: str = "date") -> DataFrame:
    """Coverage of any table carrying the basin key and a day column."""
    spans = dated.groupBy(*KEY).agg(F.min(date_col).alias("start_date"), F.max(date_col).alias("end_date"))
    return spans.select(
        *KEY, "start_date", "end_date",
        years_between("start_date", "end_date").alias("total_years"),
        decade_of("start_date").alias("start_decade"),
        decade_of("end_date").alias("end_decade"),
    )


def record_coverage(flow: DataFrame) -> DataFrame:
    """Coverage of each basin's observed flow record: every row counts, whatever its value."""
    return coverage_from_dates(flow.select(*KEY, F.to_date("time").alias("date")))


def sort_coverage(coverage: DataFrame) -> DataFrame:
    """Coverage in publication order: country, then station (code point order)."""
    return coverage.select(*COVERAGE_COLUMNS).orderBy(*KEY)


def overall_span(coverage: DataFrame) -> DataFrame:
    """Earliest start and latest end over all basins (one row)."""
    return coverage.agg(F.min("start_date").alias("min_start"), F.max("end_date").alias("max_end"))


def decades_spanned(span: DataFrame) -> DataFrame:
    """Years in steps of ten from the first record year up to the last."""
    years = F.sequence(F.year("min_start"), F.year("max_end"), F.lit(10))
    return (span.where(F.col("min_start").isNotNull())
            .select(F.posexplode(years).alias("i", "year"))
            .select(F.col("i").cast("int"), F.col("year").cast("int")))


def distinct_decades(coverage: DataFrame) -> DataFrame:
    """Distinct start and end decades with their ascending rank within each kind."""
    kinds = coverage.select(
        F.explode(F.array(
            F.struct(F.lit("start").alias("kind"), F.col("start_decade").alias("decade")),
            F.struct(F.lit("end").alias("kind"), F.col("end_decade").alias("decade")),
        )).alias("k")).select("k.kind", "k.decade").distinct()
    # At most one row per calendar decade and kind: a tiny, bounded window.
    w = Window.partitionBy("kind").orderBy("decade")
    return kinds.select("kind", "decade", (F.row_number().over(w) - 1).cast("int").alias("rank"))


def cohort_counts(coverage: DataFrame) -> DataFrame:
    """Basins per (start decade, end decade) pair."""
    return coverage.groupBy("start_decade", "end_decade").agg(F.count(F.lit(1)).alias("n_basins"))


def cohort_index(counts: DataFrame) -> DataFrame:
    """Number the cohorts from 0 by start then end decade and label them '<s>-<e> (<n>)'.

    Cohorts are decade pairs, so the single ordered window sees at most a few
    hundred rows whatever the number of basins.
    """
    w = Window.orderBy("start_decade", "end_decade")
    return counts.select(
        "start_decade", "end_decade", "n_basins",
        (F.row_number().over(w) - 1).cast("int").alias("cohort_index"),
        F.format_string("%d-%d (%d)", "start_decade", "end_decade", "n_basins").alias("label"),
    )


def decade_grid(decades: DataFrame) -> DataFrame:
    """Every start decade with every end decade, indexed row-major (i * n_end + j).

    Both lists are distinct calendar decades (a bounded handful), gathered
    into one row and expanded with two explodes.
    """
    lists = decades.agg(
        F.array_sort(F.collect_set(F.when(F.col("kind") == "start", F.col("decade")))).alias("starts"),
        F.array_sort(F.collect_set(F.when(F.col("kind") == "end", F.col("decade")))).alias("ends"),
    )
    return (lists
            .select(F.posexplode("starts").alias("i", "start_decade"), "ends")
            .select("i", "start_decade", F.size("ends").alias("n_end"),
                    F.posexplode("ends").alias("j", "end_decade"))
            .select(F.col("start_decade").cast("int"), F.col("end_decade").cast("int"),
                    (F.col("i") * F.col("n_end") + F.col("j")).cast("int").alias("grid_index")))


def _measures(coverage: DataFrame) -> DataFrame:
    m = F.explode(F.array(
        F.struct(F.lit("start").alias("measure"), epoch_day("start_date").cast("double").alias("value")),
        F.struct(F.lit("end").alias("measure"), epoch_day("end_date").cast("double").alias("value")),
        F.struct(F.lit("length").alias("measure"), F.col("total_years").alias("value")),
    ))
    return coverage.select("country", m.alias("m")).select("country", "m.measure", "m.value")


def coverage_histogram(coverage: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Per country and measure (start, end, length), counts in ``bins`` equal bins.

    Bounds are the group's min and max, widened by 0.5 each way when equal.
    Bin b covers [lo + (b-1)w, lo + bw); the last bin also holds the maximum.
    Empty bins are emitted with n = 0.
    """
    values = _measures(coverage)
    bounds = (values.groupBy("country", "measure")
              .agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
              .select("country", "measure",
                      F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
                      F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi")))
    w = (F.col("hi") - F.col("lo")) / bins
    # All (group, bin) cells: the bounds table has one row per country and
    # measure, expanded to ``bins`` rows each.
    cells = bounds.select("country", "measure", "lo", "hi",
                          F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    cells = cells.select("country", "measure", F.col("bin").cast("int"),
                         (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
                         (F.col("lo") + F.col("bin") * w).alias("upper"),
                         F.col("lo"), F.col("hi"))
    # Bin of each value: arithmetic guess, corrected against the exact bounds.
    guess = F.least(F.greatest(F.floor((F.col("value") - F.col("lo")) / w) + 1, F.lit(1)), F.lit(bins))
    lower_of = F.col("lo") + (F.col("_b") - 1) * w
    upper_of = F.col("lo") + F.col("_b") * w
    # Bounds hold one row per country and measure (a bounded table), so every
    # basin's values meet them in a broadcast join instead of a shuffle keyed
    # by a handful of (country, measure) values.
    binned = (values.join(F.broadcast(bounds), ["country", "measure"])
              .withColumn("_b", guess)
              .withColumn("_b", F.when((F.col("value") < lower_of) & (F.col("_b") > 1), F.col("_b") - 1)
                          .when((F.col("value") >= upper_of) & (F.col("_b") < bins), F.col("_b") + 1)
                          .otherwise(F.col("_b")))
              .groupBy("country", "measure", F.col("_b").cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    return (cells.join(binned, ["country", "measure", "bin"], "left")
            .select("country", "measure", "bin", "lower", "upper",
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def coverage_quantiles_approx(coverage: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per country of record length and start year.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the group size), merged map-side, so a country with most of
    the stations costs no more than a fixed-size summary.
    """
    qs = F.array(*[F.lit(q) for q in QUARTILES])
    sketch = coverage.groupBy("country").agg(
        F.percentile_approx("total_years", qs, accuracy).alias("len_q"),
        F.percentile_approx(F.year("start_date"), qs, accuracy).alias("year_q"),
    )
    return (sketch
            .select("country", F.posexplode(F.arrays_zip(qs.alias("q"), "len_q", "year_q")).alias("i", "z"))
            .select("country", F.col("z.q").cast("double").alias("q"),
                    F.col("z.len_q").cast("double").alias("length_q"),
                    F.col("z.year_q").cast("int").alias("start_year_q")))
