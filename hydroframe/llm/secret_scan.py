"""Secrets in text: known shapes, and tokens that pass a battery of randomness tests."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.llm.text import let
from hydroframe.session import table_path

# kind, pattern, group whose length counts, shortest length. The order ranks spans that start together.
SHAPES = (
    ("assign", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM = "random"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"

# Encodings by the characters of a token: name, pattern, alphabet, and the index of
# coincidence (chance that two characters are equal) of ordinary text or numbers in it.
ENCODINGS = (
    ("hex", r"^(?:[0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", 0.10),
    ("letters", r"^(?:[A-Z]?[a-z]+|[A-Z]+)$", "abcdefghijklmnopqrstuvwxyz", 0.065),
    ("base32", r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.065),
    ("base64", r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.060),
)
LENGTH_CLASSES = (20, 32, 48, 64, 96)
REJECT_RANDOM = 0.001
FALSE_DISCOVERIES = 0.05
BINS_PER_DECADE = 10
MAX_DECADES = 30
MASK = "[SECRET]"
BLOCK = 4096
STRIDE = 64


def _below(z: Column) -> Column:
    """Standard normal distribution function, by its logistic approximation."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(-(z * 1.5976 + z * z * z * 0.07056)))


def _battery(token: Column, alphabet: str, coincidence: float) -> Column:
    """Chance that ordinary text in this alphabet looks as random as ``token``; 1 if it isn't random.

    The chi-squared test measures how evenly the alphabet is used, the runs test
    how often the codes cross the middle of the alphabet, and serial correlation
    how far a code depends on the one before it. A token that any of the three
    rejects as random is ordinary. For the others the chi-squared statistic is
    held against its distribution for ordinary text (noncentral, growing with the
    length), so short tokens cannot reach a small value.
    """
    size, free = len(alphabet), len(alphabet) - 1

    def sums(codes: Column) -> Column:
        """How often equal codes meet, the total of the codes, and how many are in the upper half: each in one pass."""
        repeats = F.aggregate(
            F.array_sort(codes),
            F.struct(F.lit(-1).alias("last"), F.lit(0).alias("run"), F.lit(0.0).alias("squares")),
            lambda acc, c: let(F.when(acc["last"] == c, acc["run"] + 1).otherwise(F.lit(1)), lambda run: F.struct(
                c.alias("last"), run.alias("run"), (acc["squares"] + 2 * run - 1).alias("squares"))),
            lambda acc: acc["squares"],
        )
        total = F.aggregate(codes, F.lit(0.0), lambda acc, c: acc + c)
        above = F.aggregate(codes, F.lit(0.0), lambda acc, c: acc + (c >= size // 2).cast("double"))
        return F.struct(F.size(codes).cast("double").alias("n"), repeats.alias("squares"), total.alias("total"), above.alias("above"))

    def order(codes: Column, s: Column) -> Column:
        """Changes between the halves of the alphabet, spread of the codes and product of neighbours, in one pass."""
        mean = s["total"] / s["n"]
        names = ("last", "changes", "variance", "product")

        def step(acc: Column, c: Column) -> Column:
            crossed = ((acc["last"] >= size // 2) != (c >= size // 2)).cast("int")
            first = acc["last"] < 0
            values = (
                c, acc["changes"] + F.when(first, 0).otherwise(crossed), acc["variance"] + (c - mean) * (c - mean),
                acc["product"] + F.when(first, 0.0).otherwise((acc["last"] - mean) * (c - mean)))
            return F.struct(*(v.alias(name) for v, name in zip(values, names)))

        start = F.struct(*(F.lit(v).alias(name) for v, name in zip((-1, 0, 0.0, 0.0), names)))
        return F.aggregate(codes, start, step)

    def chance(s: Column, o: Column) -> Column:
        n = s["n"]

        def result(chi2: Column) -> Column:
            cube = F.pow(F.greatest(chi2, F.lit(0.0)) / free, F.lit(1 / 3))
            uneven = 1 - _below((cube - (1 - 2 / (9 * free))) / (2 / (9 * free)) ** 0.5)
            expected = s["above"] * (n - s["above"]) * 2 / n + 1
            spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.01)))
            clumped = 2 * (1 - _below(F.abs(o["changes"] + 1 - expected) / spread))
            serial = (o["product"] / F.greatest(o["variance"], F.lit(0.01)) + 1 / n) * F.sqrt(n)
            dependent = 2 * (1 - _below(F.abs(serial)))
            shift = n * (size * coincidence - 1)
            ordinary = _below((chi2 - (free + shift)) / F.sqrt(2 * (free + 2 * shift)))
            return F.when(3 * F.least(uneven, clumped, dependent) < REJECT_RANDOM, 1.0).otherwise(ordinary)

        return let(s["squares"] * size / n - n, result)

    def tests(codes: Column) -> Column:
        return let(sums(codes), lambda s: let(order(codes, s), lambda o: chance(s, o)))

    text = F.lower(token) if alphabet.islower() else F.translate(token, "-_", "+/")
    codes = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
    return let(F.filter(codes, lambda c: c >= 0), tests)


def ordinary_chance(token: Column) -> Column:
    """The battery's result for the encoding that the token's characters suggest."""
    result = None
    for _, pattern, alphabet, coincidence in reversed(ENCODINGS):
        value = _battery(token, alphabet, coincidence)
        result = value if result is None else F.when(token.rlike(pattern), value).otherwise(result)
    return result


def _length_class(token: Column) -> Column:
    return sum(((F.length(token) >= n).cast("int") for n in LENGTH_CLASSES[1:]), F.lit(0))


def _bin(chance: Column) -> Column:
    """Negative logarithm of a chance in whole steps, rounded towards the larger chance."""
    return F.least(F.lit(BINS_PER_DECADE * MAX_DECADES), F.floor(-F.log10(chance) * BINS_PER_DECADE)).cast("int")


def discovery_levels(texts: DataFrame, text_col: str = "text", rate: float = FALSE_DISCOVERIES) -> list[int]:
    """Lowest step of ``-log10(chance)`` that counts as a discovery, per length class.

    Benjamini-Hochberg within each class over all long tokens of the corpus. Only
    the counts per class and step reach the driver (at most 5 x 301 numbers).
    """
    tokens = texts.select(F.explode(F.regexp_extract_all(text_col, F.lit(TOKEN), F.lit(0))).alias("token"))
    steps = tokens.select(_length_class(F.col("token")).alias("length"), _bin(ordinary_chance(F.col("token"))).alias("step"))
    counts: dict[int, dict[int, int]] = defaultdict(dict)
    for r in steps.groupBy("length", "step").count().collect():
        counts[r["length"]][r["step"]] = r["count"]
    levels = []
    for length in range(len(LENGTH_CLASSES)):
        found, level, total = 0, BINS_PER_DECADE * MAX_DECADES + 1, sum(counts[length].values())
        for step in sorted(counts[length], reverse=True):
            found += counts[length][step]
            if 10 ** (-step / BINS_PER_DECADE) * total <= rate * found:
                level = step
        levels.append(level)
    return levels


def no_spans() -> Column:
    return F.expr("cast(array() as array<struct<start:int,rank:int,end:int>>)")


def _walk(items: Column, nothing: Column, step) -> Column:
    """Go through ``items`` from position 0: ``step(at, item)`` returns the next position and a list to append.

    Returns ``struct<at, out>``: the last position and all lists in one. To append copies the list, so lists are
    built for a few items at a time and joined at the end.
    """

    def few(at: Column, part: Column) -> Column:
        def one(acc: Column, item: Column) -> Column:
            then, out = step(acc["at"], item)
            return F.struct(then.alias("at"), F.concat(acc["out"], out).alias("out"))

        return F.aggregate(part, F.struct(at.alias("at"), nothing.alias("out")), one)

    def add(acc: Column, part: Column) -> Column:
        return let(few(acc["at"], part), lambda r: F.struct(
            r["at"].alias("at"), F.concat(acc["lists"], F.array(r["out"])).alias("lists")))

    def parts(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(found), F.lit(1)), F.lit(STRIDE))
        start = F.struct(F.lit(0).alias("at"), F.array(nothing).alias("lists"))
        return F.aggregate(F.transform(starts, lambda i: F.slice(found, i, STRIDE)), start, add,
                           lambda acc: F.struct(acc["at"].alias("at"), F.flatten(acc["lists"]).alias("out")))

    return let(items, parts)


def _spans(text: Column, rank: int, pattern: str, keep) -> Column:
    """``array<struct<start, rank, end>>`` of the matches that ``keep(match)`` accepts, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def step(at: Column, x: Column) -> tuple[Column, Column]:
        begin = at + x["gap"]
        end = begin + F.length(x["match"])
        span = F.array(F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        return end, F.when(keep(x["match"]), span).otherwise(no_spans())

    pairs = F.zip_with(found, gaps, lambda m, g: F.struct(m.alias("match"), F.length(g).alias("gap")))
    matches = F.filter(pairs, lambda x: x["match"].isNotNull())  # the last gap follows no match
    return F.when(text.rlike(pattern), _walk(matches, no_spans(), step)["out"]).otherwise(no_spans())


def known_spans(text: Column) -> Column:
    """Spans of the known shapes, sorted; a match that is too short is consumed and left out."""

    def long_enough(pattern: str, group: int, least: int):
        if group:
            return lambda m: F.length(F.regexp_extract(m, pattern, group)) >= least
        return lambda m: F.length(m) >= least

    return F.array_sort(
        F.concat(*(_spans(text, i, p, long_enough(p, g, n)) for i, (_, p, g, n) in enumerate(SHAPES)))
    )


def random_spans(text: Column, levels: list[int]) -> Column:
    """Spans of long tokens whose randomness is a discovery at the corpus's levels. Each different token is tested once."""
    needed = F.array(*map(F.lit, levels))
    tokens = F.array_distinct(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)))
    found = F.filter(tokens, lambda t: _bin(ordinary_chance(t)) >= needed[_length_class(t)])
    return let(found, lambda hits: F.when(F.size(hits) > 0, _spans(text, len(SHAPES), TOKEN, lambda m: F.array_contains(hits, m))).otherwise(no_spans()))


def _listed(spans: Column) -> Column:
    kinds = F.array(*(F.lit(k) for k, *_ in SHAPES), F.lit(RANDOM))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets: ``(id, known, random)`` with sorted span arrays, one row per input row.

    A NULL or empty text has no spans. Repeated rows give repeated results. Other columns are ignored.
    """
    levels = discovery_levels(docs, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col), known_spans(text).alias("known"), random_spans(text, levels).alias("random"))


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace every secret in the text by a fixed mask; overlapping spans become one. All rows and columns stay."""
    levels = discovery_levels(docs, text_col)
    text = F.col(text_col)

    def joined(spans: Column, blocks: Column) -> Column:
        """The text around the spans. Each piece is cut from the blocks it lies in: to find a place in a string takes a walk from its start."""

        def piece(begin: Column, end: Column) -> Column:
            first = F.floor(begin / BLOCK).cast("int")
            last = F.floor(F.greatest(begin, end - 1) / BLOCK).cast("int")
            return F.array_join(F.slice(blocks, first + 1, last - first + 1), "").substr(begin - first * BLOCK + 1, end - begin)

        def step(at: Column, s: Column) -> tuple[Column, Column]:
            parts = F.when(s["start"] >= at, F.array(piece(at, s["start"]), F.lit(MASK))).otherwise(nothing)
            return F.greatest(at, s["end"]), parts

        nothing = F.expr("cast(array() as array<string>)")
        return let(_walk(spans, nothing, step), lambda w: F.concat(F.array_join(w["out"], ""), piece(w["at"], F.length(text))))

    def masked(spans: Column) -> Column:
        blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
        return F.when(F.size(spans) > 0, let(blocks, lambda b: joined(spans, b))).otherwise(text)

    return docs.withColumn(text_col, let(F.sort_array(F.concat(known_spans(text), random_spans(text, levels))), masked))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the known ones, and all spans."""
    found = scan_secrets(spark.read.parquet(table_path(data_dir, "documents")))

    def count(rank: int, kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}")

    counts = [count(i, kind) for i, (kind, *_) in enumerate(SHAPES)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_listed(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("known", "random"))).alias("spans"),
    )
