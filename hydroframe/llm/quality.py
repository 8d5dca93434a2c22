"""Quality rules: fixed limits, and isolation forests on rule statistics."""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.session import table_path

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
LABELLED_ROWS = 4096
TREES = 300
SAMPLE = 64  # small samples keep groups of like anomalies from hiding each other
MAX_GOOD_LOST = 0.001
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Statistics that one forest splits on: characters, repetition. In a common forest each group would hide the other's outliers.
GROUPS = (slice(0, 4), slice(4, 7))
_SPACE = " \t\n\v\f\r"
_MARKS = string.punctuation.encode()
_CAPITALS = string.ascii_uppercase.encode()


def text_counts(text: str | None) -> tuple[list[int], list[float]]:
    """The counts named in ``COUNTS``, and the statistics that the forests split on.

    The statistics are logarithms of the shares of symbols, ASCII punctuation and capitals among the
    characters, and of the mean word length; then of the shares of repeated lines, of words in repeated
    passages and of distinct words. So they compare short and long texts.
    """
    text = text or ""
    data = text.encode()
    words = data.split()

    def count(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    n = len(words)
    word_chars = len(text) - sum(map(text.count, _SPACE))
    symbols = count(SYMBOLS)
    lines = Counter(line for line in text.split("\n") if line.strip(_SPACE))
    dup_lines = lines.total() - len(lines)
    repeated = 0
    if n > 3:
        windows = Counter(zip(words, words[1:], words[2:]))
        if len(windows) < n - 2:
            end = 0
            for i, window in enumerate(zip(words, words[1:], words[2:])):
                if windows[window] > 1:
                    repeated += i + 3 - max(i, end)
                    end = i + 3
    chars = max(word_chars, 1)
    shares = [symbols / chars, count(_MARKS) / chars, count(_CAPITALS) / chars, word_chars / max(n, 1)]
    # long texts have fewer distinct words for their length
    shares += [dup_lines / max(lines.total(), 1), repeated / max(n, 1), len(set(words)) / max(n, 1) ** 0.9]
    return [n, word_chars, symbols, dup_lines, repeated], [math.log(x + 0.01) for x in shares]


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Too few words, or too many of them in repeated passages."""
    n, repeated = counts[:, 0], counts[:, 4]
    return (n < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n)


@dataclass
class IsolationForest:
    """Random trees over value ranges; few steps to a leaf mean an unusual row.

    Trees are arrays over the nodes of a full binary tree: the column split on (-1:
    leaf), the split value, and for leaves the path length (depth plus the
    expected depth of a tree over the rows left there).
    """

    column: np.ndarray
    value: np.ndarray
    length: np.ndarray
    limit: float

    @staticmethod
    def _expected(n: int) -> float:
        return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = TREES, sample: int = SAMPLE, seed: int = 0) -> IsolationForest:
        random = np.random.default_rng(seed)
        depth = int(np.ceil(np.log2(max(2, min(sample, len(rows))))))
        shape = (trees, 2 ** (depth + 1) - 1)
        column, value, length = np.full(shape, -1, np.int32), np.zeros(shape), np.zeros(shape)
        for t in range(trees):
            start = rows[random.choice(len(rows), min(sample, len(rows)), replace=False)]
            stack = [(0, 0, start)]
            while stack:
                node, level, here = stack.pop()
                low, high = here.min(axis=0), here.max(axis=0)
                varied = np.flatnonzero(high > low)
                if level == depth or not len(varied):
                    length[t, node] = level + cls._expected(len(here))
                    continue
                c = random.choice(varied)
                cut = random.uniform(low[c], high[c])
                column[t, node], value[t, node] = c, cut
                left = here[:, c] <= cut
                stack += [(2 * node + 1, level + 1, here[left]), (2 * node + 2, level + 1, here[~left])]
        return cls(column, value, length, 0.0)

    def path_length(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row over the trees."""
        total, at = np.zeros(len(rows)), np.arange(len(rows))
        for column, value, length in zip(self.column, self.value, self.length):
            node = np.zeros(len(rows), np.int64)
            while (inner := column[node] >= 0).any():
                right = rows[at, column[node]] > value[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += length[node]
        return total / len(self.column)


def calibrated_limit(lengths: np.ndarray, good: np.ndarray, max_good_lost: float = MAX_GOOD_LOST) -> float:
    """Path length below which a row is rejected: the one that tells good from bad labels best.

    At most a share ``max_good_lost`` of the good rows may lie below it.
    """
    if good.all() or not good.any():
        return 0.0
    cuts = np.unique(lengths)
    good_lost = np.searchsorted(np.sort(lengths[good]), cuts) / good.sum()
    bad_found = np.searchsorted(np.sort(lengths[~good]), cuts) / (~good).sum()
    gain = np.where(good_lost <= max_good_lost, bad_found - good_lost, -1.0)
    best = int(gain.argmax())
    return float((cuts[best - 1] + cuts[best]) / 2) if best else 0.0


def fit_rules(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> list[tuple[slice, IsolationForest]]:
    """Fit a forest per group of statistics on at most ``labelled_rows`` labelled documents, chosen by hash.

    Only their statistics reach the driver. Rows that fail the fixed limits take no part. Each forest's limit
    is calibrated on the rows that the ones before keep, and together they lose no more than the permitted
    share of good rows. A further forest that finds no bad row is left out. Without labelled documents there is none.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .select("doc_id", "quality")
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(labelled_rows)
    )

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([[*map(float, a), *b] for a, b in map(text_counts, texts)])

    # the chosen rows are bounded by the parameter
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = found.select("doc_id", "quality", statistics("text").alias("x")).toPandas().sort_values("doc_id")
    if rows.empty:
        return []
    x, good = np.array(rows["x"].tolist()), rows["quality"].to_numpy() > 0
    usable = ~base_failed(x[:, : len(COUNTS)])
    if not usable.any():
        return []
    x, good = x[usable, len(COUNTS) :], good[usable]
    forests: list[tuple[slice, IsolationForest]] = []
    kept = np.ones(len(x), bool)
    for group in GROUPS:
        forest = IsolationForest.fit(x[:, group])
        lengths = forest.path_length(x[:, group])
        lost = (good & ~kept).sum() / max(good.sum(), 1)
        forest.limit = calibrated_limit(lengths[kept], good[kept], MAX_GOOD_LOST - lost) if kept.any() else 0.0
        if forest.limit or not forests:
            forests.append((group, forest))
        kept &= lengths >= forest.limit
    return forests


def verdict(text: Column, forests: list[tuple[slice, IsolationForest]]) -> Column:
    """Counts, ``base_failed``, ``path_length`` (the forests' shortest) and ``kept`` of a text as a struct.

    NULL counts as empty.
    """

    fields = ", ".join(f"{c} long" for c in COUNTS)

    @F.pandas_udf(f"{fields}, base_failed boolean, path_length double, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        both = [text_counts(t) for t in texts]
        counts = np.array([a for a, _ in both], np.int64).reshape(-1, len(COUNTS))
        failed = base_failed(counts)
        statistics = np.array([b for _, b in both]).reshape(len(both), -1)
        shortest, kept = np.full(len(both), np.nan), ~failed
        for group, forest in forests if both else []:
            lengths = forest.path_length(statistics[:, group])
            shortest = np.fmin(shortest, lengths)
            kept &= lengths >= forest.limit
        return pd.DataFrame(counts, columns=list(COUNTS)).assign(base_failed=failed, path_length=shortest, kept=kept)

    return judge(text)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the fixed limits and the forests, with all their columns."""
    return docs.where(verdict(F.col("text"), fit_rules(docs, labels))["kept"])


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and the verdict on every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    forests = fit_rules(docs, spark.read.parquet(table_path(data_dir, "labels")))
    judged = docs.select("doc_id", verdict(F.col("text"), forests).alias("v"))
    return judged.select("doc_id", *(f"v.{c}" for c in COUNTS), "v.base_failed", "v.kept", "v.path_length")
