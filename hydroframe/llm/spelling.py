"""Groups of spelling variants: each rare word is led to the frequent word that it is one edit away from.

Words that may be near are sorted together, and their edit distances are computed down the sorted list. Adjacent words
share their first letters, so the rows of the edit matrix for those letters are used again, and all words
that begin with letters already two edits away are skipped.
"""

from __future__ import annotations

import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroframe.session import materialize

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 6
LEAST_COUNT = 5
# How many times more frequent the form of a word must be than the word.
TIMES = 5
# Rows of the sorted lists that one task compares. They are few bytes but much work, so their size says little.
ROWS_PER_TASK = 50_000


def word_counts(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: the words of at least ``least_letters`` letters that occur ``least_count`` times in all texts together.

    A word is a run of Latin letters, with A-Z in lower case. NULL and empty texts have none; repeated rows count again.
    """
    lower = F.translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    runs = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))
    counts = runs.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


def one_edit_away(word: str, words: list[str]) -> Iterator[int]:
    """Positions in the sorted list ``words`` of those that differ from ``word`` by one inserted, deleted or replaced letter.

    ``rows[d]`` holds the edits between the first d letters of the listed word and the first d - 1, d and d + 1 of ``word``.
    """
    size = len(word)
    padded = f"\0{word}\0\0\0"
    rows = [(2, 0, 1)]
    before, i, n = "", 0, len(words)
    while i < n:
        other = words[i]
        depth, shared = 0, min(len(rows) - 1, len(other))
        while depth < shared and before[depth] == other[depth]:
            depth += 1
        del rows[depth + 1 :]
        shorter, same, longer = rows[depth]
        for depth in range(depth, min(len(other), size + 1)):
            letter = other[depth]
            shorter = min(shorter + (letter != padded[depth]), same + 1)
            same = min(same + (letter != padded[depth + 1]), longer + 1, shorter + 1)
            longer = min(longer + (letter != padded[depth + 2]), same + 1)
            if shorter > 1 and same > 1 and longer > 1:
                i = bisect_left(words, other[: depth + 1] + "\U0010ffff", i + 1)
                break
            rows.append((shorter, same, longer))
        else:
            apart = size - len(other)
            if -1 <= apart <= 1 and (shorter, same, longer)[apart + 1] == 1:
                yield i
            i += 1
        before = other


def _blocks(words: DataFrame) -> DataFrame:
    """Each word under the halves that it has in common with any word one edit away.

    One edit leaves the first or the last half of the shorter word as it is. ``least`` is the length of that word; words from the
    end are reversed, so that the common half always comes first.
    """
    least = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("least")
    sides = F.explode(F.array(F.struct(F.lit(False).alias("reversed"), F.col("word").alias("letters")),
                              F.struct(F.lit(True).alias("reversed"), F.reverse("word").alias("letters"))))
    return words.select("word", "n", least).select("least", sides.alias("side"), "n").select(
        "least", "side.*", F.expr("left(side.letters, least div 2)").alias("half"), "n")


def _near_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each word in each block: how many near words it has there, and the most frequent one."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    found: list[tuple[str, int, int, str]] = []
    for (least, backwards, half), block in groupby(rows, itemgetter(0, 1, 2)):
        counts = {letters: n for _, _, _, letters, n in block}
        words = list(counts)
        best: dict[str, tuple[int, int, str]] = {}

        def note(word: str, near: str) -> None:
            count, n, form = best.get(word, (0, 0, ""))
            name, more = near[::-1] if backwards else near, counts[near]
            best[word] = (count + 1, *((more, name) if more > n or more == n and name < form else (n, form)))

        for word in words:
            if len(word) != least:
                continue
            for i in one_edit_away(word, words):
                near = words[i]
                if backwards and word[: -len(half) - 1 : -1] == near[: -len(half) - 1 : -1]:
                    continue  # they share their first half too, where they are found already
                note(word, near)
                if len(near) > least:
                    note(near, word)
        found += ((word[::-1] if backwards else word, *values) for word, values in best.items())
        if len(found) > 10_000:
            yield _found(found)
            found = []
    yield _found(found)


def _found(rows: list[tuple[str, int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["word", "count", "n", "form"])


def spelling_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of ``(word, n)``, whose words are distinct and not NULL.

    ``n_near`` counts the words one inserted, deleted or replaced letter away. The most frequent of them (ties: the first by code
    point) is the word's ``form`` if it occurs at least ``times`` times as often; else ``form`` is NULL. ``root`` is
    reached by following forms to the last one. A block holds words of two neighbouring lengths with a common half, so
    its size is limited by the alphabet for short words and by the length of the half for long ones.
    """
    words = materialize(words.select("word", "n"), "words")
    key = ["least", "reversed", "half"]
    tasks = max(1, -(-4 * words.count() // ROWS_PER_TASK))
    sides = _blocks(words).select(*key, "letters", "n").repartition(tasks, *key).sortWithinPartitions(*key, "letters")
    near = sides.mapInArrow(_near_in_blocks, "word string, count long, n long, form string")
    first = F.min(F.struct((-F.col("n")).alias("n"), "form")).alias("first")
    near = near.groupBy("word").agg(F.sum("count").alias("n_near"), first)
    fits = -F.col("first.n") >= times * F.col("n")
    forms = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, F.col("first.form")).alias("form"), F.when(fits, -F.col("first.n")).alias("form_n")), "forms")
    # each step doubles the distance followed; a chain is short, since every form is ``times`` times as frequent as the one before
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if not roots.where("moved").limit(1).count():
            break
        roots = roots.drop("moved")
    return forms.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
