"""Language identification by cross-parsing with suffix automata."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroframe.session import table_path

HOLD_OUT_FOLDS = 4
HELD_OUT_FOLD = 2
SAMPLE_TEXTS = 32
# Preferred length of a labelled text, and the length of all texts of a language together from which on no more are taken.
TEXT_CHARS = 1000
SAMPLE_CHARS = 32_000
# Symbols of a language with a column in its parse table, the most frequent ones; all others are looked up by search.
TABLE_SYMBOLS = 128
SEGMENT = 512
BATCH_CHARS = 2_000_000
UNKNOWN = "und"


def lower(c: str) -> str:
    """The letter in lower case, or itself where that is more than one character."""
    return x if len(x := c.lower()) == 1 else c


def letters_of(sample: tuple[tuple[str, str], ...]) -> str:
    """All letters of the labelled text in lower case."""
    return "".join(sorted({lower(c) for c in set().union(*(text for _, text in sample)) if c.isalpha()}))


@lru_cache(maxsize=2)
def code_table(letters: str) -> np.ndarray:
    """Code of every code point: 0 for anything but a letter, 1 for a letter not learned, then the alphabet."""
    table = np.zeros(0x110000, np.min_scalar_type(len(letters) + 1))
    learned = {c: code for code, c in enumerate(letters, 2)}
    for c in map(chr, range(0x110000)):
        if c.isalpha():
            table[ord(c)] = learned.get(lower(c), 1)
    return table


def codes_of(texts: list[str], letters: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts behind each other, runs of other characters as one 0, and each code's text."""
    raw = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    codes = code_table(letters)[raw]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    keep = codes > 0
    keep[1:] |= (codes[:-1] > 0) & (owner[1:] == owner[:-1])
    return codes[keep], owner[keep]


@dataclass
class ParseTable:
    """Transitions of the parse: ``2 * row offset + 1`` where a phrase ended before the symbol.

    ``symbol_of`` turns letter codes into the language's own symbols, the most frequent ones first. These have
    a column each in ``dense``. Transitions by the others are few: ``keys`` (row offset and symbol) and
    ``values`` hold them in order, and ``first`` those from the start state, for where there is no longer match.
    """

    symbol_of: np.ndarray
    dense: np.ndarray
    width: int
    keys: np.ndarray
    values: np.ndarray
    first: np.ndarray

    def step(self, state: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The entries that follow ``state`` (entries as well) by one symbol each."""
        rows = state >> 1
        if not len(self.keys):
            return self.dense[rows + symbols]
        found = self.dense[rows + np.minimum(symbols, self.width - 1)]
        rare = np.flatnonzero(symbols >= self.width)
        key = rows[rare].astype(np.int64) * len(self.first) + symbols[rare]
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found[rare] = np.where(self.keys[at] == key, self.values[at], self.first[symbols[rare]])
        return found


def suffix_automaton(codes: np.ndarray, letters: int) -> ParseTable:
    """Parse table of the automaton that recognises every substring of ``codes``, of an alphabet of ``letters``.

    Where a longer match does not exist, the entry leads on from the start state
    instead and is odd, so one lookup per character both parses and counts.
    """
    counts = np.bincount(codes, minlength=letters + 2)
    counts[:2] = 0
    own = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    symbols = len(own) + 2
    symbol_of = np.ones(letters + 2, np.min_scalar_type(symbols - 1))
    symbol_of[0] = 0
    symbol_of[own] = np.arange(2, symbols)
    codes = symbol_of[codes]
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes.tolist():
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                clone = len(step)
                step.append(step[q].copy())
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = clone
                    p = link[p]
                link[q] = link[new] = clone
        last = new
    step.append({})
    alone = len(step) - 1  # reached by a letter that is nowhere in ``codes``; every next symbol starts a phrase
    width = min(symbols, TABLE_SYMBOLS)
    row = np.repeat(np.arange(len(step)), [len(steps) for steps in step])
    symbol = np.fromiter(chain.from_iterable(step), np.int64)
    to = np.fromiter(chain.from_iterable(steps.values() for steps in step), np.int64)
    table = np.zeros((len(step), width), np.int32)
    common = symbol < width
    table[row[common], symbol[common]] = to[common]
    missing = table == 0
    table = np.where(missing, table[0], table)
    table[table == 0] = alone
    table = table * width * 2 + missing
    first = np.full(symbols, alone)
    first[symbol[row == 0]] = to[row == 0]
    first = (first * width * 2 + 1).astype(np.int32)
    keys, values = (row * width * symbols + symbol)[~common], (to * width * 2)[~common].astype(np.int32)
    order = np.argsort(keys)
    return ParseTable(symbol_of, table.ravel(), width, keys[order], values[order], first)


@lru_cache(maxsize=2)
def fitted(sample: tuple[tuple[str, str], ...]) -> tuple[str, list[str], list[ParseTable]]:
    """Alphabet, languages, and each language's parse table; built once per worker process."""
    letters = letters_of(sample)
    names = sorted({lang for lang, _ in sample})
    texts = [" ".join(text for lang, text in sample if lang == name) for name in names]
    return letters, names, [suffix_automaton(codes_of([t], letters)[0], len(letters)) for t in texts]


@dataclass
class Segments:
    """Pieces of up to ``SEGMENT`` codes that are parsed side by side: where they start, their lengths, and the piece after each (-1: none)."""

    starts: np.ndarray
    lengths: np.ndarray
    after: np.ndarray


def segments_of(sizes: np.ndarray) -> Segments:
    """The pieces of texts of the given sizes, long ones first."""
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    starts = np.flatnonzero(within % SEGMENT == 0)
    lengths = np.diff(np.append(starts, len(within)))
    order = np.argsort(-lengths, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    follows = np.append(within[starts[1:]] > 0, False) if len(starts) else np.zeros(0, bool)
    after = np.where(follows, np.append(place[1:], -1), -1)
    return Segments(starts[order], lengths[order], after[order])


def count_phrases(table: ParseTable, symbols: np.ndarray, pieces: Segments) -> np.ndarray:
    """Phrases of the greedy longest-match parse that start in each piece.

    At first every piece starts a phrase. Then the last phrase of each piece runs on into the next one, and the parse
    from there replaces the first one up to the place where both start a phrase. From such a place on they are the same.
    """
    starts, lengths = pieces.starts, pieces.lengths
    begins = np.zeros(len(symbols), np.int8)
    begins[starts] = 1
    active = np.searchsorted(-lengths, -np.arange(SEGMENT), side="left")
    leave = np.zeros(len(starts), np.int32)
    for i in range(lengths[0] if len(lengths) else 0):
        n = active[i]
        leave[:n] = table.step(leave[:n], symbols[starts[:n] + i])
        if i:
            begins[starts[:n] + i] = leave[:n] & 1
    first = np.add.reduceat(begins, starts[np.argsort(starts)], dtype=np.int64)[np.argsort(np.argsort(starts))] if len(starts) else np.zeros(0, np.int64)
    change, own = np.zeros(len(starts), np.int64), leave.copy()
    before = np.flatnonzero(pieces.after >= 0)
    while len(before):
        now = pieces.after[before]
        state, end = leave[before], own[now].copy()
        change[now] = 0
        open_pieces = np.arange(len(now))
        for i in range(SEGMENT):
            open_pieces = open_pieces[lengths[now[open_pieces]] > i]
            if not len(open_pieces):
                break
            at = starts[now[open_pieces]] + i
            state[open_pieces] = found = table.step(state[open_pieces], symbols[at])
            met = (found & 1 > 0) & (begins[at] > 0)
            change[now[open_pieces]] += (found & 1) - begins[at]
            last = lengths[now[open_pieces]] == i + 1
            end[open_pieces[last & ~met]] = found[last & ~met]
            open_pieces = open_pieces[~met]
        other = end >> 1 != leave[now] >> 1
        leave[now] = end
        before = now[other & (pieces.after[now] >= 0)]
    return first + change


def phrases_per_character(texts: list[str], sample: tuple[tuple[str, str], ...]) -> np.ndarray:
    """For each text and language, phrases of the greedy longest-match parse divided by characters.

    Texts without a letter get infinity.
    """
    letters, names, tables = fitted(sample)
    codes, owner = codes_of(texts, letters)
    sizes = np.bincount(owner, minlength=len(texts))
    has_letter = np.bincount(owner, codes > 0, minlength=len(texts)) > 0
    pieces = segments_of(sizes)
    out = np.full((len(texts), len(names)), np.inf)
    for k, table in enumerate(tables):
        phrases = count_phrases(table, table.symbol_of[codes], pieces)
        total = np.bincount(owner[pieces.starts], phrases, minlength=len(texts)) if len(codes) else np.zeros(len(texts))
        out[has_letter, k] = total[has_letter] / sizes[has_letter]
    return out


def labelled_sample(
    docs: DataFrame, texts: int = SAMPLE_TEXTS, text_chars: int = TEXT_CHARS, chars: int = SAMPLE_CHARS
) -> tuple[tuple[str, str], ...]:
    """At most ``texts`` whole labelled texts per language, chosen by hash; none is added once they have ``chars`` characters.

    Texts of a third of ``text_chars`` up to it come first, then longer ones, the shortest first, then shorter ones. So a language that is
    known from very long or very short texts alone is learned from these.
    """
    size = F.length("text")
    order = Window.partitionBy("lang").orderBy(
        size <= text_chars // 3, F.greatest(size, F.lit(text_chars)), F.xxhash64("text"), "text"
    )
    ranked = (
        docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("lang", "text")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= texts)
    )
    earlier = Window.partitionBy("lang").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    rows = ranked.withColumn("earlier", F.sum(size).over(earlier)).where(F.coalesce("earlier", F.lit(0)) < chars)
    return tuple(sorted((r["lang"], r["text"]) for r in rows.select("lang", "text").collect()))


def identify(docs: DataFrame, sample: tuple[tuple[str, str], ...], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score)``: the language whose labelled text parses the document into fewest phrases.

    ``score`` is how many phrases fewer the best language needs than the next, as a share of the latter's
    (1 with a single language). A text that is NULL or has no letter is ``und`` with score 0, as is
    every text if the sample is empty. Ties go to the first language by name.
    """
    names = sorted({lang for lang, _ in sample})

    def predict(texts: list[str]) -> tuple[list[str], np.ndarray]:
        if not names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        rates = phrases_per_character(texts, sample)
        ranked = np.sort(rates, axis=1)
        known = np.isfinite(ranked[:, 0])
        score = np.zeros(len(texts))
        score[known] = 1 - ranked[known, 0] / ranked[known, 1] if len(names) > 1 else 1.0
        return [names[i] if k else UNKNOWN for i, k in zip(rates.argmin(axis=1), known)], score

    @F.pandas_udf("lang_pred string, score double")
    def guess(column: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in column]
        part = np.cumsum([len(t) for t in texts]) // BATCH_CHARS
        langs: list[str] = []
        scores = [np.zeros(0)]
        for p in np.unique(part):
            low, high = np.searchsorted(part, [p, p + 1])
            lang, score = predict(texts[low:high])
            langs += lang
            scores.append(score)
        return pd.DataFrame({"lang_pred": pd.Series(langs, dtype=object), "score": np.concatenate(scores)})

    return docs.select(id_col, guess(text_col).alias("guess")).select(id_col, "guess.lang_pred", "guess.score")


def held_out(id_col: str = "doc_id"):
    """Whether a document belongs to the fold that nothing is learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % HOLD_OUT_FOLDS == HELD_OUT_FOLD


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled documents outside the held-out fold."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    sample = labelled_sample(docs.where(~held_out()))
    return identify(docs, sample).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
