"""Vector codes, documents linked by shingles and spelling variants, each against a brute-force version on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from hydroframe.llm import shingle_join, spelling, vector_codes

CLASHING = "doc_id long, text string, name long, component long, n long, shingles string, region string"


def plain_codes(x, parts, entries, rounds):
    x = x.reshape(len(x), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()

    def nearest():
        away = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        return away.argmin(axis=2), away.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        code, _ = nearest()
        for p in range(parts):
            for e in set(code[:, p]):
                books[p, e] = x[code[:, p] == e, p].sum(axis=0) // (code[:, p] == e).sum()
    return *nearest(), books


@pytest.mark.parametrize(("rows", "entries", "rounds", "spread"), [(600, 16, 4, 300), (600, 16, 2, 2), (5, 16, 2, 9), (300, 2, 3, 50), (40, 1, 1, 9)])
def test_vector_codes_match_plain_computation(spark, rows, entries, rounds, spread):
    x = np.random.default_rng(rows + entries).integers(-spread, spread, (rows, 8))  # a small spread gives many ties
    x[rows // 2 :] //= 3
    df = spark.createDataFrame([(i, v.tolist(), i % 2 == 0, None) for i, v in enumerate(x)], "vec_id long, v array<long>, code2 boolean, near string").repartition(5)
    codes, books = vector_codes.vector_codes(df, parts=4, entries=entries, rounds=rounds)
    code, error, want = plain_codes(x, 4, entries, rounds)
    assert (books == want).all() and codes.columns == ["vec_id", "code2", "near", "code", "error"]
    assert {r.vec_id: (list(r.code), r.error) for r in codes.collect()} == {i: (code[i].tolist(), error[i]) for i in range(rows)}


def test_bounds_spare_comparisons_and_stay_true():
    rng = np.random.default_rng(3)
    x, entries = rng.integers(-400, 400, (2000, 4)), rng.integers(-400, 400, (64, 4))
    bounds, used = vector_codes.compare_all(x, entries, 16), []
    for size in (6, 3, 30, 0):
        moved = entries + rng.integers(-size, size + 1, entries.shape)
        bounds, depth = vector_codes.reassign(x, moved, np.nextafter(np.sqrt(((moved - entries) ** 2).sum(axis=1)), np.inf), bounds)
        entries = moved
        away = np.sqrt(vector_codes.squares(x, entries))
        assert (bounds.entry == vector_codes.squares(x, entries).argmin(axis=1)).all()
        assert (bounds.low <= np.take_along_axis(away, bounds.near, axis=1)).all()
        away[np.arange(2000)[:, None], np.column_stack([bounds.entry, bounds.near])] = np.inf
        assert (bounds.outer <= away.min(axis=1)).all()
        used.append((depth == 0).mean())
    assert used[-1] == 1 and used[1] > 0.6


def test_odd_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, v array<long>")
    assert vector_codes.vector_codes(none)[0].count() == 0
    for bad in ([[1, 2], [1, 2, 3, 4]], [[1, 2, 3]], [[2**40, 1]]):
        with pytest.raises(ValueError):
            vector_codes.vector_codes(spark.createDataFrame(list(enumerate(bad)), "vec_id long, v array<long>"), parts=2)
    twice = spark.createDataFrame([(1, [1, 2]), (1, [1, 2]), (None, [5, 9])], "vec_id long, v array<long>")
    assert Counter(tuple(r) for r in vector_codes.vector_codes(twice, parts=2, entries=2)[0].collect())[1, b"\1\1", 0] == 2


def plain_links(texts, percent):
    """Set sizes and the smallest row reachable over links, comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append(set(zip(words, words[1:], words[2:])) if len(words) > 2 else {tuple(words)} - {()})
    group = list(range(len(texts)))
    linked = [(i, j) for i in group for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    for _ in group:
        for i, j in linked:
            group[i] = group[j] = min(group[i], group[j])
    return [(len(s), g) for s, g in zip(sets, group)]


@pytest.fixture(scope="module")
def edited():
    """Families of texts with few and many edited words, passages shared by unrelated texts, and odd ones."""
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(1, 5)))
    passage, texts = [word() for _ in range(60)], []
    for size in (4, 9, 12, 40, 150, 400):
        base = [word() for _ in range(size)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 5, size // 8])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy[: rng.choice([size, size, size - 1])]))
    texts += [" ".join(passage + [word() for _ in range(rng.randint(1, 30))]) for _ in range(40)]
    return [*texts, None, "", " \n", None, "One", "one", "one two", "ONE\ttwo", "É é", "é É", " ".join(passage * 300), " ".join(passage * 301)]


@pytest.mark.parametrize(("percent", "limit"), [(90, 10**6), (90, 1500), (80, 1500), (70, 10**6)])
def test_linked_documents_match_all_pairs(spark, edited, percent, limit):
    rows = [(i, t, 7, 7, 7, "x", "x") for i, t in enumerate(edited)]
    docs = spark.createDataFrame(rows, CLASHING).repartition(6)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs, percent=percent, limit=limit).collect()}
    assert got == dict(enumerate(plain_links(edited, percent)))


def test_odd_documents_keep_their_rows(spark):
    docs = spark.createDataFrame([(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (9, "A b c d"), (None, None), (3, None)], "doc_id long, text string")
    got = Counter((r.doc_id, r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs).collect())
    assert got == {(5, 2, 5): 2, (None, 2, 5): 1, (9, 2, 5): 1, (None, 0, None): 1, (3, 0, 3): 1}
    assert shingle_join.similar_documents(docs.limit(0)).count() == 0


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


@pytest.mark.parametrize("least", [1, 6])
def test_spelling_variants_match_all_pairs(spark, least):
    rng = random.Random(least)
    counts = {"".join(rng.choices("abé", k=rng.randint(least, least + 4))): int(5 ** rng.uniform(1, 6)) for _ in range(400)}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {w: min(n, key=lambda x: (-counts[x], x)) for w, n in near.items() if n}
    form = {w: f for w, f in form.items() if counts[f] >= 5 * counts[w]}
    want = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        want.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    rows = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    assert {tuple(r) for r in spelling.spelling_variants(rows).collect()} == want
    assert spelling.spelling_variants(rows.limit(0)).count() == 0


def test_words_are_counted_over_all_texts(spark):
    texts = ["Straße STRASSE, élève-Élève x", None, "", "straße " * 3, "Straßen élève élève élève élève"]
    docs = spark.createDataFrame(list(enumerate(texts)), "word long, text string")
    got = {r.word: r.n for r in spelling.word_counts(docs, least_letters=5, least_count=4).collect()}
    assert got == {"straße": 4, "élève": 5}
