"""The corpus jobs and the pipeline on small made-up tables, column by column against plain computations."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

import corpus_pipeline
from hydroframe.llm import mixing, packing, quality, secret_scan, simhash, warc

# A made-up credential.
SECRET = "secret = 'made-up-for-the-test'"


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """A folder with ``documents``, ``labels`` and ``pages``, and the documents by id.

    Source ``a`` is too small for its share. Documents 100 to 104 repeat document 0, 105 to 109 are too short, 110 has no text.
    """
    rng = random.Random(21)

    def prose():
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))).capitalize() for _ in range(rng.randint(60, 200)))

    texts = [prose() + (f" {SECRET} end" if i % 9 == 4 else "") for i in range(100)]
    texts += [texts[0]] * 5 + ["Too Short"] * 5 + [None]
    sources = ["a" if i in (1, 2) else "bcd"[i % 3] if i % 4 else None for i in range(len(texts))]
    folder = tmp_path_factory.mktemp("corpus")
    ids = list(range(len(texts)))
    lengths = [len(t or "") for t in texts]
    pq.write_table(pa.table({"doc_id": ids, "text": texts, "lang": ["xx"] * len(ids), "source": sources, "n_chars": lengths}), folder / "documents.parquet")
    pq.write_table(pa.table({"doc_id": ids[:60], "quality": [1] * 60, "toxic": [0] * 60}), folder / "labels.parquet")
    pages = {"page_id": [1, 2, 3, 4], "url": ["u", None, "v", "w"], "html": ["<p>é", "<p>é", None, "x"]}
    pq.write_table(pa.table(pages), folder / "pages.parquet")
    return str(folder), dict(zip(ids, zip(texts, sources)))


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_targets(sizes):
    """Share out all words by weight; whoever is above three times its size gets that, and the rest is shared anew."""
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, left = {}, dict(sizes)
    while True:
        share = (sum(sizes.values()) - sum(full.values())) / sum(weight[s] for s in left)
        above = [s for s in left if weight[s] * share > 3 * sizes[s]]
        if not above:
            return full | {s: weight[s] * share for s in left}
        for s in above:
            full[s] = 3 * left.pop(s)


def test_fingerprints(spark, corpus):
    folder, docs = corpus
    rows = simhash.simhash_groups(spark, folder)
    assert rows.columns[:3] == ["doc_id", "fingerprint", "component_id"]
    for r in rows.collect():
        w = plain_words((docs[r.doc_id][0] or "").lower())
        hashes = [xxhash.xxh64(" ".join(w[i : i + 3]).encode(), seed=42).intdigest() for i in range(max(1, len(w) - 2))] if w else []
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert r.fingerprint == f"{bits:016x}"
        assert r.component_id == (0 if 100 <= r.doc_id < 105 else 105 if 105 <= r.doc_id < 110 else r.doc_id)


def test_secret_report(spark, corpus):
    folder, docs = corpus
    for r in secret_scan.secret_report(spark, folder).collect():
        text = docs[r.doc_id][0] or ""
        at = text.find(SECRET)
        known = "" if at < 0 else f"assign:{at}:{at + len(SECRET) - 1}"
        assert (r.n_assign, r.n_access, r.n_hex) == (int(at >= 0), 0, 0)
        assert r.base_sha256 == hashlib.sha256(known.encode()).hexdigest() and r.spans == known


def test_page_archives(spark, corpus):
    rows = {r.page_id: r for r in warc.page_archives(spark, corpus[0]).collect()}
    payloads = {1: "<p>é", 2: "<p>é", 3: "", 4: "x"}
    for i, text in payloads.items():
        digest = base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(text.encode()), digest)
    assert [(rows[i].record_type, rows[i].refers_to) for i in payloads] == [("revisit", 2), *[("response", None)] * 3]


def test_quality_report(spark, corpus):
    folder, docs = corpus
    for r in quality.quality_report(spark, folder).collect():
        w = plain_words(docs[r.doc_id][0])
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {j for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), 0, 0, len(repeated))
        assert r.base_failed == (len(w) < 50) and not (r.base_failed and r.kept)


def test_mix_is_the_sorted_queue_cut_at_the_budget(spark, corpus):
    folder, docs = corpus
    rows = mixing.source_mix(spark, folder).collect()
    sizes = defaultdict(int)
    for r in rows:
        assert r["size"] == len(plain_words(docs[r.doc_id][0]))
        sizes[r.source] += r["size"]
    targets = plain_targets(sizes)
    assert targets["a"] == 3 * sizes["a"]
    passes = []
    for source, target in targets.items():
        sent = 0
        queue = sorted((r for r in rows if r.source == source and r["size"]), key=lambda r: r.finish)
        for r in queue:
            sent += r["size"]
            assert (r.source_size, r.target, r.finish) == (sizes[source], pytest.approx(target), pytest.approx(sent / target))
            passes += [((sent - r["size"] / 2 + k * sizes[source]) / target, r["size"], r.doc_id, k) for k in range(3)]
    budget, cut = sum(sizes.values()), set()
    for _, size, doc_id, k in sorted(passes):
        budget -= size
        if budget < 0:
            break
        cut.add((doc_id, k))
    taken = {(r.doc_id, k) for r in rows if r["size"] for k in range(r.taken // r["size"])}
    assert len(taken ^ cut) <= len(targets)  # each source may round its last document the other way


def test_pipeline(spark, corpus):
    folder, docs = corpus
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "near-duplicates", "secrets", "mixing", "packing"]
    table = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.quality_rules(spark, table, folder)
    assert kept.columns == table.columns and not {r.doc_id for r in kept.collect()} & set(range(105, 111))
    masked = {r.doc_id: r for r in corpus_pipeline.secrets(spark, table, folder).collect()}
    assert all(SECRET not in (r.text or "") and len(r.text or "") == (r.n_chars or 0) for r in masked.values())
    got = Counter()
    for r in corpus_pipeline.run(spark, folder).collect():
        got[r.doc_id] += r.length
    assert 60 < len(got) and max(got) < 100  # copies and short documents are gone
    # masking joins no words but those of a secret, so each document is there whole, up to three times
    for i, n in got.items():
        size = len(plain_words((docs[i][0] or "").replace(SECRET[:-1], secret_scan.MASK)))
        assert n in (size, 2 * size, 3 * size)


def test_sequences_hold_every_word(spark, corpus):
    folder, docs = corpus
    got = Counter()
    for r in packing.sequence_packing(spark, folder).collect():
        got[r.doc_id] += r.length
    assert got == {i: len(plain_words(text)) for i, (text, _) in docs.items()}
