"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.operators.components import connected_components
from hydroframe.session import materialize, table_path

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
PIVOTS = 8


def fingerprint_of(text: str | None, n: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's ``n``-word shingles, ASCII letters in lower case.

    Repeated shingles count as often as they occur. A text of fewer words is one
    shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(n)))) if len(words) >= n else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(g, HASH_SEED) for g in grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        block = hashes[at : at + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, n: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed bigint with the same 64 bits."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, n) for t in texts], np.uint64).view(np.int64))

    return simhash(text)


def _pivots(count: int) -> list[int]:
    """Reference fingerprints: the hashes of 0, 1, 2, ... (evenly spread over the 64-bit space)."""
    return [int(np.uint64(xxhash.xxh64_intdigest(str(i), HASH_SEED)).view(np.int64)) for i in range(count)]


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, pivots: int = PIVOTS) -> DataFrame:
    """All pairs ``(a, b)`` of the distinct bigints in ``print`` that differ in 1 to ``max_bits`` bits.

    Distances of every fingerprint to the reference fingerprints are tabled
    once. By the triangle inequality two fingerprints can only be ``max_bits``
    apart if none of their table entries differ by more, which discards a pair
    without comparing it; survivors are verified on all 64 bits.

    Pairs meet on a key that leaves out ``max_bits`` of ``max_bits + 3`` bit
    blocks: the differing bits of a true pair always fit into the blocks left out
    by one of the keys, so no link is lost, and a key keeps about 38 bits, so a
    crowd of near copies is spread over many small groups.
    """
    blocks = max_bits + 3
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = []
    for out in combinations(range(blocks), max_bits):
        mask = sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in range(blocks) if i not in out)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    table = F.array(*(F.bit_count(F.col("print").bitwiseXOR(F.lit(p))).cast("byte") for p in _pivots(pivots)))
    packed = sum(
        (F.shiftleft(table[i].cast("long"), 7 * i) for i in range(1, pivots)), table[0].cast("long")
    )
    keyed = prints.select(
        F.col("print"),
        packed.alias("table"),
        F.explode(F.array(*(F.struct(F.lit(i).alias("block"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)))).alias("key"),
    ).select("key.block", "key.bits", "print", "table")
    a, b = keyed.alias("a"), keyed.alias("b")

    def entry(side: str, i: int) -> Column:
        return F.shiftright(F.col(f"{side}.table"), 7 * i).bitwiseAND(F.lit(127))

    near = F.greatest(*(F.abs(entry("a", i) - entry("b", i)) for i in range(pivots))) <= max_bits
    exact = F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print"))) <= max_bits
    return a.join(
        b,
        (F.col("a.block") == F.col("b.block"))
        & (F.col("a.bits") == F.col("b.bits"))
        & (F.col("a.print") < F.col("b.print"))
        & near
        & exact,
    ).select(F.col("a.print").alias("a"), F.col("b.print").alias("b"))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Group documents whose fingerprints are linked: ``(id, print, component_id)``, one row per input row.

    Fingerprints at most ``max_bits`` bits apart are linked; ``component_id`` is
    the smallest id reachable over links. Equal fingerprints meet as one before
    any comparison, so copies never form pairs. A NULL or empty text has
    fingerprint 0, which is linked like any other. Rows with a NULL id join a
    group but cannot name it. Repeated rows share their group. Other columns are
    ignored.
    """
    prints = materialize(
        docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("print")),
        "prints",
    )
    first = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-prints")
    linked = connected_components(linked_fingerprints(first.select("print"), max_bits))
    # a component is named by its smallest fingerprint until the smallest id in it is known
    member = first.join(linked.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    named = member.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = member.join(named, "component").select("print", "component_id")
    return prints.join(groups, "print").select(F.col("doc_id").alias(id_col), "print", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, with all its columns.

    Rows without an id stay. Rows that share an id stay together if one of them is the first of its group.
    """
    groups = near_duplicates(docs, id_col, text_col)
    copy = F.bool_and(F.col(id_col) != F.col("component_id")).alias("copy")
    copies = materialize(groups.groupBy(id_col).agg(copy).where("copy").select(id_col), "copies")
    return docs.join(copies, id_col, "left_anti").select(docs.columns)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (hex) and near-duplicate group of every document."""
    groups = near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
