"""Documents that share nearly all of their word shingles: an exact join in the metric space of the Jaccard distance.

Distances to a few pivots cut a set of documents into Voronoi regions. By the triangle inequality a document can only
have partners in regions whose pivot is hardly farther than its own, so it is copied into those, and
every region is joined by itself in the same way.

Most documents have no shingle in common with any pivot, and then no pivot tells them apart. So documents
first fall into neighbourhoods, outside of which they cannot have partners, and the regions are made within those.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroframe.operators.components import connected_components
from hydroframe.session import materialize, table_path

SHINGLE_WORDS = 3
PERCENT = 90
PIVOTS = 8
# Shingles of a region that one task joins.
REGION_SHINGLES = 2_000_000
# How often larger regions are cut by pivots before their documents are compared block by block.
CUTS = 2
# Sizes of documents in one class differ by less than this factor. It must not be below 100 / PERCENT.
CLASS_RATIO = 1.25


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the text's different ``n``-word shingles, A-Z in lower case.

    A text of fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(words) < n:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), len(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    shingles = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        shingles = _mix(shingles + hashes[i : len(shingles) + i])
    return np.unique(shingles)


def neighbour_keys(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys of which any two linked, but different sets have one in common.

    Linked sets differ in at most ``(100 - percent) / percent`` of the smaller one's shingles. Dealt by hash over two
    segments more than that, they agree in at least two segments, and a key names a segment with its content. Empty segments say
    little, so they only count in pairs. The number of segments depends on the class of the smaller set's size; a set that can be the larger
    one of a pair has keys for the class below too.
    """
    size, least = len(shingles), percent / (100 - percent)
    if size < least:
        return np.zeros(0, np.uint64)
    level = int(np.log(size / least) / np.log(CLASS_RATIO) + 1e-9)
    levels = [level, level - 1] if level and size * percent / 100 <= least * CLASS_RATIO**level + 1e-6 else [level]
    keys = []
    for c in levels:
        count = int(CLASS_RATIO ** (c + 1) + 1e-6) + 2
        segments = ((shingles >> np.uint64(32)) % np.uint64(count)).astype(np.int64)
        content = np.zeros(count, np.uint64)
        np.add.at(content, segments, shingles)
        filled = np.bincount(segments, minlength=count) > 0
        names = _mix(np.arange(count, dtype=np.uint64) + np.uint64(c << 32))
        keys.append(_mix(content + names)[filled])
        keys += [_mix(names[i : i + 1] + names[j]) for i, j in combinations(np.flatnonzero(~filled), 2)]
    return np.concatenate(keys)


def _linked(shared: np.ndarray, union: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * union


class Sets:
    """Sets of one region side by side, to compare all of them with a pivot at once."""

    def __init__(self, sets: list[np.ndarray]):
        self.values = np.concatenate(sets)
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def compare(self, pivots: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Distance to each pivot, and whether the set is linked to it; a column for each pivot."""
        distance, linked = np.empty((len(self.sizes), len(pivots))), np.empty((len(self.sizes), len(pivots)), bool)
        for i, pivot in enumerate(pivots):
            at = np.minimum(np.searchsorted(pivot, self.values), len(pivot) - 1)
            shared = np.add.reduceat((pivot[at] == self.values).astype(np.int64), self.starts)
            union = self.sizes + len(pivot) - shared
            distance[:, i], linked[:, i] = 1 - shared / union, _linked(shared, union, percent)
        return distance, linked


def regions_of(distance: np.ndarray, percent: int) -> np.ndarray:
    """Which sets belong to the region of each pivot: those nearest to it, and those that can have a partner among them."""
    return distance <= distance.min(axis=1, keepdims=True) + 2 * (100 - percent) / 100 + 1e-9


def _merge(group: np.ndarray, rows: np.ndarray) -> None:
    """Give the groups of ``rows`` one number, the smallest of theirs."""
    numbers = np.unique(group[rows])
    if len(numbers) > 1:
        group[np.isin(group, numbers)] = numbers[0]


def linked_groups(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """Number of the first set that each set is connected to over links, found by cutting the sets into regions again and again.

    All links of a pivot are found when it is compared. A set that is linked to a pivot needs no more comparisons if every set that is
    not is too far from it: its other partners are connected over the pivot.
    """
    group, reach = np.arange(len(sets)), (100 - percent) / 100 + 1e-9
    todo = [group.copy()]
    while todo:
        rows = todo.pop()
        if (group[rows] == group[rows[:1]]).all():
            continue
        count = PIVOTS if len(rows) > 8 * PIVOTS else 1
        distance, linked = Sets([sets[r] for r in rows]).compare([sets[r] for r in rows[:count]], percent)
        for i in range(count):
            _merge(group, rows[linked[:, i]])
        far = np.where(linked, np.inf, distance).min(axis=0)
        open_rows = ~linked | (distance >= far - reach)
        open_rows[:count] = False
        inside = regions_of(distance, percent) & open_rows
        if inside.sum() <= 1.5 * len(rows):
            todo += [rows[inside[:, i]] for i in range(count)]
        else:  # the regions overlap so much that they save nothing
            todo.append(rows[open_rows.all(axis=1)])
    return group


def _sets_of(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(value, np.uint64) for value in column.to_pylist()]


def _join_regions(regions: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect the linked sets of each region; a region fits into one task."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), _sets_of(batch.column(2))))
        for _, region in groupby(rows, lambda row: row[0]):
            _, names, members = zip(*region)
            group, names = linked_groups(list(members), percent), np.array(names, np.int64)
            rest = group != np.arange(len(group))
            yield pa.RecordBatch.from_arrays([pa.array(names[rest]), pa.array(names[group[rest]])], names=["a", "b"])

    rows = regions.select("region", "name").join(sets.select("name", "shingles"), "name").select("region", "name", "shingles")
    return rows.repartition("region").sortWithinPartitions("region", "name").mapInArrow(join, "a long, b long")


def _cut(regions: DataFrame, sets: DataFrame, percent: int, limit: int) -> tuple[DataFrame, DataFrame]:
    """Links to the pivots of large regions, and the smaller regions around these pivots.

    A region's documents are dealt over tasks in slices, each of which meets the region's few pivots.
    """
    drawn = Window.partitionBy("region").orderBy(F.xxhash64("name", "region"), "name")
    pivots = regions.withColumn("pivot", F.row_number().over(drawn)).where(F.col("pivot") <= PIVOTS)
    pivots = materialize(pivots.join(sets.select("name", "shingles"), "name"), "pivots")
    slices = F.ceil(F.col("weight") / limit)
    sliced = regions.join(sets.select("name", "shingles"), "name").withColumn("slice", F.pmod(F.xxhash64("name"), slices))
    dealt = pivots.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)))

    def compare(members: pa.Table, centres: pa.Table) -> pa.Table:
        if not len(members):
            return pa.table({c: pa.array([], t) for c, t in zip(("region", "name", "centre", "distance", "linked"), (pa.int64(),) * 3 + (pa.float64(), pa.bool_()))})
        distance, linked = Sets(_sets_of(members["shingles"])).compare(_sets_of(centres["shingles"]), percent)
        row, pivot = np.nonzero(regions_of(distance, percent))
        return pa.table({"region": members["region"].take(pa.array(row)), "name": members["name"].take(pa.array(row)), "centre": centres["name"].take(pa.array(pivot)),
                         "distance": distance[row, pivot], "linked": linked[row, pivot]})

    found = sliced.groupBy("region", "slice").cogroup(dealt.groupBy("region", "slice")).applyInArrow(
        compare, "region long, name long, centre long, distance double, linked boolean")
    found = materialize(found, "distances")
    far = found.where("NOT linked").groupBy("region", "centre").agg(F.min("distance").alias("far"))
    left = found.join(far, ["region", "centre"]).where(~F.col("linked") | (F.col("distance") >= F.col("far") - (100 - percent) / 100 - 1e-9))
    left = left.join(pivots.select("region", "name"), ["region", "name"], "left_anti")
    return found.where("linked AND name != centre").select(F.col("name").alias("a"), F.col("centre").alias("b")), left.select(F.xxhash64("region", "centre").alias("region"), "name")


def _blocks(regions: DataFrame, limit: int) -> DataFrame:
    """Every pair of blocks of a large region as a region of its own."""
    count = F.ceil(2 * F.col("weight") / limit)
    block = F.pmod(F.xxhash64("name", F.lit(1)), count)
    pairs = regions.select("region", "name", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), count - 1)).alias("other"))
    return pairs.select(F.xxhash64("region", F.least("block", "other"), F.greatest("block", "other")).alias("region"), "name")


def set_links(regions: DataFrame, sets: DataFrame, percent: int = PERCENT, limit: int = REGION_SHINGLES) -> DataFrame:
    """Links ``(a, b)`` that connect the same sets as all links within the regions ``(region, name)`` do.

    ``sets`` has ``name``, the number ``n`` of shingles and ``shingles``. Regions of more than ``limit`` shingles are cut by pivots first.
    """
    links, cuts = [], 0
    while True:
        weight = regions.join(sets.select("name", "n"), "name").groupBy("region").agg(F.sum("n").alias("weight"))
        regions = materialize(regions.join(weight, "region"), "regions")
        links.append(materialize(_join_regions(regions.where(F.col("weight") <= limit), sets, percent), "links"))
        large = regions.where(F.col("weight") > limit)
        if not large.limit(1).count():
            return reduce(DataFrame.union, links)
        if cuts == CUTS:
            links.append(materialize(_join_regions(_blocks(large, limit), sets, percent), "links"))
            return reduce(DataFrame.union, links)
        to_pivots, regions = _cut(large, sets, percent, limit)
        links.append(to_pivots)
        cuts += 1


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(key, name)`` that connect the same names as all keys of the batch do, with one row for each different key.

    Names that share keys within the batch are tied to the smallest of them by a key of their own, and only that one has their keys. So a
    key of very many documents is not shuffled once for each of them.
    """
    for batch in batches:
        keys = [np.frombuffer(k, np.uint64) for k in batch.column("keys").to_pylist()]
        key = np.concatenate([*keys, np.zeros(0, np.uint64)])
        names, own = np.unique(batch.column("name").to_numpy(), return_inverse=True)
        name = np.repeat(own, [len(k) for k in keys])
        order = np.lexsort((name, key))
        key, name = key[order], name[order]
        again = np.flatnonzero((key[1:] == key[:-1]) & (name[1:] != name[:-1]))
        first = list(range(len(names)))

        def root(i: int) -> int:
            while first[i] != i:
                first[i] = i = first[first[i]]
            return i

        for a, b in np.unique(np.stack([name[again], name[again + 1]]), axis=1).T.tolist():
            a, b = sorted((root(a), root(b)))
            first[b] = a
        roots = np.array([root(i) for i in range(len(names))], np.int64)
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        tied = np.flatnonzero(roots != np.arange(len(names)))
        tie = _mix(names[roots[tied]].view(np.uint64) + np.uint64(1))
        out = np.concatenate([key[new], tie, tie]).view(np.int64), names[np.concatenate([roots[name[new]], tied, roots[tied]])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in out], names=["key", "name"])


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
    limit: int = REGION_SHINGLES,
) -> DataFrame:
    """Groups of documents linked by shared shingles: ``(id, n_shingles, component_id)``, one row per input row.

    Two documents are linked if their sets of ``shingle_words``-word shingles have at least ``percent`` hundredths of their
    union in common. ``component_id`` is the smallest id reachable over links. NULL, empty and blank texts have no shingles and
    are linked with nothing. Equal sets are joined as one. Repeated rows share their group; rows with a NULL id join
    a group, but cannot name it. Other columns are ignored.
    """

    @F.pandas_udf("n long, name long, keys binary")
    def summary(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text, shingle_words)
            name = np.uint64(xxhash.xxh64_intdigest(shingles.tobytes())).view(np.int64) if len(shingles) else None
            rows.append((len(shingles), name, neighbour_keys(shingles, percent).tobytes()))
        return pd.DataFrame({"n": [r[0] for r in rows], "name": pd.array([r[1] for r in rows], "Int64"), "keys": [r[2] for r in rows]})

    @F.pandas_udf("binary")
    def shingles_of(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(text, shingle_words).tobytes() for text in texts], dtype=object)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("check"))
    rows = materialize(texts.select("id", "check", summary("text").alias("s")).select("id", "check", "s.*"), "shingle-counts")
    keys = rows.where("length(keys) > 0").select("name", "keys").mapInArrow(_shared_keys, "key long, name long")
    near = keys.withColumn("first", F.min("name").over(Window.partitionBy("key"))).where("name != first")
    regions = materialize(connected_components(near.select(F.col("name").alias("a"), F.col("first").alias("b"))).select(F.col("component").alias("region"), F.col("node").alias("name")), "neighbourhoods")
    # one text of each set is read again for its shingles
    one = rows.join(regions, "name").groupBy("name", "n").agg(F.min(F.struct("id", "check")).alias("one"))
    one = one.select("name", "n", F.col("one.id").alias("one_id"), F.col("one.check").alias("one_check"))
    sets = texts.join(one, F.col("id").eqNullSafe(F.col("one_id")) & (F.col("check") == F.col("one_check"))).dropDuplicates(["name"])
    sets = materialize(sets.select("name", "n", shingles_of("text").alias("shingles")), "shingle-sets")
    groups = connected_components(set_links(regions, sets, percent, limit))
    member = rows.join(groups.withColumnRenamed("node", "name"), "name", "left").select("id", "n", "name", F.coalesce("component", "name").alias("component"))
    first = member.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("first"))
    named = member.join(first, "component", "left")
    return named.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("id")).alias("component_id"))


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shingles and group of near-equal documents of every document."""
    return similar_documents(spark.read.parquet(table_path(data_dir, "documents")))
