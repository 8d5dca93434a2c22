"""Exact top-k search by inner product with cover trees over queries and data."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hydroframe.session import materialize, table_path

TOP = 20
SCALE = 64
QUERY_EVERY = 20
SAMPLED_ROWS = 2048
CENTRES = 256
ROWS_PER_NODE = 2048
# Queries that search a data node together, so that it is sent to all of them once.
TEAM_ROWS = 65_536
NODE_SALTS = 16
MAX_SEARCH_TASKS = 10_000
LEAF = 128
NODE = "dim int, side string, node long, centre array<double>, radius double, floor double, rows int, ids binary, vectors binary, worst binary"


@dataclass
class Tree:
    """A cover-tree node: every row lies within ``radius`` of ``centre``, children halve the radius."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Tree]


def cover_tree(x: np.ndarray, rows: np.ndarray | None = None) -> Tree:
    """Index rows: centres more than half the parent's radius apart each take the rows nearest to them."""
    rows = np.arange(len(x)) if rows is None else rows
    here = x[rows]
    centre = here.mean(axis=0)
    away = np.linalg.norm(here - centre, axis=1)
    tree = Tree(centre, float(away.max()), rows, [])
    if len(rows) <= LEAF or tree.radius == 0:
        return tree
    nearest, owner, count = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64), 0
    start = int(away.argmax())
    while count < 16 and (count < 2 or nearest[start] > tree.radius / 2):
        d = np.linalg.norm(here - here[start], axis=1)
        closer = d < nearest
        owner[closer], nearest[closer] = count, d[closer]
        count += 1
        start = int(nearest.argmax())
    tree.children = [cover_tree(x, rows[owner == c]) for c in range(count) if (owner == c).any()]
    return tree


def bound(q: Tree, d: Tree) -> float:
    """Largest inner product that a row of ``q`` can have with a row of ``d``."""
    return float(q.centre @ d.centre) + q.radius * float(np.linalg.norm(d.centre)) + d.radius * float(
        np.linalg.norm(q.centre)
    ) + q.radius * d.radius


class QueryGroup:
    """Queries under one cover tree, with the best matches found so far.

    ``worst`` holds a score for each query that its kth best match is known to reach.
    """

    def __init__(self, queries: np.ndarray, ids: np.ndarray, worst: np.ndarray):
        self.queries, self.ids, self.worst = queries, ids, worst.astype(float)
        self.tree = cover_tree(queries)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)

    def matches(self) -> pd.DataFrame:
        scores, ids = (np.concatenate(x) for x in zip(*self.best))
        return pd.DataFrame({"query_id": np.repeat(self.ids, [len(v) for _, v in self.best]), "vec_id": ids, "score": scores})


def dual_search(group: QueryGroup, d_tree: Tree, data: np.ndarray, ids: np.ndarray, k: int) -> None:
    """Merge the rows of ``data``, indexed by ``d_tree``, into the ``k`` best matches of every query in the group, except the query itself.

    Pairs of nodes are visited from the highest bound down; a pair is discarded if its
    bound is below the worst kth score in the query node. Ties go to smaller ids.
    """
    queries, query_ids, worst, best = group.queries, group.ids, group.worst, group.best
    heap, tick = [(-bound(group.tree, d_tree), 0, group.tree, d_tree)], 0
    while heap:
        high, _, q, d = heapq.heappop(heap)
        if -high + 1e-6 * abs(high) + 1e-6 < worst[q.rows].min():
            continue
        if q.children or d.children:
            split_q = q.children and (q.radius >= d.radius or not d.children)
            for a, b in [(c, d) for c in q.children] if split_q else [(q, c) for c in d.children]:
                tick += 1
                heapq.heappush(heap, (-bound(a, b), tick, a, b))
            continue
        scores = (queries[q.rows] @ data[d.rows].T).astype(np.int64)
        wanted = (scores >= worst[q.rows, None]) & (query_ids[q.rows, None] != ids[None, d.rows])
        for i in np.flatnonzero(wanted.any(axis=1)):
            at, hit = q.rows[i], wanted[i]
            s, v = np.append(best[at][0], scores[i][hit]), np.append(best[at][1], ids[d.rows[hit]])
            order = np.lexsort((v, -s))[:k]
            best[at] = s[order], v[order]
            if len(order) == k:
                worst[at] = max(worst[at], s[order[-1]])


def drawn_rows(data: DataFrame, size: int = SAMPLED_ROWS) -> DataFrame:
    """``size`` vectors of each length (all, if fewer), chosen by hash.

    Rows are thinned to about twice that many where they lie, so ranking them stays small at any number of rows.
    """
    data = data.withColumn("dim", F.size("v"))
    counts = data.groupBy("dim").agg(F.count("*").alias("n"))
    order = F.xxhash64("vec_id")
    thinned = data.join(counts, "dim").where(F.pmod(order, F.col("n")) < 2 * size)
    rank = F.row_number().over(Window.partitionBy("dim").orderBy(order, "vec_id"))
    return thinned.withColumn("rank", rank).where(F.col("rank") <= size).select("vec_id", "v")


def _nearest_of(centres: dict[int, np.ndarray], count: int) -> Callable[[Column], Column]:
    """The numbers of the two nearest of the first ``count`` centres, as one number below ``count * count``."""

    @F.pandas_udf("long")
    def nearest(vectors: pd.Series) -> pd.Series:
        cells = np.zeros(len(vectors), np.int64)
        sizes = vectors.map(len).to_numpy()
        for dim in np.unique(sizes):
            x, some = np.stack(vectors[sizes == dim]).astype(float), centres[int(dim)][:count]
            away = (some**2).sum(axis=1) - 2 * x @ some.T
            first = away.argmin(axis=1)
            away[np.arange(len(x)), first] = np.inf
            cells[sizes == dim] = first * count + away.argmin(axis=1)
        return pd.Series(cells)

    return nearest


def _pack(x: np.ndarray) -> bytes:
    """Whole numbers in 4 bytes each where they fit, else in 8."""
    small = len(x) == 0 or np.abs(x).max() < 2**31
    return x.astype(np.int32 if small else np.float64).tobytes()


def _unpack(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, np.int32 if len(data) == rows * 4 else np.float64).astype(float)


def _nodes(rows: DataFrame, sample: dict[int, np.ndarray], k: int, side: str) -> DataFrame:
    """Top level of the index: rows near the same centre, packed into nodes of about ``ROWS_PER_NODE``.

    Where there are too few centres for that, the second nearest one divides the rows of a centre further.
    """
    needed = rows.count() // ROWS_PER_NODE
    centres = min(CENTRES, max(1, needed))
    cell = _nearest_of(sample, centres)("v")
    placed = rows.select("vec_id", "v", F.size("v").alias("dim"), (cell if needed > CENTRES else F.floor(cell / centres)).alias("cell"))
    placed = materialize(placed, "cells")
    counts = placed.groupBy("dim", "cell").agg(F.count("*").alias("n"))
    parts = F.ceil(F.col("n") / ROWS_PER_NODE)
    placed = placed.join(counts, ["dim", "cell"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), parts))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        x = np.stack(group["v"]).astype(float)
        centre = x.mean(axis=0)
        worst = np.full(len(x), -np.inf)
        dim = int(group["dim"].iloc[0])
        if side == "query" and len(sample[dim]) > k:
            # one of the sampled rows may be the query itself, so the next best one counts
            worst = np.partition(x @ sample[dim].T, -(k + 1), axis=1)[:, -(k + 1)]
        node = int(group["cell"].iloc[0]) << 32 | int(group["part"].iloc[0])
        packed = [group["vec_id"].to_numpy(np.int64).tobytes(), _pack(x), worst.tobytes()]
        radius = float(np.linalg.norm(x - centre, axis=1).max())
        row = [dim, side, node, centre, radius, float(worst.min()), len(x), *packed]
        return pd.DataFrame([row], columns=[c.split()[0] for c in NODE.split(", ")])

    return placed.groupBy("dim", "cell", "part").applyInPandas(pack, NODE)


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """Exact ``k`` highest integer inner products of every query: ``(query_id, rank, vec_id, score)``.

    Both inputs have ``vec_id`` and ``v``, an array of whole numbers below 2^53 / length in product.
    A row is no match of a query with the same id; ties go to smaller ids; rows only
    match rows of the same length. Repeated rows count once, as queries and as matches; of queries with the same id and different
    vectors only the smallest vector is searched. Of equal vectors only the ``k + 1`` smallest ids are
    searched, which are all that can be among the results, so a vector
    that very many rows share costs no more than others.

    Queries and data are indexed alike in nodes with a centre and a covering radius. A score that the
    kth match of each query surely reaches comes from ``SAMPLED_ROWS`` rows of the data. Pairs
    of nodes whose bound is below it are discarded before any vectors meet; the others are searched by
    cover trees. Query nodes near each other form a team of about ``TEAM_ROWS`` queries, to which a data node is sent once. A team meets its data
    nodes from the highest bound down, so that most are
    discarded by what was found before. They are dealt over just as many tasks as keep the
    cluster busy, each of which returns at most ``k`` matches a query.
    """
    same = Window.partitionBy("v").orderBy("vec_id")
    data = vectors.select("vec_id", "v").withColumn("copy", F.dense_rank().over(same)).where(F.col("copy") <= k + 1)
    data = materialize(data.drop("copy").dropDuplicates(["v", "vec_id"]), "vectors")
    drawn = drawn_rows(data).collect()
    sample: dict[int, np.ndarray] = {}
    for dim in {len(r["v"]) for r in drawn}:
        sample[dim] = np.array([r["v"] for r in drawn if len(r["v"]) == dim], float)
    queries = queries.where(F.size("v").isin(list(sample))) if sample else queries.where("false")
    queries = materialize(queries.groupBy("vec_id").agg(F.min("v").alias("v")), "queries")
    teams = max(1, min(CENTRES, -(-queries.count() // TEAM_ROWS)))
    q, d = (materialize(_nodes(rows, sample, k, side), f"{side}-nodes") for rows, side in ((queries, "query"), (data, "data")))
    q = materialize(q.withColumn("team", F.floor(_nearest_of(sample, teams)("centre") / teams)), "teams")
    highest = (
        _dot("q.centre", "d.centre")
        + F.col("q.radius") * F.sqrt(_dot("d.centre", "d.centre"))
        + F.col("d.radius") * F.sqrt(_dot("q.centre", "q.centre"))
        + F.col("q.radius") * F.col("d.radius")
    )
    outline = [F.col(c) for c in ("dim", "node", "centre", "radius", "floor")]
    salt = F.explode(F.sequence(F.lit(0), F.lit(NODE_SALTS - 1))).alias("salt")
    asking = q.select(*outline, "team", salt).alias("q")
    asked = d.select(*outline, F.pmod(F.hash("node"), F.lit(NODE_SALTS)).alias("salt")).alias("d")
    close = (F.col("q.dim") == F.col("d.dim")) & (F.col("q.salt") == F.col("d.salt")) & (highest + F.abs(highest) * 1e-9 + 1e-6 >= F.col("q.floor"))
    shares = -(-2 * vectors.sparkSession.sparkContext.defaultParallelism // teams)
    wanted = asking.join(asked, close).groupBy("q.dim", "q.team", "d.node").agg(F.max(highest).alias("highest"))
    content = [F.col(c) for c in ("centre", "radius", "ids", "vectors", "worst")]
    sent = wanted.join(d.select("dim", "node", *content), ["dim", "node"]).select(
        "dim", "team", F.pmod(F.xxhash64("node"), F.lit(shares)).cast("int").alias("share"), F.lit(1).alias("turn"), "highest", *content)
    share = F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share")
    key = ["dim", "team", "share"]
    met = q.select("dim", "team", share, F.lit(0).alias("turn"), F.lit(0.0).alias("highest"), *content).unionByName(sent)
    met = met.repartition(min(MAX_SEARCH_TASKS, 2 * teams * shares), *key).sortWithinPartitions(*key, "turn", F.desc("highest"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (p for batch in batches for p in batch.itertuples(index=False))
        for _, members in groupby(rows, lambda p: (p.dim, p.team, p.share)):
            groups = []
            for p in members:
                ids = np.frombuffer(p.ids, np.int64)
                x = _unpack(p.vectors, len(ids) * p.dim).reshape(-1, p.dim)
                if p.turn == 0:
                    groups.append(QueryGroup(x, ids, np.frombuffer(p.worst)))
                    continue
                node = Tree(np.asarray(p.centre), p.radius, ids, [])
                near = [g for g in groups if (high := bound(g.tree, node)) + abs(high) * 1e-9 + 1e-6 >= g.worst.min()]
                if near:
                    tree = cover_tree(x)
                    for group in near:
                        dual_search(group, tree, x, ids, k)
            for group in groups:
                yield group.matches()

    found = met.mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def whole_numbers(embedding: str, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of every component; NULL if the vector is NULL or has a NULL or non-finite component."""
    parts = F.transform(embedding, lambda x: x.cast("double") * scale)
    bad = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(F.size(parts) == 0, None).when(~F.coalesce(bad, F.lit(True)), F.transform(parts, lambda x: F.floor(x)))


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every 20th embedding among all others."""
    rows = spark.read.parquet(table_path(data_dir, "embeddings"))
    rows = rows.select("vec_id", whole_numbers("embedding").alias("v")).where("v is not null and vec_id is not null")
    return top_matches(rows, rows.where(F.col("vec_id") % QUERY_EVERY == 0))
