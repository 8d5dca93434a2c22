"""Short codes of vectors: every part of a vector is replaced by the nearest entry of a learned codebook.

Learning repeats two steps: find the nearest entry of every part, then move the entries to the middle of
their parts. From the second round on most parts keep their entry. Bounds kept from the round before
prove that without computing distances (Drake and Hamerly's adaptive bounds).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.llm.nearest import whole_numbers
from hydroframe.session import materialize, table_path

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Share of the parts whose next bounds must suffice; the others are compared with all entries.
SERVED = 0.99
STATE = "row {row}, v array<bigint>, entry binary, near binary, low binary, outer binary, used int"


class Bounds(NamedTuple):
    """What is known of one part of many vectors.

    ``entry`` is the nearest entry. ``near`` are the ``b`` next ones, ``low`` ascending lower bounds of their
    distances, and no entry outside ``near`` is nearer than ``outer``.
    """

    entry: np.ndarray
    near: np.ndarray
    low: np.ndarray
    outer: np.ndarray


def squares(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between whole numbers, which doubles hold without loss below 2^53."""
    x, entries = x.astype(float), entries.astype(float)
    return ((x**2).sum(axis=1)[:, None] - 2 * x @ entries.T + (entries**2).sum(axis=1)).astype(np.int64)


def _below(distances: np.ndarray) -> np.ndarray:
    """Distances rounded down to single precision, so that they stay lower bounds."""
    return np.nextafter(distances.astype(np.float32), np.float32(-np.inf))


def compare_all(x: np.ndarray, entries: np.ndarray, b: int) -> Bounds:
    """Nearest entry (ties to the lower index) and fresh bounds, from the distances to all entries."""
    k = len(entries)
    ranked = np.sort(squares(x, entries) * k + np.arange(k), axis=1)[:, : b + 2]
    order, low = ranked % k, _below(np.sqrt(ranked // k))
    outer = low[:, b + 1] if k > b + 1 else np.full(len(x), np.inf, np.float32)
    return Bounds(order[:, 0], order[:, 1 : b + 1], low[:, 1 : b + 1], outer)


def reassign(x: np.ndarray, entries: np.ndarray, moved: np.ndarray, old: Bounds) -> tuple[Bounds, np.ndarray]:
    """The bounds after the entries moved by ``moved``, and how many of ``near`` each part had to be compared with.

    A part keeps its entry if that is nearer than every lower bound. Otherwise the entries whose bounds it reaches
    are compared in whole numbers, or all entries if it reaches the outer bound.
    """
    k, b = len(entries), old.near.shape[1]
    low = np.column_stack([old.low - moved[old.near], old.outer - moved.max()])
    low = _below(np.minimum.accumulate(low[:, ::-1], axis=1)[:, ::-1])
    square = ((x - entries[old.entry]) ** 2).sum(axis=1)
    used = (low <= np.sqrt(square)[:, None]).sum(axis=1)
    entry, near, low, outer = old.entry.copy(), old.near.copy(), low[:, :b].copy(), low[:, b].copy()
    some = np.flatnonzero((used > 0) & (used <= b))
    if len(some):
        reached = np.arange(b) < used[some, None]
        rivals = np.column_stack([entry[some], near[some]])
        keys = ((x[some, None] - entries[rivals]) ** 2).sum(axis=2) * k + rivals
        keys[:, 1:][~reached] = np.iinfo(np.int64).max  # entries out of reach keep their places and bounds
        ranked = np.sort(keys, axis=1)
        entry[some] = ranked[:, 0] % k
        near[some] = np.where(reached, ranked[:, 1:] % k, near[some])
        low[some] = np.where(reached, _below(np.sqrt(ranked[:, 1:] // k)), low[some])
    rest = np.flatnonzero(used > b)
    if len(rest):
        fresh = compare_all(x[rest], entries, b)
        entry[rest], near[rest], low[rest], outer[rest] = fresh
    return Bounds(entry, near, low, outer), used


def _pack(rows: np.ndarray) -> pa.Array:
    """One binary value per row of an array."""
    rows = np.ascontiguousarray(rows).reshape(len(rows), -1)
    size = rows.shape[1] * rows.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), len(rows), [None, pa.py_buffer(rows)]).cast(pa.binary())


def _unpack(column: pa.Array, dtype: type, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), *shape)


def _parts(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    values = batch.column("v").flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(batch), parts, -1)


def _assign(codebooks: np.ndarray, moved: np.ndarray | None, kept: int, b: int) -> Callable:
    """A step over batches of vectors: bounds for ``codebooks``, from scratch or from ``kept`` bounds a part of which ``b`` stay."""
    parts = len(codebooks)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, used = _parts(batch, parts), np.zeros(len(batch), np.int32)
            if moved is None:
                found = [compare_all(x[:, p], codebooks[p], b) for p in range(parts)]
            else:
                entry, near = _unpack(batch.column("entry"), np.uint8, parts), _unpack(batch.column("near"), np.uint8, parts, kept)
                low, outer = _unpack(batch.column("low"), np.float32, parts, kept), _unpack(batch.column("outer"), np.float32, parts)
                found = []
                for p in range(parts):
                    old = Bounds(entry[:, p].astype(np.int64), near[:, p, :b].astype(np.int64), low[:, p, :b], low[:, p, b] if b < kept else outer[:, p])
                    new, depth = reassign(x[:, p], codebooks[p], moved[p], old)
                    found.append(new)
                    used = np.maximum(used, depth.astype(np.int32))
            entry, near, low, outer = (np.stack(values, axis=1) for values in zip(*found))
            packed = [_pack(entry.astype(np.uint8)), _pack(near.astype(np.uint8)), _pack(low), _pack(outer), pa.array(used)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("v"), *packed], names=["row", "v", "entry", "near", "low", "outer", "used"])

    return step


def _middles(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry moved to the componentwise ``floor(sum / count)`` of its parts; entries without parts stay."""
    parts, k, width = codebooks.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * k, width + 1), np.int64)
        for batch in batches:
            slots = _unpack(batch.column("entry"), np.uint8, parts).astype(np.int64) + np.arange(parts) * k
            np.add.at(sums[:, :width], slots, _parts(batch, parts))
            np.add.at(sums[:, width], slots, 1)
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], names=["at", "total"])

    # one row per component of an entry, however many vectors there are
    rows = state.select("v", "entry").mapInArrow(totals, "at long, total long").groupBy("at").agg(F.sum("total").alias("total")).collect()
    sums = np.zeros(parts * k * (width + 1), np.int64)
    sums[[r["at"] for r in rows]] = [r["total"] for r in rows]
    sums = sums.reshape(parts, k, width + 1)
    count = sums[:, :, width:]
    return np.where(count > 0, sums[:, :, :width] // np.maximum(count, 1), codebooks)


def vector_codes(
    vectors: DataFrame, order: str = "vec_id", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all rows, and the codebooks as whole numbers by part, entry and position.

    ``vectors`` has ``v``, an array of whole numbers that is not NULL and has no NULL in it. Its other columns
    are returned with ``code``, one byte for each part, and ``error``, the squared distance between the vector and
    its code. Vectors are cut into ``parts`` equal pieces, each with a codebook of its own (at most 256 entries). A codebook starts as the
    pieces of the first rows by ``order`` (NULL last, ties by vector; all rows, if there are fewer than ``entries``) and moves
    ``rounds`` times. Repeated rows count each time; no rows give no codes and an empty codebook.
    All vectors must have one length that ``parts`` divides, and be short enough for exact distances; else it is an error.

    Between rounds the bounds are written as a table beside the vectors, so a lost executor costs one round at most.
    How many bounds are used adapts to how many were needed in the round before.
    """
    others = [c for c in vectors.columns if c != "v"]
    rows = vectors.select(F.struct(*others).alias("row"), F.col("v").cast("array<bigint>").alias("v"))
    largest = F.max(F.greatest(F.array_max("v"), -F.array_min("v")))
    shape = rows.agg(F.min(F.size("v")).alias("least"), F.max(F.size("v")).alias("most"), largest.alias("largest")).first()
    if shape["most"] is None:
        return vectors.select(*others, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    if shape["least"] != shape["most"] or shape["most"] % parts or not shape["most"]:
        raise ValueError(f"vectors of {shape['least']} to {shape['most']} components cannot be cut into {parts} equal parts")
    if shape["most"] // parts * (2 * shape["largest"]) ** 2 * entries >= 1 << 53:
        raise ValueError(f"components up to {shape['largest']} are too large for exact distances")
    first = rows.orderBy(F.col(f"row.{order}").asc_nulls_last(), "v").limit(entries).select("v").collect()
    codebooks = np.array([r["v"] for r in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    schema = STATE.format(row=rows.schema["row"].dataType.simpleString())
    kept = b = min(len(first) - 1, max(1, entries // 4))
    state, moved = rows, None
    for _ in range(rounds):
        state = materialize(state.mapInArrow(_assign(codebooks, moved, kept, b), schema), "vector-bounds")
        kept = b
        if moved is not None:
            b = max(min(1, b), min(b, state.agg(F.percentile_approx("used", F.lit(SERVED), F.lit(1000))).first()[0]))
        before, codebooks = codebooks, _middles(state, codebooks)
        moved = np.nextafter(np.sqrt(((codebooks - before) ** 2).sum(axis=2)), np.inf)
    assign = _assign(codebooks, moved, kept, b)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in assign(batches):
            x, code = _parts(batch, parts), _unpack(batch.column("entry"), np.uint8, parts)
            error = ((x - codebooks[np.arange(parts), code]) ** 2).sum(axis=(1, 2))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("entry"), pa.array(error)], names=["row", "code", "error"])

    row = schema.split(", v array")[0]
    return state.mapInArrow(encode, f"{row}, code binary, error long").select("row.*", "code", "error"), codebooks


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of all embeddings of its label, and a digest of the codebooks."""
    rows = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = rows.select("vec_id", "label", whole_numbers("embedding", SCALE).alias("v")).where("v IS NOT NULL")
    codes, codebooks = vector_codes(vectors)
    codes = materialize(codes, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
