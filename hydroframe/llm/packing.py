"""Best-fit packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.llm.text import word_count
from hydroframe.session import materialize, table_path

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)
PIECES_PER_GROUP = 4096
# Attention makes a position of a sequence of this length twice as dear as a lone one.
ATTENTION_LENGTH = 32_768


def sequence_cost(length: int) -> float:
    """Training cost of one sequence: linear layers plus attention."""
    return length * (1 + length / ATTENTION_LENGTH)


class Unplanned:
    """Pieces that no open bin counts on yet, by size."""

    def __init__(self, sizes: np.ndarray) -> None:
        self.counts = Counter(sizes.tolist())
        self.present = sum(1 << size for size in self.counts)  # bit s is set while a piece of size s is left

    def fill(self, size: int, length: int) -> tuple[int, list[tuple[int, int]]]:
        """Units that a bin of this length gets if it opens with ``size``, and the other pieces as (size, number)."""
        room = largest = length - size
        taken = []
        while fitting := self.present & ((2 << largest) - 1):
            other = fitting.bit_length() - 1
            number = min(self.counts[other], room // other)
            taken.append((other, number))
            room -= number * other
            largest = min(room, other - 1)
        return length - room, taken

    def take(self, size: int, number: int = 1) -> None:
        left = self.counts[size] = max(0, self.counts[size] - number)
        if not left:
            self.present &= ~(1 << size)


def best_fit(sizes: np.ndarray, costs: dict[int, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces into bins; returns each piece's bin, its offset there, and every bin's length.

    Pieces go largest first into the open bin they fill best. If none has room, a bin opens. Each
    permitted length is tried with the pieces that no other bin counts on, and the one that costs
    least per unit it would really hold is taken. At the end every bin shrinks to the shortest
    permitted length that holds its contents.
    """
    lengths = sorted(costs)
    unplanned = Unplanned(sizes)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    capacity: list[int] = []
    used: list[int] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while an open bin has room for exactly r more
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            unplanned.take(size)
            trials = {n: unplanned.fill(size, n) for n in lengths if n >= size}
            best = min(trials, key=lambda n: (costs[lengths[bisect_left(lengths, trials[n][0])]] / trials[n][0], -n))
            for other in trials[best][1]:
                unplanned.take(*other)
            at, room = len(used), best
            capacity.append(best)
            used.append(0)
        bins[i], offsets[i] = at, used[at]
        used[at] += size
        if room > size:
            by_room.setdefault(room - size, []).append(at)
            rooms |= 1 << (room - size)
    final = np.array(lengths)[np.searchsorted(lengths, used)] if used else np.zeros(0, np.int64)
    return bins, offsets, final


def pack(
    rows: DataFrame,
    id_col: str = "doc_id",
    size_col: str = "size",
    costs: dict[int, float] | None = None,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign every row's ``size`` units to training sequences, whole and without overlap.

    ``costs`` maps the permitted lengths to the cost of one sequence. A row larger than the longest
    one is cut into pieces of that length. Returns one row per piece: the id, ``start`` (first unit
    of the piece), ``length``, ``bin_id``, ``bin_length`` and ``bin_offset``. A row of size 0 or NULL
    keeps one piece of length 0 without a bin. Repeated rows are packed one by one.

    Pieces are dealt evenly into groups of about ``pieces_per_group``, each packed on its own; only
    the last bins of a group can stay unfilled, and those shrink to their contents.
    """
    costs = costs or {n: sequence_cost(n) for n in SEQUENCE_LENGTHS}
    longest = max(costs)
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("long")
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(size - 1, F.lit(0)), F.lit(longest).cast("long"))
    pieces = materialize(
        rows.select(F.col(id_col).alias("id"), size.alias("size"), F.explode(starts).alias("start")).select(
            "id",
            "start",
            F.least(F.col("size") - F.col("start"), F.lit(longest)).alias("length"),
            F.monotonically_increasing_id().alias("slot"),
        ),
        "pieces",
    )
    groups = max(1, -(-pieces.count() // pieces_per_group))
    id_type = pieces.schema["id"].dataType.simpleString()

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("slot")
        bins, offsets, lengths = best_fit(group["length"].to_numpy(), costs)
        packed = group.select(["id", "start", "length"])
        packed = packed.append_column("bin_id", pa.array((group["grp"].to_numpy() << 32) + bins))
        return packed.append_column("bin_length", pa.array(lengths[bins])).append_column("bin_offset", pa.array(offsets))

    packed = (
        pieces.where("length > 0")
        .withColumn("grp", F.pmod(F.xxhash64("slot"), F.lit(groups)))
        .groupBy("grp")
        .applyInArrow(
            pack_group, f"id {id_type}, start long, length long, bin_id long, bin_length long, bin_offset long"
        )
    )
    none = F.lit(None).cast("long")
    empty = pieces.where("length = 0").select("id", "start", "length", none, none, none)
    return packed.union(empty).withColumnRenamed("id", id_col)


def packed_documents(docs: DataFrame) -> DataFrame:
    """Training sequences of the documents, measured in words."""
    return pack(docs.select("doc_id", word_count(F.col("text")).alias("size")))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every word of every document lies in the packed training sequences."""
    return packed_documents(spark.read.parquet(table_path(data_dir, "documents")))
