"""Packing of tokenized documents into training sequences of a fixed length.

Only the number of pieces of each length matters for the packing, so the
lengths are counted on the cluster and the counts (at most one per length up
to the capacity, however large the corpus) are packed on Spark's driver by bin
completion. The resulting plan, again a table of bounded size, is joined to the
pieces, each of which knows its rank among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcredit.llm.storage import saved
from adcredit.llm.tokens import encode

PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids:binary>>"


def token_pieces(text: Column | str, capacity: int, end_id: int, vocabulary: str | None = None) -> Column:
    """Token ids of each text (null: empty) and `end_id`, as pieces of at most `capacity` ids.

    Only a longer text is cut: into full pieces, after a first one that takes
    the rest. `start` counts the text's ids before a piece; `ids` holds
    little-endian unsigned 32-bit numbers.
    """

    @F.arrow_udf(PIECES)
    def pieces(column: pa.Array) -> pa.Array:
        rows = []
        for value in column:
            ids = np.append(encode(value.as_py(), vocabulary), end_id).astype("<u4")
            starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
            stops = [*starts[1:], len(ids)]
            rows.append(
                [
                    {"piece": i, "start": a, "length": b - a, "ids": ids[a:b].tobytes()}
                    for i, (a, b) in enumerate(zip(starts, stops, strict=True))
                ]
            )
        return pa.array(rows, pa.list_(_PIECE))

    return pieces(text)


_PIECE = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])


def fewest_bins(counts: np.ndarray, capacity: int) -> int:
    """A lower bound of the bins that items need; `counts[s]` items have size s.

    Items above half the capacity need a bin each. For every threshold t, items
    larger than capacity - t share their bins with none of size t or more.
    """
    sizes = np.arange(capacity + 1)
    number, volume = np.cumsum(counts), np.cumsum(counts * sizes)
    half = capacity // 2
    t = np.arange(half + 1)
    alone = number[-1] - number[capacity - t]
    large = number[capacity - t] - number[half]
    room = large * capacity - (volume[capacity - t] - volume[half])
    small = volume[half] - np.where(t > 0, volume[np.maximum(t - 1, 0)], 0)
    return int((alone + large + np.maximum(0, -(-(small - room) // capacity))).max())


def fillings(room: int, counts: np.ndarray, width: int) -> list[tuple[int, ...]]:
    """Up to `width` undominated ways to fill `room` with available sizes, least waste first.

    A single piece that fits exactly dominates all others. A filling that
    leaves space for another piece, or in which a larger available piece could
    replace a smaller one, is dominated and left out.
    """
    sizes = np.flatnonzero(counts[: room + 1])[::-1]
    if not len(sizes):
        return [()]
    if sizes[0] == room:
        return [(room,)]
    found: list[tuple[int, tuple[int, ...]]] = []

    def extend(taken: tuple[int, ...], left: int, start: int) -> Iterator[tuple[int, tuple[int, ...]]]:
        fits = False
        for i in range(start + int(np.searchsorted(-sizes[start:], -left)), len(sizes)):
            size = int(sizes[i])
            if counts[size] > taken.count(size):
                fits = True
                yield from extend((*taken, size), left - size, i)
        if not fits:
            yield left, taken

    for tried, (waste, taken) in enumerate(extend((), room, 0)):
        if not any(counts[s + 1 : s + waste + 1].any() for s in taken):
            found.append((waste, taken))
        if not waste or len(found) >= width or tried >= 50 * width:
            break
    found.sort(key=lambda x: (x[0], [-s for s in x[1]]))  # small pieces are kept for later, harder bins
    return [taken for _, taken in found[:width]] or [taken]


def pack_counts(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """The better plan of a narrow and a wide search; see `complete_bins`."""
    plans = [complete_bins(counts, capacity, width) for width in (1, 6)]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def complete_bins(counts: np.ndarray, capacity: int, width: int, nodes: int = 4000) -> list[tuple[tuple[int, ...], int]]:
    """Fillings of whole bins and how often each is used, by bin completion with branch and bound.

    The largest remaining size is completed by each of its undominated fillings
    in turn, as often as the counts allow. A branch ends when its bins and the
    lower bound of the rest reach the best packing so far; the first descent,
    which always takes the filling that fits best, gives the first such
    packing. After `nodes` steps the best one found is returned; it holds every
    item either way.
    """
    counts = counts.astype(np.int64).copy()
    goal = fewest_bins(counts, capacity)
    best, plan = None, []
    stack = [(0, counts, None)]
    while stack:
        used, left, trail = stack.pop()
        nodes -= 1
        if best is not None and (nodes <= 0 or used + fewest_bins(left, capacity) >= best):
            if nodes <= 0:
                break
            continue
        if not left.any():
            best, plan = used, []
            while trail:
                trail, step = trail
                plan.append(step)
            if best == goal:
                break
            continue
        largest = int(np.flatnonzero(left)[-1])
        rest = left.copy()
        rest[largest] -= 1
        for taken in reversed(fillings(capacity - largest, rest, width)):
            sizes, each = np.unique((largest, *taken), return_counts=True)
            times = int((left[sizes] // each).min())
            after = left.copy()
            after[sizes] -= times * each
            stack.append((used + times, after, (trail, ((largest, *taken), times))))
    return plan[::-1]


def placements(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: length, first rank, rank after the last, first bin, copies a bin, offset."""
    rows, given, first = [], {}, 0
    for sizes, times in plan:
        offset = 0
        for size in sorted(set(sizes), reverse=True):
            copies, rank = sizes.count(size), given.get(size, 0)
            rows.append((size, rank, rank + copies * times, first, copies, offset))
            given[size] = rank + copies * times
            offset += copies * size
        first += times
    return rows


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`: as few sequences of at most `capacity` tokens as the search finds.

    `pieces` needs doc_id, piece and length (1 to `capacity`) and is read twice, so
    it should be a stored table. Pieces of one length are numbered within
    hash buckets, so a length that very many pieces share is not sorted by one task.
    """
    spark = pieces.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.drop("sequence_id", "offset").withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    counted = pieces.groupBy("length", "_bucket").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_bucket")) - F.col("count")
    starts = saved(counted.withColumn("_before", before), "piece_counts")
    sizes = np.zeros(capacity + 1, np.int64)
    for row in starts.groupBy("length").agg(F.sum("count").alias("count")).collect():
        sizes[row["length"]] = row["count"]
    plan = spark.createDataFrame(
        placements(pack_counts(sizes, capacity)),
        "length long, _from long, _to long, _sequence long, _copies long, _offset long",
    )
    same = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    ranked = (
        pieces.withColumn("_rank", F.row_number().over(same) - 1)
        .join(starts.drop("count"), ["length", "_bucket"])
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
    )
    # One row per length and filling, bounded by the capacity and not by the corpus.
    placed = ranked.join(F.broadcast(plan), "length").where("_rank >= _from and _rank < _to")
    place = F.col("_rank") - F.col("_from")
    return placed.select(
        *[c for c in pieces.columns if c != "_bucket"],
        (F.col("_sequence") + F.floor(place / F.col("_copies"))).alias("sequence_id"),
        (F.col("_offset") + place % F.col("_copies") * F.col("length")).alias("offset"),
    )
