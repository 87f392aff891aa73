"""Cheapest repair of conversations whose turns are missing, repeated, empty or cut off.

A sound conversation may begin with a system turn, followed by user and assistant
turns in alternation that end with the assistant. Turns can be kept, given the role that is
due, or deleted, and empty turns can be inserted, each at a cost.

The least costs of repairing what follows a turn form a vector, with one entry for
each role state. Less their minimum only a few different vectors occur, so tables hold, for
every vector and every block of three turns, the vector before the block, the cost
added and the edits chosen. Conversations are worked through by looking up blocks:
backwards for the costs, then forwards for the edits. Long conversations are cut into
segments that are looked up apart for every possible vector and then chained.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256
from itertools import batched, groupby, pairwise, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.llm.storage import saved

SEGMENT_TURNS = 1024
BLOCK = 3
SPACE = " \t\n\x0b\f\r"
DELETE, RENAME, INSERT, CUT_OFF = 3, 2, 2, 1
"""Costs of deleting a turn, of changing its role, of an inserted turn, and of keeping a turn that is cut off."""

ROLES = "sua"
AFTER = [(1, 2, None), (None, 2, None), (None, None, 3), (None, 2, None)]
"""The state that follows each state by a system, user or assistant turn: at the start, after s, after u, after a."""
DUE = ["user", "user", "assistant", "user"]
NEXT = [2, 2, 3, 2]
END = (0, 2 * INSERT, INSERT, 0)
SOUND, TRUNCATED, GONE = range(3)
"""A turn's fault. Its symbol is 3 times the place of its role in `ROLES` (3: another role), plus the fault."""
NO_TURN = 12
SOUND_PAIRS = {(0, 1), (1, 2), (2, 1)}
FIRST_SEGMENT, LAST_SEGMENT = -(1 << 62), 1 << 62
"""Segments of turns without a number, and of turns inserted at the end."""


def _before(costs: tuple, symbol: int) -> tuple[tuple, list[tuple[bytes, int]]]:
    """Least costs before a turn, given those after it, and for each state the edits and the state that they lead to.

    Of equally cheap edits those with the smaller letters win: delete, insert, keep, rename.
    """
    if symbol == NO_TURN:
        return costs, [(b"", state) for state in range(4)]
    role, fault = divmod(symbol, 3)
    choices = []
    for state in range(4):
        own = [(DELETE + costs[state], b"D", state)]
        if fault != GONE:
            more = CUT_OFF * (fault == TRUNCATED)
            if role < 3 and AFTER[state][role] is not None:
                own.append((more + costs[AFTER[state][role]], b"K", AFTER[state][role]))
            own.append((more + RENAME + costs[NEXT[state]], b"R", NEXT[state]))
        choices.append(own)
    least = [min(own)[0] for own in choices]
    for _ in range(2):
        least = [min(cost, INSERT + least[NEXT[state]]) for state, cost in enumerate(least)]
    edits = []
    for state in range(4):
        letters = b""
        while True:
            best = [(letter, to) for cost, letter, to in choices[state] if cost == least[state]]
            if INSERT + least[NEXT[state]] == least[state]:
                best.append((b"I", None))
            letter, to = min(best, key=lambda choice: choice[0])
            letters += letter
            if to is not None:
                edits.append((letters, to))
                break
            state = NEXT[state]
    return tuple(least), edits


@dataclass(frozen=True)
class Tables:
    """For every cost vector after a block and every block: the vector before it, the cost added, and per state the edits and the state after them."""

    vectors: list[tuple]
    before: np.ndarray
    cost: np.ndarray
    letters: np.ndarray
    state: np.ndarray


@cache
def tables() -> Tables:
    vectors, before, cost, letters, state = [END], [], [], [], []
    for after in vectors:  # grows while new vectors come up
        rows = [_before(after, symbol) for symbol in range(NO_TURN + 1)]
        for costs, _ in rows:
            if (scaled := tuple(c - min(costs) for c in costs)) not in vectors:
                vectors.append(scaled)
        before.append([vectors.index(tuple(c - min(costs) for c in costs)) for costs, _ in rows])
        cost.append([min(costs) for costs, _ in rows])
        letters.append([[e for e, _ in edits] for _, edits in rows])
        state.append([[to for _, to in edits] for _, edits in rows])
    before, cost, letters, state = np.array(before), np.array(cost), np.array(letters), np.array(state)
    symbols = np.array(list(product(range(NO_TURN + 1), repeat=BLOCK)))
    vector = np.repeat(np.arange(len(vectors))[:, None], len(symbols), axis=1)
    added, behind = np.zeros_like(vector), []
    for symbol in symbols.T[::-1]:
        behind.append(vector)
        added, vector = added + cost[vector, symbol], before[vector, symbol]
    reached, edits = np.broadcast_to(np.arange(4), (*vector.shape, 4)), np.zeros((*vector.shape, 4), "S1")
    for symbol, after in zip(symbols.T, reversed(behind), strict=True):
        at = after[:, :, None], symbol[None, :, None], reached
        edits, reached = np.char.add(edits, letters[at]), state[at]
    return Tables(vectors, vector, added, edits, reached)


def _blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of about equal length and the numbers of their blocks; short last blocks are filled with `NO_TURN`."""
    symbols = [np.frombuffer(s, np.uint8) for s in column.to_pylist()]
    counts = np.array([max(1, -(-len(s) // BLOCK)) for s in symbols])
    size = np.ceil(np.log2(counts))
    for own in np.unique(size):
        rows = np.flatnonzero(size == own)
        filled = np.full((len(rows), counts[rows].max() * BLOCK), NO_TURN, np.int64)
        for i, row in enumerate(rows):
            filled[i, : len(symbols[row])] = symbols[row]
        weights = (NO_TURN + 1) ** np.arange(BLOCK - 1, -1, -1)
        yield rows, filled.reshape(len(rows), -1, BLOCK) @ weights


def _vectors_behind(blocks: np.ndarray, last: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The vector after each block, that before all blocks, and the summed cost; `last` holds vectors after the last one."""
    known, vector, cost, behind = tables(), last, np.zeros_like(last), []
    for block in blocks.T[::-1]:
        behind.append(vector)
        cost, vector = cost + known.cost[vector, block[:, None]], known.before[vector, block[:, None]]
    return behind[::-1], vector, cost


def segment_effects(column: pa.Array) -> pa.Array:
    """For every possible vector after a segment: the vector before it, the cost added, and where each state leads."""
    known = tables()
    count = len(known.vectors)
    found = {name: np.zeros((len(column), width), np.int64) for name, width in (("before", count), ("cost", count), ("state", count * 4))}
    for rows, blocks in _blocks(column):
        behind, found["before"][rows], found["cost"][rows] = _vectors_behind(blocks, np.tile(np.arange(count), (len(rows), 1)))
        state = np.broadcast_to(np.arange(4), (len(rows), count, 4))
        for block, after in zip(blocks.T, behind, strict=True):
            state = known.state[after[:, :, None], block[:, None, None], state]
        found["state"][rows] = state.reshape(len(rows), -1)
    ends = lambda table: np.arange(len(column) + 1, dtype=np.int32) * table.shape[1]
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends(t), t.reshape(-1)) for t in found.values()], names=list(found))


def segment_edits(column: pa.Array, vectors: pa.Array, states: pa.Array) -> pa.Array:
    """The letters of each segment's edits, given the vector after it and the state before it."""
    known, found = tables(), np.empty(len(column), object)
    vectors, states = vectors.to_numpy(zero_copy_only=False), states.to_numpy(zero_copy_only=False)
    for rows, blocks in _blocks(column):
        behind, _, _ = _vectors_behind(blocks, vectors[rows][:, None])
        state, letters = states[rows], []
        for block, after in zip(blocks.T, behind, strict=True):
            letters.append(known.letters[after[:, 0], block, state])
            state = known.state[after[:, 0], block, state]
        found[rows] = [b"".join(own).decode() for own in np.stack(letters, 1).tolist()]
    return pa.array(found, pa.string())


def chain(segments: list[dict]) -> dict:
    """Cost of a conversation, its role breaks, and for each segment the vector after it and the state before it."""
    vector, state, cost, vectors, places = 0, 0, 0, [], []
    for own in reversed(segments):
        vectors.append(vector)
        cost, vector = cost + own["cost"][vector], own["before"][vector]
    cost += tables().vectors[vector][0]
    for own, vector in zip(segments, reversed(vectors), strict=True):
        places.append({"segment": own["segment"], "vector": vector, "state": state})
        state = own["state"][vector * 4 + state]
    borders = sum((a["last"], b["first"]) not in SOUND_PAIRS for a, b in pairwise(segments))
    illegal = borders + sum(own["illegal"] for own in segments)
    return {"cost": cost, "illegal": illegal, "places": places, "inserted": "I" * (END[state] // INSERT)}


def _chains(column: pa.Array) -> pa.Array:
    place = pa.struct([(n, pa.int64()) for n in ("segment", "vector", "state")])
    kind = pa.struct([("cost", pa.int64()), ("illegal", pa.int64()), ("places", pa.list_(place)), ("inserted", pa.string())])
    return pa.array([chain(segments) for segments in column.to_pylist()], kind)


def _symbols(column: pa.Array) -> pa.Array:
    """One byte a turn, from its symbol, that of its further copies, and the number of all."""
    found = []
    for turns in column.to_pylist():
        values = np.array([(t["symbol"], t["again"]) for t in turns], np.uint8)
        copies = np.array([(1, t["copies"] - 1) for t in turns])
        found.append(np.repeat(values.reshape(-1), copies.reshape(-1)).tobytes())
    return pa.array(found, pa.binary())


def _role_breaks(column: pa.Array) -> pa.Array:
    """How many neighbouring turns of a segment have roles that may not follow each other, and its first and last role."""
    rows = []
    for symbols in column.to_pylist():
        roles = [s // 3 for s in symbols]
        rows.append({"illegal": sum(pair not in SOUND_PAIRS for pair in pairwise(roles)), "first": roles[0], "last": roles[-1]})
    return pa.array(rows, pa.struct([(n, pa.int64()) for n in ("illegal", "first", "last")]))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """conv_id, role and text of repaired turns, from each segment's edits followed by its turns in order."""
    conversation, state, letters, at = None, 0, "", 0
    for batch in batches:
        for conv_id, edits, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "letters", "role", "text")), strict=True):
            if conv_id != conversation:
                conversation, state = conv_id, 0
            if edits is not None:
                letters, at = edits, 0
            else:
                if letters[at] == "K":
                    yield conv_id, role, text
                    state = AFTER[state][ROLES.index(role[0])]
                elif letters[at] == "R":
                    yield conv_id, DUE[state], text
                    state = NEXT[state]
                at += 1
            while letters[at : at + 1] == "I":
                yield conv_id, DUE[state], ""
                state, at = NEXT[state], at + 1


@dataclass
class Repair:
    """`reports`: one row for each conversation. `lines`: edits and turns, in the order in which they are applied."""

    reports: DataFrame
    lines: DataFrame

    def turns(self) -> DataFrame:
        """The repaired turns: conv_id, place (from 0), role and text, empty for inserted ones."""

        def number(batches):
            places = ((i, place, *turn[1:]) for i, own in groupby(_repaired(batches), itemgetter(0)) for place, turn in enumerate(own))
            for rows in batched(places, 1000):
                yield pa.RecordBatch.from_pydict(dict(zip(("conv_id", "place", "role", "text"), map(list, zip(*rows, strict=True)), strict=True)))

        return self.lines.mapInArrow(number, f"conv_id {self._id_type}, place long, role string, text string")

    def digests(self) -> DataFrame:
        """SHA-256 of each conversation's repaired turns, each as `role:text`, with line feeds between them.

        A digest needs its text in order, so one task reads a conversation, but holds only a batch of it.
        Conversations without repaired turns have no row.
        """

        def digest(batches):
            for conv_id, turns in groupby(_repaired(batches), itemgetter(0)):
                total, between = sha256(), b""
                for _, role, text in turns:
                    total.update(between + f"{role}:{text}".encode())
                    between = b"\n"
                yield pa.RecordBatch.from_pydict({"conv_id": [conv_id], "repaired_sha256": [total.hexdigest()]})

        return self.lines.mapInArrow(digest, f"conv_id {self._id_type}, repaired_sha256 string")

    @property
    def _id_type(self) -> str:
        return self.lines.schema["conv_id"].dataType.simpleString()


def repair(conversations: DataFrame) -> Repair:
    """Faults and the cheapest repair of every conversation; `conversations` has conv_id, turn, role and text.

    Reports hold conv_id; gaps (numbers missing between the first and last turn); the turns
    that are blank, duplicate (role and text came earlier) or truncated (no `.`, `!` or `?`
    at the end), each counted under the first that holds; illegal (neighbours whose role initials
    are not su, ua or au); cost; and audit, the initials of the edits in order. Blank and duplicate turns
    must be deleted. Of equally cheap repairs the one with the smallest audit counts.

    Turns are ordered by number, those without one first; turns of one number by a hash of
    role and text. A null role or text is one space. Rows without a conv_id are left out, other columns ignored.
    """
    space, text = F.lit(" "), F.col("text")
    initial = F.left("role", F.lit(1))
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    turns = (
        conversations.where("conv_id is not null")
        .select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce(text, space).alias("text"))
        .withColumns(
            {
                "segment": F.coalesce(F.floor(F.col("turn") / SEGMENT_TURNS), F.lit(FIRST_SEGMENT)),
                "mark_a": F.xxhash64("role", "text"),
                "mark_b": F.xxhash64("text", "role"),
            }
        )
    )
    place = ["conv_id", "segment", "turn", "mark_a", "mark_b"]
    short = turns.select(
        *place,
        F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3).alias("role"),
        (last == "").alias("blank"),
        (~last.isin(".", "!", "?")).alias("truncated"),
    )
    distinct = short.groupBy(short.columns).agg(F.count("*").alias("copies"))
    firsts = distinct.groupBy("conv_id", "mark_a", "mark_b").agg(F.min(F.struct("turn")).alias("first"))
    late = ~F.col("turn").eqNullSafe(F.col("first.turn"))
    fault = F.when(F.col("blank") | F.col("late"), GONE).when(F.col("truncated"), TRUNCATED).otherwise(SOUND)
    judged = distinct.join(firsts, ["conv_id", "mark_a", "mark_b"]).withColumn("late", late)
    judged = judged.withColumns({"symbol": F.col("role") * 3 + fault, "again": F.col("role") * 3 + GONE})
    copies = F.col("copies")
    numbers = F.array_distinct(F.array_compact(F.col("turns.turn")))
    symbols = F.arrow_udf(_symbols, "binary")("turns")
    segments = judged.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list(F.struct("turn", "mark_a", "mark_b", "symbol", "again", "copies"))).alias("turns"),
        F.sum(F.when(F.col("blank"), copies).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("blank"), 0).when(F.col("late"), copies).otherwise(copies - 1)).alias("duplicate"),
        F.sum(F.when(F.col("symbol") % 3 == TRUNCATED, 1).otherwise(0)).alias("truncated"),
        F.min("turn").alias("least"),
        F.max("turn").alias("most"),
    )
    segments = saved(segments.select("*", F.size(numbers).alias("numbers"), symbols.alias("symbols")).drop("turns"), "conversation_segments")

    effects = F.arrow_udf(segment_effects, "struct<before:array<bigint>,cost:array<bigint>,state:array<bigint>>")("symbols")
    breaks = F.arrow_udf(_role_breaks, "struct<illegal:bigint,first:bigint,last:bigint>")("symbols")
    parts = segments.withColumns({"effects": effects, "breaks": breaks}).select("*", F.struct("segment", "effects.*", "breaks.*").alias("part"))
    counted = ["blank", "duplicate", "truncated"]
    chained = F.arrow_udf(
        _chains, "struct<cost:bigint,illegal:bigint,places:array<struct<segment:bigint,vector:bigint,state:bigint>>,inserted:string>"
    )
    gaps = F.max("most") - F.min("least") + 1 - F.sum("numbers")
    chains = parts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("part")).alias("parts"), F.coalesce(gaps, F.lit(0)).alias("gaps"), *[F.sum(c).alias(c) for c in counted]
    )
    chains = saved(chains.withColumn("chain", chained("parts")).select("conv_id", "gaps", *counted, "chain.*"), "conversation_chains")

    known = chains.select("conv_id", F.inline("places")).join(segments.select("conv_id", "segment", "symbols"), ["conv_id", "segment"])
    letters = F.arrow_udf(segment_edits, "string")("symbols", "vector", "state")
    edits = saved(known.select("conv_id", "segment", letters.alias("letters")), "conversation_edits")
    audits = edits.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("segment", "letters"))).alias("parts"))
    audit = F.concat(F.array_join("parts.letters", ""), "inserted")
    reports = chains.join(audits, "conv_id").select("conv_id", "gaps", *counted, "illegal", "cost", audit.alias("audit"))

    closing = chains.where("inserted != ''").select("conv_id", F.lit(LAST_SEGMENT).alias("segment"), F.col("inserted").alias("letters"))
    lines = edits.unionByName(closing).withColumn("kind", F.lit(0)).unionByName(turns.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "kind", "turn", "mark_a", "mark_b")
    return Repair(reports, lines.select("conv_id", "letters", "role", "text"))
