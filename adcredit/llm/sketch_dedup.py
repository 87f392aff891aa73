"""Near-duplicate documents by SetSketch registers, confirmed on full sets.

A text's set of word n-grams is sketched in registers. Each register takes the
least of the set's exponentially distributed hashes and stores its level on an
exponential scale, cut off at both ends. The registers of a union are the larger
ones of both sets, and two registers agree about as often as the sets' Jaccard
similarity. Sets that agree in all registers of a band meet in a bucket. There the
similarity of each pair is estimated by maximum likelihood from all registers and
both set sizes, and pairs that may reach the threshold are confirmed by the exact
size of their intersection.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adcredit.llm.batches import mix, text_slices
from adcredit.llm.bitmaps import bitmap, holds
from adcredit.llm.components import components
from adcredit.llm.jaccard_join import DIGEST, set_digests, shingle_sets
from adcredit.llm.storage import saved

REGISTERS, BAND = 120, 5
"""A pair at similarity 0.85 misses all 24 bands once in a million times."""
BASE, RATE, TOP_LEVEL = 1.001, 20.0, (1 << 16) - 1
"""Levels grow by a factor of `BASE`; with this rate 16 bits hold sets of any size."""
BLOCK_SETS, BLOCK_FEATURES = 1024, 1_000_000
"""Expected most sets, and features in them, of one block."""
ID_BITS = 26
"""Size of the bitmap of document ids, as a power of two."""
DEVIATIONS = 6
"""A pair is confirmed unless its estimate is so many standard deviations below the threshold."""

_SEEDS = mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64)).reshape(2, REGISTERS)


@dataclass(frozen=True)
class Threshold:
    """Sets link when whole * |a & b| >= part * |a | b|."""

    part: int
    whole: int

    @property
    def least_estimate(self) -> float:
        share = self.part / self.whole
        return share - DEVIATIONS * (share * (1 - share) / REGISTERS) ** 0.5


def levels(least: np.ndarray) -> np.ndarray:
    """Register values of the least 64-bit hashes: larger ones for smaller hashes."""
    with np.errstate(divide="ignore"):
        waiting = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64) / RATE
        return np.clip(np.floor(1 - np.log(waiting) / np.log(BASE)), 0, TOP_LEVEL).astype(np.uint16)


def sketches(features: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Registers of each set, all 0 for an empty one; set i has the features from limits[i] to limits[i + 1]."""
    found = np.zeros((len(limits) - 1, REGISTERS), np.uint16)
    filled = np.flatnonzero(np.diff(limits))
    if len(filled):
        for i, (salt, factor) in enumerate(_SEEDS.T):
            least = np.minimum.reduceat((features ^ salt) * (factor | np.uint64(1)), limits[filled])
            found[filled, i] = levels(least)
    return found


def likely_similarity(agree: np.ndarray, above: np.ndarray, below: np.ndarray, sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets, by how many registers agree or are larger on either side.

    With shares u and v of the summed set sizes, a register is larger on the first
    side with probability u - v J, on the second with v - u J, and equal with J.
    Setting the likelihood's derivative to zero leaves a quadratic equation.
    """
    u = sizes / (sizes + others)
    v = 1 - u
    square = u * v * (agree + above + below)
    linear = agree * (u * u + v * v) + v * v * above + u * u * below
    rest = np.sqrt(np.maximum(linear * linear - 4 * square * agree * u * v, 0))
    return (linear - rest) / (2 * square)


def _may_link(registers: np.ndarray, sizes: np.ndarray, threshold: Threshold) -> np.ndarray:
    rows = max(1, 4_000_000 // registers.size)
    found = np.zeros((len(sizes), len(sizes)), bool)
    for first in range(0, len(sizes), rows):
        own = registers[first : first + rows, None]
        agree, above = (own == registers).sum(2), (own > registers).sum(2)
        estimate = likely_similarity(agree, above, REGISTERS - agree - above, sizes[first : first + rows, None], sizes)
        found[first : first + rows] = estimate >= threshold.least_estimate
    return found


def _common(features: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Intersection sizes of all pairs of some sets, by products of set-by-feature tables."""
    count = len(limits) - 1
    _, codes = np.unique(features, return_inverse=True)
    shared = np.bincount(codes) > 1
    owner = np.repeat(np.arange(count), np.diff(limits))[shared[codes]]
    codes = (np.cumsum(shared) - 1)[codes[shared[codes]]]
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    common, columns = np.zeros((count, count), np.float32), 4096
    for first in range(0, int(shared.sum()), columns):
        a, b = np.searchsorted(codes, [first, first + columns])
        table = np.zeros((count, int(codes[b - 1]) - first + 1), np.float32)
        table[owner[a:b], codes[a:b] - first] = 1
        common += table @ table.T
    return common.astype(np.int64)


def linked_roots(nodes: np.ndarray, features: np.ndarray, limits: np.ndarray, registers: np.ndarray, threshold: Threshold) -> np.ndarray:
    """For each of some sets the smallest node that links among them reach."""
    sizes, roots = np.diff(limits), nodes.copy()
    linked = _may_link(registers, sizes, threshold)
    able = linked.sum(1) > 1
    if not able.any():
        return roots
    kept = np.repeat(able, sizes)
    common = _common(features[kept], np.concatenate([[0], np.cumsum(sizes[able])]))
    union = sizes[able][:, None] + sizes[able] - common
    linked = linked[np.ix_(able, able)] & (threshold.whole * common >= threshold.part * union)
    np.fill_diagonal(linked, True)
    own = roots[able]
    while True:
        least = np.where(linked, own, np.iinfo(np.int64).max).min(1)
        if (least == own).all():
            roots[able] = own
            return roots
        own = least


def _summary_column(words_each: int):
    """Set size, a 128-bit digest of the set, and its registers."""
    kind = pa.struct([*((n, pa.int64()) for n in DIGEST), ("registers", pa.binary())])

    @F.arrow_udf("struct<n_shingles:bigint,digest_a:bigint,digest_b:bigint,registers:binary>")
    def summary(column: pa.Array) -> pa.Array:
        parts = []
        for texts in text_slices(column):
            features, limits = shingle_sets(texts, words_each)
            registers = [r.tobytes() for r in sketches(features, limits)]
            columns = [*set_digests(features, limits), pa.array(registers, pa.binary())]
            parts.append(pa.StructArray.from_arrays(columns, fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return summary


def _sets_column(words_each: int):
    """The digest and the features of each text's set."""
    kind = pa.struct([*((n, pa.int64()) for n in DIGEST), ("shingles", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<n_shingles:bigint,digest_a:bigint,digest_b:bigint,shingles:array<bigint>>")
    def sets(column: pa.Array) -> pa.Array:
        parts = []
        for texts in text_slices(column):
            features, limits = shingle_sets(texts, words_each)
            own = pa.ListArray.from_arrays(limits.astype(np.int32), features.view(np.int64))
            parts.append(pa.StructArray.from_arrays([*set_digests(features, limits), own], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return sets


@F.arrow_udf(T.ArrayType(T.LongType()))
def _bands(column: pa.Array) -> pa.Array:
    """One value for the registers of each band."""
    registers = np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), -1, BAND)
    values = np.zeros(registers.shape[:2], np.uint64) + np.arange(registers.shape[1], dtype=np.uint64)
    for i in range(BAND):
        values = mix(values * np.uint64(0x10001) + registers[:, :, i])
    ends = np.arange(len(column) + 1, dtype=np.int32) * registers.shape[1]
    return pa.ListArray.from_arrays(ends, values.reshape(-1).view(np.int64))


def _links_of_blocks(members: DataFrame, sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Links (a, b) found among the members of each bucket that are in one block.

    `members` has block, bucket, node, registers and the digest by which `sets` are found.
    """

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by("bucket").combine_chunks()
        buckets, nodes = (block[c].to_numpy() for c in ("bucket", "node"))
        shingles = block["shingles"].combine_chunks()
        features, limits = shingles.flatten().to_numpy().view(np.uint64), np.concatenate([[0], np.cumsum(block["n_shingles"].to_numpy())])
        registers = np.frombuffer(b"".join(block["registers"].to_pylist()), np.uint16).reshape(len(nodes), REGISTERS)
        roots = nodes.copy()
        edges = np.flatnonzero(np.diff(buckets, prepend=buckets[0] - 1, append=buckets[-1] + 1))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            own = features[limits[a] : limits[b]]
            roots[a:b] = linked_roots(nodes[a:b], own, limits[a : b + 1] - limits[a], registers[a:b], threshold)
        found = roots != nodes
        return pa.table({"a": nodes[found], "b": roots[found]})

    return (
        members.join(sets, DIGEST)
        .select("block", "bucket", "node", "n_shingles", "registers", "shingles")
        .repartition("block")
        .groupBy("block")
        .applyInArrow(compare, "a long, b long")
    )


def near_duplicates(documents: DataFrame, words_each: int = 5, part: int = 85, whole: int = 100) -> DataFrame:
    """Set size and group of every document: doc_id, n_shingles, component_id, kept.

    Documents link when at least part/whole of their distinct word n-grams are
    common; a text with fewer words has its whole word sequence as its only n-gram.
    The group is named by the smallest doc_id that links reach, and that document is
    `kept`. Null texts and texts without words have an empty set and no links. Rows
    without an id are left out; rows that repeat an id each give a row, grouped by
    their own text. Other columns are ignored.

    Equal sets are folded into one before anything is compared. A bucket of more
    sets than fit a block is first compared block by block, each with the bucket's
    smallest document; only sets that this leaves outside that document's group are then
    compared with the other blocks. So a large group of near copies costs one pass.
    """
    threshold = Threshold(part, whole)
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    summaries = saved(texts.select("doc_id", _summary_column(words_each)("text").alias("s")).select("doc_id", "s.*"), "set_sketches")
    classes = saved(
        summaries.where("n_shingles > 0").groupBy(*DIGEST).agg(F.min("doc_id").alias("node"), F.min("registers").alias("registers")),
        "set_classes",
    )
    keys = classes.select(*DIGEST, "node", F.explode(_bands("registers")).alias("bucket"))
    parts = F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_FEATURES))
    buckets = (
        keys.groupBy("bucket")
        .agg(
            F.count("*").alias("members"),
            F.min("node").alias("leader"),
            F.bit_xor(F.xxhash64(*DIGEST)).alias("mark"),
            F.sum("n_shingles").alias("features"),
            parts.alias("parts"),
        )
        .where("members > 1")
        .groupBy("members", "leader", "mark", "features", "parts")  # buckets with the same members are compared once
        .agg(F.min("bucket").alias("bucket"))
    )
    buckets = saved(buckets, "sketch_buckets")
    members = saved(keys.join(buckets.select("bucket", "leader", "parts"), "bucket").join(classes.drop("node"), DIGEST), "bucket_members")
    # A bitmap of their ids finds the texts of these sets (and a few others) without a shuffle of all texts.
    slot = lambda name: F.pmod(F.xxhash64(name), F.lit(1 << ID_BITS))
    shared = texts.sparkSession.sparkContext.broadcast(bitmap(members.select(slot("node").alias("slot")), "slot", ID_BITS))
    wanted = F.arrow_udf(lambda slots: pa.array(holds(shared.value, slots.to_numpy())), "boolean")
    sets = saved(
        texts.where(wanted(slot("doc_id"))).select(_sets_column(words_each)("text").alias("s")).select("s.*").dropDuplicates(DIGEST),
        "candidate_sets",
    )

    # Small buckets share blocks; those of a larger one hold its leader each.
    volume = buckets.where("parts = 1").agg(F.sum("features")).first()[0] or 0
    spread = F.pmod(F.xxhash64(*DIGEST), F.col("parts"))
    places = F.when(F.col("node") == F.col("leader"), F.expr("sequence(0L, parts - 1)")).otherwise(F.array(spread))
    shared = F.pmod(F.xxhash64("bucket"), F.lit(volume // BLOCK_FEATURES + 1))
    placed = members.withColumn("place", F.explode(places))
    placed = placed.withColumn("block", F.when(F.col("parts") == 1, shared).otherwise(F.xxhash64("bucket", "place")))
    links = saved(_links_of_blocks(placed, sets, threshold), "sketch_links")
    groups = components(links)

    large = members.where("parts > 1")
    if not large.isEmpty():
        group = F.coalesce("component", "node")
        large = large.join(groups, "node", "left").withColumn("group", group).drop("component")
        heads = large.where("node = leader").groupBy("bucket").agg(F.min("group").alias("head"))
        large = saved(large.join(heads, "bucket").withColumn("outside", F.col("group") != F.col("head")), "large_buckets")
        rows = large.where("outside").groupBy("bucket").agg(parts.alias("rows"))
        every = large.join(rows, "bucket")
        own = every.where("outside").withColumns({"row": F.pmod(F.xxhash64(*DIGEST), "rows"), "column": F.explode(F.expr("sequence(0L, parts - 1)"))})
        other = every.withColumns({"row": F.explode(F.expr("sequence(0L, rows - 1)")), "column": spread})
        # A set that meets itself is in the block once.
        crossed = own.unionByName(other).withColumn("block", F.xxhash64("bucket", "row", "column")).dropDuplicates(["block", "bucket", *DIGEST])
        groups = components(links.unionByName(saved(_links_of_blocks(crossed, sets, threshold), "sketch_links")))

    named = classes.join(groups, "node", "left").select(*DIGEST, F.coalesce("component", "node").alias("component_id"))
    return (
        summaries.select("doc_id", *DIGEST)
        .join(named, DIGEST, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("component_id") == F.col("doc_id"))
    )
