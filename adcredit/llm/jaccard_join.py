"""Exact Jaccard join of documents on word n-grams, with PartEnum signatures.

Sets of similar size whose Jaccard similarity reaches the threshold differ in at
most k features. The feature domain is cut into groups of partitions; then in
some group a given number of partitions is free of differences, and the
signature of that subset of partitions is the same for both sets. So every link
joins two sets that share a signature. Sets with too many features that no other
set has cannot link at all and get no signatures. Sets that share signatures are gathered
into clusters, which are split where the parities of the sets rule out any link. The
links inside a cluster are found by exact intersection sizes, in blocks of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.llm.batches import NOT_SPACE, Words, mix, text_slices
from adcredit.llm.bitmaps import bitmap, holds
from adcredit.llm.components import components
from adcredit.llm.storage import saved

BLOCK_SETS, BLOCK_FEATURES = 2048, 2_000_000
"""Expected most sets, and features in them, that a task holds from either side of a comparison."""
DIGEST = ["n_shingles", "digest_a", "digest_b"]
ID_BITS = 26
"""Size of the bitmap of texts that may link, as a power of two."""
PARITIES = 1024
"""Bits that tell far apart sets from each other without their features."""
OFTEN = 32
"""Features of more sets of a block are counted by matrix products, the others pair by pair."""


@dataclass(frozen=True)
class Threshold:
    """Sets link when parts of their union's `whole` parts are common: whole * |a & b| >= part * |a | b|."""

    part: int
    whole: int

    def differences(self, size: int) -> int:
        """Most features in which two linked sets of at most `size` features differ."""
        return (self.whole - self.part) * 2 * size // (self.whole + self.part)

    def bands(self, largest: int) -> np.ndarray:
        """First sizes of the size bands. Linked sets lie in one band or in neighbouring ones."""
        edges = [1]
        while edges[-1] <= largest:
            edges.append(edges[-1] * self.whole // self.part + 1)
        return np.array([*edges, edges[-1] * self.whole // self.part + 1])

    @property
    def probed(self) -> int:
        """One feature in so many is counted over all sets: clearly more than the share that may differ."""
        return max(1, self.whole // (self.whole - self.part) * 3 // 5)


def shingle_sets(texts, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the word n-grams of each text, and where each text's begin.

    A text with fewer words has its whole word sequence as its only n-gram.
    """
    words = Words(texts, NOT_SPACE)
    hashes, counts = words.hashes()[0], words.counts
    if not len(hashes):
        return hashes, np.zeros(len(counts) + 1, np.int64)
    grams = np.zeros(len(hashes), np.uint64)
    for i in range(words_each):
        later = np.zeros(len(hashes), np.uint64)
        later[: max(0, len(hashes) - i)] = hashes[i:]
        at = np.arange(len(hashes)) - np.repeat(words.bounds[:-1], counts)
        inside = at + i < np.repeat(counts, counts)
        grams = np.where(inside, mix(grams + later + np.uint64(i + 1)), grams)
    keep = at < np.repeat(np.maximum(counts - words_each + 1, np.minimum(counts, 1)), counts)
    grams, row = grams[keep], words.row[keep]
    limits = np.searchsorted(row, np.arange(len(counts) + 1))
    for a, b in zip(limits[:-1], limits[1:], strict=True):
        grams[a:b].sort()
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
    return grams[fresh], np.concatenate([[0], np.cumsum(np.bincount(row[fresh], minlength=len(counts)))])


def set_digests(features: np.ndarray, limits: np.ndarray) -> list[pa.Array]:
    """Size of each set and two 64-bit sums over its hashed features; equal sets have equal ones."""
    found = [pa.array(np.diff(limits))]
    for seed in (1, 2):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(features + np.uint64(seed)), dtype=np.uint64)])
        found.append(pa.array((sums[limits[1:]] - sums[limits[:-1]]).view(np.int64)))
    return found


def _layout(k: int) -> tuple[int, int, int, int]:
    """Groups, partitions of each, partitions left out of a signature, and spare groups, for k differences.

    Few differences: one group, of which any two partitions may be the equal
    ones. Many: groups of five partitions; at least one of k // 3 + 1 groups has at
    most two differences, and two more groups are spare.
    """
    return (1, k + 2, k, 0) if k <= 4 else (k // 3 + 3, 5, 2, 2)


def signatures(features: np.ndarray, limits: np.ndarray, threshold: Threshold) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of every signature of some sets.

    A subset of partitions in which a set has at most one feature says little
    and would be shared by many sets. As two linked sets agree in more groups
    than the spare ones, such signatures are left out, unless a set has them in
    more groups than are spare.
    """
    sizes = np.diff(limits)
    edges = threshold.bands(int(sizes.max(initial=1)))
    band = np.searchsorted(edges, sizes, side="right") - 1
    upward = sizes * threshold.whole >= edges[band + 1] * threshold.part
    found_rows, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for tag in np.unique(np.concatenate([band[sizes > 0], band[upward & (sizes > 0)] + 1])):
        k = threshold.differences(int(edges[tag + 1]) - 1)
        rows = np.flatnonzero((sizes > 0) & ((band == tag) | (upward & (band == tag - 1))))
        if not k or not len(rows):
            continue
        groups, parts, left_out, spare = _layout(k)
        own = np.repeat(np.arange(len(rows)), sizes[rows])
        at = np.arange(len(own)) - np.repeat(np.cumsum(sizes[rows]) - sizes[rows], sizes[rows]) + limits[rows][own]
        value = mix(features[at] + np.uint64(tag))
        group = (value >> np.uint64(40)) % np.uint64(groups)
        part = (value & np.uint64(0xFFFFFF)) % np.uint64(parts)
        cell = (own * groups + group.astype(np.int64)) * parts + part.astype(np.int64)
        sums = np.zeros(len(rows) * groups * parts, np.uint64)
        np.add.at(sums, cell, value)
        counts = np.bincount(cell, minlength=len(sums)).reshape(len(rows), groups, parts)
        sums = sums.reshape(len(rows), groups, parts)
        subsets = list(combinations(range(parts), parts - left_out))
        few = np.stack([counts[:, :, s].sum(2) <= 1 for s in subsets])
        kept = ~few | (few.any(0).sum(1) > spare)[None, :, None]
        for number, subset in enumerate(subsets):
            name = np.uint64(int(tag) << 40 | number << 32) + np.arange(groups, dtype=np.uint64)
            value = mix(mix(sums[:, :, subset].sum(2)) + name)
            chosen = np.nonzero(kept[number])
            found_rows.append(rows[chosen[0]])
            found.append(value[chosen])
    return np.concatenate(found_rows), np.concatenate(found)


def parities(features: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For each set and each of `PARITIES` shares of all features, whether it has an odd number of them.

    Two sets differ in no more of these bits than in features.
    """
    count = len(limits) - 1
    cell = np.repeat(np.arange(count), np.diff(limits)) * PARITIES + (mix(features) % np.uint64(PARITIES)).astype(np.int64)
    odd = np.bincount(cell, minlength=count * PARITIES).astype(np.uint8) & 1
    return np.packbits(odd.reshape(count, PARITIES), axis=1)


def near_roots(names: np.ndarray, sizes: np.ndarray, bits: np.ndarray, sides: np.ndarray | None, threshold: Threshold) -> np.ndarray:
    """For each set the smallest name that is reached by pairs, of different sides if there are two, that may link by size and parities."""
    words, near = bits.view(np.uint64), np.zeros((len(names), len(names)), bool)
    for first in range(0, len(names), 64):
        own = slice(first, first + 64)
        apart = np.zeros(near[own].shape, np.int64)
        for column in range(words.shape[1]):
            apart += np.bitwise_count(words[own, column, None] ^ words[:, column])
        # With d differences, twice the intersection is a + b - d and twice the union a + b + d.
        both = sizes[own, None] + sizes
        apart = np.maximum(apart, np.abs(sizes[own, None] - sizes))
        near[own] = threshold.whole * (both - apart) >= threshold.part * (both + apart)
        if sides is not None:
            near[own] &= sides[own, None] != sides
    np.fill_diagonal(near, True)
    roots = names
    while True:
        least = np.concatenate([np.where(near[i : i + 64], roots, np.iinfo(np.int64).max).min(1) for i in range(0, len(names), 64)])
        if (least == roots).all():
            return roots
        roots = least


def _long_lists(rows: np.ndarray, values: np.ndarray, count: int) -> pa.ListArray:
    order = np.argsort(rows, kind="stable")
    limits = np.searchsorted(rows[order], np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(limits, values[order].view(np.int64))


def _sets_column(words_each: int, threshold: Threshold):
    """The set of each text, its signatures and its parities."""
    kind = pa.struct([*((n, pa.list_(pa.int64())) for n in ("shingles", "signatures")), ("parities", pa.binary())])

    @F.arrow_udf("struct<shingles:array<bigint>,signatures:array<bigint>,parities:binary>")
    def sets(column: pa.Array) -> pa.Array:
        parts = []
        for texts in text_slices(column):
            features, limits = shingle_sets(texts, words_each)
            own = pa.ListArray.from_arrays(limits.astype(np.int32), features.view(np.int64))
            signed = _long_lists(*signatures(features, limits, threshold), texts.rows)
            bits = pa.array([row.tobytes() for row in parities(features, limits)], pa.binary())
            parts.append(pa.StructArray.from_arrays([own, signed, bits], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return sets


def _summary_column(words_each: int, threshold: Threshold):
    """Set size, a 128-bit digest of the set, and 32 bits of every feature that is counted over all sets."""

    @F.arrow_udf("struct<n_shingles:bigint,digest_a:bigint,digest_b:bigint,probes:array<int>>")
    def summary(column: pa.Array) -> pa.Array:
        parts = []
        for texts in text_slices(column):
            features, limits = shingle_sets(texts, words_each)
            chosen = (features >> np.uint64(32)) % np.uint64(threshold.probed) == 0
            ends = np.concatenate([[0], np.cumsum(chosen)])[limits].astype(np.int32)
            probes = pa.ListArray.from_arrays(ends, features[chosen].astype(np.uint32).view(np.int32))
            parts.append(pa.StructArray.from_arrays([*set_digests(features, limits), probes], names=[*DIGEST, "probes"]))
        return pa.concat_arrays(parts) if parts else pa.array([], _SUMMARY)

    return summary


_SUMMARY = pa.struct(
    [(n, pa.int64()) for n in ("n_shingles", "digest_a", "digest_b")] + [("probes", pa.list_(pa.int32()))]
)


def links_of_blocks(block: pd.DataFrame, same: bool, threshold: Threshold) -> pd.DataFrame:
    """Links between the sets of two blocks (or within one): per set its root among them and its linked documents.

    `block` has name, set_id, copies, side (0 or 1) and shingles. Intersection sizes
    come from lists of a feature's sets, or, where those are long, from products of
    set-by-feature matrices, a range of features at a time.
    """
    ids, side = block["set_id"].to_numpy(), block["side"].to_numpy()
    sizes = block["shingles"].map(len).to_numpy()
    _, codes = np.unique(np.concatenate(block["shingles"].to_numpy()), return_inverse=True)
    owner = np.repeat(np.arange(len(ids)), sizes)
    shared = np.bincount(codes) > 1
    codes, owner = (np.cumsum(shared) - 1)[codes[shared[codes]]], owner[shared[codes]]
    left, right = (np.arange(len(ids)),) * 2 if same else (np.flatnonzero(side == 0), np.flatnonzero(side == 1))
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    often = np.bincount(codes, minlength=int(shared.sum())) > OFTEN
    # Features of a few sets: their owners meet at each distance within the sorted list.
    rare = ~often[codes]
    code, own = codes[rare], owner[rare]
    common = np.zeros((len(ids), len(ids)), np.float32)
    for apart in range(1, OFTEN):
        meet = np.flatnonzero(code[apart:] == code[:-apart])
        if not len(meet):
            break
        np.add.at(common, (own[meet], own[meet + apart]), 1)
    common = (common + common.T)[np.ix_(left, right)]
    code, own = (np.cumsum(often) - 1)[codes[~rare]], owner[~rare]
    for first in range(0, int(often.sum()), 4096):
        a, b = np.searchsorted(code, [first, first + 4096])
        table = np.zeros((len(ids), min(4096, int(often.sum()) - first)), np.float32)
        table[own[a:b], code[a:b] - first] = 1
        common += table[left] @ table[right].T
    copies, others = block["copies"].to_numpy(), np.zeros(len(ids), np.int64)
    linked = np.zeros(common.shape, bool)
    for first in range(0, len(left), 256):  # some rows at a time, as whole numbers take far more memory than the links
        rows = left[first : first + 256]
        both = common[first : first + 256].astype(np.int64)
        near = threshold.whole * both >= threshold.part * (sizes[rows][:, None] + sizes[right] - both)
        if same:
            near[np.arange(len(rows)), rows] = False
        linked[first : first + 256] = near
        others[rows] = near @ copies[right]
        if not same:
            others[right] += copies[rows] @ near
    root = ids.copy()
    while True:  # every set takes the smallest id among itself and its links, until none changes
        before = root.copy()
        for a, b, table in ((left, right, linked), (right, left, linked.T)):
            for i in np.flatnonzero(table.any(1)):
                root[a[i]] = min(root[a[i]], root[b[table[i]]].min())
        if (root == before).all():
            break
    return pd.DataFrame({"name": block["name"], "set_id": ids, "root": root, "others": others})[others > 0]


def _placed(sets: DataFrame, meetings: DataFrame, clusters: DataFrame) -> DataFrame:
    """`sets` (name, size) with component and the blocks `low` and `high` of every comparison they take part in.

    A set of block x takes part in the comparison (x, y) or (y, x) only if it may link to a set of
    block y: sets that share a signature have both met the smallest set that has it.
    """
    clusters = clusters.withColumnRenamed("node", "name")
    blocks = sets.select("name", "size").join(clusters, "name").groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("size") / BLOCK_FEATURES)).alias("blocks")
    )
    homes = clusters.join(blocks, "component").select(F.col("name").alias("a"), "component", F.pmod(F.xxhash64("name"), "blocks").alias("own"))
    homes = saved(meetings.join(homes, "a"), "set_blocks")
    reached = homes.select("b", "component", F.col("own").alias("other")).distinct()
    places = homes.join(reached, ["b", "component"]).select(F.col("a").alias("name"), "component", "own", "other").distinct()
    return (
        sets.join(places, "name")
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .withColumn("side", F.when(F.col("own") == F.col("high"), 1).otherwise(0))
    )


def jaccard_join(documents: DataFrame, words_each: int = 5, part: int = 8, whole: int = 10) -> DataFrame:
    """Set size, component and number of links of every document: doc_id, n_shingles, component_id, n_links.

    Documents link when at least part/whole of their distinct word n-grams are
    common; the component is named by the smallest doc_id that links reach. Equal
    sets are folded into one first, so copies are never compared or listed in
    pairs. Null texts and texts without words have an empty set and no links.
    Rows without an id are left out; rows that repeat an id each give a row, by their own text.
    """
    threshold = Threshold(part, whole)
    texts = documents.where("doc_id is not null").select("doc_id", "text", F.xxhash64("text").alias("mark"))
    summaries = texts.select("doc_id", "mark", _summary_column(words_each, threshold)("text").alias("s")).select("doc_id", "mark", "s.*")
    summaries = saved(summaries, "set_summaries")
    classes = saved(
        summaries.where("n_shingles > 0").groupBy(*DIGEST).agg(F.min(F.struct("doc_id", "mark")).alias("first"), F.count("*").alias("copies")),
        "set_classes",
    )

    # Features of one set only cannot be common ones. Too many of them, even among the counted
    # share, rule out any link; a hash that two features share only keeps a set in the search.
    # An id can have several texts, so a set goes by its digest, and its text by id and hash.
    firsts = classes.select("first.*", F.col("digest_a").alias("name"), "copies")
    distinct = summaries.join(firsts, ["doc_id", "mark"]).dropDuplicates(["doc_id", "mark"])
    lonely = (
        distinct.select("name", F.explode("probes").alias("probe"))
        .groupBy("probe")
        .agg(F.min("name").alias("name"), F.count("*").alias("times"))
        .where("times = 1")
        .groupBy("name")
        .agg(F.count("*").alias("lonely"))
    )
    allowed = F.col("n_shingles") * (whole - part) >= F.coalesce("lonely", F.lit(0)) * whole
    able = saved(distinct.join(lonely, "name", "left").where(allowed).select("doc_id", "mark", "name", "copies"), "able_sets")
    # A bitmap leaves out most other texts, so that only these (and a few others) are shuffled.
    slot = F.pmod(F.xxhash64("doc_id", "mark"), F.lit(1 << ID_BITS))
    chosen = texts.sparkSession.sparkContext.broadcast(bitmap(able.select(slot.alias("slot")), "slot", ID_BITS))
    wanted = F.arrow_udf(lambda slots: pa.array(holds(chosen.value, slots.to_numpy())), "boolean")
    signed = (
        texts.where(wanted(slot))
        .join(able, ["doc_id", "mark"])
        .dropDuplicates(["doc_id", "mark"])
        .select("name", F.col("doc_id").alias("set_id"), "copies", _sets_column(words_each, threshold)("text").alias("s"))
        .select("name", "set_id", "copies", "s.*")
    )
    signed = saved(signed, "candidate_sets")
    # Dealt by signature once, for both the smallest set of each and the join with it.
    keys = signed.select(F.col("name").alias("a"), F.explode("signatures").alias("signature"))
    keys = keys.where("a is not null and signature is not null").repartition("signature")
    shared = keys.groupBy("signature").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last")
    meetings = saved(keys.join(shared.drop("last"), "signature").select("a", "b").distinct(), "set_meetings")
    sizes = saved(signed.select("name", F.size("shingles").alias("size"), "parities"), "set_parities")

    def narrow(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        names, bits = block["name"].to_numpy(), np.frombuffer(b"".join(block["parities"]), np.uint8).reshape(len(block), -1)
        sides = None if key[1] == key[2] else block["side"].to_numpy()
        return pd.DataFrame({"a": names, "b": near_roots(names, block["size"].to_numpy(), bits, sides, threshold)})

    # Texts with a passage in common can form large clusters. Those are first split by parities, which are far smaller than sets.
    rough = _placed(sizes, meetings, components(meetings))
    near = rough.repartition("component", "low", "high").groupBy("component", "low", "high").applyInPandas(narrow, "a long, b long")
    near = saved(near.where("a != b").distinct(), "near_sets")
    clusters = components(near)
    sets = signed.select("name", "set_id", "copies", "shingles", F.size("shingles").alias("size"))
    placed = _placed(sets, meetings, clusters)

    def compare(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        return links_of_blocks(block, key[1] == key[2], threshold)

    found = saved(
        placed.select("component", "low", "high", "side", "name", "set_id", "copies", "shingles")
        .repartition("component", "low", "high")  # else the join's partitioning stays, with a component's blocks in one task
        .groupBy("component", "low", "high")
        .applyInPandas(compare, "name long, set_id long, root long, others long"),
        "set_links",
    )
    roots = components(found.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    others = found.groupBy(F.col("name").alias("digest_a")).agg(F.sum("others").alias("others"))
    classes = (
        classes.withColumn("set_id", F.col("first.doc_id"))
        .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
        .join(others, "digest_a", "left")
        .select(
            *DIGEST,
            F.coalesce("component", "set_id").alias("component_id"),
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        )
    )
    return (
        summaries.select("doc_id", *DIGEST)
        .join(classes, DIGEST, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )
