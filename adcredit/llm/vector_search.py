"""Exact top-k search by inner product, term at a time.

Candidates are held in blocks as postings: for each dimension the rows with a
weight there. A block of queries scatters its weighted postings into dense
score arrays, one dimension after the other, and a partition selection keeps
the best k of each query. The best of all blocks are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
"""Expected queries of one block; with 8-byte weights of 64 dimensions about 2 MB."""
SCORED_AT_ONCE = 16
"""Queries whose scores for a block of candidates are held together, in the processor's cache."""


def whole_weights(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id and `weights`: each component x as floor(scale * x).

    Vectors that are null or hold a null or non-finite component are left out,
    and so are rows without an id.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad).select(
        F.col("vec_id").cast("long"), weights.alias("weights")
    )


def _matrix(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and weights (missing dimensions: 0) of one block's vectors, by id."""
    ids, weights = rows.field("vec_id").to_numpy(), rows.field("weights")
    lengths = weights.value_lengths().to_numpy(zero_copy_only=False)
    table = np.zeros((len(ids), int(lengths.max(initial=0))), np.int64)
    table[np.arange(table.shape[1]) < lengths[:, None]] = weights.flatten().to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], table[order]


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, table: np.ndarray, k: int):
    """The k best (query, candidate, score) of each query in one block; equal scores go to smaller ids.

    `ids` must be in ascending order. Rows under the query's own id are no candidates.
    """
    postings = [np.flatnonzero(column) for column in table.T]
    largest = [float(np.abs(weights.astype(np.float64)).max(initial=0)) for weights in (queries, table)]
    exact = np.int32 if largest[0] * largest[1] * table.shape[1] < 2**31 else np.int64
    queries, table = queries.astype(exact), np.asfortranarray(table, exact)
    for low in range(0, len(query_ids), SCORED_AT_ONCE):
        own, some = query_ids[low : low + SCORED_AT_ONCE], queries[low : low + SCORED_AT_ONCE]
        scores = np.zeros((len(own), len(ids)), exact)
        for term, rows in enumerate(postings[: some.shape[1]]):
            using = np.flatnonzero(some[:, term])
            if 2 * len(using) > len(own) and 2 * len(rows) > len(ids):  # adding a few zeros is quicker than leaving them out
                scores += some[:, term, None] * table[:, term]
            elif len(using) and len(rows):
                scores[np.ix_(using, rows)] += some[using, term, None] * table[rows, term]
        for query, row in zip(own, scores, strict=True):
            others = np.flatnonzero(ids != query)
            row = row[others]
            if len(row) > k:
                least = np.partition(row, len(row) - k)[len(row) - k]
                above, equal = np.flatnonzero(row > least), np.flatnonzero(row == least)
                picked = np.concatenate([above, equal[: k - len(above)]])
            else:
                picked = np.arange(len(row))
            yield np.full(len(picked), query), ids[others[picked]], row[picked].astype(np.int64)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """Each query's k highest inner products over all candidates but its own id: query_id, rank, vec_id, score.

    Both tables have vec_id and `weights` (see `whole_weights`). Repeated
    candidate rows each take a place of their own; of a repeated query id the
    smallest vector is searched for. Queries and candidates meet block by
    block, so no task holds more than one block of each.

    Each share of the candidates gets a copy of a block's queries. These copies are shuffled,
    never broadcast: Spark would take them for as small as a single copy and gather all in the driver.
    """
    spark = queries.sparkSession
    queries = queries.groupBy("vec_id").agg(F.min("weights").alias("weights"))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    shares = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // blocks)
    query_blocks = (
        queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "weights")).alias("queries"))
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.to_struct_array())
            yield pa.RecordBatch.from_arrays([rows], names=["candidates"])

    candidate_blocks = (
        candidates.select("vec_id", "weights")
        .mapInArrow(gather, "candidates array<struct<vec_id:bigint,weights:array<bigint>>>")
        .withColumn("share", F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(shares)).cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                query_ids, weights = _matrix(batch["queries"][i].values)
                ids, table = _matrix(batch["candidates"][i].values)
                best = list(best_of_block(query_ids, weights, ids, table, k))
                if best:
                    columns = [np.concatenate(c) for c in zip(*best, strict=True)]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["query_id", "vec_id", "score"])

    scored = (
        candidate_blocks.join(query_blocks.hint("merge"), ["block", "share"])
        .select("queries", "candidates")
        .mapInArrow(score, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
