"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.llm.storage import saved


def components(edges: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest node) of every node in `edges` (a, b).

    Each turn hangs the larger neighbours of a node on its smallest neighbour,
    then its smaller ones, so that every component shrinks to a star around its
    smallest node; the number of turns grows with the logarithm of a
    component's width. A node's neighbours are only ever aggregated or joined,
    never gathered, and each turn is written to the shared folder.
    """
    stars, before = saved(edges.select("a", "b").where("a != b").distinct(), "edges"), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        root = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(root, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        stars = saved(smaller.unionByName(root.withColumnRenamed("root", "b")).distinct(), "edges")
