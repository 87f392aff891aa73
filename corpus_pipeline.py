"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.llm import jaccard_join, line_dedup, queries, toxicity
from adcredit.llm.storage import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a likely toxic word."""
    tagger = toxicity.fit_on_labels(docs, queries.read(spark, sf_dir, "labels"))
    found = docs.withColumn("_toxicity", toxicity.toxicity_column("text", tagger))
    return found.where("_toxicity.score < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those of which nothing is left go."""
    cleaned = line_dedup.remove_repeated_chunks(docs.withColumn("_was_empty", F.coalesce("text", F.lit("")) == ""))
    cleaned = cleaned.where((F.coalesce("text", F.lit("")) != "") | F.col("_was_empty"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group with four fifths of their five-word shingles in common."""
    groups = jaccard_join.jaccard_join(docs, words_each=5, part=8, whole=10)
    others = groups.where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target mix of languages takes them; little of the junk stays."""
    rates = queries.language_mix(docs, queries.read(spark, sf_dir, "labels"))
    copies = rates.groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    taken = F.expr("explode(array_repeat(0, coalesce(_copies, 1)))").alias("_copy")
    return docs.join(copies, "doc_id", "left").select(*docs.columns, taken).drop("_copy")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the documents and their places in sequences of 1024 tokens."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of `sf_dir`, each written as Parquet before the next reads it."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
