"""Jobs that apply the corpus operators to a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.llm import (
    collocations,
    jaccard_join,
    licenses,
    line_dedup,
    mixing,
    packing,
    sketch_dedup,
    token_counts,
    toxicity,
    vector_search,
)
from adcredit.llm.storage import saved

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
LANGUAGE_MIX = {"en": 0.60, "de": 0.14, "fr": 0.14, "es": 0.10, "junk": 0.02}


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that never sees a fifth of the labels.

    Documents whose id hashes to that fifth are marked `held_out`: comparing
    their scores with their labels measures the model.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = read(spark, tables_dir, "documents")
    tagger = toxicity.fit_on_labels(documents, read(spark, tables_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), tagger)
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, with a checksum of each piece's token ids."""
    return pack_documents(read(spark, tables_dir, "documents"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    pieces = documents.select(
        "doc_id", F.inline(packing.token_pieces("text", SEQUENCE_TOKENS, END_OF_DOCUMENT))
    )
    stored = saved(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token_pieces")
    return packing.pack(stored, SEQUENCE_TOKENS)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors most like every hundredth vector, searched exactly among all."""
    vectors = vector_search.whole_weights(read(spark, tables_dir, "embeddings"))
    return vector_search.top_k(vectors.where("vec_id % 100 = 0"), vectors, 10)


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    return token_counts.count_section_tokens(read(spark, tables_dir, "documents"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document.

    `base_labels` come from fixed phrases, `labels` also from whole notices.
    The score is 1 where a notice's full wording was found, one half where only a phrase was, else 0.
    """
    found = (
        read(spark, tables_dir, "documents")
        .select("doc_id", licenses.scan_licenses("text").alias("found"))
        .select("doc_id", "found.*")
    )
    labels = lambda *places: F.array_join(F.array_sort(F.array_distinct(F.concat(*[p["label"] for p in places]))), ",")
    phrases, notices = F.col("phrases"), F.col("notices")
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"),
        F.array_max(phrases["start"]).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(phrases, notices).alias("labels"),
        F.when(F.size(notices) > 0, 1.0).when(F.size(phrases) > 0, 0.5).otherwise(0.0).alias("score"),
        "notices",
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document already has."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_chunks(documents)


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.jaccard_join(read(spark, tables_dir, "documents"), words_each=3, part=90, whole=100)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to take each document so that languages, and junk, have their target shares of the words."""
    return language_mix(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def language_mix(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Rates for `LANGUAGE_MIX`, with domains learnt from labelled documents: their language, or junk if of low quality.

    No language is thinned out: the other totals grow until the mix is right.
    """
    domain = F.when(F.col("quality") == 0, "junk").otherwise(F.col("lang"))
    labelled = documents.select("doc_id", "lang").join(labels.where("quality is not null"), "doc_id")
    labelled = labelled.select("doc_id", domain.alias("domain")).where(F.col("domain").isin(*LANGUAGE_MIX))
    classifier = mixing.fit_on_labels(documents, labelled)
    return mixing.mix(documents, classifier, LANGUAGE_MIX, set(LANGUAGE_MIX) - {"junk"})


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose two or three words most belong together."""
    return collocations.collocations(read(spark, tables_dir, "documents"), longest=3, least=10, covered=50, top=2000)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 hundredths of their five-word shingles, and the one of each to keep."""
    return sketch_dedup.near_duplicates(read(spark, tables_dir, "documents"), words_each=5, part=85, whole=100)
