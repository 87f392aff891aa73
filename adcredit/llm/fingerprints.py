"""SimHash fingerprints of texts, and search for fingerprints within a Hamming radius.

Everything here is built from DataFrame functions. A text's terms, its
space-separated words, are hashed to 64 bits; every term adds its weight to the votes of the bits set in its hash, and the
fingerprint has a 1 where the votes exceed half the total weight. Texts that
share most terms differ in few bits.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcredit.llm.storage import saved

BITS = 64
LANES = 0x0000000100000001
"""Two 32-bit vote counters in one long, so that 32 sums count the votes of 64 bits."""
MOST_VOTES = 12


def fingerprints(texts: DataFrame) -> DataFrame:
    """The columns of `texts` but `text`, and its `fingerprint` (64 bits).

    Longer words are rarer and tell texts apart, so a word has as many votes as characters,
    twelve at most. The whole text counts as one more word, so that short texts which
    share a long word differ all the same. Null texts and texts
    without words get the fingerprint 0. Repeated rows count as one.
    """
    keys = [*(c for c in texts.columns if c != "text"), "_text"]
    text = F.lower(F.coalesce("text", F.lit("")))
    words = texts.withColumn("_text", F.xxhash64("text")).select(*keys, F.explode(F.array_append(F.split(text, " "), text)).alias("_word"))
    weight = F.least(F.length("_word"), F.lit(MOST_VOTES))
    terms = words.select(
        *keys,
        F.xxhash64("_word").alias("_hash"),
        F.when(F.col("_word") == "", 0).otherwise(weight).cast("long").alias("_weight"),
    )
    votes = [
        F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(LANES)) * F.col("_weight")).alias(f"_votes{i}")
        for i in range(32)
    ]
    counted = terms.groupBy(*keys).agg(F.sum("_weight").alias("_total"), *votes)
    bits = F.lit(0).cast("long")
    for i in range(32):
        low, high = F.col(f"_votes{i}").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(f"_votes{i}", 32)
        for place, lane in ((i, low), (i + 32, high)):
            bits = bits.bitwiseOR(F.shiftleft((2 * lane > F.col("_total")).cast("long"), place))
    return counted.select(*keys[:-1], bits.alias("fingerprint"))


def as_text(fingerprint: Column | str) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def distance(a: Column, b: Column) -> Column:
    """Bits in which two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits: 1 for equal texts, about one half for unrelated ones."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """All pairs of a query fingerprint and another fingerprint within `radius` bits: query, fingerprint, distance.

    The bits are cut into `blocks` blocks. If at most `radius` bits differ, at
    least blocks - radius blocks are equal, so for each choice of that many blocks
    a table keyed on them is joined by equality. Both inputs have `fingerprint`; copies are
    folded first, so equal fingerprints never meet one by one.
    """
    if not 0 <= radius < blocks:
        raise ValueError("there must be more blocks than differing bits")
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]

    def tables(distinct: DataFrame) -> DataFrame:
        keys = []
        for n, chosen in enumerate(combinations(range(blocks), blocks - radius)):
            mask = sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen)
            signed = mask - (1 << 64) if mask >> 63 else mask
            keys.append(F.struct(F.lit(n).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("key")))
        return distinct.select("fingerprint", F.inline(F.array(*keys)))

    asked = tables(queries.select("fingerprint").distinct()).withColumnRenamed("fingerprint", "query")
    return (
        asked.join(tables(prints.select("fingerprint").distinct()), ["table", "key"])
        .select("query", "fingerprint", distance(F.col("query"), F.col("fingerprint")).alias("distance"))
        .where((F.col("distance") <= radius) & (F.col("distance") > 0))
        .distinct()
    )


_COMPARED = (
    *("doc_id", "next_id", "text", "edited_text", "version", "fingerprint"),
    *("edited_fingerprint", "near_edited", "near_next", "n_near"),
)


def compare_versions(documents: DataFrame) -> DataFrame:
    """Fingerprints of each document and of its edited text, and what they tell about likeness.

    `documents` has doc_id, text, edited_text and next_id, another document's id;
    further columns are kept. Of rows that repeat a doc_id only one counts, so the ids should be unique. Besides the two fingerprints, the result has their
    likeness, the likeness to the document next_id, and, for ids divisible by 50, the
    number of other documents within the search radius (`n_near`).
    """
    others_kept = [c for c in documents.columns if c not in _COMPARED]
    versions = documents.dropDuplicates(["doc_id"]).select(
        "doc_id",
        "next_id",
        *others_kept,
        F.posexplode(F.array("text", "edited_text")).alias("version", "text"),
    )
    both = saved(fingerprints(versions), "fingerprints")
    own, edited = both.where("version = 0").drop("version"), both.where("version = 1").drop("version")
    copies = own.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    asked = own.where("doc_id % 50 = 0")
    others = (
        within_radius(asked, copies)
        .join(copies, "fingerprint")
        .groupBy(F.col("query").alias("fingerprint"))
        .agg(F.sum("copies").alias("others"))
    )
    near = (
        asked.join(copies, "fingerprint")
        .join(others, "fingerprint", "left")
        .select("doc_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_near"))
    )
    following = own.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next"))
    return (
        own.join(edited.select("doc_id", F.col("fingerprint").alias("edited")), "doc_id")
        .join(following, "next_id", "left")
        .join(near, "doc_id", "left")
        .select(
            "doc_id",
            *others_kept,
            as_text("fingerprint").alias("fingerprint"),
            as_text("edited").alias("edited_fingerprint"),
            likeness(F.col("fingerprint"), F.col("edited")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
            "n_near",
        )
    )
