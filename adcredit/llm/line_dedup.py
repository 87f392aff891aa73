"""Removal of passages that repeat across a corpus, found by windows of lines.

A window is the shortest run of lines of enough words from a line onwards, or up
to a line. It depends only on its own lines: a passage copied into another
document has the same windows there, however far it has shifted. Together they
reach every line of a passage, from its first to its last, and no window holds
lines from outside. Lines of windows found more than once are compared byte by
byte with those of the first occurrence and removed everywhere else. All steps
are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 25
"""Shorter passages, such as headings and signatures, are never removed."""


def _once(value, use):
    """`use(value)` with `value` computed once: a one-element transform names it."""
    return F.transform(F.array(value), use)[0]


def _windows(text):
    """(start line, lines, hash) of each window of a text."""

    def cut(lines):
        words = F.transform(lines, lambda x: F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit(""))) + 1)
        hashes = F.transform(lines, lambda x: F.xxhash64(x))
        return _once(F.struct(words.alias("words"), hashes.alias("hashes")), lambda x: windows(x["words"], x["hashes"]))

    def reach(words):
        """How many of the first lines have enough words, and how many words they have."""
        none = F.struct(F.lit(0).alias("lines"), F.lit(0).alias("words"))
        longer = lambda s, w: F.struct((s["lines"] + 1).alias("lines"), (s["words"] + w).alias("words"))
        return F.aggregate(words, none, lambda s, w: F.when(s["words"] < LEAST_WORDS, longer(s, w)).otherwise(s))

    def windows(words, hashes):
        # Every line counts as one word at least, so no window has more than LEAST_WORDS lines.
        at = F.sequence(F.lit(1), F.size(words))
        onwards = F.transform(at, lambda i: F.struct(i.alias("at"), reach(F.slice(words, i, LEAST_WORDS)).alias("run")))
        before = lambda i: F.reverse(F.slice(words, F.greatest(i - LEAST_WORDS + 1, F.lit(1)), F.least(i, F.lit(LEAST_WORDS))))
        up_to = F.transform(at, lambda i: F.struct(i.alias("at"), reach(before(i)).alias("run")))
        # A window that is too short without its last line is also the one from its first line onwards.
        up_to = F.filter(up_to, lambda x: x["run"]["words"] - F.get(words, x["at"] - 1) >= LEAST_WORDS)
        return F.concat(
            F.transform(F.filter(onwards, lambda x: x["run"]["words"] >= LEAST_WORDS), lambda x: window(hashes, x["at"], x["run"]["lines"])),
            F.transform(up_to, lambda x: window(hashes, x["at"] - x["run"]["lines"] + 1, x["run"]["lines"])),
        )

    def window(hashes, start, lines):
        return F.struct(start.alias("start"), lines.alias("lines"), F.xxhash64(F.slice(hashes, start, lines)).alias("hash"))

    return _once(F.split(text, "\n"), cut)


def remove_repeated_chunks(documents: DataFrame) -> DataFrame:
    """`documents` with repeated passages taken out of `text`; the first occurrence stays.

    A passage is a run of whole lines with `LEAST_WORDS` words or more. Its first
    occurrence is the one in the smallest doc_id, at the smallest line; one that
    overlaps it is no repetition. Rows with a null text or id pass unchanged; rows
    that repeat an id count as one document. A text of which nothing is left becomes empty.
    """
    texts = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    places = texts.select("doc_id", F.inline(_windows(F.col("text"))))
    repeated = (
        places.groupBy("hash")
        .agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("places"))
        .where("places > 1")
        .select("hash", "first")
    )
    copied = places.join(repeated, "hash").where("doc_id != first.doc_id or start >= first.start + lines")
    # Each line of a copy, with the earliest line that it repeats.
    lines = (
        copied.select("doc_id", "start", "first", F.expr("explode(sequence(0, lines - 1))").alias("n"))
        .groupBy("doc_id", (F.col("start") + F.col("n")).alias("line"))
        .agg(F.min(F.struct(F.col("first.doc_id").alias("doc_id"), (F.col("first.start") + F.col("n")).alias("line"))).alias("source"))
        .select(F.struct("doc_id", "line").alias("place"), "source")
    )
    # Only these lines and their sources go on; each fetches its own bytes.
    wanted = (
        lines.select(F.explode(F.array("place", "source")).alias("place"), "source")
        .groupBy("place.doc_id")
        .agg(F.collect_set(F.struct("place", "source")).alias("lines"))
    )
    fetch = lambda lines: F.transform("lines", lambda x: F.struct(x["place"], x["source"], F.get(lines, x["place"]["line"] - 1).alias("bytes")))
    fetched = texts.join(wanted, "doc_id").select(F.inline(_once(F.split("text", "\n"), fetch)))
    originals = fetched.where("place = source").select("source", F.col("bytes").alias("original")).distinct()
    copies = fetched.where("place != source").join(originals, "source").where("bytes = original")
    removed = copies.groupBy("place.doc_id").agg(F.collect_set("place.line").alias("_removed"))
    left = lambda lines: F.transform(F.array_except(F.sequence(F.lit(1), F.size(lines)), "_removed"), lambda at: F.get(lines, at - 1))
    kept = _once(F.split("text", "\n"), left)
    cleaned = documents.drop("_removed").join(removed, "doc_id", "left")
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return cleaned.withColumn("text", text).select(*[c for c in documents.columns if c != "_removed"])
