"""Toxic spans and document scores from a linear-chain conditional random field.

Labels are given per document, so tokens are labelled first: a word or word
beginning that marks toxic documents and (nearly) never a clean one, counted over
all labelled documents, makes its tokens toxic in the toxic documents. A two-tag
chain model is then fitted to the tokens of a bounded sample by maximum likelihood.
Scoring runs the exact forward-backward recursion over every word of a text;
the marginals give the offending spans and the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcredit.llm.batches import LETTERS, Words, characters_before, mix, text_slices

PREFIXES = (4, 5, 6)
PIECE = 256
"""Words of a text that are worked through in turn; a longer text's pieces run side by side and exchange messages."""

RESULT = "struct<score:double,spans:array<struct<start:bigint,stop:bigint>>>"


@dataclass
class ToxicTagger:
    """Feature hashes (sorted) with their weights, the tag bias and the tag transition weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def emissions(self, hashes: list[np.ndarray]) -> np.ndarray:
        """Log-odds of the toxic tag that each word's own features give."""
        odds = np.full(len(hashes[0]), self.bias)
        if len(self.features):
            for h in hashes:
                at = np.minimum(np.searchsorted(self.features, h), len(self.features) - 1)
                odds += np.where(self.features[at] == h, self.weights[at], 0.0)
        return odds


NOTHING_TOXIC = ToxicTagger(np.zeros(0, np.uint64), np.zeros(0), -12.0, np.zeros((2, 2)))


def _pieces(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and length of every piece, and whether it begins a text, given the words' text limits."""
    counts = np.diff(bounds)
    pieces = -(-counts // PIECE)
    which = np.repeat(np.arange(len(counts)), pieces)
    number = np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return bounds[which] + number * PIECE, np.minimum(counts[which] - number * PIECE, PIECE), number == 0


def _forward_backward(odds: np.ndarray, first: np.ndarray, length: np.ndarray, starts: np.ndarray, transitions: np.ndarray):
    """Toxic-tag marginal of every word, and the summed marginals of each tag pair.

    The two-tag recursions run on the ratio of the toxic to the clean message, for all
    pieces of texts at once, longest first. `starts` says which pieces begin a text. The others
    take the message from the piece beside them, and the recursion is repeated until
    these messages stay the same, so cutting a text changes nothing.
    """
    order = np.argsort(-length, kind="stable")
    steps = int(length.max(initial=0))
    alive = np.searchsorted(-length[order], -np.arange(steps), side="left")
    e = np.exp(np.clip(odds, -30, 30))
    t00, t01, t10, t11 = np.exp(transitions).ravel()
    ahead, behind = np.empty(len(odds)), np.ones(len(odds))
    onwards = lambda e, r: np.clip(e * (t01 + r * t11) / (t00 + r * t10), 1e-30, 1e30)
    backwards = lambda s: (t10 + t11 * s) / (t00 + t01 * s)
    inner = np.flatnonzero(~starts)
    cuts = first[inner]
    ahead[first] = e[first]
    known = np.zeros(len(cuts))
    while True:
        for t in range(1, steps):
            at = first[order[: alive[t]]] + t
            ahead[at] = onwards(e[at], ahead[at - 1])
        message = onwards(e[cuts], ahead[cuts - 1])
        if np.allclose(message, known, rtol=1e-12, atol=0):
            break
        ahead[cuts] = known = message
    known = np.zeros(len(cuts))
    while True:
        for t in range(steps - 2, -1, -1):
            at = first[order[: alive[t + 1]]] + t
            behind[at] = backwards(e[at + 1] * behind[at + 1])
        message = backwards(e[cuts] * behind[cuts])
        if np.allclose(message, known, rtol=1e-12, atol=0):
            break
        behind[cuts - 1] = known = message
    both = ahead * behind
    marginal = both / (1 + both)
    follows = np.ones(len(odds), bool)
    follows[first[starts]] = False
    after = np.flatnonzero(follows)
    r, s = ahead[after - 1], e[after] * behind[after]
    pairs = np.stack([np.full(len(r), t00), t01 * s, t10 * r, t11 * r * s])
    return marginal, (pairs / pairs.sum(0)).sum(1).reshape(2, 2), after


def _word_counts(texts: pa.Array, toxic: np.ndarray, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Toxic and clean documents of each feature hash, the least key of the toxic ones, and a 64-bit set of its neighbours there.

    One batch for each slice of the texts; its row without a word counts the documents.
    """
    for part in text_slices(texts):
        label, key = (values[part.first : part.first + part.rows] for values in (toxic, keys))
        words = Words(part, LETTERS)
        hashes = np.stack(words.hashes(PREFIXES))
        features, codes = np.unique(hashes, return_inverse=True)
        codes = codes.reshape(1 + len(PREFIXES), -1).astype(np.int64)
        beside = np.zeros(len(words.start) + 2, np.uint64)
        beside[1:-1] = hashes[0]
        neighbours = np.uint64(1) << (mix(beside[:-2] + mix(beside[2:])) & np.uint64(63))
        within = label[words.row]
        sets = np.zeros(len(features), np.uint64)
        np.bitwise_or.at(sets, codes[:, within], neighbours[within])
        feature, document = np.divmod(np.unique(codes * part.rows + words.row), part.rows)
        marked = label[document]
        example = np.full(len(features), np.iinfo(np.int64).max)
        np.minimum.at(example, feature[marked], key[document[marked]])
        counts = [np.bincount(feature[m], minlength=len(features)) for m in (marked, ~marked)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([*features.view(np.int64).tolist(), None], pa.int64()),
                pa.array(np.append(counts[0], label.sum()), pa.int64()),
                pa.array(np.append(counts[1], (~label).sum()), pa.int64()),
                pa.array(np.append(example, np.iinfo(np.int64).max), pa.int64()),
                pa.array(np.append(sets, np.uint64(0)).view(np.int64)),
            ],
            names=["word", "in_toxic", "in_clean", "example", "neighbours"],
        )


def toxic_words(documents: DataFrame) -> tuple[np.ndarray, list[int]]:
    """Sorted feature hashes that mark toxic documents, and keys of toxic documents that hold them.

    `documents` has text, toxic and key. All of them are counted; only the chosen
    words, and how many words are how common, reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, toxic, key = batch.columns
            yield from _word_counts(text, toxic.to_numpy(zero_copy_only=False).astype(bool), key.to_numpy())

    counts = (
        documents.select("text", "toxic", "key")
        .mapInArrow(count, "word long, in_toxic long, in_clean long, example long, neighbours long")
        .groupBy("word")
        .agg(
            F.sum("in_toxic").alias("in_toxic"),
            F.sum("in_clean").alias("in_clean"),
            F.min("example").alias("example"),
            F.bit_count(F.bit_or("neighbours")).alias("neighbours"),
        )
        .persist()
    )
    try:
        totals = counts.where("word is null").select("in_toxic", "in_clean").first()
        if not totals or not totals["in_toxic"]:
            return np.zeros(0, np.uint64), []
        toxic, clean = totals
        rate = (F.col("in_toxic") + 0.1) / toxic / ((F.col("in_clean") + 0.1) / max(1, clean))
        common = counts.where("word is not null").groupBy((F.col("in_toxic") + F.col("in_clean")).alias("documents")).count()
        common = common.orderBy(F.desc("documents")).toArrow()
        # Among the words of as many documents, how many would fall on toxic ones alone by chance?
        share = np.log(toxic / (toxic + clean))
        times, words = common["documents"].to_numpy(), common["count"].to_numpy().cumsum()
        enough = times[np.log(words + 1) + times * share < -2]
        if not len(enough):
            return np.zeros(0, np.uint64), []
        # Words of copied documents defy chance, but always have the same neighbours there.
        least = int(enough.min())
        chosen = counts.where((F.col("in_toxic") >= least) & (F.col("neighbours") >= min(least, 16) * 0.75) & (rate >= 30) & (F.col("word") != 0))
        chosen = chosen.select("word", "example").toArrow()
    finally:
        counts.unpersist()
    return np.sort(chosen["word"].to_numpy().view(np.uint64)), sorted(set(chosen["example"].to_pylist()))


def fit_tagger(texts: list[str | None], toxic: list[int], marks: np.ndarray, steps: int = 25) -> ToxicTagger:
    """Fit the model to a bounded list of labelled documents, given the sorted hashes of `toxic_words`.

    Without toxic documents or words it tags nothing.
    """
    label = np.asarray(toxic, bool)
    found, rows, bounds, base, done = [], [], [0], 0, 0
    for part in text_slices(pa.array(texts, pa.string())):
        words = Words(part, LETTERS)
        hashes = np.stack(words.hashes(PREFIXES))
        at = np.searchsorted(marks, hashes).astype(np.int32)
        if len(marks):
            at[marks[np.minimum(at, len(marks) - 1)] != hashes] = len(marks)
        found.append(at)
        rows.append(words.row + base)
        bounds.extend(words.bounds[1:] + done)
        base, done = base + part.rows, done + len(words.start)
    if not label.any() or not done or not len(marks):
        return NOTHING_TOXIC
    codes, row, bounds = np.concatenate(found, axis=1), np.concatenate(rows), np.array(bounds)
    tags = (codes < len(marks)).any(0) & label[row]

    pieces = _pieces(bounds)
    weights, transitions = np.append(np.full(len(marks), 2.0), 0.0), np.zeros((2, 2))
    bias = -6.0
    seen_words = np.bincount(codes.ravel(), minlength=len(marks) + 1)[:-1] + 1.0
    truth = np.zeros((2, 2))
    for step in range(steps):
        odds = np.full(codes.shape[1], bias)
        for c in codes:
            odds += weights[c]
        marginal, pairs, after = _forward_backward(odds, *pieces, transitions)
        if not step:
            np.add.at(truth, (tags[after - 1].astype(int), tags[after].astype(int)), 1)
        missing = tags - marginal
        gain = np.zeros(len(marks) + 1)
        for c in codes:
            gain += np.bincount(c, missing, len(marks) + 1)
        weights[:-1] += 4 * (gain[:-1] - 0.02 * weights[:-1]) / seen_words
        bias += 4 * missing.sum() / (tags.sum() + marginal.sum() + 1)
        bias = float(np.clip(bias, -14, 0))
        transitions += (truth - pairs - 0.1 * transitions) / (truth + pairs + 10)
    return ToxicTagger(marks, weights[:-1], bias, transitions)


def toxicity_column(text: Column | str, tagger: ToxicTagger) -> Column:
    """Score (0 to 1) and offending spans of each text.

    The score is the marginal of the text's most likely toxic word; null and
    empty texts score 0. Spans join neighbouring words whose marginal is at
    least one half and count code points from 0.
    """

    @F.arrow_udf(RESULT)
    def tag(column: pa.Array) -> pa.Array:
        scores, rows, starts, stops = [], [], [], []
        for part in text_slices(column):
            words = Words(part, LETTERS)
            odds = tagger.emissions(words.hashes(PREFIXES))
            marginal, _, _ = _forward_backward(odds, *_pieces(words.bounds), tagger.transitions)
            score = np.zeros(part.rows)
            np.maximum.at(score, words.row, marginal)
            scores.append(score)
            hits = np.flatnonzero(marginal >= 0.5)
            row = words.row[hits]
            fresh = np.ones(len(hits), bool)
            fresh[1:] = (np.diff(hits) > 1) | (np.diff(row) > 0)
            last = np.append(fresh[1:], True)[: len(hits)]
            text_start = part.offsets[row]
            shift = characters_before(part.data, text_start)
            rows.append(row[fresh] + part.first)
            starts.append((characters_before(part.data, words.start[hits]) - shift)[fresh])
            stops.append((characters_before(part.data, words.stop[hits]) - shift)[last])
        if not scores:
            return pa.array([], pa.struct([("score", pa.float64()), ("spans", pa.list_(_SPAN))]))
        counts = np.bincount(np.concatenate(rows), minlength=len(column))
        spans = pa.StructArray.from_arrays([np.concatenate(starts), np.concatenate(stops)], fields=list(_SPAN))
        limits = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(scores)), pa.ListArray.from_arrays(limits, spans)], names=["score", "spans"]
        )

    return tag(text)


_SPAN = pa.struct([("start", pa.int64()), ("stop", pa.int64())])


def fit_on_labels(documents: DataFrame, labels: DataFrame, most_documents: int = 3000) -> ToxicTagger:
    """Choose the toxic words by all labelled documents, then fit their weights on some of them.

    `labels` has doc_id and toxic; rows with a null in either are left out. The
    weights come from `most_documents` documents, picked by a hash of their id, and
    one more for each chosen word that none of these holds. One task reads them and fits the
    weights; no text reaches the driver.
    """
    known = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("key", F.xxhash64("doc_id"))
    )
    texts = documents.select("doc_id", "text")
    marks, examples = toxic_words(texts.join(known, "doc_id").dropDuplicates(["doc_id"]))
    picked = known.orderBy("key", "doc_id").limit(most_documents).union(known.where(F.col("key").isin(examples))).distinct()
    sample = texts.join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", "toxic")

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        tagger = fit_tagger(rows["text"].to_pylist(), rows["toxic"].to_pylist(), marks)
        return pa.table({"values": [tagger.weights.tolist(), [tagger.bias, *tagger.transitions.ravel().tolist()]], "part": [0, 1]})

    fitted = sample.groupBy().applyInArrow(fit, "values array<double>, part long").orderBy("part").collect()
    if not fitted or not fitted[0]["values"]:
        return NOTHING_TOXIC
    bias, *transitions = fitted[1]["values"]
    return ToxicTagger(marks, np.array(fitted[0]["values"]), bias, np.array(transitions).reshape(2, 2))


def score_toxicity(documents: DataFrame, tagger: ToxicTagger) -> DataFrame:
    """`documents` with `score` and `spans`; columns of those names are replaced."""
    found = documents.withColumn("spans", toxicity_column("text", tagger))
    return found.withColumn("score", F.col("spans.score")).withColumn("spans", F.col("spans.spans"))
