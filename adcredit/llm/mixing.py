"""Mixing of documents to target domain weights, with soft domain membership.

A classifier trained on labelled documents gives every document a probability
for each domain. Document rates (expected numbers of copies) are then fitted by
projected-gradient least squares so that the domains' expected token totals
match their targets. A step needs only the current total of each domain, so a pass
over the documents sends a handful of numbers to Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.llm.batches import NOT_SPACE, Texts, Words, text_slices
from adcredit.llm.storage import saved


def text_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Per text: square roots of its byte shares, share of repeated neighbouring words, mean word length; and its words."""
    words = Words(texts, NOT_SPACE)
    row = np.repeat(np.arange(texts.rows), np.diff(texts.offsets))
    shares = np.bincount(row * 256 + texts.data, minlength=texts.rows * 256).reshape(-1, 256).astype(float)
    size = np.maximum(shares.sum(1), 1)
    hashes, of = words.hashes()[0], words.row
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    count = np.maximum(words.counts, 1)
    more = [np.bincount(of[again], minlength=texts.rows) / count, size / count / 20, np.ones(texts.rows)]
    return np.concatenate([np.sqrt(shares / size[:, None]), np.stack(more, axis=1)], axis=1), words.counts


@dataclass
class DomainClassifier:
    domains: list[str]
    weights: np.ndarray

    def posteriors(self, features: np.ndarray) -> np.ndarray:
        z = features @ self.weights
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)


def fit_classifier(texts: list[str | None], domains: list[str], steps: int = 400) -> DomainClassifier:
    """Softmax regression on `text_features`, by accelerated gradient steps."""
    names = sorted(set(domains))
    table = np.concatenate([text_features(part)[0] for part in text_slices(pa.array(texts, pa.string()))])
    truth = np.array(domains)[:, None] == np.array(names)
    model = DomainClassifier(names, np.zeros((table.shape[1], len(names))))
    rate, before, ahead = 2 * len(table) / np.linalg.norm(table, 2) ** 2, model.weights, model.weights
    for step in range(steps):
        model.weights = ahead
        after = ahead + rate * (table.T @ (truth - model.posteriors(table)) / len(table) - 1e-5 * ahead)
        before, ahead = after, after + step / (step + 3) * (after - before)
    model.weights = before
    return model


def fit_on_labels(documents: DataFrame, labelled: DataFrame, most_documents: int = 4000) -> DomainClassifier:
    """Fit on at most `most_documents` rows of `labelled` (doc_id, domain), picked by a hash of their id."""
    picked = (
        labelled.where("doc_id is not null and domain is not null")
        .groupBy("doc_id")
        .agg(F.min("domain").alias("domain"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_documents)
    )
    sample = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").orderBy("doc_id", "text").toArrow()
    if not len(sample):
        raise ValueError("no labelled document to learn from")
    return fit_classifier(sample["text"].to_pylist(), sample["domain"].to_pylist())


def memberships(documents: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """doc_id, `n_tokens` (words) and `posterior` (in the order of the classifier's domains) of each document."""

    @F.arrow_udf("struct<n_tokens:bigint,posterior:array<double>>")
    def classify(column: pa.Array) -> pa.Array:
        parts = []
        for texts in text_slices(column):
            features, words = text_features(texts)
            limits = np.arange(texts.rows + 1, dtype=np.int32) * len(classifier.domains)
            lists = pa.ListArray.from_arrays(limits, classifier.posteriors(features).ravel())
            parts.append(pa.StructArray.from_arrays([pa.array(words), lists], names=["n_tokens", "posterior"]))
        kind = pa.struct([("n_tokens", pa.int64()), ("posterior", pa.list_(pa.float64()))])
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return documents.select("doc_id", classify("text").alias("found")).select("doc_id", "found.*")


def _rates(posterior: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """A document's rate: from 1, each step moves it along its memberships, never below 0."""
    rate = np.ones(len(posterior))
    for step in steps:
        rate = np.maximum(0, rate - posterior @ step)
    return rate


def _table(posterior: pa.Array) -> np.ndarray:
    return posterior.flatten().to_numpy().reshape(len(posterior), -1)


def fit_rates(
    members: DataFrame, domains: list[str], weights: dict[str, float], whole: set[str], most_steps: int = 30
) -> list[np.ndarray]:
    """Gradient steps after which the expected token totals of `domains` stand as `weights`.

    The total is the least at which no domain of `whole` has to shrink. Errors
    are scaled by each domain's size, and steps by its overlap with others, so
    small domains are fitted as fast as large ones. Fitting ends when every total
    is within a thousandth of the sum of its target.
    """
    count = len(domains)

    def totals(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((count, count + 1))
            for batch in batches:
                p, tokens = _table(batch["posterior"]), batch["n_tokens"].to_numpy().astype(float)
                sums[:, 0] += p.T @ (tokens * _rates(p, steps))
                sums[:, 1:] += (p * tokens[:, None]).T @ p
            cells = np.indices(sums.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([*map(pa.array, cells), pa.array(sums.ravel())], names=["i", "j", "x"])

        result = np.zeros((count, count + 1))
        parts = members.select("n_tokens", "posterior").mapInArrow(add, "i long, j long, x double")
        for i, j, x in parts.groupBy("i", "j").agg(F.sum("x")).collect():
            result[i, j] = x
        return result[:, 0], result[:, 1:]

    now, overlap = totals([])
    share = np.array([weights.get(d, 0.0) for d in domains])
    share = share / share.sum()
    needed = [now[i] / share[i] for i, d in enumerate(domains) if d in whole and share[i] > 0]
    target = share * max(needed, default=now.sum())
    scale = 1 / np.sqrt(np.maximum(np.diag(overlap), 1e-9))
    steepest = np.linalg.norm(overlap * scale[:, None] * scale[None, :], 2) or 1.0
    steps: list[np.ndarray] = []
    while np.abs(now - target).max() > 1e-3 * target.sum() and len(steps) < most_steps:
        steps.append((now - target) * scale**2 / steepest)
        now, _ = totals(steps)
    return steps


def mix(
    documents: DataFrame, classifier: DomainClassifier, weights: dict[str, float], whole: set[str]
) -> DataFrame:
    """doc_id, n_tokens, domain (the likeliest), posterior (by domain), rate and copies of every document.

    `copies` rounds the rate up or down by a hash of the id, so that its
    expectation is the rate and repeated runs agree. Null and empty texts have no tokens.
    """
    members = saved(memberships(documents, classifier), "memberships")
    steps = fit_rates(members, classifier.domains, weights, whole)

    @F.arrow_udf("double")
    def rate(posterior: pa.Array) -> pa.Array:
        return pa.array(_rates(_table(posterior), steps) if len(posterior) else [], pa.float64())

    names = F.array(*map(F.lit, classifier.domains))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return members.withColumn("rate", rate("posterior")).select(
        "doc_id",
        "n_tokens",
        F.get(names, F.array_position("posterior", F.array_max("posterior")).cast("int") - 1).alias("domain"),
        F.map_from_arrays(names, "posterior").alias("posterior"),
        "rate",
        F.floor(F.col("rate") + chance).cast("int").alias("copies"),
    )
