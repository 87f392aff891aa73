"""Near-duplicate groups against brute force, and the sketch's own properties."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from adcredit.llm import sketch_dedup


def _shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def _groups(texts: dict[int, str | None], part: int, whole: int) -> dict[int, int]:
    sets, group = {i: _shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and whole * len(sets[a] & sets[b]) >= part * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def _texts(seed: int, families: int = 12) -> dict[int, str | None]:
    """Made-up texts in families: copies, and copies with from one to many changed words."""
    random.seed(seed)
    texts, number = {}, 0
    for _ in range(families):
        words = [f"w{random.randrange(3000)}" for _ in range(random.choice([3, 7, 60, 200, 900]))]
        for _ in range(random.randrange(1, 12)):
            copy = list(words)
            for _ in range(random.choice([0, 0, 1, 2, 4, 8])):
                copy[random.randrange(len(copy))] = f"x{random.randrange(3000)}"
            texts[number] = " ".join(copy)
            number += random.randrange(1, 4)
    return texts | {5000: None, 5001: "", 5002: " \t\n", 5003: "Word", 5004: "word", 5005: "a b c", 5006: "a b c d"}


def test_groups_equal_brute_force(spark):
    texts = _texts(1)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r for r in sketch_dedup.near_duplicates(rows).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == _groups(texts, 85, 100)
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(_shingles(t)) for i, t in texts.items()}
    assert all(r["kept"] == (i == r["component_id"]) for i, r in found.items())


def test_large_buckets_are_compared_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(sketch_dedup, "BLOCK_SETS", 3)
    texts = _texts(2, families=8)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in sketch_dedup.near_duplicates(rows).collect()}
    assert found == _groups(texts, 85, 100)


def test_odd_rows(spark):
    rows = spark.createDataFrame(
        [(1, "one two", "x"), (1, "three four", "y"), (2, "three four", None), (None, "one two", "z")], "doc_id int, text string, bucket string"
    )
    found = sorted((r["doc_id"], r["component_id"], r["kept"]) for r in sketch_dedup.near_duplicates(rows).collect())
    assert found == [(1, 1, True), (1, 1, True), (2, 1, False)]
    assert sketch_dedup.near_duplicates(rows.limit(0)).count() == 0


def test_registers_of_a_union_are_the_larger_ones():
    a, b = (np.random.default_rng(s).integers(0, 1 << 63, 500).astype(np.uint64) for s in (1, 2))
    sketch = lambda values: sketch_dedup.sketches(values, np.array([0, len(values)]))[0]
    assert (sketch(np.concatenate([a, b])) == np.maximum(sketch(a), sketch(b))).all()


def test_estimate_is_close_to_the_true_similarity():
    values = np.random.default_rng(3).integers(0, 1 << 63, 3000).astype(np.uint64)
    errors = []
    for common in (300, 600, 900):
        for i in range(20):
            own = values[i * 10 :]
            a, b = own[:1000], own[1000 - common : 1800 - common]
            x, y = sketch_dedup.sketches(np.concatenate([a, b]), np.array([0, 1000, 1800])).astype(int)
            found = sketch_dedup.likely_similarity((x == y).sum(), (x > y).sum(), (x < y).sum(), np.float64(1000), 800)
            both = min(common, 800)
            errors.append(found - both / (1800 - both))
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.06
