"""Phrase counts and scores against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from adcredit.llm import collocations


def _expected(rows, longest: int, least: int, top: int) -> set[tuple]:
    places, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                places.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    frequent = {p: a for p, a in places.items() if a >= least}
    found = {}
    for (lang, words), a in frequent.items():
        inner = lambda longer: any(longer[i : i + len(words)] == words for i in range(len(longer) - len(words) + 1))
        if len(words) < 2 or any(g == lang and len(v) > len(words) and 100 * b >= 50 * a and inner(v) for (g, v), b in frequent.items()):
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = frequent[lang, words[:k]], frequent[lang, words[k:]]
            cuts.append((1000000 * a * a // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, own in found.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:top], 1)
    }


def _rows(count: int) -> list[tuple]:
    """Made-up texts of few words, so that many phrases repeat."""
    random.seed(4)
    words = ["der", "Haus", "haus", "ÄRA", "x", "new", "York", "city", "é", "<b>"]
    text = lambda: "".join(random.choice(words) + random.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n"]) for _ in range(random.randrange(40)))
    rows = [(random.choice(["en", "EN", "de", None]), text()) for _ in range(count)]
    return rows + [("en", None), ("fr", ""), ("en", " . "), ("en", "new york city " * 30)] + [("en", "one more time")] * 12


def test_phrases_equal_brute_force(spark):
    rows = _rows(150)
    documents = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "lang string, text string, phrase int").repartition(3)
    for longest, top in ((3, 2000), (2, 5), (4, 40)):
        found = collocations.collocations(documents, longest=longest, top=top).collect()
        assert {tuple(r) for r in found} == _expected(rows, longest, 10, top)


def test_several_tries_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", 40)
    rows = _rows(60)
    documents = spark.createDataFrame(rows, "lang string, text string")
    assert {tuple(r) for r in collocations.collocations(documents).collect()} == _expected(rows, 3, 10, 2000)


def test_more_phrases_take_no_more_steps(spark, monkeypatch):
    steps, saved = [], collocations.saved
    monkeypatch.setattr(collocations, "saved", lambda table, name: steps.append(name) or saved(table, name))
    documents = spark.createDataFrame(_rows(60), "lang string, text string")
    collocations.collocations(documents)
    once = list(steps)
    monkeypatch.setattr(collocations, "TRIE_PHRASES", 40)
    collocations.collocations(documents)
    assert steps == once * 2


def test_filter_passes_on_packed_counts(monkeypatch):
    """A task gives a row for each part of the table, however many phrases its made-up texts have."""
    rows, least = [], 300

    class Table:
        def __init__(self, batches):
            self.batches = batches

        def mapInArrow(self, function, schema):
            found = list(function(iter(self.batches)))
            rows.append(sum(batch.num_rows for batch in found))
            return Table(found)

        def repartition(self, *_):
            return self

        def collect(self):
            return [tuple(row.values()) for batch in self.batches for row in batch.to_pylist()]

    monkeypatch.setattr(collocations, "SLOT_BITS", 18)
    monkeypatch.setattr(collocations, "_SLOTS", np.uint64((1 << 18) - 1))
    texts = [" ".join(f"w{i}" for i in range(2000)), "often " * 300, "rarely " * 299]
    known = collocations._filter(Table([pa.RecordBatch.from_pydict({"lang": ["en"] * 3, "text": texts})]), [], least)
    assert rows == [4, 4]
    assert np.unpackbits(known).sum() == 1


def test_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_trie_finds_its_phrases_and_no_others():
    random = np.random.default_rng(5)
    first = random.choice(1 << 40, 9000, replace=False) + 1
    pairs = np.unique(random.zipf(1.3, (40000, 2)) % len(first), axis=0)
    key = lambda a, b: a * 16384 + b + (1 << 50)
    trie = collocations.build_trie(
        np.concatenate([first, key(*pairs.T)]), np.concatenate([np.zeros(len(first), int), first[pairs[:, 0]]]), np.concatenate([first, first[pairs[:, 1]]])
    )
    tried = np.concatenate([pairs, random.integers(0, len(first), (40000, 2))])
    states = trie.step(trie.step(np.zeros(len(tried), int), trie.numbers(first[tried[:, 0]])), trie.numbers(first[tried[:, 1]]))
    known = {tuple(p) for p in pairs}
    assert [tuple(p) in known for p in tried] == (states >= 0).tolist()
    at = dict(zip(trie.states.tolist(), trie.keys.tolist(), strict=True))
    assert [at[s] for s in states[states >= 0].tolist()] == key(*tried[states >= 0].T).tolist()
    assert (trie.step(np.zeros(1, int), trie.numbers(np.array([-5]))) == -1).all()
