"""Corpus operators against brute-force statements of what they compute, on small tables with odd rows."""

from __future__ import annotations

import os
import time
import tracemalloc
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adcredit.llm import fingerprints, jaccard_join, licenses, line_dedup, mixing, packing, tokens
from adcredit.llm import token_counts, toxicity, vector_search

ODD_TEXTS = [None, "", " ", "one", "é ß", "one two\nthree", "x " * 3000, "tab\tand\n\nbreaks\n"]


def _documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_tokens_equal_those_of_the_tokenizer_file(spark):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in filter(None, [*ODD_TEXTS, "Größe 12,5 <|endoftext|> 日本語 isn't"]):
        assert tokens.encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(spark):
    capacity = 16
    words = ["alpha beta gamma " * n for n in range(9)] + ODD_TEXTS
    cut = _documents(spark, words).select("doc_id", F.inline(packing.token_pieces("text", capacity, 2)))
    rows = packing.pack(cut, capacity).orderBy("doc_id", "piece").collect()
    ids, used = defaultdict(list), defaultdict(list)
    for r in rows:
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        used[r["sequence_id"]].append((r["offset"], r["length"]))
    assert [ids[i] for i in range(len(words))] == [[*tokens.encode(t).tolist(), 2] for t in words]
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity


def test_section_tokens_add_up_under_every_rule(spark):
    for rule in token_counts.RULES:
        rows = token_counts.count_section_tokens(_documents(spark, ODD_TEXTS), rule).groupBy("doc_id").agg(F.sum("n_tokens"))
        assert dict(map(tuple, rows.collect())) == {i: len(tokens.encode(t)) for i, t in enumerate(ODD_TEXTS)}
    ends, sizes = np.array([3, 8]), np.array([2, 4, 2])
    assert [token_counts.tokens_by_section(ends, sizes, r).tolist() for r in token_counts.RULES] == [[2, 1], [1, 2], [1, 2]]


@pytest.mark.parametrize("part,whole,words_each", [(8, 10, 5), (90, 100, 3), (5, 10, 1)])
def test_jaccard_join_finds_every_link(spark, part, whole, words_each):
    draw = np.random.default_rng(5)
    texts = list(ODD_TEXTS)
    for size in (3, 12, 40, 200):
        base = draw.integers(0, 5000, size)
        for changes in (0, 0, 1, 2, 4, 9):
            copy = base.copy()
            copy[draw.integers(0, size, changes)] = draw.integers(5000, 9000, changes)
            texts.append(" ".join(f"w{n}" for n in copy))
    sets = []
    for text in texts:
        w = (text or "").split()
        sets.append({tuple(w[i : i + words_each]) for i in range(max(1, len(w) - words_each + 1))} if w else set())
    linked = [[bool(a) and i != j and whole * len(a & b) >= part * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    component = list(range(len(sets)))
    for _ in sets:
        component = [min([component[i], *(component[j] for j in range(len(sets)) if linked[i][j])]) for i in range(len(sets))]
    found = jaccard_join.jaccard_join(_documents(spark, texts), words_each, part, whole).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(i, len(s), component[i], sum(linked[i])) for i, s in enumerate(sets)]


def test_links_across_blocks_equal_those_within_one(spark, monkeypatch):
    draw = np.random.default_rng(6)
    texts = []
    for start in range(0, 3000, 1000):
        for _ in range(40):
            words = np.arange(start, start + 60)
            words[draw.integers(0, 60, draw.integers(0, 4))] += 5000
            texts.append(" ".join(f"w{n}" for n in words))
    documents = _documents(spark, texts)
    whole = sorted(map(tuple, jaccard_join.jaccard_join(documents).collect()))
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 6)
    assert sorted(map(tuple, jaccard_join.jaccard_join(documents).collect())) == whole
    assert max(links for *_, links in whole) > 10


def test_repeated_passages_stay_once(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    texts = [f"own start\n{passage}\nown end", f"{passage}\nother", None, "", "short\nshort", passage]
    cleaned = line_dedup.remove_repeated_chunks(_documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in cleaned] == [texts[0], "other", None, "", "short\nshort", ""]


def test_repeated_passages_of_short_lines_go_whole(spark):
    passage = [" ".join(f"word{i}x{j}" for j in range(12)) for i in range(5)]
    texts = ["\n".join([f"own start {n}", *passage, f"own end {n}"]) for n in range(4)]
    draw = np.random.default_rng(7)
    for _ in range(60):
        texts.append("\n".join(" ".join(["abcdef"[n]] * (1, 3, 8, 12, 20, 30)[n]) for n in draw.integers(0, 6, draw.integers(1, 14))))
    texts.append("\n".join(["same"] * 70))
    split = [t.split("\n") for t in texts]
    first, expected = {}, []
    for i, lines in enumerate(split):
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(len(x.split(" ")) for x in lines[a:b]) >= line_dedup.LEAST_WORDS:
                    j, start = first.setdefault(tuple(lines[a:b]), (i, a))
                    if j != i or start + b - a <= a:
                        gone.update(range(a, b))
        expected.append("\n".join(x for n, x in enumerate(lines) if n not in gone))
    cleaned = line_dedup.remove_repeated_chunks(_documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in cleaned] == expected
    assert expected[:4] == [texts[0], *(f"own start {n}\nown end {n}" for n in range(1, 4))]


def test_parities_split_clusters_but_no_links():
    # Many sets share a passage, few of them are near copies of each other.
    draw = np.random.default_rng(8)
    passage, sets = draw.integers(1, 1 << 60, 30), []
    for _ in range(60):
        own = np.concatenate([passage, draw.integers(1, 1 << 60, 200)])
        sets += [own, own[:-10], own[10:-20]]
    features, limits = np.concatenate(sets).astype(np.uint64), np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    bits, names, sizes = jaccard_join.parities(features, limits), np.arange(180), np.diff(limits)
    roots = jaccard_join.near_roots(names, sizes, bits, None, jaccard_join.Threshold(8, 10))
    assert roots.tolist() == (names // 3 * 3).tolist()
    chain = jaccard_join.near_roots(names, sizes, bits, names % 3 == 1, jaccard_join.Threshold(8, 10))
    assert chain.tolist() == (names // 3 * 3).tolist()


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    rows = [(i, draw.integers(-2, 3, 4).astype(float).tolist()) for i in range(250)]
    rows += [(300, None), (400, [1.0, None]), (500, [float("nan")])]
    vectors = vector_search.whole_weights(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 1)
    found = vector_search.top_k(vectors.where("vec_id % 100 = 0"), vectors, 5).orderBy("query_id", "rank").collect()
    expected = []
    for q in (0, 100, 200):
        scores = sorted((-int(np.dot(rows[q][1], v)), i) for i, v in rows[:250] if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert [tuple(r) for r in found] == expected


def test_search_sends_no_vectors_through_the_driver(spark):
    vectors = spark.createDataFrame([(i, [i]) for i in range(200)], "vec_id long, weights array<bigint>")
    found = vector_search.top_k(vectors.where("vec_id % 100 = 0"), vectors)
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_fingerprints_within_radius(spark):
    draw = np.random.default_rng(2)
    values = [int(v) for v in draw.integers(-(2**62), 2**62, 20)]
    values += [v ^ (1 << int(b)) ^ (1 << int(c)) for v, b, c in zip(values, draw.integers(0, 62, 20), draw.integers(0, 62, 20))]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    pairs = {(r["query"], r["fingerprint"]) for r in fingerprints.within_radius(prints, prints).collect()}
    assert pairs == {(a, b) for a in values for b in values if a != b and bin((a ^ b) & (2**64 - 1)).count("1") <= 3}


def test_license_templates(spark):
    texts = ["Released under the terms of the MIT License.", "licensed under the apache license, 2.0", "the mit licenses", None]
    rows = _documents(spark, texts).select(licenses.scan_licenses("text").alias("s")).select("s.*").collect()
    assert [[m["label"] for m in r["notices"]] for r in rows] == [["mit-notice"], ["apache-2.0"], [], []]
    assert [[(m["label"], m["start"]) for m in r["phrases"]] for r in rows] == [[("mit", 6)], [("apache", 3)], [], []]


def test_toxic_words_are_tagged(spark):
    # Made-up training texts: the invented word "grobnik" marks the toxic ones.
    draw = np.random.default_rng(3)
    texts = [" ".join(f"w{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in draw.integers(0, 600, 30)) for _ in range(300)]
    label = [int(i % 5 == 0) for i in range(300)]
    documents = _documents(spark, [t + " grobnik end" * y for t, y in zip(texts, label)])
    labels = spark.createDataFrame(list(enumerate(label)), "doc_id long, toxic int")
    tagger = toxicity.fit_on_labels(documents, labels)
    rows = toxicity.score_toxicity(_documents(spark, ["so é grobnik here", "so fine here", None, ""]), tagger).collect()
    assert [r["score"] >= 0.5 for r in rows] == [True, False, False, False]
    assert [(s["start"], s["stop"]) for s in rows[0]["spans"]] == [(5, 12)]


def test_toxic_words_rare_in_the_fitted_sample_are_tagged(spark):
    # Made-up training texts: the invented word "grobnik" marks most toxic ones, "zulmat" a few.
    draw = np.random.default_rng(4)
    texts = [" ".join(f"w{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in draw.integers(0, 600, 30)) for _ in range(2000)]
    label = [int(i % 5 == 0) for i in range(2000)]
    marks = [("zulmat" if i % 200 == 0 else "grobnik") * y for i, y in enumerate(label)]
    documents = _documents(spark, [f"{t} {m} end" for t, m in zip(texts, marks)])
    labels = spark.createDataFrame(list(enumerate(label)), "doc_id long, toxic int")
    tagger = toxicity.fit_on_labels(documents, labels, most_documents=100)
    rows = toxicity.score_toxicity(_documents(spark, ["so zulmat here", "so grobnik here", "so fine here"]), tagger).collect()
    assert [r["score"] >= 0.5 for r in rows] == [True, True, False]


def test_rates_meet_the_targets(spark):
    rows = [(i, 10 + i % 7, [0.9, 0.1] if i % 4 else [0.2, 0.8]) for i in range(400)]
    members = spark.createDataFrame(rows, "doc_id long, n_tokens long, posterior array<double>")
    steps = mixing.fit_rates(members, ["a", "b"], {"a": 0.5, "b": 0.5}, {"a"})
    posterior, size = np.array([r[2] for r in rows]), np.array([r[1] for r in rows])
    totals = posterior.T @ (size * mixing._rates(posterior, steps))
    assert abs(totals[0] / totals.sum() - 0.5) < 2e-3


def test_links_of_repeated_ids(spark):
    """Made-up texts: id 1 has two, and documents 2 and 3 nearly equal one of them each."""
    first, second = (" ".join(f"{name}{i}" for i in range(60)) for name in "ab")
    rows = [(1, first), (1, second), (2, second + " end"), (3, first + " end"), (4, "something else")]
    found = jaccard_join.jaccard_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"], r["n_links"]) for r in found) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 4, 0)]


def test_fingerprints_tell_texts_with_one_long_word_apart(spark):
    texts = _documents(spark, ["a b extraordinary", "c d e f extraordinary", "g h i k l m n o p extraordinary"])
    assert fingerprints.fingerprints(texts).select("fingerprint").distinct().count() == 3


def test_versions_of_repeated_ids_count_once(spark):
    rows = [(i % 4, "one two three", "one two four", (i + 1) % 4) for i in range(12)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_id long")
    assert fingerprints.compare_versions(documents).count() == 4


def test_many_repeated_lines_in_one_text(spark):
    line = " ".join(f"w{i}" for i in range(30))
    rows = _documents(spark, ["\n".join([line] * 100_000), "\n".join([line] * 100_000)])
    assert [r["text"] for r in line_dedup.remove_repeated_chunks(rows).orderBy("doc_id").collect()] == [line, ""]


def test_toxic_messages_cross_the_pieces_of_a_text(monkeypatch):
    draw = np.random.default_rng(8)
    odds, bounds, transitions = draw.normal(-1, 3, 400), np.array([0, 90, 90, 91, 400]), np.array([[1.0, -1.0], [-0.5, 1.5]])
    whole = []
    for size in (7, 10_000):
        monkeypatch.setattr(toxicity, "PIECE", size)
        whole.append(toxicity._forward_backward(odds, *toxicity._pieces(bounds), transitions))
    for cut, uncut in zip(*whole, strict=True):
        assert np.allclose(cut, uncut, atol=1e-9)


def test_comparing_blocks_takes_little_memory():
    """Made-up sets of two features: what a comparison holds at once is a few tables of four bytes for each pair."""
    count = 3000
    sets = pd.DataFrame({"name": range(count), "set_id": range(count), "copies": 1, "side": [i % 2 for i in range(count)]})
    sets["shingles"] = [np.array([i // 2, count]) for i in range(count)]
    tracemalloc.start()
    links = jaccard_join.links_of_blocks(sets, True, jaccard_join.Threshold(8, 10))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert links["root"].tolist() == [i - i % 2 for i in range(count)] and (links["others"] == 1).all()
    assert peak < 4 * 4 * count**2
