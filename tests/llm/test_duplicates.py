"""Near-duplicate documents and vectors against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from epistrata.llm import components, near_duplicates, near_vectors
from epistrata.llm.components import connected_components
from epistrata.llm.texts import whitespace_words

from .made_up import odd_texts, sentence


def smallest_reachable(ids, links):
    label = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(5, k) for k in range(6, 40)] + [(1, 1), (None, 3)]
    links += [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(120)]
    rng.shuffle(links)
    found = {r["node"]: r["component"] for r in
             connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [x for x in links if x[0] is not None and x[0] != x[1]]
    assert found == smallest_reachable(sorted({n for x in real for n in x}), real)


def shingles(text):
    words = whitespace_words(text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(components, "written", lambda df, label, write=components.written: tables.append(label) or write(df, label))
    chain = spark.range(10_000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain)
    assert found.select("component").distinct().count() == 1 and found.count() == 10_001
    assert tables.count("links") <= 21 and found._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1


@pytest.mark.parametrize("block", [256, 8])
def test_documents_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(4)
    texts = odd_texts() + ["two words", "Two  WORDS", "ba ka la ma", ""]
    for size in (40, 3, 2):
        base = sentence(rng, 120).split()
        for _ in range(size):                                   # copies with up to three changed words
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = sentence(rng, 1)
            texts.append(" ".join(copy))
    texts += [sentence(rng, 80) for _ in range(30)]
    order = list(range(len(texts)))
    rng.shuffle(order)
    docs = spark.createDataFrame([(i, texts[i], "clash") for i in order], "doc_id long, text string, set_id string")
    sets = [shingles(t) for t in texts]
    links = [(i, k) for i in range(len(sets)) for k in range(i) if sets[i]
             and 100 * len(sets[i] & sets[k]) >= 85 * len(sets[i] | sets[k])]
    want = smallest_reachable(range(len(sets)), links)
    found = near_duplicates.near_duplicates(docs, threshold_percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in range(len(sets))}


def test_one_document_of_each_group_stays(spark):
    text = "one two three four five six seven"
    rows = [(5, text, 1), (3, text, 2), (3, text, 2), (8, None, 3), (9, "", 4), (None, text, 5), (7, "other words", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    kept = near_duplicates.keep_one(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 7, 8, 9] and kept.columns == docs.columns
    assert near_duplicates.keep_one(docs.limit(0)).count() == 0


def test_likelihood_estimates_similarity():
    rng = np.random.default_rng(3)
    for common, own in ((900, 50), (500, 250), (0, 500)):
        a, b, c = (rng.integers(1, 1 << 63, n, dtype=np.uint64) for n in (common, own, own))
        x, y = (near_duplicates.registers(np.concatenate((a, part)))[None] for part in (b, c))
        size = np.array([common + own])
        assert abs(near_duplicates.estimate(x, y, size, size)[0] - common / (common + 2 * own)) < 0.12


def test_sketches_merge():
    rng = np.random.default_rng(4)
    a, b = (rng.integers(1, 1 << 63, n, dtype=np.uint64) for n in (300, 2000))
    union = near_duplicates.registers(np.concatenate((a, b)))
    assert (union == np.maximum(near_duplicates.registers(a), near_duplicates.registers(b))).all()


@pytest.mark.parametrize("block", [2048, 64])
def test_vectors_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 100)
    rng = np.random.default_rng(5)
    centres = np.concatenate((np.repeat(rng.normal(size=(1, 16)), 400, 0), np.repeat(rng.normal(size=(40, 16)), 5, 0),
                              rng.normal(size=(600, 16))))
    x = centres + rng.normal(size=centres.shape) * rng.choice([0.02, 0.15, 0.3], (len(centres), 1))
    odd = [None, [], [0.0] * 16, [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15,
           (x[3] * 1e150).tolist()]
    rows = [(i, v, -i) for i, v in enumerate([*x.tolist(), *odd])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell long")
    found = {r["vec_id"]: r for r in near_vectors.near_vectors(vectors).collect()}
    x = np.concatenate((x, x[3:4]))
    ids = np.append(np.arange(len(x) - 1), len(rows) - 1)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.9
    np.fill_diagonal(linked, False)
    assert len(found) == len(rows) and all(found[i]["n_links"] == 0 for i in range(len(x) - 1, len(rows) - 1))
    n = np.array([found[i]["n_links"] for i in ids])
    assert (n <= linked.sum(1)).all() and n.sum() >= 0.99 * linked.sum()
    label = smallest_reachable(ids.tolist(), [(int(ids[a]), int(ids[b])) for a, b in zip(*np.nonzero(np.triu(linked)))])
    assert np.mean([found[i]["component_id"] == label[i] for i in ids]) > 0.99
    assert near_vectors.near_vectors(vectors.limit(0)).count() == 0
