"""Hard negatives against a comparison with every row, and how much the tree skips."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from epistrata.llm import cover_tree
from epistrata.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def by_comparing_all(rows, scale=256, positives=5, negatives=3):
    """The same by scoring every pair; rows are (id, label, vector), every fifth id is an anchor."""
    ids, labels = (np.array([r[i] for r in rows]) for i in (0, 1))
    x = np.array([[int(np.floor(scale * float(np.float32(v)))) for v in r[2]] for r in rows], dtype=np.int64)
    out = []
    for i in np.flatnonzero(ids % 5 == 0):
        score = x @ x[i]
        order = np.lexsort((ids, -score))
        order = order[order != i]
        for p in order[labels[order] == labels[i]][:positives]:
            others = order[labels[order] != labels[i]]
            fit = others[(50 * score[p] <= 100 * score[others]) & (100 * score[others] <= 95 * score[p])][:negatives]
            out += [(ids[i], ids[p], rank + 1, ids[n], score[p], score[n]) for rank, n in enumerate(fit)]
    return sorted(tuple(map(int, r)) for r in out)


def mined(spark, rows, **options):
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 5 == 0, **options)
    return sorted(tuple(r) for r in found.collect())


def clustered(seed, n, copies):
    """Vectors around few centres; a third of the rows are copies of one vector."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 12))
    x = centres[rng.integers(6, size=n)] + 0.1 * rng.normal(size=(n, 12))
    x[rng.random(n) < copies] = x[0]
    return [(int(i), int(rng.integers(4)), (v / 4).tolist()) for i, v in zip(rng.permutation(n), x)]


@pytest.mark.parametrize("seed, copies", [(1, 0.0), (2, 0.34)])
def test_equals_a_comparison_of_all(spark, monkeypatch, seed, copies):
    monkeypatch.setattr("epistrata.llm.hard_negatives.LEAST_ROWS", 60)          # several tiles, some of them in blocks
    rows = clustered(seed, 700, copies)
    assert mined(spark, rows) == by_comparing_all(rows)


def test_search_skips_what_cannot_be_among_the_first():
    rng = np.random.default_rng(5)
    centres = 300 * rng.normal(size=(200, 16))
    x = np.floor(np.repeat(centres, 100, axis=0) + 5 * rng.normal(size=(20_000, 16)))
    tree = cover_tree.CoverTree(x, np.zeros(len(x)), np.arange(len(x)))
    compared = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, np.ndarray):
                compared.append(len(key))
            return np.asarray(super().__getitem__(key))

    tree.x = x.view(Watched)
    asked = x[::2000]
    window = np.full((len(asked), 1), -np.inf), np.full((len(asked), 1), np.inf)
    query, _, place, score = tree.search(asked, np.zeros(len(asked)), np.full(len(asked), -1), *window, 7, True)
    for n, q in enumerate(asked):
        every = x @ q
        assert place[query == n].tolist() == np.lexsort((np.arange(len(x)), -every))[:7].tolist()
        assert score[query == n].tolist() == sorted(every, reverse=True)[:7]
    assert sum(compared) < len(x) / 4


def test_odd_rows(spark):
    good = [(i, i % 2, [1.0 + i / 100, 0.5]) for i in range(30)]
    odd = [(50, None, [1.0, 1.0]), (51, 1, None), (55, 1, [float("nan"), 1.0]), (60, 0, [1.0, None]), (61, 0, [float("inf"), 1.0]),
           (65, 1, [1e30, 1.0]), (70, 1, []), (75, 1, [1.0] * 5), (None, 1, [1.0, 1.0])]
    assert mined(spark, good + odd) == by_comparing_all(good)
    assert mined(spark, [(0, 1, [0.0, 0.0]), (1, 1, [0.0, 0.0]), (2, 2, [0.0, 0.0])]) == [(0, 1, 1, 2, 0, 0)]
    assert mined(spark, []) == [] == mined(spark, odd)
    assert mined(spark, [(0, 1, [1.0, 0.0])]) == []
    twice = spark.createDataFrame([(0, 1, [1.0]), (0, 1, [1.0]), (3, 2, [0.9])], SCHEMA).withColumn("anchor", F.lit("x"))
    found = hard_negatives(twice, F.col("vec_id") % 5 == 0)
    assert [tuple(r)[:4] for r in found.collect()] == [(0, 0, 1, 3)] * 2
