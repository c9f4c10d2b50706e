"""Benchmark overlap against a search of every window, and what removal leaves behind."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from epistrata.llm import decontamination
from epistrata.llm.decontamination import find_items, item_words, remove_items

from .made_up import odd_texts, sentence


def brute_force(text, items, window):
    words, hit, names = item_words(text), set(), set()
    for name, item in items:
        own = item_words(item)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for k in range(len(words) - size + 1):
                if words[k:k + size] == own[i:i + size]:
                    hit.update(range(k, k + size))
                    names.add(name)
    return len(words), len(hit), sorted(n for n in names if n is not None)


@pytest.mark.parametrize("automaton_words", [200_000, 40])
def test_spans_equal_a_search_of_every_window(spark, monkeypatch, automaton_words):
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", automaton_words)
    rng = random.Random(7)
    items = [(str(i), sentence(rng, rng.randint(0, 12))) for i in range(25)] + [("x", None), (None, "ba ka la ma ra"), ("1", "to")]
    texts = odd_texts()[:-1] + [sentence(rng, 60) for _ in range(40)]
    texts += [f"Bo! {items[k][1].upper()}, ko {items[k + 1][1]}" for k in range(20)]
    table = spark.createDataFrame(items, "item_id string, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = docs.select("doc_id", find_items(F.col("text"), table, window=5).alias("f")).select(
        "doc_id", "f.n_words", decontamination.span_words(F.col("f")).alias("n"), "f.items").collect()
    for r in found:
        assert tuple(r)[1:] == brute_force(texts[r["doc_id"]], items, 5), texts[r["doc_id"]]


def test_removal_cuts_passages_and_leaves_clean_texts(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = ["clean,  text\nas it was", None, "", f"before {item.upper()} after, and a few more words that stay in the text",
             f"x {item}"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id int, text string, spans int")
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    found = {r["doc_id"]: r["text"] for r in remove_items(docs, items).collect()}
    assert found == {0: texts[0], 1: None, 2: "", 3: "before\nafter, and a few more words that stay in the text"}
    assert remove_items(docs, items).columns == docs.columns
    assert remove_items(docs, items.limit(0)).count() == len(texts)
    assert remove_items(docs.limit(0), items).count() == 0
