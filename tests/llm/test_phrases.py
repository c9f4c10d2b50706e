"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from epistrata.llm.phrases import Chunk, collocations, frequent_phrases

SCHEMA = "text string, lang string"
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_counts(rows, longest):
    """Occurrences of every phrase of each language."""
    counts: dict = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for m in range(1, longest + 1):
                own.update(tuple(words[i:i + m]) for i in range(len(words) - m + 1))
    return counts


def plain_collocations(rows, longest=3, least=10, top=2000, absorbed=50):
    out = []
    for lang, counts in plain_counts(rows, longest).items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + m] for p, a in frequent.items() for m in range(2, len(p)) for i in range(len(p) - m + 1)
                  if 100 * a >= absorbed * counts[p[i:i + m]]}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, left, right = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                            for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        words = sum(n for p, n in counts.items() if len(p) == 1)
        out += [(lang, rank + 1, p.decode(), -a, left, right, words, -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


def invented(seed, n):
    rng = random.Random(seed)
    words = ["Red", "fox", "ate", "hay", "in", "Ünder", "the", "o’clock", "x\x1cy", " "]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n", " - ", ";"]
    rows = [("".join(rng.choice(words[:rng.randint(2, 10)]) + rng.choice(gaps) for _ in range(rng.randint(0, 60))),
             rng.choice(["aa", "bb", None])) for _ in range(n)]
    return rows + [(None, "aa"), ("", "bb"), (" \t.", None)] + rows[:5] * 3


def test_equals_a_plain_count(spark):
    rows = invented(1, 150)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = collocations(docs)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows)
    found = collocations(docs, max_words=4, min_count=3, top=25, absorbed_percent=80)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, 4, 3, 25, 80)


def test_phrases_the_sample_misses_are_found(spark):
    """Every text is unlike the others, so most frequent phrases are on the border or beyond it."""
    rows = [(f"w{i} w{i} w{i} z{i}. " * 6, "aa") for i in range(80)]
    counts = plain_counts(rows, 4)["aa"]
    found = frequent_phrases(spark.createDataFrame(rows, SCHEMA).repartition(2), 4, 5).where("length > 0").collect()
    assert {tuple(r.phrase.split(" ")): r.n for r in found} == {p: n for p, n in counts.items() if n >= 5}


def test_no_texts_long_texts_and_other_columns(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    long = "one two, three " * 400_000                          # more than one chunk
    docs = spark.createDataFrame([(long, "aa", "x", 1)], "body string, tongue string, phrase string, n int")
    found = collocations(docs, text_col="body", lang_col="tongue")
    assert [tuple(r) for r in found.collect()] == plain_collocations([(long, "aa")]) != []


def test_keys_depend_on_words_and_language_alone():
    a, b = Chunk("aa", b"x yy  zzz yy zzz\nx", 3), Chunk("aa", b"yy zzz", 3)
    assert a.keys[2][1] == a.keys[2][3] == b.keys[2][0] and len(np.unique(a.keys[1])) == 3
    assert a.whole[2].tolist() == [True] * 4 + [False] and Chunk("bb", b"yy zzz", 3).keys[1][0] != b.keys[1][0]
