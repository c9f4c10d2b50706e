"""Language, quality and probability of texts: accuracy on held-out invented texts, and odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from epistrata.llm import class_model, language, quality
from epistrata.llm.texts import whitespace_words
from epistrata.llm.word_table import SplitTable, WordTable

from .made_up import odd_texts, sentence


def test_languages_of_held_out_texts_and_unseen_words(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, 30, lang), lang) for i, lang in enumerate(["aa", "oo"] * 100)] + [(900, None, "aa"), (901, "ba", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = language.fit_languages(docs.where("doc_id % 2 = 0 or doc_id > 150"), max_entries=200)
    found = docs.select("doc_id", "lang", language.predict_language(spark, docs["text"], model).alias("p")).collect()
    assert all(r["p"]["lang"] == r["lang"] for r in found if r["doc_id"] < 200)
    assert all(0 <= r["p"]["score"] <= 1 for r in found)
    unseen = spark.createDataFrame([(1, "babababakaka"), (2, "tobobobokomo"), (3, "ba bo")], "id int, text string")
    assert [r[0]["lang"] for r in unseen.orderBy("id").select(language.predict_language(spark, F.col("text"), model)).collect()][:2] == ["aa", "oo"]


def test_a_rare_language_is_learned_beside_a_common_one(spark):
    rng = random.Random(7)
    rows = [(sentence(rng, 20, "aa"), "aa") for _ in range(3000)] + [(sentence(rng, 20, "oo"), "oo") for _ in range(6)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language.fit_languages(docs, max_documents=60, max_entries=40)
    assert model.languages == ["aa", "oo"]
    assert sum(word.endswith("o") for word in model.rows[0]) >= 10
    found = docs.select("lang", language.predict_language(spark, docs["text"], model)["lang"].alias("found"))
    assert found.where("lang <> found").count() == 0


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, "aa") for i, t in enumerate(odd_texts())], "doc_id int, text string, lang string")
    model = language.fit_languages(docs)
    found = [r[0]["lang"] for r in docs.orderBy("doc_id").select(language.predict_language(spark, F.col("text"), model)).collect()]
    assert found == ["und"] * 4 + ["aa"] * 3
    assert language.keep_identified(docs, model).columns == docs.columns
    numerals = docs.limit(1).select(F.explode(F.array(F.lit("½ ² ①"), F.lit("x²"))).alias("text"))
    assert [r[0]["lang"] for r in numerals.select(language.predict_language(spark, F.col("text"), model)).collect()] == ["und", "aa"]
    nothing = language.fit_languages(docs.limit(0))
    assert {r[0]["lang"] for r in docs.select(language.predict_language(spark, F.col("text"), nothing)).collect()} == {"und"}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(6)
    spoil = [lambda t: t.replace(" ", "&&& "), lambda t: " | ".join(t.split()), lambda t: " ".join([t.split()[0]] * 30)]
    rows = [(i, sentence(rng, 40) if i % 3 else rng.choice(spoil)(sentence(rng, 40)), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id int, text string")
    labels = spark.createDataFrame([(i, q, i) for i, _, q in rows] + [(None, 1, 0), (9999, 1, 0), (3, None, 0)],
                                   "doc_id int, quality int, text int")
    model = quality.fit_quality(docs, labels.where("doc_id % 4 > 0 or doc_id is null"))
    found = docs.select("doc_id", quality.score_quality(spark, docs["text"], model).alias("p")).collect()
    held = [(r["p"] >= 0.3) == (rows[r["doc_id"]][2] == 1) for r in found if r["doc_id"] % 4 == 0]
    assert sum(held) / len(held) > 0.97
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(odd_texts())], "doc_id int, text string")
    scores = [r[0] for r in odd.select(quality.score_quality(spark, F.col("text"), model)).collect()]
    assert all(0 <= p <= 1 for p in scores)
    assert len({round(p, 12) for p in scores[:3]}) == 1         # null, empty and blank texts are alike


def test_word_vectors_add_up_the_neighbours_in_all_texts(spark, monkeypatch):
    monkeypatch.setattr(quality, "PIECE", 7)
    rng = random.Random(11)
    texts = [None, "", "alone", *(sentence(rng, rng.randint(1, 40)) for _ in range(80))]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    found = quality.fit_word_vectors(docs, own_vectors=20, shared_vectors=6)
    assert len(found.place) == 20 and found.contexts.shape == (26, quality.WIDTH)
    sums = np.zeros(found.contexts.shape)
    for text in texts:
        words = quality.text_tokens(text)
        for i, word in enumerate(words):
            near = words[max(0, i - 2):i] + words[i + 1:i + 3]
            sums[found.places([word], quality._hashes([word]))[0]] += quality.index_vectors(near).sum(axis=0)
    lengths = np.linalg.norm(sums, axis=1, keepdims=True)
    assert np.allclose(found.contexts, 0.5 * sums / np.maximum(lengths, 1e-9), atol=1e-6)
    assert (lengths[:20] > 0).all()


def test_pieces_of_texts_are_split_once():
    seen = []

    def split(piece):
        seen.append(piece)
        return quality.TOKENS.findall(piece)

    words = WordTable(1, lambda new: np.array([[len(w)] for w in new]), keep=40)
    table, rng = SplitTable(words, split), random.Random(12)
    texts = ["", "  ", "a,b (c) a,b", "a\u3000b\x1cc...", *(f"{sentence(rng, 9)}." for _ in range(30))]
    for at in range(0, len(texts), 5):                          # the table starts anew in between
        own = texts[at:at + 5]
        for text, rows in zip(own, table.rows(own)):
            spelt = {row: word for word, row in words.row.items()}
            assert [spelt[row] for row in rows] == quality.TOKENS.findall(text)
            assert words.table[rows, 0].tolist() == [len(w) for w in quality.TOKENS.findall(text)]
    assert seen.count("a,b") == 1


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "text"), (2, None)], "doc_id int, text string")
    model = quality.fit_quality(docs, spark.createDataFrame([], "doc_id int, quality int"))
    assert [r[0] for r in docs.select(quality.score_quality(spark, F.col("text"), model)).collect()] == [0.5, 0.5]


def test_probabilities_equal_counting(spark, monkeypatch):
    monkeypatch.setattr(class_model, "KNOWN_BY_WORKERS", 20)   # most words come by the join
    rng = random.Random(8)
    texts = odd_texts() + [sentence(rng, 50) for _ in range(60)] + ["same same", "same same"]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    training = [t for i, t in enumerate(texts) if i % 3]
    counts = Counter(w for t in training for w in [*whitespace_words(t), b""])
    found = class_model.score_texts(docs, *class_model.fit_classes(docs.where("doc_id % 3 > 0"), clustered=10, classes=4)).collect()
    assert len(found) == len(texts)
    for r in found:
        words = [*whitespace_words(texts[r["doc_id"]]), b""]
        base = sum(math.log10((counts[w] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), counts.total())
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)


def test_classes_make_ordered_text_likelier(spark):
    rng = random.Random(9)
    first, second = [f"a{i}" for i in range(30)], [f"b{i}" for i in range(30)]
    texts = [" ".join(f"{rng.choice(first)} {rng.choice(second)}" for _ in range(30)) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model, counts = class_model.fit_classes(docs.where("doc_id < 60"), classes=4)
    found = class_model.score_texts(docs.where("doc_id >= 60"), model, counts).collect()
    assert all(r["score"] > r["base_score"] + 10 for r in found)


def test_every_word_with_context_has_a_class(spark, monkeypatch):
    monkeypatch.setattr(class_model, "KNOWN_BY_WORKERS", 20)    # the other 100 words choose by a join
    rng = random.Random(10)
    first, second = [f"a{i}" for i in range(60)], [f"b{i}" for i in range(60)]
    common = {w: 5 if i < 8 else 1 for words in (first, second) for i, w in enumerate(words)}

    def text() -> str:
        return " ".join(rng.choices(words, [common[w] for w in words])[0] for _ in range(40) for words in (first, second))

    docs = spark.createDataFrame([(i, text()) for i in range(100)] + [(200, "once")], "doc_id long, text string")
    gains = []
    for texts in (10, 80):                                      # more text gives more words a class
        training = docs.where(f"doc_id < {texts} or doc_id = 200")
        model, others = class_model.fit_classes(training, clustered=10, classes=2)
        found = class_model.score_texts(docs.where("doc_id between 80 and 99"), model, others).collect()
        gains.append(sum(r["score"] - r["base_score"] for r in found) / sum(r["n_tokens"] for r in found))
    # Two classes in turn are worth log10(2) = 0.3 after a frequent word, which 45 % of these words are.
    assert gains[1] > max(gains[0], 0.12)
    kinds = {r["word"]: r["class"] for r in others.collect()}
    of = {w: kinds.get(int(class_model.word_hashes(w).view("int64")[0])) for w in [*first, *second, "once"]}
    assert of["once"] == 2                                      # the class of seldom words
    assert len({of[w] for w in first} - {None}) == len({of[w] for w in second} - {None}) == 1
    # After any class, the probabilities of all words, of an unseen one and of the end add up to one.
    counted = [(c, n) for c, n in zip(model.classes, model.counts)] + [(r["class"], r["n"]) for r in others.collect()]
    for row in model.weights:
        total = sum(10 ** row[c] * (n + 0.1) for c, n in [*counted, (2, 0), (3, model.texts)])
        assert math.isclose(total, 1, rel_tol=1e-9)


def test_probabilities_without_training(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = class_model.score_texts(docs, *class_model.fit_classes(docs.limit(0))).collect()
    assert sorted((r["n_tokens"], r["n_known"], r["base_score"]) for r in found) == [(1, 0, 0.0), (3, 0, 0.0)]
