"""Language identification: known words by per-language frequency, unseen words by their character n-grams."""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import blank, even_sample, kept_by_worker, small_batches
from .word_table import WordTable

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 5
SMOOTHING = 0.5


def letter_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters; fractions and circled or raised digits are no words by themselves."""
    return [w for w in LETTERS.findall(blank(text).lower()) if w.isalpha() or any(map(str.isalpha, w))]


def grams(word: str, n: int) -> list[str]:
    """The character n-grams of a word with its edges marked; the word itself when it is shorter."""
    marked = f" {word} "
    return [marked[i:i + n] for i in range(max(1, len(marked) - n + 1))]


@dataclass
class LanguageModel:
    """Log frequencies, per language, of words (order 0) and of n-grams (order n): a row for each."""

    languages: list[str]
    rows: dict[int, dict[str, int]]
    logs: dict[int, np.ndarray]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Per word and language: the word's log frequency or, for an unseen word, the mean log
        frequency of its longest n-grams that are known; zeros when not one letter is."""
        out = np.zeros((len(words), len(self.languages)), dtype=np.float32)
        left = range(len(words))
        for n in (0, *range(LONGEST_GRAM, 0, -1)):
            table, found, sizes, owners, unseen = self.rows[n], [], [], [], []
            for i in left:
                hits = [table[g] for g in (grams(words[i], n) if n else (words[i],)) if g in table]
                if hits:
                    found += hits
                    sizes.append(len(hits))
                    owners.append(i)
                else:
                    unseen.append(i)
            if owners:
                starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
                out[owners] = np.add.reduceat(self.logs[n][found], starts, axis=0) / np.array(sizes)[:, None]
            left = unseen
        return out


def fit_languages(labelled: DataFrame, *, text_col: str = "text", lang_col: str = "lang", max_documents: int = 20_000,
                  max_entries: int = 60_000) -> LanguageModel:
    """Learn from at most about ``max_documents`` labelled texts, chosen by a hash of the text.

    Every language has an even share of them, or all its texts if they are fewer. Rows without
    text or language are left out. For the words and for each n-gram length, ``max_entries`` are
    kept, which bounds the model that is sent to every worker: first the most frequent of each
    language, an even share for each, then the most frequent of all.
    """
    spark = labelled.sparkSession
    small_batches(spark)
    rows = labelled.select(labelled[text_col].alias("text"), labelled[lang_col].cast("string").alias("lang"))
    rows = even_sample(rows.where("lang is not null and text is not null"), "text", "lang", max_documents, seed=4)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                words.setdefault(lang, Counter()).update(letter_words(text))
        for lang, counts in words.items():
            for n in range(LONGEST_GRAM + 1):
                found = counts
                if n:
                    found = Counter()
                    for word, times in counts.items():
                        for gram in grams(word, n):
                            found[gram] += times
                yield pa.RecordBatch.from_arrays(
                    [pa.array([n] * len(found), pa.int32()), pa.array([lang] * len(found), pa.string()),
                     pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                    names=["size", "lang", "gram", "n"])

    counted = (rows.mapInArrow(count, "size int, lang string, gram string, n long")
               .groupBy("size", "gram", "lang").agg(F.sum("n").alias("n"))
               .groupBy("size", "gram").agg(F.sum("n").alias("total"), F.collect_list(F.struct("lang", "n")).alias("by"))
               .where("total > 1").persist())
    # How many entries of each language occur how often: few rows, as the sample is bounded.
    often = sorted(counted.select("size", F.explode("by").alias("x")).groupBy("size", "x.lang", "x.n")
                   .agg(F.count("*").alias("entries")).collect(), key=lambda r: -r["n"])
    languages = sorted({r["lang"] for r in often})
    place = {lang: i for i, lang in enumerate(languages)}
    rows_of: dict[int, dict[str, int]] = {}
    logs: dict[int, np.ndarray] = {}
    for n in range(LONGEST_GRAM + 1):
        all_n, entries_so_far, least = np.zeros(len(languages)), Counter(), {}
        for r in often:
            if r["size"] == n:
                all_n[place[r["lang"]]] += r["n"] * r["entries"]
                entries_so_far[r["lang"]] += r["entries"]
                if entries_so_far[r["lang"]] <= max_entries // len(languages):
                    least[r["lang"]] = r["n"]
        bounds = F.create_map(*(F.lit(x) for pair in least.items() for x in pair)) if least else None
        own = F.exists("by", lambda e: F.coalesce(e["n"] >= bounds[e["lang"]], F.lit(False))) if least else F.lit(False)
        found = (counted.where(F.col("size") == n).orderBy(own.desc(), F.desc("total"), "gram").limit(max_entries)
                 .toArrow())
        names, by = found.column("gram").to_pylist(), found.column("by").to_pylist()
        counts = np.zeros((len(names), len(languages)))
        for i, entries in enumerate(by):
            for e in entries:
                counts[i, place[e["lang"]]] = e["n"]
        logs[n] = np.log((counts + SMOOTHING) / (all_n + SMOOTHING * (len(names) + 1))).astype(np.float32)
        rows_of[n] = dict(zip(names, range(len(names))))
    counted.unpersist()
    return LanguageModel(languages, rows_of, logs)


def predict_language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` for each whole text.

    The language has the highest sum of word scores. The score, 0 to 1, is the mean over the
    words of that language's probability: a text in two languages scores about one half.
    A text that is null or has no letter is ``und`` with score 0, as is every text when
    nothing was learned; ties go to the language first in the alphabet.
    """
    small_batches(spark)
    shared, key = spark.sparkContext.broadcast(model), f"languages {uuid.uuid4()}"

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = shared.value
        k = len(own.languages)

        def vectors(words: list[str]) -> np.ndarray:
            logs = own.word_scores(words)
            odds = np.exp(logs - logs.max(axis=1, keepdims=True))
            return np.hstack([logs, odds / odds.sum(axis=1, keepdims=True)])

        table = kept_by_worker(key, lambda: WordTable(2 * k, vectors))
        for texts in batches:
            words = [letter_words(t) for t in texts]
            out = []
            for rows in (table.rows(words) if k else [()] * len(words)):
                if not len(rows):
                    out.append((UNKNOWN, 0.0))
                    continue
                sums = table.table[rows].sum(axis=0, dtype=np.float64)
                best = int(np.argmax(sums[:k]))
                out.append((own.languages[best], min(1.0, sums[k + best] / len(rows))))
            yield pd.DataFrame(out, columns=["lang", "score"])

    return predict.asNondeterministic()(text)  # evaluated once, wherever its fields are used


def keep_identified(docs: DataFrame, model: LanguageModel, *, text_col: str = "text",
                    least_score: float = 0.3) -> DataFrame:
    """``docs`` without those in no known language: no letters, or a score below ``least_score``."""
    found = "__language"
    return (docs.withColumn(found, predict_language(docs.sparkSession, docs[text_col], model))
            .where((F.col(found)["lang"] != UNKNOWN) & (F.col(found)["score"] >= least_score)).drop(found))
