"""Quality classifier: random-indexing word vectors pooled per document, and a small calibrated network."""

from __future__ import annotations

import re
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import blank, hashed_sample, kept_by_worker, small_batches
from .word_table import SplitTable, WordTable

WIDTH = 64
FEATURES = WIDTH + 5          # the pooled vector and five figures on length and repetition
TOKENS = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
NEIGHBOURS = 2
PIECE = 1 << 16               # tokens whose neighbours are added up in one go


def text_tokens(text: str | None) -> list[str]:
    """Lower-cased runs of letters, digits and punctuation marks."""
    return TOKENS.findall(blank(text).lower())


def _hashes(words: list[str]) -> np.ndarray:
    return np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in words), dtype=np.int64, count=len(words))


def _index_entries(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Four columns and signs for each word, drawn from its hash."""
    h, k = hashes[:, None], np.arange(4)
    return (h >> (6 * k)) % WIDTH, 1 - 2 * (h >> (24 + k) & 1)


def add_index_vectors(hashes: np.ndarray, out: np.ndarray) -> np.ndarray:
    """``out`` with each word's own sparse random vector added: up to four entries of +-0.5."""
    for column, sign in zip(*(x.T for x in _index_entries(hashes))):
        out[np.arange(len(hashes)), column] += 0.5 * sign
    return out


def index_vectors(words: list[str]) -> np.ndarray:
    return add_index_vectors(_hashes(words), np.zeros((len(words), WIDTH), dtype=np.float32))


@dataclass
class WordVectors:
    """A context vector for each of the most frequent words; all other words share the remaining rows by a hash."""

    place: dict[str, int]
    contexts: np.ndarray

    def places(self, words: list[str], hashes: np.ndarray) -> np.ndarray:
        own = np.fromiter((self.place.get(w, -1) for w in words), dtype=np.int64, count=len(words))
        return np.where(own >= 0, own, len(self.place) + hashes % max(1, len(self.contexts) - len(self.place)))

    def vectors(self, words: list[str]) -> np.ndarray:
        hashes = _hashes(words)
        return add_index_vectors(hashes, self.contexts[self.places(words, hashes)])


def _frequent_words(texts: DataFrame, at_most: int) -> list[str]:
    """The most frequent tokens of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def flush() -> pa.RecordBatch:
            words: Counter = Counter()                          # no token spans white space, so each piece is split once
            for piece, n in found.items():
                for word in TOKENS.findall(piece):
                    words[word] += n
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                found.update(blank(text).lower().split())
            if len(found) > 1_000_000:
                yield flush()
        yield flush()

    return [r["word"] for r in texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "word").limit(at_most).collect()]


def fit_word_vectors(texts: DataFrame, *, text_col: str = "text", own_vectors: int = 8192,
                     shared_vectors: int = 8192) -> WordVectors:
    """Context vectors of the words of all ``texts``.

    A context vector is the scaled sum of the index vectors of a word's neighbours, two to each
    side, over every text. The ``own_vectors`` most frequent words have one each. All others share
    ``shared_vectors`` by a hash, so that the model that goes to every worker has a fixed size.
    """
    small_batches(texts.sparkSession)
    texts = texts.select(texts[text_col].alias("text")).where("text is not null")
    words = _frequent_words(texts, own_vectors)
    size = len(words) + shared_vectors
    shared = texts.sparkSession.sparkContext.broadcast(WordVectors(dict(zip(words, range(len(words)))), np.zeros((size, 0))))
    columns = [f"d{i}" for i in range(WIDTH)]

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def learn(new: list[str]) -> np.ndarray:                # where a word's neighbours are added, and what it adds to theirs
            hashes = _hashes(new)
            return np.hstack([shared.value.places(new, hashes)[:, None] * WIDTH, *_index_entries(hashes)])

        table = SplitTable(WordTable(9, learn), TOKENS.findall)
        sums = np.zeros((size + 1) * WIDTH, dtype=np.int64)     # the last row is for the gaps between texts
        gap = np.full(NEIGHBOURS, -1)

        def entries(rows: np.ndarray) -> np.ndarray:
            found = table.words.table[rows].astype(np.int64)
            found[rows < 0] = [size * WIDTH] + [0] * 8          # adds nothing to a text's words
            return found

        for batch in batches:
            rows = table.rows([blank(t).lower() for t in batch.column("text").to_pylist()])
            rows = np.concatenate([part for text in rows for part in (text, gap)])
            for at in range(0, len(rows), PIECE):               # pairs of neighbours whose first is in this piece
                found = entries(rows[at:at + PIECE + NEIGHBOURS])
                for step in range(1, NEIGHBOURS + 1):
                    first, second = found[:-step][:PIECE], found[step:][:PIECE]
                    for own, near in ((first, second), (second, first)):
                        np.add.at(sums, (own[:, :1] + near[:, 1:5]).ravel(), near[:, 5:].ravel())
        sums = sums.reshape(-1, WIDTH)[:size]
        touched = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(touched), *map(pa.array, sums[touched].T.copy())], names=["place", *columns])

    total = np.zeros((size, WIDTH))
    found = (texts.mapInArrow(contexts, ", ".join(f"{c} long" for c in ["place", *columns]))
             .groupBy("place").agg(*(F.sum(c).alias(c) for c in columns)).toArrow())      # at most ``size`` rows
    total[found.column("place").to_numpy()] = np.stack([found.column(c).to_numpy() for c in columns], axis=1)
    total *= 0.5 / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)
    return WordVectors(shared.value.place, total.astype(np.float32))


class Pooler:
    """Documents to features: the mean word vector, and what pooling shows of length and repetition."""

    def __init__(self, word_vectors: WordVectors):
        self.words = WordTable(WIDTH, word_vectors.vectors, keep=130_000)
        self.split = SplitTable(self.words, TOKENS.findall)

    def features(self, texts: list[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), FEATURES), dtype=np.float64)
        for i, rows in enumerate(self.split.rows([blank(t).lower() for t in texts])):
            if len(rows):
                mean = self.words.table[rows].mean(axis=0)
                counts = np.unique(rows, return_counts=True)[1]
                out[i, :WIDTH] = mean
                out[i, WIDTH:] = (np.linalg.norm(mean), np.log1p(len(rows)), np.log(len(rows) / len(counts)),
                                  np.log1p(np.square(counts / len(rows)).sum() * 100), (rows[1:] == rows[:-1]).sum() / len(rows))
        return out


@dataclass
class QualityModel:
    """The word vectors, the scaling of the features, two layers and the temperature of the output."""

    word_vectors: WordVectors
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum(np.clip((features - self.centre) / self.scale, -8, 8) @ w1 + b1, 0) @ w2 + b2

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -40, 40)))


def _train(x: np.ndarray, y: np.ndarray, hidden: int, epochs: int, seed: int) -> tuple:
    """Two layers by Adam on the cross-entropy, in mini-batches of 256."""
    rng = np.random.default_rng(seed)
    layers = [rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
              rng.normal(0, np.sqrt(1 / hidden), hidden), np.zeros(1)]
    first, second, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
            step += 1
            inner = x[rows] @ layers[0] + layers[1]
            active = np.maximum(inner, 0)
            error = (1 / (1 + np.exp(-np.clip(active @ layers[2] + layers[3], -40, 40))) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (inner > 0)
            slopes = [x[rows].T @ back + 1e-4 * layers[0], back.sum(0), active.T @ error + 1e-4 * layers[2],
                      np.array([error.sum()])]
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                layers[i] -= 0.003 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def fit_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_labels: int = 12_000, hidden: int = 32, epochs: int = 30) -> QualityModel:
    """Learn from at most about ``max_labels`` labelled documents, chosen by a hash of the id.

    One labelled document in five is held back to set the temperature. Labels that are null or
    have no document are left out; without any, every text gets the score 0.5.
    """
    spark = docs.sparkSession
    small_batches(spark)
    chosen = hashed_sample(labels.select(labels[id_col].alias("id"), labels[label_col].cast("double").alias("label"))
                           .where("id is not null and label is not null"), "id", max_labels, seed=5)
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    word_vectors = fit_word_vectors(texts)
    shared = spark.sparkContext.broadcast(word_vectors)

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pooler = Pooler(shared.value)
        for batch in batches:
            found = pooler.features(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("id").cast(pa.string()), batch.column("label"),
                                              pa.array(found.tolist(), pa.list_(pa.float64()))],
                                             names=["id", "label", "features"])

    # ``chosen`` has at most about max_labels rows of two numbers.
    rows = (texts.join(F.broadcast(chosen), "id").select("id", "label", "text")
            .mapInArrow(featurise, "id string, label double, features array<double>").collect())
    if not rows:
        return QualityModel(word_vectors, np.zeros(FEATURES), np.ones(FEATURES),
                            (np.zeros((FEATURES, 1)), np.zeros(1), np.zeros(1), np.zeros(1)))
    rows.sort(key=lambda r: (r["id"], r["features"]))
    x, y = np.array([r["features"] for r in rows]), np.array([r["label"] for r in rows])
    held = np.array([zlib.crc32(f"held {r['id']}".encode()) % 5 == 0 for r in rows])
    if held.all() or not held.any():
        held = np.arange(len(rows)) % 5 == 4
    centre, scale = x.mean(0), x.std(0) + 1e-3
    inputs = np.clip((x - centre) / scale, -8, 8)
    model = QualityModel(word_vectors, centre, scale, _train(inputs[~held], y[~held], hidden, epochs, seed=8))
    if held.any():
        logits, target = model.logits(x[held]), y[held]
        loss = [np.logaddexp(0, np.where(target > 0.5, -logits, logits) / t).mean() for t in np.geomspace(0.25, 16, 49)]
        model.temperature = float(np.geomspace(0.25, 16, 49)[int(np.argmin(loss))])
    return model


def score_quality(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """The calibrated probability, 0 to 1, that a whole text is good; null texts count as empty."""
    small_batches(spark)
    shared, key = spark.sparkContext.broadcast(model), f"quality {uuid.uuid4()}"

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pooler = kept_by_worker(key, lambda: Pooler(shared.value.word_vectors))
        for texts in batches:
            yield pd.Series(shared.value.probabilities(pooler.features(list(texts))))

    return score.asNondeterministic()(text)  # evaluated once, wherever it is used


def keep_good(docs: DataFrame, model: QualityModel, *, text_col: str = "text", least_score: float = 0.3) -> DataFrame:
    """``docs`` without those that score below ``least_score``."""
    found = "__quality"
    return (docs.withColumn(found, score_quality(docs.sparkSession, docs[text_col], model))
            .where(F.col(found) >= least_score).drop(found))
