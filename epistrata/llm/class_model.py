"""Class-based bigram scoring: exchange clustering assigns words to classes, and a text's probability
is that of its classes' transitions times that of its words within their classes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import written
from .hashing import word_hashes
from .texts import small_batches

ADDED = 0.1                     # added to every count
CLUSTERED = 2000                # most frequent words, whose classes the exchange on the driver starts from
CLASSES = 64
LEAST_SEEN = 5                  # occurrences that give a word enough context for a class of its own choice
KNOWN_BY_WORKERS = 200_000      # most words whose counts are sent to the workers; a join finds the others'
TOKENS_HELD = 8_000_000         # tokens that a task counts at a time


@dataclass
class ClassModel:
    """What workers need: the frequent words' hashes (sorted), counts and classes, and the classes' weights.

    The last two classes are those of seldom and unseen words and of the end of a text. As the word
    before another, a word that is not among the frequent ones counts as a seldom one.
    """

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray         # of each frequent word, then of all others
    weights: np.ndarray         # log10 P(class | class before), less log10 of the class's size
    tokens: int
    distinct: int
    texts: int


def _places(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Where each word is in the sorted ``hashes``; -1 if it is not there."""
    if not len(hashes):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
    return np.where(hashes[at] == words, at, -1)


def _exchange(pairs: np.ndarray, fixed: int, classes: int, passes: int = 6) -> np.ndarray:
    """Classes for the symbols of a square matrix of bigram counts.

    Each word in turn moves to the class that gives the bigrams the highest likelihood, until a
    pass moves none. The last ``fixed`` symbols keep classes of their own.
    """
    n = len(pairs)
    words, total = n - fixed, classes + fixed
    own = np.concatenate((np.arange(words) % classes, classes + np.arange(fixed)))
    member = np.zeros((n, total))
    member[np.arange(n), own] = 1
    after, before = pairs @ member, pairs.T @ member            # by word, and class of the neighbour
    table = member.T @ after

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(passes):
        moved = 0
        for w in range(words):
            old, twice = own[w], pairs[w, w]
            out, into = after[w].copy(), before[w].copy()
            out[old] -= twice                                   # without the word's bigrams with itself
            into[old] -= twice
            table[old] -= out
            table[:, old] -= into
            table[old, old] -= twice
            rows, columns = table.sum(1), table.sum(0)
            gain = (f(table + out) - f(table)).sum(1) + (f(table + into[:, None]) - f(table)).sum(0)
            corner = np.diag(table)
            gain += f(corner + out + into + twice) - f(corner + out) - f(corner + into) + f(corner)
            gain -= f(rows + out.sum() + twice) - f(rows) + f(columns + into.sum() + twice) - f(columns)
            best = int(np.argmax(gain[:classes]))
            table[best] += out
            table[:, best] += into
            table[best, best] += twice
            if best != old:
                moved += 1
                own[w] = best
                after[:, old] -= pairs[:, w]
                after[:, best] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, best] += pairs[w]
        if not moved:
            break
    return own


def _count_words(texts: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n`` of every word of every text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

        for batch in batches:
            held += [word_hashes(t) for t in batch.column("text").to_pylist()]
            if sum(map(len, held)) > TOKENS_HELD:
                yield flush()
        if held:
            yield flush()

    return written(texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and counts of the most frequent words, at most ``KNOWN_BY_WORKERS``."""
    by_count = (counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(KNOWN_BY_WORKERS)
                .collect())
    least, frequent = (by_count[0]["n"] if by_count else 0) + 1, 0
    for r in by_count:
        if frequent + r["words"] > KNOWN_BY_WORKERS:
            break
        least, frequent = r["n"], frequent + r["words"]
    found = counts.where(F.col("n") >= least).toArrow()
    hashes, n = (found.column(c).to_numpy() for c in ("word", "n"))
    order = np.argsort(hashes.view(np.uint64))
    return hashes.view(np.uint64)[order], n[order]


def _first_classes(texts: DataFrame, hashes: np.ndarray, n: np.ndarray, clustered: int, classes: int) -> tuple:
    """Classes of the ``clustered`` most frequent words by exchange (of others: seldom), and the classes' bigrams."""
    top = np.lexsort((hashes, -n))[:clustered]
    top = top[n[top] >= LEAST_SEEN]
    k = len(top)
    symbols = np.full(len(hashes) + 1, k)
    symbols[top] = np.arange(k)
    shared = texts.sparkSession.sparkContext.broadcast((hashes, symbols))

    def bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, symbol = shared.value
        size = k + 2
        pairs = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                line = np.concatenate(([size - 1], symbol[_places(known, word_hashes(text))], [size - 1]))
                np.add.at(pairs, line[:-1] * size + line[1:], 1)
        cells = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(pairs[cells])], names=["cell", "n"])

    found = texts.mapInArrow(bigrams, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros((k + 2) ** 2)
    pairs[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    pairs = pairs.reshape(k + 2, k + 2)
    own = _exchange(pairs, 2, classes)
    member = np.zeros((k + 2, classes + 2))
    member[np.arange(k + 2), own] = 1
    return own[symbols], member.T @ pairs @ member


def _gains(table: np.ndarray) -> np.ndarray:
    """What a neighbour of each class, before (first rows) and after a word, says for each class of the word."""
    rows, columns = table.sum(1), table.sum(0)
    gains = np.vstack((np.log((table + ADDED) / (columns + ADDED * len(table))),
                       np.log((table + ADDED) / (rows + ADDED * len(table))[:, None]).T))[:, :-2]
    gains[:, columns[:-2] == 0] = -np.inf                       # a class without words stays empty
    return gains


def _choose(neighbours: DataFrame, gains: np.ndarray) -> DataFrame:
    """``word``, ``n``, ``class`` and ``near`` for counts ``n`` of neighbours (``word``, ``slot``).

    Each word with enough context takes the class under which its neighbours are likeliest; one
    step of the exchange, for all words at once. ``n`` counts the neighbours in front.
    """
    shared = neighbours.sparkSession.sparkContext.broadcast(gains)
    classes, schema = gains.shape[1], "word long, n long, class int, near array<struct<slot:int,n:bigint>>"

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column("near")
            entries, starts = near.flatten(), near.offsets.to_numpy()[:-1] - near.offsets[0].as_py()
            slots, n = (entries.field(i).to_numpy(zero_copy_only=False) for i in range(2))
            if len(starts):
                best = np.add.reduceat(n[:, None] * shared.value[slots], starts, axis=0).argmax(1)
                yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(best, pa.int32()), near],
                                                 names=["word", "n", "class", "near"])

    # Partitioned by word once, for both steps.
    grouped = written(neighbours.repartition("word").groupBy("word", "slot").agg(F.sum("n").alias("n")).groupBy("word")
                      .agg(F.sum(F.when(F.col("slot") < classes + 2, F.col("n")).otherwise(0)).alias("n"),
                           F.collect_list(F.struct("slot", "n")).alias("near")), "word-neighbours")
    known = F.col("n") >= LEAST_SEEN
    if not np.isfinite(gains).any():
        known = F.lit(False)
    return written(grouped.where(known).mapInArrow(choose, schema)
                   .union(grouped.where(~known).select("word", "n", F.lit(classes), "near")), "word-classes")


def _spread_classes(texts: DataFrame, hashes: np.ndarray, classes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """A class for each frequent word, from the classes of all its neighbours."""
    shared, size = texts.sparkSession.sparkContext.broadcast((hashes, classes)), len(table)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, own = shared.value
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            cells, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(cells // (2 * size)), pa.array(cells % (2 * size), pa.int32()), pa.array(n)],
                names=["word", "slot", "n"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                places = _places(known, word_hashes(text))
                line = np.concatenate(([size - 1], own[places], [size - 1]))
                seen = places >= 0
                first = places[seen] * (2 * size)
                held += [first + line[:-2][seen], first + size + line[2:][seen]]
            if sum(map(len, held)) > TOKENS_HELD:
                yield flush()
        if held:
            yield flush()

    chosen = _choose(texts.mapInArrow(neighbours, "word long, slot int, n long"), _gains(table)).select("word", "class").toArrow()
    found = np.full(len(hashes) + 1, size - 2)
    found[chosen.column("word").to_numpy()] = chosen.column("class").to_numpy()
    return found


def fit_classes(texts: DataFrame, *, text_col: str = "text", clustered: int = CLUSTERED,
                classes: int = CLASSES) -> tuple[ClassModel, DataFrame]:
    """Learn from every text; returns the model and ``word``, ``n`` and ``class`` of the words not in it.

    Every word that occurs ``LEAST_SEEN`` times has a class. The exchange starts with the
    ``clustered`` most frequent words; then the other frequent words, and last all that are left,
    choose by their neighbours' classes, which Spark counts and groups by word. Words are counted by
    a 64-bit hash. Only what has a fixed size comes to the driver: totals, the frequent words, and
    bigrams of ``clustered`` words and of classes. Null texts count as empty.
    """
    spark = texts.sparkSession
    small_batches(spark)
    texts = texts.select(texts[text_col].alias("text"))
    counts = _count_words(texts)
    n_texts = texts.select(F.lit(1)).count()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    hashes, n = _frequent(counts)
    own, table = _first_classes(texts, hashes, n, clustered, classes)
    own = _spread_classes(texts, hashes, own, table)
    shared, size = spark.sparkContext.broadcast((hashes, own)), classes + 2

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bigrams of classes, and for words that are not frequent the class before each occurrence."""
        known, own = shared.value
        pairs = np.zeros(size * size, dtype=np.int64)
        words: list[np.ndarray] = []
        before: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            word, slot = np.concatenate(words), np.concatenate(before)
            words.clear()
            before.clear()
            order = np.lexsort((slot, word))
            word, slot = word[order], slot[order]
            first = np.flatnonzero(np.concatenate(([True], (word[1:] != word[:-1]) | (slot[1:] != slot[:-1])))[:len(word)])
            return pa.RecordBatch.from_arrays(
                [pa.array(word[first].view(np.int64)), pa.array(slot[first], pa.int32()), pa.nulls(len(first), pa.int32()),
                 pa.array(np.diff(np.append(first, len(word))))], names=["word", "slot", "class", "n"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                hashed = word_hashes(text)
                places = _places(known, hashed)
                line = np.concatenate(([size - 1], own[places], [size - 1]))
                seen = np.append(places >= 0, True)
                np.add.at(pairs, line[:-1][seen] * size + line[1:][seen], 1)
                words.append(hashed[~seen[:-1]])
                before.append(line[:-1][~seen])
            if sum(map(len, words)) > TOKENS_HELD:
                yield flush()
        if words:
            yield flush()
        cells = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(cells), pa.int64()), pa.array(cells // size, pa.int32()),
                                          pa.array(cells % size, pa.int32()), pa.array(pairs[cells])],
                                         names=["word", "slot", "class", "n"])

    found = written(texts.mapInArrow(contexts, "word long, slot int, class int, n long"), "word-contexts")
    table = _class_pairs(found.where("word is null"), size)
    others = _choose(found.where("word is not null").select("word", "slot", "n"), _gains(table))
    table += _class_pairs(others.select("class", F.explode("near").alias("x")).select("class", "x.slot", "x.n"), size)

    sizes = np.bincount(own[:-1], n + ADDED, size).astype(float)              # of each class, with what is added to its words' counts
    for r in others.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        sizes[r["class"]] += r["n"] + ADDED * r["words"]
    sizes[-2:] += ADDED, n_texts + ADDED                        # words never seen, and the ends
    table += ADDED * (sizes > 0)
    with np.errstate(divide="ignore"):
        weights = np.where(sizes > 0, np.log10(table / table.sum(1, keepdims=True)) - np.log10(sizes), 0)
    return (ClassModel(hashes, n, own, weights, int(total["n"]) + n_texts, int(total["words"]) + (n_texts > 0), n_texts),
            others.select("word", "n", "class"))


def _class_pairs(counted: DataFrame, size: int) -> np.ndarray:
    """The matrix of ``n`` by the class before (``slot``) and ``class``."""
    out = np.zeros((size, size))
    for r in counted.groupBy("slot", "class").agg(F.sum("n").alias("n")).collect():
        out[r["slot"], r["class"]] = r["n"]
    return out


def score_texts(docs: DataFrame, model: ClassModel, others: DataFrame, *, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of each text.

    Tokens are the words and one end. ``base_score`` is the log10 probability under word
    frequencies alone, ``score`` that under the class model. ``n_known`` counts tokens seen in
    training. Counts and classes of frequent words are at hand in each worker; those of ``others``
    come by a join, which has no hot keys because no frequent word takes part. A null text counts
    as empty and has its end alone. Repeated rows are scored each.
    """
    spark = docs.sparkSession
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)
    size = len(model.weights)
    every = np.log10(model.tokens + ADDED * (model.distinct + 1))
    columns = ("row long, doc_id long, n_tokens long, n_known long, logs double, weight double, words array<long>, "
               "before array<int>")
    types = (pa.int64(),) * 4 + (pa.float64(),) * 2 + (pa.list_(pa.int64()), pa.list_(pa.int32()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            out = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = word_hashes(text)
                places = _places(own.hashes, words)
                line = np.concatenate(([size - 1], own.classes[places], [size - 1]))
                seen = np.append(places >= 0, True)
                logs = np.log10(own.counts[places[seen[:-1]]] + ADDED).sum() + np.log10(own.texts + ADDED)
                out.append((row, doc, len(words) + 1, int(seen.sum()) - (own.texts == 0), logs,
                            own.weights[line[:-1][seen], line[1:][seen]].sum(), words[~seen[:-1]].view(np.int64),
                            line[:-1][~seen]))
                row += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                             names=[c.split()[0] for c in columns.split(", ")])

    parts = written(docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
                    .mapInArrow(score, columns), "text-scores")
    weights = spark.createDataFrame([(i // size, i % size, float(w)) for i, w in enumerate(model.weights.flat)],
                                    "before int, class int, other_weight double")
    rare = (parts.select("row", F.explode(F.arrays_zip("words", "before")).alias("x"))
            .select("row", F.col("x.words").alias("word"), "x.before").join(others, "word", "left")
            .withColumn("class", F.coalesce("class", F.lit(size - 2))).join(F.broadcast(weights), ["before", "class"])
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("other_logs"),
                                F.sum("other_weight").alias("other_weight"), F.count("n").alias("other_known")))
    logs, weight, known = (F.coalesce(c, F.lit(0)) for c in ("other_logs", "other_weight", "other_known"))
    return (parts.drop("words", "before").join(rare, "row", "left")
            .select("doc_id", "n_tokens", (F.col("n_known") + known).alias("n_known"),
                    F.lit(model.tokens).cast("long").alias("train_tokens"),
                    (F.col("logs") + logs - F.col("n_tokens") * float(every)).alias("base_score"),
                    (F.col("logs") + logs + F.col("weight") + weight).alias("score")))
