"""Collocations: phrases whose words occur together far more often than apart, by sampling and exact passes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .components import written
from .hashing import mix
from .texts import small_batches

SAMPLED = 8                     # one in so many texts proposes phrases
CHUNK = 4 << 20                 # bytes of text that are counted in one go
FILTER_BITS = 1 << 27           # bits of a filter; more phrases than that make it let more through, not grow
BITMAP = 1 << 15                # bits of Spark's bitmaps
SHARES = 64                     # parts in which the phrases of a language are ranked first

# A-Z to a-z; what ends a piece to a line feed; tabs to spaces.
_CODES = bytes(10 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_ODD = np.uint64(0xD6E8FEB86659FD93)

NAMED = "lang string, length int, key long, phrase string, fresh boolean, n long"
KEYS = "key long, n long"


class Chunk:
    """The words of a piece of text in one language, with a 64-bit key for each phrase up to some length."""

    def __init__(self, lang: str, text: bytes, longest: int):
        self.lang, self.text = lang, text
        codes = np.frombuffer(text, np.uint8)
        cut = codes == 10
        word = ~(cut | (codes == 32))
        edge = np.diff(np.concatenate(([False], word, [False])).astype(np.int8))
        self.start, self.end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        size = self.end - self.start
        first = np.cumsum(size) - size
        self.keys = {1: np.zeros(0, np.uint64)}
        if len(size):
            place = np.arange(int(size.sum())) - np.repeat(first, size)
            powers = np.full(int(size.max()), _ODD, np.uint64)
            powers[0] = 1
            powers = np.cumprod(powers, dtype=np.uint64)
            sums = np.add.reduceat(_BYTE[codes[word]] * powers[place], first)
            seed = np.uint64(int.from_bytes(lang.encode()[:8], "little")) + np.uint64(len(lang))
            self.keys[1] = mix(sums + size.astype(np.uint64) + mix(np.array([seed]))[0])
        piece = np.cumsum(cut)[self.start] if len(size) else self.start
        self.whole = {1: np.ones(len(size), bool)}              # phrases that lie in one piece
        for m in range(2, longest + 1):
            n = max(0, len(size) - m + 1)
            self.keys[m] = mix(self.keys[m - 1][:n]) + self.keys[1][m - 1:]
            self.whole[m] = piece[:n] == piece[m - 1:]

    def supported(self, bits: np.ndarray, m: int) -> np.ndarray:
        """Phrases of ``m`` words both of whose parts of one word less pass the filter."""
        known = passes(bits, self.keys[m - 1]) & self.whole[m - 1]
        return known[:-1] & known[1:] & self.whole[m] if len(known) > 1 else np.zeros(len(self.keys[m]), bool)

    def by_key(self, chosen: dict[int, np.ndarray]) -> pa.RecordBatch:
        """How often each of the ``chosen`` phrases of each length occurs."""
        found = [np.unique(self.keys[m][at], return_counts=True) for m, at in chosen.items()]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([k for k, _ in found]).view(np.int64)),
                                           pa.array(np.concatenate([n for _, n in found]).astype(np.int64))], names=["key", "n"])

    def named(self, m: int, chosen: np.ndarray, fresh: bool) -> pa.RecordBatch:
        """The text of each of the ``chosen`` phrases of ``m`` words, and how often it occurs."""
        at = np.flatnonzero(chosen)
        keys, first, n = np.unique(self.keys[m][at], return_index=True, return_counts=True)
        spans = zip(self.start[at[first]].tolist(), self.end[at[first] + m - 1].tolist())
        text = [b" ".join(p.split()) if b"  " in p else p for p in (self.text[a:b] for a, b in spans)]
        return _rows(self.lang, m, keys.view(np.int64), pa.array(text, pa.binary()).cast(pa.string()), fresh, n)


def _rows(lang: str, m: int, keys: np.ndarray, text: pa.Array, fresh: bool, n: np.ndarray) -> pa.RecordBatch:
    many = len(keys)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang]).take(pa.array(np.zeros(many, np.int32))), pa.array(np.full(many, m, np.int32)), pa.array(keys), text,
         pa.array(np.full(many, fresh)), pa.array(n.astype(np.int64))], names=["lang", "length", "key", "phrase", "fresh", "n"])


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(FILTER_BITS - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1


def _chunks(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[Chunk]:
    """Texts of one language together; a very long one is cut between pieces, which no phrase spans."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            data = text.encode("utf-8", "replace").translate(_CODES)
            held.setdefault(lang, []).append(data)
            size += len(data)
            if size >= CHUNK:
                yield from _cut(held, longest)
                held, size = {}, 0
    yield from _cut(held, longest)


def _cut(held: dict[str, list[bytes]], longest: int) -> Iterator[Chunk]:
    for lang, texts in held.items():
        data, at = b"\n".join(texts), 0
        while at < len(data):
            end = data.find(b"\n", at + CHUNK)
            end = len(data) if end < 0 else end
            yield Chunk(lang, data[at:end], longest)
            at = end


def _counts(docs: DataFrame, work: Callable[[Chunk], Iterator[pa.RecordBatch]], schema: str, longest: int, least: int,
            label: str) -> DataFrame:
    """What ``work`` counts in all texts, where it comes to at least ``least``."""
    found = docs.mapInArrow(lambda batches: (rows for chunk in _chunks(batches, longest) for rows in work(chunk)), schema)
    total = found.groupBy(*found.columns[:-1]).agg(F.sum("n").alias("n"))
    return written(total.where((F.col("n") >= least) | (F.col("length") == 0) if schema == NAMED else F.col("n") >= least), label)


def _filter(counts: DataFrame) -> np.ndarray:
    """Bits at the places of the keys of ``counts``: ``FILTER_BITS``, however many keys there are."""
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    place = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))
    found = counts.groupBy(F.floor(place / BITMAP).alias("part")).agg(F.bitmap_construct_agg(place % BITMAP).alias("bits"))
    for row in found.toLocalIterator():
        bits[row["part"] * (BITMAP // 8):][:BITMAP // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def frequent_phrases(docs: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """``lang``, ``length``, ``phrase`` and ``n`` of every phrase with at least ``min_count`` occurrences.

    Rows with length 0 give the number of words. A sample of the texts proposes phrases. The first
    pass over all texts counts those and their negative border, the phrases that weren't proposed
    though all their parts were. Where one of the border is frequent, phrases that hold it may be,
    too; further passes count these until none is new. The first pass counts 64-bit keys, which can
    only let more through; the second counts what that leaves as text.
    """
    spark, lengths = docs.sparkSession, range(2, max_words + 1)

    def propose(chunk: Chunk) -> Iterator[pa.RecordBatch]:
        yield chunk.by_key({m: chunk.whole[m] for m in range(1, max_words)})

    share = docs.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0)
    proposed = _counts(share, propose, KEYS, max_words, max(1, min_count // SAMPLED), "proposed-phrases")
    passed = [spark.sparkContext.broadcast(_filter(proposed))]

    def first_pass(chunk: Chunk) -> Iterator[pa.RecordBatch]:
        yield chunk.by_key({1: chunk.whole[1], **{m: chunk.supported(passed[0].value, m) for m in lengths}})

    passed.append(spark.sparkContext.broadcast(_filter(_counts(docs, first_pass, KEYS, max_words, min_count, "phrase-keys"))))
    found: DataFrame | None = None
    while True:
        filters = list(passed)

        def expand(chunk: Chunk, filters=filters) -> Iterator[pa.RecordBatch]:
            if len(filters) == 2:
                yield _rows(chunk.lang, 0, np.zeros(1, np.int64), pa.nulls(1, pa.string()), False, np.array([len(chunk.start)]))
                yield chunk.named(1, passes(filters[1].value, chunk.keys[1]), fresh=False)
            for m in lengths:
                before = chunk.supported(filters[0].value, m)
                if len(filters) == 2:                           # what the first pass found
                    yield chunk.named(m, before & passes(filters[1].value, chunk.keys[m]), fresh=False)
                for earlier in filters[1:-1]:
                    before |= chunk.supported(earlier.value, m)
                yield chunk.named(m, chunk.supported(filters[-1].value, m) & ~before, fresh=True)

        more = _counts(docs, expand, NAMED, max_words, min_count, "phrases")
        found = found.union(more) if found else more
        if more.where(F.col("fresh") & (F.col("length") < max_words)).isEmpty():
            return found.select("lang", "length", "phrase", "n")
        passed.append(spark.sparkContext.broadcast(_filter(found)))


def collocations(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", max_words: int = 3, min_count: int = 10,
                 top: int = 2000, absorbed_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends, and those into words at
    spaces and tabs. ``n`` is the number of words in the language, ``a`` how often a phrase of 2 to
    ``max_words`` words occurs within pieces; it must reach ``min_count``. Cutting the phrase in two
    gives ``l`` and ``r``, the occurrences of both parts, and the score, 1000000 * a * a / (l * r)
    rounded down. The cut with the lowest score counts, the first of equal ones.

    A phrase inside a longer one that makes up ``absorbed_percent`` of its occurrences is left out.
    Order: score, then ``a``, both descending, then phrase. A null text is empty, a null language
    ``und``; repeated texts count each time; other columns are ignored; no texts, no rows.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.coalesce(docs[text_col], F.lit("")).alias("text"), F.coalesce(docs[lang_col], F.lit("und")).alias("lang"))
    counts = written(frequent_phrases(texts, max_words, min_count), "frequent-phrases")
    parts = counts.where("length > 0").select("lang", "phrase", "n")
    phrases = counts.where("length > 1").select("lang", "phrase", F.split("phrase", " ").alias("words"), F.col("n").alias("a"))

    inner = phrases.where(F.size("words") > 2).select("lang", "a", "words", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> slice(words, i, m))))"))
        .alias("inside"))
    longer = inner.groupBy("lang", F.array_join("inside", " ").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = (phrases.join(longer, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True))))

    cuts = kept.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.expr("slice(words, 1, k)"), " ").alias("first"),
                       F.array_join(F.expr("slice(words, k + 1, size(words))"), " ").alias("rest"))
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .withColumns({c: F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r")})
              .withColumn("score", F.expr("(1000000 * (a * a)) div (l * r)")))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")
    first = lowest.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    for keys in (["lang", "share"], ["lang"]):                  # so that no task ranks all phrases of a language
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase"))
        first = first.withColumn("rank", place).where(F.col("rank") <= top)
    words = F.broadcast(counts.where("length = 0").select("lang", "n"))             # a row per language
    return first.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase",
                                            *(F.col(c).cast("long").alias(c) for c in ("a", "l", "r", "n", "score")))
