"""Packing token sequences: vector bin packing under limits on tokens, segments and loss-bearing tokens."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .texts import blank, default_tokenizer, small_batches
from .word_encoder import read_tokenizer, worker_encoder

PIECE_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "loss_tokens"]


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold: tokens, segments (pieces) and loss-bearing tokens."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


class Packer:
    """Fills one sequence after the other from a bounded pool of examples.

    The next piece is the fitting example whose demand (tokens, segments, loss tokens, each
    as a share of its limit) has the largest dot product with what the sequence still has
    room for. When none fits whole, the example with the largest product is cut and its
    rest goes back to the pool. What is left at the end is cut at powers of two, lengths
    that need no padding.
    """

    def __init__(self, limits: Limits, pool: int = 256):
        self.limits = limits
        self.size = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.int64)
        self.pool = pool
        self.examples: list[tuple] = []                # (key, first token, token after the last, prompt tokens)
        self.demand = np.zeros((pool, 3), dtype=np.int64)
        self.sequence = 0
        self.open: list = []
        self.free = self.size.copy()

    def add(self, key, tokens: int, prompt: int) -> Iterator[tuple]:
        """Take in an example of ``tokens`` tokens, the first ``prompt`` without loss; yields placed pieces."""
        self._put((key, 0, tokens, prompt))
        while len(self.examples) >= self.pool:
            yield from self._place(self.limits.tokens)

    def finish(self) -> Iterator[tuple]:
        """Place all that is left."""
        while self.examples and self._left() + self._used() >= self.limits.tokens:
            yield from self._place(self.limits.tokens)
        self.examples += [(key, start, start + length, prompt) for key, start, length, *_, prompt in self.open]
        self.demand = np.array([self._needs(e) for e in self.examples], dtype=np.int64).reshape(-1, 3)
        self.open, self.free = [], self.size.copy()
        while self.examples:
            if not self.open:
                target = min(self.limits.tokens, 1 << (self._left().bit_length() - 1))
            yield from self._place(target)
        yield from self._close()

    def _left(self) -> int:
        return int(self.demand[:len(self.examples), 0].sum())

    def _used(self) -> int:
        return int(self.limits.tokens - self.free[0])

    @staticmethod
    def _needs(example: tuple) -> tuple[int, int, int]:
        _, start, stop, prompt = example
        return stop - start, 1, max(0, stop - max(start, prompt))

    def _put(self, example: tuple) -> None:
        self.demand[len(self.examples)] = self._needs(example)
        self.examples.append(example)

    def _take(self, i: int) -> tuple:
        found, last = self.examples[i], self.examples.pop()
        if i < len(self.examples):
            self.examples[i] = last
            self.demand[i] = self.demand[len(self.examples)]
        return found

    def _place(self, target: int) -> Iterator[tuple]:
        """Place one piece in the open sequence; it closes at ``target`` tokens or when another limit is met."""
        free = self.free - np.array([self.limits.tokens - target, 0, 0])
        demand = self.demand[:len(self.examples)]
        product = (demand / self.size) @ (free / self.size)
        fits = (demand <= free).all(axis=1)
        i = int(np.argmax(np.where(fits, product, -1.0) if fits.any() else product))
        if not fits[i] and free[2] == 0:               # only what bears no loss can still be added
            i = int(np.argmax([prompt - start for _, start, _, prompt in self.examples]))
        key, start, stop, prompt = self.examples[i]
        length = min(int(free[0]), max(0, prompt - start) + int(free[2]), stop - start)
        if length <= 0:
            yield from self._close()
            return
        self._take(i)
        loss = max(0, start + length - max(start, prompt))
        self.open.append((key, start, length, self.sequence, self._used(), loss, prompt))
        self.free -= np.array([length, 1, loss])
        if start + length < stop:
            self._put((key, start + length, stop, prompt))
        if self._used() >= target or self.free[1] == 0:
            yield from self._close()

    def _close(self) -> Iterator[tuple]:
        if self.open:
            yield from self.open
            self.open, self.sequence, self.free = [], self.sequence + 1, self.size.copy()


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, *, id_col: str = "doc_id",
                   text_col: str = "text", prompt_col: str | None = None, end_id: int = 1,
                   limits: Limits = Limits()) -> DataFrame:
    """Pack the tokenised texts, each followed by ``end_id``, into sequences within ``limits``.

    One row per piece: ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``ids_crc32`` (of the piece's ids as little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``loss_tokens``. With
    ``prompt_col`` the ids of that column come first and bear no loss.

    Each Spark partition packs its own rows as they stream by, so nothing is shuffled and a
    task holds a bounded pool of examples; a lost task is packed again from its input.
    A null text or prompt counts as empty: such a document is its end token. Null and
    repeated ids are packed like any other row. Other columns are ignored. An empty table
    gives no rows.
    """
    spark = docs.sparkSession
    small_batches(spark)
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path or default_tokenizer()))
    end = np.array([end_id], dtype="<u4").tobytes()
    columns = [docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")]
    if prompt_col:
        columns.append(docs[prompt_col].alias("prompt"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer.value)
        packer = Packer(limits)
        first = TaskContext.get().partitionId() << 32

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            out = [(doc, start, length, zlib.crc32(memoryview(ids)[4 * start:4 * (start + length)]), len(ids) // 4,
                    first + sequence, offset, loss)
                   for (doc, ids), start, length, sequence, offset, loss, _ in pieces]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=PIECE_COLUMNS)

        for batch in batches:
            texts = encoder.encode([blank(t) for t in batch.column("text").to_pylist()])
            prompts = (encoder.encode([blank(t) for t in batch.column("prompt").to_pylist()]) if prompt_col
                       else [b""] * len(texts))
            pieces: list[tuple] = []
            for doc, prompt, text in zip(batch.column("doc_id").to_pylist(), prompts, texts):
                ids = prompt + text + end
                pieces.extend(packer.add((doc, ids), len(ids) // 4, len(prompt) // 4))
            if pieces:
                yield rows(pieces)
        pieces = list(packer.finish())
        if pieces:
            yield rows(pieces)

    return docs.select(*columns).mapInArrow(pack, ", ".join(f"{c} long" for c in PIECE_COLUMNS))
