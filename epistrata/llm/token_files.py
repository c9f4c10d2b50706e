"""Token files: the ids of many documents in one array, with Elias-Fano coded document boundaries.

A file holds, little-endian: the magic ``EFTOK001``; seven unsigned 64-bit numbers (documents,
tokens, bytes per id, bytes of the boundary index, bytes of the document-id index, smallest
document id, documents without an id, which come first); the two indexes; the ids. An index
stores a non-decreasing sequence in about 2 + log2(range / count) bits an entry: the low bits as
they are, the high bits in unary, and the position of every 256th entry so that any entry can be
read without decoding the rest.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .texts import blank, default_tokenizer, small_batches, tasks_for
from .word_encoder import read_tokenizer, worker_encoder

MAGIC = b"EFTOK001"
EVERY = 256                     # entries between stored positions
FILE_TOKENS = 4_000_000         # a file is closed once it holds this many
MANIFEST = "part long, seq long, name string, documents long, tokens long"


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space."""

    def __init__(self, count: int, low_width: int, high: np.ndarray, low: np.ndarray, samples: np.ndarray):
        self.count, self.low_width, self.high, self.low, self.samples = count, low_width, high, low, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        width = max(0, (top // max(n, 1)).bit_length() - 1)
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        bits = np.zeros((int(ones[-1]) + 1 if n else 0), dtype=np.uint8)
        bits[ones] = 1
        low = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        return cls(n, width, np.packbits(bits, bitorder="little"),
                   np.packbits(low.astype(np.uint8).ravel(), bitorder="little"), ones[::EVERY].astype("<u4"))

    def to_bytes(self) -> bytes:
        head = np.array([self.count, self.low_width, len(self.high), len(self.low)], dtype="<u8")
        return head.tobytes() + self.samples.tobytes() + self.high.tobytes() + self.low.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, width, high, low = np.frombuffer(data, "<u8", 4).tolist()
        samples = np.frombuffer(data, "<u4", -(-count // EVERY), 32)
        at = 32 + samples.nbytes
        return cls(count, width, np.frombuffer(data, np.uint8, high, at), np.frombuffer(data, np.uint8, low, at + high),
                   samples)

    def _low(self, first: int, last: int) -> np.ndarray:
        if not self.low_width:
            return np.zeros(last - first, dtype=np.uint64)
        begin, end = first * self.low_width, last * self.low_width
        bits = np.unpackbits(self.low[begin // 8:-(-end // 8)], bitorder="little")[begin % 8:][:end - begin]
        return (bits.reshape(-1, self.low_width).astype(np.uint64) << np.arange(self.low_width, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64)

    def select(self, i: int) -> int:
        """Entry ``i``, read from the stored position before it."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        block = i // EVERY
        begin = int(self.samples[block])
        end = int(self.samples[block + 1]) + 1 if block + 1 < len(self.samples) else 8 * len(self.high)
        bits = np.unpackbits(self.high[begin // 8:-(-end // 8)], bitorder="little")[begin % 8:]
        one = begin + int(np.flatnonzero(bits)[i % EVERY])
        return ((one - i) << self.low_width) + int(self._low(i, i + 1)[0])

    def decode(self) -> np.ndarray:
        """All entries, as unsigned 64-bit integers."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.count]
        return ((ones - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_width)) + self._low(0, self.count)


class TokenFile:
    """One file, read: its documents' ids and token ranges."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        n, tokens, width, boundary, keys = np.frombuffer(data, "<u8", 5, 8).tolist()
        smallest, self.unnamed = np.frombuffer(data, "<i8", 2, 48).tolist()
        self.boundaries = EliasFano.from_bytes(data[64:64 + boundary])
        named = EliasFano.from_bytes(data[64 + boundary:64 + boundary + keys]).decode().astype(np.int64) + smallest
        self.doc_ids = [None] * self.unnamed + named.tolist()
        self.ids = np.frombuffer(data, f"<u{width}", tokens, 64 + boundary + keys)

    def tokens(self, i: int) -> np.ndarray:
        """The ids of document ``i`` of this file."""
        return self.ids[self.boundaries.select(i):self.boundaries.select(i + 1)]


def token_file_bytes(doc_ids: list[int | None], documents: list[bytes], id_bytes: int) -> bytes:
    """A file's content; ``documents`` hold unsigned 32-bit ids, in ascending ``doc_ids`` order, nulls first."""
    ends = np.cumsum([0] + [len(d) // 4 for d in documents])
    named = np.array([d for d in doc_ids if d is not None], dtype=np.int64)
    smallest = int(named[0]) if len(named) else 0
    boundary, keys = EliasFano.encode(ends).to_bytes(), EliasFano.encode((named - smallest).view(np.uint64)).to_bytes()
    head = np.array([len(documents), ends[-1], id_bytes, len(boundary), len(keys)], dtype="<u8").tobytes()
    head += np.array([smallest, len(doc_ids) - len(named)], dtype="<i8").tobytes()
    ids = np.frombuffer(b"".join(documents), "<u4").astype(f"<u{id_bytes}").tobytes()
    return MAGIC + head + boundary + keys + ids


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str | None = None, *, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 2, file_tokens: int = FILE_TOKENS) -> None:
    """Tokenise every whole text, append ``end_id`` and write token files in ascending id order.

    ``folder`` is a URI that every executor can write to. Files get unique names; the table
    ``folder/manifest`` lists those of the task attempts that succeeded, so leftovers of
    lost executors are never read. A null text counts as empty. Documents with a null id
    come first; repeated ids stay separate documents, ordered by text. Other columns are
    ignored. An empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    small_batches(spark)
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path or default_tokenizer()))
    end = np.array([end_id], dtype="<u4").tobytes()
    target = f"{folder.rstrip('/')}/files"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer.value)
        width = 2 if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else 4
        store, root = fs.FileSystem.from_uri(target)
        store.create_dir(root, recursive=True)
        part, seq = TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        documents: list[bytes] = []

        def flush() -> pa.RecordBatch:
            name = f"{part:06d}-{seq:04d}-{uuid.uuid4().hex}.tok"
            data = token_file_bytes(keys, documents, width)
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(data)
            values = [part, seq, name, len(documents), sum(map(len, documents)) // 4]
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names=[c.split()[0] for c in MANIFEST.split(", ")])

        held = 0
        for batch in batches:
            texts = encoder.encode([blank(t) for t in batch.column("text").to_pylist()])
            for key, ids in zip(batch.column("doc_id").to_pylist(), texts):
                keys.append(key)
                documents.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= file_tokens:
                    yield flush()
                    keys, documents, held, seq = [], [], 0, seq + 1
        if documents:
            yield flush()

    ordered = (docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder.rstrip('/')}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files in ``folder``: ``doc_id``, ``start`` (the ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit integers). An empty manifest gives no rows."""
    target = f"{folder.rstrip('/')}/files"
    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file of millions of tokens: the running sum is over a short table.
    manifest = spark.read.parquet(f"{folder.rstrip('/')}/manifest")
    files = (manifest.select("name", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))
             .repartition(tasks_for(manifest)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(target)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/{row['name']}") as f:
                    found = TokenFile(f.read())
                ends = found.boundaries.decode().astype(np.int64)
                ids = found.ids.astype("<u4")
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in (found.doc_ids, ends[:-1] + row["first"], np.diff(ends), crc)],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
