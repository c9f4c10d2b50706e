"""Near-duplicate documents: SetSketch registers, banded, estimated by likelihood and verified on full sets.

A register is the exponentially spaced, truncated minimum of one hash over a document's
shingles: ``floor(OFFSET - log_b(minimum))``. Registers of a union are the maxima of the
registers, so sketches merge; and two registers are equal with about the probability of the
sets' similarity, so equal bands of registers find similar sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components, written
from .hashing import ODD, mix, word_hashes
from .texts import small_batches

SHINGLE = 5
BANDS, ROWS = 32, 8                     # at similarity 0.85, all bands differ for 1 pair in 25,000
REGISTERS = BANDS * ROWS
BASE, OFFSET = 1.1, 12
BLOCK = 256                             # members of a bucket that are compared in one go
SLACK = 0.1                             # an estimate this far below the threshold is still verified

_rng = np.random.default_rng(5)
_PLACE = _rng.integers(1, 1 << 63, SHINGLE + 1, dtype=np.uint64) | np.uint64(1)
_FACTOR = _rng.integers(1, 1 << 32, REGISTERS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles; a text of fewer words is one shingle."""
    words = word_hashes(text)
    n = len(words) - SHINGLE + 1
    if n < 1:
        if not len(words):
            return words
        return mix((words * _PLACE[:len(words)]).sum(dtype=np.uint64, keepdims=True) + _PLACE[-1:])
    mixed = words[:n] * _PLACE[0]
    for k in range(1, SHINGLE):
        mixed += words[k:k + n] * _PLACE[k]
    return np.unique(mix(mixed))


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set: ``REGISTERS`` bytes."""
    high, low = (shingles >> np.uint64(32)).astype(np.uint32), shingles.astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(shingles), 1024):
        values = _FACTOR[:, None] * high[at:at + 1024]
        values += low[at:at + 1024]
        np.minimum(least, values.min(axis=1), out=least)
    minima = -np.log1p(-(least + 0.5) / 2.0**32)
    return np.clip(np.floor(OFFSET - np.log(minima) / np.log(BASE)), 0, 255).astype(np.uint8)


def estimate(first: np.ndarray, second: np.ndarray, n_first: np.ndarray, n_second: np.ndarray) -> np.ndarray:
    """The similarity of pairs of sets that makes their registers most likely, given the sets' sizes.

    For a pair, ``u`` and ``v`` are the sizes' shares of their sum. A register of the first is the
    larger one with probability p(u - v*J), that of the second with p(v - u*J), where
    p(x) = -log_b(1 - x*(b-1)/b).
    """
    more = np.count_nonzero(first > second, axis=1)
    less = np.count_nonzero(first < second, axis=1)
    grid = np.linspace(0, 1, 101)
    u = (n_first / (n_first + n_second))[:, None]
    most = np.minimum(u / (1 - u), (1 - u) / u)                  # no pair of these sizes is more similar
    j = np.minimum(grid, most)

    def p(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    up, down = p(u - (1 - u) * j), p(1 - u - u * j)
    fit = (more[:, None] * np.log(up) + less[:, None] * np.log(down)
           + (REGISTERS - more - less)[:, None] * np.log(np.maximum(1 - up - down, 1e-9)))
    return j[np.arange(len(j)), np.argmax(fit, axis=1)]


def sketch(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets; null for an empty one) and
    ``bands`` (the registers, eight to a number) of each document."""
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, bands = [], [], []
            for text in batch.column("text").to_pylist():
                found = shingle_set(text)
                sizes.append(len(found))
                if len(found):
                    sets.append(set_id(found))
                    bands.append(registers(found).view(np.int64))
                else:
                    sets.append(None)
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_id", "bands"])

    return (docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
            .mapInArrow(run, "doc_id long, n_shingles long, set_id long, bands array<long>"))


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    places = np.arange(1, len(shingles) + 1, dtype=np.uint64) * ODD
    return int(mix(np.array([mix(shingles ^ places).sum(dtype=np.uint64)])).view(np.int64)[0])


def candidate_groups(sets: DataFrame, threshold: float) -> DataFrame:
    """``node`` (a set id) and ``component`` of the groups that estimates near or over ``threshold`` join.

    Sets that share a band of registers are compared by their sketches. A bucket of more than
    ``BLOCK`` sets is dealt out as pairs of blocks, so that a task never holds a whole bucket and
    every pair still meets. A block passes on what joins its sets, never all of its pairs.
    """
    bucket = Window.partitionBy("band", "value")
    members = (sets.select("set_id", F.posexplode("bands").alias("band", "value"))
               .withColumn("members", F.count("*").over(bucket)).where("members > 1"))
    cells = _in_blocks(members, F.xxhash64("band", "value"), F.col("members"))
    full = (cells.join(sets.select("set_id", "n_shingles", "bands"), "set_id")
            .select("cell", "set_id", "block", "inner", "n_shingles", "bands").repartition("cell").sortWithinPartitions("cell"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches):
            x, y, _ = _close_pairs(table, threshold)
            ids = table.column("set_id").to_numpy()
            label = _joined(len(ids), x, y)
            moved = np.flatnonzero(label != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[label[moved]])], names=["a", "b"])

    return connected_components(full.mapInArrow(compare, "a long, b long"))


def _in_blocks(members: DataFrame, group: Column, size: Column) -> DataFrame:
    """``members`` once for each cell they belong to: a group's only block, or each pair of its blocks."""
    return (members.withColumn("blocks", F.ceil(size / BLOCK).cast("int"))
            .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("set_id", "block", (F.col("block") == F.col("other")).alias("inner"),
                    F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")).alias("cell")))


def _whole_cells(batches: Iterator[pa.RecordBatch], enough_bytes: int = 16_000_000) -> Iterator[pa.Table]:
    """Tables that hold each cell whole; a cell has at most about two blocks of rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < 4096 and sum(b.nbytes for b in held) < enough_bytes:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        cells = table.column("cell").to_numpy()
        cut = int(np.flatnonzero(cells != cells[-1])[-1]) + 1 if cells[0] != cells[-1] else 0
        if cut:
            yield table.slice(0, cut).combine_chunks()
        held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _close_pairs(table: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows of a cell whose estimated similarity is near or over ``threshold``, and the estimate."""
    cell, block, n = (table.column(c).to_numpy() for c in ("cell", "block", "n_shingles"))
    inner = table.column("inner").to_numpy()
    bands = table.column("bands").chunk(0).flatten().to_numpy(zero_copy_only=False)
    sketches = np.ascontiguousarray(bands.reshape(-1, BANDS)).view(np.uint8)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for step in range(1, len(cell)):
        i = np.flatnonzero(cell[step:] == cell[:-step])
        if not len(i):
            break
        k = i + step
        fit = np.minimum(n[i], n[k]) >= threshold * np.maximum(n[i], n[k])
        fit &= inner[i] & inner[k] | (block[i] != block[k])     # pairs of one block meet in its own cell
        i, k = i[fit], k[fit]
        for part in range(0, len(i), 8192):
            x, y = i[part:part + 8192], k[part:part + 8192]
            close = np.count_nonzero(sketches[x] == sketches[y], axis=1) >= (threshold - 0.15) * REGISTERS
            x, y = x[close], y[close]
            if len(x):
                similar = estimate(sketches[x], sketches[y], n[x], n[y])
                near = similar >= threshold - SLACK
                found.append((x[near], y[near], similar[near]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _joined(n: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row that the pairs lead to."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, x, label[y])
        np.minimum.at(new, y, label[x])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def verified_links(docs: DataFrame, groups: DataFrame, sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join all sets of ``groups`` with 100 * intersection >= percent * union.

    Each full set goes to its group's task; a large group is dealt out as pairs of blocks. Pairs are
    tried from the most similar on, and those that verified links have joined already are left out.
    """
    sizes = groups.groupBy("component").count()
    members = written(groups.join(sizes, "component").select(F.col("node").alias("set_id"), "component", "count")
                      .join(sets, "set_id"), "candidates")

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_id(f) if len(f) else None for f in found], pa.int64()),
                 pa.array([f.tobytes() for f in found], pa.binary())], names=["set_id", "shingles"])

    full = written(docs.join(members.select("doc_id"), "doc_id", "left_semi").select("text")
                   .mapInArrow(hashes, "set_id long, shingles binary"), "shingle-sets")
    cells = (_in_blocks(members, F.col("component"), F.col("count")).join(members.select("set_id", "n_shingles", "bands"), "set_id")
             .join(full, "set_id").repartition("cell").sortWithinPartitions("cell"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches):
            x, y, similar = _close_pairs(table, threshold_percent / 100)
            ids, shingles, links = table.column("set_id").to_numpy(), table.column("shingles"), []
            leader = list(range(len(ids)))

            def find(i: int) -> int:
                while leader[i] != i:
                    leader[i] = i = leader[leader[i]]
                return i

            for k in np.argsort(-similar, kind="stable"):
                i, j = find(int(x[k])), find(int(y[k]))
                if i == j:
                    continue
                both = np.concatenate([np.frombuffer(shingles[int(r)].as_buffer(), np.uint64) for r in (x[k], y[k])])
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                if 100 * common >= threshold_percent * (len(both) - common):
                    leader[i] = j
                    links.append((ids[x[k]], ids[y[k]]))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], names=["a", "b"])

    return cells.mapInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    threshold_percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Two documents are linked when their sets of five-word shingles have at least
    ``threshold_percent`` in common (intersection over union). ``component_id`` is the smallest
    id reachable by links; ``kept`` marks the document that has it. Equal sets are one node from
    the start, so a group of exact copies costs one row. A null or empty text has no shingles
    and is linked with nothing. Rows that repeat an id and a text share the component and the
    mark. A row without an id takes the component of its copies, or null, and is not kept.
    """
    docs = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    sketches = written(sketch(docs), "sketches")
    sets = written(sketches.where("set_id is not null").groupBy("set_id")
                   .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                        F.first("bands").alias("bands")), "sets")
    links = verified_links(docs, candidate_groups(sets, threshold_percent / 100), sets, threshold_percent)
    linked = written(connected_components(links).join(sets.select(F.col("set_id").alias("node"), "doc_id"), "node"),
                     "linked")
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    linked = linked.join(smallest, "component").select(F.col("node").alias("set_id"), "smallest")
    groups = (sets.select("set_id", "doc_id").join(linked, "set_id", "left")
              .select("set_id", F.coalesce("smallest", "doc_id").alias("smallest")))
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return (sketches.select("doc_id", "n_shingles", "set_id").join(written(groups, "groups"), "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))


def keep_one(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", threshold_percent: int = 80) -> DataFrame:
    """``docs`` with one document, that with the smallest id, of each group of near duplicates.

    Rows that repeat an id and a text are one document. Rows without an id stay when one of them
    has no copy with an id. Empty and null texts are no copies of each other and stay.
    """
    groups = near_duplicates(docs, id_col=id_col, text_col=text_col, threshold_percent=threshold_percent)
    kept = groups.where("kept or component_id is null").select(F.col("doc_id").alias("kept_id")).distinct()
    return (docs.join(kept, docs[id_col].cast("long").eqNullSafe(F.col("kept_id")), "left_semi")
            .dropDuplicates([id_col, text_col]))
