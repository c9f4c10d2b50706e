"""Near-duplicate vectors by an inverted multi-index: codebooks on the two halves of a vector form a grid of cells."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components, written
from .texts import hashed_sample

CELL_ROWS = 800                 # vectors that a cell holds on average
BLOCK = 2048                    # vectors of a cell that one comparison holds
MOST_CODES = 1024               # codes of a half; the grid has the square of it
SAMPLE = 20_000                 # vectors that the codebooks are learned from


@dataclass
class MultiIndex:
    """The codebooks of both halves, how far to traverse the grid, and the centres of crowded spots."""

    threshold: float
    codes: list[np.ndarray]
    reach: float
    pivots: np.ndarray

    def margins(self, half: int, x: np.ndarray) -> np.ndarray:
        """How far beyond the border between its own code's region and each other one a vector lies."""
        codes = self.codes[half]
        far = ((x[:, None, :] - codes[None]) ** 2).sum(2) if len(x) * codes.size < 1 << 24 else np.maximum(
            0, (x**2).sum(1)[:, None] - 2 * x @ codes.T + (codes**2).sum(1))
        own = far.argmin(1)
        gap = np.sqrt(((codes[:, None] - codes[None]) ** 2).sum(2))[own]
        return np.divide(far - far.min(1, keepdims=True), 2 * gap, out=np.zeros_like(far), where=gap > 0)

    def traverse(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's own cell; and, for all cells within reach, the vector's row and the cell.

        Cells are taken in the order of their distance: codes of each half are sorted by margin, and
        the pairs within reach are those whose squared margins add up to at most ``reach`` squared.
        """
        half = x.shape[1] // 2
        first, second = self.margins(0, x[:, :half]), self.margins(1, x[:, half:])
        width = len(self.codes[1])
        own = first.argmin(1) * width + second.argmin(1)
        rows, cells = [], []
        order = np.sort(second, axis=1), np.argsort(second, axis=1)
        for step in np.argsort(first, axis=1).T:                # the next nearest code of the first half
            room = self.reach**2 - first[np.arange(len(x)), step] ** 2
            if (room < 0).all():
                break
            near = (order[0] ** 2 <= room[:, None]) & (room >= 0)[:, None]
            row, place = np.nonzero(near)
            rows.append(row)
            cells.append(step[row] * width + order[1][row, place])
        return own, np.concatenate(rows), np.concatenate(cells)


def _codebook(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    codes = x[rng.choice(len(x), k, replace=False)].copy()
    for _ in range(rounds):
        own = ((codes**2).sum(1) - 2 * x @ codes.T).argmin(1)
        sums = np.zeros_like(codes)
        np.add.at(sums, own, x)
        n = np.bincount(own, minlength=k)[:, None]
        codes = np.where(n > 0, sums / np.maximum(n, 1), codes)
    return np.unique(codes, axis=0)


def fit_index(sample: np.ndarray, n: int, threshold: float, recall: float, seed: int = 1) -> MultiIndex:
    """Learn an index for ``n`` unit vectors from a sample of them.

    The traversal reaches as far as it takes to find ``recall`` of partners that are just at the
    threshold, in random directions; closer partners are found more often still.
    """
    rng = np.random.default_rng(seed)
    k = int(np.clip(round((n / CELL_ROWS) ** 0.5), 1, min(MOST_CODES, max(1, len(sample) // 8))))
    half = sample.shape[1] // 2
    index = MultiIndex(threshold, [_codebook(sample[:, :half], k, rng), _codebook(sample[:, half:], k, rng)], 0.0,
                       np.zeros((0, sample.shape[1])))
    x = sample[:2000]
    away = rng.normal(size=x.shape)
    away -= (away * x).sum(1, keepdims=True) * x
    partner = threshold * x + (1 - threshold**2) ** 0.5 * away / np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    needed = np.zeros(len(x))
    for h, part in enumerate((slice(None, half), slice(half, None))):
        home = index.margins(h, partner[:, part]).argmin(1)
        needed += index.margins(h, x[:, part])[np.arange(len(x)), home] ** 2
    index.reach = float(np.quantile(needed, recall, method="higher") ** 0.5)
    # Crowded spots: any two vectors within half the threshold's angle of one centre are linked.
    tight, left, pivots = np.cos(np.arccos(threshold) / 2) + 1e-6, sample[:4000], []
    while len(left):
        near = left @ left.T >= tight
        best = int(near.sum(1).argmax())
        if near[best].sum() * n < BLOCK * min(len(sample), 4000) or near[best].sum() < 8:
            break
        centre = left[near[best]].mean(0)
        centre /= np.linalg.norm(centre)
        pivots.append(centre)
        left = left[~(near[best] | (left @ centre >= tight))]
    if pivots:
        index.pivots = np.array(pivots)
    return index


def _units(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision, and which rows have one: ``width`` finite numbers, not all 0."""
    sizes = np.array([-1 if v is None else v for v in column.value_lengths().to_pylist()], dtype=np.int64)
    fit = sizes == width
    flat = column.filter(pa.array(fit)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = np.zeros((len(column), width))
    x[fit] = flat.reshape(-1, width)
    with np.errstate(all="ignore"):
        x /= np.abs(x).max(axis=1, keepdims=True)               # so that squares of very large numbers stay finite
        x /= np.linalg.norm(x, axis=1, keepdims=True)
    good = fit & np.isfinite(x).all(axis=1)
    return np.where(good[:, None], x, 0.0), good


def near_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9,
                 recall: float = 0.995) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Vectors are linked when their cosine, in double precision, is at least ``threshold``; no pair
    below it is, and pairs above it are found with at least about ``recall``. ``component_id`` is
    the smallest id reachable by links and ``kept`` marks the vector that has it. Vectors that are
    null, zero, of another length than most, or hold nulls or non-finite numbers link with nothing.
    Rows that repeat an id are vectors of their own and share what the id is linked with.

    A vector is compared with those at home in the cells within its reach. Vectors close to the
    centre of a crowded spot are all linked, so they are counted instead of compared: a group of
    copies costs as much as its size, not its square. Large cells are dealt out in blocks.
    """
    spark = vectors.sparkSession
    rows = vectors.select(vectors[id_col].cast("long").alias("vec_id"), vectors[vector_col].alias("vector"),
                          F.monotonically_increasing_id().alias("row"))
    common = (rows.where("size(vector) > 0").groupBy(F.size("vector").alias("width")).count()
              .orderBy(F.desc("count"), "width").first())
    width = common["width"] if common else 1
    taken = hashed_sample(rows.where(F.size("vector") == width).select("row", "vector"), "row", SAMPLE, seed=1).toArrow()
    sample = np.zeros((0, width))
    if taken.num_rows:
        x, good = _units(taken.column("vector").combine_chunks(), width)
        sample = np.random.default_rng(1).permutation(x[good])
    index = fit_index(sample, common["count"], threshold, recall) if len(sample) else None
    shared = spark.sparkContext.broadcast(index)
    angle = float(np.arccos(threshold))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            x, good = _units(batch.column("vector"), width)
            n = len(x)
            home, spot = np.full(n, -1), np.full(n, -1)
            visits: list = [[] for _ in range(n)]
            if own is not None and good.any():
                at = np.flatnonzero(good)
                home[at], row, cell = own.traverse(x[at])
                order = np.argsort(row, kind="stable")
                for i, cells in zip(at, np.split(cell[order], np.cumsum(np.bincount(row, minlength=len(at)))[:-1])):
                    visits[i] = [(int(c), -1) for c in cells]
                if len(own.pivots):
                    apart = np.arccos(np.clip(x[at] @ own.pivots.T, -1, 1))
                    nearest = apart.argmin(1)
                    inside = apart[np.arange(len(at)), nearest] <= angle / 2 - 1e-6
                    spot[at] = np.where(inside, nearest, -1)
                    for i, far in zip(at, apart):               # members of a spot are within angle / 2 of its centre
                        for p in np.flatnonzero(far <= 1.5 * angle + 1e-6):
                            if p != spot[i]:
                                visits[i] += [(c, int(p)) for c, other in visits[i] if other == -1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("vec_id"), pa.array(list(map(np.ndarray.tobytes, x)), pa.binary()),
                 pa.array(home, pa.int64()), pa.array(spot, pa.int64()),
                 pa.array([[{"cell": c, "spot": p} for c, p in v] for v in visits],
                          pa.list_(pa.struct([("cell", pa.int64()), ("spot", pa.int64())])))],
                names=["row", "vec_id", "unit", "home", "spot", "visits"])

    placed = written(rows.select("row", "vec_id", "vector").mapInArrow(
        assign, "row long, vec_id long, unit binary, home long, spot long, visits array<struct<cell: long, spot: long>>"),
        "placed-vectors")
    homes = placed.where("home >= 0").select(F.col("home").alias("cell"), "spot", "row", "unit")
    sizes = homes.groupBy("cell", "spot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    sizes = F.broadcast(sizes)                                  # at most one row per cell of the grid and spot in it
    at_home = (homes.join(sizes, ["cell", "spot"])
               .select("cell", "spot", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int").alias("block"),
                       F.lit(False).alias("visitor"), "row", "unit"))
    visitors = (placed.select("row", "unit", F.explode("visits").alias("to"))
                .select(F.col("to.cell").alias("cell"), F.col("to.spot").alias("spot"), "row", "unit").join(sizes, ["cell", "spot"])
                .select("cell", "spot", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                        F.lit(True).alias("visitor"), "row", "unit"))
    tiles = (at_home.unionByName(visitors).withColumn("tile", F.xxhash64("cell", "spot", "block"))
             .select("tile", "visitor", "row", "unit").repartition("tile").sortWithinPartitions("tile", "visitor"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held, names = None, [], []
        for batch in batches:
            tiles, visitor = batch.column("tile").to_numpy(), batch.column("visitor").to_numpy(zero_copy_only=False)
            row = batch.column("row").to_numpy()
            x = np.frombuffer(b"".join(batch.column("unit").to_pylist()), np.float64).reshape(-1, width)
            cuts = np.flatnonzero((tiles[1:] != tiles[:-1]) | (visitor[1:] != visitor[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(tiles)]):
                if tiles[a] != tile:
                    tile, held, names = tiles[a], [], []
                if not visitor[a]:
                    held.append(x[a:b])
                    names.append(row[a:b])
                elif held:
                    if len(held) > 1:
                        held, names = [np.concatenate(held)], [np.concatenate(names)]
                    found = _tile_links(row[a:b], x[a:b], names[0], held[0], threshold)
                    if len(found[0]):
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names=["row", "n", "to"])

    found = written(tiles.mapInArrow(compare, "row long, n long, to long"), "vector-links")
    spots = (placed.where("spot >= 0").groupBy("spot").agg(F.min("row").alias("to"), (F.count("*") - 1).alias("others")))
    spots = placed.where("spot >= 0").select("row", "spot").join(F.broadcast(spots), "spot")    # one row per centre
    counted = (found.select("row", "n").union(spots.select("row", "others")).groupBy("row").agg(F.sum("n").alias("n_links")))
    links = found.select(F.col("row").alias("a"), F.col("to").alias("b")).union(spots.select("row", "to"))
    parts = connected_components(links)
    named = written(placed.select("row", "vec_id").join(parts, F.col("row") == F.col("node"), "left")
                    .select("row", "vec_id", F.coalesce("component", "row").alias("component")), "vector-components")
    smallest = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return (named.join(smallest, "component").join(counted, "row", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
                    F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept")))


def _tile_links(row: np.ndarray, x: np.ndarray, home_row: np.ndarray, home: np.ndarray,
                threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the linked vectors of a tile: their row, the number of home vectors linked with each
    visitor (0 for those at home), and the smallest row of the tile that links lead to."""
    linked = (x @ home.T >= threshold) & (row[:, None] != home_row)
    n = linked.sum(axis=1)
    visitors, homes = np.flatnonzero(n), np.flatnonzero(linked.any(axis=0))
    linked = linked[np.ix_(visitors, homes)]
    v, h = row[visitors], home_row[homes]
    top = np.iinfo(np.int64).max
    while len(v):
        new_v = np.minimum(v, np.where(linked, h, top).min(axis=1))
        new_h = np.minimum(h, np.where(linked, new_v[:, None], top).min(axis=0))
        if (new_v == v).all() and (new_h == h).all():
            break
        v, h = new_v, new_h
    return (np.concatenate((row[visitors], home_row[homes])), np.concatenate((n[visitors], np.zeros(len(homes), np.int64))),
            np.concatenate((v, h)))
