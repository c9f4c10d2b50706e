"""Hard negatives for contrastive training: vectors of other labels that score almost like an anchor's positives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import written
from .cover_tree import CoverTree, angles, augmented, score_range, spread_out
from .texts import hashed_sample

TILE_BYTES = 64 << 20           # vectors of a tile, in double precision
TILES = 48                      # least number of tiles, where each has enough vectors to be worth a task
LEAST_ROWS = 4096
SAMPLE = 10_000                 # vectors that the top level is chosen from
QUERIES = 512                   # anchors that one search takes together


def _whole_numbers(vectors: DataFrame, width: int, scale: float) -> DataFrame:
    """Rows that take part, their vectors as 32-bit whole numbers."""
    largest = int((2**53 / width) ** 0.5)                       # up to here sums of products are exact

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            batch = batch.filter(pa.array([n == width for n in column.value_lengths().to_pylist()]))
            flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            with np.errstate(all="ignore"):
                x = np.floor(scale * flat.reshape(-1, width))
                good = (np.abs(x) <= largest).all(axis=1)       # false for nulls, too
            x = x[good]
            batch = batch.filter(pa.array(good))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "vec_id", "label", "anchor")),
                 pa.array([v.tobytes() for v in x.astype(np.int32)], pa.binary()), pa.array(np.sqrt((x**2).sum(1)))],
                names=["row", "vec_id", "label", "anchor", "vector", "length"])

    return vectors.mapInArrow(convert, "row long, vec_id long, label long, anchor boolean, vector binary, length double")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, width).astype(np.float64)


class TopLevel:
    """The centres of the tree's top level, which deal the vectors to tiles, and a sample with its labels."""

    def __init__(self, sample: pa.Table, n: int, width: int, norm: float):
        self.norm, self.width = norm, width
        self.x = _matrix(sample["vector"].combine_chunks(), width)
        self.label, self.row = (sample[c].to_numpy() for c in ("label", "row"))
        rows = int(np.clip(n / TILES, LEAST_ROWS, TILE_BYTES / (8 * width)))
        self.tile_rows = max(1, rows)
        chosen, _, _ = spread_out(augmented(self.x, norm), 0, norm, 0.0, min(len(self.x), -(-n // self.tile_rows)))
        self.centres = augmented(self.x[chosen], norm)
        self.reach = np.zeros(len(chosen))                      # set once all vectors are placed

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores = augmented(x, self.norm) @ self.centres.T
        own = scores.argmax(1)
        return own, angles(scores[np.arange(len(x)), own], self.norm, self.norm)

    def sure_score(self, x: np.ndarray, label: np.ndarray, row: np.ndarray, k: int) -> np.ndarray:
        """A score that ``k`` vectors with the same label reach, as the sample shows; minus infinity if it doesn't."""
        scores = np.where((label[:, None] == self.label) & (row[:, None] != self.row), x @ self.x.T, -np.inf)
        return np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(x), -np.inf)


def _search(placed: DataFrame, anchors: DataFrame, top: TopLevel, blocks: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The first ``k`` vectors of each window of each anchor: ``anchor``, ``window``, ``vec_id``, ``row`` and ``score``.

    ``anchors`` have arrays ``low`` and ``high``, the windows of scores. They visit the tiles whose
    covering angle lets them hold such a score. A tile's vectors come first and are made a tree.
    """
    spark = placed.sparkSession
    shared = spark.sparkContext.broadcast(top)
    width = top.width

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, QUERIES):
                part = batch.slice(start, QUERIES)
                x, (low, high) = _matrix(part.column("vector"), width), _windows(part)
                scores = x @ level.centres[:, :-1].T
                span = score_range(scores, level.reach, np.sqrt((x**2).sum(1)), level.norm)
                near = ((span[1][:, :, None] >= low[:, None]) & (span[0][:, :, None] <= high[:, None])).any(2)
                who, cell = np.nonzero(near)
                found = part.take(pa.array(who))
                yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int32()), *found.columns], names=["cell", *found.schema.names])

    windows = "low array<double>, high array<double>"
    anchors = anchors.select("row", "vec_id", "label", "vector", "low", "high")
    visitors = (anchors.mapInArrow(visit, f"cell int, row long, vec_id long, label long, vector binary, {windows}")
                .join(F.broadcast(blocks), "cell")              # a row per centre
                .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("visitor", F.lit(True)))
    none = F.array().cast("array<double>")
    at_home = (placed.join(F.broadcast(blocks), "cell")
               .withColumns({"block": F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"), "visitor": F.lit(False), "low": none,
                             "high": none}))
    columns = ["cell", "block", "visitor", "vec_id", "row", "label", "vector", "low", "high"]
    tiles = at_home.select(*columns).union(visitors.select(*columns))
    n_tiles = blocks.agg(F.sum("blocks")).first()[0] or 1
    tiles = tiles.repartition(int(n_tiles), "cell", "block").sortWithinPartitions(*columns[:5])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held, tree = None, [], None
        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns[:3]])
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(keys)]):
                part = batch.slice(a, b - a)
                if tile != tuple(keys[a, :2]):
                    tile, held, tree = tuple(keys[a, :2]), [], None
                if not keys[a, 2]:
                    held.append(part.select(["vec_id", "row", "label", "vector"]))
                elif held:
                    if tree is None:
                        home = pa.Table.from_batches(held).combine_chunks()
                        ids = home["vec_id"].to_numpy()
                        tree = CoverTree(_matrix(home["vector"].combine_chunks(), width), home["label"].to_numpy(), home["row"].to_numpy())
                    for start in range(0, part.num_rows, QUERIES):
                        some = part.slice(start, QUERIES)
                        rows = some.column("row").to_numpy()
                        query, window, place, score = tree.search(_matrix(some.column("vector"), width), some.column("label").to_numpy(),
                                                                  rows, *_windows(some), k, same_label)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, pa.int64()) for c in (rows[query], window, ids[place], tree.row[place], score.astype(np.int64))],
                            names=["anchor", "window", "vec_id", "row", "score"])

    found = tiles.mapInArrow(compare, "anchor long, window long, vec_id long, row long, score long")
    # At most k rows per tile come together here.
    place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id", "row"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def _windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The windows of all rows; rows with fewer than others get ones that nothing fits."""
    low, high = (batch.column(c).to_pylist() for c in ("low", "high"))
    most = max(map(len, low), default=0)
    return (np.array([w + [np.inf] * (most - len(w)) for w in low], dtype=np.float64).reshape(len(low), most),
            np.array([w + [-np.inf] * (most - len(w)) for w in high], dtype=np.float64).reshape(len(high), most))


def _floor_percent(score: Column, percent: int) -> Column:
    """``percent`` of a whole number, rounded down, without leaving whole numbers."""
    product = score * percent
    return (product - F.pmod(product, F.lit(100))) / 100


def hard_negatives(vectors: DataFrame, anchors: Column, *, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str | Column = "label", positives: int = 5, negatives: int = 3, least_percent: int = 50,
                   most_percent: int = 95, scale: float = 256.0) -> DataFrame:
    """The hardest vectors of other labels for each anchor and positive.

    ``anchors`` says which rows are anchors. A component x becomes the whole number
    floor(``scale`` * x), and a score is the inner product of those, so results are exact and the
    same on every machine. An anchor's positives are its ``positives`` best other rows of its label.
    For each of them the ``negatives`` best rows of other labels are returned whose score lies
    between ``least_percent`` and ``most_percent`` of the positive's: ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score``, ``negative_score``. Ties go to the smaller id.

    Rows with a null id or label take no part, nor do vectors that are null, of another length than
    most, or hold nulls, non-finite numbers or ones so large that sums of products pass 53 bits.
    Rows that repeat an id count as vectors of their own. Anchors without positives, or with no other
    label in the range, have no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    label = vectors[label_col] if isinstance(label_col, str) else label_col
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row"), vectors[id_col].cast("long").alias("vec_id"),
        F.when(label.isNotNull(), F.xxhash64(label)).alias("label"),            # one to one for whole numbers
        F.coalesce(anchors, F.lit(False)).alias("anchor"), vectors[vector_col].alias("vector")).where(
            "vec_id is not null and label is not null and vector is not null")
    common = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = max(1, common["width"]) if common else 1
    usable = written(_whole_numbers(rows, width, scale), "whole-vectors")
    size = usable.agg(F.count("*").alias("n"), F.max("length").alias("norm")).first()
    if not size["n"]:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
                                         "negative_score long")
    sample = hashed_sample(usable.select("row", "label", "vector"), "row", SAMPLE, seed=3).orderBy("row").toArrow()
    top = TopLevel(sample, size["n"], width, size["norm"])
    shared = spark.sparkContext.broadcast(top)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"), width)
            cell, angle = shared.value.nearest(x)
            floor = np.full(len(x), -np.inf)
            who = np.flatnonzero(batch.column("anchor").to_numpy(zero_copy_only=False))
            for some in np.array_split(who, -(-len(who) // QUERIES) or 1):
                floor[some] = shared.value.sure_score(x[some], batch.column("label").to_numpy()[some],
                                                      batch.column("row").to_numpy()[some], positives)
            kept = [batch.column(c) for c in ("row", "vec_id", "label", "anchor", "vector")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(cell, pa.int32()), pa.array(angle), pa.array(floor)],
                                             names=["row", "vec_id", "label", "anchor", "vector", "cell", "angle", "sure"])

    placed = written(usable.drop("length").mapInArrow(
        place, "row long, vec_id long, label long, anchor boolean, vector binary, cell int, angle double, sure double"), "placed-vectors")
    cells = placed.groupBy("cell").agg(F.max("angle").alias("reach"), F.count("*").alias("n")).collect()     # a row per centre
    for found in cells:
        top.reach[found["cell"]] = found["reach"]
    blocks = spark.createDataFrame([(c["cell"], -(-c["n"] // top.tile_rows)) for c in cells], "cell int, blocks int")

    asked = placed.where("anchor")
    endless = F.array(F.lit(float("inf")))
    best = written(_search(placed, asked.select("*", F.array("sure").alias("low"), endless.alias("high")), top, blocks, positives, True)
                   .groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives")),
                   "positives")                                 # no more than ``positives`` each
    low = F.transform("positives", lambda p: -_floor_percent(-p["score"], least_percent).cast("double"))
    high = F.transform("positives", lambda p: _floor_percent(p["score"], most_percent).cast("double"))
    windows = asked.drop("anchor").join(best, F.col("row") == F.col("anchor"))
    found = _search(placed, windows.select("row", "vec_id", "label", "vector", low.alias("low"), high.alias("high")), top, blocks,
                    negatives, False)
    named = windows.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"),
                           F.posexplode("positives").alias("window", "positive"))
    return (found.join(named, ["anchor", "window"])
            .select("anchor_id", F.col("positive.vec_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                    F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score")))
