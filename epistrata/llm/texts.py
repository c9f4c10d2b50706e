"""Helpers that the text operators share: word splitting, stable folds and Arrow batch sizes."""

from __future__ import annotations

import os
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A-Z to a-z, every other byte as it is. UTF-8 keeps bytes under 128 for ASCII alone.
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

# Rows of a batch that goes to Python; long texts make larger batches a memory risk.
BATCH_ROWS = 256


def fold(key: Column | str, n: int) -> Column:
    """The fold 0..n-1 of a row: the CRC-32 of its key as text, modulo ``n`` (a null key: 0)."""
    col = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(col.cast("string").cast("binary")) % n, F.lit(0))


def blank(text: str | None) -> str:
    return text if isinstance(text, str) else ""


def whitespace_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z only) words between the six ASCII white-space characters."""
    return blank(text).encode("utf-8", "replace").translate(ASCII_LOWER).split()


def small_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> None:
    """Let Python workers get at most ``rows`` rows at a time; a lower setting stays."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))


def tasks_for(files: DataFrame, most: int = 10_000) -> int:
    """A task for each row of a list of files; as the number is set, small rows are not put together."""
    return max(1, min(most, files.count()))


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def hashed_sample(df: DataFrame, key: str, at_most: int, seed: int) -> DataFrame:
    """About ``at_most`` rows, chosen by a hash of ``key``: the same ones in every run.

    All rows when the table has no more. The count reads only what ``df`` filters on.
    """
    n = df.count()
    if n <= at_most:
        return df
    share = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return df.where(share < at_most / n)


def even_sample(df: DataFrame, key: str, group: str, at_most: int, seed: int) -> DataFrame:
    """About ``at_most`` rows by a hash of ``key``, as evenly from the groups as their sizes allow.

    A group with no more than its share is taken whole, and what it leaves goes to the larger
    ones. All rows when the table has no more. There must be few groups, none of them null.
    """
    sizes = sorted((r["count"], r[group]) for r in df.groupBy(group).count().collect())
    if sum(n for n, _ in sizes) <= at_most:
        return df
    shares, left = [], at_most
    for i, (n, name) in enumerate(sizes):
        taken = min(n, left / (len(sizes) - i))
        shares.append((name, taken / n))
        left -= taken
    wanted = df.sparkSession.createDataFrame(shares, f"`{group}` string, __share double")
    place = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return df.join(F.broadcast(wanted), group).where(place < F.col("__share")).select(*df.columns)


_kept: dict = {}


def kept_by_worker(key: str, build: Callable):
    """What a Python worker keeps from task to task: one thing, replaced when another is asked for.

    Tasks of one stage so share their tables, and stages that follow each other in the same
    workers do not add up in memory.
    """
    if key not in _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()
        _kept[key] = build()
    return _kept[key]
