"""One row per patient from an extract that holds exact repeats and re-sent patients.

Of a patient's rows, those with the greatest delivery time are the candidates. When
all candidates are equal in every column the patient keeps that row; otherwise the
patient is left out and all its rows go to the quarantine.

One aggregate per patient, which Spark can pre-aggregate map-side, takes the greatest
``(delivery time, row)``, a candidate, and the greatest and least digest of the candidates,
which are equal exactly when all candidates are. So a row is shuffled once, with two short
digests beside it. Rows are brought to their patient first and sorted there, in parts of bounded size,
because sorting a whole input file in one task would spill. Only the rows of patients with very many
copies are folded before they are shuffled, so a hot key never reaches one task whole, and nothing is
collected per group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import quote
from ..session import brought_together, sized_broadcast
from ..sources.tables import write_with_quarantine

# Keys with more rows than this are folded before they are shuffled.
MANY_ROWS = 10_000


@dataclass
class Deduplicated:
    kept: DataFrame
    conflicting_ids: DataFrame

    def conflicting_rows(self, source: DataFrame, key: str) -> DataFrame:
        return source.join(self.conflicting_ids, on=key, how="left_semi")


def _digest(columns: list[str]) -> Column:
    """128 bits of a row: two hash chains over its values, and over which of them are NULL."""
    cols = [F.col(quote(c)) for c in columns]
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in cols])
    return F.struct(*(F.xxhash64(F.lit(seed), nulls, *cols) for seed in (1, 2)))


def aggregated_by(df: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame], many: int = MANY_ROWS,
                  n_rows: int | None = None) -> DataFrame:
    """``aggregate``, which groups wide rows by ``key``, over ``df`` with its rows shuffled before they are sorted."""
    k = F.col(quote(key))
    often = df.groupBy(k.alias("__often")).count().where(F.col("count") > many).select("__often")
    together = F.col(quote(key)).eqNullSafe(F.col("__often"))
    if often.isEmpty():
        return aggregate(brought_together(df, key, n_rows))
    often = sized_broadcast(often)
    return aggregate(brought_together(df.join(often, together, "left_anti"), key, n_rows)).unionByName(
        aggregate(df.join(often, together, "left_semi")))


def latest_rows(df: DataFrame, key: str, order: str, n_rows: int | None = None) -> DataFrame:
    """``key``, one of its latest rows, and the greatest and least digest of those.

    ``row`` holds the values as fields ``c0``, ``c1`` and so on; ``high`` and ``low`` hold a digest
    ``d`` after the delivery time, so that greatest and least can be taken over several results, too.
    """
    cols = df.columns
    rank = F.unix_micros(F.col(quote(order))) if dict(df.dtypes)[order].startswith("timestamp") \
        else F.col(quote(order))
    fields = [F.col(quote(c)).alias(f"c{i}") for i, c in enumerate(cols)]
    return aggregated_by(df, key, lambda rows: rows.groupBy(F.col(quote(key)).alias("key")).agg(
        F.max(F.struct(rank.alias("r"), *fields)).alias("row"),
        F.max(F.struct(rank.alias("r"), _digest(cols).alias("d"))).alias("high"),
        F.min(F.struct((-rank).alias("r"), _digest(cols).alias("d"))).alias("low")), n_rows=n_rows)


def deduplicate(df: DataFrame, key: str = "PATIENT_ID", order: str = "RECEIVED_AT",
                shared_dir: str | None = None) -> Deduplicated:
    """Reduce ``df`` to one row per ``key`` (see the module docstring).

    With ``shared_dir`` the aggregate is written there once, so that the kept rows and the
    quarantine share it and a lost executor does not repeat it.
    """
    found = latest_rows(df, key, order).select("key", "row", F.col("high.d").eqNullSafe(F.col("low.d")).alias("same"))
    if shared_dir:
        found.write.parquet(shared_dir)
        found = df.sparkSession.read.parquet(shared_dir)
    return Deduplicated(found.where("same").select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(df.columns)]),
                        found.where("not same").select(F.col("key").alias(key)))


def write_deduplicated(df: DataFrame, out_dir: str, key: str = "PATIENT_ID", order: str = "RECEIVED_AT") -> DataFrame:
    """Write one row per ``key`` to ``out_dir/kept`` and all rows of conflicting keys to ``out_dir/quarantine``."""
    parts = deduplicate(df, key, order, f"{out_dir.rstrip('/')}/latest")
    return write_with_quarantine(parts.kept, parts.conflicting_rows(df, key), out_dir)
