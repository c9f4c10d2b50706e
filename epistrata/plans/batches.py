"""Narrow per-condition datasets of the cohort, for tools that take one condition at a time."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ..functions.names import quote

FOLLOW_UP = ("PATIENT_ID", "INDEX_DATE", "END_DATE")
STRATA = ("SEX", "AGE_CATEGORY", "REGION", "IMD_QUINTILE")
WRITTEN_AT_ONCE = 4


def write_condition_batches(spark: SparkSession, cohort: DataFrame, out_dir: str, batch_size: int = 1,
                            follow_up: Sequence[str] = FOLLOW_UP, strata: Sequence[str] = STRATA,
                            prefix: str = "BD_") -> DataFrame:
    """Write one dataset per batch of condition columns, each with all rows.

    Every dataset holds the follow-up and strata columns and its batch's conditions. A
    missing follow-up column is an error, not a silent omission. Each write reads only
    its own columns from the columnar cohort, and a few run at once, so that no core waits for
    the last task of a batch. Returns one row per batch: batch_no,
    conditions, n_rows (read back from the written dataset) and n_columns.
    """
    missing = [c for c in follow_up if c not in cohort.columns]
    if missing:
        raise ValueError(f"cohort lacks follow-up columns {missing}")
    keep = list(follow_up) + [c for c in strata if c in cohort.columns]
    conditions = [c for c in cohort.columns if c.startswith(prefix)]

    def write(no: int) -> tuple[int, list[str], int, int]:
        batch = conditions[(no - 1) * batch_size:no * batch_size]
        path = f"{out_dir.rstrip('/')}/batch_{no}"
        cohort.select(*[quote(c) for c in keep + batch]).write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        return no, batch, written.count(), len(written.columns)

    with ThreadPoolExecutor(WRITTEN_AT_ONCE) as pool:
        rows = list(pool.map(write, range(1, -(-len(conditions) // batch_size) + 1)))
    return spark.createDataFrame(rows, "batch_no int, conditions array<string>, n_rows long, n_columns int")
