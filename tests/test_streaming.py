"""The streaming rates equal the batch rates, also after a stop and restart between files."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from epistrata.operators import rates as R
from epistrata.session import checkpoint_root
from epistrata.streaming.rates import current_rates, start_incremental_rates
from epistrata.study import Study

STUDY = Study(breakdowns=(("SEX",), ("AGE_CATEGORY", "SEX")))


def _cohort(spark, start, n):
    """Generated patients: follow-up from 1999 on, two conditions, odd rows with NULLs."""
    ids = spark.range(start, start + n)
    base = F.to_date(F.lit("1999-01-01"))
    return ids.select(
        F.col("id").cast("string").alias("PATIENT_ID"),
        F.when(F.col("id") % 17 == 0, None).otherwise(F.date_add(base, (F.col("id") * 37 % 1500).cast("int")))
        .alias("INDEX_DATE"),
        F.date_add(base, (F.col("id") * 37 % 1500 + 200 + F.col("id") * 53 % 2000).cast("int")).alias("END_DATE"),
        F.when(F.col("id") % 11 == 0, None).when(F.col("id") % 2 == 0, "F").otherwise("M").alias("SEX"),
        F.element_at(F.array(*[F.lit(x) for x in ("0-16", "17-30", "31-40", "81+")]),
                     (F.col("id") % 4 + 1).cast("int")).alias("AGE_CATEGORY"),
        F.when(F.col("id") % 3 == 0, F.date_add(base, (F.col("id") * 91 % 2500).cast("int"))).alias("BD_A"),
        F.when(F.col("id") % 5 == 0, F.date_add(base, (F.col("id") * 13 % 2600).cast("int"))).alias("BD_B"))


def _rows(df):
    return sorted(tuple(r) for r in df.select(*R.CRUDE_COLUMNS).collect())


def test_stream_equals_batch_across_restart(spark):
    root = f"{checkpoint_root(spark)}/stream-test-{uuid.uuid4().hex[:8]}"
    src, out, chk = f"{root}/source", f"{root}/rates", f"{root}/checkpoint"
    parts = [_cohort(spark, k * 500, 500) for k in range(4)]
    for k in range(2):
        parts[k].coalesce(1).write.parquet(f"{src}/part={k}")
    schema = parts[0].schema
    conds = ["BD_A", "BD_B"]
    first = start_incremental_rates(spark, f"{src}/*", schema, out, chk, STUDY, conds, max_files_per_trigger=1)
    first.awaitTermination()
    assert _rows(current_rates(spark, out)) == _rows(R.crude_rates(parts[0].unionByName(parts[1]), STUDY, conds))
    for k in range(2, 4):
        parts[k].coalesce(1).write.parquet(f"{src}/part={k}")
    again = start_incremental_rates(spark, f"{src}/*", schema, out, chk, STUDY, conds, max_files_per_trigger=1)
    again.awaitTermination()
    whole = parts[0]
    for p in parts[1:]:
        whole = whole.unionByName(p)
    assert _rows(current_rates(spark, out)) == _rows(R.crude_rates(whole, STUDY, conds))
    assert dt.date(2001, 1, 1) in {r["Date"] for r in current_rates(spark, out).collect()}
