"""Data-quality reports of raw extracts: problem counts, late deliveries, condition columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import is_blank, is_invalid_date, parse_date
from ..functions.names import condition_key, is_condition_column, quote


def quality_counts(df: DataFrame, key: str = "PATIENT_ID", index: str = "INDEX_DATE", end: str = "END_DATE",
                   practice: str = "PRACTICE_ID") -> DataFrame:
    """One row per check with its count, for one raw extract.

    Row checks run in one pass. Repeats are counted by grouping on every column
    (pre-aggregated map-side, so copies fold before the shuffle) and then per patient
    over the distinct rows only.
    """
    conditions = [c for c in df.columns if is_condition_column(c.strip())]
    i_ok, e_ok = parse_date(F.col(quote(index))), parse_date(F.col(quote(end)))
    event_invalid = None
    for c in conditions:
        term = is_invalid_date(F.col(quote(c))).cast("long")
        event_invalid = term if event_invalid is None else event_invalid + term
    simple = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_blank(F.col(quote(index)))).alias("index_missing"),
        F.count_if(is_invalid_date(F.col(quote(index)))).alias("index_invalid"),
        F.count_if(is_invalid_date(F.col(quote(end)))).alias("end_invalid"),
        F.count_if(i_ok.isNotNull() & e_ok.isNotNull() & (e_ok < i_ok)).alias("end_before_index"),
        F.count_if(is_blank(F.col(quote(practice)))).alias("practice_missing"),
        F.coalesce(F.sum(event_invalid), F.lit(0)).alias("event_invalid") if event_invalid is not None
        else F.lit(0).alias("event_invalid"))
    distinct_rows = df.groupBy(*[quote(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))
    per_patient = distinct_rows.groupBy(quote(key)).agg(F.count(F.lit(1)).alias("variants"),
                                                         F.sum(F.col("copies") - 1).alias("repeats"))
    repeats = per_patient.agg(F.coalesce(F.sum("repeats"), F.lit(0)).alias("exact_repeat"),
                              F.count_if(F.col("variants") > 1).alias("patient_resent"))
    both = simple.crossJoin(repeats)
    order = ["rows", "exact_repeat", "patient_resent", "index_missing", "index_invalid", "end_invalid",
             "end_before_index", "practice_missing", "event_invalid"]
    return both.select(F.inline(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("n_rows"))
                                          for c in order])))


def cohort_quality_report(extracts: Mapping[str, DataFrame]) -> DataFrame:
    parts = [quality_counts(df).select(F.lit(label).alias("extract"), "check", "n_rows")
             for label, df in extracts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrivals(extracts: Mapping[str, DataFrame], lock: str, practice: str = "PRACTICE_ID",
                  delivered: str = "RECEIVED_AT") -> DataFrame:
    """Per practice with late rows: late and all rows, first and last late delivery."""
    stacked = None
    for df in extracts.values():
        part = df.select(F.col(quote(practice)).alias("PRACTICE_ID"), F.col(quote(delivered)).alias("ts"))
        stacked = part if stacked is None else stacked.unionByName(part)
    late = F.col("ts") > F.lit(lock).cast("timestamp")
    agg = stacked.groupBy("PRACTICE_ID").agg(
        F.count_if(late).alias("n_late"), F.count(F.lit(1)).alias("n_rows"),
        F.min(F.when(late, F.col("ts"))).alias("first_late"), F.max(F.when(late, F.col("ts"))).alias("last_late"))
    return agg.where(F.col("n_late") > 0)


def condition_catalogue(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Every condition column with its key and counts of valid, invalid and missing dates."""
    parts = []
    for label, df in extracts.items():
        conds = [c for c in df.columns if is_condition_column(c.strip())]
        if not conds:
            continue
        aggs = []
        for k, c in enumerate(conds):
            col = F.col(quote(c))
            d = parse_date(col)
            aggs += [F.count_if(d.isNotNull()).alias(f"v{k}"), F.count_if(is_invalid_date(col)).alias(f"i{k}"),
                     F.count_if(is_blank(col)).alias(f"m{k}"), F.min(d).alias(f"f{k}"), F.max(d).alias(f"l{k}")]
        wide = df.agg(*aggs)
        entries = [F.struct(F.lit(label).alias("extract"), F.lit(c).alias("column"),
                            F.lit(condition_key(c)).alias("key"), F.col(f"v{k}").alias("n_valid"),
                            F.col(f"i{k}").alias("n_invalid"), F.col(f"m{k}").alias("n_missing"),
                            F.col(f"f{k}").alias("first_date"), F.col(f"l{k}").alias("last_date"))
                   for k, c in enumerate(conds)]
        parts.append(wide.select(F.inline(F.array(*entries))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
