"""Linking sources and lookups: migrated practices, stacking, hospital records, deprivation.

Lookups with a size bound (the migration map, practice-level deprivation) are broadcast
behind a row-count check; patient-level lookups grow with the cohort and are joined by
shuffle on the patient key, which the cohort is already partitioned by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import quote
from ..session import sized_broadcast
from .dedup import aggregated_by


def migration_map(migrations: DataFrame, a_col: str = "pracid_a", b_col: str = "pracid_b",
                  order_col: str = "line_no") -> DataFrame:
    """Practice id map A -> B; for each A id the line read last wins. Ids get a ``p``."""
    return (migrations
            .groupBy(F.col(a_col))
            .agg(F.max_by(F.col(b_col), F.col(order_col)).alias("_b"))
            .select(F.concat(F.lit("p"), F.col(a_col).cast("string")).alias("practice_a"),
                    F.concat(F.lit("p"), F.col("_b").cast("string")).alias("practice_b")))


def practice_set(extract: DataFrame, col: str = "PRACTICE_ID") -> DataFrame:
    """Distinct non-NULL practice ids of an extract (pre-aggregated map-side)."""
    return extract.select(F.col(col).alias("practice")).where(F.col("practice").isNotNull()).distinct()


def link_stats(extract_a: DataFrame, extract_b: DataFrame, migrations: DataFrame) -> DataFrame:
    """Six counts of how the migration map's practices appear in the two extracts."""
    m = migration_map(migrations)
    a_set = practice_set(extract_a).withColumn("in_a", F.lit(True))
    b_set = practice_set(extract_b).withColumn("in_b", F.lit(True))
    entries = (m.join(a_set, m.practice_a == a_set.practice, "left")
               .select("practice_a", "practice_b", F.coalesce("in_a", F.lit(False)).alias("in_a"))
               .join(b_set, F.col("practice_b") == b_set.practice, "left")
               .select("practice_a", "practice_b", "in_a", F.coalesce("in_b", F.lit(False)).alias("in_b")))
    return entries.agg(
        F.count_if("in_a").alias("n_pracMap_inA"),
        F.count_distinct(F.when(F.col("in_b"), F.col("practice_b"))).alias("n_pracMap_inB"),
        F.count_if(F.col("in_a") & F.col("in_b")).alias("n_inA_inB"),
        F.count_if(F.col("in_a") & ~F.col("in_b")).alias("n_inA_notB"),
        F.count_if(~F.col("in_a") & F.col("in_b")).alias("n_notA_inB"),
        F.count_if(~F.col("in_a") & ~F.col("in_b")).alias("n_notA_notB"))


def migrated_practices(extract_b: DataFrame, migrations: DataFrame, col: str = "PRACTICE_ID") -> DataFrame:
    """Source-A practice ids whose mapped source-B practice is present in ``extract_b``."""
    m = migration_map(migrations)
    b_set = practice_set(extract_b, col)
    return m.join(b_set, m.practice_b == b_set.practice, "left_semi").select("practice_a")


def drop_migrated(extract_a: DataFrame, extract_b: DataFrame, migrations: DataFrame,
                  col: str = "PRACTICE_ID") -> DataFrame:
    """Every row of ``extract_a`` except those of practices that migrated to B and are there.

    A practice only counts as migrated when it is in A, which every A row's practice
    is; rows with a NULL practice never match and are kept.
    """
    gone = sized_broadcast(migrated_practices(extract_b, migrations))
    return extract_a.join(gone, extract_a[col] == gone.practice_a, "left_anti")


def union_sources(extract_b: DataFrame, extract_a: DataFrame) -> DataFrame:
    """All of B, then A, aligned by name; missing columns are NULL; no deduplication."""
    return extract_b.unionByName(extract_a, allowMissingColumns=True)


def assert_unique(df: DataFrame, key: str, what: str) -> None:
    """Raise when ``key`` repeats in ``df`` (one aggregate, pre-aggregated map-side)."""
    dup = df.groupBy(F.col(quote(key))).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"{what}: key {key} is not unique (for example {dup[0][0]!r})")


def link_one_to_one(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                    suffix: str = "_right", validate: bool = True) -> DataFrame:
    """Left-join ``right`` on differently named keys; both keys must be unique.

    The right key is compared as text, then dropped; right columns whose names clash
    with the left get ``suffix``.
    """
    if validate:
        assert_unique(left, left_key, "left side")
        assert_unique(right, right_key, "right side")
    rkey = "__link_key"
    taken = set(left.columns)
    right_cols = [c for c in right.columns if c != right_key]
    r = right.select(F.col(quote(right_key)).cast("string").alias(rkey),
                     *[F.col(quote(c)).alias(c + suffix if c in taken else c) for c in right_cols])
    joined = left.join(r, left[left_key] == r[rkey], "left")
    return joined.drop(rkey)


def latest_per_key(lookups: Sequence[DataFrame], key: str, value: str, order: str = "line_no") -> DataFrame:
    """Value of the last line per key across lookups read in order (later files win)."""
    parts = [lk.select(F.col(key).alias("k"), F.col(value).alias("v"),
                       F.struct(F.lit(i).alias("file"), F.col(order).alias("line")).alias("o"))
             for i, lk in enumerate(lookups)]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return aggregated_by(stacked, "k", lambda lines: lines.groupBy("k").agg(F.max_by("v", "o").alias("v")))


def link_deprivation(cohort: DataFrame, patient_lookups: Sequence[DataFrame] = (),
                     practice_lookups: Sequence[DataFrame] = (), patient_col: str = "PATIENT_ID",
                     practice_col: str = "PRACTICE_ID") -> DataFrame:
    """Add ``IMD_patid`` and ``IMD_pracid`` from patient- and practice-level lookups.

    Patient lookups are keyed by ``patid``, practice lookups by ``pracid``. The last line per key wins. Practice keys get a ``p`` and practice values lose
    every character that is not a letter, digit or underscore. No match gives NULL.
    """
    out = cohort
    if patient_lookups:
        # Keyed by the id as text, the cohort's join key, so both patient-level joins share one partitioning.
        as_text = [lk.withColumn("patid", F.col("patid").cast("string")) for lk in patient_lookups]
        pat = latest_per_key(as_text, "patid", "imd_decile")
        pat = pat.select(F.col("k").alias("__pat_key"), F.col("v").alias("IMD_patid"))
        out = out.join(pat, out[patient_col] == pat["__pat_key"], "left").drop("__pat_key")
    if practice_lookups:
        prac = latest_per_key(practice_lookups, "pracid", "imd_decile")
        prac = prac.select(F.concat(F.lit("p"), F.col("k").cast("string")).alias("__prac_key"),
                           F.regexp_replace(F.col("v"), r"[^\p{L}\p{Nd}_]", "").alias("IMD_pracid"))
        prac = sized_broadcast(prac)
        out = out.join(prac, out[practice_col] == prac["__prac_key"], "left").drop("__prac_key")
    return out
