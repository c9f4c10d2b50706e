"""The cleaning job: two raw extracts and their lookups to one typed cohort table.

Steps, in order: deduplicate each extract, tidy headers, drop source-A practices that
migrated to source B, stack B then A, treat empty text as missing, merge the condition
columns of both sources, type dates (quarantining rows whose follow-up dates are
present but invalid), link hospital records one-to-one, link deprivation, and band
deprivation and age.

The latest row of each patient is stored once, in buckets of the patient id. Everything after
that reads this table: the patient-level lookups are brought to its buckets, so the rows of the
cohort are shuffled a single time, by deduplication. The migration map and the practice lookup are
broadcast behind a size check. A lost executor repeats no more than its part of the last step.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import ISO, is_invalid_date
from ..functions.names import quote
from ..operators.columns import (coalesce_sources, decile_to_quintile, map_conditions, normalise_columns,
                                 parse_int, standard_headers, threshold_band, type_dates)
from ..operators.dedup import latest_rows
from ..operators.linkage import (assert_unique, link_deprivation, link_one_to_one, link_stats, migrated_practices,
                                 union_sources)
from ..session import parts_for, sized_broadcast, stored_by_key
from ..sources import tables as t
from ..sources.tables import blank_to_null

# Column order of the cohort table; condition columns take the place of the first one.
LEADING_COLUMNS = ("PATIENT_ID", "PRACTICE_ID", "PRACTICE_PATIENT_ID", "INDEX_DATE", "END_DATE",
                   "SEX", "AGE", "AGE_CATEGORY", "REGION", "ETHNICITY", "IMD_DECILE")
SOURCE_COL = "SOURCE"
AGREES = "__latest_rows_agree"


@dataclass(frozen=True)
class CohortOptions:
    key: str = "PATIENT_ID"
    delivered_col: str = "RECEIVED_AT"
    practice_col: str = "PRACTICE_ID"
    index_col: str = "INDEX_DATE"
    end_col: str = "END_DATE"
    age_col: str = "AGE"
    decile_col: str = "IMD_DECILE"
    age_threshold: int = 18
    hospital_key: str = "patid"
    # Keep only rows delivered before this instant, e.g. a data lock; text with its UTC offset.
    delivered_before: str | None = None
    # (condition key, output name) pairs chosen by a condition map.
    output_names: tuple = ()
    # (name, condition keys) pairs: the cohort has these conditions in place of all.
    mapped_conditions: tuple = ()
    # A key of DATE_FORMATS, and (own spelling, standard spelling) pairs of the extracts' headers.
    date_format: str = ISO
    header_spelling: tuple = ()


@dataclass
class CohortInputs:
    """The extracts, of which one may be absent, and the lookups that there are."""

    extract_a: DataFrame | None
    extract_b: DataFrame | None
    migrations: DataFrame | None = None
    hospital: DataFrame | None = None
    patient_deprivation: tuple = ()
    practice_deprivation: tuple = ()

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "CohortInputs":
        def r(name: str) -> DataFrame:
            return t.read_table(spark, tables_dir, name)

        return cls(extract_a=r(t.EXTRACT_A), extract_b=r(t.EXTRACT_B), migrations=r(t.PRACTICE_MIGRATIONS),
                   hospital=r(t.HOSPITAL_RECORDS), patient_deprivation=(r(t.PATIENT_DEPRIVATION),),
                   practice_deprivation=(r(t.PRACTICE_DEPRIVATION),))


@dataclass
class CohortParts:
    cohort: DataFrame
    quarantine: DataFrame
    link_stats: DataFrame | None


def record_json(df: DataFrame, key: str, delivered: str, source: str, reason) -> DataFrame:
    """Rows held back, each as JSON, in the layout of the quarantine."""
    return df.select(F.lit(source).alias("SOURCE"),
                     reason.alias("reason") if not isinstance(reason, str) else F.lit(reason).alias("reason"),
                     F.col(quote(key)).alias("PATIENT_ID"), F.col(quote(delivered)).alias("RECEIVED_AT"),
                     F.to_json(F.struct(*[F.col(quote(c)) for c in df.columns])).alias("record"))


def latest_of_extracts(extracts: dict[str, DataFrame], opts: CohortOptions) -> DataFrame:
    """The latest row of each patient of all extracts, stored by patient; ``AGREES`` tells whether it is the only one."""
    found = []
    spark = next(iter(extracts.values())).sparkSession
    n_rows = sum(extract.count() for extract in extracts.values())
    for source, extract in extracts.items():
        latest = latest_rows(extract, opts.key, opts.delivered_col, n_rows)
        rows = latest.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(extract.columns)],
                             F.col("high.d").eqNullSafe(F.col("low.d")).alias(AGREES))
        found.append(normalise_columns(rows).withColumn(SOURCE_COL, F.lit(source)))
    return stored_by_key(reduce(union_sources, found), opts.key, "latest-rows", parts_for(spark, n_rows))


def stacked_extracts(inputs: CohortInputs, opts: CohortOptions = CohortOptions()):
    """Deduplicated, normalised and stacked extract rows, plus their quarantine parts."""
    extracts = {}
    for source, extract in (("B", inputs.extract_b), ("A", inputs.extract_a)):
        if extract is not None:
            extract = standard_headers(extract, dict(opts.header_spelling))
            if opts.delivered_before:
                extract = extract.where(F.col(opts.delivered_col) < F.lit(opts.delivered_before).cast("timestamp"))
            extracts[source] = extract
    if not extracts:
        raise ValueError("a cohort needs at least one extract")
    latest = latest_of_extracts(extracts, opts)
    differing = sized_broadcast(latest.where(f"not {AGREES}").select(F.col(quote(opts.key)).alias("__key"), F.col(SOURCE_COL).alias("__source")))
    conflicts = [record_json(extract.join(differing, (extract[opts.key] == F.col("__key")) & (F.col("__source") == source), "left_semi"),
                             opts.key, opts.delivered_col, source, "conflicting latest rows")
                 for source, extract in extracts.items()]
    stacked = latest.where(AGREES).drop(AGREES)
    if inputs.migrations is not None and len(extracts) == 2:
        gone = sized_broadcast(migrated_practices(stacked.where(f"{SOURCE_COL} = 'B'"), inputs.migrations, opts.practice_col))
        stacked = stacked.join(gone, (stacked[opts.practice_col] == gone["practice_a"]) & (stacked[SOURCE_COL] == "A"), "left_anti")
    stacked = blank_to_null(stacked, but=(opts.key,))           # an expression would lose the buckets
    if opts.mapped_conditions:
        stacked = map_conditions(stacked, opts.mapped_conditions)
    else:
        stacked = coalesce_sources(stacked, dict(opts.output_names) or None)
    return stacked, reduce(DataFrame.unionByName, conflicts)


def build_cohort(spark: SparkSession, inputs: CohortInputs, opts: CohortOptions = CohortOptions(),
                 validate: bool = True) -> CohortParts:
    """Run the cleaning steps over the latest rows, which are stored once."""
    stacked, quarantine = stacked_extracts(inputs, opts)
    bad_index = is_invalid_date(F.col(opts.index_col), opts.date_format)
    bad_end = is_invalid_date(F.col(opts.end_col), opts.date_format)
    invalid = stacked.where(bad_index | bad_end)
    reason = (F.when(bad_index & bad_end, F.lit("invalid INDEX_DATE and END_DATE"))
              .when(bad_index, F.lit("invalid INDEX_DATE")).otherwise(F.lit("invalid END_DATE")))
    quarantine = quarantine.unionByName(
        invalid.select(F.col(SOURCE_COL), reason.alias("reason"), F.col(quote(opts.key)).alias("PATIENT_ID"),
                       F.col(quote(opts.delivered_col)).alias("RECEIVED_AT"),
                       F.to_json(F.struct(*[F.col(quote(c)) for c in invalid.columns if c != SOURCE_COL]))
                       .alias("record")))
    valid = stacked.where(~(bad_index | bad_end))
    conditions = [c for c in valid.columns if c.startswith("BD_")]
    typed = type_dates(valid, [opts.index_col, opts.end_col] + conditions, opts.date_format)
    if opts.age_col in typed.columns:
        typed = typed.withColumn(opts.age_col, parse_int(F.col(opts.age_col)))

    cohort = typed
    if inputs.hospital is not None:
        if validate:
            assert_unique(typed, opts.key, "cohort")
            assert_unique(inputs.hospital, opts.hospital_key, "hospital records")
        cohort = link_one_to_one(cohort, inputs.hospital, opts.key, opts.hospital_key, validate=False)
    cohort = link_deprivation(cohort, inputs.patient_deprivation, inputs.practice_deprivation,
                              opts.key, opts.practice_col)
    cohort = decile_to_quintile(cohort, opts.decile_col, "IMD_QUINTILE")
    cohort = threshold_band(cohort, opts.age_col, "AGE_BINARY", opts.age_threshold)
    cohort = blank_to_null(cohort, but=[c for c in typed.columns if c != opts.key])
    lead = [c for c in LEADING_COLUMNS if c in cohort.columns]
    rest = [c for c in cohort.columns if c not in lead and not c.startswith("BD_") and c != SOURCE_COL]
    conds = [c for c in cohort.columns if c.startswith("BD_")]
    cohort = cohort.select(*[quote(c) for c in lead + conds + rest], SOURCE_COL)
    stats = None
    if inputs.migrations is not None and inputs.extract_a is not None and inputs.extract_b is not None:
        stats = link_stats(inputs.extract_a, inputs.extract_b, inputs.migrations)
    return CohortParts(cohort, quarantine, stats)


def cohort_columns(cohort: DataFrame) -> list[str]:
    """The cohort's own columns, without the source lineage column."""
    return [c for c in cohort.columns if c != SOURCE_COL]


def write_cohort(parts: CohortParts, out_dir: str) -> dict[str, str]:
    """Write the cohort, the quarantine and the practice link counts under ``out_dir``."""
    out_dir = out_dir.rstrip("/")
    tables = {"cohort": parts.cohort, "quarantine": parts.quarantine}
    if parts.link_stats is not None:
        tables["link_stats"] = parts.link_stats.coalesce(1)
    paths = {name: f"{out_dir}/{name}" for name in tables}
    with ThreadPoolExecutor(len(tables)) as pool:               # the small tables in the shadow of the large one
        list(pool.map(lambda name: tables[name].write.mode("overwrite").parquet(paths[name], compression="zstd"), tables))
    return paths
