"""Studies beside the standard one: several at once, configured ones, one extract alone, and revisions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import DAY_FIRST
from ..operators import columns as C
from ..operators import rates as R
from ..session import new_scratch_path
from ..sources import tables as t
from ..study import DEFAULT_STUDY, Study
from .cohort import CohortInputs, CohortOptions, build_cohort, write_cohort

# Name of each study: its conditions and its dates and breakdowns.
STUDIES: dict[str, tuple[tuple[str, ...], Study]] = {
    "airways": (("BD_ASTHMA", "BD_COPD"), Study(
        incidence_start=dt.date(2001, 1, 1), incidence_end=dt.date(2003, 12, 31), prevalence_start=dt.date(2001, 1, 1),
        prevalence_end=dt.date(2003, 12, 31), breakdowns=(("SEX",), ("REGION",)))),
    "heart": (("BD_ATRIAL_FIBRILLATION", "BD_HEART_FAILURE", "BD_HYPERTENSION"), Study(
        incidence_start=dt.date(2002, 1, 1), incidence_end=dt.date(2003, 12, 31), prevalence_start=dt.date(2002, 1, 1),
        prevalence_end=dt.date(2003, 12, 31), step_years=0, step_months=3, breakdowns=(("AGE_CATEGORY", "SEX"),))),
    "lung": (("BD_COPD",), Study(
        incidence_start=dt.date(1998, 1, 1), incidence_end=dt.date(2005, 12, 31), prevalence_start=dt.date(1998, 1, 1),
        prevalence_end=dt.date(2005, 12, 31), breakdowns=())),
}

# A composite condition and its members, by their names in the condition map.
MAPPED_COMPOSITES = {"BD_Cardiovascular": ("BD_Atrial fibrillation", "BD_Heart failure", "BD_Hypertension")}


def run_studies(cohort: DataFrame, out_dir: str, studies: Mapping[str, tuple[Sequence[str], Study]] = STUDIES) -> DataFrame:
    """Crude rates of each study, written to ``out_dir/<name>`` and stacked under its name."""
    spark, found = cohort.sparkSession, []
    for name, (conditions, study) in studies.items():
        R.crude_rates(cohort, study, conditions).select(*R.CRUDE_COLUMNS).write.parquet(f"{out_dir}/{name}")
        found.append(spark.read.parquet(f"{out_dir}/{name}").select(F.lit(name).alias("study"), "*"))
    out = found[0]
    for df in found[1:]:
        out = out.unionByName(df)
    return out


def rate_revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Both figures of every crude rate, whether its cases changed and whether it left the old limits."""
    keys = ["Measure", "Condition", "Group", "Subgroup", "Date"]
    figures = ["Numerator", "Denominator", "Rate"]
    before = old.select(*keys, *(F.col(c).alias(f"Old_{c}") for c in figures), "Lower_CI", "Upper_CI")
    both = before.join(new.select(*keys, *(F.col(c).alias(f"New_{c}") for c in figures)), keys, "full")
    beyond = (F.coalesce(F.col("New_Rate") < F.col("Lower_CI"), F.lit(False))
              | F.coalesce(F.col("New_Rate") > F.col("Upper_CI"), F.lit(False)))
    return both.select(*keys, *(f"{side}_{c}" for c in figures for side in ("Old", "New")),
                       (~F.col("Old_Numerator").eqNullSafe(F.col("New_Numerator"))).alias("cases_changed"),
                       F.when(F.col("Old_Rate").isNotNull() & F.col("New_Rate").isNotNull(), beyond).alias("moved"))


def mapped_conditions(condition_map: DataFrame, headers: DataFrame) -> tuple[tuple[str, tuple[str, ...]], ...]:
    """Name and condition keys of each row of a condition map, in name order; the map is a short list."""
    rows = C.select_mapped_conditions(condition_map, headers).select("name", "keys").distinct().collect()
    return tuple(sorted((r["name"], tuple(r["keys"])) for r in rows))


def composed(cohort: DataFrame, composites: Mapping[str, Sequence[str]]) -> DataFrame:
    """Composite conditions in place of their members; those without a column are ignored."""
    present = {name: [m for m in members if m in cohort.columns] for name, members in composites.items()}
    alone = {members[0]: name for name, members in present.items() if len(members) == 1}
    return C.earliest_date(cohort, present).withColumnsRenamed(alone)


def configured_rates(spark: SparkSession, tables_dir: str, out_dir: str, region_rules: Sequence,
                     composites: Mapping[str, Sequence[str]] = MAPPED_COMPOSITES, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Crude rates of a study whose condition map, composites and level rules steer the cleaning.

    Writes ``cohort``, what ``write_cohort`` writes beside it, ``inc_crude`` and ``prev_crude`` to ``out_dir``.
    """
    inputs = CohortInputs.from_tables(spark, tables_dir)
    headers = C.header_frame(spark, {"A": inputs.extract_a, "B": inputs.extract_b})
    wanted = mapped_conditions(t.read_table(spark, tables_dir, t.CONDITION_MAP), headers)
    parts = build_cohort(spark, inputs, CohortOptions(mapped_conditions=wanted))
    cohort = C.combine_levels(composed(parts.cohort, composites), "REGION", region_rules)
    write_cohort(replace(parts, cohort=cohort), out_dir)
    return written_rates(spark.read.parquet(f"{out_dir}/cohort"), out_dir, study).withColumn(
        "Condition", F.regexp_replace("Condition", "^BD_", ""))


def written_rates(cohort: DataFrame, out_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Crude rates of a cohort, written whole and per measure."""
    R.crude_rates(cohort, study).write.parquet(f"{out_dir}/crude")
    crude = cohort.sparkSession.read.parquet(f"{out_dir}/crude")
    for measure, name in ((R.INCIDENCE, "inc_crude"), (R.PREVALENCE, "prev_crude")):
        R.measure_table(crude, measure).write.parquet(f"{out_dir}/{name}")
    return crude.select(*R.CRUDE_COLUMNS)


def single_extract_rates(extract: DataFrame, out_dir: str | None = None, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Crude rates from one extract as its source delivers it: ``BD_MEDI:NAME:4`` headers, day-month-year dates."""
    spark = extract.sparkSession
    out_dir = out_dir or new_scratch_path(spark, "single-extract")
    options = CohortOptions(date_format=DAY_FIRST, header_spelling=((":", "__"), ("B.", "B__")))
    write_cohort(build_cohort(spark, CohortInputs(None, extract), options), out_dir)
    return written_rates(spark.read.parquet(f"{out_dir}/cohort"), out_dir, study)
