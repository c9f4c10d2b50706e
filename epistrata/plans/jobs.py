"""Named jobs over one folder of input tables: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the input tables (extracts, lookups, standard population, condition
map) from ``tables_dir`` and returns its result lazily; jobs that the study's stages
already compute reuse the stage tables of the same application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.stats import poisson_limit_columns
from ..operators import charts, compare, describe, disclosure, protection, quality, ratios, standardise
from ..operators import columns as C
from ..operators import linkage as L
from ..operators import rates as R
from ..operators.dedup import write_deduplicated
from ..session import new_scratch_path
from ..sources import extracts as X
from ..sources import tables as t
from ..streaming.cohort import current_cohort, start_cohort_stream
from ..streaming.publish import current_publication, publish_stages
from ..streaming.rates import current_rates, start_incremental_rates
from ..study import DEFAULT_STUDY, MONTHLY_STUDY, OVERALL
from . import studies
from .batches import write_condition_batches
from .cohort import SOURCE_COL, CohortInputs, CohortOptions, cohort_columns, stacked_extracts
from .stages import TABLE1_ARM, TABLE1_CATEGORICAL, TABLE1_NUMERIC, study_run, write_table

# The data lock of the standard study: rows delivered later are late arrivals.
DATA_LOCK = "2008-06-01 00:00:00+00:00"
# Region recodes of the standard study, applied in order so that they chain.
REGION_RULES = (
    ("South", ("London", "South East", "South West")),
    ("North", ("North East", "North West", "Yorkshire and The Humber")),
    ("Midlands", ("West Midlands", "East Midlands")),
    ("England", ("South", "North", "Midlands", "East of England")),
)
# Composite conditions of the standard study; single-member lists are ignored.
COMPOSITES = {
    "BD_CARDIOVASCULAR": ("BD_ATRIAL_FIBRILLATION", "BD_HEART_FAILURE", "BD_HYPERTENSION"),
    "BD_RESPIRATORY": ("BD_ASTHMA", "BD_COPD"),
    "BD_GOUT_ONLY": ("BD_GOUT",),
}
# Condition names asked for without a condition map, to show each matching step.
REQUESTED_CONDITIONS = ("BD_MEDI__CPRD_ASTHMA__3", "BD_MEDI__CPRDAURUM_COPD", "HEART_FAILURE", "Migraine")
STRATA = ("SEX", "AGE_CATEGORY", "REGION", "IMD_QUINTILE")


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return t.read_table(spark, tables_dir, name)


def _extracts(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {"A": _read(spark, tables_dir, t.EXTRACT_A), "B": _read(spark, tables_dir, t.EXTRACT_B)}


# --- sources and column operators --------------------------------------------------


def read_parquet_extract(spark, tables_dir):
    return X.read_parquet_extract(spark, t.table_path(tables_dir, t.EXTRACT_A))


def normalise_columns(spark, tables_dir):
    return C.normalise_columns(_read(spark, tables_dir, t.EXTRACT_B))


def deduplicate_extract(spark, tables_dir):
    return write_deduplicated(_read(spark, tables_dir, t.EXTRACT_B), new_scratch_path(spark, "deduplicated"))


def select_mapped_conditions(spark, tables_dir):
    ex = _extracts(spark, tables_dir)
    return C.warn_unmatched(
        C.select_mapped_conditions(_read(spark, tables_dir, t.CONDITION_MAP), C.header_frame(spark, ex)))


def select_conditions(spark, tables_dir):
    ex = _extracts(spark, tables_dir)
    requested = spark.createDataFrame([(n,) for n in REQUESTED_CONDITIONS], "requested string")
    return C.warn_unmatched(C.select_conditions(requested, C.header_frame(spark, ex)))


def coalesce_sources(spark, tables_dir):
    ex = _extracts(spark, tables_dir)
    stacked = L.union_sources(ex["B"], ex["A"])             # every occurrence of a condition takes part
    merged = C.coalesce_sources(t.blank_to_null(stacked))
    conds = [c for c in merged.columns if c.startswith("BD_")]
    return merged.select("PATIENT_ID", "RECEIVED_AT", *conds)


def type_cohort(spark, tables_dir):
    b = C.normalise_columns(_read(spark, tables_dir, t.EXTRACT_B))
    typed = C.type_follow_up(b, new_scratch_path(spark, "typed"))
    return typed.select("PATIENT_ID", "INDEX_DATE", "END_DATE", "SEX", "AGE_CATEGORY", "REGION", "ETHNICITY",
                        *C.condition_columns(b))


# --- linkage -------------------------------------------------------------------------


def link_stats(spark, tables_dir):
    ex = _extracts(spark, tables_dir)
    return L.link_stats(ex["A"], ex["B"], _read(spark, tables_dir, t.PRACTICE_MIGRATIONS))


def drop_migrated(spark, tables_dir):
    ex = _extracts(spark, tables_dir)
    return L.drop_migrated(ex["A"], ex["B"], _read(spark, tables_dir, t.PRACTICE_MIGRATIONS))


def union_sources(spark, tables_dir):
    ex = _extracts(spark, tables_dir)
    kept_a = L.drop_migrated(ex["A"], ex["B"], _read(spark, tables_dir, t.PRACTICE_MIGRATIONS))
    return L.union_sources(C.normalise_columns(ex["B"]), C.normalise_columns(kept_a))


def prepare_cohort(spark, tables_dir):
    return study_run(spark, tables_dir).cohort_public()


def _cohort(spark, tables_dir):
    return study_run(spark, tables_dir).cohort()


def link_hospital_records(spark, tables_dir):
    """Every deduplicated extract row, those with unusable follow-up dates included, with its hospital record."""
    inputs = CohortInputs.from_tables(spark, tables_dir)
    stacked, _ = stacked_extracts(inputs)
    return L.link_one_to_one(stacked, inputs.hospital, "PATIENT_ID", "patid").select(
        "PATIENT_ID", "SEX", "SEX_right", "first_admission", "last_discharge", "n_admissions", "total_bed_days", "diag_codes")


def link_deprivation(spark, tables_dir):
    patients = _cohort(spark, tables_dir).select("PATIENT_ID", "PRACTICE_ID")
    return L.link_deprivation(patients, [_read(spark, tables_dir, t.PATIENT_DEPRIVATION)],
                              [_read(spark, tables_dir, t.PRACTICE_DEPRIVATION)])


def decile_to_quintile(spark, tables_dir):
    return _cohort(spark, tables_dir).select("PATIENT_ID", "IMD_DECILE", "IMD_QUINTILE")


def threshold_band(spark, tables_dir):
    return _cohort(spark, tables_dir).select("PATIENT_ID", "AGE", "AGE_BINARY")


def earliest_date(spark, tables_dir):
    c = C.earliest_date(_cohort(spark, tables_dir), COMPOSITES)
    return c.select("PATIENT_ID", "BD_CARDIOVASCULAR", "BD_RESPIRATORY")


def combine_levels(spark, tables_dir):
    return C.combine_levels(_cohort(spark, tables_dir), "REGION", REGION_RULES).select("PATIENT_ID", "REGION")


def stack_conditions(spark, tables_dir):
    c = _cohort(spark, tables_dir)
    conds = R.condition_columns_of(c)
    filled = C.fill_strata(c, list(STRATA))
    stacked = R.stack_conditions(filled, conds, ["PATIENT_ID", "INDEX_DATE", "END_DATE", *STRATA])
    return stacked.select("PATIENT_ID", "Condition", "INDEX_DATE", "END_DATE", "EVENT_DATE", "SEX",
                          "AGE_CATEGORY", "REGION", "IMD_QUINTILE")


def export_cohort_csv(spark, tables_dir):
    c = study_run(spark, tables_dir).cohort_public()
    path = new_scratch_path(spark, "cohort-csv")
    X.write_csv_dataset(c, path)
    return X.read_csv_text(spark, path, c.columns)


def condition_batch_extracts(spark, tables_dir):
    c = study_run(spark, tables_dir).cohort_public()
    return write_condition_batches(spark, c, new_scratch_path(spark, "condition-batches"), batch_size=1)


# --- rates ---------------------------------------------------------------------------


def _overall(spark, tables_dir, measure, study=DEFAULT_STUDY, cohort=None, conditions=None):
    c = cohort if cohort is not None else _cohort(spark, tables_dir)
    crude = R.crude_rates(c, study, conditions, breakdowns=(), measures=(measure,))
    return R.measure_table(crude, measure)


def follow_up_periods(spark, tables_dir):
    return R.follow_up_periods(_cohort(spark, tables_dir), DEFAULT_STUDY)


def incident_cases(spark, tables_dir):
    return _overall(spark, tables_dir, R.INCIDENCE).select("Condition", "Date", "Numerator")


def person_time(spark, tables_dir):
    c = _cohort(spark, tables_dir)
    cells = R.rate_cells(c, DEFAULT_STUDY, R.condition_columns_of(c), (), (R.INCIDENCE,))
    totals = R.add_rates(R.roll_up_cells(cells, ()), DEFAULT_STUDY)
    return totals.select("Condition", "Date", "days_at_risk", "rows_not_at_risk", "Denominator")


def prevalent_cases(spark, tables_dir):
    return _overall(spark, tables_dir, R.PREVALENCE).select("Condition", "Date", "Numerator")


def population_at(spark, tables_dir):
    return R.population_at(_cohort(spark, tables_dir), DEFAULT_STUDY)


def overall_incidence(spark, tables_dir):
    return _overall(spark, tables_dir, R.INCIDENCE)


def overall_prevalence(spark, tables_dir):
    return _overall(spark, tables_dir, R.PREVALENCE)


def stratified_incidence(spark, tables_dir):
    return R.measure_table(study_run(spark, tables_dir).crude(), R.INCIDENCE)


def stratified_prevalence(spark, tables_dir):
    return R.measure_table(study_run(spark, tables_dir).crude(), R.PREVALENCE)


def crude_rates(spark, tables_dir):
    return study_run(spark, tables_dir).crude_public()


def poisson_limits(spark, tables_dir):
    counts = study_run(spark, tables_dir).crude().select(F.col("Numerator").alias("O")).distinct()
    lo, hi = poisson_limit_columns(F.col("O"), DEFAULT_STUDY.alpha)
    return counts.select("O", lo.alias("L"), hi.alias("U"))


def monthly_incidence(spark, tables_dir):
    return _overall(spark, tables_dir, R.INCIDENCE, MONTHLY_STUDY)


def strict_exit_incidence(spark, tables_dir):
    return _overall(spark, tables_dir, R.INCIDENCE, DEFAULT_STUDY.with_(count_events_after_exit=False))


def _single_breakdown(cohort, column, measure, include_overall=False):
    crude = R.crude_rates(cohort, DEFAULT_STUDY, R.condition_columns_of(cohort), breakdowns=[(column,)],
                          include_overall=include_overall, measures=(measure,))
    return R.measure_table(crude, measure)


def practice_incidence(spark, tables_dir):
    return _single_breakdown(_cohort(spark, tables_dir), "PRACTICE_ID", R.INCIDENCE)


def source_comparison(spark, tables_dir):
    return _single_breakdown(_cohort(spark, tables_dir), SOURCE_COL, R.PREVALENCE)


def hospital_linked_incidence(spark, tables_dir):
    c = _cohort(spark, tables_dir)
    c = c.withColumn("HOSPITAL_LINKED", F.when(F.col("n_admissions").isNotNull(), F.lit("Y")).otherwise(F.lit("N")))
    return _single_breakdown(c, "HOSPITAL_LINKED", R.INCIDENCE, include_overall=True)


def composite_condition_incidence(spark, tables_dir):
    c = C.earliest_date(_cohort(spark, tables_dir), COMPOSITES, drop_members=True)
    return _overall(spark, tables_dir, R.INCIDENCE, cohort=c, conditions=["BD_CARDIOVASCULAR", "BD_RESPIRATORY"])


def locked_incidence(spark, tables_dir):
    run = study_run(spark, tables_dir, cohort_options=CohortOptions(delivered_before=DATA_LOCK))
    return _overall(spark, tables_dir, R.INCIDENCE, cohort=run.cohort())


def rollup_consistency(spark, tables_dir):
    crude = study_run(spark, tables_dir).crude_public()
    overall = crude.where(F.col("Group") == OVERALL).select(
        "Measure", "Condition", "Date", F.col("Numerator").alias("overall_numerator"),
        F.col("Denominator").alias("overall_den"))
    subs = (crude.where(F.col("Group") != OVERALL)
            .groupBy("Measure", "Condition", "Group", "Date")
            .agg(F.sum("Numerator").alias("sub_numerator"), F.sum("Denominator").alias("sub_den")))
    j = subs.join(overall, ["Measure", "Condition", "Date"], "left")
    prev = F.col("Measure") == R.PREVALENCE
    return j.select("Measure", "Condition", "Group", "Date", F.col("sub_numerator").cast("long"),
                    F.col("overall_numerator").cast("long"),
                    F.when(prev, F.col("sub_den")).alias("sub_days"),
                    F.when(prev, F.col("overall_den")).alias("overall_days"),
                    ((F.col("sub_numerator") == F.col("overall_numerator"))
                     & (~prev | (F.col("sub_den") == F.col("overall_den")))).alias("consistent"))


def many_studies(spark, tables_dir):
    return studies.run_studies(_cohort(spark, tables_dir), new_scratch_path(spark, "studies"))


def rate_revisions(spark, tables_dir):
    """Crude rates as they stood at the data lock beside those of all deliveries."""
    locked = study_run(spark, tables_dir, cohort_options=CohortOptions(delivered_before=DATA_LOCK))
    return studies.rate_revisions(locked.crude_public(), study_run(spark, tables_dir).crude_public())


def configured_study(spark, tables_dir):
    return studies.configured_rates(spark, tables_dir, new_scratch_path(spark, "configured-study"), REGION_RULES)


def practice_case_ratios(spark, tables_dir):
    return ratios.practice_case_ratios(_cohort(spark, tables_dir), DEFAULT_STUDY)


def condition_pairs(spark, tables_dir):
    return ratios.condition_pairs(_cohort(spark, tables_dir), DEFAULT_STUDY.prevalence_dates())


# --- standardisation, comparison, disclosure --------------------------------------------


def standard_population_weights(spark, tables_dir):
    return standardise.standard_population_weights(_read(spark, tables_dir, t.STANDARD_POPULATION), DEFAULT_STUDY)


def standardisation_strata(spark, tables_dir):
    return study_run(spark, tables_dir).strata()


def standardised_incidence(spark, tables_dir):
    return standardise.dsr_measure_table(study_run(spark, tables_dir).dsr(), R.INCIDENCE)


def standardised_prevalence(spark, tables_dir):
    return standardise.dsr_measure_table(study_run(spark, tables_dir).dsr(), R.PREVALENCE)


def standardised_rates(spark, tables_dir):
    return study_run(spark, tables_dir).dsr_public()


def rate_ratio(spark, tables_dir):
    return compare.rate_ratio(study_run(spark, tables_dir).dsr_public())


def _inequality(spark, tables_dir):
    return study_run(spark, tables_dir).inequality()


def ratios_by_year(spark, tables_dir):
    run = study_run(spark, tables_dir)
    run.inequality()
    return run.table("ratios_by_year")


def ratios_overall(spark, tables_dir):
    run = study_run(spark, tables_dir)
    run.inequality()
    return run.table("ratios_overall")


def expected_rate(spark, tables_dir):
    return _inequality(spark, tables_dir).select("Measure", "Condition", "Group", "Subgroup", "Date", "Expected")


def ratio_zscore(spark, tables_dir):
    return _inequality(spark, tables_dir).select("Measure", "Condition", "Group", "Subgroup", "Date", "Ratio", "SE",
                                                 "Z_Score", "Ratio_CI_Lower", "Ratio_CI_Upper")


INEQUALITY_COLUMNS = ["Measure", "Condition", "Date", "Group", "Subgroup", "Rate", "Ratio", "Expected", "Z_Score",
                      "Ratio_CI_Lower", "Ratio_CI_Upper"]


def inequality_table(spark, tables_dir):
    return _inequality(spark, tables_dir).select(*INEQUALITY_COLUMNS)


def inequality_ratios(spark, tables_dir):
    return _inequality(spark, tables_dir).select(*INEQUALITY_COLUMNS)


def publication_labels(spark, tables_dir):
    return disclosure.publication_labels(study_run(spark, tables_dir).crude_public())


def case_totals(spark, tables_dir):
    return study_run(spark, tables_dir).case_totals()


def suppress_crude(spark, tables_dir):
    return disclosure.suppress_crude(study_run(spark, tables_dir).crude_public(), DEFAULT_STUDY.threshold)


def suppress_standardised(spark, tables_dir):
    run = study_run(spark, tables_dir)
    return disclosure.suppress_standardised(run.dsr_public(), run.case_totals(), DEFAULT_STUDY.threshold)


def publish_rates(spark, tables_dir):
    return study_run(spark, tables_dir).publish()


def disclosure_audit(spark, tables_dir):
    """The range in which a reader of the published crude tables can place each blanked count."""
    run = study_run(spark, tables_dir)
    return protection.disclosure_audit(run.suppressed_crude(), run.study.breakdowns, run.study.threshold)


def protected_crude_rates(spark, tables_dir):
    """Publishable crude rates whose blanked counts can't be worked out from their totals either."""
    return study_run(spark, tables_dir).protect()


# --- Table 1 and the report ------------------------------------------------------------


def mask_missing(spark, tables_dir):
    return study_run(spark, tables_dir).masked_cohort().select(
        "PATIENT_ID", "SEX", "AGE_CATEGORY", "REGION", "ETHNICITY", "IMD_QUINTILE")


def categorical_summary(spark, tables_dir):
    return describe.categorical_summary(study_run(spark, tables_dir).masked_cohort(), TABLE1_CATEGORICAL, TABLE1_ARM)


def numeric_summary(spark, tables_dir):
    return describe.numeric_summary(study_run(spark, tables_dir).cohort_public(), TABLE1_NUMERIC, TABLE1_ARM)


def chi_square(spark, tables_dir):
    return describe.chi_square(study_run(spark, tables_dir).masked_cohort(), TABLE1_CATEGORICAL, TABLE1_ARM)


def t_test(spark, tables_dir):
    return describe.t_test(study_run(spark, tables_dir).cohort_public(), TABLE1_NUMERIC, TABLE1_ARM)


def table_one(spark, tables_dir):
    run = study_run(spark, tables_dir)
    run.report()
    return run.table("report/table1")


def table_one_layout(spark, tables_dir):
    run = study_run(spark, tables_dir)
    run.report()
    return run.table("report/table1_layout")


def whole_cohort_table_one(spark, tables_dir):
    return study_run(spark, tables_dir).whole_table_one()


def result_tables_csv(spark, tables_dir):
    """The four rate tables of the study, read back from their CSV files."""
    folder = study_run(spark, tables_dir).write_csv_results()
    found = []
    for name in ("inc_crude", "prev_crude", "inc_DSR", "prev_DSR"):
        columns = study_run(spark, tables_dir).table(name).columns
        table = X.read_csv_text(spark, f"{folder}/{name}", columns)
        measure = R.INCIDENCE if name.startswith("inc") else R.PREVALENCE

        def number(c, kind="double", table=table):
            return (F.col(c) if c in table.columns else F.lit(None)).cast(kind)

        found.append(table.select(
            F.lit(name).alias("result_table"), "Condition", "Group", "Subgroup", F.to_date("Date").alias("Date"),
            number("Numerator", "long").alias("Numerator"), number("Denominator").alias("Denominator"), number(measure).alias("Rate"),
            *(number(c).alias(c) for c in ("Lower_CI", "Upper_CI", "DSR_Var"))))
    return found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3])


def cohort_report(spark, tables_dir):
    return study_run(spark, tables_dir).report()


# --- charts ------------------------------------------------------------------------------


def trend_series(spark, tables_dir):
    return charts.trend_series(study_run(spark, tables_dir).crude_public())


def error_bars(spark, tables_dir):
    return charts.error_bars(trend_series(spark, tables_dir))


def standardised_trend_series(spark, tables_dir):
    """Points of the standardised rates with the range of their chart and error bars clipped to it."""
    run = study_run(spark, tables_dir)
    series = charts.trend_series(run.dsr_public(), [name for name, _ in run.study.standard_breakdowns])
    keys = ["Measure", "Condition", "Group", "Subgroup", "Date"]
    for measure in (R.INCIDENCE, R.PREVALENCE):
        write_table(series.join(charts.error_bars(series), keys).where(F.col("Measure") == measure),
                    run.path(f"report/series_{measure.lower()}"))
    found = run.table("report/series_incidence").unionByName(run.table("report/series_prevalence"))
    return found.select(*keys, "point_no", "Rate", "Lower_CI", "Upper_CI", "y_lo", "y_hi", "err_plus", "err_minus", "label")


def age_histogram(spark, tables_dir):
    return charts.histogram(_cohort(spark, tables_dir), "AGE", "SEX", bins=20)


def box_stats(spark, tables_dir):
    return charts.box_stats(_cohort(spark, tables_dir), "total_bed_days", "REGION", "SEX")


def approx_box_stats(spark, tables_dir):
    return charts.approx_box_stats(_cohort(spark, tables_dir), "total_bed_days", "REGION", "SEX")


def series_pages(spark, tables_dir):
    return charts.series_pages(trend_series(spark, tables_dir), k=6)


# --- data quality --------------------------------------------------------------------------


def cohort_quality_report(spark, tables_dir):
    return quality.cohort_quality_report(_extracts(spark, tables_dir))


def late_arrivals(spark, tables_dir):
    return quality.late_arrivals(_extracts(spark, tables_dir), DATA_LOCK)


def condition_catalogue(spark, tables_dir):
    return quality.condition_catalogue(_extracts(spark, tables_dir))


# --- whole study ------------------------------------------------------------------------------


def run_study(spark, tables_dir):
    """Every stage of the standard study; returns each written output with its row count."""
    run = study_run(spark, tables_dir)
    written = run.run_all()
    rows = [(name, path, spark.read.parquet(path).count()) for name, path in written]
    return spark.createDataFrame(rows, "output string, path string, n_rows long")


# --- streaming ---------------------------------------------------------------------------


def incremental_rates_stream(spark, tables_dir):
    """Crude rates from the cohort table read as a stream of files (all files available now)."""
    run = study_run(spark, tables_dir)
    cohort = run.cohort()
    out = new_scratch_path(spark, "stream-rates")
    q = start_incremental_rates(spark, run.path("cohort"), cohort.schema, f"{out}/rates", f"{out}/checkpoint",
                                DEFAULT_STUDY, R.condition_columns_of(cohort))
    q.awaitTermination()
    return current_rates(spark, f"{out}/rates").select(*R.CRUDE_COLUMNS)


def stream_published_rates(spark, tables_dir):
    """Publishable rates kept current from the cohort table read as a stream of files."""
    run = study_run(spark, tables_dir)
    cohort = run.cohort()
    out = new_scratch_path(spark, "stream-publish")
    stages = publish_stages(run.weights(), DEFAULT_STUDY)
    q = start_incremental_rates(spark, run.path("cohort"), cohort.schema, f"{out}/rates", f"{out}/checkpoint",
                                DEFAULT_STUDY, R.condition_columns_of(cohort), on_batch=stages)
    q.awaitTermination()
    return current_publication(spark, f"{out}/rates")


def cohort_merge_stream(spark, tables_dir):
    """The cohort kept current from both extracts read as streams of files."""
    lookups = CohortInputs.from_tables(spark, tables_dir)
    # A glob names the table's files, which a file stream needs when a table is a single file.
    sources = {label: (f"{tables_dir.rstrip('/')}/{name}.parquet*", _read(spark, tables_dir, name).schema)
               for label, name in (("A", t.EXTRACT_A), ("B", t.EXTRACT_B))}
    out = new_scratch_path(spark, "cohort-stream")
    for q in start_cohort_stream(spark, sources, lookups, out):
        q.awaitTermination()
    cohort = current_cohort(spark, out, lookups.migrations)
    return cohort.select(*cohort_columns(cohort))
