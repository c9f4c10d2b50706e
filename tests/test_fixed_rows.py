"""Row-for-row checks of jobs against plain Python or SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import logging
import re

import pytest
from pyspark.sql import functions as F

from epistrata.functions.stats import chi2_upper_tail, student_t_two_sided
from epistrata.operators import describe
from epistrata.operators.columns import type_follow_up
from epistrata.operators.dedup import write_deduplicated
from epistrata.plans import jobs
from epistrata.plans.cohort import CohortInputs, build_cohort
from epistrata.sources.extracts import read_csv_extract, write_csv_dataset

from .compare import duck, same_rows


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_csv_keeps_white_space(spark, tables_dir, tmp_path):
    extract = spark.read.parquet(f"{tables_dir}/extract_b.parquet")
    wanted = [c for c, kind in extract.dtypes if kind == "string"]
    write_csv_dataset(extract, str(tmp_path / "csv"))
    expected = extract.select([F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in wanted])
    assert same_rows(rows(read_csv_extract(spark, str(tmp_path / "csv"), wanted)), rows(expected)) is None


def test_exported_cohort_equals_the_cohort(spark, tables_dir):
    cohort = jobs.prepare_cohort(spark, tables_dir)
    text = [c for c, kind in cohort.dtypes if kind == "string"]
    assert same_rows(rows(jobs.export_cohort_csv(spark, tables_dir).select(text)), rows(cohort.select(text))) is None


def test_hospital_records_for_every_deduplicated_row(spark, tables_dir):
    found = jobs.link_hospital_records(spark, tables_dir)
    cohort = jobs.prepare_cohort(spark, tables_dir)
    assert found.count() == found.select("PATIENT_ID").distinct().count()
    assert cohort.join(found, "PATIENT_ID", "left_anti").count() == 0
    bad = found.join(cohort, "PATIENT_ID", "left_anti").select("PATIENT_ID")
    raw = spark.read.parquet(f"{tables_dir}/extract_a.parquet").select("PATIENT_ID", "INDEX_DATE", "END_DATE").union(
        spark.read.parquet(f"{tables_dir}/extract_b.parquet").select("PATIENT_ID", "INDEX_DATE", "END_DATE"))

    def is_date(text):
        try:
            return not text or bool(re.fullmatch(r"\d{4}-\d\d-\d\d", text) and dt.date.fromisoformat(text))
        except ValueError:
            return False

    left_out = raw.join(bad, "PATIENT_ID").collect()
    assert {r["PATIENT_ID"] for r in left_out if not (is_date(r["INDEX_DATE"]) and is_date(r["END_DATE"]))} == {
        r["PATIENT_ID"] for r in bad.collect()}


def test_deprivation_scores_are_unchanged(spark, tables_dir):
    found = {r["PATIENT_ID"]: r["IMD_patid"] for r in jobs.link_deprivation(spark, tables_dir).collect()}
    lines = duck(tables_dir).sql("SELECT patid, arg_max(coalesce(imd_decile, chr(0)), line_no) FROM patient_deprivation "
                                 "GROUP BY patid").fetchall()
    scores = {str(k): None if v == "\0" else v for k, v in lines}
    assert found == {p: scores.get(p) for p in found}


def test_every_occurrence_of_a_condition_is_merged(spark, tables_dir):
    found = jobs.coalesce_sources(spark, tables_dir)
    sql = """
        SELECT PATIENT_ID, coalesce(nullif(BD_MEDI__CPRDAURUM_COPD__4, ''), nullif(BD_MEDI__CPRDAURUM_COPD__7, '')) FROM extract_b
        UNION ALL SELECT PATIENT_ID, nullif(COLUMNS('BD_MEDI__CPRD_COPD.*'), '') FROM extract_a"""
    assert same_rows(rows(found.select("PATIENT_ID", "BD_COPD")), duck(tables_dir).sql(sql).fetchall()) is None


def test_a_practice_of_conflicting_patients_alone_takes_none_from_the_other_source(spark):
    day = dt.datetime(2008, 1, 1)
    schema = "PATIENT_ID string, PRACTICE_ID string, INDEX_DATE string, END_DATE string, SEX string, AGE string, RECEIVED_AT timestamp"
    a = spark.createDataFrame([("1003", "p1", "2000-01-01", "2005-01-01", "F", "40", day)], schema)
    b = spark.createDataFrame([("2005", "p2", "2000-01-01", "2005-01-01", sex, "40", day) for sex in "FM"], schema)
    moves = spark.createDataFrame([(1, "2006-01-01", 2, 1)], "pracid_a long, migrated_on string, pracid_b long, line_no long")
    parts = build_cohort(spark, CohortInputs(a.withColumn("IMD_DECILE", F.lit("1")), b.withColumn("IMD_DECILE", F.lit("1")), moves))
    assert [r["PATIENT_ID"] for r in parts.cohort.collect()] == ["1003"]


def test_quarantine_is_written(spark, tmp_path, caplog):
    schema = "PATIENT_ID string, INDEX_DATE string, END_DATE string, SEX string, RECEIVED_AT timestamp"
    day = dt.datetime(2008, 1, 1)
    extract = spark.createDataFrame([("1", "2000-01-01", "", "F", day), ("1", "2000-01-01", "", "M", day),
                                     ("2", "2002-02-30", "2005-01-01", None, day), ("3", "2000-01-01", "2005-01-01", "", day)], schema)
    with caplog.at_level(logging.WARNING):
        kept = write_deduplicated(extract, str(tmp_path / "dedup"))
        typed = type_follow_up(kept, str(tmp_path / "typed"), strata=["SEX"])
    assert sorted(r[0] for r in kept.collect()) == ["2", "3"]
    assert sorted(r["SEX"] for r in spark.read.parquet(str(tmp_path / "dedup/quarantine")).collect()) == ["F", "M"]
    assert rows(typed.select("PATIENT_ID", "SEX", "INDEX_DATE")) == [("3", "null", dt.date(2000, 1, 1))]
    assert [r[0] for r in spark.read.parquet(str(tmp_path / "typed/quarantine")).collect()] == ["2"]
    assert len([r for r in caplog.records if "quarantine" in r.message]) == 2


def test_conditions_without_a_column_are_warned_of(spark, data_root, caplog):
    with caplog.at_level(logging.WARNING):
        found = jobs.select_conditions(spark, f"{data_root}/sf0.01")
    missing = found.where("column is null").count()
    assert missing and sum("no column" in r.message for r in caplog.records) == missing


def test_the_lock_does_not_depend_on_the_session_zone(spark, data_root):
    want = rows(jobs.late_arrivals(spark, f"{data_root}/sf0.01"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = rows(jobs.late_arrivals(spark, f"{data_root}/sf0.01"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(str, found)) == sorted(map(str, want))


@pytest.mark.parametrize("df", [1e3, 1e5, 1e7])
def test_chi_square_tail_for_many_degrees_of_freedom(df):
    # At the mean the tail is 1/2 - 1 / (3 sqrt(pi df)) up to terms in df^-3/2.
    assert chi2_upper_tail(df, df) == pytest.approx(0.5 - 1 / (3 * (3.141592653589793 * df) ** 0.5), abs=2 / df)


@pytest.mark.parametrize(("t", "df", "p"), [(1.959963984540054, 1e11, 0.05), (1.9623390808264078, 1e3, 0.05), (1, 1, 0.5),
                                            (0, 7, 1), (2.5758293035489004, 1e9, 0.01)])
def test_t_tail_for_any_degrees_of_freedom(t, df, p):
    assert student_t_two_sided(t, df) == pytest.approx(p, abs=1e-8)


def test_chi_square_tail_of_two_degrees_is_exponential():
    for x in (1e-6, 0.5, 3, 40):
        assert chi2_upper_tail(x, 2) == pytest.approx(2.718281828459045 ** (-x / 2), rel=1e-10)


def test_variables_without_values_have_a_row(spark):
    people = spark.createDataFrame([("x", "a", 1.0, None, None), ("y", "b", 2.0, None, None), ("y", "a", 5.0, None, 3.0),
                                    ("y", "a", 5.0, None, 4.0)],
                                   "arm string, level string, n double, nothing string, one_arm double")
    chi = {r["variable"]: r for r in describe.chi_square(people, ["level", "nothing"], "arm").collect()}
    assert chi["level"]["df"] == 1 and tuple(chi["nothing"])[1:] == (None, None, None)
    people = people.withColumn("nothing", F.lit(None).cast("double"))
    t = {r["variable"]: r for r in describe.t_test(people, ["n", "nothing", "one_arm"], "arm").collect()}
    assert t["n"]["df"] == 2 and tuple(t["nothing"])[1:] == (None, None, None)
    assert tuple(t["one_arm"])[1:] == (None, 0, None)


def test_the_cohort_is_not_shuffled_again_after_deduplication(spark, data_root):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")                # as with large lookups
    try:
        cohort = build_cohort(spark, CohortInputs.from_tables(spark, f"{data_root}/sf0.001")).cohort
        plan = cohort._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin [PATIENT_ID" in plan and "Bucketed: true" in plan and "hashpartitioning(PATIENT_ID" not in plan
