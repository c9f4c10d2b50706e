"""Several, configured and single-extract studies, revisions, practices and pairs: laws and hand-worked rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from epistrata.operators import describe
from epistrata.operators import rates as R
from epistrata.operators.ratios import condition_pairs, practice_case_ratios
from epistrata.plans import jobs, studies
from epistrata.plans.stages import study_run
from epistrata.study import DEFAULT_STUDY, Study

KEYS = ["Measure", "Condition", "Group", "Subgroup", "Date"]
D = dt.date


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def cohort(spark, data_root):
    return jobs._cohort(spark, f"{data_root}/sf0.01")


def test_a_study_gives_the_same_rows_alone(spark, cohort, tmp_path):
    together = studies.run_studies(cohort, str(tmp_path / "all"))
    for name, study in studies.STUDIES.items():
        alone = studies.run_studies(cohort, str(tmp_path / name), {name: study})
        assert rows(together.where(F.col("study") == name)) == rows(alone)
    heart = together.where("study = 'heart' and Measure = 'Incidence'")
    assert heart.select("Date").distinct().count() == 8
    assert together.where("study = 'lung'").agg(F.max("Date")).first()[0] == D(2006, 1, 1)


def test_revisions_of_hand_worked_rates(spark):
    schema = "Measure string, Condition string, Group string, Subgroup string, Date date, Numerator long, Denominator double, Rate double, Lower_CI double, Upper_CI double"
    key = ("Incidence", "c", "Overall")
    old = spark.createDataFrame([(*key, "a", D(2001, 1, 1), 3, 1.0, 3.0, None, 5.0), (*key, "b", D(2001, 1, 1), 3, 1.0, 3.0, 2.0, 5.0),
                                 (*key, "c", D(2001, 1, 1), None, 1.0, None, None, None)], schema)
    new = spark.createDataFrame([(*key, "a", D(2001, 1, 1), 1, 1.0, 1.0, None, 5.0), (*key, "b", D(2001, 1, 1), 6, 1.0, 6.0, 2.0, 9.0),
                                 (*key, "d", D(2001, 1, 1), 1, 1.0, 1.0, None, None)], schema)
    found = {r["Subgroup"]: (r["cases_changed"], r["moved"]) for r in studies.rate_revisions(old, new).collect()}
    assert found == {"a": (True, False), "b": (True, True), "c": (False, None), "d": (True, None)}


def test_configured_study_ignores_letter_case(spark, data_root, tmp_path, caplog):
    found = jobs.configured_study(spark, f"{data_root}/sf0.01")
    names = {r[0] for r in found.select("Condition").distinct().collect()}
    assert "Cardiovascular" in names and not names & {"Hypertension", "Heart failure", "Atrial fibrillation"}
    assert any("no column for mapped condition" in r.message for r in caplog.records)
    crude = jobs.crude_rates(spark, f"{data_root}/sf0.01").where("Condition = 'BD_ASTHMA' and Group = 'SEX'")
    same = found.where("Condition = 'Asthma' and Group = 'SEX'")
    assert rows(same.drop("Condition")) == rows(crude.drop("Condition"))
    assert {r[0] for r in found.where("Group = 'REGION'").select("Subgroup").distinct().collect()} <= {
        "England", "Scotland", "Wales", "Northern Ireland", "Ireland", "null"}


def test_configured_cohort_is_written_once(spark, tmp_path):
    extract = ("PATIENT_ID string, PRACTICE_ID string, INDEX_DATE string, END_DATE string, SEX string, AGE string, AGE_CATEGORY string, "
               "REGION string, IMD_DECILE string, BD_MEDI__{0}HYPERTENSION string, BD_MEDI__{0}HEARTFAILURE string, RECEIVED_AT timestamp")
    person = ("2000-01-01", "2004-01-01", "F", "40", "31-40", "London", "3", "2002-05-01", "2001-05-01", dt.datetime(2008, 1, 1))
    tables = {"extract_a": ([("1", "p1", *person)], extract.format("CPRD_")), "extract_b": ([("2", "p2", *person)], extract.format("CPRDAURUM_")),
              "practice_migrations": ([(8, 9, 0)], "pracid_a long, pracid_b long, line_no int"),
              "hospital_records": ([(1, 2)], "patid long, n_admissions int"),
              "patient_deprivation": ([(1, "4", 0)], "patid long, imd_decile string, line_no int"),
              "practice_deprivation": ([(1, "4", 0)], "pracid long, imd_decile string, line_no int"),
              "condition_map": ([("Hypertension", "CPRD_HYPERTENSION", ""), ("Heart failure", "CPRD_HEARTFAILURE", "")],
                                "Paper_Short_Name string, Gold string, Aurum string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    studies.configured_rates(spark, str(tmp_path), str(tmp_path / "out"), jobs.REGION_RULES)
    written = [p.parent for p in (tmp_path / "out").rglob("_SUCCESS")]
    assert sorted(p.name for p in written if "INDEX_DATE" in spark.read.parquet(str(p)).columns) == ["cohort"]
    cohort = spark.read.parquet(str(tmp_path / "out/cohort"))
    assert rows(cohort.select("PATIENT_ID", "REGION", "BD_Cardiovascular")) == [("1", "England", D(2001, 5, 1)), ("2", "England", D(2001, 5, 1))]
    assert "BD_Hypertension" not in cohort.columns


def test_one_extract_in_its_own_spelling(spark, tmp_path):
    day = dt.datetime(2008, 1, 1)
    names = ["PATIENT_ID", "PRACTICE_ID", "INDEX_DATE", "END_DATE", "SEX", "AGE", "AGE_CATEGORY", "REGION", "IMD_DECILE",
             "BD_MEDI:CPRDAURUM_COPD:4", "B.TRANSFER_OUT", "RECEIVED_AT"]
    data = [("1", "p1", "5-3-2000", "1-1-2004", "F", "40", "31-40", "Wales", "3", "7-8-2001", None, day),
            ("2", "p1", "2000-03-05", "1-1-2004", "F", "40", "31-40", "Wales", "3", "", None, day),
            ("3", "p1", "31-2-2000", "1-1-2004", "F", "40", "31-40", "Wales", "3", "", None, day)]
    extract = spark.createDataFrame(data, ", ".join(f"`{n}` {'timestamp' if n == 'RECEIVED_AT' else 'string'}" for n in names))
    found = studies.single_extract_rates(extract, str(tmp_path / "out")).where("Group = 'Overall' and Measure = 'Incidence'")
    assert [(r["Condition"], r["Date"], r["Numerator"]) for r in found.orderBy("Date").collect()] == [
        ("BD_COPD", D(2001, 1, 1), 1), ("BD_COPD", D(2002, 1, 1), 0), ("BD_COPD", D(2003, 1, 1), 0)]
    held = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert sorted((r["PATIENT_ID"], r["reason"]) for r in held.collect()) == [("2", "invalid INDEX_DATE"), ("3", "invalid INDEX_DATE")]


def test_expected_cases_add_up_to_observed_ones(cohort):
    found = practice_case_ratios(cohort, DEFAULT_STUDY)
    for r in found.groupBy("Condition", "Date").agg(F.sum("Observed").alias("o"), F.sum("Expected").alias("e")).collect():
        assert math.isclose(r["o"], r["e"], rel_tol=1e-9, abs_tol=1e-9)


def test_pairs_agree_with_prevalence(spark, cohort):
    dates = DEFAULT_STUDY.prevalence_dates()
    found = condition_pairs(cohort, dates).collect()
    crude = R.crude_rates(cohort, DEFAULT_STUDY, breakdowns=(), measures=(R.PREVALENCE,)).collect()
    prevalent = {(r["Condition"], r["Date"]): (r["Numerator"], r["population"]) for r in crude}
    conditions = R.condition_columns_of(cohort)
    assert len(found) == len(dates) * len(conditions) * (len(conditions) - 1) // 2
    for r in found:
        assert (r["n_1"], r["n_total"]) == prevalent[r["Condition_1"], r["Date"]]
        assert (r["n_2"], r["n_total"]) == prevalent[r["Condition_2"], r["Date"]]
    one = cohort.where("BD_ASTHMA <= '2002-07-01' and BD_COPD <= '2002-07-01' and INDEX_DATE <= '2002-07-01' and END_DATE >= '2002-07-01'")
    assert [r["n_both"] for r in found if (r["Date"], r["Condition_1"], r["Condition_2"]) == (D(2002, 7, 1), "BD_ASTHMA", "BD_COPD")] == [one.count()]


def test_a_selection_of_breakdowns_leaves_the_full_table(spark, data_root):
    run = jobs.study_run(spark, f"{data_root}/sf0.01")
    full = run.inequality().count()
    part = run.inequality(["region"])
    assert {r[0] for r in part.select("Group").distinct().collect()} == {"region"} and part.count() < full
    assert run.inequality().count() == full


def test_new_files_start_a_new_run(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "extract_a.parquet"))
    first = jobs.study_run(spark, str(tmp_path), Study())
    assert jobs.study_run(spark, str(tmp_path), Study()) is first
    spark.range(2).write.mode("append").parquet(str(tmp_path / "extract_a.parquet"))
    assert jobs.study_run(spark, str(tmp_path), Study()) is not first


def test_csv_results_hold_the_rates_to_the_last_digit(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    found = jobs.result_tables_csv(spark, tables_dir)
    crude = jobs.crude_rates(spark, tables_dir).drop("Measure")
    same = found.where("result_table in ('inc_crude', 'prev_crude')").select(*crude.columns)
    assert same.exceptAll(crude).isEmpty() and crude.exceptAll(same).isEmpty()
    dsr = jobs.standardised_rates(spark, tables_dir)
    same = found.where("result_table in ('inc_DSR', 'prev_DSR')").select("Condition", "Group", "Subgroup", "Date", "Rate", "DSR_Var")
    assert same.exceptAll(dsr.select(*same.columns)).isEmpty() and same.count() == dsr.count()


def test_table_one_is_laid_out_with_and_without_arms(spark):
    people = spark.createDataFrame([("x", "a", 1.0), ("x", "b", 2.0), ("x", None, None), ("y", "b", 2.005)] + [("y", "é", 4.0)] * 7,
                                   "arm string, level string, n double")

    def layout(df, arms):
        cat, num = describe.categorical_summary(df, ["level"], "arm"), describe.numeric_summary(df, ["n"], "arm")
        p = describe.t_test(df, ["n"], "arm") if len(arms) == 2 else None
        return [tuple(r) for r in describe.table_one_layout(cat, num, ["level", "n"], arms, p).orderBy("row_no").collect()]

    found = layout(people, ["x", "y"])
    assert [r[:7] for r in found] == [
        (1, "level", "a", "1 (33.33%)", "1 (50.0%)", "0 (0.0%)", "0 (0.0%)"), (2, "", "b", "", "1 (50.0%)", "", "1 (12.5%)"),
        (3, "", "é", "", "0 (0.0%)", "", "7 (87.5%)"), (4, "n", "mean std", "1 (33.33%)", "1.5 0.71", "0 (0.0%)", "3.75 0.71"),
        (5, "", "median min max", "", "1.5 1.0 2.0", "", "4.0 2.01 4.0")]
    assert [r[7] == "" for r in found] == [False, True, True, False, True] and found[0][7] == "NA"
    assert layout(people.where("arm = 'x'"), ["x"])[0] == (1, "level", "a", "1 (33.33%)", "1 (50.0%)")


def test_a_composite_with_one_member_left_takes_its_dates(spark):
    cohort = spark.sql("SELECT '1' AS PATIENT_ID, DATE'2001-01-02' AS BD_A, DATE'2000-01-01' AS BD_B, DATE'1999-01-01' AS BD_C")
    found = studies.composed(cohort, {"BD_ONE": ("BD_A", "BD_GONE"), "BD_TWO": ("BD_B", "BD_C"), "BD_NONE": ("BD_GONE",)})
    assert found.first().asDict() == {"PATIENT_ID": "1", "BD_ONE": dt.date(2001, 1, 2), "BD_TWO": dt.date(1999, 1, 1)}


def test_standardised_files_have_their_own_column_order(spark, data_root):
    run = study_run(spark, f"{data_root}/sf0.001")
    run.dsr(), run.publish()
    for name in ("inc_DSR", "Publish/inc_DSR"):
        assert run.table(name).columns == ["Condition", "Subgroup", "Date", "Group", "Incidence", "Lower_CI", "Upper_CI", "DSR_Var"]


def test_table_one_has_every_arm(spark):
    people = spark.createDataFrame([(arm, "x") for arm in "edcba"], "arm string, sex string")
    assert describe.arms_of(people, "arm") == list("abcde")
