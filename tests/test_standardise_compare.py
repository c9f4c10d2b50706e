"""Standardisation, comparison with Overall, and suppression on worked examples."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from epistrata.operators import compare, disclosure, standardise
from epistrata.study import Study

D = dt.date(2001, 1, 1)
STUDY = Study()


def _strata(spark, rows):
    return spark.createDataFrame(
        [("Incidence", "BD_X", g, s, D, age, sex, o, n) for g, s, age, sex, o, n in rows],
        "Measure string, Condition string, `Group` string, Subgroup string, Date date, AGE_CATEGORY string, "
        "SEX string, Numerator long, Denominator double")


def _weights(spark, rows):
    return spark.createDataFrame(rows, "AGE_CATEGORY string, SEX string, weight long")


def test_worked_dsr(spark):
    strata = _strata(spark, [("Overall", "Overall", "0-16", "F", 5, 1000.0), ("Overall", "Overall", "17-30", "F", 20, 500.0)])
    w = _weights(spark, [("0-16", "F", 600), ("17-30", "F", 400)])
    r = standardise.standardise(strata, w, STUDY).first()
    assert r["Rate"] == pytest.approx(1900.0)
    assert r["DSR_Var"] == pytest.approx(146000.0)
    assert r["Lower_CI"] == pytest.approx(1225.538349, abs=1e-5)
    assert r["Upper_CI"] == pytest.approx(2809.889684, abs=1e-5)


def test_unweighted_stratum_voids_cell_but_keeps_row(spark):
    strata = _strata(spark, [("Overall", "Overall", "0-16", "F", 5, 1000.0), ("Overall", "Overall", "99+", "F", 1, 10.0)])
    w = _weights(spark, [("0-16", "F", 600)])
    r = standardise.standardise(strata, w, STUDY).first()
    assert r["Rate"] is None and r["DSR_Var"] is None and r["Lower_CI"] is None


def test_no_cases_gives_zero_rate_and_null_limits(spark):
    strata = _strata(spark, [("Overall", "Overall", "0-16", "F", 0, 1000.0)])
    r = standardise.standardise(strata, _weights(spark, [("0-16", "F", 600)]), STUDY).first()
    assert r["Rate"] == 0 and r["DSR_Var"] == 0 and r["Lower_CI"] is None and r["Upper_CI"] is None


def test_standardisation_strata_split_and_exclusions(spark):
    crude = spark.createDataFrame([
        ("Incidence", "BD_X", "AGE_CATEGORY, SEX, REGION", ["0-16", "F", "North, East"], D, 1, 2.0),
        ("Incidence", "BD_X", "AGE_CATEGORY, SEX, REGION", ["0-16", "I", "North"], D, 1, 2.0),
        ("Incidence", "BD_X", "AGE_CATEGORY, SEX, REGION", ["0-16", "F", "Ireland"], D, 1, 2.0),
        ("Incidence", "BD_X", "AGE_CATEGORY, SEX, REGION", ["0-16", "M", "null"], D, 1, 2.0),
        ("Incidence", "BD_X", "AGE_CATEGORY, SEX", ["null", "M"], D, 1, 2.0),
        ("Incidence", "BD_X", "AGE_CATEGORY, SEX", ["0-16", "M"], D, 1, 2.0),
    ], "Measure string, Condition string, `Group` string, Levels array<string>, Date date, Numerator long, "
       "Denominator double")
    rows = {(r["Group"], r["Subgroup"], r["SEX"]) for r in standardise.standardisation_strata(crude, STUDY).collect()}
    assert rows == {("region", "North, East", "F"), ("region", "NotSpecified", "M"), ("Overall", "Overall", "M")}


def test_standardisation_needs_overall(spark):
    crude = spark.createDataFrame([], "Measure string, Condition string, `Group` string, Levels array<string>, "
                                      "Date date, Numerator long, Denominator double")
    with pytest.raises(ValueError):
        standardise.standardisation_strata(crude, STUDY.with_(standard_breakdowns=(("region", ("A", "B")),)))


def _dsr(spark, rows):
    return spark.createDataFrame([("Incidence", "BD_X", g, s, D, rate, var) for g, s, rate, var in rows],
                                 "Measure string, Condition string, `Group` string, Subgroup string, Date date, "
                                 "Rate double, DSR_Var double")


def test_ratio_and_zscore(spark):
    dsr = _dsr(spark, [("Overall", "Overall", 100.0, 25.0), ("region", "North", 200.0, 400.0)])
    r = compare.inequality_table(dsr, STUDY).first()
    assert r["Ratio"] == pytest.approx(2.0)
    assert r["SE"] == pytest.approx(0.111803, abs=1e-6)
    assert r["Z_Score"] == pytest.approx(6.199697, abs=1e-6)
    assert r["Ratio_CI_Lower"] == pytest.approx(1.606434, abs=1e-6)
    assert r["Ratio_CI_Upper"] == pytest.approx(2.489988, abs=1e-6)
    assert r["Expected"] == pytest.approx(200.0)


def test_geometric_mean(spark):
    def geo(values):
        df = spark.createDataFrame([("Incidence", "g", D, v) for v in values],
                                   "Measure string, `Group` string, Date date, Ratio double")
        return compare.ratios_by_year(df).first()["geo_mean"]
    assert geo([1.0, 2.0, 4.0]) == pytest.approx(2.0)
    assert geo([0.0, 2.0, 4.0]) == pytest.approx(math.sqrt(8))
    assert geo([0.0, 0.0]) is None


def test_se_from_variances(spark):
    dsr = _dsr(spark, [("Overall", "Overall", 3.0, 9.0), ("g", "a", 2.0, 4.0)])
    assert compare.inequality_table(dsr, STUDY).first()["SE"] == pytest.approx(math.sqrt(2))


def test_overall_zero_gives_null_ratio(spark):
    dsr = _dsr(spark, [("Overall", "Overall", 0.0, 0.0), ("g", "a", 2.0, 4.0)])
    r = compare.inequality_table(dsr, STUDY).first()
    assert r["Ratio"] is None and r["Z_Score"] is None


def test_suppress_crude_blanks_small_counts(spark):
    crude = spark.createDataFrame([
        ("Incidence", "BD_X", "Overall", "", D, 10, 500.0, 1.0, 0.5, 2.0),
        ("Incidence", "BD_X", "Overall", "", dt.date(2002, 1, 1), 11, 5.0, 1.0, 0.5, 2.0),
        ("Incidence", "BD_X", "Overall", "", dt.date(2003, 1, 1), 11, 500.0, 1.0, 0.5, 2.0),
    ], "Measure string, Condition string, `Group` string, Subgroup string, Date date, Numerator long, "
       "Denominator double, Rate double, Lower_CI double, Upper_CI double")
    out = {r["Date"].year: r for r in disclosure.suppress_crude(crude, 10).collect()}
    assert out[2001]["Numerator"] is None and out[2001]["Denominator"] == 500.0 and out[2001]["Rate"] is None
    assert out[2002]["Numerator"] == 11 and out[2002]["Denominator"] is None and out[2002]["Upper_CI"] is None
    assert out[2003]["Rate"] == 1.0


def test_suppress_standardised_blanks_variance_and_unmatched(spark):
    dsr = spark.createDataFrame([
        ("Incidence", "BD_X", "region", "North", D, 1.0, 0.5, 2.0, 3.0),
        ("Incidence", "BD_X", "region", "South", D, 1.0, 0.5, 2.0, 3.0),
        ("Incidence", "BD_X", "deprivation", "North", D, 1.0, 0.5, 2.0, 3.0),
    ], "Measure string, Condition string, `Group` string, Subgroup string, Date date, Rate double, "
       "Lower_CI double, Upper_CI double, DSR_Var double")
    totals = spark.createDataFrame([("Incidence", "BD_X", "region", "North", D, 11), ("Incidence", "BD_X", "deprivation", "North", D, 3)],
                                   "Measure string, Condition string, `Group` string, Subgroup string, Date date, cases long")
    out = {(r["Group"], r["Subgroup"]): r for r in disclosure.suppress_standardised(dsr, totals, 10).collect()}
    assert out[("region", "North")]["DSR_Var"] == 3.0
    assert out[("region", "South")]["DSR_Var"] is None
    assert out[("deprivation", "North")]["Rate"] is None


def test_publication_label(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("BD_ASTHMA",), ("BD_MEDI:CPRD_X:2",)], "Condition string")
    got = [r[0] for r in df.select(disclosure.publication_label(F.col("Condition"))).collect()]
    assert got == ["BDASTHMA", "CPRDX2"]
