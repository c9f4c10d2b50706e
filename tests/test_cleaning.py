"""Cleaning operators: keys, headers, deduplication, merging, recodes and bands."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epistrata.functions.dates import parse_date
from epistrata.functions.names import condition_key
from epistrata.operators import columns as C
from epistrata.operators import linkage as L
from epistrata.operators.dedup import deduplicate


@pytest.mark.parametrize("name", ["BD_MEDI__CPRD_ACTINIC_KERATOSIS", "BD_MEDI__CPRDAURUM_ACTINICKERATOSIS__2",
                                  "CPRD_ACTINIC_KERATOSIS", "cprdaurum_actinickeratosis", " CPRD_ACTINIC_KERATOSIS "])
def test_condition_key(name):
    assert condition_key(name) == "ACTINICKERATOSIS"


def test_strict_dates(spark):
    values = ["2001-03-15", "2002-02-30", "15/03/2001", "0000-00-00", " 2001-03-15", "2001-3-15", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_date(F.col("v"))).collect()]
    assert got == [dt.date(2001, 3, 15)] + [None] * 7


def test_normalise_columns(spark):
    df = spark.createDataFrame([("1", "a", "b", "c", "d", "e")],
                               ["PATIENT_ID ", "BD_MEDI__CPRDAURUM_COPD__4", "BD_MEDI__CPRDAURUM_COPD__7",
                                "B_MEDI__CPRDAURUM_COPD__4", "B__TRANSFER_OUT", "SEX"])
    out = C.normalise_columns(df)
    assert out.columns == ["PATIENT_ID", "BD_MEDI__CPRDAURUM_COPD", "SEX"]
    assert out.first()["BD_MEDI__CPRDAURUM_COPD"] == "a"


def test_deduplicate(spark):
    ts = dt.datetime.fromisoformat
    rows = [
        ("1", "x", ts("2008-01-01 00:00:00")), ("1", "x", ts("2008-01-01 00:00:00")),  # exact repeat
        ("2", "old", ts("2008-01-01 00:00:00")), ("2", "new", ts("2008-02-01 00:00:00")),  # re-sent
        ("3", "a", ts("2008-03-01 00:00:00")), ("3", "b", ts("2008-03-01 00:00:00")),  # conflict
        ("4", None, ts("2008-03-01 00:00:00")), ("4", "", ts("2008-03-01 00:00:00")),  # NULL differs from ''
        ("5", None, ts("2008-03-01 00:00:00")), ("5", None, ts("2008-03-01 00:00:00")),  # NULL equals NULL
    ]
    df = spark.createDataFrame(rows, "PATIENT_ID string, V string, RECEIVED_AT timestamp")
    d = deduplicate(df)
    kept = {r["PATIENT_ID"]: r["V"] for r in d.kept.collect()}
    assert kept == {"1": "x", "2": "new", "5": None}
    assert sorted(r[0] for r in d.conflicting_ids.collect()) == ["3", "4"]
    assert d.conflicting_rows(df, "PATIENT_ID").count() == 4


def test_coalesce_sources_first_non_null_and_names(spark):
    df = spark.createDataFrame([("1", "2001-01-01", None, "2002-01-01", "x", None)],
                               "PATIENT_ID string, BD_MEDI__CPRDAURUM_ATRIALFIBRILLATION string, "
                               "BD_MEDI__CPRDAURUM_OSTEOPOROSIS string, BD_MEDI__CPRD_ATRIAL_FIBRILLATION string, "
                               "SEX string, BD_MEDI__CPRD_GOUT string")
    out = C.coalesce_sources(df)
    assert out.columns == ["PATIENT_ID", "BD_ATRIAL_FIBRILLATION", "BD_GOUT", "BD_OSTEOPOROSIS", "SEX"]
    r = out.first()
    assert r["BD_ATRIAL_FIBRILLATION"] == "2001-01-01" and r["BD_OSTEOPOROSIS"] is None


def test_combine_levels_chain(spark):
    rules = [("South", ["London", "South East"]), ("England", ["South", "East of England"])]
    df = spark.createDataFrame([("London",), ("South",), ("Wales",), (None,), ("london",)], "REGION string")
    got = [r[0] for r in C.combine_levels(df, "REGION", rules).collect()]
    assert got == ["England", "England", "Wales", None, "london"]


def test_quintiles_and_bands(spark):
    df = spark.createDataFrame([(" 4",), ("10 ",), ("07",), ("NA",), ("11",), (None,), ("1",)], "IMD_DECILE string")
    got = [r[0] for r in C.decile_to_quintile(df).select("IMD_QUINTILE").collect()]
    assert got == ["Q2", "Q5 (least deprived)", "Q4", None, None, None, "Q1 (most deprived)"]
    ages = spark.createDataFrame([(17,), (18,), (None,)], "AGE int")
    assert [r[0] for r in C.threshold_band(ages).select("AGE_BINARY").collect()] == ["Under 18", "18 and over", None]


def test_earliest_date_ignores_single_member(spark):
    d = dt.date
    df = spark.createDataFrame([("1", d(2001, 1, 1), None, d(2000, 1, 1))], "PATIENT_ID string, A date, B date, G date")
    out = C.earliest_date(df, {"AB": ["A", "B"], "GG": ["G"]})
    assert out.columns == ["PATIENT_ID", "G", "AB"]
    assert out.first()["AB"] == d(2001, 1, 1)


def test_drop_migrated_keeps_null_practice(spark):
    a = spark.createDataFrame([("1", "p2"), ("2", None), ("3", "p4")], "PATIENT_ID string, PRACTICE_ID string")
    b = spark.createDataFrame([("9", "p100004")], "PATIENT_ID string, PRACTICE_ID string")
    m = spark.createDataFrame([(2, 100003, 0), (2, 100004, 3), (4, 100005, 1)], "pracid_a long, pracid_b long, line_no long")
    kept = sorted(r[0] for r in L.drop_migrated(a, b, m).collect())
    assert kept == ["2", "3"]


def test_link_one_to_one_rejects_duplicate_keys(spark):
    left = spark.createDataFrame([("1", "F")], "PATIENT_ID string, SEX string")
    right = spark.createDataFrame([(1, "M"), (1, "F")], "patid long, SEX string")
    with pytest.raises(ValueError):
        L.link_one_to_one(left, right, "PATIENT_ID", "patid")
    ok = L.link_one_to_one(left, right.limit(1), "PATIENT_ID", "patid")
    assert ok.columns == ["PATIENT_ID", "SEX", "SEX_right"]


def test_link_deprivation_last_line_wins_and_cleans(spark):
    cohort = spark.createDataFrame([("11", "p3"), ("12", "p9")], "PATIENT_ID string, PRACTICE_ID string")
    pat = spark.createDataFrame([(11, " 4", 0), (11, "7", 5)], "patid long, imd_decile string, line_no long")
    prac = spark.createDataFrame([(3, "(3)", 1), (3, "decile-9", 0)], "pracid long, imd_decile string, line_no long")
    out = {r["PATIENT_ID"]: r for r in L.link_deprivation(cohort, [pat], [prac]).collect()}
    assert out["11"]["IMD_patid"] == "7" and out["11"]["IMD_pracid"] == "3"
    assert out["12"]["IMD_patid"] is None and out["12"]["IMD_pracid"] is None
