"""Crude rates on a hand-worked boundary cohort and known limit values."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from epistrata.functions.stats import exact_poisson_limits
from epistrata.operators import rates as R
from epistrata.study import Study

D = dt.date

# Study 2001-01-01 to 2002-12-31 in yearly steps; one condition column BD_X.
STUDY = Study(incidence_start=D(2001, 1, 1), incidence_end=D(2002, 12, 31),
              prevalence_start=D(2001, 1, 1), prevalence_end=D(2002, 12, 31), breakdowns=(("SEX",),))

# Each row exercises one boundary rule (id, index, end, event, sex).
BOUNDARY = [
    ("1", D(2000, 1, 1), D(2005, 1, 1), None, "F"),             # at risk throughout
    ("2", D(2000, 1, 1), D(2005, 1, 1), D(2000, 6, 1), "F"),    # prevalent before the study
    ("3", D(2000, 1, 1), D(2005, 1, 1), D(2001, 7, 1), "M"),    # ordinary case, 181 days
    ("4", D(2001, 3, 1), D(2005, 1, 1), D(2001, 3, 1), "M"),    # event on entry: never incident
    ("5", D(2000, 1, 1), D(2005, 1, 1), D(2002, 1, 1), "F"),    # event on a boundary
    ("6", D(2000, 1, 1), D(2001, 4, 1), D(2001, 10, 1), "M"),   # event after exit still counts
    ("7", D(2000, 1, 1), D(2002, 1, 1), None, "F"),             # exit on a boundary
    ("8", D(2002, 1, 1), D(2005, 1, 1), None, None),            # entry on a boundary
    ("9", None, D(2005, 1, 1), None, "M"),                      # never in follow-up
]


@pytest.fixture(scope="module")
def cohort(spark):
    return spark.createDataFrame(BOUNDARY, "PATIENT_ID string, INDEX_DATE date, END_DATE date, BD_X date, SEX string")


def _overall(crude, measure):
    rows = crude.where(f"Measure = '{measure}' AND `Group` = 'Overall'").orderBy("Date").collect()
    return {r["Date"]: r for r in rows}


def test_boundary_incidence(cohort):
    crude = R.crude_rates(cohort, STUDY, ["BD_X"])
    inc = _overall(crude, R.INCIDENCE)
    assert set(inc) == {D(2001, 1, 1), D(2002, 1, 1)}
    assert (inc[D(2001, 1, 1)]["Numerator"], inc[D(2001, 1, 1)]["days_at_risk"],
            inc[D(2001, 1, 1)]["rows_not_at_risk"]) == (2, 1366, 4)
    assert (inc[D(2002, 1, 1)]["Numerator"], inc[D(2002, 1, 1)]["days_at_risk"],
            inc[D(2002, 1, 1)]["rows_not_at_risk"]) == (1, 730, 5)
    assert inc[D(2001, 1, 1)]["Denominator"] == pytest.approx(1366 / 365 + 4e-8, rel=1e-12)


def test_boundary_prevalence(cohort):
    crude = R.crude_rates(cohort, STUDY, ["BD_X"])
    prev = _overall(crude, R.PREVALENCE)
    got = {d: (r["Numerator"], r["Denominator"]) for d, r in prev.items()}
    assert got == {D(2001, 1, 1): (1, 6), D(2002, 1, 1): (4, 7), D(2003, 1, 1): (4, 6)}


def test_strict_exit_drops_event_after_end(cohort):
    crude = R.crude_rates(cohort, STUDY.with_(count_events_after_exit=False), ["BD_X"], breakdowns=())
    inc = _overall(crude, R.INCIDENCE)
    assert inc[D(2001, 1, 1)]["Numerator"] == 1


def test_subgroups_add_up_and_every_subgroup_gets_every_date(cohort):
    crude = R.crude_rates(cohort, STUDY, ["BD_X"]).cache()
    by_sex = crude.where("`Group` = 'SEX'")
    subgroups = {r["Subgroup"] for r in by_sex.collect()}
    assert subgroups == {"F", "M", "null"}
    assert by_sex.groupBy("Subgroup", "Measure").count().where("count != 2 AND Measure = 'Incidence'").count() == 0
    sums = {(r["Measure"], r["Date"]): r["s"] for r in by_sex.groupBy("Measure", "Date").sum("Numerator")
            .withColumnRenamed("sum(Numerator)", "s").collect()}
    for r in crude.where("`Group` = 'Overall'").collect():
        assert sums[(r["Measure"], r["Date"])] == r["Numerator"]


def test_zero_denominator_gives_null_rate(spark):
    empty = spark.createDataFrame([("1", D(1990, 1, 1), D(1991, 1, 1), None, "F")],
                                  "PATIENT_ID string, INDEX_DATE date, END_DATE date, BD_X date, SEX string")
    crude = R.crude_rates(empty, STUDY, ["BD_X"], breakdowns=())
    for r in crude.where("Measure = 'Prevalence'").collect():
        assert r["Denominator"] == 0 and r["Rate"] is None and r["Lower_CI"] is None


def test_repartitioning_changes_nothing(cohort):
    a = sorted(map(tuple, R.crude_rates(cohort, STUDY, ["BD_X"]).drop("Levels").collect()))
    b = sorted(map(tuple, R.crude_rates(cohort.repartition(7), STUDY, ["BD_X"]).drop("Levels").collect()))
    assert a == b


@pytest.mark.parametrize("count,lower,upper", [
    (0, None, 3.688879), (1, 0.025318, 5.571643), (5, 1.623486, 11.668332), (9, 4.115373, 17.084803)])
def test_exact_limits(count, lower, upper):
    lo, hi = exact_poisson_limits(count)
    assert (lo is None) == (lower is None)
    if lower is not None:
        assert lo == pytest.approx(lower, abs=1e-6)
    assert hi == pytest.approx(upper, abs=1e-6)


@pytest.mark.parametrize("count,lower,upper", [
    (0, None, 3.688879), (1, 0.025318, 5.571643), (9, 4.115373, 17.084803),
    (10, 4.787450, 18.391459), (25, 16.174266, 36.906451), (100, 81.362105, 121.627938)])
def test_limit_columns(spark, count, lower, upper):
    from pyspark.sql import functions as F

    from epistrata.functions.stats import poisson_limit_columns
    lo, hi = poisson_limit_columns(F.col("o"))
    row = spark.createDataFrame([(count,)], "o long").select(lo.alias("lo"), hi.alias("hi")).first()
    assert (row["lo"] is None) == (lower is None)
    if lower is not None:
        assert row["lo"] == pytest.approx(lower, abs=1e-6)
    assert row["hi"] == pytest.approx(upper, abs=1e-6)


def test_monthly_grid_accumulates_clipping():
    from epistrata.functions.dates import calendar_boundaries
    b = calendar_boundaries(D(2001, 1, 31), D(2001, 4, 30), months=1)
    assert b == [D(2001, 1, 31), D(2001, 2, 28), D(2001, 3, 28), D(2001, 4, 28)]
    monthly = Study(step_years=0, step_months=1)
    periods = monthly.incidence_periods()
    assert periods[0] == (D(2001, 1, 1), D(2001, 2, 1)) and periods[-1] == (D(2003, 12, 1), D(2004, 1, 1))


def test_study_from_mapping():
    s = Study.from_mapping({"incidence_start": "2001-01-01", "incidence_end": "2001-12-31", "step_months": 3,
                            "step_years": 0, "breakdowns": ["SEX", ["AGE_CATEGORY", "SEX"]],
                            "standard_breakdowns": {"Overall": ["AGE_CATEGORY", "SEX"]}})
    assert s.breakdowns == (("SEX",), ("AGE_CATEGORY", "SEX"))
    assert [a for a, _ in s.incidence_periods()] == [D(2001, 1, 1), D(2001, 4, 1), D(2001, 7, 1), D(2001, 10, 1)]
    with pytest.raises(ValueError):
        Study.from_mapping({"no_such_setting": 1})


@pytest.mark.parametrize("after_exit", [True, False])
def test_many_dates_give_the_same_cells_as_a_column_each(spark, monkeypatch, after_exit):
    rng = random.Random(3)

    def day():
        return None if rng.random() < 0.1 else D(2000, 1, 1) + dt.timedelta(rng.randint(0, 1600))

    odd = [D(2001, 1, 1), D(2000, 12, 31), D(2003, 12, 31), D(2004, 1, 1), D(2002, 2, 1)]
    rows = [(day(), day(), day(), rng.choice([None, day()]), None, rng.choice(["F", "M", "", None])) for _ in range(400)]
    rows += [(a, b, c, a, None, "F") for a in odd for b in odd for c in odd]
    cohort = spark.createDataFrame(rows, "INDEX_DATE date, END_DATE date, BD_X date, BD_Y date, BD_NEVER date, SEX string")
    study = Study(step_years=0, step_months=1, count_events_after_exit=after_exit, prevalence_start=D(2001, 1, 31))
    found = {}
    for most in (0, 1000):
        monkeypatch.setattr(R, "MOST_DATE_COLUMNS", most)
        for strata in ((), ("SEX",)):
            cells = R.rate_cells(cohort, study, ["BD_X", "BD_Y", "BD_NEVER"], strata)
            found[most, strata] = cells.columns, sorted(map(str, cells.collect()))
    assert found[0, ()] == found[1000, ()] and found[0, ("SEX",)] == found[1000, ("SEX",)]
    assert len(found[0, ()][1]) == 3 * (36 + 36)
