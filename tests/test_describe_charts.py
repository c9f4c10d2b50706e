"""Table 1 statistics and chart data against brute-force computations in pandas."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest

from epistrata.functions.stats import chi2_upper_tail, student_t_two_sided
from epistrata.operators import charts, describe

ARMS = ["18 and over", "Under 18"]


@pytest.fixture(scope="module")
def people():
    """Generated rows with missing values, repeated values and a rare level."""
    rng = random.Random(7)
    rows = []
    for i in range(400):
        rows.append({
            "arm": None if i % 37 == 0 else ARMS[i % 3 == 0],
            "colour": rng.choice(["red", "blue", "blue", "green", None, "MISSING"]),
            "size": rng.choice(["S", "M"]) if i != 5 else "XL",
            "age": None if i % 13 == 0 else rng.randint(0, 90),
            "days": None if i % 4 == 0 else rng.choice([0, 1, 1, 2, 3, 5, 8, 40]),
            "region": rng.choice(["North", "South", None]),
            "sex": rng.choice(["F", "M"]),
        })
    return pd.DataFrame(rows)


@pytest.fixture(scope="module")
def frame(spark, people):
    schema = "arm string, colour string, size string, age int, days int, region string, sex string"
    def clean(v):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return None
        return int(v) if isinstance(v, float) else v
    return spark.createDataFrame([tuple(clean(v) for v in r) for r in people.astype(object).itertuples(index=False)],
                                 schema)


def test_categorical_summary(frame, people):
    masked = describe.mask_missing(frame, ["colour"])
    got = {(r["variable"], r["arm"], r["level"]): r for r in
           describe.categorical_summary(masked, ["colour", "size"], "arm").collect()}
    p = people[people.arm.notna()].copy()
    p["colour"] = p.colour.where(~p.colour.isin(["MISSING", "", "null", "none"]))
    for var in ("colour", "size"):
        for arm, g in p.groupby("arm"):
            missing = int(g[var].isna().sum())
            for level, n in g[var].value_counts().items():
                r = got[(var, arm, level)]
                assert (r["n"], r["n_missing"], r["group_total"]) == (n, missing, len(g))
                assert r["percent"] == pytest.approx(100 * n / (len(g) - missing))
    assert len(got) == sum(p[p.arm == a][v].nunique() for a in ARMS for v in ("colour", "size"))


def test_numeric_summary(frame, people):
    got = {(r["variable"], r["arm"]): r for r in describe.numeric_summary(frame, ["age", "days"], "arm").collect()}
    p = people[people.arm.notna()]
    for var in ("age", "days"):
        for arm, g in p.groupby("arm"):
            v = g[var].dropna().astype(float)
            r = got[(var, arm)]
            assert r["mean"] == pytest.approx(v.mean())
            assert r["sd"] == pytest.approx(v.std(ddof=1))
            assert r["median"] == pytest.approx(float(np.median(v)))
            assert (r["min"], r["max"]) == (v.min(), v.max())
            assert (r["n_missing"], r["group_total"]) == (int(g[var].isna().sum()), len(g))


def test_chi_square(frame, people):
    got = {r["variable"]: r for r in describe.chi_square(frame, ["size", "region"], "arm").collect()}
    p = people[people.arm.notna()]
    for var in ("size", "region"):
        table = pd.crosstab(p[var], p.arm).to_numpy(dtype=float)
        expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
        df = (table.shape[0] - 1) * (table.shape[1] - 1)
        dev = np.abs(table - expected)
        if df == 1:
            dev = np.maximum(dev - 0.5, 0)
        stat = float((dev ** 2 / expected).sum())
        assert got[var]["statistic"] == pytest.approx(stat)
        assert got[var]["df"] == df
        assert got[var]["p_value"] == pytest.approx(chi2_upper_tail(stat, df))


def test_t_test(frame, people):
    got = {r["variable"]: r for r in describe.t_test(frame, ["age"], "arm").collect()}
    p = people[people.arm.notna()]
    a = p[p.arm == ARMS[0]].age.dropna().astype(float)
    b = p[p.arm == ARMS[1]].age.dropna().astype(float)
    sp2 = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (len(a) + len(b) - 2)
    t = (a.mean() - b.mean()) / math.sqrt(sp2 * (1 / len(a) + 1 / len(b)))
    assert got["age"]["statistic"] == pytest.approx(t)
    assert got["age"]["df"] == len(a) + len(b) - 2
    assert got["age"]["p_value"] == pytest.approx(student_t_two_sided(t, len(a) + len(b) - 2))


def test_p_value_functions():
    assert chi2_upper_tail(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert chi2_upper_tail(11.070497693516351, 5) == pytest.approx(0.05, abs=1e-9)
    assert student_t_two_sided(2.2281388519649385, 10) == pytest.approx(0.05, abs=1e-9)
    assert student_t_two_sided(1.959963984540054, 10 ** 7) == pytest.approx(0.05, abs=1e-6)


def test_box_stats(frame, people):
    got = {(r["region"], r["sex"]): r for r in charts.box_stats(frame, "days", "region", "sex").collect()}
    p = people.assign(region=people.region.fillna("null"))
    p = p[p.days.notna()]
    for (region, sex), g in p.groupby(["region", "sex"]):
        v = np.sort(g.days.astype(float).to_numpy())
        q1, med, q3 = np.percentile(v, [25, 50, 75])
        iqr = q3 - q1
        lo, hi = v[v >= q1 - 1.5 * iqr].min(), v[v <= q3 + 1.5 * iqr].max()
        r = got[(region, sex)]
        assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
        assert (r["whisker_lo"], r["whisker_hi"]) == (lo, hi)
        assert r["n_outliers"] == int(((v < lo) | (v > hi)).sum()) and r["n"] == len(v)


def test_approx_box_stats_ranks(frame, people):
    for r in charts.approx_box_stats(frame, "days", "region", "sex").collect():
        p = people.assign(region=people.region.fillna("null"))
        v = np.sort(p[(p.region == r["region"]) & (p.sex == r["sex"]) & p.days.notna()].days.to_numpy(float))
        assert r["n"] == len(v)
        for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            ranks = np.nonzero(v == r[name])[0]
            assert len(ranks) and min(abs(k + 1 - q * len(v)) for k in ranks) <= max(1, 0.01 * len(v)) + 1


def test_histogram(frame, people):
    got = charts.histogram(frame, "age", "sex", bins=20).collect()
    v = people[people.age.notna()]
    lo, hi = v.age.min(), v.age.max()
    width = (hi - lo) / 20
    bins = np.minimum(np.floor((v.age - lo) / width) + 1, 20).astype(int)
    want = pd.Series(1, index=pd.MultiIndex.from_arrays([v.sex, bins])).groupby(level=[0, 1]).sum()
    assert {(r["Group"], r["bin_no"]): r["n"] for r in got} == {k: int(n) for k, n in want.items()}
    assert sum(r["n"] for r in got) == len(v)


def test_series_pages(spark):
    import datetime as dt
    rows = [("Incidence", "BD_X", "PRACTICE", str(s), dt.date(2001, 1, 1), float(s), None) for s in (10, 9, 100, 2, 1, 3, 4, 5)]
    series = spark.createDataFrame(rows, "Measure string, Condition string, `Group` string, Subgroup string, "
                                         "Date date, Rate double, Upper_CI double")
    got = {r["Subgroup"]: (r["rank"], r["page"], r["page_hi"]) for r in charts.series_pages(series, k=3).collect()}
    assert got["1"] == (1, 1, 3.0) and got["4"] == (4, 2, 9.0) and got["100"] == (8, 3, 100.0)
