"""Disclosure control of totals, against a plain search over the sums of the published tables."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict

import numpy as np
import pytest

from epistrata.operators.protection import SumNetwork, disclosure_audit, protect_crude
from epistrata.plans import jobs
from epistrata.plans.stages import study_run

KEYS = ["Measure", "Condition", "Group", "Subgroup", "Date"]
BREAKDOWNS = (("SEX",), ("REGION",), ("SEX", "REGION"))
DAY = dt.date(2001, 1, 1)


def narrowed(cells: dict, columns: dict, most: float) -> dict:
    """Ranges of one network by repeated passes over its sums; None marks a blanked count."""
    span = {c: (0, most) if n is None else (n, n) for c, n in cells.items()}
    sums = []
    for whole, finer in itertools.permutations(columns, 2):
        if set(columns[whole]) <= set(columns[finer]):
            at = [columns[finer].index(c) for c in columns[whole]]
            for cell in [c for c in cells if c[0] == whole]:
                sums.append((cell, [c for c in cells if c[0] == finer and tuple(c[1][i] for i in at) == cell[1]]))
    while True:
        before = dict(span)
        for total, parts in sums:
            low, high = (sum(span[p][i] for p in parts) for i in (0, 1))
            span[total] = max(span[total][0], low), min(span[total][1], high)
            for part in parts:
                rest = [sum(span[p][i] for p in parts if p != part) for i in (0, 1)]
                span[part] = max(span[part][0], span[total][0] - rest[1]), min(span[part][1], span[total][1] - rest[0])
        if span == before:
            return span


def table(spark, counts: dict):
    """Publishable rows of counts by sex and region, with every total; 10 or less is blanked."""
    cells = defaultdict(int)
    for (sex, region), n in counts.items():
        for key in (("Overall", ()), ("SEX", (sex,)), ("REGION", (region,)), ("SEX, REGION", (sex, region))):
            cells[key] += n
    rows = [("Incidence", "BD_A", group, ", ".join(levels), DAY, n if n > 10 else None, 50.0, 1.5, 1.0, 2.0, list(levels))
            for (group, levels), n in cells.items()]
    return cells, spark.createDataFrame(rows, "Measure string, Condition string, Group string, Subgroup string, Date date, "
                                              "Numerator long, Denominator double, Rate double, Lower_CI double, Upper_CI double, "
                                              "Levels array<string>")


def test_a_count_is_worked_out_from_its_total(spark):
    cells, rows = table(spark, {("F", "North"): 40, ("M", "North"): 4, ("F", "South, West"): 30, ("M", "South, West"): 60})
    found = {r.Subgroup: (r.min_cases, r.max_cases, r.disclosed) for r in disclosure_audit(rows, BREAKDOWNS, 10).collect()}
    assert found == {"M, North": (4, 4, True)}
    safe = protect_crude(rows, BREAKDOWNS).collect()
    hidden = {r.Subgroup for r in safe if r.Numerator is None}
    assert hidden == {"M, North", "F, North", "M, South, West", "F, South, West"}      # a rectangle is the least that helps
    assert all(r.Denominator == 50 and (r.Rate is None) == r.secondary for r in safe)


def test_safe_tables_gain_no_blanks_and_zeros_are_protected(spark):
    _, rows = table(spark, {("F", "North"): 1, ("M", "North"): 2})
    assert not protect_crude(rows, BREAKDOWNS).where("secondary").count()
    _, rows = table(spark, {("F", "North"): 0, ("M", "North"): 25})
    assert {r.Subgroup: r.disclosed for r in disclosure_audit(rows, BREAKDOWNS, 10).collect()} == {"F": True, "F, North": True}
    protected = protect_crude(rows, BREAKDOWNS)
    assert disclosed_small_counts(protected.collect(), rows.collect(), BREAKDOWNS) == set()


def test_no_rows_and_contradicting_counts(spark):
    _, rows = table(spark, {("F", "North"): 40, ("M", "North"): 4})
    assert disclosure_audit(rows.limit(0), BREAKDOWNS, 10).count() == 0 == protect_crude(rows.limit(0), BREAKDOWNS).count()
    network = SumNetwork([("Overall", ()), ("SEX", ("F",))], BREAKDOWNS)
    with pytest.raises(ValueError, match="contradict"):
        network.ranges(np.array([20.0, 30.0]), np.array([False, False]))


def networks(rows):
    """Cells of each measure, condition and date."""
    found = defaultdict(dict)
    for r in rows:
        found[r.Measure, r.Condition, r.Date][r.Group, tuple(r.Levels)] = r.Numerator
    return found


def disclosed_small_counts(protected, published, breakdowns, spared=None) -> set:
    """Small counts that the plain search works out; ``spared`` is a row whose blank is taken back."""
    columns = {"Overall": (), **{", ".join(b): tuple(b) for b in breakdowns}}
    small, found = networks(published), set()
    for name, cells in networks(protected).items():
        if spared:
            if name != (spared.Measure, spared.Condition, spared.Date):
                continue
            cells = {**cells, (spared.Group, tuple(spared.Levels)): spared.Numerator}
        span = narrowed(cells, columns, float("inf"))
        found |= {(name, c) for c, n in small[name].items() if n is None and span[c][0] == span[c][1]}
    return found


@pytest.mark.parametrize("seed", range(6))
def test_both_laws_hold_for_random_tables(spark, seed):
    rng = np.random.default_rng(seed)
    counts = {(s, r): int(rng.choice([0, 3, 9, 12, 30, 200])) for s in "FMI" for r in ("North", "South", "East", "null")}
    cells, rows = table(spark, counts)
    for r in disclosure_audit(rows, BREAKDOWNS, 10).collect():
        true = next(n for (group, levels), n in cells.items() if group == r.Group and ", ".join(levels) == r.Subgroup)
        assert r.min_cases <= true <= r.max_cases
    published = rows.collect()
    protected = protect_crude(rows, BREAKDOWNS).collect()
    assert disclosed_small_counts(protected, published, BREAKDOWNS) == set()
    before = {(r.Group, r.Subgroup): r for r in published}
    for row in protected:
        if row.secondary:
            assert disclosed_small_counts(protected, published, BREAKDOWNS, before[row.Group, row.Subgroup])


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_published_tables_of_the_study(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    run = study_run(spark, tables)
    columns = {"Overall": (), **{", ".join(b): b for b in run.study.breakdowns}}
    published = run.suppressed_crude()
    want = {}
    some = published.where("Condition in ('BD_ASTHMA', 'BD_GOUT') and year(Date) = 2002").collect()
    for (measure, condition, date), cells in networks(some).items():
        for (group, levels), (low, high) in narrowed(cells, columns, 10).items():
            if cells[group, levels] is None:
                want[measure, condition, group, ", ".join(levels), date] = (low, high, low == high)
    found = {tuple(r[k] for k in KEYS): r for r in jobs.disclosure_audit(spark, tables).collect()}
    assert {k: tuple(found[k])[5:] for k in want} == want
    true = {tuple(r[k] for k in KEYS): r.Numerator for r in jobs.crude_rates(spark, tables).collect()}
    assert all(r.min_cases <= true[k] <= r.max_cases for k, r in found.items())
    safe = jobs.protected_crude_rates(spark, tables)
    assert safe.columns == [*KEYS, "Numerator", "Denominator", "Rate", "Lower_CI", "Upper_CI", "secondary"]
    rest = safe.where("not secondary").drop("secondary")
    assert rest.exceptAll(published.drop("Levels")).count() == 0 and safe.count() == published.count()
    assert {r.Measure for r in safe.collect()} == {"Incidence", "Prevalence"}
    assert run.table("Protected/inc_crude").count() + run.table("Protected/prev_crude").count() == safe.count()
