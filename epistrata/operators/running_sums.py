"""Counts for many study dates at once, from the few dates at which something changes for a patient.

A patient is at risk, or under follow-up, for an unbroken run of periods or dates. So each row
adds one where its run begins, takes one away after it ends, and notes the days that it lacks in
the first and last period. Running sums over the dates then give every count, and the work per
row does not depend on how many dates there are.

Most patients never have a given condition. Their runs are the same for all conditions and are
counted once; rows with an event add the difference that it makes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import quote
from ..study import Study
from .columns import fill_strata

SUMS = ("running", "missing_days", "events")


class DateGrid:
    """Ascending dates, and how many of them have come by a given day, looked up by the day's number."""

    def __init__(self, dates: Sequence[dt.date]):
        self.dates = list(dates)
        passed, n = [], 0
        for day in range((dates[-1] - dates[0]).days + 1):
            n += dates[n] <= dates[0] + dt.timedelta(day) if n < len(dates) else 0
            passed.append(str(n))
        self._passed = F.split(F.lit(",".join(passed)), ",").cast("array<int>")        # a constant to the optimiser
        self._starts = F.split(F.lit(",".join(map(str, dates))), ",").cast("array<date>")

    def passed(self, day: Column) -> Column:
        offset = F.datediff(day, F.lit(self.dates[0]))
        return (F.when(offset < 0, 0).when(offset >= (self.dates[-1] - self.dates[0]).days, len(self.dates))
                .otherwise(F.get(self._passed, offset)))

    def date(self, number: Column) -> Column:
        return F.get(self._starts, number)


def _change(at: Column, running: int = 0, missing_days: Column | int = 0, events: int = 0) -> Column:
    values = (F.lit(running), F.lit(missing_days) if isinstance(missing_days, int) else missing_days, F.lit(events))
    return F.struct(at.cast("int").alias("at"), *(v.cast("long").alias(name) for v, name in zip(values, SUMS)))


def _run(first: Column, last: Column, holds: Column, sign: int, lacking: tuple[Column, Column] | None = None) -> Column:
    """Changes of a run from ``first`` to ``last``, if it ``holds`` and isn't empty."""
    changes = [_change(first, sign), _change(last + 1, -sign)]
    if lacking:
        changes += [_change(first, 0, sign * lacking[0]), _change(last, 0, sign * lacking[1])]
    return F.when(holds & (first <= last), F.array(*changes)).otherwise(F.array().cast(
        "array<struct<at: int, running: long, missing_days: long, events: long>>"))


def _at_risk(grid: DateGrid, index: Column, end: Column, event: Column | None, sign: int) -> Column:
    """The run of periods in which a row is at risk; ``grid`` holds their boundaries."""
    periods = len(grid.dates) - 1
    until = end if event is None else F.least(end, event)
    first = F.greatest(grid.passed(index) - 1, F.lit(0))
    last = F.least(grid.passed(until) - 1, F.lit(periods - 1))
    holds = index.isNotNull() & end.isNotNull() & (first < periods)
    if event is not None:
        holds = holds & (event > index)
    before = F.greatest(F.datediff(index, grid.date(first)), F.lit(0))
    after = F.greatest(F.datediff(grid.date(last + 1), until), F.lit(0))
    return _run(first, last, holds, sign, (before, after))


def _followed(grid: DateGrid, index: Column, end: Column, event: Column | None, sign: int) -> Column:
    """The run of dates on which a row is under follow-up and, with ``event``, has had it."""
    begin = index if event is None else F.greatest(index, event)
    return _run(grid.passed(F.date_sub(begin, 1)), grid.passed(end) - 1, index.isNotNull() & end.isNotNull(), sign)


def _summed(changes: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    return (changes.where(F.col("at") < n).groupBy(*map(quote, keys), "at").agg(*(F.sum(c).alias(c) for c in SUMS)))


def _running(parts: list[DataFrame], keys: Sequence[str], rows: DataFrame, n: int) -> DataFrame:
    """Sums of each date for all of ``rows``; ``running`` holds the sum up to that date."""
    zero = rows.select(*map(quote, keys), F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("at"),
                       *(F.lit(0).cast("long").alias(c) for c in SUMS))
    for part in parts:
        zero = zero.unionByName(part)
    up_to_date = Window.partitionBy(*map(quote, keys)).orderBy("at")                # one row per date
    return _summed(zero, keys, n).withColumn("running", F.sum("running").over(up_to_date))


def many_date_cells(cohort: DataFrame, study: Study, conditions: Sequence[str], strata: Sequence[str],
                    measures: Sequence[str]) -> DataFrame:
    """The rows of ``rates.rate_cells``, for any number of study dates."""
    strata = list(strata)
    base = fill_strata(cohort.select(quote(study.index_col), quote(study.end_col), *map(quote, strata), *map(quote, conditions)), strata)
    index, end, event = F.col(quote(study.index_col)), F.col(quote(study.end_col)), F.col("EVENT_DATE")
    keys = ["Condition", *strata]
    each = F.explode(F.array(*map(F.lit, conditions))).alias("Condition")
    rows = base.groupBy(*map(quote, strata)).agg(F.count("*").alias("rows")).where("rows > 0").select("*", each)
    dated = F.filter(F.array(*(F.struct(F.lit(c).alias("Condition"), F.col(quote(c)).alias("EVENT_DATE")) for c in conditions)),
                     lambda e: e["EVENT_DATE"].isNotNull())
    events = base.select(index, end, *map(quote, strata), F.inline(dated))
    out = []
    for measure in measures:
        if measure == "Incidence":
            periods = study.incidence_periods()
            grid, n = DateGrid([periods[0][0], *(b for _, b in periods)]), len(periods)
            during = grid.passed(event) - 1
            incident = during.between(0, n - 1) & (event > index) & (end >= grid.date(during))
            if not study.count_events_after_exit:
                incident = incident & (event <= end)
            case = F.when(incident, F.array(_change(during, events=1))).otherwise(F.array().cast(
                "array<struct<at: int, running: long, missing_days: long, events: long>>"))
            always, differs = _at_risk(grid, index, end, None, 1), F.concat(
                _at_risk(grid, index, end, event, 1), _at_risk(grid, index, end, None, -1), case)
        else:
            grid = DateGrid(study.prevalence_dates())
            n = len(grid.dates)
            always, differs = _followed(grid, index, end, None, 1), _followed(grid, index, end, event, 1)
        everyone = _summed(base.select(*map(quote, strata), F.inline(always)), strata, n)
        own = _summed(events.select("Condition", *map(quote, strata), F.inline(differs)), keys, n)
        date = grid.date(F.col("at"))
        if measure == "Incidence":
            found = _running([everyone.select("*", each), own], keys, rows, n).join(rows, keys)
            ends = grid.date(F.col("at") + 1)
            counts = (F.col("events"), F.datediff(ends, date) * F.col("running") - F.col("missing_days"),
                      F.col("rows") - F.col("running"), F.lit(None))
        else:
            people = _running([everyone.select("*", each)], keys, rows, n).withColumnRenamed("running", "population")
            found = _running([own], keys, rows, n).join(people.select(*map(quote, keys), "at", "population"), [*keys, "at"])
            ends, counts = F.lit(None), (F.col("running"), F.lit(None), F.lit(None), F.col("population"))
        names = ("Numerator", "days_at_risk", "rows_not_at_risk", "population")
        out.append(found.select(F.lit(measure).alias("Measure"), *map(quote, keys), date.alias("Date"), ends.cast("date").alias("period_end"),
                                *(c.cast("long").alias(name) for c, name in zip(counts, names))))
    return out[0] if len(out) == 1 else out[0].unionByName(out[1])
