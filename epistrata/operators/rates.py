"""Crude incidence and point prevalence.

Plan shape, for any number of conditions, dates and breakdowns:

1. one scan of the cohort, projected to the follow-up dates, the strata and the
   condition dates;
2. conditions are unpivoted to rows ``(Condition, EVENT_DATE)`` (narrow for hundreds of
   conditions), while the study dates stay columns of one aggregate: per date, the
   conditional counts and sums of the rules below;
3. that aggregate is keyed by condition and the finest strata (the union of all
   breakdown columns), so Spark pre-aggregates it map-side and shuffles only cells:
   a practice holding a tenth of all rows adds one row per map task, not its rows;
4. the cells are stacked to one row per study date, and grouping sets over the cells
   give the Overall rows and every breakdown in one more (small) aggregate.

Rules, with I = INDEX_DATE, X = END_DATE, E = the condition's date, NULL comparisons
false. For a period [a, b): a row overlaps when X >= a and I < b; it is incident when it
overlaps, a <= E < b and E > I; at risk when it overlaps and (E is NULL or (E >= a and
E > I)); its days at risk are least(X, E, b) - greatest(I, a), a NULL E skipped.
Denominator = sum(days at risk) / (b - a) + constant x rows not at risk. At a
prevalence date d a row is in follow-up when I <= d and X >= d, prevalent when also
E <= d. Days are summed as integers and divided once, so results do not depend on how
the rows are partitioned.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import quote
from ..functions.stats import poisson_limit_columns
from ..study import OVERALL, Study
from .columns import fill_strata
from .running_sums import many_date_cells

INCIDENCE = "Incidence"
PREVALENCE = "Prevalence"
# Study dates up to this many are columns of one aggregate.
MOST_DATE_COLUMNS = 12


def _d(value: dt.date) -> Column:
    return F.lit(value)


def strata_union(breakdowns: Sequence[Sequence[str]]) -> list[str]:
    cols: list[str] = []
    for b in breakdowns:
        for c in b:
            if c not in cols:
                cols.append(c)
    return cols


def condition_columns_of(cohort: DataFrame, prefix: str = "BD_") -> list[str]:
    return [c for c in cohort.columns if c.startswith(prefix)]


def stack_conditions(cohort: DataFrame, conditions: Sequence[str], ids: Sequence[str]) -> DataFrame:
    """One row per cohort row and condition: ``Condition`` (the column name) and ``EVENT_DATE``."""
    return cohort.unpivot([quote(c) for c in ids], [quote(c) for c in conditions], "Condition", "EVENT_DATE")


def incidence_flags(study: Study, a: dt.date, b: dt.date, index: Column, end: Column, event: Column):
    overlaps = (end >= _d(a)) & (index < _d(b))
    incident = overlaps & (event >= _d(a)) & (event < _d(b)) & (event > index)
    if not study.count_events_after_exit:
        incident = incident & (event <= end)
    at_risk = overlaps & (event.isNull() | ((event >= _d(a)) & (event > index)))
    days = F.datediff(F.least(end, event, _d(b)), F.greatest(index, _d(a)))
    return incident, at_risk, days


def cell_aggregate(rows: DataFrame, study: Study, conditions: Sequence[str], strata: Sequence[str] = (),
                   measures: Sequence[str] = (INCIDENCE, PREVALENCE)) -> DataFrame:
    """The one aggregate of the rate work: one row per condition and strata values.

    Study dates are columns (``in<k>``, ``id<k>``, ``ir<k>`` per incidence period and
    ``pn<k>``, ``pp<k>`` per prevalence date) plus ``rows``. It is a plain streaming-safe
    aggregate, so the same function serves batch and Structured Streaming.
    """
    strata = list(strata)
    base = fill_strata(rows.select(quote(study.index_col), quote(study.end_col),
                                   *[quote(s) for s in strata], *[quote(c) for c in conditions]), strata)
    stacked = stack_conditions(base, conditions, [study.index_col, study.end_col, *strata])
    i, x, e = F.col(quote(study.index_col)), F.col(quote(study.end_col)), F.col("EVENT_DATE")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for k, (a, b) in enumerate(study.incidence_periods() if INCIDENCE in measures else []):
        incident, at_risk, days = incidence_flags(study, a, b, i, x, e)
        aggs += [F.count_if(incident).alias(f"in{k}"),
                 F.sum(F.when(at_risk, days)).alias(f"id{k}"),
                 F.count_if(at_risk).alias(f"ir{k}")]
    for k, d in enumerate(study.prevalence_dates() if PREVALENCE in measures else []):
        in_fu = (i <= _d(d)) & (x >= _d(d))
        aggs += [F.count_if(in_fu & (e <= _d(d))).alias(f"pn{k}"),
                 F.count_if(in_fu).alias(f"pp{k}")]
    return stacked.groupBy("Condition", *[quote(s) for s in strata]).agg(*aggs)


def stack_cells(wide: DataFrame, study: Study, strata: Sequence[str] = (),
                measures: Sequence[str] = (INCIDENCE, PREVALENCE)) -> DataFrame:
    """One row per measure, condition, strata values and study date from ``cell_aggregate``."""
    strata = list(strata)
    entries = []
    for k, (a, b) in enumerate(study.incidence_periods() if INCIDENCE in measures else []):
        entries.append(F.struct(F.lit(INCIDENCE).alias("Measure"), _d(a).alias("Date"), _d(b).alias("period_end"),
                                F.col(f"in{k}").alias("Numerator"),
                                F.coalesce(F.col(f"id{k}").cast("long"), F.lit(0).cast("long")).alias("days_at_risk"),
                                (F.col("rows") - F.col(f"ir{k}")).alias("rows_not_at_risk"),
                                F.lit(None).cast("long").alias("population")))
    for k, d in enumerate(study.prevalence_dates() if PREVALENCE in measures else []):
        entries.append(F.struct(F.lit(PREVALENCE).alias("Measure"), _d(d).alias("Date"),
                                F.lit(None).cast("date").alias("period_end"),
                                F.col(f"pn{k}").alias("Numerator"), F.lit(None).cast("long").alias("days_at_risk"),
                                F.lit(None).cast("long").alias("rows_not_at_risk"),
                                F.col(f"pp{k}").alias("population")))
    long = wide.select("Condition", *[quote(s) for s in strata], F.inline(F.array(*entries)))
    return long.select("Measure", "Condition", *[quote(s) for s in strata], "Date", "period_end", "Numerator",
                       "days_at_risk", "rows_not_at_risk", "population")


def rate_cells(cohort: DataFrame, study: Study, conditions: Sequence[str],
               strata: Sequence[str] = (), measures: Sequence[str] = (INCIDENCE, PREVALENCE)) -> DataFrame:
    """Fine-grained counts: one row per measure, condition, strata values and study date.

    Columns: Measure, Condition, strata..., Date, period_end (incidence only), Numerator,
    days_at_risk, rows_not_at_risk (incidence), population (prevalence). Every strata
    combination present in the cohort gets every date, zeros included. Many dates, such as months,
    are counted by running sums instead of a column each.
    """
    dates = [len(study.incidence_periods()) if m == INCIDENCE else len(study.prevalence_dates()) for m in measures]
    if min(dates, default=0) > MOST_DATE_COLUMNS:
        return many_date_cells(cohort, study, conditions, strata, measures)
    return stack_cells(cell_aggregate(cohort, study, conditions, strata, measures), study, strata, measures)


def rates_from_cell_aggregate(wide: DataFrame, study: Study, breakdowns: Sequence[Sequence[str]] | None = None,
                              include_overall: bool = True,
                              measures: Sequence[str] = (INCIDENCE, PREVALENCE)) -> DataFrame:
    """Crude rates from a ``cell_aggregate`` result (used by the streaming form)."""
    breakdowns = [tuple(b) for b in (study.breakdowns if breakdowns is None else breakdowns)]
    cells = stack_cells(wide, study, strata_union(breakdowns), measures)
    return add_rates(roll_up_cells(cells, breakdowns, include_overall), study)


def _grouping_bits(cols: Sequence[str], subset: Sequence[str]) -> int:
    n = len(cols)
    return sum(1 << (n - 1 - i) for i, c in enumerate(cols) if c not in subset)


def roll_up_cells(cells: DataFrame, breakdowns: Sequence[Sequence[str]], include_overall: bool = True) -> DataFrame:
    """Overall and breakdown totals from fine-grained cells, in one grouping-sets aggregate.

    Adds ``Group`` (column names joined with ', '), ``Subgroup`` (values joined likewise,
    '' for Overall) and ``Levels`` (the values as an array, kept for standardisation).
    Breakdowns that name the same columns in another order share one grouping set.
    """
    cols = strata_union(breakdowns)
    keys = ["Measure", "Condition", "Date", "period_end"]
    sets: list[tuple[str, ...]] = []
    labels: dict[int, list[tuple[str, ...]]] = {}
    wanted = ([()] if include_overall else []) + [tuple(b) for b in breakdowns]
    for b in wanted:
        gid = _grouping_bits(cols, b)
        if gid not in labels:
            sets.append(b)
            labels[gid] = []
        if b not in labels[gid]:
            labels[gid].append(b)
    sums = [F.sum("Numerator").alias("Numerator"), F.sum("days_at_risk").alias("days_at_risk"),
            F.sum("rows_not_at_risk").alias("rows_not_at_risk"), F.sum("population").alias("population")]
    if cols:
        grouped = cells.groupingSets([[F.col(k) for k in keys] + [F.col(quote(c)) for c in s] for s in sets],
                                     *[F.col(k) for k in keys], *[F.col(quote(c)) for c in cols])
        gid = F.grouping_id(*[F.col(k) for k in keys], *[F.col(quote(c)) for c in cols])
        agg = grouped.agg(gid.alias("gid"), *sums)
    else:
        agg = cells.groupBy(*keys).agg(*sums).withColumn("gid", F.lit(0).cast("long"))
    choice = None
    for gid, bs in labels.items():
        arr = F.array(*[F.struct(F.lit(", ".join(b) if b else OVERALL).alias("Group"),
                                 F.concat_ws(", ", *[F.col(quote(c)) for c in b]).alias("Subgroup")
                                 if b else F.lit("").alias("Subgroup"),
                                 F.array(*[F.col(quote(c)) for c in b]).cast("array<string>").alias("Levels"))
                        for b in bs])
        choice = F.when(F.col("gid") == gid, arr) if choice is None else choice.when(F.col("gid") == gid, arr)
    return agg.select(*keys, "Numerator", "days_at_risk", "rows_not_at_risk", "population",
                      F.inline(choice))


def add_rates(totals: DataFrame, study: Study) -> DataFrame:
    """Denominator, rate and Poisson limits for rolled-up totals of both measures."""
    num = F.col("Numerator")
    period_days = F.datediff(F.col("period_end"), F.col("Date")).cast("double")
    inc_den = (F.col("days_at_risk").cast("double") / period_days
               + F.lit(study.not_at_risk_constant) * F.col("rows_not_at_risk").cast("double"))
    den = F.when(F.col("Measure") == INCIDENCE, inc_den).otherwise(F.col("population").cast("double"))
    lower, upper = poisson_limit_columns(num, study.alpha)
    k = F.lit(study.per)
    ok = F.col("Denominator") != 0
    return (totals.withColumn("Denominator", den)
            .withColumns({"Rate": F.when(ok, k * num / F.col("Denominator")),
                          "Lower_CI": F.when(ok, k * lower / F.col("Denominator")),
                          "Upper_CI": F.when(ok, k * upper / F.col("Denominator"))}))


CRUDE_COLUMNS = ["Measure", "Condition", "Group", "Subgroup", "Date", "Numerator", "Denominator",
                 "Rate", "Lower_CI", "Upper_CI"]


def crude_rates(cohort: DataFrame, study: Study, conditions: Sequence[str] | None = None,
                breakdowns: Sequence[Sequence[str]] | None = None, include_overall: bool = True,
                measures: Sequence[str] = (INCIDENCE, PREVALENCE)) -> DataFrame:
    """Crude rates of both measures, Overall and per breakdown, with internal columns.

    Returns ``CRUDE_COLUMNS`` plus ``Levels``, ``days_at_risk``, ``rows_not_at_risk`` and
    ``population``; ``measure_table`` gives the published shape of one measure.
    """
    conditions = list(conditions) if conditions is not None else condition_columns_of(cohort)
    breakdowns = [tuple(b) for b in (study.breakdowns if breakdowns is None else breakdowns)]
    cells = rate_cells(cohort, study, conditions, strata_union(breakdowns), measures)
    totals = roll_up_cells(cells, breakdowns, include_overall)
    return add_rates(totals, study)


def measure_table(crude: DataFrame, measure: str) -> DataFrame:
    """One measure in its published shape: the rate column is named after the measure."""
    den = F.col("Denominator") if measure == INCIDENCE else F.col("Denominator").cast("long")
    return (crude.where(F.col("Measure") == measure)
            .select("Condition", "Group", "Subgroup", "Date", "Numerator", den.alias("Denominator"),
                    F.col("Rate").alias(measure), "Lower_CI", "Upper_CI"))


def follow_up_periods(cohort: DataFrame, study: Study, key: str = "PATIENT_ID") -> DataFrame:
    """One row per cohort row and incidence period it overlaps, with its days in the period."""
    i, x = F.col(quote(study.index_col)), F.col(quote(study.end_col))
    periods = F.array(*[F.struct(_d(a).alias("Date"), _d(b).alias("period_end"))
                        for a, b in study.incidence_periods()])
    rows = cohort.select(F.col(quote(key)).alias(key), i.alias("I"), x.alias("X"), F.inline(periods))
    return (rows.where((F.col("X") >= F.col("Date")) & (F.col("I") < F.col("period_end")))
            .select(key, "Date", "period_end",
                    F.datediff(F.least("X", "period_end"), F.greatest("I", "Date")).alias("days")))


def population_at(cohort: DataFrame, study: Study) -> DataFrame:
    """People under follow-up on each prevalence date, both ends inclusive."""
    i, x = F.col(quote(study.index_col)), F.col(quote(study.end_col))
    dates = study.prevalence_dates()
    wide = cohort.agg(*[F.count_if((i <= _d(d)) & (x >= _d(d))).alias(f"p{k}") for k, d in enumerate(dates)])
    return wide.select(F.inline(F.array(*[F.struct(_d(d).alias("Date"), F.col(f"p{k}").alias("Denominator"))
                                          for k, d in enumerate(dates)])))
