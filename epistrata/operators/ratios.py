"""Comparisons within the cohort: practices against what their patients' age and sex lead one to expect,
and pairs of conditions against chance."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import quote
from ..functions.stats import poisson_limit_columns
from ..study import Study
from .rates import INCIDENCE, condition_columns_of, rate_cells


def practice_case_ratios(cohort: DataFrame, study: Study, practice: str = "PRACTICE_ID",
                         strata: Sequence[str] = ("AGE_CATEGORY", "SEX")) -> DataFrame:
    """Observed and expected new cases, their ratio and its Poisson limits per condition, period and practice.

    Expected cases are the practice's person-time in each stratum times the whole cohort's rate
    there (indirect standardisation). The patients are folded to cells in one pass; what
    follows joins cells alone.
    """
    cells = rate_cells(cohort, study, condition_columns_of(cohort), [practice, *strata], (INCIDENCE,))
    days = F.datediff("period_end", "Date").cast("double")
    time = F.col("days_at_risk") / days + F.lit(study.not_at_risk_constant) * F.col("rows_not_at_risk")
    keys = ["Condition", "Date", *strata]
    whole = (cells.groupBy(*keys, "period_end").agg(*(F.sum(c).alias(c) for c in ("Numerator", "days_at_risk", "rows_not_at_risk")))
             .select(*keys, F.when(time != 0, F.col("Numerator") / time).alias("rate")))
    found = (cells.select(*keys, F.col(quote(practice)).alias("PRACTICE_ID"), "Numerator", time.alias("time")).join(whole, keys)
             .groupBy("Condition", "Date", "PRACTICE_ID")
             .agg(F.sum("Numerator").alias("Observed"), F.coalesce(F.sum(F.col("time") * F.col("rate")), F.lit(0.0)).alias("Expected")))
    low, high = poisson_limit_columns(F.col("Observed"), study.alpha)
    some = F.col("Expected") > 0
    return found.select("Condition", "Date", "PRACTICE_ID", "Observed", "Expected",
                        *(F.when(some, c / F.col("Expected")).alias(name)
                          for name, c in (("Ratio", F.col("Observed")), ("Lower_CI", low), ("Upper_CI", high))))


def condition_pairs(cohort: DataFrame, dates: Sequence[dt.date], index: str = "INDEX_DATE",
                    end: str = "END_DATE") -> DataFrame:
    """How many people have each two conditions on each date, and how many chance would give.

    People are first counted by the set of conditions they have, so pairs are formed from
    distinct sets and not from people.
    """
    spark, conditions = cohort.sparkSession, sorted(condition_columns_of(cohort))
    days = F.array(*[F.lit(d) for d in dates])
    has = F.array_compact(F.array(*[F.when(F.col(quote(c)) <= F.col("Date"), F.lit(c)) for c in conditions]))
    people = (cohort.select("*", F.explode(days).alias("Date"))
              .where((F.col(quote(index)) <= F.col("Date")) & (F.col(quote(end)) >= F.col("Date")))
              .select("Date", has.alias("has")).groupBy("Date", "has").agg(F.count("*").alias("n")).persist())
    one = people.select("Date", F.explode("has").alias("Condition"), "n").groupBy("Date", "Condition").agg(F.sum("n").alias("n"))
    both = (people.select("Date", "n", "has", F.explode("has").alias("Condition_1"))
            .select("Date", "n", "Condition_1", F.explode("has").alias("Condition_2")).where("Condition_1 < Condition_2")
            .groupBy("Date", "Condition_1", "Condition_2").agg(F.sum("n").alias("both")))
    total = people.groupBy("Date").agg(F.sum("n").alias("total"))
    grid = spark.createDataFrame([(d, a, b) for d in dates for a, b in combinations(conditions, 2)],
                                 "Date date, Condition_1 string, Condition_2 string")
    found = (grid.join(both, ["Date", "Condition_1", "Condition_2"], "left").join(total, "Date", "left")
             .join(one.select("Date", F.col("Condition").alias("Condition_1"), F.col("n").alias("first")), ["Date", "Condition_1"], "left")
             .join(one.select("Date", F.col("Condition").alias("Condition_2"), F.col("n").alias("second")), ["Date", "Condition_2"], "left")
             .select("Date", "Condition_1", "Condition_2",
                     *(F.coalesce(old, F.lit(0)).alias(new) for old, new in
                       (("both", "n_both"), ("first", "n_1"), ("second", "n_2"), ("total", "n_total")))))
    expected = F.when(F.col("n_total") > 0, F.col("n_1").cast("double") * F.col("n_2") / F.col("n_total"))
    return found.withColumn("Expected", expected).withColumn("Ratio", F.when(F.col("Expected") != 0, F.col("n_both") / F.col("Expected")))
