"""Comparison of each subgroup's standardised rate with the Overall rate.

ratio = DSR / DSR_Overall of the same measure, condition and date; the breakdown's
geometric-mean ratio (over its subgroups and all conditions) scales the Overall rate
into an expected rate; the standard error of the log ratio combines both variances:
SE = sqrt(Var / DSR^2 + Var_o / DSR_o^2), Z = ln(ratio) / SE and limits ratio exp(-+ z SE).

The Overall row of each measure, condition and date is attached by a join on those
keys (the Overall side has one row per key, a small table).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.stats import normal_quantile
from ..study import OVERALL, Study

KEYS = ["Measure", "Condition", "Date"]


def with_overall(dsr: DataFrame) -> DataFrame:
    """Non-Overall rows with the Overall rate and variance of their measure, condition and date."""
    overall = (dsr.where(F.col("Group") == OVERALL)
               .groupBy(*KEYS).agg(F.first("Rate", ignorenulls=True).alias("Rate_o"),
                                   F.first("DSR_Var", ignorenulls=True).alias("Var_o")))
    subs = dsr.where(F.col("Group") != OVERALL)
    return subs.join(overall, KEYS, "left")


def _ratio(rate, rate_o):
    return F.when(rate.isNotNull() & rate_o.isNotNull() & (rate_o != 0), rate / rate_o)


def rate_ratio(dsr: DataFrame) -> DataFrame:
    """Each subgroup's standardised rate over the Overall rate."""
    j = with_overall(dsr)
    return j.select("Measure", "Condition", "Group", "Subgroup", "Date", "Rate",
                    _ratio(F.col("Rate"), F.col("Rate_o")).alias("Ratio"))


def geometric_mean(ratio):
    """exp(mean(ln r)) over positive, non-NULL ratios; NULL when none remain."""
    return F.exp(F.avg(F.when(ratio > 0, F.log(ratio))))


def ratios_by_year(ratios: DataFrame, keys: Sequence[str] = ("Measure", "Group", "Date")) -> DataFrame:
    return ratios.groupBy(*keys).agg(geometric_mean(F.col("Ratio")).alias("geo_mean"))


def ratios_overall(ratios: DataFrame, keys: Sequence[str] = ("Measure", "Group")) -> DataFrame:
    return ratios.groupBy(*keys).agg(geometric_mean(F.col("Ratio")).alias("geo_mean"))


def inequality_table(dsr: DataFrame, study: Study, include_groups: Sequence[str] | None = None) -> DataFrame:
    """Rate, ratio, expected rate, z-score and ratio limits of every non-Overall row.

    ``include_groups`` limits the breakdowns compared; Overall is always the baseline
    and never returned.
    """
    z = normal_quantile(1 - study.alpha / 2)
    if include_groups is not None:
        dsr = dsr.where(F.col("Group").isin(list(include_groups) + [OVERALL]))
    j = with_overall(dsr).withColumn("Ratio", _ratio(F.col("Rate"), F.col("Rate_o")))
    geo = ratios_by_year(j.select("Measure", "Group", "Date", "Ratio"))
    rate, var, rate_o, var_o = F.col("Rate"), F.col("DSR_Var"), F.col("Rate_o"), F.col("Var_o")
    inputs_ok = (rate.isNotNull() & var.isNotNull() & rate_o.isNotNull() & var_o.isNotNull()
                 & (rate > 0) & (rate_o > 0))
    se = F.when(inputs_ok, F.sqrt(var / (rate * rate) + var_o / (rate_o * rate_o)))
    ratio = F.col("Ratio")
    ok = F.col("SE").isNotNull() & (F.col("SE") > 0) & ratio.isNotNull() & (ratio > 0)
    out = (j.join(F.broadcast(geo), ["Measure", "Group", "Date"], "left")
           .withColumn("Expected", F.when(rate_o.isNotNull() & F.col("geo_mean").isNotNull(),
                                          rate_o * F.col("geo_mean")))
           .withColumn("SE", se))
    return out.select("Measure", "Condition", "Date", "Group", "Subgroup", "Rate", "Ratio", "Expected",
                      "SE",
                      F.when(ok, F.log(ratio) / F.col("SE")).alias("Z_Score"),
                      F.when(ok, ratio * F.exp(-z * F.col("SE"))).alias("Ratio_CI_Lower"),
                      F.when(ok, ratio * F.exp(z * F.col("SE"))).alias("Ratio_CI_Upper"))
