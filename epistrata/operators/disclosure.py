"""Disclosure control: blank small counts and every figure built on them.

Small counts alone are blanked here; ``protection`` sees to it that totals don't give them away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DSR_KEYS = ["Measure", "Condition", "Group", "Subgroup", "Date"]


def publication_label(condition: Column) -> Column:
    """Delete every ``BD_MEDI``, underscore and colon, in that order."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(condition, "BD_MEDI", ""), "_", ""), ":", "")


def publication_labels(crude: DataFrame) -> DataFrame:
    return crude.select("Condition").distinct().select("Condition", publication_label(F.col("Condition")).alias("Label"))


def case_totals(strata: DataFrame) -> DataFrame:
    """Cases behind each standardised rate: numerators summed over the strata it used."""
    return strata.groupBy(*DSR_KEYS).agg(F.sum("Numerator").cast("long").alias("cases"))


def suppress_crude(crude: DataFrame, threshold: int) -> DataFrame:
    """Blank counts ``<= threshold`` (or NULL) and the rate and limits built on them."""
    num_ok = F.col("Numerator").isNotNull() & (F.col("Numerator") > threshold)
    den_ok = F.col("Denominator").isNotNull() & (F.col("Denominator") > threshold)
    both = num_ok & den_ok
    return crude.withColumns({
        "Numerator": F.when(num_ok, F.col("Numerator")),
        "Denominator": F.when(den_ok, F.col("Denominator")),
        "Rate": F.when(both, F.col("Rate")),
        "Lower_CI": F.when(both, F.col("Lower_CI")),
        "Upper_CI": F.when(both, F.col("Upper_CI")),
    })


def suppress_standardised(dsr: DataFrame, totals: DataFrame, threshold: int) -> DataFrame:
    """Blank standardised figures, variance included, resting on ``<= threshold`` cases."""
    j = dsr.drop("cases").join(totals, DSR_KEYS, "left")
    ok = F.col("cases").isNotNull() & (F.col("cases") > threshold)
    return j.select(*DSR_KEYS, *[F.when(ok, F.col(c)).alias(c) for c in ("Rate", "Lower_CI", "Upper_CI", "DSR_Var")])
