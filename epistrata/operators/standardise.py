"""Direct age-sex standardisation with Dobson limits.

Over the strata i present in a cell, with weight w, cases O_i and denominator n_i:
R = sum(w O_i / n_i) / sum(w), V = sum(w^2 O_i / n_i^2) / sum(w)^2, O = sum(O_i);
DSR = K R, DSR_Var = K^2 V, limits K (R + sqrt(V / O) (L(O) - O)) and likewise with U(O),
where L and U are the Poisson limits of O (Dobson et al., Statistics in Medicine, 1991).

The weights are one row per age band and sex, so they are broadcast; the cells are
standardised by one aggregate keyed by measure, condition, breakdown, subgroup and date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.stats import poisson_limit_columns
from ..session import sized_broadcast
from ..study import OVERALL, Study

NOT_SPECIFIED = "NotSpecified"


def standard_population_weights(population: DataFrame, study: Study) -> DataFrame:
    """One weight per age band and sex from a standard population.

    ``Total`` rows are dropped, ``90+`` reads as 90, bands are ``[lo, hi)`` over the
    study's edges, ``Female``/``Male`` become ``F``/``M``; weight is the summed count.
    """
    age = F.when(F.trim(F.col("Age")) == "90+", F.lit(90)).otherwise(F.trim(F.col("Age")).try_cast("int"))
    band = None
    for lo, hi, label in zip(study.age_edges[:-1], study.age_edges[1:], study.age_labels):
        cond = (age >= lo) & (age < hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    sex = F.when(F.col("Sex") == "Female", F.lit("F")).when(F.col("Sex") == "Male", F.lit("M"))
    return (population.where(F.trim(F.col("Age")) != "Total")
            .select(band.alias("AGE_CATEGORY"), sex.alias("SEX"), F.col("Count"))
            .where(F.col("AGE_CATEGORY").isNotNull() & F.col("SEX").isNotNull())
            .groupBy("AGE_CATEGORY", "SEX").agg(F.sum("Count").cast("long").alias("weight")))


def standardisation_strata(crude: DataFrame, study: Study) -> DataFrame:
    """Split standard breakdowns' crude rows into age-sex stratum and remaining subgroup.

    ``crude`` carries ``Levels``. The first two levels are age band and sex; the rest,
    joined with ', ', is the subgroup: ``Overall`` for the breakdown named Overall and
    ``NotSpecified`` where it is ``null``. Rows with an excluded level are dropped.
    """
    names = [n for n, _ in study.standard_breakdowns]
    if OVERALL not in names:
        raise ValueError("standardisation needs a breakdown named Overall")
    label = None
    for name, cols in study.standard_breakdowns:
        cond = F.col("Group") == ", ".join(cols)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    rest = F.array_join(F.slice(F.col("Levels"), 3, 1_000_000), ", ")
    std = (crude.withColumn("_name", label).where(F.col("_name").isNotNull())
           .select("Measure", "Condition", F.col("_name").alias("Group"), rest.alias("_rest"), "Date",
                   F.element_at("Levels", 1).alias("AGE_CATEGORY"), F.element_at("Levels", 2).alias("SEX"),
                   "Numerator", "Denominator"))
    std = std.where(~F.col("SEX").isin(list(study.excluded_sexes))
                    & ~F.col("AGE_CATEGORY").isin(list(study.excluded_ages))
                    & ~F.col("_rest").isin(list(study.excluded_subgroups)))
    sub = (F.when(F.col("Group") == OVERALL, F.lit(OVERALL))
           .when(F.col("_rest") == "null", F.lit(NOT_SPECIFIED)).otherwise(F.col("_rest")))
    return std.select("Measure", "Condition", "Group", sub.alias("Subgroup"), "Date", "AGE_CATEGORY", "SEX",
                      "Numerator", "Denominator")


def standardise(strata: DataFrame, weights: DataFrame, study: Study) -> DataFrame:
    """Standardised rate, variance and Dobson limits per measure, condition, subgroup and date.

    A stratum without a weight or with a zero denominator voids its cell: the row stays
    with NULL figures. No cases give rate 0, variance 0 and NULL limits.
    """
    w = sized_broadcast(weights)
    joined = strata.join(w, ["AGE_CATEGORY", "SEX"], "left")
    o, n, wt = F.col("Numerator").cast("double"), F.col("Denominator"), F.col("weight").cast("double")
    safe = wt.isNotNull() & n.isNotNull() & (n != 0)
    cell = joined.groupBy("Measure", "Condition", "Group", "Subgroup", "Date").agg(
        F.count_if(~safe).alias("_void"),
        F.sum(wt).alias("_sw"),
        F.sum(F.when(safe, wt * o / n)).alias("_swr"),
        F.sum(F.when(safe, wt * wt * o / (n * n))).alias("_swv"),
        F.sum("Numerator").alias("_o"))
    k = F.lit(study.per)
    ok = (F.col("_void") == 0) & (F.col("_sw") > 0)
    r = F.col("_swr") / F.col("_sw")
    v = F.col("_swv") / (F.col("_sw") * F.col("_sw"))
    total = F.col("_o")
    lo, hi = poisson_limit_columns(total, study.alpha)
    spread = F.when(total > 0, F.sqrt(v / total.cast("double")))
    return cell.select(
        "Measure", "Condition", "Group", "Subgroup", "Date",
        F.when(ok, k * r).alias("Rate"),
        F.when(ok, k * (r + spread * (lo - total))).alias("Lower_CI"),
        F.when(ok, k * (r + spread * (hi - total))).alias("Upper_CI"),
        F.when(ok, k * k * v).alias("DSR_Var"),
        F.col("_o").alias("cases"))


DSR_COLUMNS = ["Measure", "Condition", "Group", "Subgroup", "Date", "Rate", "Lower_CI", "Upper_CI", "DSR_Var"]


def dsr_measure_table(dsr: DataFrame, measure: str) -> DataFrame:
    return (dsr.where(F.col("Measure") == measure)
            .select("Condition", "Group", "Subgroup", "Date", F.col("Rate").alias(measure),
                    "Lower_CI", "Upper_CI", "DSR_Var"))


def dsr_file(dsr: DataFrame, measure: str) -> DataFrame:
    """One measure with the columns in the order of the result files."""
    return dsr_measure_table(dsr, measure).select("Condition", "Subgroup", "Date", "Group", measure, "Lower_CI", "Upper_CI", "DSR_Var")
