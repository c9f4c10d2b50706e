"""Chart data: the tables behind trend lines, error bars, histograms, box plots and pages.

Drawing is left to the renderer; these are Spark jobs that return what a chart shows.
Per-chart ranges are aggregated per chart and joined back, so a chart with many
points never forms one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import quote
from ..study import OVERALL
from .columns import NULL_LABEL
from .percentiles import exact_percentiles, value_histogram

SERIES = ["Measure", "Condition", "Group", "Subgroup"]
CHART = ["Measure", "Condition", "Group"]
DEFAULT_SHOWN = (OVERALL, "AGE_CATEGORY", "SEX", "REGION", "IMD_QUINTILE")


def trend_series(crude: DataFrame, shown_groups: Sequence[str] = DEFAULT_SHOWN) -> DataFrame:
    """One series per measure, condition, breakdown and subgroup, points numbered by date."""
    kept = crude.where(F.col("Group").isin(list(shown_groups)) & F.col("Rate").isNotNull())
    w = Window.partitionBy(*SERIES).orderBy("Date")
    who = F.when(F.col("Group") == OVERALL, F.lit(OVERALL)).otherwise(F.col("Subgroup"))
    label = F.concat(who, F.lit(", "), F.date_format("Date", "yyyy-MM-dd"), F.lit(": "),
                     F.format_number(F.col("Rate"), 1),
                     F.when(F.col("Lower_CI").isNotNull() & F.col("Upper_CI").isNotNull(),
                            F.concat(F.lit(" ("), F.format_number(F.col("Lower_CI"), 1), F.lit(" to "),
                                     F.format_number(F.col("Upper_CI"), 1), F.lit(")"))).otherwise(F.lit("")))
    return kept.select(*SERIES, "Date", F.row_number().over(w).cast("int").alias("point_no"),
                       "Rate", "Lower_CI", "Upper_CI", label.alias("label"))


def error_bars(series: DataFrame) -> DataFrame:
    """Per-chart range [y_lo, y_hi] and error-bar offsets clipped to it."""
    ranges = series.groupBy(*CHART).agg(F.max("Rate").alias("_max"), F.min("Rate").alias("_min"))
    ranges = ranges.select(*CHART, (F.col("_max") + F.col("_max") / 6.5).alias("y_hi"),
                           F.when(F.col("_min") >= 0, F.lit(0.0))
                           .otherwise(F.col("_min") + F.col("_min") / 6.5).alias("y_lo"))
    j = series.join(ranges, CHART, "left")
    return j.select(*SERIES, "Date", "y_lo", "y_hi",
                    F.when(F.col("Upper_CI").isNotNull(), F.least("Upper_CI", "y_hi") - F.col("Rate")).alias("err_plus"),
                    F.when(F.col("Lower_CI").isNotNull(), F.col("Rate") - F.greatest("Lower_CI", "y_lo")).alias("err_minus"),
                    (F.col("Rate") > F.col("y_hi")).alias("above"))


def histogram(df: DataFrame, value: str, group: str, bins: int = 20) -> DataFrame:
    """Equal-width bins over [min, max] of the non-NULL values; the maximum goes in the last bin."""
    v = F.col(quote(value)).cast("double")
    data = df.where(v.isNotNull()).select(v.alias("v"), F.coalesce(F.col(quote(group)).cast("string"),
                                                                   F.lit(NULL_LABEL)).alias("Group"))
    span = data.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    bin_no = F.when(width > 0, F.least(F.floor((F.col("v") - F.col("lo")) / width) + 1, F.lit(bins))).otherwise(1)
    counted = (data.crossJoin(F.broadcast(span))
               .groupBy("Group", bin_no.cast("int").alias("bin_no"), "lo", "hi")
               .agg(F.count(F.lit(1)).alias("n")))
    w = (F.col("hi") - F.col("lo")) / bins
    return counted.select("Group", "bin_no", (F.col("lo") + (F.col("bin_no") - 1) * w).alias("bin_lo"),
                          (F.col("lo") + F.col("bin_no") * w).alias("bin_hi"), "n")


def box_stats(df: DataFrame, value: str, category: str, group: str) -> DataFrame:
    """Exact quartiles, 1.5 x IQR whiskers and outlier counts per category and group."""
    data = df.select(F.coalesce(F.col(quote(category)).cast("string"), F.lit(NULL_LABEL)).alias(category),
                     F.coalesce(F.col(quote(group)).cast("string"), F.lit(NULL_LABEL)).alias(group),
                     F.col(quote(value)).cast("double").alias("value"))
    keys = [category, group]
    hist = value_histogram(data, keys, "value")
    q = exact_percentiles(hist, keys, "value", [("q1", 0.25), ("median", 0.5), ("q3", 0.75)])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = hist.join(q.drop("n"), keys)
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    whisk = j.groupBy(*keys).agg(
        F.min(F.when(F.col("value") >= lo_fence, F.col("value"))).alias("whisker_lo"),
        F.max(F.when(F.col("value") <= hi_fence, F.col("value"))).alias("whisker_hi"),
        F.sum(F.when((F.col("value") < lo_fence) | (F.col("value") > hi_fence), F.col("c")).otherwise(0))
        .alias("n_outliers"))
    return (q.join(whisk, keys)
            .select(*keys, "q1", "median", "q3", "whisker_lo", "whisker_hi",
                    F.col("n_outliers").cast("long"), F.col("n").cast("long")))


def approx_box_stats(df: DataFrame, value: str, category: str, group: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles (rank error at most n / accuracy) with an exact count, per group."""
    data = df.select(F.coalesce(F.col(quote(category)).cast("string"), F.lit(NULL_LABEL)).alias(category),
                     F.coalesce(F.col(quote(group)).cast("string"), F.lit(NULL_LABEL)).alias(group),
                     F.col(quote(value)).cast("double").alias("value")).where(F.col("value").isNotNull())
    agg = data.groupBy(category, group).agg(
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"), F.count(F.lit(1)).alias("n"))
    return agg.select(category, group, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                      F.col("q")[2].alias("q3"), "n")


def series_pages(series: DataFrame, k: int = 6) -> DataFrame:
    """Pages of at most ``k`` series per chart, subgroups sorted numerically when all are numbers."""
    subs = series.groupBy(*SERIES).agg(F.max(F.coalesce("Upper_CI", "Rate")).alias("_hi"))
    numeric = F.col("Subgroup").try_cast("double")
    all_num = subs.groupBy(*CHART).agg(F.min(numeric.isNotNull().cast("int")).alias("_all_num"))
    j = subs.join(all_num, CHART)
    order_num = F.when(F.col("_all_num") == 1, numeric)
    w = Window.partitionBy(*CHART).orderBy(order_num.asc_nulls_last(), F.col("Subgroup"))
    ranked = j.withColumn("rank", F.row_number().over(w).cast("int"))
    ranked = ranked.withColumn("page", F.ceil(F.col("rank") / F.lit(k)).cast("int"))
    page_hi = ranked.groupBy(*CHART, "page").agg(F.max("_hi").alias("page_hi"))
    return ranked.join(page_hi, CHART + ["page"]).select(*SERIES, "rank", "page", "page_hi")
