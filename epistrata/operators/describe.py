"""Cohort description (Table 1): level counts, numeric summaries, tests and display rows.

Arms are the non-NULL values of an arm column, in text order. Categorical variables
are unpivoted to ``(variable, level)`` and counted in one aggregate; numeric summaries
take their medians from value histograms (see ``percentiles``), so no arm is ever
gathered in one task. The p-values apply distribution functions to one row per
variable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import quote
from ..functions.stats import chi2_p_value, t_p_value
from .percentiles import exact_percentiles, value_histogram

MISSING_TOKENS = ("MISSING", "", "null", "none")


def mask_missing(df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Values equal to a token (exactly) become NULL in the listed text columns."""
    return df.withColumns({c: F.when(~F.col(quote(c)).isin(list(tokens)), F.col(quote(c))) for c in columns})


def _armed(df: DataFrame, arm: str) -> DataFrame:
    return df.where(F.col(quote(arm)).isNotNull())


def arms_of(df: DataFrame, arm: str) -> list[str]:
    """The arms in text order; each takes columns of Table 1, so they are few."""
    return sorted(r[0] for r in _armed(df, arm).select(F.col(quote(arm)).cast("string")).distinct().collect())


def level_counts(df: DataFrame, variables: Sequence[str], arm: str) -> DataFrame:
    """Rows per variable, arm and level (NULL level included): one unpivot, one aggregate."""
    src = _armed(df, arm).select(F.col(quote(arm)).cast("string").alias("arm"),
                                 *[F.col(quote(v)).cast("string").alias(v) for v in variables])
    long = src.unpivot(["arm"], [quote(v) for v in variables], "variable", "level")
    return long.groupBy("variable", "arm", "level").agg(F.count(F.lit(1)).alias("n"))


def categorical_summary(df: DataFrame, variables: Sequence[str], arm: str) -> DataFrame:
    """Per variable, arm and level: n, percent of non-missing rows, n_missing, group_total."""
    counts = level_counts(df, variables, arm)
    w = Window.partitionBy("variable", "arm")
    with_totals = counts.withColumns({
        "group_total": F.sum("n").over(w),
        "n_missing": F.coalesce(F.sum(F.when(F.col("level").isNull(), F.col("n"))).over(w), F.lit(0)),
    })
    present = F.col("group_total") - F.col("n_missing")
    return (with_totals.where(F.col("level").isNotNull())
            .select("variable", "arm", "level", "n",
                    F.when(present > 0, F.lit(100.0) * F.col("n") / present).alias("percent"),
                    F.col("n_missing").cast("long").alias("n_missing"),
                    F.col("group_total").cast("long").alias("group_total")))


def _numeric_long(df: DataFrame, variables: Sequence[str], arm: str) -> DataFrame:
    src = _armed(df, arm).select(F.col(quote(arm)).cast("string").alias("arm"),
                                 *[F.col(quote(v)).cast("string").try_cast("double").alias(v) for v in variables])
    return src.unpivot(["arm"], [quote(v) for v in variables], "variable", "value")


def numeric_summary(df: DataFrame, variables: Sequence[str], arm: str) -> DataFrame:
    """Per variable and arm: mean, sample sd, exact median, min, max, n_missing, group_total."""
    long = _numeric_long(df, variables, arm)
    basic = long.groupBy("variable", "arm").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.count_if(F.col("value").isNull()).alias("n_missing"), F.count(F.lit(1)).alias("group_total"))
    hist = value_histogram(long, ["variable", "arm"], "value")
    med = exact_percentiles(hist, ["variable", "arm"], "value", [("median", 0.5)]).drop("n")
    return (basic.join(med, ["variable", "arm"], "left")
            .select("variable", "arm", "mean", "sd", "median", "min", "max",
                    F.col("n_missing").cast("long"), F.col("group_total").cast("long")))


def chi_square(df: DataFrame, variables: Sequence[str], arm: str) -> DataFrame:
    """Chi-square test of independence of each variable and the arm.

    The table is arms by the non-NULL levels seen in any arm; absent cells count 0.
    Yates' correction applies at one degree of freedom. df = 0 gives a NULL p-value, and a
    variable without any value a row of NULLs.
    """
    counts = level_counts(df, variables, arm).where(F.col("level").isNotNull())
    arms = _armed(df, arm).select(F.col(quote(arm)).cast("string").alias("arm")).distinct()
    levels = counts.select("variable", "level").distinct()
    grid = (levels.crossJoin(F.broadcast(arms))
            .join(counts, ["variable", "arm", "level"], "left")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("double")))
    by_arm = Window.partitionBy("variable", "arm")
    by_level = Window.partitionBy("variable", "level")
    whole = Window.partitionBy("variable")
    cells = grid.withColumns({"row_total": F.sum("n").over(by_arm), "col_total": F.sum("n").over(by_level),
                              "grand_total": F.sum("n").over(whole),
                              "n_levels": F.size(F.collect_set("level").over(whole)),
                              "n_arms": F.size(F.collect_set("arm").over(whole))})
    cells = cells.withColumns({"E": F.col("row_total") * F.col("col_total") / F.col("grand_total"),
                               "df": ((F.col("n_levels") - 1) * (F.col("n_arms") - 1)).cast("int")})
    dev = F.abs(F.col("n") - F.col("E"))
    dev = F.when(F.col("df") == 1, F.greatest(dev - 0.5, F.lit(0.0))).otherwise(dev)
    stat = (cells.where(F.col("E") > 0)
            .groupBy("variable").agg(F.sum(dev * dev / F.col("E")).alias("statistic"), F.first("df").alias("df")))
    named = df.sparkSession.createDataFrame([(v,) for v in variables], "variable string")
    return named.join(stat, "variable", "left").select("variable", "statistic", "df",
                       F.when(F.col("df") > 0, chi2_p_value(F.col("statistic"), F.col("df").cast("double")))
                       .alias("p_value"))


def t_test(df: DataFrame, variables: Sequence[str], arm: str) -> DataFrame:
    """Two-sided pooled-variance Student t-test of each variable between the two arms.

    A variable without any value gives a row of NULLs.
    """
    arms = arms_of(df, arm)
    if len(arms) != 2:
        raise ValueError(f"the t-test needs exactly two arms, found {len(arms)}")
    long = _numeric_long(df, variables, arm).where(F.col("value").isNotNull())
    stats = long.groupBy("variable").pivot("arm", arms).agg(
        F.count("value").alias("n"), F.avg("value").alias("m"), F.var_samp("value").alias("v"))
    named = df.sparkSession.createDataFrame([(v,) for v in variables], "variable string")
    stats = named.join(stats, "variable", "left")
    a1, a2 = arms
    some = F.coalesce(F.col(f"`{a1}_n`"), F.col(f"`{a2}_n`")).isNotNull()
    n1, n2 = (F.when(some, F.coalesce(F.col(f"`{a}_n`"), F.lit(0))).cast("double") for a in arms)
    m1, m2 = F.col(f"`{a1}_m`"), F.col(f"`{a2}_m`")
    v1, v2 = F.coalesce(F.col(f"`{a1}_v`"), F.lit(0.0)), F.coalesce(F.col(f"`{a2}_v`"), F.lit(0.0))
    dof = n1 + n2 - 2
    sp2 = ((n1 - 1) * v1 + (n2 - 1) * v2) / dof
    ok = (dof >= 1) & (sp2 != 0)
    statistic = F.when(ok, (m1 - m2) / F.sqrt(sp2 * (1 / n1 + 1 / n2)))
    out = stats.select("variable", statistic.alias("statistic"), dof.cast("long").alias("df"))
    return out.withColumn("p_value", F.when(F.col("statistic").isNotNull(),
                                            t_p_value(F.col("statistic"), F.col("df").cast("double"))))


def table_one(categorical: DataFrame, numeric: DataFrame, chi: DataFrame, tt: DataFrame, digits: int = 2) -> DataFrame:
    """Display rows of Table 1, arms side by side.

    Per categorical variable a header row (missing share of all rows, p-value) and one
    ``n (p%)`` row per level, ``0 (0.0%)`` where an arm lacks it; per numeric variable a
    ``mean (sd)`` row and a ``median [min, max]`` row. Columns: variable, row_no, label,
    one column per arm, missing and p_value.
    """
    def fmt(c: str):
        return F.format_number(F.col(c), digits)

    cat_levels = categorical.select("variable", "level").distinct()
    arms = categorical.select("arm").union(numeric.select("arm")).distinct()
    cat_cells = (cat_levels.crossJoin(F.broadcast(arms))
                 .join(categorical.select("variable", "arm", "level", "n", "percent"),
                       ["variable", "arm", "level"], "left")
                 .select("variable", "arm", F.col("level").alias("label"),
                         F.concat(F.coalesce(F.col("n"), F.lit(0)).cast("string"), F.lit(" ("),
                                  F.format_number(F.coalesce(F.col("percent"), F.lit(0.0)), 1), F.lit("%)"))
                         .alias("cell"), F.lit(2).alias("kind")))
    cat_missing = (categorical.groupBy("variable", "arm").agg(F.first("n_missing").alias("m"),
                                                               F.first("group_total").alias("t"))
                   .groupBy("variable").agg((F.lit(100.0) * F.sum("m") / F.sum("t")).alias("missing")))
    num_rows = numeric.select(
        "variable", "arm",
        F.inline(F.array(
            F.struct(F.lit("mean (sd)").alias("label"),
                     F.concat(fmt("mean"), F.lit(" ("), fmt("sd"), F.lit(")")).alias("cell"), F.lit(1).alias("kind")),
            F.struct(F.lit("median [min, max]").alias("label"),
                     F.concat(fmt("median"), F.lit(" ["), fmt("min"), F.lit(", "), fmt("max"), F.lit("]"))
                     .alias("cell"), F.lit(2).alias("kind")))))
    num_missing = numeric.groupBy("variable").agg(
        (F.lit(100.0) * F.sum("n_missing") / F.sum("group_total")).alias("missing"))
    cells = cat_cells.unionByName(num_rows)
    wide = cells.groupBy("variable", "kind", "label").pivot("arm").agg(F.first("cell"))
    pvals = chi.select("variable", "p_value").unionByName(tt.select("variable", "p_value"))
    missing = cat_missing.unionByName(num_missing)
    headers = missing.join(pvals, "variable", "left").select(
        "variable", F.lit(0).alias("kind"), F.col("variable").alias("label"),
        F.round("missing", digits).alias("missing"), F.round("p_value", 4).alias("p_value"))
    rows = wide.unionByName(headers, allowMissingColumns=True)
    w = Window.partitionBy("variable").orderBy("kind", "label")
    return rows.withColumn("row_no", F.row_number().over(w)).orderBy("variable", "row_no")


def _plain(value) -> Column:
    """Two decimals without trailing zeros but one at least; NULL reads NA."""
    text = F.round(value, 2).cast("decimal(38, 2)").cast("string")
    return F.coalesce(F.regexp_replace(text, "0$", ""), F.lit("NA"))


def _with_share(n, share) -> Column:
    return F.concat(F.coalesce(n, F.lit(0)).cast("string"), F.lit(" ("), _plain(F.coalesce(share, F.lit(0.0))), F.lit("%)"))


def table_one_layout(categorical: DataFrame, numeric: DataFrame, variables: Sequence[str], arms: Sequence[str],
                     p_values: DataFrame | None = None) -> DataFrame:
    """Table 1 as it is printed: ``row_no``, ``Group``, ``Subgroup``, then ``Missing_k`` and ``Count_k`` per arm, ``pvalue``.

    A categorical variable has a row per level seen in any arm, a numeric one a row of mean and
    spread and one of median and range. Name, missing rows and p-value stand on a variable's
    first row alone. Without ``p_values`` there is no such column.
    """
    def of(arm: str, column: str) -> Column:
        return F.max(F.when(F.col("arm") == arm, F.col(column)))

    total = numeric.select("arm", "group_total").union(categorical.select("arm", "group_total")).distinct()
    total = total.agg(*(of(a, "group_total").alias(f"rows_{k}") for k, a in enumerate(arms)))
    counts = [_with_share(of(a, "n"), of(a, "percent")).alias(f"Count_{k}") for k, a in enumerate(arms, 1)]
    levels = categorical.groupBy("variable", "level").agg(*counts).select(
        "variable", F.lit(0).alias("part"), F.col("level").alias("Subgroup"), *(f"Count_{k + 1}" for k in range(len(arms))))
    parts = []
    for part, figures in enumerate((("mean", "sd"), ("median", "min", "max"))):
        parts.append(numeric.groupBy("variable").agg(*(F.concat_ws(" ", *(_plain(of(a, f)) for f in figures)).alias(f"Count_{k}")
                                                       for k, a in enumerate(arms, 1)))
                     .select("variable", F.lit(part).alias("part"), F.lit(("mean std", "median min max")[part]).alias("Subgroup"),
                             *(f"Count_{k + 1}" for k in range(len(arms)))))
    missing = (categorical.select("variable", "arm", "n_missing").union(numeric.select("variable", "arm", "n_missing"))
               .groupBy("variable").agg(*(of(a, "n_missing").alias(f"missing_{k}") for k, a in enumerate(arms)))
               .crossJoin(F.broadcast(total)))                  # one row
    shown = []
    for k in range(len(arms)):                                  # an arm without any level has all its rows missing
        n, rows = F.coalesce(f"missing_{k}", f"rows_{k}"), F.col(f"rows_{k}")
        shown.append(_with_share(n, F.when(rows > 0, 100.0 * n / rows)).alias(f"Missing_{k + 1}"))
    names = categorical.sparkSession.createDataFrame(list(enumerate(variables)), "place int, variable string")
    heads = missing.select("variable", *shown).join(names, "variable")
    if p_values is not None:
        heads = heads.join(p_values.select("variable", _plain(F.col("p_value")).alias("pvalue")), "variable", "left")
    order = Window.partitionBy("variable").orderBy("part", "Subgroup")
    rows = levels.unionByName(parts[0]).unionByName(parts[1]).withColumn("own_no", F.row_number().over(order)).join(heads, "variable")
    sizes = rows.groupBy("place").agg(F.count("*").alias("n"))  # one row per variable
    before = sizes.select("place", F.coalesce(F.sum("n").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)),
                                              F.lit(0)).alias("before"))

    def first(column: str) -> Column:
        return F.when(F.col("own_no") == 1, F.coalesce(column, F.lit("NA"))).otherwise("").alias(column)

    cells = [c for k in range(1, len(arms) + 1) for c in (first(f"Missing_{k}"), F.col(f"Count_{k}"))]
    return rows.join(before, "place").select(
        (F.col("before") + F.col("own_no")).cast("int").alias("row_no"), F.when(F.col("own_no") == 1, F.col("variable")).otherwise("").alias("Group"),
        "Subgroup", *cells, *([first("pvalue")] if p_values is not None else []))
