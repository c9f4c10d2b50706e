"""Exact percentiles without gathering a group's rows in one task.

Rows are first counted per distinct value (pre-aggregated map-side), then a running
count over each group's distinct values locates the order statistics. Work per group
grows with its number of distinct values, not its rows; for counts, ages and days
that is bounded by the value range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import quote


def value_histogram(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Per group, each distinct non-NULL value with its count ``c``, running count ``cum`` and ``n``."""
    g = [quote(c) for c in groups]
    hist = df.where(F.col(quote(value)).isNotNull()).groupBy(*g, quote(value)).agg(F.count(F.lit(1)).alias("c"))
    w_run = Window.partitionBy(*g).orderBy(quote(value)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*g)
    return hist.withColumns({"cum": F.sum("c").over(w_run), "n": F.sum("c").over(w_all)})


def _covers(pos):
    """The distinct value whose run of rows includes 1-based position ``pos``."""
    return (F.col("cum") - F.col("c") < pos) & (pos <= F.col("cum"))


def exact_percentiles(hist: DataFrame, groups: Sequence[str], value: str,
                      probs: Sequence[tuple[str, float]]) -> DataFrame:
    """Linear-interpolated percentiles (order statistic at (n - 1) p, 0-based) per group."""
    v = F.col(quote(value)).cast("double")
    aggs = [F.first("n").alias("n")]
    for name, p in probs:
        h = (F.col("n") - 1) * F.lit(p)
        lo_pos = F.floor(h) + 1
        hi_pos = F.ceil(h) + 1
        aggs += [F.min(F.when(_covers(lo_pos), v)).alias(f"_{name}_lo"),
                 F.min(F.when(_covers(hi_pos), v)).alias(f"_{name}_hi"),
                 F.first(h - F.floor(h)).alias(f"_{name}_f")]
    agg = hist.groupBy(*[quote(c) for c in groups]).agg(*aggs)
    out = [F.col(quote(c)) for c in groups] + [F.col("n")]
    for name, _ in probs:
        lo, hi, f = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        out.append((lo + f * (hi - lo)).alias(name))
    return agg.select(*out)
