"""Statistics used by the rate, standardisation, comparison and Table 1 operators.

Spark SQL has no distribution functions, so the quantiles that depend only on
``alpha`` are computed once on the driver and inlined as literals: the normal
quantile, and the exact Poisson limits for the ten counts below the switch to
Byar's approximation. Every per-row limit is then plain column arithmetic.

The two p-values of Table 1 integrate a density numerically. They run as pandas UDFs
over one row per variable.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Counts below this use exact chi-square limits; from it on, Byar's approximation.
EXACT_BELOW = 10


def normal_quantile(p: float) -> float:
    return NormalDist().inv_cdf(p)


def _poisson_cdf(k: int, lam: float) -> float:
    """P(X <= k) for X ~ Poisson(lam)."""
    if k < 0:
        return 0.0
    term = math.exp(-lam)
    total = term
    for i in range(1, k + 1):
        term *= lam / i
        total += term
    return min(total, 1.0)


def _bisect(f, lo: float, hi: float, iterations: int = 200) -> float:
    """Root of a function that is decreasing in its argument, by bisection."""
    for _ in range(iterations):
        mid = (lo + hi) / 2
        if f(mid) > 0:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def exact_poisson_limits(count: int, alpha: float = 0.05) -> tuple[float | None, float]:
    """Exact limits for an observed Poisson count.

    Lower: chi-square quantile at alpha/2 with 2O degrees of freedom, halved (None for
    O = 0). Upper: chi-square quantile at 1 - alpha/2 with 2O + 2 degrees, halved. Both
    are found as the Poisson mean whose tail probability is alpha/2.
    """
    half = alpha / 2
    upper = _bisect(lambda lam: _poisson_cdf(count, lam) - half, 0.0, 10.0 * count + 50.0)
    if count == 0:
        return None, upper
    # P(X >= O) = 1 - P(X <= O - 1) increases with lam; the root of P(X <= O-1) - (1 - a/2).
    lower = _bisect(lambda lam: _poisson_cdf(count - 1, lam) - (1 - half), 0.0, 10.0 * count + 50.0)
    return lower, upper


def exact_limit_table(alpha: float = 0.05) -> tuple[list[float | None], list[float]]:
    lows, highs = [], []
    for o in range(EXACT_BELOW):
        lo, hi = exact_poisson_limits(o, alpha)
        lows.append(lo)
        highs.append(hi)
    return lows, highs


def poisson_limit_columns(count: Column, alpha: float = 0.05) -> tuple[Column, Column]:
    """Lower and upper limits of a Poisson count column, without any UDF.

    Exact below ten events (two inlined ten-entry arrays), Byar's approximation from
    ten. The lower limit of a zero count is NULL.
    """
    z = normal_quantile(1 - alpha / 2)
    lows, highs = exact_limit_table(alpha)
    low_arr = F.array(*[F.lit(v).cast("double") for v in lows])
    high_arr = F.array(*[F.lit(v).cast("double") for v in highs])
    o = count.cast("double")
    o1 = o + 1
    idx = (count + 1).cast("int")
    byar_low = o * F.pow(1 - 1 / (9 * o) - z / (3 * F.sqrt(o)), 3)
    byar_high = o1 * F.pow(1 - 1 / (9 * o1) + z / (3 * F.sqrt(o1)), 3)
    small = (count >= 0) & (count < EXACT_BELOW)
    lower = F.when(small, F.try_element_at(low_arr, idx)).when(count >= EXACT_BELOW, byar_low)
    upper = F.when(small, F.try_element_at(high_arr, idx)).when(count >= EXACT_BELOW, byar_high)
    return lower, upper


# --- tails of the chi-square and t distributions, for the two Table 1 p-values ---------

# Nodes and weights on [-1, 1]. The densities are integrated in variables in which their width does not
# depend on the degrees of freedom, so the work and the accuracy are the same for any number of them.
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(24)


def _integral(log_density: Callable[[np.ndarray], np.ndarray], low: float, high: float, step: float) -> float:
    """The integral of a positive function over panels of at most ``step``."""
    edges = np.linspace(low, high, max(2, math.ceil((high - low) / step) + 1))
    half = np.diff(edges)[:, None] / 2
    return float((np.exp(log_density(edges[:-1, None] + half * (1 + _NODES))) * half * _WEIGHTS).sum())


def chi2_upper_tail(statistic: float, df: float) -> float | None:
    """P(X >= statistic) for a chi-square variable with ``df`` degrees of freedom.

    Integrates the density of v = sqrt(X / 2), 2 v^(df-1) exp(-v^2) / Gamma(df/2), which is at
    most about one half wide around its peak at sqrt((df-1)/2).
    """
    if statistic is None or df is None or math.isnan(statistic) or df < 1:
        return None
    if statistic <= 0:
        return 1.0
    k = df - 1
    peak, start = math.sqrt(k / 2), math.sqrt(statistic / 2)
    if k < 200:
        top = math.log(2) - math.lgamma(df / 2) + (k * math.log(peak) - k / 2 if k else 0.0)
    else:                                   # Stirling's series for Gamma(z + 1/2), z = k/2: the large terms cancel
        z = k / 2
        top = math.log(2 / math.sqrt(2 * math.pi)) + 1 / (24 * z) - 7 / (2880 * z**3)

    def log_density(v: np.ndarray) -> np.ndarray:
        if not k:
            return top - v * v
        w = (v - peak) / peak
        return top + k * (np.log1p(w) - w - w * w / 2)

    if start < peak - 9:
        return 1.0
    below = start < peak                    # integrate the smaller side
    part = (_integral(log_density, max(0.0, peak - 9), start, 0.5) if below
            else _integral(log_density, start, start + 9, 0.5))
    return min(1.0, max(0.0, 1 - part if below else part))


def student_t_two_sided(statistic: float, df: float) -> float | None:
    """Two-sided tail probability of Student's t with ``df`` degrees of freedom.

    With t = sqrt(df) tan(a) the density is proportional to cos(a)^(df-1) on (-pi/2, pi/2).
    """
    if statistic is None or df is None or math.isnan(statistic) or df < 1:
        return None
    if math.isinf(statistic):
        return 0.0
    half, width = df / 2, 1 / math.sqrt(df)
    if half < 1000:
        ratio = math.lgamma(half + 0.5) - math.lgamma(half)
    else:                                   # the series of that difference: the large terms cancel
        ratio = math.log(half) / 2 - 1 / (8 * half) + 1 / (192 * half**3)
    start = math.atan(abs(statistic) * width)
    end = min(math.pi / 2, start + 40 * width)
    tail = _integral(lambda a: (df - 1) / 2 * np.log1p(-np.sin(a) ** 2), start, end, width / 2)
    return min(1.0, 2 / math.sqrt(math.pi) * math.exp(ratio) * tail)


def _none_if_nan(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


@F.pandas_udf(T.DoubleType())
def chi2_p_value(statistic: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([chi2_upper_tail(_none_if_nan(s), _none_if_nan(d))
                      for s, d in zip(statistic, df)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def t_p_value(statistic: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([student_t_two_sided(_none_if_nan(s), _none_if_nan(d))
                      for s, d in zip(statistic, df)], dtype="float64")
