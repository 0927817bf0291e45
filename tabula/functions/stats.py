"""Aggregate expressions and distribution tails used by the statistics operators.

Undefined statistics are NULL rather than NaN or an error: a coefficient over fewer than two rows
or over a constant series has no value.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _varies(x: Column, y: Column) -> Column:
    """Whether ``x`` has two different values where ``y`` is known. A variance can't tell: merging the
    partial sums of a constant leaves a tiny rest."""
    paired = F.when(y.isNotNull(), x)
    return F.min(paired) < F.max(paired)


def pearson(x: Column, y: Column) -> Column:
    """Pearson coefficient as an aggregate; NULL below two rows or for a constant series."""
    r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    return F.when(_varies(x, y) & _varies(y, x), r)


def ols_slope(x: Column, y: Column) -> Column:
    """Least-squares slope of ``y`` on ``x`` with intercept; NULL when ``x`` is constant."""
    return F.when(_varies(x, y), F.try_divide(F.covar_samp(x, y), F.var_samp(x)))


def sample_variance(x: Column) -> Column:
    """Sample variance (divisor n - 1); 0.0 for one value and NULL for none, as ``pyspark.ml.stat.Summarizer`` reports it."""
    return F.when(F.count(x) == 1, F.lit(0.0)).otherwise(F.var_samp(x))


def nonzeros(x: Column) -> Column:
    """Number of non-null values not equal to zero."""
    return F.count_if(x != 0)


def _gamma_series(a: float, x: float) -> float:
    """Regularised lower incomplete gamma P(a, x) by its power series (for x < a + 1)."""
    term = 1.0 / a
    total = term
    ap = a
    for _ in range(10000):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * 1e-16:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_continued_fraction(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) by Lentz's continued fraction (x >= a + 1)."""
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < tiny:
            d = tiny
        c = b + an / c
        if abs(c) < tiny:
            c = tiny
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_upper_tail(statistic: float | None, dof: int | None) -> float | None:
    """P(X >= statistic) for a chi-square variable with ``dof`` degrees of freedom."""
    if statistic is None or dof is None or dof <= 0 or math.isnan(statistic):
        return None
    if statistic <= 0.0:
        return 1.0
    if dof == 1:
        return math.erfc(math.sqrt(statistic / 2.0))
    if dof == 2:
        return math.exp(-statistic / 2.0)
    a, x = dof / 2.0, statistic / 2.0
    if x < a + 1.0:
        return max(0.0, 1.0 - _gamma_series(a, x))
    return _gamma_continued_fraction(a, x)


@pandas_udf(T.DoubleType())
def chi2_p_value(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    """Vectorised chi-square upper tail, for per-group tests such as one test per word."""
    out = [
        None if pd.isna(s) or pd.isna(k) else chi2_upper_tail(float(s), int(k))
        for s, k in zip(statistic, dof)
    ]
    return pd.Series(out, dtype="float64")
