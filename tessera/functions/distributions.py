"""Tail probabilities of the chi-square, F, Student t and normal distributions.

Statistics are aggregated by Spark first; these helpers then turn a handful
of statistics into p-values.  They are used as vectorised pandas UDFs over
the aggregated rows, or directly on model-sized numbers.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_EPS = 1e-15
_TINY = 1e-300
_MAX_ITER = 10_000


def _gamma_series(a: float, x: float) -> float:
    """Regularised lower incomplete gamma P(a, x) by its power series (x < a + 1)."""
    term = 1.0 / a
    total = term
    ap = a
    for _ in range(_MAX_ITER):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * _EPS:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_cont_frac(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) by a continued fraction (x >= a + 1)."""
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_ITER):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < _TINY:
            d = _TINY
        c = b + an / c
        if abs(c) < _TINY:
            c = _TINY
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def gamma_upper(a: float, x: float) -> float:
    """Q(a, x) = 1 - P(a, x)."""
    if x <= 0:
        return 1.0
    if x < a + 1.0:
        return 1.0 - _gamma_series(a, x)
    return _gamma_cont_frac(a, x)


def chi2_sf(stat: float, dof: float) -> float | None:
    """Upper tail of the chi-square distribution."""
    if stat is None or dof is None or not dof > 0 or math.isnan(stat):
        return None
    return gamma_upper(dof / 2.0, stat / 2.0)


def _beta_cont_frac(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = 1.0
    d = 1.0 - qab * x / qap
    if abs(d) < _TINY:
        d = _TINY
    d = 1.0 / d
    h = d
    for m in range(1, _MAX_ITER):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = _TINY if abs(d) < _TINY else d
        c = 1.0 + aa / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = _TINY if abs(d) < _TINY else d
        c = 1.0 + aa / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def beta_inc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_cont_frac(a, b, x) / a
    return 1.0 - front * _beta_cont_frac(b, a, 1.0 - x) / b


def f_sf(f: float, d1: float, d2: float) -> float | None:
    """Upper tail of the F distribution with (d1, d2) degrees of freedom."""
    if f is None or d1 is None or d2 is None or not (d1 > 0 and d2 > 0) or math.isnan(f):
        return None
    if f <= 0:
        return 1.0
    x = d2 / (d2 + d1 * f)
    return beta_inc(d2 / 2.0, d1 / 2.0, x)


def t_two_sided(t: float, dof: float) -> float | None:
    """Two-sided p-value of Student's t."""
    if t is None or dof is None or not dof > 0 or math.isnan(t):
        return None
    x = dof / (dof + t * t)
    return beta_inc(dof / 2.0, 0.5, x)


def normal_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def _vectorised(fn, *series: pd.Series) -> pd.Series:
    out = []
    for args in zip(*series):
        if any(a is None or (isinstance(a, float) and math.isnan(a)) for a in args):
            out.append(None)
        else:
            out.append(fn(*[float(a) for a in args]))
    return pd.Series(out, dtype="float64")


def _ship() -> None:
    from pyspark.sql import SparkSession

    from tessera.session import ship_library

    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_library(spark)


@pandas_udf(DoubleType())
def _chi2_sf_udf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return _vectorised(chi2_sf, stat, dof)


@pandas_udf(DoubleType())
def _f_sf_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _vectorised(f_sf, f, d1, d2)


@pandas_udf(DoubleType())
def _t_two_sided_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
    return _vectorised(t_two_sided, t, dof)


def chi2_sf_col(stat: Column, dof: Column) -> Column:
    _ship()
    return _chi2_sf_udf(stat.cast("double"), dof.cast("double"))


def f_sf_col(f: Column, d1: Column, d2: Column) -> Column:
    _ship()
    return _f_sf_udf(f.cast("double"), d1.cast("double"), d2.cast("double"))


def t_two_sided_col(t: Column, dof: Column) -> Column:
    _ship()
    return _t_two_sided_udf(t.cast("double"), dof.cast("double"))
