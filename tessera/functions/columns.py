"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def day_start(day: date) -> Column:
    """The moment a calendar day starts in UTC, as a constant that scans can filter by."""
    return F.timestamp_seconds(F.lit((day - date(1970, 1, 1)).days * 86_400))


def split_hash(key: str | Column, seed: int = 40) -> Column:
    """First 8 hex digits of ``md5('<seed>:<key>')`` read as an unsigned 32-bit number.

    Unlike ``randomSplit`` it depends on nothing but the key, so the split is
    the same for any partitioning, row order or copy count.
    """
    text = F.concat(F.lit(f"{seed}:"), col_of(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def is_training(key: str | Column, seed: int = 40, ratio: float = 0.8) -> Column:
    """True for rows in the training part of a keyed split of share ``ratio``."""
    return split_hash(key, seed).cast("double") < F.lit(ratio * TWO_POW_32)


def split_label(key: str | Column, seed: int = 40, ratio: float = 0.8) -> Column:
    return F.when(is_training(key, seed, ratio), F.lit("train")).otherwise(F.lit("test"))


def is_valid_number(c: str | Column) -> Column:
    """Not null and, for floating columns, not NaN."""
    x = col_of(c)
    return x.isNotNull() & ~F.isnan(x.cast("double"))


def all_valid(cols, numeric: set[str] | None = None) -> Column:
    """Every column non-null; the numeric ones also not NaN."""
    numeric = numeric or set()
    conds = [is_valid_number(c) if c in numeric else F.col(c).isNotNull() for c in cols]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def safe_ratio(num: Column, den: Column, zero: float | None = 0.0) -> Column:
    """``num / den``; ``zero`` (default 0.0) when the denominator is 0 or null."""
    value = F.try_divide(num.cast("double"), den.cast("double"))
    if zero is None:
        return value
    return F.coalesce(value, F.lit(zero))


# --- relationship transforms, double precision, null where undefined -------------

def _finite_input(x: Column) -> Column:
    """The value as a double: true and false count as 1 and 0, text that is no number as null."""
    value = x.try_cast("double")
    return F.when(~F.isnan(value), value)


def transform_log10(c: str | Column) -> Column:
    x = _finite_input(col_of(c))
    return F.when(x > 0, F.log10(x))


def transform_ln(c: str | Column) -> Column:
    x = _finite_input(col_of(c))
    return F.when(x > 0, F.log(x))


def transform_exp(c: str | Column) -> Column:
    # exp overflows a double above ln(MAX_DOUBLE) ~ 709.78; null rather than infinity.
    x = _finite_input(col_of(c))
    y = F.exp(x)
    return F.when(~F.isnan(y) & (y != F.lit(float("inf"))), y)


def transform_power(c: str | Column, k: int) -> Column:
    x = _finite_input(col_of(c))
    y = F.pow(x, F.lit(float(k)))
    return F.when(F.abs(y) != F.lit(float("inf")), y)


def transform_sqrt(c: str | Column) -> Column:
    x = _finite_input(col_of(c))
    return F.when(x >= 0, F.sqrt(x))


# Transform names accepted in a relationship spec and what each computes.
TRANSFORMS = {
    "log_list": ("log10", transform_log10),
    "exponent_list": ("exp", transform_exp),
    "square_list": ("square", lambda c: transform_power(c, 2)),
    "cubic_list": ("cube", lambda c: transform_power(c, 3)),
    "quadritic_list": ("quartic", lambda c: transform_power(c, 4)),
    "quadratic_list": ("quartic", lambda c: transform_power(c, 4)),
    "sqrt_list": ("sqrt", transform_sqrt),
    "ln_list": ("ln", transform_ln),
}


def significance_code(p: str | Column) -> Column:
    """Stars for a p-value: *** < .001, ** < .01, * < .05, . < .1, else '-'."""
    x = col_of(p)
    return (
        F.when(x < 0.001, "***")
        .when(x < 0.01, "**")
        .when(x < 0.05, "*")
        .when(x < 0.1, ".")
        .otherwise("-")
    )


# --- standard normal quantile (Wichura 1988, algorithm AS 241, PPND16) -----------

# Coefficients of AS 241: central region (a, b), tail region r <= 5 (c, d), far tail (e, f).
_A = [3.387132872796366608, 133.14166789178437745, 1971.5909503065514427,
      13731.693765509461125, 45921.953931549871457, 67265.770927008700853,
      33430.575583588128105, 2509.0809287301226727]
_B = [1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
      21213.794301586595867, 39307.89580009271061, 28729.085735721942674,
      5226.4952788528545610]
_C = [1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055,
      3.64784832476320460504, 1.27045825245236838258, 0.24178072517745061177,
      0.0227238449892691845833, 7.7454501427834140764e-4]
_D = [1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
      0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4,
      1.05075007164441684324e-9]
_E = [6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358,
      0.29656057182850489123, 0.026532189526576123093, 0.0012426609473880784386,
      2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
      7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7,
      2.04426310338993978564e-15]


def _poly(coeffs, x: Column) -> Column:
    out = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        out = out * x + F.lit(c)
    return out


def normal_quantile(p: str | Column) -> Column:
    """Inverse standard normal CDF as a Spark expression; null outside (0, 1)."""
    p = col_of(p).cast("double")
    q = p - 0.5
    r_mid = F.lit(0.180625) - q * q
    central = q * _poly(_A, r_mid) / _poly(_B, r_mid)
    r_tail = F.sqrt(-F.log(F.when(q < 0, p).otherwise(1.0 - p)))
    near = _poly(_C, r_tail - 1.6) / _poly(_D, r_tail - 1.6)
    far = _poly(_E, r_tail - 5.0) / _poly(_F, r_tail - 5.0)
    tail = F.when(r_tail <= 5.0, near).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    value = F.when(F.abs(q) <= 0.425, central).otherwise(tail)
    return F.when((p > 0) & (p < 1), value)
