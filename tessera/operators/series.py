"""Many keyed time series at once, with window functions.

A fact table is first reduced to one regular monthly series per key
(``to_monthly_series``).  Every later operator takes that long table
``(keys..., period, value)`` and works per key with windows partitioned by
the key and ordered by the period.  After the roll-up a partition holds one
series (one row per period), however many raw rows fed it, so a hot key
costs no more than any other key of the same length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import utc_date


def _w(keys: list[str], period: str) -> Window:
    return Window.partitionBy(*keys).orderBy(period)


def _frame(keys: list[str], period: str, lo: int, hi: int) -> Window:
    return _w(keys, period).rowsBetween(lo, hi)


GRAIN_STEPS = {
    "year": "INTERVAL 1 YEAR",
    "quarter": "INTERVAL 3 MONTHS",
    "month": "INTERVAL 1 MONTH",
    "week": "INTERVAL 7 DAYS",
    "day": "INTERVAL 1 DAY",
}


def period_start(ts: str | Column, grain: str) -> Column:
    """The period of a UTC timestamp: first day of its year, quarter or month, the Sunday ending its
    week, or its day."""
    d = utc_date(ts)
    if grain in ("year", "quarter", "month"):
        return F.trunc(d, grain)
    if grain == "week":
        return F.next_day(F.date_sub(d, 1), "Sun")
    if grain == "day":
        return d
    raise ValueError(f"unknown grain {grain!r}; use one of {sorted(GRAIN_STEPS)}")


def to_series(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    value_col: str,
    count_col: str | None = None,
    value_name: str = "amount",
    count_name: str = "payer_count",
    grain: str = "month",
    period_name: str = "month",
) -> DataFrame:
    """Roll entries up to one gap-free series per key at the given grain.

    ``period_name`` holds the period (see :func:`period_start`); entries with
    a null time are left out.  ``value_name`` sums the values that are neither
    null nor NaN (0.0 when a period has none); ``count_name`` sums
    ``count_col``; ``n_entries`` counts entries.  Periods without entries
    between a key's first and last period get zeros.

    The period aggregation is a hash aggregate with map-side partial sums, so
    a key holding a third of all rows still leaves each task one partial row
    per period.  A second, small aggregation gathers each key's periods into
    a map (one entry per period, however many rows fed it), and the gap-free
    calendar is generated from that map: the input is scanned once and no
    join is needed.
    """
    v = F.col(value_col)
    valid = F.when(v.isNotNull() & ~F.isnan(v), v.cast("double"))
    entries = df.where(F.col(time_col).isNotNull()).select(
        *keys, period_start(time_col, grain).alias("_p"), valid.alias("_v"),
        (F.col(count_col).cast("long") if count_col else F.lit(0).cast("long")).alias("_c"),
    )
    per_period = entries.groupBy(*keys, "_p").agg(
        F.sum("_v").alias("_v"), F.sum("_c").alias("_c"), F.count(F.lit(1)).alias("_n")
    )
    per_key = per_period.groupBy(*keys).agg(
        F.min("_p").alias("_lo"), F.max("_p").alias("_hi"),
        F.map_from_entries(F.collect_list(F.struct("_p", F.struct("_v", "_c", "_n")))).alias("_m"),
    )
    grid = per_key.select(*keys, "_m", F.explode(F.sequence("_lo", "_hi", F.expr(GRAIN_STEPS[grain]))).alias("_p"))
    cell = F.try_element_at(F.col("_m"), F.col("_p"))
    cols = [
        *[F.col(k) for k in keys],
        F.col("_p").alias(period_name),
        F.coalesce(cell["_v"], F.lit(0.0)).alias(value_name),
    ]
    if count_col:
        cols.append(F.coalesce(cell["_c"], F.lit(0)).cast("long").alias(count_name))
    cols.append(F.coalesce(cell["_n"], F.lit(0)).cast("long").alias("n_entries"))
    return grid.select(*cols)


def to_monthly_series(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    value_col: str,
    count_col: str | None = None,
    value_name: str = "amount",
    count_name: str = "payer_count",
) -> DataFrame:
    """:func:`to_series` at the month grain, the period column named ``month``."""
    return to_series(df, keys, time_col, value_col, count_col, value_name, count_name, "month", "month")


def periods_ahead(period: str, h: Column, grain: str) -> Column:
    """The period ``h`` periods after another one."""
    return {
        "year": F.add_months(period, h * 12),
        "quarter": F.add_months(period, h * 3),
        "month": F.add_months(period, h),
        "week": F.date_add(period, h * 7),
        "day": F.date_add(period, h),
    }[grain]


def future_periods(s: DataFrame, keys: list[str], period: str = "month", horizon: int = 12,
                   grain: str = "month") -> DataFrame:
    """Rows ``(keys..., step, period)``: the next ``horizon`` periods after each key's last one."""
    last = s.groupBy(*keys).agg(F.max(period).alias("_last"))
    steps = last.select(*keys, "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select(*keys, F.col("step").cast("int").alias("step"), periods_ahead("_last", F.col("step"), grain).alias("period"))


def rolling_stats(s: DataFrame, keys: list[str], value: str, period: str = "month", n: int = 12) -> DataFrame:
    """Trailing mean and sample deviation of the last ``n`` periods; null until ``n`` exist."""
    w = _frame(keys, period, 1 - n, 0)
    full = F.count(F.col(value)).over(w) == n
    return s.select(
        *keys, period, value,
        F.when(full, F.avg(value).over(w)).alias("rolling_mean"),
        F.when(full, F.stddev_samp(value).over(w)).alias("rolling_std"),
    )


def ln_positive(c: str | Column) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x > 0, F.log(x))


def log_detrend(s: DataFrame, keys: list[str], value: str, period: str = "month", n: int = 12) -> DataFrame:
    """``ln(value)`` minus its trailing ``n``-period mean; rows where that is undefined are dropped."""
    w = _frame(keys, period, 1 - n, 0)
    logged = s.select(*keys, period, ln_positive(value).alias("log_amount"))
    full = F.count("log_amount").over(w) == n
    out = logged.select(*keys, period, "log_amount", F.when(full, F.avg("log_amount").over(w)).alias("log_ma"))
    out = out.withColumn("detrended", F.col("log_amount") - F.col("log_ma"))
    return out.where(F.col("detrended").isNotNull())


def difference(s: DataFrame, keys: list[str], value: str, period: str = "month") -> DataFrame:
    """First difference, plain and of logs; null for each key's first period."""
    prev = F.lag(value).over(_w(keys, period))
    x = F.col(value)
    return s.select(
        *keys, period, value,
        (x - prev).alias("diff"),
        F.when((x > 0) & (prev > 0), F.log(x) - F.log(prev)).alias("log_diff"),
    )


def undifference(
    d: DataFrame, keys: list[str], first: str, diff: str, log_diff: str, period: str = "month"
) -> DataFrame:
    """Rebuild a series from its first value and running sums of its differences.

    ``rebuilt`` adds the plain differences to the first value; ``rebuilt_exp``
    goes through logs and is null from the first undefined log difference on
    (or throughout when the first value is not positive).
    """
    w = _w(keys, period).rowsBetween(Window.unboundedPreceding, 0)
    pos = F.row_number().over(_w(keys, period))
    step = F.when(pos > 1, F.col(diff)).otherwise(F.lit(0.0))
    lstep = F.when(pos > 1, F.col(log_diff)).otherwise(F.lit(0.0))
    staged = d.select(*keys, period, first, step.alias("_d"), lstep.alias("_l"))
    gaps = F.count_if(F.col("_l").isNull()).over(w)
    return staged.select(
        *keys, period,
        (F.col(first) + F.sum(F.coalesce("_d", F.lit(0.0))).over(w)).alias("rebuilt"),
        F.when((gaps == 0) & (F.col(first) > 0),
               F.exp(F.log(F.col(first)) + F.sum("_l").over(w))).alias("rebuilt_exp"),
    )


def ewma(s: DataFrame, keys: list[str], value: str, period: str = "month", halflife: float = 12.0) -> DataFrame:
    """Bias-adjusted exponentially weighted mean with the given half-life, and value minus it.

    ``sum_i r^i y_(t-i) / sum_i r^i`` equals a ratio of two running sums with
    weights ``r^-j`` (the common factor ``r^t`` cancels), so it is two
    incremental window sums and no per-row loop.
    """
    ln_r = math.log(0.5) / halflife
    pos = F.row_number().over(_w(keys, period)) - 1
    staged = s.select(*keys, period, value, F.exp(-pos * F.lit(ln_r)).alias("_wt"))
    w = _w(keys, period).rowsBetween(Window.unboundedPreceding, 0)
    e = F.sum(F.col("_wt") * F.col(value)).over(w) / F.sum("_wt").over(w)
    out = staged.select(*keys, period, value, e.alias("ewma"))
    return out.withColumn("residual", F.col(value) - F.col("ewma"))


def seasonal_decompose(
    s: DataFrame, keys: list[str], value: str, period: str = "month", m: int = 12, min_length: int = 24
) -> DataFrame:
    """Additive decomposition: centred moving-average trend, mean seasonal index, residual.

    For even ``m`` the trend is the 2 x m moving average (half weights on the
    two ends).  Seasonal indexes are the per-position means of value minus
    trend, centred to sum to zero.  Keys shorter than ``min_length`` are left
    out.
    """
    half = m // 2
    w_all = Window.partitionBy(*keys)
    wc = _frame(keys, period, -half, half)
    x = F.col(value)
    if m % 2 == 0:
        ends = F.lag(value, half).over(_w(keys, period)) + F.lead(value, half).over(_w(keys, period))
        trend = (F.sum(x).over(wc) - 0.5 * ends) / m
    else:
        trend = F.avg(x).over(wc)
    staged = s.select(
        *keys, period, value,
        F.when(F.count(x).over(wc) == 2 * half + 1, trend).alias("trend"),
        F.count(F.lit(1)).over(w_all).alias("_len"),
        ((F.row_number().over(_w(keys, period)) - 1) % m).alias("_pos"),
    ).where(F.col("_len") >= min_length)
    raw = staged.groupBy(*keys, "_pos").agg(F.avg(F.col(value) - F.col("trend")).alias("_raw"))
    idx = raw.select(*keys, "_pos", (F.col("_raw") - F.avg("_raw").over(Window.partitionBy(*keys))).alias("seasonal"))
    out = staged.join(idx, [*keys, "_pos"], "left")
    return out.select(
        *keys, period, value, "trend", "seasonal",
        (F.col(value) - F.col("trend") - F.col("seasonal")).alias("resid"),
    )


def acf(s: DataFrame, keys: list[str], value: str, period: str = "month", lags: int = 20) -> DataFrame:
    """Autocorrelation at lags 1..min(lags, T - 1) with the 1.96 / sqrt(T) band.

    Lead columns and one grouped aggregation give every lag's cross-product
    per key at once.
    """
    w_all = Window.partitionBy(*keys)
    dev = (F.col(value) - F.avg(value).over(w_all)).alias("_d")
    staged = s.select(*keys, period, dev)
    leads = [F.lead("_d", k).over(_w(keys, period)).alias(f"_l{k}") for k in range(1, lags + 1)]
    staged = staged.select(*keys, "_d", *leads)
    agg = staged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        # Rounding leaves a constant series with tiny deviations, so its ends are compared, not their sum.
        F.when(F.min("_d") < F.max("_d"), F.sum(F.col("_d") * F.col("_d"))).alias("_den"),
        *[F.sum(F.col("_d") * F.col(f"_l{k}")).alias(f"_s{k}") for k in range(1, lags + 1)],
    )
    cells = F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"_s{k}").alias("_num")) for k in range(1, lags + 1)])
    long = agg.select(*keys, "_n", "_den", F.inline(cells)).where(F.col("lag") <= F.col("_n") - 1)
    r = F.when(F.col("_den") > 0, F.col("_num") / F.col("_den"))
    band = F.lit(1.96) / F.sqrt(F.col("_n").cast("double"))
    return long.select(
        *keys, F.col("lag").cast("int"), r.alias("acf"), band.alias("band"),
        (F.abs(r) > band).alias("significant"),
    )


def ar1_fit(s: DataFrame, keys: list[str], value: str, period: str = "month") -> DataFrame:
    """Conditional least squares of ``y_t`` on a constant and ``y_(t-1)``, per key.

    Rows ``(keys..., n_months, last_period, last_value, phi, const, rss, ok)``.
    ``phi`` and ``const`` are the slope and intercept of a simple regression,
    aggregated with the built-in ``regr_*`` functions; ``rss`` is
    ``Syy - Sxy^2 / Sxx``.  A key is fitted when it has at least 3 periods and
    its lagged values are not all equal.
    """
    prev = F.lag(value).over(_w(keys, period))
    pairs = s.select(*keys, period, F.col(value).alias("_y"), prev.alias("_x"))
    agg = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_months"),
        F.max_by("_y", period).alias("last_value"),
        F.max(period).alias("last_period"),
        F.regr_slope("_y", "_x").alias("_phi"),
        F.regr_intercept("_y", "_x").alias("_c"),
        F.when(F.min("_x") < F.max("_x"), F.regr_sxx("_y", "_x")).otherwise(0.0).alias("_sxx"),
        F.regr_syy("_y", "_x").alias("_syy"),
        F.regr_sxy("_y", "_x").alias("_sxy"),
    )
    ok = (F.col("n_months") >= 3) & (F.col("_sxx") > 0)
    rss = F.greatest(F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx"), F.lit(0.0))
    return agg.select(
        *keys, "n_months", "last_period", "last_value",
        F.when(ok, F.col("_phi")).alias("phi"),
        F.when(ok, F.col("_c")).alias("const"),
        F.when(ok, rss).alias("rss"),
        ok.alias("ok"),
    )


def ar1_path(phi: Column, const: Column, start: Column, h: Column) -> Column:
    """``f_h`` of ``f_k = const + phi * f_(k-1)``, ``f_0 = start``, as a fold over 1..h."""
    return F.aggregate(F.sequence(F.lit(1), h), start.cast("double"), lambda acc, _: const + phi * acc)


def ar1_step_variance(phi: Column, sigma2: Column, h: Column) -> Column:
    """``sigma2 * sum_(j<h) phi^(2j)``: the h-step forecast error variance of an AR(1)."""
    powers = F.aggregate(
        F.sequence(F.lit(0), h - 1), F.lit(0.0), lambda acc, j: acc + F.pow(phi, 2 * j)
    )
    return sigma2 * powers
