"""Branch collections: monthly series, their diagnostics and forecasts.

Payments are rolled up to one gap-free monthly series per branch
(``monthly_collection_series``); every other job here starts from that
series.  Rows equal in ``entry_id`` are copies of one payment, so copies
collapse by that key.  Late booking never moves a payment: the month is
taken from ``posted_at``.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.distributions import f_sf_col
from tessera.operators import forecasting as fc
from tessera.operators import series as ts
from tessera.operators import smoothing as sm
from tessera.operators.ranking import exact_quantiles
from tessera.operators.upsert import day_batches
from tessera.session import cut_lineage, run_folder
from tessera.sources.io import read_table, write_artifact
from tessera.streaming.rollup import branch_totals

KEY = "branch"
HORIZON = 12
SEASON = 12
SMOOTHING_WEIGHTS = (0.3, 0.1, 0.2)  # of level, trend and season
TREND_DAMPING = 0.9
SEASON_OF_GRAIN = {"year": 1, "quarter": 4, "week": 52, "day": 365}


def distinct_entries(spark: SparkSession, root: str) -> DataFrame:
    cols = ["entry_id", "branch", "posted_at", "booked_at", "amount", "payer_count"]
    return read_table(spark, root, "collections").select(*cols).dropDuplicates(["entry_id"])


def monthly_collection_series(spark: SparkSession, root: str) -> DataFrame:
    """One regular monthly series per branch: amount, payer count and entries per month."""
    return ts.to_monthly_series(distinct_entries(spark, root), [KEY], "posted_at", "amount", "payer_count")


def _series(spark: SparkSession, root: str) -> DataFrame:
    return monthly_collection_series(spark, root).select(KEY, "month", "amount")


MONTHLY_COLLECTION_SERIES_SQL = """
WITH e AS (SELECT DISTINCT * FROM collections WHERE posted_at IS NOT NULL),
m AS (SELECT branch, date_trunc('month', timezone('UTC', posted_at))::DATE AS month,
             coalesce(sum(amount) FILTER (WHERE CAST(amount AS VARCHAR) <> 'nan'), 0.0) AS amount,
             sum(payer_count)::BIGINT AS payer_count, count(*) AS n_entries
      FROM e GROUP BY 1, 2),
g AS (SELECT branch, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
      FROM m GROUP BY branch)
SELECT g.branch, g.month, coalesce(m.amount, 0.0) AS amount, coalesce(m.payer_count, 0) AS payer_count,
       coalesce(m.n_entries, 0) AS n_entries
FROM g LEFT JOIN m ON g.branch = m.branch AND g.month = m.month
"""


def future_period_starts(spark: SparkSession, root: str) -> DataFrame:
    """The next 12 month starts after each branch's last month."""
    return ts.future_periods(_series(spark, root), [KEY], "month", HORIZON).select(KEY, "step", "period")


FUTURE_PERIOD_STARTS_SQL = """
WITH l AS (SELECT branch, max(date_trunc('month', timezone('UTC', posted_at)))::DATE AS last
           FROM collections WHERE posted_at IS NOT NULL GROUP BY branch)
SELECT branch, h::INTEGER AS step, (last + to_months(h))::DATE AS period
FROM l, range(1, 13) r(h)
"""


def rolling_mean_std(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 12-month mean and sample deviation of each branch's collections."""
    return ts.rolling_stats(_series(spark, root), [KEY], "amount", "month", 12)


ROLLING_MEAN_STD_SQL = f"""
WITH s AS ({MONTHLY_COLLECTION_SERIES_SQL})
SELECT branch, month, amount,
  CASE WHEN count(amount) OVER w = 12 THEN avg(amount) OVER w END AS rolling_mean,
  CASE WHEN count(amount) OVER w = 12 THEN stddev_samp(amount) OVER w END AS rolling_std
FROM s WINDOW w AS (PARTITION BY branch ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""


def log_detrended_series(spark: SparkSession, root: str) -> DataFrame:
    """Log collections minus their trailing 12-month mean, per branch."""
    return ts.log_detrend(_series(spark, root), [KEY], "amount", "month", 12)


LOG_DETRENDED_SERIES_SQL = f"""
WITH s AS ({MONTHLY_COLLECTION_SERIES_SQL}),
l AS (SELECT branch, month, CASE WHEN amount > 0 THEN ln(amount) END AS log_amount FROM s),
a AS (SELECT branch, month, log_amount,
        CASE WHEN count(log_amount) OVER w = 12 THEN avg(log_amount) OVER w END AS log_ma
      FROM l WINDOW w AS (PARTITION BY branch ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW))
SELECT branch, month, log_amount, log_ma, log_amount - log_ma AS detrended FROM a
WHERE log_amount - log_ma IS NOT NULL
"""


def differenced_series(spark: SparkSession, root: str) -> DataFrame:
    """First differences of each branch's collections, plain and of logs."""
    return ts.difference(_series(spark, root), [KEY], "amount", "month")


DIFFERENCED_SERIES_SQL = f"""
WITH s AS ({MONTHLY_COLLECTION_SERIES_SQL}),
p AS (SELECT branch, month, amount, lag(amount) OVER (PARTITION BY branch ORDER BY month) AS prev FROM s)
SELECT branch, month, amount, amount - prev AS diff,
  CASE WHEN amount > 0 AND prev > 0 THEN ln(amount) - ln(prev) END AS log_diff
FROM p
"""


def ewma_series(spark: SparkSession, root: str) -> DataFrame:
    """Bias-adjusted exponentially weighted mean (half-life 12 months) and the series minus it."""
    return ts.ewma(_series(spark, root), [KEY], "amount", "month", 12.0)


def seasonal_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """Additive trend, yearly season and residual of each branch's collections."""
    return ts.seasonal_decompose(_series(spark, root), [KEY], "amount", "month", SEASON, 24)


SEASONAL_DECOMPOSITION_SQL = f"""
WITH s AS ({MONTHLY_COLLECTION_SERIES_SQL}),
t AS (SELECT branch, month, amount, month(month) AS pos, count(*) OVER (PARTITION BY branch) AS len,
        CASE WHEN count(amount) OVER c = 13 THEN
          (sum(amount) OVER c - 0.5 * lag(amount, 6) OVER o - 0.5 * lead(amount, 6) OVER o) / 12 END AS trend
      FROM s WINDOW c AS (PARTITION BY branch ORDER BY month ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING),
                    o AS (PARTITION BY branch ORDER BY month)),
k AS (SELECT branch, pos, avg(amount - trend) AS raw FROM t WHERE len >= 24 GROUP BY branch, pos),
i AS (SELECT branch, pos, raw - avg(raw) OVER (PARTITION BY branch) AS seasonal FROM k)
SELECT t.branch, t.month, t.amount, t.trend, i.seasonal, t.amount - t.trend - i.seasonal AS resid
FROM t JOIN i ON t.branch = i.branch AND t.pos = i.pos WHERE t.len >= 24
"""


def autocorrelations(spark: SparkSession, root: str) -> DataFrame:
    """Autocorrelation at lags 1..20 with the 1.96 / sqrt(n) band, per branch."""
    return ts.acf(_series(spark, root), [KEY], "amount", "month", 20)


AUTOCORRELATIONS_SQL = f"""
WITH s AS ({MONTHLY_COLLECTION_SERIES_SQL}),
d AS (SELECT branch, month, amount - avg(amount) OVER (PARTITION BY branch) AS dv,
             row_number() OVER (PARTITION BY branch ORDER BY month) AS t,
             count(*) OVER (PARTITION BY branch) AS n FROM s),
den AS (SELECT branch, sum(dv * dv) AS den, max(n) AS n FROM d GROUP BY branch),
num AS (SELECT a.branch, k AS lag, sum(a.dv * b.dv) AS num
        FROM d a JOIN range(1, 21) r(k) ON TRUE JOIN d b ON a.branch = b.branch AND b.t = a.t + k
        GROUP BY a.branch, k)
SELECT num.branch, num.lag::INTEGER AS lag, CASE WHEN den > 0 THEN num / den END AS acf,
       1.96 / sqrt(n) AS band, CASE WHEN den > 0 THEN abs(num / den) > 1.96 / sqrt(n) END AS significant
FROM num JOIN den ON num.branch = den.branch WHERE num.lag <= den.n - 1
"""


def partial_autocorrelations(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares partial autocorrelation at lags 1..20, per branch."""
    return fc.partial_autocorrelations(_series(spark, root), KEY, "amount", "month", 20)


def unit_root_tests(spark: SparkSession, root: str) -> DataFrame:
    """Augmented Dickey-Fuller test with a constant per branch, lag chosen by AIC."""
    return fc.unit_root_tests(_series(spark, root), KEY, "amount", "month", 24)


def series_forecast(spark: SparkSession, root: str) -> DataFrame:
    """12-month forecasts by automatic exponential smoothing (level, additive yearly season).

    The alpha and gamma chosen for each branch are written to the run folder.
    """
    series = _series(spark, root)
    write_artifact(sm.smoothing_parameters(series, [KEY], m=SEASON), run_folder(spark, "series_forecast"), "smoothing", "_weights")
    return sm.smoothing_forecasts(series, [KEY], horizon=HORIZON, m=SEASON).select(KEY, "period", "forecast", "status")


def smoothing_forecast(spark: SparkSession, root: str) -> DataFrame:
    """12-month forecasts with given weights: additive trend and yearly season."""
    out = sm.smoothing_forecasts(_series(spark, root), [KEY], horizon=HORIZON, m=SEASON, design=sm.Design(trend=sm.ADDITIVE),
                                 weights=SMOOTHING_WEIGHTS)
    return out.select(KEY, "period", "forecast", "status")


def custom_smoothing_forecast(spark: SparkSession, root: str) -> DataFrame:
    """12-month forecasts with given weights under every design of trend and season.

    A trend is damped where the design has no season.  Branches with a month of 0 or less have no forecast
    under a multiplicative design.
    """
    series = cut_lineage(_series(spark, root))
    parts = []
    for trend, season in product((sm.NONE, sm.ADDITIVE, sm.MULTIPLICATIVE), repeat=2):
        design = sm.Design(trend, season, TREND_DAMPING if trend != sm.NONE and season == sm.NONE else 1.0)
        out = sm.smoothing_forecasts(series, [KEY], horizon=HORIZON, m=SEASON, design=design, weights=SMOOTHING_WEIGHTS)
        parts.append(out.select(KEY, F.lit(trend).alias("trend"), F.lit(season).alias("season"), "period", "forecast", "status"))
    return reduce(DataFrame.unionByName, parts)


def grain_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The next 12 years, quarters, weeks and days of each branch by automatic exponential smoothing.

    Payments are added up by day once; the coarser series come from the days.  Years have no season.
    """
    days = ts.to_series(distinct_entries(spark, root), [KEY], "posted_at", "amount", grain="day", period_name="day")
    days = cut_lineage(days.select(KEY, F.timestamp_seconds(F.unix_date("day") * 86_400).alias("at"), "amount"))
    parts = []
    for grain, m in SEASON_OF_GRAIN.items():
        series = ts.to_series(days, [KEY], "at", "amount", grain=grain, period_name="period")
        design = sm.Design(season=sm.NONE if m == 1 else sm.ADDITIVE)
        out = sm.smoothing_forecasts(series, [KEY], period="period", horizon=HORIZON, m=m, design=design, grain=grain)
        parts.append(out.select(KEY, F.lit(grain).alias("grain"), "period", "forecast", "status"))
    return reduce(DataFrame.unionByName, parts)


def _ar1(spark: SparkSession, root: str) -> DataFrame:
    return ts.ar1_fit(_series(spark, root), [KEY], "amount", "month")


def ar1_forecast(spark: SparkSession, root: str) -> DataFrame:
    """ARIMA(1,0,0) with a constant per branch, by conditional least squares; 12 months ahead.

    A branch that cannot be fitted gives one ``cannot_fit`` row.  The order
    used for each branch is written to the run folder.
    """
    fit = cut_lineage(_ar1(spark, root))
    orders = fit.select(KEY, F.when(F.col("ok"), "(1,0,0)").alias("arima_order"))
    write_artifact(orders, run_folder(spark, "ar1_forecast"), "ar1", "_orders")
    ok = fit.where("ok").select(KEY, "last_period", "last_value", "phi", "const",
                                F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("h"))
    ok = ok.select(
        KEY, F.add_months("last_period", F.col("h")).alias("period"),
        ts.ar1_path(F.col("phi"), F.col("const"), F.col("last_value"), F.col("h")).alias("forecast"),
        "phi", "const", F.lit("ok").alias("status"),
    )
    bad = fit.where(~F.col("ok")).select(
        KEY, F.lit(None).cast("date").alias("period"), F.lit(None).cast("double").alias("forecast"),
        F.lit(None).cast("double").alias("phi"), F.lit(None).cast("double").alias("const"),
        F.lit("cannot_fit").alias("status"),
    )
    return ok.unionByName(bad)


AR1_FORECAST_SQL = f"""
WITH RECURSIVE s AS ({MONTHLY_COLLECTION_SERIES_SQL}),
p AS (SELECT branch, month, amount AS y, lag(amount) OVER (PARTITION BY branch ORDER BY month) AS x FROM s),
f AS (SELECT branch, count(*) AS n, max(month) AS last, arg_max(y, month) AS y_last,
             regr_slope(y, x) AS phi, regr_intercept(y, x) AS c, regr_sxx(y, x) AS sxx FROM p GROUP BY branch),
r AS (SELECT branch, last, phi, c, 1 AS h, c + phi * y_last AS fc FROM f WHERE n >= 3 AND sxx > 0
      UNION ALL SELECT branch, last, phi, c, h + 1, c + phi * fc FROM r WHERE h < 12)
SELECT branch, (last + to_months(h))::DATE AS period, fc AS forecast, phi, c AS const, 'ok' AS status FROM r
UNION ALL
SELECT branch, NULL, NULL, NULL, NULL, 'cannot_fit' FROM f WHERE NOT (n >= 3 AND sxx > 0)
"""


def forecast_intervals(spark: SparkSession, root: str) -> DataFrame:
    """95% intervals around the 12-month ARIMA(1,0,0) forecasts of each branch."""
    fit = _ar1(spark, root).where(F.col("ok") & (F.col("n_months") >= 4))
    rows = fit.select(KEY, "last_period", "last_value", "phi", "const",
                      (F.col("rss") / (F.col("n_months") - 3)).alias("sigma2"),
                      F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("h"))
    f = ts.ar1_path(F.col("phi"), F.col("const"), F.col("last_value"), F.col("h"))
    half = F.lit(1.959964) * F.sqrt(ts.ar1_step_variance(F.col("phi"), F.col("sigma2"), F.col("h")))
    rows = rows.select(KEY, F.add_months("last_period", F.col("h")).alias("period"), f.alias("forecast"),
                       half.alias("_half"))
    return rows.select(KEY, "period", "forecast", (F.col("forecast") - F.col("_half")).alias("lower"),
                       (F.col("forecast") + F.col("_half")).alias("upper"))


def fitted_series_error(spark: SparkSession, root: str) -> DataFrame:
    """Residual sum of squares and RMSE of the one-step ARIMA(1,0,0) fitted values."""
    fit = _ar1(spark, root).where("ok")
    n = (F.col("n_months") - 1).cast("long")
    return fit.select(KEY, n.alias("n"), F.col("rss"), F.sqrt(F.col("rss") / n).alias("rmse"))


FITTED_SERIES_ERROR_SQL = f"""
WITH s AS ({MONTHLY_COLLECTION_SERIES_SQL}),
p AS (SELECT branch, month, amount AS y, lag(amount) OVER (PARTITION BY branch ORDER BY month) AS x FROM s),
f AS (SELECT branch, count(*) AS n, regr_slope(y, x) AS phi, regr_intercept(y, x) AS c, regr_sxx(y, x) AS sxx
      FROM p GROUP BY branch),
e AS (SELECT p.branch, sum((y - c - phi * x) ^ 2) AS rss, count(x) AS m
      FROM p JOIN f ON p.branch = f.branch WHERE n >= 3 AND sxx > 0 AND x IS NOT NULL GROUP BY p.branch)
SELECT branch, m AS n, rss, sqrt(rss / m) AS rmse FROM e
"""


SEASONAL_ORDERS = [(2, 1, 2, 0), (12, 1, 0, 0)]


def _order_text() -> F.Column:
    return F.format_string("(%d,%d,%d)", F.col("p"), F.col("d"), F.col("q"))


def seasonal_arima_forecast(spark: SparkSession, root: str) -> DataFrame:
    """12-month forecasts per branch with the fixed orders (2,1,2) and (12,1,0).

    Moving-average terms are estimated by the Hannan-Rissanen regression, the
    pure autoregression by conditional least squares; the AIC of each fit is
    reported so the two orders can be compared.
    """
    out = fc.arima_candidates(_series(spark, root), KEY, SEASONAL_ORDERS, "amount", "month", HORIZON, SEASON)
    return out.select(KEY, _order_text().alias("arima_order"), "step", "period", "forecast", "aic", "status")


#: Differenced months that the most demanding order of the search needs before its first fitted one.
SEARCH_START = 27
AUTO_ORDERS = [(p, 1, q, sp) for p in range(4) for q in range(4) for sp in (0, 1)]


def _order_search(spark: SparkSession, root: str) -> DataFrame:
    """The fit of least AIC per branch (null if no order fits it), the number of candidates and the last month.

    Each branch keeps its best fit with its forecasts in one aggregation, so no candidate is fitted or read again.
    """
    fits = fc.arima_fits(_series(spark, root), KEY, AUTO_ORDERS, "amount", "month", HORIZON, SEASON, SEARCH_START)
    fitted = (F.col("status") == "ok") & F.col(KEY).isNotNull()  # payments of no branch have no order of their own
    return fits.groupBy(KEY).agg(
        F.min_by(F.struct("p", "d", "q", "seasonal_p", "aic", "forecasts"),
                 F.when(fitted, F.struct("aic", "p", "q", "seasonal_p"))).alias("b"),
        F.count(F.lit(1)).alias("n_candidates"), F.first("last").alias("last"))


def arima_order_choice(spark: SparkSession, root: str) -> DataFrame:
    """The ARIMA order the automatic search chooses per branch, with its AIC and the candidates tried."""
    best = _order_search(spark, root).where(F.col("b").isNotNull()).select(KEY, "b.*", "n_candidates")
    return best.select(KEY, _order_text().alias("arima_order"), "p", "d", "q", "seasonal_p", "aic", "n_candidates")


def auto_arima_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Search ARIMA(p,1,q) with an optional seasonal AR(12) term by AIC, p, q <= 3; forecast 12 months.

    The differencing order is fixed (d = 1) so that AIC values compare fits of
    the same data.  All 32 candidate fits of all branches run on their own; the
    chosen order per branch is the one of least AIC (ties to the smaller p, q,
    seasonal term).
    """
    best = _order_search(spark, root).select(KEY, "b.*", "last", F.col("b").isNotNull().alias("_ok"))
    steps = best.select("*", F.posexplode_outer("forecasts").alias("_at", "forecast"))
    return steps.select(
        KEY, F.when(F.col("_ok"), _order_text()).alias("arima_order"), "seasonal_p", (F.col("_at") + 1).alias("step"),
        F.add_months(F.trunc("last", "month"), F.col("_at") + 1).alias("period"), "forecast", "aic",
        F.when(F.col("_ok"), "ok").otherwise("cannot_fit").alias("status"))


def repeated_measures_anova(spark: SparkSession, root: str) -> DataFrame:
    """Do collections differ by calendar month?  Branches are subjects measured in all 12 months.

    Cells are per (branch, month of year) means of the monthly totals; only
    branches with all 12 cells count.  Branch means are window averages over
    the cell table, month means a table of 12 rows joined to it, and every sum of squares follows from one
    aggregation of it: with N = 12 s cells and grand mean G,
    ss_total = sum x^2 - N G^2, ss_subject = sum_cells b^2 - N G^2 and
    ss_month = sum_cells m^2 - N G^2.
    """
    s = _series(spark, root)
    cells = s.groupBy(KEY, F.month("month").alias("moy")).agg(F.avg("amount").alias("x"))
    cells = cells.withColumn("_k", F.count(F.lit(1)).over(Window.partitionBy(KEY))).where(F.col("_k") == 12)
    months = cells.groupBy("moy").agg(F.avg("x").alias("m"))
    cells = cells.withColumn("b", F.avg("x").over(Window.partitionBy(KEY))).join(F.broadcast(months), "moy")
    agg = cells.agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum(F.col("x") ** 2).alias("sxx"),
        F.sum(F.col("b") ** 2).alias("sbb"), F.sum(F.col("m") ** 2).alias("smm"),
        F.count_distinct(KEY).alias("s"),
    )
    ng2 = F.col("sx") * F.col("sx") / F.col("n")
    ss_total = F.col("sxx") - ng2
    ss_subject = F.col("sbb") - ng2
    ss_month = F.col("smm") - ng2
    ss_error = ss_total - ss_month - ss_subject
    s_col = F.col("s").cast("long")
    den_df = (11 * (s_col - 1)).cast("long")
    f = F.when(s_col >= 2, (ss_month / 11) / (ss_error / den_df))
    out = agg.select(s_col.alias("n_subjects"), f.alias("f"), F.lit(11).cast("long").alias("num_df"),
                     F.greatest(den_df, F.lit(0).cast("long")).alias("den_df"))
    return out.select("n_subjects", "f", "num_df", "den_df",
                      F.when(F.col("f").isNotNull(), f_sf_col(F.col("f"), F.col("num_df"), F.col("den_df")))
                      .alias("p_value"))


def collections_month_upsert(spark: SparkSession, root: str, days_per_batch: int = 366) -> DataFrame:
    """Monthly branch totals kept current by merging batches of booked payments.

    Batches are runs of ``days_per_batch`` consecutive booking days (UTC),
    merged in booking order; an entry counts once however many batches carry
    a copy of it, so the totals do not depend on the batch size.  The default
    loads years of history in a few merges; a daily run passes one day.
    """
    totals = branch_totals(spark, run_folder(spark, "collections_totals"))
    for batch in day_batches(read_table(spark, root, "collections"), "booked_at", days_per_batch):
        totals.merge(batch)
    return totals.table()


COLLECTIONS_MONTH_UPSERT_SQL = """
SELECT branch, date_trunc('month', timezone('UTC', posted_at))::DATE AS month,
       sum(amount) FILTER (WHERE CAST(amount AS VARCHAR) <> 'nan') AS amount,
       sum(payer_count)::BIGINT AS payer_count, count(*) AS n_entries
FROM (SELECT DISTINCT * FROM collections) WHERE posted_at IS NOT NULL GROUP BY 1, 2
"""


def smoothing_parameters(spark: SparkSession, root: str) -> DataFrame:
    """The alpha and gamma chosen per branch by the automatic smoothing search, with their one-step SSE."""
    return sm.smoothing_parameters(_series(spark, root), [KEY], m=SEASON)


def weekly_collection_series(spark: SparkSession, root: str) -> DataFrame:
    """One gap-free weekly series per branch, weeks ending on Sunday: amount, payer count, entries.

    The same roll-up as the monthly series at a finer grain, for branches
    whose collections are planned week by week.
    """
    return ts.to_series(distinct_entries(spark, root), [KEY], "posted_at", "amount", "payer_count",
                        grain="week", period_name="week_ending")


WEEKLY_COLLECTION_SERIES_SQL = """
WITH e AS (SELECT DISTINCT * FROM collections WHERE posted_at IS NOT NULL),
m AS (SELECT branch, (date_trunc('week', timezone('UTC', posted_at))::DATE + 6) AS week_ending,
             coalesce(sum(amount) FILTER (WHERE CAST(amount AS VARCHAR) <> 'nan'), 0.0) AS amount,
             sum(payer_count)::BIGINT AS payer_count, count(*) AS n_entries
      FROM e GROUP BY 1, 2),
g AS (SELECT branch, unnest(generate_series(min(week_ending), max(week_ending), INTERVAL 7 DAY))::DATE AS week_ending
      FROM m GROUP BY branch)
SELECT g.branch, g.week_ending, coalesce(m.amount, 0.0) AS amount, coalesce(m.payer_count, 0) AS payer_count,
       coalesce(m.n_entries, 0) AS n_entries
FROM g LEFT JOIN m ON g.branch = m.branch AND g.week_ending = m.week_ending
"""


EWMA_SERIES_SQL = f"""
WITH s AS ({MONTHLY_COLLECTION_SERIES_SQL}),
w AS (SELECT branch, month, amount,
        exp(-(row_number() OVER (PARTITION BY branch ORDER BY month) - 1) * ln(0.5) / 12.0) AS wt FROM s),
e AS (SELECT branch, month, amount,
        sum(wt * amount) OVER c / sum(wt) OVER c AS ewma
      FROM w WINDOW c AS (PARTITION BY branch ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT branch, month, amount, ewma, amount - ewma AS residual FROM e
"""

FORECAST_INTERVALS_SQL = f"""
WITH RECURSIVE s AS ({MONTHLY_COLLECTION_SERIES_SQL}),
p AS (SELECT branch, month, amount AS y, lag(amount) OVER (PARTITION BY branch ORDER BY month) AS x FROM s),
f AS (SELECT branch, count(*) AS n, max(month) AS last, arg_max(y, month) AS y_last,
             regr_slope(y, x) AS phi, regr_intercept(y, x) AS c, regr_sxx(y, x) AS sxx,
             greatest(regr_syy(y, x) - regr_sxy(y, x) ^ 2 / regr_sxx(y, x), 0) / (count(*) - 3) AS sigma2
      FROM p GROUP BY branch HAVING count(*) >= 4 AND regr_sxx(y, x) > 0),
r AS (SELECT branch, last, phi, c, sigma2, 1 AS h, c + phi * y_last AS fc, 1.0::DOUBLE AS acc FROM f
      UNION ALL SELECT branch, last, phi, c, sigma2, h + 1, c + phi * fc, acc + phi ^ (2 * h) FROM r WHERE h < 12)
SELECT branch, (last + to_months(h))::DATE AS period, fc AS forecast,
       fc - 1.959964 * sqrt(sigma2 * acc) AS lower, fc + 1.959964 * sqrt(sigma2 * acc) AS upper FROM r
"""


def forecast_holdout_accuracy(spark: SparkSession, root: str, holdout: int = HORIZON) -> DataFrame:
    """How well each forecasting method predicts a branch's last ``holdout`` months from the rest.

    Each branch's series is cut before its last ``holdout`` months; automatic
    smoothing (level and yearly season) and AR(1) forecast the cut-off months
    from the earlier ones, and the forecasts are compared with what happened.
    Rows ``(branch, method, n, mae, rmse, bias)``; a method that cannot fit a
    branch's shortened series gives no row for it.
    """
    s = _series(spark, root)
    back = F.row_number().over(Window.partitionBy(KEY).orderBy(F.col("month").desc()))
    marked = s.withColumn("_back", back)
    history = marked.where(F.col("_back") > holdout).drop("_back")
    actual = marked.where(F.col("_back") <= holdout).select(KEY, F.col("month").alias("period"),
                                                           F.col("amount").alias("actual"))
    smooth = sm.smoothing_forecasts(history, [KEY], horizon=holdout, m=SEASON).where("status = 'ok'")
    smooth = smooth.select(KEY, "period", "forecast", F.lit("smoothing").alias("method"))
    fit = ts.ar1_fit(history, [KEY], "amount", "month").where("ok")
    ar = fit.select(KEY, "last_period", "last_value", "phi", "const",
                    F.explode(F.sequence(F.lit(1), F.lit(holdout))).alias("h"))
    ar = ar.select(KEY, F.add_months("last_period", F.col("h")).alias("period"),
                   ts.ar1_path(F.col("phi"), F.col("const"), F.col("last_value"), F.col("h")).alias("forecast"),
                   F.lit("ar1").alias("method"))
    paired = smooth.unionByName(ar).join(actual, [KEY, "period"])
    err = F.col("forecast") - F.col("actual")
    return paired.groupBy(KEY, "method").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"),
    )


def unusual_collection_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Weeks in which a branch collected far more or less than its trend and yearly season explain.

    The trend is a centred mean over 52 weeks; a week is unusual if its residual lies outside the branch's
    quartiles by more than 1.5 times their distance.  Branches with under three years are left out.
    """
    weeks = weekly_collection_series(spark, root).select(KEY, F.col("week_ending").alias("week"), "amount")
    parts = cut_lineage(ts.seasonal_decompose(weeks, [KEY], "amount", "week", 52, 156).where(F.col("resid").isNotNull()))
    q = exact_quantiles(parts, "resid", [0.25, 0.75], [KEY]).groupBy(KEY).agg(F.min("value").alias("q1"), F.max("value").alias("q3"))
    reach = 1.5 * (F.col("q3") - F.col("q1")) + 0.01
    unusual = parts.join(q, KEY).where((F.col("resid") < F.col("q1") - reach) | (F.col("resid") > F.col("q3") + reach))
    return unusual.select(KEY, "week", "amount", (F.col("trend") + F.col("seasonal")).alias("expected"), "resid")
