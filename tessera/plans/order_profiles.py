"""Profiling jobs over the sales order table.

Every job reads ``order_sales`` from the folder it is given, collapses
re-sent copies (rows that share an ``order_id`` are copies of one order),
and runs one of the profile operators.  The SQL constants beside each job
state the same result for a SQL engine and serve as its test oracle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import profile
from tessera.sources.io import read_table

ORDER_LEVEL_COLUMNS = ["sales_reason", "territory", "ship_method", "currency_code", "card_type", "city", "category"]
ORDER_AMOUNT_COLUMNS = ["quantity", "unit_price", "sub_total", "tax_amt", "freight", "total_due", "sales", "profit"]


def distinct_orders(spark: SparkSession, root: str, cols: list[str] | None = None,
                    where: Column | None = None) -> DataFrame:
    """One row per order: copies share their ``order_id``, so the key decides.

    Projecting first keeps the shuffle narrow; the de-duplication is a hash
    aggregate on the key with map-side combine.  Copies are equal rows, so a
    row filter ``where`` gives the same result before the de-duplication as
    after it; applied first, it shrinks the shuffle and its null tests reach
    the Parquet scan.
    """
    df = read_table(spark, root, "order_sales")
    if cols is not None:
        keep = ["order_id"] + [c for c in cols if c != "order_id"]
        df = df.select(*keep)
    if where is not None:
        df = df.where(where)
    return df.dropDuplicates(["order_id"])


def level_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """How often each level of the order categoricals occurs; null is its own level."""
    cols = ORDER_LEVEL_COLUMNS + ["online_order_flag"]
    return profile.value_counts(distinct_orders(spark, root, cols), cols)


LEVEL_FREQUENCIES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level, count(*) AS n "
    f"FROM (SELECT DISTINCT * FROM order_sales) GROUP BY 2"
    for c in ORDER_LEVEL_COLUMNS + ["online_order_flag"]
)


def column_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Distinct levels per order categorical and the largest count, which bounds indexing."""
    df = read_table(spark, root, "order_sales").select(*ORDER_LEVEL_COLUMNS)
    return profile.cardinality(df, ORDER_LEVEL_COLUMNS)


COLUMN_CARDINALITY_SQL = (
    "WITH c AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_levels FROM order_sales" for c in ORDER_LEVEL_COLUMNS
    )
    + ") SELECT column_name, n_levels, CASE WHEN max(n_levels) OVER () > 0 "
    "THEN max(n_levels) OVER () ELSE 5 END AS max_levels FROM c"
)


def numeric_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean, range, spread and shape of the order amounts, in one scan."""
    return profile.numeric_profile(distinct_orders(spark, root, ORDER_AMOUNT_COLUMNS), ORDER_AMOUNT_COLUMNS)


NUMERIC_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(x) AS n, avg(x) AS mean, min(x) AS min, max(x) AS max, "
    f"stddev_samp(x) AS stddev, var_samp(x) AS variance, "
    f"CASE WHEN avg((x - m) ^ 2) > 0 THEN avg((x - m) ^ 3) / avg((x - m) ^ 2) ^ 1.5 END AS skewness, "
    f"CASE WHEN avg((x - m) ^ 2) > 0 THEN avg((x - m) ^ 4) / avg((x - m) ^ 2) ^ 2 - 3 END AS kurtosis "
    f"FROM (SELECT x, avg(x) OVER () AS m FROM (SELECT CAST({c} AS DOUBLE) AS x "
    f"FROM (SELECT DISTINCT * FROM order_sales) WHERE CAST({c} AS VARCHAR) <> 'nan'))"
    for c in ORDER_AMOUNT_COLUMNS
)


def missing_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Nulls and NaNs per column of the raw order table, every loaded row counted."""
    return profile.null_counts(read_table(spark, root, "order_sales"))


_ORDER_SALES_COLUMNS = [
    ("order_id", False), ("customer_id", False), ("customer_name", False), ("sales_reason", False),
    ("territory", False), ("ship_method", False), ("currency_code", False), ("card_type", False),
    ("city", False), ("category", False), ("online_order_flag", False), ("order_date", False),
    ("due_date", False), ("ship_date", False), ("quantity", False), ("unit_price", True),
    ("sub_total", True), ("tax_amt", True), ("freight", True), ("total_due", True), ("sales", True),
    ("profit", True), ("notes", False), ("loaded_at", False),
]

MISSING_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    + (f"count(*) FILTER (WHERE CAST({c} AS VARCHAR) = 'nan') AS n_nan, " if dbl else "0 AS n_nan, ")
    + "count(*) AS n_rows FROM order_sales"
    for i, (c, dbl) in enumerate(_ORDER_SALES_COLUMNS)
)


def approx_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Percentiles of sales and profit on the 0.01..0.99 grid within a 1% rank error."""
    probs = [round(k / 100, 2) for k in range(1, 100)]
    df = distinct_orders(spark, root, ["sales", "profit"])
    return profile.approx_quantiles(df, ["sales", "profit"], probs, rel_error=0.01)


def group_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of profit per territory: quartiles, whiskers and outliers."""
    df = distinct_orders(spark, root, ["territory", "profit"])
    return profile.box_stats(df, "profit", "territory")


GROUP_BOX_STATS_SQL = """
WITH d AS (SELECT territory, profit FROM (SELECT DISTINCT * FROM order_sales)
           WHERE profit IS NOT NULL AND CAST(profit AS VARCHAR) <> 'nan'),
q AS (SELECT territory, count(*) AS n,
             quantile_cont(profit, 0.25) AS q1, quantile_cont(profit, 0.5) AS median,
             quantile_cont(profit, 0.75) AS q3
      FROM d GROUP BY territory)
SELECT q.territory, q.n, q1, median, q3, q3 - q1 AS iqr,
       min(profit) FILTER (WHERE profit >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(profit) FILTER (WHERE profit <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE profit < q1 - 1.5 * (q3 - q1) OR profit > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN d ON q.territory IS NOT DISTINCT FROM d.territory
GROUP BY q.territory, q.n, q1, median, q3
"""


def contingency_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders by territory and card type, with zero cells."""
    df = distinct_orders(spark, root, ["territory", "card_type"])
    return profile.crosstab(df, "territory", "card_type")


CONTINGENCY_COUNTS_SQL = """
WITH d AS (SELECT territory, card_type FROM (SELECT DISTINCT * FROM order_sales)
           WHERE territory IS NOT NULL AND card_type IS NOT NULL)
SELECT t.territory, c.card_type, count(d.territory) AS n
FROM (SELECT DISTINCT territory FROM d) t CROSS JOIN (SELECT DISTINCT card_type FROM d) c
LEFT JOIN d ON d.territory = t.territory AND d.card_type = c.card_type
GROUP BY t.territory, c.card_type
"""


def equal_width_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Counts of orders in 20 equal-width bins of sales and of freight."""
    df = distinct_orders(spark, root, ["sales", "freight"])
    return profile.histogram(df, ["sales", "freight"], bins=20)


EQUAL_WIDTH_HISTOGRAM_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
    WITH v AS (SELECT {c} AS x FROM (SELECT DISTINCT * FROM order_sales) WHERE {c} IS NOT NULL AND CAST({c} AS VARCHAR) <> 'nan'),
    s AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
    b AS (SELECT CASE WHEN s.hi = s.lo THEN 0 ELSE least(floor((x - s.lo) / ((s.hi - s.lo) / 20)), 19) END AS bin
          FROM v, s)
    SELECT '{c}' AS column_name, r.bin::INTEGER AS bin, s.lo + r.bin * (s.hi - s.lo) / 20 AS lower,
           s.lo + (r.bin + 1) * (s.hi - s.lo) / 20 AS upper, count(b.bin) AS n
    FROM range(20) r(bin) CROSS JOIN s LEFT JOIN b ON b.bin = r.bin
    GROUP BY r.bin, s.lo, s.hi)"""
    for c in ["sales", "freight"]
)


def pairwise_covariance(spark: SparkSession, root: str) -> DataFrame:
    """Sample covariance of every pair of order amount columns."""
    cols = ["quantity", "sub_total", "freight", "profit"]
    return profile.pairwise_covariance(distinct_orders(spark, root, cols), cols)


def _cov_sql() -> str:
    cols = ["quantity", "sub_total", "freight", "profit"]
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            ok = f"{a} IS NOT NULL AND CAST({a} AS VARCHAR) <> 'nan' AND {b} IS NOT NULL AND CAST({b} AS VARCHAR) <> 'nan'"
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {ok}) AS n, "
                f"CASE WHEN count(*) FILTER (WHERE {ok}) >= 2 THEN covar_samp({a}, {b}) FILTER (WHERE {ok}) END "
                f"AS covariance FROM (SELECT DISTINCT * FROM order_sales)"
            )
    return " UNION ALL ".join(parts)


PAIRWISE_COVARIANCE_SQL = _cov_sql()


# --- correlation and variance tests -------------------------------------------------------------

CORRELATION_COLUMNS = ["profit", "quantity", "unit_price", "freight", "sales"]


def complete_amounts(spark: SparkSession, root: str) -> DataFrame:
    from tessera.functions.columns import all_valid

    return distinct_orders(spark, root, CORRELATION_COLUMNS, all_valid(CORRELATION_COLUMNS, set(CORRELATION_COLUMNS)))


def pearson_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of profit and the numeric predictors over complete rows."""
    from tessera.operators.stats import correlation_matrix

    return correlation_matrix(complete_amounts(spark, root), CORRELATION_COLUMNS, "pearson")


def spearman_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Spearman rank correlation (average ranks for ties) of profit and the numeric predictors."""
    from tessera.operators.stats import correlation_matrix

    return correlation_matrix(complete_amounts(spark, root), CORRELATION_COLUMNS, "spearman")


_COMPLETE = (
    "(SELECT * FROM (SELECT DISTINCT * FROM order_sales) WHERE "
    + " AND ".join(f"{c} IS NOT NULL AND CAST({c} AS VARCHAR) <> 'nan'" for c in CORRELATION_COLUMNS)
    + ")"
)

PEARSON_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 "
    f"THEN {'1.0' if a == b else f'corr({a}, {b})'} END AS r FROM {_COMPLETE}"
    for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS
)

_RANKED = (
    "(SELECT " + ", ".join(
        f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS {c}"
        for c in CORRELATION_COLUMNS) + f" FROM {_COMPLETE})"
)

SPEARMAN_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 "
    f"THEN corr({a}, {b}) END AS r FROM {_RANKED}"
    for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS
)


def oneway_anova(spark: SparkSession, root: str) -> DataFrame:
    """One-way analysis of variance of order profit between shipping methods."""
    from tessera.functions.columns import is_valid_number
    from tessera.operators.stats import oneway_anova as anova

    df = distinct_orders(spark, root, ["profit", "ship_method"],
                         is_valid_number("profit") & F.col("ship_method").isNotNull())
    return anova(df, "profit", "ship_method")


ONEWAY_ANOVA_SQL = """
WITH d AS (SELECT profit, ship_method FROM (SELECT DISTINCT * FROM order_sales)
           WHERE profit IS NOT NULL AND CAST(profit AS VARCHAR) <> 'nan' AND ship_method IS NOT NULL),
g AS (SELECT ship_method, count(*) AS n, avg(profit) AS m FROM d GROUP BY ship_method),
t AS (SELECT avg(profit) AS gm, count(*) AS nt, (SELECT count(*) FROM g) AS k FROM d),
ss AS (SELECT (SELECT sum(g.n * (m - gm) ^ 2) FROM g, t) AS ssb,
              (SELECT sum((profit - m) ^ 2) FROM d JOIN g USING (ship_method)) AS ssw)
SELECT 'ship_method' AS source, ssb AS sum_sq, (k - 1)::BIGINT AS df, ssb / (k - 1) AS mean_sq,
       (ssb / (k - 1)) / (ssw / (nt - k)) AS f
FROM ss, t
UNION ALL
SELECT 'residual', ssw, (nt - k)::BIGINT, ssw / (nt - k), NULL FROM ss, t
"""
