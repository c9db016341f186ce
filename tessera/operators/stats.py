"""Statistical tests, correlation and reduction.

Tests aggregate the data once into small tables (cell counts, group
moments, cross-products) with Spark; p-values and eigen-decompositions then
work on those model-sized results.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.distributions import chi2_sf, f_sf
from tessera.operators.profile import MAX_LEVELS, crosstab
from tessera.operators.ranking import average_ranks
from tessera.session import collect_if_small


def contingency_cells(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Observed cells ``(feature, level, y, observed)`` for every feature against the label."""
    exprs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level")) for c in features]
    long = df.select(F.col(label).cast("string").alias("y"), F.inline(F.array(*exprs)))
    return long.groupBy("feature", "level", "y").agg(F.count(F.lit(1)).alias("observed"))


def chi_square(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Pearson's chi-square test of each feature against the label, no continuity correction.

    Rows ``(feature, chi_square, dof, p_value, n_levels)``.  Zero cells
    contribute their expected count, which is ``n`` minus the expected counts
    of the observed cells, so no cross join of levels is needed.
    """
    cells = contingency_cells(df, label, features)
    w_f = Window.partitionBy("feature")
    cells = (
        cells.withColumn("row_total", F.sum("observed").over(Window.partitionBy("feature", "level")))
        .withColumn("col_total", F.sum("observed").over(Window.partitionBy("feature", "y")))
        .withColumn("n", F.sum("observed").over(w_f))
    )
    cells = cells.withColumn("expected", F.col("row_total") * F.col("col_total") / F.col("n"))
    stats = cells.groupBy("feature").agg(
        F.sum((F.col("observed") - F.col("expected")) ** 2 / F.col("expected")).alias("_obs_part"),
        F.sum("expected").alias("_obs_expected"),
        F.first("n").alias("n"),
        F.count_distinct("level").alias("n_levels"),
        F.count_distinct("y").alias("n_y"),
    )
    stats = stats.select(
        "feature",
        (F.col("_obs_part") + (F.col("n") - F.col("_obs_expected"))).alias("chi_square"),
        ((F.col("n_levels") - 1) * (F.col("n_y") - 1)).cast("int").alias("dof"),
        F.col("n_levels").cast("long").alias("n_levels"),
    )
    rows = stats.collect()
    spark = df.sparkSession
    out = [(r["feature"], float(r["chi_square"]), int(r["dof"]), chi2_sf(float(r["chi_square"]), r["dof"]),
            int(r["n_levels"])) for r in rows]
    return spark.createDataFrame(out, "feature string, chi_square double, dof int, p_value double, n_levels long")


def chi_square_select(tests: DataFrame, k: int) -> DataFrame:
    """Keep the k best features: ascending p, then descending statistic, then name."""
    w = Window.orderBy(F.col("p_value").asc(), F.col("chi_square").desc(), F.col("feature").asc())
    ranked = tests.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "chi_square", "p_value")
    return ranked.where(F.col("rank") <= k)


def contingency_test(df: DataFrame, a: str, b: str, yates: bool = True) -> DataFrame:
    """Two-way table of ``a`` against ``b`` with expected counts and the chi-square test.

    Every pair of levels is a row (zero cells included); with one
    degree of freedom each |O - E| is reduced by 0.5 (Yates), not below 0.
    """
    spark = df.sparkSession
    cells = crosstab(df, a, b).withColumnRenamed("n", "observed")
    cells = (
        cells.withColumn("_rt", F.sum("observed").over(Window.partitionBy(a)))
        .withColumn("_ct", F.sum("observed").over(Window.partitionBy(b)))
        .withColumn("_n", F.sum("observed").over(Window.partitionBy(F.lit(0))))
    )
    cells = cells.withColumn("expected", F.col("_rt") * F.col("_ct") / F.col("_n"))
    local = collect_if_small(cells.select(a, b, "observed", "expected"), MAX_LEVELS * 100, "the cells")
    dof = (len({r[a] for r in local}) - 1) * (len({r[b] for r in local}) - 1)
    stat = 0.0
    for r in local:
        d = abs(r["observed"] - r["expected"])
        if yates and dof == 1:
            d = max(d - 0.5, 0.0)
        stat += d * d / r["expected"] if r["expected"] else 0.0
    p = chi2_sf(stat, dof) if dof > 0 else None
    out = [(r[a], r[b], int(r["observed"]), float(r["expected"]), stat, dof, p) for r in local]
    return spark.createDataFrame(out, f"{a} string, {b} string, observed long, expected double, chi_square double, "
                                      "dof int, p_value double")


def oneway_anova(df: DataFrame, value: str, factor: str) -> DataFrame:
    """One-way analysis of variance from per-group count, mean and variance (one aggregation)."""
    spark = df.sparkSession
    groups = df.groupBy(factor).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("m"), F.var_pop(value).alias("v"))
    grand = df.agg(F.avg(value)).first()[0]
    g, n, ssb, ssw = groups.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0)),
                                F.sum(F.col("n") * (F.col("m") - F.lit(grand)) ** 2), F.sum(F.col("n") * F.col("v"))).first()
    df_b, df_w = g - 1, n - g
    msb = ssb / df_b if df_b > 0 else None
    msw = ssw / df_w if df_w > 0 else None
    f = msb / msw if msb is not None and msw else None
    p = f_sf(f, df_b, df_w) if f is not None else None
    rows = [(factor, ssb, df_b, msb, f, p), ("residual", ssw, df_w, msw, None, None)]
    return spark.createDataFrame(rows, "source string, sum_sq double, df long, mean_sq double, f double, p_value double")


def correlation_matrix(df: DataFrame, cols: list[str], method: str = "pearson") -> DataFrame:
    """Long matrix ``(col_a, col_b, r)`` over the given rows; null where a column is constant.

    Spearman's is Pearson's correlation of the columns' ranks, where ties
    share their average rank.
    """
    spark = df.sparkSession
    if method == "spearman":
        df = average_ranks(df, cols).persist(StorageLevel.MEMORY_AND_DISK)
    vec = VectorAssembler(inputCols=cols, outputCol="_v").transform(df.select(*[F.col(c).cast("double") for c in cols]))
    m = Correlation.corr(vec, "_v", "pearson").collect()[0][0].toArray()
    ends = vec.agg(*[F.min(F.col(c)).alias(f"a{i}") for i, c in enumerate(cols)], *[F.max(F.col(c)).alias(f"b{i}") for i, c in enumerate(cols)]).first()
    for i in range(len(cols)):
        if ends[f"a{i}"] == ends[f"b{i}"]:
            m[i, :] = m[:, i] = math.nan
    if method == "spearman":
        df.unpersist()
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            v = float(m[i, j])
            rows.append((a, b, None if math.isnan(v) else v))
    return spark.createDataFrame(rows, "col_a string, col_b string, r double")


def moment_matrices(df: DataFrame, cols: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, mean vector and centred cross-product matrix, from one aggregation."""
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    k = len(cols)
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.covar_pop(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(f"c{i}_{j}"))
    r = df.agg(*aggs).collect()[0]
    n = int(r["n"])
    mean = np.array([r[f"m{i}"] or 0.0 for i in range(k)])
    s = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            s[i, j] = s[j, i] = (r[f"c{i}_{j}"] or 0.0) * n
    return n, mean, s


def orient(vec: np.ndarray) -> np.ndarray:
    """Sign convention: the entry of largest magnitude is positive."""
    i = int(np.argmax(np.abs(vec)))
    return vec if vec[i] >= 0 else -vec


def principal_components(df: DataFrame, cols: list[str], k: int = 2, standardize: bool = True) -> DataFrame:
    """First k principal components with explained-variance ratios and unit loadings."""
    spark = df.sparkSession
    n, _, s = moment_matrices(df, cols)
    cov = s / max(n - 1, 1)
    if standardize:
        d = np.sqrt(np.diag(cov))
        d[d == 0] = 1.0
        cov = cov / np.outer(d, d)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    total = float(vals.sum())
    rows = []
    for rank, idx in enumerate(order[:k], start=1):
        rows.append((rank, float(vals[idx] / total) if total else None, [float(x) for x in orient(vecs[:, idx])]))
    return spark.createDataFrame(rows, "component int, explained_variance_ratio double, loadings array<double>")


def discriminant_directions(df: DataFrame, cols: list[str], cls: str, k: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Fisher discriminant directions from class and overall moments (one grouped aggregation).

    Returns the overall mean and a ``d x k`` matrix of directions scaled so
    that ``w' Sw w / (n - g) = 1``, largest-magnitude entry positive.
    """
    d = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.covar_pop(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(f"c{i}_{j}"))
    groups = df.groupBy(cls).agg(*aggs).collect()
    n = sum(g["n"] for g in groups)
    means = {g[cls]: np.array([g[f"m{i}"] for i in range(d)]) for g in groups}
    overall = sum(g["n"] * means[g[cls]] for g in groups) / n
    sw = np.zeros((d, d))
    sb = np.zeros((d, d))
    for g in groups:
        cg = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                cg[i, j] = cg[j, i] = g[f"c{i}_{j}"] * g["n"]
        sw += cg
        diff = (means[g[cls]] - overall).reshape(-1, 1)
        sb += g["n"] * diff @ diff.T
    # Solve Sb w = lambda Sw w through the symmetric form L^-1 Sb L^-T.
    chol = np.linalg.cholesky(sw)
    inv = np.linalg.inv(chol)
    vals, vecs = np.linalg.eigh(inv @ sb @ inv.T)
    order = np.argsort(vals)[::-1][:k]
    dirs = []
    scale_df = n - len(groups)
    for idx in order:
        w = inv.T @ vecs[:, idx]
        w = w / math.sqrt(float(w @ sw @ w) / scale_df)
        dirs.append(orient(w))
    return overall, np.column_stack(dirs)
