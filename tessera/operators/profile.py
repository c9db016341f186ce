"""Aggregations and profiling: level counts, cardinality, moments, quantiles, tables.

Each profile is a single aggregation over the input (map-side partial
aggregation included), followed by a reshaping of its one wide result row
into one row per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.ranking import exact_quantiles, join_null_safe, value_ranks
from tessera.session import collect_if_small

# Levels a two-way table may have on its second side; a larger set is refused rather than collected.
MAX_LEVELS = 10_000


def _is_floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def valid_value(df: DataFrame, c: str) -> Column:
    """The column as double, null where it is null or NaN."""
    x = F.col(c)
    if _is_floating(df, c):
        return F.when(~F.isnan(x), x.cast("double"))
    return x.cast("double")


def _rows_from_structs(structs: list[Column]) -> Column:
    return F.inline(F.array(*structs))


def long_levels(df: DataFrame, cols: list[str]) -> DataFrame:
    """Unpivot ``cols`` into ``(column_name, level)`` with levels as text."""
    exprs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in cols]
    return df.select(_rows_from_structs(exprs))


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows ``(column_name, level, n)``: frequency of every level, null as its own level."""
    return long_levels(df, cols).groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))


def cardinality(df: DataFrame, cols: list[str], empty_default: int = 5) -> DataFrame:
    """Rows ``(column_name, n_levels, max_levels)``: distinct non-null levels per column.

    ``max_levels`` is the largest count, or ``empty_default`` when every column
    is entirely null; it bounds category indexing.
    """
    spark = df.sparkSession
    counts = (
        long_levels(df, cols)
        .where(F.col("level").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("n_levels"))
    )
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    out = names.join(counts, "column_name", "left").select(
        "column_name", "_pos", F.coalesce("n_levels", F.lit(0)).cast("long").alias("n_levels")
    )
    # One row per column, so a window over all of them is tiny.
    top = F.max("n_levels").over(Window.partitionBy(F.lit(0)))
    out = out.withColumn("max_levels", F.when(top > 0, top).otherwise(F.lit(empty_default)).cast("long"))
    return out.orderBy("_pos").drop("_pos")


def numeric_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows ``(column_name, n, mean, min, max, stddev, variance, skewness, kurtosis)``.

    One scan; null and NaN values are left out.  Standard deviation and
    variance are sample statistics; skewness and excess kurtosis use
    population central moments, null when the variance is 0.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = valid_value(df, c)
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.var_samp(x).alias(f"var{i}"),
            F.var_pop(x).alias(f"m2{i}"),
            F.skewness(x).alias(f"sk{i}"),
            F.kurtosis(x).alias(f"ku{i}"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        flat = F.col(f"m2{i}") > 0
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("n"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
                F.col(f"sd{i}").alias("stddev"),
                F.col(f"var{i}").alias("variance"),
                F.when(flat, F.col(f"sk{i}")).alias("skewness"),
                F.when(flat, F.col(f"ku{i}")).alias("kurtosis"),
            )
        )
    return wide.select(_rows_from_structs(rows))


def long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Unpivot numeric ``cols`` into ``(column_name, value)``, null and NaN removed."""
    exprs = [F.struct(F.lit(c).alias("column_name"), valid_value(df, c).alias("value")) for c in cols]
    return df.select(_rows_from_structs(exprs)).where(F.col("value").isNotNull())


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows ``(column_name, count, mean, std, min, q25, q50, q75, max)``, typed as numbers.

    Quartiles interpolate linearly between order statistics; they come from a
    distributed ranking, not from collecting the column.
    """
    spark = df.sparkSession
    vals = long_values(df, cols)
    stats = vals.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(vals, "value", [0.25, 0.5, 0.75], ["column_name"])
    q = q.groupBy("column_name").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("value"))
    q = q.toDF("column_name", "q25", "q50", "q75")
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    out = names.join(stats, "column_name", "left").join(q, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        "mean", "std", "min", "q25", "q50", "q75", "max", "_pos",
    ).orderBy("_pos").drop("_pos")


def null_counts(df: DataFrame) -> DataFrame:
    """Rows ``(column_name, position, n_null, n_nan, n_rows)`` for every column, one scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null{i}"))
        if _is_floating(df, c):
            aggs.append(F.count_if(F.isnan(F.col(c))).alias(f"nan{i}"))
    wide = df.agg(*aggs)
    rows = []
    for i, c in enumerate(df.columns):
        nan = F.col(f"nan{i}") if _is_floating(df, c) else F.lit(0).cast("long")
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.col(f"null{i}").cast("long").alias("n_null"),
                nan.cast("long").alias("n_nan"),
                F.col("_rows").cast("long").alias("n_rows"),
            )
        )
    return wide.select(_rows_from_structs(rows))


def approx_quantiles(df: DataFrame, cols: list[str], probs: list[float], rel_error: float = 0.01) -> DataFrame:
    """Rows ``(column_name, p, value)`` from a mergeable quantile sketch.

    ``percentile_approx`` returns an element of the data whose rank is within
    ``rel_error * n`` of the requested one; the sketch accuracy is set ten
    times finer than asked.
    """
    accuracy = max(100, int(10 / rel_error))
    aggs = [
        F.percentile_approx(valid_value(df, c), [float(p) for p in probs], accuracy).alias(f"q{i}")
        for i, c in enumerate(cols)
    ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"q{i}").alias("values"))
        for i, c in enumerate(cols)
    ]
    grid = F.array(*[F.lit(float(p)) for p in probs])
    out = wide.select(_rows_from_structs(rows))
    out = out.select("column_name", F.arrays_zip(grid.alias("p"), F.col("values").alias("value")).alias("z"))
    out = out.select("column_name", F.inline("z"))
    return out.select("column_name", F.col("p").cast("double"), F.col("value").cast("double"))


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Per group: n, quartiles, IQR, 1.5-IQR whiskers and the outlier count.

    Null group keys form their own group.  The quartiles are exact; the
    whiskers are a second aggregation against the per-group fences.
    """
    vals = df.select(F.col(by), valid_value(df, value).alias("_v")).where(F.col("_v").isNotNull())
    q = exact_quantiles(vals, "_v", [0.25, 0.5, 0.75], [by])
    q = q.groupBy(by).pivot("p", [0.25, 0.5, 0.75]).agg(F.first("value")).toDF(by, "q1", "median", "q3")
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    q = q.withColumn("_lof", F.col("q1") - 1.5 * F.col("iqr")).withColumn("_hif", F.col("q3") + 1.5 * F.col("iqr"))
    joined = join_null_safe(vals, q, [by])
    inside = (F.col("_v") >= F.col("_lof")) & (F.col("_v") <= F.col("_hif"))
    whiskers = joined.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("_v") >= F.col("_lof"), F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= F.col("_hif"), F.col("_v"))).alias("upper_whisker"),
        F.count_if(~inside).alias("n_outliers"),
    )
    out = join_null_safe(q, whiskers, [by])
    return out.select(
        by, F.col("n").cast("long"), "q1", "median", "q3", "iqr",
        "lower_whisker", "upper_whisker", F.col("n_outliers").cast("long"),
    )


def crosstab(df: DataFrame, a: str, b: str) -> DataFrame:
    """Long contingency table ``(a, b, n)`` with zero cells, rows with a null key left out.

    Pairs are counted first; the list of levels of ``b`` then completes every level of ``a``.  Levels stay
    values throughout, so any text may be one, also such that differ only in case.
    """
    rows = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    counts = rows.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))
    levels = [r[0] for r in collect_if_small(rows.select(b).distinct(), MAX_LEVELS, f"the levels of {b}")]
    if not levels:
        return counts
    every = rows.select(a).distinct().select(a, F.explode(F.array(*map(F.lit, levels))).alias(b))
    return every.join(counts, [a, b], "left").select(a, b, F.coalesce("n", F.lit(0)).alias("n"))


def histogram(df: DataFrame, cols: list[str], bins: int = 20) -> DataFrame:
    """Rows ``(column_name, bin, lower, upper, n)`` of equal-width bins, empty bins included.

    The minimum and maximum (two numbers per column) come from one
    aggregation; the maximum falls in the last bin.
    """
    spark = df.sparkSession
    bounds = df.agg(*[
        F.struct(F.min(valid_value(df, c)).alias("lo"), F.max(valid_value(df, c)).alias("hi")).alias(c)
        for c in cols
    ]).collect()[0]
    frames = []
    for c in cols:
        lo, hi = bounds[c]["lo"], bounds[c]["hi"]
        grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
        if lo is None:
            grid = grid.select(F.lit(c).alias("column_name"), "bin", F.lit(None).cast("double").alias("lower"),
                               F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("n"))
            frames.append(grid)
            continue
        width = (hi - lo) / bins
        x = valid_value(df, c)
        if width > 0:
            b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))
        else:
            b = F.lit(0)
        counts = df.where(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
        lower = F.lit(lo) + F.col("bin") * F.lit(width)
        upper = F.lit(lo) + (F.col("bin") + 1) * F.lit(width)
        out = grid.join(counts, "bin", "left").select(
            F.lit(c).alias("column_name"), "bin", lower.alias("lower"), upper.alias("upper"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        )
        frames.append(out)
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def pairwise_covariance(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows ``(col_a, col_b, n, covariance)`` for each unordered pair and each column with itself.

    Each pair uses the rows where both values are valid; one scan for all pairs.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        both = valid_value(df, a).isNotNull() & valid_value(df, b).isNotNull()
        xa = F.when(both, valid_value(df, a))
        xb = F.when(both, valid_value(df, b))
        aggs += [F.count_if(both).alias(f"n{k}"), F.covar_samp(xa, xb).alias(f"c{k}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"n{k}").cast("long").alias("n"),
                 F.when(F.col(f"n{k}") >= 2, F.col(f"c{k}")).alias("covariance"))
        for k, (a, b) in enumerate(pairs)
    ]
    return wide.select(_rows_from_structs(rows))


def vector_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per slot of the vector ``cols``: n, mean, sample variance, min, max, non-zero count."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.var_samp(x).alias(f"v{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"), F.count_if(x != 0).alias(f"nz{i}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(i).alias("slot"), F.lit(c).alias("column_name"), F.col(f"n{i}").cast("long").alias("n"),
                 F.col(f"m{i}").alias("mean"), F.col(f"v{i}").alias("variance"), F.col(f"lo{i}").alias("min"),
                 F.col(f"hi{i}").alias("max"), F.col(f"nz{i}").cast("long").alias("n_nonzero"))
        for i, c in enumerate(cols)
    ]
    return wide.select(_rows_from_structs(rows))


def standardize(df: DataFrame, cols: list[str], key: str, suffix: str = "_std", center: bool = False) -> DataFrame:
    """Divide each column by its sample standard deviation (0.0 where it is 0)."""
    sds = df.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in cols]).collect()[0]
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).collect()[0] if center else None
    out = []
    for c in cols:
        sd = sds[c]
        x = F.col(c).cast("double") - (F.lit(means[c]) if center else F.lit(0.0))
        out.append((x / F.lit(sd) if sd else F.lit(0.0)).alias(c + suffix))
    return df.select(key, *out)


def population_drift(before: DataFrame, after: DataFrame, categorical: list[str], numeric: list[str]) -> DataFrame:
    """How far each column's distribution has moved: ``(predictor, n_bins, psi, n_missing, n_unseen)``.

    The population stability index adds up ``(q - p) * ln(q / p)`` over bins, ``p`` and ``q`` being their
    shares before and after, with half a row added to each.  Bins are the levels of a text column and the
    tenths of a number's earlier values; nulls and NaN have a bin of their own.  ``n_missing`` and ``n_unseen``
    count later rows without a value and with a level that did not occur before.
    """
    ranks = value_ranks(long_values(before, numeric), "value", ["column_name"])
    tenths = [F.max(F.when((F.col("before") < F.ceil(F.col("total") * k / 10)) & (F.ceil(F.col("total") * k / 10) <= F.col("before") + F.col("n")),
                           F.col("value"))) for k in range(1, 10)]
    found = {r[0]: sorted(r[1]) for r in ranks.groupBy("column_name").agg(F.array_distinct(F.array(*tenths))).collect()}
    cuts = {c: found.get(c, []) for c in numeric}

    def binned(df: DataFrame, own: str, other: str) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("predictor"), F.col(c).cast("string").alias("bin")) for c in categorical]
        for c in numeric:
            value = valid_value(df, c)
            below = sum((F.when(value > cut, 1).otherwise(0) for cut in cuts[c]), F.lit(0))
            cells.append(F.struct(F.lit(c).alias("predictor"), F.when(value.isNotNull(), below).cast("string").alias("bin")))
        counts = df.select(_rows_from_structs(cells)).groupBy("predictor", "bin").agg(F.count(F.lit(1)).alias(own))
        return counts.withColumn(other, F.lit(0).cast("long"))

    every = [(c, None) for c in categorical + numeric] + [(c, str(i)) for c in numeric for i in range(len(cuts[c]) + 1)]
    every = before.sparkSession.createDataFrame(every, "predictor string, bin string").withColumns({"p": F.lit(0).cast("long"), "q": F.lit(0).cast("long")})
    bins = every.unionByName(binned(before, "p", "q")).unionByName(binned(after, "q", "p")).groupBy("predictor", "bin").agg(
        F.sum("p").alias("p"), F.sum("q").alias("q"))
    totals = bins.groupBy(F.col("predictor").alias("of")).agg(F.sum("p").alias("all_p"), F.sum("q").alias("all_q"), F.count(F.lit(1)).alias("n_bins"))
    joined = bins.join(totals, F.col("predictor") == F.col("of"))
    share = lambda n, rows: (F.col(n) + 0.5) / (F.col(rows) + 0.5 * F.col("n_bins"))
    p, q = share("p", "all_p"), share("q", "all_q")
    unseen = F.sum(F.when(F.col("bin").isNotNull() & (F.col("p") == 0), F.col("q")).otherwise(0))
    return joined.groupBy("predictor").agg(
        F.first("n_bins").alias("n_bins"), F.sum((q - p) * F.log(q / p)).alias("psi"),
        F.sum(F.when(F.col("bin").isNull(), F.col("q")).otherwise(0)).alias("n_missing"),
        F.when(F.col("predictor").isin(categorical), unseen).alias("n_unseen"))
