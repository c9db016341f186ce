"""Model evaluation and diagnostics as DataFrames.

Regression: coefficient tables with inference, accuracy by split,
predicted-vs-actual, residual, scale-location and normal Q-Q tables.
Classification: confusion counts, per-class and weighted metrics, and the
ROC / precision-recall curves at every distinct score, computed with
distributed running sums rather than a single-task window.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import normal_quantile, safe_ratio, significance_code
from tessera.operators.gram import moments_by_group
from tessera.operators.models import ModelFit
from tessera.operators.ranking import rank_within, running_sums

# --- regression ------------------------------------------------------------------


def coefficient_table(fit: ModelFit, inference: bool = True) -> DataFrame:
    """Rows ``(feature, coefficient[, std_error, t_value, p_value, signif])``.

    The intercept row is named ``intercept`` and comes last.  Standard errors
    come from the normal-equation solver's training summary; a penalised L1
    fit has none, so ``inference=False`` returns coefficients only.
    """
    spark = fit.prepared.vectors.sparkSession
    model = fit.model
    names = fit.names
    coefs = [float(c) for c in model.coefficients.toArray()]
    has_intercept = model.getFitIntercept()
    features = names + (["intercept"] if has_intercept else [])
    values = coefs + ([float(model.intercept)] if has_intercept else [])
    if not inference:
        return spark.createDataFrame(list(zip(features, values)), "feature string, coefficient double")
    summary = model.summary
    se = list(summary.coefficientStandardErrors)
    tv = list(summary.tValues)
    pv = list(summary.pValues)
    rows = [(f, v, float(s), float(t), float(p)) for f, v, s, t, p in zip(features, values, se, tv, pv)]
    df = spark.createDataFrame(rows, "feature string, coefficient double, std_error double, t_value double, p_value double")
    return df.withColumn("signif", significance_code("p_value"))


def model_equation(coefficients: DataFrame, label: str) -> str:
    """``label = b0 + b1 * x1 + ...`` with four decimals (model-sized, built on the driver)."""
    rows = coefficients.select("feature", "coefficient").collect()
    inter = [r["coefficient"] for r in rows if r["feature"] == "intercept"]
    terms = [f"{inter[0]:.4f}"] if inter else []
    terms += [f"{r['coefficient']:.4f} * {r['feature']}" for r in rows if r["feature"] != "intercept"]
    return f"{label} = " + " + ".join(terms)


def regression_metrics(scored: DataFrame, label: str, prediction: str = "prediction",
                       by: list[str] | tuple = ("split",)) -> DataFrame:
    """Per group: n_rows, r2, rmse, mse, mae, with ``e = label - prediction``.

    One aggregation; R² is taken about each group's own mean.
    """
    e = F.col(label) - F.col(prediction)
    rows = scored.where(F.col(prediction).isNotNull())
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(e * e).alias("_sse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop(F.col(label)).alias("_vy"),
    )
    mse = F.col("_sse") / F.col("n_rows")
    r2 = F.lit(1.0) - safe_ratio(F.col("_sse"), F.col("_vy") * F.col("n_rows"), zero=None)
    return agg.select(*by, F.col("n_rows").cast("long"), r2.alias("r2"), F.sqrt(mse).alias("rmse"),
                      mse.alias("mse"), "mae")


def residuals(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    return scored.withColumn("residual", F.col(label) - F.col(prediction))


def predicted_vs_actual(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    return scored.select(F.col(label).alias("actual"), F.col(prediction).alias("predicted"))


def residuals_vs_fitted(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    return scored.select(F.col(prediction).alias("fitted"), (F.col(label) - F.col(prediction)).alias("residual"))


def scale_location(scored: DataFrame, label: str, key: str, prediction: str = "prediction",
                   keep: list[str] | tuple = ()) -> DataFrame:
    """Rows ``(key, prediction, root_std_residual, label_scaled)``, and the columns to ``keep``.

    ``root_std_residual = sqrt(|e / sd(e)|)`` (sample deviation); the
    label-scaled mode is ``e / sqrt(|label|)``, null where the label is 0.
    The one-number deviation is computed first and inlined as a literal.
    """
    e = F.col(label) - F.col(prediction)
    sd = scored.agg(F.stddev_samp(e)).collect()[0][0]
    root = F.sqrt(F.abs(e / F.lit(sd))) if sd else F.lit(None).cast("double")
    scaled = F.when(F.col(label) != 0, e / F.sqrt(F.abs(F.col(label))))
    return scored.select(key, F.col(prediction).alias("prediction"), root.alias("root_std_residual"),
                         scaled.alias("label_scaled"), *keep)


def residual_scalings(scored: DataFrame, label: str, key: str, prediction: str = "prediction") -> DataFrame:
    """The scale-location chart in all its scalings of the residual ``e``, null where one is undefined.

    Rows ``(key, prediction, by_label, root_by_label, root_std_residual, root_residual)``: ``e / sqrt(|label|)``,
    the root of its absolute value, ``sqrt(|e / sd(e)|)`` and ``sqrt(|e|)``.
    """
    e = F.col(label) - F.col(prediction)
    scaled = scale_location(scored.withColumn("root_residual", F.sqrt(F.abs(e))), label, key, prediction, ["root_residual"])
    return scaled.select(key, "prediction", F.col("label_scaled").alias("by_label"),
                         F.sqrt(F.abs("label_scaled")).alias("root_by_label"), "root_std_residual", "root_residual")


def leverage_points(fit: ModelFit) -> DataFrame:
    """Rows ``(key, leverage, std_residual, cooks_distance)`` of a least-squares fit's training rows.

    Leverages come from the centred cross-products of the features, gathered in one pass.  A row that its
    coefficients always fit exactly has leverage 1 and no standardised residual.
    """
    label, key = fit.spec.label, fit.spec.key
    scored = fit.score(fit.prepared.training)
    moments = moments_by_group(fit.prepared.training, label, ["split"]).get(("train",))
    if moments is None:
        return scored.select(key, *[F.lit(None).cast("double").alias(c) for c in ("leverage", "std_residual", "cooks_distance")])
    values, vectors = np.linalg.eigh(moments.sxx / np.outer(s := np.sqrt(np.maximum(np.diag(moments.sxx), 1e-300)), s))
    live = values > 1e-10
    root = (vectors[:, live] / np.sqrt(values[live])) / s[:, None]
    n, k, mean = moments.n, 1 + int(live.sum()), moments.mx

    @F.pandas_udf("double")
    def leverage(x: pd.Series) -> pd.Series:
        return pd.Series(1 / n + (((np.stack(x) - mean) @ root) ** 2).sum(axis=1)) if len(x) else pd.Series([], dtype=float)

    e = F.col(label) - F.col("prediction")
    s2 = (scored.agg(F.sum(e * e)).first()[0] or 0.0) / (n - k) if n > k else None
    rows = scored.select(key, e.alias("_e"), leverage(vector_to_array("features")).alias("leverage"))
    free = F.when(F.abs(1 - F.col("leverage")) > 1e-9, 1 - F.col("leverage"))
    std = F.try_divide(F.col("_e"), F.sqrt(F.lit(s2).cast("double") * free))
    return rows.select(key, "leverage", std.alias("std_residual"), (std * std * F.col("leverage") / (k * free)).alias("cooks_distance"))


def normal_qq(scored: DataFrame, label: str, prediction: str = "prediction", key: str | None = None) -> DataFrame:
    """Rows ``(i, theory_q, practical_q)``: sorted standardised residuals against normal quantiles.

    Ranks come from a distributed range-partitioned numbering; the normal
    quantile is a built-in expression.  Nothing is collected.
    """
    e = (F.col(label) - F.col(prediction)).alias("_e")
    res = scored.select(e, *( [F.col(key)] if key else []))
    stats = res.agg(F.count(F.lit(1)).alias("n"), F.avg("_e").alias("m"), F.stddev_samp("_e").alias("sd")).collect()[0]
    n, m, sd = stats["n"], stats["m"], stats["sd"]
    spark = scored.sparkSession
    if not n or not sd:
        return spark.createDataFrame([], "i long, theory_q double, practical_q double")
    order = ["_e"] + ([key] if key else [])
    ranked = rank_within(res, order, [], "i")
    return ranked.select(
        F.col("i"),
        normal_quantile((F.col("i") - 0.5) / F.lit(float(n))).alias("theory_q"),
        ((F.col("_e") - F.lit(m)) / F.lit(sd)).alias("practical_q"),
    )


def quantile_pairs(scored: DataFrame, label: str, prediction: str = "prediction",
                   probs: list[float] | None = None, rel_error: float = 0.01) -> DataFrame:
    """Rows ``(p, label_q, prediction_q)`` from mergeable quantile sketches."""
    probs = probs or [round(k / 100, 2) for k in range(10, 100)]
    accuracy = max(100, int(10 / rel_error))
    grid = [float(p) for p in probs]
    wide = scored.agg(
        F.percentile_approx(F.col(label).cast("double"), grid, accuracy).alias("lq"),
        F.percentile_approx(F.col(prediction).cast("double"), grid, accuracy).alias("pq"),
    )
    z = F.arrays_zip(F.array(*[F.lit(p) for p in grid]).alias("p"), F.col("lq").alias("label_q"),
                     F.col("pq").alias("prediction_q"))
    return wide.select(F.inline(z)).select(F.col("p").cast("double"), F.col("label_q").cast("double"),
                                           F.col("prediction_q").cast("double"))


def mape(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row ``(n_rows, n_zero, mape, accuracy)``; rows with a zero label are left out."""
    y, p = F.col(label), F.col(prediction)
    rows = scored.where(p.isNotNull())
    out = rows.agg(
        F.count_if(y != 0).alias("n_rows"),
        F.count_if(y == 0).alias("n_zero"),
        F.avg(F.when(y != 0, 100.0 * F.abs(y - p) / F.abs(y))).alias("mape"),
    )
    return out.select(F.col("n_rows").cast("long"), F.col("n_zero").cast("long"), "mape",
                      (F.lit(100.0) - F.col("mape")).alias("accuracy"))


def ensemble_trees(fit: ModelFit) -> list[dict]:
    """Per tree: index, weight, node count, depth and rule text (model-sized)."""
    m = fit.model
    weights = list(m.treeWeights)
    out = []
    for i, tree in enumerate(m.trees):
        out.append(dict(tree=i, weight=float(weights[i]), n_nodes=int(tree.numNodes), depth=int(tree.depth),
                        rules=tree.toDebugString))
    return out


def ensemble_summary(fit: ModelFit) -> DataFrame:
    spark = fit.prepared.vectors.sparkSession
    trees = ensemble_trees(fit)
    total = sum(t["n_nodes"] for t in trees)
    rows = [(t["tree"], t["weight"], t["n_nodes"], t["depth"], total) for t in trees]
    return spark.createDataFrame(rows, "tree int, weight double, n_nodes int, depth int, total_nodes long")


def training_trace(fit: ModelFit) -> DataFrame:
    """Rows ``(iteration, objective, total_iterations, residual_min, residual_max)``."""
    spark = fit.prepared.vectors.sparkSession
    s = fit.model.summary
    hist = list(s.objectiveHistory)
    res = s.residuals.agg(F.min("residuals"), F.max("residuals")).collect()[0]
    rows = [(i, float(v), int(s.totalIterations), float(res[0]), float(res[1])) for i, v in enumerate(hist)]
    return spark.createDataFrame(
        rows, "iteration int, objective double, total_iterations int, residual_min double, residual_max double")


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                     classes: list[float] = (0.0, 1.0)) -> DataFrame:
    """Rows ``(label, prediction, n, predicted_total)`` for every class pair, zero cells included."""
    spark = scored.sparkSession
    counts = scored.groupBy(F.col(label).cast("double").alias("label"),
                            F.col(prediction).cast("double").alias("prediction")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(float(a), float(b)) for a in classes for b in classes], "label double, prediction double")
    out = grid.join(counts, ["label", "prediction"], "left").fillna(0, ["n"])
    out = out.withColumn("predicted_total", F.sum("n").over(Window.partitionBy("prediction")))
    return out.select("label", "prediction", F.col("n").cast("long"), F.col("predicted_total").cast("long"))


def per_class_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                      classes: list[float] = (0.0, 1.0)) -> DataFrame:
    """Per class (as positive): support, tpr, fpr, precision, recall, f1; 0.0 on a zero denominator."""
    cells = confusion_counts(scored, label, prediction, classes)
    out = None
    for c in classes:
        is_l = F.col("label") == float(c)
        is_p = F.col("prediction") == float(c)
        agg = cells.agg(
            F.sum(F.when(is_l & is_p, F.col("n"))).alias("tp"),
            F.sum(F.when(~is_l & is_p, F.col("n"))).alias("fp"),
            F.sum(F.when(is_l & ~is_p, F.col("n"))).alias("fn"),
            F.sum(F.when(~is_l & ~is_p, F.col("n"))).alias("tn"),
        ).select(F.lit(float(c)).alias("class_label"), *[F.coalesce(F.col(k), F.lit(0)).alias(k)
                                                          for k in ["tp", "fp", "fn", "tn"]])
        out = agg if out is None else out.unionByName(agg)
    tpr = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    fpr = safe_ratio(F.col("fp"), F.col("fp") + F.col("tn"))
    prec = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    out = out.select("class_label", (F.col("tp") + F.col("fn")).cast("long").alias("support"),
                     tpr.alias("tpr"), fpr.alias("fpr"), prec.alias("precision"), tpr.alias("recall"))
    f1 = safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1)


def weighted_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                     classes: list[float] = (0.0, 1.0)) -> DataFrame:
    """One row: n, accuracy, and support-weighted precision, recall, F1 and FPR."""
    pcm = per_class_metrics(scored, label, prediction, classes)
    acc = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col(label).cast("double") == F.col(prediction).cast("double")).alias("hits"))
    w = pcm.agg(
        F.sum("support").alias("_s"),
        F.sum(F.col("support") * F.col("precision")).alias("_p"),
        F.sum(F.col("support") * F.col("recall")).alias("_r"),
        F.sum(F.col("support") * F.col("f1")).alias("_f"),
        F.sum(F.col("support") * F.col("fpr")).alias("_x"),
    )
    out = acc.withColumn("_k", F.lit(1)).join(w.withColumn("_k", F.lit(1)), "_k")
    n = F.col("n")
    return out.select(
        n.cast("long").alias("n"),
        safe_ratio(F.col("hits"), n).alias("accuracy"),
        safe_ratio(F.col("_p"), n).alias("weighted_precision"),
        safe_ratio(F.col("_r"), n).alias("weighted_recall"),
        safe_ratio(F.col("_f"), n).alias("weighted_f1"),
        safe_ratio(F.col("_x"), n).alias("weighted_fpr"),
    )


def threshold_counts(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Rows per distinct score, descending: tp and fp of predicting 1 when score >= it.

    Counts per score are aggregated first (map-side), then turned into
    running totals over range partitions of the distinct scores.
    """
    per = scored.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    cum = running_sums(per, "threshold", ["pos", "neg"], descending=True)
    return cum.select("threshold", "pos", "neg", F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"))


def class_totals(scored: DataFrame, label: str = "label") -> tuple[int, int]:
    row = scored.agg(F.count_if(F.col(label) == 1), F.count_if(F.col(label) != 1)).collect()[0]
    return int(row[0]), int(row[1])


def roc_points(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Rows ``(point, threshold, fpr, tpr)`` from (0, 0) through every distinct score to (1, 1)."""
    spark = scored.sparkSession
    p, n = class_totals(scored, label)
    counts = threshold_counts(scored, score, label)
    ranked = rank_within(counts, [F.col("threshold").desc()], [], "point")
    mid = ranked.select(
        F.col("point").cast("int"), "threshold",
        (F.col("fp") / F.lit(n) if n else F.lit(0.0)).alias("fpr"),
        (F.col("tp") / F.lit(p) if p else F.lit(0.0)).alias("tpr"),
    )
    k = counts.count()
    ends = spark.createDataFrame([(0, None, 0.0, 0.0), (k + 1, None, 1.0, 1.0)],
                                 "point int, threshold double, fpr double, tpr double")
    return ends.unionByName(mid)


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row ``(n_pos, n_neg, auc)``: trapezoid area, ties counting half.

    Equals the rank statistic sum over scores of ``pos(s) * (neg below s +
    neg(s) / 2) / (P * N)``, computed from the running sums.
    """
    spark = scored.sparkSession
    p, n = class_totals(scored, label)
    if p == 0 or n == 0:
        return spark.createDataFrame([(p, n, None)], "n_pos long, n_neg long, auc double")
    counts = threshold_counts(scored, score, label)
    # fp counts negatives with score >= t; negatives strictly below t are n - fp.
    area = counts.agg(F.sum(F.col("pos") * ((F.lit(n) - F.col("fp")) + F.col("neg") / 2.0)).alias("a"))
    return area.select(F.lit(p).cast("long").alias("n_pos"), F.lit(n).cast("long").alias("n_neg"),
                       (F.col("a") / F.lit(float(p) * float(n))).alias("auc"))


def pr_points(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Rows ``(point, threshold, recall, precision)``; point 0 repeats the first precision at recall 0."""
    p, _ = class_totals(scored, label)
    counts = threshold_counts(scored, score, label)
    ranked = rank_within(counts, [F.col("threshold").desc()], [], "point")
    mid = ranked.select(
        F.col("point").cast("int"), "threshold",
        (F.col("tp") / F.lit(p) if p else F.lit(0.0)).alias("recall"),
        safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
    )
    first = mid.where(F.col("point") == 1).select(F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                                                  F.lit(0.0).alias("recall"), "precision")
    return first.unionByName(mid)


def threshold_metrics(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Rows ``(threshold, precision, recall, f1)`` at every distinct score."""
    p, _ = class_totals(scored, label)
    counts = threshold_counts(scored, score, label)
    prec = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = F.col("tp") / F.lit(p) if p else F.lit(0.0)
    out = counts.select("threshold", prec.alias("precision"), rec.alias("recall"))
    f1 = safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1)


def best_threshold(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row: the threshold with the highest F1 (ties to the larger threshold)."""
    tm = threshold_metrics(scored, score, label)
    best = tm.agg(F.max_by(F.struct("threshold", "precision", "recall", "f1"),
                           F.struct("f1", "threshold")).alias("b"))
    return best.select("b.threshold", "b.f1", "b.precision", "b.recall")


def binary_summary(scored: DataFrame, label: str, prob: str, predicted: str, by: str = "split") -> DataFrame:
    """Per split: n_rows, n_positive, exact AUC (ties half) and accuracy of ``predicted``."""
    parts = []
    for split in [r[0] for r in scored.select(by).distinct().collect()]:
        rows = scored.where(F.col(by) == split)
        auc = roc_auc(rows, prob, label).select("auc")
        acc = rows.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(label) == 1).alias("n_positive"),
                       F.avg((F.col(label).cast("double") == F.col(predicted).cast("double")).cast("double"))
                       .alias("accuracy"))
        parts.append(acc.withColumn("_k", F.lit(1)).join(auc.withColumn("_k", F.lit(1)), "_k")
                     .select(F.lit(split).alias("split"), F.col("n_rows").cast("long"),
                             F.col("n_positive").cast("long"), "auc", "accuracy"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_summary(fit: ModelFit) -> DataFrame:
    """One row describing a least-squares fit on its training rows.

    ``n_train``, ``n_features``, ``residual_dof`` (n - p - 1 with an
    intercept), ``intercept``, ``r2``, ``adj_r2``, ``rmse``, ``mse``, ``mae``
    and ``explained_variance`` (the regression sum of squares over n, as
    MLlib reports it).  The numbers come from the training summary, which
    MLlib computes in one pass over the training predictions.
    """
    spark = fit.prepared.vectors.sparkSession
    s = fit.model.summary
    n = int(s.numInstances)
    p = len(fit.names)
    dof = int(s.degreesOfFreedom)
    row = (n, p, dof, float(fit.model.intercept), float(s.r2), float(s.r2adj), float(s.rootMeanSquaredError),
           float(s.meanSquaredError), float(s.meanAbsoluteError), float(s.explainedVariance))
    return spark.createDataFrame([row], "n_train long, n_features int, residual_dof long, intercept double, r2 double, "
                                        "adj_r2 double, rmse double, mse double, mae double, "
                                        "explained_variance double")


def equation_text(coefficients: DataFrame, label: str, by: list[str] | tuple = ()) -> DataFrame:
    """``label = b0 + b1 * x1 + ...`` with four decimals, per group of ``by``.

    ``coefficients`` holds ``feature``, ``coefficient`` and ``position``
    (slot order, the intercept being the constant term).  The terms are
    formatted and joined in slot order by one grouped aggregation.
    """
    is_const = F.col("feature") == "intercept"
    term = F.when(is_const, F.format_string("%.4f", F.col("coefficient"))).otherwise(
        F.format_string("%.4f * %s", F.col("coefficient"), F.col("feature")))
    order = F.when(is_const, F.lit(-1)).otherwise(F.col("position"))
    grouped = coefficients.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct(order.alias("o"), term.alias("t"))))
                                            .alias("_terms"))
    text = F.concat(F.lit(f"{label} = "), F.array_join(F.transform("_terms", lambda x: x["t"]), " + "))
    return grouped.select(*by, text.alias("equation"))


# --- fitted-model reports -------------------------------------------------------------------


def importance_table(fit: ModelFit) -> DataFrame:
    """Rows ``(slot, feature, source_column, importance)`` of a tree ensemble, paired by slot."""
    spark = fit.prepared.vectors.sparkSession
    vals = fit.model.featureImportances.toArray()
    rows = [(slot, name, source, float(vals[slot])) for slot, name, source in fit.prepared.names]
    return spark.createDataFrame(rows, "slot int, feature string, source_column string, importance double")


def rule_table(fit: ModelFit) -> DataFrame:
    """Rows ``(tree, rules)``: the split rules of every tree of an ensemble as text."""
    spark = fit.prepared.vectors.sparkSession
    return spark.createDataFrame([(t["tree"], t["rules"]) for t in ensemble_trees(fit)], "tree int, rules string")


def logistic_terms(fit: ModelFit) -> DataFrame:
    """Rows ``(term, value)``: each named coefficient, the intercept and the threshold the model applies."""
    spark = fit.prepared.vectors.sparkSession
    m = fit.model
    rows = [(name, float(c)) for name, c in zip(fit.names, m.coefficients.toArray())]
    rows += [("intercept", float(m.intercept)), ("threshold", float(m.getThreshold()))]
    return spark.createDataFrame(rows, "term string, value double")


def apply_best_threshold(model, scored: DataFrame, score: str = "score", label: str = "label") -> float:
    """Set the F1-best threshold of ``scored`` on a fitted binary model (not on its estimator)."""
    t = best_threshold(scored, score, label).first()["threshold"]
    model.setThreshold(float(t))
    return float(t)
