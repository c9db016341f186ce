"""Order profit models: fit, report, diagnose and save.

All jobs share one definition of the modelling rows: distinct orders whose
profit and predictors are present (no null, no NaN), split 80/20 by a hash
of the order key with seed 40, so every job sees the same training rows
whatever the partitioning.  Categorical levels are indexed on training rows
only; test rows with an unseen level have no prediction and are left out of
test metrics.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import all_valid, split_label
from tessera.operators import evaluation as ev
from tessera.operators.features import FeatureSpec, level_index, transform_columns
from tessera.operators.models import (
    ModelFit,
    PreparedRows,
    fit_regression,
    importances,
    prediction_effects,
    prepare_rows,
)
from tessera.operators.profile import population_drift
from tessera.plans.order_profiles import distinct_orders
from tessera.session import run_folder
from tessera.sources.io import load_model, read_table, save_model, write_artifact

PROFIT_SPEC = FeatureSpec(
    label="profit",
    categorical=["territory", "ship_method", "category"],
    numeric=["quantity", "unit_price", "freight", "sales"],
    key="order_id",
)
SPLIT_SEED = 40
TRAIN_SHARE = 0.8
PENALTY_GRID = [0.0, 0.005, 0.01, 0.05, 0.1, 0.3, 0.5, 0.8, 1.0]
CV_PENALTIES = [0.05, 0.1, 0.5, 1.0]


def profit_rows(spark: SparkSession, root: str, spec: FeatureSpec = PROFIT_SPEC) -> DataFrame:
    """Valid modelling rows of distinct orders, with their ``split``."""
    numeric = set(spec.numeric) | {spec.label}
    df = distinct_orders(spark, root, spec.columns(), all_valid([spec.label] + spec.predictors, numeric))
    return df.withColumn("split", split_label(spec.key, SPLIT_SEED, TRAIN_SHARE))


def prepared_profit_rows(spark: SparkSession, root: str) -> PreparedRows:
    return prepare_rows(profit_rows(spark, root), PROFIT_SPEC)


@dataclass
class ProfitReport:
    """Everything one profit-model run produces."""

    fit: ModelFit
    coefficients: DataFrame | None
    metrics: DataFrame
    artifacts: dict[str, str] = field(default_factory=dict)
    model_path: str | None = None
    equation: str | None = None
    extras: dict = field(default_factory=dict)


def _write_diagnostics(fit: ModelFit, scored: DataFrame, folder: str, run_id: str,
                       coefficients: DataFrame | None, linear: bool) -> dict[str, str]:
    label = fit.spec.label
    out = {}
    if coefficients is not None:
        out["coefficients"] = write_artifact(coefficients, folder, run_id, "_coefficients")[0]
    train = scored.where(F.col("split") == "train")
    test = scored.where(F.col("split") == "test")
    out["train_pred_actual"] = write_artifact(ev.predicted_vs_actual(train, label), folder, run_id, "_train_pred_actual")[0]
    out["test_pred_actual"] = write_artifact(ev.predicted_vs_actual(test, label), folder, run_id, "_test_pred_actual")[0]
    both = scored.select("split", F.col(label).alias("actual"), F.col("prediction").alias("predicted"))
    out["pred_actual"] = write_artifact(both, folder, run_id, "_pred_actual")[0]
    out["residuals"] = write_artifact(ev.residuals_vs_fitted(train, label), folder, run_id, "_residuals")[0]
    if linear:
        out["scale_location"] = write_artifact(ev.residual_scalings(train, label, fit.spec.key), folder, run_id,
                                               "_scale_location")[0]
        out["qq"] = write_artifact(ev.normal_qq(train, label, key=fit.spec.key), folder, run_id, "_qq")[0]
    return out


def profit_report(spark: SparkSession, root: str, kind: str, write: bool = True,
                  transforms: dict[str, list[str]] | None = None, **params) -> ProfitReport:
    """Fit one profit model, report it, write its chart tables and save it.

    Chart tables are named ``UPPER(model id + table name).parquet`` in a new
    run folder under the shared checkpoint folder; the saved model is a
    single pipeline holding the transforms, if any, the encoders and the
    estimator.
    """
    prepared = prepare_rows(profit_rows(spark, root), PROFIT_SPEC, transforms=transforms)
    fit = fit_regression(prepared, kind, **params)
    scored = fit.score()
    metrics = ev.regression_metrics(scored, PROFIT_SPEC.label)
    coefficients = None
    equation = None
    if kind == "linear":
        coefficients = ev.coefficient_table(fit, inference=True)
    elif kind in ("ridge", "lasso"):
        coefficients = ev.coefficient_table(fit, inference=False)
    if coefficients is not None:
        equation = ev.model_equation(coefficients, PROFIT_SPEC.label)
    report = ProfitReport(fit=fit, coefficients=coefficients, metrics=metrics, equation=equation)
    if kind in ("forest", "boosted"):
        report.extras["trees"] = ev.ensemble_trees(fit)
        report.extras["importances"] = importances(fit)
    if write:
        folder = run_folder(spark, f"{kind}_profit")
        run_id = f"{kind}_{os.path.basename(folder)}"
        report.artifacts = _write_diagnostics(fit, scored, folder, run_id, coefficients,
                                              linear=kind in ("linear", "ridge", "lasso"))
        if kind in ("forest", "boosted"):
            report.artifacts["trees"] = write_artifact(ev.ensemble_summary(fit), folder, run_id, "_trees")[0]
            report.artifacts["rules"] = write_artifact(ev.rule_table(fit), folder, run_id, "_rules")[0]
            report.artifacts["importances"] = write_artifact(ev.importance_table(fit), folder, run_id,
                                                             "_importances")[0]
        if equation is not None:
            report.artifacts["metrics"] = write_artifact(
                metrics.withColumn("equation", F.lit(equation)), folder, run_id, "_metrics")[0]
        report.model_path = save_model(fit.pipeline, os.path.join(folder, "model"))
    return report


def linear_profit_report(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares profit model: coefficient table with standard errors, t, p and stars."""
    return profit_report(spark, root, "linear").coefficients


def ridge_profit_report(spark: SparkSession, root: str) -> DataFrame:
    """L2-penalised profit model at penalty 0.05: its coefficients."""
    return profit_report(spark, root, "ridge", reg=0.05).coefficients


def lasso_profit_report(spark: SparkSession, root: str) -> DataFrame:
    """L1-penalised profit model at penalty 0.05: its coefficients (some exactly 0)."""
    return profit_report(spark, root, "lasso", reg=0.05).coefficients


def forest_profit_report(spark: SparkSession, root: str) -> DataFrame:
    """10-tree random forest of profit: training and test accuracy."""
    return profit_report(spark, root, "forest", trees=10, maxDepth=5).metrics


def boosted_profit_report(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted trees of profit (20 rounds, step 0.1): training and test accuracy."""
    return profit_report(spark, root, "boosted", iters=20, step=0.1, maxDepth=5).metrics


def ensemble_summary(spark: SparkSession, root: str) -> DataFrame:
    """Weight, node count and depth of each tree of the 10-tree profit forest.

    The rule text of every tree and the named importances are written beside
    it as chart tables.
    """
    prepared = prepared_profit_rows(spark, root)
    fit = fit_regression(prepared, "forest", trees=10, maxDepth=5)
    folder = run_folder(spark, "forest_trees")
    write_artifact(ev.rule_table(fit), folder, "forest", "_rules")
    write_artifact(ev.importance_table(fit), folder, "forest", "_importances")
    return ev.ensemble_summary(fit)


def training_trace(spark: SparkSession, root: str) -> DataFrame:
    """Iteration count, objective per iteration and residual range of the lasso fit.

    The iterative L-BFGS/OWL-QN solver is used here, because it records the
    objective at every iteration.
    """
    prepared = prepared_profit_rows(spark, root)
    fit = fit_regression(prepared, "lasso", reg=0.05, solver="l-bfgs", maxIter=100, tol=1e-6)
    return ev.training_trace(fit)


def feature_slot_names(spark: SparkSession, root: str) -> DataFrame:
    """Name of every slot of the profit models' feature vector."""
    prepared = prepare_rows(profit_rows(spark, root), PROFIT_SPEC, persist=False)
    return spark.createDataFrame(prepared.names, "slot int, name string, source_column string")


def train_test_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Training or test part of every order id, by the keyed 80/20 split."""
    ids = read_table(spark, root, "order_sales").select("order_id").distinct()
    return ids.select("order_id", split_label("order_id", SPLIT_SEED, TRAIN_SHARE).alias("split"))


TRAIN_TEST_ASSIGNMENT_SQL = """
SELECT DISTINCT order_id,
  CASE WHEN ('0x' || substr(md5('40:' || CAST(order_id AS VARCHAR)), 1, 8))::UBIGINT < 0.8 * 4294967296
       THEN 'train' ELSE 'test' END AS split
FROM order_sales
"""


def category_index(spark: SparkSession, root: str) -> DataFrame:
    """0-based index of each territory, ship method and category level by falling frequency."""
    cols = ["territory", "ship_method", "category"]
    return level_index(distinct_orders(spark, root, cols), cols)


CATEGORY_INDEX_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {c} AS level,
        (row_number() OVER (ORDER BY count(*) DESC, CAST({c} AS BLOB)) - 1)::INTEGER AS idx, count(*) AS n
        FROM (SELECT DISTINCT * FROM order_sales) WHERE {c} IS NOT NULL GROUP BY {c}"""
    for c in ["territory", "ship_method", "category"]
)


def nonlinear_transforms(spark: SparkSession, root: str) -> DataFrame:
    """Relationship transforms of order columns, null where a transform is undefined."""
    spec = {
        "log_list": ["freight"],
        "exponent_list": ["quantity"],
        "square_list": ["quantity"],
        "cubic_list": ["unit_price"],
        "quadritic_list": ["tax_amt"],
        "sqrt_list": ["sales"],
    }
    df = distinct_orders(spark, root, ["freight", "quantity", "unit_price", "tax_amt", "sales"])
    out = transform_columns(df, spec, in_place=False)
    return out.select("order_id", "freight_log10", "quantity_exp", "quantity_square", "unit_price_cube",
                      "tax_amt_quartic", "sales_sqrt")


def _nan_free(c: str) -> str:
    return f"CASE WHEN CAST({c} AS VARCHAR) = 'nan' THEN NULL ELSE CAST({c} AS DOUBLE) END"


NONLINEAR_TRANSFORMS_SQL = f"""
SELECT order_id,
  CASE WHEN {_nan_free('freight')} > 0 THEN log10({_nan_free('freight')}) END AS freight_log10,
  CASE WHEN quantity IS NOT NULL AND quantity <= 709 THEN exp(quantity) END AS quantity_exp,
  CAST(quantity AS DOUBLE) ^ 2 AS quantity_square,
  {_nan_free('unit_price')} ^ 3 AS unit_price_cube,
  {_nan_free('tax_amt')} ^ 4 AS tax_amt_quartic,
  CASE WHEN {_nan_free('sales')} >= 0 THEN sqrt({_nan_free('sales')}) END AS sales_sqrt
FROM (SELECT DISTINCT * FROM order_sales)
"""


def _linear_training_scored(spark: SparkSession, root: str) -> tuple[ModelFit, DataFrame]:
    prepared = prepared_profit_rows(spark, root)
    fit = fit_regression(prepared, "linear")
    return fit, fit.score(prepared.training)


def largest_residuals(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The k training orders the linear profit model fits worst, by absolute residual.

    A distributed top-k (take-ordered) over the scored rows; only k rows are
    ranked at the end.
    """
    _, scored = _linear_training_scored(spark, root)
    res = scored.select("order_id", "profit", "prediction", (F.col("profit") - F.col("prediction")).alias("residual"))
    top = res.orderBy(F.abs("residual").desc(), F.col("order_id").asc()).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.abs("residual").desc(), F.col("order_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "order_id", "profit", "prediction", "residual")


def residual_qq_points(spark: SparkSession, root: str) -> DataFrame:
    """Normal Q-Q points of the linear profit model's training residuals."""
    _, scored = _linear_training_scored(spark, root)
    return ev.normal_qq(scored, "profit", key="order_id")


def scale_location_points(spark: SparkSession, root: str) -> DataFrame:
    """Fitted value against root absolute standardised residual, per training order."""
    _, scored = _linear_training_scored(spark, root)
    return ev.scale_location(scored, "profit", "order_id")


def quantile_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles of actual and predicted training profit on the 0.10..0.99 grid."""
    _, scored = _linear_training_scored(spark, root)
    return ev.quantile_pairs(scored, "profit")


def percentage_error(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute percentage error and accuracy of the linear model on test orders."""
    prepared = prepared_profit_rows(spark, root)
    fit = fit_regression(prepared, "linear")
    return ev.mape(fit.score(prepared.test), "profit")


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Linear, ridge, lasso, forest and boosted profit models side by side, by split.

    The rows are encoded once.  The three linear kinds are solved from one
    pass of per-split sufficient statistics (their objectives fix them
    exactly); the two tree ensembles are fitted by MLlib on the persisted
    vectors and scored in one pass each.
    """
    from tessera.operators import gram

    prepared = prepared_profit_rows(spark, root)
    mom = gram.moments_by_group(prepared.vectors, PROFIT_SPEC.label, ["split"])
    train = mom[("train",)]
    rows = []
    for kind, solver, reg in [("linear", "ridge", 0.0), ("ridge", "ridge", 0.05), ("lasso", "lasso", 0.05)]:
        w, b = gram.solve(solver, train, reg)
        for (split,), m in sorted(mom.items()):
            r2 = m.r2(w, b)
            rmse = (m.sse(w, b) / m.n) ** 0.5 if m.n else None
            rows.append((kind, split, int(m.n), r2, rmse))
    linear = spark.createDataFrame(rows, "model string, split string, n_rows long, r2 double, rmse double")
    parts = [linear]
    for kind, params in [("forest", {"trees": 10, "maxDepth": 5}), ("boosted", {"iters": 20, "step": 0.1, "maxDepth": 5})]:
        fit = fit_regression(prepared, kind, **params)
        m = ev.regression_metrics(fit.score(), "profit")
        parts.append(m.select(F.lit(kind).alias("model"), "split", "n_rows", "r2", "rmse"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def penalty_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Ridge and lasso over the penalty grid: training and test R², best test R² chosen.

    All 18 fits come from one pass over the encoded rows: the pass gathers
    per-split sufficient statistics (``operators.gram``), and each fit and
    each R² is then computed from those feature-sized matrices.  The chosen
    penalty of each kind is refitted with MLlib and saved with its encoders.
    """
    from tessera.operators import gram

    prepared = prepared_profit_rows(spark, root)
    mom = gram.moments_by_group(prepared.vectors, PROFIT_SPEC.label, ["split"])
    d = len(prepared.names)
    train = mom.get(("train",), gram.Moments.zero(d))
    test = mom.get(("test",), gram.Moments.zero(d))
    out = []
    folder = run_folder(spark, "penalty_sweep")
    for kind in ("ridge", "lasso"):
        rows = []
        for reg in PENALTY_GRID:
            w, b = gram.solve(kind, train, reg)
            rows.append((kind, reg, train.r2(w, b), test.r2(w, b)))
        best = max(rows, key=lambda t: (t[3] if t[3] is not None else float("-inf"), -t[1]))[1]
        refit = fit_regression(prepared, kind, reg=best)
        save_model(refit.pipeline, os.path.join(folder, f"{kind}_model"))
        out += [(k, reg, r2_train, r2_test, reg == best) for k, reg, r2_train, r2_test in rows]
    prepared.release()
    return spark.createDataFrame(out, "kind string, penalty double, train_r2 double, test_r2 double, chosen boolean")


def cross_validated_penalty(spark: SparkSession, root: str) -> DataFrame:
    """k-fold choice of ridge (10 folds) and lasso (3 folds) penalties on training orders.

    Folds come from the same key hash as the split, so they are reproducible.
    A held-out row is scored only when each of its levels occurs in the
    fitting folds.  One pass gathers sufficient statistics per (fold,
    held-out-eligible) group for both fold counts at once; every fold's fit
    adds up the others, so the 52 fits need no further pass.
    The chosen penalty is refitted with MLlib on all training rows.
    """
    from tessera.functions.columns import split_hash
    from tessera.operators import gram

    prepared = prepared_profit_rows(spark, root)
    frame = prepared.frame.where(F.col("split") == "train")
    h = split_hash("order_id", SPLIT_SEED).cast("double")
    fold_counts = {"ridge": 10, "lasso": 3}
    for kind, folds in fold_counts.items():
        frame = frame.withColumn(f"fold_{kind}", F.floor(h * folds / F.lit(TRAIN_SHARE * 4294967296.0)).cast("int"))
    frame = frame.persist()
    # A level that occurs in one fold only: its rows cannot be scored when that fold is held out.
    staged = frame
    for kind in fold_counts:
        fold, ok = F.col(f"fold_{kind}"), F.lit(True)
        for c in PROFIT_SPEC.categorical:
            tally = frame.groupBy(F.col(c).alias("_level")).agg(F.count_distinct(fold).alias("_k"), F.min(fold).alias(f"_only_{c}"))
            lonely = tally.where("_k = 1").drop("_k")
            staged = staged.join(lonely, F.col(c) == F.col("_level"), "left").drop("_level")
            ok = ok & F.col(f"_only_{c}").isNull()
        staged = staged.withColumn(f"ok_{kind}", ok).drop(*[f"_only_{c}" for c in PROFIT_SPEC.categorical])
    groups = [f"fold_{k}" for k in fold_counts] + [f"ok_{k}" for k in fold_counts]
    vec = prepared.encoders.transform(staged).select(PROFIT_SPEC.label, *groups, "features")
    cells = gram.moments_by_group(vec, PROFIT_SPEC.label, groups)
    frame.unpersist()
    d = len(prepared.names)
    out = []
    for kind, folds in fold_counts.items():
        names = groups
        i_fold, i_ok = names.index(f"fold_{kind}"), names.index(f"ok_{kind}")
        by_fold = {f: gram.Moments.zero(d) for f in range(folds)}
        held = {f: gram.Moments.zero(d) for f in range(folds)}
        for key, m in cells.items():
            by_fold[key[i_fold]] = by_fold[key[i_fold]] + m
            if key[i_ok]:
                held[key[i_fold]] = held[key[i_fold]] + m
        fitting = {f: reduce(gram.Moments.__add__, (m for g, m in by_fold.items() if g != f)) for f in by_fold}
        means = {}
        for reg in CV_PENALTIES:
            scores = []
            for f in range(folds):
                w, b = gram.solve(kind, fitting[f], reg)
                r2 = held[f].r2(w, b)
                if r2 is not None:
                    scores.append(r2)
            means[reg] = sum(scores) / len(scores) if scores else None
        best = max(CV_PENALTIES, key=lambda r: (means[r] if means[r] is not None else float("-inf"), -r))
        fit_regression(prepared, kind, reg=best)
        out += [(kind, reg, folds, means[reg], reg == best) for reg in CV_PENALTIES]
    prepared.release()
    return spark.createDataFrame(out, "kind string, penalty double, folds int, mean_r2 double, chosen boolean")


# --- screening, selection and scoring -------------------------------------------------------------


def order_feature_screening(spark: SparkSession, root: str) -> DataFrame:
    """Per predictor of profit: level count or mean and deviation, correlation, forest importance.

    The summary statistics of all predictors come from one aggregation; the
    importances from one 10-tree forest fitted on the training rows, summed
    over each categorical's indicator slots.  The label-plus-numerics table
    behind the statistics chart is written to the run folder.
    """
    from tessera.operators.models import importances_by_source

    spec = PROFIT_SPEC
    rows = profit_rows(spark, root).persist()
    folder = run_folder(spark, "order_screening")
    write_artifact(rows.select(spec.label, *spec.numeric), folder, "orders", "_label_numerics")
    y = F.col(spec.label)
    aggs = [F.count_distinct(F.col(c)).alias(f"lv_{c}") for c in spec.categorical]
    for c in spec.numeric:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_samp(x).alias(f"s_{c}"),
                 F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias(f"r_{c}")]
    summary = rows.agg(*aggs).collect()[0]
    prepared = prepare_rows(rows, spec)
    fit = fit_regression(prepared, "forest", trees=10, maxDepth=5)
    imp = importances_by_source(fit)
    out = []
    for c in ["quantity", "unit_price", "freight", "sales", "territory", "ship_method", "category"]:
        if c in spec.categorical:
            out.append((c, "categorical", int(summary[f"lv_{c}"]), None, None, None, imp.get(c, 0.0)))
        else:
            out.append((c, "numeric", None, summary[f"m_{c}"], summary[f"s_{c}"], summary[f"r_{c}"], imp.get(c, 0.0)))
    prepared.release()
    rows.unpersist()
    return spark.createDataFrame(out, "feature string, kind string, n_levels long, mean double, stddev double, "
                                      "pearson_r double, importance double")


BORUTA_CATEGORICAL = ["territory", "ship_method", "category", "card_type", "currency_code", "online_order_flag"]
BORUTA_NUMERIC = ["quantity", "unit_price", "freight", "sales"]


def boruta_selection(spark: SparkSession, root: str) -> DataFrame:
    """Order attributes that keep beating shuffled copies of themselves in forest fits for profit."""
    from tessera.operators.selection import boruta

    cols = BORUTA_CATEGORICAL + BORUTA_NUMERIC
    df = distinct_orders(spark, root, ["profit"] + cols, all_valid(["profit"] + cols, set(BORUTA_NUMERIC) | {"profit"}))
    df = df.withColumn("online_order_flag", F.col("online_order_flag").cast("string"))
    rows = boruta(df, "profit", BORUTA_CATEGORICAL, BORUTA_NUMERIC, max_depth=4)
    return spark.createDataFrame([(r["feature"], r["decision"], r["rank"]) for r in rows],
                                 "feature string, decision string, rank int")


def fit_and_save(spark: SparkSession, root: str, kind: str = "linear", **params) -> tuple[ModelFit, str]:
    """Fit a profit model on the training rows and save it, encoders included, in a new run folder."""
    prepared = prepared_profit_rows(spark, root)
    fit = fit_regression(prepared, kind, **params)
    folder = run_folder(spark, f"{kind}_model")
    path = save_model(fit.pipeline, os.path.join(folder, "model"))
    return fit, path


def saved_model_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score pending orders with the saved linear profit model and rewrite the table in place.

    The source folder is read-only, so the table being rewritten is a working
    copy in the job's run folder.  Scoring loads the saved pipeline (encoders
    included) and refits nothing.
    """
    from tessera.operators.scoring import score_saved_dataset

    _, model_path = fit_and_save(spark, root, "linear")
    folder = run_folder(spark, "pending_scoring")
    dataset = os.path.join(folder, "pending_orders")
    read_table(spark, root, "pending_orders").write.mode("overwrite").parquet(dataset)
    scored = score_saved_dataset(spark, dataset, model_path, "sheet1", folder)
    return scored.select("order_id", "prediction_sheet1")


def nonlinear_order_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Profit of pending orders by a linear model on the logarithm of sales and other transformed columns.

    The transforms are saved with the model.  Pending orders are scored as
    they are stored, and the loaded model transforms them itself.
    """
    from tessera.operators.scoring import score_with_saved

    transforms = {"log_list": ["sales"], "sqrt_list": ["freight"], "square_list": ["quantity"]}
    report = profit_report(spark, root, "linear", transforms=transforms)
    pending = read_table(spark, root, "pending_orders").select("order_id", *PROFIT_SPEC.predictors)
    scored = score_with_saved(pending, report.model_path, "nonlinear")
    return scored.select("order_id", F.col("prediction_nonlinear").alias("prediction"))


def linear_fit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Training summary of the least-squares profit model: accuracy, adjusted R², degrees of freedom."""
    prepared = prepared_profit_rows(spark, root)
    return ev.fit_summary(fit_regression(prepared, "linear"))


def profit_model_equation(spark: SparkSession, root: str) -> DataFrame:
    """The fitted linear, ridge (0.05) and lasso (0.05) profit models, each as one equation text."""
    prepared = prepared_profit_rows(spark, root)
    parts = []
    for kind in ("linear", "ridge", "lasso"):
        params = {} if kind == "linear" else {"reg": 0.05}
        coef = ev.coefficient_table(fit_regression(prepared, kind, **params), inference=False)
        with_pos = coef.withColumn("position", F.monotonically_increasing_id())
        parts.append(with_pos.withColumn("kind", F.lit(kind)))
    coefs = parts[0]
    for p in parts[1:]:
        coefs = coefs.unionByName(p)
    return ev.equation_text(coefs, PROFIT_SPEC.label, ["kind"])


FEATURE_SLOT_NAMES_SQL = """
WITH d AS (SELECT * FROM (SELECT DISTINCT * FROM order_sales)
           WHERE profit IS NOT NULL AND CAST(profit AS VARCHAR) <> 'nan' AND quantity IS NOT NULL
             AND unit_price IS NOT NULL AND CAST(unit_price AS VARCHAR) <> 'nan'
             AND freight IS NOT NULL AND CAST(freight AS VARCHAR) <> 'nan'
             AND sales IS NOT NULL AND CAST(sales AS VARCHAR) <> 'nan'
             AND territory IS NOT NULL AND ship_method IS NOT NULL AND category IS NOT NULL
             AND ('0x' || substr(md5('40:' || CAST(order_id AS VARCHAR)), 1, 8))::UBIGINT < 0.8 * 4294967296),
l AS (SELECT 1 AS block, 'territory' AS col, territory AS level, count(*) AS n FROM d GROUP BY territory
      UNION ALL SELECT 2, 'ship_method', ship_method, count(*) FROM d GROUP BY ship_method
      UNION ALL SELECT 3, 'category', category, count(*) FROM d GROUP BY category),
r AS (SELECT *, row_number() OVER (PARTITION BY col ORDER BY n DESC, CAST(level AS BLOB)) AS idx,
             count(*) OVER (PARTITION BY col) AS k FROM l),
s AS (SELECT block, idx, col || '_' || level AS name, col AS source_column FROM r WHERE idx < k
      UNION ALL SELECT 4, 1, 'quantity', 'quantity' UNION ALL SELECT 4, 2, 'unit_price', 'unit_price'
      UNION ALL SELECT 4, 3, 'freight', 'freight' UNION ALL SELECT 4, 4, 'sales', 'sales')
SELECT (row_number() OVER (ORDER BY block, idx) - 1)::INTEGER AS slot, name, source_column FROM s
"""


def scoring_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Pending orders the saved linear profit model cannot score, with the reason for each.

    The companion of ``saved_model_scoring``: every order listed here gets a
    null prediction there, and every other order gets a number.
    """
    from tessera.operators.scoring import coverage
    from tessera.sources.io import load_model

    _, model_path = fit_and_save(spark, root, "linear")
    pending = read_table(spark, root, "pending_orders")
    return coverage(pending, load_model(model_path), "order_id")


def prediction_reasons(spark: SparkSession, root: str) -> DataFrame:
    """How much each predictor moves a pending order's predicted profit away from the average order's."""
    from pyspark.ml.stat import Summarizer

    fit, path = fit_and_save(spark, root, "linear")
    means = fit.prepared.training.select(Summarizer.mean(F.col("features"))).first()[0]
    pending = read_table(spark, root, "pending_orders")
    return prediction_effects(pending, load_model(path), PROFIT_SPEC, [float(m) for m in means])


def residual_leverage_points(spark: SparkSession, root: str) -> DataFrame:
    """Leverage, standardised residual and Cook's distance of the linear profit model's training orders.

    The table is also written beside the other chart tables of the model's report.
    """
    report = profit_report(spark, root, "linear")
    folder = os.path.dirname(report.model_path)
    path, _ = write_artifact(ev.leverage_points(report.fit), folder, f"linear_{os.path.basename(folder)}", "_leverage")
    return spark.read.parquet(path)


def pending_order_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far pending orders differ from training orders, per predictor of the profit models."""
    orders = distinct_orders(spark, root, PROFIT_SPEC.predictors).where(split_label("order_id", SPLIT_SEED, TRAIN_SHARE) == "train")
    return population_drift(orders, read_table(spark, root, "pending_orders"), PROFIT_SPEC.categorical, PROFIT_SPEC.numeric)
