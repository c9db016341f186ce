"""Bank campaign calls: who subscribes?  Profiles, tests and classifiers.

Rows equal in ``contact_id`` are copies of one call, so de-duplication is
by that key.  The label is 1 when the client subscribed (``y = 'yes'``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import all_valid, split_label
from tessera.operators import evaluation as ev
from tessera.operators import profile, stats
from tessera.operators.features import FeatureSpec, formula_frame, infer_spec, training_levels
from tessera.operators.models import fit_classification, importances, prepare_rows, probability_of_one, score_classes
from tessera.operators.scoring import spec_from_pipeline
from tessera.session import run_folder
from tessera.sources.io import load_model, read_table, save_model, write_artifact

CALL_PREDICTORS = ["age", "job", "marital", "education", "balance", "housing", "loan", "contact", "month",
                   "duration", "campaign", "poutcome"]
CALL_CATEGORICALS = ["job", "marital", "education", "credit_default", "housing", "loan", "contact", "month", "poutcome"]
CALL_NUMERICS = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]


def distinct_calls(spark: SparkSession, root: str, cols: list[str] | None = None,
                   where: F.Column | None = None) -> DataFrame:
    """One row per call; the row filter runs before the de-duplication (copies are equal rows)."""
    df = read_table(spark, root, "bank_calls")
    if cols is not None:
        df = df.select("contact_id", *[c for c in cols if c != "contact_id"])
    if where is not None:
        df = df.where(where)
    return df.dropDuplicates(["contact_id"])


def labelled_calls(spark: SparkSession, root: str, cols: list[str] | None = None,
                   where: F.Column | None = None) -> DataFrame:
    cond = F.col("y").isNotNull() if where is None else F.col("y").isNotNull() & where
    return distinct_calls(spark, root, None if cols is None else cols + ["y"], cond)


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, minimum, quartiles and maximum of the numeric call columns."""
    return profile.describe(distinct_calls(spark, root, CALL_NUMERICS), CALL_NUMERICS)


DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
        min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
        quantile_cont({c}, 0.75) AS q75, max({c})::DOUBLE AS max FROM (SELECT DISTINCT * FROM bank_calls)"""
    for c in CALL_NUMERICS
)


def chi_square_tests(spark: SparkSession, root: str) -> DataFrame:
    """Pearson chi-square test of every categorical client attribute against subscription."""
    df = labelled_calls(spark, root, CALL_CATEGORICALS)
    return stats.chi_square(df, "y", CALL_CATEGORICALS).select("feature", "chi_square", "dof", "p_value")


def chi_square_top_features(spark: SparkSession, root: str, k: int | None = None) -> DataFrame:
    """Categorical client attributes ranked by chi-square p-value; the k best (all by default)."""
    df = labelled_calls(spark, root, CALL_CATEGORICALS)
    tests = stats.chi_square(df, "y", CALL_CATEGORICALS)
    return stats.chi_square_select(tests, k or len(CALL_CATEGORICALS))


def two_way_chi_square(spark: SparkSession, root: str) -> DataFrame:
    """Housing loan against subscription: 2x2 table, expected counts, Yates-corrected test."""
    df = labelled_calls(spark, root, ["housing"])
    return stats.contingency_test(df, "housing", "y", yates=True)


def formula_design(spark: SparkSession, root: str) -> DataFrame:
    """Label and feature vector of calls from the formula ``y ~ age + job + duration``."""
    df = labelled_calls(spark, root, ["age", "job", "duration"],
                        F.col("age").isNotNull() & F.col("job").isNotNull() & F.col("duration").isNotNull())
    return formula_frame(df, "y ~ age + job + duration", "contact_id")


def subscription_rows(spark: SparkSession, root: str) -> tuple[DataFrame, FeatureSpec]:
    """Valid classification rows with a 0/1 label and the keyed 80/20 split."""
    df = labelled_calls(spark, root, CALL_PREDICTORS, all_valid(CALL_PREDICTORS))
    df = df.withColumn("label", (F.col("y") == "yes").cast("double"))
    df = df.withColumn("split", split_label("contact_id", 40, 0.8))
    spec = infer_spec(df, "label", CALL_PREDICTORS, key="contact_id")
    return df, spec


def _classification_job(spark: SparkSession, root: str, kind: str, **params):
    df, spec = subscription_rows(spark, root)
    prepared = prepare_rows(df, spec)
    if kind == "forest":
        max_levels = max(len(v) for v in training_levels(prepared.encoders, spec).values())
        params.setdefault("maxBins", max(32, max_levels))
    fit = fit_classification(prepared, kind, **params)
    scored = fit.score().withColumn("p1", probability_of_one())
    return prepared, fit, scored


def logistic_subscription_report(spark: SparkSession, root: str) -> DataFrame:
    """L1-penalised logistic model of subscription: AUC and accuracy by split.

    Accuracy uses the model's own threshold of 0.3 on the probability of a
    subscription; the saved model carries that threshold.
    """
    _, fit, scored = _classification_job(spark, root, "logistic", iters=5, reg=0.1, l1=1.0, threshold=0.3)
    threshold = fit.model.getThreshold()
    scored = scored.withColumn("predicted", (F.col("p1") >= threshold).cast("double"))
    folder = run_folder(spark, "logistic_subscription")
    save_model(fit.pipeline, os.path.join(folder, "model"))
    write_artifact(ev.logistic_terms(fit), folder, "logistic", "_terms")
    return ev.binary_summary(scored, "label", "p1", "predicted")


def subscription_call_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Every bank call classified at the threshold that gives the logistic model its best F1 on training calls.

    The threshold is set on the fitted model and saved with it.  Calls without an answer are scored too; one
    with a missing or unseen client attribute has no probability.  Confusion counts of the test calls are
    written to the run folder.
    """
    _, fit, scored = _classification_job(spark, root, "logistic", iters=5, reg=0.1, l1=1.0)
    threshold = ev.apply_best_threshold(fit.model, scored.where("split = 'train'"), "p1")
    folder = run_folder(spark, "subscription_scoring")
    model = load_model(save_model(fit.pipeline, os.path.join(folder, "model")))
    calls = distinct_calls(spark, root, ["y", *CALL_PREDICTORS])
    label = F.when(F.col("y").isNotNull(), (F.col("y") == "yes").cast("double"))
    every = score_classes(calls, model, spec_from_pipeline(model)).select(
        "contact_id", split_label("contact_id", 40, 0.8).alias("split"), label.alias("label"), "probability",
        F.lit(threshold).alias("threshold"), "prediction")
    test = every.where("split = 'test' and label is not null and prediction is not null")
    write_artifact(ev.confusion_counts(test), folder, "logistic", "_test_confusion")
    return every


def forest_subscription(spark: SparkSession, root: str) -> DataFrame:
    """10-tree random forest classifier of subscription: AUC and accuracy by split."""
    _, fit, scored = _classification_job(spark, root, "forest", trees=10)
    folder = run_folder(spark, "forest_subscription")
    save_model(fit.pipeline, os.path.join(folder, "model"))
    write_artifact(ev.importance_table(fit), folder, "forest", "_importances")
    return ev.binary_summary(scored, "label", "p1", "prediction")


def boosted_subscription(spark: SparkSession, root: str) -> DataFrame:
    """Binary gradient-boosted trees (10 rounds, step 0.1): AUC and accuracy by split."""
    _, fit, scored = _classification_job(spark, root, "boosted", iters=10, step=0.1)
    folder = run_folder(spark, "boosted_subscription")
    write_artifact(ev.ensemble_summary(fit), folder, "boosted", "_trees")
    write_artifact(ev.importance_table(fit), folder, "boosted", "_importances")
    return ev.binary_summary(scored, "label", "p1", "prediction")


def call_feature_screening(spark: SparkSession, root: str) -> DataFrame:
    """Screen client attributes: chi-square per categorical and forest importance, one report."""
    df, spec = subscription_rows(spark, root)
    df = df.persist()
    folder = run_folder(spark, "call_screening")
    write_artifact(df.select("label", *spec.numeric), folder, "calls", "_label_numerics")
    tests = {r["feature"]: r for r in stats.chi_square(df, "y", spec.categorical).collect()}
    prepared = prepare_rows(df, spec)
    max_levels = max(len(v) for v in training_levels(prepared.encoders, spec).values())
    fit = fit_classification(prepared, "forest", trees=10, maxBins=max(32, max_levels))
    imp = {}
    for (slot, _, source), (_, v) in zip(prepared.names, importances(fit)):
        imp[source] = imp.get(source, 0.0) + v
    rows = []
    for c in CALL_PREDICTORS:
        if c in spec.categorical:
            t = tests[c]
            rows.append((c, "categorical", int(t["n_levels"]), float(t["chi_square"]), int(t["dof"]),
                         t["p_value"], imp.get(c, 0.0)))
        else:
            rows.append((c, "numeric", None, None, None, None, imp.get(c, 0.0)))
    df.unpersist()
    return spark.createDataFrame(rows, "feature string, kind string, n_levels long, chi_square double, dof int, "
                                       "p_value double, importance double")
