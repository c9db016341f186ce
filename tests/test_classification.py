"""Classification metrics against MLlib's evaluators and the laws of the curves."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from tessera.operators import evaluation as ev
from tessera.plans import calls


@pytest.fixture(scope="module")
def scored(spark, sf001):
    df = spark.read.parquet(f"{sf001}/bank_calls.parquet").dropDuplicates(["contact_id"]).where("y IS NOT NULL")
    score = F.least("duration", F.lit(1000)).cast("double") / 1000.0
    return df.select(F.when(F.col("y") == "yes", 1.0).otherwise(0.0).alias("label"), score.alias("score"),
                     F.when(score >= 0.3, 1.0).otherwise(0.0).alias("prediction")).persist()


def test_auc_matches_mllib(scored):
    mine = ev.roc_auc(scored).first()["auc"]
    theirs = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(scored)
    assert mine == pytest.approx(theirs, abs=1e-9)


def test_weighted_metrics_match_mllib(scored):
    mine = ev.weighted_metrics(scored).first()
    for metric, col in [("accuracy", "accuracy"), ("weightedPrecision", "weighted_precision"),
                        ("weightedRecall", "weighted_recall"), ("weightedFMeasure", "weighted_f1"),
                        ("weightedFalsePositiveRate", "weighted_fpr")]:
        theirs = MulticlassClassificationEvaluator(metricName=metric).evaluate(scored)
        assert mine[col] == pytest.approx(theirs, abs=1e-9)
    assert mine["weighted_recall"] == pytest.approx(mine["accuracy"])


def test_curves_are_monotone(scored):
    roc = ev.roc_points(scored).orderBy("point").collect()
    assert (roc[0]["fpr"], roc[0]["tpr"]) == (0.0, 0.0) and (roc[-1]["fpr"], roc[-1]["tpr"]) == (1.0, 1.0)
    assert all(a["fpr"] <= b["fpr"] and a["tpr"] <= b["tpr"] for a, b in zip(roc, roc[1:]))
    pr = ev.pr_points(scored).orderBy("point").collect()
    assert all(a["recall"] <= b["recall"] for a, b in zip(pr, pr[1:]))


def test_best_threshold_has_top_f1(scored):
    best = ev.best_threshold(scored).first()
    top = ev.threshold_metrics(scored).agg(F.max("f1")).first()[0]
    assert best["f1"] == pytest.approx(top)


def test_subscription_models_discriminate(spark, sf001):
    for job, floor in [(calls.logistic_subscription_report, 0.65), (calls.forest_subscription, 0.7),
                       (calls.boosted_subscription, 0.7)]:
        rows = {r["split"]: r for r in job(spark, sf001).collect()}
        assert rows["test"]["auc"] > floor
        for r in rows.values():
            assert 0 <= r["accuracy"] <= 1


def test_call_screening_laws(spark, sf001):
    rows = {r["feature"]: r for r in calls.call_feature_screening(spark, sf001).collect()}
    assert sum(r["importance"] for r in rows.values()) == pytest.approx(1.0)
    top2 = sorted(rows.values(), key=lambda r: -r["importance"])[:2]
    assert "duration" in {r["feature"] for r in top2}


def test_threshold_of_best_training_f1_is_on_the_saved_model(spark, sf0001):
    rows = calls.subscription_call_scoring(spark, sf0001).toPandas()
    assert len(rows) == rows["contact_id"].nunique() == calls.distinct_calls(spark, sf0001).count()
    known = rows[(rows["split"] == "train") & rows["label"].notna() & rows["probability"].notna()]
    best = max(((2 * (at & (known["label"] == 1)).sum() / (at.sum() + known["label"].sum()), t)
                for t in known["probability"].unique() for at in [known["probability"] >= t]))
    assert set(rows["threshold"]) == {best[1]}
    scored = rows[rows["probability"].notna()]
    assert ((scored["probability"] >= best[1]) == (scored["prediction"] == 1)).all()
    assert rows.loc[rows["probability"].isna(), "prediction"].isna().all()
