"""Modelling requests carried out, and transforms saved with a model, on small made-up tables."""

import json
import math
import os

import numpy as np
import pytest

from tessera.functions.columns import split_label
from tessera.operators import evaluation as ev
from tessera.operators.features import FeatureSpec
from tessera.operators.models import fit_regression, prepare_rows
from tessera.plans import profit_models
from tessera.sources.io import read_table, save_model

SPEC = FeatureSpec(label="y", categorical=["c"], numeric=["x", "z"], key="id")


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    """A model of made-up rows whose label is linear in log10(x) and the square of z, saved and loaded again."""
    rows = [(i, "ab"[i % 2], float(1 + i % 17), float(i % 5), 3 * math.log10(1 + i % 17) + 2 * (i % 5) ** 2 + (i % 2), "train") for i in range(60)]
    rows += [(100, "a", -1.0, 1.0, 5.0, "train"), (101, "b", 2.0, 1.0, None, "train")]
    df = spark.createDataFrame(rows, "id long, c string, x double, z double, y double, split string").where("y is not null")
    fit = fit_regression(prepare_rows(df, SPEC, transforms={"log_list": ["x"], "square_list": ["z"]}), "linear")
    path = save_model(fit.pipeline, str(tmp_path_factory.mktemp("model") / "pipeline"))
    return fit, path


def test_rows_undefined_after_a_transform_are_left_out_of_training(saved):
    fit, _ = saved
    assert fit.prepared.vectors.where("id = 100").isEmpty()


def test_residual_scalings_against_their_formulas(spark):
    rows = [(1, 4.0, 2.0), (2, 0.0, 1.0), (3, -9.0, -3.0), (4, 1.0, 1.0)]
    got = {r["id"]: r for r in ev.residual_scalings(spark.createDataFrame(rows, "id long, y double, prediction double"), "y", "id").collect()}
    e = {i: y - p for i, y, p in rows}
    sd = np.std(list(e.values()), ddof=1)
    for i, y, _ in rows:
        by_label = e[i] / math.sqrt(abs(y)) if y else None
        assert got[i]["by_label"] == (pytest.approx(by_label) if y else None)
        assert got[i]["root_by_label"] == (pytest.approx(math.sqrt(abs(by_label))) if y else None)
        assert got[i]["root_std_residual"] == pytest.approx(math.sqrt(abs(e[i] / sd)))
        assert got[i]["root_residual"] == pytest.approx(math.sqrt(abs(e[i])))


def test_nonlinear_scoring_against_least_squares_in_numpy(spark, sf0001):
    """The whole job again with NumPy: same rows, indicators and transforms, then one prediction per pending order."""
    got = {r["order_id"]: r["prediction"] for r in profit_models.nonlinear_order_scoring(spark, sf0001).collect()}
    rows = profit_models.profit_rows(spark, sf0001).where("sales > 0 and freight >= 0 and split = 'train'").toPandas()
    pending = read_table(spark, sf0001, "pending_orders").toPandas()
    levels = {c: sorted(rows[c].unique()) for c in ("territory", "ship_method", "category")}

    def design(df):
        cols = [(df[c] == level).astype(float) for c, own in levels.items() for level in own[1:]]
        numbers = [df["quantity"].astype(float) ** 2, df["unit_price"], np.sqrt(df["freight"]), np.log10(df["sales"])]
        return np.column_stack([np.ones(len(df)), *cols, *numbers])

    w = np.linalg.lstsq(design(rows), rows["profit"].to_numpy(), rcond=None)[0]
    known = np.logical_and.reduce([pending[c].isin(own) for c, own in levels.items()])
    with np.errstate(all="ignore"):
        expected = dict(zip(pending["order_id"], np.where(known, design(pending) @ w, np.nan)))
    assert len(got) == len(pending)
    for key, value in expected.items():
        assert (got[key] is None) == (not np.isfinite(value))
        assert got[key] is None or got[key] == pytest.approx(value, abs=1e-4)


def _request(i, uuid, **changes):
    payload = {"fileLocation": "/data/order_sales.parquet", "predictor": ["sales"], "target": ["profit"], "algorithmName": "linear_reg",
               "trainDataPercentage": 0.7, "modelUUID": uuid, "relationship": "linear"} | changes
    return i, f"2024-01-01 00:00:{i:02d}", json.dumps(payload)
