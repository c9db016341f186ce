"""Model reports and tests against numbers worked out separately in NumPy and pandas."""

import math

import numpy as np
import pandas as pd
import pytest

from tessera.operators import series as ts
from tessera.plans import calls, profit_models


@pytest.fixture(scope="module")
def profit(spark, sf0001):
    """Profit rows with the prediction of a least-squares fit made in NumPy on the training ones."""
    rows = profit_models.profit_rows(spark, sf0001).toPandas()
    train = rows["split"] == "train"
    levels = {c: sorted(rows.loc[train, c].unique()) for c in ("territory", "ship_method", "category")}
    rows = rows[np.logical_and.reduce([rows[c].isin(own) for c, own in levels.items()])]
    train = rows["split"] == "train"
    x = np.column_stack([np.ones(len(rows)), *[(rows[c] == v).astype(float) for c, own in levels.items() for v in own[1:]],
                         *[rows[c].astype(float) for c in ("quantity", "unit_price", "freight", "sales")]])
    rows["prediction"] = x @ np.linalg.lstsq(x[train], rows.loc[train, "profit"], rcond=None)[0]
    return rows


def test_scale_location_points(spark, sf0001, profit):
    train = profit[profit["split"] == "train"].set_index("order_id")
    e = train["profit"] - train["prediction"]
    want = np.sqrt((e / e.std()).abs())
    got = profit_models.scale_location_points(spark, sf0001).toPandas().set_index("order_id")
    assert len(got) == len(want)
    np.testing.assert_allclose(got["root_std_residual"].sort_index(), want.sort_index(), atol=1e-4)


def test_percentage_error(spark, sf0001, profit):
    test = profit[profit["split"] == "test"]
    live = test[test["profit"] != 0]
    r = profit_models.percentage_error(spark, sf0001).first()
    want = 100 * ((live["profit"] - live["prediction"]).abs() / live["profit"].abs()).mean()
    assert (r["n_rows"], r["n_zero"]) == (len(live), len(test) - len(live))
    assert r["mape"] == pytest.approx(want, rel=1e-6) and r["accuracy"] == pytest.approx(100 - want, rel=1e-6)


def test_quantile_pairs(spark, sf0001, profit):
    train = profit[profit["split"] == "train"]
    n = len(train)
    for r in profit_models.quantile_pairs(spark, sf0001).collect():
        for column, value in (("profit", r["label_q"]), ("prediction", r["prediction_q"])):
            assert abs((train[column] <= value + 1e-6).sum() - r["p"] * n) <= 0.01 * n + 1


def test_training_trace_falls(spark, sf0001):
    rows = profit_models.training_trace(spark, sf0001).orderBy("iteration").collect()
    objective = [r["objective"] for r in rows]
    assert [r["iteration"] for r in rows] == list(range(len(rows))) and rows[0]["total_iterations"] == len(rows) - 1
    assert objective[-1] < objective[0] and rows[0]["residual_min"] < 0 < rows[0]["residual_max"]


def test_cross_validated_penalty_by_hand(spark, sf0001, profit):
    """One ridge penalty again: ten fits in NumPy, each scored on its held-out fold."""
    from tessera.functions.columns import split_hash

    got = profit_models.cross_validated_penalty(spark, sf0001).toPandas()
    assert list(got.groupby("kind")["chosen"].sum()) == [1, 1]
    for _, own in got.groupby("kind"):
        assert own.loc[own["chosen"], "mean_r2"].item() == own["mean_r2"].max()
    hashes = {r[0]: r[1] for r in spark.createDataFrame([(int(i),) for i in profit["order_id"]], "i long").select("i", split_hash("i", 40)).collect()}
    train = profit[profit["split"] == "train"].copy()
    train["fold"] = [int(hashes[i] * 10 // (0.8 * 2**32)) for i in train["order_id"]]
    columns = pd.get_dummies(train[["territory", "ship_method", "category"]]).columns
    scores = []
    for fold in range(10):
        fitting, held = train[train["fold"] != fold], train[train["fold"] == fold]
        levels = {c: fitting[c].value_counts().rename_axis("level").reset_index().sort_values(["count", "level"], ascending=[False, True])["level"].tolist()
                  for c in ("territory", "ship_method", "category")}
        held = held[np.logical_and.reduce([held[c].isin(own) for c, own in levels.items()])]
        order = train[["territory", "ship_method", "category"]]

        def design(df):
            cols = []
            for c in order:
                counts = order[c].value_counts().rename_axis("level").reset_index().sort_values(["count", "level"], ascending=[False, True])["level"]
                cols += [(df[c] == v).astype(float) for v in list(counts)[:-1]]
            return np.column_stack(cols + [df[c].astype(float) for c in ("quantity", "unit_price", "freight", "sales")])

        x, y = design(fitting), fitting["profit"].to_numpy()
        centred, sd, sy = x - x.mean(axis=0), x.std(axis=0), y.std()
        w = np.linalg.lstsq(centred.T @ centred / len(x) + 0.05 / sy * np.diag(sd**2), centred.T @ (y - y.mean()) / len(x), rcond=None)[0]
        fitted = y.mean() + (design(held) - x.mean(axis=0)) @ w
        scores.append(1 - ((held["profit"] - fitted) ** 2).sum() / ((held["profit"] - held["profit"].mean()) ** 2).sum())
    mine = got[(got["kind"] == "ridge") & (got["penalty"] == 0.05)]["mean_r2"].item()
    assert len(columns) and mine == pytest.approx(np.mean(scores), abs=1e-6)


def _chi_square(table: pd.DataFrame) -> float:
    expected = np.outer(table.sum(axis=1), table.sum(axis=0)) / table.to_numpy().sum()
    return float(((table - expected) ** 2 / expected).to_numpy().sum())


def test_chi_square_of_every_client_attribute(spark, sf0001):
    rows = calls.labelled_calls(spark, sf0001, calls.CALL_CATEGORICALS).toPandas()
    got = {r["feature"]: r for r in calls.chi_square_tests(spark, sf0001).collect()}
    assert set(got) == set(calls.CALL_CATEGORICALS)
    for c, r in got.items():
        own = rows[rows[c].notna()]
        want = _chi_square(pd.crosstab(own[c], own["y"]))
        assert r["chi_square"] == pytest.approx(want) and r["dof"] == own[c].nunique() - 1
        if r["dof"] in (1, 2):
            tail = math.erfc(math.sqrt(want / 2)) if r["dof"] == 1 else math.exp(-want / 2)
            assert r["p_value"] == pytest.approx(tail)
    ranked = [r["feature"] for r in calls.chi_square_top_features(spark, sf0001, k=3).collect()]
    assert {got[f]["p_value"] for f in ranked} == set(sorted(r["p_value"] for r in got.values())[:3])


def test_two_way_chi_square_with_yates(spark, sf0001):
    rows = calls.labelled_calls(spark, sf0001, ["housing"]).toPandas()
    table = pd.crosstab(rows["housing"], rows["y"])
    expected = np.outer(table.sum(axis=1), table.sum(axis=0)) / len(rows)
    want = float(((np.abs(table - expected) - 0.5) ** 2 / expected).to_numpy().sum())
    got = calls.two_way_chi_square(spark, sf0001).toPandas()
    assert got["chi_square"].iloc[0] == pytest.approx(want)
    assert got["p_value"].iloc[0] == pytest.approx(math.erfc(math.sqrt(want / 2)))


def test_constant_series_has_no_autocorrelation(spark):
    """Thirty made-up months of 0.1, whose mean is not exactly 0.1."""
    s = spark.createDataFrame([("b", i, 0.1) for i in range(30)], "branch string, month int, amount double")
    assert {(r["acf"], r["significant"]) for r in ts.acf(s, ["branch"], "amount").collect()} == {(None, None)}
