"""Model jobs against closed forms, known answers and the laws their results must keep."""

import hashlib
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import evaluation as ev
from tessera.operators.features import FeatureSpec, level_index
from tessera.operators.models import fit_regression, prepare_rows
from tessera.operators.profile import numeric_profile
from tessera.plans import profit_models


def _small_fit(spark, kind, **params):
    rows = [(i, float(x), float(y), "train") for i, (x, y) in enumerate(zip(range(1, 7), [2, 4, 5, 4, 5, 9]))]
    df = spark.createDataFrame(rows, "id long, x double, y double, split string")
    spec = FeatureSpec(label="y", numeric=["x"], key="id")
    return fit_regression(prepare_rows(df, spec), kind, **params)


def test_least_squares_known_answer(spark):
    fit = _small_fit(spark, "linear")
    table = {r["feature"]: r for r in ev.coefficient_table(fit).collect()}
    assert table["x"]["coefficient"] == pytest.approx(1.0571, abs=1e-4)
    assert table["intercept"]["coefficient"] == pytest.approx(1.1333, abs=1e-4)
    assert table["x"]["std_error"] == pytest.approx(0.3224, abs=1e-4)
    assert table["intercept"]["std_error"] == pytest.approx(1.2556, abs=1e-4)
    assert table["x"]["p_value"] == pytest.approx(0.0305, abs=1e-4)
    assert table["intercept"]["p_value"] == pytest.approx(0.4178, abs=1e-4)
    assert table["x"]["signif"] == "*" and table["intercept"]["signif"] == "-"


def test_penalised_slopes_known_answer(spark):
    ridge = _small_fit(spark, "ridge", reg=0.5)
    lasso = _small_fit(spark, "lasso", reg=0.5)
    assert float(ridge.model.coefficients[0]) == pytest.approx(0.8550, abs=1e-4)
    assert float(lasso.model.coefficients[0]) == pytest.approx(0.7644, abs=1e-4)


def test_shape_statistics_known_answer(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 4, 9, 20]], "v double")
    r = numeric_profile(df, ["v"]).first()
    assert r["skewness"] == pytest.approx(0.9996, abs=1e-4)
    assert r["kurtosis"] == pytest.approx(-0.5261, abs=1e-4)


def test_level_index_ties_alphabetical(spark):
    df = spark.createDataFrame([(s,) for s in ["c", "c", "b", "a", "d"]], "s string")
    got = {r["level"]: r["idx"] for r in level_index(df, ["s"]).collect()}
    assert got == {"c": 0, "a": 1, "b": 2, "d": 3}


# --- the profit models against their objectives, solved in NumPy from rows read by DuckDB ----------

CATS = ["territory", "ship_method", "category"]
NUMS = ["quantity", "unit_price", "freight", "sales"]


def _design(root):
    path = os.path.join(root, "order_sales.parquet")
    ok = " AND ".join([f"{c} IS NOT NULL" for c in CATS + NUMS + ["profit"]]
                      + [f"CAST({c} AS VARCHAR) <> 'nan'" for c in ["unit_price", "freight", "sales", "profit"]])
    df = duckdb.connect().execute(
        f"SELECT order_id, profit, {', '.join(CATS + NUMS)} FROM (SELECT DISTINCT * FROM '{path}') WHERE {ok}").df()
    h = df["order_id"].map(lambda k: int(hashlib.md5(f"40:{k}".encode()).hexdigest()[:8], 16))
    train = df[h < 0.8 * 2 ** 32]
    names, cols = [], []
    for c in CATS:
        counts = train[c].value_counts()
        levels = sorted(counts.index, key=lambda lv: (-counts[lv], lv.encode()))
        for lv in levels[:-1]:
            names.append(f"{c}_{lv}")
            cols.append((train[c] == lv).astype(float).to_numpy())
    for c in NUMS:
        names.append(c)
        cols.append(train[c].astype(float).to_numpy())
    return names, np.column_stack(cols), train["profit"].to_numpy(dtype=float)


@pytest.fixture(scope="module")
def design(sf001):
    return _design(sf001)


def test_linear_report_is_least_squares(spark, sf001, design):
    names, x, y = design
    beta, *_ = np.linalg.lstsq(np.column_stack([x, np.ones(len(y))]), y, rcond=None)
    got = {r["feature"]: r["coefficient"] for r in profit_models.linear_profit_report(spark, sf001).collect()}
    want = dict(zip(names + ["intercept"], beta))
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-6, abs=1e-6)


def test_ridge_report_solves_its_objective(spark, sf001, design):
    names, x, y = design
    n = len(y)
    s = x.std(axis=0)
    xc, yc = x - x.mean(axis=0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc / n + 0.05 / y.std() * np.diag(s * s), xc.T @ yc / n)
    got = {r["feature"]: r["coefficient"] for r in profit_models.ridge_profit_report(spark, sf001).collect()}
    for k, v in zip(names, w):
        assert got[k] == pytest.approx(v, rel=1e-4, abs=1e-4)


def test_lasso_report_minimises_its_objective(spark, sf001, design):
    names, x, y = design
    n = len(y)
    s = x.std(axis=0)
    got = {r["feature"]: r["coefficient"] for r in profit_models.lasso_profit_report(spark, sf001).collect()}
    w = np.array([got[k] for k in names])
    b = got["intercept"]

    def objective(w, b):
        r = y - x @ w - b
        return r @ r / (2 * n) + 0.05 * np.sum(s * np.abs(w))

    # Coordinate descent on the same objective, started from the answer, must not find a lower value.
    wd, bd = w.copy(), b
    for _ in range(200):
        bd = np.mean(y - x @ wd)
        for j in range(len(wd)):
            r = y - x @ wd - bd + x[:, j] * wd[j]
            rho = x[:, j] @ r / n
            z = x[:, j] @ x[:, j] / n
            wd[j] = np.sign(rho) * max(abs(rho) - 0.05 * s[j], 0.0) / z
    assert objective(w, b) <= objective(wd, bd) * (1 + 1e-3) + 1e-6


def test_tree_reports_keep_their_laws(spark, sf001):
    for job in (profit_models.forest_profit_report, profit_models.boosted_profit_report):
        rows = {r["split"]: r for r in job(spark, sf001).collect()}
        assert set(rows) == {"train", "test"}
        for r in rows.values():
            assert r["rmse"] ** 2 == pytest.approx(r["mse"])
        assert rows["test"]["r2"] > 0.5
    trees = profit_models.ensemble_summary(spark, sf001).collect()
    assert len(trees) == 10
    for t in trees:
        assert t["weight"] == 1.0 and t["n_nodes"] % 2 == 1 and t["depth"] <= 5
        assert t["n_nodes"] <= 2 ** (t["depth"] + 1) - 1
    assert trees[0]["total_nodes"] == sum(t["n_nodes"] for t in trees)


def test_model_comparison_laws(spark, sf001):
    rows = profit_models.model_comparison(spark, sf001).collect()
    train = {r["model"]: r for r in rows if r["split"] == "train"}
    assert train["linear"]["r2"] >= max(train["ridge"]["r2"], train["lasso"]["r2"]) - 1e-9
    for split in ("train", "test"):
        assert len({r["n_rows"] for r in rows if r["split"] == split}) == 1


def test_penalty_sweep_laws(spark, sf001):
    rows = profit_models.penalty_sweep(spark, sf001).collect()
    zero = {r["kind"]: r for r in rows if r["penalty"] == 0.0}
    assert zero["ridge"]["test_r2"] == pytest.approx(zero["lasso"]["test_r2"], rel=1e-6)
    for kind in ("ridge", "lasso"):
        mine = [r for r in rows if r["kind"] == kind]
        best = max(mine, key=lambda r: (r["test_r2"], -r["penalty"]))
        assert [r["penalty"] for r in mine if r["chosen"]] == [best["penalty"]]


def test_residual_tables(spark, sf001):
    qq = profit_models.residual_qq_points(spark, sf001).orderBy("i").collect()
    assert [r["i"] for r in qq] == list(range(1, len(qq) + 1))
    assert all(a["practical_q"] <= b["practical_q"] and a["theory_q"] < b["theory_q"] for a, b in zip(qq, qq[1:]))
    top = profit_models.largest_residuals(spark, sf001).collect()
    assert [r["rank"] for r in top] == list(range(1, 51))
    mags = [abs(r["residual"]) for r in top]
    assert mags == sorted(mags, reverse=True)


def test_screening_laws(spark, sf001):
    rows = {r["feature"]: r for r in profit_models.order_feature_screening(spark, sf001).collect()}
    imp = [r["importance"] for r in rows.values()]
    assert min(imp) >= 0 and sum(imp) == pytest.approx(1.0)
    top2 = sorted(rows.values(), key=lambda r: -r["importance"])[:2]
    assert "sales" in {r["feature"] for r in top2}


def test_boruta_finds_the_signal(spark, sf001):
    rows = {r["feature"]: r for r in profit_models.boruta_selection(spark, sf001).collect()}
    assert rows["sales"]["decision"] == "confirmed" and rows["freight"]["decision"] == "confirmed"
    assert rows["card_type"]["decision"] != "confirmed" and rows["currency_code"]["decision"] != "confirmed"


def test_saved_model_scoring_keeps_every_row(spark, sf001, odd):
    for root in (sf001, odd):
        scored = profit_models.saved_model_scoring(spark, root)
        pending = spark.read.parquet(os.path.join(root, "pending_orders.parquet"))
        assert scored.count() == pending.count()
        far = scored.join(pending.where("territory = 'Far North'"), "order_id")
        assert far.where(F.col("prediction_sheet1").isNotNull()).count() == 0


def test_gram_fits_agree_with_mllib(spark, sf001):
    from tessera.operators import gram
    from tessera.operators.evaluation import regression_metrics

    prepared = profit_models.prepared_profit_rows(spark, sf001)
    mom = gram.moments_by_group(prepared.vectors, "profit", ["split"])
    for kind, reg in [("ridge", 0.05), ("lasso", 0.05), ("ridge", 0.8), ("lasso", 0.3)]:
        fit = fit_regression(prepared, kind, reg=reg)
        w, b = gram.solve(kind, mom[("train",)], reg)
        assert list(fit.model.coefficients) == pytest.approx(list(w), rel=1e-3, abs=1e-3)
        test_r2 = {r["split"]: r["r2"] for r in regression_metrics(fit.score(), "profit").collect()}["test"]
        assert mom[("test",)].r2(w, b) == pytest.approx(test_r2, abs=1e-6)


def test_fit_summary_matches_numpy(spark, sf001, design):
    names, x, y = design
    xd = np.column_stack([x, np.ones(len(y))])
    beta, *_ = np.linalg.lstsq(xd, y, rcond=None)
    e = y - xd @ beta
    n, p = len(y), len(names)
    r = profit_models.linear_fit_summary(spark, sf001).first()
    r2 = 1 - e @ e / ((y - y.mean()) @ (y - y.mean()))
    assert (r["n_train"], r["n_features"], r["residual_dof"]) == (n, p, n - p - 1)
    assert r["r2"] == pytest.approx(r2, rel=1e-9)
    assert r["adj_r2"] == pytest.approx(1 - (1 - r2) * (n - 1) / (n - p - 1), rel=1e-9)
    assert r["mse"] == pytest.approx(e @ e / n, rel=1e-9) and r["rmse"] ** 2 == pytest.approx(r["mse"])
    assert r["mae"] == pytest.approx(np.abs(e).mean(), rel=1e-9)


def test_equation_lists_every_coefficient_in_slot_order(spark, sf001):
    rows = {r["kind"]: r["equation"] for r in profit_models.profit_model_equation(spark, sf001).collect()}
    coef = profit_models.linear_profit_report(spark, sf001).collect()
    text = rows["linear"]
    assert text.startswith("profit = ")
    terms = text[len("profit = "):].split(" + ")
    assert float(terms[0]) == pytest.approx([r["coefficient"] for r in coef if r["feature"] == "intercept"][0],
                                            abs=5e-5)
    slots = [r["feature"] for r in coef if r["feature"] != "intercept"]
    assert [t.split(" * ", 1)[1] for t in terms[1:]] == slots


def test_coverage_is_the_complement_of_scored_rows(spark, sf001, odd):
    for root in (sf001, odd):
        missing = {r["order_id"]: r["reason"] for r in profit_models.scoring_coverage(spark, root).collect()}
        scored = {r["order_id"]: r["prediction_sheet1"] for r in profit_models.saved_model_scoring(spark, root).collect()}
        assert {k for k, v in scored.items() if v is None} == set(missing)
        assert all(r.split(":")[0] in ("null", "unseen") for r in missing.values())
