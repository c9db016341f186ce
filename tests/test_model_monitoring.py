"""Reasons, leverages, drift and unusual weeks against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest

from tessera.plans import collections, profit_models
from tessera.sources.io import read_table

TEXT, NUMBERS = ["territory", "ship_method", "category"], ["quantity", "unit_price", "freight", "sales"]


@pytest.fixture(scope="module")
def train(spark, sf0001):
    return profit_models.profit_rows(spark, sf0001).where("split = 'train'").toPandas()


def test_reasons_add_up_to_the_prediction(spark, sf0001, train):
    got = profit_models.prediction_reasons(spark, sf0001).toPandas()
    predicted = profit_models.saved_model_scoring(spark, sf0001).toPandas().set_index("order_id")["prediction_sheet1"].dropna()
    assert (got.groupby("order_id")["predictor"].nunique() == 7).all() and len(got) == 7 * len(predicted)
    total = got.groupby("order_id")["effect"].sum()
    np.testing.assert_allclose(total.sort_index(), (predicted - train["profit"].mean()).sort_index(), atol=1e-6)


def test_leverages_are_the_diagonal_of_the_hat_matrix(spark, sf0001, train):
    x = np.column_stack([np.ones(len(train)), *[(train[c] == v).astype(float) for c in TEXT for v in sorted(train[c].unique())[1:]], *[train[c].astype(float) for c in NUMBERS]])
    q, r = np.linalg.qr(x)
    h, k = (q**2).sum(axis=1), x.shape[1]
    e = train["profit"] - q @ (q.T @ train["profit"])
    std = e / np.sqrt((e**2).sum() / (len(x) - k) * np.where(abs(1 - h) > 1e-9, 1 - h, np.nan))
    want = pd.DataFrame({"leverage": h, "std_residual": std, "cooks_distance": std**2 * h / (k * (1 - h))}).set_index(train["order_id"]).sort_index()
    got = profit_models.residual_leverage_points(spark, sf0001).toPandas().set_index("order_id").sort_index()
    assert got["leverage"].sum() == pytest.approx(k)
    for c in want:
        np.testing.assert_allclose(got[c], want[c], rtol=1e-5, atol=1e-7)


def test_drift_by_hand(spark, sf0001):
    orders = read_table(spark, sf0001, "order_sales").dropDuplicates(["order_id"]).join(
        profit_models.train_test_assignment(spark, sf0001).where("split = 'train'"), "order_id").toPandas()
    pending = read_table(spark, sf0001, "pending_orders").toPandas()
    got = {r["predictor"]: r for r in profit_models.pending_order_drift(spark, sf0001).collect()}
    assert set(got) == set(TEXT + NUMBERS)
    for c in TEXT + NUMBERS:
        a, b = orders[c], pending[c]
        if c in NUMBERS:
            values = np.sort(a.dropna().to_numpy())
            cuts = np.unique([values[int(np.ceil(len(values) * i / 10)) - 1] for i in range(1, 10)])
            a, b = (s.map(lambda v: None if pd.isna(v) else f"{np.searchsorted(cuts, v)}") for s in (a, b))
            bins = [None, *[f"{i}" for i in range(len(cuts) + 1)]]
        else:
            bins = [None, *sorted(set(a.dropna()) | set(b.dropna()))]
        p, q = (np.array([(s.isna() if v is None else s == v).sum() for v in bins]) for s in (a, b))
        n_unseen = int(q[1:][p[1:] == 0].sum()) if c in TEXT else None
        missing = int(q[0])
        p, q = ((n + 0.5) / (n.sum() + 0.5 * len(bins)) for n in (p, q))
        assert (got[c]["n_bins"], got[c]["n_missing"], got[c]["n_unseen"]) == (len(bins), missing, n_unseen), c
        assert got[c]["psi"] == pytest.approx(((q - p) * np.log(q / p)).sum())


def test_unusual_weeks_by_hand(spark, sf001):
    series = collections.weekly_collection_series(spark, sf001).toPandas()
    want = set()
    for branch, own in series.sort_values("week_ending").groupby("branch"):
        y = own["amount"].to_numpy()
        if len(y) < 156:
            continue
        trend = np.full(len(y), np.nan)
        for t in range(26, len(y) - 26):
            trend[t] = (0.5 * y[t - 26] + y[t - 25 : t + 26].sum() + 0.5 * y[t + 26]) / 52
        raw = np.array([np.nanmean((y - trend)[k::52]) for k in range(52)])
        resid = y - trend - np.tile(raw - raw.mean(), len(y) // 52 + 1)[: len(y)]
        q1, q3 = np.nanquantile(resid, [0.25, 0.75])
        reach = 1.5 * (q3 - q1) + 0.01
        want |= {(branch, own["week_ending"].iloc[t]) for t in range(len(y)) if resid[t] < q1 - reach or resid[t] > q3 + reach}
    got = collections.unusual_collection_weeks(spark, sf001).toPandas()
    assert want and set(zip(got["branch"], got["week"])) == want
    np.testing.assert_allclose(got["amount"] - got["expected"], got["resid"])
