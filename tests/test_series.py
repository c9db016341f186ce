"""Series jobs against plain loops and least squares written out in NumPy."""

import math
from datetime import date

import numpy as np
import pytest
from tessera.plans import collections as cj


@pytest.fixture(scope="module")
def monthly(spark, sf001):
    rows = cj.monthly_collection_series(spark, sf001).orderBy("branch", "month").collect()
    out = {}
    for r in rows:
        out.setdefault(r["branch"], []).append((r["month"], r["amount"]))
    return out


def _loop_smoothing(y, alpha, gamma, beta=None, m=12):
    l = np.mean(y[:m])
    b = (np.mean(y[m:2 * m]) - l) / m if beta is not None else 0.0
    s = {j - m: y[j - 1] - l for j in range(1, m + 1)}
    sse = 0.0
    for t in range(1, len(y) + 1):
        e = y[t - 1] - l - b - s[t - m]
        sse += e * e
        l, b = l + b + alpha * e, (b + alpha * beta * e if beta is not None else 0.0)
        s[t] = s[t - m] + gamma * e
    t_end = len(y)
    return sse, [l + h * b + s[t_end + h - m] for h in range(1, 13)]


def test_series_forecast_is_the_best_grid_point(spark, sf001, monthly):
    got = {}
    for r in cj.series_forecast(spark, sf001).collect():
        got.setdefault(r["branch"], []).append(r)
    grid = [round(0.05 * k, 2) for k in range(1, 20)]
    for branch, series in monthly.items():
        y = np.array([v for _, v in series])
        rows = sorted(got[branch], key=lambda r: (r["period"] is None, r["period"]))
        if len(y) < 24:
            assert [r["status"] for r in rows] == ["too_short"]
            continue
        best = min(((_loop_smoothing(y, a, g)[0], a, g) for a in grid for g in grid))
        want = _loop_smoothing(y, best[1], best[2])[1]
        assert [r["forecast"] for r in rows] == pytest.approx(want, rel=1e-6)


def test_smoothing_forecast_matches_loop(spark, sf001, monthly):
    got = {}
    for r in cj.smoothing_forecast(spark, sf001).collect():
        got.setdefault(r["branch"], []).append(r)
    for branch, series in monthly.items():
        y = np.array([v for _, v in series])
        if len(y) < 24:
            continue
        want = _loop_smoothing(y, 0.3, 0.2, beta=0.1)[1]
        rows = sorted(got[branch], key=lambda r: r["period"])
        assert [r["forecast"] for r in rows] == pytest.approx(want, rel=1e-6)


def test_ar1_and_intervals_match_least_squares(spark, sf001, monthly):
    ar = {}
    for r in cj.ar1_forecast(spark, sf001).collect():
        ar.setdefault(r["branch"], []).append(r)
    iv = {}
    for r in cj.forecast_intervals(spark, sf001).collect():
        iv.setdefault(r["branch"], []).append(r)
    for branch, series in monthly.items():
        y = np.array([v for _, v in series])
        x = np.column_stack([np.ones(len(y) - 1), y[:-1]])
        (c, phi), *_ = np.linalg.lstsq(x, y[1:], rcond=None)
        f, want = y[-1], []
        for _ in range(12):
            f = c + phi * f
            want.append(f)
        rows = sorted(ar[branch], key=lambda r: r["period"])
        assert [r["forecast"] for r in rows] == pytest.approx(want, rel=1e-6)
        resid = y[1:] - x @ np.array([c, phi])
        sigma2 = resid @ resid / (len(y) - 3)
        widths = [r["upper"] - r["lower"] for r in sorted(iv[branch], key=lambda r: r["period"])]
        assert widths[0] == pytest.approx(2 * 1.959964 * math.sqrt(sigma2), rel=1e-6)
        assert all(a <= b * (1 + 1e-12) for a, b in zip(widths, widths[1:]))


def test_pacf_matches_lstsq(spark, sf001, monthly):
    got = {(r["branch"], r["lag"]): r["pacf"] for r in cj.partial_autocorrelations(spark, sf001).collect()}
    for branch, series in monthly.items():
        y = np.array([v for _, v in series])
        for k in (1, 3, 12):
            x = np.column_stack([np.ones(len(y) - k)] + [y[k - j:len(y) - j] for j in range(1, k + 1)])
            beta, *_ = np.linalg.lstsq(x, y[k:], rcond=None)
            assert got[(branch, k)] == pytest.approx(beta[k], rel=1e-6, abs=1e-9)


def test_ewma_and_reintegration_laws(spark, sf001, monthly):
    ew = {}
    for r in cj.ewma_series(spark, sf001).collect():
        ew.setdefault(r["branch"], []).append(r)
    r_ = 0.5 ** (1 / 12)
    for branch, series in monthly.items():
        y = [v for _, v in series]
        rows = sorted(ew[branch], key=lambda r: r["month"])
        for t in (0, 5, len(y) - 1):
            w = [r_ ** i for i in range(t + 1)]
            want = sum(wi * y[t - i] for i, wi in enumerate(w)) / sum(w)
            assert rows[t]["ewma"] == pytest.approx(want, rel=1e-9)


def test_seasonal_indexes_sum_to_zero(spark, sf001):
    rows = cj.seasonal_decomposition(spark, sf001).collect()
    by = {}
    for r in rows:
        by.setdefault(r["branch"], {})[r["month"].month] = r["seasonal"]
    for idx in by.values():
        assert sum(idx.values()) == pytest.approx(0.0, abs=1e-6 * max(1.0, max(abs(v) for v in idx.values())))


def test_arima_orders_forecast(spark, sf001):
    rows = cj.auto_arima_forecast(spark, sf001).collect()
    assert {r["branch"] for r in rows} == {r["branch"] for r in cj.unit_root_tests(spark, sf001).collect()}
    assert all(r["status"] in ("ok", "cannot_fit") for r in rows)


def test_holdout_accuracy_matches_numpy_for_ar1(spark, sf001, monthly):
    rows = {(r["branch"], r["method"]): r for r in cj.forecast_holdout_accuracy(spark, sf001).collect()}
    for r in rows.values():
        assert r["rmse"] >= r["mae"] - 1e-9 and r["n"] == 12
    for branch, series in monthly.items():
        y = np.array([v for _, v in series])
        hist, held = y[:-12], y[-12:]
        x = np.column_stack([np.ones(len(hist) - 1), hist[:-1]])
        (c, phi), *_ = np.linalg.lstsq(x, hist[1:], rcond=None)
        f, errs = hist[-1], []
        for actual in held:
            f = c + phi * f
            errs.append(f - actual)
        got = rows[(branch, "ar1")]
        assert got["mae"] == pytest.approx(np.mean(np.abs(errs)), rel=1e-6)
        assert got["bias"] == pytest.approx(np.mean(errs), rel=1e-6, abs=1e-6)


def test_smoothing_parameters_are_the_grid_minimum(spark, sf001, monthly):
    got = {r["branch"]: r for r in cj.smoothing_parameters(spark, sf001).collect()}
    grid = [round(0.05 * k, 2) for k in range(1, 20)]
    for branch, series in monthly.items():
        y = np.array([v for _, v in series])
        if len(y) < 24:
            assert got[branch]["status"] == "too_short"
            continue
        sse, a, g = min((_loop_smoothing(y, a, g)[0], a, g) for a in grid for g in grid)
        assert (got[branch]["alpha"], got[branch]["gamma"]) == (a, g)
        assert got[branch]["sse"] == pytest.approx(sse, rel=1e-9)


def test_order_choice_matches_the_forecasts(spark, sf001):
    chosen = {r["branch"]: r["arima_order"] for r in cj.arima_order_choice(spark, sf001).collect()}
    used = {r["branch"]: r["arima_order"] for r in cj.auto_arima_forecast(spark, sf001).collect()
            if r["status"] == "ok"}
    assert chosen == used


def test_order_choice_fits_candidates_once(spark, sf0001, capsys):
    """Branches take their best order from the fits themselves, with no second run of them and no join."""
    cj.arima_order_choice(spark, sf0001).explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert plan.count("InPandas") == 1 and "InMemoryTableScan" not in plan
