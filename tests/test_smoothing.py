"""Smoothing designs, grains and weights against plain loops over each series."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tessera.operators import smoothing as sm
from tessera.plans import collections as cj

WEIGHTS = (0.3, 0.1, 0.2)


def _loop(y, m, trend, season, phi, alpha, beta, gamma, horizon):
    """The textbook recursion, one value at a time."""
    level = sum(y[:m]) / m
    second = sum(y[m : 2 * m]) / m
    b = {"none": None, "additive": (second - level) / m, "multiplicative": (second / level) ** (1 / m)}[trend]
    s = [{"none": None, "additive": v - level, "multiplicative": v / level}[season] for v in y[:m]]
    for t, v in enumerate(y):
        old, own = level, s[t]
        u = {"none": level, "additive": level + phi * (b or 0), "multiplicative": level * (b or 1) ** phi}[trend]
        level = alpha * {"none": v, "additive": v - (own or 0), "multiplicative": v / (own or 1)}[season] + (1 - alpha) * u
        if trend == "additive":
            b = beta * (level - old) + (1 - beta) * phi * b
        elif trend == "multiplicative":
            b = beta * (level / old) + (1 - beta) * b**phi
        s.append({"none": None, "additive": gamma * (v - u) + (1 - gamma) * (own or 0), "multiplicative": gamma * (v / u) + (1 - gamma) * (own or 0)}[season])
    out = []
    for h in range(1, horizon + 1):
        fade = sum(phi**i for i in range(1, h + 1))
        at = {"none": level, "additive": level + fade * (b or 0), "multiplicative": level * (b or 1) ** fade}[trend]
        own = s[len(y) + (h - 1) % m]
        out.append({"none": at, "additive": at + (own or 0), "multiplicative": at * (own or 1)}[season])
    return out


def test_every_design_matches_the_loop(spark, sf001):
    series = {r["branch"]: [x["amount"] for x in r["s"]] for r in cj.monthly_collection_series(spark, sf001).groupBy("branch").agg(
        F.array_sort(F.collect_list(F.struct("month", "amount"))).alias("s")).collect()}
    got = {}
    for r in cj.custom_smoothing_forecast(spark, sf001).orderBy("period").collect():
        got.setdefault((r["branch"], r["trend"], r["season"]), []).append((r["forecast"], r["status"]))
    assert len(got) == 9 * len(series)
    for (branch, trend, season), rows in got.items():
        y = series[branch]
        if len(y) < 24:
            assert rows == [(None, "too_short")]
        elif "multiplicative" in (trend, season) and min(y) <= 0:
            assert rows == [(None, "not_positive")]
        else:
            want = _loop(y, 12, trend, season, 0.9 if trend != "none" and season == "none" else 1.0, *WEIGHTS, 12)
            assert [f for f, _ in rows] == pytest.approx(want, rel=1e-9)


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up positive series: one with trend and season, a constant one, and a short one."""
    rows = [("wave", i, 50 + i + 10 * math.sin(i)) for i in range(37)] + [("flat", i, 0.1) for i in range(30)] + [("short", i, 1.0) for i in range(7)]
    days = [(k, date(2020, 1, 31) + timedelta(days=i), v) for k, i, v in rows]
    return spark.createDataFrame(days, "k string, day date, amount double")


def test_multiplicative_designs_on_positive_series(made_up):
    y = [50 + i + 10 * math.sin(i) for i in range(37)]
    for trend in ("none", "additive", "multiplicative"):
        got = sm.smoothing_forecasts(made_up, ["k"], period="day", horizon=6, m=4, design=sm.Design(trend, "multiplicative"), weights=WEIGHTS, grain="day")
        rows = got.where("k = 'wave'").orderBy("period").collect()
        assert [r["forecast"] for r in rows] == pytest.approx(_loop(y, 4, trend, "multiplicative", 1.0, *WEIGHTS, 6))
        assert rows[0]["period"] == date(2020, 1, 31) + timedelta(days=37)
        assert [r["status"] for r in got.where("k = 'short'").collect()] == ["too_short"]


def test_weights_of_a_constant_series_are_the_smallest(made_up):
    r = sm.smoothing_parameters(made_up, ["k"], period="day", m=4).where("k = 'flat'").first()
    assert (r["alpha"], r["gamma"], r["status"]) == (0.05, 0.05, "ok") and r["sse"] == pytest.approx(0)


def test_grains_follow_their_calendar(spark, sf001):
    rows = cj.grain_forecast(spark, sf001).collect()
    entries = cj.distinct_entries(spark, sf001).where("posted_at is not null").groupBy("branch").agg(F.max("posted_at").alias("last")).collect()
    last = {r["branch"]: r["last"].date() for r in entries}
    by = {}
    for r in rows:
        by.setdefault((r["branch"], r["grain"]), []).append(r)
    assert len(by) == 4 * len(last)
    for (branch, grain), own in by.items():
        periods = sorted(r["period"] for r in own)
        end = last[branch]
        first = {"year": date(end.year + 1, 1, 1), "quarter": date(end.year + end.month // 10, (end.month - 1) // 3 * 3 % 12 + 4 if end.month < 10 else 1, 1),
                 "week": end + timedelta(days=13 - end.weekday()), "day": end + timedelta(days=1)}[grain]
        assert len(periods) == 12 and periods[0] == first
        if grain == "year":
            assert len({r["forecast"] for r in own}) == 1
