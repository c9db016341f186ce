"""Exponential smoothing of many series at once, as a fold over each key's values.

A series is one array of a few hundred or thousand numbers, so every key is one row, and the recursion of level,
trend and season is a built-in aggregate over that array.  Only the search for the best weights runs in Python,
where one pass over the array tries all of them at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.series import periods_ahead
from tessera.session import ship_library

NONE, ADDITIVE, MULTIPLICATIVE = "none", "additive", "multiplicative"
#: Weights that the search tries for the level, and for the season.
WEIGHTS = [round(0.05 * i, 2) for i in range(1, 20)]


@dataclass(frozen=True)
class Design:
    """How trend and season enter a model: ``none``, ``additive`` or ``multiplicative``; ``damping`` fades the trend."""

    trend: str = NONE
    season: str = ADDITIVE
    damping: float = 1.0

    def __post_init__(self):
        if {self.trend, self.season} - {NONE, ADDITIVE, MULTIPLICATIVE}:
            raise ValueError(f"unknown design: trend {self.trend!r}, season {self.season!r}")

    @property
    def needs_positive(self) -> bool:
        return MULTIPLICATIVE in (self.trend, self.season)

    def onward(self, level: Column, trend: Column, damping: Column | float) -> Column:
        """The level after a step, or after several with their damping added up."""
        if self.trend == NONE:
            return level
        return level * F.pow(trend, F.lit(damping)) if self.trend == MULTIPLICATIVE else level + F.lit(damping) * trend

    def seasoned(self, level: Column, season: Column) -> Column:
        if self.season == NONE:
            return level
        return level * season if self.season == MULTIPLICATIVE else level + season

    def start(self, values: Column, m: int) -> dict[str, Column]:
        """Level and trend before the first value, and the season of the first ``m`` ones."""
        mean = lambda part: F.aggregate(part, F.lit(0.0), lambda a, b: a + b) / m
        first, level = F.slice(values, 1, m), mean(F.slice(values, 1, m))
        trend, season = F.lit(0.0), F.array().cast("array<double>")
        if self.trend == ADDITIVE:
            trend = (mean(F.slice(values, m + 1, m)) - level) / m
        elif self.trend == MULTIPLICATIVE:
            trend = F.pow(F.try_divide(mean(F.slice(values, m + 1, m)), level), F.lit(1 / m))
        if self.season == ADDITIVE:
            season = F.transform(first, lambda y: y - level)
        elif self.season == MULTIPLICATIVE:
            season = F.transform(first, lambda y: F.try_divide(y, level))
        return {"level": level, "trend": trend, "season": season}

    def fold(self, values: Column, start: dict[str, Column], alpha: Column, beta: Column, gamma: Column) -> Column:
        """State after the last value: level, trend, the season of the next ``m`` steps, and the squared one-step errors."""

        def step(state: Column, y: Column) -> Column:
            level, trend, season = state["level"], state["trend"], state["season"]
            own = season[0]
            ahead = self.onward(level, trend, self.damping)
            bare = {NONE: y, ADDITIVE: y - own, MULTIPLICATIVE: F.try_divide(y, own)}[self.season]
            new_level = ahead + alpha * (bare - ahead)
            faded = {NONE: trend, ADDITIVE: F.lit(self.damping) * trend, MULTIPLICATIVE: F.pow(trend, F.lit(self.damping))}[self.trend]
            change = {NONE: trend, ADDITIVE: new_level - level, MULTIPLICATIVE: F.try_divide(new_level, level)}[self.trend]
            seen = {NONE: own, ADDITIVE: y - ahead, MULTIPLICATIVE: F.try_divide(y, ahead)}[self.season]
            turned = season if self.season == NONE else F.array_append(F.slice(season, F.lit(2), F.size(season)), own + gamma * (seen - own))
            error = y - self.seasoned(ahead, own)
            return F.struct(new_level.alias("level"), (faded + beta * (change - faded)).alias("trend"), turned.alias("season"),
                            (state["sse"] + error * error).alias("sse"))

        return F.aggregate(values, F.struct(*[c.alias(n) for n, c in start.items()], F.lit(0.0).alias("sse")), step)

    def forecast(self, state: Column, h: Column, m: int) -> Column:
        """The value ``h`` steps after the last one; beyond a season its last values repeat."""
        damping = h.cast("double") if self.damping == 1 else self.damping * (1 - F.pow(F.lit(self.damping), h)) / (1 - self.damping)
        return self.seasoned(self.onward(state["level"], state["trend"], damping), state["season"][(h - 1) % m])


def best_weights(y: np.ndarray, m: int, seasonal: bool = True) -> tuple[float, float]:
    """Alpha and gamma of least squared one-step error for a level with or without an additive season.

    Ties go to the smaller alpha, then the smaller gamma.
    """
    gammas = WEIGHTS if seasonal else [0.0]
    alpha, gamma = np.repeat(WEIGHTS, len(gammas)), np.tile(gammas, len(WEIGHTS))
    level = np.full(len(alpha), y[:m].mean())
    season = np.repeat((y[:m] - level[0] if seasonal else np.zeros(m))[:, None], len(alpha), axis=1)
    sse = np.zeros(len(alpha))
    for t, value in enumerate(y):
        own = season[t % m]
        error = value - level - own
        sse += error * error
        level += alpha * error
        own += gamma * error
    best = int(np.argmin(sse))
    return float(alpha[best]), float(gamma[best])


def packed_series(s: DataFrame, keys: list[str], value: str, period: str) -> DataFrame:
    """One row per key: its ``values`` in order of period, and the ``last`` period."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(period).alias("t"), F.col(value).cast("double").alias("v"))))
    return s.groupBy(*keys).agg(F.transform(ordered, lambda x: x["v"]).alias("values"), F.max(period).alias("last"))


def smoothed(series: DataFrame, design: Design, m: int, weights: tuple[float, float, float] | None = None) -> DataFrame:
    """Rows of `packed_series` with their final ``state``, chosen ``alpha`` and ``gamma``, and a ``status``.

    ``weights`` are alpha, beta and gamma.  Without them alpha and gamma of least squared error are searched, ties
    going to the smaller alpha, then the smaller gamma.  Series under two
    seasons are ``too_short``; those with a value of 0 or less are ``not_positive`` for a multiplicative design.
    """
    if weights is None and (design.trend != NONE or design.needs_positive):
        raise ValueError("weights are searched for a level with or without an additive season only")
    short, bad = F.size("values") < 2 * m, F.exists("values", lambda y: y <= 0) if design.needs_positive else F.lit(False)
    status = F.when(short, "too_short").when(bad, "not_positive").otherwise("ok")
    start = design.start(F.col("values"), m)
    # The shuffle spreads the folds, which are much work on little data, and keeps the start from being worked out in each.
    tasks = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ready = series.select("*", status.alias("status"), *[c.alias(f"_{n}") for n, c in start.items()]).repartition(
        tasks, *[c for c in series.columns if c not in ("values", "last")])
    if weights is not None:
        alpha, beta, gamma = map(F.lit, map(float, weights))
    else:
        ship_library(series.sparkSession)
        seasonal = design.season != NONE

        @F.pandas_udf("struct<alpha:double,gamma:double>")
        def search(values: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([best_weights(np.asarray(y, float), m, seasonal) if y is not None else (None, None) for y in values],
                                columns=["alpha", "gamma"], dtype=float)

        ready = ready.withColumn("_weights", search(F.when(F.col("status") == "ok", F.col("values"))))
        alpha, beta, gamma = F.col("_weights.alpha"), F.lit(0.0), F.col("_weights.gamma")
    state = design.fold(F.col("values"), {n: F.col(f"_{n}") for n in start}, alpha, beta, gamma)
    done = ready.select(*series.columns, "status", F.when(F.col("status") == "ok", state).alias("state"),
                        *[F.when(F.col("status") == "ok", w).alias(n) for n, w in (("alpha", alpha), ("gamma", gamma))])
    return done.withColumn("sse", F.col("state.sse"))


def smoothing_forecasts(s: DataFrame, keys: list[str], value: str = "amount", period: str = "month", horizon: int = 12,
                        m: int = 12, design: Design = Design(), weights: tuple[float, float, float] | None = None,
                        grain: str = "month") -> DataFrame:
    """Forecasts of each key's next periods: ``(keys..., period, forecast, status, alpha, gamma)``.

    A key that cannot be fitted gives one row, without period and forecast.
    """
    done = smoothed(packed_series(s, keys, value, period), design, m, weights)
    steps = F.when(F.col("status") == "ok", F.sequence(F.lit(1), F.lit(horizon))).otherwise(F.array(F.lit(None).cast("int")))
    rows = done.select(*keys, "last", "state", "alpha", "gamma", "status", F.explode(steps).alias("h"))
    return rows.select(*keys, periods_ahead("last", F.col("h"), grain).alias("period"),
                       design.forecast(F.col("state"), F.col("h"), m).alias("forecast"), "status", "alpha", "gamma")


def smoothing_parameters(s: DataFrame, keys: list[str], value: str = "amount", period: str = "month", m: int = 12) -> DataFrame:
    """Per key: the alpha and gamma that the search chooses, and their one-step squared error."""
    return smoothed(packed_series(s, keys, value, period), Design(), m).select(*keys, "alpha", "gamma", "sse", "status")
