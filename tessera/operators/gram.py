"""Penalised least squares from sufficient statistics: many fits for one pass over the rows.

Cross-validation and penalty sweeps fit the same linear model on many row
subsets and penalties.  Every such fit depends on the rows only through
their count, means and centred cross-products.  One pass computes those per
group (a fold, a split): each partition sums up its own rows, and the partial
results are merged in a tree, a few matrices at a time.  What reaches the
driver is one matrix of feature-count size per group, whatever the row count.
The fits themselves then solve feature-sized problems on the driver: ridge in
closed form, lasso by coordinate descent.  Since products are centred before
they are added up, columns far from zero lose no digits.

Objectives (n rows, population standard deviations ``s_j`` of the features
and ``s_y`` of the label over the fitting rows, intercept not penalised):

- ridge: ``(1/2n) SSE + (L / (2 s_y)) sum_j (s_j w_j)^2``
- lasso: ``(1/2n) SSE + L sum_j s_j |w_j|``
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import collect_if_small, cut_lineage, ship_library


#: Partial results that one task merges at once, for each group.
MERGED_AT_ONCE = 16


@dataclass
class Moments:
    """Count, means and centred cross-products of a set of rows, for least squares with an intercept."""

    n: float
    mx: np.ndarray
    my: float
    sxx: np.ndarray
    sxy: np.ndarray
    syy: float

    def __add__(self, o: "Moments") -> "Moments":
        n = self.n + o.n
        if not n:
            return self
        dx, dy, share = o.mx - self.mx, o.my - self.my, self.n * o.n / n
        return Moments(n, self.mx + dx * (o.n / n), self.my + dy * (o.n / n), self.sxx + o.sxx + share * np.outer(dx, dx),
                       self.sxy + o.sxy + share * dy * dx, self.syy + o.syy + share * dy * dy)

    @staticmethod
    def zero(d: int) -> "Moments":
        return Moments(0.0, np.zeros(d), 0.0, np.zeros((d, d)), np.zeros(d), 0.0)

    @staticmethod
    def of(x: np.ndarray, y: np.ndarray) -> "Moments":
        mx, my = x.mean(axis=0), float(y.mean())
        cx, cy = x - mx, y - my
        return Moments(float(len(y)), mx, my, cx.T @ cx, cx.T @ cy, float(cy @ cy))

    def row(self) -> dict:
        return {"n": self.n, "my": self.my, "syy": self.syy, "mx": self.mx.tolist(), "sxy": self.sxy.tolist(),
                "sxx": self.sxx.ravel().tolist()}

    @staticmethod
    def from_row(r) -> "Moments":
        d = len(r["mx"])
        return Moments(float(r["n"]), np.array(r["mx"]), float(r["my"]), np.array(r["sxx"]).reshape(d, d), np.array(r["sxy"]), float(r["syy"]))

    def sse(self, w: np.ndarray, b: float) -> float:
        """Sum of squared residuals of ``y - x w - b`` over these rows."""
        off = self.my - float(w @ self.mx) - b
        return float(self.syy - 2 * w @ self.sxy + w @ self.sxx @ w + self.n * off * off)

    def r2(self, w: np.ndarray, b: float) -> float | None:
        """R² about these rows' own mean; None when the label is constant or there are no rows."""
        return None if self.n <= 0 or self.syy <= 0 else 1.0 - self.sse(w, b) / self.syy


def moments_by_group(df: DataFrame, label: str, group_cols: list[str], features: str = "features",
                     max_groups: int = 10_000) -> dict[tuple, Moments]:
    """The :class:`Moments` of the rows of each group of ``group_cols``."""
    spark = df.sparkSession
    ship_library(spark)
    rows = df.select(*group_cols, F.col(label).cast("double").alias("_y"), vector_to_array(features).alias("_x"))
    parts = ["n", "my", "syy", "mx", "sxy", "sxx"]
    schema = ", ".join([*[f"{c} {t}" for c, t in rows.select(*group_cols).dtypes], "_slot long", "n double", "my double", "syy double",
                        "mx array<double>", "sxy array<double>", "sxx array<double>"])
    columns = [*group_cols, "_slot", *parts]

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple, Moments] = {}
        for pdf in batches:
            for key, g in pdf.groupby(group_cols, dropna=False, sort=False):
                key = tuple(None if pd.isna(k) else k for k in key)  # a missing value does not equal itself
                own = Moments.of(np.stack(g["_x"].to_numpy()), g["_y"].to_numpy(dtype=float))
                found[key] = found[key] + own if key in found else own
        slot = TaskContext.get().partitionId()
        yield pd.DataFrame([{**dict(zip(group_cols, key)), "_slot": slot, **m.row()} for key, m in found.items()], columns=columns)

    def merged(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        total = reduce(Moments.__add__, (Moments.from_row(r) for _, r in pdf.iterrows()))
        return pd.DataFrame([{**{c: first[c] for c in group_cols}, "_slot": first["_slot"] // MERGED_AT_ONCE, **total.row()}], columns=columns)

    result = cut_lineage(rows.mapInPandas(partial, schema))
    left = 1 + (result.agg(F.max("_slot")).first()[0] or 0)
    while left > 1:
        slot = F.floor(F.col("_slot") / MERGED_AT_ONCE).alias("_to")
        result = result.groupBy(*group_cols, slot).applyInPandas(merged, schema)
        left = -(-left // MERGED_AT_ONCE)
    return {tuple(r[c] for c in group_cols): Moments.from_row(r)
            for r in collect_if_small(result, max_groups, "the groups of the Gram statistics")}


def _centred(m: Moments) -> tuple[np.ndarray, np.ndarray, np.ndarray, float, np.ndarray]:
    cxx = m.sxx / m.n
    return m.mx, cxx, m.sxy / m.n, m.my, np.sqrt(np.maximum(np.diag(cxx), 0.0))


def ridge(m: Moments, penalty: float) -> tuple[np.ndarray, float]:
    """Coefficients and intercept minimising the ridge objective; constant features get 0."""
    mx, cxx, cxy, my, sd = _centred(m)
    sy = np.sqrt(m.syy / m.n)
    live = sd > 0
    w = np.zeros(len(mx))
    if live.any():
        a = cxx[np.ix_(live, live)]
        if penalty > 0 and sy > 0:
            a = a + penalty / sy * np.diag(sd[live] ** 2)
        w[live] = np.linalg.lstsq(a, cxy[live], rcond=None)[0]
    return w, float(my - mx @ w)


def lasso(m: Moments, penalty: float, tol: float = 1e-12, max_sweeps: int = 100_000) -> tuple[np.ndarray, float]:
    """Coefficients and intercept minimising the lasso objective, by cyclic coordinate descent."""
    mx, cxx, cxy, my, sd = _centred(m)
    if penalty == 0:
        return ridge(m, 0.0)
    d = len(mx)
    w = np.zeros(d)
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(d):
            if cxx[j, j] <= 0:
                continue
            rho = cxy[j] - cxx[j] @ w + cxx[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - penalty * sd[j], 0.0) / cxx[j, j]
            biggest = max(biggest, abs(new - w[j]) * np.sqrt(cxx[j, j]))
            w[j] = new
        if biggest <= tol * max(1.0, np.sqrt(m.syy / m.n)):
            break
    return w, float(my - mx @ w)


def solve(kind: str, m: Moments, penalty: float) -> tuple[np.ndarray, float]:
    if kind == "ridge":
        return ridge(m, penalty)
    if kind == "lasso":
        return lasso(m, penalty)
    raise ValueError(f"unknown penalised kind {kind!r}")
