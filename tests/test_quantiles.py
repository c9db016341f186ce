"""Quantiles and ranks: approximate ones keep their promised rank error, exact ones hold with many ties."""

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from tessera.operators.ranking import exact_quantiles, value_ranks
from tessera.operators.stats import correlation_matrix
from tessera.plans import order_profiles as op


def test_approx_quantiles_rank_error(spark, sf001):
    df = op.approx_quantiles(spark, sf001)
    rows = df.collect()
    assert len(rows) == 198
    path = os.path.join(sf001, "order_sales.parquet")
    for col in ["sales", "profit"]:
        vals = sorted(
            v for (v,) in duckdb.connect().execute(
                f"SELECT {col} FROM (SELECT DISTINCT * FROM '{path}') "
                f"WHERE {col} IS NOT NULL AND CAST({col} AS VARCHAR) <> 'nan'").fetchall()
        )
        n = len(vals)
        mine = sorted((r["p"], r["value"]) for r in rows if r["column_name"] == col)
        last = None
        for p, v in mine:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(r - target) <= 0.01 * n for r in ranks)
            assert last is None or v >= last
            last = v


def test_heavy_ties_against_pandas(spark):
    """Made-up rows of which nine tenths hold one value, in groups with a null key; also a group of one row."""
    rng = np.random.default_rng(5)
    n = 4000
    frame = pd.DataFrame({"g": rng.choice(["a", "b", None], n, p=[0.8, 0.1, 0.1]), "x": np.where(rng.random(n) < 0.9, -1.0, rng.integers(0, 50, n)),
                          "y": rng.normal(size=n).round(1), "z": 2.0})
    frame.loc[n] = ["one", 7.0, 0.0, 2.0]
    df = spark.createDataFrame(frame.astype(object).where(frame.notna(), None).values.tolist(), "g string, x double, y double, z double")
    probs = [0.0, 0.25, 0.5, 0.9, 0.951, 1.0]
    got = {(r["g"], r["p"]): r["value"] for r in exact_quantiles(df, "x", probs, ["g"]).collect()}
    want = {(None if g != g else g, p): own["x"].quantile(p) for g, own in frame.groupby("g", dropna=False) for p in probs}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
    overall = {r["p"]: r["value"] for r in exact_quantiles(df, "x", probs).collect()}
    assert overall == pytest.approx({p: frame["x"].quantile(p) for p in probs})

    matrix = {(r["col_a"], r["col_b"]): r["r"] for r in correlation_matrix(df, ["x", "y", "z"], "spearman").collect()}
    ranks = frame[["x", "y"]].rank()
    assert matrix[("x", "y")] == pytest.approx(ranks["x"].corr(ranks["y"]), abs=1e-9)
    assert matrix[("x", "z")] is None

    places = value_ranks(df, "x")
    assert places.count() == frame["x"].nunique()  # a shared value is one row, however many hold it
