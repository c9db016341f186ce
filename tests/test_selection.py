"""Boruta selection on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.selection import BINS, best_splits, boruta, decide, permuted


def _rows(spark, seed, n=300):
    rng = np.random.default_rng(seed)
    signal, noise, other = rng.normal(size=(3, n))
    return spark.createDataFrame([(float(2 * s + 0.1 * o), float(s), float(x), "ab"[int(o > 0)]) for s, x, o in zip(signal, noise, rng.normal(size=n))],
                                 "y double, signal double, noise double, level string")


def test_decisions_do_not_depend_on_partitions(spark):
    df = _rows(spark, 1)
    found = [boruta(df.repartition(p), "y", ["level"], ["signal", "noise"], rounds=10, trees=5) for p in (1, 7)]
    assert found[0] == found[1]
    decisions = {r["feature"]: r["decision"] for r in found[0]}
    assert decisions["signal"] == "confirmed" and decisions["noise"] != "confirmed"


def test_one_corrected_test_decides():
    assert decide(10, 10) == "confirmed" and decide(0, 10) == "rejected" and decide(5, 10) == "tentative"
    assert decide(9, 10) == "confirmed" and decide(9, 10, candidates=10) == "tentative"


@pytest.mark.parametrize("n", [1, 2, 97, 1000])
def test_permutation_meets_every_number_once(spark, n):
    for seed in range(3):
        got = [r[0] for r in spark.range(n).select(permuted(F.col("id"), n, np.random.default_rng(seed))).collect()]
        assert sorted(got) == list(range(n))


def test_rounds_share_their_passes_over_the_table(spark):
    df, jobs = _rows(spark, 2).cache(), []
    for rounds in (2, 6):
        group = f"boruta of {rounds} rounds"
        spark.sparkContext.setJobGroup(group, group)
        assert {r["rounds"] for r in boruta(df, "y", ["level"], ["signal", "noise"], rounds=rounds, trees=3)} == {rounds}
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0


def test_best_split_lowers_the_squared_error_most():
    rng = np.random.default_rng(4)
    bins, y = rng.integers(0, BINS, size=(2, 200)), rng.normal(size=200)
    sums = np.array([[[np.column_stack([np.bincount(b, w, BINS) for w in (np.ones(200), y)]) for b in bins]]])
    error = lambda v: ((v - v.mean()) ** 2).sum()
    falls = {(i, c): error(y) - error(y[b <= c]) - error(y[b > c]) for i, b in enumerate(bins) for c in range(b.min(), b.max())}
    feature, cut, gain = (x.item() for x in best_splits(sums))
    assert (feature, cut) == max(falls, key=falls.get) and gain == pytest.approx(falls[feature, cut])
