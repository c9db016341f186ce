"""Hard negatives against plain inner products of small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives
from tessera.llm.hard_negatives import SubsetSums, mine_hard_negatives

RNG = np.random.default_rng(4)


@pytest.mark.parametrize("scale", [1, 300, 2**33])
def test_scores_are_exact(scale):
    anchors, rows = RNG.integers(-scale, scale + 1, (300, 13)), RNG.integers(-scale // 2, scale + 1, (70, 13))
    if scale == 2**33:
        anchors //= 2**20
    assert (SubsetSums(anchors).scores(rows) == rows @ anchors.T).all()


def test_scores_beyond_whole_numbers_are_refused():
    with pytest.raises(ValueError, match="too large"):
        SubsetSums(np.full((1, 8), 2**40)).scores(np.full((1, 8), 2**40))


def _plainly(rows, n_positives, n_negatives):
    rows = sorted({(i, y, tuple(v)) for i, y, v in rows if i is not None and y is not None and v is not None
                   and all(x is not None and np.isfinite(x) for x in v)})
    width = max(len(v) for _, _, v in rows)
    whole = [np.floor(256 * np.array([*v, *[0.0] * (width - len(v))])).astype(int) for _, _, v in rows]
    out = []
    for a, (anchor, label, _) in enumerate(rows):
        if anchor % 10:
            continue
        scored = sorted({(-int(whole[a] @ w), i, y) for (i, y, _), w in zip(rows, whole)})
        for s, positive, _ in [r for r in scored if r[2] == label and r[1] != anchor][:n_positives]:
            fits = [r for r in scored if r[2] != label and 30 * -s <= 100 * -r[0] <= 90 * -s][:n_negatives]
            out += [(anchor, positive, rank, r[1], -s, -r[0]) for rank, r in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("at_once", [4096, 3])
def test_negatives_equal_plain_search(spark, monkeypatch, at_once):
    """Also with ties, repeated rows, nulls, components that are not finite and a shorter vector."""
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    centres = RNG.normal(size=(3, 11))
    rows = [(i, int(i % 3), (centres[i % 3] + RNG.normal(size=11)).round(1).tolist()) for i in range(150)]
    rows += rows[:12] + [(200 + i, 1, rows[4][2]) for i in range(5)]
    rows += [(300, None, [1.0] * 11), (None, 1, [1.0] * 11), (310, 1, None), (320, 2, [float("nan")] * 11), (330, 2, [None] * 11), (341, 0, [3.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("score", F.lit("clash")).repartition(4)
    got = mine_hard_negatives(df, F.col("vec_id") % 10 == 0, 3, 4)
    assert sorted(map(tuple, got.collect())) == _plainly(rows, 3, 4)


def test_no_anchor_and_empty_table(spark):
    df = spark.createDataFrame([(1, 1, [1.0]), (2, 2, [1.0])], "vec_id long, label int, embedding array<double>")
    assert mine_hard_negatives(df, F.col("vec_id") == 0).count() == 0
    assert mine_hard_negatives(df.where("false"), F.lit(True)).count() == 0
    assert mine_hard_negatives(df, F.lit(True)).count() == 0  # no positives, so no band for negatives
