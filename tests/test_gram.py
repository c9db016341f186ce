"""Least squares from merged moments, on columns far from zero and over many partitions."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tessera.operators import gram


@pytest.mark.parametrize("partitions", [1, 40])
def test_slope_of_a_column_far_from_zero(spark, partitions):
    """A made-up column of mean 1e9 and deviation 1, in groups of which one has a null key."""
    rng = np.random.default_rng(2)
    x, z = 1e9 + rng.normal(size=3000), rng.normal(size=3000)
    y = 3 * (x - 1e9) - 2 * z + 5
    rows = [("ab"[i % 2] if i % 3 else None, float(a), float(b), float(c)) for i, (a, b, c) in enumerate(zip(x, z, y))]
    df = spark.createDataFrame(rows, "g string, x double, z double, y double").repartition(partitions)
    found = gram.moments_by_group(df.select("g", "y", array_to_vector(F.array("x", "z")).alias("features")), "y", ["g"])
    assert found.keys() == {("a",), ("b",), (None,)} and sum(m.n for m in found.values()) == 3000
    total = found[("a",)] + found[("b",)] + found[(None,)]
    for m in (*found.values(), total):
        w, b = gram.solve("ridge", m, 0.0)
        assert w == pytest.approx([3, -2], abs=1e-5) and m.r2(w, b) == pytest.approx(1)
    assert total.mx == pytest.approx([x.mean(), z.mean()]) and total.syy == pytest.approx(((y - y.mean()) ** 2).sum())


def test_a_null_key_is_one_group_over_many_batches(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 100)
    try:
        df = spark.range(0, 900, 1, 1).selectExpr("IF(id % 3 = 0, NULL, 'a') AS g", "id * 2.0D AS y", "array(id * 1.0D) AS x")
        found = gram.moments_by_group(df.select("g", "y", array_to_vector("x").alias("features")), "y", ["g"])
    finally:
        spark.conf.set(setting, before)
    assert {k: m.n for k, m in found.items()} == {("a",): 600, (None,): 300}
