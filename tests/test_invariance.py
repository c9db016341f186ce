"""Results do not depend on partitioning, and column expressions agree with Python's math."""

import math
from statistics import NormalDist

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions import columns as C
from tessera.operators.ranking import exact_quantiles, rank_within, running_sums
from tessera.operators.series import to_monthly_series


def test_ranks_and_quantiles_ignore_partitioning(spark, sf001):
    df = spark.read.parquet(f"{sf001}/order_sales.parquet").select("order_id", "territory", "sales")
    df = df.where(F.col("sales").isNotNull() & ~F.isnan("sales"))
    results = []
    for parts in (1, 7, 23):
        shuffled = df.repartition(parts, F.rand(parts))
        ranked = rank_within(shuffled, ["sales", "order_id"], ["territory"], "r")
        q = exact_quantiles(shuffled, "sales", [0.1, 0.5, 0.9], ["territory"])
        results.append((sorted(tuple(r) for r in ranked.select("order_id", "r").collect()),
                        sorted(((r["territory"] or "", r["p"], r["value"]) for r in q.collect()))))
    assert all(r == results[0] for r in results[1:])


def test_running_sums_and_split_ignore_partitioning(spark, sf001):
    df = spark.read.parquet(f"{sf001}/bank_calls.parquet").groupBy("duration").agg(F.count(F.lit(1)).alias("k"))
    outs = []
    for parts in (1, 5, 16):
        cum = running_sums(df.repartition(parts, F.rand(parts)), "duration", ["k"], descending=True)
        outs.append(sorted((r["duration"], r["cum_k"]) for r in cum.collect()))
    assert outs[0] == outs[1] == outs[2]
    ids = spark.read.parquet(f"{sf001}/order_sales.parquet").select("order_id")
    a = {r[0]: r[1] for r in ids.select("order_id", C.split_label("order_id")).collect()}
    b = {r[0]: r[1] for r in ids.repartition(9).select("order_id", C.split_label("order_id")).collect()}
    assert a == b


def test_monthly_series_ignores_partitioning(spark, odd):
    raw = spark.read.parquet(f"{odd}/collections.parquet").dropDuplicates(["entry_id"])
    one = sorted(tuple(r) for r in to_monthly_series(raw.coalesce(1), ["branch"], "posted_at", "amount",
                                                     "payer_count").collect())
    many = sorted(tuple(r) for r in to_monthly_series(raw.repartition(13), ["branch"], "posted_at", "amount",
                                                      "payer_count").collect())
    assert [r[:2] + r[3:] for r in one] == [r[:2] + r[3:] for r in many]
    assert [r[2] for r in one] == pytest.approx([r[2] for r in many])


finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(finite, st.just(float("nan")), st.none()), min_size=1, max_size=20))
def test_transforms_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(C.transform_log10("x"), C.transform_sqrt("x"), C.transform_power("x", 3),
                    C.transform_exp("x")).collect()
    for v, r in zip(values, got):
        ok = v is not None and not math.isnan(v)
        assert r[0] == (pytest.approx(math.log10(v)) if ok and v > 0 else None)
        assert r[1] == (pytest.approx(math.sqrt(v)) if ok and v >= 0 else None)
        assert r[2] == (pytest.approx(v ** 3) if ok else None)
        if ok and v < 709:
            assert r[3] == pytest.approx(math.exp(v))
        elif ok:
            assert r[3] is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=1e-12, max_value=1 - 1e-12), min_size=1, max_size=20))
def test_normal_quantile_matches_inverse_cdf(spark, ps):
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(C.normal_quantile("p")).collect()]
    for p, q in zip(ps, got):
        assert q == pytest.approx(NormalDist().inv_cdf(p), rel=1e-9, abs=1e-9)
