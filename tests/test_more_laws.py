"""Rank correlation, JSON rows, formula design and repeated-measures sums against plain Python."""

import json

import duckdb
import pytest

from tessera.plans import calls, collections as cj, order_profiles


def test_spearman_matches_pandas(spark, sf001):
    cols = order_profiles.CORRELATION_COLUMNS
    pdf = order_profiles.complete_amounts(spark, sf001).select(*cols).toPandas()
    want = pdf.corr(method="spearman")
    for r in order_profiles.spearman_matrix(spark, sf001).collect():
        assert r["r"] == pytest.approx(want.loc[r["col_a"], r["col_b"]], abs=1e-9)


def test_formula_labels_and_levels(spark, sf001):
    rows = calls.formula_design(spark, sf001).collect()
    df = duckdb.connect().execute(
        f"SELECT contact_id, y, job FROM (SELECT DISTINCT * FROM '{sf001}/bank_calls.parquet') "
        "WHERE y IS NOT NULL AND age IS NOT NULL AND job IS NOT NULL AND duration IS NOT NULL").df()
    counts = df["job"].value_counts()
    levels = sorted(counts.index, key=lambda lv: (-counts[lv], lv))
    by_id = df.set_index("contact_id")
    assert len(rows) == len(df)
    for r in rows[:200]:
        src = by_id.loc[r["contact_id"]]
        assert r["label"] == (0.0 if src["y"] == "no" else 1.0)
        assert len(r["features"]) == len(levels) + 1
        ind = r["features"][1:-1]
        pos = levels.index(src["job"])
        assert ind == [1.0 if i == pos else 0.0 for i in range(len(levels) - 1)]


def test_repeated_measures_sums(spark, sf001):
    s = cj.monthly_collection_series(spark, sf001).toPandas()
    s["moy"] = s["month"].map(lambda d: d.month)
    cells = s.groupby(["branch", "moy"])["amount"].mean().unstack()
    cells = cells.dropna()
    x = cells.to_numpy()
    n_s = x.shape[0]
    g = x.mean()
    ss_m = n_s * ((x.mean(axis=0) - g) ** 2).sum()
    ss_s = 12 * ((x.mean(axis=1) - g) ** 2).sum()
    ss_e = ((x - g) ** 2).sum() - ss_m - ss_s
    r = cj.repeated_measures_anova(spark, sf001).first()
    assert r["n_subjects"] == n_s
    if n_s >= 2:
        assert r["f"] == pytest.approx((ss_m / 11) / (ss_e / (11 * (n_s - 1))), rel=1e-6)
