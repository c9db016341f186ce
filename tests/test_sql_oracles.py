"""Jobs whose result SQL can state agree with that SQL run by DuckDB, on regular and odd tables."""

import pytest

from tessera.plans import baskets, order_profiles

from tests.oracle import assert_same, duckdb_rows


def test_oneway_anova_sums_match_sql(spark, sf001):
    df = order_profiles.oneway_anova(spark, sf001)
    cols = ["source", "sum_sq", "df", "mean_sq", "f"]
    got = [tuple(r) for r in df.select(*cols).collect()]
    assert_same(got, duckdb_rows(sf001, order_profiles.ONEWAY_ANOVA_SQL, cols))
    p = df.where("source = 'ship_method'").first()["p_value"]
    assert 0.0 <= p <= 1.0
