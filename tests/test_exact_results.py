"""Results that must not depend on the unit of money, on constant columns or on how text is written down."""

import numpy as np

from tessera.operators.profile import crosstab
from tessera.operators.stats import contingency_test
from tessera.operators.stats import correlation_matrix
from tessera.sources.io import read_csv, write_csv


def test_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(float(i), 2.0, float(-i)) for i in range(9)], "a double, b double, c double")
    r = {(x.col_a, x.col_b): x.r for x in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert r["b", "b"] is None and r["a", "b"] is None
    assert abs(r["a", "c"] + 1) < 1e-12 and r["a", "a"] == 1


def test_csv_round_trip_is_exact(spark, tmp_path):
    rows = [(1, " outer "), (2, "two\nlines"), (3, 'a "quoted" word'), (4, "semi;colon"), (5, ""), (6, None), (7, "back\\slash")]
    df = spark.createDataFrame(rows, "id int, text string")
    path = write_csv(df, str(tmp_path / "t"), ";")
    assert sorted(map(tuple, read_csv(spark, path, ";", "id int, text string").collect())) == rows


def test_two_way_table_keeps_levels_that_differ_only_in_case(spark):
    rows = [("ground", "x"), ("Ground", "y"), ("ground", "x"), ("a.b`c", "x"), (None, "y")]
    df = spark.createDataFrame(rows, "ship string, card string")
    cells = {(r.card, r.ship): r.n for r in crosstab(df, "card", "ship").collect()}
    assert cells == {("x", "ground"): 2, ("x", "Ground"): 0, ("x", "a.b`c"): 1,
                     ("y", "ground"): 0, ("y", "Ground"): 1, ("y", "a.b`c"): 0}
    tested = contingency_test(df, "card", "ship").collect()
    assert {(r.card, r.ship): r.observed for r in tested} == cells and tested[0].dof == 2
    assert abs(tested[0].chi_square - 4.0) < 1e-9
