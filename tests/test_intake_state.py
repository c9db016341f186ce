"""Request intake, order ingest and incremental monthly totals."""

import json
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.upsert import day_batches
from tessera.plans import collections as cj
from tessera.sources import io as tables
from tessera.streaming.rollup import branch_totals, current_totals, rollup_stream


def _new_totals(spark):
    return branch_totals(spark, tempfile.mkdtemp(prefix="totals-", dir=os.environ.get("TMPDIR", "/tmp")))


def _totals(spark, raw, days):
    t = _new_totals(spark)
    for b in day_batches(raw, "booked_at", days):
        t.merge(b)
    return t, sorted(tuple(r) for r in t.table().collect())


def _payments(spark, *rows):
    """Payments made up for the test: entry, day posted, day booked, amount."""
    df = spark.createDataFrame(list(rows), "entry_id long, posted string, booked string, amount double")
    return df.select("entry_id", F.lit("north").alias("branch"), F.to_timestamp("posted").alias("posted_at"),
                     F.to_timestamp("booked").alias("booked_at"), "amount", F.lit(1).alias("payer_count"),
                     F.lit("web").alias("channel"))


def test_new_payment_inside_a_merged_day_is_counted(spark):
    t = _new_totals(spark)
    first = _payments(spark, (1, "2020-01-05", "2020-01-06", 5.0), (2, "2020-01-05", "2020-01-06", 10.0))
    t.merge(first)
    t.merge(first.unionByName(_payments(spark, (3, "2020-01-05", "2020-01-06", 100.0))))
    assert [(r["amount"], r["payer_count"], r["n_entries"]) for r in t.table().collect()] == [(115.0, 3, 3)]


def test_merge_stopped_before_its_totals_loses_nothing(spark, monkeypatch):
    t = _new_totals(spark)
    one, two = (_payments(spark, (i, "2020-01-05", "2020-01-06", 5.0 * i)) for i in (1, 2))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr("tessera.operators.upsert.MonthlyTotals._renew", stop)
        with pytest.raises(KeyboardInterrupt):
            t.merge(one)
    assert t.table().count() == 0
    t.merge(two)
    t.merge(one)
    assert [(r["amount"], r["n_entries"]) for r in t.table().collect()] == [(15.0, 2)]


def test_single_booking_days_as_batches(spark):
    payments = _payments(spark, *[(i, f"2020-0{1 + i % 3}-07", f"2020-04-{1 + i:02d}", 1.0) for i in range(9)], (3, "2020-01-07", "2020-04-20", 1.0))
    batches = day_batches(payments, "booked_at")
    assert len(batches) == 10
    t = _new_totals(spark)
    for batch in batches:
        t.merge(batch)
    assert sorted((r["month"].month, r["amount"], r["n_entries"]) for r in t.table().collect()) == [(1, 3.0, 3), (2, 3.0, 3), (3, 3.0, 3)]


def test_stream_counts_rows_however_late(spark):
    folder = tempfile.mkdtemp(prefix="stream-", dir=os.environ.get("TMPDIR", "/tmp"))
    source, out, checkpoint = (os.path.join(folder, name) for name in ("landing", "totals", "checkpoint"))
    _payments(spark, (1, "2020-05-05", "2020-05-06", 5.0)).coalesce(1).write.parquet(source)
    rollup_stream(spark, source, out, checkpoint)
    late = _payments(spark, (2, "2020-03-01", "2020-03-02", 7.0), (1, "2020-05-05", "2020-05-06", 5.0))
    late.coalesce(1).write.mode("append").parquet(source)
    rollup_stream(spark, source, out, checkpoint)
    assert sorted((r["month"].month, r["amount"], r["n_entries"]) for r in current_totals(spark, out).collect()) == [
        (3, 7.0, 1), (5, 5.0, 1)]


def test_upsert_does_not_depend_on_batch_size_and_replays_add_nothing(spark, odd):
    raw = spark.read.parquet(f"{odd}/collections.parquet")
    t_small, small = _totals(spark, raw, 183)
    _, big = _totals(spark, raw, 3660)
    assert len(small) == len(big)
    for a, b in zip(small, big):
        assert a[:2] == b[:2] and a[3:] == b[3:]
        assert (a[2] is None and b[2] is None) or a[2] == pytest.approx(b[2], rel=1e-9)
    t_small.merge(day_batches(raw, "booked_at", 183)[0])
    assert sorted(tuple(r) for r in t_small.table().collect()) == small


def test_repeated_measures_shape(spark, sf001):
    r = cj.repeated_measures_anova(spark, sf001).first()
    assert r["num_df"] == 11 and r["den_df"] == 11 * (r["n_subjects"] - 1)
    assert r["p_value"] is None or 0 <= r["p_value"] <= 1


def test_replacing_a_table_is_finished_after_a_stop(spark, tmp_path, monkeypatch):
    path, staging = str(tmp_path / "table"), str(tmp_path / "staging")
    spark.range(10).write.parquet(path)
    with monkeypatch.context() as stopped:
        stopped.setattr(tables, "finish_overwrite", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            tables.overwrite_dataset(spark.read.parquet(path).selectExpr("id", "id * 2 AS twice"), path, staging)
    spark.range(3).write.mode("overwrite").parquet(path)  # what a stop in the last write leaves: part of the rows
    tables.finish_overwrite(spark, path, staging)
    assert {tuple(r) for r in spark.read.parquet(path).collect()} == {(i, 2 * i) for i in range(10)}
    spark.range(4).write.mode("overwrite").parquet(path)
    tables.finish_overwrite(spark, path, staging)  # nothing left to finish
    assert spark.read.parquet(path).count() == 4
