"""Distributed ordering: global ranks, exact quantiles and running sums.

A window without ``partitionBy`` moves every row into one task.  These
helpers instead range-partition the rows, number them inside each partition,
and add per-partition offsets computed from a small table of partition
counts, so the work stays spread over the cluster while the answer is the
same as a single sorted pass.  Groups may be arbitrarily skewed: a hot group
simply spans several range partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

_LOCAL_MASK = (1 << 33) - 1


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null, keeping one copy of each key.

    The right side's keys are renamed first, so frames that share lineage
    (a self-join) never produce ambiguous references.
    """
    renamed = right
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"_rk{i}")
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_rk{i}"]) for i, k in enumerate(keys)])
    return left.join(renamed, cond, how).drop(*[f"_rk{i}" for i in range(len(keys))])


def rank_within(
    df: DataFrame,
    order_cols: list[str | Column],
    group_cols: list[str] | tuple = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank_col``: 1-based position of each row within its group in ``order_cols`` order.

    Equivalent to ``row_number().over(Window.partitionBy(group).orderBy(order))``
    but without putting a whole group in one task.  Pass a unique tiebreak as
    the last order column when ties must rank deterministically.
    """
    group_cols = list(group_cols)
    keys = [F.col(g) for g in group_cols] + [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = (
        df.repartitionByRange(_partitions(df), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK)))
    )
    # Range bounds come from a sample of rows whose order is not fixed after a
    # shuffle, so both uses below must read one written copy of the numbering.
    ranged = cut_lineage(ranged)
    blocks = ranged.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    if not group_cols:
        before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = join_null_safe(ranged, blocks.drop("_n"), ["_pid"] + group_cols)
    out = out.withColumn(rank_col, (F.col("_local") - F.col("_first") + F.col("_offset") + 1).cast("long"))
    return out.drop("_mid", "_pid", "_local", "_first", "_offset")


def running_sums(
    df: DataFrame,
    order_col: str,
    sum_cols: list[str],
    descending: bool = False,
    prefix: str = "cum_",
) -> DataFrame:
    """Add inclusive running sums of ``sum_cols`` in the order of a unique ``order_col``.

    Rows are range-partitioned on the order column; each partition's running
    sum is offset by the totals of the partitions before it.
    """
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    ranged = (
        df.repartitionByRange(_partitions(df), order)
        .withColumn("_pid", F.spark_partition_id())
    )
    ranged = cut_lineage(ranged)
    totals = ranged.groupBy("_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "_pid", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols]
    )
    within = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(totals, "_pid")
    for c in sum_cols:
        out = out.withColumn(prefix + c, F.sum(c).over(within) + F.col(f"_o_{c}"))
    return out.drop("_pid", *[f"_o_{c}" for c in sum_cols])


def value_ranks(df: DataFrame, value_col: str, group_cols: list[str] | tuple = ()) -> DataFrame:
    """Where each distinct value stands in its group: ``(group_cols..., value_col, n, before, total)``.

    ``n`` rows hold the value, ``before`` rows a smaller one, ``total`` rows are in the group.  Values are
    counted first and only then ordered, with their counts as weights, so a value that most rows share is one
    row like any other and never fills a task.
    """
    group_cols = list(group_cols)
    keys = [*group_cols, value_col]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    ranged = cut_lineage(counts.repartitionByRange(_partitions(df), *keys).withColumn("_pid", F.spark_partition_id()))
    blocks = ranged.groupBy("_pid", *group_cols).agg(F.sum("n").alias("_n"))
    whole = Window.partitionBy(*group_cols)
    earlier = whole.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_pid", *group_cols, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
                           F.sum("_n").over(whole).alias("total"))
    smaller = Window.partitionBy("_pid", *group_cols).orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("n").over(smaller), F.lit(0)))
    placed = join_null_safe(local, blocks, ["_pid", *group_cols])
    return placed.select(*keys, "n", (F.col("_local") + F.col("_offset")).alias("before"), "total")


def average_ranks(df: DataFrame, cols: list[str]) -> DataFrame:
    """Each column's values replaced by their 1-based rank in it; equal values share their average rank.

    Nulls must be removed by the caller.  Ranks are looked up by value, where adaptive execution splits a
    value that very many rows hold.
    """
    out = df.select(*[F.col(c).cast("double").alias(f"_v{i}") for i, c in enumerate(cols)])
    values = out
    for i, c in enumerate(cols):
        ranks = value_ranks(values.select(f"_v{i}"), f"_v{i}")
        ranks = ranks.select(F.col(f"_v{i}").alias("_value"), (F.col("before") + (F.col("n") + 1) / 2).alias(f"_r{i}"))
        out = out.join(ranks, out[f"_v{i}"] == ranks["_value"]).drop("_value")
    return out.select(*[F.col(f"_r{i}").alias(c) for i, c in enumerate(cols)])


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: list[float],
    group_cols: list[str] | tuple = (),
) -> DataFrame:
    """Quantiles by linear interpolation between order statistics, per group.

    Position ``p * (n - 1)`` (0-based) in ascending order, as in most
    statistics packages' default.  Distinct values with their counts give the
    order statistics on either side of each position, in one aggregation.
    Returns ``group_cols..., p, value``; nulls in ``value_col`` must be removed
    by the caller.
    """
    group_cols = list(group_cols)
    vals = df.select(*group_cols, F.col(value_col).cast("double").alias("_v"))
    ranks = value_ranks(vals, "_v", group_cols)

    def statistic(place: Column) -> Column:
        held = (F.col("before") <= place) & (place < F.col("before") + F.col("n"))
        return F.max(F.when(held, F.col("_v")))

    aggs = []
    for i, p in enumerate(probs):
        at = F.lit(float(p)) * (F.col("total") - 1)
        aggs += [statistic(F.floor(at)).alias(f"_lo{i}"), statistic(F.ceil(at)).alias(f"_hi{i}"),
                 F.max(at - F.floor(at)).alias(f"_f{i}")]
    wide = ranks.groupBy(*group_cols).agg(*aggs)
    rows = [F.struct(F.lit(float(p)).alias("p"),
                     (F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias("value"))
            for i, p in enumerate(probs)]
    return wide.select(*group_cols, F.inline(F.array(*rows)))
