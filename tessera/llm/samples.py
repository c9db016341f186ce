"""Bounded, repeatable samples of labelled rows, for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sampled_keys(labelled: DataFrame, size: int, key: str, by: str | None = None) -> DataFrame:
    """The ``size`` keys of lowest hash, of each value of ``by`` if given; all of them where there are no more.

    The choice depends on keys alone, and tasks pass on no more than the lowest hashes of their own rows. Null
    keys are left out. Columns: ``sampled``, and ``n``, how many keys were chosen beside it.
    """
    rows = labelled.where(F.col(key).isNotNull()).select(
        (F.col(by) if by else F.lit(0)).alias("by"), F.col(key).alias("sampled"), F.xxhash64(key, F.lit("sample")).alias("h"))
    if by is None:
        lowest = rows.orderBy("h", "sampled").limit(size)
    else:
        lowest = rows.withColumn("place", F.row_number().over(Window.partitionBy("by").orderBy("h", "sampled"))).where(F.col("place") <= size)
    return lowest.select("sampled", F.count(F.lit(1)).over(Window.partitionBy("by")).alias("n")).distinct()
