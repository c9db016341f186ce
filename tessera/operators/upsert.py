"""Monthly totals kept current by merging batches of booked payments, without counting any twice.

The table lives in a folder, written by one job at a time:

- ``entries/month=<m>``: every entry of every batch, added as it came;
- ``totals/month=<m>``: the totals of a month, worked out from its distinct entries.

A merge adds the batch to the entries and then replaces the totals of the months it touches; other months are
neither read nor written.  A copy of an entry, a late payment or a whole batch that is merged again changes no
more than it should, since totals never build on earlier totals.  If a merge stops halfway, merging its batch
again completes it.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import day_start, utc_date, utc_month
from tessera.session import list_names


class MonthlyTotals:
    """Per-(keys, month) sums of a value, a count column and distinct entries."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], entry: str, time_col: str,
                 value: str, count: str):
        self.spark = spark
        self.entries, self.totals = os.path.join(root, "entries"), os.path.join(root, "totals")
        self.keys = keys
        self.entry = entry
        self.time_col = time_col
        self.value = value
        self.count = count

    def table(self) -> DataFrame:
        """The totals of all months so far."""
        schema = ", ".join([f"{k} string" for k in self.keys] + ["month date, amount double, payer_count long, n_entries long"])
        if not list_names(self.spark, self.totals):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.totals).select(*self.keys, "month", "amount", "payer_count", "n_entries")

    def merge(self, batch: DataFrame) -> None:
        """Add a batch of entries; those without a time are left out."""
        x = F.col(self.value)
        rows = batch.where(F.col(self.time_col).isNotNull()).select(
            self.entry, *self.keys, utc_month(self.time_col).alias("month"),
            F.when(~F.isnan(x), x.cast("double")).alias("value"), F.col(self.count).cast("long").alias("count"))
        months = [r["month"].isoformat() for r in rows.select("month").distinct().collect()]
        if months:
            rows.write.mode("append").partitionBy("month").parquet(self.entries)
            self._renew(months)

    def _renew(self, months: list[str]) -> None:
        """Replace the totals of the given months; only their folders are listed and read."""
        paths = [os.path.join(self.entries, f"month={m}") for m in months]
        columns = ", ".join([f"{self.entry} long", *[f"{k} string" for k in self.keys], "value double, count long, month date"])
        entries = self.spark.read.schema(columns).option("basePath", self.entries).parquet(*paths).dropDuplicates([self.entry])
        totals = entries.groupBy(*self.keys, "month").agg(
            F.sum("value").alias("amount"), F.coalesce(F.sum("count"), F.lit(0)).alias("payer_count"), F.count(F.lit(1)).alias("n_entries"))
        totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(self.totals)


def day_batches(df: DataFrame, time_col: str, days_per_batch: int = 1) -> list[DataFrame]:
    """Split rows into batches of ``days_per_batch`` consecutive UTC days of ``time_col``, in order.

    Rows without a time come last. Only the list of distinct days reaches the driver; each batch is a range
    of the time column itself, which Parquet scans use to skip what lies outside.
    """
    days = [r["day"] for r in df.select(utc_date(time_col).alias("day")).distinct().orderBy(F.asc_nulls_last("day")).collect()]
    known = [d for d in days if d is not None]
    batches, time = [], F.col(time_col)
    for number in sorted({(d - known[0]).days // days_per_batch for d in known}):
        start = known[0] + timedelta(days=number * days_per_batch)
        batches.append(df.where((time >= day_start(start)) & (time < day_start(start + timedelta(days=days_per_batch)))))
    return batches + [df.where(time.isNull())] * (len(days) - len(known))
