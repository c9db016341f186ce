"""Monthly branch totals maintained from a stream of payments.

Payments arrive as files in a landing folder. Each micro-batch is merged into the same kind of table that
daily batches keep (``tessera.operators.upsert``): copies of an entry count once however far apart they
arrive, and nothing is dropped for arriving late. A micro-batch that is run again after a stop adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.operators.upsert import MonthlyTotals

COLLECTION_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()), T.StructField("branch", T.StringType()),
    T.StructField("posted_at", T.TimestampType()), T.StructField("booked_at", T.TimestampType()),
    T.StructField("amount", T.DoubleType()), T.StructField("payer_count", T.IntegerType()),
    T.StructField("channel", T.StringType()),
])


def branch_totals(spark: SparkSession, root: str) -> MonthlyTotals:
    """The monthly totals per branch kept in the folder ``root``."""
    return MonthlyTotals(spark, root, ["branch"], "entry_id", "posted_at", "amount", "payer_count")


def rollup_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                  schema: T.StructType = COLLECTION_SCHEMA, files_per_batch: int = 1) -> None:
    """Merge every file now in ``source`` into the totals at ``out`` and stop (available-now trigger)."""
    totals = branch_totals(spark, out)

    def merge(batch: DataFrame, batch_id: int) -> None:
        totals.merge(batch)

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def current_totals(spark: SparkSession, out: str) -> DataFrame:
    """The totals per branch and month written by :func:`rollup_stream`."""
    return branch_totals(spark, out).table()
