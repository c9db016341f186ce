"""Scoring orders as they arrive, with a saved pipeline, each prediction written once.

The pipeline (encoders and model) is loaded once on the driver and applied
to every micro-batch; nothing is refitted.  Each micro-batch writes its
predictions under its batch id with overwrite, and the checkpoint records
which files each batch read, so after a stop and restart a batch is either
replayed into the same folder or not run again: no order is lost or
written twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.operators.models import score_table
from tessera.operators.scoring import spec_from_pipeline
from tessera.sources.io import load_model


def score_stream(spark: SparkSession, source: str, schema: T.StructType, model_path: str, name: str, key: str,
                 out: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Score every file now in ``source`` (available-now trigger) into ``out``."""
    model = load_model(model_path)
    spec = spec_from_pipeline(model)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    scored = score_table(stream, model, spec, name).select(key, f"prediction_{name}")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))

    query = (scored.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def scored_rows(spark: SparkSession, out: str, key: str, name: str) -> DataFrame:
    return spark.read.parquet(out).select(key, f"prediction_{name}")
