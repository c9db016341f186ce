"""Readers and writers: Parquet and delimited text scans, chart tables, JSON rows, models."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import list_names, write_marker


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet table; filters and projections applied later reach the scan."""
    return spark.read.parquet(path)


def read_csv(spark: SparkSession, path: str, sep: str = ",", schema=None) -> DataFrame:
    """Read delimited text with a header row.

    Without a schema the column types are inferred, which costs one extra pass;
    production readers should pass the declared schema.  Fields may hold line
    breaks, so a file is one task: write large tables as many files.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("multiLine", True).option("escape", '"')
    # An empty field reads as this marker, and so as null; an empty text is written as "" and stays one.
    reader = reader.option("nullValue", "\x01")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def write_csv(df: DataFrame, path: str, sep: str = ",") -> str:
    """Write ``df`` as delimited text with a header line; nulls become empty fields."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def artifact_path(root: str, run_id: str, name: str) -> str:
    """Path of a chart table: ``root + UPPER(run_id + name) + '.parquet'``."""
    return os.path.join(root, f"{(run_id + name).upper()}.parquet")


def write_artifact(df: DataFrame, root: str, run_id: str, name: str) -> tuple[str, str]:
    """Overwrite the chart table ``UPPER(run_id + name).parquet`` under ``root``.

    Returns the path and the table name, which the caller reports.
    """
    path = artifact_path(root, run_id, name)
    df.write.mode("overwrite").parquet(path)
    return path, (run_id + name).upper()


def to_json_records(df: DataFrame, key: str | None = None) -> DataFrame:
    """One JSON object text per row, keys in column order, null values left out."""
    body = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "true"})
    if key is None:
        return df.select(body.alias("json"))
    return df.select(F.col(key), body.alias("json"))


def save_model(model: PipelineModel, path: str) -> str:
    """Persist a fitted pipeline, encoders included, overwriting ``path``."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a pipeline saved by :func:`save_model`."""
    return PipelineModel.load(path)


def _replacements(path: str, staging_root: str) -> str:
    """Folder of the staging copies for the table at ``path``, with a marker for each step that is complete."""
    return os.path.join(staging_root, f"replace-{hashlib.sha256(path.encode()).hexdigest()[:16]}")


def finish_overwrite(spark: SparkSession, path: str, staging_root: str) -> None:
    """Complete a replacement of the table at ``path`` that stopped during its last write, if there is one."""
    folder = _replacements(path, staging_root)
    names = set(list_names(spark, folder))
    for name in sorted(names):
        run, step = os.path.splitext(name)
        if step == ".staged" and not run.startswith("_") and f"{run}.done" not in names:
            spark.read.parquet(os.path.join(folder, run)).write.mode("overwrite").parquet(path)
            write_marker(spark, os.path.join(folder, f"{run}.done"), path)


def overwrite_dataset(df: DataFrame, path: str, staging_root: str) -> DataFrame:
    """Replace the table at ``path`` with ``df``, which may be derived from it.

    ``df`` is first written in full to a staging copy; only then is the target overwritten from that copy. A
    stop before the second write leaves the old table intact. After a stop during it, `finish_overwrite`
    completes the table from the staging copy; call it before reading a table that is to be replaced.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex[:12]
    staging = os.path.join(_replacements(path, staging_root), run)
    df.write.parquet(staging)
    write_marker(spark, f"{staging}.staged", path)
    finish_overwrite(spark, path, staging_root)
    return spark.read.parquet(path)
