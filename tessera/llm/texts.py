"""Helpers of the Arrow functions: texts of a batch in bounded blocks, and one copy of a model per worker."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.session import run_folder

SPACE = b" \t\n\v\f\r"
BLOCK_BYTES = 4 << 20


#: Texts in one Arrow batch. The usual ten thousand would fill a worker's memory where texts are long.
BATCH_TEXTS = 500


def bound_batches(spark: SparkSession) -> None:
    """Let the session send no more than 500 rows at once to Python, for this and later jobs."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_TEXTS:
        spark.conf.set(setting, BATCH_TEXTS)


def blocks(column: pa.Array) -> Iterator[list[bytes]]:
    """The texts of a binary column in order, a few megabytes at a time; null counts as empty."""
    block: list[bytes] = []
    size = 0
    for value in column:
        text = value.as_py() or b""
        block.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def read_file(path: str) -> bytes:
    """A vocabulary file, read once where the job is planned and then sent to the tasks with it."""
    with open(path, "rb") as file:
        return file.read()


def write_down(df: DataFrame) -> DataFrame:
    """The same rows, cut from their lineage by a compressed table in the shared folder.

    Where neighbouring rows are alike, it takes a fraction of the room of a checkpoint.
    """
    path = run_folder(df.sparkSession, "rows")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def written_meanwhile(df: DataFrame) -> Iterator[DataFrame]:
    """Like `write_down`, for rows that are needed within a block only: their table is removed at its end."""
    path = run_folder(df.sparkSession, "rows")
    df.write.option("compression", "zstd").parquet(path)
    try:
        yield df.sparkSession.read.parquet(path)
    finally:
        folder = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


class Shared:
    """A model that is built once in each Python worker from a bounded, broadcast description."""

    _built: dict[Any, Any] = {}

    def __init__(self, spark: SparkSession, build, *parts):
        self.build, self.parts = build, spark.sparkContext.broadcast(parts)
        self.key = (spark.sparkContext.applicationId, self.parts._jbroadcast.id() if self.parts._jbroadcast else id(self))

    def __getstate__(self):
        return {"build": self.build, "parts": self.parts, "key": self.key}

    def get(self):
        if self.key not in self._built:
            self._built.clear()
            self._built[self.key] = self.build(*self.parts.value)
        return self._built[self.key]


def groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.Table]:
    """The rows of each group, from batches sorted by their first ``n_keys`` integer columns without nulls."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table]).combine_chunks()
        if table.num_rows == 0:
            continue
        keys = np.stack([table.column(k).to_numpy() for k in range(n_keys)])
        starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
        for start, end in zip(starts, starts[1:]):
            yield table.slice(start, end - start)
        held = table.slice(starts[-1])
    if held is not None:
        yield held
