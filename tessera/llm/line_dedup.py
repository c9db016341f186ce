"""Removal of lines that many documents repeat, such as menus, licence notes and cookie notices.

Two Bloom filters find the lines that may repeat. Only those are shuffled, as digests, to be counted
exactly and to choose the one document that keeps the line. Texts move once, to meet their decisions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh3_128_digest

from tessera.llm.seen_twice import seen_twice
from tessera.llm.texts import SPACE, bound_batches
from tessera.session import cut_lineage


def _key(line: bytes, min_chars: int) -> bytes | None:
    """The line without outer white space and with A-Z in lower case; None if it is too short to count."""
    key = line.strip(SPACE)
    if len(key) < min_chars or (not key.isascii() and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return key.lower()


def _digests(text: bytes, min_chars: int) -> np.ndarray:
    """A row of two 64-bit numbers for each distinct long line."""
    keys = {key for line in text.split(b"\n") if (key := _key(line, min_chars)) is not None}
    return np.frombuffer(b"".join(map(xxh3_128_digest, keys)), np.int64).reshape(-1, 2)


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 5,
    min_chars: int = 40,
    text: str = "text",
    key: str = "doc_id",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``key, kept_text, n_lines, n_dropped`` and the columns in ``carry`` for every row of ``docs``.

    Lines are compared without outer ASCII white space and with A-Z in lower case. A line of at least
    ``min_chars`` code points that at least ``min_docs`` rows hold is dropped everywhere but in the rows of
    the largest key that holds it. All other lines stay, joined by line feeds. A null or empty text is one
    empty line. Rows with equal keys count as separate documents and share their keys' decisions; a null
    key is smaller than any other. Other columns are ignored. An empty table gives an empty result.
    """
    bound_batches(docs.sparkSession)
    raw = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"), F.struct(F.lit(0), *carry).alias("carried"))
    repeats = seen_twice(raw.select("text"), lambda t: _digests(t, min_chars)[:, 0].view(np.uint64))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        may_repeat = repeats.get().may_repeat
        for batch in batches:
            found = []
            for t in batch.column(1):
                lines = _digests(t.as_py(), min_chars)
                found.append(lines[may_repeat(lines[:, 0].view(np.uint64))])
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            lines = np.concatenate([*found, np.empty((0, 2), np.int64)])
            columns = [batch.column(0).take(pa.array(rows)), pa.array(lines[:, 0]), pa.array(lines[:, 1])]
            yield pa.record_batch(columns, ["id", "line", "check"])

    schema = StructType([raw.schema["id"], StructField("line", LongType()), StructField("check", LongType())])
    lines = raw.select("id", "text").mapInArrow(suspects, schema)
    counted = lines.groupBy("line", "check").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper"))
    # Written down, so that the join sees a plain table and can split a line that very many documents hold.
    repeated = cut_lineage(counted.where(F.col("n") >= min_docs).drop("n"))
    losing = lines.join(repeated, ["line", "check"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
    drops = losing.groupBy(F.col("id").alias("drop_id")).agg(F.collect_set("line").alias("drops"))

    @F.arrow_udf("struct<kept_text:string,n_lines:bigint,n_dropped:bigint>")
    def kept(texts: pa.Array, drops: pa.Array) -> pa.Array:
        out = []
        for t, gone in zip(texts, drops, strict=True):
            all_lines = t.as_py().split(b"\n")
            lines = all_lines
            if gone.is_valid:
                out_of = set(gone.as_py())
                first = lambda k: int.from_bytes(xxh3_128_digest(k)[:8], "little", signed=True)
                lines = [x for x in all_lines if (k := _key(x, min_chars)) is None or first(k) not in out_of]
            out.append((b"\n".join(lines), len(all_lines), len(all_lines) - len(lines)))
        texts, n_lines, n_dropped = zip(*out, strict=True) if out else ((), (), ())
        columns = [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
        return pa.StructArray.from_arrays(columns, ["kept_text", "n_lines", "n_dropped"])

    joined = raw.join(drops.hint("shuffle_hash"), raw["id"].eqNullSafe(drops["drop_id"]), "left")
    result = joined.select(F.col("id").alias(key), "carried", kept.asNondeterministic()("text", "drops").alias("result"))
    return result.select(key, *[F.col("carried")[name].alias(name) for name in carry], "result.*")
