"""Which hashes may occur in more than one row of a table, by two Bloom filters of bounded size.

The first filter holds what was seen once, the second what was seen again. Both are cut into slices by
the hash, so that tasks build them together: each task sends the bit positions it set, by slice, and
whoever owns a slice moves a bit into the second filter when it is set again. Only the second filter is
needed afterwards. Its size is fixed: on larger tables it passes more hashes that occur once, never
fewer that repeat, so the exact step that follows stays right and only has more to read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import Shared

SLICE_BITS = 16  # positions in a slice fit two bytes
PROBES = 3
#: 2^12 slices of 2^16 bits: 32 MB, at its best up to some 70 million distinct hashes.
DEFAULT_SLICES = 1 << 12
#: 8 MB for keys to be looked up, at its best up to some 17 million.
KEY_SLICES = 1 << 10


#: Tasks that put the filters together; each holds its share of the slices in memory.
MERGE_TASKS = 64


def _place(hashes: np.ndarray, slices: int) -> tuple[np.ndarray, np.ndarray]:
    """Slice of each hash, and its three bit positions there."""
    positions = np.stack([hashes >> np.uint64(s) for s in (0, 16, 32)], axis=1).astype(np.uint16)
    return ((hashes >> np.uint64(48)) % np.uint64(slices)).astype(np.int32), positions


class Repeats:
    """The second filter: tells for each hash whether it may have been seen twice."""

    def __init__(self, slices: int, bits: bytes):
        self.slices = slices
        self.bits = np.frombuffer(bits, np.uint8).reshape(slices, -1)

    def may_repeat(self, hashes: np.ndarray) -> np.ndarray:
        at, positions = _place(hashes, self.slices)
        found = np.ones(len(hashes), bool)
        for p in positions.T:
            found &= (self.bits[at, p >> np.uint16(3)] >> (p & np.uint16(7)).astype(np.uint8)) & 1 == 1
        return found


def seen_twice(
    texts: DataFrame, hashes_of: Callable[[bytes], np.ndarray], slices: int = DEFAULT_SLICES
) -> Shared:
    """Filter of the hashes that `hashes_of` gives for two or more rows of a one-column binary table.

    `hashes_of` returns each hash of a row once, as unsigned 64-bit numbers.
    """

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [hashes_of(t.as_py()) for batch in batches for t in batch.column(0) if t.is_valid]
        found = np.concatenate(found) if found else np.empty(0, np.uint64)
        at, own = _place(found, slices)
        order = np.argsort(at, kind="stable")
        starts = np.flatnonzero(np.diff(at[order], prepend=-1))
        packed = [part.tobytes() for part in np.split(own[order], starts[1:])] if len(starts) else []
        yield pa.record_batch([pa.array(at[order][starts]), pa.array(packed, pa.binary())], ["slice", "positions"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                seen = times.setdefault(at, np.zeros(1 << SLICE_BITS, np.uint8))
                counts = np.bincount(np.frombuffer(packed.as_buffer(), np.uint16), minlength=1 << SLICE_BITS)
                np.minimum(seen + np.minimum(counts, 2).astype(np.uint8), 2, out=seen)
        twice = [np.packbits(seen == 2, bitorder="little").tobytes() for seen in times.values()]
        yield pa.record_batch([pa.array(list(times), pa.int32()), pa.array(twice, pa.binary())], ["slice", "bits"])

    sent = texts.mapInArrow(positions, "slice int, positions binary")
    bits = bytearray(slices << SLICE_BITS >> 3)
    width = 1 << SLICE_BITS >> 3
    for at, part in sent.repartition(MERGE_TASKS, "slice").mapInArrow(merged, "slice int, bits binary").collect():
        bits[at * width : (at + 1) * width] = part
    return Shared(texts.sparkSession, Repeats, slices, bytes(bits))


def only_among(rows: DataFrame, keys: DataFrame, key: str, slices: int = KEY_SLICES) -> DataFrame:
    """The rows whose `key` may be in `keys`: all that are, and few others.

    Ahead of a join with few keys, it spares the shuffle of all other rows.
    """
    hashed = F.xxhash64(key)
    # Each hash counts twice, so the filter of what was seen again holds every key.
    held = seen_twice(keys.select(hashed.cast("string").cast("binary")), lambda h: np.full(2, int(h), np.int64).view(np.uint64), slices)

    @F.pandas_udf("boolean")
    def may_be_held(hashes: pd.Series) -> pd.Series:
        return pd.Series(held.get().may_repeat(hashes.to_numpy().view(np.uint64)))

    return rows.where(may_be_held(hashed))
