"""Document fingerprints as a homomorphic multiset hash: the sum of a wide vector for each paragraph.

The sum does not depend on the order of paragraphs, and a paragraph is added or removed by adding or
subtracting its own vector, without the rest of the text. Half of a vector's meaning is identity: four
random 64-bit lanes, added modulo 2^64. The other half is likeness: the signs that each run of three
words gives to 128 lanes, added modulo 2^32, so close texts have close sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tessera.llm.hashing import mix, window_hashes, word_hashes
from tessera.llm.texts import bound_batches

RUN = 3
_LANES = np.arange(1, 5, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_SIGN_KEYS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


class Fingerprint:
    """Sums that can be added and subtracted; `hex()` gives 1,088 digits."""

    def __init__(self, lanes: np.ndarray, signs: np.ndarray):
        self.lanes, self.signs = lanes, signs

    @classmethod
    def of(cls, text: str | bytes) -> Fingerprint:
        """Fingerprint of a text, the sum over its lines. Runs of words do not cross lines."""
        lines = (text.encode("utf-8", "replace") if isinstance(text, str) else text).split(b"\n")
        own = np.fromiter(map(xxh3_64_intdigest, lines), np.uint64, len(lines))
        lanes = mix(own[:, None] + _LANES).sum(axis=0, dtype=np.uint64)
        words = [line.split() for line in lines]
        sizes = np.array([len(w) for w in words])
        runs = window_hashes(word_hashes([w for line in words for w in line]), RUN)
        if len(runs):
            left = np.repeat(np.cumsum(sizes), sizes) - np.arange(sizes.sum())  # words from here to the end of the line
            runs = runs[left[: len(runs)] >= RUN]
        runs = np.concatenate((runs, own[(sizes > 0) & (sizes < RUN)]))  # a shorter line is one run
        signs = np.zeros(128, np.int64)
        for start in range(0, len(runs), 1 << 14):
            part = mix(runs[start : start + (1 << 14), None] ^ _SIGN_KEYS)
            signs += 2 * np.unpackbits(part.view(np.uint8), axis=1).sum(axis=0, dtype=np.int64) - len(part)
        return cls(lanes, signs.astype(np.int32))

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.lanes + other.lanes, self.signs + other.signs)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.lanes - other.lanes, self.signs - other.signs)

    def hex(self) -> str:
        return self.lanes.astype("<u8").tobytes().hex() + self.signs.astype("<i4").tobytes().hex()

    def likeness(self, other: Fingerprint) -> float:
        """Estimated share of common word runs, 0 to 1; 1 for equal fingerprints."""
        if (self.lanes == other.lanes).all() and (self.signs == other.signs).all():
            return 1.0
        a, b = self.signs.astype(float), other.signs.astype(float)
        size = a @ a + b @ b
        return float(np.clip(2 * (a @ b) / size, 0, 1)) if size else 0.0


#: Texts that follow one another are dealt to tasks in ranges of keys, so many for each shuffle partition.
RANGES_PER_PARTITION = 4


def compare_with_next(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprint each text, its edit and the next text, in descending order of an integer key.

    The edit replaces the last half of the text (rounded down, in code points) by as many code points from
    the start of the next one, or all it has; after the last text comes the first. Returns ``key, n_chars,
    edited_text, fingerprint, edited_fingerprint, near_edited, near_next`` for every row. Null texts are
    empty. Null keys come last, and equal keys follow each other in the order of their texts. Every text is
    shuffled once. Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    place = F.coalesce("id", F.lit(-(1 << 63)))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = partitions * RANGES_PER_PARTITION
    cuts = rows.agg(F.percentile_approx(place, [i / n for i in range(1, n)], 100 * n)).first()[0]
    bounds = np.unique(np.array(cuts or [], np.int64))

    @F.arrow_udf("int")
    def range_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.to_numpy(), "left").astype(np.int32))

    # The first text of a range is also sent to the range before it, whose last text it follows.
    heads = {r.at: r.head for r in rows.select(range_of(place).alias("at"), place.alias("id")).groupBy("at").agg(F.max("id").alias("head")).collect()}
    filled = sorted(heads, reverse=True)
    guests = {heads[at]: filled[i - 1] for i, at in enumerate(filled)}
    guest_ids, guest_of = np.array(sorted(guests), np.int64), np.array([guests[i] for i in sorted(guests)], np.int32)

    @F.arrow_udf("array<struct<at:int,guest:boolean>>")
    def sent_to(ids: pa.Array) -> pa.Array:
        ids = ids.to_numpy()
        found = np.minimum(np.searchsorted(guest_ids, ids), len(guest_ids) - 1)
        is_head = guest_ids[found] == ids
        own = np.searchsorted(bounds, ids, "left").astype(np.int32)
        ends = np.cumsum(1 + is_head)
        at, guest = np.repeat(own, 1 + is_head), np.zeros(ends[-1] if len(ends) else 0, bool)
        at[ends[is_head] - 1], guest[ends[is_head] - 1] = guest_of[found[is_head]], True
        items = pa.StructArray.from_arrays([pa.array(at), pa.array(guest)], ["at", "guest"])
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)), items)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        before = None  # the last text of its range so far, waiting for the next one
        for batch in batches:
            out = []
            for at, guest, i, t in zip(*batch.columns, strict=True):
                at, guest, i, t = at.as_py(), guest.as_py(), i.as_py(), t.as_py()
                if before is None and guest:
                    continue  # further texts with the key of the guest
                own = Fingerprint.of(t)
                if before is not None:
                    _, last_id, last, last_own = before
                    half = len(last) // 2
                    edited = last[: len(last) - half] + t[:half]
                    new = Fingerprint.of(edited)
                    out.append((last_id, len(last), edited, last_own.hex(), new.hex(), last_own.likeness(new), last_own.likeness(own)))
                before = None if guest else (at, i, t, own)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    dealt = rows.select("id", "text", F.explode(sent_to(place)).alias("to")).select("to.at", "to.guest", "id", "text")
    ordered = dealt.repartition(partitions, "at").sortWithinPartitions("at", "guest", F.desc_nulls_last("id"), "text")
    schema = "id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return ordered.mapInArrow(compared, schema).withColumnRenamed("id", key)
