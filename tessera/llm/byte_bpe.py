"""Byte-level BPE encoding and decoding by a table of ranks.

Encoding looks a pre-token up in two tiers. A minimal perfect hash finds pre-tokens that are
themselves in the vocabulary. The others are merged from their bytes: the bytes form a linked list
and a heap gives the adjacent pair of lowest rank until no pair is in the vocabulary.
"""

from __future__ import annotations

import base64
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tessera.llm.texts import Shared, blocks, bound_batches, read_file
from tessera.llm.token_counts import MAX_REMEMBERED, SPLIT_PATTERN


class PerfectHash:
    """Gives each of n known keys its own slot below n, by hashing into buckets and displacing each bucket.

    Buckets are placed largest first. A bucket's displacement is the first that puts all its keys on free
    slots; a bucket of one key takes any free slot, stored as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        self.n = n = len(keys)
        self.n_buckets = max(1, n // 2)
        hashes = np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, n)
        buckets = (hashes % np.uint64(self.n_buckets)).astype(np.int64)
        order = np.argsort(buckets, kind="stable")
        members = np.split(order, np.cumsum(np.bincount(buckets, minlength=self.n_buckets))[:-1])
        first, step = self._parts(hashes)
        free = np.ones(n, bool)
        self.shift = [0] * self.n_buckets
        spare: list[int] | None = None
        for b in sorted(range(self.n_buckets), key=lambda b: -len(members[b])):
            own = members[b]
            if len(own) == 0:
                break
            if len(own) == 1:
                spare = np.flatnonzero(free).tolist() if spare is None else spare
                self.shift[b] = -1 - spare.pop()
                continue
            start, width = 0, 8
            while True:
                tries = np.arange(start, start + width, dtype=np.uint64)[:, None]
                slots = np.sort((first[own] + tries * step[own]) % np.uint64(n), axis=1)
                good = free[slots].all(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
                if good.any():
                    at = int(good.argmax())
                    free[slots[at]] = False
                    self.shift[b] = start + at
                    break
                start, width = start + width, 2 * width

    @staticmethod
    def _parts(hashes):
        return (hashes >> 20) & 0xFFFFFFF, (hashes >> 36) | 1

    def slot(self, key: bytes) -> int:
        """The slot of a known key; any slot for another one, so the caller compares the key kept there."""
        h = xxh3_64_intdigest(key)
        shift = self.shift[h % self.n_buckets]
        if shift < 0:
            return -1 - shift
        first, step = self._parts(h)
        return (first + shift * step) % self.n


class BytePairs:
    def __init__(self, vocabulary: bytes):
        lines = (line.split() for line in vocabulary.splitlines() if line.strip())
        self.ranks = {base64.b64decode(piece): int(rank) for piece, rank in lines}
        keys = list(self.ranks)
        self.hash = PerfectHash(keys)
        self.slots: list[tuple[bytes, int]] = [(b"", 0)] * len(keys)
        for key in keys:
            self.slots[self.hash.slot(key)] = (key, self.ranks[key])
        self.bytes_of = {rank: key for key, rank in self.ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token that is not in the vocabulary as a whole."""
        n, rank_of = len(piece), self.ranks.get
        after, before, end = list(range(1, n + 1)), list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(piece[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, stop = heappop(heap)
            right = after[i]
            if end[i] == 0 or right >= n or end[right] != stop:
                continue  # one of the two parts has been merged since
            end[i], after[i], end[right] = stop, after[right], 0
            if after[i] < n:
                before[after[i]] = i
                if (rank := rank_of(piece[i : end[after[i]]])) is not None:
                    heappush(heap, (rank, i, end[after[i]]))
            if before[i] >= 0 and (rank := rank_of(piece[before[i] : stop])) is not None:
                heappush(heap, (rank, before[i], stop))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : end[i]]])
            i = after[i]
        return ids

    def _ids(self, piece: str) -> bytes:
        raw = piece.encode()
        key, rank = self.slots[self.hash.slot(raw)]
        return np.array([rank] if key == raw else self.merge(raw), np.int32).tobytes()

    def encode(self, text: bytes) -> bytes:
        """Ids as packed 32-bit integers."""
        pieces = self.split(text.decode("utf-8", "replace"))
        known = self.known
        if len(known) > MAX_REMEMBERED:
            known.clear()
        for piece in set(pieces).difference(known):
            known[piece] = self._ids(piece)
        return b"".join(map(known.__getitem__, pieces))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


def _id_lists(packed: list[bytes]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(p) // 4 for p in packed]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), np.int32))


class ByteBpe:
    """Column functions that encode texts and decode ids by one rank file (base64 piece and rank on each line)."""

    def __init__(self, spark: SparkSession, vocabulary: str):
        bound_batches(spark)
        self._pairs = Shared(spark, BytePairs, read_file(vocabulary))

    def encode(self, text: Column) -> Column:
        """Array of ids of each text. A null or empty text has none; special strings are ordinary text."""
        pairs = self._pairs

        @F.arrow_udf("array<int>")
        def ids(column: pa.Array) -> pa.Array:
            return _id_lists([pairs.get().encode(text) for block in blocks(column) for text in block])

        # Marked as such so that the planner encodes once, however often the ids are used.
        return ids.asNondeterministic()(F.coalesce(text, F.lit("")).cast("binary"))

    def round_trip(self, text: Column) -> Column:
        """Struct of the `ids` of each text and the `decoded` bytes of these ids, in one pass."""
        pairs = self._pairs

        @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
        def both(column: pa.Array) -> pa.Array:
            model = pairs.get()
            packed = [model.encode(text) for block in blocks(column) for text in block]
            decoded = [model.decode(np.frombuffer(p, np.int32).tolist()) for p in packed]
            return pa.StructArray.from_arrays([_id_lists(packed), pa.array(decoded, pa.binary())], ["ids", "decoded"])

        return both.asNondeterministic()(F.coalesce(text, F.lit("")).cast("binary"))

    def decode(self, ids: Column) -> Column:
        """Bytes of each array of ids; null stays null, and an id outside the vocabulary fails."""
        pairs = self._pairs

        @F.arrow_udf("binary")
        def decoded(column: pa.Array) -> pa.Array:
            decode, given = pairs.get().decode, column.is_valid().to_pylist()
            values, offsets = column.values.to_numpy(), column.offsets.to_pylist()
            ends = zip(given, offsets, offsets[1:])
            return pa.array([decode(values[a:b].tolist()) if ok else None for ok, a, b in ends], pa.binary())

        return decoded(ids)
