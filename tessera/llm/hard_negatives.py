"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Scores are exact inner products of whole numbers. For every eight dimensions an anchor has a table of the sums
of all subsets of its components. A candidate's components are packed as bit planes, one byte for eight
dimensions, which index the tables; the sums of the planes, shifted and added, are the scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.texts import Shared, write_down
from tessera.session import run_folder

#: Anchors that a task scores at once. More anchors take further passes over the rows, so tables stay bounded.
ANCHORS_AT_ONCE = 4096
SCALE = 256
_ROWS, _ANCHORS = 256, 256  # a block of scores that stays in the processor's cache

_PLACES = "anchor int, slot int, score long, id long"
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """Rounded down 256-fold components, one row a vector, cut or filled with zeros to ``width``."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if len(values) and np.abs(values).max() >= 2.0**62:
        raise ValueError("vector components are too large for exact scores")
    out = np.zeros((len(sizes), width), np.int64)
    inside = np.arange(sizes.max(initial=0)) < sizes[:, None]
    rows, columns = np.nonzero(inside)
    kept = columns < width
    out[rows[kept], columns[kept]] = values[kept]
    return out


class SubsetSums:
    """Tables of anchors, from which scores of any candidates are added up."""

    def __init__(self, anchors: np.ndarray):
        n, width = anchors.shape
        filled = np.zeros((n, -(-width // 8) * 8), np.int64)
        filled[:, :width] = anchors
        self.reach = int(np.abs(filled).sum(axis=1).max(initial=0))
        kind = np.int32 if self.reach < 2**31 else np.int64
        self.tables = []  # for each block of anchors and eight dimensions: subset by anchor
        for start in range(0, n, _ANCHORS):
            block = filled[start : start + _ANCHORS].T.astype(kind)
            groups = []
            for eight in block.reshape(-1, 8, block.shape[1]):
                sums = np.zeros((256, block.shape[1]), kind)
                for bit, component in enumerate(eight):
                    sums[1 << bit : 2 << bit] = sums[: 1 << bit] + component
                groups.append(sums)
            self.tables.append(groups)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Inner product of each row with each anchor."""
        # Two's complement: all planes count as powers of two, the highest one as a negative power.
        planes = 1 + max(int(rows.max(initial=0)).bit_length(), int(-1 - rows.min(initial=0)).bit_length() if rows.min(initial=0) < 0 else 0)
        if self.reach << planes >= 2**63:
            raise ValueError("vector components are too large for exact scores")
        kind = np.int32 if self.reach << planes < 2**31 else np.int64
        packed = [np.packbits((rows >> plane & 1).astype(np.uint8), axis=1, bitorder="little") for plane in range(planes)]
        out = []
        for groups in self.tables:
            total = np.zeros((len(rows), groups[0].shape[1] if groups else 0), kind)
            for plane in reversed(range(planes)):
                total <<= 1
                for group, sums in enumerate(groups):
                    found = sums.take(packed[plane][:, group], axis=0)
                    total = total - found if plane == planes - 1 else np.add(total, found, out=total)
            out.append(total)
        return np.concatenate(out, axis=1)


class Leaders:
    """The best ``size`` rows of each group so far: higher scores first, then smaller ids; equal rows count once."""

    def __init__(self, n_groups: int, size: int):
        self.size = size
        self.floor = np.full(n_groups, np.iinfo(np.int64).min)  # a score below it can't enter the group any more
        self.group, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))

    def offer(self, group: np.ndarray, score: np.ndarray, id_: np.ndarray) -> None:
        if not len(group):
            return
        rows = np.stack([np.concatenate(pair) for pair in ((self.group, group), (self.score, score), (self.id, id_))])
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        rows = rows[:, np.concatenate(([True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)))]
        starts = np.flatnonzero(np.concatenate(([True], rows[0, 1:] != rows[0, :-1])))
        rank = np.arange(rows.shape[1]) - np.repeat(starts, np.diff(np.append(starts, rows.shape[1])))
        self.group, self.score, self.id = rows[:, rank < self.size]
        last = rank == self.size - 1
        self.floor[rows[0, last]] = rows[1, last]


def _search(shared: Shared, limits: np.ndarray | None, size: int):
    """An Arrow function that gives each anchor's leaders among the rows of a task.

    Without limits they are rows of the anchor's label, else rows of other labels whose score lies within the
    limits of a slot, ``limits[0, anchor, slot]`` to ``limits[1, anchor, slot]``.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, ids, labels, width = shared.get()
        slots = 1 if limits is None else limits.shape[2]
        leaders = Leaders(len(ids) * slots, size)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                own, label, vectors = batch.slice(start, _ROWS).columns
                own, label = own.to_numpy(), label.to_numpy()
                scores = sums.scores(whole_numbers(vectors, width))
                same = label[:, None] == labels
                for slot in range(slots):
                    floor = leaders.floor[slot::slots]
                    if limits is None:
                        fits = same & (own[:, None] != ids) & (scores >= floor)
                    else:
                        fits = ~same & (scores >= np.maximum(floor, limits[0, :, slot])) & (scores <= limits[1, :, slot])
                    row, anchor = np.nonzero(fits)
                    leaders.offer(anchor * slots + slot, scores[row, anchor].astype(np.int64), own[row])
        yield pa.RecordBatch.from_arrays(
            [pa.array((leaders.group // slots).astype(np.int32)), pa.array((leaders.group % slots).astype(np.int32)),
             pa.array(leaders.score), pa.array(leaders.id)], ["anchor", "slot", "score", "id"])

    return search


def _leaders(rows: DataFrame, search, size: int) -> DataFrame:
    """The best rows of each anchor and slot over all tasks, with their rank from 1."""
    found = rows.mapInArrow(search, _PLACES).repartition("anchor", "slot").distinct()
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def _model(ids: np.ndarray, labels: np.ndarray, components: np.ndarray):
    return SubsetSums(components), ids, labels, components.shape[1]


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 10,
                        low: int = 30, high: int = 90) -> DataFrame:
    """Negatives of each anchor and each of its positives, by rank.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are ignored. A row's score is its
    inner product with the anchor, on components times 256, rounded down. Positives are the best rows of the
    anchor's label but for itself. Negatives are the best rows of other labels that score from ``low`` to
    ``high`` percent of the positive. Ties go to the smaller id.

    Rows with a null id, label, vector or component, or one that is not finite, take no part. Rows equal in all
    columns count once, an id with several vectors has each of them as a row, and a shorter vector counts as
    ended by zeros. Gives ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    anchors = write_down(rows.where(is_anchor).distinct())
    passes = -(-anchors.count() // ANCHORS_AT_ONCE)
    path = run_folder(spark, "hard_negatives")
    spark.createDataFrame([], _RESULT).write.parquet(path)
    for turn in range(passes):
        chosen = anchors.where(F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(passes)) == turn).toArrow()
        if not chosen.num_rows:
            continue
        ids, labels = chosen["vec_id"].to_numpy(), chosen["label"].to_numpy()
        embedding = chosen["embedding"].combine_chunks()
        width = max(1, int(np.diff(embedding.offsets.to_numpy()).max()))
        shared = Shared(spark, _model, ids, labels, whole_numbers(embedding, width))
        positives = _leaders(rows, _search(shared, None, n_positives), n_positives).toPandas()
        limits = np.stack([np.ones((len(ids), n_positives), np.int64), np.zeros((len(ids), n_positives), np.int64)])
        at = positives["anchor"].to_numpy(), positives["rank"].to_numpy() - 1
        score = positives["score"].to_numpy()
        limits[0][at], limits[1][at] = -(-low * score // 100), high * score // 100
        negatives = _leaders(rows, _search(shared, limits, n_negatives), n_negatives)
        known = spark.createDataFrame(
            [(int(a), int(r) - 1, int(ids[a]), int(i), int(s)) for a, r, i, s in zip(positives["anchor"], positives["rank"], positives["id"], score)],
            "anchor int, slot int, anchor_id long, positive_id long, positive_score long")
        negatives.join(known, ["anchor", "slot"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(path)
    return spark.read.schema(_RESULT).parquet(path)
