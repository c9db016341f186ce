"""Feature selection by repeated forest fits against shuffled shadow copies (Boruta).

Kursa and Rudnicki (2010): every candidate gets a shadow copy whose values
are permuted, which keeps its distribution but breaks any link with the
label.  A candidate scores a hit in a round when its importance beats the
best shadow.  After all rounds one binomial test on the hit count, corrected
for the number of candidates, decides whether a candidate is reliably better
(confirmed), reliably worse (rejected) or undecided (tentative).

Rows are numbered once in a random but fixed order and dealt into blocks by a
permutation of these numbers, so each block is a random part of the table.  In
each round the rows of a block take their shadow values from each other.

The forests of all rounds grow together, one level of all their trees in each
pass over the table: tasks add up the label by node, feature and bin, and only
the merged sums decide the splits.  A round thus costs no pass and no shuffle
of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import rank_within
from tessera.session import collect_if_small, cut_lineage, ship_library

#: Rows whose shadows are drawn from each other.
ROWS_PER_BLOCK = 25_000
#: Tasks of a pass at most: each sends the sums of all trees, whatever the number of its rows.
MAX_TASKS = 96
#: Feature values are told apart by so many bins, whose bounds come from the first rows of the random order.
BINS = 32
ROWS_FOR_BINS = 10_000


def binomial_tail(hits: int, n: int, upper: bool) -> float:
    """P(X >= hits) when ``upper`` else P(X <= hits), X ~ Binomial(n, 1/2)."""
    ks = range(hits, n + 1) if upper else range(0, hits + 1)
    return sum(math.comb(n, k) for k in ks) / 2.0 ** n


def decide(hits: int, rounds: int, candidates: int = 1, alpha: float = 0.05) -> str:
    """Two-sided binomial test of the hit rate against 1/2, corrected for testing several candidates."""
    p = 2.0 * candidates * min(binomial_tail(hits, rounds, True), binomial_tail(hits, rounds, False))
    if p < alpha:
        return "confirmed" if hits * 2 > rounds else "rejected"
    return "tentative"


def permuted(number: Column, n: int, rng: np.random.Generator) -> Column:
    """A permutation of the numbers from 0 to ``n - 1``: a random multiple, plus a random shift, modulo ``n``."""
    most = max(2, min(n, (1 << 62) // max(n, 1)))
    factor = int(rng.integers(1, most))
    while math.gcd(factor, n) != 1:
        factor = int(rng.integers(1, most))
    return (number * F.lit(factor) + F.lit(int(rng.integers(0, n)))) % F.lit(n)


def bin_bounds(values: np.ndarray) -> np.ndarray:
    """Upper bounds of all bins but the last: every value if they are few, else quantiles."""
    distinct = np.unique(values)
    if len(distinct) > BINS:
        distinct = np.unique(np.quantile(values, np.arange(1, BINS + 1) / BINS, method="lower"))
    return distinct[:-1]


def drawn_features(seed: int, r: int, level: int, trees: int, features: int) -> np.ndarray:
    """The random third of the features that each node of a level may split on, by tree and node."""
    order = np.random.default_rng([seed, r, level]).random((trees, 2 ** level, features)).argsort(axis=2)
    return order[:, :, :-(-features // 3)]


def node_sums(own: np.ndarray, label: np.ndarray, block: int, r: int, seed: int, splits: list[tuple[np.ndarray, np.ndarray]],
              trees: int) -> np.ndarray:
    """Rows and label sums of one block in round ``r``, by tree, node, drawn feature and bin.

    ``own`` holds the bins of the candidates by row; ``splits`` the feature and highest left bin of every node
    so far, by level.  Trees weigh rows by Poisson draws, which stand for drawing rows with replacement.
    """
    n, level = len(own), len(splits)
    both = np.hstack([own, own[np.random.default_rng([seed, r, block]).permutation(n)]])
    flat, width, size = both.ravel(), both.shape[1], 2 ** level * BINS
    drawn = drawn_features(seed, r, level, trees, width)
    times = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(8)]), np.arange(65536) / 65536, side="right")
    sums = np.empty((trees, 2 ** level, drawn.shape[2], BINS, 2))
    for t in range(trees):
        weight = times[np.random.default_rng([seed, r, block, t]).integers(0, 65536, n, dtype=np.uint16)]
        rows = np.flatnonzero(weight > 0)
        weight, at, node = weight[rows].astype(float), rows * width, np.zeros(len(rows), dtype=np.int64)
        weighed = weight * label[rows]
        for feature, cut in splits:
            node = 2 * node + (flat[at + feature[t][node]] > cut[t][node])
        for k in range(drawn.shape[2]):
            cell = node * BINS + flat[at + drawn[t, :, k][node]]
            sums[t, :, k, :, 0] = np.bincount(cell, weight, size).reshape(-1, BINS)
            sums[t, :, k, :, 1] = np.bincount(cell, weighed, size).reshape(-1, BINS)
    return sums


def best_splits(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drawn feature, highest left bin and gain of the best split of every node, by tree and node.

    The gain is the fall of the sum of squared errors; it is 0 for a node that no split improves.
    """
    left = sums.cumsum(axis=3)
    total = left[:, :, :, -1:, :]
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[..., 1] ** 2 / left[..., 0] + right[..., 1] ** 2 / right[..., 0] - total[..., 1] ** 2 / total[..., 0]
    gain = np.where((left[..., 0] > 0) & (right[..., 0] > 0), gain, 0.0).reshape(*sums.shape[:2], -1)
    best = gain.argmax(axis=2)
    return best // BINS, best % BINS, np.maximum(gain.max(axis=2), 0.0)


def forest_importances(blocks: DataFrame, features: int, rounds: int, trees: int, max_depth: int, seed: int) -> np.ndarray:
    """Importance of every feature and then of every shadow in the forest of each round; a round's add up to 1."""
    splits: dict[int, list] = {r: [] for r in range(1, rounds + 1)}
    alive = {r: np.ones((trees, 1), dtype=bool) for r in splits}
    gains = np.zeros((rounds, trees, 2 * features))
    for level in range(max_depth):
        shape = (trees, 2 ** level, -(-2 * features // 3), BINS, 2)

        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums: dict[int, np.ndarray] = {}
            for pdf in batches:
                for block, own, label in pdf.itertuples(index=False, name=None):
                    own, label = np.frombuffer(own, np.uint8).reshape(-1, features), np.frombuffer(label)
                    for r, so_far in splits.items():
                        sums[r] = sums.get(r, 0.0) + node_sums(own, label, block, r, seed, so_far, trees)
            for r, s in sums.items():
                yield pd.DataFrame({"round": [r], "sums": [s.tobytes()]})

        def decide_splits(pdf: pd.DataFrame) -> pd.DataFrame:
            found = best_splits(sum(np.frombuffer(s).reshape(shape) for s in pdf["sums"]))
            return pd.DataFrame([[pdf["round"].iloc[0], *[x.ravel() for x in found]]], columns=["round", "drawn", "cut", "gain"])

        merged = blocks.mapInPandas(add_up, "round int, sums binary").groupBy("round").applyInPandas(
            decide_splits, "round int, drawn array<long>, cut array<long>, gain array<double>")
        for r, drawn, cut, gain in collect_if_small(merged, rounds, "the splits of a level"):
            drawn, cut, gain = (np.array(x).reshape(trees, -1) for x in (drawn, cut, gain))
            feature = np.take_along_axis(drawn_features(seed, r, level, trees, 2 * features), drawn[:, :, None], axis=2)[:, :, 0]
            split = alive[r] & (gain > 0)
            np.add.at(gains[r - 1], (np.arange(trees)[:, None], feature), np.where(split, gain, 0.0))
            splits[r].append((feature, cut))
            alive[r] = split.repeat(2, axis=1)
    by_tree = gains.sum(axis=2, keepdims=True)
    shares = np.divide(gains, by_tree, out=np.zeros_like(gains), where=by_tree > 0).sum(axis=1)
    total = shares.sum(axis=1, keepdims=True)
    return np.divide(shares, total, out=np.zeros_like(shares), where=total > 0)


def boruta(df: DataFrame, label: str, categorical: list[str], numeric: list[str], rounds: int = 20,
           trees: int = 20, max_depth: int = 4, alpha: float = 0.05, seed: int = 40) -> list[dict]:
    """Boruta decisions for every candidate: feature, decision, hits, rounds, mean importance, rank.

    Categorical candidates enter the forest as their frequency-ordered level
    index.  The rows must have no null or NaN in label and candidates.
    """
    candidates = categorical + numeric
    work = cut_lineage(df.select(label, *candidates))
    if categorical:
        idx = StringIndexer(inputCols=categorical, outputCols=[f"{c}__i" for c in categorical], stringOrderType="frequencyDesc")
        work = idx.fit(work).transform(work).withColumns({c: F.col(f"{c}__i") for c in categorical})
    own = [f"_{i}" for i in range(len(candidates))]
    values = work.select(F.col(label).cast("double").alias("_label"), *[F.col(c).cast("double").alias(o) for c, o in zip(candidates, own)])
    order = F.xxhash64(F.lit(seed), "_label", *own)
    base = rank_within(values.withColumn("_order", order), ["_order", "_label", *own], [], "_at").withColumn("_at", F.col("_at") - 1)
    n = base.count()
    found = np.zeros((rounds, 2 * len(candidates)))
    if n:
        first = np.array(collect_if_small(base.where(F.col("_at") < ROWS_FOR_BINS).select("_label", *own), ROWS_FOR_BINS, "the rows for bins"))
        middle, bounds = float(np.median(first[:, 0])), [bin_bounds(x) for x in first[:, 1:].T]

        def pack(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values("_to")
            bins = np.column_stack([np.searchsorted(b, pdf[o]) for b, o in zip(bounds, own)]).astype(np.uint8)
            return pd.DataFrame({"block": [pdf["_block"].iloc[0]], "own": [bins.tobytes()], "label": [(pdf["_label"].to_numpy() - middle).tobytes()]})

        ship_library(df.sparkSession)
        to = permuted(F.col("_at"), n, np.random.default_rng(seed))
        dealt = base.select(to.alias("_to"), "_label", *own).withColumn("_block", F.floor(F.col("_to") / ROWS_PER_BLOCK))
        blocks = cut_lineage(dealt.groupBy("_block").applyInPandas(pack, "block long, own binary, label binary"))
        blocks = cut_lineage(blocks.repartitionByRange(min(MAX_TASKS, -(-n // ROWS_PER_BLOCK)), "block"))
        found = forest_importances(blocks, len(candidates), rounds, trees, max_depth, seed)
    best_shadow = found[:, len(candidates):].max(axis=1)
    hits = {c: int((found[:, i] > best_shadow).sum()) for i, c in enumerate(candidates)}
    importance = {c: float(found[:, i].sum()) for i, c in enumerate(candidates)}
    rows = [dict(feature=c, decision=decide(hits[c], rounds, len(candidates), alpha) if n else "tentative", hits=hits[c], rounds=rounds,
                 mean_importance=importance[c] / rounds) for c in candidates]
    rejected = sorted([x for x in rows if x["decision"] == "rejected"],
                      key=lambda x: (-x["hits"], -x["mean_importance"], x["feature"]))
    for x in rows:
        x["rank"] = 1 if x["decision"] == "confirmed" else 2 if x["decision"] == "tentative" else 0
    for i, x in enumerate(rejected):
        x["rank"] = 3 + i
    return rows
