"""Frequent item sets and association rules over baskets, on MLlib's parallel FP-growth."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalised_item(c: str | Column) -> Column:
    """Item text without surrounding white space, in lower case."""
    x = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(x, r"^\s+|\s+$", ""))


def baskets(lines: DataFrame, basket: str, item: str) -> DataFrame:
    """One row per basket with at least one item: the set of its normalised items.

    Null items are ignored; repeated items and copied lines count once.
    """
    items = lines.select(F.col(basket), normalised_item(item).alias("_item")).where(F.col("_item").isNotNull())
    return items.groupBy(basket).agg(F.collect_set("_item").alias("items"))


def support_count(n: int, support: float) -> int:
    """Baskets an item set needs: ``max(2, floor(support * n))``."""
    return max(2, int(math.floor(support * n)))


def fit_patterns(b: DataFrame, support: float = 0.1, confidence: float = 0.9) -> tuple[FPGrowthModel | None, int, int]:
    """FP-growth with a count threshold ``c = max(2, floor(support * n))``.

    MLlib keeps sets whose count reaches ``ceil(minSupport * n)``; passing
    ``(c - 0.5) / n`` makes that exactly ``c``.  Returns the model (None when
    there are fewer than two baskets), ``n`` and ``c``.
    """
    n = b.count()
    c = support_count(n, support)
    if n < 2:
        return None, n, c
    fp = FPGrowth(itemsCol="items", minSupport=(c - 0.5) / n, minConfidence=confidence)
    return fp.fit(b), n, c


def frequent_itemsets(b: DataFrame, support: float = 0.1, top: int | None = 100) -> DataFrame:
    """Frequent sets with their basket counts, most frequent first (then smaller, then by items)."""
    spark = b.sparkSession
    model, _, _ = fit_patterns(b, support)
    if model is None:
        return spark.createDataFrame([], "items array<string>, freq long")
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))
    ordered = sets.orderBy(F.col("freq").desc(), F.size("items").asc(), F.array_join("items", ",").asc())
    return ordered.limit(top) if top is not None else ordered


def association_rules(b: DataFrame, support: float = 0.1, confidence: float = 0.9) -> DataFrame:
    """Rules ``A => b`` with one consequent item and confidence at least ``confidence``."""
    spark = b.sparkSession
    model, _, _ = fit_patterns(b, support, confidence)
    if model is None:
        return spark.createDataFrame(
            [], "antecedent array<string>, consequent string, confidence double, lift double, support double")
    rules = model.associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        F.col("confidence").cast("double"), F.col("lift").cast("double"), F.col("support").cast("double"),
    )


def suggested_items(b: DataFrame, basket: str, support: float = 0.1, confidence: float = 0.9) -> DataFrame:
    """Items that the rules expect in a basket and that it lacks: ``(basket, item, confidence, n_rules)``.

    A rule applies to a basket that holds its whole antecedent but not its consequent; ``confidence`` is the
    highest among the ``n_rules`` that suggest the item.  Rules are looked up by the antecedent's rarest item,
    so a basket meets only rules of which it holds that one.
    """
    counts = b.select(F.explode("items").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    rules = association_rules(b, support, confidence).select("antecedent", "consequent", "confidence")
    keyed = rules.select("*", F.explode("antecedent").alias("key")).join(counts, "key")
    index = keyed.groupBy("antecedent", "consequent", "confidence").agg(F.min_by("key", F.struct("n", "key")).alias("key"))
    met = b.select(basket, "items", F.explode("items").alias("key")).join(index, "key")
    holds = F.size(F.array_intersect("antecedent", "items")) == F.size("antecedent")
    applying = met.where(holds & ~F.array_contains("items", F.col("consequent")))
    return applying.groupBy(basket, F.col("consequent").alias("item")).agg(
        F.max("confidence").alias("confidence"), F.count(F.lit(1)).alias("n_rules"))
