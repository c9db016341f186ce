"""Clusters above one block of texts, against comparison of all pairs of small made-up texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import near_duplicates
from tessera.llm.near_duplicates import group_near_duplicates
from tessera.llm.seen_twice import only_among

RNG = np.random.default_rng(11)


def _shingles(text):
    words = text.lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4)) or (frozenset([tuple(words)]) if words else frozenset())


def _components(texts):
    sets = list(map(_shingles, texts))
    least = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                if least[i] != least[j] and a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                    least[i] = least[j] = min(least[i], least[j])
                    changed = True
    return least


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    monkeypatch.setattr(near_duplicates, "REPRESENTATIVES", 3)


def test_large_clusters_lose_no_link(spark, small_blocks):
    """Near copies of two texts, a chain of ever further edits, and pairs just above and just below 75 percent."""
    words = [f"w{i}" for i in range(500)]
    base = list(RNG.choice(words, 120))
    texts = []
    for _ in range(50):  # copies with a changed word or two
        copy = list(base)
        for at in RNG.integers(0, 120, RNG.integers(1, 3)):
            copy[at] = f"x{RNG.integers(1000)}"
        texts.append(" ".join(copy))
    chain = list(base)
    for i in range(25):  # each step stays like the one before, not like the first
        chain[(7 * i) % 120] = f"c{i}"
        texts.append(" ".join(chain))
    long = [f"u{i}" for i in range(104)]  # 100 shingles; n further words at the end add n to the union
    texts += [" ".join(long), " ".join(long + [f"v{i}" for i in range(33)]), " ".join(long[::-1]), " ".join(long[::-1] + [f"v{i}" for i in range(34)])]
    order = RNG.permutation(len(texts))
    texts = [texts[i] for i in order]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["component_id"] for r in group_near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == _components(texts)


def test_texts_of_a_large_cluster_move_a_bounded_number_of_times(spark, small_blocks):
    members = spark.range(4000).select(F.lit(1).cast("long").alias("cluster"), F.col("id"), F.col("id").alias("class"))
    assert near_duplicates._with_representatives(members).count() < 4000 + 2 * 3 * 500
    # All but three hang together with the first one: these three meet every block, the others only theirs.
    links = members.where("id > 3").select(F.col("id").alias("u"), F.lit(0).cast("long").alias("v"))
    left = near_duplicates._unsettled(members, links)
    assert left.where("id > 3").groupBy("id").count().where("count > 1").isEmpty()
    assert left.count() < 4000 + 3 * 502
    everything = members.where("id > 0").select(F.col("id").alias("u"), F.lit(0).cast("long").alias("v"))
    assert near_duplicates._unsettled(members, everything).isEmpty()


def test_texts_without_a_cluster_are_left_out(spark):
    """All rows whose key is asked for stay, with nulls inside the key too, and hardly any other."""
    place = F.struct(F.when(F.col("id") % 5 > 0, F.col("id")).alias("a"), F.col("id").alias("b")).alias("place")
    rows = spark.range(20_000).select("id", place)
    keys = rows.where("id % 100 = 0 OR id = 7").select("place")
    found = {r["id"] for r in only_among(rows, keys, "place").select("id").collect()}
    assert {7, *range(0, 20_000, 100)} <= found and len(found) < 250
