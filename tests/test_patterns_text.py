"""Item sets, rules and sentiment against brute force written out in Python."""

import math
import re

import pytest

from tessera.operators import patterns
from tessera.operators.text import sentiment_scores
from tessera.plans import baskets as bj


def _brute_sets(baskets, support=0.1):
    n = len(baskets)
    c = max(2, math.floor(support * n))
    items = sorted({i for b in baskets for i in b})
    out, size = {}, 1
    frontier = [(i,) for i in items]
    while frontier:
        nxt = []
        for s in frontier:
            k = sum(1 for b in baskets if set(s) <= b)
            if k >= c:
                out[s] = k
                nxt.extend(s + (i,) for i in items if i > s[-1])
        frontier = nxt
        size += 1
    return out


def _baskets(spark, root):
    rows = spark.read.parquet(f"{root}/basket_lines.parquet").select("order_id", "item").collect()
    b = {}
    for r in rows:
        if r["item"] is not None:
            b.setdefault(r["order_id"], set()).add(r["item"].strip().lower())
    return [s for s in b.values() if s]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_frequent_sets_match_brute_force(spark, folder, request):
    root = request.getfixturevalue(folder)
    want = _brute_sets(_baskets(spark, root))
    ranked = sorted(want.items(), key=lambda kv: (-kv[1], len(kv[0]), ",".join(kv[0])))[:100]
    got = [(tuple(r["items"]), r["freq"]) for r in bj.frequent_item_sets(spark, root).collect()]
    assert got == [(k, v) for k, v in ranked]


def test_rules_match_brute_force(spark, sf001):
    b = _baskets(spark, sf001)
    sets = _brute_sets(b)
    n = len(b)
    want = {}
    for s, k in sets.items():
        if len(s) < 2:
            continue
        for cons in s:
            ante = tuple(i for i in s if i != cons)
            conf = k / sets[ante]
            if conf >= 0.9:
                want[(ante, cons)] = (conf, conf / (sets[(cons,)] / n), k / n)
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["confidence"], r["lift"], r["support"])
           for r in bj.association_rules(spark, sf001).collect()}
    assert set(got) == set(want)
    for key in want:
        assert got[key] == pytest.approx(want[key])


def test_repeated_items_and_tiny_inputs(spark):
    # Made-up baskets for the test: repeated items, case and space variants, nulls.
    lines = spark.createDataFrame(
        [(1, "Tea "), (1, "tea"), (1, "cake"), (2, " TEA"), (2, None), (2, "cake"), (3, "jam")],
        "order_id long, item string")
    b = patterns.baskets(lines, "order_id", "item")
    got = {tuple(r["items"]): r["freq"] for r in patterns.frequent_itemsets(b).collect()}
    assert got == {("tea",): 2, ("cake",): 2, ("cake", "tea"): 2}
    one = spark.createDataFrame([(1, "tea")], "order_id long, item string")
    assert patterns.frequent_itemsets(patterns.baskets(one, "order_id", "item")).count() == 0


def _brute_sentiment(text, lex):
    if text is None:
        return None
    toks = [t for t in re.findall(r"(?:[^\W\d_]|')+", text.lower())]
    scores = []
    for i, t in enumerate(toks):
        if lex.get(t, (None,))[0] != "valence":
            scores.append(None)
            continue
        v = lex[t][1]
        prev = toks[max(0, i - 3):i]
        if v != 0:
            v += sum(math.copysign(1, v) * lex[p][1] for p in prev if lex.get(p, (None,))[0] == "booster")
        if any(lex.get(p, (None,))[0] == "negator" for p in prev):
            v *= -0.74
        scores.append(v)
    s = sum(x for x in scores if x is not None)
    pos = sum(x + 1 for x in scores if x is not None and x > 0)
    neg = sum(abs(x) + 1 for x in scores if x is not None and x < 0)
    neu = sum(1 for x in scores if x is None or x == 0)
    total = pos + neg + neu
    comp = (s / math.sqrt(s * s + 15) + 1) / 2
    if total == 0:
        return (0.0, 0.0, 0.0, comp)
    return (neg / total, neu / total, pos / total, comp)


def test_sentiment_matches_brute_force(spark, sf001, odd):
    for root in (sf001, odd):
        lex_rows = spark.read.parquet(f"{root}/lexicon.parquet").collect()
        lex = {r["token"]: (r["kind"], r["weight"]) for r in lex_rows}
        reviews = spark.read.parquet(f"{root}/reviews.parquet").select("review_id", "text")
        texts = {r["review_id"]: r["text"] for r in reviews.collect()}
        got = {r["review_id"]: r for r in bj.review_sentiment(spark, root).collect()}
        assert set(got) == set(texts)
        for k, text in texts.items():
            want = _brute_sentiment(text, lex)
            row = got[k]
            if want is None:
                assert row["neg"] is None and row["compound"] is None
            else:
                assert (row["neg"], row["neu"], row["pos"], row["compound"]) == pytest.approx(want, abs=1e-12)


def test_sentiment_rules_on_made_up_texts(spark):
    # Made-up texts and lexicon for the test.
    lex = spark.createDataFrame([("good", "valence", 2.0), ("very", "booster", 0.5), ("not", "negator", -0.7),
                                 ("isn't", "negator", -0.7)], "token string, kind string, weight double")
    texts = spark.createDataFrame([(1, "Very GOOD!!"), (2, "it isn't good"), (3, ""), (4, None), (5, "😀 good\t")],
                                  "id long, text string")
    got = {r["id"]: r for r in sentiment_scores(texts, "id", "text", lex).collect()}
    s1 = 2.5
    assert got[1]["compound"] == pytest.approx((s1 / math.sqrt(s1 * s1 + 15) + 1) / 2)
    assert got[2]["neg"] > 0 and got[2]["pos"] == 0
    assert (got[3]["neg"], got[3]["neu"], got[3]["pos"], got[3]["compound"]) == (0.0, 0.0, 0.0, 0.5)
    assert got[4]["compound"] is None
    assert got[5]["pos"] == pytest.approx(3.0 / 3.0)
