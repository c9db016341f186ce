"""Order baskets and product reviews: item sets bought together, rules, and review sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import patterns
from tessera.operators.text import sentiment_scores
from tessera.sources.io import read_table


def order_baskets(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "basket_lines").select("order_id", "item")
    return patterns.baskets(lines, "order_id", "item")


def frequent_item_sets(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most frequent item sets found in at least a tenth of order baskets."""
    return patterns.frequent_itemsets(order_baskets(spark, root), support=0.1, top=100)


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules with confidence at least 0.9 from the frequent item sets of order baskets."""
    return patterns.association_rules(order_baskets(spark, root), support=0.1, confidence=0.9)


def basket_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Items that the rules of confidence 0.9 or more expect in an order's basket and that it lacks."""
    return patterns.suggested_items(order_baskets(spark, root), "order_id", support=0.1, confidence=0.9)


def review_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Negative, neutral and positive shares and the 0..1 compound score of every review."""
    reviews = read_table(spark, root, "reviews").select("review_id", "text")
    lexicon = read_table(spark, root, "lexicon")
    return sentiment_scores(reviews, "review_id", "text", lexicon)


_FREQUENT_SETS_CTE = """
WITH RECURSIVE lines AS (
  SELECT DISTINCT order_id, lower(regexp_replace(item, '^\\s+|\\s+$', '', 'g')) AS item
  FROM basket_lines WHERE item IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM lines),
c AS (SELECT greatest(2, floor(0.1 * n))::BIGINT AS c, n FROM n),
single AS (SELECT item, list(order_id ORDER BY order_id) AS baskets FROM lines GROUP BY item),
sets AS (
  SELECT [item] AS items, item AS last, baskets FROM single, c WHERE len(baskets) >= c.c AND c.n >= 2
  UNION ALL
  SELECT list_append(s.items, o.item), o.item, list_intersect(s.baskets, o.baskets)
  FROM sets s JOIN single o ON o.item > s.last, c
  WHERE len(list_intersect(s.baskets, o.baskets)) >= c.c)
"""

FREQUENT_ITEM_SETS_SQL = _FREQUENT_SETS_CTE + """
SELECT items, len(baskets)::BIGINT AS freq FROM sets
ORDER BY freq DESC, len(items), array_to_string(items, ',') LIMIT 100
"""

ASSOCIATION_RULES_SQL = _FREQUENT_SETS_CTE + """,
f AS (SELECT items, len(baskets) AS freq FROM sets),
r AS (SELECT list_filter(f.items, lambda x: x <> b.item) AS antecedent, b.item AS consequent, f.freq
      FROM f, unnest(f.items) AS b(item) WHERE len(f.items) >= 2)
SELECT r.antecedent, r.consequent, r.freq / a.freq AS confidence,
       (r.freq / a.freq) / (s.freq / c.n) AS lift, r.freq / c.n AS support
FROM r JOIN f a ON a.items = r.antecedent JOIN f s ON s.items = [r.consequent], c
WHERE r.freq / a.freq >= 0.9
"""


REVIEW_SENTIMENT_SQL = """
WITH v AS (SELECT map_from_entries(list({'key': lower(token), 'value': weight})) AS m FROM lexicon WHERE kind = 'valence'),
b AS (SELECT map_from_entries(list({'key': lower(token), 'value': weight})) AS m FROM lexicon WHERE kind = 'booster'),
g AS (SELECT coalesce(list(lower(token)), []) AS l FROM lexicon WHERE kind = 'negator'),
t AS (SELECT review_id, text IS NULL AS is_null,
             coalesce(regexp_extract_all(lower(text), '[\\p{L}'']+'), []) AS toks FROM reviews),
s AS (SELECT review_id, is_null, toks,
        list_transform(toks, lambda tok, i:
          CASE WHEN map_extract_value(v.m, tok) IS NULL THEN NULL ELSE
            (CASE WHEN map_extract_value(v.m, tok) <> 0 THEN
               map_extract_value(v.m, tok) + sign(map_extract_value(v.m, tok)) * (
                 coalesce(CASE WHEN i > 1 THEN map_extract_value(b.m, toks[i - 1]) END, 0)
               + coalesce(CASE WHEN i > 2 THEN map_extract_value(b.m, toks[i - 2]) END, 0)
               + coalesce(CASE WHEN i > 3 THEN map_extract_value(b.m, toks[i - 3]) END, 0))
             ELSE map_extract_value(v.m, tok) END)
            * CASE WHEN (i > 1 AND list_contains(g.l, toks[i - 1])) OR (i > 2 AND list_contains(g.l, toks[i - 2]))
                        OR (i > 3 AND list_contains(g.l, toks[i - 3])) THEN -0.74 ELSE 1 END
          END) AS scores
      FROM t, v, b, g),
p AS (SELECT review_id, is_null,
        coalesce(list_sum(list_transform(list_filter(scores, lambda x: x > 0), lambda x: x + 1)), 0) AS pp,
        coalesce(list_sum(list_transform(list_filter(scores, lambda x: x < 0), lambda x: abs(x) + 1)), 0) AS nn,
        len(toks) - len(list_filter(scores, lambda x: x IS NOT NULL AND x <> 0)) AS zz,
        coalesce(list_sum(list_filter(scores, lambda x: x IS NOT NULL)), 0) AS ss
      FROM s)
SELECT review_id,
  CASE WHEN is_null THEN NULL WHEN pp + nn + zz > 0 THEN nn / (pp + nn + zz) ELSE 0.0 END AS neg,
  CASE WHEN is_null THEN NULL WHEN pp + nn + zz > 0 THEN zz / (pp + nn + zz) ELSE 0.0 END AS neu,
  CASE WHEN is_null THEN NULL WHEN pp + nn + zz > 0 THEN pp / (pp + nn + zz) ELSE 0.0 END AS pos,
  CASE WHEN is_null THEN NULL ELSE (ss / sqrt(ss * ss + 15) + 1) / 2 END AS compound
FROM p
"""


BASKET_SUGGESTIONS_SQL = f"""
WITH baskets AS (SELECT order_id, list(DISTINCT lower(regexp_replace(item, '^\\s+|\\s+$', '', 'g'))) AS items
                 FROM basket_lines WHERE item IS NOT NULL GROUP BY order_id)
SELECT order_id, consequent AS item, max(confidence) AS confidence, count(*) AS n_rules
FROM baskets, ({ASSOCIATION_RULES_SQL}) rules
WHERE list_has_all(items, antecedent) AND NOT list_contains(items, consequent)
GROUP BY order_id, consequent
"""
