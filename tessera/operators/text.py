"""Lexicon sentiment scoring, one map-side projection per text.

Texts are tokenised with a regular expression into arrays, and each token's
score looks back at most three tokens for boosters and negators.  The
lexicon (its size is checked) travels to the tasks, which look up all tokens
of a batch at once by hash, so scoring needs no explode, join or shuffle and
takes no longer with a large lexicon: every text is scored where it is read.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import collect_if_small

TOKEN_PATTERN = r"[\p{L}']+"
NEGATION_SCALE = -0.74
COMPOUND_ALPHA = 15.0
MAX_LEXICON = 100_000


def tokens(text: str | Column) -> Column:
    """Lower-cased maximal runs of letters (any script) and apostrophes."""
    x = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(x), F.lit(TOKEN_PATTERN), 0)


def _lookup(lexicon: dict[str, list[tuple[str, float]]]):
    """A column function from token arrays to the tokens' weights as valence, booster and negator, null if none."""
    kinds = ["valence", "booster", "negator"]
    parts = [(pa.array([k for k, _ in lexicon[kind]], pa.string()), pa.array([v for _, v in lexicon[kind]], pa.float64()))
             for kind in kinds]

    @F.arrow_udf("array<struct<valence:double,booster:double,negator:double>>")
    def weights(lists: pa.Array) -> pa.Array:
        words = lists.flatten()
        found = [values.take(pc.index_in(words, value_set=keys)) for keys, values in parts]
        starts = pc.subtract(lists.offsets, lists.offsets[0])
        return pa.ListArray.from_arrays(starts, pa.StructArray.from_arrays(found, kinds))

    return weights


def load_lexicon(lexicon: DataFrame) -> dict[str, list[tuple[str, float]]]:
    """Lexicon rows ``(token, kind, weight)`` by kind; refuses an unbounded table."""
    rows = collect_if_small(lexicon.select("token", "kind", "weight"), MAX_LEXICON, "the sentiment lexicon")
    out: dict[str, list[tuple[str, float]]] = {"valence": [], "booster": [], "negator": []}
    for r in rows:
        if r["token"] is not None and r["kind"] in out and r["weight"] is not None:
            out[r["kind"]].append((r["token"].lower(), float(r["weight"])))
    return out


def sentiment_scores(texts: DataFrame, key: str, text: str, lexicon: DataFrame, window: int = 3) -> DataFrame:
    """Rows ``(key, neg, neu, pos, compound)``, compound rescaled to 0..1.

    A valence token scores its weight v; boosters among the ``window``
    preceding tokens add ``sign(v) * weight``; a negator among them then
    multiplies the score by -0.74.  Positive and negative scores count with
    one added to their size; other tokens count as neutral.  Compound is
    ``(s / sqrt(s^2 + 15) + 1) / 2`` of the summed score s.
    """
    weights = _lookup(load_lexicon(lexicon))

    def before(arr: Column, i: Column, j: int) -> Column:
        return F.when(i - j >= 0, F.get(arr, i - j))

    def score(arr: Column):
        def one(t: Column, i: Column) -> Column:
            v = t["valence"]
            boost = F.lit(0.0)
            neg = F.lit(False)
            for j in range(1, window + 1):
                prev = before(arr, i, j)
                boost = boost + F.coalesce(prev["booster"], F.lit(0.0))
                neg = neg | prev["negator"].isNotNull()
            raw = F.when(v != 0, v + F.signum(v) * boost).otherwise(v)
            return F.when(neg, raw * NEGATION_SCALE).otherwise(raw)
        return F.transform(arr, one)

    staged = texts.select(F.col(key), F.col(text).isNull().alias("_null"), tokens(text).alias("_t"))
    staged = staged.select(key, "_null", F.size("_t").alias("_n"), weights(F.coalesce("_t", F.array().cast("array<string>"))).alias("_w"))
    staged = staged.select(key, "_null", "_n", score(F.col("_w")).alias("_s"))
    pos_part = F.aggregate(F.filter("_s", lambda x: x > 0), F.lit(0.0), lambda a, x: a + x + 1.0)
    neg_part = F.aggregate(F.filter("_s", lambda x: x < 0), F.lit(0.0), lambda a, x: a + F.abs(x) + 1.0)
    n_scored = F.size(F.filter("_s", lambda x: x.isNotNull() & (x != 0)))
    total = F.aggregate(F.filter("_s", lambda x: x.isNotNull()), F.lit(0.0), lambda a, x: a + x)
    parts = staged.select(key, "_null", pos_part.alias("P"), neg_part.alias("N"),
                          (F.col("_n") - n_scored).cast("double").alias("Z"), total.alias("s"))
    denom = F.col("P") + F.col("N") + F.col("Z")

    def share(c: str) -> Column:
        return F.when(F.col("_null"), F.lit(None).cast("double")).when(denom > 0, F.col(c) / denom).otherwise(0.0)

    compound = (F.col("s") / F.sqrt(F.col("s") * F.col("s") + COMPOUND_ALPHA) + 1.0) / 2.0
    return parts.select(
        key, share("N").alias("neg"), share("Z").alias("neu"), share("P").alias("pos"),
        F.when(F.col("_null"), F.lit(None).cast("double")).otherwise(compound).alias("compound"),
    )
