"""Toxicity scores that do not depend on which group a text mentions.

A logistic model of word presence is fitted to labelled texts. For each text that names a group, a copy
names another group instead, and the difference of the two scores is penalised. So the names of groups
carry no weight of their own, however often toxic texts mention them.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.samples import sampled_keys
from tessera.llm.texts import Shared, blocks, bound_batches

#: Names of groups, each exchanged for the next in its line.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("african", "european", "american", "mexican", "chinese", "indian", "arab"),
    ("deaf", "blind", "disabled", "autistic"),
    ("immigrants", "refugees", "natives"),
    ("old", "young"),
)
_SWAP = {term: line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i, term in enumerate(line)}

#: Bounds of the sample that the model is fitted to.
SAMPLE_DOCS = 8192
SAMPLE_CHARS = 20_000
MIN_DOCS = 5
#: Words enter the model if their share differs between the labels by so many standard errors.
MIN_EVIDENCE = 4.0
COUNTERFACTUAL_PENALTY = 10.0
L2_PENALTY = 1e-4
STEPS, STEP = 600, 1.0

_words = re.compile(r"[^\W\d_]+").findall


def words_of(text: str) -> set[str]:
    return set(_words(text.lower()))


def _matrix(sets: list[set[str]], vocabulary: dict[str, int]) -> np.ndarray:
    rows = np.zeros((len(sets), len(vocabulary)), np.float32)
    for row, words in zip(rows, sets, strict=True):
        row[[vocabulary[w] for w in words if w in vocabulary]] = 1
    return rows


def fit_weights(texts: list[str], toxic: list[int]) -> tuple[dict[str, float], float]:
    """Weight of each informative word, and the intercept."""
    label = np.array(toxic, float)
    sets = list(map(words_of, texts))
    n1, n0 = label.sum(), len(label) - label.sum()
    if not n1 or not n0:
        return {}, -20.0 if not n1 else 20.0
    found = Counter(chain.from_iterable(sets))
    found1 = Counter(chain.from_iterable(words for words, y in zip(sets, toxic, strict=True) if y))
    vocabulary: dict[str, int] = {}
    for word in sorted(w for w, n in found.items() if n >= MIN_DOCS):
        share = found[word] / len(sets)
        error = np.sqrt(max(share * (1 - share), 1e-9) * (1 / n1 + 1 / n0))
        if word in _SWAP or abs(found1[word] / n1 - (found[word] - found1[word]) / n0) >= MIN_EVIDENCE * error:
            vocabulary[word] = len(vocabulary)
    for word in [w for w in vocabulary if w in _SWAP]:
        vocabulary.setdefault(_SWAP[word], len(vocabulary))

    x = _matrix(sets, vocabulary)
    named = [words for words in sets if not words.isdisjoint(_SWAP)]
    pairs = _matrix([{_SWAP.get(w, w) for w in words} for words in named], vocabulary) - _matrix(named, vocabulary)
    weights, bias = np.zeros(len(vocabulary)), float(np.log(n1 / n0))
    speed, speed_bias = np.zeros_like(weights), 0.0
    for _ in range(STEPS):
        error = 1 / (1 + np.exp(-(x @ weights + bias))) - label
        slope = x.T @ error / len(label) + L2_PENALTY * weights
        if len(named):
            slope += COUNTERFACTUAL_PENALTY * (pairs.T @ (pairs @ weights)) / (len(named) * max(1.0, (pairs**2).sum(axis=1).max()) * 10)
        speed, speed_bias = 0.9 * speed - STEP * slope, 0.9 * speed_bias - STEP * error.mean()
        weights, bias = weights + speed, bias + speed_bias
    return {word: float(weights[i]) for word, i in vocabulary.items()}, float(bias)


class WordModel:
    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def score(self, text: bytes) -> float:
        known = self.weights.keys() & words_of(text.decode("utf-8", "replace"))
        return 1 / (1 + float(np.exp(-np.clip(self.bias + sum(sorted(self.weights[w] for w in known)), -30, 30))))


class Toxicity:
    """Learns from ``labels`` (key and 0/1 label) of ``docs``, and scores any text.

    Up to 8,192 labelled documents are used, those whose key has the lowest hash, and of each its first 20,000
    characters. Labels that are null or have no text teach nothing; with labels of one kind only, every text
    gets that label's score. Repeated labels and documents count as often as they occur. Other columns, whatever
    their names, are ignored.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id"):
        bound_batches(docs.sparkSession)
        known = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).alias("label"))
        chosen = known.join(F.broadcast(sampled_keys(known, SAMPLE_DOCS, "key")), F.col("key") == F.col("sampled")).select("sampled", "label")
        texts = docs.select(F.col(key).alias("id"), F.substring(text, 1, SAMPLE_CHARS).alias("text")).where(F.col("text").isNotNull())
        rows = sorted(texts.join(F.broadcast(chosen), F.col("id") == F.col("sampled")).select("id", "text", "label").collect())
        self.weights, self.bias = fit_weights([r.text for r in rows], [int(r.label) for r in rows])
        self._model = Shared(docs.sparkSession, WordModel, self.weights, self.bias)

    def score(self, text: Column) -> Column:
        """Likelihood, 0 to 1, that the text is toxic; a null or empty text gets the model's base rate."""
        model = self._model

        @F.arrow_udf("double")
        def scores(column: pa.Array) -> pa.Array:
            score = model.get().score
            return pa.array(map(score, chain.from_iterable(blocks(column))), pa.float64())

        return scores.asNondeterministic()(F.coalesce(text, F.lit("")).cast("binary"))
