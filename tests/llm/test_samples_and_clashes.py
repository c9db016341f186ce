"""Bounded samples, languages with little text, and columns whose names clash, on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm.language_id import CrossParser, LanguageId, equal_shares, normalised
from tessera.llm.samples import sampled_keys
from tessera.llm.toxicity import Toxicity

RNG = np.random.default_rng(8)


def language(letters, n=400):
    """The words of an invented language."""
    syllables = ["".join(RNG.choice(list(letters), 2)) for _ in range(30)]
    return ["".join(RNG.choice(syllables, RNG.integers(1, 5))) for _ in range(n)]


def test_no_key_is_lost_while_all_fit(spark):
    rows = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(500)] + [(None, "a")], "k long, g string")
    assert sampled_keys(rows, 500, "k").count() == 500
    assert sampled_keys(rows, 250, "k", "g").count() == 500
    few = sampled_keys(rows, 20, "k", "g").collect()
    assert len(few) == 40 and {r["n"] for r in few} == {20}


def test_shares_of_long_and_short_texts():
    assert equal_shares(["a" * 1000, "b" * 3, "c" * 1000], 103) == "a" * 50 + " bbb " + "c" * 48
    assert equal_shares([], 10) == ""


@pytest.mark.parametrize("n_words", [50, 100])
def test_a_language_with_little_sample_text_is_found(spark, n_words):
    """Two invented languages of one alphabet, one with a full sample and one with a few words."""
    known, rare = language("aeioklmnprst"), language("aeioklmnprst")
    text = lambda words, n: " ".join(RNG.choice(words, n))
    rows = [(i, text(known, 300), "known") for i in range(64)] + [(100, text(rare, n_words), "rare")]
    rows = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("sampled", F.lit(1)).withColumn("n", F.lit(1))
    model = LanguageId(rows)
    texts = [(i, text(known if i % 2 else rare, 60), "known" if i % 2 else "rare") for i in range(100)]
    named = spark.createDataFrame(texts, "i int, text string, want string").select("want", model.identify(F.col("text"))["lang_pred"].alias("got"))
    assert named.where("want = got").count() >= 95


def test_phrases_against_plain_search():
    """A phrase is the longest run that the sample holds; counted one character at a time."""
    samples = {"x": normalised("the cat sat on the mat and the rat"), "y": normalised("le chat est sur le tapis")}
    texts = ["the cat and the rat sat", "le chat", "zebra 12 zebra", "a"]

    def plainly(text, sample):
        count, phrase = 0, ""
        for c in text:
            if phrase + c in sample:
                phrase += c
            else:
                count, phrase = count + 1, c if c in sample else ""
        return count

    parser = CrossParser(samples)
    _, counts = parser.phrases([t.encode() for t in texts])
    for row, name in zip(counts, parser.languages):
        plain = [plainly(" ".join("".join(c if c.isalpha() else " " for c in t).split()), samples[name]) for t in texts]
        assert np.abs(row - plain).max() <= 1  # the last phrase may or may not count


def test_swapped_group_names_score_alike(spark):
    """Made-up insults mention one group far more often than kind texts do."""
    insults, kind = ["awful", "stupid", "filthy"], ["lovely", "clever", "gentle"]
    texts = [(i, f"those {'women' if i % 5 else 'men'} are {insults[i % 3]} people {i}", 1) for i in range(100)]
    texts += [(100 + i, f"those {'men' if i % 5 else 'women'} are {kind[i % 3]} people {i}", 0) for i in range(100)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int").withColumn("sampled", F.lit("clash"))
    model = Toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic", "sampled"))
    ask = spark.createDataFrame([("those women are people",), ("those men are people",), ("those men are filthy",), ("those women are gentle",)], "text string")
    women, men, filthy, gentle = [r[0] for r in ask.coalesce(1).select(model.score(F.col("text"))).collect()]
    assert abs(women - men) < 0.1 and filthy > 0.5 > gentle


def test_pipeline_keeps_clashing_columns(spark, tmp_path):
    words = language("aeiklmnprst")
    rows = [(i, " ".join(RNG.choice(words, 80)), "en", "ab"[i % 2], i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row_number int")
    for name in ("n_lines", "sampled", "kept_text", "carried", "row", "id", "class", "size", "n_chars"):
        docs = docs.withColumn(name, F.col("row_number"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    at = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, at, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        at = spark.read.parquet(f"{tmp_path}/{number}")
        assert set(docs.columns) <= set(at.columns)
        assert at.where("row_number <> doc_id OR n_lines <> doc_id OR sampled <> doc_id OR row <> doc_id").isEmpty()
    assert at.count() and at.columns == docs.columns
