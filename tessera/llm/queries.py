"""The corpus jobs over `<root>/documents.parquet`, one result row for each document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_bpe import ByteBpe
from tessera.llm.fill_in_middle import fill_in_middle, restore
from tessera.llm.fingerprints import compare_with_next
from tessera.llm.language_id import LanguageId
from tessera.llm.line_dedup import drop_repeated_lines
from tessera.llm.near_duplicates import group_near_duplicates
from tessera.llm.passages import drop_repeated_passages
from tessera.llm.personal_data import PATTERNS, find_personal_data
from tessera.llm.quality import text_quality
from tessera.llm.source_mix import mix_sources
from tessera.llm.token_counts import count_tokens
from tessera.llm.toxicity import Toxicity

CONTEXT_TOKENS = 512


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document, and whether it outgrows a context of 512 tokens."""
    counts = count_tokens(documents(spark, root), vocabulary("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of each document as a digest, and the digest of the bytes decoded from them."""
    bpe = ByteBpe(spark, vocabulary("byte_bpe_multi_50k.tiktoken"))
    encoded = documents(spark, root).select("doc_id", bpe.round_trip(F.col("text")).alias("of")).select("doc_id", "of.*")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of each document before and after removing those that five or more documents repeat."""
    lines = drop_repeated_lines(documents(spark, root))
    return lines.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources, weighted 3, 1, 2 in turn, takes."""
    return mix_sources(documents(spark, root)).drop("times")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, tokenizer fertility and verdict of each document."""
    return text_quality(documents(spark, root), vocabulary("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learnt from three quarters of them; the rest is held out."""
    docs = documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    named = docs.select("doc_id", held_out.alias("held_out"), LanguageId(docs.where(~held_out)).identify(F.col("text")).alias("of"))
    return named.select("doc_id", "held_out", "of.*")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learnt from four fifths of the labels; the rest is held out."""
    docs, labels = documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = Toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each document, and its likeness to an edited copy and to the next document."""
    found = compare_with_next(documents(spark, root))
    return found.withColumn("edited_text", F.sha2("edited_text", 256)).withColumnRenamed("edited_text", "edited_sha256")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates that each document belongs to, and whether it is the one to keep."""
    return group_near_duplicates(documents(spark, root))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document before and after removing passages of 50 words that earlier documents hold."""
    found = drop_repeated_passages(documents(spark, root))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Places of personal data in each document: identifiers by kind, then the words that disclose one."""
    found = find_personal_data(documents(spark, root))
    place = lambda i: F.concat_ws(":", i["kind"], i["start"], i["end"])
    words = F.transform("words", lambda w: F.struct(w["start"], F.lit(9).alias("rank"), w["end"], F.lit("word").alias("kind")))
    ranks = F.create_map(*[F.lit(x) for pair in zip(PATTERNS, range(len(PATTERNS))) for x in pair])
    base = F.transform("identifiers", lambda i: F.struct(i["start"], ranks[i["kind"]].alias("rank"), i["end"], i["kind"]))
    counts = [F.size(F.filter("identifiers", lambda i: i["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select(
        "doc_id", *counts,
        F.sha2(F.array_join(F.transform("identifiers", place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform(F.array_sort(F.concat(base, words)), place), ",").alias("spans"),
    )


def document_fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Each document cut at two line ends and rearranged for fill-in-the-middle training, and restored again."""
    cut = documents(spark, root).select("doc_id", fill_in_middle(spark, F.col("doc_id"), F.col("text")).alias("of")).select("doc_id", "of.*")
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
