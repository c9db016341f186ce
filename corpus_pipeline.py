"""From raw documents to token ids: five stages, each written down before the next one reads it.

    from corpus_pipeline import run
    ids = run(spark, "/data/tables")  # reads <root>/documents.parquet

Every stage takes all documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_bpe import ByteBpe
from tessera.llm.language_id import UNKNOWN, LanguageId
from tessera.llm.line_dedup import drop_repeated_lines
from tessera.llm.near_duplicates import group_near_duplicates
from tessera.llm.queries import documents, vocabulary
from tessera.llm.source_mix import mixed_documents
from tessera.llm.texts import write_down
from tessera.session import run_folder

#: Name of the column of row numbers, from the first stage until near-duplicates are gone. If documents have
#: such a column, the name is longer by underscores.
ROW = "row_number"


def free_name(name: str, taken: list[str]) -> str:
    while name in taken:
        name += "_"
    return name


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told; those that are null or have no letter go.

    Languages are learnt from the documents' own labels. Without any label, all documents stay. Each gets a
    row number, since ids may be null or repeated; once written down, it tells documents apart.
    """
    model = LanguageId(docs)
    known = docs.where(model.identify(F.col("text"))["lang_pred"] != UNKNOWN) if model.languages else docs
    return known.withColumn(free_name(ROW, docs.columns), F.monotonically_increasing_id())


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the long lines that five or more of them hold, but for the last that does."""
    # Other columns travel in one, so that none clashes with those that the lines bring.
    rows = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rows = rows.withColumn("row", F.col("row").dropFields("_", "text"))
    lines = drop_repeated_lines(rows, carry=["row"])
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return lines.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the least id; one without an id only if none has any."""
    row = max((c for c in docs.columns if c.rstrip("_") == ROW), key=len)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row)
    groups = group_near_duplicates(docs.select(place.alias("place"), "text"), key="place")
    # Written down, so that Spark knows how many there are before it decides whether to shuffle the texts.
    kept = write_down(groups.where("kept").select(f"place.{row}"))
    return docs.join(kept, row, "left_semi").drop(row)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in mixing order, some left out and some repeated, so that sources have their target weights."""
    return mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    bpe = ByteBpe(spark, vocabulary("byte_bpe_multi_50k.tiktoken"))
    encoded = docs.select("doc_id", "source", "text", bpe.round_trip(F.col("text")).alias("of"))
    encoded = encoded.select("doc_id", "source", "text", "of.*")
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "source", "ids", F.size("ids").cast("long").alias("n_tokens"), same.alias("decodes"))


STAGES = [
    ("known language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; their tables are written to the shared work folder.

    Further columns, whatever their names, stay until the last stage. Repeated rows are near-duplicates of each
    other, so one of them stays. Rows with a null id are kept apart like any others.
    """
    docs, folder = documents(spark, root), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
