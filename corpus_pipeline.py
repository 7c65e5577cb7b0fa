"""Prepare a text corpus for training, stage by stage.

Each stage takes the documents that the one before it kept and returns what it
keeps, with the columns of `documents`; the last returns piece ids. Stages are
written and read again in between, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewatch.llm import decontamination, language, near_dedup, pieces, secrets
from pagewatch.llm.queries import language_model, piece_model
from pagewatch.session import stored
from pagewatch.sources.tables import read_table

# Below this share of belief the text is in none of the learned languages.
MIN_LANGUAGE_SCORE = 0.35


def identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter or in no learned language."""
    found = docs.withColumn("_language", language.language_column(F.col("text"), language_model(docs)))
    return found.filter(
        (F.col("_language.lang_pred") != language.UNDETERMINED) & (F.col("_language.score") >= MIN_LANGUAGE_SCORE)
    ).select(docs.columns)


def deduplicated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows without an id stay. Rows that repeat an id count as one document.
    """
    repeats = near_dedup.near_duplicates(docs).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)


def decontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain an item of the `benchmark` table."""
    leaks = decontamination.find_items(docs, read_table(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(stored(leaks, "leaks"), "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep every document, with a mask in place of each secret."""
    clean = docs.withColumn("text", secrets.redacted_column(F.col("text"), secrets.fit(docs)))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The piece ids of each document's text."""
    found = docs.select("doc_id", "lang", "source", pieces.encode_column(F.col("text"), piece_model()).alias("piece_ids"))
    return found.withColumn("n_pieces", F.size("piece_ids").cast("long"))


STAGES = [
    ("language", identified),
    ("near duplicates", deduplicated),
    ("decontamination", decontaminated),
    ("secrets", without_secrets),
    ("pieces", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the `documents` table of a data folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
