"""Corpus jobs: each takes a session and a data folder and returns a DataFrame.

They bind the operators of this package to the folder's `documents`, `pages`
and `benchmark` tables with production parameters. Every job reads its whole
table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewatch.llm import decontamination, html_text, language, line_dedup, near_dedup, pieces, quality_rules, secrets, url_filter, warc
from pagewatch.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items found in documents, one row per document and item."""
    return decontamination.find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC and report each record as read back."""
    folder = warc.archive_pages(read_table(spark, root, "pages"))
    return warc.read_archives(spark, folder, payloads=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, root, "pages")
    found = pages.select("page_id", "url", html_text.main_text_column(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def held_out(doc_id: str) -> Column:
    """True for the quarter of documents kept out of training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_model(docs: DataFrame) -> language.Network:
    """A network trained on the labelled documents that are not held out."""
    return language.fit(docs.filter(~held_out("doc_id")))


def language_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, with the share of belief in it."""
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), language.language_column(F.col("text"), language_model(docs)).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def piece_model() -> pieces.PieceModel:
    """The SentencePiece model of the folder that TOKENIZER_DIR names."""
    return pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its exact text."""
    model = piece_model()
    encoded = read_table(spark, root, "documents").select("doc_id", "text", pieces.encode_column(F.col("text"), model).alias("piece_ids"))
    return encoded.select(
        "doc_id", "piece_ids", F.size("piece_ids").cast("long").alias("n_pieces"),
        (pieces.decode_column(F.col("piece_ids"), model) == F.col("text")).alias("decodes"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document, by fixed rules and a list learned from `labels`."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    rules = quality_rules.fit(docs, read_table(spark, root, "labels"))
    return quality_rules.judged(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def _is_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span.kind == kind


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets found in every document: counts, all spans, and a digest of the fixed ones."""
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", secrets.spans_column(F.col("text"), secrets.fit(docs)).alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    counts = [
        F.size(F.filter("spans", _is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")
    ]
    fixed = F.filter("spans", lambda s: s.kind != "tagged")
    return found.select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by its host's trust."""
    return url_filter.judged_urls(read_table(spark, root, "pages"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses because ten documents or more share them, and a digest of the rest."""
    kept = line_dedup.without_repeated_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
