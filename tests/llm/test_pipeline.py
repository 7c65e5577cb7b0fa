"""The corpus pipeline on made-up documents: every stage's decision takes effect."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pagewatch.llm import queries

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    rng = random.Random(8)
    parts = {"en": ["the", "ing", "tion", "wh", "and"], "fr": ["eau", "que", "é", "oi", "les"]}

    def prose(lang, size=80):
        return " ".join("".join(rng.choices(parts[lang], k=rng.choice([2, 3, 4]))) for _ in range(size))

    rows = [(i, prose(lang), lang, "s") for i, lang in enumerate(["en", "fr"] * 60)]
    item = prose("en", 30)
    rows += [
        (200, "12 34 !?", "en", "s"), (201, None, None, None), (202, "", "fr", None), (203, rows[3][1], "fr", "s"), (204, rows[2][1].upper(), "en", "s"),
        (205, f"{prose('en')} {item} {prose('en')}", "en", "s"), (206, prose("en") + " password=7f3a91bc55de0 " + prose("en"), None, "s"),
    ]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_take_effect(spark, root):
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    assert sorted(got) == [*range(120), 206]
    text = spark.createDataFrame([(got[206].piece_ids,)], "ids array<int>").select(
        queries.pieces.decode_column(F.col("ids"), queries.piece_model())
    ).first()[0]
    assert "[SECRET]" in text and "7f3a" not in text
    assert all(r.n_pieces == len(r.piece_ids) > 0 for r in got.values())


def test_stages_keep_the_columns_and_take_empty_tables(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs.limit(0), root)
        assert found.count() == 0, name
        assert name == "pieces" or found.columns == docs.columns
