"""Language identification: held-out accuracy, whole texts and odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagewatch.llm import language
from pagewatch.llm.queries import language_of_documents
from pagewatch.llm.sampling import passages


@pytest.fixture(scope="module")
def net():
    rng = np.random.default_rng(1)
    parts = {"aa": ["tha", "ing", "wh"], "bb": ["éau", "que", "oi"]}
    texts = [" ".join("".join(rng.choice(parts[k], 3)) for _ in range(60)) for k in ("aa", "bb") * 60]
    return language.train(texts, ["aa", "bb"] * 60)


def test_gradients_match_differences(net):
    rng = np.random.default_rng(2)
    x, y = rng.integers(0, language.SYMBOLS, (5, language.WINDOW)).astype(np.uint8), np.array([0, 1, 0, 1, 1])

    def loss():
        pooled = [
            sum(f[k][x[:, k : k + language.WINDOW - len(f) + 1]].astype(np.float64) for k in range(len(f))).max(axis=1)
            for f in net.filters
        ]
        return -np.log(net._softmax(np.concatenate(pooled, axis=1))[np.arange(5), y]).mean()

    grads = language._gradients(net, x, y)
    for w, g in zip([net.dense, net.bias, net.filters[0]], [grads[-2], grads[-1], grads[0]]):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        held, step = w[at], 1e-2
        w[at] = held + step
        up = loss()
        w[at] = held - step
        down = loss()
        w[at] = held
        assert (up - down) / (2 * step) == pytest.approx(g[at], rel=0.05, abs=1e-4)


def test_odd_rows(spark, net):
    texts = [None, "", "123 !?", "thaing wh", "éauque oi " * 5000, "thaing whwh " * 50 + "éauoi que " * 500]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    got = [tuple(r.p) for r in df.select("doc_id", language.language_column(df.text, net).alias("p")).orderBy("doc_id").collect()]
    assert [g[0] for g in got] == ["und", "und", "und", "aa", "bb", "bb"]
    assert all(0 <= g[1] <= 1 for g in got)
    assert df.limit(0).select(language.language_column(df.text, net)).count() == 0


def test_rare_languages_are_learned(spark):
    rng = np.random.default_rng(5)
    parts = {"aa": ["tha", "ing", "wh"], "bb": ["éau", "que", "oi"], "cc": ["zsk", "ług", "ywo"]}

    def prose(label):
        return " ".join("".join(rng.choice(parts[label], 3)) for _ in range(60))

    rows = [(prose(k), k) for k in ["aa", "bb"] * 1500 + ["cc"] * 30] + [(prose("cc"), "cc")] * 2000
    net = language.fit(spark.createDataFrame(rows, "text string, lang string"), language_rows=60)
    assert [found[0] for found in language.identify([prose(k) for k in parts], net, net.tables())] == list(parts)


def test_whole_texts_are_learned_from(spark):
    same = "12 tables, 34 figures. " * 200
    rows = [(f"{i} {same}" + words * 200, k) for i in range(60) for k, words in (("aa", "thaing wh "), ("bb", "éauque oi "))]
    net = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert [found[0] for found in language.identify(["thaing wh " * 50, "éauque oi " * 50], net, net.tables())] == ["aa", "bb"]
    texts = spark.createDataFrame([("",), ("é" * 300,), ("a" * 5000 + "b" * 256,)], "text string")
    got = [r.p for r in texts.select(passages(F.col("text"), 4, language.WINDOW).alias("p")).collect()]
    assert got[0] == [""] and got[1] == ["é" * 256, "é" * 44] and len(got[2]) == 4 and got[2][-1] == "b" * 256


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([("thaing wh", None), ("12 34", "aa"), (None, "bb")], "text string, lang string")
    for labelled in (df, df.limit(0)):
        found = df.select(language.language_column(df.text, language.fit(labelled)).alias("p")).collect()
        assert [tuple(r.p) for r in found] == [("und", 0.0)] * 3


def test_held_out_accuracy(spark, sf001):
    got = language_of_documents(spark, sf001)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    assert got.count() == docs.count()
    held = got.filter("held_out").join(docs, "doc_id")
    assert held.agg(F.avg(F.expr("cast(lang_pred = lang as double)"))).first()[0] >= 0.97
    assert got.filter("held_out != (crc32(cast(cast(doc_id as string) as binary)) % 4 = 2)").count() == 0


def test_numbers_that_stand_in_words_are_no_letters():
    assert not any(map(language.has_letter, ["", "½", "²", "Ⅷ", "①", "12 _ ½", "٣"]))
    assert all(map(language.has_letter, ["a", "½ é", "ª", "漢", "1x"]))
