"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random

import pytest

from pagewatch.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(counts: dict[str, int]) -> set[tuple]:
    near = {a: [b for b in counts if one_apart(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


@pytest.mark.parametrize("batch", [5, 10_000])
def test_variants_match_a_plain_version(spark, batch):
    rng = random.Random(batch)
    counts = {"aaaa": 5, "aaa": 20, "aaaaa": 9, "aab": 10, "ab": 40, "x": 1, "y": 2, "é": 4, "ée": 8, "b" * 70: 3, "b" * 71: 6, "b" * 69 + "c": 12}
    counts |= {"".join(rng.choices("abé", k=rng.randint(1, 6))): rng.randint(1, 60) for _ in range(150)}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        df = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, id string")
        got = spelling.spelling_variants(df).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(counts) and set(map(tuple, got)) == plain(counts)


def test_words_of_odd_texts(spark):
    texts = ["École ÉCOLE école", "Hello, hello-HELLO", "hello1hello", None, "", "abc " * 9, "x" * 5000, "straße ßßßßß"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {tuple(r) for r in spelling.word_counts(docs, min_count=1).collect()}
    assert got == {("École", 2), ("école", 1), ("hello", 5), ("x" * 5000, 1), ("straße", 1), ("ßßßßß", 1)}
    assert spelling.word_counts(docs).collect() == [("hello", 5)]


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
