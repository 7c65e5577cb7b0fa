"""Text statistics against a plain-Python version, and the learned list on labelled texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

from pagewatch.llm import quality_rules as q


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = list(zip(words, words[1:], words[2:]))
    often = Counter(runs)
    repeated = {j for i, r in enumerate(runs) if often[r] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_statistics_match_plain_version(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t ", "a", "a b c", "a b c a b c", "a a a a a", "x\x85y   z", "one\r\ntwo\x0bthree\x0cfour", "é😀 #*$ |<>\n\n \n#"]
    texts += ["".join(rng.choices(["a", "b", "cc", " ", " ", "\n", "\t", "#"], k=rng.randrange(400))) for _ in range(60)]
    texts += ["word and word " * 4000, " ".join(str(i % 5000) for i in range(20_000))]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, quality int")
    for r in q.judged(df, []).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(texts[r.doc_id]), texts[r.doc_id][:50]
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and r.kept == (not r.base_failed)
    assert q.judged(df.limit(0), []).count() == 0


def test_learned_list(spark):
    rng = random.Random(6)
    rows = []
    for _ in range(900):
        row = {k: rng.random() for k in q.FEATURES}
        rows.append((row, row["marks_per_word"] > 0.7 and row["chars_per_word"] < 0.5 or row["symbols_per_word"] > 0.9))
    rules = q.learn(rows)
    wrong = sum(any(all(c.holds(r) for c in rule) for rule in rules) != bad for r, bad in rows)
    assert 1 < len(rules) < 12 and wrong < 30
    assert q.learn([(r, False) for r, _ in rows]) == [] == q.learn([])


def test_labelled_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rules = q.fit(docs, labels)
    assert rules
    found = q.judged(docs, rules).join(labels, "doc_id").filter("NOT base_failed").groupBy("quality", "kept").count().collect()
    count = {(r.quality, r.kept): r["count"] for r in found}
    assert count.get((1, False), 0) <= 0.02 * count[(1, True)]
    assert count.get((0, False), 0) > count.get((0, True), 0)
