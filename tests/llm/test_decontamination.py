"""Benchmark search against a comparison of every window with every item."""

from __future__ import annotations

import pickle
import random

import numpy as np

from pagewatch.llm import decontamination as dc


def plain_matches(text, items):
    words, found = dc.words_of(text), {}
    for item_id, item in items:
        wanted = dc.words_of(item)
        if not wanted:
            continue
        size = min(len(wanted), len(words))
        scores = [dc.weighted_similarity(words[i : i + size], wanted) for i in range(len(words) - size + 1)] if size else []
        if max(scores, default=0) >= dc.SIMILARITY:
            found[item_id] = max(scores)
    return found


def test_matches_every_window_comparison(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(words, k=k))) for i, k in enumerate([1, 3, 5, 6, 12, 40, 40, 90, 300])]
    items += [(20, None), (21, " ?! "), (22, items[5][1] + " w1 w2"), (23, "w1 w1 w1 w1 w1 w1 w1 w1")]
    texts = [None, "", "...", "w1 " * 500]
    for _, item in items[2:9] * 6:
        copy = item.split()
        for _ in range(rng.choice([0, 0, 1, 2])):
            copy[rng.choice([0, -1, rng.randrange(len(copy))])] = rng.choice(words)
        around = [" ".join(rng.choices(words, k=rng.choice([0, 1, 200]))) for _ in range(2)]
        texts.append(f"{around[0]}\n{' '.join(copy).upper()}, {around[1]}")
    texts += [" ".join(items[7][1].split()[:80]), " ".join(items[7][1].split()[:60])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = {(d, i): round(s, 9) for d, t in enumerate(texts) for i, s in plain_matches(t, items).items()}
    assert len(expected) > 30
    for block_chars in (dc.BLOCK_CHARS, 500):
        got = dc.find_items(docs, bench, block_chars=block_chars).collect()
        assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in got} == expected
        assert len(got) == len(expected)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert dc.find_items(docs, items).count() == 0
    bench = spark.createDataFrame([(1, "a b"), (None, "a")], "item_id long, text string")
    assert dc.find_items(docs.limit(0), bench).count() == 0


def test_the_index_misses_nothing_within_the_radius_and_leaves_most_items_out():
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(5000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=60))) for i in range(1500)]
    index = pickle.loads(pickle.dumps(dc.ItemIndex(items, dc.SIMILARITY, dc.SHINGLE_WORDS)))
    shares, similar, caught = [], 0, 0
    for at, (_, item) in enumerate(items[:400]):
        words = item.split()
        start = rng.randrange(60)
        words[start : start + rng.choice([1, 2])] = ["changed"]
        own = np.uint64(dc._fingerprint(words, dc.SHINGLE_WORDS))
        found = index.candidates(own)
        assert set(np.flatnonzero(np.bitwise_count(index.prints ^ own) <= dc.MAX_BITS)) <= set(found)
        shares.append(len(found) / len(items))
        if dc.weighted_similarity(words, item.split()) >= dc.SIMILARITY:
            similar += 1
            caught += (int(index.prints[at]) ^ int(own)).bit_count() <= dc.MAX_BITS
    assert similar > 300 and caught == similar
    assert np.mean(shares) < 0.45
