"""SimHash near-duplicates against a brute-force version on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from pagewatch.llm import near_dedup
from pagewatch.llm.simhash import fingerprint


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and label[a] < label[b]:
                    label[b], changed = label[a], True
    return label


TEXTS = ["", None, " \n\t", "one", "One two", "a b c d", "a b c d e f", "É a\x85b c d e", "x " * 3000, "\x1c a b"]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_matches_plain_version(text):
    got = fingerprint(None if text is None else text.encode(), 4)
    assert got % 2**64 == plain_fingerprint(text)


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(25):
        base = rng.choices(words, k=rng.choice([3, 30, 300]))
        for _ in range(rng.choice([1, 2, 5])):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            rows += [" ".join(copy), " ".join(base)]
    rows += TEXTS
    ids = rng.sample(range(10_000), len(rows))
    df = spark.createDataFrame([(i, t, 0, "x") for i, t in zip(ids, rows)], "doc_id long, text string, fingerprint int, id string")
    got = near_dedup.near_duplicates(df).collect()
    prints = {i: plain_fingerprint(t) for i, t in zip(ids, rows)}
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == plain_components(prints, 4)
    assert all(len(r.fingerprint) == 16 for r in got)


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4, 7])
def test_sharded_trees_lose_no_link(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    centres = rng.integers(0, 2**64, 400, dtype=np.uint64)
    near = centres.copy()
    for bit in rng.permuted(np.tile(np.arange(64), (400, 1)), axis=1)[:, :max_bits].T:
        near ^= np.uint64(1) << bit.astype(np.uint64)
    dense = centres[0] ^ rng.integers(0, 512, 300, dtype=np.uint64)
    values = np.unique(np.concatenate([centres, near, dense]))
    df = spark.createDataFrame([(i, int(v)) for i, v in enumerate(values.view(np.int64))], "id long, fingerprint long")
    links = near_dedup.linked_pairs(df, max_bits, shard_rows=100).collect()
    parent = list(range(len(values)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        assert (int(values[a]) ^ int(values[b])).bit_count() <= max_bits
        parent[find(a)] = find(b)
    close = np.argwhere(np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits)
    assert all(find(a) == find(b) for a, b in close)


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert near_dedup.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a"), (3, "b c"), (3, "b c"), (9, "b c")]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(3, 3), (3, 3), (9, 3)]


def test_shards_of_a_million_fingerprints_are_even():
    rng = np.random.default_rng(9)
    values = rng.integers(0, 2**64, 1_000_000, dtype=np.uint64)
    values[:300_000] = values[0] ^ (np.uint64(1) << rng.integers(0, 64, (300_000, 9), dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    masks, radius = near_dedup._masks(near_dedup.MAX_BITS)
    planned = near_dedup.SHARD_ROWS
    splits, shards = near_dedup.plan_shards(values[::4], masks[0], radius, planned / 4)
    sizes = {}
    for shard, rows in near_dedup.dealt_rows(values, masks[0], radius, splits):
        sizes[shard] = len(rows)
    assert len(sizes) <= shards and max(sizes.values()) <= 3 * planned
    assert sum(sizes.values()) <= 4 * len(values)
