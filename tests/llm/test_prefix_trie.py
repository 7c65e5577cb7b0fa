"""The prefix trie against a plain one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from pagewatch.llm import prefix_trie


def plain(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
            sum(not children[n] for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("shard_bytes", [250, 2**20])
def test_nodes_match_a_plain_trie(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(prefix_trie, "SHARD_BYTES", shard_bytes)
    rng = random.Random(shard_bytes)
    # Made-up turns: few different ones, so that conversations share beginnings.
    turns = [("user", "hi"), ("assistant", "hé"), ("", ""), ("user", "x" * 30)]
    conversations = {i: rng.choices(turns, [6, 3, 1, 1], k=rng.choice([0, 1, 2, 3, 5])) for i in rng.sample(range(1000), 120)}
    conversations |= {2000 + i: conversations[min(conversations)] for i in range(30)} | {5000: turns * 20}
    rows = [
        (conv, None if i == 0 else i, role or None, text or None, "extra")
        for conv, found in conversations.items() for i, (role, text) in enumerate(found)
    ]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie.prefix_trie(df, ids).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain(conversations)


def test_tables_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(turns).count() == 0
    got = prefix_trie.prefix_trie(turns, spark.createDataFrame([(7,), (5,)], "conv_id long")).collect()
    assert list(map(tuple, got)) == [(5, 0, None, 2, 0, 1, 0, hashlib.sha256(b"5,7").hexdigest())]


def test_missing_ids_and_repeated_rows(spark):
    rows = [(None, 0, "user", "a"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a")]
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert set(map(tuple, got)) == plain({1: [("user", "a")] * 2, 2: [("user", "a")]})
