"""The prefix trie of conversations: which beginnings they share, and what sharing saves.

A conversation becomes a key with a code per turn (a hash of role and text, and
the text's length), so texts never travel. Equal conversations are merged. In
the sorted list of keys, those that share a prefix stand together, and the
longest common prefix (LCP) of neighbours tells where such a stretch ends. A
sparse table answers the smallest LCP of any stretch at once, so every prefix
finds both ends of its own by binary search, independently of all others.

Sorted keys are cut into shards. What a shard contributes to a prefix (members,
children, leaves, savings) only needs adding up. A prefix that reaches over a
shard's edge is named by the shard it begins in and its depth, which each shard
can tell from the LCPs at the edges alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewatch.session import stored

CODE_BYTES = 20
SHARD_BYTES = 16 * 2**20
_NODES = (
    "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
    "begins_in int, parent_conv_id long, parent_begins_in int"
)
NO_IDS = hashlib.sha256(b"").hexdigest()


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, key): the turns of each conversation in order, `CODE_BYTES` each.

    `turns` has (conv_id, turn, role, text); rows of a conversation are ordered
    by turn, a missing one first, and then by their codes. Null role and text
    are empty; rows without a conv_id are left out. `conversations` (conv_id)
    adds those that may have no turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), 1, 32)
    code = F.concat(digest, F.lpad(F.hex(F.char_length(text)), 8, "0"))
    coded = turns.select("conv_id", F.struct("turn", code.alias("code")).alias("turn"))
    if conversations is not None:
        coded = coded.unionByName(conversations.select("conv_id", F.lit(None).cast(coded.schema["turn"].dataType).alias("turn")))
    ordered = coded.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: t["code"]), "")).alias("key"))


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stream over ids sorted by key and id: one row per key, with a digest of its ids."""
    key, first, count, digest = None, 0, 0, hashlib.sha256()
    for batch in batches:
        done = []
        keys, ids = batch.key.to_numpy(), batch.conv_id.to_numpy()
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else []
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            if keys[start] != key:
                if key is not None:
                    done.append((key, first, count, digest.hexdigest()))
                key, first, count, digest = keys[start], ids[start], 0, hashlib.sha256()
            digest.update((("," if count else "") + ",".join(map(str, ids[start:end].tolist()))).encode())
            count += end - start
        yield pd.DataFrame(done, columns=["key", "conv_id", "n", "ends"])
    if key is not None:
        yield pd.DataFrame([(key, first, count, digest.hexdigest())], columns=["key", "conv_id", "n", "ends"])


def _codes(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.dtype(f"V{CODE_BYTES}"))


def common_turns(keys: list[bytes]) -> np.ndarray:
    """The number of turns that each key shares with the one before it; 0 for the first."""
    codes, sizes = _codes(keys), np.array([len(k) // CODE_BYTES for k in keys], np.int64)
    starts = np.cumsum(sizes) - sizes
    common = np.zeros(len(keys), np.int64)
    alike = np.arange(1, len(keys))
    depth = 0
    while len(alike):
        alike = alike[np.minimum(sizes[alike], sizes[alike - 1]) > depth]
        alike = alike[codes[starts[alike] + depth] == codes[starts[alike - 1] + depth]]
        depth += 1
        common[alike] = depth
    return common


def _sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """Level k holds the minimum of every 2**k neighbouring values."""
    table = [values]
    while 2 ** len(table) <= len(values):
        half = 2 ** (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    return table


def extents(common: np.ndarray) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function from (row, depth) to the first and last row that share the row's first `depth` turns.

    Both ends are found by binary search: steps of halving size are taken while
    the smallest LCP on the way is at least `depth`.
    """
    table = _sparse_table(common[1:])  # LCP of rows i and i + 1

    def find(rows: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, right = rows.copy(), rows.copy()
        for level in range(len(table) - 1, -1, -1):
            least, step = table[level], 2**level
            if not len(least):
                continue
            fits = left >= step
            left -= step * (fits & (least[np.where(fits, left - step, 0)] >= depths))
            fits = right + step <= len(common) - 1
            right += step * (fits & (least[np.where(fits, right, 0)] >= depths))
        return left, right

    return find


def shard_nodes(rows: pd.DataFrame, shard: int, edges: np.ndarray, spans: np.ndarray) -> pd.DataFrame:
    """What one shard knows of each prefix that occurs in it.

    `rows` has (key, conv_id, n, ends), sorted by key, each key once. `edges[s]`
    is the LCP of the last key before shard s and its first one; -1 where s is the
    first shard, and for the end after the last shard. `spans[s]` is what all
    keys of shard s share.
    """
    keys, ids = rows.key.tolist(), rows.conv_id.to_numpy()
    common = common_turns(keys)
    sizes = np.array([len(k) // CODE_BYTES for k in keys], np.int64)
    chars = np.frombuffer(_codes(keys).tobytes(), np.uint8).reshape(-1, CODE_BYTES)[:, -4:].copy().view(">u4")[:, 0].astype(np.int64)
    find = extents(common)

    # A prefix belongs to the first row that has it. In this order, what is below a prefix follows it.
    shared = common.copy()
    shared[0] = -1
    new = sizes - shared
    begin = np.cumsum(new) - new
    row = np.repeat(np.arange(len(keys)), new)
    depth = np.arange(len(row)) - begin[row] + shared[row] + 1
    text = np.zeros(len(row), np.int64)
    below_root = depth > 0
    text[below_root] = chars[(np.cumsum(sizes) - sizes)[row[below_root]] + depth[below_root] - 1]

    first, last = find(row, depth)
    members = np.append(0, np.cumsum(rows.n.to_numpy()))
    n_convs = members[last + 1] - members[first]
    least = _sparse_table(ids)
    level = np.frexp(last - first + 1)[1] - 1
    smallest = np.zeros(len(row), np.int64)
    for k, values in enumerate(least):
        at = np.flatnonzero(level == k)
        smallest[at] = np.minimum(values[first[at]], values[last[at] + 1 - 2**k])

    # Prefixes that reach over an edge: where they begin, for every depth.
    before, after = edges[shard], edges[shard + 1]
    crosses = ((first == 0) & (depth <= before)) | ((last == len(keys) - 1) & (depth <= after))

    def begins_in(of_depth: np.ndarray, at_edge: np.ndarray) -> np.ndarray:
        """The shard that a prefix of this shard's first row begins in, or this one."""
        found = np.full(len(of_depth), shard)
        open_ = at_edge & (of_depth <= before)
        at = shard
        while open_.any():
            at -= 1
            found[open_] = at
            open_ &= of_depth <= min(edges[at], spans[at])
        return found

    owner = begins_in(depth, first == 0)
    own = owner == shard

    # The parent of a prefix is one turn shorter; its row is the first of its own stretch.
    parent_first, parent_last = find(row, depth - 1)
    parent = np.where(below_root, begin[parent_first] + depth - 1 - shared[parent_first] - 1, 0)
    children = np.bincount(parent[below_root & own], minlength=len(row))
    parent_crosses = ((parent_first == 0) & (depth - 1 <= before)) | ((parent_last == len(keys) - 1) & (depth - 1 <= after))
    parent_crosses &= below_root

    # A key is a leaf unless the next one, here or after the edge, goes on from it.
    ends = depth == sizes[row]
    leaf = ends & (sizes > np.append(common[1:], after))[row]
    stop = np.append(begin, len(row))[last + 1]

    def below(values: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(values))
        return total[stop] - total[: len(row)]

    return pd.DataFrame({
        "conv_id": smallest, "depth": depth, "n_convs": n_convs, "n_children": children, "n_leaves": below(leaf.astype(np.int64)),
        "saved_tokens": below((n_convs - own) * text), "ends_sha256": np.where(ends, rows.ends.to_numpy()[row], None),
        "begins_in": pd.array(np.where(crosses, owner, -1), "int32"),
        "parent_conv_id": np.where(below_root, smallest[parent], -1),
        "parent_begins_in": pd.array(np.where(parent_crosses, begins_in(depth - 1, below_root & (parent_first == 0)), -1), "int32"),
    })


def _sharded(merged: DataFrame) -> tuple[DataFrame, dict[int, int], np.ndarray, np.ndarray]:
    """The keys dealt to shards in key order (`part`), each part's place, and the LCPs at the edges and across each shard."""
    size = merged.agg(F.sum(F.length("key") + 100)).first()[0] or 0
    dealt = merged.repartitionByRange(int(size // SHARD_BYTES) + 1, "key").withColumn("part", F.spark_partition_id())
    dealt = stored(dealt, "trie-keys")
    bounds = dealt.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last")).orderBy("part").collect()
    edges = [-1, *[int(common_turns([a["last"], b["first"]])[1]) for a, b in zip(bounds, bounds[1:])], -1]
    spans = [int(common_turns([b["first"], b["last"]])[1]) for b in bounds]
    return dealt, {b["part"]: i for i, b in enumerate(bounds)}, np.array(edges), np.array(spans)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in `turns` and `conversations` (see `conversation_keys`).

    conv_id: the smallest member; with depth (0: the root) it names the node.
    parent_conv_id: the parent's conv_id, null for the root. n_convs: members.
    n_children, n_leaves (childless nodes in the subtree). saved_tokens: what
    storing each shared turn once saves in the subtree, in characters.
    ends_sha256: a digest of the ids, ascending, of the conversations that end
    at the node. No conversations, no rows.
    """
    keys = conversation_keys(turns, conversations).repartition("key").sortWithinPartitions("key", "conv_id")
    merged = stored(keys.mapInPandas(_merged, "key binary, conv_id long, n long, ends string"), "conversations")
    dealt, places, edges, spans = _sharded(merged)

    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return shard_nodes(rows.sort_values("key", ignore_index=True), places[key[0]], edges, spans)

    nodes = stored(dealt.groupBy("part").applyInPandas(search, _NODES), "prefixes")
    crossing = nodes.filter("begins_in >= 0").groupBy("begins_in", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256"), F.min("parent_conv_id").alias("parent_conv_id"),
        F.max("parent_begins_in").alias("parent_begins_in"),
    )
    crossing = stored(crossing, "crossing-prefixes")
    whole = nodes.filter("begins_in < 0").unionByName(crossing)
    parents = crossing.select(
        F.col("begins_in").alias("parent_begins_in"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent")
    )
    apart = whole.filter("parent_begins_in < 0").withColumn("parent", F.col("parent_conv_id"))
    joined = whole.filter("parent_begins_in >= 0").join(parents, ["parent_begins_in", "depth"])
    return apart.unionByName(joined).select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"),
    )
