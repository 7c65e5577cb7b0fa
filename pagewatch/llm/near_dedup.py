"""Near-duplicate documents by SimHash, searched with vantage-point trees.

Equal fingerprints are merged first, so exact copies cost one row. A pair
within `max_bits` differing bits has at most `max_bits // blocks` of them in
one of `blocks` bit ranges. Each range therefore has its own tree, with a
small radius r. A tree node splits fingerprints by their distance d to a
vantage point at a boundary b: the inner side takes d <= b + r, the outer side
d > b. By the triangle inequality no pair within r is separated, so only the
rows near a boundary are searched on both sides. The upper levels of each tree
deal the fingerprints to shards; the lower levels run inside a shard's task.
The upper levels are laid out on a bounded sample: vantage points and boundaries
follow the data, and a node is split only while it holds more than a shard.

A leaf compares whole fingerprints and emits a spanning forest of its links,
at most one per row, instead of all pairs of a dense group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewatch.llm.simhash import BITS, fingerprint_column
from pagewatch.operators.components import component_of
from pagewatch.session import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SHARD_ROWS = 20_000
_LEAF_ROWS = 256
# The tree's upper levels are laid out on about this many fingerprints at most (8 bytes each).
SAMPLE_ROWS = 500_000
_CANDIDATES = 8


def _masks(max_bits: int) -> tuple[list[int], int]:
    """Bit ranges that cover all 64 bits, and the radius within one of them."""
    blocks = max_bits // 2 + 1
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    return [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])], max_bits // blocks


def _distance(values: np.ndarray, point: np.uint64, mask: int) -> np.ndarray:
    return np.bitwise_count((values ^ point) & np.uint64(mask))


@dataclass
class Split:
    """A tree node: rows within `boundary` of `point` go to the inner child, those beyond to the outer one.

    Children are places in the list of nodes, or shards as -1 - number.
    """

    point: np.uint64
    boundary: int
    inner: int = 0
    outer: int = 0


def _best_split(values: np.ndarray, mask: int, radius: int) -> Split | None:
    """The split that leaves the least work, or none if every one leaves nearly all rows on one side."""
    best, least = None, np.inf
    for point in values[:: max(1, len(values) // _CANDIDATES)][:_CANDIDATES]:
        within = np.cumsum(np.bincount(_distance(values, point, mask), minlength=BITS + radius + 1)).astype(np.float64)
        inner, outer = within[radius : BITS + radius], len(values) - within[:BITS]
        # Rows near a boundary are copied at every level, so work grows faster than rows.
        work = np.where(np.maximum(inner, outer) <= 0.95 * len(values), inner**1.25 + outer**1.25, np.inf)
        at = int(work.argmin())
        if work[at] < least:
            best, least = Split(point, at), work[at]
    return best


def plan_shards(sample: np.ndarray, mask: int, radius: int, sample_rows: float) -> tuple[list[Split], int]:
    """The upper levels of a tree, and its number of shards, of about `sample_rows` of the sample each at most."""
    splits: list[Split] = []
    shards, todo = 0, [(sample, None, "")]
    while todo:
        values, parent, side = todo.pop()
        split = _best_split(values, mask, radius) if len(values) > max(1, sample_rows) else None
        if parent is not None:
            setattr(parent, side, len(splits) if split else -1 - shards)
        if split is None:
            shards += 1
            continue
        splits.append(split)
        far = _distance(values, split.point, mask)
        todo += [(values[far <= split.boundary + radius], split, "inner"), (values[far > split.boundary], split, "outer")]
    return splits, shards


def dealt_rows(values: np.ndarray, mask: int, radius: int, splits: list[Split]) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, row positions) of the shards that any of `values` belongs to."""
    todo = [(0 if splits else -1, np.arange(len(values)))]
    while todo:
        at, rows = todo.pop()
        if not len(rows):
            continue
        if at < 0:
            yield -1 - at, rows
            continue
        split = splits[at]
        far = _distance(values[rows], split.point, mask)
        todo += [(split.inner, rows[far <= split.boundary + radius]), (split.outer, rows[far > split.boundary])]


def _forest(values: np.ndarray, rows: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what pairs within `max_bits` connect, one per row at most."""
    left = rows
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            close = _distance(values[left], values[at], 2**BITS - 1) <= max_bits
            if close.any():
                found = left[close]
                left = left[~close]
                reached.extend(found)
                yield from ((at, x) for x in found)


def _leaf(values: np.ndarray, rows: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    if len(rows) <= _LEAF_ROWS:
        own = values[rows]
        close = np.bitwise_count(own[:, None] ^ own[None, :]) <= max_bits
        rows = rows[close.sum(axis=1) > 1]
    yield from _forest(values, rows, max_bits)


def tree_links(values: np.ndarray, mask: int, radius: int, max_bits: int) -> Iterator[tuple[int, int]]:
    """Positions of linked fingerprints, found with a tree over the bits of `mask`."""
    todo = [np.arange(len(values))]
    while todo:
        rows = todo.pop()
        if len(rows) > _LEAF_ROWS:
            far = _distance(values[rows], values[rows[len(rows) // 2]], mask)
            boundary = np.partition(far, len(far) // 2)[len(far) // 2]
            if boundary == far.max() and boundary:
                boundary -= 1
            inner, outer = rows[far <= boundary + radius], rows[far > boundary]
            if max(len(inner), len(outer)) <= 0.9 * len(rows):
                todo += [inner, outer]
                continue
        yield from _leaf(values, rows, max_bits)


def linked_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(a, b) ids that connect all distinct fingerprints within `max_bits` of each other.

    `fingerprints` holds (id, fingerprint), one row per distinct fingerprint.
    The links are a spanning forest of each shard, not all pairs.
    """
    masks, radius = _masks(max_bits)
    count = max(1, fingerprints.count())
    share = min(1.0, SAMPLE_ROWS / count)
    drawn = fingerprints.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(2**30)) < int(share * 2**30)).select("fingerprint")
    sample = drawn.toPandas().fingerprint.to_numpy(np.int64).view(np.uint64)
    trees = [plan_shards(sample, mask, radius, shard_rows * share)[0] for mask in masks]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch.fingerprint.to_numpy().view(np.uint64)
            for tree, (mask, splits) in enumerate(zip(masks, trees)):
                for shard, rows in dealt_rows(values, mask, radius, splits):
                    yield batch.iloc[rows].assign(tree=tree, shard=shard)

    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values, ids = rows.fingerprint.to_numpy().view(np.uint64), rows.id.to_numpy()
        links = np.array(list(tree_links(values, masks[key[0]], radius, max_bits)), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    dealt = fingerprints.select("id", "fingerprint").mapInPandas(deal, "id long, fingerprint long, tree int, shard int")
    return dealt.groupBy("tree", "shard").applyInPandas(search, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """Per document: id, `fingerprint` (16 hex digits) and `component_id`.

    Fingerprints link at `max_bits` or fewer differing bits; `component_id` is
    the smallest id reachable over links. Null and empty texts have the
    fingerprint zero and link like any other. Rows without an id are left out;
    rows that repeat an id are each returned. Other columns are ignored.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL")
    marked = stored(own.select("id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct-fingerprints")
    components = component_of(linked_pairs(distinct, max_bits), "a", "b")
    groups = distinct.join(components, distinct.id == components.node, "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return marked.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
