"""Find documents that contain benchmark items.

Every item is compared with the windows of a document that have as many words
as the item. A window's SimHash is looked up in a multi-index: 64 bits in
four ranges, so that a fingerprint within `MAX_BITS` differing bits of an
item's is within `MAX_BITS // 4` of it in at least one range, and none within
the radius is missed. The items found are then verified by the exact weighted
Jaccard similarity of their word shingles.

A window can only reach the similarity if it shares enough shingles with the
item, so windows that share fewer are never fingerprinted. This bound is exact
and leaves ordinary text at the cost of one pass over its words.

Items are sent to the tasks in blocks of bounded size, and a block's results are
written before the next one is read: a larger benchmark takes more passes over
the documents, not more memory.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewatch.llm.simhash import bit_counts, from_counts, shingle_hashes
from pagewatch.session import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
MAX_BITS = 23
BLOCK_CHARS = 16_000_000
_RANGES = 4
_WORD = re.compile(r"\w+")
_SLOTS = 20


def words_of(text: str | None) -> list[str]:
    """Lower-case words; case, punctuation and white space do not matter."""
    return _WORD.findall((text or "").lower())


def weighted_similarity(a: list[str], b: list[str], shingle_words: int = SHINGLE_WORDS) -> float:
    """Weighted Jaccard of the word shingles, repeats counted."""
    x, y = _shingles(a, shingle_words), _shingles(b, shingle_words)
    shared = sum((x & y).values())
    return shared / max(1, x.total() + y.total() - shared)


def _shingles(words: list[str], size: int) -> Counter:
    return Counter(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)) if words)


def _fingerprint(words: list[str], size: int) -> int:
    hashes = shingle_hashes(" ".join(words).encode("utf-8", "surrogatepass"), size)
    return int(from_counts(bit_counts(hashes), len(hashes)))


class ItemIndex:
    """Benchmark items prepared for the search in documents."""

    def __init__(self, items: list[tuple[int, str | None]], similarity: float, shingle_words: int):
        self.similarity, self.size = similarity, shingle_words
        self.items = [(i, w) for i, text in items if (w := words_of(text))]
        rng = np.random.default_rng(11)
        vocabulary = sorted({w for _, words in self.items for w in words})
        self.known = dict(zip(vocabulary, rng.integers(1, 2**63, len(vocabulary)).tolist()))
        self.factors = rng.integers(1, 2**63, shingle_words, dtype=np.uint64) | np.uint64(1)
        owners: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for at, (_, words) in enumerate(self.items):
            width = min(shingle_words, len(words))
            for key in self._rolled(self._numbers(words), width).tolist():
                owners[width][key].add(at)
        self.owners = {width: {k: sorted(v) for k, v in found.items()} for width, found in owners.items()}
        self.prints = np.array([_fingerprint(w, shingle_words) for _, w in self.items], np.uint64)
        self.lengths = np.array([len(w) for _, w in self.items])
        self._prepare()

    def _prepare(self) -> None:
        """What is made again in each task instead of being sent: lookup tables and caches."""
        self.slots = {width: self._slot_table(found) for width, found in self.owners.items()}
        self.parts = np.ascontiguousarray(self.prints[:, None].view(np.uint16).T)
        self.near = lru_cache(4_096)(self._near)
        self.judge = lru_cache(100_000)(self._judge)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("slots", "parts", "near", "judge")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def _near(self, at: int, value: int) -> np.ndarray:
        """The items whose fingerprints are close to `value` in range `at`."""
        return np.flatnonzero(np.bitwise_count(self.parts[at] ^ np.uint16(value)) <= MAX_BITS // _RANGES).astype(np.int32)

    def candidates(self, own: np.uint64) -> np.ndarray:
        """The items that the multi-index gives for a fingerprint, among them all within the radius."""
        return np.unique(np.concatenate([self.near(at, value) for at, value in enumerate(np.array([own]).view(np.uint16).tolist())]))

    def _numbers(self, words: list[str]) -> np.ndarray:
        """A random number for each word of the items, 0 for any other word."""
        return np.fromiter(map(self.known.get, words, repeat(0)), np.uint64, len(words))

    def _rolled(self, numbers: np.ndarray, width: int) -> np.ndarray:
        count = len(numbers) - width + 1
        return reduce(np.add, (numbers[k : k + count] * self.factors[k] for k in range(width)))

    @staticmethod
    def _slot_table(found: dict[int, list[int]]) -> np.ndarray:
        table = np.zeros(1 << _SLOTS, bool)
        table[np.array(list(found), np.uint64) >> np.uint64(64 - _SLOTS)] = True
        return table

    def _judge(self, window: tuple[str, ...]) -> list[tuple[int, float]]:
        """Items within the radius of a window's fingerprint that are similar enough."""
        own = np.uint64(_fingerprint(list(window), self.size))
        near = self.candidates(own)
        near = near[(np.bitwise_count(self.prints[near] ^ own) <= MAX_BITS) & (self.lengths[near] >= len(window))]
        scored = ((int(i), weighted_similarity(list(window), self.items[i][1], self.size)) for i in near)
        return [(i, s) for i, s in scored if s >= self.similarity]

    def _windows(self, words: list[str]) -> Iterator[tuple[str, ...]]:
        """Item-sized windows that share enough shingles with an item of that size."""
        numbers = self._numbers(words)
        for width, found in self.owners.items():
            if len(words) < width:
                continue
            rolled = self._rolled(numbers, width)
            hits = defaultdict(list)
            for at in np.flatnonzero(self.slots[width][rolled >> np.uint64(64 - _SLOTS)]).tolist():
                for item in found.get(int(rolled[at]), ()):
                    hits[item].append(at)
            for item, places in hits.items():
                length = min(len(self.items[item][1]), len(words))
                span = length - width + 1
                total = span + len(self.items[item][1]) - width + 1
                needed = math.ceil(self.similarity / (1 + self.similarity) * total - 1e-9)
                for first, last in zip(places, places[needed - 1 :]):
                    if last - first < span:
                        start = max(0, last - span + 1)
                        for start in range(start, min(first, len(words) - length) + 1):
                            yield tuple(words[start : start + length])

    def matches(self, text: str | None) -> dict[int, float]:
        """Similarity of the best window for each item found in a text."""
        best: dict[int, float] = {}
        words = words_of(text)
        for window in set(self._windows(words)):
            for item, score in self.judge(window):
                if len(window) == min(len(words), len(self.items[item][1])):
                    best[item] = max(score, best.get(item, 0.0))
        return {self.items[item][0]: score for item, score in best.items()}


def _blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str | None]]]:
    """The items in lists of about `block_chars` characters, a block at a time."""
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(chars / block_chars)
    for block in range(blocks):
        yield [tuple(r) for r in items.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()]


def find_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
    similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS, block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """(id, item_id, similarity) for every benchmark item found in a document.

    Null or empty texts and items match nothing. A document shorter than an
    item is one window. Items with fewer words than a shingle match where all
    their words stand in sequence. Rows without an id are left out, repeated
    rows give repeated results, other columns are ignored.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL AND text IS NOT NULL")
    wanted = items.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text")).filter("id IS NOT NULL").distinct()

    def search(index: ItemIndex) -> DataFrame:
        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [(d, i, s) for d, t in zip(batch.id, batch.text) for i, s in index.matches(t).items()]
                yield pd.DataFrame(found, columns=["id", "item_id", "similarity"])

        return own.mapInPandas(scan, "id long, item_id long, similarity double")

    parts = [stored(search(ItemIndex(block, similarity, shingle_words)), "benchmark-items") for block in _blocks(wanted, block_chars)]
    empty = docs.sparkSession.createDataFrame([], "id long, item_id long, similarity double")
    return reduce(DataFrame.union, parts, empty).withColumnsRenamed({"id": id_col, "item_id": item_id_col})
