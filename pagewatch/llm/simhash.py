"""64-bit SimHash fingerprints over word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 64
HASH_SEED = 42
_CHUNK = 1 << 14


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """XXH64 of every run of `shingle_words` words, repeats included.

    A-Z are lower-cased and words are separated by ASCII white space. A text
    with fewer words gives one hash of all its words; one without words, none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1 :]
    starts = np.concatenate([[0], ends[: len(last) - 1] + 1])
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), last.tolist())]
    return np.array(hashes, np.uint64)


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of `hashes` have each of the 64 bits set, lowest bit first."""
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at : at + _CHUNK].astype("<u8", copy=False)
        bits = np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, BITS)
        counts += bits.sum(axis=0, dtype=np.uint16)
    return counts


def from_counts(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """Fingerprints whose bits are those set in more than half of `total` hashes."""
    bits = (2 * counts > np.asarray(total)[..., None]).astype(np.uint8)
    return np.packbits(bits, axis=-1, bitorder="little").view("<u8")[..., 0]


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number; 0 without words."""
    hashes = shingle_hashes(text or b"", shingle_words)
    return int(from_counts(bit_counts(hashes), len(hashes)).astype(np.int64))


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column as a long; null texts count as empty."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text.cast("binary"))
