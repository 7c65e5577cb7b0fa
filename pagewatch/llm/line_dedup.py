"""Lines that many documents share, dropped by a bitmap per document.

Only a hash of each line travels, with its document and position. The hashes
are range-partitioned and sorted by document and position, so that a task
streams over each line's occurrences in corpus order, the first one first. A
frequent line may fill several tasks: what a task cannot judge alone (the lines
at its edges, and those longer than a batch) it passes on with their hash, and
they are counted together afterwards.

The result is no text but a compressed bitmap per document, one bit a line.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewatch.session import stored

MIN_DOCS = 10
MIN_CHARS = 1
BLANKS = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINE = ["hash", "check"]
DOC = ["doc", "version"]
ORDER = [*LINE, *DOC, "position"]
_OCCURRENCES = "hash long, check int, doc long, version long, position int, settled boolean"
# Stands for a missing id, which pandas could only hold as a float.
_NO_ID = -(2**63)


def line_key(line: Column) -> Column:
    """What makes two lines equal: their text without outer blanks, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), _UPPER, _LOWER)


def _text(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def _identity(id_col: str, text: Column) -> list[Column]:
    """A document's id and a hash of its text, which tells rows with equal ids apart."""
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc"), F.xxhash64(text).alias("version")]


def _changes(rows: pd.DataFrame, columns: list[str]) -> np.ndarray:
    """True where any of the columns differs from the row before."""
    changed = np.zeros(len(rows), bool)
    changed[:1] = True
    for column in columns:
        values = rows[column].to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return changed


def _judged(rows: pd.DataFrame, open_lines: list[tuple[int, int]], min_docs: int, keep_first: bool) -> pd.DataFrame:
    """The occurrences to drop among complete lines, and all of those in `open_lines`, unsettled."""
    new_line = _changes(rows, LINE)
    starts = np.flatnonzero(new_line)
    sizes = np.diff(np.append(starts, len(rows)))
    docs = np.add.reduceat(_changes(rows, [*LINE, *DOC]).astype(np.int64), starts)
    drop = np.repeat(docs >= min_docs, sizes)
    if keep_first:
        occurrence = np.cumsum(_changes(rows, ORDER))
        drop &= occurrence != np.repeat(occurrence[starts], sizes)
    settled = np.ones(len(rows), bool)
    for line, check in open_lines:
        settled &= (rows.hash.to_numpy() != line) | (rows.check.to_numpy() != check)
    return rows.assign(settled=settled)[drop | ~settled]


def _repeated(batches: Iterator[pd.DataFrame], min_docs: int, keep_first: bool) -> Iterator[pd.DataFrame]:
    """Stream over one task's sorted occurrences; holds no more than a batch and the line it ends in."""
    held, first, spilled = None, None, None
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        first = first or tuple(rows[LINE].iloc[0])
        last = np.flatnonzero(_changes(rows, LINE))[-1]
        if last:
            yield _judged(rows[:last], [first, spilled or first], min_docs, keep_first)
            held = rows[last:]
        else:
            yield rows.assign(settled=False)
            held, spilled = None, tuple(rows[LINE].iloc[0])
    if held is not None:
        yield held.assign(settled=False)


def repeated_lines(lines: DataFrame, min_docs: int = MIN_DOCS, keep_first: bool = False) -> DataFrame:
    """The occurrences to drop of lines found in at least `min_docs` documents.

    `lines` has the columns of `ORDER`. With `keep_first` the first occurrence
    of each line, by document and position, stays.
    """
    ordered = lines.select(*ORDER).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    found = ordered.mapInPandas(lambda rows: _repeated(rows, min_docs, keep_first), _OCCURRENCES)
    found = stored(found, "repeated-lines")
    unsettled = found.filter(~F.col("settled"))
    counts = unsettled.select(*LINE, *DOC).distinct().groupBy(*LINE).agg(F.count("*").alias("docs"))
    firsts = unsettled.groupBy(*LINE).agg(F.min(F.struct(*DOC, "position")).alias("first"))
    # Few lines, with their size known once written: the frequent ones need no shuffle to meet them.
    shared = stored(counts.filter(F.col("docs") >= min_docs).join(firsts, LINE), "shared-lines")
    dropped = unsettled.join(shared, LINE)
    if keep_first:
        dropped = dropped.filter(F.struct(*DOC, "position") != F.col("first"))
    return found.filter("settled").select(*ORDER).unionByName(dropped.select(*ORDER))


@F.pandas_udf(T.BinaryType())
def _keep_bitmap(dropped: pd.Series) -> pd.Series:
    """One bit a line up to the last dropped one, set where the line stays; zlib-compressed."""
    def packed(positions: np.ndarray) -> bytes:
        keep = np.ones((positions.max() // 8 + 1) * 8, np.uint8)
        keep[positions] = 0
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(packed)


@F.pandas_udf(T.StringType())
def _kept_lines(text: pd.Series, keep: pd.Series) -> pd.Series:
    def kept(one: str | None, bitmap: bytes | None) -> str | None:
        if bitmap is None:
            return one
        lines = one.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[: len(lines)]
        return "\n".join(line for i, line in enumerate(lines) if i >= len(bits) or bits[i])

    return pd.Series([kept(*pair) for pair in zip(text, keep)], dtype=object)


def keep_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS, keep_first: bool = False,
) -> DataFrame:
    """Per document that loses lines: `doc` (its id), `version` (a hash of its text), `n_dropped` and `keep`.

    A line is dropped when its key has at least `min_chars` code points and
    occurs in at least `min_docs` documents. `keep` holds a bit a line, packed
    and compressed; lines after its last bit stay.

    Rows that repeat an id count as one document if their texts are equal, and
    as several if not. A null id is an id like any other.
    """
    text = _text(F.col(text_col))
    line = F.posexplode(F.split(text, "\n", -1)).alias("position", "line")
    lines = docs.select(*_identity(id_col, text), line).withColumn("line", line_key(F.col("line")))
    lines = lines.filter(F.char_length("line") >= min_chars).select(
        F.xxhash64("line").alias("hash"), F.hash("line").alias("check"), *DOC, "position"
    )
    dropped = repeated_lines(lines, min_docs, keep_first).groupBy(*DOC).agg(F.collect_set("position").alias("dropped"))
    return dropped.select(*DOC, F.size("dropped").cast("long").alias("n_dropped"), _keep_bitmap("dropped").alias("keep"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits: int | bool) -> DataFrame:
    """`docs` with shared lines cut from its text, and `n_lines` (before) and `n_dropped`, long.

    Takes the limits of `keep_bitmaps`. A null text is empty: one empty line.
    Columns named `n_lines` or `n_dropped` are replaced; all others stay.
    """
    text = _text(F.col(text_col))
    bitmaps = stored(keep_bitmaps(docs, id_col, text_col, **limits), "keep-bitmaps")
    bitmaps = bitmaps.select(*[F.col(c).alias(f"_{c}") for c in bitmaps.columns])
    doc, version = _identity(id_col, text)
    # The hash join leaves the texts unsorted, and only those that lose a line go through Python.
    found = docs.join(bitmaps.hint("shuffle_hash"), (doc == F.col("_doc")) & (version == F.col("_version")), "left")
    cut = _kept_lines(F.when(F.col("_keep").isNotNull(), text), F.col("_keep"))
    found = found.withColumn("n_lines", F.size(F.split(text, "\n", -1)).cast("long"))
    found = found.withColumn("n_dropped", F.coalesce("_n_dropped", F.lit(0)).cast("long"))
    found = found.withColumn(text_col, F.coalesce(cut, text))
    return found.select(*docs.columns, *[c for c in ("n_lines", "n_dropped") if c not in docs.columns])
