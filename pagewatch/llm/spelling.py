"""Spelling variants: words one inserted, deleted or replaced letter apart, by permuterm rotations.

A word with a terminator, `word$`, is turned so that each of its letters comes
last in one rotation. Two words that differ in one letter then share a rotation
up to that last letter, and a word without the letter has exactly that prefix
as a rotation of its own:

    colour$  ->  r$colo|u     replaced:  r$colo|o   (coloor$)
                              deleted:   r$colo     (color$)

So rotations are sorted by that prefix, and one scan over the groups finds all
neighbours. A group has at most one word per letter of the alphabet, plus one.

Words are numbered by frequency (ties: in code-point order), so the most
frequent neighbour is the one with the smallest number, and only numbers travel
with the rotations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewatch.operators.ordering import dense_rank_by
from pagewatch.session import stored

WORD = r"[A-Za-zÀ-ÿ]+"
MIN_CHARS = 5
MIN_COUNT = 3
# A form is at least this many times as frequent as its variant.
FORM_RATIO = 2
TERMINATOR = "$"
# Longer rotations are compared by digest: a word of n letters has n of them.
_PLAIN_CHARS = 64
_NONE = np.iinfo(np.int64).max
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): the words of all texts, A-Z in lower case, that are long and frequent enough."""
    words = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(WORD), 0)).alias("word"))
    words = words.filter(F.char_length("word") >= min_chars).select(F.translate("word", _UPPER, _LOWER).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def rotations(words: DataFrame) -> DataFrame:
    """(prefix, id, whole, first) of each rotation of each word; `words` has (id, word).

    `whole` rotations are prefixes themselves. The others lack their last
    letter; `first` is false where that letter repeats the one before it in the
    word, since deleting either gives the same word.
    """
    def rotation(whole: bool):
        def at(i):
            word = F.col("word")
            prefix = F.concat(F.substr(word, i + (1 if whole else 2)), F.lit(TERMINATOR), F.substr(word, F.lit(1), i))
            first = F.lit(True) if whole else (i == 0) | (F.substr(word, i, F.lit(1)) != F.substr(word, i + 1, F.lit(1)))
            return F.struct(
                F.when(F.char_length(prefix) > _PLAIN_CHARS, F.sha2(prefix.cast("binary"), 256)).otherwise(prefix).alias("prefix"),
                F.lit(whole).alias("whole"), first.alias("first"),
            )
        return at

    letters = F.char_length("word")
    turned = F.concat(
        F.transform(F.sequence(F.lit(0), letters), rotation(True)), F.transform(F.sequence(F.lit(0), letters - 1), rotation(False))
    )
    return words.select("id", F.explode(turned).alias("r")).select("r.prefix", "id", "r.whole", "r.first")


def _neighbours(rows: pd.DataFrame) -> pd.DataFrame:
    """Per row its neighbours within its group: how many, and the smallest id. Rows are sorted by prefix, then id."""
    prefix, ids = rows.prefix.to_numpy(), rows.id.to_numpy()
    whole, first = rows.whole.to_numpy(), rows["first"].to_numpy()
    new = np.append(True, prefix[1:] != prefix[:-1])
    starts, group = np.flatnonzero(new), np.cumsum(new) - 1

    def least(chosen: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(np.where(chosen, ids, _NONE), starts)[group]

    def count(chosen: np.ndarray) -> np.ndarray:
        return np.add.reduceat(chosen.astype(np.int64), starts)[group]

    part = ~whole
    best = least(part)
    other = np.where(ids == best, least(part & (ids != best)), best)
    near = np.where(whole, count(part & first), count(part) - 1 + first * count(whole))
    closest = np.where(whole, least(part & first), np.minimum(other, np.where(first, least(whole), _NONE)))
    return pd.DataFrame({"id": ids, "n_near": near, "closest": closest})[near > 0]


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stream over sorted rotations; the last group of a batch waits for the next one."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if len(rows):
            last = int((rows.prefix != rows.prefix.iloc[-1]).sum())
            if last:
                yield _neighbours(rows[:last])
            held = rows[last:]
    if held is not None:
        yield _neighbours(held)


def neighbours(words: DataFrame) -> DataFrame:
    """(id, n_near, closest) of the words that have a neighbour; `words` has (id, word), each word once."""
    ordered = rotations(words).repartitionByRange("prefix").sortWithinPartitions("prefix")
    found = ordered.mapInPandas(_scan, "id long, n_near long, closest long")
    return found.groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min("closest").alias("closest"))


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """(id, root): where the chain of forms that starts at each id ends; `forms` has (id, form_id).

    Each round doubles the steps taken, so chains of `steps` need their logarithm.
    """
    roots = forms.select("id", F.col("form_id").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root")), "roots")
    return roots


def spelling_variants(counts: DataFrame) -> DataFrame:
    """Per word: `form`, `root`, `n`, `n_near` and `form_n`; `counts` has (word, n), each word once.

    `form` is the most frequent word one letter away (ties: the first in
    code-point order), if it is at least `FORM_RATIO` times as frequent; else
    null. `root` is where the chain of forms ends, the word itself if it has none.
    """
    words = stored(dense_rank_by(counts.select("word", "n"), [F.col("n").desc(), F.col("word").asc()], "id"), "words")
    near = stored(neighbours(words), "neighbours")
    named = words.select(F.col("id").alias("closest"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    judged = words.join(near, "id", "left").join(named, "closest", "left")
    has_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    judged = stored(judged.select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *[F.when(has_form, F.col(c)).alias(name) for c, name in (("closest", "form_id"), ("form", "form"), ("form_n", "form_n"))],
    ), "forms")
    # Every step to a form multiplies the frequency, which bounds the length of a chain.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = _roots(judged.filter("form_id IS NOT NULL").select("id", "form_id"), int(math.log(most, FORM_RATIO)) + 1)
    roots = roots.join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").select("id", "root_word")
    return judged.join(roots, "id", "left").select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n"
    )
