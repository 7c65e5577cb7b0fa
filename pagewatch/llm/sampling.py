"""Bounded samples for training, drawn by a hash so that reruns draw the same rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewatch.session import stored

_PARTS = 1 << 30


def drawn(rows: DataFrame, by: Column, size: int) -> DataFrame:
    """About `size` rows at most: one for each value of `by` whose hash falls in the drawn share.

    Only drawn rows leave their task, and copies count once, so neither a large
    table nor a large group of copies can enlarge the sample.
    """
    share = min(1.0, size / max(1, rows.count()))
    draw = F.xxhash64(by)
    return rows.withColumn("_draw", draw).filter(F.pmod("_draw", F.lit(_PARTS)) < int(share * _PARTS)).dropDuplicates(["_draw"])


def drawn_by_group(rows: DataFrame, group: str, by: Column, size: int) -> DataFrame:
    """About `size` rows at most for each value of the column `group`, each with another value of `by`.

    The share of a group follows from its number of distinct values, so neither
    a rare group nor one with many copies is missed. Groups and hashes are
    written first: what decides the group is computed once, and the rows are then
    met by the few drawn hashes only.
    """
    hashed = rows.withColumn("_draw", F.xxhash64(by))
    draws = stored(hashed.select(group, "_draw"), "draws")
    counts = draws.groupBy(group).agg(F.approx_count_distinct("_draw", 0.02).alias("_distinct"))
    shares = counts.select(group, (F.least(F.lit(1.0), size / F.col("_distinct")) * _PARTS).alias("_share"))
    chosen = draws.join(F.broadcast(shares), group).filter(F.pmod("_draw", F.lit(_PARTS)) < F.col("_share"))
    chosen = stored(chosen.select(group, "_draw").distinct(), "drawn")
    return hashed.drop(group).join(F.broadcast(chosen), "_draw").dropDuplicates([group, "_draw"])


def passages(text: Column, count: int, length: int) -> Column:
    """Up to `count` passages of `length` characters, spread evenly from a text's start to its end."""
    size = F.char_length(text)
    starts = F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda i: F.floor(i * F.greatest(F.lit(length), (size - length) / max(1, count - 1))))
    return F.transform(F.filter(starts, lambda at: (at == 0) | (at < size)), lambda at: F.substring(text, at.cast("int") + 1, F.lit(length)))
