"""Keyed-table semantics: the latest row per key wins, as a whole row.

A keyed store's write is an upsert, so a key's row is the one written last.
`latest_by_key` reproduces that as an aggregation rather than a window: the
aggregate is partial (map-side), so a hot key or a burst of redeliveries
collapses inside each map task before anything is shuffled, and no single
task ever has to sort all rows of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """One row per `keys`: the row with the greatest `order`, nulls in other columns kept.

    Ties on `order` (which a well-formed arrival order never has) resolve
    deterministically on the remaining columns.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys and c != order]
    packed = F.max(F.struct(F.col(order).alias(order), *[F.col(c) for c in values])).alias("_latest")
    return df.groupBy(*keys).agg(packed).select(
        *[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in df.columns]
    )


def non_null(*columns: str) -> Column:
    """True when every named column is non-null."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & F.col(c).isNotNull()
    return condition


def in_window(df: DataFrame, column: str, start: Column, end: Column) -> DataFrame:
    """Rows whose `column` lies in the half-open range [start, end)."""
    return df.filter((F.col(column) >= start) & (F.col(column) < end))


def in_range(df: DataFrame, column: str, start: Column, end: Column) -> DataFrame:
    """Rows whose `column` lies in the closed range [start, end]."""
    return df.filter((F.col(column) >= start) & (F.col(column) <= end))


def bots_only(df: DataFrame) -> DataFrame:
    """Rows created by flagged bots; a null flag is not a bot."""
    return df.filter(F.col("user_is_bot") == F.lit(True))


def probe(big: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of `big` whose `on` columns match a row of `keys`.

    Adaptive execution broadcasts the distinct keys when their measured size
    allows it, and shuffles both sides otherwise.
    """
    return big.join(keys.select(*on).distinct(), list(on), "left_semi")
