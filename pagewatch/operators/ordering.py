"""A dense 1-based rank over a total order, computed in parallel.

A window with an ORDER BY and no PARTITION BY runs in one task. Instead the
rows are range-partitioned and sorted by the order (Spark samples the range
bounds, so equal-sized partitions even when many rows share a timestamp, as
long as the order is total), tagged with their position inside the
partition, and saved to the shared checkpoint folder so the positions stay
fixed if a task is retried. The rank is then the position plus the number of
rows of all earlier partitions; those per-partition counts are one row per
partition, a table bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewatch.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def dense_rank_by(df: DataFrame, order: Sequence[Column | str], name: str = "seq") -> DataFrame:
    """`df` with column `name`: each row's 1-based position in `order` (which must be total)."""
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
    counts = tagged.groupBy("_part").agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_base"))
    position = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    ranked = tagged.join(F.broadcast(bases), "_part").withColumn(name, (F.col("_base") + position + 1).cast("bigint"))
    return ranked.drop("_mid", "_part", "_base")
