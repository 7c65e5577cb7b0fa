"""Approximate aggregates: distinct counts and heavy hitters in one pass.

Both are mergeable sketches that Spark aggregates partially in each task and
merges after the shuffle, so their memory is fixed whatever a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: list[str], column: str, name: str, rsd: float = 0.01) -> DataFrame:
    """Per group, a HyperLogLog++ estimate of the distinct non-null values of `column`."""
    return df.groupBy(*group).agg(F.approx_count_distinct(column, rsd).alias(name))


def heavy_hitters(
    df: DataFrame, column: str, share: float = 0.01, floor_share: float = 0.005, tracked: int = 20000
) -> DataFrame:
    """Values holding at least `share` of all rows, with estimated row counts.

    A frequent-items sketch tracks `tracked` items per task, so each estimate
    is within about 3.5/`tracked` of the row count. A value is returned when
    its estimate reaches the midpoint of `floor_share` and `share`, so every
    value at or above `share` is returned and none below `floor_share`.
    Columns: `column`, est_rows.
    """
    top = int(1 / floor_share) + 1
    sketch = df.filter(F.col(column).isNotNull()).agg(
        F.count("*").alias("_n"), F.expr(f"approx_top_k({column}, {top}, {tracked})").alias("_top")
    )
    threshold = (share + floor_share) / 2
    items = sketch.select("_n", F.explode("_top").alias("_item"))
    return items.filter(F.col("_item.count") >= F.col("_n") * F.lit(threshold)).select(
        F.col("_item.item").alias(column), F.col("_item.count").cast("bigint").alias("est_rows")
    )
