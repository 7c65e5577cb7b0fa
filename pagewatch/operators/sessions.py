"""Sessions of activity per key: maximal runs whose gaps are at most `gap`.

A plain window over all rows of a key puts a hot key (a bot with a large
share of all rows) into one task. Here rows are first reduced to one row
per (key, instant); the gap test then runs in windows per (key, bucket),
a bucket being a minute by default, and the few values that cross bucket
boundaries (the previous instant before a bucket, the last session start
before a bucket) come from per-(key, bucket) summaries, one row per active
bucket and key, whose windows per key are bounded by the span of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def sessionize(rows: DataFrame, key: str, ts: str, gap_seconds: int, bucket: str = "minute") -> DataFrame:
    """Distinct (key, ts) with `session_start`, the first instant of its session.

    `bucket` is a `date_trunc` unit that splits each key's instants into tasks.
    """
    instants = rows.select(key, ts).distinct().withColumn("_bucket", F.date_trunc(bucket, F.col(ts)))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts)
    instants = instants.withColumn("_prev", F.lag(ts).over(in_bucket))
    buckets = instants.groupBy(key, "_bucket").agg(F.max(ts).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_prev_bucket_last", F.max("_last").over(earlier))
    joined = instants.join(buckets.select(key, "_bucket", "_prev_bucket_last"), [key, "_bucket"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket_last"))
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(prev)
    flagged = joined.withColumn("_starts", prev.isNull() | (gap > F.lit(gap_seconds * 1_000_000)))
    start_in_bucket = F.max(F.when(F.col("_starts"), F.col(ts))).over(
        in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    )
    flagged = flagged.withColumn("_start_here", start_in_bucket)
    bucket_starts = flagged.groupBy(key, "_bucket").agg(F.max(F.when(F.col("_starts"), F.col(ts))).alias("_bs"))
    bucket_starts = bucket_starts.withColumn("_carried", F.max("_bs").over(earlier))
    result = flagged.join(bucket_starts.select(key, "_bucket", "_carried"), [key, "_bucket"])
    return result.select(key, ts, F.coalesce(F.col("_start_here"), F.col("_carried")).alias("session_start"))


def creation_sessions(pages: DataFrame, gap_seconds: int = 1800, bucket: str = "minute") -> DataFrame:
    """Per user, sessions of page creations with gaps of at most `gap_seconds`.

    `pages` has user_id, rev_timestamp and domain. Columns: user_id,
    session_start, session_end, pages, domains.
    """
    rows = pages.select("user_id", "rev_timestamp", "domain")
    per_instant = rows.groupBy("user_id", "rev_timestamp", "domain").agg(F.count("*").alias("_n"))
    starts = sessionize(per_instant, "user_id", "rev_timestamp", gap_seconds, bucket)
    tagged = per_instant.join(starts, ["user_id", "rev_timestamp"])
    return tagged.groupBy("user_id", "session_start").agg(
        F.max("rev_timestamp").alias("session_end"),
        F.sum("_n").cast("bigint").alias("pages"),
        F.countDistinct("domain").alias("domains"),
    )
