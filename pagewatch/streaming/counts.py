"""Live page counts per hour and domain from the topic, each wiki page counted once.

A page counts in the hour of its latest event. When a micro-batch brings a
newer event for a page, the page moves: -1 for the hour of its previous
latest event, +1 for the new one. Each batch writes its count deltas and its
page updates as a part, computed only against earlier parts, so a replayed
batch writes the same deltas again in place and nothing is double counted.
Page updates are split by page, and a batch reads only the buckets of its own. The counts are the sum of all deltas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pagewatch.functions.time import hour_of
from pagewatch.operators.keyed import latest_by_key, non_null, probe
from pagewatch.sources import parts
from pagewatch.sources.store import ORD
from pagewatch.sources.topic import arrival_key, parse_records

PAGE = ["domain", "page_id"]
_PAGES = T.StructType([
    T.StructField("domain", T.StringType()), T.StructField("page_id", T.LongType()),
    T.StructField("rev_timestamp", T.TimestampType()), T.StructField("ord", ORD),
])
_DELTAS = T.StructType([
    T.StructField("hour", T.TimestampType()), T.StructField("domain", T.StringType()),
    T.StructField("delta", T.LongType()),
])


def count_batch(records: DataFrame, batch_id: int, root: str) -> None:
    """Apply one micro-batch to the page table and the hour counts under `root`."""
    spark = records.sparkSession
    events = parse_records(records).filter(non_null("domain", "page_id")).select(
        "domain", "page_id", "rev_timestamp", arrival_key().alias("ord")
    )
    newest = latest_by_key(events, ["domain", "page_id"], order="ord").persist()
    write = parts.write_name(spark, batch_id)
    pages = parts.read_parts(spark, f"{root}/pages", _PAGES, PAGE, before=write).filter(parts.in_buckets_of(newest, PAGE))
    touched = probe(pages.select(*_PAGES.names), newest, PAGE)
    previous = latest_by_key(touched, ["domain", "page_id"], order="ord")
    n, p = newest.alias("n"), previous.alias("p")
    joined = n.join(p, ["domain", "page_id"], "left").filter(F.col("p.ord").isNull() | (F.col("n.ord") > F.col("p.ord")))
    joined = joined.select(
        "domain", "page_id", F.col("n.rev_timestamp").alias("new_ts"), F.col("n.ord").alias("ord"),
        F.col("p.rev_timestamp").alias("old_ts"), F.col("p.ord").isNotNull().alias("had_page"),
    ).persist()
    try:
        plus = joined.filter(F.col("new_ts").isNotNull()).select(hour_of(F.col("new_ts")).alias("hour"), "domain", F.lit(1).alias("d"))
        minus = joined.filter(F.col("had_page") & F.col("old_ts").isNotNull()).select(
            hour_of(F.col("old_ts")).alias("hour"), "domain", F.lit(-1).alias("d")
        )
        deltas = plus.unionByName(minus).groupBy("hour", "domain").agg(F.sum("d").cast("bigint").alias("delta"))
        parts.write_part(deltas, f"{root}/deltas", write)
        updates = joined.select("domain", "page_id", F.col("new_ts").alias("rev_timestamp"), "ord")
        parts.write_part(updates, f"{root}/pages", write, PAGE, parts.bucket_count(newest.count()))
    finally:
        joined.unpersist()
        newest.unpersist()


def hour_counts(spark: SparkSession, root: str) -> DataFrame:
    """The current counts: one row per (hour, domain) holding at least one page."""
    deltas = parts.read_parts(spark, f"{root}/deltas", _DELTAS)
    totals = deltas.groupBy("hour", "domain").agg(F.sum("delta").cast("bigint").alias("created_pages"))
    return totals.filter(F.col("created_pages") > 0)


def start_counts(records: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the counting query of a streaming DataFrame of topic records."""
    writer = records.writeStream.foreachBatch(lambda df, batch_id: count_batch(df, batch_id, root))
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
