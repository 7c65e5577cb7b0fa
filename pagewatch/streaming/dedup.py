"""A deduplicated event stream: one record per event id, its first delivery.

Per micro-batch, the earliest record of each event id is kept, then those
that an earlier batch emitted at the same or an earlier place in arrival
order are dropped, and the rest is added to the output as a part of its own,
split by event id, so that a batch reads only the buckets of its own ids. Topic partitions are read at their own pace, so a batch may bring an
earlier delivery of an event that is already out; it is emitted as a
correction, and `read_emitted` lets the earliest delivery win. A replayed
batch rewrites its own part from the same earlier parts, so nothing is
emitted twice across a restart. Records without an event id, including
unparsable payloads, are not emitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pagewatch.operators.keyed import probe
from pagewatch.sources import parts
from pagewatch.sources.topic import arrival_key, parse_records

EMITTED_COLUMNS = ("event_id", "partition", "offset", "timestamp", "domain", "user_id", "page_id", "page_title", "rev_timestamp")


def _emitted_schema() -> T.StructType:
    return T.StructType([
        T.StructField("event_id", T.StringType()), T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
        T.StructField("domain", T.StringType()), T.StructField("user_id", T.LongType()),
        T.StructField("page_id", T.LongType()), T.StructField("page_title", T.StringType()),
        T.StructField("rev_timestamp", T.TimestampType()),
    ])


def _first_deliveries(events: DataFrame) -> DataFrame:
    """The record of each event id that arrived first, with the same columns."""
    rest = [c for c in events.columns if c != "event_id"]
    first = F.min(F.struct(arrival_key().alias("_ord"), *rest)).alias("_first")
    return events.groupBy("event_id").agg(first).select("event_id", *[F.col(f"_first.{c}").alias(c) for c in rest])


def read_emitted(spark: SparkSession, root: str) -> DataFrame:
    """One row per event: its first delivery."""
    return _first_deliveries(emissions(spark, root))


def emissions(spark: SparkSession, root: str) -> DataFrame:
    """Every emitted record in the output, corrections and what they correct included."""
    return parts.read_parts(spark, f"{root}/emitted", _emitted_schema(), ["event_id"]).select(*EMITTED_COLUMNS)


def emitted_before(spark: SparkSession, root: str, write: str, keys: DataFrame) -> DataFrame:
    """What was emitted before `write` for the event ids of `keys`."""
    rows = parts.read_parts(spark, f"{root}/emitted", _emitted_schema(), ["event_id"], before=write)
    return probe(rows.filter(parts.in_buckets_of(keys, ["event_id"])), keys, ["event_id"])


def dedup_batch(records: DataFrame, batch_id: int, root: str) -> None:
    """Emit the first deliveries of one micro-batch, unless an earlier batch emitted the event at least as early."""
    spark = records.sparkSession
    events = parse_records(records, event_id=True).filter(F.col("event_id").isNotNull())
    first = _first_deliveries(events.select(*EMITTED_COLUMNS)).withColumn("ord", arrival_key()).persist()
    try:
        write = parts.write_name(spark, batch_id)
        seen = emitted_before(spark, root, write, first).select(F.col("event_id").alias("seen_id"), arrival_key().alias("seen_ord"))
        fresh = first.join(seen, (F.col("event_id") == F.col("seen_id")) & (F.col("seen_ord") <= F.col("ord")), "left_anti")
        buckets = parts.bucket_count(first.count())
        parts.write_part(fresh.select(*EMITTED_COLUMNS), f"{root}/emitted", write, ["event_id"], buckets)
    finally:
        first.unpersist()


def start_dedup(records: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the dedup query of a streaming DataFrame of topic records."""
    writer = records.writeStream.foreachBatch(lambda df, batch_id: dedup_batch(df, batch_id, root))
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
