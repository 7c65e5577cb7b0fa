"""Continuous ingest of the topic into the five keyed views.

Each micro-batch is parsed once, persisted, reduced to one row per view key
(latest arrival wins inside the batch) and written as a part of every view;
reads apply the latest-row rule across parts (see `pagewatch.sources.store`).
A replayed micro-batch rewrites its own parts with the same rows, so the views
do not change; the query's checkpoint makes a restart resume after the last
committed batch. A query with a new checkpoint adds parts of its own. Records that lack a
view key are written to a quarantine table and the stream keeps running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagewatch.plans.audits import missing_views
from pagewatch.plans.jobs import read_views, write_views
from pagewatch.schemas import QUARANTINE
from pagewatch.sources import parts, store
from pagewatch.sources.topic import archive_key, arrival_key, parse_records


def ingest_batch(records: DataFrame, batch_id: int, root: str) -> None:
    """Upsert one micro-batch of topic records into the views under `root`.

    A batch without any registered creator writes no part to the two user
    views; the parts it would write hold no rows.
    """
    events = parse_records(records, extra=("value",)).withColumn("ord", arrival_key()).persist()
    try:
        write = parts.write_name(records.sparkSession, batch_id)
        with_users = not events.filter(F.col("user_id").isNotNull()).isEmpty()
        skip = () if with_users else ("user_table", "user_time_table")
        write_views(events, root, write, skip=skip)
        rejects = missing_views(events).select(*QUARANTINE.names)
        parts.write_part(rejects, f"{root}/rejected_events", write)
    finally:
        events.unpersist()


def start_ingest(
    records: DataFrame, root: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Start the ingest query of a streaming DataFrame of topic records.

    `trigger` is passed to `DataStreamWriter.trigger` (for example
    `{"availableNow": True}`); the default is Spark's micro-batch trigger.
    """
    writer = records.writeStream.foreachBatch(lambda df, batch_id: ingest_batch(df, batch_id, root))
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def backfill(spark: SparkSession, events: DataFrame, root: str) -> bool:
    """Seed the views under `root` from archive flat events, once.

    Archive rows take arrival keys that order before every topic record, so a
    later topic event replaces an archive event with the same key and never
    the reverse. Returns False when the seed part already exists.
    """
    seeds = [parts.part_for(spark, f"{root}/{name}", store.ARCHIVE) for name in store.VIEW_KEYS]
    if all(parts.path_exists(spark, f"{root}/{name}/part={seed}/_SUCCESS") for name, seed in zip(store.VIEW_KEYS, seeds)):
        return False
    write_views(events.withColumn("ord", archive_key()), root, store.ARCHIVE)
    return True


def stored_views(spark: SparkSession, root: str) -> DataFrame:
    """The views under `root`, stacked."""
    return read_views(spark, root)
