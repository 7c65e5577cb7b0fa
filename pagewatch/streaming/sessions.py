"""Creation sessions kept up to date from the topic.

Each micro-batch finds the pages whose latest event it changes, and so the
users it touches: their creators before and after the change. The sessions of
those users are rebuilt from their stored pages and written as that batch's
snapshot, together with the list of touched users, so a user whose last page
moved away ends with no sessions. The current sessions of a user are those of
the latest batch that touched them.

Pages are stored twice: split by page, to find what a batch changes, and split
by user, to rebuild sessions. In the second table a page that moves to another
user leaves a row that says so. A batch reads only the buckets of its own pages
and users, and only parts older than its own, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pagewatch.operators.keyed import latest_by_key, non_null, probe
from pagewatch.operators.sessions import creation_sessions
from pagewatch.sources import parts
from pagewatch.sources.store import ORD
from pagewatch.sources.topic import arrival_key, parse_records

PAGE = ["domain", "page_id"]
_PAGES = T.StructType([
    T.StructField("domain", T.StringType()), T.StructField("page_id", T.LongType()),
    T.StructField("user_id", T.LongType()), T.StructField("rev_timestamp", T.TimestampType()),
    T.StructField("ord", ORD),
])
_USER_PAGES = T.StructType([*_PAGES.fields, T.StructField("moved_away", T.BooleanType())])
_USERS = T.StructType([T.StructField("user_id", T.LongType())])
_SESSIONS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()), T.StructField("pages", T.LongType()),
    T.StructField("domains", T.LongType()),
])


def _changes(events: DataFrame, root: str, write: str) -> DataFrame:
    """The pages whose latest event is among `events`, with their creator until then as `old_user`."""
    newest = latest_by_key(events, PAGE, order="ord")
    stored = parts.read_parts(events.sparkSession, f"{root}/pages", _PAGES, PAGE, before=write)
    stored = stored.filter(parts.in_buckets_of(newest, PAGE)).select(*_PAGES.names)
    previous = latest_by_key(probe(stored, newest, PAGE), PAGE, order="ord")
    n, p = newest.alias("n"), previous.alias("p")
    changed = n.join(p, PAGE, "left").filter(F.col("p.ord").isNull() | (F.col("n.ord") > F.col("p.ord")))
    return changed.select(*PAGE, "n.user_id", "n.rev_timestamp", "n.ord", F.col("p.user_id").alias("old_user"))


def session_batch(records: DataFrame, batch_id: int, root: str, gap_seconds: int = 1800) -> None:
    """Apply one micro-batch of topic records to the sessions under `root`."""
    spark = records.sparkSession
    write = parts.write_name(spark, batch_id)
    events = parse_records(records).filter(non_null(*PAGE)).select(
        *PAGE, "user_id", "rev_timestamp", arrival_key().alias("ord")
    ).persist()
    changed = _changes(events, root, write).persist()
    try:
        buckets = parts.bucket_count(changed.count())
        gained = changed.select(*_PAGES.names, F.lit(False).alias("moved_away"))
        lost = changed.filter("old_user IS NOT NULL AND NOT old_user <=> user_id").select(
            *PAGE, F.col("old_user").alias("user_id"), "rev_timestamp", "ord", F.lit(True).alias("moved_away")
        )
        mine = gained.unionByName(lost).filter(F.col("user_id").isNotNull())
        touched = mine.select("user_id").distinct().persist()
        earlier = parts.read_parts(spark, f"{root}/user_pages", _USER_PAGES, ["user_id"], before=write)
        earlier = probe(earlier.filter(parts.in_buckets_of(touched, ["user_id"])), touched, ["user_id"])
        pages = latest_by_key(earlier.select(*_USER_PAGES.names).unionByName(mine), ["user_id", *PAGE], order="ord")
        current = pages.filter(~F.col("moved_away") & F.col("rev_timestamp").isNotNull()).persist()
        parts.write_part(creation_sessions(current, gap_seconds), f"{root}/sessions", write)
        parts.write_part(touched, f"{root}/users", write)
        parts.write_part(mine, f"{root}/user_pages", write, ["user_id"], buckets)
        parts.write_part(changed.drop("old_user"), f"{root}/pages", write, PAGE, buckets)
        current.unpersist()
        touched.unpersist()
    finally:
        changed.unpersist()
        events.unpersist()


def current_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The sessions as of the last batch: per user, the snapshot of the latest batch that touched them."""
    number, write = F.split("part", "-")[0].cast("int"), F.regexp_replace("part", "^[0-9]+-", "")
    users = parts.read_parts(spark, f"{root}/users", _USERS)
    last = users.groupBy("user_id").agg(F.max(F.struct(number.alias("n"), write.alias("write"))).alias("last"))
    sessions = parts.read_parts(spark, f"{root}/sessions", _SESSIONS).withColumn("write", write)
    return sessions.join(last.select("user_id", "last.write"), ["user_id", "write"], "left_semi").select(*_SESSIONS.names)


def start_sessions(records: DataFrame, root: str, checkpoint: str, trigger: dict | None = None, gap_seconds: int = 1800) -> StreamingQuery:
    """Start the sessions query of a streaming DataFrame of topic records."""
    writer = records.writeStream.foreachBatch(lambda df, batch_id: session_batch(df, batch_id, root, gap_seconds))
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
