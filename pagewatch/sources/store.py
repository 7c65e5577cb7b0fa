"""Stored keyed views and reports on Parquet, with upsert semantics.

Both are tables of parts (`pagewatch.sources.parts`), one part per write.

A view's rows carry `ord`, the arrival key of the event that produced them.
Reading applies the latest-row rule across all parts, so a later part replaces
earlier rows with the same key: an upsert. Views are split by the column their
lookups name; the two keyed on event time are split by date, so a read for a
span of time lists only its dates. `compact_view` rewrites the latest rows as
a single part and retires the parts it read.

A report's rows are one list of records per `start_hour`, split by date. The
latest write of an hour counts, so a repeated run replaces that hour and leaves
every other as it was. An hour computed as empty is stored as a blank row.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewatch.functions.time import to_utc, ts_lit
from pagewatch.operators.keyed import latest_by_key
from pagewatch.schemas import REPORT_TABLES, STACKED_VIEWS, VIEW_COLUMNS, VIEW_KEYS
from pagewatch.sources import parts

ORD = T.StructType([
    T.StructField("source", T.IntegerType()), T.StructField("t", T.TimestampType()),
    T.StructField("p", T.LongType()), T.StructField("o", T.LongType()),
])
# The write that seeds a store from the archive.
ARCHIVE = "archive"
# Views keyed on event time, split by date; the others by the column that lookups name.
TIME_KEYED = ("user_time_table", "page_time_table")
BUCKET_KEYS = {"domain_table": ("domain",), "user_table": ("user_id",), "page_table": ("page_id",)}


def _view_schema(name: str) -> T.StructType:
    fields = {f.name: f for f in STACKED_VIEWS.fields}
    return T.StructType([fields[c] for c in VIEW_COLUMNS[name]] + [T.StructField("ord", ORD)])


def _split(name: str) -> dict:
    return {"date": "event_date"} if name in TIME_KEYED else {"bucket_by": BUCKET_KEYS[name]}


def write_view_part(rows: DataFrame, root: str, name: str, write: str, buckets: int = 1) -> str:
    """Write (or replace) the part of `write` in view `name`; `rows` has the view columns and `ord`, and one row per key."""
    rows = rows.select(*VIEW_COLUMNS[name], "ord")
    if name in TIME_KEYED:
        rows = rows.withColumn("event_date", F.to_date("rev_timestamp"))
    return parts.write_part(rows, f"{root}/{name}", write, buckets=buckets, **_split(name))


def replace_view(rows: DataFrame, root: str, name: str, buckets: int = 1) -> None:
    """Make `rows` the whole content of view `name`."""
    spark, folder = rows.sparkSession, f"{root}/{name}"
    earlier = parts.live_parts(spark, folder)
    write_view_part(rows, root, name, f"{ARCHIVE}-{uuid.uuid4().hex[:12]}", buckets)
    parts.retire(spark, folder, earlier)


def read_view_parts(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of all parts of view `name` in use, with `ord` and `part`, before the latest-row rule."""
    return parts.read_parts(spark, f"{root}/{name}", _view_schema(name), **_split(name))


def read_view(
    spark: SparkSession, root: str, name: str,
    span: tuple[str | dt.datetime, str | dt.datetime] | None = None, key: object = None,
) -> DataFrame:
    """View `name` as stored: the latest row per key across all parts.

    `span` = (start, end) keeps the rows of a time-keyed view with event time
    in [start, end), reading only its dates. `key` keeps the rows of another
    view with that domain, user id or page id, reading only its buckets. Both
    are part of the view's key, so the latest-row rule stays exact.
    """
    rows = read_view_parts(spark, root, name)
    if span is not None:
        if name not in TIME_KEYED:
            raise ValueError(f"{name} is not keyed on event time")
        start, end = to_utc(span[0]), to_utc(span[1])
        rows = rows.filter(
            (F.col("event_date") >= F.lit(start.date())) & (F.col("event_date") <= F.lit(end.date()))
            & (F.col("rev_timestamp") >= ts_lit(start)) & (F.col("rev_timestamp") < ts_lit(end))
        )
    if key is not None:
        if name in TIME_KEYED:
            raise ValueError(f"{name} is keyed on event time: give a span")
        column = BUCKET_KEYS[name][0]
        value = F.lit(key).cast(rows.schema[column].dataType)
        rows = rows.filter(parts.in_bucket_of(value) & (F.col(column) == value))
    if len(parts.live_parts(spark, f"{root}/{name}")) == 1:
        return rows.select(*VIEW_COLUMNS[name], "ord")
    return _latest(rows, name)


def _latest(rows: DataFrame, name: str) -> DataFrame:
    columns = [*VIEW_COLUMNS[name], "ord"]
    return latest_by_key(rows.select(*columns), list(VIEW_KEYS[name]), order="ord").select(*columns)


def compact_view(spark: SparkSession, root: str, name: str) -> list[str]:
    """Rewrite view `name` as one part and retire the parts it replaces; returns their folders.

    Rows keep their arrival keys, so events that arrive or are replayed later
    still meet the same rule. The new part is complete before the old ones are
    retired: readers see the same rows at any moment, and an interrupted run
    loses none. Retired folders are no longer read; whoever owns the store may
    delete them once no earlier reader is left.
    """
    folder = f"{root}/{name}"
    live = parts.live_parts(spark, folder)
    if len(live) < 2:
        return []
    rows = read_view_parts(spark, root, name)
    write_view_part(_latest(rows, name), root, name, f"compact-{uuid.uuid4().hex[:12]}", parts.bucket_count(rows.count()))
    parts.retire(spark, folder, live)
    return [f"{folder}/part={part}" for part in live]


def write_report(packed: DataFrame, root: str, name: str, start_hours: DataFrame) -> None:
    """Store report rows (one per start_hour), replacing exactly the hours in `start_hours`.

    An hour without a row in `packed` gets a blank one, which replaces what an
    earlier run stored for it.
    """
    rows = start_hours.select("start_hour").distinct().join(packed, "start_hour", "left")
    rows = rows.select(*[f.name for f in REPORT_TABLES[name].fields], F.to_date("start_hour").alias("start_date"))
    parts.write_part(rows, f"{root}/{name}", f"run-{uuid.uuid4().hex[:12]}", date="start_date")


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored report `name`, the latest write of each hour; empty when nothing was written yet."""
    schema = REPORT_TABLES[name]
    rows = parts.read_parts(spark, f"{root}/{name}", schema, date="start_date")
    if len(parts.live_parts(spark, f"{root}/{name}")) > 1:
        number = F.split("part", "-")[0].cast("int").alias("number")
        rows = latest_by_key(rows.select(number, *schema.names), ["start_hour"], order="number")
    return rows.filter(F.col("statistics").isNotNull()).select(*[f.name for f in schema.fields])
