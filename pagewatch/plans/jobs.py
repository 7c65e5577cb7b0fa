"""Batch jobs that write stored tables: view rebuilds, hourly reports and backfills."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewatch.functions.time import HOUR, floor_hour, plus_hours, ts_lit
from pagewatch.operators.keyed import latest_by_key
from pagewatch.plans import reports, views
from pagewatch.plans.audits import missing_views
from pagewatch.schemas import QUARANTINE, STACKED_REPORTS, VIEW_COLUMNS, VIEW_KEYS, VIEW_NAMES
from pagewatch.session import stored
from pagewatch.sources import parts, store
from pagewatch.sources.parts import bucket_count
from pagewatch.sources.topic import archive_key, arrival_key, parse_mended

# Hours that each report's window covers.
REPORT_HOURS = {"domain_stats": 1, "domain_bot_stats": 6, "user_stats": 6}


def view_rows(name: str, events: DataFrame, order: str = "ord") -> DataFrame:
    """The rows of view `name` over `events`, reduced to one per key, with `order` kept."""
    builder = views.VIEW_BUILDERS[name]
    if name == "domain_table":
        keyed = events.filter(F.col("domain").isNotNull() & F.col("page_id").isNotNull())
        return latest_by_key(keyed.select("domain", "page_id", order), list(VIEW_KEYS[name]), order)
    return builder(events, order)


def write_views(events: DataFrame, root: str, write: str, order: str = "ord", skip: tuple[str, ...] = ()) -> None:
    """Write the part of `write` in the five views (less `skip`) from `events`, which carry `order`."""
    buckets = bucket_count(events.count())
    for name in VIEW_NAMES:
        if name in skip:
            continue
        rows = view_rows(name, events, order)
        if order != "ord":
            rows = rows.withColumnRenamed(order, "ord")
        store.write_view_part(rows, root, name, write, buckets)


def read_views(spark: SparkSession, root: str) -> DataFrame:
    """The five stored views, stacked."""
    return views.stack_views({name: store.read_view(spark, root, name) for name in VIEW_NAMES})


def store_view(spark: SparkSession, events: DataFrame, root: str, name: str) -> DataFrame:
    """Write view `name` of archive flat events under `root`, replacing it, and return it as stored."""
    store.replace_view(view_rows(name, events.withColumn("ord", archive_key())), root, name, bucket_count(events.count()))
    return store.read_view(spark, root, name).select(*VIEW_COLUMNS[name])


def compact_views(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Rewrite each stored view as one part; returns the folders of the parts made obsolete, per view."""
    return {name: store.compact_view(spark, root, name) for name in VIEW_NAMES}


def rebuild_views(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Rebuild all five views under `root` from archive flat events, replacing their content.

    Rows lacking a view key are written to `root/rejected_archive_rows`.
    Returns the stacked views as stored.
    """
    keyed = events.withColumn("ord", archive_key()).persist()
    try:
        buckets = bucket_count(keyed.count())
        for name in VIEW_NAMES:
            store.replace_view(view_rows(name, keyed), root, name, buckets)
        missing_views(keyed.drop("ord")).write.mode("overwrite").parquet(f"{root}/rejected_archive_rows")
    finally:
        keyed.unpersist()
    return read_views(spark, root)


def _stack_reports(domain: DataFrame | None, bots: DataFrame | None, users: DataFrame | None) -> DataFrame:
    parts = []
    for name, df in (("domain_stats", domain), ("domain_bot_stats", bots), ("user_stats", users)):
        if df is None:
            continue
        parts.append(df.select(
            F.lit(name).alias("report"),
            *[
                (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in STACKED_REPORTS.fields[1:]
            ],
            *([F.col("run_hour")] if "run_hour" in df.columns else []),
        ))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked


def store_report(flat: DataFrame, name: str, run_hours: DataFrame, root: str) -> DataFrame:
    """Store report `name` as one row per start_hour and return all of it as stored.

    `run_hours` (column `end_hour`) names the runs that `flat` answers: their
    stored rows are replaced, also by nothing, and all others stay.
    """
    pack = reports.pack_user_report if name == "user_stats" else reports.pack_domain_report
    start_hours = run_hours.select(plus_hours(F.col("end_hour"), -REPORT_HOURS[name]).alias("start_hour"))
    store.write_report(pack(flat), root, name, start_hours)
    return read_report(run_hours.sparkSession, root, name)


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored report `name` as flat rows."""
    unpack = reports.unpack_user_report if name == "user_stats" else reports.unpack_domain_report
    return unpack(store.read_report(spark, root, name))


def store_reports(domain: DataFrame, bots: DataFrame, users: DataFrame, run_hours: DataFrame, root: str) -> DataFrame:
    """Store the three reports of `run_hours` and return everything stored, stacked."""
    return _stack_reports(
        store_report(domain, "domain_stats", run_hours, root),
        store_report(bots, "domain_bot_stats", run_hours, root),
        store_report(users, "user_stats", run_hours, root),
    )


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """The three stored reports as stacked flat rows."""
    return _stack_reports(*[read_report(spark, root, name) for name in REPORT_HOURS])


def hourly_reports(
    spark: SparkSession, page_time: DataFrame, user_time: DataFrame, as_of: str | dt.datetime, root: str,
    order: str = "seq",
) -> DataFrame:
    """Compute and store the three reports of the run at `as_of`; return their stacked rows.

    `order` names the arrival-order column of `user_time` (`ord` for stored views).
    """
    domain = reports.domain_stats(page_time, as_of)
    bots = reports.domain_bot_stats(page_time, as_of)
    users = reports.user_stats(user_time, as_of, order=order)
    h = floor_hour(as_of)
    reported = store_reports(domain, bots, users, run_hours(spark, h, h), root)
    return reported.filter(F.col("end_hour") == ts_lit(h))


def hourly_reports_from_store(
    spark: SparkSession, views_root: str, as_of: str | dt.datetime, reports_root: str
) -> DataFrame:
    """The hourly report job over stored views: reads only the dates of its windows."""
    h = floor_hour(as_of)
    span = (h - 6 * HOUR, h)
    page_time = store.read_view(spark, views_root, "page_time_table", span=span)
    user_time = store.read_view(spark, views_root, "user_time_table", span=span)
    return hourly_reports(spark, page_time, user_time, as_of, reports_root, order="ord")


def run_hours(spark: SparkSession, first_hour: str | dt.datetime, last_hour: str | dt.datetime) -> DataFrame:
    """Every whole hour in [first, last] (column `end_hour`)."""
    hours = F.sequence(ts_lit(floor_hour(first_hour)), ts_lit(floor_hour(last_hour)), F.expr("INTERVAL 1 HOUR"))
    return spark.range(1).select(F.explode(hours).alias("end_hour"))


def missing_run_hours(spark: SparkSession, runs: DataFrame, first_hour: str | dt.datetime, last_hour: str | dt.datetime) -> DataFrame:
    """Hours in [first, last] without a run whose status is exactly 'succeeded' (column `end_hour`)."""
    succeeded = runs.filter(F.col("status") == F.lit("succeeded")).select(F.col("scheduled_hour").alias("end_hour"))
    return run_hours(spark, first_hour, last_hour).join(succeeded, "end_hour", "left_anti")


def report_backfill(
    spark: SparkSession,
    page_time: DataFrame,
    user_time: DataFrame,
    runs: DataFrame,
    first_hour: str | dt.datetime,
    last_hour: str | dt.datetime,
    root: str,
) -> DataFrame:
    """Recompute and store the reports of every hour whose scheduled run did not succeed.

    Returns the recomputed rows with `run_hour`, the hour of the run they replace.
    """
    hours = stored(missing_run_hours(spark, runs, first_hour, last_hour), "missing-hours")
    domain = reports.domain_report_history(page_time, first_hour, last_hour, width=1, run_hours=hours)
    bots = reports.domain_report_history(page_time, first_hour, last_hour, width=6, bots=True, run_hours=hours)
    users = reports.user_report_history(user_time, first_hour, last_hour, width=6, k=20, run_hours=hours)
    reported = store_reports(domain, bots, users, hours, root).withColumn("run_hour", F.col("end_hour"))
    recomputed = reported.join(hours.withColumnRenamed("end_hour", "run_hour"), "run_hour", "left_semi")
    return recomputed.select("run_hour", *[f.name for f in STACKED_REPORTS.fields])


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """The topic records that a view of the store under `root` could not take."""
    return parts.read_parts(spark, f"{root}/rejected_events", QUARANTINE).select(*QUARANTINE.names)


def replay_rejected(spark: SparkSession, root: str) -> None:
    """Mend the quarantined topic records of the store under `root` whose page id came as text.

    A mended record enters the views with its own arrival key, so it replaces
    older rows and never a newer one. What it wrote itself before, without a
    page id, has the same key; of such rows the latest-row rule takes the one
    that has a page id. Records that still miss a view stay in quarantine.
    """
    folder = f"{root}/rejected_events"
    earlier = parts.live_parts(spark, folder)
    events = parse_mended(quarantined(spark, root)).withColumn("ord", arrival_key()).persist()
    try:
        write = f"mended-{uuid.uuid4().hex[:12]}"
        write_views(events.filter("mended"), root, write)
        parts.write_part(missing_views(events).select(*QUARANTINE.names), folder, write)
        parts.retire(spark, folder, earlier)
    finally:
        events.unpersist()
