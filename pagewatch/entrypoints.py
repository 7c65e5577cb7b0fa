"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

These bind the library's DataFrame functions to the tables of one data
folder (`page_creations`, `feed_messages`, `feed_frames`, `api_requests`,
`report_runs`) with the default parameters below. Every job reads whole
tables; nothing is sampled or capped except where a top-k is the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewatch.functions.time import HOUR, floor_hour, hour_of, to_utc
from pagewatch.operators import components, scoring, sessions, sketches
from pagewatch.operators.keyed import non_null
from pagewatch.plans import audits, batch_serving, changes, drift, jobs, publishing, refresh, reports, request_answers, served, views
from pagewatch.session import job_folder, stored
from pagewatch.sources import frames, requests, topic
from pagewatch.sources.archive import flat_events, read_archive
from pagewatch.sources.tables import read_table, stream_table
from pagewatch.streaming import counts, dedup, ingest, relay
from pagewatch.streaming import sessions as stream_sessions

# Default parameters of the jobs (UTC).
AS_OF = "2026-03-10 12:30:00"
FIRST_HOUR = "2026-03-02 01:00:00"
LAST_HOUR = "2026-03-16 00:00:00"
RANGE_START = "2026-03-10 05:00:00"
RANGE_END = "2026-03-10 11:00:00"
USER_ID = 41
DOMAIN = "data.lorepedia.example"
PAGE_ID = 540003
SESSION_GAP_SECONDS = 30 * 60
DRAIN = {"availableNow": True}
# A micro-batch takes files up to this size: what it costs besides its rows is then paid per amount of data, not per file.
BATCH_BYTES = 128 * 1024 * 1024


# Flat events and keyed views of the archive.

def flatten_archive(spark: SparkSession, root: str) -> DataFrame:
    return flat_events(spark, root)


def domain_table(spark: SparkSession, root: str) -> DataFrame:
    return jobs.store_view(spark, flat_events(spark, root), job_folder(spark, "view"), "domain_table")


def user_table(spark: SparkSession, root: str) -> DataFrame:
    return jobs.store_view(spark, flat_events(spark, root), job_folder(spark, "view"), "user_table")


def user_time_table(spark: SparkSession, root: str) -> DataFrame:
    return jobs.store_view(spark, flat_events(spark, root), job_folder(spark, "view"), "user_time_table")


def page_table(spark: SparkSession, root: str) -> DataFrame:
    return jobs.store_view(spark, flat_events(spark, root), job_folder(spark, "view"), "page_table")


def page_time_table(spark: SparkSession, root: str) -> DataFrame:
    return jobs.store_view(spark, flat_events(spark, root), job_folder(spark, "view"), "page_time_table")


def latest_event_per_page(spark: SparkSession, root: str) -> DataFrame:
    return views.latest_event_per_page(flat_events(spark, root))


# Hourly reports.

def _span(first: str, last: str, width: int) -> tuple[dt.datetime, dt.datetime]:
    """The event-time span read by reports of `width` hours ending at run hours first..last."""
    return floor_hour(first) - width * HOUR, floor_hour(last)


def domain_stats(spark: SparkSession, root: str) -> DataFrame:
    events = flat_events(spark, root, _span(AS_OF, AS_OF, 1))
    return reports.domain_stats(views.page_time_table(events), AS_OF)


def domain_bot_stats(spark: SparkSession, root: str) -> DataFrame:
    events = flat_events(spark, root, _span(AS_OF, AS_OF, 6))
    return reports.domain_bot_stats(views.page_time_table(events), AS_OF)


def user_stats(spark: SparkSession, root: str) -> DataFrame:
    events = flat_events(spark, root, _span(AS_OF, AS_OF, 6))
    return reports.user_stats(views.user_time_table(events), AS_OF)


def domain_stats_history(spark: SparkSession, root: str) -> DataFrame:
    page_time = views.page_time_table(flat_events(spark, root, _span(FIRST_HOUR, LAST_HOUR, 1)))
    report = reports.domain_report_history(page_time, FIRST_HOUR, LAST_HOUR, width=1)
    return _stored_history(spark, report, "domain_stats")


def domain_bot_stats_history(spark: SparkSession, root: str) -> DataFrame:
    page_time = views.page_time_table(flat_events(spark, root, _span(FIRST_HOUR, LAST_HOUR, 6)))
    report = reports.domain_report_history(page_time, FIRST_HOUR, LAST_HOUR, width=6, bots=True)
    return _stored_history(spark, report, "domain_bot_stats")


def user_stats_history(spark: SparkSession, root: str) -> DataFrame:
    user_time = views.user_time_table(flat_events(spark, root, _span(FIRST_HOUR, LAST_HOUR, 6)))
    report = reports.user_report_history(user_time, FIRST_HOUR, LAST_HOUR, width=6, k=20)
    return _stored_history(spark, report, "user_stats")


def _stored_history(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    return jobs.store_report(report, name, jobs.run_hours(spark, FIRST_HOUR, LAST_HOUR), job_folder(spark, "history"))


# Served queries.

def created_pages_statistics(spark: SparkSession, root: str) -> DataFrame:
    h = floor_hour(AS_OF)
    events = flat_events(spark, root, (h - 7 * HOUR, h - HOUR))
    return served.created_pages_statistics(views.page_time_table(events), AS_OF)


def bots_statistics(spark: SparkSession, root: str) -> DataFrame:
    h = floor_hour(AS_OF)
    events = flat_events(spark, root, (h - 7 * HOUR, h - HOUR))
    return served.bots_statistics(views.page_time_table(events), AS_OF)


def top_users_statistics(spark: SparkSession, root: str) -> DataFrame:
    h = floor_hour(AS_OF)
    events = flat_events(spark, root, (h - 7 * HOUR, h - HOUR))
    return served.top_users_statistics(views.user_time_table(events), AS_OF)


def domains(spark: SparkSession, root: str) -> DataFrame:
    return served.domains(views.domain_table(flat_events(spark, root)))


def pages_by_user(spark: SparkSession, root: str) -> DataFrame:
    return served.pages_by_user(views.user_table(flat_events(spark, root)), USER_ID)


def page_count_for_domain(spark: SparkSession, root: str) -> DataFrame:
    return served.page_count_for_domain(views.domain_table(flat_events(spark, root)), DOMAIN)


def page_by_id(spark: SparkSession, root: str) -> DataFrame:
    return served.page_by_id(views.page_table(flat_events(spark, root)), PAGE_ID)


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    events = flat_events(spark, root, (RANGE_START, to_utc(RANGE_END) + dt.timedelta(microseconds=1)))
    return served.user_activity(views.user_time_table(events), RANGE_START, RANGE_END)


def active_users(spark: SparkSession, root: str) -> DataFrame:
    events = flat_events(spark, root, (RANGE_START, to_utc(RANGE_END) + dt.timedelta(microseconds=1)))
    return served.active_users(views.user_time_table(events), RANGE_START, RANGE_END)


def domain_page_counts(spark: SparkSession, root: str) -> DataFrame:
    return served.domain_page_counts(views.domain_table(flat_events(spark, root)))


# Lossless reports over the latest event per wiki page.

def lossless_domain_stats(spark: SparkSession, root: str) -> DataFrame:
    latest = views.latest_event_per_page(flat_events(spark, root)).filter(F.col("rev_timestamp").isNotNull())
    return reports.domain_stats(latest, AS_OF)


def lossless_user_stats(spark: SparkSession, root: str) -> DataFrame:
    latest = views.latest_event_per_page(flat_events(spark, root)).filter(non_null("user_id", "rev_timestamp"))
    return reports.user_stats(latest, AS_OF)


# Audits.

def bot_share_by_domain(spark: SparkSession, root: str) -> DataFrame:
    return audits.bot_share_by_domain(views.page_time_table(flat_events(spark, root)))


def redelivery_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.redelivery_audit(read_archive(spark, root))


def page_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    return audits.page_id_collisions(views.domain_table(flat_events(spark, root)))


def user_time_key_losses(spark: SparkSession, root: str) -> DataFrame:
    return audits.user_time_key_losses(flat_events(spark, root))


def user_renames(spark: SparkSession, root: str) -> DataFrame:
    return audits.user_renames(flat_events(spark, root))


def field_null_rates(spark: SparkSession, root: str) -> DataFrame:
    return audits.field_null_rates(flat_events(spark, root))


def int32_overflow_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.int32_overflow_audit(read_archive(spark, root))


def unknown_fields_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.unknown_fields_audit(topic.read_records(spark, root))


def title_normalization_clashes(spark: SparkSession, root: str) -> DataFrame:
    return audits.title_normalization_clashes(views.latest_event_per_page(flat_events(spark, root)))


def cross_domain_user_ids(spark: SparkSession, root: str) -> DataFrame:
    return audits.cross_domain_user_ids(flat_events(spark, root))


def article_counts_by_domain(spark: SparkSession, root: str) -> DataFrame:
    return audits.article_counts_by_domain(read_archive(spark, root))


def replayed_frames(spark: SparkSession, root: str) -> DataFrame:
    return audits.replayed_frames(frames.sse_messages(frames.read_frames(spark, root)))


def route_usage_hourly(spark: SparkSession, root: str) -> DataFrame:
    return audits.route_usage_hourly(requests.parse_request_log(requests.read_requests(spark, root)))


def ingest_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return audits.ingest_lag_quantiles(topic.parse_records(topic.read_records(spark, root)))


def stale_report_hours(spark: SparkSession, root: str) -> DataFrame:
    parsed = topic.parse_records(topic.read_records(spark, root))
    return audits.stale_report_hours(parsed, read_table(spark, root, "report_runs"))


def lost_upstream_events(spark: SparkSession, root: str) -> DataFrame:
    return audits.lost_upstream_events(read_archive(spark, root))


def creator_retention(spark: SparkSession, root: str) -> DataFrame:
    return audits.creator_retention(views.latest_event_per_page(flat_events(spark, root)))


def report_drift_history(spark: SparkSession, root: str) -> DataFrame:
    parsed = stored(topic.parse_records(topic.read_records(spark, root)), "parsed-records")
    return drift.report_drift_history(parsed, read_table(spark, root, "report_runs"))


def late_arrival_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return drift.late_arrivals(topic.parse_records(topic.read_records(spark, root)))


def missed_report_requests(spark: SparkSession, root: str) -> DataFrame:
    return drift.missed_report_requests(_parsed_requests(spark, root), read_table(spark, root, "report_runs"))


# Topic, frames and request log.

def parse_events(spark: SparkSession, root: str) -> DataFrame:
    return topic.parse_events(topic.read_records(spark, root))


def rejected_events(spark: SparkSession, root: str) -> DataFrame:
    rejected = audits.rejected_events(topic.parse_events(topic.read_records(spark, root), keep_value=True))
    return stored(rejected, "quarantine")


def sse_messages(spark: SparkSession, root: str) -> DataFrame:
    return frames.sse_messages(frames.read_frames(spark, root))


def parse_request_log(spark: SparkSession, root: str) -> DataFrame:
    return requests.parse_request_log(requests.read_requests(spark, root))


# Approximate aggregates, behaviour and identity.

def approx_distinct_pages_per_domain(spark: SparkSession, root: str) -> DataFrame:
    rows = flat_events(spark, root).filter(non_null("domain", "page_id"))
    return sketches.approx_distinct(rows, ["domain"], "page_id", "approx_pages")


def approx_active_users_hourly(spark: SparkSession, root: str) -> DataFrame:
    rows = flat_events(spark, root).filter(non_null("user_id", "rev_timestamp"))
    rows = rows.withColumn("hour", hour_of(F.col("rev_timestamp")))
    return sketches.approx_distinct(rows, ["hour"], "user_id", "approx_users")


def approx_top_creators(spark: SparkSession, root: str) -> DataFrame:
    return sketches.heavy_hitters(flat_events(spark, root), "user_id")


def account_link_components(spark: SparkSession, root: str) -> DataFrame:
    edges = flat_events(spark, root).filter(non_null("user_id", "user_text"))
    return components.link_components(edges, "user_id", "user_text")


def user_creation_sessions(spark: SparkSession, root: str) -> DataFrame:
    pages = views.latest_event_per_page(flat_events(spark, root)).filter(non_null("user_id", "rev_timestamp"))
    return sessions.creation_sessions(pages, SESSION_GAP_SECONDS)


def bot_score(spark: SparkSession, root: str) -> DataFrame:
    features = scoring.account_features(read_archive(spark, root))
    return scoring.bot_scores(features, (F.col("user_id") % 5) != 0)


# Batch answers to the logged requests.

def _parsed_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.parsed_request_table(spark, requests.read_requests(spark, root))


def batch_pages_by_user(spark: SparkSession, root: str) -> DataFrame:
    return batch_serving.batch_pages_by_user(_parsed_requests(spark, root), views.user_table(flat_events(spark, root)))


def batch_page_count_for_domain(spark: SparkSession, root: str) -> DataFrame:
    return batch_serving.batch_page_count_for_domain(_parsed_requests(spark, root), views.domain_table(flat_events(spark, root)))


def batch_page_by_id(spark: SparkSession, root: str) -> DataFrame:
    return batch_serving.batch_page_by_id(_parsed_requests(spark, root), views.page_table(flat_events(spark, root)))


def batch_active_users(spark: SparkSession, root: str) -> DataFrame:
    return batch_serving.batch_active_users(_parsed_requests(spark, root), views.user_time_table(flat_events(spark, root)))


def batch_created_pages_statistics(spark: SparkSession, root: str) -> DataFrame:
    return batch_serving.batch_created_pages_statistics(_parsed_requests(spark, root), views.page_time_table(flat_events(spark, root)))


def batch_bots_statistics(spark: SparkSession, root: str) -> DataFrame:
    return batch_serving.batch_bots_statistics(_parsed_requests(spark, root), views.page_time_table(flat_events(spark, root)))


def batch_top_users_statistics(spark: SparkSession, root: str) -> DataFrame:
    return batch_serving.batch_top_users_statistics(_parsed_requests(spark, root), views.user_time_table(flat_events(spark, root)))


def serve_request_log(spark: SparkSession, root: str) -> DataFrame:
    parsed = stored(topic.parse_records(topic.read_records(spark, root)), "parsed-records")
    return request_answers.serve_request_log(_parsed_requests(spark, root), parsed, read_table(spark, root, "report_runs"))


# Jobs that write stored tables; each run writes under a new folder of the shared checkpoint root.

def rebuild_views_from_archive(spark: SparkSession, root: str) -> DataFrame:
    return jobs.rebuild_views(spark, flat_events(spark, root), job_folder(spark, "views"))


def hourly_reports(spark: SparkSession, root: str) -> DataFrame:
    events = flat_events(spark, root, _span(AS_OF, AS_OF, 6))
    return jobs.hourly_reports(
        spark, views.page_time_table(events), views.user_time_table(events), AS_OF, job_folder(spark, "reports")
    )


def stored_view_hourly_reports(spark: SparkSession, root: str) -> DataFrame:
    out = job_folder(spark, "stored-views")
    jobs.rebuild_views(spark, flat_events(spark, root), f"{out}/views")
    return jobs.hourly_reports_from_store(spark, f"{out}/views", AS_OF, f"{out}/reports")


def report_backfill(spark: SparkSession, root: str) -> DataFrame:
    events = flat_events(spark, root, _span(FIRST_HOUR, LAST_HOUR, 6))
    return jobs.report_backfill(
        spark, views.page_time_table(events), views.user_time_table(events), read_table(spark, root, "report_runs"),
        FIRST_HOUR, LAST_HOUR, job_folder(spark, "backfill"),
    )


def refresh_stale_reports(spark: SparkSession, root: str) -> DataFrame:
    parsed = stored(topic.parse_records(topic.read_records(spark, root)), "parsed-records")
    runs, out = drift.stored_runs(read_table(spark, root, "report_runs")), job_folder(spark, "reports")
    refresh.store_run_reports(parsed, runs, out)
    return refresh.refresh_stale_reports(parsed, runs, out)


def land_topic_archive(spark: SparkSession, root: str) -> DataFrame:
    return stored(topic.land_events(topic.read_records(spark, root)), "archive")


def view_change_log(spark: SparkSession, root: str) -> DataFrame:
    return stored(changes.view_change_log(flat_events(spark, root)), "view-changes")


def publish_reports(spark: SparkSession, root: str) -> DataFrame:
    events = flat_events(spark, root, _span(FIRST_HOUR, LAST_HOUR, 6))
    page_time = views.page_time_table(events)
    messages = stored(publishing.report_messages({
        "domain_stats": reports.domain_report_history(page_time, FIRST_HOUR, LAST_HOUR, width=1),
        "domain_bot_stats": reports.domain_report_history(page_time, FIRST_HOUR, LAST_HOUR, width=6, bots=True),
        "user_stats": reports.user_report_history(views.user_time_table(events), FIRST_HOUR, LAST_HOUR, width=6, k=20),
    }), "report-messages")
    relay.send(messages.select(F.lit(None).cast("binary").alias("key"), "value"), path=job_folder(spark, "reports-topic"))
    return messages


# Streaming jobs over the captured topic records, run until the captured input is drained.
# `out` names the folder of a job's output and checkpoint: a run given the folder of an
# earlier one resumes where that stopped. Without it the job starts anew.

def _topic_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(spark, root, "feed_messages", maxBytesPerTrigger=str(BATCH_BYTES))


def stream_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or job_folder(spark, "ingest")
    query = ingest.start_ingest(_topic_stream(spark, root), f"{out}/views", f"{out}/checkpoint", DRAIN)
    query.awaitTermination()
    return ingest.stored_views(spark, f"{out}/views")


def backfill_then_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or job_folder(spark, "store")
    ingest.backfill(spark, flat_events(spark, root), f"{out}/views")
    query = ingest.start_ingest(_topic_stream(spark, root), f"{out}/views", f"{out}/checkpoint", DRAIN)
    query.awaitTermination()
    return ingest.stored_views(spark, f"{out}/views")


def compact_views(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or job_folder(spark, "store")
    backfill_then_stream(spark, root, out)
    jobs.compact_views(spark, f"{out}/views")
    return ingest.stored_views(spark, f"{out}/views")


def replay_rejected_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or job_folder(spark, "ingest")
    stream_ingest(spark, root, out)
    jobs.replay_rejected(spark, f"{out}/views")
    return ingest.stored_views(spark, f"{out}/views")


def stream_dedup_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or job_folder(spark, "dedup")
    query = dedup.start_dedup(_topic_stream(spark, root), f"{out}/events", f"{out}/checkpoint", DRAIN)
    query.awaitTermination()
    ranks = topic.arrival_ranks(topic.read_records(spark, root))
    emitted = dedup.read_emitted(spark, f"{out}/events")
    return emitted.join(ranks, ["partition", "offset"]).select(
        "event_id", "partition", "offset", "seq", "domain", "user_id", "page_id", "page_title", "rev_timestamp"
    )


def stream_domain_hour_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or job_folder(spark, "counts")
    query = counts.start_counts(_topic_stream(spark, root), f"{out}/counts", f"{out}/checkpoint", DRAIN)
    query.awaitTermination()
    return counts.hour_counts(spark, f"{out}/counts")


def stream_user_creation_sessions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or job_folder(spark, "sessions")
    query = stream_sessions.start_sessions(_topic_stream(spark, root), f"{out}/sessions", f"{out}/checkpoint", DRAIN, SESSION_GAP_SECONDS)
    query.awaitTermination()
    return stream_sessions.current_sessions(spark, f"{out}/sessions")


def feed_to_views(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or job_folder(spark, "feed")
    frames_stream = stream_table(spark, root, "feed_frames", maxBytesPerTrigger=str(BATCH_BYTES))
    relay.start_relay(frames_stream, f"{out}/relay-checkpoint", path=f"{out}/topic", trigger=DRAIN).awaitTermination()
    schema = spark.read.parquet(f"{out}/topic").schema
    topic_stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", str(BATCH_BYTES)).parquet(f"{out}/topic")
    ingest.start_ingest(topic_stream, f"{out}/views", f"{out}/ingest-checkpoint", DRAIN).awaitTermination()
    return ingest.stored_views(spark, f"{out}/views")


def feed_relay(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or job_folder(spark, "relay")
    frames_stream = stream_table(spark, root, "feed_frames", maxBytesPerTrigger=str(BATCH_BYTES))
    query = relay.start_relay(frames_stream, f"{out}/checkpoint", path=f"{out}/topic", trigger=DRAIN)
    query.awaitTermination()
    return relay.published(spark, f"{out}/topic")
