"""Change log, report drift, missed requests, lost offsets, retention, messages and mended records, by brute force."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pagewatch import entrypoints
from pagewatch.plans import audits, changes, jobs, views
from pagewatch.schemas import STACKED_VIEWS, VIEW_COLUMNS, VIEW_KEYS, VIEW_NAMES
from pagewatch.sources.archive import flat_events
from pagewatch.sources.topic import parse_events, parse_records, read_records
from pagewatch.streaming import ingest
from tests.compare import spark_rows
from tests.conftest import data_dir

HOUR = dt.timedelta(hours=1)


def floor(ts: dt.datetime) -> dt.datetime:
    return ts.replace(minute=0, second=0, microsecond=0)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return data_dir(request.param)


@pytest.mark.parametrize("slice_events", [7, 10**6])
def test_change_log_matches_events_applied_one_by_one(spark, root, slice_events):
    events = flat_events(spark, root)
    stored, expected = {name: {} for name in VIEW_NAMES}, []
    for e in sorted(events.collect(), key=lambda e: e.seq):
        for name in VIEW_NAMES:
            key, row = tuple(e[c] for c in VIEW_KEYS[name]), tuple(e[c] for c in VIEW_COLUMNS[name])
            if None in key or stored[name].get(key) == row:
                continue
            change = "update" if key in stored[name] else "insert"
            stored[name][key] = row
            expected.append((e.seq, name, change, *[e[c] if c in VIEW_COLUMNS[name] else None for c in STACKED_VIEWS.names[1:]]))
    log = changes.view_change_log(events, slice_events)
    assert sorted(map(tuple, log.collect()), key=repr) == sorted(expected, key=repr)


def counts_at(records: list, finished: dt.datetime | None, start: dt.datetime, end: dt.datetime):
    """Reports of the window [start, end) over the records that had arrived by `finished`."""
    pages, users = {}, {}
    for r in sorted(records, key=lambda r: (r.timestamp, r.partition, r.offset)):
        if r.rev_timestamp is None or (finished and r.timestamp > finished):
            continue
        if r.page_id is not None:
            pages[r.rev_timestamp, r.page_id] = r
        if r.user_id is not None and r.user_text is not None:
            users[r.rev_timestamp, r.user_id, r.user_text] = r
    domains, bots, creators = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in pages.values():
        if end - HOUR <= r.rev_timestamp < end:
            domains[r.domain] += 1
        if start <= r.rev_timestamp < end and r.user_is_bot:
            bots[r.domain] += 1
    for r in users.values():
        if start <= r.rev_timestamp < end:
            creators[r.user_id] += r.page_id is not None
    return domains, bots, creators


def test_missed_requests_match_a_plain_search(spark, root):
    runs = spark.read.parquet(f"{root}/report_runs.parquet").collect()
    expected = []
    for r in entrypoints.parse_request_log(spark, root).filter("valid").collect():
        back = {"created_pages_statistics": 6, "bots_statistics": 1, "top_users_statistics": 1}.get(r.route, 0)
        hours = [floor(r.received_at) - i * HOUR for i in range(back, 0, -1)]
        missing = [h for h in hours if not any(
            floor(run.scheduled_hour) == h and run.status == "succeeded" and run.finished_at and run.finished_at <= r.received_at for run in runs
        )]
        if missing:
            expected.append((r.request_id, r.received_at, r.route, missing))
    got = entrypoints.missed_report_requests(spark, root).collect()
    assert sorted(map(tuple, got)) == sorted(expected) != []


def test_lost_offsets_of_one_large_partition_and_extreme_offsets(spark):
    low, high = -(2**63), 2**63 - 1
    offsets = [("a", 0, o) for o in (low, low + 1, -5, -5, -3, 0, 1, 9, high)] + [("A", 0, 4), ("b", 1, 4), ("b", 1, 5), ("a", None, 3), (None, 0, 3), ("a", 0, None)]
    rows = [((None, None, None, None, None, None, topic, part, o),) for topic, part, o in offsets]
    meta = "meta struct<uri string, request_id string, id string, dt string, domain string, stream string, topic string, partition long, offset long>"
    got = audits.lost_upstream_events(spark.createDataFrame(rows, meta), slice_bits=2).collect()
    gaps = [(low + 2, -6), (-4, -4), (-2, -1), (2, 8), (10, high - 1)]
    assert sorted(map(tuple, got)) == [("a", 0, first, last, last - first + 1) for first, last in gaps]


def test_retention_matches_sets_of_days(spark, root):
    days = defaultdict(set)
    for r in views.latest_event_per_page(flat_events(spark, root)).collect():
        if r.user_id is not None and r.rev_timestamp is not None:
            days[r.user_id].add(r.rev_timestamp.date())
    expected = defaultdict(int)
    for found in days.values():
        for day in found:
            expected[min(found), (day - min(found)).days] += 1
    got = {(r.cohort_day, r.day_number): (r.accounts, r.active) for r in entrypoints.creator_retention(spark, root).collect()}
    assert got == {key: (expected[key[0], 0], n) for key, n in expected.items()}
    assert sum(a for (_, n), (a, _) in got.items() if n == 0) == len(days)


def test_mended_records_take_their_own_place(spark, tmp_path):
    # Made-up records: page ids as text, in and out of range, and newer or older rows of the same keys.
    def record(offset, page_id, title, time='"2026-03-05T10:00:00Z"', user=7):
        who = f'{{"user_id": {user}, "user_text": "Ann"}}'
        return offset, f'{{"page_id": {page_id}, "page_title": "{title}", "rev_timestamp": {time}, "meta": {{"domain": "d"}}, "performer": {who}}}'

    texts = [
        record(0, 5, "old"), record(1, '"5"', "mended"), record(2, '"6"', "early"), record(3, 6, "newer"), record(4, '"007"', "zeros"),
        record(5, '"9223372036854775808"', "too large"), record(6, '" 8"', "blank"), record(7, '"-8"', "sign"), record(8, '"9"', "no time", "null"),
        record(9, '"10"', "second", '"2026-03-05T11:00:00Z"', 8), (10, '{"page_id": "11"'), (11, None), record(12, '"١"', "not ascii"),
    ]
    start = dt.datetime(2026, 3, 5, 12)
    rows = [(o, 0, start + dt.timedelta(seconds=o), None if t is None else bytearray(t.encode())) for o, t in texts]
    records = spark.createDataFrame(rows, "offset long, partition int, timestamp timestamp, value binary")
    for batch in range(2):
        ingest.ingest_batch(records.filter(F.col("offset") % 2 == batch), batch, str(tmp_path))
    mended = {1: 5, 2: 6, 4: 7, 8: 9, 9: 10}
    numbers = F.create_map(*[F.lit(x) for pair in mended.items() for x in pair])
    events = parse_events(records).withColumn("page_id", F.coalesce(numbers[F.col("offset")].cast("long"), "page_id"))
    want = spark_rows(views.all_views(events))
    for _ in range(2):
        jobs.replay_rejected(spark, str(tmp_path))
        assert spark_rows(ingest.stored_views(spark, str(tmp_path))) == want
    left = {r.offset for r in jobs.quarantined(spark, str(tmp_path)).collect()}
    assert left == {5, 6, 7, 8, 10, 11, 12}


def test_replaying_rejected_events_keeps_the_other_rows(spark, root):
    mended = entrypoints.replay_rejected_events(spark, root)
    plain = entrypoints.stream_ingest(spark, root)
    assert mended.count() >= plain.count()
