"""Refreshed reports, the landed topic archive and late arrivals."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from pagewatch import entrypoints
from pagewatch.plans import reports
from pagewatch.sources.archive import flatten
from pagewatch.sources.topic import land_events, parse_events, parse_records, read_records
from tests.compare import spark_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return data_dir(request.param)


def test_the_landed_archive_flattens_to_the_parsed_events(spark, root):
    records = read_records(spark, root)
    landed = land_events(records)
    assert landed.columns == spark.read.parquet(f"{root}/page_creations.parquet").columns
    assert spark_rows(flatten(landed)) == spark_rows(parse_events(records).drop("partition", "offset"))


def test_landed_fields_of_the_wrong_type_are_null(spark):
    # Made-up payloads with values of other types than the schema has.
    texts = [
        '{"$schema": "/s", "meta": {}, "performer": {"user_groups": ["a", 1, null, {"b": 2}], "user_id": 5}, "rev_slots": {"main": {"rev_slot_size": "9"}}}',
        '{"meta": [1], "performer": {"user_groups": "a", "user_is_bot": "true"}, "rev_minor_edit": true, "rev_len": 1.5, "comment": " x "}', "[]",
    ]
    made = [(i, 0, dt.datetime(2026, 3, 5, 1, i), bytearray(t.encode())) for i, t in enumerate(texts)]
    first, second, third = land_events(spark.createDataFrame(made, "offset long, partition int, timestamp timestamp, value binary")).orderBy("seq").collect()
    assert first.schema_uri == "/s" and first.meta is not None and set(first.meta) == {None} and first.rev_slots.main.rev_slot_size is None
    assert first.performer.user_groups == ["a", None, None, None] and first.performer.user_id == 5
    assert second.meta is None and second.performer.user_groups is None and second.performer.user_is_bot is None
    assert second.rev_minor_edit is True and second.rev_len is None and second.comment == " x "
    assert third.seq == 3 and set(third[1:]) == {None}


def test_late_arrivals_match_first_records(spark, root):
    first = {}
    for r in parse_records(read_records(spark, root)).collect():
        if r.page_id is not None and r.rev_timestamp is not None:
            key = (r.domain, r.page_id, r.rev_timestamp)
            first[key] = min(first.get(key, r.timestamp), r.timestamp)
    expected = defaultdict(lambda: [0, 0])
    for (domain, _, time), arrived in first.items():
        found = expected[time.replace(minute=0, second=0, microsecond=0), domain]
        found[0] += 1
        found[1] += arrived - time > dt.timedelta(hours=1)
    got = entrypoints.late_arrival_by_hour(spark, root).collect()
    assert {(r.hour, r.domain): [r.pages, r.late_pages] for r in got} == dict(expected)
    assert all(r.late_share == r.late_pages / r.pages for r in got)
