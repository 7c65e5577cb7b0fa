"""Audits on small hand-made rows, with the expected rows written out."""

from __future__ import annotations

import datetime as dt

import pytest

from pagewatch.plans import audits, views
from pagewatch.schemas import EVENT, FLAT_EVENT

NOON = dt.datetime(2026, 3, 5, 12)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def events(spark):
    # seq, domain, user_id, user_text, user_is_bot, page_id, page_title, rev_timestamp
    return spark.createDataFrame([
        (1, "a", 1, "Ann", False, 10, "T", NOON), (2, "b", 1, "Ann", False, 10, "U", NOON), (3, "a", 1, "Anna", None, 11, "V", NOON),
        (4, "a", 2, "Bot", True, 12, None, NOON), (5, "a", 2, "Bot", True, 13, "W", NOON + dt.timedelta(hours=1)), (6, "a", 1, "Ann", False, 10, "T", NOON),
        (7, None, None, "1.2.3.4", None, None, "X", None), (8, "b", None, None, True, 14, "Y", NOON), (9, None, 3, "Cy", None, 15, "Z", NOON),
    ], FLAT_EVENT)


@pytest.fixture(scope="module")
def archive(spark):
    def event(seq, domain, page, namespace=0, redirect=False, size=5, user=1):
        meta = (None, None, f"e{page}", None, domain, None, "t", 0, page)
        fields = {
            "$schema": "s", "meta": meta, "page_id": page, "page_namespace": namespace, "page_is_redirect": redirect, "rev_len": size,
            "performer": ("Ann", None, False, user, None, None),
        }
        return (seq, *[fields.get(f.name) for f in EVENT.fields])

    made = [
        event(1, "a", 1), event(2, "a", 1), event(3, "a", 2, namespace=1), event(4, "a", 3, redirect=True), event(5, "a", 4, namespace=None, redirect=None),
        event(6, "b", 2**31, size=-(2**31) - 1), event(7, "b", 5, user=2**31 - 1), event(8, "a", 1), (9, *[None] * len(EVENT.fields)), (10, *[None] * len(EVENT.fields)),
        event(11, "b", 5, namespace=2),
    ]
    return spark.createDataFrame(made, "seq long, " + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in EVENT.fields))


def test_redeliveries_are_equal_in_all_but_their_order(archive):
    assert rows(audits.redelivery_audit(archive)) == [(1, 8, "e1", "a", 1, 3)]


def test_page_ids_of_several_wikis(events):
    assert rows(audits.page_id_collisions(views.domain_table(events))) == [(10, 2, ["a", "b"])]


def test_names_in_order_of_appearance(events):
    assert rows(audits.user_renames(events)) == [(1, 2, ["Ann", "Anna"], "Ann")]


def test_pages_lost_to_the_same_second(events):
    # Ann's pages of two wikis share a second; the bot's do not.
    assert rows(audits.user_time_key_losses(events)) == [(1, 3, 2, 1)]


def test_missing_fields_per_domain(events):
    assert rows(audits.field_null_rates(events)) == [("a", 5, 0, 0, 1, 0, 1, 0), ("b", 2, 1, 1, 0, 0, 0, 0), (None, 2, 1, 0, 2, 1, 0, 1)]


def test_user_ids_of_several_wikis(events):
    assert rows(audits.cross_domain_user_ids(events)) == [(1, 2, 4, "a")]


def test_bot_pages_per_hour(events):
    # Page 10 is a page of both wikis at the same second: the later event has the row.
    got = rows(audits.bot_share_by_domain(views.page_time_table(events)))
    assert got == [(NOON, "a", 3, 1, 1), (NOON, "b", 1, 1, 0), (NOON, None, 1, 0, 1), (NOON + dt.timedelta(hours=1), "a", 1, 1, 0)]


def test_values_beyond_32_bits(archive):
    found = {r.field: (r.non_null, r.out_of_range) for r in audits.int32_overflow_audit(archive).collect()}
    assert found["page_id"] == (9, 1) and found["rev_len"] == (9, 1) and found["performer.user_id"] == (9, 0)
    assert found["meta.offset"] == (9, 1) and found["rev_id"] == (0, 0)


def test_articles_and_other_pages(archive):
    assert rows(audits.article_counts_by_domain(archive)) == [("a", 4, 1, 1, 1), ("b", 2, 1, 0, 1)]


def test_requests_per_hour_and_route(spark):
    requests = [(NOON, "get_domains", True), (NOON + dt.timedelta(minutes=59), "get_domains", False), (NOON, None, False), (NOON + dt.timedelta(hours=1), "get_domains", True)]
    parsed = spark.createDataFrame(requests, "received_at timestamp, route string, valid boolean")
    assert rows(audits.route_usage_hourly(parsed)) == [
        (NOON, "get_domains", 2, 1), (NOON, None, 1, 1), (NOON + dt.timedelta(hours=1), "get_domains", 1, 0),
    ]
