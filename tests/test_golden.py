"""Views, reports and served queries on the hand-made golden events."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pagewatch.functions.time import ts_lit
from pagewatch.plans import reports, served, views
from tests.golden import AS_OF, golden_events


def at(clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-01-01 {clock}")


@pytest.fixture(scope="module")
def events(spark):
    return golden_events(spark).cache()


def utc_rows(df, *cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r))
    return sorted(out, key=repr)


def test_view_sizes(events):
    sizes = [views.build_view(n, events).count() for n in
             ("domain_table", "user_table", "user_time_table", "page_table", "page_time_table")]
    assert sizes == [11, 9, 9, 8, 10]


def test_created_pages_statistics(spark, events):
    got = served.created_pages_statistics(views.page_time_table(events), AS_OF)
    rows = [(r.time_start.strftime("%H:%M"), r.domain, r.created_pages) for r in got.collect()]
    assert rows == [("10:00", "de", 1), ("09:00", "en", 1), ("07:00", "en", 1), ("07:00", "fr", 1),
                    ("05:00", "de", 2), ("05:00", "en", 1)]


def test_bots_statistics(events):
    got = served.bots_statistics(views.page_time_table(events), AS_OF)
    rows = sorted((r.start_hour.strftime("%H:%M"), r.end_hour.strftime("%H:%M"), r.domain, r.created_pages) for r in got.collect())
    assert rows == [("05:00", "11:00", "de", 2), ("05:00", "11:00", "en", 1)]


def test_top_users_statistics_and_tie(events):
    got = served.top_users_statistics(views.user_time_table(events), AS_OF).orderBy("rank").collect()
    assert [(r.rank, r.user_name, r.user_id, r.created_pages, r.page_titles) for r in got] == [
        (1, "Ann2", 1, 2, ["B", "G"]), (2, "Bot", 2, 2, ["D"]), (3, "Cy", 3, 2, ["E", "H"])]
    top2 = reports.user_stats(views.user_time_table(events), at("11:30"), k=2).collect()
    assert sorted(r.user_name for r in top2) == ["Ann2", "Bot"]


def test_ad_hoc_queries(events):
    assert sorted(r.domain for r in served.domains(views.domain_table(events)).collect()) == ["de", "en", "fr"]
    pages = served.pages_by_user(views.user_table(events), 1).collect()
    assert [(r.user_id, r.page_id, r.page_title) for r in pages] == [(1, 10, "J"), (1, 11, "B"), (1, 14, "G"), (1, 15, "I")]
    assert served.pages_by_user(views.user_table(events), None).count() == 0
    counts = {d: served.page_count_for_domain(views.domain_table(events), d).first().page_count for d in ("en", "de", "fr", "xx")}
    assert counts == {"en": 6, "de": 4, "fr": 1, "xx": 0}
    page_table = views.page_table(events)
    assert [tuple(r) for r in served.page_by_id(page_table, 11).collect()] == [(11, "E")]
    assert [tuple(r) for r in served.page_by_id(page_table, 13).collect()] == [(13, None)]
    assert served.page_by_id(page_table, 99).count() == 0


def test_user_activity_as_coded_and_as_described(events):
    user_time = views.user_time_table(events)
    coded = served.user_activity(user_time, "2024-01-01 05:00:00", "2024-01-01 11:00:00").collect()
    assert len(coded) == 7 and all(r.created_pages_count == 1 for r in coded)
    names = sorted(r.user_text for r in coded)
    assert names == ["Ann", "Ann2", "Ann2", "Bot", "Bot", "Cy", "Cy"]
    described = served.active_users(user_time, "2024-01-01 05:00:00", "2024-01-01 11:00:00")
    assert sorted(tuple(r) for r in described.collect()) == [(1, "Ann", 1), (1, "Ann2", 2), (2, "Bot", 2), (3, "Cy", 2)]
    assert sum(r.created_pages_count for r in described.collect()) == len(coded)
    assert served.user_activity(user_time, "2024-01-01 11:00:00", "2024-01-01 05:00:00").count() == 0


def test_lossless_input_recovers_lost_pages(events):
    latest = views.latest_event_per_page(events)
    hourly = served.created_pages_statistics(latest, AS_OF).filter(F.hour("time_start") == 10)
    assert sorted((r.domain, r.created_pages) for r in hourly.collect()) == [("de", 1), ("en", 1)]
    top = served.top_users_statistics(latest.filter(F.col("user_id").isNotNull()), AS_OF).orderBy("rank").first()
    assert (top.user_name, top.user_id, top.created_pages, top.page_titles) == ("Bot", 2, 3, ["C", "D"])


def test_history_equals_single_runs(events):
    page_time, user_time = views.page_time_table(events), views.user_time_table(events)
    domain_hist = reports.domain_report_history(page_time, at("05:00"), at("12:00"), width=1)
    bot_hist = reports.domain_report_history(page_time, at("05:00"), at("12:00"), width=6, bots=True)
    user_hist = reports.user_report_history(user_time, at("05:00"), at("12:00"), width=6, k=20)
    for hour in range(5, 13):
        h = at(f"{hour:02d}:00")
        for hist, single in ((domain_hist, reports.domain_stats(page_time, h)),
                             (bot_hist, reports.domain_bot_stats(page_time, h)),
                             (user_hist, reports.user_stats(user_time, h))):
            cols = single.columns
            assert utc_rows(hist.filter(F.col("end_hour") == ts_lit(h)), *cols) == utc_rows(single, *cols)


def test_duplicated_and_repartitioned_input_changes_nothing(events):
    doubled = events.unionByName(events).repartition(5)
    for name in ("domain_table", "user_table", "user_time_table", "page_table", "page_time_table"):
        cols = views.build_view(name, events).columns
        assert utc_rows(views.build_view(name, doubled), *cols) == utc_rows(views.build_view(name, events), *cols)
