"""Stored-table jobs and batch request answering, against brute-force versions."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pagewatch import entrypoints
from pagewatch.functions.time import ts_lit
from pagewatch.plans import jobs, reports, views
from pagewatch.sources import store
from pagewatch.sources.archive import flat_events
from tests.compare import spark_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def events(spark, root):
    return flat_events(spark, root).cache()


def pdf(df):
    return df.toPandas()


def naive(ts):
    return None if ts is None or pd.isna(ts) else pd.Timestamp(ts).tz_localize(None) if pd.Timestamp(ts).tzinfo else pd.Timestamp(ts)


def test_hourly_reports_store_and_rerun(spark, events, tmp_path):
    page_time, user_time = views.page_time_table(events), views.user_time_table(events)
    out = str(tmp_path)
    first = jobs.hourly_reports(spark, page_time, user_time, entrypoints.AS_OF, out)
    expected = jobs._stack_reports(reports.domain_stats(page_time, entrypoints.AS_OF),
                                   reports.domain_bot_stats(page_time, entrypoints.AS_OF),
                                   reports.user_stats(user_time, entrypoints.AS_OF))
    assert spark_rows(first) == spark_rows(expected)
    later = "2026-03-10 13:10:00"
    jobs.hourly_reports(spark, page_time, user_time, later, out)
    jobs.hourly_reports(spark, page_time, user_time, entrypoints.AS_OF, out)
    stored = store.read_report(spark, out, "domain_stats")
    assert stored.count() == stored.select("start_hour").distinct().count() == 2
    assert spark_rows(jobs.read_reports(spark, out).filter(F.col("end_hour") == ts_lit("2026-03-10 12:00:00"))) == spark_rows(expected)


def test_a_rerun_over_an_empty_window_removes_the_stored_report(spark, events, tmp_path):
    page_time, user_time = views.page_time_table(events), views.user_time_table(events)
    out, later = str(tmp_path), "2026-03-10 13:10:00"
    kept = spark_rows(jobs.hourly_reports(spark, page_time, user_time, later, out))
    assert jobs.hourly_reports(spark, page_time, user_time, entrypoints.AS_OF, out).count()
    assert jobs.hourly_reports(spark, page_time.limit(0), user_time.limit(0), entrypoints.AS_OF, out).count() == 0
    assert spark_rows(jobs.read_reports(spark, out)) == kept
    assert store.read_report(spark, out, "domain_bot_stats").count() == 1


def test_report_backfill_covers_exactly_the_missing_hours(spark, root, events, tmp_path):
    runs = spark.read.parquet(f"{root}/report_runs.parquet")
    got = jobs.report_backfill(spark, views.page_time_table(events), views.user_time_table(events), runs,
                               entrypoints.FIRST_HOUR, entrypoints.LAST_HOUR, str(tmp_path))
    runs_pd = pdf(runs)
    ok = {naive(h) for h, s in zip(runs_pd.scheduled_hour, runs_pd.status) if s == "succeeded"}
    hours = pd.date_range("2026-03-02 01:00", "2026-03-16 00:00", freq="h")
    missing = {h for h in hours if h not in ok}
    got_hours = {naive(h) for h in pdf(got.select("run_hour").distinct()).run_hour}
    assert got_hours <= missing
    history = reports.domain_report_history(views.page_time_table(events), entrypoints.FIRST_HOUR, entrypoints.LAST_HOUR)
    history_hours = {naive(h) for h in pdf(history.select("end_hour").distinct()).end_hour}
    assert missing & history_hours <= got_hours
    domain_part = got.filter("report = 'domain_stats'").select("start_hour", "end_hour", "domain", "created_pages")
    expected = history.join(got.select(F.col("run_hour").alias("end_hour")).distinct(), "end_hour", "left_semi")
    assert spark_rows(domain_part) == spark_rows(expected.select("start_hour", "end_hour", "domain", "created_pages"))


def test_rebuild_views_is_idempotent(spark, events, tmp_path):
    out = str(tmp_path)
    once = spark_rows(jobs.rebuild_views(spark, events, out))
    twice = spark_rows(jobs.rebuild_views(spark, events, out))
    assert once == twice == spark_rows(views.all_views(events))
    rejects = spark.read.parquet(f"{out}/rejected_archive_rows")
    assert rejects.filter(F.size("missing_views") == 0).count() == 0


def test_rebuild_in_parts_equals_one_run(spark, events, tmp_path):
    out = str(tmp_path)
    cut = events.approxQuantile("seq", [0.5], 0.0)[0]
    from pagewatch.sources.topic import archive_key
    keyed = events.withColumn("ord", archive_key())
    jobs.write_views(keyed.filter(F.col("seq") <= cut), out, "first")
    jobs.write_views(keyed.filter(F.col("seq") > cut), out, "second")
    assert spark_rows(jobs.read_views(spark, out)) == spark_rows(views.all_views(events))


def test_tables_never_written_read_as_empty(spark, tmp_path):
    out = str(tmp_path / "nothing")
    for name in ("domain_table", "user_table", "user_time_table", "page_table", "page_time_table"):
        view = store.read_view(spark, out, name)
        assert view.count() == 0 and "ord" in view.columns
    for name in ("domain_stats", "domain_bot_stats", "user_stats"):
        assert store.read_report(spark, out, name).count() == 0
    assert jobs.read_views(spark, out).count() == 0


def test_checkpoint_root_comes_from_the_session(spark):
    from pagewatch.session import checkpoint_root, job_folder
    root = checkpoint_root(spark)
    assert root == checkpoint_root(spark)
    a, b = job_folder(spark, "x"), job_folder(spark, "x")
    assert a != b and a.startswith(root.rstrip("/"))


def test_intermediate_tables_are_discarded_and_others_stay(spark, tmp_path):
    from pagewatch.session import discard_intermediate, job_folder, stored
    discard_intermediate(spark)
    kept = job_folder(spark, "kept")
    spark.range(3).write.parquet(kept)
    table = stored(spark.range(5), "passing")
    folder = table.inputFiles()[0].removeprefix("file://").rpartition("/")[0]
    assert table.count() == 5 and os.path.isdir(folder)
    assert discard_intermediate(spark) == 1 and not os.path.exists(folder)
    assert spark.read.parquet(kept).count() == 3


def test_time_keyed_span_read_rejects_other_views(spark, tmp_path):
    with pytest.raises(ValueError):
        store.read_view(spark, str(tmp_path), "page_table", span=("2026-03-10 00:00:00", "2026-03-10 01:00:00"))
