"""Physical plans: filters reach the scan, columns are pruned, no Python in the hot paths."""

from __future__ import annotations

import glob
import re

import pytest
from pyspark.sql import functions as F

from pagewatch import entrypoints
from pagewatch.functions.time import ts_lit
from pagewatch.plans import jobs, reports, views
from pagewatch.sources import parts, store, topic
from pagewatch.sources.topic import archive_key
from pagewatch.streaming import dedup
from tests.conftest import data_dir


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


@pytest.fixture(scope="module")
def root(spark):
    spark.catalog.clearCache()
    return data_dir("sf0.01")


def test_key_lookups_reach_the_scan(spark, root):
    by_id = scans(plan_of(entrypoints.page_by_id(spark, root)))
    assert any("EqualTo(page_id,540003)" in s for s in by_id)
    by_user = scans(plan_of(entrypoints.pages_by_user(spark, root)))
    assert any("EqualTo(performer.user_id,41)" in s for s in by_user)
    by_domain = scans(plan_of(entrypoints.page_count_for_domain(spark, root)))
    assert any("EqualTo(meta.domain,data.lorepedia.example)" in s for s in by_domain)


def test_report_window_reaches_the_scan_as_a_string_range(spark, root):
    lines = scans(plan_of(entrypoints.domain_stats(spark, root)))
    assert any("GreaterThanOrEqual(rev_timestamp,2026-03-09)" in s for s in lines)


def test_columns_are_pruned(spark, root):
    lines = scans(plan_of(entrypoints.page_by_id(spark, root)))
    schema = re.search(r"ReadSchema: (\S+)", lines[0]).group(1)
    assert schema == "struct<seq:bigint,page_id:bigint,page_title:string>"


def test_latest_row_rule_aggregates_before_the_shuffle(spark, root):
    plan = plan_of(views.page_table(entrypoints.flatten_archive(spark, root)))
    assert "partial_max(struct(seq" in plan
    assert "Window" not in plan


def top_users(spark, root):
    user_time = views.user_time_table(entrypoints.flatten_archive(spark, root))
    return reports.user_report_history(user_time, entrypoints.FIRST_HOUR, entrypoints.LAST_HOUR)


def test_top_users_limit_each_window_before_the_shuffle(spark, root):
    plan = plan_of(top_users(spark, root))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)


@pytest.mark.parametrize("job", [
    lambda spark, root: views.all_views(entrypoints.flatten_archive(spark, root)),
    lambda spark, root: reports.domain_report_history(
        views.page_time_table(entrypoints.flatten_archive(spark, root)), entrypoints.FIRST_HOUR, entrypoints.LAST_HOUR),
    top_users, entrypoints.parse_events, entrypoints.sse_messages,
], ids=["views", "domain report", "user report", "events", "messages"])
def test_no_python_evaluation(spark, root, job):
    plan = plan_of(job(spark, root))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_stored_view_window_reaches_the_scan(spark, root, tmp_path):
    out = str(tmp_path)
    jobs.rebuild_views(spark, entrypoints.flatten_archive(spark, root), out)
    stored = store.read_view(spark, out, "page_time_table")
    windowed = stored.filter((F.col("rev_timestamp") >= ts_lit("2026-03-10 11:00:00")) & (F.col("rev_timestamp") < ts_lit("2026-03-10 12:00:00")))
    lines = scans(plan_of(windowed))
    assert any("GreaterThanOrEqual(rev_timestamp" in s and "LessThan(rev_timestamp" in s for s in lines)
    assert windowed.count() == views.page_time_table(entrypoints.flatten_archive(spark, root)).filter(
        (F.col("rev_timestamp") >= ts_lit("2026-03-10 11:00:00")) & (F.col("rev_timestamp") < ts_lit("2026-03-10 12:00:00"))).count()


def test_hourly_reports_from_store_read_only_their_dates(spark, root, tmp_path):
    events = entrypoints.flatten_archive(spark, root)
    jobs.rebuild_views(spark, events, f"{tmp_path}/views")
    span = ("2026-03-10 06:00:00", "2026-03-10 12:00:00")
    stored = store.read_view(spark, f"{tmp_path}/views", "page_time_table", span=span)
    lines = scans(plan_of(stored))
    assert any("PartitionFilters: [" in s and "event_date" in s.split("PartitionFilters: [")[1].split("]")[0] for s in lines)
    from tests.compare import spark_rows
    got = jobs.hourly_reports_from_store(spark, f"{tmp_path}/views", entrypoints.AS_OF, f"{tmp_path}/r1")
    want = jobs.hourly_reports(spark, views.page_time_table(events), views.user_time_table(events), entrypoints.AS_OF, f"{tmp_path}/r2")
    assert spark_rows(got) == spark_rows(want)


def test_payloads_are_parsed_once(spark, root):
    parsed = topic.parse_records(topic.read_records(spark, root)).filter("domain IS NOT NULL AND page_id > 5 AND page_title != ''")
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def partition_filters(df) -> str:
    return " ".join(line.split("PartitionFilters: [")[1].split("], PushedFilters")[0] for line in scans(plan_of(df)))


def test_key_lookups_and_micro_batches_read_only_their_buckets(spark, tmp_path):
    folder = f"{tmp_path}/page_table"
    rows = spark.range(1000).select(F.col("id").alias("page_id"), F.lit("A").alias("page_title"), archive_key("id").alias("ord"))
    store.write_view_part(rows, str(tmp_path), "page_table", "first", buckets=parts.bucket_count(1000, rows_per_bucket=10))
    store.write_view_part(rows.limit(3), str(tmp_path), "page_table", "second")
    assert len(glob.glob(f"{folder}/part=1-first/of=128/bucket=*")) == 128 and len(glob.glob(f"{folder}/part=2-second/of=*/*")) == 1

    page = store.read_view(spark, str(tmp_path), "page_table", key=7)
    assert "bucket" in partition_filters(page)
    assert [r.page_id for r in page.collect()] == [7]
    by_user = store.read_view(spark, str(tmp_path), "user_table", key=7)
    assert by_user.count() == 0

    batch = spark.createDataFrame([(7,), (8,)], "page_id long")
    touched = store.read_view_parts(spark, str(tmp_path), "page_table").filter(parts.in_buckets_of(batch, ["page_id"]))
    assert "bucket" in partition_filters(touched)
    assert {7, 8} <= {r.page_id for r in touched.collect()} and touched.select("part", "bucket").distinct().count() <= 3


def test_a_dedup_probe_reads_only_the_buckets_of_its_events(spark, tmp_path):
    records = topic.read_records(spark, data_dir("sf0.001"))
    dedup.dedup_batch(records, 0, str(tmp_path))
    keys = dedup.emissions(spark, str(tmp_path)).limit(2)
    earlier = dedup.emitted_before(spark, str(tmp_path), "later", keys)
    assert "bucket" in partition_filters(earlier) and earlier.count() == 2
