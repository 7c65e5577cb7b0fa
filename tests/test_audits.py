"""Audits on the real tables against brute-force versions in plain Python."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from pagewatch import entrypoints
from pagewatch.schemas import EVENT_FIELDS
from pagewatch.sources.topic import parse_records, read_records
from tests.conftest import data_dir
from tests.test_operators import brute_components


def naive(ts):
    t = pd.Timestamp(ts)
    return t.tz_localize(None) if t.tzinfo else t


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_unknown_fields_match_python_json(spark, scale):
    root = data_dir(scale)
    got = sorted(tuple(r) for r in entrypoints.unknown_fields_audit(spark, root).collect())
    records = spark.read.parquet(f"{root}/feed_messages.parquet").select("partition", "offset", "value").toPandas()
    found = {}
    for partition, offset, value in records.itertuples(index=False):
        if value is None:
            continue
        try:
            doc = json.loads(bytes(value).decode("utf-8", "replace"))
        except ValueError:
            continue
        if isinstance(doc, dict):
            for key in set(doc) - set(EVENT_FIELDS):
                count, first = found.get(key, (0, None))
                found[key] = (count + 1, min(first, (partition, offset)) if first else (partition, offset))
    assert got == sorted((k, c, f[0], f[1]) for k, (c, f) in found.items())


def test_stale_report_hours_match_brute_force(spark):
    root = data_dir("sf0.01")
    got = sorted((r.run_id, r.domain, r.pages_at_run, r.pages_now) for r in entrypoints.stale_report_hours(spark, root).collect())
    parsed = parse_records(read_records(spark, root)).toPandas()
    parsed = parsed[parsed.rev_timestamp.notna() & parsed.page_id.notna()].copy()
    parsed["ts"] = parsed.rev_timestamp.map(naive)
    parsed["arrived"] = parsed.timestamp.map(naive)
    parsed = parsed.sort_values(["arrived", "partition", "offset"])
    runs = spark.read.parquet(f"{root}/report_runs.parquet").toPandas()
    runs = runs[(runs.status == "succeeded") & runs.finished_at.notna()]

    def counts(rows):
        latest = rows.groupby(["ts", "page_id"], dropna=False).tail(1)
        return latest.groupby(latest.domain.fillna("\0"), dropna=False).size().to_dict()

    expected = []
    for run in runs.itertuples():
        end = naive(run.scheduled_hour)
        window = parsed[(parsed.ts >= end - pd.Timedelta(hours=1)) & (parsed.ts < end)]
        now, then = counts(window), counts(window[window.arrived <= naive(run.finished_at)])
        for domain in set(now) | set(then):
            if now.get(domain, 0) != then.get(domain, 0):
                expected.append((run.run_id, None if domain == "\0" else domain, then.get(domain, 0), now.get(domain, 0)))
    assert expected
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_replayed_frames_match_brute_force(spark):
    root = data_dir("sf0.01")
    got = sorted(tuple(r) for r in entrypoints.replayed_frames(spark, root).collect())
    messages = entrypoints.sse_messages(spark, root).toPandas()
    expected = []
    for _value, g in messages.groupby("value"):
        if len(g) >= 2:
            expected.append((g.frame_id.min(), g.frame_id.max(), len(g), g.connection_id.nunique()))
    assert got == sorted(expected)


def test_account_components_match_union_find(spark):
    root = data_dir("sf0.01")
    flat = entrypoints.flatten_archive(spark, root).filter("user_id is not null and user_text is not null")
    edges = [(r.user_id, r.user_text) for r in flat.select("user_id", "user_text").distinct().collect()]
    got = {r.user_id: (r.component, r.size) for r in entrypoints.account_link_components(spark, root).collect()}
    assert got == brute_components(edges)


def test_rejected_events_follow_view_keys(spark):
    root = data_dir("sf0.01")
    parsed = entrypoints.parse_events(spark, root).toPandas()
    expected = {}
    for r in parsed.itertuples():
        missing = []
        if pd.isna(r.domain) or pd.isna(r.page_id):
            missing.append("domain_table")
        if pd.isna(r.page_id):
            missing.append("page_table")
        if pd.isna(r.rev_timestamp) or pd.isna(r.page_id):
            missing.append("page_time_table")
        if not pd.isna(r.user_id):
            if pd.isna(r.page_id):
                missing.append("user_table")
            if pd.isna(r.rev_timestamp) or pd.isna(r.user_text):
                missing.append("user_time_table")
        if missing:
            expected[(r.partition, r.offset)] = (r.seq, sorted(missing))
    got = {(r.partition, r.offset): (r.seq, r.missing_views) for r in entrypoints.rejected_events(spark, root).collect()}
    assert got == expected
