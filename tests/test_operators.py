"""Operators checked against brute-force versions on small rows the tests build."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from pagewatch import entrypoints
from pagewatch.operators.components import link_components
from pagewatch.operators.keyed import latest_by_key
from pagewatch.operators.ordering import dense_rank_by
from pagewatch.operators.sessions import creation_sessions
from pagewatch.operators.sketches import heavy_hitters
from pagewatch.plans.audits import title_normalization_clashes
from tests.conftest import data_dir

BASE = dt.datetime(2024, 1, 1)


def test_dense_rank_matches_sorting(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 5), p, o) for p in range(3) for o in range(200)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "t int, p int, o int").repartition(7)
    got = {(r.t, r.p, r.o): r.seq for r in dense_rank_by(df, ["t", "p", "o"]).collect()}
    expected = {row: i + 1 for i, row in enumerate(sorted(rows))}
    assert got == expected


def test_latest_by_key_keeps_whole_latest_row(spark):
    rows = [(1, 10, "a"), (1, 11, None), (2, 5, "b"), (2, 3, "c"), (3, 1, None)]
    df = spark.createDataFrame(rows, "k int, seq int, v string")
    assert sorted(tuple(r) for r in latest_by_key(df, ["k"]).collect()) == [(1, 11, None), (2, 5, "b"), (3, 1, None)]


def brute_sessions(rows, gap):
    by_user = {}
    for user, ts, domain in rows:
        by_user.setdefault(user, []).append((ts, domain))
    out = set()
    for user, items in by_user.items():
        items.sort()
        start, last, count, domains = None, None, 0, set()
        for ts, domain in items:
            if start is not None and (ts - last).total_seconds() > gap:
                out.add((user, start, last, count, len(domains)))
                start, count, domains = None, 0, set()
            if start is None:
                start = ts
            last, count = ts, count + 1
            domains.add(domain)
        out.add((user, start, last, count, len(domains)))
    return out


def test_sessions_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for user in range(6):
        t = BASE
        for _ in range(rng.randint(1, 60)):
            t += dt.timedelta(seconds=rng.choice([0, 0, 5, 59, 1700, 1800, 1801, 3599, 3600, 7300]))
            rows.append((user, t, rng.choice(["a", "b", "c"])))
    aware = [(u, t.replace(tzinfo=dt.timezone.utc), d) for u, t, d in rows]
    df = spark.createDataFrame(aware, "user_id bigint, rev_timestamp timestamp, domain string").repartition(4)
    for bucket in ("second", "minute", "hour", "day"):
        got = {(r.user_id, r.session_start, r.session_end, r.pages, r.domains) for r in creation_sessions(df, 1800, bucket).collect()}
        assert got == brute_sessions(rows, 1800), bucket


def brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_by_name = {}
    for node, name in edges:
        find(node)
        if name in first_by_name:
            a, b = find(node), find(first_by_name[name])
            parent[max(a, b)] = min(a, b)
        else:
            first_by_name[name] = node
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randint(1, 60), f"n{rng.randint(1, 45)}") for _ in range(80)]
    edges += [(100 + i, f"chain{i}") for i in range(8)] + [(101 + i, f"chain{i}") for i in range(8)]
    df = spark.createDataFrame(edges, "user_id bigint, user_text string")
    got = {r.user_id: (r.component, r.size) for r in link_components(df, "user_id", "user_text").collect()}
    assert got == brute_components(edges)


def test_heavy_hitters_guarantees(spark):
    rows = [(1,)] * 3000 + [(2,)] * 120 + [(3,)] * 60 + [(4,)] * 40
    rows += [(1000 + i,) for i in range(6780)] + [(None,)] * 500
    df = spark.createDataFrame(rows, "user_id bigint").repartition(8)
    n = 10_000
    exact = {1: 3000, 2: 120, 3: 60, 4: 40}
    got = {r.user_id: r.est_rows for r in heavy_hitters(df, "user_id").collect()}
    assert {1, 2} <= set(got)
    assert 4 not in got and all(u < 1000 for u in got)
    for user, est in got.items():
        assert abs(est - exact[user]) <= 0.001 * n


def test_title_normalization_clashes(spark):
    # Made-up titles: composed and decomposed accents, outer blanks and spaces.
    rows = [("en", 1, "Café_au_lait"), ("en", 2, "Café au lait"), ("en", 3, " Café_au_lait\t"),
            ("en", 4, "cafe_au_lait"), ("de", 5, "Café au lait"), ("en", 6, None)]
    df = spark.createDataFrame(rows, "domain string, page_id bigint, page_title string")
    got = [tuple(r) for r in title_normalization_clashes(df).collect()]
    assert got == [("en", "Café_au_lait", [1, 2, 3], sorted([" Café_au_lait\t", "Café au lait", "Café_au_lait"]))]


@pytest.fixture(scope="module")
def events001(spark):
    return entrypoints.flatten_archive(spark, data_dir("sf0.01")).cache()


def test_approx_distinct_within_bounds(spark):
    root = data_dir("sf0.01")
    approx = {r.domain: r.approx_pages for r in entrypoints.approx_distinct_pages_per_domain(spark, root).collect()}
    exact = {r.domain: r.page_count for r in entrypoints.domain_page_counts(spark, root).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= max(2, 0.05 * exact[d]) for d in exact)
    hourly = {r.hour: r.approx_users for r in entrypoints.approx_active_users_hourly(spark, root).collect()}
    flat = entrypoints.flatten_archive(spark, root).filter("user_id is not null and rev_timestamp is not null")
    truth = {r.hour: r.n for r in flat.groupBy(F.date_trunc("hour", "rev_timestamp").alias("hour")).agg(F.countDistinct("user_id").alias("n")).collect()}
    assert set(hourly) == set(truth)
    assert all(abs(hourly[h] - truth[h]) <= max(2, 0.05 * truth[h]) for h in truth)


def test_top_creators_on_archive(spark):
    root = data_dir("sf0.01")
    flat = entrypoints.flatten_archive(spark, root).filter("user_id is not null")
    counts = {r.user_id: r["count"] for r in flat.groupBy("user_id").count().collect()}
    n = sum(counts.values())
    got = {r.user_id: r.est_rows for r in entrypoints.approx_top_creators(spark, root).collect()}
    assert {u for u, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert not {u for u, c in counts.items() if c < 0.005 * n} & set(got)
    assert all(abs(e - counts[u]) <= 0.001 * n for u, e in got.items())


def test_ingest_lag_quantiles_are_ranked_lags(spark):
    root = data_dir("sf0.01")
    got = {r.domain: r for r in entrypoints.ingest_lag_quantiles(spark, root).collect()}
    parsed = entrypoints.parse_events(spark, root)
    records = spark.read.parquet(f"{root}/feed_messages.parquet").select("partition", "offset", "timestamp")
    lags = parsed.join(records, ["partition", "offset"]).filter("domain is not null and rev_timestamp is not null").select(
        "domain", ((F.unix_micros("timestamp") - F.unix_micros("rev_timestamp")) / 1e6).alias("lag"))
    by_domain = {}
    for r in lags.collect():
        by_domain.setdefault(r.domain, []).append(r.lag)
    assert set(got) == set(by_domain)
    for domain, values in by_domain.items():
        values.sort()
        n = len(values)
        assert got[domain].records == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[domain][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_bot_score_held_out_auc(spark):
    root = data_dir("sf0.1")
    scores = entrypoints.bot_score(spark, root)
    from pagewatch.operators.scoring import account_features
    from pagewatch.sources.archive import read_archive
    labels = account_features(read_archive(spark, root)).select("user_id", "label")
    held = scores.join(labels, "user_id").filter((F.col("user_id") % 5 == 0) & F.col("label").isNotNull())
    assert scores.filter((F.col("bot_score") < 0) | (F.col("bot_score") > 1)).count() == 0
    if held.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="bot_score", labelCol="label").evaluate(held)
        assert auc >= 0.9


def test_long_chain_is_one_component(spark):
    rows = [(i, f"n{i}") for i in range(300)] + [(i + 1, f"n{i}") for i in range(299)] + [(1000, "alone")]
    df = spark.createDataFrame(rows, "user_id long, user_text string")
    got = {r.user_id: (r.component, r.size) for r in link_components(df, "user_id", "user_text").collect()}
    assert got == {i: (0, 300) for i in range(300)} | {1000: (1000, 1)}
