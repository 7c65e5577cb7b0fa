"""Parsing rules: event times, payloads, rejects, SSE frames and request paths."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pagewatch.functions.time import parse_event_time
from pagewatch.plans.audits import rejected_events, unknown_fields_audit
from pagewatch.sources.frames import sse_messages
from pagewatch.sources.topic import parse_events, parse_records


def utc(text):
    return None if text is None else dt.datetime.fromisoformat(text)


@pytest.mark.parametrize("text, expected", [
    ("2024-01-01T07:00:00Z", "2024-01-01 07:00:00"),
    ("2024-01-01T07:00:00+02:00", "2024-01-01 05:00:00"),
    ("2024-01-01T07:00:00-03:30", "2024-01-01 10:30:00"),
    ("2024-01-01 07:00:00", "2024-01-01 07:00:00"),
    ("2024-01-01T07:00:00", "2024-01-01 07:00:00"),
    ("2024-01-01T07:00:00.250Z", "2024-01-01 07:00:00.250000"),
    ("2024-01-01T07:00:00.123456789Z", "2024-01-01 07:00:00.123456"),
    ("2026-13-45T99:00:00Z", None),
    ("0000-00-00T00:00:00Z", None),
    ("2023-02-29T00:00:00Z", None),
    ("2024-01-01", None),
    ("2024-01-01T07:00Z", None),
    ("2024-01-01T07:00:00Z\n", None),
    (" 2024-01-01T07:00:00Z", None),
    ("nope", None),
    ("", None),
    (None, None),
])
def test_event_time_rule(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string").select(parse_event_time(F.col("t")).alias("ts"))
    got = df.select(F.date_format("ts", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("s")).first().s
    want = None if expected is None else utc(expected).strftime("%Y-%m-%d %H:%M:%S.%f")
    assert got == want


# Made-up topic payloads, some deliberately broken.
PAYLOADS = [
    b'{bad',
    b'',
    None,
    b'null',
    b'{}',
    b'{"meta": {"domain": "en"}, "page_id": "x", "rev_timestamp": "2024-01-01T05:00:00Z"}',
    b'{"meta": {"domain": "en"}, "page_id": 3000000000, "rev_timestamp": "2024-01-01T07:00:00+02:00",'
    b' "performer": {"user_id": 1, "user_text": "Ann", "user_is_bot": false}}',
    b'{"meta": {"domain": "en"}, "page_id": 12, "rev_timestamp": "nope", "performer": {"user_id": 2, "user_text": "Bo"}}',
    b'{"meta": {"domain": "en"}, "page_id": 13, "rev_timestamp": "2024-01-01T05:00:00Z"}',
    b'{"meta": {"domain": "en"}, "page_id": 14, "page_title": "T\xff", "extra_field": 1, "rev_timestamp": "2024-01-01T05:00:00Z"}',
    b'{"meta": {"domain": "en"}, "page_id": 123456789012345678901234, "page_title": "Big"}',
]


@pytest.fixture(scope="module")
def records(spark):
    base = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(i, 0, base + dt.timedelta(seconds=len(PAYLOADS) - i), None if p is None else bytearray(p))
            for i, p in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "offset bigint, partition int, timestamp timestamp, value binary")


def test_payload_edge_cases(records):
    got = {r.offset: r for r in parse_records(records).collect()}
    for i in range(5):
        assert all(got[i][c] is None for c in ("domain", "user_id", "page_id", "page_title", "rev_timestamp"))
    assert got[5].page_id is None and got[5].domain == "en"
    assert got[6].page_id == 3000000000 and got[6].rev_timestamp.replace(tzinfo=None) == dt.datetime(2024, 1, 1, 5)
    assert got[6].user_id == 1 and got[6].user_is_bot is False
    assert got[7].rev_timestamp is None and got[7].page_id == 12
    assert got[8].user_id is None and got[8].user_text is None
    assert got[9].page_title == "T�" and got[9].page_id == 14
    assert got[10].page_id is None and got[10].page_title == "Big"


def test_arrival_rank_follows_timestamp_partition_offset(records):
    ranked = parse_events(records).collect()
    by_offset = {r.offset: r.seq for r in ranked}
    assert sorted(by_offset.values()) == list(range(1, len(PAYLOADS) + 1))
    assert all(by_offset[i] == len(PAYLOADS) - i for i in by_offset)


def test_rejected_events_name_missing_views(records):
    got = {r.offset: r.missing_views for r in rejected_events(parse_events(records, keep_value=True)).collect()}
    for i in range(5):
        assert got[i] == ["domain_table", "page_table", "page_time_table"]
    assert got[5] == ["domain_table", "page_table", "page_time_table"]
    assert got[7] == ["page_time_table", "user_time_table"]
    assert 6 not in got and 8 not in got and 9 not in got
    assert got[10] == ["domain_table", "page_table", "page_time_table"]


def test_unknown_fields(records):
    rows = [tuple(r) for r in unknown_fields_audit(records).collect()]
    assert rows == [("extra_field", 1, 0, 9)]


# Made-up SSE frames.
FRAMES = [
    (1, 'event: message\nid: 1\ndata: {"a":1}', '{"a":1}'),
    (2, 'data: {"a":\ndata: 2}', '{"a":\n2}'),
    (3, ':ok', None),
    (4, 'event: ping\ndata: x', None),
    (5, 'event: message\ndata:', None),
    (6, 'event: message\r\ndata: x\r\ndata:  y', 'x\n y'),
    (7, 'event: ping\revent: message\rdata:z', 'z'),
    (8, ': comment\ndata: a:b\nretry: 10', 'a:b'),
    (9, 'event: message\ndata', None),
    (10, 'data\ndata: q', '\nq'),
    (11, 'event: error\ndata: boom', None),
    (12, 'event:message\ndata: p', 'p'),
]


def test_sse_messages(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    frames = spark.createDataFrame([(i, 1, base, f) for i, f, _ in FRAMES],
                                   "frame_id bigint, connection_id bigint, received_at timestamp, frame string")
    got = {r.frame_id: r.value for r in sse_messages(frames).collect()}
    assert got == {i: v for i, _, v in FRAMES if v is not None}


# Made-up request log lines.
REQUESTS = [
    ("GET", "/get_domains", "get_domains", {}, True),
    ("GET", "/get_domains/", "get_domains", {}, True),
    ("GET", "/get_domains?x=1", "get_domains", {}, True),
    ("GET", "/get_domains/en", None, {}, False),
    ("POST", "/get_domains", "get_domains", {}, False),
    ("GET", "/nope", None, {}, False),
    ("GET", "/get_page_by_id/42", "get_page_by_id", {"page_id": 42}, True),
    ("GET", "/get_page_by_id/-7", "get_page_by_id", {"page_id": -7}, True),
    ("GET", "/get_page_by_id/4x", "get_page_by_id", {"page_id": None}, False),
    ("GET", "/get_page_by_id/99999999999999999999", "get_page_by_id", {"page_id": None}, False),
    ("GET", "/get_pages_created_by_user/41", "get_pages_created_by_user", {"user_id": 41}, True),
    ("GET", "/get_articles_number_for_domain/%20EN.wiki", "get_articles_number_for_domain", {"domain": " EN.wiki"}, True),
    ("GET", "/get_articles_number_for_domain/a+b", "get_articles_number_for_domain", {"domain": "a+b"}, True),
    ("GET", "/get_users_active_in_time_range/2026-03-02/2026-03-02T05:06Z", "get_users_active_in_time_range",
     {"start_ts": "2026-03-02 00:00:00", "end_ts": "2026-03-02 05:06:00"}, True),
    ("GET", "/get_users_active_in_time_range/2%20Mar%202026%2005:06/March%2012%2C%202026%2023:59",
     "get_users_active_in_time_range", {"start_ts": "2026-03-02 05:06:00", "end_ts": "2026-03-12 23:59:00"}, True),
    ("GET", "/get_users_active_in_time_range/2026-03-02%2005:06:07/tomorrow", "get_users_active_in_time_range",
     {"start_ts": "2026-03-02 05:06:07", "end_ts": None}, False),
    ("GET", "/get_users_active_in_time_range/2026-02-30/2026-03-01", "get_users_active_in_time_range",
     {"start_ts": None, "end_ts": "2026-03-01 00:00:00"}, False),
]


ROUTE_PARAMS = {
    "created_pages_statistics": (), "bots_statistics": (), "top_users_statistics": (), "get_domains": (),
    "get_pages_created_by_user": ("user_id",), "get_articles_number_for_domain": ("domain",),
    "get_page_by_id": ("page_id",), "get_users_active_in_time_range": ("start_ts", "end_ts"),
}
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
          "october", "november", "december"]


def python_bound(text):
    """The accepted time-bound formats, written directly in Python."""
    import re as _re
    if text is None:
        return None
    try:
        if _re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
            return dt.datetime.strptime(text, "%Y-%m-%d")
        m = _re.fullmatch(r"(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2})(:\d{2})?Z?", text)
        if m:
            return dt.datetime.strptime(f"{m.group(1)} {m.group(2)}{m.group(3) or ':00'}", "%Y-%m-%d %H:%M:%S")
        m = _re.fullmatch(r"(\d{1,2}) ([A-Za-z]{3}) (\d{4}) (\d{2}):(\d{2})", text)
        if m and m.group(2).lower() in [n[:3] for n in MONTHS]:
            month = [n[:3] for n in MONTHS].index(m.group(2).lower()) + 1
            return dt.datetime(int(m.group(3)), month, int(m.group(1)), int(m.group(4)), int(m.group(5)))
        m = _re.fullmatch(r"([A-Za-z]+) (\d{1,2}), (\d{4}) (\d{2}):(\d{2})", text)
        if m and m.group(1).lower() in MONTHS:
            month = MONTHS.index(m.group(1).lower()) + 1
            return dt.datetime(int(m.group(3)), month, int(m.group(2)), int(m.group(4)), int(m.group(5)))
    except ValueError:
        return None
    return None


def python_request(method, path):
    import re as _re
    from urllib.parse import unquote
    path = path.split("?", 1)[0]
    if path.endswith("/"):
        path = path[:-1]
    body = path[1:] if path.startswith("/") else path
    segments = [unquote(s, errors="replace") for s in body.split("/")]
    route = segments[0] if segments[0] in ROUTE_PARAMS and len(segments) == 1 + len(ROUTE_PARAMS[segments[0]]) else None
    values = dict.fromkeys(("user_id", "domain", "page_id", "start_ts", "end_ts"))
    if route:
        for i, name in enumerate(ROUTE_PARAMS[route]):
            values[name] = segments[1 + i]
    for name in ("user_id", "page_id"):
        text = values[name]
        values[name] = int(text) if text is not None and _re.fullmatch(r"-?\d+", text) and -2**63 <= int(text) < 2**63 else None
    for name in ("start_ts", "end_ts"):
        values[name] = python_bound(values[name])
    valid = method == "GET" and route is not None and all(values[p] is not None for p in ROUTE_PARAMS[route])
    return route, values, valid


def test_payloads_are_parsed_strictly(spark):
    # Made-up payloads, some deliberately malformed.
    texts = [
        '{"page_id": 1, "page_title": "A"}', '{"page_id": 1, "page_title": 123}', '{"page_id": 1, "page_title": {"a": 1}}',
        '{"page_id": 1, "meta": {"domain": 7}}', '{"page_id": 1} xyz', "{'page_id': 1}", '{"page_id": 1}, {"page_id": 2}', '[1]', "null", "",
        '{"page_id": 1, "page_title": "123", "meta": {"domain": "d"}}', '{"page_id": 1}] xyz', '{"page_id": 1}} xyz',
        '{"page_id": NaN, "page_title": "A"}', '{"page_id": 1, "page_title": 1, "page_title": 2}',
        '{"page_id": 1, "page_title": 1, "page_title": "B"}', ' \n{"page_id": 1}\t', '{"page_id": 1}, "w": {"page_id": 2}',
    ]
    records = spark.createDataFrame([(i, 0, None, t.encode()) for i, t in enumerate(texts)], "offset long, partition int, timestamp timestamp, value binary")
    got = {r.offset: (r.page_id, r.page_title, r.domain) for r in parse_records(records).collect()}
    nothing = (None, None, None)
    assert got == {
        0: (1, "A", None), 1: (1, None, None), 2: (1, None, None), 3: (1, None, None), 4: nothing, 5: nothing, 6: nothing, 7: nothing,
        8: nothing, 9: nothing, 10: (1, "123", "d"), 11: nothing, 12: nothing, 13: nothing, 14: (1, None, None), 15: (1, "B", None),
        16: (1, None, None), 17: nothing,
    }
