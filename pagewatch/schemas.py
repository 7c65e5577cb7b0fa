"""Fixed schemas: the page-creation event, the flat event and the stored tables.

The event schema is declared once and applied on read; unknown JSON fields
are ignored and missing ones become null. Ids, offsets and counts are
64-bit, so values past the 32-bit range survive.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, B = T.StringType(), T.LongType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


META = _struct(
    ("uri", S), ("request_id", S), ("id", S), ("dt", S), ("domain", S),
    ("stream", S), ("topic", S), ("partition", L), ("offset", L),
)
PERFORMER = _struct(
    ("user_text", S), ("user_groups", T.ArrayType(S)), ("user_is_bot", B),
    ("user_id", L), ("user_registration_dt", S), ("user_edit_count", L),
)
REV_SLOTS = _struct(
    ("main", _struct(
        ("rev_slot_content_model", S), ("rev_slot_sha1", S),
        ("rev_slot_size", L), ("rev_slot_origin_rev_id", L),
    )),
)

# The page-creation event as the feed sends it.
EVENT = _struct(
    ("$schema", S), ("meta", META), ("database", S), ("page_id", L), ("page_title", S),
    ("page_namespace", L), ("rev_id", L), ("rev_timestamp", S), ("rev_sha1", S),
    ("rev_minor_edit", B), ("rev_len", L), ("rev_content_model", S), ("rev_content_format", S),
    ("performer", PERFORMER), ("page_is_redirect", B), ("comment", S), ("parsedcomment", S),
    ("rev_slots", REV_SLOTS),
)

# The part of the event that flat events carry.
FLAT_PAYLOAD = _struct(
    ("meta", _struct(("id", S), ("domain", S))), ("page_id", L), ("page_title", S), ("rev_timestamp", S),
    ("performer", _struct(("user_text", S), ("user_is_bot", B), ("user_id", L))),
)

# Top-level field names of the event, in schema order.
EVENT_FIELDS = tuple(f.name for f in EVENT.fields)

# The flat event every view, report and query reads.
FLAT_EVENT = _struct(
    ("seq", L), ("domain", S), ("user_id", L), ("user_text", S), ("user_is_bot", B),
    ("page_id", L), ("page_title", S), ("rev_timestamp", T.TimestampType()),
)

# Columns of the five keyed views and their keys.
VIEW_COLUMNS = {
    "domain_table": ("domain", "page_id"),
    "user_table": ("user_id", "page_id", "page_title"),
    "user_time_table": ("user_id", "user_text", "rev_timestamp", "page_id", "page_title"),
    "page_table": ("page_id", "page_title"),
    "page_time_table": ("rev_timestamp", "page_id", "domain", "user_is_bot"),
}
VIEW_KEYS = {
    "domain_table": ("domain", "page_id"),
    "user_table": ("user_id", "page_id"),
    "user_time_table": ("rev_timestamp", "user_id", "user_text"),
    "page_table": ("page_id",),
    "page_time_table": ("rev_timestamp", "page_id"),
}
VIEW_NAMES = tuple(VIEW_COLUMNS)

# The stacked layout of all five views in one table.
STACKED_VIEWS = _struct(
    ("view", S), ("domain", S), ("user_id", L), ("user_text", S), ("page_id", L),
    ("page_title", S), ("rev_timestamp", T.TimestampType()), ("user_is_bot", B),
)

DOMAIN_RECORD = _struct(("domain", S), ("created_pages", L))
USER_RECORD = _struct(
    ("user_name", S), ("user_id", L), ("created_pages", L), ("page_titles", T.ArrayType(S)),
)

# Stored report tables: one row per start_hour holding its list of records.
REPORT_TABLES = {
    "domain_stats": _struct(
        ("start_hour", T.TimestampType()), ("end_hour", T.TimestampType()),
        ("statistics", T.ArrayType(DOMAIN_RECORD)),
    ),
    "domain_bot_stats": _struct(
        ("start_hour", T.TimestampType()), ("end_hour", T.TimestampType()),
        ("statistics", T.ArrayType(DOMAIN_RECORD)),
    ),
    "user_stats": _struct(
        ("start_hour", T.TimestampType()), ("end_hour", T.TimestampType()),
        ("statistics", T.ArrayType(USER_RECORD)),
    ),
}

# The three reports stacked as flat rows.
STACKED_REPORTS = _struct(
    ("report", S), ("start_hour", T.TimestampType()), ("end_hour", T.TimestampType()),
    ("domain", S), ("rank", L), ("user_id", L), ("user_name", S), ("created_pages", L),
    ("page_titles", T.ArrayType(S)),
)

# Topic records that a view they belong to could not take.
QUARANTINE = _struct(
    ("partition", T.IntegerType()), ("offset", L), ("timestamp", T.TimestampType()), ("missing_views", T.ArrayType(S)),
    ("value", T.BinaryType()),
)
