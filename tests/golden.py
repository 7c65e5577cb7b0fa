"""Twelve hand-made flat events covering duplicates, key collisions, nulls and bounds."""

from __future__ import annotations

import datetime as dt

from pagewatch.schemas import FLAT_EVENT

AS_OF = "2024-01-01 12:30:00"


def _t(clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-01-01 {clock}")


# Made-up events: seq, domain, user_id, user_text, user_is_bot, page_id, page_title, time.
ROWS = [
    (1, "en", 1, "Ann", False, 10, "A", "04:59:59"),
    (2, "en", 1, "Ann", False, 11, "B", "05:00:00"),
    (3, "en", 1, "Ann", False, 11, "B", "05:00:00"),
    (4, "de", 2, "Bot", True, 20, "C", "05:30:00"),
    (5, "de", 2, "Bot", True, 21, "D", "05:30:00"),
    (6, "fr", 3, "Cy", None, 11, "E", "07:15:00"),
    (7, "en", None, "192.0.2.1", False, 12, "F", "07:45:00"),
    (8, "en", 2, "Bot", True, 13, None, "09:00:00"),
    (9, "en", 1, "Ann2", False, 14, "G", "10:59:59"),
    (10, "de", 3, "Cy", False, 14, "H", "10:59:59"),
    (11, "en", 1, "Ann2", False, 15, "I", "11:00:00"),
    (12, "de", 1, "Ann2", False, 10, "J", "11:30:00"),
]


def golden_events(spark):
    rows = [(*r[:7], _t(r[7]).replace(tzinfo=dt.timezone.utc)) for r in ROWS]
    return spark.createDataFrame(rows, FLAT_EVENT)
