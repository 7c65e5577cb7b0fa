"""Time helpers: event-time parsing, hour arithmetic and typed literals.

All instants are UTC. Parameters such as `as_of` are plain Python values, so
hour bounds are folded into literals before Catalyst sees the plan and the
range predicates reach the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event time text: date, 'T' or one space, time, optional fraction, then 'Z', an offset or nothing.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

HOUR = dt.timedelta(hours=1)


def parse_event_time(text: Column) -> Column:
    """The instant written in an event-time string, or null.

    Text without a zone is read as UTC; impossible dates and any other form
    give null rather than an error.
    """
    zoned = F.when(text.rlike(_ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(zoned)).cast("timestamp")


def to_utc(value: str | dt.datetime) -> dt.datetime:
    """A naive UTC datetime from text or a datetime; naive input is taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def floor_hour(value: str | dt.datetime) -> dt.datetime:
    """The start of the UTC hour holding `value`."""
    return to_utc(value).replace(minute=0, second=0, microsecond=0)


def ts_lit(value: str | dt.datetime) -> Column:
    """A TIMESTAMP literal for a UTC instant, independent of the process time zone."""
    return F.lit(to_utc(value).isoformat(sep=" ") + "Z").cast("timestamp")


def hour_of(ts: Column) -> Column:
    """The timestamp floored to its UTC hour."""
    return F.date_trunc("hour", ts)


def plus_hours(ts: Column, hours: int | Column) -> Column:
    """`ts` shifted by whole hours."""
    amount = hours if isinstance(hours, Column) else F.lit(hours)
    return ts + F.make_dt_interval(hours=amount)


def time_text(ts: Column) -> Column:
    """The UTC time as text, `YYYY-MM-DD hh:mm:ss` on a 24-hour clock."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def event_time_text_may_fall_in(text: Column, start: str | dt.datetime, end: str | dt.datetime) -> Column:
    """A predicate on raw event-time text that keeps every row whose instant can lie in [start, end).

    Parsable text starts with its local date and zone offsets stay within a
    day, so comparing the text with the dates one day outside the range is
    safe. It is a plain string comparison, which Parquet row-group statistics
    can answer, so scans skip data far outside the range. Rows it drops would
    parse to an instant outside the range, or to null.
    """
    low = (to_utc(start) - dt.timedelta(days=1)).strftime("%Y-%m-%d")
    high = (to_utc(end) + dt.timedelta(days=2)).strftime("%Y-%m-%d")
    return (text >= F.lit(low)) & (text < F.lit(high))
