"""Server-sent-event frame parsing as column expressions.

A frame is the text between blank lines of the event stream. Its lines are
split at CRLF, LF or CR; a line starting with ':' is a comment. Otherwise
the field name is the text before the first ':' (the whole line if there is
none) and the value is the rest, less one leading space. `event` sets the
type (the last one wins, default `message`) and every `data` line appends
its value, joined with LF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def frame_fields(frame: Column) -> Column:
    """The non-comment lines of a frame as an array of (name, value) structs."""
    lines = F.split(frame, r"\r\n|\n|\r", -1)
    fields = F.filter(lines, lambda line: ~line.startswith(":"))
    return F.transform(fields, _field)


def _field(line: Column) -> Column:
    colon = F.instr(line, ":")
    name = F.when(colon > 0, F.substring_index(line, ":", 1)).otherwise(line)
    rest = F.when(colon > 0, F.substr(line, colon + 1)).otherwise(F.lit(""))
    value = F.when(rest.startswith(" "), F.substr(rest, F.lit(2))).otherwise(rest)
    return F.struct(name.alias("name"), value.alias("value"))


def frame_event_type(fields: Column) -> Column:
    """The frame's event type: the last `event` field, or `message`."""
    events = F.filter(fields, lambda f: f["name"] == F.lit("event"))
    return F.when(F.size(events) > 0, F.element_at(events, -1)["value"]).otherwise(F.lit("message"))


def frame_data(fields: Column) -> Column:
    """The frame's data: the values of its `data` fields joined with LF, or null if none."""
    data = F.filter(fields, lambda f: f["name"] == F.lit("data"))
    return F.when(F.size(data) > 0, F.array_join(F.transform(data, lambda f: f["value"]), "\n"))
