"""Captured server-sent-event frames and the message payloads they carry.

The feed reader keeps the data of frames whose type is `message` and whose
data is non-empty, without checking it as JSON. Frames received again after
a reconnect are kept, each with its own frame id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewatch.functions.sse import frame_data, frame_event_type, frame_fields
from pagewatch.sources.tables import read_table


def read_frames(spark: SparkSession, root: str) -> DataFrame:
    """The captured frames under `root`."""
    return read_table(spark, root, "feed_frames")


def messages_of_frames(frames: DataFrame, kept: tuple[str, ...]) -> DataFrame:
    """The frames that yield a message: the columns `kept` and its `value`.

    Each step is an `inline` of one struct, which the optimizer does not copy
    into what reads it: a frame is split once.
    """
    fields = F.struct(frame_fields(F.col("frame")).alias("_fields"))
    parsed = frames.select(*kept, F.inline(F.array(fields)))
    message = F.struct(frame_event_type(F.col("_fields")).alias("_type"), frame_data(F.col("_fields")).alias("value"))
    messages = parsed.select(*kept, F.inline(F.array(message)))
    return messages.filter((F.col("_type") == F.lit("message")) & (F.length("value") > 0)).drop("_type")


def sse_messages(frames: DataFrame) -> DataFrame:
    """One row per frame that yields a message: frame_id, connection_id, received_at, value."""
    return messages_of_frames(frames, ("frame_id", "connection_id", "received_at"))
