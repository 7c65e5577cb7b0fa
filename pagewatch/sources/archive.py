"""The landed page-creation archive and its flat events.

Each archive row is one delivered message already parsed against the event
schema, with `seq` its arrival order. Flattening keeps every row, including
redeliveries and messages that did not parse, and converts the event-time
text to an instant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewatch.functions.time import event_time_text_may_fall_in, parse_event_time
from pagewatch.sources.tables import read_table


def flatten(archive: DataFrame) -> DataFrame:
    """The flat events of archive rows: one row per row, in the flat-event layout."""
    return archive.select(
        F.col("seq").cast("bigint").alias("seq"),
        F.col("meta.domain").alias("domain"),
        F.col("performer.user_id").cast("bigint").alias("user_id"),
        F.col("performer.user_text").alias("user_text"),
        F.col("performer.user_is_bot").alias("user_is_bot"),
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("page_title").alias("page_title"),
        parse_event_time(F.col("rev_timestamp")).alias("rev_timestamp"),
    )


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The landed page-creation records under `root`."""
    return read_table(spark, root, "page_creations")


def flat_events(
    spark: SparkSession, root: str, span: tuple[str | dt.datetime, str | dt.datetime] | None = None
) -> DataFrame:
    """The flat events of the archive under `root`.

    With `span` = (start, end), rows whose event time cannot lie in
    [start, end) may be left out early, at the scan. Use it only for views
    keyed on event time (`user_time_table`, `page_time_table`) filtered to
    that span: there every key group lies inside or outside it as a whole.
    """
    archive = read_archive(spark, root)
    if span is not None:
        archive = archive.filter(event_time_text_may_fall_in(F.col("rev_timestamp"), *span))
    return flatten(archive)
