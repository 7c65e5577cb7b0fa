"""The serving queries: the three report routes and the five ad-hoc routes.

Each takes the view (or report input) it reads and returns a DataFrame.
Report routes look one hour further back than the reports a run at the same
moment writes: they serve the windows that start at H-7h, so their span is
[H-7h, H-1h). Key lookups filter on key columns, which Catalyst pushes below
the latest-row aggregation and into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewatch.functions.time import HOUR, floor_hour, ts_lit
from pagewatch.operators.keyed import in_range
from pagewatch.plans.reports import domain_bot_stats, domain_report_history, user_stats


def created_pages_statistics(page_time: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Pages per domain for each of the six hours [H-7h, H-1h), newest hour first."""
    h = floor_hour(as_of)
    hourly = domain_report_history(page_time, h - 6 * HOUR, h - HOUR, width=1)
    return hourly.select(
        F.col("start_hour").alias("time_start"), F.col("end_hour").alias("time_end"), "domain", "created_pages"
    ).orderBy(F.col("time_start").desc(), F.col("domain").asc())


def bots_statistics(page_time: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Bot pages per domain over [H-7h, H-1h): the bot report stored by the run at H-1h."""
    return domain_bot_stats(page_time, floor_hour(as_of) - HOUR)


def top_users_statistics(user_time: DataFrame, as_of: str | dt.datetime, order: str = "seq") -> DataFrame:
    """Top 20 users over [H-7h, H-1h): the user report stored by the run at H-1h."""
    return user_stats(user_time, floor_hour(as_of) - HOUR, order=order)


def domains(domain_table: DataFrame) -> DataFrame:
    """Every domain that received a page."""
    return domain_table.select("domain").distinct()


def pages_by_user(user_table: DataFrame, user_id: int | None) -> DataFrame:
    """The pages of one user id, by page id; none for a null or unknown id."""
    if user_id is None:
        return user_table.select("user_id", "page_id", "page_title").limit(0)
    return (
        user_table.filter(F.col("user_id") == F.lit(user_id).cast("bigint"))
        .select("user_id", "page_id", "page_title")
        .orderBy("page_id")
    )


def page_count_for_domain(domain_table: DataFrame, domain: str) -> DataFrame:
    """Exactly one row: the number of pages of `domain`, compared exactly; 0 if unknown."""
    return domain_table.filter(F.col("domain") == F.lit(domain)).agg(F.count("*").alias("page_count"))


def page_by_id(page_table: DataFrame, page_id: int) -> DataFrame:
    """Zero or one row: the page with that id and its latest title."""
    return page_table.filter(F.col("page_id") == F.lit(page_id).cast("bigint")).select("page_id", "page_title")


def user_activity(user_time: DataFrame, start_ts: str | dt.datetime, end_ts: str | dt.datetime) -> DataFrame:
    """Users active in the closed range, one row per stored user-time row.

    The route groups by the whole stored key, so each group is one row: the
    count is 1, or 0 when that row has no page id.
    """
    rows = in_range(user_time, "rev_timestamp", ts_lit(start_ts), ts_lit(end_ts))
    return rows.select(
        "user_id", "user_text",
        F.when(F.col("page_id").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("created_pages_count"),
    )


def active_users(user_time: DataFrame, start_ts: str | dt.datetime, end_ts: str | dt.datetime) -> DataFrame:
    """Each (user_id, user_text) active in the closed range with its page count."""
    rows = in_range(user_time, "rev_timestamp", ts_lit(start_ts), ts_lit(end_ts))
    return rows.groupBy("user_id", "user_text").agg(F.count("page_id").alias("created_pages_count"))


def domain_page_counts(domain_table: DataFrame) -> DataFrame:
    """Every domain with its page count: the domain list and every per-domain count at once."""
    return domain_table.groupBy("domain").agg(F.count("*").alias("page_count"))
