"""The hourly reports: pages per domain, bot pages per domain and top users.

A report run at moment `as_of` covers whole hours ending at H, the start of
the hour holding `as_of`: [H-1h, H) for pages per domain, [H-6h, H) for bot
pages and for the top users. The history functions compute the same reports
for every run hour of a range in one job, without a per-hour loop: rows are
first counted per hour (a partial aggregate), then each hourly count is
spread over the windows that contain that hour, so the six-hour sliding
windows never re-read or multiply the raw rows.

Reports return flat rows. `pack_*` turns them into the stored layout of one
row per window holding a sorted list of records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewatch.functions.time import HOUR, floor_hour, hour_of, plus_hours, ts_lit
from pagewatch.operators.keyed import bots_only, in_window


def _windows_of_hour(hourly: DataFrame, width: int, first: dt.datetime | None, last: dt.datetime | None) -> DataFrame:
    """Spread each hourly row over the `width`-hour windows that contain its hour.

    Adds `start_hour` and `end_hour`, keeping windows whose end lies in [first, last].
    """
    offsets = F.sequence(F.lit(0), F.lit(width - 1))
    spread = hourly.withColumn("_offset", F.explode(offsets)).withColumn(
        "start_hour", plus_hours(F.col("hour"), -F.col("_offset"))
    )
    spread = spread.withColumn("end_hour", plus_hours(F.col("start_hour"), width)).drop("_offset")
    return _end_between(spread, first, last)


def _end_between(df: DataFrame, first: dt.datetime | None, last: dt.datetime | None) -> DataFrame:
    if first is None:
        return df
    return df.filter((F.col("end_hour") >= ts_lit(first)) & (F.col("end_hour") <= ts_lit(last)))


def _rows_for(df: DataFrame, width: int, first: dt.datetime | None, last: dt.datetime | None) -> DataFrame:
    """Rows that can fall in a window ending in [first, last]."""
    if first is None:
        return df
    return in_window(df, "rev_timestamp", ts_lit(first - width * HOUR), ts_lit(last))


def _bounds(first_hour, last_hour):
    if first_hour is None:
        return None, None
    return floor_hour(first_hour), floor_hour(last_hour)


def _restrict(df: DataFrame, run_hours: DataFrame | None) -> DataFrame:
    """Keep windows whose end hour is one of `run_hours` (column `end_hour`), if given.

    Run hours are whole hours, so the set is bounded by the span of time, not
    by the data; the adaptive planner broadcasts it when it is small.
    """
    if run_hours is None:
        return df
    return df.join(run_hours.select("end_hour").distinct(), "end_hour", "left_semi")


def domain_report_history(
    page_time: DataFrame,
    first_hour: str | dt.datetime | None,
    last_hour: str | dt.datetime | None,
    width: int = 1,
    bots: bool = False,
    run_hours: DataFrame | None = None,
) -> DataFrame:
    """Per-domain page counts of the `width`-hour window ending at each run hour H in [first, last].

    `bots` keeps only rows flagged as bots (after the latest-row rule, so a
    replaced row never comes back). A null domain is a group of its own and
    empty windows have no rows.
    """
    first, last = _bounds(first_hour, last_hour)
    rows = _rows_for(page_time, width, first, last)
    if bots:
        rows = bots_only(rows)
    hourly = rows.groupBy(hour_of(F.col("rev_timestamp")).alias("hour"), "domain").agg(F.count("*").alias("n"))
    if width == 1:
        windows = _end_between(hourly.withColumnRenamed("hour", "start_hour").withColumn(
            "end_hour", plus_hours(F.col("start_hour"), 1)
        ), first, last)
        windows = _restrict(windows, run_hours)
        return windows.select("start_hour", "end_hour", "domain", F.col("n").alias("created_pages"))
    windows = _restrict(_windows_of_hour(hourly, width, first, last), run_hours)
    return windows.groupBy("start_hour", "end_hour", "domain").agg(F.sum("n").cast("bigint").alias("created_pages"))


def domain_stats(page_time: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Pages per domain in the last full hour before `as_of`."""
    h = floor_hour(as_of)
    return domain_report_history(page_time, h, h, width=1)


def domain_bot_stats(page_time: DataFrame, as_of: str | dt.datetime, hours: int = 6) -> DataFrame:
    """Bot-created pages per domain in the `hours` full hours before `as_of`."""
    h = floor_hour(as_of)
    return domain_report_history(page_time, h, h, width=hours, bots=True)


def user_report_history(
    user_rows: DataFrame,
    first_hour: str | dt.datetime | None,
    last_hour: str | dt.datetime | None,
    width: int = 6,
    k: int = 20,
    run_hours: DataFrame | None = None,
    order: str = "seq",
) -> DataFrame:
    """Top `k` users of the `width`-hour window ending at each run hour H in [first, last].

    `user_rows` carries user_id, user_text, rev_timestamp, page_id, page_title
    and `order`. Per user and window: the name of the latest row, the rows
    with a page id, and their non-null titles ascending. Users rank by
    pages descending, then smaller user_id; rank 1 is the top user.

    Ranking first works on per-hour counts only; titles are gathered for the
    winners alone, by joining the (bounded) winners to the rows of their
    hours.
    """
    first, last = _bounds(first_hour, last_hour)
    rows = _rows_for(user_rows, width, first, last).withColumn("hour", hour_of(F.col("rev_timestamp")))
    hourly = rows.groupBy("hour", "user_id").agg(
        F.count("page_id").alias("n"),
        F.max(F.struct(F.col(order).alias("o"), F.col("user_text").alias("name"))).alias("last"),
    )
    windows = _restrict(_windows_of_hour(hourly, width, first, last), run_hours)
    per_user = windows.groupBy("start_hour", "end_hour", "user_id").agg(
        F.sum("n").cast("bigint").alias("created_pages"), F.max("last").alias("last")
    )
    ranking = Window.partitionBy("start_hour").orderBy(F.col("created_pages").desc(), F.col("user_id").asc())
    winners = (
        per_user.withColumn("rank", F.row_number().over(ranking).cast("bigint"))
        .filter(F.col("rank") <= k)
        .select("start_hour", "end_hour", "rank", "user_id", F.col("last.name").alias("user_name"), "created_pages")
    )
    winner_hours = winners.select(
        "start_hour", "user_id", F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("_i")
    ).withColumn("hour", plus_hours(F.col("start_hour"), F.col("_i"))).drop("_i")
    titled = rows.filter(F.col("page_title").isNotNull()).select("hour", "user_id", "page_title")
    titles = (
        titled.join(winner_hours, ["hour", "user_id"])
        .groupBy("start_hour", "user_id")
        .agg(F.sort_array(F.collect_list("page_title")).alias("page_titles"))
    )
    joined = winners.join(titles, ["start_hour", "user_id"], "left")
    return joined.select(
        "start_hour", "end_hour", "rank", "user_id", "user_name", "created_pages",
        F.coalesce(F.col("page_titles"), F.array().cast("array<string>")).alias("page_titles"),
    )


def user_stats(user_time: DataFrame, as_of: str | dt.datetime, hours: int = 6, k: int = 20, order: str = "seq") -> DataFrame:
    """Top `k` users by pages created in the `hours` full hours before `as_of`, bots included."""
    h = floor_hour(as_of)
    return user_report_history(user_time, h, h, width=hours, k=k, order=order)


def pack_domain_report(flat: DataFrame) -> DataFrame:
    """Stored layout: one row per window with its records sorted by domain."""
    return flat.groupBy("start_hour", "end_hour").agg(
        F.sort_array(F.collect_list(F.struct("domain", "created_pages"))).alias("statistics")
    )


def pack_user_report(flat: DataFrame) -> DataFrame:
    """Stored layout: one row per window with its user records in rank order."""
    ranked = F.sort_array(F.collect_list(F.struct("rank", "user_name", "user_id", "created_pages", "page_titles")))
    records = F.transform(
        ranked,
        lambda r: F.struct(
            r["user_name"].alias("user_name"), r["user_id"].alias("user_id"),
            r["created_pages"].alias("created_pages"), r["page_titles"].alias("page_titles"),
        ),
    )
    return flat.groupBy("start_hour", "end_hour").agg(records.alias("statistics"))


def unpack_domain_report(stored: DataFrame) -> DataFrame:
    """Flat rows of a stored per-domain report."""
    return stored.select("start_hour", "end_hour", F.inline("statistics"))


def unpack_user_report(stored: DataFrame) -> DataFrame:
    """Flat rows of a stored user report; rank is the record's position."""
    return stored.select("start_hour", "end_hour", F.posexplode("statistics").alias("pos", "r")).select(
        "start_hour", "end_hour", (F.col("pos") + 1).cast("bigint").alias("rank"),
        F.col("r.user_id").alias("user_id"), F.col("r.user_name").alias("user_name"),
        F.col("r.created_pages").alias("created_pages"), F.col("r.page_titles").alias("page_titles"),
    )
