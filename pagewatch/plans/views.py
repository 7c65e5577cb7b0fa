"""The five keyed views: denormalised copies of the events, one per access path.

Each view keeps one row per key, the latest event winning as a whole row
(nulls included). The keys are the stored tables' keys, including their
known losses: `page_table`, `user_table` and `page_time_table` have no
domain, so equal page ids of two wikis share a row, and `user_time_table`
has no page id, so one user's pages of the same second under one name
collapse. `latest_event_per_page` is the lossless alternative.

Every view returns its columns plus `seq` (the winning event's arrival
order, or whatever `order` names), which the reports use to pick names.
Rows without a key value never enter a view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewatch.operators.keyed import latest_by_key, non_null
from pagewatch.schemas import STACKED_VIEWS, VIEW_COLUMNS, VIEW_NAMES


def domain_table(events: DataFrame) -> DataFrame:
    """Pages of each domain: distinct (domain, page_id)."""
    return events.filter(non_null("domain", "page_id")).select("domain", "page_id").distinct()


def user_table(events: DataFrame, order: str = "seq") -> DataFrame:
    """Pages of each registered user, with the latest title per (user_id, page_id)."""
    rows = events.filter(non_null("user_id", "page_id")).select("user_id", "page_id", "page_title", order)
    return latest_by_key(rows, ["user_id", "page_id"], order)


def user_time_table(events: DataFrame, order: str = "seq") -> DataFrame:
    """Registered users' creations keyed on (rev_timestamp, user_id, user_text)."""
    rows = events.filter(non_null("user_id", "user_text", "rev_timestamp")).select(
        "user_id", "user_text", "rev_timestamp", "page_id", "page_title", order
    )
    return latest_by_key(rows, ["rev_timestamp", "user_id", "user_text"], order)


def page_table(events: DataFrame, order: str = "seq") -> DataFrame:
    """The latest title of each page id."""
    rows = events.filter(non_null("page_id")).select("page_id", "page_title", order)
    return latest_by_key(rows, ["page_id"], order)


def page_time_table(events: DataFrame, order: str = "seq") -> DataFrame:
    """Page creations keyed on (rev_timestamp, page_id), with domain and bot flag."""
    rows = events.filter(non_null("rev_timestamp", "page_id")).select(
        "rev_timestamp", "page_id", "domain", "user_is_bot", order
    )
    return latest_by_key(rows, ["rev_timestamp", "page_id"], order)


def latest_event_per_page(events: DataFrame, order: str = "seq") -> DataFrame:
    """The latest flat event per wiki page, keyed on (domain, page_id): no losses."""
    latest = latest_by_key(events.filter(non_null("domain", "page_id")), ["domain", "page_id"], order)
    rest = [c for c in latest.columns if c not in (order, "domain", "page_id")]
    return latest.select(order, "domain", "page_id", *rest)


VIEW_BUILDERS = {
    "domain_table": domain_table,
    "user_table": user_table,
    "user_time_table": user_time_table,
    "page_table": page_table,
    "page_time_table": page_time_table,
}


def build_view(name: str, events: DataFrame, order: str = "seq") -> DataFrame:
    """The view `name` over `events`, with its stored columns only."""
    builder = VIEW_BUILDERS[name]
    view = builder(events) if name == "domain_table" else builder(events, order)
    return view.select(*VIEW_COLUMNS[name])


def stack_views(views: dict[str, DataFrame]) -> DataFrame:
    """The views stacked in one table with a `view` column; missing columns are null."""
    stacked = None
    for name in VIEW_NAMES:
        if name not in views:
            continue
        df = views[name]
        part = df.select(
            F.lit(name).alias("view"),
            *[
                (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in STACKED_VIEWS.fields[1:]
            ],
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked


def all_views(events: DataFrame, order: str = "seq") -> DataFrame:
    """All five views over `events`, stacked."""
    return stack_views({name: build_view(name, events, order) for name in VIEW_NAMES})
