"""The change log of the keyed views: what each event inserted or updated, in arrival order.

Caches and copies of the views follow the store by applying it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewatch.operators.adjacent import with_adjacent
from pagewatch.operators.keyed import non_null
from pagewatch.schemas import STACKED_VIEWS, VIEW_COLUMNS, VIEW_KEYS, VIEW_NAMES

SLICE_EVENTS = 1_000_000


def _changes_of(name: str, events: DataFrame, slice_events: int) -> DataFrame:
    keys = list(VIEW_KEYS[name])
    values = [c for c in VIEW_COLUMNS[name] if c not in keys]
    rows = events.filter(non_null(*keys)).select("seq", *VIEW_COLUMNS[name])
    if not values:  # Nothing but the key: only its first event changes the view.
        return rows.groupBy(*keys).agg(F.min("seq").alias("seq")).withColumn("change", F.lit("insert"))
    row = F.struct(*values)
    before = with_adjacent(rows, keys, "seq", row, F.floor(F.col("seq") / slice_events), "_before")
    change = F.when(F.col("_before").isNull(), "insert").when(~F.col("_before").eqNullSafe(row), "update")
    return before.withColumn("change", change).filter(F.col("change").isNotNull())


def view_change_log(events: DataFrame, slice_events: int = SLICE_EVENTS) -> DataFrame:
    """One row per event and view in which the event adds a row or changes a stored one.

    `seq`, `view` and `change` ('insert' or 'update') come with the view's row
    after the event; columns that a view lacks are null. An event that leaves
    its row as it was gives none, one that restores earlier values does.
    """
    log = None
    for name in VIEW_NAMES:
        changes = _changes_of(name, events, slice_events)
        part = changes.select(
            "seq", F.lit(name).alias("view"), "change",
            *[
                (F.col(f.name) if f.name in VIEW_COLUMNS[name] else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in STACKED_VIEWS.fields[1:]
            ],
        )
        log = part if log is None else log.unionByName(part)
    return log
