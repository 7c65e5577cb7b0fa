"""Title normalization for spotting duplicate creations.

Spark has no Unicode normalization function, so NFC runs in a vectorized
pandas UDF (Arrow batches, one call per batch, not per row). Outer white
space (Unicode white space, as Python's `str.strip` defines it) is removed
and each space becomes '_'; case is kept.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _normalize(titles: pd.Series) -> pd.Series:
    return titles.map(
        lambda t: None if t is None else unicodedata.normalize("NFC", t).strip().replace(" ", "_"),
        na_action="ignore",
    )


def normalize_title(title: Column) -> Column:
    """The NFC form of a title without outer white space, spaces as '_'."""
    return _normalize(title)
