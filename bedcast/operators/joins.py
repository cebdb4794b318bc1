"""Join helpers.

A lookup derived from the data is broadcast only after its row count has been
checked against a limit; beyond the limit the join stays a shuffle join and
adaptive execution picks the strategy at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is ever shipped to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def checked_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``lookup`` marked for broadcast when it holds at most ``max_rows`` rows.

    The lookup is cached so that counting it does not compute it twice.
    """
    lookup = lookup.cache()
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup


def join_lookup(df: DataFrame, lookup: DataFrame, on, how: str = "left",
                max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a small, data-derived lookup, broadcasting it behind a size check."""
    return df.join(checked_broadcast(lookup, max_rows), on, how)
