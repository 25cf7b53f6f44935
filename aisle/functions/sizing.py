"""Size checks for join strategy choices.

A table is broadcast only when it is known to be small: its rows are counted
(up to one past the bound, so the check itself stays cheap) before the join
is planned.  A table over the bound is joined with an ordinary shuffle join,
where AQE can still switch to a broadcast or split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Menus and similar lookup lists have a few hundred rows; this leaves ample room.
SMALL_TABLE_ROWS = 100_000


def fits(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged."""
    return F.broadcast(df) if fits(df, max_rows) else df
