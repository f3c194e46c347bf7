"""Size-checked broadcasting of small lookup tables.

A rule or account table is joined against logs that grow without bound.  Broadcasting it keeps
the large side where it is (no shuffle, so a hot address or workload cannot skew a task), but
only a table whose row count has been measured may be broadcast.  Above the limit the join is
left to the planner, which shuffles both sides and lets adaptive execution split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (rows) that is broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows (counts at most ``limit + 1`` rows)."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when its measured size allows, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, limit) else df
