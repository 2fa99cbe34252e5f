"""Size checks in front of broadcast joins.

A side is broadcast only after it has been shown to hold at most
``max_rows`` rows; otherwise the join is left to the planner (and AQE), which
shuffles both sides. The check reads at most ``max_rows + 1`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension table may hold and still be broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def fits(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if fits(df, max_rows) else df
