"""Broadcast only what is proven small.

``bounded_broadcast`` checkpoints the candidate side, so a side derived from a
large table (per-state counts, say) is computed once, and counts it.  Within the
bound it is broadcast and the large side is never shuffled; beyond it the plan is
left to a shuffle join.  Nothing is cached by plan, so every call sees the
tables as they are then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivals_engine.workspace import checkpointed

# Rows of a dimension-sized side that are safe to ship to every executor.
DEFAULT_MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    side = checkpointed(df)
    return F.broadcast(side) if side.count() <= max_rows else side
