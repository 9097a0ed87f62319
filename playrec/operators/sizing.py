"""Broadcast a join side only behind a check of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension-derived sides (games, providers, first-party game ids) are bounded by
# the catalogue, a few thousand rows; anything above this many rows is joined by
# shuffling both sides instead.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join when it holds at most ``max_rows`` rows.

    The count runs once over the (small, dimension-derived) side; when the side
    turns out larger, it is returned unmarked and the planner shuffles both sides.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
