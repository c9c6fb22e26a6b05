"""Join helpers: broadcast a dimension only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (prices, routes) hold hundreds of rows; anything up to this
# many rows is safe to ship to every executor. Above it the join is left to the
# planner (shuffle join, with adaptive skew splitting).
DEFAULT_BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
                      source: DataFrame | None = None, known_rows: int | None = None) -> DataFrame:
    """Hint ``df`` for broadcast only if it has at most ``max_rows`` rows.

    ``source`` is the table ``df`` was projected or filtered from (so it has
    at least as many rows) and is cheaper to count. ``known_rows`` is a bound
    known by construction (a literal table). The count runs one small job on
    the dimension itself at each call, so a table that has grown is noticed.
    Streaming inputs are returned unchanged.
    """
    if df.isStreaming:
        return df
    if known_rows is None:
        known_rows = (df if source is None else source).limit(max_rows + 1).count()
    return F.broadcast(df) if known_rows <= max_rows else df
