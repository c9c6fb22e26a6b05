"""Ordering helpers that make null and direction explicit inside one struct.

Spark orders structs field by field with nulls first. Encoding every sort key
as a pair (is-null flag, value) lets a single ``min``/``max`` over a struct,
or a plain ascending sort, express "ascending, nulls last" or "descending,
nulls last" without a window, so a top-1 per key can be computed with a
partial (map-side) aggregate that is immune to a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def asc_nulls_last(c: str | Column) -> list[Column]:
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]


def desc_nulls_last_ts(c: str | Column) -> list[Column]:
    """Descending on a timestamp, nulls last, as an ascending key pair."""
    c = F.col(c) if isinstance(c, str) else c
    # Microseconds before the epoch: exact on zone-less timestamps, no time zone involved.
    return [c.isNull(), F.timestamp_diff("MICROSECOND", c, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))]
