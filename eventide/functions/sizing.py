"""Broadcast decisions backed by a measured size.

A side is broadcast only after counting it and finding it under a row limit; beyond
the limit the join is left to Spark's shuffle joins (with adaptive skew handling).
Counting is only ever applied to configuration-sized inputs such as rule tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 100_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows, else as is."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
