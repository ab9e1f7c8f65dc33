"""Size checks in front of broadcast joins.

A side is broadcast only after a bounded count proves it small; beyond the
bound the join is left to the planner (sort-merge or shuffled hash join, with
adaptive skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast on the strength of a count check alone.
DEFAULT_BROADCAST_ROWS = 200_000


def at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows. Reads at most
    ``max_rows + 1`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """``(broadcast(df), True)`` when the count check passes, else ``(df, False)``."""
    if at_most(df, max_rows):
        return F.broadcast(df), True
    return df, False
