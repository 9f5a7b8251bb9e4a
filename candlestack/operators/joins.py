"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a lookup side is broadcast after counting it.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """``(df marked for broadcast, True)`` when it has at most ``max_rows`` rows, else ``(df, False)``.

    The planner cannot see that a filter such as ``line_no = 1`` leaves one
    row per file, so it would shuffle both sides; counting first makes the
    size a checked fact.  Above the limit the planner chooses the join.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return (F.broadcast(df), True) if small else (df, False)
