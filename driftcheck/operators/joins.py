"""Join helpers that keep broadcasts behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Configuration tables (sites, rules, rule files) above this many rows are
# joined by shuffle instead of broadcast.
CONFIG_BROADCAST_ROWS = 1_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = CONFIG_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows, else unchanged.

    The count stops after ``max_rows + 1`` rows, so checking a large input
    costs no full scan.  Beyond the bound Spark plans a shuffle join, and
    adaptive execution can still split skewed partitions.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
