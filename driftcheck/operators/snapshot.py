"""Row-level operators on raw snapshot rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_period(snapshot: DataFrame, predicate: str | None) -> DataFrame:
    """Keep the rows for which one boolean Spark SQL expression is true.

    A NULL, empty or white-space predicate keeps every row.  The predicate
    is parsed as a single expression (``F.expr``), so it cannot carry
    trailing clauses of a larger query; rows where it is NULL are dropped.
    """
    if predicate is None or not predicate.strip():
        return snapshot
    return snapshot.where(F.coalesce(F.expr(predicate).cast("boolean"), F.lit(False)))


def select_snapshot(facts: DataFrame, dataset: str, period: str) -> DataFrame:
    """Rows of one dataset and period label (one stored snapshot), repeats included.

    Both tests are equalities on plain columns, so they reach the Parquet
    scan as pushed filters and prune partitions of a partitioned table.
    """
    return facts.where((F.col("dataset") == F.lit(dataset)) & (F.col("period") == F.lit(period)))
