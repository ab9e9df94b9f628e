"""Deciding which groups breach, and ordering them."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftcheck.sources.staging import stored
from driftcheck.spec import threshold_column


def breach_condition(metric_types: dict[str, str] | list[tuple[str, str]]) -> Column:
    """True when some metric's absolute percent is strictly above its type's threshold.

    A NULL percent never breaches, but another metric of the row still can.
    """
    pairs = metric_types.items() if isinstance(metric_types, dict) else metric_types
    tests = [
        F.coalesce(F.abs(F.col(f"{m}_pct_change")) > F.col(threshold_column(t)), F.lit(False))
        for m, t in pairs
    ]
    return reduce(or_, tests)


def breach_filter(table: DataFrame, metric_types) -> DataFrame:
    """Keep the groups where any metric breaches its type's threshold."""
    return table.where(breach_condition(metric_types))


def sort_breaches(table: DataFrame, dimensions: list[str]) -> DataFrame:
    """Order by all dimensions in the caller's order, ascending, NULLs first."""
    return table.orderBy(*[F.col(d).asc_nulls_first() for d in dimensions])


def rank_breaches(table: DataFrame, dimensions: list[str]) -> DataFrame:
    """Add ``position``, the 1-based rank in the sorted breach order.

    A global ``row_number`` would pull every row into one task, so the
    rank is computed from range partitions: each row's rank within its
    partition plus the row counts of all earlier partitions.  The partitioned
    rows are stored first.  Cutting ranges samples the rows, so a second
    computation could cut them elsewhere.
    """
    order = [F.col(d).asc_nulls_first() for d in dimensions]
    cut = table.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    return _global_position(stored(cut, "ranked_breaches"), order)


def _global_position(df: DataFrame, order: list[Column]) -> DataFrame:
    from pyspark.sql import Window

    local = df.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias(
            "_offset"
        ),
    )
    out = local.join(F.broadcast(offsets), "_part").withColumn(
        "position", (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int")
    )
    return out.drop("_part", "_local", "_offset")
