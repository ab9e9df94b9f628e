"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Upper bits of the order value that name a slice: 4096 slices a group.
SLICE_BITS = 12


def with_offset(df: DataFrame, group: str, order: str, size: str, offset: str = "offset") -> DataFrame:
    """Add ``offset``: the sum of ``size`` over the earlier rows of the same ``group``.

    Rows of a group are ordered by the long ``order``, which must be spread
    evenly over its range, as a hash is.  A group is cut into slices by the
    upper bits of ``order``.  Each slice is summed by itself and placed by the
    totals of the slices before it, so no task sorts a whole group.
    ``group`` must not be NULL.  Rows that tie in ``order`` follow in any order.
    """
    slice_of = F.shiftright(F.col(order), 64 - SLICE_BITS)
    sliced = df.withColumn("_slice", slice_of)
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy(group, "_slice")
        .agg(F.sum(size).alias("_total"))
        .select(group, "_slice", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    )
    within = (
        Window.partitionBy(group, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced.withColumn("_within", F.coalesce(F.sum(size).over(within), F.lit(0)))
        .join(starts, [group, "_slice"])
        .withColumn(offset, F.col("_start") + F.col("_within"))
        .drop("_slice", "_start", "_within")
    )
