"""Explaining a country's breach by the fewest members of one dimension.

For a breaching country, each candidate dimension (site, cost center,
product line) splits the country's change into member changes.  Members
are taken in order of how much they push in the country's direction; the
explaining set is the shortest prefix whose pushes reach the wanted share
of the country's change.  The dimension needing the fewest members wins.
All steps are aggregations and windows over per-member sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def member_changes(current: DataFrame, previous: DataFrame, key: str, dimensions: list[str]) -> DataFrame:
    """Current minus previous amount per (key, dimension, member), in one aggregation."""
    tagged = current.select(key, *dimensions, "amount", F.lit(0).alias("_side")).unionByName(
        previous.select(key, *dimensions, "amount", F.lit(1).alias("_side"))
    )
    long = tagged.select(
        key,
        "_side",
        "amount",
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("member")) for d in dimensions])).alias("_m"),
    )
    zero = F.lit(0).cast("decimal(28,2)")
    return long.groupBy(key, "_m.dimension", "_m.member").agg(
        (
            F.coalesce(F.sum(F.when(F.col("_side") == 0, F.col("amount"))), zero)
            - F.coalesce(F.sum(F.when(F.col("_side") == 1, F.col("amount"))), zero)
        ).alias("member_delta")
    )


def smallest_explaining_sets(changes: DataFrame, totals: DataFrame, key: str, share: float) -> DataFrame:
    """Per key: the dimension and members whose pushes first reach ``share`` of the key's change.

    ``totals`` holds ``key`` and ``delta`` (the key's whole change).  When
    no prefix reaches the share, the set holds every member pushing in the
    country's direction and ``explained_share`` says how far it got.
    """
    joined = changes.join(totals, key)
    direction = F.signum(F.col("delta"))
    push = (F.col("member_delta") * direction).cast("double")
    # Members are first summed by size class, eight to each doubling.  Only classes
    # that begin below the goal are then ordered, each by itself, so no task
    # sorts all members of a country.
    pushing = joined.where(push > 0).withColumn("_push", push)
    pushing = pushing.withColumn("_class", F.floor(F.log2("_push") * 8))
    larger = (
        Window.partitionBy(key, "dimension")
        .orderBy(F.col("_class").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    classes = (
        pushing.groupBy(key, "dimension", "_class")
        .agg(F.sum("_push").alias("_sum"), F.count(F.lit(1)).alias("_n"))
        .select(
            key,
            "dimension",
            "_class",
            F.coalesce(F.sum("_sum").over(larger), F.lit(0.0)).alias("_larger"),
            F.coalesce(F.sum("_n").over(larger), F.lit(0)).alias("_ahead"),
        )
    )
    goal = F.abs(F.col("delta")).cast("double") * F.lit(share)
    order = Window.partitionBy(key, "dimension", "_class").orderBy(
        F.col("_push").desc(), F.col("member").asc_nulls_first()
    )
    before = F.coalesce(F.sum("_push").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    chosen = (
        pushing.join(classes, [key, "dimension", "_class"])
        .where(F.col("_larger") < goal)
        .withColumn("_rank", F.col("_ahead") + F.row_number().over(order))
        .withColumn("_before", F.col("_larger") + before)
        .where(F.col("_before") < goal)
    )
    per_dimension = chosen.groupBy(key, "dimension", "delta").agg(
        F.count(F.lit(1)).alias("member_count"),
        F.sort_array(F.collect_list(F.struct("_rank", "member"))).alias("_members"),
        F.sum("_push").alias("_explained"),
    )
    per_dimension = per_dimension.withColumn(
        "explained_share", F.col("_explained") / F.abs(F.col("delta")).cast("double")
    ).withColumn("_enough", F.col("explained_share") >= F.lit(share))
    best = Window.partitionBy(key).orderBy(
        F.col("_enough").desc(), F.col("member_count").asc(), F.col("explained_share").desc(), F.col("dimension").asc()
    )
    picked = per_dimension.withColumn("_pick", F.row_number().over(best)).where(F.col("_pick") == 1)
    return picked.select(
        key,
        "dimension",
        F.transform("_members", lambda m: m["member"]).alias("members"),
        "member_count",
        "explained_share",
    )
