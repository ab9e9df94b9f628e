"""Cheap, approximate profiles of snapshots, each in one pass over the rows.

Each estimate comes with its error bound: HyperLogLog++ for distinct
counts, Greenwald-Khanna summaries (``percentile_approx``) for quantiles,
Bernoulli samples for totals.  All of them merge partial states before
the shuffle, so a hot key costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(facts: DataFrame, keys: list[str], column: str, relative_sd: float = 0.01) -> DataFrame:
    """Approximate number of distinct non-NULL ``column`` values per key (HyperLogLog++)."""
    return facts.groupBy(*keys).agg(F.approx_count_distinct(column, rsd=relative_sd).alias("approx"))


def approx_quantiles(
    facts: DataFrame, keys: list[str], column: str, quantiles: list[float], accuracy: int = 10_000
) -> DataFrame:
    """Row count and approximate quantiles of non-NULL ``column`` values per key.

    With ``accuracy`` a, the rank of each returned value is within n / a of
    the exact rank.  Keys without non-NULL values are left out.
    """
    values = facts.where(F.col(column).isNotNull())
    return values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(column, quantiles, accuracy).alias("_q"),
    )


def heavy_hitters(facts: DataFrame, key: list[str], item: str, min_share: float) -> DataFrame:
    """Items carrying more than ``min_share`` of their key's rows, with their row counts.

    Counts are combined on the map side and the per-key totals are one row
    per key, so the pass is one aggregation plus a small join; the counts
    returned are exact, which is within any error bound.
    """
    counts = facts.groupBy(*key, item).agg(F.count(F.lit(1)).alias("_rows"))
    totals = counts.groupBy(*key).agg(F.sum("_rows").alias("_total"))
    joined = counts.where(F.col(item).isNotNull()).join(totals, key)
    return joined.where(F.col("_rows") > F.col("_total") * F.lit(min_share)).select(
        *key, item, F.col("_rows").alias("approx_rows")
    )


def sampled_totals(
    facts: DataFrame, keys: list[str], column: str, fraction: float, seed: int
) -> DataFrame:
    """Totals of ``column`` per key estimated from a Bernoulli sample of the rows.

    Every row is kept independently with probability ``fraction``; the
    sum of the kept values is scaled by ``1 / fraction``.  ``facts`` must be
    read from files: a hash of the seed, the file's name and the row's place in
    it decides, so the same seed over the same stored files gives the same
    sample, however the files are split into tasks.
    """
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    sample = facts.where(F.pmod(draw, F.lit(1 << 32)) < F.lit(int(fraction * (1 << 32))))
    return sample.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.coalesce(F.sum(F.col(column).cast("double")), F.lit(0.0)) / F.lit(fraction)).alias("estimated_amount"),
    )
