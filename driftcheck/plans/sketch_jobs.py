"""Approximate snapshot profiles, cheap enough to run on every delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcheck.operators import sketches
from driftcheck.sources.tables import read_table

SAMPLE_FRACTION = 0.05
SAMPLE_SEED = 20240101


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "allocation_facts")


def approx_distinct_sites_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct sites per dataset and period label (within about 1% standard error)."""
    out = sketches.approx_distinct(_facts(spark, tables_dir), ["dataset", "period"], "site", 0.01)
    return out.withColumnRenamed("approx", "approx_sites")


def approx_amount_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of row amounts per dataset and country."""
    out = sketches.approx_quantiles(_facts(spark, tables_dir), ["dataset", "country"], "amount", [0.5, 0.9, 0.99])
    return out.select(
        "dataset",
        "country",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def heavy_hitter_sites_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites carrying more than 2% of their dataset's rows."""
    return sketches.heavy_hitters(_facts(spark, tables_dir), ["dataset"], "site", 0.02)


def sampled_period_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapshot's amount total estimated from a 5% row sample."""
    return sketches.sampled_totals(
        _facts(spark, tables_dir), ["dataset", "period"], "amount", SAMPLE_FRACTION, SAMPLE_SEED
    )
