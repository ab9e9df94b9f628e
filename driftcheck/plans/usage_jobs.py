"""Jobs over compute usage and analyst reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcheck.functions.change import exact_double_sum
from driftcheck.plans.check import threshold_breaches
from driftcheck.sources.tables import read_table
from driftcheck.spec import CheckSpec

USAGE_CHECK = CheckSpec(
    pipeline="compute",
    module="usage",
    dimensions=("country", "fleet"),
    metrics=(("cost", "Cost"), ("vcpu_hours", "Hour"), ("instance_count", "Unit")),
    scope_column="country",
    default_threshold=15,
    current_label="2025-12-01",
    previous_label="2025-11-01",
    dataset="compute_usage",
)


def _usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "compute_usage")


def usage_snapshot(usage: DataFrame, period: str) -> DataFrame:
    """One month of usage rows with vCPU hours as exact two-place decimals.

    Each hours value is rounded half away from zero to two places first
    (from its shortest decimal form), so sums and percents are exact.
    """
    rows = usage.where(F.col("period") == F.lit(period))
    hours = F.round(F.col("vcpu_hours").cast("decimal(38,12)"), 2).cast("decimal(30,2)")
    return rows.withColumn("vcpu_hours", hours)


def compute_usage_breaches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threshold check of compute usage by country and fleet: cost, vCPU hours, instances."""
    usage = _usage(spark, tables_dir)
    current = usage_snapshot(usage, USAGE_CHECK.current_label)
    previous = usage_snapshot(usage, USAGE_CHECK.previous_label)
    rules = read_table(spark, tables_dir, "threshold_rules")
    return threshold_breaches(current, previous, rules, USAGE_CHECK)


def tag_cost_rollup(usage: DataFrame) -> DataFrame:
    """Cost and usage per tag and month; a row counts once per distinct tag it carries.

    Rows with a NULL or empty tag list count under tag NULL.
    """
    tags = F.when(F.size("tags") > 0, F.array_distinct("tags")).otherwise(F.array(F.lit(None).cast("string")))
    exploded = usage.select(F.explode(tags).alias("tag"), "period", "cost", "vcpu_hours")
    return exploded.groupBy("tag", "period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("cost").alias("cost"),
        exact_double_sum("vcpu_hours").alias("vcpu_hours"),
    )


def tag_cost_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost and vCPU hours per resource tag and month."""
    return tag_cost_rollup(_usage(spark, tables_dir))


def team_env_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost, vCPU hours and accounts per owning team, environment and month."""
    usage = _usage(spark, tables_dir)
    return usage.groupBy(
        F.col("owner.team").alias("team"), F.col("owner.env").alias("env"), "period"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("cost").alias("cost"),
        exact_double_sum("vcpu_hours").alias("vcpu_hours"),
        F.count_distinct("account_id").alias("accounts"),
    )


def review_backlog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer: reviews, real issues, alerts still without a verdict, last review time."""
    reviews = read_table(spark, tables_dir, "alert_reviews")
    out = reviews.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("is_issue")).alias("issues"),
        F.count_if(F.col("is_issue").isNull()).alias("unlabeled"),
        F.max("reviewed_at").alias("last_reviewed_at"),
    )
    labeled = F.col("reviews") - F.col("unlabeled")
    return out.select(
        "reviewer",
        "reviews",
        "issues",
        "unlabeled",
        F.when(labeled > 0, F.col("issues").cast("double") / labeled.cast("double")).alias("issue_rate"),
        "last_reviewed_at",
    )


