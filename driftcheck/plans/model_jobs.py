"""Learned and statistical jobs: alert triage, forecasts, root causes, site clusters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcheck.operators import triage
from driftcheck.sources.tables import new_run_dir, read_table

HOLDOUT_MODULUS = 5


def _ensure_checkpoints(spark: SparkSession) -> None:
    from driftcheck.sources.tables import shared_dir

    shared_dir(spark)


def month_range(facts: DataFrame) -> tuple[str, str]:
    """First and last month with a well-formed label in the data."""
    from driftcheck.functions.periods import is_well_formed

    ends = facts.where(is_well_formed("period")).agg(F.min("period"), F.max("period")).first()
    if ends[0] is None:
        raise ValueError("no row has a well-formed period label")
    return ends[0], ends[1]


def breach_triage_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue probability for held-out and unreviewed alerts, from a model fitted on the rest.

    Rows with ``review_id % 5 = 0`` are held out of training; the fitted
    model is stored so new alerts can be scored without refitting.
    """
    _ensure_checkpoints(spark)
    reviews = read_table(spark, tables_dir, "alert_reviews")
    facts = read_table(spark, tables_dir, "allocation_facts")
    features = triage.alert_features(reviews, facts).checkpoint()
    held_out = F.col("review_id") % HOLDOUT_MODULUS == 0
    model = triage.fit_triage_model(features.where(~held_out))
    model.write().overwrite().save(os.path.join(new_run_dir(spark, "triage_model"), "model"))
    to_score = features.where(held_out | F.col("is_issue").isNull())
    return triage.score_alerts(model, to_score)


def next_period_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and country: each month's trend forecast, its band and whether the actual left it.

    The last row of every series forecasts the month after the data ends.
    """
    from driftcheck.functions.periods import label_of
    from driftcheck.operators.baselines import monthly_series, trend_forecast

    keys = ["dataset", "country"]
    facts = read_table(spark, tables_dir, "allocation_facts")
    months = month_range(facts)
    series = monthly_series(facts, keys, *months)
    out = trend_forecast(series, keys)
    return out.select(*keys, label_of("idx").alias("period"), "actual", "forecast", "lower", "upper", "deviation", "flagged")


def breach_root_cause_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each country whose final-allocation amount breached last month, the fewest members explaining 80% of it."""
    from driftcheck.operators.compare import period_totals, percent_columns
    from driftcheck.operators.history import cost_thresholds
    from driftcheck.operators.root_cause import member_changes, smallest_explaining_sets
    from driftcheck.operators.snapshot import select_snapshot
    from driftcheck.plans.allocation_checks import CURRENT_PERIOD, PREVIOUS_PERIOD

    facts = read_table(spark, tables_dir, "allocation_facts")
    current = select_snapshot(facts, "alloc_final", CURRENT_PERIOD).where(F.col("country").isNotNull())
    previous = select_snapshot(facts, "alloc_final", PREVIOUS_PERIOD).where(F.col("country").isNotNull())
    totals = period_totals(current, previous, ["country"], ["amount"])
    countries = totals.select(
        "country",
        *percent_columns(totals, ["amount"]),
        (F.coalesce(F.col("amount_current"), F.lit(0)) - F.coalesce(F.col("amount_previous"), F.lit(0))).alias("delta"),
    )
    limits = cost_thresholds(read_table(spark, tables_dir, "threshold_rules"), "allocation", "final_transform")
    checked = countries.join(limits, countries["country"] == limits["_country"], "left").withColumn(
        "cost_threshold", F.coalesce(F.col("_threshold"), F.lit(15).cast("decimal(22,2)"))
    )
    breaching = checked.where(
        F.coalesce(F.abs(F.col("amount_pct_change")) > F.col("cost_threshold"), F.lit(False)) & (F.col("delta") != 0)
    )
    changes = member_changes(current, previous, "country", ["site", "cost_center", "product_line"])
    sets = smallest_explaining_sets(changes, breaching.select("country", "delta"), "country", 0.8)
    return breaching.select("country", "amount_pct_change", "cost_threshold", F.col("delta").alias("country_delta")).join(
        sets, "country"
    )


def site_profile_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites grouped by the shape of their monthly final-allocation amount, with a threshold per group."""
    from driftcheck.operators.baselines import monthly_series
    from driftcheck.operators.clusters import cluster_shapes, cluster_thresholds, site_shapes

    _ensure_checkpoints(spark)
    facts = read_table(spark, tables_dir, "allocation_facts").where(
        (F.col("dataset") == "alloc_final") & F.col("site").isNotNull()
    )
    series = monthly_series(facts, ["site"], *month_range(facts)).checkpoint()
    assigned = cluster_shapes(site_shapes(series, "site"), k=4, seed=7).checkpoint()
    thresholds = cluster_thresholds(series, assigned, "site", 0.9)
    sites = read_table(spark, tables_dir, "sites").select("site", "country_code", "region")
    return (
        assigned.join(thresholds, "cluster")
        .join(sites, "site", "left")
        .select("site", "country_code", "region", "months_active", "mean_amount", "cluster", "cluster_sites", "cluster_threshold")
    )
