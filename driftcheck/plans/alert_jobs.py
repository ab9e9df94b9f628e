"""Jobs that follow breach alerts over all datasets, months, deliveries and rule versions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcheck.functions.periods import is_well_formed
from driftcheck.operators import deliveries, monthly_alerts, postings
from driftcheck.operators.curation import newest_rows
from driftcheck.operators.release import DECIDING, release_outcomes
from driftcheck.sources import rule_files
from driftcheck.sources.staging import state_dir
from driftcheck.sources.tables import new_run_dir, read_table


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "allocation_facts")


def _rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "threshold_rules")


def delivery_alerts_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Check every delivered snapshot file against last month's and store one alert for each.

    Writes ``alerts`` and ``breaches`` (the breaching groups under their delivery_id) to
    ``output``, by default a new folder of the shared storage, and returns the stored alerts.
    All deliveries are checked in one plan, so none can stop another.
    """
    path = output or new_run_dir(spark, "delivery_alerts")
    rules = _rules(spark, tables_dir)
    compared = deliveries.previous_deliveries(read_table(spark, tables_dir, "snapshot_manifest"))
    counts, breaches = deliveries.delivery_breaches(_facts(spark, tables_dir), compared, rules)
    breaches.write.mode("overwrite").parquet(os.path.join(path, "breaches"))
    stored = spark.read.schema(breaches.schema).parquet(os.path.join(path, "breaches"))
    alerts = deliveries.delivery_alerts(compared, counts, stored, rules)
    alerts.write.mode("overwrite").parquet(os.path.join(path, "alerts"))
    return spark.read.schema(alerts.schema).parquet(os.path.join(path, "alerts"))


def rule_effective_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thresholds in force for each month of the facts, from the dated rule files."""
    periods = _facts(spark, tables_dir).select("period").where(is_well_formed("period")).distinct()
    return rule_files.rules_in_force(read_table(spark, tables_dir, "rule_file_lines"), periods)


def restated_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups whose monthly verdict no longer holds after restatements and late rows."""
    manifest = read_table(spark, tables_dir, "snapshot_manifest")
    return monthly_alerts.restated_verdicts(_facts(spark, tables_dir), manifest, _rules(spark, tables_dir))


def rule_change_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly verdicts under the rule file of their time and under the newest one."""
    newest = rule_files.newest_rules(read_table(spark, tables_dir, "rule_file_lines"))
    return monthly_alerts.rule_change_replay(_facts(spark, tables_dir), rule_effective_dates_job(spark, tables_dir), newest)


def snapshot_maturity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each snapshot was known after each of its deliveries."""
    return deliveries.snapshot_maturity(_facts(spark, tables_dir), read_table(spark, tables_dir, "snapshot_manifest"))


def alert_review_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every breach alert of all datasets and months with its latest verdict."""
    reviews = read_table(spark, tables_dir, "alert_reviews")
    return monthly_alerts.alert_review_ledger(_facts(spark, tables_dir), _rules(spark, tables_dir), reviews)


def thresholds_from_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thresholds as high as possible that still raise every confirmed issue."""
    return monthly_alerts.thresholds_from_verdicts(alert_review_ledger_job(spark, tables_dir))


def breach_alert_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of consecutive months as one incident each."""
    return monthly_alerts.breach_incidents(_facts(spark, tables_dir), _rules(spark, tables_dir))


def rate_volume_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What units and what cost per unit explain of each group's monthly change."""
    return monthly_alerts.rate_volume_split(_facts(spark, tables_dir))


def restatement_journal_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Store the journal of amounts by the month they arrived in, and return it.

    It lies in ``output``, by default the job's lasting folder for these tables, with one
    folder per posting month.  A rerun replaces each month by itself, so nothing is added twice, and
    rows loaded later only add months or entries of their own month.
    """
    path = output or state_dir(spark, "restatement_journal", tables_dir, "allocation_facts")
    journal = postings.restatement_journal(_facts(spark, tables_dir))
    months = journal.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("posting_month")
    months.parquet(path)
    return spark.read.schema(journal.schema).parquet(path).select(*journal.columns)


def shared_cost_chargeback_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute cost of every team with its share of the cost that no team owns."""
    return postings.shared_cost_chargeback(read_table(spark, tables_dir, "compute_usage"))


def release_checked_rows_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Store the current rows by release outcome, and return how many rows and what amount each has.

    ``output``, by default the job's lasting folder for these tables, gets a folder per outcome:
    ``outcome=released`` holds the released rows unchanged, the others the held ones.  A rerun replaces them all.
    """
    path = output or state_dir(spark, "release_checked_rows", tables_dir, "allocation_facts")
    facts, manifest = _facts(spark, tables_dir), read_table(spark, tables_dir, "snapshot_manifest")
    ledger = alert_review_ledger_job(spark, tables_dir)
    outcomes = newest_rows(facts, extend=lambda latest: release_outcomes(latest, facts, manifest, ledger), needs=DECIDING)
    outcomes.write.mode("overwrite").partitionBy("outcome").parquet(path)
    stored = spark.read.schema(outcomes.schema).parquet(path)
    return stored.groupBy("dataset", "period", "outcome").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount")
    )


def breach_data_defects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether repeated rows, old versions or untidy country codes caused each group's alert."""
    return monthly_alerts.breach_data_defects(_facts(spark, tables_dir), _rules(spark, tables_dir))
