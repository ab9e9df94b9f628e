"""Scheduled audits of deliveries, snapshots and rules.

Each job takes the Spark session and the folder holding the project's
tables and returns a DataFrame; see the operator each one calls for the
exact meaning of its columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcheck.operators import audits, rule_audits
from driftcheck.operators.curation import merge_restatements, newest_rows, write_curated
from driftcheck.sources import rule_files
from driftcheck.sources.staging import state_dir
from driftcheck.sources.tables import read_table


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "allocation_facts")


def manifest_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared row counts of each delivery against the rows stored for it."""
    return audits.manifest_reconciliation(read_table(spark, tables_dir, "snapshot_manifest"), _facts(spark, tables_dir))


def snapshot_completeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each dataset and period got a complete delivery, and when the last one landed."""
    return audits.snapshot_completeness(read_table(spark, tables_dir, "snapshot_manifest"), _facts(spark, tables_dir))


def late_row_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded more than 15 days after their period closed."""
    return audits.late_row_report(_facts(spark, tables_dir), grace_days=15)


def duplicate_row_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries carrying exact repeated rows."""
    return audits.duplicate_row_report(_facts(spark, tables_dir))


def restatement_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row ids stored in several versions, with first and latest amount."""
    return audits.restatement_diff(_facts(spark, tables_dir))


def null_dimension_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values of every dimension and metric per stored snapshot."""
    return audits.null_dimension_audit(_facts(spark, tables_dir))


def metric_sanity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negatives, zeros, missing values and extremes per stored snapshot."""
    return audits.metric_sanity(_facts(spark, tables_dir))


def snapshot_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per stored snapshot."""
    return audits.snapshot_profile(_facts(spark, tables_dir))


def period_label_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed period labels and the label each most likely means."""
    return audits.period_label_audit(_facts(spark, tables_dir))


def country_code_normalization_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw country value of both fact tables with its canonical code."""
    return audits.country_code_normalization(_facts(spark, tables_dir), read_table(spark, tables_dir, "compute_usage"))


def dataset_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final against extract allocation per period and country, flagging gaps over 1%."""
    return audits.dataset_reconciliation(_facts(spark, tables_dir))


def closed_site_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts booked to sites after they closed."""
    return audits.closed_site_activity(_facts(spark, tables_dir), read_table(spark, tables_dir, "sites"))


def delivery_latency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from period close to delivery, per dataset and delivery status."""
    return audits.delivery_latency(read_table(spark, tables_dir, "snapshot_manifest"))


def curate_allocation_snapshot_job(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """The curated snapshot table, written partitioned by dataset and period.

    It lies in ``state``, by default the job's lasting folder for these tables.
    A rerun replaces the table.
    """
    facts = _facts(spark, tables_dir)
    # Raw row counts per snapshot bound the curated ones and cost one narrow pass.
    sizes = facts.groupBy("dataset", "period").agg(F.count(F.lit(1)).alias("rows"))
    return write_curated(newest_rows(facts), state or state_dir(spark, "curated_allocation", tables_dir), sizes)


def rule_hygiene_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incomplete, untidy, unknown-type or repeated threshold rules."""
    return rule_audits.rule_hygiene(read_table(spark, tables_dir, "threshold_rules"))


def duplicate_rule_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule keys carrying several different thresholds."""
    return rule_audits.duplicate_rule_conflicts(read_table(spark, tables_dir, "threshold_rules"))


def effective_rules_wide_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective thresholds of every pipeline, module and country in one wide table."""
    return rule_audits.effective_rules_wide(read_table(spark, tables_dir, "threshold_rules"))


def rule_coverage_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries with data but no usable rule of the dataset's owner, per type."""
    return rule_audits.rule_coverage_gaps(_facts(spark, tables_dir), read_table(spark, tables_dir, "threshold_rules"))


def read_threshold_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rules parsed from the delivered rule-file lines."""
    return rule_files.parse_rule_lines(read_table(spark, tables_dir, "rule_file_lines"))


def quarantine_rule_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed rule-file lines with the reason each was rejected."""
    return rule_files.quarantine_rule_lines(read_table(spark, tables_dir, "rule_file_lines"))


def rule_version_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules added, removed or changed between consecutive rule files."""
    return rule_files.rule_version_diff(read_table(spark, tables_dir, "rule_file_lines"))


def merge_restatements_job(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """The curated table built from complete deliveries with every replacement merged in.

    The table and the list of merged deliveries lie in ``state``, by default the
    job's lasting folder for these tables; each delivery is merged at most once.
    """
    base = state or state_dir(
        spark, "merge_restatements", tables_dir, "allocation_facts", "snapshot_manifest"
    )
    return merge_restatements(
        _facts(spark, tables_dir),
        read_table(spark, tables_dir, "snapshot_manifest"),
        os.path.join(base, "curated"),
        os.path.join(base, "merged_deliveries"),
    )
