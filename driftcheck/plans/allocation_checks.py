"""Scheduled checks of the allocation snapshots.

Each job takes the Spark session and the folder holding the project's
tables and returns a DataFrame.  The check compares the latest month of
the final allocation with the month before, per country and site, for
cost, units and hours, against the rules of the allocation pipeline's
final transform.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcheck.operators.breaches import rank_breaches
from driftcheck.operators.compare import (
    aggregate_period,
    align_periods,
    match_sides,
    percent_change_table,
    period_delta,
    side_sums_by_label,
)
from driftcheck.operators.curation import latest_versions_in
from driftcheck.operators.joins import broadcast_if_bounded
from driftcheck.operators.report import render_table_text
from driftcheck.operators.rules import (
    attach_thresholds,
    fill_default_thresholds,
    pivot_thresholds,
    select_metric_rules,
    select_module_rules,
)
from driftcheck.operators.snapshot import filter_period, select_snapshot
from driftcheck.plans.check import (
    breaches_from_totals,
    threshold_breaches,
    threshold_breaches_in_table,
    wide_rules,
)
from driftcheck.plans.validate import input_coverage, validate_periods
from driftcheck.sources.tables import new_run_dir, read_table
from driftcheck.spec import STANDARD_TYPES, CheckSpec

CURRENT_PERIOD = "2025-12-01"
PREVIOUS_PERIOD = "2025-11-01"

ALLOCATION_CHECK = CheckSpec(
    pipeline="allocation",
    module="final_transform",
    dimensions=("country", "site"),
    metrics=(("amount", "Cost"), ("units", "Unit"), ("hours", "Hour")),
    scope_column="country",
    default_threshold=15,
    current_label=CURRENT_PERIOD,
    previous_label=PREVIOUS_PERIOD,
    dataset="alloc_final",
)

DIMS = list(ALLOCATION_CHECK.dimensions)
METRICS = ALLOCATION_CHECK.metric_names


def _snapshots(spark: SparkSession, tables_dir: str, dataset: str = "alloc_final"):
    facts = read_table(spark, tables_dir, "allocation_facts")
    return (
        select_snapshot(facts, dataset, CURRENT_PERIOD),
        select_snapshot(facts, dataset, PREVIOUS_PERIOD),
    )


def _rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "threshold_rules")


def threshold_breaches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship check: breaching (country, site) groups, sorted; both months in one scan."""
    facts = read_table(spark, tables_dir, "allocation_facts")
    return threshold_breaches_in_table(facts, ALLOCATION_CHECK, _rules(spark, tables_dir))


def breaches_with_vanished_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship check, also reporting groups that vanished since last month."""
    facts = read_table(spark, tables_dir, "allocation_facts")
    return threshold_breaches_in_table(facts, _variant(include_vanished=True), _rules(spark, tables_dir))


def breaches_null_safe_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship check where a NULL country or site matches NULL last month."""
    facts = read_table(spark, tables_dir, "allocation_facts")
    return threshold_breaches_in_table(facts, _variant(null_safe_keys=True), _rules(spark, tables_dir))


def _variant(**changes) -> CheckSpec:
    from dataclasses import replace

    return replace(ALLOCATION_CHECK, **changes)


def curated_breaches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship check on the curated snapshot: one latest version per row id.

    Only the narrow version columns of the whole table take part in
    curation; the two months' rows are read with pushed-down filters and
    summed in one pass.
    """
    spec = ALLOCATION_CHECK
    rows = latest_versions_in(
        read_table(spark, tables_dir, "allocation_facts"),
        spec.dataset,
        [CURRENT_PERIOD, PREVIOUS_PERIOD],
        ["period", *DIMS, *METRICS],
    )
    summed = side_sums_by_label(rows, "period", CURRENT_PERIOD, PREVIOUS_PERIOD, DIMS, METRICS)
    return breaches_from_totals(match_sides(summed, DIMS, METRICS), _rules(spark, tables_dir), spec)


def site_enriched_breaches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship breaches with each site's region, name and closing date, for routing."""
    breaches = threshold_breaches_job(spark, tables_dir)
    sites = broadcast_if_bounded(
        read_table(spark, tables_dir, "sites").select(F.col("site").alias("_site"), "region", "site_name", "closed_on")
    )
    joined = breaches.join(sites, breaches["site"] == sites["_site"], "left")
    return joined.select(
        *DIMS,
        *[f"{m}_pct_change" for m in METRICS],
        "region",
        "site_name",
        "closed_on",
    )


def validate_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guarded run of the flagship check; writes breaches, summary and alert."""
    run = _guarded_run(spark, tables_dir)
    return run.breaches


def validation_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row outcome of the guarded flagship run."""
    return _guarded_run(spark, tables_dir).summary


def alert_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row alert of the guarded flagship run."""
    return _guarded_run(spark, tables_dir).alert


def _guarded_run(spark: SparkSession, tables_dir: str):
    current, previous = _snapshots(spark, tables_dir)
    return validate_periods(
        current,
        previous,
        _rules(spark, tables_dir),
        ALLOCATION_CHECK,
        output_dir=new_run_dir(spark, "validate_periods"),
    )


def input_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows behind the four data guards of the flagship run."""
    current, previous = _snapshots(spark, tables_dir)
    return input_coverage(current, previous, _rules(spark, tables_dir), ALLOCATION_CHECK)


def aggregate_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums of the current snapshot per (country, site), with row counts."""
    current, _ = _snapshots(spark, tables_dir)
    return aggregate_period(current, DIMS, METRICS, "current")


def align_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current group sums next to last month's sums of the same group."""
    current, previous = _snapshots(spark, tables_dir)
    return align_periods(current, previous, DIMS, METRICS)


def period_delta_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current group, the change of each sum since last month."""
    current, previous = _snapshots(spark, tables_dir)
    return period_delta(align_periods(current, previous, DIMS, METRICS), DIMS, METRICS)


def percent_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current group, the exact percent change of each sum."""
    current, previous = _snapshots(spark, tables_dir)
    return percent_change_table(align_periods(current, previous, DIMS, METRICS), DIMS, METRICS)


def attach_thresholds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent table with each group's per-type thresholds, no default applied."""
    percents = percent_change_job(spark, tables_dir)
    return attach_thresholds(percents, wide_rules(_rules(spark, tables_dir), ALLOCATION_CHECK), "country")


def breach_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breach test of the extract dataset by country and product line, cost and units."""
    spec = CheckSpec(
        pipeline="allocation",
        module="extract",
        dimensions=("country", "product_line"),
        metrics=(("amount", "Cost"), ("units", "Unit")),
        scope_column="country",
        default_threshold=20,
        current_label=CURRENT_PERIOD,
        previous_label=PREVIOUS_PERIOD,
        dataset="alloc_extract",
    )
    current, previous = _snapshots(spark, tables_dir, "alloc_extract")
    return threshold_breaches(current, previous, _rules(spark, tables_dir), spec)


def sort_breaches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship breach table with each row's 1-based position in sorted order."""
    return rank_breaches(threshold_breaches_job(spark, tables_dir), DIMS)


def render_table_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship breach table as pipe-separated text."""
    return render_table_text(threshold_breaches_job(spark, tables_dir), DIMS)


def filter_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current snapshot rows outside the internal product line."""
    current, _ = _snapshots(spark, tables_dir)
    return filter_period(current, "product_line <> 'internal'")


def select_module_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules of the allocation pipeline's final transform."""
    return select_module_rules(_rules(spark, tables_dir), "allocation", "final_transform")


def select_metric_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost and unit rules of the allocation pipeline's final transform."""
    return select_metric_rules(_rules(spark, tables_dir), "allocation", "final_transform", ["Cost", "Unit"])


def pivot_thresholds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per country with its cost, unit and hour thresholds."""
    rules = select_metric_rules(
        _rules(spark, tables_dir), "allocation", "final_transform", list(STANDARD_TYPES)
    )
    return pivot_thresholds(rules, list(STANDARD_TYPES), key="country")


def fill_default_thresholds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country thresholds with every gap filled by the default 15."""
    pivoted = pivot_thresholds_job(spark, tables_dir)
    return fill_default_thresholds(
        pivoted, 15, ["cost_threshold", "unit_threshold", "hour_threshold"]
    )
