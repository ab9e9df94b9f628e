"""Delivery, snapshot and rule audits agree with reference SQL run in DuckDB."""

import pytest
from helpers import assert_same_rows, duck_rows, reference_sql

NAMES = [
    "manifest_reconciliation",
    "snapshot_completeness",
    "late_row_report",
    "duplicate_row_report",
    "restatement_diff",
    "null_dimension_audit",
    "metric_sanity",
    "snapshot_profile",
    "period_label_audit",
    "country_code_normalization",
    "dataset_reconciliation",
    "closed_site_activity",
    "delivery_latency",
    "curate_allocation_snapshot",
    "rule_hygiene",
    "duplicate_rule_conflicts",
    "effective_rules_wide",
    "rule_coverage_gaps",
    "read_threshold_rules",
    "quarantine_rule_lines",
    "rule_version_diff",
    "merge_restatements",
]


def test_merge_restatements_equals_curated_and_is_idempotent(spark, odd, tmp_path):
    from driftcheck.operators.curation import merge_restatements
    from driftcheck.sources.tables import read_table

    facts = read_table(spark, odd, "allocation_facts")
    manifest = read_table(spark, odd, "snapshot_manifest")
    table, ledger = str(tmp_path / "curated"), str(tmp_path / "ledger")
    first = merge_restatements(facts, manifest, table, ledger).collect()
    want = duck_rows(odd, reference_sql("plans/curate_allocation_snapshot.sql"))
    assert_same_rows(first, want)
    again = merge_restatements(facts, manifest, table, ledger).collect()
    assert_same_rows(again, want)
    merged = spark.read.parquet(ledger)
    assert merged.count() == manifest.count() == merged.select("delivery_id").distinct().count()


def test_latest_versions_in_matches_full_curation(spark):
    from driftcheck.operators.curation import latest_versions, latest_versions_in
    from driftcheck.sources.schemas import ALLOCATION_FACTS

    # Made-up rows: row 1 is restated into another month, row 2 has a copy and a newer version,
    # row 3 ties on load time and is decided by the larger delivery.
    rows = [
        (1, 10, "alloc_final", "2025-11-01", "US", "s1", "c", "p", 5, 1, 1, "2025-12-05 00:00:00", "m"),
        (1, 11, "alloc_final", "2025-10-01", "US", "s1", "c", "p", 6, 1, 1, "2026-01-05 00:00:00", "m"),
        (2, 10, "alloc_final", "2025-12-01", "US", "s2", "c", "p", 7, 1, 1, "2026-01-05 00:00:00", "m"),
        (2, 10, "alloc_final", "2025-12-01", "US", "s2", "c", "p", 7, 1, 1, "2026-01-05 00:00:00", "m"),
        (2, 12, "alloc_final", "2025-12-01", "US", "s2", "c", "p", 9, 1, 1, "2026-02-05 00:00:00", "m"),
        (3, 20, "alloc_final", "2025-12-01", "DE", None, "c", "p", 1, 1, 1, "2026-01-05 00:00:00", "m"),
        (3, 21, "alloc_final", "2025-12-01", "DE", None, "c", "p", 2, 1, 1, "2026-01-05 00:00:00", "m"),
    ]
    raw = spark.createDataFrame(
        rows,
        "row_id bigint, delivery_id bigint, dataset string, period string, country string, site string, "
        "cost_center string, product_line string, amount int, units int, hours int, loaded_at string, memo string",
    )
    facts = raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in ALLOCATION_FACTS.fields])
    periods = ["2025-12-01", "2025-11-01"]
    cols = ["row_id", "delivery_id", "period", "amount"]
    fast = sorted(map(tuple, latest_versions_in(facts, "alloc_final", periods, cols).collect()))
    full = latest_versions(facts).where("dataset = 'alloc_final' AND period IN ('2025-12-01', '2025-11-01')")
    assert fast == sorted(map(tuple, full.select(*cols).collect()))
    assert [r[0:2] for r in fast] == [(2, 12), (3, 21)]
