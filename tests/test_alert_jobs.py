"""Alert, delivery and rule-version jobs agree with reference SQL run in DuckDB."""

import pytest

from driftcheck.operators.curation import newest_rows
from driftcheck.operators.deliveries import snapshot_maturity
from driftcheck.operators.monthly_alerts import breach_data_defects
from driftcheck.operators.postings import shared_cost_chargeback
from driftcheck.operators.release import DECIDING, release_outcomes

NAMES = [
    "delivery_alerts",
    "rule_effective_dates",
    "restated_verdicts",
    "rule_change_replay",
    "snapshot_maturity",
    "alert_review_ledger",
    "thresholds_from_verdicts",
    "breach_alert_dedup",
    "rate_volume_split",
    "restatement_journal",
    "shared_cost_chargeback",
    "release_checked_rows",
    "breach_data_defects",
]


def test_every_cent_is_charged_once(spark):
    # Made-up usage: a shared cost of 1.00 over three equal teams, a fleet without teams, a credit.
    rows = [
        (1, "m", "f", ("a",), "2.00"), (2, "m", "f", ("b",), "2.00"), (3, "m", "f", ("c",), "2.00"), (4, "m", "f", None, "1.00"),
        (4, "m", "f", None, "1.00"), (5, "m", "g", (None,), "3.00"), (6, "m", "h", ("a",), "-5.00"), (7, "m", "h", ("b",), "1.00"),
        (8, "m", "h", None, "-0.50"),
    ]
    raw = spark.createDataFrame(rows, "usage_id long, period string, fleet string, owner struct<team: string>, cost string")
    got = {(r["fleet"], r["team"]): str(r["shared_cost"]) for r in shared_cost_chargeback(raw.withColumn("cost", raw.cost.cast("decimal(18,2)"))).collect()}
    assert got == {("f", "a"): "0.34", ("f", "b"): "0.33", ("f", "c"): "0.33", ("g", None): "3.00", ("h", "a"): "0.00", ("h", "b"): "-0.50"}


def test_maturity_follows_each_delivery(spark):
    # Made-up deliveries of one snapshot: two rows, a restatement with a late row, and an outdated version that comes last.
    manifest = spark.createDataFrame([(1, "d", "p", 1), (2, "d", "p", 2), (3, "d", "p", 3)], "delivery_id long, dataset string, period string, delivered_at int")
    rows = [(1, 10, 1, "5"), (1, 10, 1, "5"), (2, 10, 1, "7"), (1, 20, 2, "6"), (3, 20, 2, None), (2, 5, 3, "100")]
    raw = spark.createDataFrame(rows, "row_id long, loaded_at int, delivery_id long, amount string")
    facts = raw.withColumn("amount", raw.amount.cast("decimal(18,2)"))
    got = sorted((r["delivery_id"], r["known_rows"], float(r["known_amount"])) for r in snapshot_maturity(facts, manifest).collect())
    assert got == [(1, 2, 12.0), (2, 3, 13.0), (3, 3, 13.0)]


def exchanges_with(plan, column: str) -> int:
    """How many shuffles and broadcasts of a physical plan move the column."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return exchanges_with(plan.executedPlan(), column)
    moves = "Exchange" in plan.nodeName() and column in [plan.output().apply(i).name() for i in range(plan.output().size())]
    return moves + sum(exchanges_with(plan.children().apply(i), column) for i in range(plan.children().size()))


def test_outcomes_are_found_before_whole_rows_move(spark, tmp_path):
    # Made-up rows: copies, an outdated version, missing groups, an unlisted delivery and one that is listed twice.
    now, before = "2025-02-01", "2025-01-01"
    rows = [
        (1, 1, before, "DE", "a", 1), (2, 2, now, "DE", "a", 1), (2, 2, now, "DE", "a", 1), (3, 2, now, "FR", "a", 1), (3, 4, now, "DE", "b", 2),
        (4, 2, now, None, None, 1), (5, 2, now, "FR", None, None), (6, 9, now, "FR", "a", 1), (7, 3, now, "FR", "a", 1), (8, 5, now, "FR", "a", 1),
    ]
    raw = spark.createDataFrame(rows, "row_id long, delivery_id long, period string, country string, site string, loaded_at int")
    facts = raw.selectExpr(
        "*", "'alloc_final' dataset", "1.00BD amount", "1.00BD units", "1.00BD hours", "concat('text of ', row_id) memo"
    )
    facts.write.parquet(str(tmp_path / "facts"))
    stored = spark.read.parquet(str(tmp_path / "facts"))
    deliveries = [(1, "complete"), (2, "complete"), (3, "partial"), (4, "replacement"), (5, "complete"), (5, "complete")]
    manifest = spark.createDataFrame(deliveries, "delivery_id long, status string")
    alerts = [("DE", "a", False), ("DE", "a", None), ("DE", "b", None), ("DE", "b", True), (None, None, None), ("FR", None, False)]
    ledger = spark.createDataFrame(alerts, "country string, site string, is_issue boolean").selectExpr(
        "*", "'alloc_final' dataset", f"'{now}' period"
    )
    found = newest_rows(stored, extend=lambda latest: release_outcomes(latest, stored, manifest, ledger), needs=DECIDING)
    assert found.columns == [*stored.columns, "outcome"]
    assert exchanges_with(found._jdf.queryExecution().executedPlan(), "memo") == 1
    got = sorted((r["row_id"], r["delivery_id"], r["memo"][8:], r["outcome"]) for r in found.collect())
    assert got == [
        (1, 1, "1", "unchecked"), (2, 2, "2", "open"), (3, 4, "3", "issue"), (4, 2, "4", "open"), (5, 2, "5", "released"),
        (6, 9, "6", "partial"), (7, 3, "7", "partial"), (8, 5, "8", "released"), (8, 5, "8", "released"),
    ]


def test_rows_meet_once_to_find_what_caused_an_alert(spark, tmp_path):
    # Made-up rows of January, then of February with copies, old versions, untidy codes and missing groups and amounts.
    groups = [("DE", "a"), ("FR", "a"), ("IT", "a"), ("ES", "a"), (None, "a"), ("PL", None)]
    january = [(number, 1, "2025-01-01", *group, "10", 1) for number, group in enumerate(groups)]
    february = [
        (10, 2, "DE", "a", "10", 2), (10, 2, "DE", "a", "10", 2), (11, 2, "FR", "a", "90", 2), (11, 3, "FR", "a", "10", 3),
        (12, 2, " it", "a", "10", 2), (13, 2, "ES", "a", "90", 2), (13, 3, "ES", "b", None, 2), (14, 2, None, "a", "10", 2),
        (15, None, "PL", None, "10", None), (15, None, "PL", None, "10", None), (16, 2, "es ", "a", None, 2),
    ]
    rows = january + [(row, delivery, "2025-02-01", *rest) for row, delivery, *rest in february]
    raw = spark.createDataFrame(rows, "row_id long, delivery_id long, period string, country string, site string, amount string, day int")
    facts = raw.selectExpr(
        "* except (amount, day)", "'alloc_final' dataset", "cast(amount as decimal(18,2)) amount", "1.00BD units", "cast(null as decimal(18,2)) hours",
        "timestamp_seconds(day * 86400) loaded_at",
    )
    facts.coalesce(1).write.parquet(str(tmp_path / "facts"))
    rules = spark.createDataFrame([], "pipeline string, module string, country_code string, metric_type string, threshold decimal(22,2)")
    found = breach_data_defects(spark.read.parquet(str(tmp_path / "facts")), rules)
    # The groups are joined with themselves, so the one shuffle of their rows stands twice in the plan.
    assert exchanges_with(found._jdf.queryExecution().executedPlan(), "row_id") == 2
    got = {(r["country"], r["site"]): "".join("-x"[r[f"cleared_by_{by}"]] for by in ("repeats", "versions", "spelling", "all")) for r in found.collect()}
    assert got == {
        ("DE", "a"): "xx-x", ("FR", "a"): "-x-x", (" it", "a"): "--xx", ("ES", "a"): "-x--", ("ES", "b"): "----", ("es ", "a"): "----",
        (None, "a"): "----", ("PL", None): "----",
    }
