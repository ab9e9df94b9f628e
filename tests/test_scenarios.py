"""Small hand-made scenarios: guard statuses, precedence and the semantics of the check.

All rows here are made up for the tests.
"""

from dataclasses import replace
from decimal import Decimal

import pytest

from driftcheck.operators.report import render_table_text
from driftcheck.plans.check import threshold_breaches
from driftcheck.plans.validate import validate_periods
from driftcheck.spec import CheckSpec

RULES = [
    ("sales", "shipments", "US", "Cost", 10),
    ("sales", "shipments", "US", "Unit", 5),
    ("sales", "shipments", "DE", "Cost", 5),
    ("sales", "shipments", "DE", "Cost", 20),
    ("sales", "shipments", "FR", "Cost", None),
    ("sales", "returns", "PL", "Cost", 99),
]
PREVIOUS = [
    ("US", "s1", "60.00"),
    ("US", "s1", "40.00"),
    ("PL", "s2", "200.00"),
    ("DE", "s3", "100.00"),
    ("FR", "s4", "100.00"),
    ("JP", "s5", "50.00"),
]
CURRENT_OK = [("US", "s1", "110.00"), ("PL", "s2", "180.00"), ("DE", "s3", "118.00"), ("FR", "s4", "115.00")]
CURRENT_BAD = [("US", "s1", "125.00"), ("PL", "s2", "150.00"), ("DE", "s3", "118.00"), ("FR", "s4", "100.00")]

BASE = CheckSpec(
    pipeline="sales",
    module="shipments",
    dimensions=("country", "site"),
    metrics={"amount": "Cost"},
    scope_column="country",
    default_threshold=15,
    current_label="2025-02-01",
    previous_label="2025-01-01",
)


@pytest.fixture(scope="module")
def frames(spark):
    def snap(rows):
        df = spark.createDataFrame(rows, "country string, site string, amount string")
        return df.selectExpr("country", "site", "CAST(amount AS DECIMAL(18,2)) AS amount")

    rules = spark.createDataFrame(
        [(p, m, c, t, None if v is None else Decimal(v)) for p, m, c, t, v in RULES],
        "pipeline string, module string, country_code string, metric_type string, threshold decimal(22,2)",
    )
    return {"rules": rules, "previous": snap(PREVIOUS), "ok": snap(CURRENT_OK), "bad": snap(CURRENT_BAD), "snap": snap}


@pytest.mark.parametrize(
    "current,changes,status,rows",
    [
        ("bad", {"pipeline": "unknown"}, "NO_MODULE_RULES", 0),
        ("bad", {"metrics": {"amount": "Weight"}}, "NO_METRIC_RULES", 0),
        ("bad", {"scope_column": "region"}, "SCOPE_NOT_A_DIMENSION", 0),
        ("bad", {"where": "1=2"}, "CURRENT_EMPTY", 0),
        ("ok", {}, "PASSED", 0),
        ("bad", {}, "BREACHED", 2),
        ("ok", {"where": "amount = 118"}, "PREVIOUS_EMPTY", 0),
        ("bad", {"pipeline": "unknown", "scope_column": "region", "where": "1=2"}, "NO_MODULE_RULES", 0),
        ("bad", {"scope_column": "Country"}, "SCOPE_NOT_A_DIMENSION", 0),
    ],
)
def test_guards_and_outcomes(spark, frames, current, changes, status, rows):
    spec = replace(BASE, **changes)
    run = validate_periods(frames[current], frames["previous"], frames["rules"], spec)
    try:
        assert run.status == status
        assert run.breaches.count() == rows
        summary = run.summary.first()
        assert summary["status"] == status and summary["breach_count"] == rows
        assert run.alert.first()["status"] == status
        assert run.breaches.columns == [
            "country", "site", "amount_pct_change", "cost_threshold", "unit_threshold", "hour_threshold"
        ] or status in ("NO_METRIC_RULES",)
    finally:
        run.unpersist()


def test_breached_rows_and_alert_text(spark, frames):
    run = validate_periods(frames["bad"], frames["previous"], frames["rules"], BASE)
    rows = [tuple(r) for r in run.breaches.collect()]
    assert rows == [
        ("PL", "s2", Decimal("-25.00"), Decimal("15.00"), Decimal("15.00"), Decimal("15.00")),
        ("US", "s1", Decimal("25.00"), Decimal("10.00"), Decimal("15.00"), Decimal("15.00")),
    ]
    alert = run.alert.first()
    assert alert["heading"] == "Threshold breached"
    assert alert["details"].split("\n") == [
        "country|site|amount_pct_change|cost_threshold|unit_threshold|hour_threshold",
        "PL|s2|-25.00|15.00|15.00|15.00",
        "US|s1|25.00|10.00|15.00|15.00",
    ]
    assert "pipeline=sales" in alert["parameters"].split("\n")
    passed = validate_periods(frames["ok"], frames["previous"], frames["rules"], BASE)
    assert passed.alert.first()["details"] == "No breaching groups were found"
    run.unpersist()
    passed.unpersist()


def test_vanished_groups_option(spark, frames):
    plain = threshold_breaches(frames["ok"], frames["previous"], frames["rules"], BASE).collect()
    assert plain == []
    spec = replace(BASE, include_vanished=True)
    rows = threshold_breaches(frames["ok"], frames["previous"], frames["rules"], spec).collect()
    assert [(r["country"], r["site"], r["amount_pct_change"]) for r in rows] == [("JP", "s5", Decimal("100.00"))]


def test_null_keys_never_match_unless_asked(spark, frames):
    snap = frames["snap"]
    both = snap([("US", None, "10.00")])
    default = threshold_breaches(both, both, frames["rules"], BASE).collect()
    assert [(r["country"], r["site"], r["amount_pct_change"]) for r in default] == [("US", None, Decimal("100.00"))]
    safe = threshold_breaches(both, both, frames["rules"], replace(BASE, null_safe_keys=True)).collect()
    assert safe == []


def test_half_percent_threshold_is_kept(spark, frames):
    rules = frames["rules"].sparkSession.createDataFrame(
        [("sales", "shipments", "US", "Cost", Decimal("12.5"))],
        "pipeline string, module string, country_code string, metric_type string, threshold decimal(22,2)",
    )
    snap = frames["snap"]
    rows = threshold_breaches(snap([("US", "s1", "112.75")]), snap([("US", "s1", "100.00")]), rules, BASE).collect()
    assert [r["amount_pct_change"] for r in rows] == [Decimal("12.75")]


def test_quote_in_name_and_blank_filter(spark, frames):
    snap = frames["snap"]
    rules = frames["rules"].sparkSession.createDataFrame(
        [("o'clock", "shipments", "US", "Cost", Decimal("1"))],
        "pipeline string, module string, country_code string, metric_type string, threshold decimal(22,2)",
    )
    spec = replace(BASE, pipeline="o'clock", where="   ")
    run = validate_periods(snap([("US", "s1", "120.00")]), snap([("US", "s1", "100.00")]), rules, spec)
    assert run.status == "BREACHED" and run.counts["current_rows"] == 1
    run.unpersist()


def test_several_metrics_keep_their_names_and_types(spark):
    cols = [f"m{i}" for i in range(6)]
    ddl = "country string, site string, " + ", ".join(f"{c} decimal(18,2)" for c in cols)
    cur = spark.createDataFrame([("US", "s1", *[Decimal(10 * (i + 1)) for i in range(6)])], ddl)
    prev = spark.createDataFrame([("US", "s1", *[Decimal(5 * (i + 1)) for i in range(6)])], ddl)
    rules = spark.createDataFrame(
        [("p", "m", "US", "Cost", Decimal("1"))],
        "pipeline string, module string, country_code string, metric_type string, threshold decimal(22,2)",
    )
    spec = CheckSpec(
        pipeline="p",
        module="m",
        dimensions=("country", "site"),
        metrics={**{c: "Cost" for c in cols[:5]}, cols[5]: "Weight"},
        scope_column="country",
    )
    row = threshold_breaches(cur, prev, rules, spec).first()
    assert [row[f"{c}_pct_change"] for c in cols] == [Decimal("100.00")] * 6
    assert row["cost_threshold"] == Decimal("1.00") and row["weight_threshold"] == Decimal("15.00")


def test_render_keeps_brackets_and_empty_cells(spark):
    df = spark.createDataFrame([("[x]", None, Decimal("1.50")), (None, "b", None)], "a string, b string, c decimal(22,2)")
    row = render_table_text(df, ["a", "b"]).first()
    assert row["text"].split("\n") == ["a|b|c", "|b|", "[x]||1.50"]
    assert row["lines"] == 2


def test_render_is_the_same_for_any_partitioning(spark):
    df = spark.range(200).selectExpr("CAST(id % 17 AS STRING) AS k", "CAST(id AS DECIMAL(22,2)) AS v")
    texts = {render_table_text(df.repartition(n), ["k", "v"]).first()["text"] for n in (1, 3, 11)}
    assert len(texts) == 1


def test_building_the_check_starts_no_job(spark, frames):
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup())
    threshold_breaches(frames["bad"], frames["previous"], frames["rules"], BASE)
    assert set(tracker.getJobIdsForGroup()) == before


def test_plan_has_no_python_udf(spark, frames):
    df = threshold_breaches(frames["bad"], frames["previous"], frames["rules"], BASE)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_positions_have_no_gaps_on_a_large_table(spark):
    from driftcheck.operators.breaches import rank_breaches

    keys = spark.range(300_000, numPartitions=16).selectExpr("format_string('%07d', (id * 7919) % 300000) AS k")
    wrong = rank_breaches(keys, ["k"]).where("position <> CAST(k AS INT) + 1").count()
    assert wrong == 0


def test_summary_leaves_out_counts_behind_a_failed_guard(spark, frames):
    run = validate_periods(frames["bad"], frames["previous"], frames["rules"], replace(BASE, where="1=2"))
    summary = run.summary.first()
    assert (summary["current_rows"], summary["previous_rows"]) == (0, None)
    run.unpersist()


def test_render_formats_other_numbers_with_two_places(spark):
    df = spark.createDataFrame([(Decimal("1.005"), 2.5, 7)], "a decimal(10,3), b double, c int")
    assert render_table_text(df, ["c"]).first()["text"].split("\n")[1] == "1.01|2.50|7"
