"""Properties of the check on generated snapshots (made-up rows) and checks of its physical plan."""

from dataclasses import replace
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from driftcheck.plans.allocation_checks import threshold_breaches_job
from driftcheck.plans.check import threshold_breaches
from driftcheck.spec import CheckSpec

SPEC = CheckSpec(
    pipeline="p",
    module="m",
    dimensions=("country", "site"),
    metrics={"amount": "Cost", "units": "Unit"},
    scope_column="country",
    default_threshold=15,
)
RULES_DDL = "pipeline string, module string, country_code string, metric_type string, threshold decimal(22,2)"
SNAP_DDL = "country string, site string, amount decimal(18,2), units decimal(18,2)"

keys = st.tuples(st.sampled_from(["US", "DE", None]), st.sampled_from(["a", "b", "c", None]))
money = st.one_of(st.none(), st.integers(-5000, 5000).map(lambda c: Decimal(c) / 100))
rows = st.lists(st.tuples(keys, money, money), max_size=25)


def _snap(spark, data):
    return spark.createDataFrame([(k[0], k[1], a, u) for k, a, u in data], SNAP_DDL)


def _rules(spark, cost, unit):
    return spark.createDataFrame(
        [("p", "m", "US", "Cost", Decimal(cost)), ("p", "m", "DE", "Unit", Decimal(unit))], RULES_DDL
    )


def _keys(df):
    return {(r["country"], r["site"]) for r in df.collect()}


@settings(max_examples=12, deadline=None)
@given(rows, rows, st.integers(0, 80), st.integers(0, 80), st.integers(0, 80))
def test_raising_thresholds_never_adds_a_breach(spark, current, previous, cost, unit, extra):
    cur, prev = _snap(spark, current), _snap(spark, previous)
    low = _keys(threshold_breaches(cur, prev, _rules(spark, cost, unit), SPEC))
    high_spec = replace(SPEC, default_threshold=15 + extra)
    high = _keys(threshold_breaches(cur, prev, _rules(spark, cost + extra, unit + extra), high_spec))
    assert high <= low


@settings(max_examples=10, deadline=None)
@given(rows, st.integers(0, 50))
def test_identical_snapshots_with_keys_pass(spark, data, threshold):
    data = [(k, a, u) for k, a, u in data if k[0] is not None and k[1] is not None]
    snap = _snap(spark, data)
    spec = replace(SPEC, default_threshold=threshold)
    assert _keys(threshold_breaches(snap, snap, _rules(spark, threshold, threshold), spec)) == set()


@settings(max_examples=8, deadline=None)
@given(rows, rows, st.integers(1, 7))
def test_partitioning_does_not_change_the_result(spark, current, previous, parts):
    cur, prev = _snap(spark, current), _snap(spark, previous)
    rules = _rules(spark, 10, 10)
    once = [tuple(r) for r in threshold_breaches(cur, prev, rules, SPEC).collect()]
    spread = [
        tuple(r)
        for r in threshold_breaches(cur.repartition(parts), prev.repartition(parts + 1), rules, SPEC).collect()
    ]
    assert once == spread


def test_flagship_plan_prunes_and_pushes_filters(spark, sf001):
    plan = threshold_breaches_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(dataset,alloc_final)" in plan
    assert "2025-12-01" in plan and "2025-11-01" in plan
    assert plan.count("FileScan parquet [dataset") == 1
    assert "memo" not in plan and "loaded_at" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
