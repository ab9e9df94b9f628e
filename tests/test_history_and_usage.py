"""History, usage and review jobs agree with reference SQL run in DuckDB."""

import pytest

from driftcheck.plans import history_jobs, usage_jobs
from helpers import duck_rows

CASES = [
    (history_jobs, "month_over_month_series"),
    (history_jobs, "year_over_year_change"),
    (history_jobs, "rolling_baseline_change"),
    (history_jobs, "new_and_vanished_groups"),
    (history_jobs, "breach_history"),
    (history_jobs, "breach_streaks"),
    (history_jobs, "threshold_calibration"),
    (history_jobs, "country_breach_rollup"),
    (history_jobs, "top_movers"),
    (history_jobs, "contribution_to_change"),
    (history_jobs, "dimension_rollup_change"),
    (history_jobs, "period_change_full"),
    (history_jobs, "breach_threshold_grid"),
    (usage_jobs, "compute_usage_breaches"),
    (usage_jobs, "tag_cost_rollup"),
    (usage_jobs, "team_env_rollup"),
    (usage_jobs, "review_backlog"),
]


def _brute_trim(values, width=2.5):
    kept = list(values)
    rounds = 0
    while True:
        mean = sum(kept) / len(kept)
        spread = (sum((x - mean) ** 2 for x in kept) / len(kept)) ** 0.5
        far = [x for x in kept if abs(x - mean) > width * spread]
        if not far:
            return len(kept), mean, spread, rounds
        kept = [x for x in kept if abs(x - mean) <= width * spread]
        rounds += 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trimmed_baseline_matches_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {(r[0], r[1]): tuple(r[2:]) for r in history_jobs.trimmed_baseline_job(spark, tables).collect()}
    sums = duck_rows(
        tables,
        "SELECT dataset, country, CAST(substr(period, 1, 4) AS INT) * 12 + CAST(substr(period, 6, 2) AS INT) - 1, "
        "coalesce(sum(amount), 0) FROM allocation_facts "
        "WHERE regexp_matches(period, '^[0-9]{4}-(0[1-9]|1[0-2])-01$') GROUP BY ALL",
    )
    series = {}
    for d, c, idx, amount in sums:
        series.setdefault((d, c), {})[idx] = float(amount)
    assert set(got) == set(series)
    for key, months in series.items():
        values = [months.get(i, 0.0) for i in range(2024 * 12, 2025 * 12 + 12)]
        kept, mean, spread, rounds = _brute_trim(values)
        g = got[key]
        assert g[0] == kept and g[3] == rounds, key
        assert g[1] == pytest.approx(mean, rel=1e-9, abs=1e-6)
        assert g[2] == pytest.approx(spread, rel=1e-9, abs=1e-6)


def test_trimming_removes_an_obvious_outlier():
    from driftcheck.operators.baselines import trim_outliers

    kept, mean, spread, rounds = trim_outliers([10.0, 12.0] * 10 + [1000.0], 2.5)
    assert (kept, mean, spread, rounds) == (20, 11.0, 1.0, 1)


def test_check_calendar_agrees_with_single_guarded_runs(spark, sf0001):
    from dataclasses import replace

    from driftcheck.operators.rule_audits import DATASET_OWNERS
    from driftcheck.operators.snapshot import select_snapshot
    from driftcheck.plans.allocation_checks import ALLOCATION_CHECK
    from driftcheck.plans.validate import validate_periods
    from driftcheck.sources.tables import read_table

    calendar = {(r["dataset"], r["period"]): r for r in history_jobs.monthly_check_calendar_job(spark, sf0001).collect()}
    assert len(calendar) == 4 * 23
    facts = read_table(spark, sf0001, "allocation_facts")
    rules = read_table(spark, sf0001, "threshold_rules")
    for dataset, pipeline, module in DATASET_OWNERS:
        for current, previous in (("2025-12-01", "2025-11-01"), ("2024-07-01", "2024-06-01")):
            spec = replace(
                ALLOCATION_CHECK, pipeline=pipeline, module=module, dataset=dataset,
                current_label=current, previous_label=previous,
            )
            run = validate_periods(
                select_snapshot(facts, dataset, current), select_snapshot(facts, dataset, previous), rules, spec
            )
            row = calendar[(dataset, current)]
            assert row["status"] == run.status, (dataset, current)
            assert row["current_rows"] == run.counts["current_rows"]
            assert row["previous_rows"] == run.counts["previous_rows"]
            assert row["breaching_groups"] == run.counts["breach_count"]
            run.unpersist()
