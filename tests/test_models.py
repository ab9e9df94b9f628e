"""Learned jobs meet their quality bars on held-out data."""

import numpy as np
import pytest

from driftcheck.plans import model_jobs
from helpers import duck_rows


def _auc(labels, scores):
    labels = np.asarray(labels, dtype=bool)
    scores = np.asarray(scores, dtype=float)
    pos, neg = scores[labels], scores[~labels]
    greater = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return greater / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def sf01(sf001):
    from pathlib import Path

    return str(Path(sf001).parent / "sf0.1")


@pytest.mark.parametrize("which", ["sf001", "sf01"])
def test_triage_scores_the_right_rows_and_ranks_issues(spark, request, which):
    tables = request.getfixturevalue(which)
    scored = {r[0]: r[1] for r in model_jobs.breach_triage_model_job(spark, tables).collect()}
    reviews = duck_rows(tables, "SELECT review_id, is_issue FROM alert_reviews")
    expected = {rid for rid, issue in reviews if rid % 5 == 0 or issue is None}
    assert set(scored) == expected
    assert all(0.0 <= p <= 1.0 for p in scored.values())
    held = [(issue, scored[rid]) for rid, issue in reviews if rid % 5 == 0 and issue is not None]
    if len(held) >= 200:
        assert _auc([h[0] for h in held], [h[1] for h in held]) >= 0.70


def test_forecast_matches_least_squares(spark, sf001):
    rows = model_jobs.next_period_forecast_job(spark, sf001).collect()
    series = {}
    for r in rows:
        series.setdefault((r["dataset"], r["country"]), []).append(r)
    keys = sorted(series, key=lambda k: (k[0], k[1] or ""))[:6]
    for key in keys:
        ordered = sorted(series[key], key=lambda r: r["period"])
        assert ordered[-1]["actual"] is None and ordered[-1]["forecast"] is not None
        idx = np.arange(len(ordered), dtype=float)
        for i in range(3, len(ordered)):
            lo = max(0, i - 6)
            ys = np.array([ordered[j]["actual"] for j in range(lo, i)], dtype=float)
            ts = idx[lo:i]
            slope, intercept = np.polyfit(ts, ys, 1)
            assert ordered[i]["forecast"] == pytest.approx(intercept + slope * idx[i], rel=1e-6, abs=1e-4)


def test_root_cause_sets_reach_the_share_and_are_minimal(spark, sf001):
    got = model_jobs.breach_root_cause_job(spark, sf001).collect()
    assert got
    deltas = {}
    for dim in ("site", "cost_center", "product_line"):
        for country, member, delta in duck_rows(
            sf001,
            f"SELECT country, {dim}, coalesce(sum(amount) FILTER (WHERE period = '2025-12-01'), 0) "
            f"- coalesce(sum(amount) FILTER (WHERE period = '2025-11-01'), 0) FROM allocation_facts "
            f"WHERE dataset = 'alloc_final' AND period IN ('2025-12-01', '2025-11-01') AND country IS NOT NULL GROUP BY ALL",
        ):
            deltas.setdefault((country, dim), []).append(float(delta))
    for r in got:
        total = float(r["country_delta"])
        sign = 1 if total > 0 else -1

        def needed(dim):
            pushes = sorted((d * sign for d in deltas[(r["country"], dim)] if d * sign > 0), reverse=True)
            acc = 0.0
            for n, p in enumerate(pushes, 1):
                acc += p
                if acc >= 0.8 * abs(total) - 1e-9:
                    return n
            return None

        chosen = needed(r["dimension"])
        if chosen is not None:
            assert r["member_count"] == chosen and r["explained_share"] >= 0.8 - 1e-9
            others = [needed(d) for d in ("site", "cost_center", "product_line")]
            assert chosen == min(n for n in others if n is not None)


def test_site_clusters_cover_every_active_site_once(spark, sf001):
    first = model_jobs.site_profile_clusters_job(spark, sf001).collect()
    second = model_jobs.site_profile_clusters_job(spark, sf001).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    sites = [r["site"] for r in first]
    assert len(sites) == len(set(sites))
    active = {
        s
        for (s,) in duck_rows(
            sf001,
            "SELECT site FROM allocation_facts WHERE dataset = 'alloc_final' AND site IS NOT NULL "
            "AND regexp_matches(period, '^[0-9]{4}-(0[1-9]|1[0-2])-01$') GROUP BY site HAVING sum(abs(amount)) > 0",
        )
    }
    assert set(sites) == active
    per_cluster = {}
    for r in first:
        assert 0 <= r["cluster"] < 4
        per_cluster.setdefault(r["cluster"], set()).add((r["cluster_threshold"], r["cluster_sites"]))
    for cluster, values in per_cluster.items():
        assert len(values) == 1
        assert next(iter(values))[1] == sum(1 for r in first if r["cluster"] == cluster)
