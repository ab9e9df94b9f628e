"""Approximate profiles stay within their stated error of the exact answers."""

import math

import pytest

from driftcheck.plans import sketch_jobs
from helpers import duck_rows


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_sites_within_bound(spark, tables):
    got = {(r[0], r[1]): r[2] for r in sketch_jobs.approx_distinct_sites_job(spark, tables).collect()}
    exact = {
        (r[0], r[1]): r[2]
        for r in duck_rows(
            tables, "SELECT dataset, period, count(DISTINCT site) FROM allocation_facts GROUP BY ALL"
        )
    }
    assert got.keys() == exact.keys()
    for key, value in exact.items():
        assert abs(got[key] - value) <= max(0.05 * value, 2), key


def test_quantiles_have_ranks_within_bound(spark, tables):
    got = sketch_jobs.approx_amount_quantiles_job(spark, tables).collect()
    values = {}
    for d, c, a in duck_rows(
        tables, "SELECT dataset, country, amount FROM allocation_facts WHERE amount IS NOT NULL"
    ):
        values.setdefault((d, c), []).append(a)
    assert {(r["dataset"], r["country"]) for r in got} == set(values)
    for r in got:
        vals = sorted(values[(r["dataset"], r["country"])])
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (r, q)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_complete_and_clean(spark, tables):
    got = {(r[0], r[1]): r[2] for r in sketch_jobs.heavy_hitter_sites_job(spark, tables).collect()}
    counts = duck_rows(
        tables,
        "WITH c AS (SELECT dataset, site, count(*) AS c FROM allocation_facts GROUP BY dataset, site) "
        "SELECT dataset, site, c, sum(c) OVER (PARTITION BY dataset) FROM c",
    )
    for dataset, site, c, n in counts:
        if site is None:
            continue
        if c > 0.02 * n:
            assert (dataset, site) in got
        if c < 0.015 * n:
            assert (dataset, site) not in got
        if (dataset, site) in got:
            assert abs(got[(dataset, site)] - c) <= 0.005 * n


def test_sampled_totals_are_repeatable_and_unbiased(spark, tables):
    first = sorted(map(tuple, sketch_jobs.sampled_period_totals_job(spark, tables).collect()))
    second = sorted(map(tuple, sketch_jobs.sampled_period_totals_job(spark, tables).collect()))
    assert first == second
    exact = dict(
        ((d, p), float(s or 0))
        for d, p, s in duck_rows(tables, "SELECT dataset, period, sum(amount) FROM allocation_facts GROUP BY ALL")
    )
    total_rows = duck_rows(tables, "SELECT count(*) FROM allocation_facts")[0][0]
    sampled = sum(r[2] for r in first)
    # The kept fraction is close to 5% (a binomial count within five standard deviations).
    assert abs(sampled - 0.05 * total_rows) <= 5 * math.sqrt(total_rows * 0.05 * 0.95)
    estimate = sum(r[3] for r in first)
    assert abs(estimate - sum(exact.values())) <= 0.15 * abs(sum(exact.values()))
