"""The request queue runs as one plan and agrees with reference SQL in DuckDB."""

import pytest

from driftcheck.plans import request_jobs


def test_interrupted_batch_resumes_without_redoing_or_duplicating(spark, sf001, tmp_path, monkeypatch):
    from driftcheck.operators import batch
    from driftcheck.sources.tables import read_table

    facts = read_table(spark, sf001, "allocation_facts")
    rules = read_table(spark, sf001, "threshold_rules")
    requests = read_table(spark, sf001, "validation_requests")
    state = str(tmp_path / "state")
    finish, calls = batch.finish_requests, []

    def stops_at_second_chunk(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("the run is interrupted")
        return finish(*args)

    monkeypatch.setattr(batch, "finish_requests", stops_at_second_chunk)
    with pytest.raises(OSError):
        request_jobs.resume_request_batch(facts, rules, requests, state, chunk_size=20)
    before = {tuple(r) for r in request_jobs.read_summary(spark, state).collect()}
    assert len(before) == 20
    rows = [tuple(r) for r in request_jobs.resume_request_batch(facts, rules, requests, state, chunk_size=40).collect()]
    assert len(rows) == requests.count() == len({r[0] for r in rows})
    assert before < set(rows)
    summary, breach_rows = batch.run_request_batch(facts, rules, requests)
    assert sorted(rows) == sorted(map(tuple, summary.collect()))
    stored = request_jobs.read_breach_rows(spark, state).collect()
    assert sorted(map(str, stored)) == sorted(map(str, breach_rows.collect()))


@pytest.mark.parametrize(
    "change",
    [
        {"filter_condition": "1 / (amount - amount) > 0"},
        {"filter_condition": "CAST(memo AS INT) > 0"},
        {"filter_condition": "sum(amount) > 0"},
        {"metric_types": []},
        {"metrics": ["memo"]},
    ],
)
def test_bad_requests_fail_alone(spark, sf0001, change):
    from driftcheck.operators.batch import run_request_batch
    from driftcheck.sources.tables import read_table

    facts = read_table(spark, sf0001, "allocation_facts")
    rules = read_table(spark, sf0001, "threshold_rules")
    queue = read_table(spark, sf0001, "validation_requests")
    good = next(r.asDict() for r in run_candidates(queue) if r["dataset"] == "alloc_final")
    # Made-up requests: a sound one and a copy that cannot be evaluated.
    good |= {"request_id": 1, "filter_condition": None, "metrics": ["amount"], "metric_types": ["Cost"]}
    bad = good | {"request_id": 2} | change
    requests = spark.createDataFrame([tuple(x[c] for c in queue.columns) for x in (good, bad)], queue.schema)
    status = {r["request_id"]: r["status"] for r in run_request_batch(facts, rules, requests)[0].collect()}
    assert status[1] in ("BREACHED", "PASSED")
    assert status[2] in ("FAILED", "NO_METRIC_RULES" if change == {"metric_types": []} else "FAILED")


def run_candidates(queue):
    """Queued requests of the owner whose rules cover the facts."""
    return queue.where("pipeline = 'allocation' AND module = 'final_transform' AND scope_column = 'country'").where(
        "array_contains(dimensions, 'country')"
    ).orderBy("request_id").collect()


def test_a_failing_request_does_not_stop_the_others(spark, sf0001):
    import datetime as dt

    from driftcheck.operators.batch import run_request_batch
    from driftcheck.sources.schemas import VALIDATION_REQUESTS
    from driftcheck.sources.tables import read_table

    facts = read_table(spark, sf0001, "allocation_facts")
    rules = read_table(spark, sf0001, "threshold_rules")
    at = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
    base = ("allocation", "final_transform", "alloc_final", ["country", "site"], ["amount"], ["Cost"], "country")
    # Made-up requests: a good one, one with a broken filter, one naming a column that does not exist.
    requests = spark.createDataFrame(
        [
            (1, *base, None, 15, "2025-12-01", "2025-11-01", at),
            (2, *base, "no_such_column > 1", 15, "2025-12-01", "2025-11-01", at),
            (3, "allocation", "final_transform", "alloc_final", ["country", "region"], ["amount"], ["Cost"], "country",
             "amount >", 15, "2025-12-01", "2025-11-01", at),
            (4, "allocation", "final_transform", "alloc_final", ["country", "bogus"], ["amount"], ["Cost"], "country",
             None, 15, "2025-12-01", "2025-11-01", at),
        ],
        VALIDATION_REQUESTS,
    )
    summary, breach_rows = run_request_batch(facts, rules, requests)
    status = {r["request_id"]: r["status"] for r in summary.collect()}
    assert status[1] in ("BREACHED", "PASSED")
    assert status[2] == "FAILED" and status[3] == "FAILED" and status[4] == "FAILED"
    assert {r["request_id"] for r in breach_rows.collect()} <= {1}
