"""Streaming jobs converge to the batch answers and survive restarts without double counting."""

import os
import shutil
from pathlib import Path

import pytest

from driftcheck.operators.curation import add_versions, merge_restatements, read_latest
from driftcheck.plans import allocation_checks, audit_jobs, stream_jobs
from driftcheck.sources.schemas import ALLOCATION_FACTS
from driftcheck.sources.staging import state_dir
from driftcheck.sources.tables import read_table
from driftcheck.streaming import jobs
from helpers import assert_same_rows, duck_rows, reference_sql

NAMES = [
    "stream_period_totals",
    "stream_usage_totals",
    "stream_dedup_facts",
    "stream_snapshot_upsert",
    "stream_breach_watch",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    got = getattr(stream_jobs, f"{name}_job")(spark, tables).collect()
    want = duck_rows(tables, reference_sql(f"plans/{name}.sql"))
    assert_same_rows(got, want)


@pytest.fixture(scope="module")
def delivery_files(spark, odd, tmp_path_factory):
    """The odd fact table cut into eight delivery files, in shuffled order."""
    root = tmp_path_factory.mktemp("deliveries")
    facts = read_table(spark, odd, "allocation_facts")
    facts.repartition(8).write.parquet(str(root / "all"))
    files = sorted(f for f in os.listdir(root / "all") if f.endswith(".parquet"))
    return root, files


def _stage(root, files, names, target):
    os.makedirs(target, exist_ok=True)
    for name in names:
        src = root / "all" / name
        dst = os.path.join(target, name)
        if not os.path.exists(dst):
            os.link(src, dst)


def test_upsert_and_totals_resume_after_restart(spark, odd, delivery_files, tmp_path):
    root, files = delivery_files
    incoming = str(tmp_path / "incoming" / "allocation_facts.parquet")
    base = str(tmp_path / "incoming")
    out_upsert, cp_upsert = str(tmp_path / "curated"), str(tmp_path / "cp_upsert")
    out_totals, cp_totals = str(tmp_path / "totals"), str(tmp_path / "cp_totals")
    out_dedup, cp_dedup = str(tmp_path / "dedup"), str(tmp_path / "cp_dedup")
    # First run sees half of the deliveries, one file per micro-batch.
    _stage(root, files[::-1][:4], files[::-1][:4], incoming)
    for _ in range(2):
        stream = jobs.read_table_stream(spark, base, "allocation_facts", max_files_per_trigger=1)
        jobs.stream_snapshot_upsert(stream, out_upsert, cp_upsert)
        stream = jobs.read_table_stream(spark, base, "allocation_facts", max_files_per_trigger=1)
        jobs.stream_period_totals(stream, out_totals, cp_totals)
        stream = jobs.read_table_stream(spark, base, "allocation_facts", max_files_per_trigger=1)
        jobs.stream_dedup_facts(stream, out_dedup, cp_dedup)
        # The restart then finds the remaining deliveries.
        _stage(root, files, files, incoming)
    curated = read_latest(spark, out_upsert, ALLOCATION_FACTS).collect()
    assert_same_rows(curated, duck_rows(odd, reference_sql("plans/curate_allocation_snapshot.sql")))
    totals = spark.read.parquet(out_totals).collect()
    assert_same_rows(totals, duck_rows(odd, reference_sql("plans/stream_period_totals.sql")))
    dedup = spark.read.parquet(out_dedup).drop("batch", "month").collect()
    assert_same_rows(dedup, duck_rows(odd, reference_sql("plans/stream_dedup_facts.sql")))


def test_older_version_never_overwrites_newer(spark, tmp_path):
    # Made-up rows for the test: one row id delivered in two versions, the newer first.
    newer = [(1, 20, "alloc_final", "2025-12-01", "US", "s1", "cc", "pl", 5, 1, 1, "2026-01-10 00:00:00", "new")]
    older = [(1, 10, "alloc_final", "2025-12-01", "US", "s1", "cc", "pl", 4, 1, 1, "2026-01-05 00:00:00", "old")]
    ddl = (
        "row_id bigint, delivery_id bigint, dataset string, period string, country string, site string, "
        "cost_center string, product_line string, amount int, units int, hours int, loaded_at string, memo string"
    )

    def frame(rows):
        df = spark.createDataFrame(rows, ddl)
        return df.select(
            *[
                df[f.name].cast(f.dataType).alias(f.name)
                for f in ALLOCATION_FACTS.fields
            ]
        )

    table = str(tmp_path / "table")
    add_versions(frame(newer), table, 0)
    for part in range(1, 4):
        add_versions(frame(older), table, part)
    rows = read_latest(spark, table, ALLOCATION_FACTS).collect()
    assert [(r["row_id"], r["memo"]) for r in rows] == [(1, "new")]


def test_a_merge_that_stops_midway_loses_nothing(spark, odd, tmp_path):
    facts, manifest = read_table(spark, odd, "allocation_facts"), read_table(spark, odd, "snapshot_manifest")
    table, ledger = tmp_path / "table", tmp_path / "ledger"
    want = sorted(map(str, merge_restatements(facts, manifest, str(table), str(ledger)).collect()))
    # As if the run had stopped while it stored rows: a delivery is incomplete and none is in the ledger.
    folder = max(table.glob("delivery_id=*"), key=lambda path: sum(file.stat().st_size for file in path.iterdir()))
    shutil.copytree(max(table.glob("delivery_id=*")), folder, dirs_exist_ok=True)
    shutil.move(ledger, tmp_path / "lost")
    assert sorted(map(str, merge_restatements(facts, manifest, str(table), str(ledger)).collect())) == want
    assert sorted(spark.read.parquet(str(ledger)).collect()) == sorted(spark.read.parquet(str(tmp_path / "lost")).collect())


def test_a_second_run_of_each_job_redoes_nothing(spark, sf0001, tmp_path):
    def files(folder):
        return sorted(str(p) for p in folder.rglob("*.parquet"))

    for name in ("stream_usage_totals", "stream_dedup_facts", "stream_snapshot_upsert"):
        state = tmp_path / name
        job = getattr(stream_jobs, f"{name}_job")
        first = sorted(map(str, job(spark, sf0001, str(state)).collect()))
        stored = files(state)
        assert sorted(map(str, job(spark, sf0001, str(state)).collect())) == first
        assert files(state) == stored
    state = tmp_path / "merge"
    first = audit_jobs.merge_restatements_job(spark, sf0001, str(state)).count()
    stored = files(state)
    assert audit_jobs.merge_restatements_job(spark, sf0001, str(state)).count() == first
    assert files(state) == stored


def test_only_stored_rows_of_the_same_periods_are_read_again(spark, tmp_path):
    # Made-up usage rows; a NULL and a malformed period share one folder.
    def deliver(number, rows):
        rows = spark.createDataFrame(rows, "usage_id long, period string")
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(rows.schema).parquet(str(tmp_path / "in"))
        jobs.stream_once(stream, ["usage_id"], str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        return sorted(path.name for path in (tmp_path / "out" / f"batch={number}").glob("month=*"))

    assert deliver(0, [(1, "2025-01-01"), (1, "2025-01-01"), (2, "2025-02-01"), (3, None), (4, "2025/01/01")]) == [
        "month=2025-01-01",
        "month=2025-02-01",
        "month=other",
    ]
    # Deliberately broken for the test: reading this month again would fail.
    for file in (tmp_path / "out" / "batch=0" / "month=2025-01-01").glob("*.parquet"):
        file.rename(tmp_path / "kept")
        file.write_bytes(b"broken")
        broken = file
    assert deliver(1, [(2, "2025-02-01"), (3, None), (5, "2025-02-01")]) == ["month=2025-02-01"]
    broken.with_name(f".{broken.name}.crc").unlink(missing_ok=True)
    (tmp_path / "kept").replace(broken)
    rows = spark.read.schema("usage_id long, period string").parquet(str(tmp_path / "out")).select("usage_id", "period")
    assert sorted(map(str, map(tuple, rows.collect()))) == sorted(
        map(str, [(1, "2025-01-01"), (2, "2025-02-01"), (3, None), (4, "2025/01/01"), (5, "2025-02-01")])
    )


def test_a_folder_keeps_its_state_when_files_are_added(spark, delivery_files, tmp_path):
    root, files = delivery_files
    folder = str(tmp_path / "allocation_facts.parquet")
    _stage(root, files, files[:2], folder)
    before = state_dir(spark, "job", str(tmp_path), "allocation_facts")
    _stage(root, files, files, folder)
    assert state_dir(spark, "job", str(tmp_path), "allocation_facts") == before


def test_breach_watch_equals_batch_check(spark, sf0001):
    watched = stream_jobs.stream_breach_watch_job(spark, sf0001).collect()
    batch = allocation_checks.threshold_breaches_job(spark, sf0001).collect()
    assert sorted(map(tuple, watched)) == sorted(map(tuple, batch))
