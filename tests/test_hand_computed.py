"""Audits and history on a handful of made-up fact rows whose results are worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from driftcheck.operators.curation import latest_versions
from driftcheck.operators.root_cause import smallest_explaining_sets
from driftcheck.operators.sketches import sampled_totals
from driftcheck.sources.rule_files import parse_rule_lines, quarantine_rule_lines
from driftcheck.sources.schemas import ALLOCATION_FACTS


def fact(row_id, delivery, period, country, amount, loaded, site="s1"):
    loaded_at = dt.datetime.fromisoformat(loaded).replace(tzinfo=dt.timezone.utc)
    money = None if amount is None else Decimal(amount)
    return (row_id, delivery, "alloc_final", period, country, site, "cc", "pl", money, money, None, loaded_at, "memo")


@pytest.fixture(scope="module")
def facts(spark):
    rows = [
        fact(1, 10, "2025-01-01", "US", "5.00", "2025-02-03T00:00:00"),
        fact(1, 10, "2025-01-01", "US", "5.00", "2025-02-03T00:00:00"),
        fact(1, 11, "2025-01-01", "US", "8.00", "2025-03-01T00:00:00"),
        fact(2, 10, "2025-01-01", None, "-1.00", "2025-02-03T00:00:00"),
        fact(3, 10, "2025-02-01\n", "US", None, "2025-02-03T00:00:00"),
        fact(4, 12, "2025/02/01", "US", "0.00", "2025-02-03T00:00:00"),
    ]
    return spark.createDataFrame(rows, ALLOCATION_FACTS)


def test_latest_versions(facts):
    rows = {(r["row_id"], r["delivery_id"], r["amount"]) for r in latest_versions(facts).collect()}
    assert rows == {(1, 11, Decimal("8.00")), (2, 10, Decimal("-1.00")), (3, 10, None), (4, 12, Decimal("0.00"))}


def test_only_one_carriage_return_is_dropped(spark):
    lines = spark.createDataFrame(
        [("f", 1, "p\tm\tUS\tCost\t12\r"), ("f", 2, "p\tm\tUS\tCost\t12\r\r"), ("f", 3, "p\tm\tUS\tCost\t12\n")],
        "file_name string, line_no int, line string",
    )
    assert [(r["line_no"], r["threshold"]) for r in parse_rule_lines(lines).collect()] == [(1, Decimal("12.00"))]
    bad = {(r["line_no"], r["reason"]) for r in quarantine_rule_lines(lines).collect()}
    assert bad == {(2, "bad_threshold"), (3, "bad_threshold")}


def test_sample_does_not_depend_on_file_splits(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(200_000).selectExpr("id % 3 AS k", "CAST(id AS DECIMAL(18,2)) AS amount").coalesce(1).write.option(
        "parquet.block.size", 65536
    ).parquet(path)
    before, results = spark.conf.get("spark.sql.files.maxPartitionBytes"), []
    try:
        for size in ("128m", "64k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            results.append(sorted(map(tuple, sampled_totals(spark.read.parquet(path), ["k"], "amount", 0.1, 7).collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert results[0] == results[1]
    assert sum(r[1] for r in results[0]) == pytest.approx(20_000, rel=0.05)


def test_fewest_members_that_explain_a_change(spark):
    changes = spark.createDataFrame(
        [("US", "site", m, Decimal(v)) for m, v in (("a", 50), ("b", 31), ("c", 30), ("d", -11))]
        + [("US", "product_line", m, Decimal(v)) for m, v in (("x", 85), ("y", 15))],
        "country string, dimension string, member string, member_delta decimal(28,2)",
    )
    totals = spark.createDataFrame([("US", Decimal(100))], "country string, delta decimal(28,2)")
    (row,) = smallest_explaining_sets(changes, totals, "country", 0.8).collect()
    assert (row["dimension"], row["members"], row["member_count"]) == ("product_line", ["x"], 1)
    (row,) = smallest_explaining_sets(changes.where("dimension = 'site'"), totals, "country", 0.8).collect()
    assert (row["members"], row["member_count"], row["explained_share"]) == (["a", "b"], 2, pytest.approx(0.81))
