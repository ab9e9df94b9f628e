"""Readers apply declared schemas and reject malformed input instead of reading NULLs."""

import pytest

from driftcheck.sources.rule_files import MalformedRuleLine, read_threshold_rules_tsv, read_rule_files, parse_rule_lines
from driftcheck.sources.schemas import ALLOCATION_FACTS
from driftcheck.sources.snapshot_text import read_snapshot_text, write_snapshot_text

# Made-up snapshot lines for the test, with spaces, a NULL metric and non-Latin text.
GOOD = (
    "1\t10\talloc_final\t2025-12-01\t US\ts1\tCC-1\tads\t12.50\t\t-3.00\t2026-01-05T10:00:00.123456Z\tnote [x] ünï 文字\n"
    "1\t10\talloc_final\t2025-12-01\t US\ts1\tCC-1\tads\t12.50\t\t-3.00\t2026-01-05T10:00:00.123456Z\tnote [x] ünï 文字\n"
    "2\t10\talloc_final\t2025-12-01\t\t\tCC-2\tads\t0.00\t1.00\t\t2026-01-05T10:00:00.000000Z\t\n"
)


def test_snapshot_text_reads_values_exactly(spark, tmp_path):
    folder = tmp_path / "deliveries" / "alloc_final"
    folder.mkdir(parents=True)
    (folder / "part-0.tsv").write_text(GOOD, encoding="utf-8")
    rows = read_snapshot_text(spark, str(tmp_path / "deliveries"), ALLOCATION_FACTS).orderBy("row_id").collect()
    assert len(rows) == 3
    assert rows[0]["country"] == " US"
    assert rows[0]["units"] is None
    assert str(rows[0]["amount"]) == "12.50"
    assert rows[0]["memo"] == "note [x] ünï 文字"
    assert rows[0]["loaded_at"].microsecond == 123456
    assert rows[2]["country"] is None and rows[2]["site"] is None and rows[2]["memo"] is None


def test_snapshot_text_rejects_malformed_values(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    # Made-up malformed line: a word where a decimal amount belongs.
    (folder / "part-0.tsv").write_text(GOOD.replace("12.50", "twelve", 1), encoding="utf-8")
    with pytest.raises(Exception):
        read_snapshot_text(spark, str(folder), ALLOCATION_FACTS).collect()


def test_snapshot_text_round_trip(spark, odd, tmp_path):
    from driftcheck.sources.tables import read_table

    facts = read_table(spark, odd, "allocation_facts")
    write_snapshot_text(facts, str(tmp_path / "out"), ["dataset", "period"])
    back = read_snapshot_text(spark, str(tmp_path / "out"), ALLOCATION_FACTS)
    assert back.count() == facts.count()
    assert back.exceptAll(facts).count() == 0 and facts.exceptAll(back).count() == 0


RULE_FILE = (
    "allocation\tfinal_transform\tUS\tCost\t10\n"
    "# a comment line\n"
    "\n"
    "allocation\tfinal_transform\tDE\tCost\t12.5\r\n"
    " allocation\tfinal_transform\tFR\tcost\t\n"
    "allocation\tfinal_transform\tPL\tCost\tNULL\n"
    "allocation\tfinal_transform\tPL\tCost\n"
)


def test_rule_files_parse_and_quarantine(spark, tmp_path):
    (tmp_path / "rules").mkdir()
    (tmp_path / "rules" / "thresholds_2025-01-01.tsv").write_text(RULE_FILE)
    lines = read_rule_files(spark, str(tmp_path / "rules"))
    assert lines.count() == 7
    rules = parse_rule_lines(lines).orderBy("line_no").collect()
    assert [(r["line_no"], r["pipeline"], r["country_code"], r["metric_type"], r["threshold"]) for r in rules] == [
        (1, "allocation", "US", "Cost", 10),
        (4, "allocation", "DE", "Cost", pytest.approx(12.5)),
        (5, " allocation", "FR", "cost", None),
    ]
    with pytest.raises(MalformedRuleLine):
        read_threshold_rules_tsv(spark, str(tmp_path / "rules"), strict=True)
    relaxed = read_threshold_rules_tsv(spark, str(tmp_path / "rules"), strict=False)
    assert relaxed.columns == ["pipeline", "module", "country_code", "metric_type", "threshold"]


def test_guarded_run_from_delivered_files(spark, tmp_path):
    from pyspark.sql.types import DecimalType, StringType, StructField, StructType

    from driftcheck.plans.validate import validate_period_files
    from driftcheck.spec import CheckSpec

    # Made-up delivered files: two snapshots and one rule file.
    for name, lines in {
        "current": "US\ts1\t125.00\nPL\ts2\t150.00\n",
        "previous": "US\ts1\t60.00\nUS\ts1\t40.00\nPL\ts2\t200.00\n",
    }.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part-0.tsv").write_text(lines)
    (tmp_path / "rules").mkdir()
    (tmp_path / "rules" / "thresholds_2025-01-01.tsv").write_text("sales\tshipments\tUS\tCost\t10\n")
    schema = StructType(
        [StructField("country", StringType()), StructField("site", StringType()), StructField("amount", DecimalType(18, 2))]
    )
    spec = CheckSpec(
        pipeline="sales", module="shipments", dimensions=("country", "site"), metrics={"amount": "Cost"},
        scope_column="country",
    )
    run = validate_period_files(
        spark, str(tmp_path / "current"), str(tmp_path / "previous"), str(tmp_path / "rules"), schema, spec,
        output_dir=str(tmp_path / "out"),
    )
    assert run.status == "BREACHED"
    assert sorted((r["country"], str(r["amount_pct_change"])) for r in run.breaches.collect()) == [
        ("PL", "-25.00"), ("US", "25.00")
    ]
    (tmp_path / "rules" / "thresholds_2025-02-01.tsv").write_text("sales\tshipments\tDE\tCost\tten\n")
    with pytest.raises(MalformedRuleLine):
        validate_period_files(
            spark, str(tmp_path / "current"), str(tmp_path / "previous"), str(tmp_path / "rules"), schema, spec
        )
