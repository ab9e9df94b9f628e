"""Checks on the threshold-rule table itself, for the people who own the rules."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftcheck.functions.change import THRESHOLD_TYPE
from driftcheck.spec import STANDARD_TYPES, threshold_column

RULE_KEY = ["pipeline", "module", "country_code", "metric_type"]
RULE_COLUMNS = RULE_KEY + ["threshold"]

# Which pipeline and module own the thresholds of each dataset.
DATASET_OWNERS = [
    ("alloc_final", "allocation", "final_transform"),
    ("alloc_extract", "allocation", "extract"),
    ("fleet_actuals", "fleet", "actuals"),
    ("plan_forecast", "planning", "forecast"),
]


def _untrimmed(column: str):
    return F.col(column).rlike(r"^\s|\s$")


def rule_hygiene(rules: DataFrame) -> DataFrame:
    """One row per distinct rule row and problem: incomplete, untidy, unknown type or repeated."""
    counted = rules.groupBy(*RULE_COLUMNS).agg(F.count(F.lit(1)).alias("occurrences"))
    checks = [
        ("null_key", reduce(or_, [F.col(c).isNull() for c in RULE_KEY])),
        ("null_threshold", F.col("threshold").isNull()),
        ("untrimmed", F.coalesce(reduce(or_, [_untrimmed(c) for c in RULE_KEY]), F.lit(False))),
        (
            "unknown_type",
            F.col("metric_type").isNotNull() & ~F.col("metric_type").isin(*STANDARD_TYPES),
        ),
        ("repeated", F.col("occurrences") > 1),
    ]
    problems = F.filter(
        F.array(*[F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in checks]),
        lambda p: p.isNotNull(),
    )
    return counted.select(*RULE_COLUMNS, F.explode(problems).alias("problem"), "occurrences")


def duplicate_rule_conflicts(rules: DataFrame) -> DataFrame:
    """Rule keys carrying several different thresholds, and the value in force (the largest)."""
    grouped = rules.groupBy(*RULE_KEY).agg(
        F.count(F.lit(1)).alias("rule_rows"),
        F.count_distinct("threshold").alias("distinct_thresholds"),
        F.min("threshold").alias("min_threshold"),
        F.max("threshold").alias("max_threshold"),
    )
    return grouped.where(F.col("distinct_thresholds") >= 2)


def effective_rules_wide(rules: DataFrame) -> DataFrame:
    """Effective threshold per pipeline, module and country for each standard type."""
    named = rules.where(F.col("pipeline").isNotNull() & F.col("module").isNotNull())
    mtype = F.col("metric_type")
    return named.groupBy("pipeline", "module", "country_code").agg(
        *[
            F.max(F.when(mtype == F.lit(t), F.col("threshold"))).cast(THRESHOLD_TYPE).alias(threshold_column(t))
            for t in STANDARD_TYPES
        ],
        F.count_if(mtype.isNull() | ~mtype.isin(*STANDARD_TYPES)).alias("other_types"),
    )


def owners_frame(spark) -> DataFrame:
    """The dataset-to-owner table as a DataFrame (four configuration rows)."""
    return spark.createDataFrame(DATASET_OWNERS, "dataset string, pipeline string, module string")


def rule_coverage_gaps(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Countries with data in a dataset but no usable rule of its owner, per metric type."""
    owners = F.broadcast(owners_frame(facts.sparkSession))
    present = (
        facts.where(F.col("country").isNotNull())
        .groupBy("dataset", "country")
        .agg(F.count(F.lit(1)).alias("fact_rows"))
    )
    wanted = present.join(owners, "dataset").select(
        "dataset",
        "pipeline",
        "module",
        "country",
        F.explode(F.array(*[F.lit(t) for t in STANDARD_TYPES])).alias("metric_type"),
        "fact_rows",
    )
    usable = (
        rules.where(F.col("threshold").isNotNull())
        .select(
            "pipeline",
            "module",
            F.col("country_code").alias("country"),
            "metric_type",
        )
        .distinct()
    )
    missing = wanted.join(usable, ["pipeline", "module", "country", "metric_type"], "left_anti")
    return missing.select("dataset", "country", "metric_type", "fact_rows")
