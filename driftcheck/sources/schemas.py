"""Declared schemas of the tables the library reads.

Inputs are always read under these schemas, never inferred, so a file
whose values do not fit fails loudly instead of turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
THRESHOLD = DecimalType(22, 2)

THRESHOLD_RULES = StructType(
    [
        StructField("pipeline", StringType()),
        StructField("module", StringType()),
        StructField("country_code", StringType()),
        StructField("metric_type", StringType()),
        StructField("threshold", THRESHOLD),
    ]
)

RULE_FILE_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

ALLOCATION_FACTS = StructType(
    [
        StructField("row_id", LongType()),
        StructField("delivery_id", LongType()),
        StructField("dataset", StringType()),
        StructField("period", StringType()),
        StructField("country", StringType()),
        StructField("site", StringType()),
        StructField("cost_center", StringType()),
        StructField("product_line", StringType()),
        StructField("amount", MONEY),
        StructField("units", MONEY),
        StructField("hours", MONEY),
        StructField("loaded_at", TimestampType()),
        StructField("memo", StringType()),
    ]
)

VALIDATION_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("pipeline", StringType()),
        StructField("module", StringType()),
        StructField("dataset", StringType()),
        StructField("dimensions", ArrayType(StringType())),
        StructField("metrics", ArrayType(StringType())),
        StructField("metric_types", ArrayType(StringType())),
        StructField("scope_column", StringType()),
        StructField("filter_condition", StringType()),
        StructField("default_threshold", IntegerType()),
        StructField("current_period", StringType()),
        StructField("previous_period", StringType()),
        StructField("requested_at", TimestampType()),
    ]
)

SITES = StructType(
    [
        StructField("site", StringType()),
        StructField("country_code", StringType()),
        StructField("region", StringType()),
        StructField("site_name", StringType()),
        StructField("opened_on", DateType()),
        StructField("closed_on", DateType()),
        StructField("capacity", IntegerType()),
    ]
)

SNAPSHOT_MANIFEST = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("dataset", StringType()),
        StructField("period", StringType()),
        StructField("file_path", StringType()),
        StructField("status", StringType()),
        StructField("declared_rows", LongType()),
        StructField("producer", StringType()),
        StructField("delivered_at", TimestampType()),
    ]
)

COMPUTE_USAGE = StructType(
    [
        StructField("usage_id", LongType()),
        StructField("account_id", LongType()),
        StructField("period", StringType()),
        StructField("country", StringType()),
        StructField("region_code", StringType()),
        StructField("fleet", StringType()),
        StructField("instance_family", StringType()),
        StructField("instance_count", IntegerType()),
        StructField("vcpu_hours", DoubleType()),
        StructField("cost", MONEY),
        StructField("tags", ArrayType(StringType())),
        StructField(
            "owner",
            StructType([StructField("team", StringType()), StructField("env", StringType())]),
        ),
        StructField("recorded_at", TimestampType()),
    ]
)

ALERT_REVIEWS = StructType(
    [
        StructField("review_id", LongType()),
        StructField("dataset", StringType()),
        StructField("current_period", StringType()),
        StructField("country", StringType()),
        StructField("site", StringType()),
        StructField("metric", StringType()),
        StructField("verdict", StringType()),
        StructField("is_issue", BooleanType()),
        StructField("reviewer", StringType()),
        StructField("comment", StringType()),
        StructField("reviewed_at", TimestampType()),
    ]
)

TABLES = {
    "threshold_rules": THRESHOLD_RULES,
    "rule_file_lines": RULE_FILE_LINES,
    "allocation_facts": ALLOCATION_FACTS,
    "validation_requests": VALIDATION_REQUESTS,
    "sites": SITES,
    "snapshot_manifest": SNAPSHOT_MANIFEST,
    "compute_usage": COMPUTE_USAGE,
    "alert_reviews": ALERT_REVIEWS,
}
