"""Threshold-rule selection, pivoting and lookup.

Rule names are compared as literals (``Column == lit``), never spliced
into SQL text, so a name holding a quote matches literally.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftcheck.functions.change import THRESHOLD_TYPE
from driftcheck.spec import STANDARD_TYPES, threshold_column


def select_module_rules(rules: DataFrame, pipeline: str, module: str) -> DataFrame:
    """Rules of one pipeline and module: exact, case-sensitive, NULL never matches."""
    return rules.where((F.col("pipeline") == F.lit(pipeline)) & (F.col("module") == F.lit(module)))


def select_metric_rules(
    rules: DataFrame, pipeline: str, module: str, metric_types: list[str]
) -> DataFrame:
    """Module rules whose metric type is exactly one of ``metric_types``."""
    return select_module_rules(rules, pipeline, module).where(
        F.col("metric_type").isin([F.lit(t) for t in metric_types])
    )


def pivot_thresholds(
    metric_rules: DataFrame,
    metric_types: list[str] | None = None,
    key: str = "country",
) -> DataFrame:
    """One row per country code, one ``<type>_threshold`` column per type.

    Each column holds the largest non-NULL threshold among the rules of
    that exact type, so duplicate rules resolve to the most lenient value;
    NULL when the type has no rule.  The standard three columns are always
    present.  A NULL country code is one group.  The key is renamed to
    ``key`` (the scope column of the check).

    Written as one conditional aggregation rather than ``pivot`` so the
    plan needs no extra job to discover pivot values.
    """
    types = list(STANDARD_TYPES)
    for t in metric_types or []:
        if t not in types:
            types.append(t)
    return metric_rules.groupBy(F.col("country_code").alias(key)).agg(
        *[
            F.max(F.when(F.col("metric_type") == F.lit(t), F.col("threshold")))
            .cast(THRESHOLD_TYPE)
            .alias(threshold_column(t))
            for t in types
        ]
    )


def fill_default_thresholds(
    table: DataFrame, default: Decimal | int | float, columns: list[str]
) -> DataFrame:
    """Replace every NULL in ``columns`` with the run's default threshold."""
    value = F.lit(Decimal(str(default))).cast(THRESHOLD_TYPE)
    return table.withColumns({c: F.coalesce(F.col(c), value) for c in columns})


def attach_thresholds(
    percents: DataFrame,
    wide_rules: DataFrame,
    scope_column: str,
    *,
    broadcast_rules: bool = False,
) -> DataFrame:
    """Left-join the per-country thresholds onto the percent table.

    The key must equal exactly; a NULL scope value matches nothing.  One
    output row per input row because ``wide_rules`` has one row per key.
    The rule table is configuration sized (one row per country of one
    module); pass ``broadcast_rules`` only when that bound has been
    checked, otherwise Spark picks the strategy from measured sizes.
    """
    right = F.broadcast(wide_rules) if broadcast_rules else wide_rules
    right = right.withColumnRenamed(scope_column, "_scope_key")
    joined = percents.join(right, percents[scope_column] == right["_scope_key"], "left")
    return joined.drop("_scope_key")
