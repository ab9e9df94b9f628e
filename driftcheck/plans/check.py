"""The threshold check as one lazy plan.

``threshold_breaches`` builds the whole computation without starting a
Spark job: conditional sums of both snapshots in one aggregation, percent
change per metric, the per-country rule lookup, the default fill, the
breach test and the final sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftcheck.operators.breaches import breach_filter, sort_breaches
from driftcheck.operators.compare import percent_columns, period_totals
from driftcheck.operators.rules import (
    attach_thresholds,
    fill_default_thresholds,
    pivot_thresholds,
    select_metric_rules,
)
from driftcheck.operators.snapshot import filter_period
from driftcheck.spec import CheckSpec


def wide_rules(rules: DataFrame, spec: CheckSpec) -> DataFrame:
    """The rules of the spec's module and requested types, one row per scope value."""
    selected = select_metric_rules(rules, spec.pipeline, spec.module, spec.requested_types)
    return pivot_thresholds(selected, spec.requested_types, key=spec.scope_column).select(
        spec.scope_column, *spec.threshold_columns
    )


def totals_for(current: DataFrame, previous: DataFrame, spec: CheckSpec) -> DataFrame:
    """Filtered snapshots summed per group (see ``period_totals``)."""
    return period_totals(
        filter_period(current, spec.where),
        filter_period(previous, spec.where),
        list(spec.dimensions),
        spec.metric_names,
        null_safe_keys=spec.null_safe_keys,
        include_vanished=spec.include_vanished,
    )


def breaches_from_totals(
    totals: DataFrame,
    rules: DataFrame,
    spec: CheckSpec,
    *,
    broadcast_rules: bool = False,
    ordered: bool = True,
) -> DataFrame:
    """Percent change, thresholds and breach test over already summed groups.

    ``ordered=False`` skips the final sort, for results that are stored
    (a stored table keeps no row order) and ordered again where read.
    """
    dims = list(spec.dimensions)
    percents = totals.select(*dims, *percent_columns(totals, spec.metric_names))
    rules_wide = wide_rules(rules, spec)
    joined = attach_thresholds(percents, rules_wide, spec.scope_column, broadcast_rules=broadcast_rules)
    filled = fill_default_thresholds(joined, spec.default, spec.threshold_columns)
    kept = breach_filter(filled, list(spec.metrics))
    columns = dims + [f"{m}_pct_change" for m in spec.metric_names] + spec.threshold_columns
    result = kept.select(*columns)
    return sort_breaches(result, dims) if ordered else result


def threshold_breaches(
    current: DataFrame,
    previous: DataFrame,
    rules: DataFrame,
    spec: CheckSpec,
    *,
    broadcast_rules: bool = False,
) -> DataFrame:
    """Groups whose summed metric moved by more than their country's threshold.

    Returns the dimensions, ``<metric>_pct_change`` for every metric and a
    threshold column per metric type (cost, unit, hour, then other
    requested types), sorted by the dimensions, NULLs first.  Lazy: no job
    runs until the caller acts on the result.
    """
    if spec.scope_column not in spec.dimensions:
        raise ValueError(f"scope column {spec.scope_column!r} is not a dimension")
    totals = totals_for(current, previous, spec)
    return breaches_from_totals(totals, rules, spec, broadcast_rules=broadcast_rules)


def breach_schema_like(current: DataFrame, spec: CheckSpec) -> DataFrame:
    """An empty DataFrame with the columns and types of the breach table."""
    dims = list(spec.dimensions)
    empty = current.limit(0)
    totals = period_totals(empty, empty, dims, spec.metric_names)
    percents = totals.select(*dims, *percent_columns(totals, spec.metric_names))
    return percents.select(
        "*", *[F.lit(None).cast("decimal(22,2)").alias(c) for c in spec.threshold_columns]
    ).limit(0)


def threshold_breaches_in_table(
    facts: DataFrame,
    spec: CheckSpec,
    rules: DataFrame,
    *,
    label_column: str = "period",
    dataset_column: str = "dataset",
) -> DataFrame:
    """``threshold_breaches`` for two snapshots stored in one table, in a single scan.

    Rows of ``spec.dataset`` labelled ``spec.current_label`` or
    ``spec.previous_label`` are read once, with both tests pushed to the
    scan, and told apart by their label inside the one aggregation.
    """
    from driftcheck.operators.compare import match_sides, side_sums_by_label

    if spec.scope_column not in spec.dimensions:
        raise ValueError(f"scope column {spec.scope_column!r} is not a dimension")
    rows = facts.where(
        (F.col(dataset_column) == F.lit(spec.dataset))
        & F.col(label_column).isin(spec.current_label, spec.previous_label)
    )
    rows = filter_period(rows, spec.where)
    dims = list(spec.dimensions)
    summed = side_sums_by_label(rows, label_column, spec.current_label, spec.previous_label, dims, spec.metric_names)
    totals = match_sides(
        summed, dims, spec.metric_names, null_safe_keys=spec.null_safe_keys, include_vanished=spec.include_vanished
    )
    return breaches_from_totals(totals, rules, spec)
