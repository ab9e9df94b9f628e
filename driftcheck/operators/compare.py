"""Summing two period snapshots and lining them up.

The two snapshots are tagged, unioned and summed in one aggregation with
conditional sums, so each snapshot is scanned once and the rows cross the
network once (after map-side partial aggregation) instead of twice plus
a join.  Hot groups are harmless: partial aggregation collapses them on
the map side before the shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftcheck.functions.change import delta, percent_change

SIDE = "_side"
CURRENT, PREVIOUS = 0, 1


def _any_null(columns: list[str]) -> Column:
    return reduce(or_, [F.col(c).isNull() for c in columns])


def aggregate_period(
    snapshot: DataFrame, dimensions: list[str], metrics: list[str], suffix: str = "current"
) -> DataFrame:
    """Sum each metric of one snapshot per group of ``dimensions``.

    NULL dimension values form their own group.  Each sum keeps its own
    metric's name (``<metric>_<suffix>``) whatever the number of metrics;
    ``row_count`` counts the group's rows.
    """
    return snapshot.groupBy(*dimensions).agg(
        *[F.sum(m).alias(f"{m}_{suffix}") for m in metrics],
        F.count(F.lit(1)).alias("row_count"),
    )


def side_sums(
    current: DataFrame, previous: DataFrame, dimensions: list[str], metrics: list[str]
) -> DataFrame:
    """Both snapshots summed per key in one aggregation.

    One row per distinct key over both sides (NULL keys grouped together),
    with ``<m>_current``, ``<m>_previous``, ``current_rows`` and
    ``previous_rows``.  Row counts are exact for both sides, which the
    emptiness guards of a validation run rely on.
    """
    dims = list(dimensions)
    cols = dims + list(metrics)
    tagged = current.select(*cols, F.lit(CURRENT).alias(SIDE)).unionByName(
        previous.select(*cols, F.lit(PREVIOUS).alias(SIDE))
    )
    is_cur = F.col(SIDE) == CURRENT
    is_prev = F.col(SIDE) == PREVIOUS
    return tagged.groupBy(*dims).agg(
        *[F.sum(F.when(is_cur, F.col(m))).alias(f"{m}_current") for m in metrics],
        *[F.sum(F.when(is_prev, F.col(m))).alias(f"{m}_previous") for m in metrics],
        F.count_if(is_cur).alias("current_rows"),
        F.count_if(is_prev).alias("previous_rows"),
    )


def side_sums_by_label(
    rows: DataFrame,
    label_column: str,
    current_label: str,
    previous_label: str,
    dimensions: list[str],
    metrics: list[str],
) -> DataFrame:
    """``side_sums`` for two snapshots held in one DataFrame, told apart by a label column.

    One branch, one scan: rows labelled ``current_label`` are the current
    side, ``previous_label`` the previous side, all others are ignored.
    """
    labelled = rows.where(F.col(label_column).isin(current_label, previous_label))
    is_cur = F.col(label_column) == F.lit(current_label)
    is_prev = F.col(label_column) == F.lit(previous_label)
    return labelled.groupBy(*dimensions).agg(
        *[F.sum(F.when(is_cur, F.col(m))).alias(f"{m}_current") for m in metrics],
        *[F.sum(F.when(is_prev, F.col(m))).alias(f"{m}_previous") for m in metrics],
        F.count_if(is_cur).alias("current_rows"),
        F.count_if(is_prev).alias("previous_rows"),
    )


def match_sides(
    summed: DataFrame,
    dimensions: list[str],
    metrics: list[str],
    *,
    null_safe_keys: bool = False,
    include_vanished: bool = False,
) -> DataFrame:
    """Turn per-key sums of both sides into current groups matched to previous ones.

    See ``period_totals`` for the matching rules.
    """
    dims = list(dimensions)
    has_cur = F.col("current_rows") > 0
    has_prev = F.col("previous_rows") > 0
    null_key = F.lit(False) if null_safe_keys else _any_null(dims)
    matched = has_prev & ~null_key

    def row(cur: bool, prev: Column) -> Column:
        fields = [F.col(d).alias(d) for d in dims]
        fields += [
            (
                F.col(f"{m}_current")
                if cur
                else F.lit(None).cast(summed.schema[f"{m}_current"].dataType)
            ).alias(f"{m}_current")
            for m in metrics
        ]
        fields += [F.when(prev, F.col(f"{m}_previous")).alias(f"{m}_previous") for m in metrics]
        fields += [
            (F.col("current_rows") if cur else F.lit(0).cast("bigint")).alias("current_rows"),
            F.when(prev, F.col("previous_rows")).otherwise(F.lit(0).cast("bigint")).alias("previous_rows"),
            (
                F.when(prev, F.lit("both")).otherwise(F.lit("new")) if cur else F.lit("vanished")
            ).alias("presence"),
        ]
        return F.struct(*fields)

    if not include_vanished:
        return summed.where(has_cur).select(row(True, matched).alias("r")).select("r.*")
    current_row = F.when(has_cur, row(True, matched))
    vanished_row = F.when(has_prev & (~has_cur | null_key), row(False, F.lit(True)))
    candidates = F.filter(F.array(current_row, vanished_row), lambda r: r.isNotNull())
    return summed.select(F.inline(candidates))


def period_totals(
    current: DataFrame,
    previous: DataFrame,
    dimensions: list[str],
    metrics: list[str],
    *,
    null_safe_keys: bool = False,
    include_vanished: bool = False,
) -> DataFrame:
    """Per-group sums of both snapshots in one pass.

    Output columns: the dimensions, ``<m>_current`` and ``<m>_previous`` for
    every metric, ``current_rows``, ``previous_rows`` and ``presence``
    (``both``, ``new`` or ``vanished``).

    One row per current group.  Its previous sums are those of the
    previous group with equal keys; a NULL key matches nothing unless
    ``null_safe_keys`` is set, so such a group looks new.  Groups found only
    in the previous snapshot appear (with NULL current sums) only when
    ``include_vanished`` is set; with NULL keys a group present on both
    sides then yields one new and one vanished row.
    """
    summed = side_sums(current, previous, dimensions, metrics)
    return match_sides(
        summed,
        dimensions,
        metrics,
        null_safe_keys=null_safe_keys,
        include_vanished=include_vanished,
    )


def align_periods(
    current: DataFrame,
    previous: DataFrame,
    dimensions: list[str],
    metrics: list[str],
    *,
    null_safe_keys: bool = False,
    include_vanished: bool = False,
) -> DataFrame:
    """Each current group's sums next to the matching previous group's sums."""
    totals = period_totals(
        current,
        previous,
        dimensions,
        metrics,
        null_safe_keys=null_safe_keys,
        include_vanished=include_vanished,
    )
    return totals.select(
        *dimensions,
        *[f"{m}_current" for m in metrics],
        *[f"{m}_previous" for m in metrics],
    )


def period_delta(aligned: DataFrame, dimensions: list[str], metrics: list[str]) -> DataFrame:
    """Add ``<m>_delta``: current minus previous, missing sums read as 0."""
    cols = list(dimensions)
    for m in metrics:
        cols += [
            f"{m}_current",
            f"{m}_previous",
            delta(f"{m}_current", f"{m}_previous").alias(f"{m}_delta"),
        ]
    return aligned.select(*cols)


def percent_columns(aligned: DataFrame, metrics: list[str]) -> list[Column]:
    """``<m>_pct_change`` columns for an aligned table, typed by the metric's sums."""
    schema = aligned.schema
    return [
        percent_change(f"{m}_current", f"{m}_previous", schema[f"{m}_current"].dataType).alias(
            f"{m}_pct_change"
        )
        for m in metrics
    ]


def percent_change_table(aligned: DataFrame, dimensions: list[str], metrics: list[str]) -> DataFrame:
    """Dimensions plus the percent change of every metric."""
    return aligned.select(*dimensions, *percent_columns(aligned, metrics))
