"""Decide which snapshot rows may be used downstream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftcheck.functions.periods import label_of
from driftcheck.operators.joins import broadcast_if_bounded
from driftcheck.operators.monthly_alerts import GROUP, owned_rows, paired_months

# Columns of a row that decide its outcome.
DECIDING = ["delivery_id", "dataset", "period", *GROUP]


def release_outcomes(rows: DataFrame, facts: DataFrame, manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """``rows`` with the column ``outcome``: why a row is held back, or ``released``.

    The first that holds counts: ``partial`` (its delivery is partial or unknown), ``unchecked`` (its
    month is not checked), ``issue`` (an alert of its group is a confirmed issue), ``open`` (one has
    no verdict yet).  ``facts`` are all stored rows, on which the alerts in ``ledger`` rest.
    """
    deliveries = broadcast_if_bounded(manifest.select("delivery_id", "status"))
    months = paired_months(owned_rows(facts)).where("current_rows > 0")
    # At most one row per month and dataset with an owner, however many rows are stored.
    checked = F.broadcast(months.select(F.col("dataset").alias("c_dataset"), label_of("idx").alias("c_period")).distinct())
    names = ["dataset", "period", *GROUP]
    judged = ledger.groupBy(*[F.col(name).alias(f"j_{name}") for name in names]).agg(
        F.max(F.coalesce("is_issue", F.lit(False))).alias("j_issue"), F.max(F.col("is_issue").isNull()).alias("j_open")
    )
    held = F.when(F.coalesce("status", F.lit("partial")) == "partial", "partial").when(F.col("c_period").isNull(), "unchecked")
    screened = (
        rows.join(deliveries, "delivery_id", "left")
        .join(checked, (F.col("dataset") == F.col("c_dataset")) & (F.col("period") == F.col("c_period")), "left")
        .select(*rows.columns, held.alias("held"))
    )
    outcome = F.when(F.col("j_issue"), "issue").when(F.col("j_open"), "open").otherwise("released")
    joined = screened.join(judged, [F.col(name).eqNullSafe(F.col(f"j_{name}")) for name in names], "left")
    return joined.select(*rows.columns, F.coalesce("held", outcome).alias("outcome"))
