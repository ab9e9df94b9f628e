"""Checks of single delivered snapshot files, and how complete a snapshot is after each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftcheck.functions.periods import month_index
from driftcheck.operators.joins import broadcast_if_bounded
from driftcheck.operators.monthly_alerts import GROUP, METRICS, exceeds, metric_changes, owner_limits, with_threshold
from driftcheck.operators.rule_audits import owners_frame


def previous_deliveries(manifest: DataFrame) -> DataFrame:
    """Every delivery that is no replacement, with the one to compare it with.

    That is the latest delivery of the same dataset for the calendar month before which
    came no later; of several at one instant, the one with the larger delivery_id.
    """
    own = manifest.where("status <> 'replacement'").withColumn("idx", month_index("period"))
    earlier = own.select(
        F.col("dataset").alias("p_dataset"),
        (F.col("idx") + 1).alias("p_next"),
        F.col("delivered_at").alias("p_at"),
        F.struct("delivered_at", "delivery_id", "file_path").alias("p"),
    )
    same = (F.col("dataset") == F.col("p_dataset")) & (F.col("idx") == F.col("p_next")) & (F.col("p_at") <= F.col("delivered_at"))
    return (
        own.join(earlier, same, "left")
        .groupBy("delivery_id", "dataset", "period", F.col("file_path").alias("current_path"))
        .agg(F.max("p").alias("p"))
        .select(
            "delivery_id",
            "dataset",
            "period",
            "current_path",
            F.col("p.delivery_id").alias("previous_id"),
            F.col("p.file_path").alias("previous_path"),
        )
    )


def delivery_breaches(facts: DataFrame, compared: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Row counts of both files of every delivery, and its breaching groups.

    ``compared`` is the result of ``previous_deliveries``.  Rows belong to the file they were
    delivered in, whatever their own labels say.  Files are summed once, however often they are compared.
    """
    sums = facts.groupBy("delivery_id", *GROUP).agg(*[F.sum(m).alias(m) for m in METRICS], F.count(F.lit(1)).alias("rows"))
    sides = F.array(
        F.struct(F.col("delivery_id").alias("file"), F.lit(True).alias("now")),
        F.struct(F.col("previous_id").alias("file"), F.lit(False).alias("now")),
    )
    roles = compared.select("dataset", F.col("delivery_id").alias("checked"), F.inline(sides)).where("file is not null")

    def side(value: str, now: bool):
        return F.sum(F.when(F.col("now") == F.lit(now), F.col(value)))

    paired = (
        sums.join(broadcast_if_bounded(roles), F.col("delivery_id") == F.col("file"))
        .groupBy("dataset", "checked", *GROUP)
        .agg(
            *[side(m, True).alias(f"{m}_current") for m in METRICS],
            *[side(m, False).alias(f"{m}_previous") for m in METRICS],
            F.coalesce(side("rows", True), F.lit(0)).alias("current_rows"),
            F.coalesce(side("rows", False), F.lit(0)).alias("previous_rows"),
        )
    )
    counts = paired.groupBy(F.col("checked").alias("delivery_id")).agg(
        F.sum("current_rows").alias("current_rows"), F.sum("previous_rows").alias("previous_rows")
    )
    changes = metric_changes(paired.withColumn("idx", F.lit(0)), "checked")
    kinds = [F.max(F.when(F.col("metric") == m, F.col("pct_change"))).alias(f"{m}_pct_change") for m in METRICS]
    breaches = (
        with_threshold(changes, owner_limits(rules))
        .groupBy(F.col("checked").alias("delivery_id"), *GROUP)
        .agg(F.max(exceeds()).alias("breaches"), *kinds)
        .where("breaches")
        .drop("breaches")
    )
    return counts, breaches


def delivery_alerts(compared: DataFrame, counts: DataFrame, breaches: DataFrame, rules: DataFrame) -> DataFrame:
    """One alert row per delivery that names both files, with the first guard that failed or the verdict.

    Counts that belong to guards after the failed one are NULL.
    """
    found = rules.join(F.broadcast(owners_frame(rules.sparkSession)), ["pipeline", "module"]).groupBy("dataset")
    usable = found.agg(F.count_if(F.col("metric_type").isin(*METRICS.values())).alias("metric_rules"))
    breaching = breaches.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("breaching"))
    # The manifest's tables are small; adaptive execution broadcasts them once they are measured.
    rows = compared.join(counts, "delivery_id", "left").join(breaching, "delivery_id", "left").join(usable, "dataset", "left")
    rows = rows.fillna(0, ["current_rows", "previous_rows", "breaching"])
    status = (
        F.when(F.col("metric_rules").isNull(), "NO_MODULE_RULES")
        .when(F.col("metric_rules") == 0, "NO_METRIC_RULES")
        .when(F.col("current_rows") == 0, "CURRENT_EMPTY")
        .when(F.col("previous_rows") == 0, "PREVIOUS_EMPTY")
        .when(F.col("breaching") == 0, "PASSED")
        .otherwise("BREACHED")
    )
    has_rules = ~F.col("status").isin("NO_MODULE_RULES", "NO_METRIC_RULES")
    return rows.withColumn("status", status).select(
        "delivery_id",
        "dataset",
        "period",
        "current_path",
        "previous_path",
        "status",
        F.when(has_rules, F.col("current_rows")).alias("current_rows"),
        F.when(has_rules & (F.col("status") != "CURRENT_EMPTY"), F.col("previous_rows")).alias("previous_rows"),
        F.when(F.col("status") == "BREACHED", F.col("breaching")).otherwise(F.lit(0)).cast("long").alias("breach_count"),
    )


def snapshot_maturity(facts: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows and amount of a snapshot that were known after each of its deliveries.

    A row's latest version so far counts.  Each delivery adds what its versions change, so a
    version counts from its own delivery until a better one comes, and no delivery is summed twice.
    """
    snapshot = ["dataset", "period"]
    deliveries = broadcast_if_bounded(manifest.select("delivery_id", *snapshot, "delivered_at"))
    versions = facts.select("row_id", "loaded_at", "delivery_id", "amount").join(deliveries, "delivery_id")
    best = F.max(F.struct("loaded_at", "delivery_id", "amount"))
    # Repeats and versions that arrive together collapse before the shuffle.
    arrived = versions.groupBy(*snapshot, "row_id", "delivered_at").agg(best.alias("version"))
    in_turn = Window.partitionBy(*snapshot, "row_id").orderBy("delivered_at")
    known = arrived.withColumn("now", F.max("version").over(in_turn.rowsBetween(Window.unboundedPreceding, 0)))
    known = known.withColumn("before", F.lag("now").over(in_turn))
    zero = F.lit(0).cast("decimal(28,2)")
    changes = known.groupBy(*snapshot, "delivered_at").agg(
        F.count_if(F.col("before").isNull()).alias("rows"),
        F.sum(F.coalesce("now.amount", zero) - F.coalesce("before.amount", zero)).alias("amount"),
    )
    # One row per delivery from here on.
    so_far = Window.partitionBy(*snapshot).orderBy("delivered_at").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*snapshot).orderBy("delivered_at").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    instants = (
        manifest.select(*snapshot, "delivered_at")
        .distinct()
        .join(changes, [*snapshot, "delivered_at"], "left")
        .withColumn("known_rows", F.coalesce(F.sum("rows").over(so_far), F.lit(0)))
        .withColumn("known_amount", F.coalesce(F.sum("amount").over(so_far), zero).cast("decimal(28,2)"))
        .withColumn("final", F.last("known_amount").over(whole))
    )
    share = F.when(F.col("final") != 0, F.col("known_amount").cast("double") / F.col("final").cast("double"))
    return manifest.join(instants, [*snapshot, "delivered_at"]).select(
        "delivery_id", *snapshot, "delivered_at", "known_rows", "known_amount", share.alias("final_share")
    )
