"""Amounts as postings: a journal of restatements, and shared cost charged to its users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftcheck.functions.periods import MICROS_PER_DAY, micros
from driftcheck.operators.curation import VERSION_ORDER

LABELS = ["dataset", "period", "country", "site"]


def restatement_journal(facts: DataFrame) -> DataFrame:
    """Amounts by the month they arrived in, each restatement as a reversal and a new posting.

    A version of a row posts its amount in the month it was loaded, and takes back the
    amount of the version before it under that version's labels.  What earlier months say therefore never
    changes, and all months together give the current amount.  A NULL amount counts as 0.
    """
    posted = F.struct(*LABELS, F.coalesce("amount", F.lit(0).cast("decimal(18,2)")).alias("amount"))
    # Copies of a version collapse before the shuffle.
    versions = facts.groupBy("row_id", "delivery_id").agg(F.max("loaded_at").alias("loaded_at"), F.max(posted).alias("new"))
    before = F.lag("new").over(Window.partitionBy("row_id").orderBy(*VERSION_ORDER))
    loaded_on = F.date_from_unix_date(F.floor(micros("loaded_at") / MICROS_PER_DAY).cast("int"))
    both = versions.select(F.trunc(loaded_on, "month").alias("posting_month"), "new", before.alias("old"))
    reversal = F.when(
        F.col("old").isNotNull(),
        F.struct(*[F.col(f"old.{name}").alias(name) for name in LABELS], (-F.col("old.amount")).alias("amount")),
    )
    entries = both.select("posting_month", F.explode(F.array_compact(F.array("new", reversal))).alias("entry"))
    return (
        entries.select("posting_month", "entry.*")
        .groupBy(*LABELS, "posting_month")
        .agg(F.count(F.lit(1)).alias("entries"), F.sum("amount").cast("decimal(28,2)").alias("amount"))
    )


def shared_cost_chargeback(usage: DataFrame) -> DataFrame:
    """Charge the cost that no team owns to the teams of the same month and fleet, in proportion to their own.

    Shares are cut to whole cents; the cents left over go to the largest cut-off parts, so every
    cent is charged once.  Negative costs weigh nothing.  Where no team weighs anything, the cost stays
    in a row without a team.
    """
    once = usage.groupBy("usage_id").agg(F.max(F.struct("period", "fleet", F.col("owner.team").alias("team"), "cost")).alias("row"))
    cost = F.coalesce(F.sum("cost"), F.lit(0)) * 100
    teams = once.select("row.*").groupBy("period", "fleet", "team").agg(cost.cast("decimal(38,0)").alias("own"))
    # One row per team from here on.
    fleet = Window.partitionBy("period", "fleet")
    is_team = F.col("team").isNotNull()
    zero = F.lit(0).cast("decimal(38,0)")

    def total(value):
        return F.coalesce(F.sum(value).over(fleet), zero).cast("decimal(38,0)")

    weighed = (
        teams.withColumn("weight", F.when(is_team, F.greatest("own", zero)).otherwise(zero))
        .withColumn("all", total(F.col("weight")))
        .withColumn("shared", total(F.when(~is_team, F.col("own"))))
        .withColumn("part", (F.abs("shared") * F.col("weight")).cast("decimal(38,0)"))
        .withColumn("cut", F.coalesce(F.try_mod("part", "all"), zero))
        .withColumn("whole", F.coalesce(F.try_divide(F.col("part") - F.col("cut"), F.col("all")), zero).cast("decimal(38,0)"))
        .withColumn("missing", F.when(F.col("all") > 0, F.abs("shared") - total(F.col("whole"))).otherwise(zero))
        .withColumn("turn", F.row_number().over(fleet.orderBy(F.desc("cut"), F.col("team").asc_nulls_last())))
    )
    share = (F.col("whole") + F.when(F.col("turn") <= F.col("missing"), 1).otherwise(0)) * F.signum("shared").cast("int")
    own, share = F.when(is_team, F.col("own")).otherwise(zero), F.when(is_team, share).otherwise(F.col("own"))

    def money(cents, kind):
        return (cents.cast("decimal(36,0)") * F.lit("0.01").cast("decimal(2,2)")).cast(kind)

    return weighed.where(is_team | (F.col("all") == 0)).select(
        "period",
        "fleet",
        "team",
        money(own, "decimal(28,2)").alias("own_cost"),
        money(share, "decimal(28,2)").alias("shared_cost"),
        money(own + share, "decimal(29,2)").alias("total_cost"),
    )
