"""Jobs over the whole monthly history of the allocation snapshots.

The history runs from January 2024 to December 2025; checks that compare
a month with the month before start in February 2024.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftcheck.functions.change import exact_percent_change
from driftcheck.operators import history
from driftcheck.operators.compare import percent_columns, period_totals
from driftcheck.operators.rule_audits import owners_frame
from driftcheck.operators.snapshot import select_snapshot
from driftcheck.plans.allocation_checks import ALLOCATION_CHECK, CURRENT_PERIOD, PREVIOUS_PERIOD
from driftcheck.sources.tables import read_table
from driftcheck.spec import STANDARD_TYPES

FIRST_PERIOD = "2024-01-01"
FIRST_COMPARED = "2024-02-01"
LAST_PERIOD = "2025-12-01"
DEFAULT_THRESHOLD = 15


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "allocation_facts")


def month_over_month_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly amount per dataset and country with the change from the month before."""
    return history.month_over_month_series(_facts(spark, tables_dir), ["dataset", "country"], FIRST_PERIOD)


def year_over_year_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each 2025 month per dataset and country against the same month of 2024."""
    return history.year_over_year_change(_facts(spark, tables_dir), ["dataset", "country"], 2025)


def rolling_baseline_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month per dataset and country against the mean of its three preceding months."""
    return history.rolling_baseline_change(
        _facts(spark, tables_dir), ["dataset", "country"], "2024-04-01", LAST_PERIOD
    )


def new_and_vanished_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country and site groups that appeared or disappeared from one month to the next."""
    return history.new_and_vanished_groups(
        _facts(spark, tables_dir), ["dataset"], ["country", "site"], FIRST_COMPARED, LAST_PERIOD
    )


def _breach_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = _facts(spark, tables_dir).where(F.col("dataset") == "alloc_final")
    changes = history.group_month_changes(facts, ["country", "site"], FIRST_COMPARED, LAST_PERIOD)
    rules = read_table(spark, tables_dir, "threshold_rules")
    return history.breach_months(changes, rules, "allocation", "final_transform", DEFAULT_THRESHOLD)


def breach_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (country, site): how often and when the monthly amount check breached."""
    return history.breach_history(_breach_months(spark, tables_dir), ["country", "site"])


def breach_streaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (country, site): the longest run of consecutive breaching months."""
    return history.breach_streaks(_breach_months(spark, tables_dir), ["country", "site"])


def threshold_calibration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, the smallest whole-percent Cost threshold breached at most twice in the history.

    Month pairs where neither month has rows compare 0 with 0 (percent 0):
    they count as pairs but can never exceed a threshold, so only pairs
    with rows are computed.  The answer is the ceiling of the third
    largest absolute percent (0 with fewer than three).
    """
    facts = _facts(spark, tables_dir).where(
        (F.col("dataset") == "alloc_final") & F.col("country").isNotNull()
    )
    changes = _country_pairs(facts)
    total_pairs = history.month_index_of(LAST_PERIOD) - history.month_index_of(FIRST_PERIOD)
    w = Window.partitionBy("country").orderBy(F.abs(F.col("pct_change")).desc_nulls_last())
    ranked = changes.withColumn("_r", F.row_number().over(w))
    third = F.max(F.when((F.col("_r") == 3) & F.col("pct_change").isNotNull(), F.abs(F.col("pct_change"))))
    out = ranked.groupBy("country").agg(
        (F.lit(total_pairs) - F.count_if(F.col("pct_change").isNull())).cast("int").alias("pairs"),
        F.coalesce(F.ceil(third), F.lit(0)).cast("int").alias("suggested_threshold"),
    )
    return out


def _country_pairs(facts: DataFrame) -> DataFrame:
    """Per country and month pair with rows on either side: the amount percent change."""
    sums = history.monthly_sums(facts, ["country"])
    spread = sums.select(
        "country", "idx", "amount", F.explode(F.array(F.lit(0), F.lit(1))).alias("shift")
    )
    target = F.col("idx") + F.col("shift")
    lo = history.month_index_of(FIRST_COMPARED)
    hi = history.month_index_of(LAST_PERIOD)
    grouped = (
        spread.where(target.between(lo, hi))
        .groupBy("country", target.alias("idx"))
        .agg(
            F.sum(F.when(F.col("shift") == 0, F.col("amount"))).alias("c"),
            F.sum(F.when(F.col("shift") == 1, F.col("amount"))).alias("p"),
        )
    )
    return grouped.select("country", "idx", exact_percent_change("c", "p").alias("pct_change"))


def country_breach_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and country: site groups checked and breaching in the latest month pair.

    All four datasets are checked in one plan: the dataset is an extra
    grouping key, and each dataset's thresholds come from its owner's rules.
    """
    facts = _facts(spark, tables_dir)
    dims = ["dataset", "country", "site"]
    metrics = ALLOCATION_CHECK.metric_names
    current = facts.where(F.col("period") == CURRENT_PERIOD)
    previous = facts.where(F.col("period") == PREVIOUS_PERIOD)
    totals = period_totals(current, previous, dims, metrics)
    percents = totals.select(*dims, *percent_columns(totals, metrics))
    rules = read_table(spark, tables_dir, "threshold_rules").where(F.col("metric_type").isin(*STANDARD_TYPES))
    wide = rules.groupBy("pipeline", "module", F.col("country_code").alias("_country")).agg(
        *[
            F.max(F.when(F.col("metric_type") == t, F.col("threshold"))).alias(f"_{t}")
            for t in STANDARD_TYPES
        ]
    )
    per_dataset = wide.join(F.broadcast(owners_frame(spark)), ["pipeline", "module"]).drop("pipeline", "module")
    joined = percents.join(
        per_dataset,
        (percents["dataset"] == per_dataset["dataset"]) & (percents["country"] == per_dataset["_country"]),
        "left",
    ).drop(per_dataset["dataset"])
    default = F.lit(DEFAULT_THRESHOLD).cast("decimal(22,2)")
    tests = [
        F.coalesce(F.abs(F.col(f"{m}_pct_change")) > F.coalesce(F.col(f"_{t}"), default), F.lit(False))
        for m, t in ALLOCATION_CHECK.metrics
    ]
    flagged = joined.withColumn("_breach", reduce(lambda a, b: a | b, tests))
    return flagged.groupBy("dataset", "country").agg(
        F.count(F.lit(1)).alias("groups"), F.count_if("_breach").alias("breaching_groups")
    )


def top_movers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten (country, site) groups per dataset with the largest absolute amount change."""
    facts = _facts(spark, tables_dir)
    current = facts.where(F.col("period") == CURRENT_PERIOD)
    previous = facts.where(F.col("period") == PREVIOUS_PERIOD)
    dims = ["dataset", "country", "site"]
    totals = period_totals(current, previous, dims, ["amount"])
    percents = totals.select(*dims, *percent_columns(totals, ["amount"])).withColumnRenamed(
        "amount_pct_change", "pct_change"
    )
    order = [
        F.abs(F.col("pct_change")).desc(),
        F.col("country").asc_nulls_first(),
        F.col("site").asc_nulls_first(),
    ]
    return history.top_k_per_key(percents.where(F.col("pct_change").isNotNull()), ["dataset"], order, 10)


def contribution_to_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's share of its country's month-over-month amount change."""
    facts = _facts(spark, tables_dir).where(
        (F.col("dataset") == "alloc_final") & F.col("period").isin(CURRENT_PERIOD, PREVIOUS_PERIOD)
    )
    zero = F.lit(0).cast("decimal(28,2)")
    sites = facts.groupBy("country", "site").agg(
        (
            F.coalesce(F.sum(F.when(F.col("period") == CURRENT_PERIOD, F.col("amount"))), zero)
            - F.coalesce(F.sum(F.when(F.col("period") == PREVIOUS_PERIOD, F.col("amount"))), zero)
        ).alias("site_delta")
    )
    # Country totals come from a grouped sum (combined on the map side) and
    # are joined back; adaptive execution broadcasts them once their measured
    # size is small, so a country with very many sites never lands in one task.
    totals = sites.groupBy("country").agg(F.sum("site_delta").cast("decimal(29,2)").alias("country_delta"))
    out = sites.join(totals, sites["country"].eqNullSafe(totals["country"]), "left").drop(totals["country"])
    return out.select(
        "country",
        "site",
        F.col("site_delta").cast("decimal(29,2)").alias("site_delta"),
        "country_delta",
        F.when(F.col("country_delta") != 0, F.col("site_delta").cast("double") / F.col("country_delta").cast("double")).alias(
            "share"
        ),
    )


def dimension_rollup_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month amount at product line, site, country and total level in one table."""
    facts = _facts(spark, tables_dir).where(
        (F.col("dataset") == "alloc_final") & F.col("period").isin(CURRENT_PERIOD, PREVIOUS_PERIOD)
    )
    zero = F.lit(0).cast("decimal(28,2)")
    rolled = facts.rollup("country", "site", "product_line").agg(
        F.grouping_id().alias("_gid"),
        F.coalesce(F.sum(F.when(F.col("period") == CURRENT_PERIOD, F.col("amount"))), zero).alias("amount_current"),
        F.coalesce(F.sum(F.when(F.col("period") == PREVIOUS_PERIOD, F.col("amount"))), zero).alias("amount_previous"),
    )
    level = (
        F.when(F.col("_gid") == 0, "product_line")
        .when(F.col("_gid") == 1, "site")
        .when(F.col("_gid") == 3, "country")
        .otherwise("total")
    )
    return rolled.select(
        level.alias("level"),
        "country",
        "site",
        "product_line",
        "amount_current",
        "amount_previous",
        exact_percent_change("amount_current", "amount_previous").alias("pct_change"),
    )


def period_change_full_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest month against the month before over the union of both months' groups."""
    facts = _facts(spark, tables_dir)
    current = select_snapshot(facts, "alloc_final", CURRENT_PERIOD)
    previous = select_snapshot(facts, "alloc_final", PREVIOUS_PERIOD)
    totals = period_totals(current, previous, ["country", "site"], ["amount"], include_vanished=True)
    return totals.select(
        "country",
        "site",
        F.col("presence").alias("change"),
        "amount_current",
        "amount_previous",
        (F.coalesce(F.col("amount_current"), F.lit(0)) - F.coalesce(F.col("amount_previous"), F.lit(0)))
        .cast("decimal(29,2)")
        .alias("delta"),
        exact_percent_change("amount_current", "amount_previous").alias("pct_change"),
    )


def breach_threshold_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups that would breach under each uniform threshold from 5 to 50 percent."""
    facts = _facts(spark, tables_dir)
    current = select_snapshot(facts, "alloc_final", CURRENT_PERIOD)
    previous = select_snapshot(facts, "alloc_final", PREVIOUS_PERIOD)
    metrics = ALLOCATION_CHECK.metric_names
    totals = period_totals(current, previous, ["country", "site"], metrics)
    percents = totals.select(*percent_columns(totals, metrics))
    worst = F.greatest(*[F.abs(F.col(f"{m}_pct_change")) for m in metrics])
    grid = list(range(5, 51, 5))
    counts = percents.select(worst.alias("_worst")).agg(
        *[F.count_if(F.col("_worst") > F.lit(t)).alias(f"t{t}") for t in grid]
    )
    return counts.select(
        F.inline(
            F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"t{t}").alias("breaching_groups")) for t in grid])
        )
    )



def trimmed_baseline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and country: mean monthly amount after repeatedly removing outlier months."""
    from driftcheck.operators.baselines import trimmed_baseline

    return trimmed_baseline(_facts(spark, tables_dir), ["dataset", "country"], FIRST_PERIOD, LAST_PERIOD)


def monthly_check_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The guarded flagship check for every dataset and month pair of the history: one status row each.

    Each dataset is checked against its owner's rules, by country and
    site, for cost, units and hours, default 15.
    """
    return history.check_calendar(
        _facts(spark, tables_dir),
        read_table(spark, tables_dir, "threshold_rules"),
        owners_frame(spark),
        ["country", "site"],
        list(ALLOCATION_CHECK.metrics),
        "country",
        FIRST_COMPARED,
        LAST_PERIOD,
        DEFAULT_THRESHOLD,
    )
