"""The threshold check of every dataset and month at once, and what follows from its alerts.

A month of a dataset is checked when both it and the calendar month before have
rows.  Each group's monthly sums are sent to their own month and to the next one, so
one aggregation compares all months.  Changes are held as one row per metric.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftcheck.functions.change import THRESHOLD_TYPE, exact_percent_change
from driftcheck.functions.periods import is_well_formed, label_of, month_index
from driftcheck.operators.audits import normalized_country
from driftcheck.operators.curation import version_key
from driftcheck.operators.joins import broadcast_if_bounded
from driftcheck.operators.rule_audits import owners_frame

GROUP = ["country", "site"]
# Metrics of the allocation snapshots and the rule type of each.
METRICS = {"amount": "Cost", "units": "Unit", "hours": "Hour"}
DEFAULT_THRESHOLD = 15


def owned_rows(facts: DataFrame, *more: str) -> DataFrame:
    """Rows of datasets whose thresholds have an owner, with a valid month as ``idx``; only needed columns."""
    owned = facts.join(F.broadcast(owners_frame(facts.sparkSession).select("dataset")), "dataset", "left_semi")
    rows = owned.where(is_well_formed("period"))
    return rows.select(*more, "dataset", month_index("period").alias("idx"), *GROUP, *METRICS)


def paired_months(rows: DataFrame, *more: str, months: DataFrame | None = None) -> DataFrame:
    """Sums of each group in a month and in the month before, for every month that is checked.

    ``more`` names further key columns, such as the state of the table that a row is
    taken from; ``months`` (dataset, idx) sets which months to check instead.  Returns the keys, ``idx``, the group, ``<metric>_current``, ``<metric>_previous``,
    ``current_rows`` and ``previous_rows``.  NULL is one value of a group here.
    """
    keys = [*more, "dataset"]
    sums = rows.groupBy(*keys, "idx", *GROUP).agg(*[F.sum(m).alias(m) for m in METRICS], F.count(F.lit(1)).alias("rows"))
    both = sums.withColumn("shift", F.explode(F.array(F.lit(0), F.lit(1))))

    def side(shift: int, value: str) -> Column:
        return F.sum(F.when(F.col("shift") == shift, F.col(value)))

    paired = both.groupBy(*keys, (F.col("idx") + F.col("shift")).alias("idx"), *GROUP).agg(
        *[side(0, m).alias(f"{m}_current") for m in METRICS],
        *[side(1, m).alias(f"{m}_previous") for m in METRICS],
        F.coalesce(side(0, "rows"), F.lit(0)).alias("current_rows"),
        F.coalesce(side(1, "rows"), F.lit(0)).alias("previous_rows"),
    )
    # A row per dataset and month, which adaptive execution broadcasts once it is measured.
    if months is not None:
        return paired.join(months, ["dataset", "idx"], "left_semi")
    checked = paired.groupBy(*keys, "idx").agg(F.sum("current_rows").alias("c"), F.sum("previous_rows").alias("p"))
    return paired.join(checked.where("c > 0 and p > 0").select(*keys, "idx"), [*keys, "idx"], "left_semi")


def metric_changes(paired: DataFrame, *more: str) -> DataFrame:
    """Percent change of every metric of each current group: one row per metric.

    A group with a NULL value matches nothing in the month before.
    """
    null_key = reduce(or_, [F.col(c).isNull() for c in GROUP])
    changes = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.lit(kind).alias("metric_type"),
            exact_percent_change(f"{metric}_current", F.when(~null_key, F.col(f"{metric}_previous"))).alias("pct_change"),
        )
        for metric, kind in METRICS.items()
    ]
    return paired.where("current_rows > 0").select(*more, "dataset", "idx", *GROUP, F.inline(F.array(*changes)))


def owner_limits(rules: DataFrame, *more: str) -> DataFrame:
    """Largest threshold per dataset, country and metric type, from the rules of the dataset's owner."""
    owners = F.broadcast(owners_frame(rules.sparkSession))
    limits = rules.where(F.col("metric_type").isin(*METRICS.values()) & F.col("country_code").isNotNull())
    return (
        limits.join(owners, ["pipeline", "module"])
        .groupBy(*more, "dataset", F.col("country_code").alias("country"), "metric_type")
        .agg(F.max("threshold").alias("limit"))
    )


def with_threshold(changes: DataFrame, limits: DataFrame, name: str = "threshold", *more: str) -> DataFrame:
    """Add each change's threshold; the default where no rule gives one."""
    joined = changes.join(limits, [*more, "dataset", "country", "metric_type"], "left")
    return joined.withColumn(name, F.coalesce("limit", F.lit(DEFAULT_THRESHOLD)).cast(THRESHOLD_TYPE)).drop("limit")


def exceeds(threshold: str = "threshold") -> Column:
    """Whether a change breaches; a NULL percent never does."""
    return F.coalesce(F.abs("pct_change") > F.col(threshold), F.lit(False))


def monthly_alerts(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Every metric of every group, dataset and month that moved by more than its threshold."""
    changes = metric_changes(paired_months(owned_rows(facts)))
    return with_threshold(changes, owner_limits(rules)).where(exceeds())


def alert_review_ledger(facts: DataFrame, rules: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every alert with its number of reviews and the latest verdict given.

    Reviews without a verdict count, but give none.  Reviews of groups without an alert are left out.
    """
    has_verdict = F.col("verdict").isNotNull()
    given = F.when(has_verdict, F.struct("verdict", "is_issue"))
    reviewed = reviews.groupBy(
        F.col("dataset").alias("r_dataset"),
        F.col("current_period").alias("r_period"),
        F.col("country").alias("r_country"),
        F.col("site").alias("r_site"),
        F.col("metric").alias("r_metric"),
    ).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.max_by(given, F.when(has_verdict, F.struct("reviewed_at", "review_id"))).alias("latest"),
    )
    alerts = monthly_alerts(facts, rules).withColumn("period", label_of("idx"))
    same = (
        (F.col("dataset") == F.col("r_dataset"))
        & (F.col("period") == F.col("r_period"))
        & (F.col("country") == F.col("r_country"))
        & F.col("site").eqNullSafe(F.col("r_site"))
        & (F.col("metric") == F.col("r_metric"))
    )
    return alerts.join(reviewed, same, "left").select(
        "dataset",
        "period",
        *GROUP,
        "metric",
        "pct_change",
        "threshold",
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
        F.col("latest.verdict").alias("verdict"),
        F.col("latest.is_issue").alias("is_issue"),
    )


def thresholds_from_verdicts(ledger: DataFrame) -> DataFrame:
    """The highest whole-percent threshold per country and metric that still raises every confirmed issue.

    Also counts the dismissed alerts and how many of them it would silence.
    """
    keys = ["dataset", "country", "metric"]
    size = F.abs("pct_change")
    # Alerts of one size share a row, so the largest country is no burden either.
    sizes = ledger.where("is_issue is not null").groupBy(*keys, size.alias("size")).agg(
        F.count_if("is_issue").alias("issues"), F.count_if(~F.col("is_issue")).alias("dismissed")
    )
    smallest = sizes.where("issues > 0").groupBy(*keys).agg(F.min("size").alias("smallest"))
    suggested = (F.ceil("smallest") - 1).cast("long")
    return (
        sizes.join(smallest.withColumn("suggested_threshold", suggested), keys)
        .groupBy(*keys, "suggested_threshold")
        .agg(
            F.sum("issues").alias("issues"),
            F.sum("dismissed").alias("dismissed"),
            F.sum(F.when(F.col("size") <= F.col("suggested_threshold"), F.col("dismissed")).otherwise(0)).alias("silenced"),
        )
    )


def breach_incidents(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Runs of consecutive months in which a group breaches, as one incident each.

    An incident is open while it lasts to the latest checked month of its dataset.
    """
    paired = paired_months(owned_rows(facts))
    latest = paired.groupBy(F.col("dataset").alias("d")).agg(F.max("idx").alias("latest"))
    changes = with_threshold(metric_changes(paired), owner_limits(rules))
    months = changes.where(exceeds()).select("dataset", *GROUP, "idx").distinct()
    # Month less rank stays the same along a run; a group has at most one row a month.
    rank = F.row_number().over(Window.partitionBy("dataset", *GROUP).orderBy("idx"))
    runs = (
        months.withColumn("run", F.col("idx") - rank)
        .groupBy("dataset", *GROUP, "run")
        .agg(F.min("idx").alias("first"), F.max("idx").alias("last"), F.count(F.lit(1)).cast("int").alias("months"))
    )
    return runs.join(latest, F.col("dataset") == F.col("d")).select(
        "dataset",
        *GROUP,
        label_of("first").alias("first_month"),
        label_of("last").alias("last_month"),
        "months",
        (F.col("last") == F.col("latest")).alias("is_open"),
    )


def restated_verdicts(facts: DataFrame, manifest: DataFrame, rules: DataFrame) -> DataFrame:
    """Groups whose monthly verdict changed through replacement deliveries.

    The table is taken in two states, before any replacement and as it is now, with the latest
    version of each row in each.  ``withdrawn`` breaches only counted before, ``raised`` ones only now.
    """
    replaced = broadcast_if_bounded(
        manifest.where("status = 'replacement'").select("delivery_id", F.lit(True).alias("replacement"))
    )
    # Memo texts are no part of this: only what the check needs is compared and shuffled.
    values = F.struct("dataset", "period", *GROUP, *METRICS)
    first = F.col("replacement").isNull()
    versions = (
        facts.select("row_id", "loaded_at", "delivery_id", "dataset", "period", *GROUP, *METRICS)
        .join(replaced, "delivery_id", "left")
        .groupBy("row_id")
        .agg(
            F.max_by(F.when(first, values), F.when(first, version_key())).alias("original"),
            F.max_by(values, version_key()).alias("final"),
        )
    )
    states = versions.select(
        F.explode(F.create_map(F.lit("original"), F.col("original"), F.lit("final"), F.col("final"))).alias("state", "row")
    ).select("state", "row.*")
    changes = metric_changes(paired_months(owned_rows(states, "state"), "state"), "state")
    breaching = with_threshold(changes, owner_limits(rules)).where(exceeds())
    verdicts = breaching.groupBy("dataset", "idx", *GROUP).agg(F.min("state").alias("one"), F.max("state").alias("other"))
    return verdicts.where("one = other").select(
        "dataset",
        label_of("idx").alias("period"),
        *GROUP,
        F.when(F.col("one") == "original", "withdrawn").otherwise("raised").alias("change"),
    )


def breach_data_defects(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """For every breaching group, which repair of the stored rows makes its alert go away.

    Repairs: ``repeats`` counts copies of a row once, ``versions`` keeps the latest version of each row,
    ``spelling`` puts country codes in their normal form, ``all`` does the last two.  A repair clears an alert when
    the group no longer breaches or has no rows left; under the last two, the group with the normal code is meant.
    """
    # All versions of a row meet in one task, which then finds copies and the latest version; memo texts take no part.
    values = F.struct("dataset", "period", *GROUP, *METRICS)
    versions = facts.repartition("row_id").groupBy("row_id", "delivery_id").agg(
        F.max("loaded_at").alias("loaded_at"), F.max(values).alias("row"), F.count(F.lit(1)).alias("copies")
    )
    newest = version_key().eqNullSafe(F.max(version_key()).over(Window.partitionBy("row_id")))
    rows = owned_rows(versions.select("copies", newest.alias("newest"), "row.*"), "copies", "newest")
    # Each group is summed under every way of counting its rows before it is spread over the repairs.
    counted = {"stored": F.col("copies"), "repeats": F.lit(1), "versions": F.when(F.col("newest"), 1)}
    sums = rows.groupBy("dataset", "idx", *GROUP).agg(
        F.max("newest").alias("has_newest"),
        *[F.struct(*[F.sum(F.col(m) * times).alias(m) for m in METRICS]).alias(name) for name, times in counted.items()],
    )
    normal = normalized_country("country")
    states = [
        ("stored", F.col("country"), "stored"),
        ("repeats", F.col("country"), "repeats"),
        ("versions", F.col("country"), "versions"),
        ("spelling", normal, "stored"),
        ("all", normal, "versions"),
    ]
    repaired = F.array(
        *[
            F.struct(F.lit(state).alias("state"), country.alias("country"), F.lit(how).alias("how"), F.col(how).alias("sums"))
            for state, country, how in states
        ]
    )
    spread = sums.select("dataset", "idx", "site", "has_newest", F.inline(repaired)).where("how != 'versions' or has_newest")
    # At most one row per month and dataset with an owner, however many rows are stored.
    months = F.broadcast(paired_months(owned_rows(facts)).select("dataset", "idx").distinct())
    paired = paired_months(spread.select("state", "dataset", "idx", *GROUP, "sums.*"), "state", months=months)
    changes = metric_changes(paired, "state")
    breaching = with_threshold(changes, owner_limits(rules)).where(exceeds())
    flags = [F.max(F.col("state") == name).alias(name) for name, *_ in states]
    groups = breaching.groupBy("dataset", "idx", *GROUP).agg(*flags)
    spelled = groups.select(
        *[F.col(name).alias(f"n_{name}") for name in ("dataset", "idx", *GROUP)], F.col("spelling").alias("s"), F.col("all").alias("a")
    )
    same = [
        F.col("dataset") == F.col("n_dataset"),
        F.col("idx") == F.col("n_idx"),
        normalized_country(F.col("country")).eqNullSafe(F.col("n_country")),
        F.col("site").eqNullSafe(F.col("n_site")),
    ]

    def cleared(still: str, repair: str) -> Column:
        return (~F.coalesce(still, F.lit(False))).alias(f"cleared_by_{repair}")

    return groups.where("stored").join(spelled, same, "left").select(
        "dataset",
        label_of("idx").alias("period"),
        *GROUP,
        cleared("repeats", "repeats"),
        cleared("versions", "versions"),
        cleared("s", "spelling"),
        cleared("a", "all"),
    )


def rule_change_replay(facts: DataFrame, in_force: DataFrame, newest: DataFrame) -> DataFrame:
    """Monthly verdicts under the rules of their time and under the newest ones, where either breaches.

    ``in_force`` has the rule columns and the period they hold for, ``newest`` the rule columns.
    """
    changes = metric_changes(paired_months(owned_rows(facts)))
    then = owner_limits(in_force.withColumn("idx", month_index("period")), "idx")
    both = with_threshold(with_threshold(changes, then, "then", "idx"), owner_limits(newest), "now")
    return (
        both.groupBy("dataset", "idx", *GROUP)
        .agg(F.max(exceeds("then")).alias("breached_then"), F.max(exceeds("now")).alias("breached_now"))
        .where("breached_then or breached_now")
        .select("dataset", label_of("idx").alias("period"), *GROUP, "breached_then", "breached_now")
    )


def rate_volume_split(facts: DataFrame) -> DataFrame:
    """Monthly change of each group's amount, split into what units and what the amount per unit explain.

    The volume effect is the change in units at the old rate, exact and rounded once, half away from
    zero.  Without units above 0 in both months there is no rate, and both effects are NULL.
    """
    rows = facts.where(is_well_formed("period")).select("dataset", month_index("period").alias("idx"), *GROUP, *METRICS)
    zero = F.lit(0).cast("decimal(28,2)")

    def cents(column: str) -> Column:
        return (F.coalesce(column, zero) * 100).cast("decimal(38,0)")

    amount, before = cents("amount_current"), cents("amount_previous")
    units, units_before = cents("units_current"), cents("units_previous")
    change, moved = amount - before, (units - units_before) * before
    twice = 2 * F.abs(moved) + units_before
    whole = F.try_divide(twice - F.try_mod(twice, 2 * units_before), 2 * units_before).cast("decimal(38,0)")
    volume = F.when((units > 0) & (units_before > 0), whole * F.signum(moved).cast("int")).cast("decimal(38,0)")

    def money(value: Column, kind: str) -> Column:
        return (value.cast("decimal(36,0)") * F.lit("0.01").cast("decimal(2,2)")).cast(kind)

    return paired_months(rows).select(
        "dataset",
        label_of("idx").alias("period"),
        *GROUP,
        money(change, "decimal(29,2)").alias("amount_change"),
        money(volume, "decimal(38,2)").alias("volume_effect"),
        money(change - volume, "decimal(38,2)").alias("rate_effect"),
    )
