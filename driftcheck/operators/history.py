"""Month-by-month views of the snapshot history.

Comparisons between months are written as aggregations, not self-joins:
each monthly sum is sent to every target month that needs it (as the
current value, as last month's value, as part of a baseline), tagged with
its role, and one ``groupBy`` per target month puts the pieces together.
This keeps one shuffle per query, compares NULL keys as equal where the
definition wants that, and never pairs rows of one group with each other.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftcheck.functions.change import exact_percent_change
from driftcheck.functions.periods import is_well_formed, label_of, month_index, month_index_of

def _zero() -> Column:
    return F.lit(0).cast("decimal(28,2)")


def monthly_sums(facts: DataFrame, keys: list[str], metric: str = "amount") -> DataFrame:
    """``keys``, ``idx`` (month index) and ``amount``: the month's sum, 0 when all values are NULL.

    Only rows with a well-formed period label count.
    """
    rows = facts.where(is_well_formed("period")).select(*keys, month_index("period").alias("idx"), metric)
    return rows.groupBy(*keys, "idx").agg(F.coalesce(F.sum(metric), _zero()).alias("amount"))


def _targets(offsets: list[tuple[int, str]]) -> Column:
    """An array of (shift, role) structs to explode a monthly sum into its targets."""
    return F.array(*[F.struct(F.lit(s).alias("shift"), F.lit(r).alias("role")) for s, r in offsets])


def month_over_month_series(facts: DataFrame, keys: list[str], first_period: str) -> DataFrame:
    """Monthly amount with last month's amount and the percent change.

    ``previous_amount`` is 0 when last month has no rows and NULL for the
    first month of the history (``first_period``).
    """
    sums = monthly_sums(facts, keys)
    spread = sums.select(*keys, "idx", "amount", F.explode(_targets([(0, "cur"), (1, "prev")])).alias("t"))
    target = F.col("idx") + F.col("t.shift")
    grouped = spread.groupBy(*keys, target.alias("idx")).agg(
        F.max(F.when(F.col("t.role") == "cur", F.lit(1))).alias("_has_cur"),
        F.sum(F.when(F.col("t.role") == "cur", F.col("amount"))).cast("decimal(28,2)").alias("amount"),
        F.coalesce(F.sum(F.when(F.col("t.role") == "prev", F.col("amount"))), _zero()).alias("_prev"),
    )
    start = month_index_of(first_period)
    previous = F.when(F.col("idx") > F.lit(start), F.col("_prev"))
    out = grouped.where(F.col("_has_cur") == 1).select(
        *keys,
        label_of("idx").alias("period"),
        "amount",
        previous.cast("decimal(28,2)").alias("previous_amount"),
    )
    return out.withColumn(
        "pct_change",
        F.when(F.col("previous_amount").isNotNull(), exact_percent_change("amount", "previous_amount")),
    )


def year_over_year_change(facts: DataFrame, keys: list[str], year: int) -> DataFrame:
    """Each month of ``year`` against the same month a year before, one aggregation."""
    rows = facts.where(is_well_formed("period")).select(*keys, month_index("period").alias("idx"), "amount")
    this_year = F.floor(F.col("idx") / 12) == year
    last_year = F.floor(F.col("idx") / 12) == year - 1
    tagged = rows.where(this_year | last_year).select(
        *keys,
        F.when(this_year, F.col("idx")).otherwise(F.col("idx") + 12).alias("target"),
        F.when(this_year, F.col("amount")).alias("_cur"),
        F.when(last_year, F.col("amount")).alias("_prev"),
    )
    grouped = tagged.groupBy(*keys, "target").agg(
        F.coalesce(F.sum("_cur"), _zero()).alias("amount"),
        F.coalesce(F.sum("_prev"), _zero()).alias("amount_year_before"),
    )
    return grouped.select(
        *keys,
        label_of("target").alias("period"),
        "amount",
        "amount_year_before",
        exact_percent_change("amount", "amount_year_before").alias("pct_change"),
    )


def rolling_baseline_change(
    facts: DataFrame, keys: list[str], first_period: str, last_period: str, window: int = 3
) -> DataFrame:
    """Each month against the exact mean of its ``window`` preceding monthly sums."""
    sums = monthly_sums(facts, keys)
    offsets = [(0, "cur")] + [(k, "base") for k in range(1, window + 1)]
    spread = sums.select(*keys, "idx", "amount", F.explode(_targets(offsets)).alias("t"))
    target = F.col("idx") + F.col("t.shift")
    lo, hi = month_index_of(first_period), month_index_of(last_period)
    grouped = (
        spread.where(target.between(lo, hi))
        .groupBy(*keys, target.alias("idx"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("t.role") == "cur", F.col("amount"))), _zero())
            .cast("decimal(28,2)")
            .alias("amount"),
            F.coalesce(F.sum(F.when(F.col("t.role") == "base", F.col("amount"))), _zero()).alias("_base_sum"),
        )
    )
    # A sum of cents divided by 3 is never a half cent, so rounding the
    # bounded-scale quotient is exact here.
    baseline = F.round(F.col("_base_sum") / F.lit(window), 2).cast("decimal(28,2)")
    return grouped.select(
        *keys, label_of("idx").alias("period"), "amount", baseline.alias("baseline")
    ).withColumn("pct_change", exact_percent_change("amount", "baseline"))


def new_and_vanished_groups(
    facts: DataFrame, keys: list[str], group: list[str], first_period: str, last_period: str
) -> DataFrame:
    """Groups present in a month but not the month before (``new``), and the reverse (``vanished``)."""
    present = (
        facts.where(is_well_formed("period"))
        .select(*keys, *group, month_index("period").alias("idx"))
        .distinct()
    )
    spread = present.select(*keys, *group, "idx", F.explode(_targets([(0, "cur"), (1, "prev")])).alias("t"))
    lo, hi = month_index_of(first_period), month_index_of(last_period)
    target = F.col("idx") + F.col("t.shift")
    flags = (
        spread.where(target.between(lo, hi))
        .groupBy(*keys, target.alias("idx"), *group)
        .agg(
            F.max(F.col("t.role") == "cur").alias("_cur"),
            F.max(F.col("t.role") == "prev").alias("_prev"),
        )
    )
    change = F.when(F.col("_cur") & ~F.col("_prev"), F.lit("new")).when(
        F.col("_prev") & ~F.col("_cur"), F.lit("vanished")
    )
    return flags.select(*keys, label_of("idx").alias("current_period"), *group, change.alias("change")).where(
        F.col("change").isNotNull()
    )


def group_month_changes(
    facts: DataFrame, group: list[str], first_period: str, last_period: str
) -> DataFrame:
    """Per group and month with rows: amount, last month's amount (0 if none) and percent change.

    A group with a NULL key matches nothing, so its previous amount is 0.
    """
    from functools import reduce
    from operator import or_

    sums = monthly_sums(facts, group)
    spread = sums.select(*group, "idx", "amount", F.explode(_targets([(0, "cur"), (1, "prev")])).alias("t"))
    lo, hi = month_index_of(first_period), month_index_of(last_period)
    target = F.col("idx") + F.col("t.shift")
    grouped = (
        spread.where(target.between(lo, hi))
        .groupBy(*group, target.alias("idx"))
        .agg(
            F.max(F.when(F.col("t.role") == "cur", F.lit(1))).alias("_has_cur"),
            F.sum(F.when(F.col("t.role") == "cur", F.col("amount"))).cast("decimal(28,2)").alias("amount"),
            F.coalesce(F.sum(F.when(F.col("t.role") == "prev", F.col("amount"))), _zero()).alias("_prev"),
        )
    )
    null_key = reduce(or_, [F.col(g).isNull() for g in group])
    previous = F.when(null_key, _zero()).otherwise(F.col("_prev")).cast("decimal(28,2)")
    return grouped.where(F.col("_has_cur") == 1).select(
        *group,
        "idx",
        "amount",
        previous.alias("previous_amount"),
        exact_percent_change("amount", previous).alias("pct_change"),
    )


def cost_thresholds(rules: DataFrame, pipeline: str, module: str) -> DataFrame:
    """``country`` and ``cost_threshold``: the largest non-NULL Cost rule of one module."""
    selected = rules.where(
        (F.col("pipeline") == F.lit(pipeline))
        & (F.col("module") == F.lit(module))
        & (F.col("metric_type") == F.lit("Cost"))
    )
    return selected.groupBy(F.col("country_code").alias("_country")).agg(
        F.max("threshold").alias("_threshold")
    )


def breach_months(
    changes: DataFrame, rules: DataFrame, pipeline: str, module: str, default: Decimal | int
) -> DataFrame:
    """The (group, month) rows of ``group_month_changes`` whose amount breached its Cost threshold."""
    limits = cost_thresholds(rules, pipeline, module)
    joined = changes.join(limits, changes["country"] == limits["_country"], "left")
    threshold = F.coalesce(F.col("_threshold"), F.lit(Decimal(str(default))).cast("decimal(22,2)"))
    return joined.where(F.coalesce(F.abs(F.col("pct_change")) > threshold, F.lit(False))).drop(
        "_country", "_threshold"
    )


def breach_history(breaches: DataFrame, group: list[str]) -> DataFrame:
    """Per group: number of breaching months, first and last."""
    return breaches.groupBy(*group).agg(
        F.count(F.lit(1)).cast("int").alias("breaches"),
        label_of(F.min("idx")).alias("first_breach"),
        label_of(F.max("idx")).alias("last_breach"),
    )


def breach_streaks(breaches: DataFrame, group: list[str]) -> DataFrame:
    """Per group: the longest run of consecutive breaching months (earliest among equals).

    Gaps and islands: within a group, month index minus row number is
    constant along a run of consecutive months.  The window holds one
    group's breaching months, at most one row per month.
    """
    w = Window.partitionBy(*group).orderBy("idx")
    islands = breaches.select(*group, "idx", (F.col("idx") - F.row_number().over(w)).alias("_island"))
    runs = islands.groupBy(*group, "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min("idx").alias("_start"), F.max("idx").alias("_end")
    )
    best = runs.groupBy(*group).agg(
        F.max_by(F.struct("_len", "_start", "_end"), F.struct(F.col("_len"), -F.col("_start"))).alias("_best")
    )
    return best.select(
        *group,
        F.col("_best._len").cast("int").alias("longest_streak"),
        label_of("_best._start").alias("streak_start"),
        label_of("_best._end").alias("streak_end"),
    )


def top_k_per_key(
    table: DataFrame, key: list[str], order: list[Column], k: int, rank_name: str = "rank", buckets: int = 64
) -> DataFrame:
    """The first ``k`` rows per ``key`` in ``order``, with their rank.

    Two steps keep any one key from landing whole in one task: rows are
    first cut to ``k`` per (key, hash bucket), then ranked per key among
    at most ``k * buckets`` survivors.
    """
    bucket = F.pmod(F.xxhash64(*[c for c in table.columns if c not in key]), F.lit(buckets))
    first = table.withColumn("_bucket", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy(*key, "_bucket").orderBy(*order))
    )
    survivors = first.where(F.col("_r") <= k).drop("_r", "_bucket")
    ranked = survivors.withColumn(rank_name, F.row_number().over(Window.partitionBy(*key).orderBy(*order)))
    return ranked.where(F.col(rank_name) <= k).withColumn(rank_name, F.col(rank_name).cast("int"))


def check_calendar(
    facts: DataFrame,
    rules: DataFrame,
    owners: DataFrame,
    dimensions: list[str],
    metric_types: list[tuple[str, str]],
    scope_column: str,
    first_period: str,
    last_period: str,
    default: Decimal | int,
) -> DataFrame:
    """The guarded check for every dataset and every consecutive month pair, in one plan.

    ``owners`` maps each dataset to the pipeline and module whose rules
    apply.  Per (dataset, month): status (as a single guarded run would
    give it), row counts of both months, current groups and breaching
    groups.  Each group's monthly sums are sent to their own month (as
    current) and to the next month (as previous), so all pairs come from
    one aggregation; months without rows still get a row from a calendar
    generated per dataset.
    """
    from functools import reduce
    from operator import or_

    metrics = [m for m, _ in metric_types]
    lo, hi = month_index_of(first_period), month_index_of(last_period)
    rows = facts.where(is_well_formed("period")).select(
        "dataset", *dimensions, month_index("period").alias("idx"), *metrics
    )
    monthly = rows.groupBy("dataset", *dimensions, "idx").agg(
        *[F.sum(m).alias(m) for m in metrics], F.count(F.lit(1)).alias("_n")
    )
    spread = monthly.select("*", F.explode(_targets([(0, "cur"), (1, "prev")])).alias("t"))
    target = F.col("idx") + F.col("t.shift")
    is_cur = F.col("t.role") == "cur"
    is_prev = F.col("t.role") == "prev"
    paired = (
        spread.where(target.between(lo, hi))
        .groupBy("dataset", *dimensions, target.alias("idx"))
        .agg(
            *[F.sum(F.when(is_cur, F.col(m))).alias(f"{m}_current") for m in metrics],
            *[F.sum(F.when(is_prev, F.col(m))).alias(f"{m}_previous") for m in metrics],
            F.coalesce(F.sum(F.when(is_cur, F.col("_n"))), F.lit(0)).alias("current_rows"),
            F.coalesce(F.sum(F.when(is_prev, F.col("_n"))), F.lit(0)).alias("previous_rows"),
        )
    )
    null_key = reduce(or_, [F.col(d).isNull() for d in dimensions])
    matched = (F.col("previous_rows") > 0) & ~null_key
    percents = paired.select(
        "dataset",
        scope_column,
        "idx",
        "current_rows",
        "previous_rows",
        *[
            exact_percent_change(f"{m}_current", F.when(matched, F.col(f"{m}_previous"))).alias(f"{m}_pct")
            for m in metrics
        ],
    )
    types = list(dict.fromkeys(t for _, t in metric_types))
    wide = (
        rules.where(F.col("metric_type").isin(*types))
        .groupBy("pipeline", "module", F.col("country_code").alias("_scope"))
        .agg(*[F.max(F.when(F.col("metric_type") == t, F.col("threshold"))).alias(f"_t_{t}") for t in types])
        .join(F.broadcast(owners), ["pipeline", "module"])
        .drop("pipeline", "module")
        .withColumnRenamed("dataset", "_dataset")
    )
    joined = percents.join(
        wide, (percents["dataset"] == wide["_dataset"]) & (percents[scope_column] == wide["_scope"]), "left"
    )
    fallback = F.lit(Decimal(str(default))).cast("decimal(22,2)")
    breach = reduce(
        or_,
        [
            F.coalesce(F.abs(F.col(f"{m}_pct")) > F.coalesce(F.col(f"_t_{t}"), fallback), F.lit(False))
            for m, t in metric_types
        ],
    )
    has_cur = F.col("current_rows") > 0
    per_month = joined.groupBy("dataset", "idx").agg(
        F.sum("current_rows").alias("current_rows"),
        F.sum("previous_rows").alias("previous_rows"),
        F.count_if(has_cur).alias("groups"),
        F.count_if(has_cur & breach).alias("breaching_groups"),
    )
    module_rules = rules.groupBy("pipeline", "module").agg(
        F.count(F.lit(1)).alias("_module_rules"),
        F.count_if(F.col("metric_type").isin(*types)).alias("_metric_rules"),
    )
    calendar = (
        owners.join(module_rules, ["pipeline", "module"], "left")
        .select(
            "dataset",
            F.coalesce(F.col("_module_rules"), F.lit(0)).alias("_module_rules"),
            F.coalesce(F.col("_metric_rules"), F.lit(0)).alias("_metric_rules"),
            F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("idx"),
        )
    )
    out = calendar.join(per_month, ["dataset", "idx"], "left")
    c_rows = F.coalesce(F.col("current_rows"), F.lit(0)).cast("bigint")
    p_rows = F.coalesce(F.col("previous_rows"), F.lit(0)).cast("bigint")
    breaching = F.coalesce(F.col("breaching_groups"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_module_rules") == 0, "NO_MODULE_RULES")
        .when(F.col("_metric_rules") == 0, "NO_METRIC_RULES")
        .when(c_rows == 0, "CURRENT_EMPTY")
        .when(p_rows == 0, "PREVIOUS_EMPTY")
        .when(breaching == 0, "PASSED")
        .otherwise("BREACHED")
    )
    ran = (F.col("_module_rules") > 0) & (F.col("_metric_rules") > 0)
    return out.select(
        "dataset",
        label_of("idx").alias("period"),
        status.alias("status"),
        F.when(ran, c_rows).alias("current_rows"),
        F.when(ran & (c_rows > 0), p_rows).alias("previous_rows"),
        F.coalesce(F.col("groups"), F.lit(0)).cast("bigint").alias("groups"),
        F.when(status == "BREACHED", breaching).otherwise(F.lit(0).cast("bigint")).alias("breaching_groups"),
    )
