"""Running many queued validation requests over one fact table at once.

Every request names its own dataset, periods, dimensions, metrics, types,
filter and default.  Instead of one plan (and one scan) per request, the
whole queue runs as one plan:

1. Each distinct filter text is compiled once into a boolean flag column that
   is evaluated only on the snapshots its requests ask for.  A filter that does
   not compile, or that raises an error on the data, only fails the requests
   that use it.
2. Requests that sum the same things share one leader.  Every leader becomes two
   (dataset, period, side) keys, equi-joined to the fact rows; the fact row
   carries the request's dimension values as an array and its metric values by
   position.  Only the snapshots in the queue are read.
3. One aggregation per (leader, dimension values) sums every metric
   position for both sides, with row counts.  These sums are stored.
4. Only then is the result exploded to one row per request and metric for the
   rule lookup, which joins on (pipeline, module, scope value, exact type).

A group whose dimension values hold a NULL never matches the previous
period, as in the single check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType
from pyspark.sql.utils import AnalysisException

from driftcheck.functions.change import THRESHOLD_TYPE, exact_percent_change
from driftcheck.sources.staging import stored

# Requests are broadcast to the fact scan in blocks of about this many; a longer
# queue takes one scan per block.
REQUEST_BLOCK = 50_000

# Status of a request whose filter or columns cannot be evaluated; the
# others are those of a single guarded run.
FAILED = "FAILED"


def _blank(col: Column) -> Column:
    return col.isNull() | col.rlike(r"^\s*$")


def rule_guards(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Per request: whether its module has rules and whether any has a requested type."""
    module_rules = rules.groupBy("pipeline", "module").agg(F.count(F.lit(1)).alias("_module_rules"))
    typed = (
        rules.select("pipeline", "module", F.col("metric_type").alias("_type"))
        .where(F.col("_type").isNotNull())
        .distinct()
    )
    wanted = requests.select(
        "request_id", "pipeline", "module", F.explode_outer(F.array_distinct("metric_types")).alias("_type")
    )
    has_typed = (
        wanted.join(typed, ["pipeline", "module", "_type"], "inner")
        .groupBy("request_id")
        .agg(F.lit(True).alias("_has_metric_rules"))
    )
    out = requests.join(module_rules, ["pipeline", "module"], "left").join(has_typed, "request_id", "left")
    return out.withColumns(
        {
            "_has_module_rules": F.coalesce(F.col("_module_rules"), F.lit(0)) > 0,
            "_has_metric_rules": F.coalesce(F.col("_has_metric_rules"), F.lit(False)),
            "_scope_ok": F.array_contains("dimensions", F.col("scope_column")),
        }
    ).drop("_module_rules")


def compile_filters(facts: DataFrame, filters: list[str | None]) -> tuple[dict, dict]:
    """Flag columns for the distinct filter texts; blank texts keep every row.

    Returns ``{text: id}`` for filters that compile and ``{text: error}``
    for those that do not.
    """
    ids: dict = {}
    errors: dict = {}
    for text in filters:
        if text is None or not text.strip():
            continue
        try:
            facts.where(text).schema
        except (AnalysisException, PySparkException) as err:
            errors[text] = str(err).splitlines()[0]
            continue
        ids[text] = len(ids) + 1
    return ids, errors


def _filter_id(filter_col: Column, ids: dict) -> Column:
    """The flag id of a request's filter: 0 for blank, NULL for one that did not compile."""
    out = F.when(_blank(filter_col), F.lit(0))
    for text, i in ids.items():
        out = out.when(filter_col == F.lit(text), F.lit(i))
    return out


def request_sides(requests: DataFrame) -> DataFrame:
    """Two rows per runnable request: its current and previous (dataset, period) keys."""
    return requests.select(
        "request_id",
        "dataset",
        "dimensions",
        "metrics",
        "_filter_id",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("_side"), F.col("current_period").alias("period")),
                F.struct(F.lit(1).alias("_side"), F.col("previous_period").alias("period")),
            )
        ).alias("_s"),
    ).select("request_id", "dataset", "dimensions", "metrics", "_filter_id", "_s._side", "_s.period")


def in_snapshots(snapshots: set[tuple[str, str]]) -> Column:
    """Whether a fact row belongs to one of the (dataset, period) pairs."""
    by_dataset: dict[str, list[str]] = {}
    for dataset, period in sorted(snapshots):
        by_dataset.setdefault(dataset, []).append(period)
    tests = [(F.col("dataset") == dataset) & F.col("period").isin(periods) for dataset, periods in by_dataset.items()]
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def matched_rows(
    facts: DataFrame,
    sides: DataFrame,
    ids: dict,
    snapshots: dict[str, set[tuple[str, str]]],
    dimension_columns: list[str],
    metric_columns: list[str],
    max_metrics: int,
    max_dimensions: int = 1,
) -> DataFrame:
    """Fact rows paired with every request side they belong to.

    Output: ``request_id``, ``_side``, ``dimension_values`` (strings in the
    request's order) and ``_m1`` .. ``_mK`` (metric values by position).
    """
    def flag(text: str, number: int) -> Column:
        # The filter is evaluated only on its own snapshots.
        return F.when(in_snapshots(snapshots[text]), F.when(F.expr(text), F.lit(number)))

    flags = F.array(*[flag(text, number) for text, number in ids.items()], F.lit(0))
    dims_map = F.create_map(*[x for c in dimension_columns for x in (F.lit(c), F.col(c).cast("string"))])
    metric_map = F.create_map(*[x for c in metric_columns for x in (F.lit(c), F.col(c).cast("decimal(38,2)"))])
    flagged = facts.select(
        "dataset", "period", flags.alias("_flags"), dims_map.alias("_dims"), metric_map.alias("_mets")
    )
    joined = flagged.join(F.broadcast(sides), ["dataset", "period"]).where(F.array_contains("_flags", F.col("_filter_id")))
    return joined.select(
        "request_id",
        "_side",
        # Positional lookups stay in generated code (a lambda over the array would not).
        F.slice(
            F.array(
                *[
                    F.try_element_at(F.col("_dims"), F.try_element_at("dimensions", F.lit(i)))
                    for i in range(1, max_dimensions + 1)
                ]
            ),
            1,
            F.size("dimensions"),
        ).alias("dimension_values"),
        *[
            F.when(F.size("metrics") >= i, F.element_at(F.col("_mets"), F.element_at("metrics", i))).alias(f"_m{i}")
            for i in range(1, max_metrics + 1)
        ],
    )


def group_sums(rows: DataFrame, max_metrics: int) -> DataFrame:
    """Sums of every metric position per (request, dimension values) and side."""
    cur = F.col("_side") == 0
    prev = F.col("_side") == 1
    return rows.groupBy("request_id", "dimension_values").agg(
        *[F.sum(F.when(cur, F.col(f"_m{i}"))).alias(f"_c{i}") for i in range(1, max_metrics + 1)],
        *[F.sum(F.when(prev, F.col(f"_m{i}"))).alias(f"_p{i}") for i in range(1, max_metrics + 1)],
        F.count_if(cur).alias("_cur_rows"),
        F.count_if(prev).alias("_prev_rows"),
    )


def metric_changes(groups: DataFrame, requests: DataFrame, max_metrics: int) -> DataFrame:
    """One row per request, current group and metric: percent change and the scope value.

    ``groups`` holds the sums of leaders; ``requests`` names each one's ``_leader``.
    """
    current = groups.where(F.col("_cur_rows") > 0).withColumnRenamed("request_id", "_leader")
    null_key = F.exists("dimension_values", lambda v: v.isNull())
    matched = (F.col("_prev_rows") > 0) & ~null_key
    per_metric = current.select(
        "_leader",
        "dimension_values",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("pos"),
                        F.col(f"_c{i}").alias("c"),
                        F.when(matched, F.col(f"_p{i}")).alias("p"),
                    )
                    for i in range(1, max_metrics + 1)
                ]
            )
        ).alias("_x"),
    )
    info = requests.select(
        "request_id", "_leader", "pipeline", "module", "dimensions", "metrics", "metric_types", "scope_column",
        "default_threshold",
    )
    joined = per_metric.join(info, "_leader").where(
        F.col("_x.pos") <= F.size("metrics")
    )
    pos = F.col("_x.pos")
    return joined.select(
        "request_id",
        "pipeline",
        "module",
        "dimension_values",
        F.element_at("metrics", pos).alias("metric"),
        F.element_at("metric_types", pos).alias("metric_type"),
        F.element_at("dimension_values", F.array_position("dimensions", F.col("scope_column")).cast("int")).alias(
            "_scope_value"
        ),
        "default_threshold",
        exact_percent_change("_x.c", "_x.p").alias("pct_change"),
    )


def with_thresholds(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``threshold``: the largest non-NULL rule of the module, scope value and exact type, else the default."""
    limits = rules.groupBy(
        "pipeline", "module", F.col("country_code").alias("_scope_value"), "metric_type"
    ).agg(F.max("threshold").alias("_rule"))
    joined = changes.join(limits, ["pipeline", "module", "_scope_value", "metric_type"], "left")
    threshold = F.coalesce(F.col("_rule"), F.col("default_threshold").cast(THRESHOLD_TYPE)).cast(THRESHOLD_TYPE)
    return joined.withColumn("threshold", threshold).drop("_rule")


def breach_flags(checked: DataFrame) -> DataFrame:
    return checked.withColumn(
        "_breach", F.coalesce(F.abs(F.col("pct_change")) > F.col("threshold"), F.lit(False))
    )


def run_request_batch(
    facts: DataFrame, rules: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Summary per request and breach rows per (request, group, metric) for a request queue.

    Returns ``(summary, breach_rows)``; both lazy.  Summary columns:
    ``request_id, status, current_rows, previous_rows, breach_count``;
    requests whose filter or columns cannot be evaluated get ``FAILED``.
    """
    return finish_requests(*request_sums(facts, rules, requests), rules)


def request_sums(facts: DataFrame, rules: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The queue with its guard results, and the group sums of all its leaders, both stored.

    Facts are read once.  Should a filter raise an error on the data, each filter
    is tried alone, those at fault are set aside and the rest is read again.
    """
    # The queue is configuration: its distinct filters and snapshots become part of the plan.
    asked = requests.select(
        "filter_condition", "dataset", F.explode(F.array("current_period", "previous_period")).alias("period")
    ).distinct().collect()
    snapshots: dict[str, set[tuple[str, str]]] = {}
    for row in asked:
        snapshots.setdefault(row["filter_condition"], set()).add((row["dataset"], row["period"]))
    wanted = set().union(*snapshots.values())
    facts = facts.where(
        F.col("dataset").isin(sorted({dataset for dataset, _ in wanted}))
        & F.col("period").isin(sorted({period for _, period in wanted}))
    )
    ids, _ = compile_filters(facts, list(snapshots))
    guarded = rule_guards(requests, rules)
    try:
        return _request_sums(facts, guarded, requests, ids, snapshots)
    except PySparkException:
        sound = {text: number for text, number in ids.items() if _runs(facts, text, snapshots[text])}
        if len(sound) == len(ids):
            raise
        return _request_sums(facts, guarded, requests, sound, snapshots)


def _runs(facts: DataFrame, text: str, snapshots: set[tuple[str, str]]) -> bool:
    """Whether a filter can be evaluated on all rows of its snapshots."""
    try:
        facts.where(in_snapshots(snapshots)).agg(F.count_if(F.expr(text))).first()
    except PySparkException:
        return False
    return True


def _request_sums(
    facts: DataFrame, guarded: DataFrame, requests: DataFrame, ids: dict, snapshots: dict[str, set[tuple[str, str]]]
) -> tuple[DataFrame, DataFrame]:
    known = set(facts.columns)
    numeric = sorted(field.name for field in facts.schema if isinstance(field.dataType, NumericType))
    stats = requests.agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.size("metrics")).alias("k"),
        F.max(F.size("dimensions")).alias("d"),
        F.array_distinct(F.flatten(F.collect_set("dimensions"))).alias("dims"),
        F.array_distinct(F.flatten(F.collect_set("metrics"))).alias("mets"),
    ).first()
    max_metrics = max(int(stats["k"] or 0), 1)
    column_ok = (
        F.forall("dimensions", lambda c: c.isin(*sorted(known)))
        & F.forall("metrics", lambda c: c.isin(*numeric))
        & (F.size("metrics") == F.size("metric_types"))
    )
    same_sums = Window.partitionBy(
        "dataset", "current_period", "previous_period", "dimensions", "metrics", "_filter_id", "_runnable"
    )
    staged = (
        guarded.withColumn("_filter_id", _filter_id(F.col("filter_condition"), ids))
        .withColumn("_columns_ok", F.coalesce(column_ok, F.lit(False)))
        .withColumn(
            "_runnable",
            F.col("_has_module_rules")
            & F.col("_has_metric_rules")
            & F.col("_scope_ok")
            & F.col("_filter_id").isNotNull()
            & F.col("_columns_ok"),
        )
        .withColumn("_leader", F.min("request_id").over(same_sums))
    )
    staged = stored(staged, "staged_requests")
    leaders = staged.where(F.col("_runnable") & (F.col("_leader") == F.col("request_id")))
    # Only columns that some request names are carried with the fact rows.
    dimension_columns = sorted(set(stats["dims"] or []) & known)
    metric_columns = sorted(set(stats["mets"] or []) & set(numeric))
    blocks = -(-int(stats["n"]) // REQUEST_BLOCK) or 1
    rows = [
        matched_rows(
            facts,
            request_sides(leaders.where(F.pmod(F.xxhash64("request_id"), F.lit(blocks)) == block)),
            ids,
            snapshots,
            dimension_columns or [facts.columns[0]],
            metric_columns or numeric[:1],
            max_metrics,
            max_dimensions=max(int(stats["d"] or 0), 1),
        )
        for block in range(blocks)
    ]
    return staged, stored(group_sums(reduce(DataFrame.union, rows), max_metrics), "request_sums")


def finish_requests(staged: DataFrame, groups: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Summary and breach rows of the ``staged`` requests from stored group sums; reads no facts."""
    max_metrics = sum(1 for name in groups.columns if name.startswith("_c") and name[2:].isdigit())
    counts = groups.groupBy(F.col("request_id").alias("_leader")).agg(
        F.sum("_cur_rows").alias("_c_rows"), F.sum("_prev_rows").alias("_p_rows")
    )
    # One row per (request, group, metric) with its threshold and breach flag;
    # stored once because the summary and the breach rows both read it.
    changes = metric_changes(groups, staged.where("_runnable"), max_metrics)
    checked = stored(breach_flags(with_thresholds(changes, rules)), "checked_requests")
    breaching_groups = (
        checked.where("_breach").groupBy("request_id").agg(F.count_distinct("dimension_values").alias("_breaches"))
    )
    summary_in = staged.join(counts, "_leader", "left").join(breaching_groups, "request_id", "left")
    c_rows = F.coalesce(F.col("_c_rows"), F.lit(0)).cast("bigint")
    p_rows = F.coalesce(F.col("_p_rows"), F.lit(0)).cast("bigint")
    breaches = F.coalesce(F.col("_breaches"), F.lit(0)).cast("bigint")
    guards_pass = F.col("_has_module_rules") & F.col("_has_metric_rules") & F.col("_scope_ok")
    status = (
        F.when(~F.col("_has_module_rules"), "NO_MODULE_RULES")
        .when(~F.col("_has_metric_rules"), "NO_METRIC_RULES")
        .when(~F.col("_scope_ok"), "SCOPE_NOT_A_DIMENSION")
        .when(F.col("_filter_id").isNull() | ~F.col("_columns_ok"), FAILED)
        .when(c_rows == 0, "CURRENT_EMPTY")
        .when(p_rows == 0, "PREVIOUS_EMPTY")
        .when(breaches == 0, "PASSED")
        .otherwise("BREACHED")
    )
    ran = guards_pass & F.col("_filter_id").isNotNull() & F.col("_columns_ok")
    summary = summary_in.select(
        "request_id",
        status.alias("status"),
        F.when(ran, c_rows).alias("current_rows"),
        F.when(ran & (c_rows > 0), p_rows).alias("previous_rows"),
        F.when(status == "BREACHED", breaches).otherwise(F.lit(0).cast("bigint")).alias("breach_count"),
    )
    breached = summary.where(F.col("status") == "BREACHED").select("request_id")
    breach_rows = checked.where("_breach").join(breached, "request_id", "left_semi").select(
        "request_id", "dimension_values", "metric", "metric_type", "pct_change", "threshold"
    )
    return summary, breach_rows


LINT_CODES = (
    "no_module_rules",
    "no_metric_rules",
    "scope_not_dimension",
    "type_count",
    "unknown_type",
    "unknown_column",
    "blank_filter",
    "resubmitted",
)


def lint_requests(requests: DataFrame, rules: DataFrame, fact_columns: list[str]) -> DataFrame:
    """Problems of every queued request that would stop or distort its run, in a fixed order.

    ``resubmitted`` marks a request when an earlier-requested row has the
    same values in every column but ``request_id`` and ``requested_at``.
    """
    guarded = rule_guards(requests, rules)
    same = [c for c in requests.columns if c not in ("request_id", "requested_at")]
    first_asked = F.min("requested_at").over(Window.partitionBy(*same))
    standard = ["Cost", "Unit", "Hour"]
    checks = [
        ("no_module_rules", ~F.col("_has_module_rules")),
        ("no_metric_rules", F.col("_has_module_rules") & ~F.col("_has_metric_rules")),
        ("scope_not_dimension", ~F.coalesce(F.col("_scope_ok"), F.lit(False))),
        ("type_count", F.size("metrics") != F.size("metric_types")),
        ("unknown_type", F.exists("metric_types", lambda t: ~F.coalesce(t.isin(*standard), F.lit(False)))),
        (
            "unknown_column",
            F.exists(F.concat("dimensions", "metrics"), lambda c: ~F.coalesce(c.isin(*fact_columns), F.lit(False))),
        ),
        ("blank_filter", _blank(F.col("filter_condition"))),
        ("resubmitted", first_asked < F.col("requested_at")),
    ]
    problems = F.filter(
        F.array(*[F.when(F.coalesce(test, F.lit(False)), F.lit(code)) for code, test in checks]),
        lambda p: p.isNotNull(),
    )
    return guarded.select("request_id", problems.alias("problems"))
