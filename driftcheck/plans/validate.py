"""A guarded validation run.

Guards, first failure wins:

1. ``NO_MODULE_RULES``: no rule row has the pipeline and module.
2. ``NO_METRIC_RULES``: none of those rules has a requested metric type.
3. ``SCOPE_NOT_A_DIMENSION``: the scope column is not exactly a dimension.
4. ``CURRENT_EMPTY``: the filtered current snapshot has no row.
5. ``PREVIOUS_EMPTY``: the filtered previous snapshot has no row.

Then ``PASSED`` when no group breaches, else ``BREACHED``.  A breach is a
result, not an error.  Guards 1 to 3 look only at the rule table (one
small aggregation); the snapshots are then summed once, and guards 4 and
5, the breach table, the summary and the alert all reuse those sums, so
each snapshot is scanned once per run.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcheck.operators.compare import match_sides, side_sums
from driftcheck.operators.report import alert_row, render_table_text
from driftcheck.operators.rules import select_module_rules
from driftcheck.operators.snapshot import filter_period
from driftcheck.plans.check import breach_schema_like, breaches_from_totals
from driftcheck.spec import CheckSpec

# The wide rule table has one row per scope value of one module; below this
# many module rules it is broadcast, above it Spark chooses from sizes.
BROADCAST_RULE_LIMIT = 100_000

SUMMARY_SCHEMA = (
    "status string, module_rules bigint, metric_rules bigint, "
    "current_rows bigint, previous_rows bigint, breach_count bigint"
)


@dataclass
class ValidationRun:
    """The outputs of one run: breach table, one-row summary, one-row alert."""

    status: str
    breaches: DataFrame
    summary: DataFrame
    alert: DataFrame
    counts: dict
    _cached: list = field(default_factory=list, repr=False)

    def unpersist(self) -> None:
        for df in self._cached:
            df.unpersist()
        self._cached.clear()


def rule_counts(rules: DataFrame, spec: CheckSpec) -> tuple[int, int]:
    """Rows behind guards 1 and 2, counted in one pass over the rule table."""
    module = select_module_rules(rules, spec.pipeline, spec.module)
    row = module.agg(
        F.count(F.lit(1)).alias("module_rules"),
        F.count_if(F.col("metric_type").isin(spec.requested_types)).alias("metric_rules"),
    ).first()
    return int(row["module_rules"]), int(row["metric_rules"])


def run_parameters(spec: CheckSpec) -> list[tuple[str, str]]:
    """The echoed parameters of a run, in a fixed order."""
    return [
        ("dataset", spec.dataset or ""),
        ("pipeline", spec.pipeline),
        ("module", spec.module),
        ("dimensions", ",".join(spec.dimensions)),
        ("metrics", ",".join(spec.metric_names)),
        ("metric_types", ",".join(t for _, t in spec.metrics)),
        ("scope_column", spec.scope_column),
        ("filter", spec.where or ""),
        ("default_threshold", _plain_number(spec.default)),
        ("current_period", spec.current_label),
        ("previous_period", spec.previous_label),
    ]


def _plain_number(value) -> str:
    text = format(value, "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return text


def subject_line(spec: CheckSpec, status: str) -> str:
    what = f"{spec.pipeline}/{spec.module}"
    if spec.dataset:
        what += f" on {spec.dataset}"
    return f"[{status}] period check {what}: {spec.current_label} against {spec.previous_label}"


def _materialize(df: DataFrame, path: str | None, cached: list) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, or persist it when no path is given.

    A written table cuts the lineage: later actions read the stored rows
    instead of recomputing the plan, and survive the loss of executors.
    """
    if path is None:
        df = df.persist()
        cached.append(df)
        return df
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def validate_periods(
    current: DataFrame,
    previous: DataFrame,
    rules: DataFrame,
    spec: CheckSpec,
    *,
    output_dir: str | None = None,
) -> ValidationRun:
    """Run the guarded check; return breaches, summary and alert.

    When ``output_dir`` is given, the three tables are written under it as
    ``breaches``, ``summary`` and ``alert`` (replacing an earlier run in the
    same folder), the returned DataFrames read the stored rows and nothing
    stays cached.  Otherwise the results are cached until ``unpersist()``.
    """
    spark: SparkSession = current.sparkSession
    cached: list = []
    dims = list(spec.dimensions)
    module_rules, metric_rules = rule_counts(rules, spec)
    current_rows = previous_rows = None
    breach_count = 0
    breaches = None
    if module_rules == 0:
        status = "NO_MODULE_RULES"
    elif metric_rules == 0:
        status = "NO_METRIC_RULES"
    elif spec.scope_column not in spec.dimensions:
        status = "SCOPE_NOT_A_DIMENSION"
    else:
        summed = side_sums(
            filter_period(current, spec.where),
            filter_period(previous, spec.where),
            dims,
            spec.metric_names,
        ).persist()
        cached.append(summed)
        sizes = summed.agg(
            F.coalesce(F.sum("current_rows"), F.lit(0)).alias("c"),
            F.coalesce(F.sum("previous_rows"), F.lit(0)).alias("p"),
        ).first()
        current_rows, previous_rows = int(sizes["c"]), int(sizes["p"])
        if current_rows == 0:
            status = "CURRENT_EMPTY"
            # The run stops here, so the previous snapshot counts as not looked at.
            previous_rows = None
        elif previous_rows == 0:
            status = "PREVIOUS_EMPTY"
        else:
            totals = match_sides(
                summed,
                dims,
                spec.metric_names,
                null_safe_keys=spec.null_safe_keys,
                include_vanished=spec.include_vanished,
            )
            found = breaches_from_totals(
                totals,
                rules,
                spec,
                broadcast_rules=metric_rules <= BROADCAST_RULE_LIMIT,
                ordered=output_dir is None,
            )
            breaches = _materialize(found, _sub(output_dir, "breaches"), cached)
            breach_count = breaches.count()
            status = "BREACHED" if breach_count else "PASSED"
    if breaches is None:
        breaches = breach_schema_like(current, spec)
        if output_dir is not None:
            breaches = _materialize(breaches, _sub(output_dir, "breaches"), cached)
    summary = spark.createDataFrame(
        [(status, module_rules, metric_rules, current_rows, previous_rows, breach_count)],
        SUMMARY_SCHEMA,
    )
    text = render_table_text(breaches, dims) if status == "BREACHED" else None
    alert = alert_row(spark, status, subject_line(spec, status), run_parameters(spec), text)
    if output_dir is not None:
        summary = _materialize(summary, _sub(output_dir, "summary"), cached)
        alert = _materialize(alert, _sub(output_dir, "alert"), cached)
    if output_dir is not None:
        # Every output now reads stored rows; the cached sums are no longer needed.
        for df in cached:
            df.unpersist()
        cached = []
    counts = {
        "module_rules": module_rules,
        "metric_rules": metric_rules,
        "current_rows": current_rows,
        "previous_rows": previous_rows,
        "breach_count": breach_count,
    }
    return ValidationRun(status, breaches, summary, alert, counts, cached)


def _sub(base: str | None, name: str) -> str | None:
    return None if base is None else os.path.join(base, name)


def input_coverage(
    current: DataFrame, previous: DataFrame, rules: DataFrame, spec: CheckSpec
) -> DataFrame:
    """Rows behind the four data guards: ``(check_name, row_count, passed)``.

    Rule rows are counted on the rule table and snapshot rows after the
    spec's filter; one aggregation per input, unioned into four rows.
    """
    module = select_module_rules(rules, spec.pipeline, spec.module)
    rule_part = module.agg(
        F.count(F.lit(1)).alias("module_rules"),
        F.count_if(F.col("metric_type").isin(spec.requested_types)).alias("metric_rules"),
    )
    cur = filter_period(current, spec.where).agg(F.count(F.lit(1)).alias("current_rows"))
    prev = filter_period(previous, spec.where).agg(F.count(F.lit(1)).alias("previous_rows"))

    def unpivot(df: DataFrame, names: list[str]) -> DataFrame:
        return df.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(n).alias("check_name"), F.col(n).alias("row_count"))
                        for n in names
                    ]
                )
            )
        )

    rows = (
        unpivot(rule_part, ["module_rules", "metric_rules"])
        .unionByName(unpivot(cur, ["current_rows"]))
        .unionByName(unpivot(prev, ["previous_rows"]))
    )
    return rows.withColumn("passed", F.col("row_count") > 0)


def validate_period_files(
    spark: SparkSession,
    current_path: str,
    previous_path: str,
    rules_path: str,
    snapshot_schema,
    spec: CheckSpec,
    *,
    output_dir: str | None = None,
) -> ValidationRun:
    """The guarded run on delivered files: two snapshot folders and the rule files.

    Snapshots are headerless tab-separated text read under
    ``snapshot_schema``; rule files are read strictly, so a malformed rule
    line stops the run instead of turning into a NULL threshold.
    """
    from driftcheck.sources.rule_files import read_threshold_rules_tsv
    from driftcheck.sources.snapshot_text import read_snapshot_text

    rules = read_threshold_rules_tsv(spark, rules_path, strict=True)
    current = read_snapshot_text(spark, current_path, snapshot_schema)
    previous = read_snapshot_text(spark, previous_path, snapshot_schema)
    return validate_periods(current, previous, rules, spec, output_dir=output_dir)
