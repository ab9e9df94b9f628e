"""Delivered rule files: tab-separated ``pipeline, module, country_code,
metric_type, threshold`` lines without a header, in files named by date
(``thresholds_2025-01-01.tsv``).

Parsing is strict about shape and number format and never turns a bad
value into NULL: a malformed line goes to quarantine with its reason, or
stops the read in strict mode.  Lines are handled as a DataFrame, so the
same parser serves lines stored in a table and lines read from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftcheck.functions.change import THRESHOLD_TYPE
from driftcheck.functions.periods import period_start_date
from driftcheck.operators.joins import broadcast_if_bounded
from driftcheck.operators.rule_audits import RULE_KEY

FIELD_COUNT = 5
# \z is the very end of the text; $ would also match before a final line break.
NUMBER = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"


class MalformedRuleLine(ValueError):
    """A rule line that does not fit the declared five-column schema."""


def read_rule_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every rule file under ``path`` as ``(file_name, line_no, line)``.

    A rule file is configuration sized, so each file is read whole and
    split into numbered lines; files are spread over tasks.
    """
    files = spark.read.text(path, wholetext=True)
    named = files.select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
        F.split("value", "\n").alias("_lines"),
    )
    lines = named.select(
        "file_name",
        F.size("_lines").alias("_n"),
        F.posexplode("_lines").alias("pos", "line"),
    )
    # A final newline ends the last line; it does not start an empty one.
    trailing = (F.col("pos") == F.col("_n") - 1) & (F.col("line") == "")
    return lines.where(~trailing).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def _classified(lines: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    fields = F.split(text, "\t", -1)
    fifth = F.element_at(fields, FIELD_COUNT)
    skipped = (text == "") | text.startswith("#")
    reason = (
        F.when(skipped, F.lit("skipped"))
        .when(F.size(fields) != FIELD_COUNT, F.lit("field_count"))
        .when((fifth != "") & ~fifth.rlike(NUMBER), F.lit("bad_threshold"))
    )
    return lines.select("file_name", "line_no", "line", fields.alias("_fields"), reason.alias("_reason"))


def parse_rule_lines(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Typed rules from valid lines: ``file_name, line_no`` and the five declared columns.

    Text fields are kept exactly as written; an empty field is NULL.  The
    threshold is ``decimal(22,2)``, NULL only when its field is empty.  In
    strict mode the first malformed line (by file and line number) raises
    ``MalformedRuleLine``.
    """
    classified = _classified(lines)
    if strict:
        bad = (
            classified.where(F.col("_reason").isin("field_count", "bad_threshold"))
            .orderBy("file_name", "line_no")
            .select("file_name", "line_no", "_reason")
            .first()
        )
        if bad is not None:
            raise MalformedRuleLine(f"{bad['file_name']}:{bad['line_no']}: {bad['_reason']}")
    valid = classified.where(F.col("_reason").isNull())

    def field(i: int):
        value = F.element_at(F.col("_fields"), i)
        return F.when(value != "", value)

    return valid.select(
        "file_name",
        "line_no",
        *[field(i + 1).alias(name) for i, name in enumerate(RULE_KEY)],
        field(FIELD_COUNT).cast(THRESHOLD_TYPE).alias("threshold"),
    )


def quarantine_rule_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines with the reason each was rejected (``field_count`` or ``bad_threshold``)."""
    classified = _classified(lines)
    return classified.where(F.col("_reason").isin("field_count", "bad_threshold")).select(
        "file_name", "line_no", "line", F.col("_reason").alias("reason")
    )


def read_threshold_rules_tsv(spark: SparkSession, path: str, *, strict: bool = True) -> DataFrame:
    """The five declared rule columns from the rule files under ``path``."""
    return parse_rule_lines(read_rule_files(spark, path), strict=strict).select(
        *RULE_KEY, "threshold"
    )


def rule_version_diff(lines: DataFrame) -> DataFrame:
    """Rules added, removed or changed from each rule file to the next (by file name).

    Each file's value per key is its largest non-NULL threshold.  Every
    file's values are tagged once as the old side of its pair with the
    next file and once as the new side of its pair with the previous
    file; one aggregation per (pair, key) then tells the change apart, so
    no join between versions is needed and NULL keys compare equal.
    """
    rules = parse_rule_lines(lines)
    values = rules.groupBy("file_name", *RULE_KEY).agg(F.max("threshold").alias("value"))
    # Rule files are versions of configuration: their list is small.
    order = Window.orderBy("file_name")
    files = lines.select("file_name").distinct().select(
        "file_name", F.row_number().over(order).alias("idx")
    )
    files = files.withColumn("next_file", F.lead("file_name").over(order))
    files = files.withColumn("prev_file", F.lag("file_name").over(order))
    indexed = values.join(broadcast_if_bounded(files), "file_name")
    old_side = indexed.where(F.col("next_file").isNotNull()).select(
        F.col("file_name").alias("from_file"),
        F.col("next_file").alias("to_file"),
        *RULE_KEY,
        F.col("value").alias("old_value"),
        F.lit(None).cast(THRESHOLD_TYPE).alias("new_value"),
        F.lit(1).alias("in_old"),
        F.lit(0).alias("in_new"),
    )
    new_side = indexed.where(F.col("prev_file").isNotNull()).select(
        F.col("prev_file").alias("from_file"),
        F.col("file_name").alias("to_file"),
        *RULE_KEY,
        F.lit(None).cast(THRESHOLD_TYPE).alias("old_value"),
        F.col("value").alias("new_value"),
        F.lit(0).alias("in_old"),
        F.lit(1).alias("in_new"),
    )
    paired = old_side.unionByName(new_side).groupBy("from_file", "to_file", *RULE_KEY).agg(
        F.max("old_value").alias("old_threshold"),
        F.max("new_value").alias("new_threshold"),
        F.max("in_old").alias("in_old"),
        F.max("in_new").alias("in_new"),
    )
    change = (
        F.when(F.col("in_old") == 0, F.lit("added"))
        .when(F.col("in_new") == 0, F.lit("removed"))
        .when(~F.col("old_threshold").eqNullSafe(F.col("new_threshold")), F.lit("changed"))
    )
    return paired.select(
        "from_file", "to_file", *RULE_KEY, "old_threshold", "new_threshold", change.alias("change")
    ).where(F.col("change").isNotNull())



def dated_rule_files(lines: DataFrame) -> DataFrame:
    """``file_name`` and ``from_date`` of every rule file whose name ends in a valid date and ``.tsv``."""
    date = F.try_to_date(F.regexp_extract("file_name", r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.tsv\z", 1), "yyyy-MM-dd")
    return lines.select("file_name").distinct().withColumn("from_date", date).where("from_date is not null")


def effective_values(lines: DataFrame) -> DataFrame:
    """The value of every rule key in each file: its largest non-NULL threshold, NULL if it has none."""
    return parse_rule_lines(lines).groupBy("file_name", *RULE_KEY).agg(F.max("threshold").alias("threshold"))


def newest_rules(lines: DataFrame) -> DataFrame:
    """Rules of the file with the latest date; of several, the one last by name."""
    newest = dated_rule_files(lines).orderBy(F.desc("from_date"), F.desc("file_name")).limit(1).select("file_name")
    return effective_values(lines).join(F.broadcast(newest), "file_name", "left_semi").drop("file_name")


def rules_in_force(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Rules that hold for each period: those of the latest file dated on or before its first day.

    A file replaces all earlier ones, also for keys that it lacks.  Periods before
    the first file have no rows.  ``periods`` has the column period, without repeats.
    """
    # Periods and rule files are few; in the order of their dates, each period takes the last file before it.
    dates = periods.select("period", period_start_date("period").alias("on"), F.lit(None).cast("string").alias("file_name"))
    files = dated_rule_files(lines).select(F.lit(None).cast("string").alias("period"), F.col("from_date").alias("on"), "file_name")
    order = Window.orderBy("on", F.col("file_name").asc_nulls_last())
    latest = F.last("file_name", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    found = dates.unionByName(files).withColumn("source_file", latest).where("period is not null and source_file is not null")
    values = effective_values(lines).withColumnRenamed("file_name", "source_file")
    return values.join(broadcast_if_bounded(found.select("period", "source_file")), "source_file").select(
        "period", *RULE_KEY, "threshold", "source_file"
    )
