"""Jobs over the queue of validation requests."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from driftcheck.operators import batch
from driftcheck.sources.staging import state_dir
from driftcheck.sources.tables import new_run_dir, read_table

SUMMARY_SCHEMA = "request_id bigint, status string, current_rows bigint, previous_rows bigint, breach_count bigint"


def _inputs(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "allocation_facts"),
        read_table(spark, tables_dir, "threshold_rules"),
        read_table(spark, tables_dir, "validation_requests"),
    )


def write_chunk(summary: DataFrame, breach_rows: DataFrame, output_dir: str) -> None:
    """Store the results of some requests: first their breach rows, then their summary.

    Both lie under one new chunk name.  A chunk without a summary was cut short
    and is not read.
    """
    chunk = f"chunk={uuid.uuid4().hex}"
    breach_rows.write.parquet(os.path.join(output_dir, "breach_rows", chunk))
    summary.coalesce(1).write.parquet(os.path.join(output_dir, "summary", chunk))


def _read_chunks(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(f"{schema}, chunk string").parquet(path)
    except AnalysisException:  # nothing is stored yet
        return spark.createDataFrame([], f"{schema}, chunk string")


def read_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """The stored summary rows under ``output_dir``; empty before the first chunk is stored."""
    return _read_chunks(spark, os.path.join(output_dir, "summary"), SUMMARY_SCHEMA).drop("chunk")


def read_breach_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """The stored breach rows of all finished requests."""
    finished = _read_chunks(spark, os.path.join(output_dir, "summary"), SUMMARY_SCHEMA).select("chunk").distinct()
    schema = (
        "request_id bigint, dimension_values array<string>, metric string, metric_type string, "
        "pct_change decimal(22,2), threshold decimal(22,2)"
    )
    rows = _read_chunks(spark, os.path.join(output_dir, "breach_rows"), schema)
    return rows.join(finished, "chunk", "left_semi").drop("chunk")


def validate_request_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome and counts of every queued request, from one scan of the facts."""
    facts, rules, requests = _inputs(spark, tables_dir)
    output_dir = new_run_dir(spark, "request_batch")
    write_chunk(*batch.run_request_batch(facts, rules, requests), output_dir)
    return read_summary(spark, output_dir)


def request_breach_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every breaching (group, metric) of every breached request, keyed by request."""
    facts, rules, requests = _inputs(spark, tables_dir)
    _, breach_rows = batch.run_request_batch(facts, rules, requests)
    return breach_rows


def request_lint_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of every queued request, found before any fact is read."""
    facts, rules, requests = _inputs(spark, tables_dir)
    return batch.lint_requests(requests, rules, facts.columns)


def resume_request_batch(
    facts: DataFrame,
    rules: DataFrame,
    requests: DataFrame,
    state: str,
    *,
    chunk_size: int = 25,
) -> DataFrame:
    """Run the request queue in chunks that survive a stop and a restart.

    Requests whose summary row is already stored under ``state`` are
    finished and skipped.  One scan of the facts sums what all others need.  They
    are then finished in chunks of ``chunk_size`` (by request id); a chunk cut
    short is redone by the next run.  Returns the stored summary.
    """
    spark = facts.sparkSession
    pending = requests.join(read_summary(spark, state).select("request_id"), "request_id", "left_anti")
    if pending.isEmpty():
        return read_summary(spark, state)
    staged, groups = batch.request_sums(facts, rules, pending)
    numbered = staged.withColumn(
        "_chunk", F.floor((F.row_number().over(Window.orderBy("request_id")) - 1) / F.lit(chunk_size))
    )
    # The queue is configuration sized: its chunk numbers are few.
    for row in numbered.select("_chunk").distinct().orderBy("_chunk").collect():
        own = numbered.where(F.col("_chunk") == row["_chunk"]).drop("_chunk")
        write_chunk(*batch.finish_requests(own, groups, rules), state)
    return read_summary(spark, state)


def resume_request_batch_job(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """The request queue run in restartable chunks to completion.

    Results lie in ``state``, by default the job's lasting folder for these tables.
    """
    facts, rules, requests = _inputs(spark, tables_dir)
    inputs = "allocation_facts", "threshold_rules", "validation_requests"
    state = state or state_dir(spark, "request_batch", tables_dir, *inputs)
    return resume_request_batch(facts, rules, requests, state)
