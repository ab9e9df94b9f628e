"""Streaming jobs run to the end of the delivered input.

Each job streams its table with an ``availableNow`` trigger, so it
processes everything delivered so far and stops.  Its result and checkpoint lie
in ``state``, by default the job's lasting folder for these tables: run again, it
resumes there and processes only new files.  A table that is a single file is
read anew once it is replaced.  The returned DataFrame reads the
stored result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from driftcheck.operators.curation import read_latest
from driftcheck.plans.allocation_checks import ALLOCATION_CHECK
from driftcheck.sources.schemas import ALLOCATION_FACTS, COMPUTE_USAGE
from driftcheck.sources.staging import state_dir
from driftcheck.sources.tables import read_table
from driftcheck.streaming import jobs

FACT_COLUMNS = [f.name for f in ALLOCATION_FACTS.fields]


def _dirs(spark: SparkSession, name: str, tables_dir: str, state: str | None, *inputs: str) -> tuple[str, str]:
    base = state or state_dir(spark, name, tables_dir, *inputs)
    return os.path.join(base, "output"), os.path.join(base, "checkpoint")


def stream_period_totals_job(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Running totals per dataset, period and country, dropping rows loaded over 60 days late."""
    output, checkpoint = _dirs(spark, "stream_period_totals", tables_dir, state, "allocation_facts")
    jobs.stream_period_totals(jobs.read_table_stream(spark, tables_dir, "allocation_facts"), output, checkpoint)
    return spark.read.parquet(output)


def stream_usage_totals_job(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Monthly compute totals per country and fleet, each usage id once."""
    output, checkpoint = _dirs(spark, "stream_usage_totals", tables_dir, state, "compute_usage")
    jobs.stream_usage_once(jobs.read_table_stream(spark, tables_dir, "compute_usage"), output, checkpoint)
    stored = StructType([COMPUTE_USAGE[name] for name in jobs.USAGE_COLUMNS])
    return jobs.usage_totals(spark.read.schema(stored).parquet(output))


def stream_dedup_facts_job(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Every distinct snapshot row once, as a streamed Parquet folder."""
    output, checkpoint = _dirs(spark, "stream_dedup_facts", tables_dir, state, "allocation_facts")
    jobs.stream_dedup_facts(jobs.read_table_stream(spark, tables_dir, "allocation_facts"), output, checkpoint)
    return spark.read.schema(ALLOCATION_FACTS).parquet(output).select(*FACT_COLUMNS)


def stream_snapshot_upsert_job(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """The curated snapshot table kept current by streamed upserts."""
    output, checkpoint = _dirs(spark, "stream_snapshot_upsert", tables_dir, state, "allocation_facts")
    jobs.stream_snapshot_upsert(jobs.read_table_stream(spark, tables_dir, "allocation_facts"), output, checkpoint)
    return read_latest(spark, output, ALLOCATION_FACTS)


def stream_breach_watch_job(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """The flagship breach table kept current as snapshot rows stream in."""
    output, checkpoint = _dirs(spark, "stream_breach_watch", tables_dir, state, "allocation_facts", "threshold_rules")
    rules = read_table(spark, tables_dir, "threshold_rules")
    stream = jobs.read_table_stream(spark, tables_dir, "allocation_facts")
    jobs.stream_breach_watch(stream, rules, ALLOCATION_CHECK, output, checkpoint)
    return spark.read.parquet(output)
