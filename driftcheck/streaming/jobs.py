"""Structured Streaming jobs over delivered snapshot and usage rows.

Every job reads its table as a file stream (new delivery files are new
input), keeps its progress in a checkpoint folder, and writes its result
to a stored table whose content after a replayed micro-batch equals the
content after a single run: results are either a complete, small
aggregate rewritten as a whole, rows stored under their micro-batch's
number, or a merge that keeps the newest version of each key.  None of them
depends on arrival order or micro-batch sizes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from driftcheck.functions.change import exact_double_sum
from driftcheck.functions.periods import MICROS_PER_DAY, is_well_formed, micros, period_end_micros
from driftcheck.operators.compare import match_sides
from driftcheck.operators.curation import add_versions, latest_versions
from driftcheck.plans.check import breaches_from_totals
from driftcheck.sources.schemas import TABLES
from driftcheck.sources.sinks import write_partitioned
from driftcheck.spec import CheckSpec


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stored table as a file stream under its declared schema.

    ``<name>.parquet`` may be a folder of delivery files or a single file.  A
    stream needs a folder or a pattern, so the name is given as a pattern
    that matches nothing else.
    """
    reader = spark.readStream.schema(TABLES[name]).option("basePath", tables_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(tables_dir, f"{name}.parque[t]"))


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def accepted_rows(facts: DataFrame, max_days_late: int) -> DataFrame:
    """Rows with a well-formed period label loaded at most ``max_days_late`` after the period closed.

    A row-level rule: whether a row counts never depends on when it arrives.
    """
    limit = period_end_micros("period") + F.lit(max_days_late * MICROS_PER_DAY)
    return facts.where(is_well_formed("period") & (micros("loaded_at") <= limit))


def stream_period_totals(stream: DataFrame, output: str, checkpoint: str, max_days_late: int = 60) -> None:
    """Running row counts and amount totals per dataset, period and country.

    The state holds one row per (dataset, period, country); each
    micro-batch rewrites the complete, small result table.
    """
    totals = (
        accepted_rows(stream, max_days_late)
        .groupBy("dataset", "period", "country")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount"))
    )
    _run(totals.writeStream.outputMode("complete").foreachBatch(_overwrite(output)), checkpoint)


def stream_once(stream: DataFrame, keys: list[str], output: str, checkpoint: str) -> None:
    """Store each distinct row of a stream once; rows equal in ``keys`` are copies.

    The stored rows themselves are the memory of what came before, so no key is
    held by an executor between micro-batches.  Rows lie under the number of
    their micro-batch, and a replayed micro-batch replaces its own rows only.
    Below that they lie under their period, or ``other`` where its label is
    malformed.  Copies have the same period, so a micro-batch reads only the
    stored keys of the periods that it brings.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("month", F.when(is_well_formed("period"), F.col("period")).otherwise("other"))
        counts = rows.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
        sizes = counts.collect()  # one row per month
        fresh = rows.dropDuplicates(keys)
        seen_schema = StructType([batch.schema[key] for key in keys]).add("batch", "long").add("month", "string")
        try:
            seen = spark.read.schema(seen_schema).parquet(output)
        except AnalysisException:
            seen = None  # nothing is stored before the first micro-batch
        if seen is not None:
            earlier = seen.where((F.col("batch") < batch_id) & F.col("month").isin([row["month"] for row in sizes]))
            fresh = fresh.join(earlier.select(*keys), keys, "left_anti")
        write_partitioned(
            fresh.select(*batch.columns, "month"),
            os.path.join(output, f"batch={batch_id}"),
            ["month"],
            F.broadcast(spark.createDataFrame(sizes, counts.schema)),
            spread_key=keys[0],
        )

    _run(stream.writeStream.foreachBatch(append), checkpoint)


def stream_dedup_facts(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Each distinct snapshot row exactly once."""
    stream_once(stream, ["row_id", "delivery_id"], output, checkpoint)


USAGE_COLUMNS = ["usage_id", "period", "country", "fleet", "cost", "vcpu_hours"]


def usage_totals(once: DataFrame) -> DataFrame:
    """Monthly compute totals per country and fleet of usage rows that are stored once each."""
    return once.groupBy("period", "country", "fleet").agg(
        F.count(F.lit(1)).alias("usage_rows"),
        F.sum("cost").alias("cost"),
        exact_double_sum("vcpu_hours").alias("vcpu_hours"),
    )


def stream_usage_once(stream: DataFrame, output: str, checkpoint: str) -> None:
    """The columns that usage totals need, each usage id once."""
    stream_once(stream.select(*USAGE_COLUMNS), ["usage_id"], output, checkpoint)


def stream_snapshot_upsert(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep the curated snapshot table current: upsert every delivery by ``row_id``.

    Every micro-batch has a folder of its own, which a replay replaces.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        add_versions(latest_versions(batch), table_path, batch_id)

    _run(stream.writeStream.foreachBatch(upsert), checkpoint)


def stream_breach_watch(
    stream: DataFrame, rules: DataFrame, spec: CheckSpec, output: str, checkpoint: str
) -> None:
    """Keep the breach table of a check current as snapshot rows arrive.

    The state holds the per-group sums of both periods (one row per group);
    after each micro-batch the complete sums are turned into the breach
    table with the static rules, and the table is rewritten.
    """
    dims = list(spec.dimensions)
    rows = stream.where(
        (F.col("dataset") == F.lit(spec.dataset)) & F.col("period").isin(spec.current_label, spec.previous_label)
    )
    is_cur = F.col("period") == F.lit(spec.current_label)
    is_prev = F.col("period") == F.lit(spec.previous_label)
    sums = rows.groupBy(*dims).agg(
        *[F.sum(F.when(is_cur, F.col(m))).alias(f"{m}_current") for m in spec.metric_names],
        *[F.sum(F.when(is_prev, F.col(m))).alias(f"{m}_previous") for m in spec.metric_names],
        F.count_if(is_cur).alias("current_rows"),
        F.count_if(is_prev).alias("previous_rows"),
    )

    def refresh(batch: DataFrame, batch_id: int) -> None:
        totals = match_sides(
            batch,
            dims,
            spec.metric_names,
            null_safe_keys=spec.null_safe_keys,
            include_vanished=spec.include_vanished,
        )
        breaches_from_totals(totals, rules, spec, ordered=False).write.mode("overwrite").parquet(output)

    _run(sums.writeStream.outputMode("complete").foreachBatch(refresh), checkpoint)
