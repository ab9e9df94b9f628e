"""Curating snapshot rows: exact repeats and restated versions.

A restatement is a later delivery of an existing ``row_id`` with new
values.  The curated state keeps, per ``row_id``, the version with the
latest ``loaded_at``; among versions loaded at the same instant, the one
from the larger ``delivery_id``.  Rows equal in ``row_id`` and
``delivery_id`` are copies, so that choice is a whole row.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from driftcheck.operators.joins import broadcast_if_bounded
from driftcheck.sources.sinks import write_partitioned

VERSION_ORDER = ("loaded_at", "delivery_id")


def version_key() -> Column:
    """Ordering key of a row version: later load first, then larger delivery."""
    return F.struct(*[F.col(c) for c in VERSION_ORDER])


def latest_versions(facts: DataFrame, key: str = "row_id") -> DataFrame:
    """One row per ``key``: the latest version, all columns unchanged.

    One aggregation with ``max_by`` keeps one row per key and combines
    partially before the shuffle, so repeats and restated versions collapse
    on the map side.
    """
    columns = facts.columns
    picked = facts.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), version_key()).alias("_row")
    )
    return picked.select("_row.*")


def write_curated(curated: DataFrame, path: str, sizes: DataFrame | None = None) -> DataFrame:
    """Store the curated table partitioned by dataset and period, replacing any earlier run.

    ``sizes`` (``dataset, period, rows``; an upper bound such as the raw
    row counts) sets how many files each snapshot is written as; without
    it the counts are taken from ``curated``.  Returns a DataFrame over the
    stored rows, read under the curated schema so partition values stay
    strings.
    """
    if sizes is None:
        sizes = curated.groupBy("dataset", "period").agg(F.count(F.lit(1)).alias("rows"))
    write_partitioned(curated, path, ["dataset", "period"], sizes, spread_key="row_id")
    stored = curated.sparkSession.read.schema(curated.schema).parquet(path)
    return stored.select(*curated.columns)


def newest_rows(
    files: DataFrame, key: str = "row_id", extend: Callable[[DataFrame], DataFrame] | None = None, needs: Sequence[str] = ()
) -> DataFrame:
    """``latest_versions`` of a DataFrame that reads Parquet files.

    The latest version is found from the narrow version columns and the row's place in its
    file.  Whole rows are then only matched with those places, so wide columns such as memo text
    are shuffled once and never sorted or aggregated.

    ``extend`` can add columns to the latest versions.  It gets them before whole rows are matched, with
    their ``needs`` columns and their places, so its joins move narrow rows only.
    """
    place = ["_file", "_at"]
    placed = files.withColumns({"_file": F.xxhash64("_metadata.file_path"), "_at": F.col("_metadata.row_index")})
    latest = F.max(F.struct(*dict.fromkeys([*VERSION_ORDER, *place, *needs]))).alias("_latest")
    places = placed.groupBy(key).agg(latest).select(*[f"_latest.{name}" for name in [*place, *needs]])
    if extend is None:
        return placed.join(places.hint("shuffle_hash"), place, "left_semi").select(*files.columns)
    extended = extend(places).drop(*needs)
    added = [name for name in extended.columns if name not in place]
    return placed.join(extended.hint("shuffle_hash"), place).select(*files.columns, *added)


def add_versions(rows: DataFrame, table_path: str, part: int) -> None:
    """Store rows in their own folder of a table of versions; the same ``part`` replaces its folder only."""
    rows.write.mode("overwrite").parquet(os.path.join(table_path, f"part={part}"))


def read_latest(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """The newest version of every row in a table of versions; empty before anything is stored.

    The order in which versions were stored does not matter, and neither do repeats.
    """
    try:
        files = spark.read.schema(schema).parquet(table_path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return newest_rows(files).select(*schema.names)


def merge_restatements(
    facts: DataFrame,
    manifest: DataFrame,
    table_path: str,
    ledger_path: str,
) -> DataFrame:
    """Upsert deliveries into the stored curated table by ``row_id``; return the stored table.

    On the first run the table is built from the rows of ``complete`` and
    ``partial`` deliveries.  Every ``replacement`` delivery not yet listed
    in the ledger at ``ledger_path`` is then merged: a version replaces the
    stored one when it is newer (later ``loaded_at``, then larger
    ``delivery_id``), and a new ``row_id`` is inserted.

    Each delivery's rows lie in a folder of their own, and reading the table picks the
    newest version of each row.  So merging replacements together gives the same
    table as merging them in delivery order, and a merge that stopped midway is
    simply run again: it replaces the folders it left.  Merged delivery ids are
    appended to the ledger after their rows are stored.
    """
    spark = facts.sparkSession
    try:
        ledger = spark.read.schema("delivery_id bigint, status string").parquet(ledger_path)
    except AnalysisException:
        ledger = spark.createDataFrame([], "delivery_id bigint, status string")
    known = manifest.select("delivery_id", "status").join(ledger.select("delivery_id"), "delivery_id", "left_anti")
    base = known.where(F.col("status").isin("complete", "partial"))
    replacements = known.where(F.col("status") == "replacement")
    for deliveries in (base, replacements):
        pending = deliveries.persist()
        if pending.limit(1).count():
            # Manifest rows are few; broadcasting them keeps a delivery that holds a
            # large share of all rows from landing in one shuffle partition.
            ids = broadcast_if_bounded(pending.select("delivery_id"))
            rows = facts.join(ids, "delivery_id", "left_semi").select(*facts.columns)
            sizes = rows.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("rows"))
            write_partitioned(
                rows, table_path, ["delivery_id"], sizes, spread_key="row_id", options={"partitionOverwriteMode": "dynamic"}
            )
            pending.write.mode("append").parquet(ledger_path)
        pending.unpersist()
    return read_latest(spark, table_path, facts.schema)


def latest_versions_in(
    facts: DataFrame, dataset: str, periods: list[str], columns: list[str], key: str = "row_id"
) -> DataFrame:
    """The curated rows whose latest version belongs to ``dataset`` and one of ``periods``.

    Equal to ``latest_versions(facts)`` filtered to those snapshots, but the
    full-table step only reads the narrow version columns (key, load time,
    delivery, dataset, period): the winning delivery per key is found
    there, and only the target snapshots' rows (read with pushed-down
    filters) are joined to it.  Wide columns such as memo text are never
    shuffled, and only ``columns`` are returned.
    """
    winners = (
        facts.select(key, "loaded_at", "delivery_id", "dataset", "period")
        .groupBy(key)
        .agg(F.max_by(F.struct("delivery_id", "dataset", "period"), version_key()).alias("_w"))
        .where((F.col("_w.dataset") == F.lit(dataset)) & F.col("_w.period").isin(*periods))
        .select(key, F.col("_w.delivery_id").alias("delivery_id"))
    )
    targets = facts.where((F.col("dataset") == F.lit(dataset)) & F.col("period").isin(*periods))
    needed = list(dict.fromkeys([key, "delivery_id", *columns]))
    kept = targets.select(*needed).join(winners, [key, "delivery_id"], "left_semi")
    # Rows equal in key and delivery are copies: keep one of each.
    return kept.dropDuplicates([key, "delivery_id"]).select(*columns)
