"""Readers for the project's stored tables and a shared scratch location."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from driftcheck.sources.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table under its declared schema.

    The schema is never inferred: a column of the wrong type makes the
    read fail instead of silently producing NULLs.
    """
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep durable state write under it.  A local
    session without the setting gets a fresh temporary folder.  On a cluster
    the setting is required, because executors would not see each other's
    local folders.
    """
    sc = spark.sparkContext
    current = sc.getConf().get("spark.checkpoint.dir", None)
    if not current:
        current = spark.conf.get(_LOCAL_KEY, None)
    if not current:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="driftcheck-")
        spark.conf.set(_LOCAL_KEY, current)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(current, "lineage"))
    return current


_LOCAL_KEY = "driftcheck.sharedDir"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), "runs", job, uuid.uuid4().hex)
