"""Tables that jobs store in the shared folder: intermediate results and lasting state."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftcheck.sources.tables import new_run_dir, read_table, shared_dir, table_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back.

    Later steps start from the files, so a lost executor costs only the tasks
    it ran and no step computes its input twice.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed_rows(df: DataFrame, name: str) -> DataFrame:
    """Stored rows of ``df`` as columns key, unique to each row, and row, a struct of its columns."""
    row = F.struct(*[F.col(f"`{column}`") for column in df.columns])
    return stored(df.select(F.monotonically_increasing_id().alias("key"), row.alias("row")), name)


def file_identity(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Length, modification time and row count of a table that is a single file; empty for a folder."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    status = path.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(path)
    if status.isDirectory():
        return ""
    return f"{name} {status.getLen()} {status.getModificationTime()} {read_table(spark, tables_dir, name).count()}"


def state_dir(spark: SparkSession, job: str, tables_dir: str, *inputs: str) -> str:
    """The lasting folder of ``job`` over the tables in ``tables_dir``.

    Every call with the same arguments names the same folder under the shared
    folder, so a job that is run again finds what it finished before.  ``inputs``
    names the tables whose rows the state depends on.  One that is a single file
    can only change by being replaced, and the job then starts anew in another
    folder.  One that is a folder grows by new files, and the job goes on.
    """
    parts = [tables_dir.rstrip("/"), *filter(None, (file_identity(spark, tables_dir, name) for name in inputs))]
    tables = hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "state", job, tables)
