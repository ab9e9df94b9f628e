"""Writing partitioned tables with balanced tasks and files of a useful size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


ROWS_PER_FILE = 2_000_000


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_columns: list[str],
    sizes: DataFrame,
    *,
    spread_key: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
    file_format: str = "parquet",
    options: dict | None = None,
) -> None:
    """Write ``df`` partitioned by ``partition_columns``, replacing what is at ``path``.

    ``sizes`` gives a row count (``rows``) per partition value, an upper
    bound is enough.  Each partition value is spread over
    ``ceil(rows / rows_per_file)`` tasks by a hash of ``spread_key``, so a
    small partition becomes one file and a huge one many files written in
    parallel: no task holds a whole large partition, and no task scatters
    tiny files over every partition.  Without ``spread_key`` the hash is
    taken over all columns.
    """
    spread = F.xxhash64(F.col(spread_key)) if spread_key else F.xxhash64(*[F.col(c) for c in df.columns])
    fanout = sizes.select(
        *partition_columns,
        F.greatest(F.lit(1), F.ceil(F.col("rows") / F.lit(rows_per_file))).cast("int").alias("_fanout"),
    )
    # One row per partition value: adaptive execution broadcasts it once
    # its measured size is small.
    salted = df.join(fanout, partition_columns, "left").withColumn(
        "_salt", F.pmod(spread, F.coalesce(F.col("_fanout"), F.lit(1)))
    )
    (
        salted.repartition(*[F.col(c) for c in partition_columns], F.col("_salt"))
        .drop("_fanout", "_salt")
        .write.mode("overwrite")
        .format(file_format)
        .options(**(options or {}))
        .partitionBy(*partition_columns)
        .save(path)
    )
