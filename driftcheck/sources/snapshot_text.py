"""Period snapshots delivered as headerless tab-separated text.

Reading is strict: the declared schema is applied (never inferred), a
value that does not fit its column stops the read (``FAILFAST``) instead
of becoming NULL, an empty field is NULL, and no quoting is interpreted,
so text is taken exactly as delivered, spaces included.  Any folder tree
of snapshot files can be read at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _text_options() -> dict:
    return {
        "sep": "\t",
        "header": "false",
        "quote": "",
        "escape": "",
        "nullValue": "",
        "timestampFormat": TIMESTAMP_FORMAT,
        "timeZone": "UTC",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def read_snapshot_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All snapshot files under ``path`` (any depth) as typed rows of ``schema``."""
    return (
        spark.read.schema(schema)
        .options(**_text_options())
        .option("mode", "FAILFAST")
        .option("enforceSchema", "true")
        .option("recursiveFileLookup", "true")
        .csv(path)
    )


def write_snapshot_text(snapshots: DataFrame, path: str, by: list[str]) -> None:
    """Write rows as headerless tab-separated text, one folder per snapshot (``by`` columns).

    Every line holds all columns in table order: the folder names repeat
    the snapshot key, the lines keep it too.
    """
    from pyspark.sql import functions as F

    from driftcheck.sources.sinks import write_partitioned

    keys = [f"_{c}" for c in by]
    keyed = snapshots.select("*", *[snapshots[c].alias(k) for c, k in zip(by, keys)])
    sizes = snapshots.groupBy(*[F.col(c).alias(k) for c, k in zip(by, keys)]).agg(F.count(F.lit(1)).alias("rows"))
    write_partitioned(keyed, path, keys, sizes, file_format="csv", options=_text_options())
