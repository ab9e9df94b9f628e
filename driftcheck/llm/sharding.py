"""Shards by jump consistent hashing.

A row's shard depends only on its key and the number of shards.  Appending a
shard moves rows only into the new one, and only the fraction it should hold.
No table of ring positions is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftcheck.llm.running_totals import with_offset


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards - 1`` of ``key`` by jump consistent hashing.

    The key walks over ever larger shard numbers: from shard b it jumps to
    floor((b + 1) / r), where r in (0, 1] is drawn from the hash of key and b.
    The last number below ``shards`` is its shard.  A longer walk starts with
    the shorter one, which is why rows only ever move into new shards.
    A NULL key is one more key value.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + 1) / F.lit(float(1 << 31))
        further = F.floor((state["next"] + 1) / draw)
        moved = F.struct(state["next"].alias("shard"), further.cast("long").alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(shards))
    return F.aggregate(steps, start, jump, lambda state: state["shard"].cast("int"))


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Place every document in a shard and number the rows of each shard without gaps.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law
    (``key``: doc_id and shard count decide), shard, slot (0, 1, ... within the
    shard, in order of a hash of doc_id and text) and grown_shard, the shard with one
    more shard.  A NULL text counts as empty.  Rows with NULL or equal doc_id
    share a shard; their texts spread them over the tasks that number the
    slots.  Only these narrow columns are shuffled, never the text.
    """
    binary = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = documents.select(
        "doc_id",
        (F.octet_length(binary) + 1).cast("long").alias("size"),
        F.crc32(binary).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
        F.xxhash64("doc_id", "text", F.lit("slot")).alias("_order"),
        F.lit(1).cast("long").alias("_one"),
    )
    return with_offset(placed, "shard", "_order", "_one", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
