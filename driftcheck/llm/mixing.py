"""Mix sources to target weights in equal blocks of words.

The mix has as many words as the input.  Sources share it by weight, but none
is repeated more than ``max_repeats`` times.  The shares become whole numbers of
equal blocks by the Sainte-Lague method, so every output shard gets the same
whole quota of blocks from each source.  A source's blocks are cut from its
documents in seeded random order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftcheck.llm.running_totals import with_offset
from driftcheck.sources.staging import stored
from driftcheck.llm.word_columns import word_count
from driftcheck.operators.joins import broadcast_if_bounded

# Blocks of one shard of the mix: at least this many, this many per source, and
# so many that the source with the smallest target gets about SMALLEST_QUOTA of them.
SHARD_BLOCKS = 10_000
BLOCKS_PER_SOURCE = 64
SMALLEST_QUOTA = 100


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int = 3) -> DataFrame:
    """Words wanted from each source: columns source, source_size, target.

    ``sizes`` has one row per source with its ``source_size``.  Sources in
    order of their name, NULL last, take the ``weights`` in turn.  A target
    stops at ``max_repeats`` times its source's size; the rest is shared by
    weight among the others until no target is above its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)
    limited = sizes.select(
        "source",
        "source_size",
        weight.alias("weight"),
        (F.col("source_size") * max_repeats).alias("limit"),
    ).withColumn("level", F.col("limit") / F.col("weight"))
    # With sources ordered by the level at which they reach their limit, the
    # common level is the largest one that holds once all earlier sources stopped.
    earlier = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    rising = limited.withColumn("common", left / open_weight)
    holds = F.when(F.col("common") <= F.col("level") * (1 + 1e-12), F.col("common"))
    level = F.coalesce(F.max(holds).over(everything), F.lit(0.0))
    return rising.withColumn("_common", level).select(
        "source",
        "source_size",
        F.least(F.col("weight") * F.col("_common"), F.col("limit").cast("double")).alias("target"),
    )


def block_quotas(targets: DataFrame) -> DataFrame:
    """Add blocks and quota: Sainte-Lague seats of each source in one shard of the mix.

    Seats go to the highest quotients target / (2 k + 1).  With S sources,
    rounding each share at a slightly larger and a slightly smaller divisor
    brackets the result within 2 S seats, so only those are ranked, however many
    blocks a small source needs to meet its target.
    """
    everything = Window.partitionBy()
    total = F.sum("target").over(everything)
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything)
    counted = targets.withColumn("_sources", F.count(F.lit(1)).over(everything)).withColumn(
        "blocks",
        F.greatest(
            F.lit(SHARD_BLOCKS), F.col("_sources") * BLOCKS_PER_SOURCE, F.ceil(SMALLEST_QUOTA * total / smallest)
        ).cast("long"),
    )
    share = F.when(total > 0, F.col("target") / total).otherwise(0.0)
    shares = counted.withColumn("_share", share)
    half = F.col("_sources") / 2
    sure = F.floor(F.col("_share") * (F.col("blocks") - half) + 0.5)
    most = F.floor(F.col("_share") * (F.col("blocks") + half) + 0.5)
    bracket = shares.withColumn("_sure", sure).withColumn("_most", most)
    bracket = bracket.withColumn("_open", F.col("blocks") - F.sum("_sure").over(everything))
    seats = bracket.where("_most > _sure").select(
        "source", "_open", "target", F.explode(F.sequence("_sure", F.col("_most") - 1)).alias("_seat")
    )
    ranking = Window.orderBy(
        (F.col("target") / (2 * F.col("_seat") + 1)).desc(), F.col("source").asc_nulls_last()
    )
    won = (
        seats.withColumn("_rank", F.row_number().over(ranking))
        .where("_rank <= _open")
        .groupBy(F.col("source").alias("_source"))
        .agg(F.count(F.lit(1)).alias("_won"))
    )
    return bracket.join(won, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source",
        "source_size",
        "target",
        "blocks",
        (F.col("_sure") + F.coalesce("_won", F.lit(0))).alias("quota"),
    )


def mix_plan(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns doc_id, size (words), source_size, target, taken (repeats
    counted), source, quota and blocks (of one shard of the mix) and text_key
    (hash of the text, which tells rows with one doc_id apart).  A
    NULL or blank text has size 0 and nothing is taken from it.  NULL is one more
    source.  The choice depends only on seed, doc_id and text, so reruns agree;
    exactly repeated rows are interchangeable.
    """
    text_key = F.xxhash64("text")
    sized = stored(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), text_key.alias("text_key")),
        "mix_sizes",
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    quotas = stored(block_quotas(source_targets(sizes, weights, max_repeats)), "mix_quotas")
    mix_words = F.sum("source_size").over(Window.partitionBy())
    wanted = F.least(
        F.round(F.col("quota") * (mix_words / F.col("blocks"))).cast("long"),
        F.col("source_size") * max_repeats,
    )
    numbered = quotas.withColumn("wanted", wanted).withColumnRenamed("source", "_source")
    ordered = sized.withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "text_key")).withColumn(
        "_group", F.xxhash64("source")
    )
    placed = with_offset(ordered, "_group", "_order", "size").join(
        broadcast_if_bounded(numbered), F.col("source").eqNullSafe(F.col("_source"))
    )
    # The stream of a source's documents is read from its start as often as needed.
    rounds = F.when(F.col("source_size") > 0, F.expr("wanted div source_size")).otherwise(0)
    rest = F.col("wanted") - rounds * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("offset") + F.col("size"), rest) - F.col("offset"))
    return placed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (rounds * F.col("size") + part).cast("long").alias("taken"),
        "source",
        "quota",
        "blocks",
        "text_key",
    )


def mix_documents(documents: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves: each row repeated as often as the mix reads it.

    A document that the mix takes in part counts as taken when at least half
    its words are.  Columns are those of ``documents``.
    """
    copies = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    # Exactly repeated rows share one key here; their copies are added up once.
    plan = (
        mix_plan(documents, **options)
        .where("taken > 0")
        .select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_text"), copies.alias("_copies"))
        .where("_copies > 0")
        .groupBy("_doc", "_text")
        .agg(F.max("_copies").alias("_copies"))
    )
    rows = documents.select(
        F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("row"),
        F.col("doc_id").alias("_id"),
        F.xxhash64("text").alias("_key"),
    )
    same = F.col("_id").eqNullSafe(F.col("_doc")) & (F.col("_key") == F.col("_text"))
    repeated = rows.join(plan.hint("shuffle_hash"), same)
    return repeated.select("row", F.explode(F.sequence(F.lit(1), "_copies"))).select("row.*")
