"""Near-duplicate classes: a Jaccard join of documents on their word shingles.

Documents are candidates when short bands of their min-hashes are equal.
Candidates meet only on shingles that are rare among them, so texts that share
no more than a page template stay apart.  Everything that meets, directly or
through others, is compared exactly by signature trees, which hold token
bitmaps and size ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftcheck.llm.components import connected_components
from driftcheck.llm.signature_tree import similar_groups
from driftcheck.sources.staging import keyed_rows, stored
from driftcheck.llm.word_arrays import LOWER_VALUES, Words, mixed, runs_of_words, span_hashes

# Two sets with three quarters of their union in common miss each other in all
# bands with probability (1 - 0.75 ** BAND) ** BANDS, about 5 in a million.
BANDS, BAND = 32, 4
# Sets that one task compares at a time; larger meetings are dealt out in pairs of blocks.
BLOCK = 2048

_FACTORS = np.random.default_rng(8).integers(1, 1 << 62, BANDS * BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(words: Words, length: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer than ``length`` words has its whole word sequence as its
    only shingle, and none when it has no words.
    """
    hashes = span_hashes(words.hashes, length)
    sets = []
    for start, stop in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if stop - start >= length:
            sets.append(np.unique(hashes[start : stop - length + 1]))
        elif stop > start:
            whole = span_hashes(words.hashes[start:stop], stop - start) + np.uint64(stop - start)
            sets.append(mixed(whole))
        else:
            sets.append(np.empty(0, dtype=np.uint64))
    return sets


def set_summaries(length: int):
    """Mapper from texts to the size, fingerprint and band keys of their shingle sets."""

    def mapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, keys = [], [], []
            for words in runs_of_words(batch.column("text"), LOWER_VALUES, 1 << 18):
                sets = shingle_sets(words, length)
                size = np.array([len(tokens) for tokens in sets])
                filled = np.flatnonzero(size)
                fingerprint = np.zeros(len(sets), dtype=np.uint64)
                bands = np.zeros((len(sets), BANDS), dtype=np.uint64)
                if len(filled):
                    tokens = np.concatenate(sets)
                    heads = (np.cumsum(size) - size)[filled]
                    fingerprint[filled] = np.add.reduceat(mixed(tokens), heads)
                    for band in range(BANDS):
                        key = np.full(len(filled), band, dtype=np.uint64)
                        for factor in _FACTORS[band * BAND : (band + 1) * BAND]:
                            spread = tokens * factor
                            spread ^= spread >> np.uint64(32)
                            key = mixed(key + np.minimum.reduceat(spread * factor, heads))
                        bands[filled, band] = key
                sizes.append(size)
                prints.append(fingerprint)
                keys.append(bands)
            if not sizes:
                continue
            flat = np.concatenate(keys).ravel().view(np.int64)
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array(np.concatenate(sizes).astype(np.int64)),
                    pa.array(np.concatenate(prints).view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32), pa.array(flat)),
                ],
                names=["doc_id", "n_shingles", "fingerprint", "bands"],
            )

    return mapper


def shingle_rows(length: int):
    """Mapper from texts to one row for each shingle of their sets."""

    def mapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in runs_of_words(batch.column("text"), LOWER_VALUES, 1 << 18):
                sets = shingle_sets(words, length)
                size = np.array([len(tokens) for tokens in sets])
                rows = pa.array(np.repeat(np.arange(len(sets)) + words.first_row, size))
                yield pa.record_batch(
                    [
                        batch.column("doc_id").take(rows),
                        batch.column("text_row").take(rows),
                        pa.array(np.repeat(size, size).astype(np.int32)),
                        pa.array(np.concatenate(sets).view(np.int64)),
                    ],
                    names=["doc_id", "text_row", "n_shingles", "shingle"],
                )

    return mapper


def meeting_shingles(texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The shingles on which ``texts`` (doc_id, text) have to meet, as columns doc_id and key.

    A set that is similar to another shares ``percent`` of its shingles with it.
    With all sets sorted by how many texts hold a shingle, rarest first, two
    similar sets therefore share one before either has only that share less one
    left.  A set with too few shingles that anyone else holds has no row at all.
    """
    shingles = stored(
        texts.withColumn("text_row", F.monotonically_increasing_id()).mapInArrow(
            shingle_rows(length), "doc_id long, text_row long, n_shingles int, shingle long"
        ),
        "candidate_shingles",
    )
    holders = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    own = Window.partitionBy("text_row")
    return (
        shingles.join(holders, "shingle")
        .withColumn("place", F.row_number().over(own.orderBy("holders", "shingle")))
        .withColumn("held", F.count(F.lit(1)).over(own))
        .where(F.col("place") <= F.col("held") - F.ceil(F.col("n_shingles") * percent / 100) + 1)
        .select("doc_id", F.col("shingle").alias("key"))
    )


def first_holders(keyed: DataFrame) -> DataFrame:
    """Smallest doc_id, as column b, of every key that several documents have."""
    holders = keyed.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last"))
    return holders.where("b < last").select("key", "b")


def compare_meeting(length: int, percent: int):
    """Compare the texts of one block pair; return each text's link to the first of its group."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("doc_id")
        ids = table.column("doc_id").to_numpy()
        blocks = table.column("block").to_numpy()
        sets: list[np.ndarray] = []
        for chunk in table.column("text").chunks:
            for words in runs_of_words(chunk, LOWER_VALUES):
                sets.extend(shingle_sets(words, length))
        # Like sizes side by side keep the ranges of tree nodes narrow.
        order = np.lexsort(([int(tokens[0]) for tokens in sets], [len(tokens) for tokens in sets]))
        sides = blocks[order] if table.column("crossed")[0].as_py() else None
        first = similar_groups([sets[i] for i in order], percent, sides)
        a, b = ids[order], ids[order[first]]
        linked = a != b
        return pa.table({"a": a[linked], "b": b[linked]})

    return compare


def near_duplicate_classes(documents: DataFrame, length: int = 5, percent: int = 75) -> DataFrame:
    """Class of every document under links of at least ``percent`` Jaccard similarity.

    Texts are lower-cased (A to Z) and cut into shingles of ``length`` words.
    Returns doc_id, n_shingles and component_id: the smallest doc_id reachable by
    links.  Texts without words, also NULL, have no links.  Rows with equal
    doc_id count as one document; a row without doc_id is linked with nothing
    and has no component.

    Documents with equal sets are linked through the smallest of them, so
    exact copies cost one comparison together.  Others are read again only if
    they are candidates.
    """
    summaries = stored(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            set_summaries(length), "doc_id long, n_shingles long, fingerprint long, bands array<long>"
        ),
        "shingle_summaries",
    )
    linkable = summaries.where("n_shingles > 0 and doc_id is not null")
    same_set = ["n_shingles", "fingerprint"]
    firsts = linkable.groupBy(*same_set).agg(F.min("doc_id").alias("first"))
    copies = linkable.join(firsts, same_set).where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    leaders = linkable.join(
        firsts.select(F.col("first").alias("doc_id"), *same_set), ["doc_id", *same_set], "left_semi"
    )
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bands = stored(leaders.select("doc_id", F.explode("bands").alias("key")), "shingle_bands")
    candidates = bands.join(first_holders(bands), "key", "left_semi").select("doc_id").distinct()
    keyed = stored(
        meeting_shingles(texts.join(candidates, "doc_id", "left_semi"), length, percent), "meeting_shingles"
    )
    meetings = connected_components(keyed.join(first_holders(keyed), "key").select(F.col("doc_id").alias("a"), "b"))
    members = meetings.select(F.col("node").alias("_doc"), F.col("component").alias("meeting")).union(
        meetings.select("component", "component").distinct()
    )
    blocks = members.groupBy("meeting").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    dealt = (
        members.join(blocks, "meeting")
        .withColumn("block", F.expr("cast(pmod(xxhash64(_doc), blocks) as int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select(
            "_doc",
            "meeting",
            "block",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
        )
        .withColumn("crossed", F.col("low") < F.col("high"))
    )
    links = (
        texts.join(dealt.hint("shuffle_hash"), F.col("doc_id") == F.col("_doc"))
        .select("doc_id", "text", "meeting", "low", "high", "block", "crossed")
        .groupBy("meeting", "low", "high")
        .applyInArrow(compare_meeting(length, percent), "a long, b long")
    )
    classes = connected_components(links.union(copies))
    return summaries.join(classes, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def first_of_each_class(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with one row of each near-duplicate class: the one with the smallest doc_id.

    Rows are told apart by a key of their own, so those without a doc_id and
    those that share one are compared like all others.  NULL comes last.
    """
    rows = keyed_rows(documents, "near_duplicate_rows")
    texts = rows.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text"))
    classes = near_duplicate_classes(texts, **options).select(F.col("doc_id").alias("_key"), "component_id")
    doc_id = F.col("row.doc_id")
    order = F.struct(doc_id.isNull().alias("last"), doc_id.alias("doc_id"), F.col("key").alias("key"))
    first = (
        rows.select("key", order.alias("order"))
        .join(classes, F.col("key") == F.col("_key"))
        .groupBy("component_id")
        .agg(F.min("order").alias("first"))
        .select(F.col("first.key").alias("_first"))
    )
    return rows.join(first, F.col("key") == F.col("_first"), "left_semi").select("row.*")
