"""Remove passages that an earlier document already has.

Seed and extend: every text is cut at winnowed anchors, the smallest hashes
within a sliding window, which equal passages share.  Documents meet on equal
anchors, and from each shared anchor the match is extended to every window of
words around it.  Adjacent matches make up the maximal repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftcheck.sources.staging import stored
from driftcheck.llm.word_arrays import mixed, running_hash, runs_of_words, span_hashes, text_buffers

# Words of the short grams among which anchors are chosen.
GRAM = 16


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    span, lowest = 1, values
    while span * 2 <= width:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    rest = width - span
    return np.minimum(lowest[: len(lowest) - rest], lowest[rest:]) if rest else lowest


def anchor_runs(length: int):
    """Mapper from (doc_id, text_key, text) to runs of windows that share an anchor.

    A window of ``length`` words belongs to the smallest gram hash inside it, so
    equal windows always have equal anchors.  Consecutive windows with the same
    anchor form one run; ``span`` hashes all words that the run covers.
    """
    gram = min(GRAM, length)

    def mapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in runs_of_words(batch.column("text")):
                starts = words.windows(length)
                if not len(starts):
                    continue
                anchors = sliding_minimum(span_hashes(words.hashes, gram), length - gram + 1)[starts]
                row = words.row_of_word()[starts]
                opens = np.ones(len(starts), dtype=bool)
                opens[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
                at = np.flatnonzero(opens)
                count = np.diff(np.append(at, len(starts)))
                first = starts[at]
                total, down = running_hash(words.hashes)
                span = mixed((total[first + count + length - 1] - total[first]) * down[first])
                rows = pa.array(row[at] + words.first_row)
                yield pa.record_batch(
                    [
                        batch.column("doc_id").take(rows),
                        batch.column("text_key").take(rows),
                        pa.array(anchors[at].view(np.int64)),
                        pa.array(span.view(np.int64)),
                        pa.array((first - words.bounds[row[at]]).astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                    ],
                    names=["doc_id", "text_key", "anchor", "span", "first", "count"],
                )

    return mapper


def windows_of_runs(length: int):
    """Mapper from documents with a list of runs to the hash of every window in those runs."""

    def mapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("runs")
            run_bounds = runs.offsets.to_numpy()
            run_first = runs.values.field("first").to_numpy()
            run_count = runs.values.field("count").to_numpy()
            for words in runs_of_words(batch.column("text")):
                rows = np.arange(words.rows) + words.first_row
                own = slice(run_bounds[rows[0]], run_bounds[rows[-1] + 1])
                first, count = run_first[own].astype(np.int64), run_count[own].astype(np.int64)
                row = np.repeat(rows, np.diff(run_bounds[rows[0] : rows[-1] + 2]))
                each = np.repeat(np.arange(len(first)), count)
                step = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
                at = first[each] + step
                hashes = span_hashes(words.hashes, length)[words.bounds[row[each] - words.first_row] + at]
                taken = pa.array(row[each])
                yield pa.record_batch(
                    [
                        batch.column("doc_id").take(taken),
                        batch.column("text_key").take(taken),
                        pa.array(hashes.view(np.int64)),
                        pa.array(at.astype(np.int32)),
                    ],
                    names=["doc_id", "text_key", "window", "first"],
                )

    return mapper


def without_repeats(length: int):
    """Mapper that removes the covered words of each text.

    ``starts`` and ``counts`` list runs of covered windows; a window at word s
    covers words s to s + length - 1.
    """

    def mapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            n_words, n_removed, digests, kept_texts = [], [], [], []
            for i, repeats in enumerate(batch.column("repeats")):
                words = data[offsets[i] : offsets[i + 1]].tobytes().split()
                kept = words
                if repeats.is_valid:
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    first = repeats.values.field("first").to_numpy()
                    count = repeats.values.field("count").to_numpy()
                    np.add.at(change, first, 1)
                    np.add.at(change, first + count + length - 1, -1)
                    covered = np.cumsum(change[:-1]) > 0
                    kept = [words[k] for k in np.flatnonzero(~covered)]
                text = b" ".join(kept)
                n_words.append(len(words))
                n_removed.append(len(words) - len(kept))
                digests.append(hashlib.sha256(text).hexdigest())
                kept_texts.append(text)
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array(n_words, pa.int64()),
                    pa.array(n_removed, pa.int64()),
                    pa.array(digests, pa.string()),
                    pa.array(kept_texts, pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
            )

    return mapper


def repeated_windows(documents: DataFrame, length: int) -> DataFrame:
    """Runs of windows whose words also start in a document with a smaller doc_id.

    Returns doc_id, text_key, first (word position) and count.
    """
    texts = documents.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text"
    )
    runs = stored(
        texts.mapInArrow(
            anchor_runs(length), "doc_id long, text_key long, anchor long, span long, first int, count int"
        ),
        "passage_anchors",
    )
    # Only anchors that two documents share can lie in a repeat.
    shared = (
        runs.groupBy("anchor")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where("low < high")
        .select("anchor")
    )
    met = stored(runs.join(shared, "anchor", "left_semi"), "passage_shared_anchors")
    # A run with all its words in an earlier document is a repeat as a whole.
    owners = met.groupBy("anchor", "span").agg(F.min("doc_id").alias("owner"))
    owned = stored(met.join(owners, ["anchor", "span"]).drop("anchor", "span"), "passage_runs")
    whole = owned.where("owner < doc_id").select("doc_id", "text_key", "first", "count")
    # The first holders of each run compare it window by window.
    open_runs = (
        owned.where("owner = doc_id")
        .distinct()
        .groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"))
        .agg(F.collect_list(F.struct("first", "count")).alias("runs"))
    )
    same = (F.col("doc_id") == F.col("_doc")) & (F.col("text_key") == F.col("_key"))
    windows = stored(
        texts.join(open_runs.hint("shuffle_hash"), same)
        .select("doc_id", "text_key", "text", "runs")
        .mapInArrow(windows_of_runs(length), "doc_id long, text_key long, window long, first int"),
        "passage_windows",
    )
    first_holder = (
        windows.groupBy("window")
        .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
        .where("owner < last")
        .select("window", "owner")
    )
    single = (
        windows.join(first_holder, "window")
        .where("owner < doc_id")
        .select("doc_id", "text_key", "first", F.lit(1).alias("count"))
    )
    return whole.union(single)


def remove_repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """Remove every word covered by a window that an earlier document also has.

    A window is ``length`` consecutive words of one document.  Earlier means a
    smaller doc_id.  All windows are judged on the input.  Returns doc_id,
    n_words, n_removed, kept_sha256 and kept_text (kept words joined by one
    space), one row per input row.  A NULL text has no words.  Rows without a
    doc_id keep all words and are no one's earlier document; rows with equal
    doc_id do not remove each other's words.
    """
    repeats = (
        repeated_windows(documents, length)
        .groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"))
        .agg(F.collect_set(F.struct("first", "count")).alias("repeats"))
    )
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text"
    )
    same = (F.col("doc_id") == F.col("_doc")) & (F.col("text_key") == F.col("_key"))
    return (
        texts.join(repeats.hint("shuffle_hash"), same, "left")
        .select("doc_id", "text", "repeats")
        .mapInArrow(
            without_repeats(length),
            "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string",
        )
    )
