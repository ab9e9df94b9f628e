"""Toxicity scores of whole texts by a recurrent network over overlapping windows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftcheck.llm.decontamination import PLAIN_VALUES
from driftcheck.llm.recurrent_model import BATCH, WINDOW, Network, Vocabulary, sigmoid, windows
from driftcheck.llm.word_arrays import Words, joined, runs_of_words

# Labelled documents from which the model is learned, and windows of each.
TRAINING_DOCUMENTS, TRAINING_WINDOWS = 6000, 6
# Mini-batches to learn from, but at most this many rounds over the same windows.
TRAINING_BATCHES, TRAINING_ROUNDS = 320, 16
# A word gets its own vector when this many training documents have it, or when
# its share of toxic documents is this many standard errors from the average.
COMMON, TELLING = 50, 3.5
WINDOWS_AT_ONCE = 4096


def window_scores(network: Network, known: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Row and probability of every window of some texts."""
    row, offset = windows(np.diff(words.bounds))
    if not len(row):
        return row, np.empty(0)
    distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    vocabulary = Vocabulary.of(words.data, words.starts[first], words.ends[first], distinct, known)
    gates = network.gate_inputs(network.word_vectors(vocabulary))
    start, stop = words.bounds[row] + offset, words.bounds[row + 1]
    scores = []
    for low in range(0, len(row), WINDOWS_AT_ONCE):
        part = slice(low, low + WINDOWS_AT_ONCE)
        at = start[part] + np.arange(WINDOW)[:, None]
        filled = at < stop[part]
        ids = which[np.where(filled, at, 0)]
        scores.append(network.forward(gates, ids, filled.astype(np.float32))[0])
    return row, sigmoid(np.concatenate(scores))


def document_features(rows: int, row: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Per text: a constant, the mean and the highest window score, and the log of the number of windows."""
    count = np.bincount(row, minlength=rows)
    mean = np.bincount(row, weights=scores, minlength=rows) / np.maximum(count, 1)
    highest = np.zeros(rows)
    np.maximum.at(highest, row, scores)
    return np.stack([np.ones(rows), mean, highest, np.log1p(count), mean * np.log1p(count)], axis=1)


@dataclass
class ToxicityModel:
    network: Network
    known: np.ndarray
    summary: np.ndarray

    def score(self, words: Words) -> np.ndarray:
        row, scores = window_scores(self.network, self.known, words)
        return sigmoid(np.clip(document_features(words.rows, row, scores) @ self.summary, -30, 30))


def telling_words(words: Words, teaches: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the words that get a vector, and how far each leans to toxic texts."""
    row_of_word = words.row_of_word()
    taught = teaches[row_of_word]
    order = np.lexsort((row_of_word[taught], words.hashes[taught]))
    hashes, documents = words.hashes[taught][order], row_of_word[taught][order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (documents[1:] != documents[:-1])
    known, word, count = np.unique(hashes[fresh], return_inverse=True, return_counts=True)
    toxic = np.bincount(word, weights=labels[documents[fresh]], minlength=len(known))
    share = labels[teaches].mean()
    lean = (toxic - count * share) / np.sqrt(count * share * (1 - share))
    telling = np.abs(lean) > TELLING
    chosen = (count >= COMMON) | (telling & (count > 3))
    known, lean = known[chosen], np.where(telling, lean - np.sign(lean) * TELLING, 0)[chosen]
    return known, lean


def learn_toxicity(texts: list[str], labels: np.ndarray, seed: int = 4) -> ToxicityModel:
    """Learn from labelled texts; without both labels, every text scores 0.

    Four of five texts teach the network, window by window.  The others teach
    how window scores add up to the score of a text.  Word vectors start from
    how much more often toxic texts have the word.
    """
    labels = np.asarray(labels, dtype=np.float32)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(Network(0), np.empty(0, dtype=np.uint64), np.array([-30.0, 0, 0, 0, 0]))
    column = pa.array(texts, pa.string())
    words = joined(list(runs_of_words(column, PLAIN_VALUES)))
    rng = np.random.default_rng(seed)
    teaches = rng.random(len(texts)) < 0.8
    known, lean = telling_words(words, teaches, labels)
    distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    vocabulary = Vocabulary.of(words.data, words.starts[first], words.ends[first], distinct, known)
    row, offset = windows(np.diff(words.bounds))
    order = np.lexsort((rng.random(len(row)), row))
    place = np.arange(len(row)) - np.searchsorted(row, row)
    chosen = order[(place < TRAINING_WINDOWS) & teaches[row]]
    at = words.bounds[row[chosen]] + offset[chosen] + np.arange(WINDOW)[:, None]
    filled = at < words.bounds[row[chosen] + 1]
    network = Network(len(known))
    network.weights["words"][1:, 0] = np.clip(lean, -8, 8) / 2
    rounds = min(TRAINING_ROUNDS, -(-TRAINING_BATCHES * BATCH // max(1, len(chosen))))
    network.train(vocabulary, which[np.where(filled, at, 0)], filled.astype(np.float32), labels[row[chosen]], rounds)
    # Run by run: the vectors of all distinct words at once would take much memory.
    del words, vocabulary, which
    runs = runs_of_words(column, PLAIN_VALUES)
    features = np.concatenate([document_features(run.rows, *window_scores(network, known, run)) for run in runs])
    own = ~teaches if len(set(labels[~teaches].tolist())) == 2 else np.ones(len(texts), dtype=bool)
    return ToxicityModel(network, known, _logistic(features[own], labels[own]))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.02) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    for _ in range(100):
        probability = sigmoid(np.clip(x @ weights, -30, 30))
        slope = probability * (1 - probability)
        curvature = (x * slope[:, None]).T @ x + penalty * np.eye(len(weights))
        weights += np.linalg.solve(curvature, x.T @ (y - probability) - penalty * weights)
    return weights


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: one of three, by checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_toxicity(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score every whole text from 0 to 1; higher is more likely toxic.

    Learns from at most 6000 labelled documents whose doc_id is not held out,
    chosen by a hash.  Returns doc_id, held_out, score and predicted (1 from
    ``threshold`` on).  Only the text enters a score.  A NULL text counts as
    empty.  A doc_id with several labels counts as toxic if any of them is.
    """
    marked = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("_doc"), "_doc")
        .limit(TRAINING_DOCUMENTS)
    )
    texts = documents.select("doc_id", "text").where("text is not null")
    rows = texts.join(F.broadcast(marked), F.col("doc_id") == F.col("_doc")).select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda row: (row["doc_id"], row["text"]))
    model = learn_toxicity([row["text"] for row in rows], np.array([row["toxic"] for row in rows]))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def mapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = runs_of_words(batch.column("text"), PLAIN_VALUES)
            scores = [shared.value.score(words) for words in runs]
            if scores:
                score = pa.array(np.concatenate(scores), pa.float64())
                yield pa.record_batch([batch.column("doc_id"), batch.column("held_out"), score], names=["doc_id", "held_out", "score"])

    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(
        mapper, "doc_id long, held_out boolean, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
