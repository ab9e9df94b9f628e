"""Language of texts by character language models with interpolated Kneser-Ney smoothing.

Each language has a model of its words' letters, counted over all example
texts.  The counts of all models lie in one sorted array of hashed n-grams.  A text
gets the language whose model needs the fewest nats per letter, its cross-entropy.
How sure that is, and which texts fit no language, is calibrated on all examples,
each measured by models of the parts of the examples that it is not in.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftcheck.llm.word_arrays import mixed
from driftcheck.sources.staging import stored

ORDER = 4
# Letters are numbered below 2 ** SYMBOL_BITS; letters further up in Unicode share numbers.
SYMBOL_BITS = 15
# The models of all languages together have at most 2 ** SLOT_BITS entries, whatever the
# size of the corpus.  N-grams that hash to one entry share their counts.
SLOT_BITS = 22
# Examples fall into so many parts; the texts of each calibrate on models of the other parts.
PARTS = 2
# Sharpnesses to choose from.
SHARPNESSES = 2.0 ** np.arange(-4, 5, 0.5)
# Share of the examples of a language that may look foreign to it.
FOREIGN_SHARE = 0.001
# Distinct words that are scored at a time, and characters of one text that are split into words at a time.
WORDS_AT_ONCE, BLOCK_CHARS = 1 << 17, 1 << 20

UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")
_BREAK = re.compile(r"[\W\d_]|\Z")
_START, _END = "\x01", "\x02"


def letter_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``ORDER`` symbols up to every letter and word end, packed into one integer each, and their word."""
    padded = "".join([_START * (ORDER - 1) + word + _END for word in words])
    points = np.frombuffer(padded.encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    symbols = np.where(points < 3, points, points % ((1 << SYMBOL_BITS) - 3) + 3)
    grams = np.zeros(len(symbols), dtype=np.int64)
    for back in range(ORDER):
        grams[back:] |= symbols[: len(symbols) - back] << (SYMBOL_BITS * back)
    word = np.repeat(np.arange(len(words)), [len(own) + ORDER for own in words])
    inside = points != 1
    return grams[inside], word[inside]


def blocks(text: str) -> Iterator[str]:
    """Stretches of a text that end between words."""
    at = 0
    while at < len(text):
        stop = _BREAK.search(text, min(at + BLOCK_CHARS, len(text))).start()
        yield text[at:stop]
        at = max(stop, at + 1)


class TextWords:
    """Lower-case words of a batch's texts as numbers of the batch's distinct words."""

    def __init__(self, texts: pa.Array) -> None:
        number: dict[str, int] = defaultdict(count().__next__)
        numbers, bounds = [], [0]
        for text in texts:
            size = 0
            for block in blocks(text.as_py() or ""):
                own = [number[word] for word in _WORD.findall(block.lower())]
                numbers.append(np.array(own, dtype=np.int64))
                size += len(own)
            bounds.append(bounds[-1] + size)
        self.words = list(number)
        self.numbers = np.concatenate(numbers) if numbers else np.empty(0, dtype=np.int64)
        self.bounds = np.array(bounds)


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mapper from texts with their language and part to counts of letter n-grams."""
    for batch in batches:
        languages = batch.column("lang").dictionary_encode()
        texts = TextWords(batch.column("text"))
        owner = np.repeat(languages.indices.to_numpy() * PARTS + batch.column("part").to_numpy(), np.diff(texts.bounds))
        for number in np.unique(owner).tolist():
            name, part = languages.dictionary[number // PARTS].as_py(), number % PARTS
            used, times = np.unique(texts.numbers[owner == number], return_counts=True)
            grams, word = letter_grams([texts.words[i] for i in used.tolist()])
            distinct, which = np.unique(grams, return_inverse=True)
            total = np.bincount(which, weights=times[word]).astype(np.int64)
            yield pa.record_batch(
                [pa.array([name] * len(distinct), pa.string()), pa.array([part] * len(distinct)), pa.array(distinct), pa.array(total)],
                names=["lang", "part", "gram", "n"],
            )


def _slots(grams: np.ndarray, order: int, language: np.ndarray | int, context: bool) -> np.ndarray:
    """Entry of each n-gram, or of each context, of one order and language."""
    role = (np.atleast_1d(language).astype(np.uint64) * np.uint64(2 * ORDER + 2) + np.uint64(2 * order + context)) << np.uint64(32)
    return (mixed(mixed(grams.view(np.uint64)) + mixed(role + np.uint64(1))) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def count_slots(languages: list[str]):
    """Mapper from n-gram counts of all orders to counts by entry; types are distinct continuations."""
    number = {name: i for i, name in enumerate(languages)}

    def mapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = np.array([number[name] for name in batch.column("lang").to_pylist()], dtype=np.int64)
            grams, orders, n = (batch.column(name).to_numpy() for name in ("gram", "k", "n"))
            for order in np.unique(orders).tolist():
                own = orders == order
                slots = [
                    _slots(grams[own], order, language[own], False),
                    _slots(grams[own] >> SYMBOL_BITS, order, language[own], True),
                ]
                times, types = np.tile(n[own], 2), np.repeat([0, 1], int(own.sum()))
                yield pa.record_batch(
                    [pa.array(np.concatenate(slots)), pa.array(times), pa.array(types)], names=["slot", "n", "types"]
                )

    return mapper


@dataclass
class LanguageModels:
    """Counts of all languages' n-grams in sorted entries, and the discount of each language and order."""

    languages: list[str]
    slots: np.ndarray
    counts: np.ndarray
    types: np.ndarray
    discounts: np.ndarray

    def _find(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.slots, slots), len(self.slots) - 1)
        found = self.slots[at] == slots
        return self.counts[at] * found, self.types[at] * found

    def costs(self, grams: np.ndarray) -> np.ndarray:
        """Nats that each language needs for the last symbol of each n-gram, given those before it."""
        out = np.empty((len(grams), len(self.languages)))
        for language in range(len(self.languages)):
            chance = np.full(len(grams), 2.0**-SYMBOL_BITS)
            for order in range(1, ORDER + 1):
                own = grams & ((1 << (SYMBOL_BITS * order)) - 1)
                times, _ = self._find(_slots(own, order, language, False))
                total, types = self._find(_slots(own >> SYMBOL_BITS, order, language, True))
                discount = self.discounts[language, order]
                smoothed = np.maximum(times - discount, 0) + discount * types * chance
                chance = np.where(total > 0, smoothed / np.maximum(total, 1), chance)
            out[:, language] = -np.log(np.maximum(chance, 1e-12))
        return out

    def word_costs(self, words: list[str]) -> np.ndarray:
        """Nats of each word with its end in every language."""
        parts = [np.empty((0, len(self.languages)))]
        for low in range(0, len(words), WORDS_AT_ONCE):
            own = words[low : low + WORDS_AT_ONCE]
            grams, _ = letter_grams(own)
            distinct, which = np.unique(grams, return_inverse=True)
            heads = np.cumsum([0, *(len(word) + 1 for word in own[:-1])])
            parts.append(np.add.reduceat(self.costs(distinct)[which], heads, axis=0))
        return np.concatenate(parts)

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Letters and word ends of each text, and its cross-entropy in every language."""
        found = TextWords(texts)
        costs = np.concatenate([self.word_costs(found.words), np.zeros((1, len(self.languages)))])
        # The word pattern also takes in figures such as superscripts; a word of those has no letter.
        lettered = np.array([*(any(map(str.isalpha, word)) for word in found.words), False])
        sizes = np.array([*(len(word) + 1 for word in found.words), 0], dtype=np.int64) * lettered
        costs *= lettered[:, None]
        letters = np.zeros(len(texts), dtype=np.int64)
        entropy = np.zeros((len(texts), len(self.languages)))
        filled = np.flatnonzero(np.diff(found.bounds))
        if len(filled):
            heads = found.bounds[filled]
            letters[filled] = np.add.reduceat(sizes[found.numbers], heads)
            filled, heads = filled[letters[filled] > 0], heads[letters[filled] > 0]
            for language in range(len(self.languages)):
                entropy[filled, language] = np.add.reduceat(costs[found.numbers, language], heads) / letters[filled]
        return letters, entropy


def count_parts(examples: DataFrame) -> DataFrame:
    """Letter n-grams of all ``examples`` (lang, text, part) with their count in each part."""
    found = examples.mapInArrow(count_grams, "lang string, part long, gram long, n long")
    counts = [F.sum(F.when(F.col("part") == part, F.col("n")).otherwise(0)).alias(f"part_{part}") for part in range(PARTS)]
    return stored(found.groupBy("lang", "gram").agg(*counts), "letter_grams")


def learn_models(counted: DataFrame, left_out: int | None = None) -> LanguageModels:
    """Models of every language from the counts of all parts, or of all but one."""
    times = reduce(Column.__add__, [F.col(f"part_{part}") for part in range(PARTS) if part != left_out])
    grams = counted.select("lang", "gram", times.alias("n")).where("n > 0")
    # Below the highest order, an n-gram counts the different symbols that come before it.
    levels = [grams.withColumn("k", F.lit(ORDER))]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND((1 << (SYMBOL_BITS * order)) - 1)
        level = levels[-1].groupBy("lang", shorter.alias("gram")).agg(F.count(F.lit(1)).alias("n"))
        levels.append(level.withColumn("k", F.lit(order)))
    table = levels[0]
    for level in levels[1:]:
        table = table.unionByName(level)
    table = stored(table, "letter_gram_levels")
    once = table.groupBy("lang", "k").agg(F.count_if(F.col("n") == 1).alias("one"), F.count_if(F.col("n") == 2).alias("two"))
    rows = once.collect()
    languages = sorted({row["lang"] for row in rows})
    discounts = np.full((len(languages), ORDER + 1), 0.5)
    for row in rows:
        if row["one"]:
            discounts[languages.index(row["lang"]), row["k"]] = row["one"] / (row["one"] + 2 * row["two"])
    # A discount of 1 would forget all that was seen once.
    entries = (
        table.mapInArrow(count_slots(languages), "slot long, n long, types long")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"), F.sum("types").alias("types"))
        .toArrow()
        .sort_by("slot")
    )
    slots, counts, types = (entries.column(name).to_numpy() for name in ("slot", "n", "types"))
    return LanguageModels(languages, slots, counts.astype(float), types.astype(float), np.minimum(discounts, 0.9))


def language_chances(sharpness: float, letters: np.ndarray, entropy: np.ndarray) -> np.ndarray:
    """Probability of each language; longer texts are told apart more surely."""
    power = -sharpness * np.sqrt(letters)[:, None] * entropy
    power = np.exp(power - power.max(axis=1, keepdims=True))
    return power / power.sum(axis=1, keepdims=True)


def measure_examples(shared: Broadcast):
    """Mapper from texts with a letter to the nats per letter in their language, and the loss of each sharpness.

    Losses are whole millionths of a nat, so their sums don't depend on the order of the texts.
    """

    def mapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        number = {name: i for i, name in enumerate(models.languages)}
        for batch in batches:
            letters, entropy = models.entropies(batch.column("text"))
            known = np.flatnonzero(letters)
            names = batch.column("lang").take(pa.array(known))
            letters, entropy = letters[known], entropy[known]
            own = np.arange(len(known)), np.array([number[name] for name in names.to_pylist()], dtype=np.int64)
            losses = np.empty((len(known), len(SHARPNESSES)), dtype=np.int64)
            for column, sharpness in enumerate(SHARPNESSES):
                chance = language_chances(sharpness, letters, entropy)[own] if len(known) else np.empty(0)
                losses[:, column] = np.round(-1e6 * np.log(np.maximum(chance, 1e-9)))
            yield pa.record_batch(
                [names, pa.array(letters), pa.array(entropy[own]), pa.array(list(losses), pa.list_(pa.int64()))],
                names=["lang", "letters", "nats", "losses"],
            )

    return mapper


@dataclass
class Calibration:
    """How sharply to tell languages apart, and the usual cross-entropy of each."""

    sharpness: float
    usual: np.ndarray
    most: np.ndarray

    def foreign(self, letters: np.ndarray, entropy: np.ndarray, language: np.ndarray) -> np.ndarray:
        """Whether a text needs far more nats than texts of its language do."""
        own = entropy[np.arange(len(language)), language]
        return (own - self.usual[language]) * np.sqrt(letters) > self.most[language]


def quantiles(measured: DataFrame, value: Column, share: float, name: str) -> DataFrame:
    """Quantile of ``value`` over all rows of each language; values count to a thousandth."""
    counted = measured.groupBy("lang", F.round(value, 3).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("lang").agg(F.percentile("value", share, F.col("n")).alias(name))


def calibrate(measured: DataFrame, languages: list[str]) -> Calibration:
    """Fit to all measured examples; a language without any has no foreign texts."""
    fitted = Calibration(1.0, np.zeros(len(languages)), np.full(len(languages), np.inf))
    losses = measured.agg(*[F.sum(F.col("losses")[i]) for i in range(len(SHARPNESSES))]).first()
    if losses[0] is None:
        return fitted
    fitted.sharpness = float(SHARPNESSES[np.argmin(losses)])
    usual = quantiles(measured, F.col("nats"), 0.5, "usual")
    excess = (F.col("nats") - F.col("usual")) * F.sqrt("letters")
    most = quantiles(measured.join(F.broadcast(usual), "lang"), excess, 1 - FOREIGN_SHARE, "most")
    for row in usual.join(most, "lang").collect():
        number = languages.index(row["lang"])
        fitted.usual[number], fitted.most[number] = row["usual"], row["most"]
    return fitted


def identify_languages(documents: DataFrame, examples: DataFrame) -> DataFrame:
    """Language of every whole text of ``documents``, as ``lang`` marks it in ``examples``.

    ``examples`` has lang and text; rows without either teach nothing.  Returns for
    each input row doc_id, lang_pred, score (0 to 1, the calibrated chance that
    lang_pred is right) and is_foreign: whether the text fits even that language badly.
    Texts that are NULL or without a letter, and all texts if there are no examples,
    get ``und``, a score of 0 and no is_foreign.  Equal cross-entropies go to the language first by name.
    """
    spark = documents.sparkSession
    examples = examples.select("lang", "text").where("lang is not null and text is not null")
    # Copies of a text fall into one part, so no model has seen the texts that it measures.
    examples = examples.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(PARTS)))
    counted = count_parts(examples)
    measured = []
    for part in range(PARTS):
        others = learn_models(counted, left_out=part)
        if others.languages:
            shared = spark.sparkContext.broadcast(others)
            own = examples.where((F.col("part") == part) & F.col("lang").isin(others.languages)).select("lang", "text")
            found = own.mapInArrow(measure_examples(shared), "lang string, letters long, nats double, losses array<long>")
            measured.append(stored(found, "measured_examples"))
            shared.destroy()
    models = learn_models(counted)
    shared = spark.sparkContext.broadcast(models)
    calibration = Calibration(1.0, np.zeros(len(models.languages)), np.full(len(models.languages), np.inf))
    if measured:
        calibration = calibrate(reduce(DataFrame.unionByName, measured), models.languages)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        names = np.array([*models.languages, UNKNOWN], dtype=object)
        for batch in batches:
            best, score = np.full(len(batch), len(models.languages)), np.zeros(len(batch))
            foreign, known = np.zeros(len(batch), dtype=bool), np.zeros(len(batch), dtype=bool)
            if models.languages:
                letters, entropy = models.entropies(batch.column("text"))
                known = letters > 0
                best[known] = entropy[known].argmin(axis=1)
                score[known] = language_chances(calibration.sharpness, letters[known], entropy[known]).max(axis=1)
                foreign[known] = calibration.foreign(letters[known], entropy[known], best[known])
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(foreign, mask=~known)],
                names=["doc_id", "lang_pred", "score", "is_foreign"],
            )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, is_foreign boolean"
    )
