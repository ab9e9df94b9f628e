"""Quality filtering by weak supervision.

Each rule looks at one measure of a text and votes good or bad, or abstains.
Expectation-maximisation estimates how often each rule votes rightly, without
labels, from how the rules agree over all documents.  A document is kept when
its posterior probability of being good reaches one half and it passes the
base limits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftcheck.sources.staging import stored
from driftcheck.llm.word_columns import WORD, let, word_count

SYMBOLS = r"[#*$%&|<>]"

# A rule: name, measure, where it votes bad, where it votes good; elsewhere it
# abstains.  A fault of one kind says nothing about the others, so most rules
# only vote bad, and each kind of junk is seen by at least two rules.
RULES: tuple[tuple[str, str, str, str], ...] = (
    ("letters", "n_letters / word_chars", "value < 0.9", "value > 0.93"),
    ("symbols", "n_symbols / n_words", "value > 0.2", "false"),
    ("bars", "n_bars / n_words", "value > 0.1", "false"),
    ("capitals", "n_capitals / n_letters", "value > 0.4", "false"),
    ("exclamations", "n_exclamations / n_words", "value > 0.2", "false"),
    ("repeated_words", "n_repeat_words / n_words", "value > 0.45", "value < 0.1"),
    ("repeated_lines", "n_dup_lines / n_lines", "value > 0.4", "false"),
    ("word_length", "word_chars / n_words", "value < 2 or value > 15", "false"),
)

# Positions take the lower bits of a packed trigram: texts of up to 67 million words.
POSITION_BITS = 26


def repeated_word_count(text: Column) -> Column:
    """Words covered by a 3-word window that occurs at least twice in the text."""
    low = (1 << POSITION_BITS) - 1

    def covered(trigrams: Column) -> Column:
        packed = F.transform(
            trigrams,
            lambda gram, i: gram.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long")),
        )
        return let(F.sort_array(packed), lambda ordered: spread(trigrams, ordered))

    def spread(trigrams: Column, ordered: Column) -> Column:
        def equal(one: Column, other: Column) -> Column:
            near = F.shiftrightunsigned(one.bitwiseXOR(other), POSITION_BITS) == 0
            return near & (gram_at(one) == gram_at(other))

        def gram_at(entry: Column) -> Column:
            return F.get(trigrams, entry.bitwiseAND(F.lit(low)).cast("int"))

        twice = F.filter(
            ordered,
            lambda entry, i: F.coalesce(equal(entry, F.get(ordered, i + 1)), F.lit(False))
            | F.coalesce(equal(entry, F.get(ordered, i - 1)), F.lit(False)),
        )
        starts = F.sort_array(F.transform(twice, lambda entry: entry.bitwiseAND(F.lit(low))))
        return let(starts, union_length)

    def union_length(starts: Column) -> Column:
        widths = F.transform(
            starts, lambda start, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - start, F.lit(3)))
        )
        return F.aggregate(widths, F.lit(0).cast("long"), lambda total, width: total + width)

    def trigrams_of(words: Column) -> Column:
        return F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
            lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
        )

    hashed = F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), lambda word: F.xxhash64(word))
    count = let(hashed, lambda words: let(trigrams_of(words), covered))
    return F.coalesce(count, F.lit(0)).cast("long")


def text_measures(documents: DataFrame) -> DataFrame:
    """Measures of every whole text: one narrow row per document.

    A NULL text counts as empty; every measure is then 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("long")

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    spaces = count(r"[\x20\x09-\x0D]")
    repeated_lines = let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))
    return documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        word_count(text).alias("n_words"),
        (F.length(text) - spaces).cast("long").alias("word_chars"),
        count(SYMBOLS).alias("n_symbols"),
        repeated_lines.cast("long").alias("n_dup_lines"),
        repeated_word_count(text).alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
        count(r"\|").alias("n_bars"),
        count("!").alias("n_exclamations"),
        count(r"\p{Lu}").alias("n_capitals"),
        count(r"\p{L}").alias("n_letters"),
    )


def vote(measure: str, bad: str, good: str) -> Column:
    """-1 for bad, 1 for good, 0 to abstain, also where the measure is undefined."""
    parts = measure.split(" / ")
    value = f"try_divide({parts[0]}, {parts[1]})" if len(parts) == 2 else measure
    return F.coalesce(
        F.expr(f"case when {bad.replace('value', value)} then -1 when {good.replace('value', value)} then 1 else 0 end"),
        F.lit(0),
    )


def estimate_accuracies(
    patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100
) -> tuple[float, list[dict[int, tuple[float, float]]]]:
    """Fit the share of good documents and each rule's vote rates by expectation-maximisation.

    ``patterns`` are the distinct vote tuples and how many documents cast them.
    Returns the share of good documents and, per rule and vote, the
    probability of that vote for a good and for a bad document.  Rules start
    as casting a bad vote ten times as often on bad documents as on good ones.
    """
    width = len(patterns[0][0]) if patterns else len(RULES)
    share = 0.8
    rates = [{1: (0.5, 0.2), -1: (0.05, 0.5), 0: (0.45, 0.3)} for _ in range(width)]
    total = sum(count for _, count in patterns)
    for _ in range(rounds if total else 0):
        good_mass = 0.0
        counts = [{v: [1.0, 1.0] for v in (-1, 0, 1)} for _ in range(width)]
        for votes, count in patterns:
            good = posterior(votes, share, rates)
            good_mass += good * count
            for rule, cast in enumerate(votes):
                counts[rule][cast][0] += good * count
                counts[rule][cast][1] += (1 - good) * count
        new_share = (good_mass + 1) / (total + 2)
        rates = [
            {v: (c[v][0] / (good_mass + 3), c[v][1] / (total - good_mass + 3)) for v in c} for c in counts
        ]
        if abs(new_share - share) < 1e-9:
            break
        share = new_share
    return share, rates


def posterior(votes: tuple[int, ...], share: float, rates: list[dict[int, tuple[float, float]]]) -> float:
    """Probability that a document with these votes is good."""
    odds = math.log(share / (1 - share))
    odds += sum(math.log(rates[rule][cast][0] / rates[rule][cast][1]) for rule, cast in enumerate(votes))
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def judge_documents(documents: DataFrame) -> DataFrame:
    """Measure every document, let the rules vote and say which documents to keep.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 50 words, or over half the words in
    repeated windows), kept, good_probability and text_key (hash of the text).
    One row per input row; NULL and empty texts fail the base limits.

    The driver sees only the distinct vote patterns and their counts: at most
    3 to the power of the number of rules, whatever the size of the input.
    """
    names = [f"vote_{name}" for name, *_ in RULES]
    measured = stored(text_measures(documents), "quality_measures")
    voted = measured.withColumns(
        {f"vote_{name}": vote(measure, bad, good) for name, measure, bad, good in RULES}
    )
    patterns = [
        (tuple(row[name] for name in names), row["count"]) for row in voted.groupBy(*names).count().collect()
    ]
    share, rates = estimate_accuracies(sorted(patterns))
    odds = F.lit(math.log(share / (1 - share)))
    for name, rate in zip(names, rates, strict=True):
        weight = {cast: math.log(good / bad) for cast, (good, bad) in rate.items()}
        odds += F.when(F.col(name) == 1, weight[1]).when(F.col(name) == -1, weight[-1]).otherwise(weight[0])
    good_probability = 1 / (1 + F.exp(-odds))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return voted.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (good_probability >= 0.5)).alias("kept"),
        good_probability.alias("good_probability"),
        "text_key",
    )


def good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are kept, with all their columns."""
    kept = (
        judge_documents(documents)
        .where("kept")
        .select(F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_key"))
        .distinct()
    )
    same = documents["doc_id"].eqNullSafe(F.col("_kept_id")) & (F.xxhash64(documents["text"]) == F.col("_kept_key"))
    return documents.join(kept.hint("shuffle_hash"), same, "left_semi")
