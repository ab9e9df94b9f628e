"""Mixing, sharding, quality rules and preference pairs, on made-up rows."""

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from driftcheck.llm.mixing import block_quotas, mix_documents, mix_plan
from driftcheck.llm.preference_format import format_preferences
from driftcheck.llm.quality_rules import good_documents, judge_documents
from driftcheck.llm.sharding import jump_shard, shard_documents

SCHEMA = "doc_id long, text string, source string, row string, _copies int"


def documents(spark, rows):
    """Rows of (doc_id, text, source) with further columns whose names the operators use inside."""
    return spark.createDataFrame([(*row, "r", 1) for row in rows], SCHEMA)


def mixed_rows():
    rng = random.Random(1)
    sizes = {"a": 40, "b": 900, "c": 300, None: 200}
    rows = [(i, "w " * rng.randint(0, 40), rng.choices(list(sizes), list(sizes.values()))[0]) for i in range(1500)]
    return [*rows, (2000, None, "a"), (2001, "", "empty"), (3, rows[3][1], rows[3][2])]


def test_mix_meets_its_targets(spark):
    rows = mix_plan(documents(spark, mixed_rows())).collect()
    assert len(rows) == len(mixed_rows())
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    # By hand: weights 5, 2, 1, 5, 2 for a, b, c, empty, NULL; sources stop at three times their size.
    weights = {"a": 5, "b": 2, "c": 1, "empty": 5, None: 2}
    level = sum(sizes.values())
    low, high = 0.0, float(level)
    for _ in range(100):
        middle = (low + high) / 2
        full = sum(min(weights[s] * middle, 3 * sizes[s]) for s in weights)
        low, high = (middle, high) if full < level else (low, middle)
    for source in weights:
        assert target[source] == pytest.approx(min(weights[source] * low, 3 * sizes[source]), abs=1)
        assert abs(taken[source] - target[source]) <= max(3, 0.002 * level)
    again = mix_plan(documents(spark, mixed_rows()).repartition(5)).collect()
    assert Counter(map(str, again)) == Counter(map(str, rows))


def test_quotas_are_sainte_lague_seats(spark):
    targets = {"a": 5.3, "b": 2.2, "c": 0.9, "d": 0.0, "e": 9.1}
    frame = spark.createDataFrame([(s, 1, t) for s, t in targets.items()], "source string, source_size long, target double")
    got = {r["source"]: r["quota"] for r in block_quotas(frame).collect()}
    seats = Counter()
    for _ in range(10_000):
        seats[max(targets, key=lambda s: targets[s] / (2 * seats[s] + 1))] += 1
    assert got == {s: seats[s] for s in targets}


def test_small_sources_meet_their_targets(spark):
    rows = [(i, "w " * 50_000, "large") for i in range(20)]
    rows += [(100, "one two three four", "small"), (101, "five", "small"), (102, "w " * 41, "medium")]
    plan = mix_plan(documents(spark, rows)).collect()
    taken = Counter()
    for r in plan:
        taken[r["source"]] += r["taken"]
    # By hand: both small sources stop at three times their size.
    assert (taken["small"], taken["medium"]) == (15, 123)
    assert taken["large"] == pytest.approx(1_000_046 - 138, abs=1)
    assert {r["source"] for r in mix_documents(documents(spark, rows)).collect()} == {"large", "small", "medium"}


def test_mixed_documents_keep_their_columns(spark):
    frame = documents(spark, mixed_rows())
    mixed = mix_documents(frame)
    assert mixed.columns == frame.columns and mixed.count() > 0
    assert mix_documents(frame.limit(0)).count() == 0


def test_shards_move_rows_only_into_the_new_one(spark):
    keys = spark.range(20_000).select("id", *[jump_shard(F.col("id"), n).alias(f"n{n}") for n in (1, 5, 6, 16, 17)])
    rows = keys.collect()
    assert {r["n1"] for r in rows} == {0}
    for small, large in (("n5", "n6"), ("n16", "n17")):
        moved = [r for r in rows if r[small] != r[large]]
        assert {r[large] for r in moved} == {int(small[1:])}
        assert len(moved) == pytest.approx(len(rows) / int(large[1:]), rel=0.2)
    assert max(Counter(r["n16"] for r in rows).values()) < 1.2 * len(rows) / 16


def test_slots_have_no_gaps(spark):
    rows = shard_documents(documents(spark, [*mixed_rows(), (None, "é", None), (None, None, None)])).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    odd = {(r["size"], r["text_crc32"]) for r in rows if r["doc_id"] is None}
    assert odd == {(3, zlib.crc32("é".encode())), (1, 0)}
    assert shard_documents(documents(spark, [])).collect() == []


def test_rows_of_one_id_keep_their_slots_under_any_partitioning(spark):
    docs = documents(spark, [(7, f"text {i}", None) for i in range(500)])
    slots = [
        {(r["text_crc32"], r["slot"]) for r in shard_documents(docs.repartition(parts, column)).collect()}
        for parts, column in ((3, "text"), (7, F.reverse("text")))
    ]
    assert slots[0] == slots[1]
    assert sorted(slot for _, slot in slots[0]) == list(range(500))


def prose(rng, words):
    return " ".join(rng.choice(["lorem", "ipsum", "dolor", "amet", "tempor"]) + str(rng.choice("abcdefghij")) for _ in range(words))


def quality_rows():
    rng = random.Random(2)
    good = [(i, prose(rng, rng.randint(60, 200)) + ".", "s") for i in range(300)]
    shouting = [(1000 + i, " ".join(w.upper() + "!!" for w in prose(rng, 80).split()), "s") for i in range(30)]
    symbols = [(2000 + i, " ".join(w + "%%%" for w in prose(rng, 80).split()), "s") for i in range(30)]
    odd = [(3000, None, "s"), (3001, "", "s"), (3002, "same line here\n" * 40, "s"), (3003, "a b c d a b c d", "s"), (3004, "\n \n x \n x", "s")]
    return good + shouting + symbols + odd + good[:1]


def test_measures_equal_brute_force(spark):
    texts = {i: text or "" for i, text, _ in quality_rows()}
    for r in judge_documents(documents(spark, quality_rows())).collect():
        text = texts[r["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = Counter(zip(words, words[1:], words[2:]))
        covered = {k + d for k in range(len(words) - 2) if grams[tuple(words[k : k + 3])] > 1 for d in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        measures = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == measures
        assert r["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_good_texts_stay_and_junk_goes(spark):
    frame = documents(spark, quality_rows())
    kept = good_documents(frame)
    assert kept.columns == frame.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([*range(300), 0])
    assert good_documents(frame.limit(0)).count() == 0


def test_preferences_share_their_prompt(spark):
    # Made-up chat turns for the test.
    turns = [
        (1, "chosen", 0, "user", "Hi"), (1, "chosen", 1, "assistant", "Hello"), (1, "chosen", 2, "user", "More"),
        (1, "chosen", 3, "assistant", "Sure."),
        (1, "rejected", 1, "assistant", "Hello"), (1, "rejected", 0, "user", "Hi"), (1, "rejected", 2, "user", "More"),
        (1, "rejected", 3, "assistant", "No"),
        (2, "chosen", 0, "user", None), (2, "chosen", 1, None, "x"), (2, "rejected", 0, "user", ""),
        (3, "chosen", 0, "assistant", "alone"), (None, "rejected", 0, "assistant", "lost"),
    ]
    frame = spark.createDataFrame(turns, "pair_id long, side string, turn int, role string, text string")
    rows = {r["pair_id"]: r for r in format_preferences(frame).collect()}
    first = rows[1]
    assert first["n_shared"] == 3
    assert first["prompt"] == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\nMore<|end|>\n"
    assert first["chosen_completion"] == "<|assistant|>\nSure.<|end|>\n"
    marked = [first["rejected_completion"][s["start"] : s["end"]] for s in first["rejected_loss_spans"]]
    assert marked == ["No<|end|>"]
    assert (rows[2]["n_shared"], rows[2]["rejected_completion"], rows[2]["chosen_loss_spans"]) == (1, "", [])
    assert (rows[3]["n_shared"], rows[3]["rejected_completion"]) == (0, "")
    assert rows[None]["chosen_completion"] == "" and len(rows) == 4
    assert format_preferences(frame.limit(0)).count() == 0
