"""Near duplicates, repeated passages and benchmark items against brute force, on made-up texts."""

import hashlib
import random

import numpy as np
import pytest

from driftcheck.llm.components import connected_components
from driftcheck.llm.decontamination import contaminated_documents, edit_distance_within, without_benchmark
from driftcheck.llm.jaccard_join import first_of_each_class, meeting_shingles, near_duplicate_classes
from driftcheck.llm.repeated_passages import remove_repeated_passages
from driftcheck.llm.signature_tree import similar_groups

SCHEMA = "doc_id long, text string, source string, _doc string, first int, text_key int"


def documents(spark, rows):
    """Rows of (doc_id, text) with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, text, "s", "x", 1, 2) for i, text in rows], SCHEMA)


def made_up_texts(seed: int = 1) -> list[tuple[int, str | None]]:
    """Random texts with exact and near copies, shared passages, and odd ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts: list[str | None] = []
    passage = " ".join(rng.choices(vocabulary, k=70))
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.randint(60, 200))
        texts.append(" ".join(words))
        for edits in (0, 2, 8):
            copy = words.copy()
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append("\n".join(copy))
        texts.append(" ".join(rng.choices(vocabulary, k=20)) + " " + passage + " " + " ".join(rng.choices(vocabulary, k=9)))
    texts += [None, "", " \t\n", "one two", "One two", "one  two", "x " * 500, "x " * 900, " ".join(vocabulary) * 30]
    rng.shuffle(texts)
    return list(enumerate(texts))


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_classes(rows):
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                one, other = sorted((root(a), root(b)))
                group[other] = one
    return {(i, len(sets[i]), root(i)) for i in sets}


def test_near_duplicate_classes_equal_brute_force(spark):
    rows = made_up_texts()
    got = near_duplicate_classes(documents(spark, rows)).collect()
    assert {tuple(r) for r in got} == expected_classes(rows)


def test_texts_with_the_same_page_template_do_not_meet(spark):
    rng = random.Random(8)
    template = [f"menu{i}" for i in range(80)]
    rows = []
    for i in range(0, 600, 2):
        words = [*template, *(f"w{rng.randrange(10**6)}" for _ in range(120))]
        rows.append((i, " ".join(words)))
        if i % 30 == 0:
            words[150] = "edited"
            rows.append((i + 1, " ".join(words)))
    met = meeting_shingles(documents(spark, rows).select("doc_id", "text"), 5, 75).select("doc_id").distinct()
    assert {r["doc_id"] for r in met.collect()} == {j for i in range(0, 600, 30) for j in (i, i + 1)}
    got = near_duplicate_classes(documents(spark, rows)).collect()
    assert {tuple(r) for r in got} == expected_classes(rows)


def test_near_duplicates_keep_all_columns_and_one_of_each_class(spark):
    frame = documents(spark, made_up_texts(2))
    kept = first_of_each_class(frame)
    assert kept.columns == frame.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, _, c in expected_classes(made_up_texts(2)) if i == c}


def test_near_duplicates_of_odd_rows(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []
    twice = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f")]
    got = sorted(map(str, (tuple(r) for r in near_duplicate_classes(documents(spark, twice)).collect())))
    assert got == sorted(map(str, [(1, 2, 1), (1, 2, 1), (None, 2, None), (2, 2, 1)]))


def test_rows_without_an_id_of_their_own_are_dropped_too(spark):
    copies = [(None, "a b c d e f"), (None, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f")]
    others = [(None, "g h i j k l"), (None, "g h i j k l"), (5, "m n o p q r"), (None, None), (None, "")]
    kept = first_of_each_class(documents(spark, copies + others)).collect()
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in kept) == sorted(
        [("5", "a b c d e f"), ("None", "g h i j k l"), ("5", "m n o p q r"), ("None", "None"), ("None", "")]
    )
    benchmark = spark.createDataFrame([(1, "b c d e")], "item_id long, text string")
    clean = without_benchmark(documents(spark, copies + others), benchmark).collect()
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in clean) == sorted((str(i), str(t)) for i, t in others)


def test_signature_tree_equals_all_pairs():
    rng = np.random.default_rng(3)
    base = [np.unique(rng.integers(0, 1 << 60, rng.integers(1, 300), dtype=np.uint64)) for _ in range(40)]
    sets = [np.unique(own[rng.random(len(own)) < keep]) for own in base for keep in (1, 0.95, 0.85, 0.7)]
    first = similar_groups(sets)
    groups = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b in range(a):
            shared = len(np.intersect1d(x, sets[b]))
            if shared and 100 * shared >= 75 * (len(x) + len(sets[b]) - shared) and groups[a] != groups[b]:
                old, new = max(groups[a], groups[b]), min(groups[a], groups[b])
                groups = [new if g == old else g for g in groups]
    assert first.tolist() == groups


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 300)] + [(5, 5)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(i, 100) for i in range(101, 161)} | {(i, 7) for i in range(200, 300)}


def expected_passages(rows, length):
    first: dict[tuple[str, ...], int] = {}
    words = {i: (text or "").split() for i, text in rows}
    for i in sorted(words):
        for k in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][k : k + length]), i)
    out = set()
    for i, own in words.items():
        covered = set()
        for k in range(len(own) - length + 1):
            if first[tuple(own[k : k + length])] < i:
                covered.update(range(k, k + length))
        kept = " ".join(word for k, word in enumerate(own) if k not in covered)
        out.add((i, len(own), len(covered), hashlib.sha256(kept.encode()).hexdigest(), kept))
    return out


@pytest.mark.parametrize("length", [50, 7])
def test_repeated_passages_equal_brute_force(spark, length):
    rows = made_up_texts(4)
    got = remove_repeated_passages(documents(spark, rows), length).collect()
    assert {tuple(r) for r in got} == expected_passages(rows, length)


def test_repeated_passages_of_odd_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
    text = " ".join(map(str, range(60)))
    rows = [(None, text), (3, text), (3, text), (4, text), (None, None)]
    got = sorted((str(r["doc_id"]), r["n_removed"]) for r in remove_repeated_passages(documents(spark, rows)).collect())
    assert got == [("3", 0), ("3", 0), ("4", 60), ("None", 0), ("None", 0)]


def test_edit_distance_equals_the_table():
    rng = random.Random(5)
    for _ in range(200):
        item = [rng.randrange(5) for _ in range(rng.randint(1, 70))]
        text = [rng.randrange(5) for _ in range(rng.randint(0, 90))]
        row = [0] * (len(text) + 1)
        for i, x in enumerate(item, 1):
            new = [i]
            for j, y in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert edit_distance_within(np.array(item, np.uint64), np.array(text, np.uint64))[0] == min(row)


def test_benchmark_items_are_found_also_when_edited(spark):
    rng = random.Random(6)
    vocabulary = [f"v{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(15, 60)))) for i in range(60)]
    rows, planted = [(999, None), (998, ""), (997, " ".join(rng.choices(vocabulary, k=30_000)))], set()
    for i, text in items:
        words = text.split()
        for _ in range(len(words) // 10):
            words[rng.randrange(len(words))] = "other"
        around = [" ".join(rng.choices(vocabulary, k=50)) for _ in range(2)]
        rows.append((i, f"{around[0]} {' '.join(words).upper()}, {around[1]}"))
        planted.add((i, i))
    benchmark = spark.createDataFrame([*items, (None, "x"), (70, None), (71, "too short")], "item_id long, text string")
    found = contaminated_documents(documents(spark, rows), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == planted
    clean = without_benchmark(documents(spark, rows), benchmark)
    assert {r["doc_id"] for r in clean.collect()} == {997, 998, 999}
    assert contaminated_documents(documents(spark, rows), benchmark.limit(0)).collect() == []


def test_short_benchmark_items_are_found(spark):
    rng = random.Random(7)
    vocabulary = [f"v{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=1 + i % 30))) for i in range(30, 300)]
    rows, planted = [(1, "Paris"), (2, "in paris - france?"), (3, "of France, Paris"), (4, "?")], {(2, 1)}
    for i, text in items:
        words = text.split()
        edits = len(words) // 4 if len(words) >= 8 else 0
        for k in [0, *rng.sample(range(1, len(words)), edits - 1)] if edits else []:
            words[k] = "other"
        rows.append((i, f"a b c {' '.join(words)} d e f"))
        planted.add((i, i))
    benchmark = spark.createDataFrame([*items, (1, "Paris, France"), (2, "?"), (3, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in contaminated_documents(documents(spark, rows), benchmark).collect()}
    assert planted <= set(found)
    # Items of one or two words may also be part of others.
    assert all(found[pair]["item_words"] <= 2 for pair in set(found) - planted)
    assert (found[2, 1]["edits"], found[2, 1]["end_word"], found[33, 33]["end_word"]) == (0, 4, 7)
