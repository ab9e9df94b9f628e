"""Prefix trie, tokenizer alignment and language identification, on made-up rows."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from driftcheck.llm.language_id import FOREIGN_SHARE, SHARPNESSES, calibrate, identify_languages
from driftcheck.llm.prefix_trie import conversation_trie
from driftcheck.llm.token_alignment import ByteLevelTokens, PieceAligner, PieceTokens, _chunk, align_tokens

TURNS = "conv_id long, turns array<struct<role: string, text: string>>, depth int, part string"


def expected_nodes(conversations):
    """Brute force: every prefix of every conversation as a dictionary key."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv_id, depth == len(turns)))
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        below = children[prefix]
        leaves[prefix] = sum(leaves[child] for child in below) if below else 1
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        saved[prefix] = own + sum(saved[child] for child in below)
    return Counter(
        (
            min(conv for conv, _ in own),
            len(prefix),
            min(conv for conv, _ in members[prefix[:-1]]) if prefix else None,
            len(own),
            len(children[prefix]),
            leaves[prefix],
            saved[prefix],
            ",".join(str(conv) for conv, ends in sorted(own) if ends),
        )
        for prefix, own in members.items()
    )


@pytest.mark.parametrize("shards", ["1", "13"])
def test_trie_equals_brute_force(spark, shards):
    rng = random.Random(7)
    # Made-up turns; many conversations are equal, one is long, some have no turns at all.
    turns = [("user", "hé"), ("assistant", "yes"), (None, "x" * 40), ("user", None), ("user", "")]
    rows = [(i, [turns[min(rng.randrange(8), 4)] for _ in range(rng.randrange(6))]) for i in range(300)]
    rows += [(1000 + i, [turns[0]] * 3) for i in range(400)] + [(2000, turns * 30), (2001, turns * 29), (2002, None), (-5, [])]
    frame = spark.createDataFrame([(*row, 0, "x") for row in rows], TURNS)
    before = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", shards)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = Counter(map(tuple, conversation_trie(frame).collect()))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert got == expected_nodes(rows)


def test_trie_without_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).collect() == []
    assert conversation_trie(spark.createDataFrame([(None, [("user", "a")], 0, "x")], TURNS)).collect() == []


def expected_alignment(texts, folder):
    """Brute force: encode whole texts and compare all byte ranges."""
    import sentencepiece
    from tokenizers import Tokenizer

    from driftcheck.llm.token_alignment import byte_alphabet

    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    alphabet = byte_alphabet()

    def spans(tokens):
        at, out = 0, []
        for number, own in tokens:
            out.append((number, at, at + len(own)))
            at += len(own)
        return out

    found, counts = [], Counter()
    for text in texts:
        tokens_a = [(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        pieces = [(i, b.id_to_piece(i)) for i in b.encode(text or "")]
        tokens_b = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        whole = {b"".join(own for _, own in side) for side in (tokens_a, tokens_b)} == {f" {text}".encode()}
        if not text or not whole:
            found.append(([], [], []))
            continue
        left, right = spans(tokens_a), spans(tokens_b)
        links = [(i, j) for i, s, e in left for j, t, f in right if s < f and t < e]
        found.append((left, right, links))
        counts.update(set(links))
    best = defaultdict(int)
    for (i, _), times in counts.items():
        best[i] = max(best[i], times)
    rows = []
    for left, right, links in found:
        cuts = sorted({e for *_, e in left} & {e for *_, e in right})
        groups = [
            "|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (left, right))
            for low, high in zip([0, *cuts], cuts)
        ]
        top = sum(counts[link] == best[link[0]] for link in links)
        rows.append((len(left), len(right), len(cuts), len(links), top, sum(map(counts.get, links)), ";".join(groups)))
    return rows


def test_alignment_equals_brute_force(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(3)
    texts = [None, "", " ", "foo ", " foo", "a  b", "it's <|endoftext|> </s>", "a▁b", "日本語 テキスト", "\t tab\x00nul", "x　 y\xa0 z", "😀 😀"]
    pieces = [" ", "  ", "\n", "the", " of", "é", "'s", "1", "▁", ".", "\xa0", "漢", "\t", " international"]
    texts += ["".join(rng.choices(pieces, k=rng.randrange(1, 14))) for _ in range(300)]
    frame = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(texts)], "doc_id long, text string, chunk int, groups string")
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    got = [tuple(row)[1:] for row in sorted(align_tokens(frame, *files).collect())]
    want = expected_alignment(texts, folder)
    assert got == want
    assert align_tokens(frame.limit(0), *files).collect() == []


def test_repeated_words_of_a_text_are_held_once():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    byte_level, piece_model = [Path(folder, name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligner = PieceAligner(ByteLevelTokens(byte_level), PieceTokens(piece_model))
    texts = ["the cat and " * 5000, None, "", "the", "the"]
    chunk = _chunk(aligner, pa.array(range(len(texts))), pa.array(texts), 0)
    rows = chunk.to_pylist()
    assert max(len(value) for row in rows for value in row.values() if isinstance(value, list)) < 10
    assert [sum(row["times"]) for row in rows] == [row["n_links"] for row in rows]
    assert rows[0]["n_links"] >= 15000 and rows[1]["places"] == rows[2]["places"] == [] and rows[3]["places"] == rows[4]["places"]


def test_languages_on_unseen_texts(spark):
    rng = random.Random(5)
    # Made-up languages: words of two or three syllables from different sets.
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "ein", "ung", "ö"], "cc": ["ка", "ло", "ми"]}

    def text(language, words):
        return " ".join("".join(rng.choices(syllables[language], k=rng.choice((2, 3)))) for _ in range(words))

    examples = [(lang, text(lang, 30)) for lang in syllables for _ in range(80)] + [(None, "ka lo"), ("aa", None)]
    asked = [(i, lang, text(lang, 12)) for i, lang in enumerate(list(syllables) * 30)]
    odd = [(900, "und", None), (901, "und", ""), (902, "und", "12 ²! ½\n"), (903, "aa", "KALO " * 300_000)]
    frame = spark.createDataFrame([(i, own, "x") for i, _, own in asked + odd], "doc_id long, text string, score string")
    learned = spark.createDataFrame(examples, "lang string, text string")
    got = {row["doc_id"]: row for row in identify_languages(frame, learned).collect()}
    assert {i: got[i]["lang_pred"] for i in got} == {i: lang for i, lang, _ in asked + odd}
    assert all(0 <= row["score"] <= 1 for row in got.values())
    assert got[900]["score"] == 0 and got[900]["is_foreign"] is None
    without = identify_languages(frame, learned.limit(0)).collect()
    assert {row["lang_pred"] for row in without} == {"und"} and len(without) == len(got)


def test_every_example_teaches_its_language(spark):
    # Made-up languages with one text each, written in letters of their own.
    letters = {f"l{i:02}": [chr(0x4E00 + 8 * i + j) for j in range(8)] for i in range(40)}
    learned = spark.createDataFrame([(lang, "".join(own) * 3) for lang, own in letters.items()], "lang string, text string")
    asked = spark.createDataFrame([(i, "".join(own[2:7])) for i, own in enumerate(letters.values())], "doc_id long, text string")
    got = {row["doc_id"]: row["lang_pred"] for row in identify_languages(asked, learned).collect()}
    assert got == dict(enumerate(letters))


def test_calibration_uses_every_measured_text(spark):
    rng = np.random.default_rng(11)
    # Made-up measures; the few rows with a high loss at all but one sharpness decide which is best.
    count, best = 9001, 5
    letters, nats = rng.integers(1, 9, (2, count)) ** 2, rng.integers(1000, 4000, (2, count)) / 1000
    losses = np.tile(np.arange(len(SHARPNESSES)), (count, 1))
    losses[-3:] = 10**6
    losses[-3:, best] = 0
    rows = [(lang, int(letters[i, j]), float(nats[i, j]), losses[j].tolist()) for i, lang in enumerate(["aa", "bb"]) for j in range(count)]
    measured = spark.createDataFrame(rows, "lang string, letters long, nats double, losses array<long>")
    got = calibrate(measured, ["aa", "bb", "cc"])
    usual = np.median(nats, axis=1)
    most = np.quantile((nats - usual[:, None]) * np.sqrt(letters), 1 - FOREIGN_SHARE, axis=1)
    assert got.sharpness == SHARPNESSES[best]
    assert got.usual.tolist() == pytest.approx([*usual, 0])
    assert got.most.tolist() == pytest.approx([*most, np.inf])
