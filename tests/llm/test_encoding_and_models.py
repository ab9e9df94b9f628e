"""Token files, page texts and toxicity scores, on made-up rows."""

import os
import random
import time
import zlib

import numpy as np
import pytest

from driftcheck.llm import recurrent_model
from driftcheck.llm.html_extraction import (
    block_examples,
    block_features,
    content_side,
    extract_main_text,
    learn_block_classifier,
    main_text,
    page_blocks,
)
from driftcheck.llm.range_coder import BLOCK_IDS, decode_blocks, encode_blocks
from driftcheck.llm.token_files import read_token_files, write_token_files
from driftcheck.llm.toxicity import score_toxicity


@pytest.mark.parametrize("kind", ["even", "skewed", "constant", "tiny", "largest"])
def test_range_coder_round_trip(kind):
    rng = np.random.default_rng(1)
    make = {
        "even": lambda n: rng.integers(0, 50_000, n),
        "skewed": lambda n: rng.zipf(1.3, n) % 50_000,
        "constant": lambda n: np.full(n, 7),
        "tiny": lambda n: rng.integers(0, 2, n),
        "largest": lambda n: rng.choice([0, 2**24 - 1], n),
    }[kind]
    blocks = [make(n).astype(np.uint32) for n in (0, 1, 2, 700, BLOCK_IDS, BLOCK_IDS)]
    coded = encode_blocks(blocks)
    assert np.array_equal(decode_blocks(b"".join(coded)), np.concatenate(blocks))
    assert np.array_equal(decode_blocks(coded[3]), blocks[3])


def test_a_damaged_block_is_noticed():
    coded = bytearray(encode_blocks([np.arange(500, dtype=np.uint32)])[0])
    coded[40] ^= 1
    with pytest.raises(ValueError):
        decode_blocks(bytes(coded))
    with pytest.raises(ValueError):
        decode_blocks(bytes(coded[:-4]))


def test_token_files_equal_direct_encoding(spark, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = [None, "", "  ", "It's DON'T, o'clock... x's", "Éa été.—“q”. a b c é.", "3.14 a1b2 #%$ <|endoftext|>x", "日本語。テスト", "z" * 5000]
    rng = random.Random(2)
    texts = odd + [" ".join(rng.choices(odd[3].split() + ["plain", "Words,", "here."], k=3000)) for _ in range(20)]
    rows = [(i * 3, text, 1) for i, text in enumerate(texts)] + [(None, "no id", 1), (3, "", 1)]
    path = str(tmp_path / "tokens")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, part int"), path, file)
    got = sorted(map(tuple, read_token_files(spark, path).collect()), key=lambda r: r[1])
    assert [r[0] for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    tokenizer, start = Tokenizer.from_file(file), 0
    by_id = {i: text for i, text, _ in rows if i != 3}
    for doc_id, first, count, check in got:
        assert first == start
        start += count
        ids = tokenizer.encode(by_id.get(doc_id) or "", add_special_tokens=False).ids + [1]
        assert (count, check) == (len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies.</div><article><h1>A title</h1><p>First  part &amp; more.<p>a < b<br>c</p>
<aside>Aside.</aside><form>Mail <input></form><div id="comments"><p>Nice post!</p></div></article>
<script>var x = "</p>";</script><footer>&copy; us</footer></body>"""


def test_main_text_of_pages(spark):
    rows = [(1, "u", PAGE), (2, "u", None), (3, None, ""), (4, "u", "<nav>x</nav>"), (None, "u", PAGE), (6, "u", "plain < text &")]
    frame = spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, text string")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_main_text(frame).collect()}
    article = "A title\nFirst part & more.\na < b c"
    assert got[1] == got[None] == (article, len(article))
    assert got[2] == got[3] == got[4] == ("", 0)
    assert extract_main_text(frame.limit(0)).collect() == []


@pytest.mark.parametrize(
    "wrapper",
    [
        "<form action=/>{}</form>",
        '<div class="content-sidebar-wrap">{}</div>',
        '<main><div class="has-sidebar">{}</div></main>',
        '<form><div class="social"><section id="comments">{}</section></div></form>',
        '<div class="has-sidebar">{}<ol class="comment-list"><li><article>Nice post, thanks.</article></ol></div>',
        '<div class="widget">{}</div><aside><article>Another story, in short.</article></aside>',
    ],
)
def test_an_article_is_kept_in_any_wrapper(wrapper):
    weights = learn_block_classifier(block_examples(PAGE))
    article = """<article class="post category-social"><h1>A title</h1><p>The first part of it.</p>
<div id="comments"><article>Nice post!</article></div></article>"""
    page = "<body><nav>Home</nav>" + wrapper.format(article) + "<footer>us</footer></body>"
    assert main_text(page, weights) == "A title\nThe first part of it."


def test_page_without_marks_and_a_very_long_page():
    weights = learn_block_classifier(block_examples(PAGE))
    long = "<article>" + "<p>A sentence with some words.</p>" * 20_000 + "</article><footer>x</footer>"
    assert main_text(long, weights).count("\n") == 19_999


@pytest.mark.parametrize(
    ("body", "text"),
    [
        ("<p title=Bob's>Hello world, this isn't lost.</p>", "Hello world, this isn't lost."),
        ("<p title=Bob's>No quote follows.</p>", "No quote follows."),
        ('<p>Before <img alt="5" screen"> after.</p>', "Before after."),
        ('<p>One.</p><p class="x>Two.</p><p>Three.</p>', "One.\nTwo.\nThree."),
        ('<p>One.</p><script type="a>b">var x = "</p>";</script ><p>Two.</p>', "One.\nTwo."),
        ('<p data-x="a > b" hidden = \'c > d\'>One.</p>', "One."),
    ],
)
def test_text_survives_stray_quotes(body, text):
    weights = learn_block_classifier(block_examples(PAGE))
    assert main_text(f"<nav>Home</nav><article>{body}</article>", weights) == text


@pytest.mark.parametrize("piece", ["<a ", "<a href=", '<a b="', "<a b='x ", "<! ", "</ ", "<script ", "<!--", "<script>", '<p a="x>'])
def test_time_grows_with_page_length_alone(piece):
    started = time.process_time()
    page_blocks(piece * 200_000)
    assert time.process_time() - started < 10


def test_cut_overrules_the_classifier():
    """Text with the looks of boilerplate stays beside other content, also on a page without marks."""
    weights = learn_block_classifier(block_examples(PAGE))
    sentence = "<p>This paragraph is long enough to look like the text of an article, and it ends as one.</p>"
    page = f"<div>{sentence * 3}<p>Short bit</p>{sentence * 3}</div>"
    alone = block_features(page_blocks(page)) @ weights
    assert alone[3] < 0 < alone[2]
    assert "Short bit" in main_text(page, weights).split("\n")


def test_cut_is_the_cheapest_labelling():
    from itertools import product

    from driftcheck.llm.html_extraction import NEIGHBOUR, SAME_CONTAINER

    rng = random.Random(3)
    for _ in range(60):
        scores = [rng.uniform(-2, 2) for _ in range(8)]
        containers = [rng.randrange(3) for _ in range(8)]
        last, edges = {}, []
        for i, container in enumerate(containers):
            edges += [(i - 1, i, NEIGHBOUR)] if i else []
            edges += [(last[container], i, SAME_CONTAINER)] if container in last else []
            last[container] = i

        def cost(labels):
            against = sum(abs(s) for s, label in zip(scores, labels) if (s > 0) != label)
            return against + sum(c for a, b, c in edges if labels[a] != labels[b])

        assert cost(content_side(scores, containers)) == pytest.approx(min(map(cost, product([False, True], repeat=8))))


def test_gradients_match_differences():
    rng = np.random.default_rng(4)
    network = recurrent_model.Network(3)
    for name, values in network.weights.items():
        network.weights[name] = rng.normal(0, 0.5, values.shape)
    vocabulary = recurrent_model.Vocabulary(np.arange(4), np.arange(5, 12), np.array([0, 2, 4, 5]))
    ids, filled, labels = rng.integers(0, 4, (5, 6)), np.ones((5, 6)), rng.integers(0, 2, 6).astype(float)
    filled[3:, 0] = 0

    def loss():
        scores = network.forward(network.gate_inputs(network.word_vectors(vocabulary)), ids, filled)[0]
        chance = recurrent_model.sigmoid(scores)
        return -(labels * np.log(chance) + (1 - labels) * np.log(1 - chance)).mean()

    found = network.gradients(vocabulary, ids, filled, labels, np.ones(6))
    for name, at in (("words", (2, 3)), ("pieces", (6, 1)), ("input", (1, 4, 9)), ("state", (0, 2, 20)), ("attention", (3,)), ("bias", (1, 5))):
        values = network.weights[name]
        middle = values[at]
        values[at] = middle + 1e-4
        up = loss()
        values[at] = middle - 1e-4
        down = loss()
        values[at] = middle
        assert (up - down) / 2e-4 == pytest.approx(found[name][at], abs=1e-4)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    plain = [f"word{i}" for i in range(300)]
    # Made-up insults for the test.
    insults = ["zorgface", "blibhead", "zorgbrain"]
    rows, labels = [], []
    for i in range(900):
        toxic = int(rng.random() < 0.3)
        words = rng.choices(plain, k=rng.randint(20, 120))
        for k in range(0, len(words), 15):
            words[k] = rng.choice(insults) if toxic else words[k]
        rows.append((i, " ".join(words), 0.5))
        labels.append((i, toxic))
    rows += [(5000, None, 0.5), (5001, "", 0.5), (None, "word1 word2", 0.5), (0, rows[0][1], 0.5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score double")
    marks = spark.createDataFrame([*labels, (None, 1), (5001, None)], "doc_id long, toxic int")
    scored = score_toxicity(documents, marks).collect()
    assert len(scored) == len(rows) and all(0 <= r["score"] <= 1 for r in scored)
    truth = dict(labels)
    tested = [r for r in scored if r["held_out"] and r["doc_id"] in truth]
    assert len(tested) > 200
    assert sum(r["predicted"] == truth[r["doc_id"]] for r in tested) >= 0.95 * len(tested)
    assert {r["predicted"] for r in scored if r["doc_id"] in (5000, 5001, None)} == {0}
    assert max(r["score"] for r in score_toxicity(documents, marks.limit(0)).collect()) < 1e-9
