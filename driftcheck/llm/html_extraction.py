"""Main text of web pages by a minimum cut over their text blocks.

A page becomes a row of text blocks.  A classifier says from a block's text how
likely it is part of the article; its costs are the capacities from the source and
to the sink.  Edges between neighbouring blocks, between blocks of one container,
and to the article or boilerplate element around a block make it costly to label
what lies close together differently.  The minimum cut is the cheapest labelling of the
page as a whole.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pages from which the block classifier is learned.
TRAINING_PAGES = 400

# Elements that are part of a line of text; every other element starts a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose text is never shown as text.
HIDDEN = "script|style|noscript|template|title|svg|iframe|object"
ARTICLE = frozenset(["article", "main"])
BOILERPLATE = frozenset("nav footer aside form menu dialog button select textarea fieldset".split())
# Parts of class, id and role values that mark boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disclaimer disqus dropdown footer header login menu "
    "modal nav navbar navigation newsletter notice notification pagination pager popup promo promoted "
    "promotion recommended related reply replies respond search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe subscription toolbar widget".split()
)
# Places whose articles are comments or pointers to other pages, by element and by whole class or id.
SIDE = frozenset("aside nav footer".split())
_SIDE_NAME = re.compile(
    r"(?:comments?|replies|related|recommended)"
    r"(?:[-_]?(?:area|articles|block|container|list|posts|section|stories|thread|wrap|wrapper))?"
)

# What follows a tag's name, up to its end.  A quote opens a value only right after an equals sign.
# The repeats never give back what they took, so time grows with the length of the page alone.
_ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)"
    rf"|<({HIDDEN})(?=[\s/>]){_ATTRIBUTES}(?:>.*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*+)({_ATTRIBUTES})(?:>|\Z)"
    rf"|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_LETTERS = re.compile(r"[a-z]+")


@dataclass
class Block:
    """Text between two block-level tags, and where it stands."""

    text: str
    container: int
    in_article: bool
    in_boilerplate: bool
    heading: bool
    linked: int


@dataclass
class _Element:
    tag: str
    number: int
    in_article: bool
    parent: _Element | None = None
    marked: bool = False
    side: bool = False
    in_side: bool = False
    holds_article: bool = False
    in_boilerplate: bool = False


@dataclass
class _Page:
    blocks: list[Block] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    elements: list[_Element] = field(default_factory=list)
    owners: list[_Element] = field(default_factory=list)

    def close(self, element: _Element) -> None:
        if self.pieces:
            text = " ".join(html.unescape("".join(self.pieces)).split())
            if text:
                heading = len(element.tag) == 2 and element.tag[0] == "h"
                self.blocks.append(Block(text, element.number, element.in_article, False, heading, self.linked))
                self.owners.append(element)
        self.pieces, self.linked = [], 0

    def open(self, tag: str, number: int, attributes: str, inside: _Element) -> _Element:
        marked, side = _boilerplate(tag, attributes, inside)
        element = _Element(tag, number, inside.in_article or tag in ARTICLE, inside, marked, side, inside.in_side or side)
        self.elements.append(element)
        holder = element if tag in ARTICLE else None
        while holder and not holder.holds_article:
            holder.holds_article = True
            holder = holder.parent
        return element

    def mark_boilerplate(self) -> None:
        """Pass marks on to everything inside, except those of elements wrapped around an article.

        Comments and related pages are often articles too, so their places stay
        marked, unless the page has no other article.
        """
        other = any(element.tag in ARTICLE and not element.in_side for element in self.elements)
        for element in self.elements:
            side = element.side and (other or element.parent.in_article)
            own = element.marked and (side or not element.holds_article)
            element.in_boilerplate = own or element.parent.in_boilerplate
        for block, element in zip(self.blocks, self.owners, strict=True):
            block.in_boilerplate = element.in_boilerplate


def _boilerplate(tag: str, attributes: str, inside: _Element) -> tuple[bool, bool]:
    """Whether an element looks like boilerplate, and whether articles in it are not the page's own."""
    marked = tag in BOILERPLATE or (tag == "header" and not inside.in_article)
    if "=" not in attributes or tag in ("body", "html"):
        return marked, tag in SIDE
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)).lower()
    side = tag in SIDE or any(_SIDE_NAME.fullmatch(name) for name in names.split())
    return marked or side or not BOILERPLATE_WORDS.isdisjoint(_LETTERS.findall(names)), side


def page_blocks(source: str) -> list[Block]:
    """Text blocks of a page in order; unclosed and stray tags are tolerated."""
    page, number, at, link = _Page(), 0, 0, False
    stack = [_Element("", 0, False)]
    for match in _TOKEN.finditer(source):
        if match.start() > at:
            piece = source[at : match.start()]
            page.pieces.append(piece)
            page.linked += len(piece) if link else 0
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                link = not match[2]
            elif tag == "br":
                page.pieces.append(" ")
            continue
        page.close(stack[-1])
        link = False
        if match[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
        elif tag not in VOID:
            # A paragraph or list item ends where the next block of its kind starts.
            if stack[-1].tag == "p" or (tag == "li" and stack[-1].tag == "li"):
                stack.pop()
            inside = stack[-1]
            number += 1
            own = tag not in ("p", "li") and not re.fullmatch("h[1-6]", tag)
            stack.append(page.open(tag, number if own else inside.number, match[4], inside))
    if at < len(source):
        page.pieces.append(source[at:])
    page.close(stack[-1])
    page.mark_boilerplate()
    return page.blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row of classifier inputs per block, from its text alone, in steps of a twentieth."""
    return np.array(
        [
            (
                1.0,
                round(20 * min(1.0, block.linked / len(block.text))) / 20,
                round(min(len(block.text), 400) / 20) / 20,
                round(min(block.text.count(" "), 40) / 2) / 20,
                block.text[-1] in ".!?:\"'",
                block.heading,
            )
            for block in blocks
        ]
    )


def surroundings(blocks: list[Block]) -> list[int]:
    """What the elements around each block say: 1 article, -1 boilerplate, 0 nothing."""
    article_page = any(block.in_article for block in blocks)
    return [
        -1 if block.in_boilerplate or (article_page and not block.in_article) else int(block.in_article) for block in blocks
    ]


def block_examples(source: str) -> np.ndarray:
    """Inputs and label of every block of a page that marks its article; other pages give none."""
    blocks = page_blocks(source)
    if not any(block.in_article for block in blocks):
        return np.empty((0, 7))
    return np.column_stack([block_features(blocks), np.array(surroundings(blocks)) > 0])


def learn_block_classifier(examples: np.ndarray, times: np.ndarray | None = None, rounds: int = 300) -> np.ndarray:
    """Weights of a logistic classifier of blocks, from rows of inputs and label that count ``times`` each."""
    # One long sentence and one short link, so that there is always something to learn from.
    given = np.array([[1, 0, 1, 1, 1, 0, 1], [1, 1, 0, 0, 0, 0, 0]], dtype=float)
    x, y = np.split(np.concatenate([given, examples]), [6], axis=1)
    y = y[:, 0]
    times = np.concatenate([np.ones(2), np.ones(len(examples)) if times is None else times])
    # Both labels weigh the same, however long the articles are.
    weight = times * np.where(y > 0, 0.5 / times[y > 0].sum(), 0.5 / times[y == 0].sum())
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        probability = 1 / (1 + np.exp(-x @ weights))
        slope = weight * probability * (1 - probability)
        curvature = (x * slope[:, None]).T @ x + 1e-3 * np.eye(len(weights))
        change = np.linalg.solve(curvature, x.T @ (weight * (y - probability)) - 1e-3 * weights)
        weights += change
        if np.abs(change).max() < 1e-8:
            break
    return weights


# Cost of labelling two neighbouring blocks, or two of one container, differently.
NEIGHBOUR, SAME_CONTAINER = 0.3, 1.5
# Highest cost of going against a block's text, and cost of going against the element around it.
# The latter outweighs the text and all other edges of a block.
TEXT, SURROUNDING = 2.0, 6.0


def content_side(scores: list[float], containers: list[int], around: list[int] | None = None) -> list[bool]:
    """Label blocks by the minimum cut; True is content.

    ``around`` ties a block to an article (1) or to boilerplate (-1), whose labels are given.
    ``scores`` are log-odds of being content.  A block's cost is paid for going
    against its score.  Flow is pushed along shortest paths until none is left
    (Dinic's method); what the source still reaches is content.
    """
    count = len(scores)
    arcs: list[list[list[int]]] = [[] for _ in range(count)]
    capacity: list[float] = []

    def connect(a: int, b: int, cost: float) -> None:
        arcs[a].append([b, len(capacity)])
        arcs[b].append([a, len(capacity) + 1])
        capacity.extend((cost, cost))

    last: dict[int, int] = {}
    for i, container in enumerate(containers):
        if i:
            connect(i - 1, i, NEIGHBOUR)
        if container in last:
            connect(last[container], i, SAME_CONTAINER)
        last[container] = i
    # Only the difference of a block's two terminal capacities matters.  An edge to something
    # with a given label is such a capacity.
    ties = [score + SURROUNDING * tie for score, tie in zip(scores, around or [0] * count, strict=True)]
    supply = [max(0.0, score) for score in ties]
    demand = [max(0.0, -score) for score in ties]
    while True:
        level = [0 if units > 1e-12 else -1 for units in supply]
        queue = [i for i in range(count) if level[i] == 0]
        for node in queue:
            for other, arc in arcs[node]:
                if level[other] < 0 and capacity[arc] > 1e-12:
                    level[other] = level[node] + 1
                    queue.append(other)
        if not any(demand[i] > 1e-12 for i in queue):
            return [depth >= 0 for depth in level]
        tried = [0] * count
        for start in [i for i in queue if level[i] == 0]:
            nodes, path = [start], []
            while nodes and supply[start] > 1e-12:
                node = nodes[-1]
                if demand[node] > 1e-12:
                    flow = min([supply[start], demand[node], *(capacity[arc] for arc in path)])
                    supply[start] -= flow
                    demand[node] -= flow
                    for arc in path:
                        capacity[arc] -= flow
                        capacity[arc ^ 1] += flow
                    nodes, path = [start], []
                    continue
                while tried[node] < len(arcs[node]):
                    other, arc = arcs[node][tried[node]]
                    if capacity[arc] > 1e-12 and level[other] == level[node] + 1:
                        nodes.append(other)
                        path.append(arc)
                        break
                    tried[node] += 1
                else:
                    nodes.pop()
                    if path:
                        path.pop()
                        tried[nodes[-1]] += 1


def main_text(source: str | None, weights: np.ndarray) -> str:
    """Article text of one page: its content blocks in order, one per line."""
    blocks = page_blocks(source) if source else []
    if not blocks:
        return ""
    scores = np.clip(block_features(blocks) @ weights, -TEXT, TEXT).tolist()
    content = content_side(scores, [block.container for block in blocks], surroundings(blocks))
    return "\n".join(block.text for block, keep in zip(blocks, content, strict=True) if keep)


def extract_main_text(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars, one row per input row.

    White space inside a block becomes one space, and blocks are joined by line
    breaks.  A NULL, empty or text-less page has an empty text.  The block
    classifier is learned from ``training_pages`` different pages, chosen by a hash.
    """
    marks = pages.where("html is not null").select(F.xxhash64("html").alias("mark")).distinct()
    last = marks.orderBy("mark").limit(training_pages).agg(F.max("mark")).first()[0]

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column("html"):
                yield pa.record_batch([pa.array(list(block_examples(source.as_py())), pa.list_(pa.float64()))], names=["row"])

    # Pages stay where they are: only the distinct rows of inputs come back, which are few.
    chosen = F.xxhash64("html") <= F.lit(last).cast("long")
    sample = pages.where(F.col("html").isNotNull() & chosen).select("html")
    rows = sample.mapInArrow(examples, "row array<double>").groupBy("row").count().orderBy("row").collect()
    weights = learn_block_classifier(
        np.array([row["row"] for row in rows]).reshape(-1, 7), np.array([row["count"] for row in rows], dtype=float)
    )

    def mapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source.as_py(), weights) for source in batch.column("html")]
            yield pa.record_batch(
                [
                    batch.column("page_id"),
                    batch.column("url"),
                    pa.array(texts, pa.string()),
                    pa.array([len(text) for text in texts], pa.int64()),
                ],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        mapper, "page_id long, url string, text string, n_chars long"
    )
