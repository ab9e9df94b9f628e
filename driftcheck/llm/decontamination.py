"""Find benchmark passages in documents, also when some words were edited.

The words of a passage take a random walk (the CGK embedding): at each step the
current word is written out, and a random bit drawn from that word and the step
decides whether to advance.  Two passages within a small edit distance fall into
step again after each edit, so their outputs differ in few places.  Each
repetition samples some output places and looks documents up by them.  Every hit
is then verified by exact edit distance.

A short passage has too few words for walks that avoid all edits.  It is cut into
one piece more than it may have edits, so that one piece is always unchanged, and
documents are looked up by these pieces.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftcheck.llm.word_arrays import LOWER_VALUES, Words, mixed, runs_of_words, span_hashes, split_words
from driftcheck.sources.staging import keyed_rows

# Steps of one walk and the output places that are sampled; a walk of 12 steps
# passes about 6 words.
STEPS = 12
SAMPLED = (0, 3, 6, 9, 11)
WORDS_PASSED = STEPS / 2
# Items from this length on are found by walks, shorter ones by their pieces.
WALKED_WORDS = 40
# Pairs of a document place and an item that are compared at once, which bounds memory.
PAIRS_AT_ONCE = 100_000
# Items compared in one pass over the documents; more items take more passes.
ITEMS_A_PASS = 20_000
FILTER_BITS = 16

# One odd factor per repetition turns word hashes into fresh random bits.
_FACTORS = mixed(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)

# Case and ASCII punctuation do not tell words apart.
PLAIN_VALUES = LOWER_VALUES.copy()
for _first, _last in ((33, 47), (58, 64), (91, 96), (123, 126)):
    PLAIN_VALUES[_first : _last + 1] = 0


def repetitions(recall: float, edits: float) -> int:
    """Walks needed to find a passage with a share ``edits`` of changed words with probability ``recall``."""
    unchanged = (1 - edits) ** WORDS_PASSED
    needed = max(1, math.ceil(math.log(1 - recall) / math.log(1 - unchanged)))
    if needed > len(_FACTORS):
        raise ValueError("this recall at this share of edits takes too many repetitions")
    return needed


def _slot(key: np.ndarray) -> np.ndarray:
    return (key >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def walk(hashes: np.ndarray, starts: np.ndarray, repetition: int, filters: list[np.ndarray], learn: bool = False):
    """Sampled walk outputs from each start, as one key.

    ``hashes`` ends in STEPS spare entries.  ``filters`` holds per sampled place
    the keys that items have there; starts without such a key drop out at once.
    With ``learn``, the keys are entered into the filters instead.  Returns the
    starts that are left and their keys.
    """
    bits = hashes * _FACTORS[repetition]
    at, key = starts, np.zeros(len(starts), dtype=np.uint64)
    for step in range(STEPS):
        if step in SAMPLED:
            key = mixed(key + hashes[at])
            known = filters[SAMPLED.index(step)]
            if learn:
                known[_slot(key)] = True
            else:
                keep = known[_slot(key)]
                starts, at, key = starts[keep], at[keep], key[keep]
        at = at + ((bits[at] >> np.uint64(40 + step)) & np.uint64(1)).astype(np.int64)
    return starts, key


def pairs(keys: np.ndarray, key: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of equal values in ``key`` and in the sorted ``keys``, in order of ``key``."""
    low = np.searchsorted(keys, key, "left")
    count = np.searchsorted(keys, key, "right") - low
    total = np.concatenate([[0], np.cumsum(count)])
    begin = 0
    while begin < len(key):
        stop = max(begin + 1, int(np.searchsorted(total, total[begin] + PAIRS_AT_ONCE, "right")) - 1)
        each = np.repeat(np.arange(begin, stop), count[begin:stop])
        yield each, low[each] + np.arange(len(each)) + total[begin] - total[each]
        begin = stop


@dataclass
class Pieces:
    """All pieces of one length: sorted keys, the items they are from and where they start there."""

    length: int
    keys: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray
    known: np.ndarray

    @classmethod
    def of(cls, parts: list[tuple[int, int, np.ndarray]]) -> list[Pieces]:
        """Tables of the pieces (item, offset, words), one for each length."""
        tables = []
        for length in sorted({len(words) for _, _, words in parts}):
            own = [part for part in parts if len(part[2]) == length]
            keys = np.concatenate([span_hashes(words, length) for _, _, words in own])
            order = np.argsort(keys, kind="stable")
            known = np.zeros(1 << FILTER_BITS, dtype=bool)
            known[_slot(keys)] = True
            owners, offsets = np.array([part[:2] for part in own]).T
            tables.append(cls(length, keys[order], owners[order], offsets[order], known))
        return tables

    def places(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Where pieces are in a text, with their items and their offsets in them."""
        key = span_hashes(hashes, self.length)
        at = np.flatnonzero(self.known[_slot(key)])
        for each, place in pairs(self.keys, key[at]):
            yield at[each], self.owners[place], self.offsets[place]


@dataclass
class Passages:
    """Benchmark items of one pass: their words, allowed edits and lookup tables.

    ``exact`` has items that are found only unchanged, ``pieces`` other short
    ones, and ``keys``, ``owners`` and ``filters`` belong to the walks.
    """

    ids: np.ndarray
    words: list[np.ndarray]
    allowed: np.ndarray
    exact: list[Pieces]
    pieces: list[Pieces]
    keys: list[np.ndarray]
    owners: list[np.ndarray]
    filters: list[list[np.ndarray]]

    @classmethod
    def of(
        cls, ids: list[int], texts: list[str], repeats: int, min_words: int, max_edits: float
    ) -> Passages | None:
        words = []
        for text in texts:
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            words.append(split_words(data, np.array([0, len(data)]), PLAIN_VALUES).hashes)
        # Punctuation that stands alone has hash 0; an item needs a word besides.
        worded = [i for i, own in enumerate(words) if own.any()]
        if not worded:
            return None
        words = [words[i] for i in worded]
        length = np.array([len(own) for own in words])
        allowed = np.where(length < min_words, 0, (max_edits * length).astype(np.int64))
        exact = [(i, 0, own[own != 0]) for i, own in enumerate(words) if len(own) < min_words]
        parts = []
        for i in np.flatnonzero((length >= min_words) & (length < WALKED_WORDS)).tolist():
            cuts = np.arange(allowed[i] + 2) * length[i] // (allowed[i] + 1)
            parts += [(i, a, words[i][a:b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
        walked = np.flatnonzero(length >= max(min_words, WALKED_WORDS))
        keys, owners, filters = [], [], []
        if len(walked):
            flat = np.concatenate([*(words[i] for i in walked), np.zeros(STEPS, dtype=np.uint64)])
            heads = np.cumsum(length[walked]) - length[walked]
            # Each repetition starts its walk elsewhere in the item, so that one edit spoils few of them.
            shares = (np.arange(repeats) + 0.5) / repeats
            offsets = np.floor(shares[:, None] * (length[walked] - WORDS_PASSED - 1)[None, :]).astype(np.int64)
            for repetition in range(repeats):
                known = [np.zeros(1 << FILTER_BITS, dtype=bool) for _ in SAMPLED]
                _, key = walk(flat, heads + offsets[repetition], repetition, known, learn=True)
                order = np.argsort(key, kind="stable")
                keys.append(key[order])
                owners.append(walked[order])
                filters.append(known)
        ids = np.array([ids[i] for i in worded])
        return cls(ids, words, allowed, Pieces.of(exact), Pieces.of(parts), keys, owners, filters)

    def alike(self, hashes: np.ndarray, starts: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Which items have enough of their words near their place when they start at ``starts``.

        Edits shift a word by at most their number, so no passage within the
        allowed edits is lost.
        """
        each, own = np.unique(items, return_inverse=True)
        length = np.array([len(self.words[i]) for i in each], dtype=np.int64)
        table = np.zeros((len(each), length.max(initial=0)), dtype=np.uint64)
        for row, i in enumerate(each):
            table[row, : length[row]] = self.words[i]
        wanted, shifts = table[own], int(self.allowed[each].max(initial=0))
        column = np.arange(table.shape[1])
        near = np.zeros(wanted.shape, dtype=bool)
        for shift in range(-shifts, shifts + 1):
            near |= hashes[np.clip(starts[:, None] + column + shift, 0, len(hashes) - 1)] == wanted
        near &= column < length[own][:, None]
        return near.sum(axis=1) >= length[own] - self.allowed[items]

    def unchanged(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Row, item and end of the first copy of each item that is found only unchanged."""
        if not self.exact:
            return
        plain = np.flatnonzero(words.hashes)
        bounds = np.searchsorted(plain, words.bounds)
        for table in self.exact:
            for at, item, _ in table.places(words.hashes[plain]):
                row = np.searchsorted(bounds, at, side="right") - 1
                inside = at + table.length <= bounds[row + 1]
                at, item, row = at[inside], item[inside], row[inside]
                first = np.unique(row * len(self.words) + item, return_index=True)[1]
                end = plain[at[first] + table.length - 1] + 1 - words.bounds[row[first]]
                yield from zip(row[first].tolist(), item[first].tolist(), end.tolist(), strict=True)


def edit_distance_within(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into some stretch of ``text``, and where that stretch ends.

    Bit i of the vectors stands for word i of the item; one pass over the text
    updates all rows of the edit table at once.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best, end = distance, 0
    for i, word in enumerate(text.tolist()):
        equal = places.get(word, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right, left = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(right & last) - bool(left & last)
        right, left = (right << 1) & full, (left << 1) & full
        up, down = left | (full & ~(diagonal | right)), right & diagonal
        if distance < best:
            best, end = distance, i + 1
    return best, end


def find_passages(passages: Passages):
    """Mapper from documents to the benchmark items found in them."""

    def candidates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, items = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        for table in passages.pieces:
            for at, item, offset in table.places(hashes):
                keep = passages.alike(hashes, at - offset, item)
                starts.append(at[keep])
                items.append(item[keep])
        padded = np.concatenate([hashes, np.zeros(STEPS, dtype=np.uint64)])
        every = np.arange(len(hashes))
        for repetition, keys in enumerate(passages.keys):
            at, key = walk(padded, every, repetition, passages.filters[repetition])
            for each, place in pairs(keys, key):
                starts.append(at[each])
                items.append(passages.owners[repetition][place])
        return np.concatenate(starts), np.concatenate(items)

    def mapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[int, int], tuple[int, int]] = {}
            for words in runs_of_words(batch.column("text"), PLAIN_VALUES):
                for r, i, end in passages.unchanged(words):
                    found.setdefault((r + words.first_row, i), (0, end))
                at, item = candidates(words.hashes)
                row = np.searchsorted(words.bounds, at, side="right") - 1
                # Hits of one item close together are one candidate stretch.
                order = np.lexsort((at, item, row))
                reach: tuple[int, int, int] = (-1, -1, -1)
                for r, i, p in zip(row[order].tolist(), item[order].tolist(), at[order].tolist(), strict=True):
                    if (r, i) == reach[:2] and p < reach[2]:
                        continue
                    own = passages.words[i]
                    allowed = int(passages.allowed[i])
                    first = max(int(words.bounds[r]), p - len(own) - allowed)
                    stop = min(int(words.bounds[r + 1]), p + 2 * len(own) + allowed)
                    distance, end = edit_distance_within(own, words.hashes[first:stop])
                    reach = (r, i, p + len(own))
                    key = (r + words.first_row, i)
                    if distance <= allowed and distance < found.get(key, (len(own), 0))[0]:
                        found[key] = (distance, first + end - int(words.bounds[r]))
            if found:
                rows, items = np.array(list(found)).T
                yield pa.record_batch(
                    [
                        batch.column("doc_id").take(pa.array(rows)),
                        pa.array(passages.ids[items]),
                        pa.array([distance for distance, _ in found.values()], pa.int32()),
                        pa.array([end for _, end in found.values()], pa.int64()),
                        pa.array([len(passages.words[i]) for i in items], pa.int32()),
                    ],
                    names=["doc_id", "item_id", "edits", "end_word", "item_words"],
                )

    return mapper


def contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    max_edits: float = 0.25,
    recall: float = 0.95,
    min_words: int = 8,
) -> DataFrame:
    """Documents that hold a benchmark item with at most a share ``max_edits`` of its words edited.

    Returns one row per document and item found: doc_id, item_id, edits (words
    inserted, deleted or replaced), end_word (words of the document up to the
    passage's end) and item_words.  Case and ASCII punctuation are ignored.
    Items of fewer than ``min_words`` words are found only unedited; NULL items and
    those without a word are not searched for.  A NULL text holds nothing.
    Repeated rows give repeated results.

    Exact passages are always found, and so are edited ones of items of fewer than
    ``WALKED_WORDS`` words.  A longer one with ``max_edits`` edits is found with at
    least probability ``recall``.  Benchmark items are sent to the executors
    20,000 at a time, with one pass over the documents for each such block.
    """
    repeats = repetitions(recall, max_edits)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    schema = "doc_id long, item_id long, edits int, end_word long, item_words int"
    rows = (
        benchmark.where("item_id is not null and text is not null")
        .select(F.col("item_id").cast("long"), "text")
        .distinct()
        .toLocalIterator()
    )
    found = documents.sparkSession.createDataFrame([], schema)
    while block := list(islice(rows, ITEMS_A_PASS)):
        passages = Passages.of([row[0] for row in block], [row[1] for row in block], repeats, min_words, max_edits)
        if passages is not None:
            found = found.union(texts.mapInArrow(find_passages(passages), schema))
    return found


def without_benchmark(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``documents`` without those that hold a benchmark item, whether or not they have a doc_id."""
    rows = keyed_rows(documents, "benchmark_search_rows")
    texts = rows.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text"))
    found = contaminated_documents(texts, benchmark, **options).select(F.col("doc_id").alias("_found")).distinct()
    return rows.join(found, F.col("key") == F.col("_found"), "left_anti").select("row.*")
