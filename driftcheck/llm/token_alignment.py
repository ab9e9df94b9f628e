"""Alignment of two tokenizers' ids over the same texts.

Both tokenizations of a text cover the same bytes.  All tokens of both sides are
sorted by where they start.  A group ends where a start reaches the running
maximum of the ends, so groups are the shortest stretches that both sides cut out.
Inside a group, every pair of tokens that share bytes is a link.

Texts are cut before spaces at places where both tokenizers always start a new
token.  Each distinct piece is encoded and aligned once per Python worker and then
reused, as a text's groups are those of its pieces in a row.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftcheck.llm.word_arrays import WHITE, mixed, powers, text_buffers
from driftcheck.sources.staging import stored

# Bytes of text whose pairs are counted together; one longer text is counted by itself.
CHUNK_BYTES = 1 << 21
# Bytes of text that are cut into pieces at a time, which bounds memory.
CUT_BYTES = 1 << 18
# Distinct pieces that a Python worker remembers between chunks and tasks.
REMEMBERED_PIECES = 250_000
# How the byte-level vocabulary's pattern splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

ID_BITS = np.int64(32)
_VALUES = np.random.default_rng(12).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Last two bytes of white space outside ASCII, in UTF-8.
_WIDE_END, _WIDE_MIDDLE = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_WIDE_END[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True
_WIDE_MIDDLE[[0xC2, 0x80, 0x81, 0x9A]] = True


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others are numbered from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class ByteLevelTokens:
    """Ids and token bytes of a byte-level BPE vocabulary, with the leading space given."""

    def __init__(self, definition: bytes) -> None:
        import tiktoken

        content = json.loads(definition)
        alphabet = byte_alphabet()
        special = {token["content"] for token in content["added_tokens"]}
        ranks = {
            bytes(alphabet[char] for char in token): number
            for token, number in content["model"]["vocab"].items()
            if token not in special
        }
        self.tokens = {number: token for token, number in ranks.items()}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, pieces: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + piece) for piece in pieces]


class PieceTokens:
    """Ids and token bytes of a sentencepiece model, which adds the leading space itself."""

    def __init__(self, definition: bytes) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        names = [self.model.id_to_piece(number) for number in range(self.model.piece_size())]
        self.tokens = {
            number: bytes([int(name[3:5], 16)]) if self.model.is_byte(number) else name.replace("▁", " ").encode()
            for number, name in enumerate(names)
        }
        if any(" " in name.replace("▁", " ").lstrip(" ") for name in names):
            raise ValueError("texts cannot be cut before spaces: a piece goes on after one")

    def encode(self, pieces: list[str]) -> list[list[int]]:
        return self.model.encode(pieces, num_threads=1)


def coalesce_intervals(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Align two gapless rows of tokens that end together, given by the tokens' ends.

    Returns the group of every A and every B token, and the links as positions in A and B.
    """
    ends = np.concatenate([a_ends, b_ends])
    starts = np.concatenate([[0], a_ends[:-1], [0], b_ends[:-1]])[: len(ends)]
    side = np.repeat([0, 1], [len(a_ends), len(b_ends)])
    order = np.lexsort((side, starts))
    starts, ends, side = starts[order], ends[order], side[order]
    reached = np.maximum.accumulate(ends)
    opens = np.ones(len(order), dtype=bool)
    opens[1:] = starts[1:] >= reached[:-1]
    group = np.cumsum(opens) - 1
    # The tokens that cover a start are the latest of each side, once all that start there are in.
    latest_a, latest_b = np.cumsum(side == 0) - 1, np.cumsum(side == 1) - 1
    complete = np.ones(len(order), dtype=bool)
    complete[:-1] = starts[1:] > starts[:-1]
    return group[side == 0], group[side == 1], latest_a[complete], latest_b[complete]


@dataclass
class Aligned:
    """What is known of distinct pieces: counts, links and rendered groups by position."""

    hashes: np.ndarray = field(default_factory=lambda: np.empty(0, dtype=np.uint64))
    entry: np.ndarray = field(default_factory=lambda: np.empty(0, dtype=np.int64))
    # Tokens of A and B and groups; a piece that a tokenizer does not give back has none.
    sizes: np.ndarray = field(default_factory=lambda: np.empty((0, 3), dtype=np.int64))
    whole: np.ndarray = field(default_factory=lambda: np.empty(0, dtype=bool))
    link_ends: np.ndarray = field(default_factory=lambda: np.zeros(1, dtype=np.int64))
    links: np.ndarray = field(default_factory=lambda: np.empty(0, dtype=np.int64))
    groups: list[str] = field(default_factory=list)


def _flat(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    count = np.array([len(row) for row in rows], dtype=np.int64)
    return np.fromiter(chain.from_iterable(rows), dtype=np.int64, count=int(count.sum())), count


class PieceAligner:
    """Aligns texts by their pieces, which it remembers."""

    def __init__(self, a: ByteLevelTokens, b: PieceTokens) -> None:
        self.sides = a, b
        self.lengths = [
            np.array([len(side.tokens.get(i, b"")) for i in range(max(side.tokens) + 1)], dtype=np.int64)
            for side in self.sides
        ]
        # Every id as text, before another id of its side and at the end of its side of a group.
        self.names = [
            np.array([f"{i}{mark}" for mark in marks for i in range(len(own))], dtype=object).reshape(2, -1)
            for own, marks in zip(self.lengths, (",|", ",;"), strict=True)
        ]
        self.known = Aligned()

    def _given_back(self, pieces: list[bytes], coded: list[list[list[int]]]) -> np.ndarray:
        """Which pieces both tokenizers give back byte by byte."""
        whole = np.ones(len(pieces), dtype=bool)
        expected = b" ".join([b"", *pieces])
        sizes = np.array([len(piece) + 1 for piece in pieces])
        for side, lengths, rows in zip(self.sides, self.lengths, coded, strict=True):
            ids, count = _flat(rows)
            token = side.tokens.__getitem__
            own = np.diff(np.concatenate([[0], np.cumsum(lengths[ids])])[np.concatenate([[0], np.cumsum(count)])])
            if np.array_equal(own, sizes) and b"".join(map(token, ids.tolist())) == expected:
                continue
            whole &= [b"".join(map(token, row)) == b" " + piece for row, piece in zip(rows, pieces, strict=True)]
        return whole

    def align(self, pieces: list[bytes]) -> Aligned:
        """Encode and align distinct pieces, all at once."""
        texts = [piece.decode() for piece in pieces]
        coded = [side.encode(texts) for side in self.sides]
        whole = self._given_back(pieces, coded)
        for rows in coded:
            for row in np.flatnonzero(~whole).tolist():
                rows[row] = []
        (a_ids, a_count), (b_ids, b_count) = map(_flat, coded)
        a_ends, b_ends = np.cumsum(self.lengths[0][a_ids]), np.cumsum(self.lengths[1][b_ids])
        a_group, b_group, link_a, link_b = coalesce_intervals(a_ends, b_ends)
        a_stops, b_stops = np.cumsum(a_count), np.cumsum(b_count)
        groups = np.append(a_group, a_group[-1] + 1 if len(a_group) else 0)[a_stops]
        return Aligned(
            sizes=np.stack([a_count, b_count, np.diff(groups, prepend=0)], axis=1),
            whole=whole,
            link_ends=np.searchsorted(link_a, a_stops),
            links=a_ids[link_a] << ID_BITS | b_ids[link_b],
            groups=self._rendered(a_ids, b_ids, a_group, b_group, a_stops + b_stops),
        )

    def _rendered(
        self, a_ids: np.ndarray, b_ids: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, stops: np.ndarray
    ) -> list[str]:
        """Groups of every piece as text: ``a1,a2|b1;a3|b2``."""
        last = [np.append(group[1:] != group[:-1], True).astype(np.int64)[: len(group)] for group in (a_group, b_group)]
        words = np.empty(len(a_ids) + len(b_ids), dtype=object)
        # A token comes after the earlier ones of its side and those of the other side's groups before it.
        words[np.arange(len(a_ids)) + np.searchsorted(b_group, a_group, side="left")] = self.names[0][last[0], a_ids]
        words[np.arange(len(b_ids)) + np.searchsorted(a_group, b_group, side="right")] = self.names[1][last[1], b_ids]
        words, stops = words.tolist(), stops.tolist()
        return ["".join(words[a:b])[:-1] for a, b in zip([0, *stops[:-1]], stops, strict=True)]

    def add(self, pieces: list[bytes], hashes: np.ndarray) -> None:
        old, new = self.known, self.align(pieces)
        place = np.searchsorted(old.hashes, hashes)
        self.known = Aligned(
            np.insert(old.hashes, place, hashes),
            np.insert(old.entry, place, np.arange(len(pieces)) + len(old.whole)),
            np.concatenate([old.sizes, new.sizes]),
            np.concatenate([old.whole, new.whole]),
            np.concatenate([old.link_ends, new.link_ends + old.link_ends[-1]]),
            np.concatenate([old.links, new.links]),
            old.groups + new.groups,
        )

    def entries(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Where each piece of a chunk is known, after learning those that are new."""
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known.hashes, distinct)
        new = at == len(self.known.hashes)
        new[~new] = self.known.hashes[at[~new]] != distinct[~new]
        if new.any():
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            self.add([data[a:b].tobytes() for a, b in spans], distinct[new])
            at = np.searchsorted(self.known.hashes, distinct)
        return self.known.entry[at][which]


def text_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts that lie end to end in ``data`` before spaces that follow other characters.

    Every piece stands for itself with one space before it: the one it was cut
    at, or at the start of a text the one that both tokenizers add.  Returns starts, ends
    and hashes of the pieces and the first piece of each text, with the count of all at the end.
    """
    size = len(data)
    cut = np.zeros(size + 1, dtype=bool)
    wide = np.zeros(size, dtype=bool)
    wide[1:] = _WIDE_END[data[1:]] & _WIDE_MIDDLE[data[:-1]]
    cut[1:size] = (data[1:] == 32) & ~WHITE[data[:-1]] & ~wide[:-1]
    # A space at the very start or end of a text belongs to the piece beside it.
    filled = np.flatnonzero(np.diff(offsets))
    cut[offsets[filled]] = cut[offsets[filled + 1] - 1] = False
    spaces = np.flatnonzero(cut)
    heads = offsets[filled]
    starts = np.sort(np.concatenate([spaces + 1, heads]))
    values = _VALUES[data]
    values[spaces] = 0
    up, down = powers(size)
    hashes = mixed(np.add.reduceat(values * up, starts) * down[starts]) if len(starts) else np.empty(0, dtype=np.uint64)
    ends = np.append(starts[1:], size)
    ends -= cut[ends - 1]
    return starts, ends, hashes, np.searchsorted(starts, offsets)


_aligners: dict[int, PieceAligner] = {}


def _aligner(a: bytes, b: bytes) -> PieceAligner:
    """The worker's aligner, with the pieces it remembers from earlier tasks."""
    key = hash((a, b))
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = PieceAligner(ByteLevelTokens(a), PieceTokens(b))
    return _aligners[key]


ALIGNED = (
    "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "places array<int>, times array<int>, pairs array<long>, documents array<int>"
)


def runs(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Rows of texts in stretches of about ``size`` bytes; one longer text is a stretch by itself."""
    row = 0
    while row < len(offsets) - 1:
        stop = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        stop = min(max(stop, row + 1), len(offsets) - 1)
        yield row, stop
        row = stop


def align_chunks(definitions):
    """Mapper from texts to their aligned groups, with the pairs of each chunk beside its first text."""

    def mapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*definitions.value)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
            for row, stop in runs(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), CHUNK_BYTES):
                own = batch.slice(row, stop - row)
                yield _chunk(aligner, own.column("doc_id"), own.column("text"), chunk)
                chunk += 1

    return mapper


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All positions of ranges, range by range."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


def _chunk(aligner: PieceAligner, doc_ids: pa.Array, texts: pa.Array, chunk: int) -> pa.RecordBatch:
    data, offsets = text_buffers(texts)
    if len(aligner.known.whole) > REMEMBERED_PIECES:
        aligner.known = Aligned()
    entries, bounds = [np.empty(0, dtype=np.int64)], [np.zeros(1, dtype=np.int64)]
    for row, stop in runs(offsets, CUT_BYTES):
        own = data[offsets[row] : offsets[stop]]
        starts, ends, hashes, firsts = text_pieces(own, offsets[row : stop + 1] - offsets[row])
        entries.append(aligner.entries(own, starts, ends, hashes))
        bounds.append(firsts[1:] + bounds[-1][-1])
    entry, bounds = np.concatenate(entries), np.concatenate(bounds)
    known, rows = aligner.known, len(doc_ids)
    row_of = np.repeat(np.arange(rows), np.diff(bounds))
    # A text that a tokenizer does not give back has no tokens at all.
    broken = np.zeros(rows, dtype=bool)
    broken[row_of[~known.whole[entry]]] = True
    entry, row_of = entry[~broken[row_of]], row_of[~broken[row_of]]
    bounds = np.searchsorted(row_of, np.arange(rows + 1))

    present = np.zeros(len(known.whole), dtype=bool)
    present[entry] = True
    used, pieces = np.flatnonzero(present), (np.cumsum(present) - 1)[entry]
    count = known.link_ends[used + 1] - known.link_ends[used]
    pairs, piece_links = np.unique(known.links[_spread(known.link_ends[used], count)], return_inverse=True)
    stops = np.cumsum(count)
    # How often each text has each pair: distinct pieces of a text first, then distinct pairs.
    held, repeats = np.unique(row_of * len(used) + pieces, return_counts=True)
    text, piece = np.divmod(held, max(len(used), 1))
    in_text = piece_links[_spread(stops[piece] - count[piece], count[piece])]
    seen, which = np.unique(np.repeat(text, count[piece]) * len(pairs) + in_text, return_inverse=True)
    times = np.bincount(which, weights=np.repeat(repeats, count[piece]), minlength=len(seen))
    text, places = np.divmod(seen, max(len(pairs), 1))
    documents = np.bincount(places, minlength=len(pairs))
    text_ends = pa.array(np.searchsorted(text, np.arange(rows + 1)).astype(np.int32))

    def totals(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    names = list(map(known.groups.__getitem__, entry.tolist()))
    spans = bounds.tolist()

    def beside_first(values: np.ndarray) -> pa.Array:
        """The whole array in the first row, NULL in the others."""
        size = np.array([0, *[len(values)] * rows], dtype=np.int32)
        missing = pa.array([False, *[True] * (rows - 1)])
        return pa.ListArray.from_arrays(pa.array(size), pa.array(values), mask=missing)

    return pa.record_batch(
        [
            pa.array(np.full(rows, chunk)),
            doc_ids,
            *[pa.array(totals(known.sizes[entry, i])) for i in range(3)],
            pa.array(totals(count[pieces])),
            pa.array([";".join(names[a:b]) for a, b in zip(spans[:-1], spans[1:], strict=True)], pa.string()),
            pa.ListArray.from_arrays(text_ends, pa.array(places.astype(np.int32))),
            pa.ListArray.from_arrays(text_ends, pa.array(times.astype(np.int32))),
            beside_first(pairs),
            beside_first(documents.astype(np.int32)),
        ],
        names=[part.split()[0] for part in ALIGNED.split(", ")],
    )


def add_counts(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Sum up the corpus-wide counts of each text's links; both tables hold one chunk."""
    counts = counts.sort_by("place")
    places = texts.column("places").combine_chunks()
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(places).to_numpy())])
    held, times = places.flatten().to_numpy(), texts.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
    sums = []
    for name in ("best", "total"):
        along = np.concatenate([[0], np.cumsum(counts.column(name).to_numpy()[held] * times)])
        sums.append(pa.array(along[bounds[1:]] - along[bounds[:-1]]))
    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    return pa.table([*[texts.column(name) for name in kept], *sums, texts.column("groups")], [*kept, "n_best", "count_sum", "groups"])


def align_tokens(
    documents: DataFrame,
    byte_level_file: str,
    piece_file: str,
    render: Callable[[Column], Column] = lambda groups: groups,
) -> DataFrame:
    """Align the ids of two tokenizers over every whole text, with corpus-wide counts of id pairs.

    A is the byte-level BPE vocabulary in the JSON file ``byte_level_file``, B the
    sentencepiece model in ``piece_file``.  Both encode the text with one space before
    it; special tokens are ordinary text.  Returns for each input row doc_id, n_a and n_b
    (tokens), n_groups, n_links (pairs of tokens that share bytes), n_best (links
    whose pair is the most frequent of its A id), count_sum (frequencies summed
    over links) and groups, ``a1,a2|b1;a3|b2`` as ``render`` stores it.  A pair's
    frequency is the number of input rows that hold it linked.

    NULL and empty texts, and those that a tokenizer does not give back byte by
    byte, have no tokens: all numbers are 0 and groups is the empty text.
    """
    spark = documents.sparkSession
    definitions = []
    for path in (byte_level_file, piece_file):
        with open(path, "rb") as file:
            definitions.append(file.read())
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    aligned = stored(
        texts.mapInArrow(align_chunks(spark.sparkContext.broadcast(tuple(definitions))), ALIGNED).withColumn(
            "groups", render(F.col("groups"))
        ),
        "token_alignment",
    )
    pairs = aligned.where("pairs is not null").select(
        "chunk", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "own")
    )
    pairs = pairs.select("chunk", "place", F.col("own.pairs").alias("pair"), F.col("own.documents").alias("documents"))
    totals = pairs.groupBy("pair").agg(F.sum("documents").alias("total"))
    # An A id pairs with at most as many ids as B has.
    a_id = F.shiftright("pair", 32)
    highest = totals.groupBy(a_id.alias("a")).agg(F.max("total").alias("highest"))
    rated = totals.join(highest, a_id == F.col("a")).select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    counts = pairs.join(rated, "pair").select(F.col("chunk").alias("of_chunk"), "place", "total", "best")
    return (
        aligned.drop("pairs", "documents")
        .groupBy("chunk")
        .cogroup(counts.groupBy("of_chunk"))
        .applyInArrow(
            add_counts,
            "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
            f"groups {aligned.schema['groups'].dataType.simpleString()}",
        )
    )
