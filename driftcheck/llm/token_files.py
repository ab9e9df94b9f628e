"""Token files: documents as losslessly coded token ids in order of doc_id.

A token file is a Parquet part whose rows are records of whole documents:
which documents, how many ids each has, and their ids coded in independent,
checksummed blocks.  Any record can be read by itself.  Parts and records are
numbered, so the position of every document in the whole stream of ids is known.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftcheck.llm.range_coder import BLOCK_IDS, decode_blocks, encode_blocks
from driftcheck.llm.token_alignment import byte_alphabet
from driftcheck.llm.word_arrays import BYTE_VALUES, LOWER_VALUES, runs_of_words

# Blocks of one record, and blocks that a task codes side by side.
RECORD_BLOCKS = 16
BLOCKS_AT_ONCE = 4096
# Distinct words whose ids a Python worker remembers between texts and tasks.
REMEMBERED_WORDS = 4_000_000

RECORDS = "part int, record int, start long, doc_ids array<long>, counts array<int>, payload binary"


# How a byte-level vocabulary writes each byte.
SHOWN = {byte: char for char, byte in byte_alphabet().items()} | {32: " "}


class WordTokenizer:
    """Token ids of texts, looked up word by word.

    Only for tokenizers that break texts at white space, which they drop, and
    between a letter and punctuation.  A text's ids are then those of its parts
    in a row.  Texts that spell out a special token are encoded as a whole.
    """

    def __init__(self, definition: str) -> None:
        # Spark runs one task per core; threads of the library's own would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.values = LOWER_VALUES if '"Lowercase"' in definition else BYTE_VALUES
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Whether letters are only put in lower case and split into bytes before the model merges them.
        content = json.loads(definition)
        normalizers = (content["normalizer"] or {}).get("normalizers", [])
        splitters = (content["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.plain_letters = [own["type"] for own in normalizers] == ["NFC", "Replace", "Lowercase"] and [
            own["type"] for own in splitters
        ] == ["Split", "ByteLevel"]
        self.forget()

    def forget(self) -> None:
        # Sorted hashes of the known parts, and where the ids of each are.
        self.known, self.entry = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
        self.ids = np.empty(1 << 16, dtype=np.uint32)
        self.ends = np.zeros(1, dtype=np.int64)

    def _encode_parts(self, parts: list[str]) -> list[list[int]]:
        """Ids of each part.  Those of letters alone go straight to the model, which costs a third."""
        # Python puts a sigma in lower case by its neighbours, and a dotted capital I becomes more than a letter.
        alone = [self.plain_letters and part.isalpha() and not {"\u03a3", "\u0130"} & set(part) for part in parts]
        words = " ".join(part for part, own in zip(parts, alone, strict=True) if own).lower()
        if not unicodedata.is_normalized("NFC", words):
            alone, words = [False] * len(parts), ""
        merge = self.tokenizer.model.tokenize
        straight = ([token.id for token in merge(word)] for word in words.encode().decode("latin-1").translate(SHOWN).split(" "))
        rest = [part for part, own in zip(parts, alone, strict=True) if not own]
        others = (coded.ids for coded in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        return [next(straight if own else others) for own in alone]

    def _add(self, parts: list[bytes], hashes: np.ndarray) -> None:
        new = self._encode_parts([part.decode() for part in parts])
        flat = np.array(list(chain.from_iterable(new)), dtype=np.uint32)
        used = int(self.ends[-1])
        while used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[used : used + len(flat)] = flat
        place = np.searchsorted(self.known, hashes)
        self.entry = np.insert(self.entry, place, np.arange(len(new)) + len(self.known))
        self.known = np.insert(self.known, place, hashes)
        self.ends = np.concatenate([self.ends, used + np.cumsum([len(ids) for ids in new], dtype=np.int64)])

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text of a column; a NULL text has none."""
        for words in runs_of_words(column, self.values, 1 << 21, parts=True):
            distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            if len(self.known) > REMEMBERED_WORDS:
                self.forget()
            at = np.searchsorted(self.known, distinct)
            new = at == len(self.known)
            new[~new] = self.known[at[~new]] != distinct[~new]
            if new.any():
                spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)
                self._add([words.data[a:b].tobytes() for a, b in spans], distinct[new])
                at = np.searchsorted(self.known, distinct)
            entry = self.entry[at][which]
            start, count = self.ends[entry], self.ends[entry + 1] - self.ends[entry]
            stops = np.concatenate([[0], np.cumsum(count)])
            ids = self.ids[np.repeat(start - stops[:-1], count) + np.arange(stops[-1])]
            bounds = stops[words.bounds].tolist()
            data = words.data.tobytes()
            spelled = any(token.encode() in data for token in self.special)
            for row in range(words.rows):
                text = column[words.first_row + row].as_py() if spelled else None
                if text and any(token in text for token in self.special):
                    yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
                else:
                    yield ids[bounds[row] : bounds[row + 1]]


_tokenizers: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer, with the words it remembers from earlier tasks."""
    key = zlib.crc32(definition.encode())
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = WordTokenizer(definition)
    return _tokenizers[key]


def write_records(definition, end_id: int):
    """Mapper from a part's documents, in order, to its records."""

    def mapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        part = TaskContext.get().partitionId()
        position = record = 0
        records: list[tuple[list[int | None], list[int], np.ndarray]] = []
        doc_ids: list[int | None] = []
        texts: list[np.ndarray] = []

        def close() -> None:
            if doc_ids:
                records.append((doc_ids.copy(), [len(ids) for ids in texts], np.concatenate(texts)))
                doc_ids.clear()
                texts.clear()

        def coded() -> pa.RecordBatch:
            nonlocal position, record
            cut = [[ids[i : i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS)] for *_, ids in records]
            blocks = iter(encode_blocks([block for own in cut for block in own]))
            payloads = [b"".join(next(blocks) for _ in own) for own in cut]
            sizes = np.array([len(ids) for *_, ids in records], dtype=np.int64)
            starts = position + np.cumsum(sizes) - sizes
            numbers = np.arange(record, record + len(records), dtype=np.int32)
            position, record = position + int(sizes.sum()), record + len(records)
            batch = pa.record_batch(
                [
                    pa.array(np.full(len(records), part, dtype=np.int32)),
                    pa.array(numbers),
                    pa.array(starts),
                    pa.array([own for own, *_ in records], pa.list_(pa.int64())),
                    pa.array([counts for _, counts, _ in records], pa.list_(pa.int32())),
                    pa.array(payloads, pa.binary()),
                ],
                names=["part", "record", "start", "doc_ids", "counts", "payload"],
            )
            records.clear()
            return batch

        end = np.array([end_id], dtype=np.uint32)
        waiting = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(batch.column("text")), strict=True):
                doc_ids.append(doc_id)
                texts.append(np.concatenate([ids, end]))
                waiting += len(ids) + 1
                if waiting >= RECORD_BLOCKS * BLOCK_IDS:
                    close()
                    waiting = 0
                    if sum(len(ids) for *_, ids in records) >= BLOCKS_AT_ONCE * BLOCK_IDS:
                        yield coded()
        close()
        if records:
            yield coded()

    return mapper


def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mapper from records to one row per document with its ids' place, number and checksum."""
    for batch in batches:
        payloads = batch.column("payload")
        step = BLOCKS_AT_ONCE // RECORD_BLOCKS
        for low in range(0, len(batch), step):
            own = batch.slice(low, step)
            ids = decode_blocks(b"".join(payloads.slice(low, step).to_pylist()))
            counts = own.column("counts").flatten().to_numpy().astype(np.int64)
            stops = np.cumsum(counts)
            if int(stops[-1]) != len(ids):
                raise ValueError("a record does not hold the ids it lists")
            documents = np.diff(own.column("counts").offsets.to_numpy())
            record = np.repeat(np.arange(len(own)), documents)
            head = np.repeat((np.cumsum(documents) - documents), documents)
            within = stops - counts - (stops - counts)[head]
            data = memoryview(ids.astype("<u4", copy=False)).cast("B")
            ends = (4 * stops).tolist()
            checks = [zlib.crc32(data[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
            yield pa.record_batch(
                [
                    own.column("part").take(pa.array(record)),
                    own.column("doc_ids").flatten(),
                    pa.array(own.column("start").to_numpy()[record] + within),
                    pa.array(counts),
                    pa.array(checks, pa.int64()),
                ],
                names=["part", "doc_id", "start", "n_tokens", "ids_crc32"],
            )


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Tokenize every whole text, append ``end_id`` and write the ids in order of doc_id.

    ``tokenizer_file`` is a tokenizers JSON file that fits ``WordTokenizer``.  A NULL text counts as empty.  Rows without doc_id come first; rows
    with equal doc_id follow in order of their text's hash.  The write is
    committed as a whole, so a lost executor leaves no partial file behind.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(write_records(definition, end_id), RECORDS)
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What the files at ``path`` hold of each document.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and ids_crc32 (unsigned, over the ids as little-endian 32-bit
    integers), all from the decoded ids.
    """
    files = spark.read.schema(RECORDS).parquet(path)
    documents = files.mapInArrow(read_records, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    sizes = files.select("part", F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        sizes.groupBy("part")
        .agg(F.sum("n").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    return documents.join(parts, "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
