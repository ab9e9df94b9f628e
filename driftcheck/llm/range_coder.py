"""Lossless coding of token ids in independent, checksummed blocks.

Each block starts with empty statistics.  While it is coded, the id last seen
after the previous id and after the previous two, and the leading id so far, are
the order-1, order-2 and order-0 predictions.  Their confidences share out the
code range, and those of order 2 and 1 add up where they agree.  An id that
nobody predicts is coded evenly within the block's id range.  The range coder
writes 32-bit words.

All blocks of a call advance together, one id per step, so numpy does the work
for thousands of blocks at once.

A block is: number of ids, largest id, number of words, crc32 of the ids (four
32-bit unsigned integers), then the words.  All numbers are little-endian.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048
HEADER_WORDS = 4
MAX_ID = (1 << 24) - 1

_SLOT_BITS1, _SLOT_BITS2 = 8, 9
_SHARE_BITS = np.uint64(12)
_ALL = 1 << 12
# A confidence moves towards _DOUBT after a wrong prediction and _SURE above it
# after a right one, and never reaches 0; three always leave room for the escape.
_DOUBT, _SURE, _RATE = 16, 1312, 4
_NOTHING = np.uint32(0xFFFFFFFF)
_TOP = np.uint64(1 << 32)
_BOTTOM = np.uint64(1 << 30)
_WORD = np.uint64(32)
_FULL = 0xFFFFFFFFFFFFFFFF


class _Model:
    """Predictions and confidences of many blocks that advance together."""

    def __init__(self, blocks: int) -> None:
        self.rows = np.arange(blocks)
        self.base1, self.base2 = self.rows << _SLOT_BITS1, self.rows << _SLOT_BITS2
        self.after1 = np.full(blocks << _SLOT_BITS1, _NOTHING)
        self.after2 = np.full(blocks << _SLOT_BITS2, _NOTHING)
        self.leader, self.votes = np.full(blocks, _NOTHING), np.zeros(blocks, dtype=np.int32)
        self.trust = [np.full(blocks, 256, dtype=np.int32) for _ in range(3)]
        self.last, self.pair = np.zeros(blocks, dtype=np.uint32), np.zeros(blocks, dtype=np.uint32)

    def predict(self, active: int) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
        """Predictions of order 2, 1 and 0, and the five limits of their shares and the escape's."""
        self.at1 = self.base1[:active] + (self.last[:active] >> np.uint32(32 - _SLOT_BITS1))
        self.at2 = self.base2[:active] + (self.pair[:active] >> np.uint32(32 - _SLOT_BITS2))
        ids = self.after2.take(self.at2), self.after1.take(self.at1), self.leader[:active]
        second, first, zeroth = (trust[:active] for trust in self.trust)
        limits = np.zeros((5, active), dtype=np.int32)
        limits[1] = second + first * (ids[0] == ids[1])
        np.add(second, first, out=limits[2])
        np.add(limits[2], zeroth, out=limits[3])
        limits[4] = _ALL
        return ids, limits

    def learn(self, hits: tuple[np.ndarray, ...], actual: np.ndarray) -> None:
        """Adapt to the ids that came; ``hits`` tells which predictions were right."""
        active = len(actual)
        for trust, hit in zip(self.trust, hits, strict=True):
            own = trust[:active]
            own += (hit * np.int32(_SURE) + np.int32(_DOUBT) - own) >> _RATE
        self.after2[self.at2] = actual
        self.after1[self.at1] = actual
        votes, leader = self.votes[:active], self.leader[:active]
        votes += hits[2] * np.int32(2) - np.int32(1)
        np.copyto(leader, actual, where=votes < 0)
        np.abs(votes, out=votes)
        spread = (actual + np.uint32(1)) * np.uint32(0x9E3779B1)
        self.pair[:active] = (self.last[:active] ^ (spread >> np.uint32(7))) * np.uint32(0x85EBCA6B)
        self.last[:active] = spread


def _settled(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Rows whose upper word is fixed; cuts ``width`` where it gets too small to go on."""
    fixed = (low ^ (low + width)) < _TOP
    small = width < _BOTTOM
    small &= ~fixed
    if small.any():
        width[small] = (~low[small] + np.uint64(1)) & (_BOTTOM - np.uint64(1))
        fixed |= small
    return np.flatnonzero(fixed)


def _active(lengths: np.ndarray) -> list[int]:
    """How many blocks, longest first, still have an id at each step."""
    steps = int(lengths[0]) if len(lengths) else 0
    return np.searchsorted(-lengths, -np.arange(steps), side="left").tolist()


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """Code each array of ids (each at most ``BLOCK_IDS`` long) as one block."""
    order = sorted(range(len(blocks)), key=lambda i: -len(blocks[i]))
    lengths = np.array([len(blocks[i]) for i in order], dtype=np.int64)
    count, steps = len(blocks), int(lengths[0]) if len(blocks) else 0
    ids = np.zeros((count, steps), dtype=np.uint32)
    for row, i in enumerate(order):
        ids[row, : len(blocks[i])] = blocks[i]
    most = ids.max(axis=1) if steps else np.zeros(count, dtype=np.uint32)
    if steps and int(most.max()) > MAX_ID:
        raise ValueError("ids must be below 2 ** 24")
    ids = np.ascontiguousarray(ids.T)
    spread = most.astype(np.uint64) + np.uint64(1)
    out = np.zeros((count, steps + 2), dtype=np.uint32)
    flat, used = out.ravel(), np.arange(count) * (steps + 2)
    low, width = np.zeros(count, dtype=np.uint64), np.full(count, _FULL, dtype=np.uint64)
    model = _Model(count)
    for step, active in enumerate(_active(lengths)):
        actual = ids[step, :active]
        predicted, limits = model.predict(active)
        hits = tuple(guess == actual for guess in predicted)
        missed = [(~hit).view(np.uint8) for hit in hits]
        # 0, 1, 2: share of the first right prediction; 3: the escape.
        share = missed[0] * (np.uint8(1) + missed[1] * (np.uint8(1) + missed[2]))
        at = share * np.int64(active) + model.rows[:active]
        start = limits.take(at)
        size = limits.take(at + active) - start
        unit = width[:active] >> _SHARE_BITS
        own_low = low[:active]
        own_low += start.astype(np.uint64) * unit
        unit *= size.astype(np.uint64)
        escaped = share == 3
        unit //= np.where(escaped, spread[:active], np.uint64(1))
        own_low += actual * escaped * unit
        width[:active] = unit
        rows = _settled(own_low, unit)
        low_rows, place = own_low[rows], used[rows]
        flat[place] = low_rows >> _WORD
        used[rows] = place + 1
        low[rows] = low_rows << _WORD
        unit[rows] <<= _WORD
        width[:active] = unit
        model.learn(hits, actual)
    coded: list[bytes] = [b""] * count
    for row, i in enumerate(order):
        end = int(used[row]) - row * (steps + 2)
        own = np.ascontiguousarray(blocks[i], dtype="<u4")
        rest = np.array([int(low[row]) >> 32, int(low[row]) & 0xFFFFFFFF], dtype="<u4")
        header = np.array([len(own), int(most[row]), end + 2, zlib.crc32(own)], dtype="<u4")
        coded[i] = header.tobytes() + out[row, :end].astype("<u4").tobytes() + rest.tobytes()
    return coded


def decode_blocks(data: bytes) -> np.ndarray:
    """Ids of all blocks that lie end to end in ``data``; a damaged block raises ValueError."""
    words = np.frombuffer(data, dtype="<u4")
    heads, at = [], 0
    while at + HEADER_WORDS <= len(words):
        heads.append(at)
        at += HEADER_WORDS + int(words[at + 2])
    if at != len(words):
        raise ValueError("truncated block")
    if not heads:
        return np.empty(0, dtype=np.uint32)
    first = np.array(heads, dtype=np.int64)
    order = np.argsort(-words[first].astype(np.int64), kind="stable")
    first = first[order]
    lengths = words[first].astype(np.int64)
    if int(lengths[0]) > BLOCK_IDS:
        raise ValueError("damaged block header")
    spread = words[first + 1].astype(np.uint64) + np.uint64(1)
    count = len(first)
    padded = np.concatenate([words, np.zeros(BLOCK_IDS + 4, dtype=np.uint32)]).astype(np.uint64)
    place = first + HEADER_WORDS
    code = padded[place] << _WORD | padded[place + 1]
    place += 2
    low, width = np.zeros(count, dtype=np.uint64), np.full(count, _FULL, dtype=np.uint64)
    ids = np.zeros((int(lengths[0]), count), dtype=np.uint32)
    model = _Model(count)
    for step, active in enumerate(_active(lengths)):
        predicted, limits = model.predict(active)
        unit = width[:active] >> _SHARE_BITS
        own_low = low[:active]
        offset = code[:active] - own_low
        share = np.zeros(active, dtype=np.int64)
        for limit in limits[1:4]:
            share += offset >= limit.astype(np.uint64) * unit
        rows = model.rows[:active]
        at = share * active + rows
        start = limits.take(at)
        size = limits.take(at + active) - start
        start = start.astype(np.uint64) * unit
        own_low += start
        offset -= start
        unit *= size.astype(np.uint64)
        escaped = share == 3
        unit //= np.where(escaped, spread[:active], np.uint64(1))
        np.maximum(unit, np.uint64(1), out=unit)
        value = np.minimum(offset // unit, spread[:active] - np.uint64(1)) * escaped
        own_low += value * unit
        actual = value.astype(np.uint32)
        for order_share, guess in enumerate(predicted):
            np.copyto(actual, guess, where=share == order_share)
        rows = _settled(own_low, unit)
        reads = place[rows]
        code[rows] = code[rows] << _WORD | padded.take(reads, mode="clip")
        place[rows] = reads + 1
        low[rows] <<= _WORD
        unit[rows] <<= _WORD
        width[:active] = unit
        ids[step, :active] = actual
        model.learn(tuple(guess == actual for guess in predicted), actual)
    back = np.empty(count, dtype=np.int64)
    back[order] = np.arange(count)
    ids = np.ascontiguousarray(ids.T)
    decoded = []
    for row in back.tolist():
        own = ids[row, : lengths[row]]
        if zlib.crc32(own) != int(words[first[row] + 3]):
            raise ValueError("a block does not match its checksum")
        decoded.append(own)
    return np.concatenate(decoded)
