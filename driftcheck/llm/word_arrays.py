"""Words of many texts as flat numpy arrays, for work inside Arrow tasks.

A word is a run of bytes other than ASCII white space.  Every word becomes one
64-bit hash, so windows of words can be hashed and compared without Python
strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are worked on in runs of about this many bytes, which bounds memory.
# One longer text forms a run by itself.
RUN_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LETTER, PUNCTUATION = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[WHITE] = 0
    return values


BYTE_VALUES = _byte_values()
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]


class _Powers:
    """Powers of one odd factor and of its inverse, modulo 2 to the 64th, as many as asked for."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __call__(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < count:
            size = max(count, RUN_BYTES)
            self.up = self._powers(_BASE, size)
            self.down = self._powers(_INVERSE, size)
        return self.up[:count], self.down[:count]

    @staticmethod
    def _powers(factor: int, size: int) -> np.ndarray:
        factors = np.full(size, factor, dtype=np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)


powers = _Powers()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts: row i has words ``bounds[i]`` to ``bounds[i + 1]``."""

    first_row: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.bounds))

    def windows(self, length: int) -> np.ndarray:
        """Word positions at which a window of ``length`` words of one text starts."""
        last = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return np.flatnonzero(np.arange(len(self.hashes)) + length <= last)

    def window_hashes(self, length: int) -> np.ndarray:
        """Hash of the ``length`` words from each position; only valid where a window fits."""
        return span_hashes(self.hashes, length)


def span_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Order-dependent hash of every run of ``length`` values; empty when none fits."""
    if len(hashes) < length:
        return np.empty(0, dtype=np.uint64)
    total, down = running_hash(hashes)
    return mixed((total[length:] - total[:-length]) * down[: len(hashes) - length + 1])


def running_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cumulative weighted sums, and the factors that make differences independent of position."""
    up, down = powers(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[:-1], out=total[1:])
    return total, down


def split_words(
    data: np.ndarray, offsets: np.ndarray, values: np.ndarray, first_row: int = 0, parts: bool = False
) -> Words:
    """Find and hash the words of texts that lie end to end in ``data``.

    With ``parts``, a word also ends where an ASCII letter meets ASCII punctuation.
    """
    offsets = offsets - offsets[0]
    size = len(data)
    if size == 0:
        nothing = np.empty(0, dtype=np.int64)
        return Words(first_row, data, nothing, nothing, np.zeros(len(offsets), dtype=np.int64), nothing.astype(np.uint64))
    inside = ~WHITE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    if parts:
        meets = LETTER[data[:-1]] & PUNCTUATION[data[1:]]
        opens[1:] |= meets
    heads = offsets[:-1][offsets[:-1] < size]
    opens[heads] = inside[heads]
    starts = np.flatnonzero(opens)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    if parts:
        closes[:-1] |= meets
    tails = offsets[1:][offsets[1:] > 0] - 1
    closes[tails] = inside[tails]
    ends = np.flatnonzero(closes) + 1
    bounds = np.searchsorted(starts, offsets)
    up, down = powers(size)
    if len(starts):
        hashes = mixed(np.add.reduceat(values[data] * up, starts) * down[starts])
    else:
        hashes = np.empty(0, dtype=np.uint64)
    return Words(first_row, data, starts, ends, bounds, hashes)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary column; NULL counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.empty(0, dtype=np.uint8)
    return data, offsets


def runs_of_words(
    column: pa.Array, values: np.ndarray = BYTE_VALUES, run_bytes: int = RUN_BYTES, parts: bool = False
) -> Iterator[Words]:
    """Words of all texts of a column, or their ``parts``, in runs of bounded size."""
    if len(column) == 0:
        return
    data, offsets = text_buffers(column)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + run_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield split_words(data[offsets[row] : offsets[stop]], offsets[row : stop + 1], values, row, parts)
        row = stop


def joined(runs: list[Words]) -> Words:
    """Consecutive runs as one."""
    bytes_before = np.cumsum([0, *(len(words.data) for words in runs)])
    words_before = np.cumsum([0, *(len(words.hashes) for words in runs)])
    return Words(
        runs[0].first_row,
        np.concatenate([words.data for words in runs]),
        np.concatenate([words.starts + before for words, before in zip(runs, bytes_before, strict=False)]),
        np.concatenate([words.ends + before for words, before in zip(runs, bytes_before, strict=False)]),
        np.concatenate([[0], *(words.bounds[1:] + before for words, before in zip(runs, words_before, strict=False))]),
        np.concatenate([words.hashes for words in runs]),
    )
