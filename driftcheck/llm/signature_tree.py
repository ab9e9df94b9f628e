"""Exact set similarity join of the sets one task holds, by a tree of signatures.

Every set becomes a bitmap of its hashed tokens.  A tree node holds the OR of
the bitmaps below it and their range of set sizes.  Two nodes are compared
only while some pair below them could still overlap enough.
"""

from __future__ import annotations

import numpy as np

FANOUT = 4
MIN_BITS, MAX_BITS = 512, 1 << 15


class Forest:
    """Disjoint groups of items, each named by its smallest member."""

    def __init__(self, size: int) -> None:
        self.parent = np.arange(size)

    def root(self, item: int) -> int:
        parent = self.parent
        while parent[item] != item:
            parent[item] = parent[parent[item]]
            item = parent[item]
        return int(item)

    def join(self, one: int, other: int) -> None:
        one, other = self.root(one), self.root(other)
        self.parent[max(one, other)] = min(one, other)

    def roots(self) -> np.ndarray:
        parent = self.parent
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        self.parent = parent
        return parent


class SignatureTree:
    """Bitmaps, size ranges and spare counts of every node, level by level from the sets up."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        sizes = np.array([len(tokens) for tokens in sets], dtype=np.int64)
        bits = MIN_BITS
        while bits < 4 * np.median(sizes) and bits < MAX_BITS:
            bits *= 2
        maps = np.zeros((len(sets), bits // 8), dtype=np.uint8)
        for row, tokens in enumerate(sets):
            flags = np.zeros(bits, dtype=bool)
            flags[(tokens & np.uint64(bits - 1)).astype(np.int64)] = True
            maps[row] = np.packbits(flags)
        maps = maps.view(np.uint64)
        # Tokens beyond one for each set bit: two sets can share so many more than their common bits.
        spare = sizes - np.bitwise_count(maps).sum(axis=1)
        self.levels = [(maps, sizes, sizes, spare)]
        while len(maps) > FANOUT:
            edges = np.arange(0, len(maps), FANOUT)
            maps = np.bitwise_or.reduceat(maps, edges, axis=0)
            _, low, high, spare = self.levels[-1]
            low, high = np.minimum.reduceat(low, edges), np.maximum.reduceat(high, edges)
            self.levels.append((maps, low, high, np.maximum.reduceat(spare, edges)))
            spare = self.levels[-1][3]

    def possible(self, level: int, one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
        """Which node pairs could hold two sets with ``percent`` of their union in common."""
        maps, low, high, spare = self.levels[level]
        # The larger of two sets has at least max(low) tokens, all but the rest shared.
        needed = percent * np.maximum(low[one], low[other])
        near = 100 * np.minimum(high[one], high[other]) >= needed
        one, other = one[near], other[near]
        common = np.bitwise_count(maps[one] & maps[other]).sum(axis=1, dtype=np.int64)
        most = np.minimum(common + np.minimum(spare[one], spare[other]), np.minimum(high[one], high[other]))
        union = np.maximum(low[one] + low[other] - most, np.maximum(low[one], low[other]))
        near[near] = 100 * most >= percent * union
        return near


def similar_groups(sets: list[np.ndarray], percent: int = 75, sides: np.ndarray | None = None) -> np.ndarray:
    """Group sets that links of at least ``percent`` Jaccard similarity connect.

    Returns for each set the position of the first member of its group.  With
    ``sides``, only pairs on different sides are compared.  Pairs that are already
    connected are not compared again, so groups of near copies cost little.
    """
    forest = Forest(len(sets))
    if len(sets) < 2:
        return forest.parent
    tree = SignatureTree(sets)
    top = len(tree.levels) - 1
    one, other = np.triu_indices(len(tree.levels[top][0]))
    stack = [(top, one, other)]
    while stack:
        level, one, other = stack.pop()
        keep = tree.possible(level, one, other, percent)
        one, other = one[keep], other[keep]
        if level == 0:
            _link(sets, one, other, percent, sides, forest)
            continue
        # Pairs of children; a node with itself gives each pair of its children once.
        steps = np.arange(FANOUT)
        left = (one[:, None, None] * FANOUT + steps[None, :, None]) + 0 * steps[None, None, :]
        right = (other[:, None, None] * FANOUT + steps[None, None, :]) + 0 * steps[None, :, None]
        below = len(tree.levels[level - 1][0])
        valid = (left < below) & (right < below) & (left <= right)
        if level == 1:
            valid &= left < right
        left, right = left[valid], right[valid]
        part = 1 << 14
        for start in range(0, len(left), part):
            stack.append((level - 1, left[start : start + part], right[start : start + part]))
    return forest.roots()


def _link(
    sets: list[np.ndarray],
    one: np.ndarray,
    other: np.ndarray,
    percent: int,
    sides: np.ndarray | None,
    forest: Forest,
) -> None:
    """Compare the sets themselves, pair by pair, and join those that are similar."""
    different = one != other
    if sides is not None:
        different &= sides[one] != sides[other]
    roots = forest.roots()
    different &= roots[one] != roots[other]
    for a, b in zip(one[different].tolist(), other[different].tolist(), strict=True):
        if forest.root(a) == forest.root(b):
            continue
        x, y = sets[a], sets[b]
        at = np.searchsorted(x, y)
        at[at == len(x)] = 0
        shared = int(np.count_nonzero(x[at] == y)) if len(x) else 0
        if shared and 100 * shared >= percent * (len(x) + len(y) - shared):
            forest.join(a, b)
