"""Prefix trie of conversations: every distinct beginning is one node.

Conversations are dealt out in the order of their turns, so each shard holds a
stretch of the trie.  A shard sorts its conversations as rows of a padded matrix of
turn ids.  Where a row differs from the one above, in this turn or an earlier one,
a node starts, and the rows up to the next start are its members.

Only nodes on the way to a shard's first and last conversation can go on in
another shard.  Their parts are added up afterwards.  What two neighbouring shards
counted twice is known from the beginning that their touching conversations share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftcheck.llm.word_arrays import mixed, running_hash
from driftcheck.operators.joins import broadcast_if_bounded
from driftcheck.sources.staging import stored

# Turns that are sorted at a time.  Conversations that go on are sorted further with
# their node as first column, so one very long conversation does not widen the matrix.
WIDTH = 16
PAD = np.iinfo(np.int64).min

NODES = (
    "part int, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_bytes long, ends string, key long, parent_key long, first array<long>, last array<long>, "
    "last_sizes array<long>"
)
NAMES = [column.split()[0] for column in NODES.split(", ")]
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_bytes"]


def prefix_keys(turns: np.ndarray) -> np.ndarray:
    """One key for each beginning of a conversation, from none of its turns to all."""
    total, _ = running_hash(turns.view(np.uint64))
    return mixed(total + np.arange(len(total), dtype=np.uint64)).view(np.int64)


class Shard:
    """The part of the trie that one shard's conversations make up, node by node from the root."""

    def __init__(self, conv: np.ndarray, bounds: np.ndarray, turns: np.ndarray, sizes: np.ndarray) -> None:
        self.conv, self.bounds, self.turns, self.sizes = conv, bounds, turns, sizes
        self.lengths = np.diff(bounds)
        # Node of every conversation at the depth reached so far, at last the one where it ends.
        self.node = np.zeros(len(conv), dtype=np.int64)
        self.depth, self.parent = [np.zeros(1, dtype=np.int64)], [np.full(1, -1)]
        self.smallest, self.members = [conv.min(keepdims=True)], [np.full(1, len(conv))]
        self.bytes = [np.zeros(1, dtype=np.int64)]
        self.count = 1
        rows, depth = np.arange(len(conv)), 0
        self.first = self.last = None
        while depth == 0 or len(rows):
            rows = self._sort(rows, depth)
            if depth == 0:
                self.order = rows
            self._split(rows, depth)
            depth += WIDTH
            rows = rows[self.lengths[rows] > depth]

    def _turn(self, rows: np.ndarray, depth: int) -> np.ndarray:
        inside = self.lengths[rows] > depth
        out = np.full(len(rows), PAD)
        out[inside] = self.turns[self.bounds[rows[inside]] + depth]
        return out

    def _sort(self, rows: np.ndarray, depth: int) -> np.ndarray:
        """Rows in the order of their next turns; sets which of them start a node at each depth."""
        matrix = np.stack([self.node[rows], *(self._turn(rows, depth + i) for i in range(WIDTH))])
        order = np.lexsort((self.conv[rows], *matrix[::-1]))
        matrix = matrix[:, order]
        self.starts = np.ones(matrix.shape, dtype=bool)
        np.logical_or.accumulate(matrix[:, 1:] != matrix[:, :-1], axis=0, out=self.starts[:, 1:])
        return rows[order]

    def _split(self, rows: np.ndarray, depth: int) -> None:
        """Add the nodes of the next depths and move the rows on to them."""
        for i in range(WIDTH):
            inside = self.lengths[rows] > depth + i
            own = rows[inside]
            if not len(own):
                return
            starts = self.starts[i + 1][inside]
            heads = np.flatnonzero(starts)
            first = own[heads]
            self.depth.append(np.full(len(heads), depth + i + 1))
            self.parent.append(self.node[first])
            self.smallest.append(np.minimum.reduceat(self.conv[own], heads))
            self.members.append(np.add.reduceat(np.ones(len(own), dtype=np.int64), heads))
            self.bytes.append(self.sizes[self.bounds[first] + depth + i])
            self.node[own] = self.count + np.cumsum(starts) - 1
            self.count += len(heads)

    def subtree_sums(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Children of every node, and leaves and saved bytes of everything below it."""
        parent = np.concatenate(self.parent)
        children = np.bincount(parent[1:], minlength=self.count)
        leaves = (children == 0).astype(np.int64)
        saved = (np.concatenate(self.members) - 1) * np.concatenate(self.bytes)
        stop = self.count
        for own in self.parent[:0:-1]:
            start = stop - len(own)
            np.add.at(leaves, own, leaves[start:stop])
            np.add.at(saved, own, saved[start:stop])
            stop = start
        return children, leaves, saved

    def ends(self) -> list[str]:
        """Conversations that end at each node, in ascending order."""
        order = np.lexsort((self.conv, self.node))
        names = list(map(str, self.conv[order].tolist()))
        bounds = np.searchsorted(self.node[order], np.arange(self.count + 1)).tolist()
        return [",".join(names[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def path(self, row: int) -> np.ndarray:
        """Nodes from the root to the end of one conversation."""
        parent = self.parents
        nodes = [int(self.node[row])]
        while nodes[-1]:
            nodes.append(int(parent[nodes[-1]]))
        return np.array(nodes[::-1])

    def table(self, part: int) -> pa.RecordBatch:
        self.parents = parent = np.concatenate(self.parent)
        smallest = np.concatenate(self.smallest)
        key, shared = np.zeros(self.count, dtype=np.int64), np.zeros(self.count, dtype=bool)
        outer = []
        for row in (int(self.order[0]), int(self.order[-1])):
            span = slice(self.bounds[row], self.bounds[row + 1])
            nodes = self.path(row)
            key[nodes], shared[nodes] = prefix_keys(self.turns[span]), True
            outer.append((self.turns[span], self.sizes[span]))
        children, leaves, saved = self.subtree_sums()
        above = np.maximum(parent, 0)
        no_parent, rest = parent < 0, [None] * (self.count - 1)
        return pa.record_batch(
            [
                pa.array(np.full(self.count, part, dtype=np.int32)),
                pa.array(np.concatenate(self.depth).astype(np.int32)),
                pa.array(smallest),
                pa.array(smallest[above], mask=no_parent),
                pa.array(np.concatenate(self.members)),
                pa.array(children),
                pa.array(leaves),
                pa.array(saved),
                pa.array(self.ends(), pa.string()),
                pa.array(key, mask=~shared),
                pa.array(key[above], mask=no_parent | ~shared[above]),
                *[
                    pa.array([values, *rest], pa.list_(pa.int64()))
                    for values in (outer[0][0], outer[1][0], outer[1][1])
                ],
            ],
            names=NAMES,
        )


def shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mapper from one shard's conversations to its nodes."""
    rows = [batch for batch in batches if len(batch)]
    if not rows:
        return
    table = pa.Table.from_batches(rows).combine_chunks()
    turns, sizes = table.column("turns").combine_chunks(), table.column("sizes").combine_chunks()
    lengths = turns.value_lengths().to_numpy(zero_copy_only=False)
    shard = Shard(
        table.column("conv_id").to_numpy(),
        np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]),
        turns.flatten().to_numpy(),
        sizes.flatten().to_numpy(),
    )
    yield shard.table(TaskContext.get().partitionId())


def counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mapper from touching conversations of neighbouring shards to what their shared nodes counted twice."""
    for batch in batches:
        for own in batch.to_pylist():
            left, right = (np.array(own[name], dtype=np.int64) for name in ("last", "next_first"))
            most = min(len(left), len(right))
            differs = np.flatnonzero(left[:most] != right[:most])
            shared = int(differs[0]) if len(differs) else most
            # Shards take one member off each node; a node in both should lose only one.
            saved = np.cumsum([0, *own["last_sizes"][:shared]][::-1])[::-1]
            deeper = np.arange(shared + 1) < shared
            yield pa.record_batch(
                [
                    pa.array(prefix_keys(left[:shared])),
                    pa.array(-deeper.astype(np.int64)),
                    pa.array(np.full(shared + 1, -int(len(left) == shared))),
                    pa.array(saved),
                ],
                names=["key", "n_children", "n_leaves", "saved_bytes"],
            )


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, with counts of what shares it.

    ``conversations`` has one row per conversation: conv_id and turns, an array of
    structs with role and text.  A NULL role or text counts as empty, NULL turns as
    none.  Rows without conv_id are ignored; equal conv_ids count as separate members.

    Returns one row per node.  A node is the first ``depth`` turns of its smallest
    member ``conv_id``; the root has none.  parent_conv_id is its parent's conv_id,
    n_convs its members, n_children its children.  Over the node and all below it,
    n_leaves counts the nodes without children, and saved_bytes adds up the
    bytes of text that need not be processed again when each node is processed once.
    ends lists the conversations that end at the node, ascending and separated by commas.
    Without conversations there is no node.
    """
    def text(turn: Column, name: str) -> Column:
        return F.coalesce(turn[name], F.lit(""))

    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.transform(turns, lambda turn: F.xxhash64(text(turn, "role"), text(turn, "text"))).alias("turns"),
        F.transform(turns, lambda turn: F.octet_length(text(turn, "text")).cast("long")).alias("sizes"),
    )
    nodes = stored(rows.repartitionByRange("turns", "conv_id").mapInArrow(shard_nodes, NODES), "trie_nodes")
    # One row per shard.
    touching = (
        nodes.where("first is not null")
        .select("last", "last_sizes", F.lead("first").over(Window.orderBy("part")).alias("next_first"))
        .where("next_first is not null")
    )
    twice = touching.mapInArrow(counted_twice, "key long, n_children long, n_leaves long, saved_bytes long")
    parts = nodes.where("key is not null").unionByName(twice, allowMissingColumns=True)
    own_ends = F.when(F.col("ends") != "", F.struct("part", "ends"))
    shared = stored(
        parts.groupBy("key").agg(
            F.max("depth").alias("depth"),
            F.min("conv_id").alias("conv_id"),
            F.max("parent_key").alias("parent_key"),
            *[F.sum(name).alias(name) for name in COUNTS],
            F.array_join(F.sort_array(F.collect_list(own_ends))["ends"], ",").alias("ends"),
        ),
        "trie_shared_nodes",
    )
    # As many rows as the first and last conversations of all shards have turns.
    parents = broadcast_if_bounded(shared.select(F.col("key").alias("of"), F.col("conv_id").alias("shared_parent")))
    return (
        nodes.where("key is null")
        .unionByName(shared, allowMissingColumns=True)
        .join(parents, F.col("parent_key") == F.col("of"), "left")
        .select(
            "conv_id",
            "depth",
            F.coalesce("shared_parent", "parent_conv_id").alias("parent_conv_id"),
            *COUNTS,
            "ends",
        )
    )
