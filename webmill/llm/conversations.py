"""The tree of shared beginnings of conversations.

Two conversations that start with the same turns share a path from the root.
The tree shows where they part, and how much text a model would not have to read
again if shared beginnings were processed once.

1. Every conversation becomes a path: one digest per turn.
2. The paths are sorted over the whole cluster, so that those of a subtree lie
   next to each other, and cut into blocks.
3. Each block writes its tree as balanced parentheses and reads from it where
   each subtree ends, its leaves and what it saves.
4. A subtree that lies inside a block is complete.  Only nodes on a block's first
   and last path (its spines) can go on in the next block; one task walks along
   all spines in order and merges them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmill.llm.text import whole
from webmill.session import cut_lineage

#: Turns after which a block ends.
BLOCK_TURNS = 500_000
#: Parentheses per block of the excess index.
WIDTH = 16

_NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
_SPINE = "task int, block int, place int, key binary, parent_key binary, text_bytes long, ends string"


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path``: a digest of role and text, and the bytes of the text, for every turn in order."""
    role, text = whole("role"), whole("text")
    digest = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), 1, 32))
    turn = F.struct(F.col("turn").isNotNull(), F.col("turn"), digest.alias("digest"), F.octet_length(text).alias("bytes"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("turn"))
    path = F.transform(ordered, lambda t: F.struct(t["digest"].alias("digest"), t["bytes"].cast("long").alias("bytes")))
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(path.alias("path"))


class Parentheses:
    """A tree as balanced parentheses, with the least excess of every stretch of them.

    The excess at a place is the number of pairs open there.  A pair closes at
    the first later place with less excess than its opening one; a binary tree
    over the least excess of each block leads there in a few steps.
    """

    def __init__(self, opens: np.ndarray) -> None:
        self.excess = np.cumsum(np.where(opens, 1, -1))
        blocks = -(-len(opens) // WIDTH)
        self.blocks = np.full((blocks, WIDTH), np.iinfo(np.int64).max)
        self.blocks.reshape(-1)[: len(opens)] = self.excess
        self.leaves = 1 << max(blocks - 1, 1).bit_length()
        self.least = np.full(2 * self.leaves, np.iinfo(np.int64).max)
        self.least[self.leaves : self.leaves + blocks] = self.blocks.min(1)
        level = self.leaves
        while level > 1:
            self.least[level // 2 : level] = self.least[level : 2 * level].reshape(-1, 2).min(1)
            level //= 2
        leaf = opens & ~np.append(opens[1:], True)
        self.leaf_pairs = np.concatenate([[0], np.cumsum(leaf)])

    def close(self, at: np.ndarray) -> np.ndarray:
        """Places where the pairs that open at ``at`` close."""
        target = self.excess[at] - 1
        block, found = at // WIDTH, np.full(len(at), -1)
        here = (self.blocks[block] <= target[:, None]) & (np.arange(WIDTH) > (at % WIDTH)[:, None])
        near = here.any(1)
        found[near] = block[near] * WIDTH + here[near].argmax(1)
        far = np.flatnonzero(~near)
        node, goal = self.leaves + block[far] + 1, target[far]
        node //= node & -node  # the largest stretch that begins there
        while (higher := self.least[node] > goal).any():
            after = node[higher] + 1
            node[higher] = after // (after & -after)
        while (inner := node < self.leaves).any():
            left = 2 * node[inner]
            node[inner] = left + (self.least[left] > goal[inner])
        block = node - self.leaves
        found[far] = block * WIDTH + (self.blocks[block] <= goal[:, None]).argmax(1)
        return found

    def leaves_between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self.leaf_pairs[end] - self.leaf_pairs[start]


def _shared_turns(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first turns each path has in common with the one before it."""
    both = np.minimum(lengths[:-1], lengths[1:])
    owner = np.repeat(np.arange(len(both)), both)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(both) - both, both)
    differ = turns[starts[:-1][owner] + step] != turns[starts[1:][owner] + step]
    np.minimum.at(both, owner[differ], step[differ])
    return np.concatenate([[0], both])


def block_nodes(ids: np.ndarray, lengths: np.ndarray, digests: list[bytes], sizes: np.ndarray) -> pd.DataFrame:
    """Nodes of the tree of some conversations, sorted by path and id, in the order of their paths.

    Nodes on the first and last path have a ``key``; what they say of their
    subtrees leaves out other nodes with a key.
    """
    n, starts = len(ids), np.cumsum(lengths) - lengths
    _, turns = np.unique(np.array(digests, object), return_inverse=True) if digests else (None, np.zeros(0, np.int64))
    shared = _shared_turns(turns, starts, lengths)

    # Each path closes what it does not share with the one before, then opens its own nodes; the root is node 0.
    new, closed = lengths - shared, np.concatenate([[0], lengths[:-1]]) - shared
    segment = 1 + np.cumsum(new + closed) - (new + closed)  # where the parentheses of each path begin
    owner = np.concatenate([[0], np.repeat(np.arange(n), new)])
    last = np.cumsum(new)  # node that each conversation ends in
    nodes = np.arange(len(owner))
    depth = np.concatenate([[0], np.arange(1, len(owner)) - np.repeat(last - new, new) + np.repeat(shared, new)])
    opening = nodes + np.concatenate([[0], np.repeat(np.cumsum(closed), new)])
    opens = np.zeros(2 * len(owner), bool)
    opens[opening] = True
    tree = Parentheses(opens)
    closing = tree.close(opening)

    until = np.where(closing >= segment[-1] + new[-1] + closed[-1], n, np.searchsorted(segment, closing, "right") - 1)
    ranges = np.stack([owner, until], 1).reshape(-1)
    first_id = np.minimum.reduceat(np.append(ids, np.iinfo(np.int64).max), ranges)[::2]
    by_depth = np.argsort(depth, kind="stable")
    place = depth[by_depth] * len(nodes) + by_depth
    parent = by_depth[np.maximum(np.searchsorted(place, (depth - 1) * len(nodes) + nodes) - 1, 0)]
    parent[0] = -1
    turn = starts[owner] + depth - 1
    text_bytes = np.concatenate([[0], sizes[turn[1:]]])

    spine = (owner == 0) | (until == n)
    spine[0] = True
    saving = np.where(spine, 0, (until - owner - 1) * text_bytes)
    running = np.concatenate([[0], np.cumsum(saving)])
    saved = running[nodes + (closing - opening + 1) // 2] - running[nodes]
    leaves = tree.leaves_between(opening, closing)
    children = np.bincount(parent[1:], minlength=len(nodes))
    # A spine node counts only what hangs on it directly and is complete.
    hanging = np.flatnonzero(~spine & spine[parent])
    for values in (leaves, saved, children):
        own = np.ones(len(nodes), np.int64) if values is children else values.copy()
        values[spine] = np.bincount(parent[hanging], own[hanging], len(nodes))[spine].astype(np.int64)

    ends = np.full(len(nodes), "", object)
    bounds = np.flatnonzero(np.diff(last, prepend=-1))
    for start, end in zip(bounds, np.append(bounds[1:], n)):
        ends[last[start]] = ",".join(map(str, ids[start:end].tolist()))
    keys = np.full(len(nodes), None, object)
    keys[0] = b""
    for node in np.flatnonzero(spine)[1:]:
        keys[node] = hashlib.sha256(keys[parent[node]] + digests[turn[node]]).digest()[:16]
    below_spine = spine[parent]
    below_spine[0] = False
    return pd.DataFrame(
        {
            "conv_id": first_id,
            "depth": depth,
            "parent_conv_id": pd.array(first_id[parent], "Int64").copy(),
            "n_convs": until - owner,
            "n_children": children,
            "n_leaves": leaves,
            "saved_tokens": saved,
            "ends_sha256": [None if s else hashlib.sha256(e.encode()).hexdigest() for s, e in zip(spine, ends)],
            "place": nodes,
            "key": keys,
            "parent_key": np.where(below_spine, keys[parent], None),
            "text_bytes": text_bytes,
            "ends": np.where(spine, ends, None),
        }
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """The nodes of every block of a task's sorted paths."""
    held: list[pa.RecordBatch] = []
    held_turns = block = 0

    def nodes() -> pd.DataFrame:
        table = pa.Table.from_batches(held).combine_chunks()
        path = table.column("path").chunk(0)
        turns = path.flatten()
        lengths = np.diff(path.offsets.to_numpy()).astype(np.int64)
        sizes = turns.field("bytes").to_numpy(zero_copy_only=False)
        found = block_nodes(table.column("conv_id").to_numpy(), lengths, turns.field("digest").to_pylist(), sizes)
        return found.assign(task=table.column("task")[0].as_py(), block=block)

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        held_turns += len(batch.column("path").flatten())
        if held_turns >= BLOCK_TURNS:
            yield nodes()
            held, held_turns, block = [], 0, block + 1
    if held:
        yield nodes()


class _Open:
    """A spine node that later blocks may still add to."""

    def __init__(self, row: tuple, depth: int) -> None:
        self.key, self.parent_key, self.text_bytes, self.depth = row.key, row.parent_key, row.text_bytes, depth
        self.conv_id, self.n_convs, self.children, self.leaves, self.saved = row.conv_id, 0, 0, 0, 0
        self.ends, self.ended = hashlib.sha256(), False

    def add(self, row: tuple) -> None:
        self.conv_id = min(self.conv_id, row.conv_id)
        self.n_convs += row.n_convs
        self.children += row.n_children
        self.leaves += row.n_leaves
        self.saved += row.saved_tokens
        if row.ends:
            self.ends.update(("," * self.ended + row.ends).encode())
            self.ended = True

    def close(self, parent: _Open | None) -> tuple:
        self.leaves += self.children == 0
        self.saved += (self.n_convs - 1) * self.text_bytes
        if parent:
            parent.children, parent.leaves, parent.saved = parent.children + 1, parent.leaves + self.leaves, parent.saved + self.saved
        counts = (self.n_convs, self.children, self.leaves, self.saved)
        return (self.conv_id, self.depth, None, *counts, self.ends.hexdigest(), self.key, self.parent_key)


_MERGED = f"{_NODE}, key binary, parent_key binary"


def _merge_spines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Complete spine nodes; ``batches`` holds the spines of all blocks in order."""
    names = [column.split(" ")[0] for column in _MERGED.split(", ")]
    open_: list[_Open] = []

    def close(depth: int) -> list[tuple]:
        done = []
        while len(open_) > depth:
            node = open_.pop()
            done.append(node.close(open_[-1] if open_ else None))
        return done

    def frame(done: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(done, columns=names).astype({"parent_conv_id": "Int64"})

    for batch in batches:
        done: list[tuple] = []
        for row in batch.itertuples(index=False):
            if len(open_) <= row.depth or open_[row.depth].key != row.key:
                done += close(row.depth)
                open_.append(_Open(row, row.depth))
            open_[row.depth].add(row)
        yield frame(done)
    yield frame(close(0))


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; turns are taken in order of
    ``turn`` (null first, equal ones by a digest of their content), and a null
    role or text counts as empty.  ``conversations`` may name conversations
    without turns.  Rows without a ``conv_id`` are ignored, repeated rows are
    turns of their own, and an empty table gives no row.

    A beginning of ``depth`` turns is a node; conversations that start with it
    are its members.  Returns ``conv_id`` (the smallest member), ``depth``,
    ``parent_conv_id`` (that of the beginning one turn shorter; null for the
    empty one), ``n_convs``, ``n_children``, ``n_leaves`` (longest beginnings in
    its subtree), ``saved_tokens`` (bytes of text in its subtree that need not be
    read again) and ``ends_sha256``, a digest of the ids of the members that have
    no further turn: ascending, joined by commas.
    """
    sorted_ = paths(turns, conversations).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    sorted_ = sorted_.withColumn("task", F.spark_partition_id())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes in _blocks(batches):
            for at in range(0, len(nodes), 50_000):
                yield pa.RecordBatch.from_pandas(nodes.iloc[at : at + 50_000][columns], schema, preserve_index=False)

    columns = [column.split(" ")[0] for column in f"{_NODE}, {_SPINE}".split(", ")]
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split(" ") for c in f"{_NODE}, {_SPINE}".split(", "))])
    nodes = cut_lineage(sorted_.mapInArrow(blocks, f"{_NODE}, {_SPINE}"))
    spines = nodes.where("key IS NOT NULL").repartition(1).sortWithinPartitions("task", "block", "place")
    merged = cut_lineage(spines.mapInPandas(_merge_spines, _MERGED))
    complete = nodes.where("key IS NULL").select(*merged.columns).unionByName(merged)
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("spine_parent"))
    complete = complete.join(parents, "parent_key", "left")
    return complete.withColumn("parent_conv_id", F.coalesce("spine_parent", "parent_conv_id")).drop("key", "parent_key", "spine_parent")
