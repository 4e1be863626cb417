"""The tree of common beginnings of conversations, and what sharing them saves.

A node stands for the first turns of a conversation; conversations that start alike
share it. Serving or training on each node once, not once a conversation, saves its text
for all conversations but one.

Conversations are sorted by their turns' digests, so equal beginnings lie together.
Each *shard*, a bounded run of them, is written as balanced parentheses: a node opens,
holds its children and closes. The running excess of open over closed ones is kept as
minima of ever larger blocks, in which the closing parenthesis of every node is found at
once. It delimits the node's subtree, so differences of cumulative arrays count
conversations, leaves (pairs without anything inside) and savings below each node.

Only nodes on a shard's first and last path, its *spines*, can go on in another shard.
What is known of them is put on these two paths, and all shards' paths form a much smaller
table that is merged in the same way, until it fits one shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.store import stored

# Turns of a shard at which it ends, and rows that it has at least.
SHARD_TURNS = 1 << 18
SHARD_ROWS = 8
# Ids that are hashed from one row where many conversations end at a spine.
IDS = 1_000

_PART = "struct<depth: int, n_convs: long, conv_id: long, n_children: long, n_leaves: long, saved_tokens: long>"
_COLUMNS = {
    "kind": ("string", pa.string()), "key": ("binary", pa.binary()), "conv_id": ("long", pa.int64()), "depth": ("int", pa.int32()),
    "parent_key": ("binary", pa.binary()), "parent_conv_id": ("long", pa.int64()), "n_convs": ("long", pa.int64()),
    "n_children": ("long", pa.int64()), "n_leaves": ("long", pa.int64()), "saved_tokens": ("long", pa.int64()),
    "ends": ("string", pa.string()), "path": ("binary", pa.binary()), "sizes": ("array<int>", pa.list_(pa.int32())),
    "parts": (f"array<{_PART}>", pa.list_(pa.struct([("depth", pa.int32())] + [
        (name, pa.int64()) for name in ("n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens")]))),
}
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def closings(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """For each opening parenthesis the place of the one that closes it.

    It is the first later place where the excess is below that at the opening. The
    search climbs to larger blocks until one reaches so low, then descends in it.
    """
    lows = []
    low = excess
    while True:
        if len(low) % 2:
            low = np.append(low, np.iinfo(low.dtype).max)
        lows.append(low)
        if len(low) == 2:
            break
        low = np.minimum(low[::2], low[1::2])
    block, level, wanted = opens + 1, np.full(len(opens), -1), excess[opens]
    for height, low in enumerate(lows):
        here = (level < 0) & (low[np.minimum(block, len(low) - 1)] < wanted) & (block < len(low))
        level[here] = height
        block = np.where(level < 0, (block + 1) // 2, block)
    for height in range(len(lows) - 1, 0, -1):
        inside = level >= height
        left = 2 * block[inside]
        block[inside] = left + (lows[height - 1][left] >= wanted[inside])
    return block


class _Trie:
    """The tree of one shard's sorted paths, its nodes in the order in which they open."""

    def __init__(self, rows: pa.Table):
        path = rows["path"].combine_chunks()
        ends = np.frombuffer(path.buffers()[1], np.int32)[path.offset:path.offset + len(path) + 1].astype(np.int64) // 16
        self.digests = np.frombuffer(path.buffers()[2] or b"", np.uint64).reshape(-1, 2)
        self.begins, self.depths = ends[:-1], np.diff(ends)
        shared = self._shared()
        opened = self.depths - shared
        self.row = np.repeat(np.arange(len(opened)), opened)
        self.depth = np.arange(len(self.row)) - np.repeat(np.cumsum(opened) - opened, opened) + np.repeat(shared + 1, opened)
        closed = np.append(self.depths[:-1] - shared[1:], self.depths[-1] + 1)
        signs = np.repeat(np.tile(np.array([1, -1], np.int32), len(opened)), np.stack((opened, closed), 1).ravel())
        opens = np.flatnonzero(signs > 0)
        close = closings(np.cumsum(signs, dtype=np.int32), opens)
        self.after = np.arange(len(opens)) + (close - opens + 1) // 2  # the node after the subtree
        self.childless = close == opens + 1
        self.places = self.depth * len(opened) + self.row
        self.by_depth = np.argsort(self.places, kind="stable")
        self.parent = self.at(self.row, self.depth - 1)
        self.parent[0] = 0

    def _shared(self) -> np.ndarray:
        """Leading turns that each row has in common with the one before; -1 for the first, whose root is new."""
        both = np.minimum(self.depths[1:], self.depths[:-1])
        first = np.cumsum(both) - both
        step = np.arange(both.sum()) - np.repeat(first, both)
        here, before = (np.repeat(begins, both) + step for begins in (self.begins[1:], self.begins[:-1]))
        apart = np.append(np.flatnonzero((self.digests[here] != self.digests[before]).any(1)), len(step))
        return np.append(-1, np.minimum(apart[np.searchsorted(apart, first)] - first, both))

    def at(self, row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The nodes at the given depths of the given rows' paths."""
        place = np.searchsorted(self.places[self.by_depth], depth * len(self.depths) + row, side="right") - 1
        return self.by_depth[np.maximum(place, 0)]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sums over each node's subtree."""
        sums = np.append(0, np.cumsum(values))
        return sums[self.after] - sums[:-1]

    def smallest(self, values: np.ndarray) -> np.ndarray:
        """Minima over each node's subtree."""
        values = values.copy()
        edges = np.searchsorted(self.depth[self.by_depth], np.arange(1, self.depth.max() + 2))
        for first, last in zip(edges[-2::-1], edges[::-1]):
            nodes = self.by_depth[first:last]
            np.minimum.at(values, self.parent[nodes], values[nodes])
        return values

    def keys(self, row: int) -> list[bytes]:
        """A digest of each beginning of a row's path, from the root on."""
        running, keys = hashlib.md5(), []
        for digest in (b"", *(x.tobytes() for x in self.digests[self.begins[row]:self.begins[row] + self.depths[row]])):
            running.update(digest)
            keys.append(running.copy().digest())
        return keys


def _batch(kind: str, rows: int, **columns) -> pa.RecordBatch:
    """A batch with all columns of a shard's result, NULL where not given."""
    columns["kind"] = [kind] * rows
    arrays = [pa.array(columns[name], of) if name in columns else pa.nulls(rows, of) for name, (_, of) in _COLUMNS.items()]
    return pa.RecordBatch.from_arrays(arrays, list(_COLUMNS))


def _ended(nodes: np.ndarray, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The ids at each node; equal nodes have to stand together."""
    edges = np.flatnonzero(np.diff(nodes, prepend=-1, append=-1))
    for first, last in zip(edges[:-1], edges[1:]):
        yield int(nodes[first]), ids[first:last]


def _merged(rows: pa.Table, conversations: bool, last: bool) -> Iterator[pa.RecordBatch]:
    """The finished nodes of a shard, and its spines unless it is the ``last``."""
    trie = _Trie(rows)
    count = len(trie.row)
    lists = rows["parts"].combine_chunks()
    part = dict(zip(("depth", "n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens"),
                    (x.to_numpy() for x in lists.flatten().flatten())))
    part_node = trie.at(np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), part["depth"].astype(np.int64))
    own = {name: np.zeros(count, np.int64) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    for name, values in own.items():
        np.add.at(values, part_node, part[name])
    first = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(first, part_node, part["conv_id"])

    sizes = np.append(rows["sizes"].combine_chunks().flatten().to_numpy(), 0)
    size = np.where(trie.depth > 0, sizes[np.maximum(trie.begins[trie.row] + trie.depth - 1, 0)], 0)
    whole = {"n_convs": trie.below(own["n_convs"]), "conv_id": trie.smallest(first),
             "n_children": own["n_children"] + np.bincount(trie.parent[1:], minlength=count),
             "n_leaves": trie.below(own["n_leaves"] + (trie.childless & (own["n_children"] == 0)))}
    whole["saved_tokens"] = trie.below(own["saved_tokens"] + (whole["n_convs"] - 1) * size)

    right = (trie.after == count) & (not last)
    spine = right | ((trie.row == 0) & (not last))
    keys = np.full(count, None, object)
    for row in (0, len(lists) - 1):
        keys[trie.at(np.full(trie.depths[row] + 1, row), np.arange(trie.depths[row] + 1))] = trie.keys(row)
    if not conversations:
        for row in range(len(lists)):
            keys[trie.at(np.full(trie.depths[row] + 1, row), np.arange(trie.depths[row] + 1))] = trie.keys(row)

    ends = np.full(count, _NO_ENDS if conversations else None, object)
    if conversations:
        held = []
        for node, ids in _ended(part_node, part["conv_id"]):
            if spine[node]:
                held += [(keys[node], ids[i], ",".join(map(str, ids[i:i + IDS].tolist()))) for i in range(0, len(ids), IDS)]
            else:
                ends[node] = hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()
        if held:
            key, least, text = zip(*held)
            yield _batch("ends", len(held), key=key, conv_id=least, ends=text)

    done = np.flatnonzero(~spine)
    above = trie.parent[done]
    waits, root = spine[above], trie.depth[done] == 0
    yield _batch("node", len(done), key=np.full(len(done), None) if conversations else keys[done], depth=trie.depth[done].astype(np.int32),
                 parent_key=np.where(waits, keys[above], None), ends=ends[done],
                 parent_conv_id=pa.array(whole["conv_id"][above], mask=waits | root), **{name: values[done] for name, values in whole.items()})
    if last:
        return
    hanging = done[waits]
    for name, values in own.items():
        np.add.at(values, trie.parent[hanging], 1 if name == "n_children" else whole[name][hanging])
    np.minimum.at(first, trie.parent[hanging], whole["conv_id"][hanging])
    for row, nodes in ((len(lists) - 1, np.flatnonzero(right)), (0, np.flatnonzero(spine & ~right))):
        if len(nodes):
            parts = [dict(zip(("depth", "conv_id", *own), map(int, values))) for values in zip(
                trie.depth[nodes], first[nodes], *(values[nodes] for values in own.values()))]
            yield _batch("spine", 1, path=[rows["path"][row].as_py()], sizes=[rows["sizes"][row].as_py()], parts=[parts])


def _sharded(shard_turns: int, conversations: bool, last: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, turns = [], 0
    for batch in batches:
        held.append(batch)
        turns += len(batch.column(1).flatten())
        if not last and turns >= shard_turns and sum(map(len, held)) >= SHARD_ROWS:
            yield from _merged(pa.Table.from_batches(held), conversations, last)
            held, turns = [], 0
    if sum(map(len, held)):
        yield from _merged(pa.Table.from_batches(held), conversations, last)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each key's texts, joined by commas; rows are sorted by key."""
    key, running = None, None
    for batch in batches:
        done = []
        for new, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if new != key:
                if running:
                    done.append((key, running.hexdigest()))
                key, running = new, hashlib.sha256(text.encode())
            else:
                running.update(f",{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.binary()), pa.array([x[1] for x in done], pa.string())], ["key", "ends"])
    if running:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([running.hexdigest()])], ["key", "ends"])


def conversation_prefixes(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``conversations`` has a row with ``conv_id`` and ``turns``, an array of ``role``
    and ``text``, for each conversation; a NULL role or text is empty, as is a NULL
    array. Ids are whole numbers; rows without one take no part, and rows that share one
    count as conversations of their own. Other columns are ignored. Returns

    * ``conv_id``, the smallest id of a conversation that begins so, and ``depth``, the number of turns;
    * ``parent_conv_id``, the same of the beginning one turn shorter (NULL at the root);
    * ``n_convs``, ``n_children`` and ``n_leaves``: conversations that begin so, beginnings one turn
      longer, and beginnings in the subtree that none extends;
    * ``saved_tokens``: for the whole subtree, each last text's characters times the conversations that share it but one;
    * ``ends_sha256``: digest of the ids, in order and joined by commas, of the conversations that end here.

    Without conversations there are no rows. A conversation's digests, 16 bytes a turn, are kept in one row.
    """
    def digest(turn):
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))

    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    alone = F.struct(F.size("sizes").alias("depth"), F.lit(1).cast("long").alias("n_convs"), "conv_id",
                     *[F.lit(0).cast("long").alias(name) for name in ("n_children", "n_leaves", "saved_tokens")])
    rows = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda turn: F.coalesce(F.length(turn["text"]), F.lit(0))).alias("sizes"))
    # Stored, as sorting reads its input twice.
    rows = stored(rows.select("path", "sizes", F.array(alone).alias("parts"), "conv_id"), "conversations")
    rows = rows.orderBy("path", "conv_id").drop("conv_id")

    schema = ", ".join(f"{name} {kind}" for name, (kind, _) in _COLUMNS.items())
    merged = stored(rows.mapInArrow(partial(_sharded, SHARD_TURNS, True, False), schema), "prefixes")
    nodes, ends = merged.where("kind = 'node'"), merged.where("kind = 'ends'")
    last = False
    while not last:
        spines = merged.where("kind = 'spine'").select("path", "sizes", "parts")
        count, turns = spines.agg(F.count("*"), F.coalesce(F.sum(F.size("sizes")), F.lit(0))).first()
        shards = min(-(-turns // SHARD_TURNS), count // SHARD_ROWS)
        last = shards <= 1
        dealt = spines.repartition(1) if last else spines.repartitionByRange(shards, "path")
        merged = stored(dealt.sortWithinPartitions("path").mapInArrow(partial(_sharded, SHARD_TURNS, False, last), schema), "prefixes")
        nodes = nodes.unionAll(merged.where("kind = 'node'"))

    digests = ends.repartition("key").sortWithinPartitions("key", "conv_id").select("key", "ends").mapInArrow(
        _hashed, "key binary, ends string").withColumnRenamed("ends", "all_ends")
    parents = nodes.where("key IS NOT NULL").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("least"))
    return nodes.join(parents, "parent_key", "left").join(digests, "key", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.coalesce("parent_conv_id", "least").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends", "all_ends", F.lit(_NO_ENDS)).alias("ends_sha256"))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` with its ``turns`` in order, from one row for each ``turn``.

    A NULL turn comes first, equal ones are ordered by role and text; NULL roles and texts are empty.
    """
    turn = F.struct("turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")])
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda turn: F.struct(turn["role"].alias("role"), turn["text"].alias("text"))).alias("turns"))
