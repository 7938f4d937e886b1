"""A trie of conversations: which ones begin alike, and what sharing their beginnings saves.

Every task builds compacted tries of its own conversations. A compacted node covers a stretch of depths, and is
found by its handle: the path's digest at the depth in that stretch that the highest power of two divides. The
place where a conversation leaves the trie is found by binary search over such depths, which takes a number of
lookups that grows with the logarithm of its length. Conversations go in batch by batch; each full trie is
expanded into one row per depth and summed with the others by path, so copies of a conversation are counted where
they lie and no task or trie holds a whole group of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from larder.llm.hot_keys import join_by_size
from larder.session import materialize

TRIE_TURNS = 200_000
ID_RANGE = 1 << 12
ROWS = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("chars", pa.int64()),
                  ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("leaf", pa.bool_()),
                  ("path", pa.list_(pa.binary()))])
ROOT = b""


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """Depths ``start + 1`` to ``end`` of a path, shared by the same conversations."""

    __slots__ = ("start", "end", "path", "chars", "children", "ended", "lowest")

    def __init__(self, start: int, end: int, path: list[bytes], chars: list[int]):
        self.start, self.end, self.path, self.chars = start, end, path, chars
        self.children: dict[bytes, Node] = {}
        self.ended, self.lowest = 0, None


class PrefixTrie:
    """Conversations as digests of their beginnings: ``path[d]`` stands for the first ``d`` turns."""

    def __init__(self):
        self.root = Node(-1, 0, [ROOT], [0])
        self.handles: dict[bytes, Node] = {}
        self.turns = 0

    def exit_node(self, path: list[bytes]) -> Node:
        """The node on whose stretch ``path`` ends or leaves the trie."""
        low, high, node = 0, len(path) - 1, self.root
        while low < high:
            depth = fattest(low, high)
            found = self.handles.get(path[depth])
            if found is None:
                high = depth - 1
            else:
                node, low = found, found.end
        if node.end < len(path) - 1 and path[node.end] == node.path[node.end]:
            return node.children.get(path[node.end + 1], node)
        return node

    def _shared(self, node: Node, path: list[bytes]) -> int:
        """The depth down to which ``path`` runs along ``node``."""
        low, high = max(node.start, 0), min(node.end, len(path) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            if node.path[middle] == path[middle]:
                low = middle
            else:
                high = middle - 1
        return low

    def _split(self, node: Node, depth: int) -> Node:
        """Cuts a node in two at ``depth``; the upper part takes its place."""
        upper = Node(node.start, depth, node.path, node.chars)
        upper.children[node.path[depth + 1]] = node
        parent = self.exit_node(node.path[:node.start + 1])
        parent.children[node.path[node.start + 1]] = upper
        node.start = depth
        for part in (upper, node):
            self.handles[part.path[fattest(part.start, part.end)]] = part
        return upper

    def insert(self, conversation: int | None, path: list[bytes], chars: list[int]) -> None:
        node, length = self.exit_node(path), len(path) - 1
        depth = self._shared(node, path)
        if depth < node.end:
            node = self._split(node, depth)
        if depth < length:
            leaf = Node(depth, length, path, chars)
            node.children[path[depth + 1]] = leaf
            self.handles[path[fattest(depth, length)]] = leaf
            self.turns += length - depth
            node = leaf
        node.ended += 1
        if conversation is not None:
            node.lowest = conversation if node.lowest is None else min(node.lowest, conversation)

    def expand(self) -> Iterator[tuple]:
        """One row of ``ROWS`` for every depth of every node, with the conversations that run through it."""
        order, at = [self.root], 0
        while at < len(order):
            order.extend(order[at].children.values())
            at += 1
        through = {}
        for node in reversed(order):
            below = [through[id(child)] for child in node.children.values()]
            ids = [lowest for _, lowest in [*below, (0, node.lowest)] if lowest is not None]
            count, lowest = through[id(node)] = node.ended + sum(n for n, _ in below), min(ids, default=None)
            for depth in range(node.start + 1, node.end + 1):
                leaf = depth == node.end and not node.children
                yield (node.path[depth], node.path[depth - 1] if depth else None, depth, node.chars[depth], count,
                       lowest, leaf, node.path[:depth + 1] if leaf else None)


def _paths(rows: pa.RecordBatch) -> Iterator[tuple[int | None, list[bytes], list[int]]]:
    for conversation, turns in zip(rows.column("conv_id").to_pylist(), rows.column("turns").to_pylist()):
        path, chars = [ROOT], [0]
        for turn in turns or ():
            path.append(hashlib.md5(path[-1] + turn["digest"]).digest())
            chars.append(turn["chars"])
        yield conversation, path, chars


def _local_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def table(trie):
        columns = list(zip(*trie.expand()))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ROWS)], schema=ROWS)

    trie = None
    for batch in batches:
        for row in _paths(batch):
            trie = trie or PrefixTrie()
            trie.insert(*row)
            if trie.turns >= TRIE_TURNS:
                yield table(trie)
                trie = None
    if trie:
        yield table(trie)


def _digests(turns: Column) -> Column:
    """Digest and length of every turn; a role and a text can't run into each other."""
    def turn(t):
        role, text = (F.md5(F.coalesce(t[part], F.lit("")).cast("binary")) for part in ("role", "text"))
        return F.struct(F.unhex(F.md5(F.concat(role, text).cast("binary"))).alias("digest"),
                        F.coalesce(F.length(t["text"]), F.lit(0)).cast("long").alias("chars"))
    return F.transform(turns, turn)


def shared_beginnings(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """Every different beginning of the conversations, as one row per node of their trie.

    Every row is one conversation. ``turns`` is an array of structs ``role``, ``text`` in order; nulls count as empty,
    a null array as no turns. Returns ``node`` (digest of the beginning), ``conv_id`` (its smallest conversation),
    ``parent_conv_id`` (that of the beginning one turn shorter, null for the root), ``depth`` (turns), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children, below or at it) and ``saved_tokens``: the code points of
    last turns that need not be stored again, summed over the nodes below and at it.

    Repeated rows count again, and rows with a null ``key`` count but name no node. An empty table has no nodes.
    Further columns are ignored.
    """
    tries = (conversations.select(F.col(key).cast("long").alias("conv_id"), _digests(F.col(turns)).alias("turns"))
             .mapInArrow(_local_tries, from_arrow_schema(ROWS)))
    nodes = materialize(tries.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("chars").alias("chars"),
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.bool_and("leaf").alias("leaf"),
        F.first("path", ignorenulls=True).alias("path")), "trie-nodes")

    # Every leaf lists the nodes above it, so a sum over a subtree is a sum over the leaves that list its top. For
    # this, each node hands its own saving to one leaf below it.
    above = nodes.where("leaf").select(F.col("node").alias("leaf"), F.posexplode("path").alias("depth", "node"))
    owners = above.groupBy("node").agg(F.count(F.lit(1)).alias("n_leaves"), F.min("leaf").alias("leaf"))
    savings = (nodes.drop("leaf").join(owners, "node")
               .select("leaf", F.col("depth").cast("int"), F.lit(None).cast("binary").alias("node"),
                       ((F.col("n_convs") - 1) * F.col("chars")).alias("saving")))
    downward = Window.partitionBy("leaf").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, 0)
    saved = (above.withColumn("saving", F.lit(0).cast("long")).unionByName(savings)
             .withColumn("saving", F.sum("saving").over(downward)).where("node is not null")
             .groupBy("node").agg(F.count(F.lit(1)).alias("n_leaves"), F.sum("saving").alias("saved_tokens")))

    children = nodes.groupBy("parent").agg(F.count(F.lit(1)).alias("n_children")).withColumnRenamed("parent", "node")
    whole = (nodes.select("node", "parent", "conv_id", "depth", "n_convs").join(saved, "node")
             .join(children, "node", "left").fillna(0, ["n_children"]))
    names = (nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
             .join(children.withColumnRenamed("node", "parent"), "parent").withColumnRenamed("n_children", "size"))
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    root = whole.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    below = join_by_size(whole.where("depth > 0"), names, "parent", "size", nodes.count())
    return root.select(columns).unionByName(below.select(columns))


def ends(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """The ``node`` of ``shared_beginnings`` at which each conversation (``conv_id``) ends."""
    digests = F.transform(_digests(F.coalesce(F.col(turns), F.array().cast(conversations.schema[turns].dataType))),
                          lambda t: t["digest"])
    node = F.aggregate(digests, F.lit(ROOT), lambda path, turn: F.unhex(F.md5(F.concat(path, turn))))
    return conversations.select(F.col(key).cast("long").alias("conv_id"), node.alias("node"))


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done = []
        for next_node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if next_node == node:
                digest.update(b"," + ids.encode())
            else:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = next_node, hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])],
                                         names=["node", "ends_sha256"])


def end_digests(ended: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conversations that end at each ``node``, to compare groups without
    listing them. The ids are joined in ranges first and then hashed one after the other, so that a node where very
    many end needs no memory for them. Null ids are left out."""
    ranges = (ended.where("conv_id is not null")
              .groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
            .mapInArrow(_hash_lists, "node binary, ends_sha256 string"))
