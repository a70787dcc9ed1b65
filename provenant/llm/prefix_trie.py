"""Which beginnings conversations share, and what sharing them would save.

Every distinct sequence of first turns is a node of a trie. A turn becomes an id of
fixed width, so a conversation is a string of bytes and equal beginnings are equal
prefixes.

1. Conversations are sorted by these strings and cut into trees. Each is an adaptive
   radix tree: nodes grow with their branches, and a run of bytes without a branch is
   one node. Only the depths at which a turn ends give trie nodes.
2. All members of a node lie in one tree, unless the node is on the way to the tree's
   first or last string. The few on those two ways are open: their parts are added up
   over all trees. What an open node adds to those above it is counted in the first
   tree that has it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provenant.llm.texts import SPACE, map_batches
from provenant.runtime import join_small, materialize, run_dir

#: Bytes of a turn's id: a digest of role and text, and the text's number of words, highest byte first.
DIGEST, WIDTH = 12, 16

#: Distinct conversations of a tree, and bytes of their strings.
TREE_STRINGS = 50_000
TREE_BYTES = 32 << 20

#: Conversation ids whose decimal forms are joined before they are hashed.
LISTED = 1024

NODES = (
    "tree long, side int, shared boolean, id binary, parent binary, words long, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
NO_END = hashlib.sha256().hexdigest()


class Node:
    """A radix tree's node for the bytes ``start`` to ``end`` of ``string``.

    Up to 16 branches are listed by their byte, up to 48 are found through a table
    of 256 places, and more have a place each.
    """

    __slots__ = ("string", "start", "end", "own", "bytes", "branches")

    def __init__(self, string: bytes, start: int, end: int, own: tuple | None = None):
        self.string, self.start, self.end, self.own = string, start, end, own
        self.bytes, self.branches = bytearray(), []

    def place(self, byte: int) -> int:
        if len(self.branches) == 256:
            return byte if self.branches[byte] else -1
        return self.bytes[byte] - 1 if len(self.bytes) == 256 else self.bytes.find(byte)

    def add(self, byte: int, node: Node) -> None:
        n = len(self.branches)
        if n < 16:
            self.bytes.append(byte)
        elif n == 16:
            listed, self.bytes = self.bytes, bytearray(256)
            for k, b in enumerate(listed):
                self.bytes[b] = k + 1
        if n == 48:
            self.branches = [self.branches[k - 1] if k else None for k in self.bytes]
            self.bytes, n = bytearray(), 256
        if n == 256:
            self.branches[byte] = node
        else:
            if n >= 16:
                self.bytes[byte] = n + 1
            self.branches.append(node)


def insert(root: Node, string: bytes, own: tuple) -> None:
    node = root
    while node.end < len(string):
        at = node.end
        place = node.place(string[at])
        if place < 0:
            node.add(string[at], Node(string, at, len(string), own))
            return
        below = node.branches[place]
        if string[at : below.end] != below.string[at : below.end]:
            same = next((k for k, (x, y) in enumerate(zip(below.string[at : below.end], string[at:])) if x != y), len(string) - at)
            upper = node.branches[place] = Node(below.string, at, at + same)
            below.start = at + same
            upper.add(below.string[below.start], below)
            below = upper
        node = below
    node.own = own


def prefix_ids(string: bytes) -> list[bytes]:
    """A digest of the first 0, 1, 2... turns."""
    running, ids = hashlib.blake2b(digest_size=16), []
    for at in range(0, len(string) + 1, WIDTH):
        ids.append(running.digest())
        running.update(string[at : at + WIDTH])
    return ids


def rows_of(root: Node, first: bytes, last: bytes, tree: int) -> Iterator[tuple]:
    """The trie nodes of a tree with the columns of NODES; ``first`` and ``last`` are its outermost strings."""
    nodes, stack = [], [(root, -1, True, True)]
    while stack:
        node, above, left, right = entry = stack.pop()
        nodes.append(entry)
        for below in filter(None, node.branches):
            byte = below.string[node.end]
            on_left, on_right = (side and len(s) > node.end and s[node.end] == byte for side, s in ((left, first), (right, last)))
            stack.append((below, len(nodes) - 1, on_left, on_right))
    # From the bottom: conversations, smallest id, and what is closed below each node's end.
    sums = [[0, None, 0, 0, 0] for _ in nodes]
    levels = [range(-(-node.start // WIDTH) + (node.start % WIDTH == 0 and node is not root), node.end // WIDTH + 1) for node, *_ in nodes]
    for k in range(len(nodes) - 1, -1, -1):
        node, above, left, right = nodes[k]
        total = sums[k]
        if node.own:
            total[0] += node.own[0]
            total[1] = node.own[1] if total[1] is None else min(total[1], node.own[1])
        if above >= 0:
            up = sums[above]
            up[0] += total[0]
            up[1] = total[1] if up[1] is None else min(up[1], total[1])
            kids, leaves, saved = total[2:]
            if levels[k]:
                saved += (total[0] - 1) * sum(words(node.string, d) for d in levels[k])
                kids, leaves, saved = (0, 0, 0) if left or right else (1, leaves or 1, saved)
            up[2] += kids
            up[3] += leaves
            up[4] += saved
    ids = prefix_ids(first), prefix_ids(last)
    # From the top: each trie node's parent is the one passed last.
    parents = [None] * len(nodes)
    for k, (node, above, left, right) in enumerate(nodes):
        n, least, kids, leaves, saved = sums[k]
        parent = parents[above] if above >= 0 else (None, None)
        opened = ids[not left] if left or right else None
        parents[k] = (None, opened[levels[k][-1]]) if opened and levels[k] else (least, None) if levels[k] else parent
        for d in reversed(levels[k]):
            ends = node.own[2] if node.own and d * WIDTH == node.end else None
            size = words(node.string, d)
            if opened:
                yield tree, int(not left), left and right, opened[d], opened[d - 1] if d else None, size, least, d, None, n, kids, leaves, saved, ends
                kids = leaves = saved = 0
            else:
                saved, leaves = saved + (n - 1) * size, leaves or 1
                conv, closed_by = (least, None) if d > levels[k][0] else parent
                yield None, None, None, None, closed_by, None, least, d, conv, n, kids, leaves, saved, ends
                kids = 1


def words(string: bytes, depth: int) -> int:
    """Words of the last of the first ``depth`` turns."""
    return int.from_bytes(string[depth * WIDTH - WIDTH + DIGEST : depth * WIDTH]) if depth else 0


def strings(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id and the ids of its turns, joined."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)), 1, 2 * DIGEST)
    count = F.lpad(F.hex(F.regexp_count(text, F.lit(f"[^{SPACE}]+"))), 2 * (WIDTH - DIGEST), "0")
    said = turns.select("conv_id", F.struct(F.col("turn").alias("turn"), F.concat(digest, count).alias("id")).alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = F.transform(F.sort_array(F.collect_list("said")), lambda x: x["id"])
    return said.filter("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("string"))


def trees(sorted_strings: DataFrame, most: int) -> DataFrame:
    """The trie nodes of each tree, from parts (string, chunk, n, least, listed) in order of string and chunk."""
    schema = ["string", "n", "least", "listed"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = TaskContext.get().partitionId() << 32
        parts = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in schema)))
        root, first, last, size, held = None, None, None, 0, 0

        def grown():
            rows = rows_of(root, first, last, tree)
            while part := [row for _, row in zip(range(10_000), rows)]:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names=names)

        for string, same in groupby(parts, lambda row: row[0]):
            n, least, ends = 0, None, hashlib.sha256()
            for _, count, smallest, listed in same:
                ends.update(b"," * (n > 0) + listed.encode())
                n, least = n + count, smallest if least is None else min(least, smallest)
            if root is None:
                root, first, size, held = Node(b"", 0, 0), string, 0, 0
            insert(root, string, (n, least, ends.hexdigest()))
            last, size, held = string, size + 1, held + len(string)
            if size >= most or held > TREE_BYTES:
                yield from grown()
                root, tree = None, tree + 1
        if root:
            yield from grown()

    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary(), "string": pa.string()}
    names, types = zip(*((name, kinds[kind]) for name, kind in (c.split() for c in NODES.split(", "))))
    return map_batches(sorted_strings.select(*schema), run, NODES)


def joined(opened: DataFrame) -> DataFrame:
    """Open nodes with the sums of their parts in all trees; ``id`` stays."""
    whole = opened.groupBy("id").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("closed"), F.max("words").alias("words"), F.max("ends_sha256").alias("ends_sha256"), F.min("tree").alias("owner"),
    )
    below = whole.groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("opened"))
    whole = whole.join(below, "id", "left").withColumn("n_children", F.col("closed") + F.coalesce("opened", F.lit(0)))
    own = whole.select("id", "owner", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saves"))
    parts = opened.select("id", "tree", "side", "shared", "depth", "n_leaves", "saved_tokens").join(own, "id")
    for total, ours in (("n_leaves", "leaf"), ("saved_tokens", "saves")):
        parts = parts.withColumn(total, F.col(total) + F.when(F.col("tree") == F.col("owner"), F.col(ours)).otherwise(0))
        # Below a node lie the deeper ones on its way, and for one on both ways also those on the other.
        way = Window.partitionBy("tree", "side").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
        other = F.sum(F.when(F.col("side") == 1, F.col(total)).otherwise(0)).over(Window.partitionBy("tree"))
        parts = parts.withColumn(f"all_{total}", F.sum(total).over(way) + F.when(F.col("shared"), other).otherwise(0))
    sums = parts.groupBy("id").agg(F.sum("all_n_leaves").alias("n_leaves"), F.sum("all_saved_tokens").alias("saved_tokens"))
    return whole.join(sums, "id")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, tree_strings: int = TREE_STRINGS) -> DataFrame:
    """The nodes of the trie of ``turns`` (conv_id: long, turn, role, text), with the columns of COLUMNS.

    A node has the smallest conv_id of its members and its depth in turns; both
    together name it. n_leaves counts the nodes without children in its subtree,
    and saved_tokens adds up, over the subtree, the words of each node's last text
    times its members but one. ends_sha256 is the SHA-256 of the comma-joined ids, in
    ascending order, of the members that end there.

    Turns follow each other by number, null first; those of one number are ordered by
    a digest. A null role or text is an empty one. Repeated rows are turns of their
    own, and rows without a conv_id take no part. ``conversations`` (conv_id) may
    name some without turns, which end at the root. No conversation gives no nodes.
    """
    folder = run_dir(turns.sparkSession, "prefix-trie")
    parts = strings(turns, conversations).groupBy("string", F.floor(F.col("conv_id") / LISTED).alias("chunk")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("least"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("listed")
    )
    parts = materialize(parts, f"{folder}/strings")
    nodes = materialize(trees(parts.repartitionByRange("string").sortWithinPartitions("string", "chunk"), tree_strings), f"{folder}/nodes")
    opened = materialize(joined(nodes.filter("id is not null")), f"{folder}/open")
    above = opened.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    closed = nodes.filter("id is null")
    under_open = closed.filter("parent is not null").drop("parent_conv_id").unionByName(opened.select("parent", *(c for c in COLUMNS if c != "parent_conv_id")), allowMissingColumns=True)
    found = closed.filter("parent is null").select(*COLUMNS).unionByName(join_small(under_open, above, "parent", "left").select(*COLUMNS))
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_END)))
