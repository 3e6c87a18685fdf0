"""Prefix trie of conversations: which openings they share, and what sharing them would save.

Each turn gets an id of fixed width, so a conversation is a string of bytes and
the conversations form an adaptive radix tree: nodes branch on one byte, hold
their children in a layout that fits their number, and keep bytes without a
branching as one path. A tree node ends anywhere in an id; trie nodes are the
depths at which a whole number of ids ends.

Spark sorts the distinct conversations over tasks, and each task builds the tree
of its range. All that begins alike is together there, except along the paths to
the range's first and last conversation. Nodes on these two border paths are
partial; they are few, so one task adds them up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.llm.text import stored

#: Bytes of a turn's id: a hash of its role and text, then the number of code points of the text.
HASH, WIDTH = 12, 16
NOBODY = hashlib.sha256().hexdigest()

#: ``place`` is the digest of a border node's path, ``parent_place`` that of a parent on a border path.
NODES = """place binary, parent_place binary, conv_id long, depth long, parent_conv_id long, n_convs long,
    n_children long, n_leaves long, saved_chars long, ends_sha256 string, chars long"""


class TreeNode:
    """A node of the radix tree: the bytes that lead to it, its own conversations, and its children by next byte.

    Up to 16 children stand in a list beside their bytes, up to 48 in a list
    with an index of all 256 bytes, and more in a table of 256 places.
    """

    __slots__ = ("children", "ends", "index", "n", "path", "smallest", "sums", "up")

    def __init__(self, path: bytes):
        self.path, self.index, self.children = path, bytearray(), []
        self.n, self.smallest, self.ends = 0, None, None
        self.sums, self.up = [], (0, 0, 0)

    def child(self, byte: int) -> TreeNode | None:
        if self.index is None:
            return self.children[byte]
        if len(self.index) == 256:
            place = self.index[byte]
            return self.children[place - 1] if place else None
        place = self.index.find(byte)
        return self.children[place] if place >= 0 else None

    def put(self, node: TreeNode) -> None:
        """Add or replace the child that the first byte of its path leads to."""
        byte, size = node.path[0], len(self.children)
        if self.index is None:
            self.children[byte] = node
        elif len(self.index) == 256 and self.index[byte]:
            self.children[self.index[byte] - 1] = node
        elif len(self.index) < 256 and byte in self.index:
            self.children[self.index.find(byte)] = node
        else:
            if size == 16:
                index = bytearray(256)
                for place, taken in enumerate(self.index, 1):
                    index[taken] = place
                self.index = index
            elif size == 48:
                table = [None] * 256
                for other in self.children:
                    table[other.path[0]] = other
                self.index, self.children = None, table
                table[byte] = node
                return
            self.children.append(node)
            if size < 16:
                self.index.append(byte)
            else:
                self.index[byte] = size + 1

    def kids(self) -> list[TreeNode]:
        return self.children if self.index is not None else [c for c in self.children if c]


def shared_length(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two strings share."""
    size = min(len(a), len(b))
    differing = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differing.bit_length() + 7) // 8


def place_for(root: TreeNode, key: bytes) -> TreeNode:
    """The node at which ``key`` ends; made, by splitting a path if need be, where there was none."""
    node, at = root, 0
    while at < len(key):
        below = node.child(key[at])
        if below is None:
            below = TreeNode(key[at:])
            node.put(below)
            return below
        if not key.startswith(below.path, at):
            same = shared_length(below.path, key[at : at + len(below.path)])
            upper = TreeNode(below.path[:same])
            below.path = below.path[same:]
            upper.put(below)
            node.put(upper)
            below = upper
        node, at = below, at + len(below.path)
    return node


def subtree_order(root: TreeNode) -> Iterator[tuple[TreeNode, int]]:
    """Every node, parents before children, with the number of bytes above its path."""
    waiting = [(root, 0)]
    while waiting:
        node, above = waiting.pop()
        yield node, above
        below = above + len(node.path)
        waiting += [(kid, below) for kid in node.kids()]


def turn_ends(node: TreeNode, above: int) -> range:
    """Places in a node's path at which a turn's id ends; the root's path is empty and ends no turn."""
    return range(WIDTH - above % WIDTH, len(node.path) + 1, WIDTH) if node.path else range(1)


def border_places(key: bytes) -> list[bytes]:
    """Digest of the first 0, 1, 2, ... turns of a conversation."""
    digest = hashlib.sha256()
    places = [digest.digest()]
    for at in range(0, len(key), WIDTH):
        digest.update(key[at : at + WIDTH])
        places.append(digest.digest())
    return places


def trie_nodes(root: TreeNode, first: bytes, last: bytes) -> Iterator[tuple]:
    """Rows of ``NODES`` for the trie nodes of one task's tree, whose keys run from ``first`` to ``last``.

    Border nodes, on the paths to these two, hold only what hangs on them
    directly: other tasks may have more below them.
    """
    order = list(subtree_order(root))
    borders = {}
    for key in (last, first):
        node, at, places = root, 0, border_places(key)
        borders[node] = places
        while at < len(key):
            node = node.child(key[at])
            borders[node] = places
            at += len(node.path)
    for node, above in reversed(order):
        kids = node.kids()
        node.n += sum(kid.n for kid in kids)
        node.smallest = min(x for x in chain([node.smallest], (kid.smallest for kid in kids)) if x is not None)
        # Of the trie nodes below: those with no other between, the leaves, and the characters saved.
        tops, leaves, saved = (sum(part) for part in zip((0, 0, 0), *(kid.up for kid in kids), strict=True))
        for end in reversed(turn_ends(node, above)):
            if node in borders:
                node.sums.append((tops, leaves, saved))
                tops = leaves = saved = 0
            else:
                leaves, saved = leaves or 1, saved + (node.n - 1) * chars_of(node, end)
                node.sums.append((tops, leaves, saved))
                tops = 1
        node.up = tops, leaves, saved
    parents = {root: (None, None)}
    for node, above in order:
        place, conv_id = parents.pop(node)
        for end in turn_ends(node, above):
            depth, ends = (above + end) // WIDTH, node.ends if end == len(node.path) else None
            if node in borders:
                own = borders[node][depth]
                yield own, place, node.smallest, depth, None, node.n, *node.sums.pop(), ends, chars_of(node, end)
                place = own
            else:
                yield None, place, node.smallest, depth, conv_id, node.n, *node.sums.pop(), ends or NOBODY, None
                place, conv_id = None, node.smallest
        parents.update((kid, (place, conv_id)) for kid in node.kids())


def chars_of(node: TreeNode, end: int) -> int:
    """Code points of the turn whose id ends at ``end``. Ids differ before these last bytes, so no branching parts them."""
    return int.from_bytes(node.path[max(end - WIDTH + HASH, 0) : end], "big")


def in_batches(rows: Iterator[tuple], size: int = 10_000) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in NODES.split(",")]
    for _, batch in groupby(enumerate(rows), lambda row: row[0] // size):
        frame = pd.DataFrame([row for _, row in batch], columns=names, dtype=object)
        yield frame.astype({name: "Int64" for name in names if name not in ("place", "parent_place", "ends_sha256")})


def range_nodes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trie nodes of one task's conversations, which come in the order of their keys."""
    root, node, first, key, digest = TreeNode(b""), None, None, None, None
    for frame in frames:
        for next_key, n, smallest, members in zip(frame["key"], frame["n"], frame["smallest"], frame["members"], strict=True):
            if next_key != key:
                if node:
                    node.ends = digest.hexdigest()
                key, digest = next_key, hashlib.sha256(members.encode())
                first = key if first is None else first
                node = place_for(root, key)
                node.smallest = smallest
            else:
                digest.update(b"," + members.encode())
            node.n += n
    if node:
        node.ends = digest.hexdigest()
        yield from in_batches(trie_nodes(root, first, key))


def border_nodes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole border nodes from the parts that the tasks have of them."""
    nodes = {}
    for frame in frames:
        for place, parent, smallest, depth, _, n, tops, leaves, saved, ends, chars in frame.itertuples(index=False):
            node = nodes.setdefault(place, [parent, smallest, depth, 0, 0, 0, 0, None, chars])
            node[1] = min(node[1], smallest)
            node[3:7] = node[3] + n, node[4] + tops, node[5] + leaves, node[6] + saved
            node[7] = node[7] or ends
    for node in sorted(nodes.values(), key=lambda node: -node[2]):
        node[5] = node[5] or 1
        node[6] += (node[3] - 1) * node[8]
        if node[0] is not None:
            above = nodes[node[0]]
            above[4:7] = above[4] + 1, above[5] + node[5], above[6] + node[6]
    yield from in_batches(
        (place, parent, smallest, depth, nodes[parent][1] if parent else None, n, tops, leaves, saved, ends or NOBODY, chars)
        for place, (parent, smallest, depth, n, tops, leaves, saved, ends, chars) in nodes.items()
    )


def turn_id(role: Column, text: Column) -> Column:
    """Hexadecimal id of a turn. Its last four bytes are the text's length in code points."""
    role, text = (F.coalesce(c.cast("string"), F.lit("")) for c in (role, text))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.substring(digest, 1, 2 * HASH), F.lpad(F.hex(F.length(text)), 2 * (WIDTH - HASH), "0"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    A node of depth d stands for the first d turns of its members, the
    conversations that begin so; the root (depth 0) has all of them.
    ``conversations`` (conv_id) adds conversations that may have no turns.

    ``conv_id``, ``parent_conv_id``: smallest member of the node and of its
    parent (root: null); ``n_convs``: members; ``n_children``; ``n_leaves``:
    childless nodes at or below it; ``saved_chars``: characters that need not be
    read again at or below it if each opening is read once; ``ends_sha256``:
    digest of the ids, in order and joined by commas, of members that end here.

    Turns are ordered by ``turn``, null first, then by a hash of role and text;
    null roles and texts count as empty; repeated rows are turns of their own.
    Rows without ``conv_id`` belong to no conversation and are left out. A task
    holds the turn ids (16 bytes each) of at least one whole conversation.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.struct(F.col("turn"), turn_id(F.col("role"), F.col("text")).alias("id")).alias("told"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    path = F.unhex(F.array_join(F.transform(F.sort_array(F.collect_list("told")), lambda told: told["id"]), ""))
    keys = rows.where("conv_id is not null").groupBy("conv_id").agg(path.alias("key"))
    # Equal conversations become one row per 1,024 ids, so that very many copies are joined in parts.
    copies = keys.groupBy("key", F.shiftright("conv_id", 10).alias("part")).agg(
        F.count("*").alias("n"),
        F.min("conv_id").alias("smallest"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("members"),
    )
    ordered = stored(copies, "conversation-keys").repartitionByRange("key").sortWithinPartitions("key", "part")
    nodes = stored(ordered.mapInPandas(range_nodes, NODES), "trie-nodes")
    # At most two paths per task, whatever the number of conversations.
    borders = stored(nodes.where("place is not null").repartition(1).mapInPandas(border_nodes, NODES), "trie-borders")
    parents = borders.select(F.col("place").alias("parent_place"), F.col("conv_id").alias("border_conv_id"))
    inner = nodes.where("place is null").join(parents, "parent_place", "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "border_conv_id"))
    shown = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]
    return inner.select(shown).unionAll(borders.select(shown))
