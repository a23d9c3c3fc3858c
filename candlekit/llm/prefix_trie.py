"""The trie of all conversation beginnings, for sharing the work on common prefixes.

A node is a distinct sequence of first turns.  Equal conversations are first
folded into one.  The rest is put in order, so that a common beginning, however
frequent, spreads over many batches.  Each batch goes into a z-fast trie: its
compacted nodes lie in a hash table under the part of their path that ends at
the two-fattest depth of their edge, and a binary search over such depths finds
the node where a new conversation leaves the trie.  Then edges are expanded to
one row per turn, and the rows of all batches add up.

A batch starts from the last conversation before it.  In sorted order nothing
earlier shares more with the batch, so every node is counted as new just once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from candlekit.llm.tables import written

#: A turn in a path: 16 bytes of hash and the number of its words in 4.
TURN_BYTES = 20
#: Bytes of paths in a batch, about.
BATCH_BYTES = 400_000
WORD = re.compile("[^\x20\x09-\x0d]+")

NODES = """node_id binary, parent_id binary, depth long, conv_id long, n_convs long,
    n_children long, n_leaves long, saved_tokens long"""


def turn_bytes(role: str, text: str) -> bytes:
    """A turn as it stands in paths."""
    said = f"{len(role)} {role}{text}".encode("utf-8", "surrogatepass")
    return hashlib.blake2b(said, digest_size=16).digest() + sum(1 for _ in WORD.finditer(text)).to_bytes(4, "big")


def path_id(path: bytes) -> bytes:
    return hashlib.blake2b(path, digest_size=16).digest()


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that most factors of two divide."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """A branching or ending point; its edge holds the depths above ``low`` up to ``depth``."""

    __slots__ = ("children", "depth", "least", "low", "n", "parent", "path")

    def __init__(self, path: bytes, low: int, parent: Node | None) -> None:
        self.path, self.depth, self.low, self.parent = path, len(path) // TURN_BYTES, low, parent
        self.children: dict[bytes, Node] = {}
        self.n, self.least = 0, None

    def handle(self) -> bytes:
        return self.path[: TURN_BYTES * two_fattest(self.low, self.depth)]


def turn_at(path: bytes, depth: int) -> bytes:
    return path[TURN_BYTES * depth : TURN_BYTES * (depth + 1)]


def shared_depth(a: bytes, b: bytes, low: int) -> int:
    """How many turns two paths share that agree up to ``low``."""
    most = min(len(a), len(b)) // TURN_BYTES
    while low < most and turn_at(a, low) == turn_at(b, low):
        low += 1
    return low


class ZFastTrie:
    """A compacted trie of paths whose nodes are found by hashes of two-fattest prefixes."""

    def __init__(self) -> None:
        self.root = Node(b"", 0, None)
        self.handles: dict[bytes, Node] = {}

    def exit_node(self, path: bytes) -> Node:
        """The node on whose edge ``path`` ends or leaves the trie."""
        at, low, high = self.root, 0, len(path) // TURN_BYTES
        while low < high:
            middle = two_fattest(low, high)
            node = self.handles.get(path[: TURN_BYTES * middle])
            if node is None:
                high = middle - 1
            elif path.startswith(node.path):
                at, low = node, node.depth
            else:
                return node
        return at.children.get(turn_at(path, at.depth), at)

    def attach(self, node: Node) -> None:
        node.parent.children[turn_at(node.path, node.low)] = node
        self.handles[node.handle()] = node

    def add(self, path: bytes, n: int = 0, least: int | None = None) -> None:
        """Insert ``path``, on which ``n`` conversations end, ``least`` the smallest of them."""
        node = self.exit_node(path)
        depth = shared_depth(path, node.path, node.low)
        if depth < node.depth:
            del self.handles[node.handle()]
            fork = Node(node.path[: TURN_BYTES * depth], node.low, node.parent)
            self.attach(fork)
            node.low, node.parent = depth, fork
            self.attach(node)
            node = fork
        if len(path) > len(node.path):
            node = Node(path, depth, node)
            self.attach(node)
        node.n, node.least = n, least

    def rows(self, before: bytes | None) -> Iterator[tuple]:
        """Every turn's node as ``NODES`` has it, where ``before`` is a path that an earlier batch has counted."""
        order = [self.root]
        for node in order:
            order.extend(node.children.values())
        n, least, leaves, saved, fresh = {}, {}, {}, {}, {}
        for node in reversed(order):
            below = node.children.values()
            known = before is not None and before.startswith(node.path)
            fresh[node] = not known
            n[node] = node.n + sum(n[c] for c in below)
            least[node] = min((i for i in (node.least, *(least[c] for c in below)) if i is not None), default=None)
            leaves[node] = sum(leaves[c] for c in below) if below else 1
            # What lies on the edge joins in when the parent adds up its children.
            words = sum(int.from_bytes(turn_at(node.path, d)[16:], "big") for d in range(node.low, node.depth))
            saved[node] = sum(saved[c] for c in below) + words * (n[node] - fresh[node])
        states = {self.root: hashlib.blake2b(digest_size=16)}
        for node in order:
            state = states.pop(node) if node is self.root else states[node.parent].copy()
            rest, parent = saved[node], state.digest()
            own_leaves = leaves[node] - (not fresh[node])
            if node is self.root:
                states[node] = state
                if n[node]:
                    yield parent, None, 0, least[node], n[node], sum(fresh[c] for c in node.children.values()), own_leaves, rest
                continue
            for depth in range(node.low + 1, node.depth + 1):
                turn = turn_at(node.path, depth - 1)
                state.update(turn)
                here = state.digest()
                children = fresh[node] if depth < node.depth else sum(fresh[c] for c in node.children.values())
                if n[node]:
                    yield here, parent, depth, least[node], n[node], int(children), own_leaves, rest
                rest -= int.from_bytes(turn[16:], "big") * (n[node] - fresh[node])
                parent = here
            states[node] = state


def paths(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``path`` and ``node_id`` (where the path ends) of every conversation."""

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [b"".join([turn_bytes(*t.values()) for t in turns]) for turns in frame["turns"]]
            yield pd.DataFrame({"conv_id": frame["conv_id"], "path": found, "node_id": [path_id(p) for p in found]})

    turns = F.transform(
        F.coalesce("turns", F.array()), lambda t: F.struct(*[F.coalesce(t[c], F.lit("")).alias(c) for c in ("role", "text")])
    )
    found = conversations.filter("conv_id IS NOT NULL").select("conv_id", turns.alias("turns"))
    return found.mapInPandas(hashed, "conv_id long, path binary, node_id binary")


def id_digests(ends: DataFrame) -> DataFrame:
    """``node_id`` and ``ends_sha256``: the hash of its ``conv_id`` values, ascending and joined by commas.

    Ids are joined to long strings where they lie in order; only these strings meet in one task for each node.
    """

    def joined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = frame["conv_id"].astype(str).groupby(frame["node_id"], sort=False).agg(",".join)
            first = frame.groupby("node_id", sort=False)["conv_id"].first()
            yield pd.DataFrame({"node_id": ids.index, "first": first.to_numpy(), "ids": ids.to_numpy()})

    def digested(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for frame in frames:
            out = []
            for key, ids in zip(frame["node_id"], frame["ids"], strict=True):
                if key == node:
                    state.update(b",")
                else:
                    out += [(node, state.hexdigest())] if state else []
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(out, columns=["node_id", "ends_sha256"])
        if state:
            yield pd.DataFrame({"node_id": [node], "ends_sha256": [state.hexdigest()]})

    in_order = ends.select("node_id", "conv_id").repartitionByRange("node_id", "conv_id").sortWithinPartitions("node_id", "conv_id")
    parts = in_order.mapInPandas(joined, "node_id binary, first long, ids string")
    return parts.repartition("node_id").sortWithinPartitions("node_id", "first").mapInPandas(digested, "node_id binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of ``conversations`` (``conv_id``, ``turns``: array of ``role`` and ``text``).

    ``conv_id`` is the smallest conversation that starts so, ``parent_conv_id`` that of the beginning one turn
    shorter.  ``n_convs``, ``n_children`` and ``n_leaves`` count conversations, next turns and childless nodes below.
    ``saved_tokens`` adds up, over the node and all below it, the words of the last turn times the conversations
    that needn't read it again.  ``ends_sha256`` digests the ids of the conversations that end here.

    Null turns, roles and texts count as empty.  Conversations without turns belong to the root alone.  Rows that
    repeat a ``conv_id`` count as conversations of their own; rows without one are left out.  An empty table gives
    no rows.
    """
    convs = written(paths(conversations), "paths")
    distinct = convs.groupBy("path").agg(F.count("*").alias("n"), F.min("conv_id").alias("least"))
    size = convs.agg(F.coalesce(F.sum(F.length("path")), F.lit(0))).first()[0]
    ordered = distinct.repartitionByRange(int(size) // BATCH_BYTES + 1, "path").withColumn("batch", F.spark_partition_id())
    batches = written(ordered, "batches")
    last = batches.groupBy("batch").agg(F.max("path").alias("path"))
    before = last.select(F.lead("batch").over(W.orderBy("batch")).alias("batch"), "path").filter("batch IS NOT NULL")

    def inserted(rows: pd.DataFrame, earlier: pd.DataFrame) -> pd.DataFrame:
        trie, seen = ZFastTrie(), earlier["path"].iloc[0] if len(earlier) else None
        if seen is not None:
            trie.add(seen)
        for path, n, least in zip(rows["path"], rows["n"], rows["least"], strict=True):
            trie.add(path, n, least)
        return pd.DataFrame(trie.rows(seen), columns=[c.split()[0] for c in NODES.split(",")])

    found = batches.groupBy("batch").cogroup(before.groupBy("batch")).applyInPandas(inserted, NODES)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = written(found.groupBy("node_id", "parent_id", "depth").agg(F.min("conv_id").alias("conv_id"), *sums), "nodes")
    parents = nodes.select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"))
    none = F.sha2(F.lit("").cast("binary"), 256)
    return (
        nodes.join(parents, "parent_id", "left")
        .join(written(id_digests(convs), "ends"), "node_id", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", none).alias("ends_sha256"),
            "node_id",
            "parent_id",
        )
    )
