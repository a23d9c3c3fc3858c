"""Split documents into shards of nearly equal size, keeping equal texts together.

Groups of equal texts are indivisible.  They are packed by best fit decreasing:
from the largest down, each enters the bin with the least room that still holds
it, which a balanced tree over the bins' room finds.  Groups
that are small against a shard are first gathered into a fixed number of
bundles, so the plan has a bounded number of items at any table size.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit.llm.tables import numbered, read, written

SHARDS = 8
#: Bundles of small groups; a group above this share of all bytes is packed on its own.
BUNDLES = 4_096


class Rooms:
    """A balanced tree (treap) of bins ordered by room."""

    def __init__(self) -> None:
        self.root, self.random = None, random.Random(0)

    def split(self, node, key):
        """Subtrees with keys below ``key`` and from ``key`` up."""
        if not node:
            return None, None
        if node[0] < key:
            node[2], high = self.split(node[2], key)
            return node, high
        low, node[1] = self.split(node[1], key)
        return low, node

    def merge(self, low, high):
        if not low or not high:
            return low or high
        if low[3] > high[3]:
            low[2] = self.merge(low[2], high)
            return low
        high[1] = self.merge(low, high[1])
        return high

    def add(self, room: int, number: int) -> None:
        low, high = self.split(self.root, (room, number))
        self.root = self.merge(self.merge(low, [(room, number), None, None, self.random.random()]), high)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``."""
        low, high = self.split(self.root, (size, -1))
        node = high
        while node and node[1]:
            node = node[1]
        if node:
            _, high = self.split(high, (node[0][0], node[0][1] + 1))
        self.root = self.merge(low, high)
        return node and node[0]


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size, with as few bins of ``capacity`` as the rule gives."""
    rooms, bins, opened = Rooms(), [0] * len(sizes), 0
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room, number = rooms.take(sizes[item]) or (capacity, opened)
        opened += number == opened
        bins[item] = number
        rooms.add(room - sizes[item], number)
    return bins


def least_capacity_bins(sizes: list[int], shards: int) -> list[int]:
    """Bins of the least capacity, to a ten-thousandth, with which best fit decreasing needs no more than ``shards``."""
    low = max([-(-sum(sizes) // shards), *sizes])
    high = low + max([0, *sizes])
    while len(set(best_fit_decreasing(sizes, high))) > shards:
        high *= 2
    while high - low > low // 10_000:
        middle = (low + high) // 2
        if len(set(best_fit_decreasing(sizes, middle))) > shards:
            low = middle + 1
        else:
            high = middle
    return best_fit_decreasing(sizes, high)


def even_bins(sizes: list[int], shards: int) -> list[int]:
    """The bin of each size, with bins as even as best fit makes them.

    With the least capacity that suffices, early bins are full and the last ones may be nearly empty.  So the
    fullest bin is settled, and the sizes of all others are packed again into the bins that remain.
    """
    bins, left = [0] * len(sizes), list(range(len(sizes)))
    for number in range(shards):
        packed = least_capacity_bins([sizes[i] for i in left], shards - number)
        filled: dict[int, int] = {}
        for i, at in zip(left, packed, strict=True):
            filled[at] = filled.get(at, 0) + sizes[i]
        fullest = max(filled, key=lambda at: (filled[at], -at), default=0)
        for i, at in zip(left, packed, strict=True):
            if at == fullest:
                bins[i] = number
        left = [i for i, at in zip(left, packed, strict=True) if at != fullest]
    return bins


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row of ``docs``.

    A row's size is its text's UTF-8 bytes plus one; a null text has none.
    Equal texts, null and empty ones among them, share a shard.  Slots count
    from 0 in each shard without gaps.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("k1"),
            F.xxhash64(F.lit(1), text).alias("k2"),
        ),
        "sizes",
    )
    groups = written(rows.groupBy("k1", "k2").agg(F.sum("size").alias("size")), "groups")
    total = groups.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    large = F.col("size") > total // BUNDLES
    alone = groups.filter(large).select("k1", "k2", "size").collect()  # fewer than BUNDLES
    bundle = F.pmod("k1", F.lit(BUNDLES)).cast("int")
    bundles = groups.filter(~large).groupBy(bundle.alias("bundle")).agg(F.sum("size").alias("size")).collect()
    bins = even_bins([r["size"] for r in [*alone, *bundles]], shards)
    spark = docs.sparkSession
    of_group = spark.createDataFrame(
        [(r.k1, r.k2, b) for r, b in zip(alone, bins, strict=False)], "k1 long, k2 long, own_shard int"
    )
    of_bundle = spark.createDataFrame(
        [(r.bundle, b) for r, b in zip(bundles, bins[len(alone) :], strict=True)], "bundle int, bundle_shard int"
    )
    placed = (
        rows.withColumn("bundle", bundle)
        .join(F.broadcast(of_group), ["k1", "k2"], "left")
        .join(F.broadcast(of_bundle), "bundle", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "bundle_shard").alias("shard"))
    )
    return numbered(placed, "shard", ["doc_id"], "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of documents with nearly equal bytes."""
    return sharded(read(spark, tables_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
