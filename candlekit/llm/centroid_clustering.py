"""Cluster vectors around centroids, with whole blocks of vectors ruling out far centroids.

Vectors are put in the order of a Hilbert curve and cut into blocks, each with
the least and greatest value of every component.  A centroid can win no vector
of a block if even the corner of this box that suits it best is nearer to
another one.  The block's vectors are compared exactly with the centroids that
remain.  Components are whole numbers, so results don't depend on the order of
additions.

How many centroids a block rules out depends on the data: with tight clusters
nearly all, with directions spread evenly over many dimensions hardly any.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit.llm.tables import read, written

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Scaled components must be smaller than this, or squared distances don't fit 64 bits.
LARGEST = 1 << 27
#: Vectors in a block.
BLOCK = 64
#: Bits of each component that the curve follows.
CURVE_BITS = 4


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Places on a Hilbert curve, as bytes in curve order, of rows of ``cells`` (numbers of ``bits`` bits)."""
    x = cells.T.astype(np.uint32).copy()
    for bit in reversed(range(1, bits)):
        high, low = np.uint32(1 << bit), np.uint32((1 << bit) - 1)
        for row in x:
            flip = (row & high) > 0
            swap = np.where(flip, 0, (x[0] ^ row) & low).astype(np.uint32)
            x[0] ^= np.where(flip, low, swap)
            row ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.uint32)
    for bit in reversed(range(1, bits)):
        turn ^= np.where(x[-1] & np.uint32(1 << bit), np.uint32((1 << bit) - 1), np.uint32(0))
    x ^= turn
    digits = [(x >> np.uint32(bit)) & np.uint32(1) for bit in reversed(range(bits))]
    return np.packbits(np.concatenate(digits).astype(np.uint8), axis=0).T


def whole_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id``, ``vector`` (32-bit whole numbers) and its ``place`` on the curve, for the vectors that take part."""
    usable = (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * SCALE) < LARGEST)
    )

    def rounded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                scaled = np.floor(np.stack(frame["embedding"]).astype(float) * SCALE)
                cells = np.clip(scaled + SCALE, 0, 2 * SCALE - 1).astype(np.int64) * (1 << CURVE_BITS) // (2 * SCALE)
                whole = [row.tobytes() for row in scaled.astype("<i4")]
                yield pd.DataFrame({"vec_id": frame["vec_id"], "vector": whole, "place": [k.tobytes() for k in hilbert_keys(cells)]})

    kept = vectors.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
    return kept.mapInPandas(rounded, "vec_id long, vector binary, place binary")


def numbers(packed: bytes, dimensions: int) -> np.ndarray:
    return np.frombuffer(packed, "<i4").reshape(-1, dimensions).astype(np.int64)


def blocks(whole: DataFrame, dimensions: int) -> DataFrame:
    """Vectors in curve order, in blocks with their boxes: ``vec_ids``, ``vectors``, ``low`` and ``high``."""

    def boxed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for start in range(0, len(frame), BLOCK):
                part = frame.iloc[start : start + BLOCK]
                packed = b"".join(part["vector"])
                x = numbers(packed, dimensions)
                rows.append((part["vec_id"].to_numpy(), packed, x.min(axis=0), x.max(axis=0)))
            yield pd.DataFrame(rows, columns=["vec_ids", "vectors", "low", "high"])

    # Equal vectors share a place; their ids spread them over tasks.
    ordered = whole.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    return ordered.mapInPandas(boxed, "vec_ids array<long>, vectors binary, low array<long>, high array<long>")


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For boxes and centroids: whether the centroid may be nearest to some point of the box."""
    c = centroids.astype(float)
    squares = (c**2).sum(axis=1)
    best = (squares - (low + high).astype(float) @ c.T).argmin(axis=1)  # nearest to the middle of the box
    out = np.zeros((len(low), len(c)), bool)
    for star in np.unique(best):
        rows = best == star
        lead = 2 * (c - c[star])  # over the box, how much nearer a centroid can be than the best one
        gain = high[rows] @ np.maximum(lead, 0).T + low[rows] @ np.minimum(lead, 0).T - squares + squares[star]
        out[rows] = gain >= -1e-9 * (np.abs(squares).max() + 1)
    return out


def nearest(frame: pd.DataFrame, centroids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of ``frame``: ids, vectors, their nearest centroids (of equal ones the first) and squared distances."""
    near = candidates(np.stack(frame["low"]), np.stack(frame["high"]), centroids) if len(frame) else []
    for ids, packed, may in zip(frame["vec_ids"], frame["vectors"], near, strict=True):
        x, some = numbers(packed, centroids.shape[1]), np.flatnonzero(may)
        c = centroids[some]
        # Floating point multiplies faster and is exact up to 53 bits.
        kind = float if max(np.abs(x).max(), np.abs(c).max()) ** 2 * 4 * len(c[0]) < 1 << 53 else np.int64
        x_, c_ = x.astype(kind), c.astype(kind)
        distance = (x_**2).sum(axis=1)[:, None] - 2 * (x_ @ c_.T) + (c_**2).sum(axis=1)
        at = distance.argmin(axis=1)
        yield ids, x, some[at], distance[np.arange(len(x)), at].astype(np.int64)


def moved(table: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of every centroid's vectors, rounded down; a centroid without vectors stays."""
    columns = ["n", *(f"c{i}" for i in range(centroids.shape[1]))]

    def summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(centroids), len(columns)), np.int64)
        for frame in frames:
            for _, x, cluster, _ in nearest(frame, centroids):
                np.add.at(sums, cluster, np.column_stack([np.ones(len(x), np.int64), x]))
        found = np.flatnonzero(sums[:, 0])
        yield pd.DataFrame(np.column_stack([found, sums[found]]), columns=["cluster", *columns])

    parts = table.mapInPandas(summed, ", ".join(f"{c} long" for c in ["cluster", *columns]))
    out = centroids.copy()
    for cluster, n, *total in parts.groupBy("cluster").agg(*[F.sum(c) for c in columns]).collect():
        out[cluster] = [t // n for t in total]
    return out


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id``, its ``cluster`` and squared ``distance``, the distances summed over the cluster and over all, and
    the digest of the cluster's centroid.

    Only vectors of ``dimensions`` finite components below 2**27 / 256 in size take part; others, and rows without
    a ``vec_id``, get no row.  The vectors whose ``seed:vec_id`` have the smallest SHA-256 become the first
    centroids, all vectors if there are fewer.  Repeated rows count each.  An empty table gives no rows.
    """
    whole = written(whole_vectors(vectors, dimensions), "whole")
    table = written(blocks(whole, dimensions), "blocks")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = whole.select(draw.alias("draw"), "vector").orderBy("draw", "vector").limit(clusters).collect()
    centroids = np.concatenate([np.empty((0, dimensions), np.int64), *(numbers(bytes(r.vector), dimensions) for r in first)])
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(table, centroids)

    def assigned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for ids, _, cluster, distance in nearest(frame, centroids):
                yield pd.DataFrame({"vec_id": ids, "cluster": cluster, "distance": distance})

    found = written(table.mapInPandas(assigned, "vec_id long, cluster int, distance long"), "assigned")
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(k, total, sum(inertia.values()), digests[k]) for k, total in inertia.items()]
    about = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding among 40, after five rounds."""
    return clustered(read(spark, tables_dir, "embeddings"))
