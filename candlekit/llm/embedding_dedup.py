"""Find near-duplicate vectors with p-stable hashing and exact cosine checks.

Vectors are scaled to length one, where a cosine limits the Euclidean
distance.  Each table projects them on random directions, shifts and
quantises the projections; close vectors mostly fall into the same bucket of
at least one table.  Within a bucket cosines are exact, in double precision.
A pair is counted only in the first table where it meets, so links are
counted where they are found and pairs need never be listed.  Buckets are cut
into blocks, and a task compares two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit.llm.components import components
from candlekit.llm.shingles import MULTIPLIER, scrambled
from candlekit.llm.tables import read, written

LEAST_COSINE = 0.95
#: A pair at the least cosine, 0.32 apart, shares a bucket of some table 99.6 times in 100.
TABLES = 24
PROJECTIONS = 9
STEP = 1.6
#: Vectors in a block, about.
BLOCK = 1_000


def bucket_hashes(unit: np.ndarray, seed: int = 7) -> np.ndarray:
    """A bucket hash per row of ``unit`` and table."""
    random = np.random.default_rng(seed)
    directions = random.standard_normal((unit.shape[1], TABLES * PROJECTIONS))
    shifts = random.uniform(0, STEP, TABLES * PROJECTIONS)
    cells = np.floor((unit @ directions + shifts) / STEP).astype(np.int64).view(np.uint64)
    out = np.tile(np.arange(TABLES, dtype=np.uint64), (len(unit), 1))
    for row in range(PROJECTIONS):
        out = scrambled(out * np.uint64(MULTIPLIER) + cells[:, row::PROJECTIONS])
    return out.view(np.int64)


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length, scaled to length one in double precision."""
    rows = np.array(vectors.tolist(), float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucketed(vectors: DataFrame) -> DataFrame:
    """``vectors`` (``embedding``) once for each table, with its number and the vector's bucket there."""
    schema = vectors.withColumns({"table": F.lit(0), "bucket": F.lit(0).cast("long")}).schema

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, same in frame.groupby(frame["embedding"].map(len)):
                buckets = bucket_hashes(unit_rows(same["embedding"])) ^ size  # other lengths never meet
                for table in range(TABLES):
                    yield same.assign(table=np.int32(table), bucket=buckets[:, table])

    return vectors.mapInPandas(hashed, schema)


def linked(a: pd.DataFrame, b: pd.DataFrame, table: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of ``a`` and ``b`` link, and which of these links no earlier table has counted."""
    x, y = unit_rows(a["embedding"]), unit_rows(b["embedding"])
    near = (x @ y.T >= least) & (a["first"].to_numpy()[:, None] != b["first"].to_numpy())
    new = near.copy()
    if near.any():
        hx, hy = bucket_hashes(x), bucket_hashes(y)
        for earlier in range(table):
            new &= hx[:, earlier, None] != hy[:, earlier]
    return near, new


def compared(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links within the bucket blocks of ``rows``: how many each vector has, and one partner for its component."""
    out = []
    for (table, _, i, j), both in rows.groupby(["table", "bucket", "i", "j"], sort=False):
        a, b = both[both["block"] == i], both[both["block"] == j]
        if len(a) and len(b) and len(both) > 1:
            near, new = linked(a, b, table, least)
            labels = np.concatenate([a["first"], b["first"]]) if i != j else a["first"].to_numpy()
            if i != j:
                near = np.block([[np.zeros((len(a),) * 2, bool), near], [near.T, np.zeros((len(b),) * 2, bool)]])
            rows_of, columns = np.nonzero(near)
            if len(rows_of):
                ids, before = labels.copy(), None
                while before is None or (before != labels).any():
                    before = labels.copy()
                    np.minimum.at(labels, rows_of, before[columns])
                found = new @ b["n"].to_numpy()
                found = found if i == j else np.concatenate([found, a["n"].to_numpy() @ new])
                out.append(pd.DataFrame({"first": ids, "links": found, "partner": labels})[near.any(axis=1)])
    return pd.concat(out) if out else pd.DataFrame({"first": [], "links": [], "partner": []})


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept``, one row per vector.

    Vectors link when their cosine is ``least`` or more.  Null, empty and
    zero vectors and those with null or non-finite components have no links.
    Equal vectors are compared once and counted each.  Of rows that repeat a
    ``vec_id`` one counts; rows without one are left out.
    """
    keys = {"k1": F.xxhash64("embedding"), "k2": F.xxhash64(F.lit(1), "embedding")}
    vectors = written(
        vectors.select("vec_id", "embedding").filter("vec_id IS NOT NULL").dropDuplicates(["vec_id"]).withColumns(keys), "vectors"
    )
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    classes = written(
        vectors.filter(finite)
        .groupBy("k1", "k2")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("n"), F.any_value("embedding").alias("embedding")),
        "classes",
    )
    places = written(bucketed(classes.select("first", "embedding")).select("table", "bucket", "first"), "places")
    sizes = places.groupBy("table", "bucket").agg(F.count("*").alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    met = (
        places.join(sizes, ["table", "bucket"])
        .withColumn("block", F.pmod(F.hash("first"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("table", "bucket", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "first")
    )
    met = written(met, "met")
    tasks = met.count() // (4 * BLOCK) + 1
    found = written(
        met.join(classes.select("first", "n", "embedding"), "first")
        .groupBy(F.pmod(F.xxhash64("table", "bucket", "i", "j"), F.lit(tasks)).alias("task"))
        .applyInPandas(lambda rows: compared(rows, least), "first long, links long, partner long"),
        "found",
    )
    joined = components(found.filter("first <> partner").select(F.col("first").alias("a"), F.col("partner").alias("b")))
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    known = classes.select("k1", "k2", "first", "n").join(links, "first", "left").join(joined.withColumnRenamed("id", "first"), "first", "left")
    return (
        vectors.select("vec_id", "k1", "k2")
        .join(known, ["k1", "k2"], "left")
        .select(
            "vec_id",
            F.coalesce(F.col("n") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
            F.coalesce("component", "first", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near-duplicates each vector has, and the component it belongs to."""
    return near_vectors(read(spark, tables_dir, "embeddings"))
