"""Remove lines that many documents share, probing a sharded minimal perfect hash.

The 128-bit hashes of repeated lines are dealt into shards.  Each shard gets
a minimal perfect hash function, which gives every line its own slot in
compact arrays: a fingerprint, the number of documents and the document that
keeps the line.  Documents send the hashes of their lines to the shards and
look them up there, so no line text is joined.  A shard that holds a very
common line has several copies, each answering a part of the look-ups.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit.llm.tables import ASCII_SPACE, partitions, read, written

MIN_CHARS = 40
MIN_DOCS = 5
#: Shards hold about this many lines at most.
LINES_PER_SHARD = 50_000

_SPACE = ASCII_SPACE.encode()


def line_key(line: bytes) -> bytes:
    """A UTF-8 line without white space at its ends, A-Z in lower case."""
    return line.strip(_SPACE).lower()


def long_lines(text: str | None, min_chars: int) -> tuple[list[int], np.ndarray]:
    """Numbers of the lines whose key has ``min_chars`` code points or more, and two 64-bit hashes of each."""
    numbers, digests = [], []
    for number, line in enumerate((text or "").encode("utf-8", "surrogatepass").split(b"\n")):
        key = line_key(line)
        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8", "surrogatepass")) >= min_chars):
            numbers.append(number)
            digests.append(xxhash.xxh3_128_digest(key))
    return numbers, np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """A fresh 64-bit hash of each key for every level."""
    x = keys.view(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (level + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """A minimal perfect hash function over distinct 64-bit keys.

    Each level has a bit for every hash value that exactly one remaining key
    takes; keys that clash go on to the next level.  A key's slot is the
    number of set bits before its own.
    """

    def __init__(self, keys: np.ndarray, spread: float = 1.5) -> None:
        self.levels: list[np.ndarray] = []
        self.starts: list[np.ndarray] = []
        self.size = 0
        while len(keys):
            cells = max(64, -(-int(spread * len(keys)) // 64) * 64)
            at = (mixed(keys, len(self.levels)) % np.uint64(cells)).astype(np.int64)
            alone = np.bincount(at, minlength=cells) == 1
            words = np.packbits(alone, bitorder="little").view("<u8")
            counts = np.bitwise_count(words).astype(np.int64)
            self.levels.append(words)
            self.starts.append((self.size + np.cumsum(counts) - counts).astype(np.int32))
            self.size += int(counts.sum())
            keys = keys[~alone[at]]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slots of ``keys``; a key that the function wasn't built from gets any slot, or -1."""
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (words, starts) in enumerate(zip(self.levels, self.starts, strict=True)):
            at = mixed(keys[left], level) % np.uint64(64 * len(words))
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            held = (words[word] >> bit) & np.uint64(1) == 1
            below = words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[held]] = (starts[word] + np.bitwise_count(below))[held]
            left = left[~held]
        return found


def shard_index(lines: pd.DataFrame) -> bytes:
    """Arrays of one shard: fingerprint, documents and keeper by perfect-hash slot."""
    keys = lines["h1"].to_numpy()
    # Lines that agree in one hash half but not the other are kept beside the arrays.
    _, first = np.unique(keys, return_index=True)
    rest = np.setdiff1d(np.arange(len(keys)), first)
    function = PerfectHash(keys[first])
    order = np.empty(len(first), np.int64)
    order[function.slots(keys[first])] = first
    arrays = tuple(lines[c].to_numpy()[order] for c in ("h2", "n_docs", "keeper"))
    extra = {(r.h1, r.h2): (r.n_docs, r.keeper) for r in lines.iloc[rest].itertuples()}
    return pickle.dumps((function, *arrays, extra))


def probe(index: bytes, h1: np.ndarray, h2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents holding each line (0 for lines that aren't repeated), and the document that keeps it."""
    function, prints, n_docs, keeper, extra = pickle.loads(index)
    slots = function.slots(h1)
    hit = (slots >= 0) & (prints[slots] == h2)
    counts, keepers = np.where(hit, n_docs[slots], 0), np.where(hit, keeper[slots], 0)
    for (a, b), (n, k) in extra.items():
        same = (h1 == a) & (h2 == b)
        counts[same], keepers[same] = n, k
    return counts, keepers


def repeated_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """Hashes of lines found in ``min_docs`` documents or more, with the largest ``doc_id`` of each."""

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [np.unique(long_lines(text, min_chars)[1], axis=0) for text in frame["text"]]
            ids = np.repeat(frame["doc_id"].to_numpy(), [len(f) for f in found])
            h = np.concatenate([np.empty((0, 2), "<i8"), *found])
            yield pd.DataFrame({"h1": h[:, 0], "h2": h[:, 1], "keeper": ids})

    return (
        docs.mapInPandas(hashed, "h1 long, h2 long, keeper long")
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("n_docs"), F.max("keeper").alias("keeper"))
        .filter(F.col("n_docs") >= min_docs)
    )


def dropped_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``doc_id`` and ``lines``: the numbers of the lines that each document loses."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    repeated = written(repeated_lines(docs, min_chars, min_docs), "repeated_lines")
    n_lines, n_found = repeated.agg(F.count("*"), F.coalesce(F.sum("n_docs"), F.lit(0))).first()
    shards = max(4 * partitions(spark), n_lines // LINES_PER_SHARD + 1)
    share = n_found // shards + 1
    shard = F.pmod(F.col("h2"), F.lit(shards)).cast("int")
    loads = repeated.groupBy(shard.alias("shard")).agg(F.sum("n_docs")).collect()
    copies = np.ones(shards, np.int64)
    for number, found in loads:
        copies[number] += found // share

    def built(key: tuple[int], lines: pd.DataFrame) -> pd.DataFrame:
        index = shard_index(lines)
        return pd.DataFrame({"shard": key[0], "copy": range(copies[key[0]]), "index": [index] * copies[key[0]]})

    def looked_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [long_lines(text, min_chars) for text in frame["text"]]
            ids = np.repeat(frame["doc_id"].to_numpy(), [len(numbers) for numbers, _ in found])
            h = np.concatenate([np.empty((0, 2), "<i8"), *(h for _, h in found)])
            numbers = np.array([n for numbers, _ in found for n in numbers], np.int32)
            to = h[:, 1] % shards
            copy = mixed(ids ^ numbers, 0) % copies[to].astype(np.uint64)
            yield pd.DataFrame(
                {"shard": to.astype(np.int32), "copy": copy.astype(np.int32), "h1": h[:, 0], "h2": h[:, 1], "doc_id": ids, "line": numbers}
            )

    def answered(probes: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        if probes.empty or index.empty:
            return pd.DataFrame({"doc_id": [], "line": []})
        n_docs, keeper = probe(index["index"].iloc[0], probes["h1"].to_numpy(), probes["h2"].to_numpy())
        return probes.loc[(n_docs > 0) & (keeper != probes["doc_id"].to_numpy()), ["doc_id", "line"]]

    indexes = (
        repeated.withColumn("shard", shard)
        .groupBy("shard")
        .applyInPandas(built, "shard int, copy int, index binary")
    )
    probes = docs.mapInPandas(looked_up, "shard int, copy int, h1 long, h2 long, doc_id long, line int")
    return (
        probes.groupBy("shard", "copy")
        .cogroup(indexes.groupBy("shard", "copy"))
        .applyInPandas(answered, "doc_id long, line int")
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("lines"))
    )


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``; adds ``n_lines`` and ``n_dropped``.

    A line's key is the line without white space at its ends and with A-Z in
    lower case.  Keys of at least ``min_chars`` code points in at least
    ``min_docs`` documents stay only in the largest ``doc_id`` that holds
    them.  A null or empty text is one empty line.  Rows that repeat a
    ``doc_id`` each count as a document and lose the same lines; rows without
    a ``doc_id`` neither count nor change.
    """
    lost = dropped_lines(docs, min_chars, min_docs).withColumnRenamed("lines", "_lost")
    joined = docs.drop("n_lines", "n_dropped", "_lost").join(lost, "doc_id", "left")
    schema = joined.drop("_lost").withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema

    def rebuilt(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, counts = [], []
            for text, lost in zip(frame["text"], frame["_lost"], strict=True):
                lines = (text or "").split("\n")
                gone = set() if lost is None else set(lost)
                texts.append("\n".join([x for i, x in enumerate(lines) if i not in gone]) if gone else text or "")
                counts.append((len(lines), len(gone)))
            n = np.array(counts, np.int64).reshape(-1, 2)
            yield frame.drop(columns="_lost").assign(text=texts, n_lines=n[:, 0], n_dropped=n[:, 1])

    return joined.mapInPandas(rebuilt, schema)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many it loses as shared by many documents, and a hash of the rest."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
