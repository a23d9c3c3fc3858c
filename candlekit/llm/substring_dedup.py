"""Remove passages that already occur in an earlier document.

Every 50-word window has an anchor: the least hash among its ten-word runs.
Equal windows have equal anchors, and neighbouring windows mostly share one.
The first pass counts the anchors in a count-min sketch for each partition;
the sketches are merged and can only overestimate.  The second pass groups
exactly the windows whose anchor may occur again: first whole stretches of
windows with one anchor, then, where stretches with an anchor differ, their
single windows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit.llm.shingles import WordHashes, runs, scrambled
from candlekit.llm.tables import read, written

WINDOW = 50
ANCHOR_WORDS = 10
#: The sketch: rows of one-byte counters that stop at 255.  Its size is fixed.
ROWS = 2
CELLS = 1 << 24
BLOCK = 1 << 18

STRETCHES = "doc_id long, start int, n int, anchor long, c1 long, c2 long"


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def span_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hashes of words ``starts[i]`` to ``ends[i]``: polynomials in ``base``, which is odd."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(base, len(words)), dtype=np.uint64)])
    back = powers(pow(base, -1, 2**64), len(words))
    return scrambled((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def stretches(words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of windows with one anchor: first window, number, anchor and two hashes of all their words."""
    if len(words) < WINDOW:
        return (np.empty(0, np.int64),) * 5
    least, width, wanted = runs(words, ANCHOR_WORDS), 1, WINDOW - ANCHOR_WORDS + 1
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < wanted:
        least = np.minimum(least[: width - wanted], least[wanted - width :])
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    n = np.diff(np.append(starts, len(least)))
    ends = starts + n + WINDOW - 1
    spans = [span_hashes(words, starts, ends, base).view(np.int64) for base in (0x5851F42D4C957F2D, 0xD1342543DE82EF95)]
    return starts, n, least[starts].view(np.int64), *spans


def cells_of(anchors: np.ndarray) -> np.ndarray:
    """The cell of each anchor in every row of the sketch, numbered through all rows."""
    return np.stack([scrambled(anchors.view(np.uint64) + np.uint64(r)) % np.uint64(CELLS) + np.uint64(r * CELLS) for r in range(ROWS)]).astype(np.int64)


def merged_sketch(found: DataFrame) -> np.ndarray:
    """Counters of all anchors in ``found``, added up from one sketch for each partition."""

    def sketched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(ROWS * CELLS, np.uint8)
        for frame in frames:
            cells, n = np.unique(cells_of(frame["anchor"].to_numpy()), return_counts=True)
            counts[cells] = np.minimum(counts[cells] + n, 255)
        part = TaskContext.get().partitionId() % 64
        for block in range(0, len(counts), BLOCK):
            if counts[block : block + BLOCK].any():
                data = zlib.compress(counts[block : block + BLOCK].tobytes(), 1)
                yield pd.DataFrame({"block": [block], "part": [part], "data": [data]})

    def added(sketches: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(BLOCK, np.uint16)
        for data in sketches["data"]:
            total = np.minimum(total + np.frombuffer(zlib.decompress(data), np.uint8), 255).astype(np.uint16)
        return sketches.iloc[:1].assign(data=[zlib.compress(total.astype(np.uint8).tobytes(), 1)])

    schema = "block long, part int, data binary"
    halves = found.select("anchor").mapInPandas(sketched, schema).groupBy("block", "part").applyInPandas(added, schema)
    sketch = np.zeros(ROWS * CELLS, np.uint8)
    for row in halves.groupBy("block").applyInPandas(added, schema).toLocalIterator():
        sketch[row.block : row.block + BLOCK] = np.frombuffer(zlib.decompress(row.data), np.uint8)
    return sketch


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: first window and number of windows that also start in an earlier document."""
    spark = docs.sparkSession

    def anchored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        names = ["start", "n", "anchor", "c1", "c2"]
        for frame in frames:
            for low in range(0, len(frame), 500):
                part = frame.iloc[low : low + 500]
                found = [stretches(words.of(text)) for text in part["text"]]
                ids = np.repeat(part["doc_id"].to_numpy(), [len(f[0]) for f in found])
                columns = [np.concatenate(column) for column in zip(*found, strict=True)]
                yield pd.DataFrame({"doc_id": ids, **dict(zip(names, columns, strict=True))}).astype({"start": np.int32, "n": np.int32})

    def estimated(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[sketch.value[cells_of(frame["anchor"].to_numpy())].min(axis=0) > 1]

    def single(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        for frame in frames:
            for doc, text, spans in zip(frame["doc_id"], frame["text"], frame["spans"], strict=True):
                hashed = words.of(text)
                at = np.concatenate([np.arange(s["start"], s["start"] + s["n"]) for s in spans])
                h1, h2 = (runs(hashed, WINDOW, seed)[at].view(np.int64) for seed in (0, 1))
                yield pd.DataFrame({"h1": h1, "h2": h2, "doc_id": doc, "start": at.astype(np.int32)})

    found = written(docs.mapInPandas(anchored, STRETCHES), "stretches")
    sketch = spark.sparkContext.broadcast(merged_sketch(found))
    again = written(found.mapInPandas(estimated, STRETCHES), "estimated")
    key = ["anchor", "c1", "c2", "n"]
    # Grouped sides are written before they join, so that Spark can split a common key's rows among tasks.
    kinds = written(again.groupBy(*key).agg(F.min("doc_id").alias("first")), "kinds")
    several = kinds.groupBy("anchor").agg((F.count("*") > 1).alias("several"))
    kinds = written(kinds.join(written(several, "several"), "anchor"), "kinds")
    known = written(
        again.join(kinds, key)
        .filter("doc_id > first OR several")
        .select("doc_id", F.struct("start", "n").alias("span"), (F.col("doc_id") > F.col("first")).alias("repeated")),
        "known",
    )
    open_spans = known.filter("NOT repeated").groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    windows = written(docs.join(open_spans, "doc_id").mapInPandas(single, "h1 long, h2 long, doc_id long, start int"), "windows")
    firsts = windows.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    more = windows.join(written(firsts, "firsts"), ["h1", "h2"]).filter("doc_id > first").select("doc_id", F.struct("start", F.lit(1).alias("n")).alias("span"))
    return known.filter("repeated").select("doc_id", "span").union(more).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` of the words that stay, joined by blanks, ``n_words`` and ``n_removed``.

    A word goes when a window of 50 words over it also starts in a document
    with a smaller ``doc_id``.  White space separates words; a null text has
    none.  Rows that repeat a ``doc_id`` are one document and never repeat
    each other; rows without a ``doc_id`` lose nothing.
    """
    docs = docs.select("doc_id", "text")
    spans = repeated_windows(docs.filter("doc_id IS NOT NULL AND text IS NOT NULL"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, spans in zip(frame["text"], frame["spans"], strict=True):
                words = (text or "").encode().split()
                change = np.zeros(len(words) + 1, np.int64)
                for s in [] if spans is None else spans:
                    change[s["start"]] += 1
                    change[s["start"] + s["n"] + WINDOW - 1] -= 1
                gone = np.cumsum(change[:-1]) > 0
                kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g] if gone.any() else words
                rows.append((b" ".join(kept).decode(), len(words), int(gone.sum())))
            out = pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])
            out.insert(0, "doc_id", frame["doc_id"].astype("Int64").to_numpy())
            yield out

    return docs.join(spans, "doc_id", "left").mapInPandas(cut, "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many lie in passages of earlier documents, and a hash of the rest."""
    return without_repeats(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
