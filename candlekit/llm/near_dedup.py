"""Find near-duplicate texts with weighted MinHash signatures.

A text is the multiset of its five-word shingles.  For every shingle a
Poisson process whose rate is the shingle's count sends arrivals to random
places of the signature; the earliest arrival wins a place.  Shingles whose
next arrival is later than every place's winner stop early.  Two signatures
agree in a place with the probability Jaccard similarity of the two texts.
Texts that agree in a whole band share a bucket.  All are compared with the
first of their bucket.  Where that leaves a bucket in several groups, every
pair of texts from different groups is compared too, in blocks, and only the
links found are written.  Similarities are exact, computed from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit.llm.components import components
from candlekit.llm.shingles import MULTIPLIER, WordHashes, runs, scrambled
from candlekit.llm.tables import likely_among, read, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair at the least similarity agrees in at least one of the bands 99.97 times in 100.
BANDS = 20
BAND_ROWS = 5
#: Words in a block of texts that are compared with each other, about; each text counts as ``TEXT_WORDS`` more.
BLOCK_WORDS = 200_000
TEXT_WORDS = 200


def shingle_weights(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text and how often each occurs; a shorter text is one shingle."""
    return np.unique(runs(words, min(SHINGLE_WORDS, max(1, len(words)))), return_counts=True)


def prob_min_hashes(texts: list[tuple[np.ndarray, np.ndarray]], places: int) -> np.ndarray:
    """A row of ``places`` winning shingles for each (shingles, weights) of ``texts``; zeros for none."""
    owner = np.repeat(np.arange(len(texts)), [len(s) for s, _ in texts])
    shingles = np.concatenate([np.empty(0, np.uint64), *(s for s, _ in texts)])
    rates = np.concatenate([np.empty(0), *(w for _, w in texts)])
    earliest = np.full(len(texts) * places, np.inf)
    winners = np.zeros(len(texts) * places, np.uint64)
    times, turn = np.zeros(len(shingles)), 0
    while len(shingles):
        turn += 1
        draw = scrambled(shingles + np.uint64(MULTIPLIER * turn % 2**64))
        times = times - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2**53) / rates
        at = owner * places + (scrambled(draw) % np.uint64(places)).astype(np.int64)
        early = np.flatnonzero(times < earliest[at])
        early = early[np.argsort(-times[early], kind="stable")]  # of equal places the last, earliest arrival is stored
        earliest[at[early]] = times[early]
        winners[at[early]] = shingles[early]
        going = times < earliest.reshape(-1, places).max(axis=1)[owner]
        owner, shingles, rates, times = owner[going], shingles[going], rates[going], times[going]
    return winners.reshape(-1, places)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The similarity that signatures estimate; for sets it is their Jaccard similarity."""
    every = np.union1d(a[0], b[0])
    x, y = np.zeros(len(every)), np.zeros(len(every))
    x[np.searchsorted(every, a[0])], y[np.searchsorted(every, b[0])] = a[1], b[1]
    pairs, n = np.unique(np.stack([x, y]), axis=1, return_counts=True)
    shared = (pairs > 0).all(axis=0)
    (px, py), (sx, sy) = pairs, pairs[:, shared]
    return float(sum(m / (n * np.maximum(px / i, py / j)).sum() for i, j, m in zip(sx, sy, n[shared], strict=True)))


def signatures(docs: DataFrame) -> DataFrame:
    """Per text with words: their number, two hashes of the text and one hash for each band."""

    def signed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        for frame in frames:
            for start in range(0, len(frame), 500):
                part = frame.iloc[start : start + 500]
                hashed = [words.of(text) for text in part["text"]]
                some = np.array([len(h) > 0 for h in hashed], bool)
                part = part[some]
                n_words = [len(h) for h in hashed if len(h)]
                places = prob_min_hashes([shingle_weights(h) for h in hashed if len(h)], BANDS * BAND_ROWS)
                bands = np.zeros((len(part), BANDS), np.uint64)
                for row in range(BAND_ROWS):
                    bands = scrambled(bands * np.uint64(MULTIPLIER) + places[:, row::BAND_ROWS])
                keys = [xxhash.xxh3_128_digest(t.encode("utf-8", "surrogatepass")) for t in part["text"]]
                keys = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)
                columns = {"doc_id": part["doc_id"].to_numpy(), "n_words": n_words, "k1": keys[:, 0], "k2": keys[:, 1]}
                yield pd.DataFrame(columns | {"bands": list(bands.view(np.int64))})

    return docs.mapInPandas(signed, "doc_id long, n_words long, k1 long, k2 long, bands array<long>")


def verified(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose texts have at least the given similarity."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, last, kept = WordHashes(), None, None
        for frame in frames:
            good = []
            for a, text, other in zip(frame["a"], frame["text_a"], frame["text_b"], strict=True):
                if a != last:
                    last, kept = a, shingle_weights(words.of(text))
                good.append(probability_jaccard(kept, shingle_weights(words.of(other))) >= similarity)
            yield frame.loc[good, ["a", "b"]]

    a, b = (
        likely_among(docs, "doc_id", pairs.select(end)).select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}"))
        for end in ("a", "b")
    )
    return pairs.join(b, "b").join(a, "a").mapInPandas(compare, "a long, b long")


def overlaps(texts: list[tuple[np.ndarray, np.ndarray]], columns: int = 2_000) -> np.ndarray:
    """For all pairs of ``texts``: the geometric means of their shares of each shingle, added up.

    Two texts of similarity s overlap by 2s / (1 + s) or more.
    """
    owner = np.repeat(np.arange(len(texts)), [len(s) for s, _ in texts])
    share = np.sqrt(np.concatenate([w / w.sum() for _, w in texts])).astype(np.float32)
    _, column, held = np.unique(np.concatenate([s for s, _ in texts]), return_inverse=True, return_counts=True)
    common = np.flatnonzero(held[column] > 1)
    common = common[np.argsort(column[common], kind="stable")]
    owner, share, column = owner[common], share[common], np.unique(column[common], return_inverse=True)[1]
    out = np.zeros((len(texts), len(texts)), np.float32)
    for start in range(0, column[-1] + 1 if len(column) else 0, columns):
        low, high = np.searchsorted(column, [start, start + columns])
        part = np.zeros((len(texts), column[high - 1] - start + 1), np.float32)
        part[owner[low:high], column[low:high] - start] = share[low:high]
        out += part @ part.T
    return out


def compared(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links that join different groups of texts within the bucket blocks of ``rows``."""
    words, found = WordHashes(), []
    for (_, _, i, j), both in rows.groupby(["band", "hash", "i", "j"], sort=False):
        ids, group, block = (both[name].to_numpy(copy=True) for name in ("first", "group", "block"))
        texts = [shingle_weights(words.of(text)) for text in both["text"]]
        close = overlaps(texts) >= 2 * similarity / (1 + similarity) - 1e-4  # room for rounding
        close &= group[:, None] != group
        if i != j:
            close &= block[:, None] != block
        for x, y in zip(*np.nonzero(np.triu(close)), strict=True):
            if group[x] != group[y] and probability_jaccard(texts[x], texts[y]) >= similarity:
                found.append((ids[x], ids[y]))
                group[group == group[y]] = group[x]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def links_between_groups(members: DataFrame, groups: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Links that join different ``groups`` (``id``, ``component``) within the buckets of ``members``."""
    grouped = members.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        "band", "hash", "first", "n_words", F.coalesce("component", "first").alias("group")
    )
    grouped = written(grouped, "grouped")
    # Buckets of several bands often hold the same texts; one of them is enough.
    split = (
        grouped.groupBy("band", "hash")
        .agg(
            F.min("group").alias("low"),
            F.max("group").alias("high"),
            F.sum(F.col("n_words") + TEXT_WORDS).alias("words"),
            F.bit_xor(F.xxhash64("first")).alias("k1"),
            F.bit_xor(F.xxhash64(F.lit(1), "first")).alias("k2"),
        )
        .filter("low < high")
        .groupBy("k1", "k2")
        .agg(F.min(F.struct("band", "hash", "words")).alias("one"))
        .select("one.*")
    )
    blocks = F.ceil(F.col("words") / BLOCK_WORDS).cast("int")
    met = (
        grouped.join(written(split, "split"), ["band", "hash"])
        .withColumn("block", F.pmod(F.xxhash64("first"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
        .select("band", "hash", "i", "j", "block", "first", "group", "n_words")
    )
    met = written(met, "met")
    words = met.agg(F.coalesce(F.sum(F.col("n_words") + TEXT_WORDS), F.lit(0))).first()[0]
    return (
        met.join(likely_among(docs, "doc_id", met.select("first")).select(F.col("doc_id").alias("first"), "text"), "first")
        .groupBy(F.pmod(F.xxhash64("band", "hash", "i", "j"), F.lit(words // (2 * BLOCK_WORDS) + 1)).alias("task"))
        .applyInPandas(lambda rows: compared(rows, similarity), "a long, b long")
    )


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``class_id`` (the least ``doc_id`` of its near-duplicates) and ``kept``, one row per document.

    Equal texts share a class through one of them.  Texts without words are in a class of their own.  Rows that
    repeat a ``doc_id`` count once; rows without one are left out.
    """
    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    signed = written(signatures(docs), "signatures")
    # Grouped sides are written before they join, so that Spark can split a common key's rows among tasks.
    grouped = signed.groupBy("k1", "k2").agg(
        F.min("doc_id").alias("first"), F.any_value("n_words").alias("n_words"), F.any_value("bands").alias("bands")
    )
    texts = written(grouped, "texts")
    buckets = written(texts.select("first", "n_words", F.posexplode("bands").alias("band", "hash")), "buckets")
    shared = buckets.groupBy("band", "hash").agg(F.min("first").alias("a"), F.count("*").alias("n")).filter("n > 1").drop("n")
    members = written(buckets.join(written(shared, "shared"), ["band", "hash"]), "members")
    pairs = written(members.filter("a <> first").select("a", F.col("first").alias("b")).distinct(), "pairs")
    groups = components(written(verified(pairs, docs, similarity), "links"))
    more = written(links_between_groups(members, groups, docs, similarity), "more")
    found = components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))
    classes = signed.join(texts.select("k1", "k2", "first"), ["k1", "k2"]).join(
        found.withColumnRenamed("id", "first"), "first", "left"
    )
    classes = classes.groupBy("doc_id").agg(F.min(F.coalesce("component", "first")).alias("class_id"))
    return (
        docs.select("doc_id")
        .distinct()
        .join(classes, "doc_id", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
        .withColumn("kept", F.col("doc_id") == F.col("class_id"))
    )


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and the one document kept of each class."""
    return near_duplicates(read(spark, tables_dir, "documents"))
