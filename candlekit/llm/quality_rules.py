"""Quality rules: simple counts, then how much a text resembles trusted text.

Every document's word pairs and word endings are hashed into a fixed number of
buckets.  Two multinomial models over these buckets, one of trusted documents
and one of the whole corpus, give each document a log-likelihood ratio.
Divided by the number of its features it is compared with a fixed threshold,
so the same text always gets the same verdict.  All of it runs as Spark SQL
expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit.llm.tables import ASCII_SPACE, read

BUCKETS = 1 << 14
#: Trusted documents that the target model is fitted on, at most.
TRUSTED_DOCS = 20_000
#: Features the corpus model counts for in the target model, so that a small trusted sample says little.
PRIOR_FEATURES = 50_000
#: Lowest log-likelihood ratio per feature of a document that is kept.
THRESHOLD = -0.25
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = "[#*$%&|<>]+"

#: Columns that the rules add.
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "likeness", "kept"]


def words_of(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(ASCII_SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, _SPACE)).otherwise(F.expr("cast(array() as array<string>)"))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it, even for each element."""
    return F.transform(F.array(value), use)[0]


def window_hashes(words: Column) -> Column:
    """A hash of every three neighbouring words."""
    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )


def repeated_places(hashes: Column) -> Column:
    """Places of the hashes that occur twice or more; sorted, equal ones are neighbours."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return once(
        ordered,
        lambda xs: F.transform(
            F.filter(xs, lambda x, k: F.get(xs, k - 1)["h"].eqNullSafe(x["h"]) | F.get(xs, k + 1)["h"].eqNullSafe(x["h"])),
            lambda x: x["i"],
        ),
    )


def text_counts(docs: DataFrame) -> DataFrame:
    """Add the counts of words, symbols, repeated lines and repeated word windows, ``base_failed`` and ``_words``."""
    joined = F.array_join("_words", "")
    return (
        docs.withColumn("_words", words_of(F.col("text")))
        .withColumn("_lines", F.expr(r"filter(split(coalesce(text, ''), '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')"))
        .withColumn("_windows", once(F.col("_words"), window_hashes))
        .withColumn(
            "_again",
            F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), repeated_places(F.col("_windows"))),
        )
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(joined).cast("long"),
                "n_symbols": (F.length(joined) - F.length(F.regexp_replace(joined, _SYMBOLS, ""))).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": F.expr(
                    "coalesce(bigint(size(array_distinct(flatten(transform(_again, i -> array(i, i + 1, i + 2)))))), 0)"
                ),
            }
        )
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        )
        .drop("_lines", "_windows", "_again")
    )


def hashed_features(words: Column) -> Column:
    """Buckets of every pair of neighbouring words and of the last three characters of every word."""
    buckets = F.lit(BUCKETS)
    return once(
        words,
        lambda ws: F.flatten(
            F.transform(
                ws,
                lambda w, i: F.array(F.pmod(F.hash(w, F.get(ws, i + 1)), buckets), F.pmod(F.hash(F.right(w, F.lit(3))), buckets)),
            )
        ),
    )


def bucket_weights(docs: DataFrame, trusted_ids: DataFrame) -> list[float]:
    """Log ratio of each bucket's share in trusted documents to its share in the corpus.

    ``trusted_ids`` holds at most ``TRUSTED_DOCS`` distinct ids, so it is
    broadcast; the corpus counts cover every document.
    """
    trusted = trusted_ids.select("doc_id").withColumn("_trusted", F.lit(1))
    counts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(trusted), "doc_id", "left")
        .select("_trusted", F.explode(hashed_features(words_of(F.col("text")))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("corpus"), F.count("_trusted").alias("target"))
        .collect()
    )
    n_corpus, n_target = sum(r.corpus for r in counts), sum(r.target for r in counts)
    weights = [0.0] * BUCKETS
    for r in counts:
        share = r.corpus / n_corpus
        smoothed = (r.target + PRIOR_FEATURES * share) / (n_target + PRIOR_FEATURES)
        weights[r.bucket] = math.log(smoothed / share)
    return weights


def trusted_sample(labels: DataFrame, limit: int = TRUSTED_DOCS) -> DataFrame:
    """Ids of documents labelled good and not toxic: all of them, or ``limit`` chosen by hash."""
    good = labels.filter("quality = 1 AND NOT coalesce(toxic, 0) = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def judged(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with the text counts, ``likeness`` to trusted text and the verdict ``kept``.

    A null text has no words and fails; without trusted documents every text
    is as likely as any other, so only the counts decide.  Columns of
    ``docs`` named like a measure are replaced.  Repeated rows get equal
    verdicts.
    """
    weights = bucket_weights(docs, trusted_sample(labels))
    table = F.split(F.lit(",".join(f"{w:.4f}" for w in weights)), ",").cast("array<double>")
    total = F.aggregate(hashed_features(F.col("_words")), F.lit(0.0), lambda sum, b: sum + F.get(table, b))
    return (
        text_counts(docs.drop(*MEASURES))
        .withColumn("likeness", total / F.greatest(2 * F.size("_words"), F.lit(1)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("likeness") >= threshold))
        .drop("_words")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is worth keeping."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    judgement = judged(docs, read(spark, tables_dir, "labels"))
    return judgement.select("doc_id", *[m for m in MEASURES if m != "likeness"], "likeness")
