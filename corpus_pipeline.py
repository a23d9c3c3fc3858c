"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists the stages in order.  Each takes (spark, docs, tables_dir)
and returns what the next one starts from; every result is written to the
shared folder before the next stage reads it.  Empty tables stay empty.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit.llm import line_dedup, near_dedup, packing, quality_rules, secret_scan
from candlekit.llm.tables import read, written


def through(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``operator`` makes of ``docs``, in their columns.

    Columns other than ``doc_id`` and ``text`` come back as they were, even where the operator has results of the
    same name.
    """
    own = {c: f"own_{c}" for c in docs.columns if c not in ("doc_id", "text")}
    return operator(docs.withColumnsRenamed(own)).select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the length of their texts in ``n_chars``."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, as they are.  Repeated rows stay or go together."""
    return through(docs, lambda d: quality_rules.judged(d, read(spark, tables_dir, "labels")).filter("kept"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share.  Repeated rows stay."""
    return measured(through(docs, line_dedup.without_repeated_lines))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate class.  Rows with the same ``doc_id`` stay or go together."""
    copies = near_dedup.near_duplicates(docs).filter("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with every credential in their texts replaced by a mark.  Repeated rows stay."""
    return measured(through(docs, lambda d: secret_scan.scanned(d, redact="[secret]")))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, packed into sequences of at most 2048."""
    return packing.packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_each_class),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``tables_dir``."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
