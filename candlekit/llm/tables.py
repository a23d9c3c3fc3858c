"""Shared steps of the corpus operators: reading tables, cutting lineage, numbering rows."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from candlekit.sources.workspace import run_dir

#: White space as the corpus operators see it: blank, tab, line feed, vertical tab, form feed, return.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps start from the files, so a lost executor costs a reread and
    not a recomputation, and results that depend on row order stay fixed.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, name)}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


#: Bits of the map by which rows are picked before a join: 32 MB.
MAP_BITS = 1 << 28


def likely_among(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` is among ``ids`` (one column), and a few others.

    Ids are hashed to a bit map of fixed size that every task gets, so rows without a partner need not be
    shuffled for the join that follows.
    """

    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(MAP_BITS)) + 1

    bits = (
        ids.select(place(ids.columns[0]).alias("_place"))
        .groupBy(F.bitmap_bucket_number("_place").alias("_part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    )
    at = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    met = df.withColumn("_part", F.bitmap_bucket_number(place(key))).join(F.broadcast(bits), "_part")
    return met.filter(F.getbit(byte, (at % 8).cast("int")) == 1).select(df.columns)


def segments(text: str, size: int = 1 << 20) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters, cut only after a blank or line feed."""
    start = 0
    while len(text) - start > size:
        ends = [e for e in (text.find(" ", start + size), text.find("\n", start + size)) if e >= 0]
        if not ends:
            break
        yield text[start : min(ends) + 1]
        start = min(ends) + 1
    yield text[start:]


def numbered(df: DataFrame, key: str, order: list[str], name: str, per_cell: int = 1_000) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``key``, without gaps.

    A key's rows are dealt by hash into cells of about ``per_cell`` rows and
    numbered there; each cell starts where the ones before it end.  So a key
    that holds most rows is still numbered by many tasks.  ``key`` must have
    few distinct values (bins, shards).
    """
    sizes = df.groupBy(key).agg(F.ceil(F.count("*") / per_cell).alias("_cells"))
    dealt = df.join(F.broadcast(sizes), key).withColumn("_cell", F.pmod(F.xxhash64(*order), F.col("_cells")))
    before = W.partitionBy(key).orderBy("_cell").rowsBetween(W.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(key, "_cell")
        .agg(F.count("*").alias("_n"))
        .select(key, "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    within = W.partitionBy(key, "_cell").orderBy(*order)
    return (
        dealt.join(starts, [key, "_cell"])
        .withColumn(name, F.col("_start") + F.row_number().over(within) - 1)
        .drop("_cells", "_cell", "_start")
    )
