"""Reading and writing the job's tables.

A *table* is a Parquet dataset at ``<root>/<name>.parquet``.  Readers always
pass a declared schema.  Writers never remove data they did not write: an
overwrite replaces one table's folder, an append adds files beside the ones
already there.

Parquet overwrites are not atomic: a reader that lists a table while it is
being replaced can see a partial table.  Jobs that must publish all six
candle tables together write them into a fresh run folder and hand readers
that folder once every table is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from candlekit.sources.schemas import DECLARED


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Whole table ``name`` under ``root``, read with its declared schema."""
    declared = schema or DECLARED.get(name)
    if declared is None:
        raise KeyError(f"no declared schema for table {name!r}; pass one")
    return spark.read.schema(declared).parquet(table_path(root, name))


def overwrite_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Replace table ``name`` wholly with ``df``.

    Static overwrite mode is forced, so partitions absent from ``df`` do not
    survive.  An empty ``df`` leaves an empty table that still reads back with
    its schema.
    """
    path = table_path(root, name)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def overwrite_partitions(df: DataFrame, root: str, name: str, partition_by: list[str]) -> str:
    """Replace only the partitions present in ``df``; all others stay as they are."""
    path = table_path(root, name)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return path


def append_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Add ``df``'s rows to table ``name``, keeping every existing row and duplicate."""
    path = table_path(root, name)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df``'s columns to ``schema`` by position, casting each to its type.

    This is how a delivery whose column names differ from the table's is
    appended: the n-th column lands in the n-th field.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    return df.select(
        *[df[c].cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields, strict=True)]
    )
