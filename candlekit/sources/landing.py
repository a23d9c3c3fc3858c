"""Quote responses landed as raw files, one response per file.

Each file's whole text is one body.  Its modification time stands for both
the fetch and the landing time, and a hash of its path serves as the
response id, so reading the same files again gives the same rows.  Copying
files can reset their modification time; for replays, prefer a table that
stores ``fetched_at`` with the body (see ``sources.schemas.QUOTE_PAYLOADS``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def response_rows(raw: DataFrame) -> DataFrame:
    """``payload_id, fetched_at, landed_at, body`` from a whole-text file read (batch or stream)."""
    stamp = F.col("_metadata.file_modification_time")
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("payload_id"),
        stamp.alias("fetched_at"),
        stamp.alias("landed_at"),
        F.col("value").alias("body"),
    )


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Responses under ``path`` as ``payload_id, fetched_at, landed_at, body`` rows.

    Files are read whole (``wholetext``), split across tasks by file, never
    parsed on the driver.
    """
    return response_rows(spark.read.format("text").option("wholetext", "true").load(path))


def stream_response_files(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The same rows as a stream: each newly landed file is read once, in landing order."""
    reader = spark.readStream.format("text").option("wholetext", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return response_rows(reader.load(path))
