"""Folders on the storage that Spark uses: whether they exist, and removing those this process made."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Folders that this process has written, and so may remove again.
_made: set[str] = set()


def _on_storage(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def exists(spark: SparkSession, path: str) -> bool:
    storage, folder = _on_storage(spark, path)
    return storage.exists(folder)


def note_made(path: str) -> str:
    """Remember ``path`` as a folder of this process's own, written anew under a name of its own."""
    _made.add(path)
    return path


def remove_made(spark: SparkSession, path: str) -> bool:
    """Remove a folder that this process made.  Any other stays, and the answer is False."""
    if path not in _made:
        return False
    storage, folder = _on_storage(spark, path)
    storage.delete(folder, True)
    _made.discard(path)
    return True
