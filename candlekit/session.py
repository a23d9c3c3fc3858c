"""A SparkSession configured the way the jobs expect.

The jobs themselves take any session; this only gathers the settings they
are designed around: UTC session time, adaptive execution with skew-join
splitting and partition coalescing, and Arrow for the few pandas paths.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "candlekit", **conf: str) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def sizing_conf(input_bytes: int, total_cores: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Partition settings for a job that reads about ``input_bytes`` on ``total_cores`` cores.

    File splits and shuffle partitions are sized to about ``partition_bytes``
    each, so a task's share fits executor memory and spills only when a key
    is hot; there are at least two tasks per core.  Adaptive execution then
    coalesces small shuffle partitions and splits skewed ones at run time.
    For 100 TB on 1,000 executors of 8 cores this gives about 400,000
    initial shuffle partitions of 256 MB.
    """
    partitions = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
    }
