"""Where jobs write: a run folder inside the cluster's shared checkpoint folder.

Jobs write their tables, stream checkpoints and lineage cuts under the folder
named by ``spark.checkpoint.dir``, which on a cluster is shared storage every
executor can reach.  The setting is read from the session.  Only a session
whose master is ``local`` (one machine, where a local folder is shared by
every executor thread) gets a fresh temporary folder when the setting is
unset; on a cluster an unset setting is an error.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; an error when it is unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="candlekit-"))
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors "
            "(spark.sparkContext.setCheckpointDir(...))"
        )
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, unique across runs and machines."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/candlekit/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
