"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekit.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the least id reachable) of every end of ``links`` (``a``, ``b``).

    In each round every node takes the least label among its neighbours and
    then the label of its label, so long chains shrink fast.  Labels are
    written after each round; only the number of changes reaches the driver.
    """
    both = written(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links"
    )
    labels = written(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "id").select("id", F.col("component").alias("before"), F.least("component", "near").alias("to"))
        jump = labels.select(F.col("id").alias("to"), F.col("component").alias("beyond"))
        moved = written(lower.join(jump, "to").select("id", "before", F.least("to", "beyond").alias("component")), "labels")
        labels = moved.select("id", "component")
        if moved.filter("before <> component").isEmpty():
            return labels
