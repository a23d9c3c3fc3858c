"""Loads of the tick store: repeats, rewrites and file counts, on made-up ticks."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from candlekit.plans import tick_jobs
from candlekit.sources.schemas import TICKS
from candlekit.sources.tickstore import append_ticks, read_load_counts, read_ticks

DAY = datetime(2024, 3, 1)


def ticks(spark, n, days=1):
    return spark.createDataFrame([("BTC", float(i), DAY + timedelta(days=i % days)) for i in range(n)], TICKS)


def test_each_append_adds_its_rows(spark, scratch):
    for delivery in (ticks(spark, 2), ticks(spark, 2), ticks(spark, 3)):
        stored = tick_jobs.tick_append(spark, scratch, delivery)
    assert stored.count() == 7


def test_rewritten_load_replaces_all_of_itself(spark, scratch):
    append_ticks(ticks(spark, 5), scratch, "other")
    for n, days in ((30, 3), (2, 1), (0, 1)):
        append_ticks(ticks(spark, n, days), scratch, "a/b=c")
        assert read_ticks(spark, scratch, TICKS).count() == 5 + n
        assert read_load_counts(spark, scratch).agg(F.sum("rows")).first()[0] == 5 + n


def test_files_follow_dates_not_tasks(spark, scratch):
    spread = spark.range(30_000, numPartitions=32).select(
        F.lit("BTC").alias("symbol"),
        F.col("id").cast("double").alias("price"),
        F.timestamp_seconds(F.lit(1_709_300_000) + F.pmod(F.hash("id"), F.lit(30)) * 86_400).alias("created_at"),
    )
    append_ticks(spread, scratch, "a")
    stored = read_ticks(spark, scratch, TICKS)
    assert stored.count() == 30_000 and len(stored.inputFiles()) <= 60
