from __future__ import annotations

import collections
from datetime import datetime

from pyspark.sql import functions as F
from candlekit.sources.schemas import  TICKS
from tests.test_candles import BOUNDARY

T0 = datetime(2024, 1, 1)


def _fields(point_df):
    (row,) = point_df.collect()
    return dict(row.fields)


def test_compaction_switches_layout_only_after_count(spark, scratch):
    from candlekit.plans import tick_jobs

    ticks = spark.createDataFrame(BOUNDARY + [("BTC", 1.0, None), ("BTC", 1.0, None)], TICKS)
    assert tick_jobs.current_tick_layout(spark, scratch, "old") == "old"
    out = tick_jobs.compact_ticks(spark, ticks, scratch)
    assert out.count() == len(BOUNDARY) + 2
    assert out.where(F.col("tick_date").isNull()).count() == 2
    layout = tick_jobs.current_tick_layout(spark, scratch, "old")
    assert "ticks_by_date.parquet/" in layout
    tick_jobs.compact_ticks(spark, ticks.limit(1), scratch)
    assert tick_jobs.current_tick_layout(spark, scratch, "old") != layout
    assert spark.read.parquet(layout).count() == len(BOUNDARY) + 2  # earlier readers keep their files
