"""Folding loads, retiring what is no longer read, and repair, on small made-up stores and the archive."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from candlekit.plans import store_care
from candlekit.sources import tickstore
from candlekit.sources.schemas import TICKS

DAY = datetime(2024, 3, 1)


def ticks(spark, prices):
    return spark.createDataFrame([("BTC", float(p), DAY) for p in prices], TICKS)


def test_small_loads_are_chosen_for_folding():
    assert tickstore.small_loads({"a": 5, "b": 5, "c": 9, "d": 100}) == ["a", "b", "c"]
    assert tickstore.small_loads({"a": 1, "b": 3}) == [] == tickstore.small_loads({"a": 7}) == tickstore.small_loads({})


def test_repeated_rows(spark):
    rows = spark.createDataFrame([("a", 0), ("b", 1), ("c", 25_001), ("d", -4)], "x string, n int")
    assert {r.x: r["count"] for r in store_care.repeated(rows, F.col("n")).groupBy("x").count().collect()} == {"b": 1, "c": 25_001}
