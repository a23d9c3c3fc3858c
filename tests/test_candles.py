from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from candlekit.functions.buckets import TIMEFRAMES
from candlekit.operators.candles import TIMEFRAME_CANDLE_COLUMNS, candles_by_date, newest_first, ohlc, ohlc_all, ohlc_each_width, rollup_candles
from candlekit.sources.schemas import TICKS
from tests.compare import spark_rows

D = datetime(2024, 1, 1)

# Made-up boundary ticks: bucket edges, a lower-case symbol, ties and a day edge.
BOUNDARY = [
    ("BTC", 100.0, D),
    ("BTC", 104.0, D + timedelta(minutes=2, seconds=29)),
    ("BTC", 98.0, D + timedelta(minutes=2, seconds=30)),
    ("ETH", 20.0, D + timedelta(minutes=4)),
    ("btc", 1.0, D + timedelta(minutes=4)),
    ("BTC", 101.0, D + timedelta(minutes=7, seconds=29)),
    ("BTC", 110.0, D + timedelta(minutes=7, seconds=30)),
    ("BTC", 107.0, D + timedelta(minutes=7, seconds=30)),
    ("BTC", 120.0, D + timedelta(hours=23, minutes=52, seconds=29)),
    ("BTC", 90.0, D + timedelta(hours=23, minutes=52, seconds=30)),
]

# (width, label, open, high, low, close), newest first per width.
EXPECTED = {
    300: [("2024-01-02 00:00", 90, 90, 90, 90), ("2024-01-01 23:55", 120, 120, 120, 120),
          ("2024-01-01 00:15", 107, 110, 107, 110), ("2024-01-01 00:10", 98, 101, 98, 101),
          ("2024-01-01 00:05", 100, 104, 100, 104)],
    900: [("2024-01-02 00:00", 90, 90, 90, 90), ("2024-01-01 23:45", 120, 120, 120, 120),
          ("2024-01-01 00:15", 107, 110, 107, 110), ("2024-01-01 00:00", 100, 104, 98, 101)],
    1800: [("2024-01-02 00:00", 90, 90, 90, 90), ("2024-01-01 23:30", 120, 120, 120, 120),
           ("2024-01-01 00:00", 100, 110, 98, 110)],
    3600: [("2024-01-02 00:00", 90, 90, 90, 90), ("2024-01-01 23:00", 120, 120, 120, 120),
           ("2024-01-01 00:00", 100, 110, 98, 110)],
    14400: [("2024-01-02 00:00", 90, 90, 90, 90), ("2024-01-01 20:00", 120, 120, 120, 120),
            ("2024-01-01 00:00", 100, 110, 98, 110)],
    86400: [("2024-01-02 00:00", 90, 90, 90, 90), ("2024-01-01 00:00", 100, 120, 98, 120)],
}


def _rows(df):
    out = []
    for r in df.select(F.date_format("timestamp", "yyyy-MM-dd HH:mm").alias("t"), "open", "high", "low", "close").collect():
        out.append((r.t, r.open, r.high, r.low, r.close))
    return out


@pytest.fixture(scope="module")
def boundary(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.createDataFrame(BOUNDARY, TICKS)


@pytest.mark.parametrize("width", sorted(EXPECTED))
def test_boundary_candles(boundary, width):
    assert _rows(newest_first(ohlc(boundary, width))) == [tuple(map(lambda x: x if isinstance(x, str) else float(x), e)) for e in EXPECTED[width]]


def test_rollup_equals_direct_on_boundary(boundary):
    direct = ohlc_each_width(boundary)
    rolled = ohlc_all(boundary)
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, rolled.collect()))


def test_symbol_filter_is_exact(boundary):
    assert {r.symbol for r in ohlc(boundary, 300).collect()} == {"BTC"}
    assert {r.symbol for r in ohlc(boundary, 300, symbol=None).collect()} == {"BTC", "ETH", "btc"}


def test_null_fields_ignored(spark):
    rows = BOUNDARY + [("BTC", None, D), (None, 5.0, D), ("BTC", 5.0, None)]
    df = spark.createDataFrame(rows, TICKS)
    assert sorted(map(tuple, ohlc(df, 300).collect())) == sorted(
        map(tuple, ohlc(spark.createDataFrame(BOUNDARY, TICKS), 300).collect())
    )


def test_nan_ranks_above_numbers(spark):
    df = spark.createDataFrame([("BTC", float("nan"), D), ("BTC", 5.0, D), ("BTC", 3.0, D + timedelta(seconds=1))], TICKS)
    (r,) = ohlc(df, 300).collect()
    assert r.open == 5.0 and r.low == 3.0 and r.close == 3.0
    assert r.high != r.high  # NaN


def test_stable_ties_survive_repartitioning(spark):
    rng = random.Random(7)
    rows = [("BTC", float(rng.randint(1, 50)), D + timedelta(seconds=rng.randint(0, 3000))) for _ in range(3000)]
    df = spark.createDataFrame(rows, TICKS)
    a = sorted(map(tuple, ohlc_all(df).collect()))
    b = sorted(map(tuple, ohlc_all(df.repartition(13)).collect()))
    c = sorted(map(tuple, ohlc_all(df.orderBy(F.rand(3)).repartition(5)).collect()))
    assert a == b == c


def test_properties_on_random_ticks(spark):
    rng = random.Random(11)
    rows = [("BTC", rng.uniform(1, 100), D + timedelta(seconds=rng.randint(0, 5 * 86400))) for _ in range(5000)]
    df = spark.createDataFrame(rows, TICKS)
    candles = ohlc_all(df).collect()
    for c in candles:
        assert c.low <= c.open <= c.high and c.low <= c.close <= c.high
    # Each tick falls in exactly one bucket per timeframe: counts add up.
    counted = ohlc_each_width(df).groupBy("timeframe").count().collect()
    assert {r.timeframe: r["count"] for r in counted} == {r.timeframe: r["count"] for r in ohlc_all(df).groupBy("timeframe").count().collect()}
    assert sorted(map(tuple, rollup_candles(ohlc(df, 300), TIMEFRAMES[1:]).collect())) == sorted(
        map(tuple, ohlc_each_width(df, timeframes=TIMEFRAMES[1:]).collect())
    )


def test_unshifted_labels_start_their_bucket(boundary):
    rows = ohlc(boundary, 300, offset_seconds=0).collect()
    labels = sorted(r.timestamp for r in rows)
    assert labels[0] == D


def test_no_python_and_pushed_filter(spark, data_dir):
    ticks = spark.read.schema(TICKS).parquet(f"{data_dir}/sf0.001/ticks.parquet")
    plan = ohlc(ticks, 300)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(price), IsNotNull(created_at), EqualTo(symbol,BTC)]" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<symbol:string,price:double,created_at:timestamp>" in plan


def test_candles_by_date_shuffle_once(spark):
    ticks = spark.createDataFrame(BOUNDARY, TICKS)
    # The same 5-minute candles twice, as a replayed delivery gives them.
    finest = ohlc_all(ticks, None, timeframes=[("5m", 300)], times=True).drop("timeframe").localCheckpoint()
    candles = candles_by_date(finest.unionByName(finest))
    assert spark_rows(candles.select(*TIMEFRAME_CANDLE_COLUMNS)) == spark_rows(ohlc_all(ticks, None))
    assert candles._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
