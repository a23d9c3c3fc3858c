"""Long-history jobs against SQL, against each other and against the ticks."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from candlekit.operators.pairs import priced_in
from candlekit.operators.periods import candle_tree, period_candles
from candlekit.plans import history_jobs as H
from candlekit.plans.ingest_jobs import candles_as_of
from candlekit.sources.schemas import TICKS
from candlekit.sources.tables import read_table
from tests.compare import assert_same, duck_rows, spark_rows


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_listing_debuts(spark, tables):
    assert assert_same(H.listing_debuts(spark, tables), tables, H.LISTING_DEBUTS_SQL) > 0


def test_any_period_equals_its_ticks(spark):
    r, start = random.Random(4), datetime(2024, 1, 1)
    # Made-up ticks, dense at first, with ties; periods from microseconds to years, many on cell borders.
    ticks = [(r.choice("AB"), float(r.randrange(50)), start + timedelta(seconds=int(10 ** r.uniform(0, 7.6)))) for _ in range(3000)]
    periods = []
    for i in range(300):
        since = start + timedelta(seconds=r.randrange(0, 40_000_000) // r.choice([1, 1000]), microseconds=r.choice([0, 1]))
        since -= timedelta(seconds=since.second + 60 * (since.minute % 5)) if i % 3 == 0 else timedelta(0)
        periods.append((i, r.choice("AB"), since, since + timedelta(seconds=r.choice([0, 1, 300, 2400, 10**5, 10**7]))))
    table = spark.createDataFrame(ticks, TICKS)
    asked = spark.createDataFrame(periods, "id int, symbol string, since timestamp, until timestamp")
    got = {r.id: (r.open, r.high, r.low, r.close) for r in period_candles(asked, candle_tree(table), table).collect()}
    want = {}
    for i, symbol, since, until in periods:
        inside = sorted((t, p) for s, p, t in ticks if s == symbol and since <= t < until)
        if inside:
            prices = [p for _, p in inside]
            want[i] = (prices[0], max(prices), min(prices), prices[-1])
    assert got == want and len(want) > 100


def test_history_holds_every_past_state(spark, tables, scratch):
    history = H.candle_history(spark, tables, scratch).cache()
    span = read_table(spark, tables, "quote_payloads").agg(F.min("landed_at"), F.max("landed_at")).first()
    for share in (0.0, 0.2, 0.61, 1.0):
        moment = span[0] + (span[1] - span[0]) * share
        assert spark_rows(H.candles_at(history, moment)) == spark_rows(candles_as_of(spark, tables, moment))
    again = history.alias("a").join(history.alias("b"), ["timeframe", "symbol", "timestamp"]).where("a.valid_to = b.valid_from")
    same = " AND ".join(f"a.{c} <=> b.{c}" for c in H.VALUES)
    assert again.count() == history.where("valid_to IS NOT NULL").count() and again.where(same).count() == 0


def test_active_symbols_are_close(spark, tables, scratch):
    job = H.approx_active_symbols(spark, tables, scratch)
    got = {r[:2]: r[2] for r in spark_rows(job)}
    want = {r[:2]: r[2] for r in duck_rows(tables, H.ACTIVE_SYMBOLS_SQL, job.columns)}
    assert got.keys() == want.keys() and got
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)
    assert H.active_symbols(H.daily_symbols(spark.createDataFrame([], TICKS)), [7]).count() == 0


def test_rates_are_carried_over_tasks(spark):
    t = datetime(2024, 1, 1)
    # Made-up ticks: a rate long before most of them, one moment with many rows, and rates that can't be used.
    rows = [("ETH", 5.0, t), ("BTC", 2.0, t + timedelta(days=1)), ("BTC", 4.0, t + timedelta(days=1)), ("BTC", float("nan"), t + timedelta(days=2))]
    rows += [("ETH", 8.0, t + timedelta(days=3))] * 500 + [("BTC", 8.0, t + timedelta(days=3)), ("btc", 8.0, t + timedelta(days=1))]
    rows += [("ETH", 8.0, t + timedelta(days=2, seconds=i)) for i in range(100)]
    got = priced_in(spark.createDataFrame(rows, TICKS).repartition(7)).groupBy("symbol", "price").count().collect()
    assert {tuple(r) for r in got} == {("ETH", 1.0, 500), ("ETH", 2.0, 100), ("btc", 2.0, 1)}
    assert priced_in(spark.createDataFrame([], TICKS)).count() == 0
