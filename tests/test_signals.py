"""Level shifts, aliases and indicators against plain models of their definitions."""

from __future__ import annotations

import itertools
import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlekit.operators.aliases import symbol_pairs
from candlekit.operators.indicators import indicators
from candlekit.operators.levels import level_shifts, steady_spans
from candlekit.plans import signal_jobs as S
from candlekit.sources.schemas import TICKS
from candlekit.sources.tables import read_table
from tests.compare import assert_same

START = datetime(2024, 1, 1)


def _cheapest(counts: list[int]) -> list[tuple[int, int, int]]:
    """Every way to cut the series, tried one by one."""
    hours, best = len(counts), None
    for k in range(hours):
        for cuts in itertools.combinations(range(1, hours), k):
            edges = (0, *cuts, hours)
            spans = [(a, b, sum(counts[a:b])) for a, b in itertools.pairwise(edges)]
            cost = sum((n * math.log((b - a) / n) if n else 0) + 3 * math.log(hours) for a, b, n in spans)
            if best is None or cost < best[0] - 1e-9:
                best = cost, spans
    return best[1]


def test_spans_are_the_cheapest_of_all():
    r, cut = random.Random(3), 0
    for _ in range(300):
        level, counts = 0, []
        while len(counts) < r.randrange(1, 11):
            level = r.choice([0, 0, 1, 3, 20, 90])
            counts += [max(0, level + r.choice([0, 0, 1])) for _ in range(r.randrange(1, 5))]
        counts = counts[:10]
        spans = steady_spans(np.array(counts))
        assert spans == _cheapest(counts), counts
        cut += len(spans) > 1
    assert cut > 50
    # One hour alone and a series without ticks have one span.
    assert steady_spans(np.array([5])) == [(0, 1, 5)] and steady_spans(np.zeros(9, dtype=int)) == [(0, 9, 0)]


def test_planted_shift_is_found_to_the_hour(spark):
    # Made-up ticks: A doubles its polls after 100 hours, B is steady; rows without a symbol count in the total only.
    rows = [("A", 1.0, START + timedelta(hours=h, minutes=m)) for h in range(200) for m in range(0, 60, 2 if h < 100 else 1)]
    rows += [("B", None, START + timedelta(hours=h)) for h in range(200) for _ in range(9)]
    rows += [(None, 1.0, START), ("C", 1.0, None)]
    got = {(r.symbol, r.first_hour, r.last_hour): (r.ticks, r.per_hour) for r in level_shifts(spark.createDataFrame(rows, TICKS)).collect()}
    halves = [(START, START + timedelta(hours=99)), (START + timedelta(hours=100), START + timedelta(hours=199))]
    assert got == {
        ("A", *halves[0]): (3000, 30.0),
        ("A", *halves[1]): (6000, 60.0),
        ("B", START, halves[1][1]): (1800, 9.0),
        (None, *halves[0]): (3901, 39.01),
        (None, *halves[1]): (6900, 69.0),
    }
    assert level_shifts(spark.createDataFrame([], TICKS)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_spans_cover_every_hour_once(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    ticks = read_table(spark, tables, "ticks").unionByName(read_table(spark, tables, "tick_arrivals")).where("created_at IS NOT NULL")
    first, last = ticks.agg(*[F.floor(f(F.unix_seconds("created_at")) / 3600) for f in (F.min, F.max)]).first()
    spans = S.ingest_level_shifts(spark, tables).withColumn("hours", (F.unix_seconds("last_hour") - F.unix_seconds("first_hour")) / 3600 + 1)
    series = spans.groupBy("symbol").agg(F.sum("hours").alias("hours"), F.sum("ticks").alias("ticks")).cache()
    assert {r.hours for r in series.select("hours").distinct().collect()} == {last - first + 1}
    assert series.where("symbol IS NULL").first().ticks == ticks.count()
    assert series.where("symbol IS NOT NULL").agg(F.sum("ticks")).first()[0] == ticks.where("symbol IS NOT NULL").count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_aliases_match_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    assert_same(S.symbol_aliases(spark, tables), tables, S.SYMBOL_ALIASES_SQL)


def test_aliases_by_price_alone(spark):
    # Made-up prices: Y follows X within half a percent but for one candle in ten, x has another price, Z few candles.
    rows = []
    for i in range(100):
        t, price = START + timedelta(minutes=5 * i), 10.0 ** (i % 7 - 3)
        rows += [("X", price, t), ("Y", price * (1.0049 if i % 10 else 1.02), t), ("x", price * 1.1, t)]
        rows += [("Z", price, t)] if i < 4 else [("W", float("nan"), t), ("V", 0.0, t)]
    got = symbol_pairs(spark.createDataFrame(rows, TICKS)).collect()
    assert [tuple(r) for r in got] == [("X", "Y", 100, 90)]
    assert {tuple(r)[:2] for r in symbol_pairs(spark.createDataFrame(rows, TICKS), min_shared=4).collect()} == {("X", "Y"), ("X", "Z")}


def _indicators(closes: list[float]) -> list[tuple]:
    """Indicators of one series, candle by candle."""
    out, ema, gains, losses, g, l = [], None, [], [], None, None
    for i, close in enumerate(closes):
        last = closes[max(0, i - 19) : i + 1]
        mean = sum(last) / 20 if len(last) == 20 else None
        band = 2 * math.sqrt(sum((c - mean) ** 2 for c in last) / 20) if mean is not None else None
        ema = close if i == 0 else (2 * close + 19 * ema) / 21
        if i:
            move = close - closes[i - 1]
            gains.append(max(move, 0))
            losses.append(max(-move, 0))
        if i == 14:
            g, l = sum(gains) / 14, sum(losses) / 14
        elif i > 14:
            g, l = (13 * g + gains[-1]) / 14, (13 * l + losses[-1]) / 14
        rsi = 100 * g / (g + l) if i >= 14 and g + l else None
        out.append((close, mean, mean and mean - band, mean and mean + band, ema, rsi))
    return out


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_indicators_equal_their_definition(spark, batch_rows):
    # With small batches a series spans several of them.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    r = random.Random(8)
    series = {"A": [r.uniform(1, 9) for _ in range(60)], "flat": [2.0] * 30, "short": [1.0, 2.0, 4.0], "B": [r.uniform(1, 2) for _ in range(15)]}
    rows = [("5m", START + timedelta(minutes=5 * i * i), s, c) for s, closes in series.items() for i, c in enumerate(closes)]
    rows += [("5m", START + timedelta(seconds=1), "A", float("nan")), ("5m", START + timedelta(seconds=2), "A", float("inf"))]
    r.shuffle(rows)
    got = indicators(spark.createDataFrame(rows, "timeframe string, timestamp timestamp, symbol string, close double")).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == sum(map(len, series.values()))
    for symbol, closes in series.items():
        found = [tuple(x)[3:] for x in sorted((x for x in got if x.symbol == symbol), key=lambda x: x.timestamp)]
        for have, want in zip(found, _indicators(closes), strict=True):
            assert [x is None for x in have] == [x is None for x in want]
            assert [x for x in have if x is not None] == pytest.approx([x for x in want if x is not None], rel=1e-9)
