"""Chart indicators over series of candles: moving averages, bands and relative strength.

Averages and bands over the last candles are window functions.  The two
indicators that carry a value from candle to candle follow in the same task:
a small Python helper walks over the ordered candles batch by batch and
remembers only the present series' last values.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

AVERAGED = 20
STRENGTH = 14


def carried_indicators(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add ``ema_20`` and ``rsi_14`` to candles that come series by series, in time order."""
    series, moves, last, ema, gain, loss = None, 0, 0.0, 0.0, 0.0, 0.0
    for batch in batches:
        averages, strengths = [], []
        for timeframe, symbol, close in zip(batch["timeframe"], batch["symbol"], batch["close"], strict=True):
            if series != (timeframe, symbol):
                series, moves, ema, gain, loss = (timeframe, symbol), 0, close, 0.0, 0.0
            else:
                moves += 1
                ema = (2 * close + (AVERAGED - 1) * ema) / (AVERAGED + 1)
                kept = 1 if moves <= STRENGTH else (STRENGTH - 1) / STRENGTH  # the first moves are averaged evenly
                gain = kept * gain + max(close - last, 0.0) / STRENGTH
                loss = kept * loss + max(last - close, 0.0) / STRENGTH
            last = close
            averages.append(ema)
            strengths.append(100 * gain / (gain + loss) if moves >= STRENGTH and gain + loss else None)
        yield batch.assign(ema_20=averages, rsi_14=pd.Series(strengths, index=batch.index, dtype="float64"))


def indicators(candles: DataFrame) -> DataFrame:
    """``sma_20``, ``band_low``, ``band_high``, ``ema_20`` and ``rsi_14`` for every candle with a finite close.

    Candles of one timeframe and symbol follow each other by time; gaps are
    not filled.  The average and its bands, two standard deviations away, need
    20 candles and are NULL before.  ``rsi_14`` needs 15, and is NULL while the
    price has not moved.
    """
    finite = candles.where("NOT isnan(close) AND abs(close) < double('Infinity')").select("timeframe", "timestamp", "symbol", "close")
    recent = W.partitionBy("timeframe", "symbol").orderBy("timestamp").rowsBetween(1 - AVERAGED, 0)
    full = F.count("close").over(recent) == AVERAGED
    mean, spread = F.avg("close").over(recent), 2 * F.stddev_pop("close").over(recent)
    averaged = finite.withColumns(
        {"sma_20": F.when(full, mean), "band_low": F.when(full, mean - spread), "band_high": F.when(full, mean + spread)}
    )
    # The window has brought every series into one task; Spark drops this sort where the order already holds.
    ordered = averaged.sortWithinPartitions("timeframe", "symbol", "timestamp")
    schema = f"{', '.join(f'{n} {t}' for n, t in averaged.dtypes)}, ema_20 double, rsi_14 double"
    return ordered.mapInPandas(carried_indicators, schema)
