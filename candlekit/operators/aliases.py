"""Symbols that quote the same asset, found by their prices.

Comparing every two symbols at every moment would grow with the square of the
symbols.  Instead, closes are filed by moment and by the logarithm of their
price, so that only closes that are nearly equal meet.  How many moments two
symbols share is then counted for those pairs alone, from bit sets of 64
candles each.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekit.operators.candles import ohlc

CANDLE_SECONDS = 300
#: Closes are near each other when the larger is at most this many times the smaller.
NEAR = 1.005
#: A little wider than ``log(NEAR)``, so near closes lie in the same or in neighbouring steps.
LOG_STEP = math.log(NEAR) * 1.001


def symbol_pairs(ticks: DataFrame, min_shared: int = 5) -> DataFrame:
    """Pairs of exact symbols with the same prices: ``symbol_a, symbol_b, shared, near``.

    ``shared`` counts the 5-minute candles that both symbols have, ``near``
    those whose closes differ by half a percent at most.  A pair needs
    ``min_shared`` shared candles, nine tenths of them near.  Candles whose
    close is NaN, infinite, zero or negative are left out.  Pairs are not
    chained.
    """
    closes = ohlc(ticks, CANDLE_SECONDS, symbol=None).where("close > 0 AND close < double('Infinity')")
    slot = F.unix_seconds("timestamp") / CANDLE_SECONDS
    closes = closes.select("symbol", slot.cast("long").alias("slot"), "close", F.floor(F.log("close") / LOG_STEP).alias("step"))

    one = closes.select(F.col("symbol").alias("symbol_a"), "slot", F.col("close").alias("close_a"), "step")
    around = F.explode(F.array(*[F.col("step") + d for d in (-1, 0, 1)]))
    other = closes.select(F.col("symbol").alias("symbol_b"), "slot", F.col("close").alias("close_b"), around.alias("step"))
    is_near = F.greatest("close_a", "close_b") <= F.least("close_a", "close_b") * NEAR
    near = (
        one.join(other, ["slot", "step"])
        .where((F.col("symbol_a") < F.col("symbol_b")) & is_near)
        .groupBy("symbol_a", "symbol_b")
        .agg(F.count("*").alias("near"))
        .where(F.col("near") * 10 >= 9 * min_shared)
    )

    bit = F.expr("shiftleft(1L, int(pmod(slot, 64)))")
    present = closes.groupBy("symbol", F.floor(F.col("slot") / 64).alias("cell")).agg(F.bit_or(bit).alias("bits"))
    of_a = present.select(F.col("symbol").alias("symbol_a"), "cell", F.col("bits").alias("bits_a"))
    of_b = present.select(F.col("symbol").alias("symbol_b"), "cell", F.col("bits").alias("bits_b"))
    shared = F.sum(F.bit_count(F.col("bits_a").bitwiseAND(F.col("bits_b")))).alias("shared")
    return (
        near.join(of_a, "symbol_a")
        .join(of_b, ["symbol_b", "cell"])
        .groupBy("symbol_a", "symbol_b", "near")
        .agg(shared)
        .where((F.col("shared") >= min_shared) & (F.col("near") * 10 >= F.col("shared") * 9))
        .select("symbol_a", "symbol_b", "shared", "near")
    )
