"""Jobs that read signals from the tick history: shifted volumes, aliases and chart indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlekit.operators.aliases import symbol_pairs
from candlekit.operators.candles import ohlc_all
from candlekit.operators.indicators import indicators
from candlekit.operators.levels import level_shifts
from candlekit.sources.tables import read_table


def ingest_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours at which the volume of ticks moved to another level, in all and per symbol."""
    return level_shifts(read_table(spark, tables_dir, "ticks").unionByName(read_table(spark, tables_dir, "tick_arrivals")))


def symbol_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different symbols that quote the same asset, judged by their prices alone."""
    return symbol_pairs(read_table(spark, tables_dir, "ticks"))


def candle_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart indicators for every candle of every symbol at all six timeframes."""
    return indicators(ohlc_all(read_table(spark, tables_dir, "ticks"), symbol=None))


# DuckDB SQL stating what the jobs return, over the tables registered as views.
SYMBOL_ALIASES_SQL = """
WITH c AS (
  SELECT symbol, (epoch_us(created_at) // 1000000 + 450) // 300 AS slot, arg_max(price, (created_at, price)) AS close
  FROM ticks WHERE symbol IS NOT NULL AND price IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
), usable AS (SELECT * FROM c WHERE close > 0 AND isfinite(close))
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*)::BIGINT AS shared,
       count(*) FILTER (WHERE greatest(a.close, b.close) <= least(a.close, b.close) * 1.005)::BIGINT AS near
FROM usable a JOIN usable b ON a.slot = b.slot AND a.symbol < b.symbol
GROUP BY ALL HAVING shared >= 5 AND 10 * near >= 9 * shared
"""
