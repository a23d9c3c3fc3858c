"""Open/high/low/close candles from ticks.

All functions take and return DataFrames; none of them reads or writes.

* :func:`ohlc` aggregates ticks straight into candles of one width.
* :func:`ohlc_all` builds the six timeframes from a single read of the ticks:
  5-minute candles from ticks, the five coarser ones rolled up from those.
* :func:`rollup_candles` derives coarser candles from 5-minute candles alone.

Ticks with a NULL symbol, price or created_at are ignored.  Symbols match by
exact text, so ``'btc'`` and ``' BTC'`` are other symbols than ``'BTC'``.
Grouping is always on ``(symbol, label)``; one hot symbol therefore spreads
over as many shuffle keys as it has buckets, and the partial aggregate before
the shuffle collapses each task's rows to one state per bucket.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlekit.functions.buckets import DEFAULT_OFFSET, TIMEFRAMES, bucket_label, floor_to, label_date
from candlekit.functions.ordering import earliest_value, latest_value

CANDLE_COLUMNS = ("timestamp", "symbol", "open", "high", "low", "close")
TIMEFRAME_CANDLE_COLUMNS = ("timeframe",) + CANDLE_COLUMNS
#: When a candle's first and last tick came; with them, candles of separate deliveries can be merged.
TIME_COLUMNS = ("open_time", "close_time")

DEFAULT_SYMBOL = "BTC"


def complete_ticks(ticks: DataFrame, symbol: str | None = None, key: str = "symbol") -> DataFrame:
    """Ticks with every field present, optionally of one exact symbol.

    The symbol predicate is a plain equality, so it reaches the Parquet scan
    as a pushed filter.  ``key`` names the column that identifies the series
    (``symbol`` for the tick table, ``asset_key`` for per-asset candles).
    """
    cond = F.col(key).isNotNull() & F.col("price").isNotNull() & F.col("created_at").isNotNull()
    if symbol is not None:
        cond = cond & (F.col(key) == F.lit(symbol))
    return ticks.select(key, "price", "created_at").where(cond)


def _ohlc_aggs(times: bool = False) -> list[Column]:
    ends = [F.min("created_at").alias("open_time"), F.max("created_at").alias("close_time")]
    return [
        earliest_value("price", "created_at").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        latest_value("price", "created_at").alias("close"),
        *(ends if times else []),
    ]


def ohlc(
    ticks: DataFrame,
    width_seconds: int,
    symbol: str | None = DEFAULT_SYMBOL,
    offset_seconds: int = DEFAULT_OFFSET,
    key: str = "symbol",
    times: bool = False,
) -> DataFrame:
    """Candles of one width: ``timestamp, symbol, open, high, low, close``.

    ``symbol=None`` keeps every symbol.  Open is the price of the earliest
    tick (ties to the lowest price), close of the latest (ties to the
    highest); high and low are the largest and smallest price with NaN above
    every number.  Buckets without ticks give no row.  ``times`` adds the times
    of the first and last tick.
    """
    return (
        complete_ticks(ticks, symbol, key)
        .groupBy(key, bucket_label("created_at", width_seconds, offset_seconds).alias("timestamp"))
        .agg(*_ohlc_aggs(times))
        .select(*_columns(key, times=times))
    )


def _columns(key: str, with_timeframe: bool = False, times: bool = False) -> list[str]:
    cols = [key if c == "symbol" else c for c in CANDLE_COLUMNS] + list(TIME_COLUMNS if times else ())
    return (["timeframe"] + cols) if with_timeframe else cols


def rollup_candles(
    candles: DataFrame,
    timeframes: Iterable[tuple[str, int]],
    key: str = "symbol",
    within: tuple[str, ...] = (),
) -> DataFrame:
    """Coarser candles from finer ones that share their shift.

    A candle labelled ``L`` goes to ``W * floor(L / W)``: no shift is added,
    because it is already inside ``L``.  Open comes from the earliest finer
    candle and close from the latest; labels are unique within a group, so
    both are exact without a tie rule.  All widths are produced by one
    aggregation over the finer candles, exploded once per width.  Tick times,
    where the finer candles have them, are rolled up too.  Columns ``within``
    which all candles are rolled up, such as their date, are kept.
    """
    times = set(TIME_COLUMNS) <= set(candles.columns)
    ends = [F.min("open_time").alias("open_time"), F.max("close_time").alias("close_time")]
    widths = F.array(*[F.struct(F.lit(n).alias("timeframe"), F.lit(w).alias("width")) for n, w in timeframes])
    per_width = candles.select("*", F.explode(widths).alias("tf"))
    coarse = floor_to(F.unix_seconds("timestamp"), F.col("tf.width"))
    return (
        per_width.groupBy(
            *within,
            F.col("tf.timeframe").alias("timeframe"),
            key,
            F.timestamp_seconds(coarse).alias("label"),
        )
        .agg(
            F.min_by("open", "timestamp").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "timestamp").alias("close"),
            *(ends if times else []),
        )
        .withColumnRenamed("label", "timestamp")
        .select(*within, *_columns(key, with_timeframe=True, times=times))
    )


def merged_candles(candles: DataFrame, within: tuple[str, ...] = ("timeframe",)) -> DataFrame:
    """One candle per timeframe (or other columns ``within``), symbol and label from candles of separate sets of ticks.

    ``candles`` carry their tick times.  All values are minima and maxima, so
    the result equals candles over all the ticks together, and merging the
    same ticks again changes nothing.
    """
    return candles.groupBy(*within, "timestamp", "symbol").agg(
        earliest_value("open", "open_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        latest_value("close", "close_time").alias("close"),
        F.min("open_time").alias("open_time"),
        F.max("close_time").alias("close_time"),
    )


def candles_by_date(finest: DataFrame) -> DataFrame:
    """Candles at all six timeframes with their ``label_date``, from 5-minute candles of any number of tick sets.

    A candle of any width draws only on 5-minute candles of its own label
    date.  So one shuffle, by date, serves to merge them, to roll them up and
    to write a file per date and timeframe.  ``finest`` carries tick times.
    """
    dated = finest.withColumn("label_date", label_date("timestamp", offset=0)).repartition("label_date")
    return rollup_candles(merged_candles(dated, ("label_date",)), TIMEFRAMES, within=("label_date",))


def ohlc_all(
    ticks: DataFrame,
    symbol: str | None = DEFAULT_SYMBOL,
    offset_seconds: int = DEFAULT_OFFSET,
    timeframes: Iterable[tuple[str, int]] = TIMEFRAMES,
    key: str = "symbol",
    times: bool = False,
) -> DataFrame:
    """Candles at several timeframes from one read of ``ticks``.

    The finest timeframe is aggregated from ticks; every coarser one is
    rolled up from it.  That holds only when each coarser width is a multiple
    of the finest, which the six standard timeframes are.  The result carries
    a ``timeframe`` column.  The finest candles feed two branches of the plan;
    Spark reuses their shuffle, so the ticks are scanned and shuffled once.
    """
    tfs = list(timeframes)
    base_name, base_width = tfs[0]
    for name, width in tfs[1:]:
        if width % base_width:
            raise ValueError(f"timeframe {name} ({width}s) is not a multiple of {base_name} ({base_width}s)")
    base = ohlc(ticks, base_width, symbol, offset_seconds, key, times)
    finest = base.select(F.lit(base_name).alias("timeframe"), *_columns(key, times=times))
    if len(tfs) == 1:
        return finest
    return finest.unionByName(rollup_candles(base, tfs[1:], key))


def ohlc_each_width(
    ticks: DataFrame,
    symbol: str | None = DEFAULT_SYMBOL,
    offset_seconds: int = DEFAULT_OFFSET,
    timeframes: Iterable[tuple[str, int]] = TIMEFRAMES,
) -> DataFrame:
    """Candles at several widths aggregated directly from ticks, with no roll-up.

    Needed when the widths do not nest, for example clock-aligned candles
    compared across shifts.  Each tick is exploded once per width before a
    single aggregation, so the ticks are still read once.
    """
    tfs = list(timeframes)
    widths = F.array(*[F.struct(F.lit(n).alias("timeframe"), F.lit(w).alias("width")) for n, w in tfs])
    exploded = complete_ticks(ticks, symbol).select("*", F.explode(widths).alias("tf"))
    label = F.timestamp_seconds(floor_to(F.unix_seconds("created_at"), F.col("tf.width"), offset_seconds))
    return (
        exploded.groupBy(F.col("tf.timeframe").alias("timeframe"), "symbol", label.alias("timestamp"))
        .agg(*_ohlc_aggs())
        .select(*TIMEFRAME_CANDLE_COLUMNS)
    )


def newest_first(candles: DataFrame) -> DataFrame:
    """The candle tables' order: symbol ascending, then newest candle first."""
    return candles.orderBy(F.col("symbol").asc(), F.col("timestamp").desc())
