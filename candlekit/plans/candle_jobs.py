"""Candle jobs: rebuild candle tables from the whole tick history.

Each job takes a SparkSession and the folder holding the input tables
(``<tables_dir>/<name>.parquet``), writes its tables into a fresh run folder
inside the session's shared checkpoint folder (or ``out_root`` when given),
and returns the result read back from what it wrote.

Candle tables written by full rebuilds are plain Parquet tables replaced
wholly on each run and sorted by symbol, then newest candle first.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit.functions.buckets import DEFAULT_OFFSET, TIMEFRAMES, bucket_label, table_for, width_of
from candlekit.operators.candles import (
    DEFAULT_SYMBOL,
    newest_first,
    ohlc,
    ohlc_all,
    rollup_candles,
)
from candlekit.operators.pairs import priced_in
from candlekit.sources.schemas import CANDLES
from candlekit.sources.tables import overwrite_table, read_table
from candlekit.sources.workspace import run_dir


def write_candle_tables(candles: DataFrame, out_root: str, timeframes=TIMEFRAMES, sort: bool = True) -> DataFrame:
    """Replace one candle table per timeframe from a frame with ``timeframe``.

    With ``sort`` each table is written sorted by symbol, then newest candle
    first: one range shuffle orders all timeframes at once, and each table is
    then a contiguous run of sorted partitions, written without another
    shuffle.  Without it the candles are written as computed, which spares
    a global sort of very large tables.  Either way the frame is persisted
    for the duration of the writes, so the ticks are read and aggregated
    once for all tables; a lost executor's share is recomputed from lineage.
    Returns the union of the tables as written.
    """
    if sort:
        order = [F.col("timeframe"), F.col("symbol").asc(), F.col("timestamp").desc()]
        candles = candles.repartitionByRange(*order).sortWithinPartitions(*order)
    kept = candles.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, _ in timeframes:
            table = kept.where(F.col("timeframe") == name).drop("timeframe")
            overwrite_table(table, out_root, table_for(name))
    finally:
        kept.unpersist()
    return read_candle_tables(candles.sparkSession, out_root, timeframes)


def read_candle_tables(spark: SparkSession, out_root: str, timeframes=TIMEFRAMES) -> DataFrame:
    """The candle tables of ``timeframes`` as one frame with a ``timeframe`` column."""
    parts = [
        read_table(spark, out_root, table_for(name), CANDLES).select(F.lit(name).alias("timeframe"), "*")
        for name, _ in timeframes
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rebuild_candle_table(
    spark: SparkSession,
    tables_dir: str,
    timeframe: str,
    out_root: str | None = None,
    symbol: str | None = DEFAULT_SYMBOL,
) -> DataFrame:
    """Rebuild one candle table from all ticks and return it sorted newest first."""
    out_root = out_root or run_dir(spark, f"ohlc_{timeframe}")
    candles = ohlc(read_table(spark, tables_dir, "ticks"), width_of(timeframe), symbol)
    overwrite_table(newest_first(candles), out_root, table_for(timeframe))
    return newest_first(read_table(spark, out_root, table_for(timeframe), CANDLES))


def rebuild_ohlc_5m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-minute BTC candles from the whole tick history; replaces ``ohlc5m``."""
    return rebuild_candle_table(spark, tables_dir, "5m")


def rebuild_ohlc_15m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15-minute BTC candles from the whole tick history; replaces ``ohlc15m``."""
    return rebuild_candle_table(spark, tables_dir, "15m")


def rebuild_ohlc_30m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-minute BTC candles from the whole tick history; replaces ``ohlc30m``."""
    return rebuild_candle_table(spark, tables_dir, "30m")


def rebuild_ohlc_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly BTC candles from the whole tick history; replaces ``ohlc1h``."""
    return rebuild_candle_table(spark, tables_dir, "1h")


def rebuild_ohlc_4h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """4-hour BTC candles from the whole tick history; replaces ``ohlc4h``."""
    return rebuild_candle_table(spark, tables_dir, "4h")


def rebuild_ohlc_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily BTC candles from the whole tick history; replaces ``ohlc1d``."""
    return rebuild_candle_table(spark, tables_dir, "1d")


def rebuild_all_timeframes(
    spark: SparkSession,
    tables_dir: str,
    out_root: str | None = None,
    symbol: str | None = DEFAULT_SYMBOL,
) -> DataFrame:
    """All six candle tables from one read of the ticks; each table replaced wholly."""
    out_root = out_root or run_dir(spark, "ohlc_all_timeframes")
    candles = ohlc_all(read_table(spark, tables_dir, "ticks"), symbol)
    return write_candle_tables(candles, out_root)


def rebuild_every_symbol(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Candles of every symbol at all six timeframes; one table per timeframe.

    These tables grow with the number of symbols, so they are written
    without a global sort.
    """
    out_root = out_root or run_dir(spark, "ohlc_every_symbol")
    candles = ohlc_all(read_table(spark, tables_dir, "ticks"), symbol=None)
    return write_candle_tables(candles, out_root, sort=False)


def unshifted_candles(spark: SparkSession, tables_dir: str, symbol: str | None = DEFAULT_SYMBOL) -> DataFrame:
    """Clock-aligned candles at the six timeframes, each labelled by its start."""
    return ohlc_all(read_table(spark, tables_dir, "ticks"), symbol, offset_seconds=0)


def any_width_candles(
    spark: SparkSession,
    tables_dir: str,
    width_seconds: int = 7200,
    offset_seconds: int = DEFAULT_OFFSET,
    symbol: str | None = DEFAULT_SYMBOL,
) -> DataFrame:
    """Candles at a caller-chosen width, shift and symbol (default: two-hour BTC)."""
    return ohlc(read_table(spark, tables_dir, "ticks"), width_seconds, symbol, offset_seconds)


def rollup_from_5m(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The five coarser candle tables derived from the stored 5-minute table alone.

    The 5-minute table is built from ticks first (standing in for the stored
    one), then read back; the coarser tables never touch the ticks.
    """
    out_root = out_root or run_dir(spark, "candle_rollup")
    overwrite_table(ohlc(read_table(spark, tables_dir, "ticks"), 300), out_root, "ohlc5m")
    five = read_table(spark, out_root, "ohlc5m", CANDLES)
    coarser = rollup_candles(five, TIMEFRAMES[1:])
    return write_candle_tables(coarser, out_root, TIMEFRAMES[1:])


def events_as_ticks(events: DataFrame) -> DataFrame:
    """The shared ``events`` table read as ticks: event_type, value and ts (as UTC)."""
    return events.select(
        F.col("event_type").alias("symbol"),
        F.col("value").alias("price"),
        F.from_utc_timestamp(F.col("ts").cast("timestamp"), F.current_timezone()).alias("created_at"),
    )


def events_stand_in(spark: SparkSession, tables_dir: str, symbol: str = "purchase") -> DataFrame:
    """The six timeframes over ``events`` read as ticks; ``purchase`` stands in for BTC."""
    return ohlc_all(events_as_ticks(read_table(spark, tables_dir, "events")), symbol)


def bucket_labels(ticks: DataFrame, offset: int = DEFAULT_OFFSET) -> DataFrame:
    """Every tick with a time, labelled at all six timeframes (``label_5m`` ... ``label_1d``)."""
    return ticks.where(F.col("created_at").isNotNull()).select(
        "symbol",
        "price",
        "created_at",
        *[bucket_label("created_at", w, offset).alias(f"label_{n}") for n, w in TIMEFRAMES],
    )


def tick_bucket_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every tick of the tick table at the six timeframes."""
    return bucket_labels(read_table(spark, tables_dir, "ticks"))


def candle_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per timeframe and label date: candles present against the most a day holds.

    Dates run from each timeframe's first to last label date, gaps included;
    the calendar is generated per timeframe from two bounds, not collected.
    """
    candles = ohlc_all(read_table(spark, tables_dir, "ticks"))
    dated = candles.select(
        "timeframe",
        F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int")).alias("label_date"),
    )
    counts = dated.groupBy("timeframe", "label_date").agg(F.count(F.lit(1)).alias("candles"))
    calendar = (
        counts.groupBy("timeframe")
        .agg(F.min("label_date").alias("lo"), F.max("label_date").alias("hi"))
        .select("timeframe", F.explode(F.sequence("lo", "hi")).alias("label_date"))
    )
    expected = F.create_map(*[x for n, w in TIMEFRAMES for x in (F.lit(n), F.lit(86400 // w))])
    return (
        calendar.join(counts, ["timeframe", "label_date"], "left")
        .select(
            "timeframe",
            "label_date",
            F.coalesce(F.col("candles"), F.lit(0)).cast("bigint").alias("candles"),
            expected[F.col("timeframe")].cast("bigint").alias("expected"),
        )
        .withColumn("missing", F.col("expected") - F.col("candles"))
    )


def btc_pair_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles of every symbol priced in BTC, at the six timeframes."""
    return ohlc_all(priced_in(read_table(spark, tables_dir, "ticks")), symbol=None)


# DuckDB SQL stating what the candle jobs return, over the tables registered as views.
# Each timeframe row: (name, width in seconds).
_TIMEFRAMES_SQL = "(VALUES ('5m', 300), ('15m', 900), ('30m', 1800), ('1h', 3600), ('4h', 14400), ('1d', 86400)) AS tf(timeframe, w)"


def _candles_sql(source: str, where: str, offset: int, widths: str, with_timeframe: bool) -> str:
    tf = "timeframe, " if with_timeframe else ""
    return f"""
WITH t AS (
  SELECT symbol, price, created_at, epoch_us(created_at) // 1000000 AS s FROM {source}
  WHERE symbol IS NOT NULL AND price IS NOT NULL AND created_at IS NOT NULL {where}
)
SELECT {tf}to_timestamp(w * ((s + {offset}) // w)) AS "timestamp", symbol,
       first(price ORDER BY created_at, price) AS "open",
       max(price) AS high,
       min(price) AS low,
       first(price ORDER BY created_at DESC, price DESC) AS "close"
FROM t, {widths}
GROUP BY ALL
"""


def _one_width(w: int) -> str:
    return f"(VALUES ({w})) AS tf(w)"


BTC_CANDLES_5M_SQL = _candles_sql("ticks", "AND symbol = 'BTC'", 450, _one_width(300), False)
BTC_CANDLES_15M_SQL = _candles_sql("ticks", "AND symbol = 'BTC'", 450, _one_width(900), False)
BTC_CANDLES_30M_SQL = _candles_sql("ticks", "AND symbol = 'BTC'", 450, _one_width(1800), False)
BTC_CANDLES_1H_SQL = _candles_sql("ticks", "AND symbol = 'BTC'", 450, _one_width(3600), False)
BTC_CANDLES_4H_SQL = _candles_sql("ticks", "AND symbol = 'BTC'", 450, _one_width(14400), False)
BTC_CANDLES_1D_SQL = _candles_sql("ticks", "AND symbol = 'BTC'", 450, _one_width(86400), False)
BTC_CANDLES_2H_SQL = _candles_sql("ticks", "AND symbol = 'BTC'", 450, _one_width(7200), False)
BTC_CANDLES_ALL_TIMEFRAMES_SQL = _candles_sql("ticks", "AND symbol = 'BTC'", 450, _TIMEFRAMES_SQL, True)
EVERY_SYMBOL_CANDLES_SQL = _candles_sql("ticks", "", 450, _TIMEFRAMES_SQL, True)
BTC_UNSHIFTED_CANDLES_SQL = _candles_sql("ticks", "AND symbol = 'BTC'", 0, _TIMEFRAMES_SQL, True)
BTC_COARSER_CANDLES_SQL = _candles_sql(
    "ticks", "AND symbol = 'BTC'", 450, _TIMEFRAMES_SQL.replace("('5m', 300), ", ""), True
)
EVENTS_CANDLES_SQL = _candles_sql(
    "(SELECT event_type AS symbol, value AS price, ts AS created_at FROM events)",
    "AND symbol = 'purchase'",
    450,
    _TIMEFRAMES_SQL,
    True,
)
DELIVERED_BTC_CANDLES_SQL = _candles_sql(
    "(SELECT * FROM ticks UNION ALL SELECT * FROM tick_arrivals)", "AND symbol = 'BTC'", 450, _TIMEFRAMES_SQL, True
)
DELIVERED_EVERY_SYMBOL_CANDLES_SQL = _candles_sql(
    "(SELECT * FROM ticks UNION ALL SELECT * FROM tick_arrivals)", "", 450, _TIMEFRAMES_SQL, True
)
# Candles of the ticks that are left when each delivered tick takes out one equal tick.
RETAINED_BTC_CANDLES_SQL = _candles_sql(
    "(SELECT * FROM ticks EXCEPT ALL SELECT * FROM tick_arrivals)", "AND symbol = 'BTC'", 450, _TIMEFRAMES_SQL, True
)
BTC_PAIR_CANDLES_SQL = _candles_sql(
    """(
  SELECT t.symbol, t.price / r.rate AS price, t.created_at
  FROM (SELECT * FROM ticks WHERE symbol <> 'BTC' AND price IS NOT NULL AND created_at IS NOT NULL) t
  ASOF JOIN (
    SELECT created_at, max(price) AS rate FROM ticks
    WHERE symbol = 'BTC' AND price > 0 AND isfinite(price) AND created_at IS NOT NULL GROUP BY ALL
  ) r ON t.created_at >= r.created_at
)""",
    "",
    450,
    _TIMEFRAMES_SQL,
    True,
)

TICK_BUCKET_LABELS_SQL = """
SELECT symbol, price, created_at,
       to_timestamp(300 * ((epoch_us(created_at) // 1000000 + 450) // 300)) AS label_5m,
       to_timestamp(900 * ((epoch_us(created_at) // 1000000 + 450) // 900)) AS label_15m,
       to_timestamp(1800 * ((epoch_us(created_at) // 1000000 + 450) // 1800)) AS label_30m,
       to_timestamp(3600 * ((epoch_us(created_at) // 1000000 + 450) // 3600)) AS label_1h,
       to_timestamp(14400 * ((epoch_us(created_at) // 1000000 + 450) // 14400)) AS label_4h,
       to_timestamp(86400 * ((epoch_us(created_at) // 1000000 + 450) // 86400)) AS label_1d
FROM ticks WHERE created_at IS NOT NULL
"""

CANDLE_COMPLETENESS_SQL = f"""
WITH c AS ({BTC_CANDLES_ALL_TIMEFRAMES_SQL}),
d AS (SELECT timeframe, ("timestamp" AT TIME ZONE 'UTC')::DATE AS label_date FROM c),
n AS (SELECT timeframe, label_date, count(*) AS candles FROM d GROUP BY ALL),
r AS (SELECT timeframe, min(label_date) AS lo, max(label_date) AS hi FROM d GROUP BY ALL),
cal AS (SELECT timeframe, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS label_date FROM r),
e AS (SELECT * FROM {_TIMEFRAMES_SQL})
SELECT cal.timeframe, cal.label_date, coalesce(n.candles, 0)::BIGINT AS candles,
       (86400 // e.w)::BIGINT AS expected, (86400 // e.w - coalesce(n.candles, 0))::BIGINT AS missing
FROM cal JOIN e USING (timeframe) LEFT JOIN n USING (timeframe, label_date)
"""
