"""Jobs over long stretches of history, each keeping a table that answers later questions without the ticks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from candlekit.functions.buckets import TIMEFRAMES, bucket_label, utc_date, utc_literal
from candlekit.functions.ordering import earliest_value, latest_value
from candlekit.operators import quotes
from candlekit.operators.candles import CANDLE_COLUMNS, DEFAULT_SYMBOL, complete_ticks
from candlekit.operators.periods import candle_tree, period_candles
from candlekit.sources.tables import overwrite_table, read_table
from candlekit.sources.workspace import run_dir


def _all_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticks").unionByName(read_table(spark, tables_dir, "tick_arrivals"))


def _stored(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(overwrite_table(df, root, name, partition_by))


# --- periods since a listing ---------------------------------------------------------------


def listing_debuts(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """How every listed asset traded in its first 36 hours, its first week and ever since it was listed.

    The tree of merged candles is kept as table ``candle_tree``.
    """
    ticks = complete_ticks(_all_ticks(spark, tables_dir))
    tree = _stored(candle_tree(ticks), out_root or run_dir(spark, "listing_debuts"), "candle_tree", ["level"])
    end = tree.agg(F.max("close_time").alias("last"))
    lengths = [("first_36h", "INTERVAL 36 HOURS"), ("first_7d", "INTERVAL 7 DAYS"), ("to_date", None)]
    period = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("period"),
                    (F.col("added_at") + F.expr(length) if length else F.col("last") + F.expr("INTERVAL 1 MICROSECOND")).alias("until"),
                )
                for name, length in lengths
            ]
        )
    )
    assets = read_table(spark, tables_dir, "watched_assets").select("asset_id", "symbol", "added_at").crossJoin(F.broadcast(end))
    periods = assets.withColumn("_p", period).select("asset_id", "symbol", "_p.period", F.col("added_at").alias("since"), "_p.until")
    return period_candles(periods, tree, ticks).drop("since", "until")


# --- every value a candle ever had -----------------------------------------------------------

VALUES = ("open", "high", "low", "close")


def candle_versions(ticks: DataFrame, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """Every value of each candle of ``symbol``, with the span of time in which it held.

    ``ticks`` carry ``known_at``.  The ticks that became known together are
    folded first, so a candle's running values are built from one row for
    each moment at which it may have changed.
    """
    widths = F.explode(F.array(*[F.struct(F.lit(n).alias("timeframe"), F.lit(w).alias("width")) for n, w in TIMEFRAMES]))
    keys = ["timeframe", "timestamp", "symbol"]

    def folded(df: DataFrame, *by) -> DataFrame:
        return df.groupBy(*by).agg(
            F.min("first").alias("first"), F.max("high").alias("high"), F.min("low").alias("low"), F.max("last").alias("last")
        )

    usable = ticks.where((F.col("symbol") == symbol) & F.col("price").isNotNull() & F.col("created_at").isNotNull())
    point = F.struct("created_at", "price")
    single = usable.select("symbol", "known_at", bucket_label("created_at", 300).alias("label"), point.alias("first"), point.alias("last"), F.col("price").alias("high"), F.col("price").alias("low"))
    fine = folded(single, "symbol", "label", "known_at").withColumn("_w", widths)
    seconds = F.unix_seconds("label")
    coarse = F.timestamp_seconds(seconds - F.pmod(seconds, F.col("_w.width")))
    parts = folded(fine.withColumns({"timeframe": F.col("_w.timeframe"), "timestamp": coarse}), *keys, "known_at")
    so_far = W.partitionBy(*keys).orderBy("known_at").rowsBetween(W.unboundedPreceding, 0)
    in_order = W.partitionBy(*keys).orderBy("known_at")
    running = parts.select(
        *keys,
        F.min("first").over(so_far)["price"].alias("open"),
        F.max("high").over(so_far).alias("high"),
        F.min("low").over(so_far).alias("low"),
        F.max("last").over(so_far)["price"].alias("close"),
        F.col("known_at").alias("valid_from"),
    )
    ordered = W.partitionBy(*keys).orderBy("valid_from")
    now = F.struct(*VALUES)
    changed = running.withColumn("_before", F.lag(now).over(ordered)).where(~now.eqNullSafe(F.col("_before")))
    return changed.withColumn("valid_to", F.lead("valid_from").over(ordered)).select(*keys, *VALUES, "valid_from", "valid_to")


def candles_at(history: DataFrame, moment: datetime) -> DataFrame:
    """The candles as they stood at ``moment`` (UTC), from the stored history alone."""
    at = utc_literal(moment)
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(held).select("timeframe", *CANDLE_COLUMNS)


def candle_history(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Every value each BTC candle ever had and from when to when it held, by the landing of responses."""
    decoded = quotes.decode_responses(read_table(spark, tables_dir, "quote_payloads"))
    ticks = quotes.accepted_ticks(decoded, keep=["landed_at"]).withColumnRenamed("landed_at", "known_at")
    return _stored(candle_versions(ticks), out_root or run_dir(spark, "candle_history"), "candle_history", ["timeframe"])


# --- distinct symbols over any period ----------------------------------------------------------

#: 2**14 counters keep the estimate within about one percent.
SKETCH_BITS = 14


def daily_symbols(ticks: DataFrame) -> DataFrame:
    """A mergeable sketch of the exact symbols that ticked on each UTC date."""
    usable = ticks.where("symbol IS NOT NULL AND created_at IS NOT NULL")
    return usable.groupBy(utc_date("created_at").alias("tick_date")).agg(F.hll_sketch_agg("symbol", SKETCH_BITS).alias("symbols"))


def active_symbols(daily: DataFrame, lengths: list[int]) -> DataFrame:
    """Estimated distinct symbols over the ``lengths`` days that end with each date, from daily sketches alone."""
    days = F.explode(F.array(*[F.lit(n) for n in lengths])).alias("days")
    bounds = daily.agg(F.min("tick_date").alias("first"), F.max("tick_date").alias("last")).where("first IS NOT NULL")
    dates = bounds.select(F.explode(F.sequence("first", "last")).alias("end_date")).select("end_date", days)
    reach = daily.select("tick_date", "symbols", days).withColumn(
        "end_date", F.explode(F.sequence("tick_date", F.date_add("tick_date", F.col("days") - 1)))
    )
    merged = reach.groupBy("end_date", "days").agg(F.hll_sketch_estimate(F.hll_union_agg("symbols")).cast("double").alias("symbols"))
    return dates.join(merged, ["end_date", "days"], "left").fillna(0.0, ["symbols"])


def approx_active_symbols(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Approximate number of distinct symbols in the last 7 and 30 days, for every day.

    The daily sketches are kept as table ``daily_symbols`` and answer any other period of whole days.
    """
    daily = _stored(daily_symbols(read_table(spark, tables_dir, "ticks")), out_root or run_dir(spark, "active_symbols"), "daily_symbols")
    return active_symbols(daily, [7, 30])


# DuckDB SQL stating what the jobs return, over the tables registered as views.
LISTING_DEBUTS_SQL = """
WITH t AS (
  SELECT * FROM (FROM ticks UNION ALL FROM tick_arrivals)
  WHERE symbol IS NOT NULL AND price IS NOT NULL AND created_at IS NOT NULL
), p(period, length) AS (VALUES ('first_36h', INTERVAL 36 HOUR), ('first_7d', INTERVAL 7 DAY), ('to_date', INTERVAL 9999 DAY))
SELECT asset_id, symbol, period, arg_min(price, (created_at, price)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (created_at, price)) AS close
FROM watched_assets JOIN t USING (symbol) CROSS JOIN p
WHERE created_at >= added_at AND created_at < added_at + length
GROUP BY asset_id, symbol, period
"""

# Exact numbers; the job's lie within the allowed error of them.
ACTIVE_SYMBOLS_SQL = """
WITH t AS (SELECT DISTINCT (created_at AT TIME ZONE 'UTC')::DATE AS d, symbol FROM ticks WHERE symbol IS NOT NULL AND created_at IS NOT NULL),
e AS (SELECT unnest(range(min(d), max(d) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS end_date FROM t)
SELECT end_date, days::INTEGER AS days, count(DISTINCT symbol)::DOUBLE AS symbols
FROM e CROSS JOIN (VALUES (7), (30)) v(days) LEFT JOIN t ON d <= end_date AND d > end_date - days::INTEGER
GROUP BY ALL
"""
