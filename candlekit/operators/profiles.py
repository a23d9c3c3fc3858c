"""Profiles of the tick table: latest prices, repeats, quality, gaps, symbols.

Every function is one declarative plan over the whole table.  Where a result
needs order within a symbol (gaps between polls), the work is cut by hour so
that one hot symbol never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlekit.functions.buckets import DEFAULT_OFFSET, label_date, utc_date, utc_hour
from candlekit.operators.candles import complete_ticks


def latest_prices(ticks: DataFrame) -> DataFrame:
    """Latest price per exact symbol; ties on created_at take the highest price.

    One aggregate with constant state per symbol; the partial aggregate
    collapses each task's rows before the shuffle, so a hot symbol costs one
    row per task.
    """
    latest = F.max(F.struct("created_at", "price"))
    return (
        complete_ticks(ticks)
        .groupBy("symbol")
        .agg(latest.alias("m"))
        .select("symbol", F.col("m.price").alias("price"), F.col("m.created_at").alias("created_at"))
    )


def duplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Distinct rows that occur more than once, with ``copies``.

    Grouping treats NULLs as equal and NaN as equal to NaN, which is the
    equality the tick table needs.
    """
    return (
        ticks.groupBy("symbol", "price", "created_at")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def tick_quality_daily(ticks: DataFrame) -> DataFrame:
    """Per UTC date (NULL for rows without a time): volume, missing fields, odd prices, repeats, symbols."""
    per_row = ticks.groupBy(
        utc_date("created_at").alias("tick_date"), "symbol", "price", "created_at"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("tick_date").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("symbol").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_symbol"),
        F.sum(F.when(F.col("price").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_price"),
        F.sum(F.when(F.isnan("price"), F.col("n")).otherwise(0)).cast("bigint").alias("nan_price"),
        F.sum(F.when(F.col("price") == 0, F.col("n")).otherwise(0)).cast("bigint").alias("zero_price"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeats"),
        F.count_distinct("symbol").cast("bigint").alias("symbols"),
    )


def top_symbols_daily(ticks: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC date the ``k`` symbols with most ticks; ties by symbol (code point order).

    The window ranks already-aggregated (date, symbol) counts, so each window
    partition holds one date's distinct symbols, never its ticks.
    """
    counts = (
        ticks.where(F.col("symbol").isNotNull() & F.col("created_at").isNotNull())
        .groupBy(utc_date("created_at").alias("tick_date"), "symbol")
        .agg(F.count(F.lit(1)).alias("ticks"))
    )
    # Binary collation orders strings by UTF-8 bytes, which is code point order.
    rank = F.row_number().over(
        Window.partitionBy("tick_date").orderBy(F.col("ticks").desc(), F.col("symbol").asc())
    )
    return (
        counts.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("tick_date", F.col("rank").cast("int"), "symbol", F.col("ticks").cast("bigint"))
    )


def symbol_activity(ticks: DataFrame) -> DataFrame:
    """Per exact symbol: first and last tick time, tick count and active UTC days.

    Ticks are first folded to one row per (symbol, day), partially before the
    shuffle; the per-symbol totals then count those rows as active days, so
    no distinct aggregate expands the tick rows.
    """
    daily = (
        ticks.where(F.col("symbol").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("symbol", utc_date("created_at").alias("day"))
        .agg(F.min("created_at").alias("lo"), F.max("created_at").alias("hi"), F.count(F.lit(1)).alias("n"))
    )
    return daily.groupBy("symbol").agg(
        F.min("lo").alias("first_at"),
        F.max("hi").alias("last_at"),
        F.sum("n").cast("bigint").alias("ticks"),
        F.count(F.lit(1)).cast("bigint").alias("active_days"),
    )


# Leading or trailing characters with the Unicode White_Space property
# (no-break space included), as a Java regular expression.
_OUTER_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def normalise_symbol(symbol) -> F.Column:
    """Symbol with outer Unicode white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(symbol, _OUTER_SPACE, ""))


def symbol_variants(ticks: DataFrame) -> DataFrame:
    """Exact symbols whose normal form is shared with another exact symbol.

    Works on per-symbol counts, so the window spans distinct symbols only.
    """
    per_symbol = (
        ticks.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).cast("bigint").alias("ticks"))
        .withColumn("norm", normalise_symbol(F.col("symbol")))
    )
    shared = F.count(F.lit(1)).over(Window.partitionBy("norm"))
    return per_symbol.withColumn("_n", shared).where(F.col("_n") > 1).select("symbol", "norm", "ticks")


def poll_gaps(
    ticks: DataFrame,
    symbol: str | None = "BTC",
    min_gap_seconds: float = 240,
) -> DataFrame:
    """Consecutive distinct tick times of a symbol further apart than ``min_gap_seconds``.

    Distinct times are cut into UTC hours.  Gaps inside an hour come from a
    window over ``(symbol, hour)``; gaps across hours pair each hour's first
    time with the previous non-empty hour's last time, from a window over
    per-hour bounds (one small row per hour).  No task ever holds more than
    one hour of one symbol.
    """
    times = (
        ticks.where(F.col("symbol").isNotNull() & F.col("created_at").isNotNull())
        .where(F.col("symbol") == symbol if symbol is not None else F.lit(True))
        .select("symbol", "created_at")
        .distinct()
        .withColumn("hour", utc_hour("created_at"))
    )
    within = times.select(
        "symbol",
        F.lag("created_at").over(Window.partitionBy("symbol", "hour").orderBy("created_at")).alias("gap_start"),
        F.col("created_at").alias("gap_end"),
    )
    bounds = times.groupBy("symbol", "hour").agg(F.min("created_at").alias("lo"), F.max("created_at").alias("hi"))
    across = bounds.select(
        "symbol",
        F.lag("hi").over(Window.partitionBy("symbol").orderBy("hour")).alias("gap_start"),
        F.col("lo").alias("gap_end"),
    )
    seconds = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(1_000_000.0)
    return (
        within.unionByName(across)
        .where(F.col("gap_start").isNotNull())
        .withColumn("gap_seconds", seconds)
        .where(F.col("gap_seconds") > F.lit(float(min_gap_seconds)))
        .select("symbol", "gap_start", "gap_end", "gap_seconds")
    )


def approx_symbol_cardinality(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC date, a HyperLogLog++ estimate of distinct exact symbols."""
    return (
        ticks.where(F.col("symbol").isNotNull() & F.col("created_at").isNotNull())
        .groupBy(utc_date("created_at").alias("tick_date"))
        .agg(F.approx_count_distinct("symbol", rsd).cast("double").alias("distinct_symbols"))
    )


def approx_daily_price_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per symbol and UTC date: exact tick count and approximate median and 99th percentile.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``1/accuracy`` of the group), so a hot symbol's day costs no more memory
    than a quiet one's.  NaN prices are left out.
    """
    q = F.percentile_approx("price", [0.5, 0.99], accuracy)
    return (
        complete_ticks(ticks)
        .where(~F.isnan("price"))
        .groupBy("symbol", utc_date("created_at").alias("tick_date"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("ticks"), q.alias("q"))
        .select("symbol", "tick_date", "ticks", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))
    )


def touched_label_dates(delivery: DataFrame, symbol: str | None = "BTC", offset: int = DEFAULT_OFFSET) -> DataFrame:
    """Candle label dates a delivery touches: ``label_date, ticks, first_tick_at, last_tick_at``."""
    return (
        complete_ticks(delivery, symbol)
        .groupBy(label_date("created_at", offset).alias("label_date"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("ticks"),
            F.min("created_at").alias("first_tick_at"),
            F.max("created_at").alias("last_tick_at"),
        )
    )

