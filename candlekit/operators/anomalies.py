"""Price anomalies: ticks far from their symbol's usual level that day.

The model is learned per symbol and UTC day: the day's approximate median of
positive, finite prices (a bounded sketch per group, so a hot symbol costs no
more memory than a quiet one).  A tick is flagged when its price is zero,
negative or NaN, or when ``|log10(price / median)|`` reaches ``threshold``
(default 0.5, a factor of about 3.2).  Prices wrongly scaled by 10, 1,000 or
1/1,000 sit at distance 1 or 3 and are caught; real moves within a day stay
far below.  A median needs a few ticks to mean anything, so groups smaller
than ``min_ticks`` fall back to the symbol's median over all days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekit.functions.buckets import utc_date
from candlekit.operators.candles import complete_ticks


def price_levels(ticks: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per symbol and UTC day: tick count and approximate median of usable prices."""
    usable = complete_ticks(ticks).where((F.col("price") > 0) & ~F.isnan("price"))
    return usable.groupBy("symbol", utc_date("created_at").alias("tick_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", 0.5, accuracy).alias("median"),
    )


# Largest table of typical levels (one row per symbol and day) that is broadcast to the tick scan.
MAX_BROADCAST_LEVELS = 2_000_000


def flag_price_anomalies(ticks: DataFrame, threshold: float = 0.5, min_ticks: int = 5) -> DataFrame:
    """Flagged ticks: ``symbol, price, created_at, ref_price, deviation, reason``.

    ``deviation`` is ``log10(price / ref_price)`` (NULL for unusable prices);
    ``reason`` is ``not_positive``, ``nan`` or ``scale``.

    The typical levels have one row per symbol and day.  When their count
    is within :data:`MAX_BROADCAST_LEVELS` they are broadcast, and the ticks
    are scored where they lie, with no shuffle of the tick table; beyond it
    Spark joins by shuffle, with adaptive skew handling for a hot symbol.
    """
    from candlekit.operators.joins import bounded_broadcast
    from candlekit.sources.workspace import shared_dir

    levels = price_levels(ticks)
    per_symbol = levels.groupBy("symbol").agg(
        F.percentile_approx("median", 0.5, 1000).alias("symbol_median")
    )
    typical = levels.join(per_symbol, "symbol").select(
        "symbol",
        "tick_date",
        F.when(F.col("n") >= min_ticks, F.col("median")).otherwise(F.col("symbol_median")).alias("ref_price"),
    )
    dated = complete_ticks(ticks).withColumn("tick_date", utc_date("created_at"))
    # Materialise the small table of typical levels once in the shared checkpoint folder,
    # so that sizing it and joining it do not aggregate the ticks twice.
    shared_dir(ticks.sparkSession)
    typical = bounded_broadcast(typical.checkpoint(eager=True), MAX_BROADCAST_LEVELS)
    scored = dated.join(typical, ["symbol", "tick_date"], "left").withColumn(
        "deviation",
        F.when((F.col("price") > 0) & ~F.isnan("price"), F.log10(F.col("price") / F.col("ref_price"))),
    )
    reason = (
        F.when(F.isnan("price"), F.lit("nan"))
        .when(F.col("price") <= 0, F.lit("not_positive"))
        .when(F.abs(F.col("deviation")) >= F.lit(threshold), F.lit("scale"))
    )
    return (
        scored.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("symbol", "price", "created_at", "ref_price", "deviation", "reason")
    )
