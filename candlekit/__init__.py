"""candlekit: market tick ingest, OHLC candles and row-count metrics on Spark.

The package turns landed JSON quote responses into an append-only tick table,
resamples ticks into open/high/low/close candles at six timeframes (five
minutes to one day), keeps those candles current as new or late ticks arrive,
and publishes row-count metric points.  Every job is plain DataFrame or
Structured Streaming code, so Catalyst plans it and the cluster scales it.

Layout:

* ``functions``  column expressions: bucket labels, ordered first/last, price parsing
* ``sources``    declared schemas, table readers and writers
* ``operators``  DataFrame-in, DataFrame-out building blocks (candles, quotes, metrics, profiles)
* ``plans``      whole jobs that read tables, write results and return them
* ``streaming``  Structured Streaming versions of ingest and candle refresh
"""

from candlekit.functions.buckets import TIMEFRAMES, bucket_label, epoch_seconds
from candlekit.operators.candles import ohlc, ohlc_all, rollup_candles

__all__ = ["TIMEFRAMES", "bucket_label", "epoch_seconds", "ohlc", "ohlc_all", "rollup_candles"]
