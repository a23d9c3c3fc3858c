"""Declared schemas.  Tables are always read with these; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

TICKS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

QUOTE_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

WATCHED_ASSETS = T.StructType(
    [
        T.StructField("asset_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("slug", T.StringType()),
        T.StructField("watched", T.BooleanType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

CANDLES = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
    ]
)

REJECTS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("raw", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)

METRIC_POINTS = T.StructType(
    [
        T.StructField("measurement", T.StringType()),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
        T.StructField("fields", T.MapType(T.StringType(), T.LongType())),
        T.StructField("time", T.TimestampType()),
    ]
)

ARCHIVE_TICKS = T.StructType([*TICKS.fields, T.StructField("loaded_at", T.TimestampType())])

# The candle store: candles of every timeframe, filed by the UTC date of their label.
STORED_CANDLES = T.StructType(
    [T.StructField("timeframe", T.StringType()), T.StructField("label_date", T.DateType()), *CANDLES.fields]
)

# Schema each known table is read with.
DECLARED = {
    "archive_payloads": QUOTE_PAYLOADS,
    "archive_ticks": ARCHIVE_TICKS,
    "archive_candles": STORED_CANDLES,
    "ticks": TICKS,
    "tick_arrivals": TICKS,
    "quote_payloads": QUOTE_PAYLOADS,
    "watched_assets": WATCHED_ASSETS,
    "events": EVENTS,
    "rejects": REJECTS,
    "metric_points": METRIC_POINTS,
}
