"""Time-bucket expressions shared by every candle job.

A candle of width ``W`` seconds with shift ``O`` is labelled
``W * floor((s + O) / W)`` where ``s`` is the whole epoch second of the tick
(fraction dropped).  The label ``L`` therefore covers ``[L - O, L - O + W)``.
The default shift is 450 seconds at every width: a daily candle labelled
``D 00:00`` holds ticks from ``D-1 23:52:30`` up to ``D 23:52:30``.  Because
all widths share the shift and are multiples of 300 seconds, coarser buckets
nest exactly inside 5-minute buckets, which is what makes roll-ups exact.
"""

from __future__ import annotations

import calendar
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six candle timeframes and their widths in seconds, finest first.
TIMEFRAMES: tuple[tuple[str, int], ...] = (
    ("5m", 300),
    ("15m", 900),
    ("30m", 1800),
    ("1h", 3600),
    ("4h", 14400),
    ("1d", 86400),
)

# Candle table names, in the same order as TIMEFRAMES.
CANDLE_TABLES: tuple[str, ...] = ("ohlc5m", "ohlc15m", "ohlc30m", "ohlc1h", "ohlc4h", "ohlc1d")

# Shift in seconds applied before bucketing, at every width.
DEFAULT_OFFSET = 450

DAY_SECONDS = 86400


def table_for(timeframe: str) -> str:
    """Name of the candle table that stores ``timeframe`` (``'5m'`` -> ``'ohlc5m'``)."""
    return "ohlc" + timeframe


def width_of(timeframe: str) -> int:
    return dict(TIMEFRAMES)[timeframe]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp, fraction dropped (floor)."""
    return F.unix_seconds(_col(ts))


def floor_to(seconds: Column, width: int | Column, offset: int = 0) -> Column:
    """``width * floor((seconds + offset) / width)`` in exact integer arithmetic."""
    shifted = seconds + F.lit(offset)
    return shifted - F.pmod(shifted, F.lit(width))


def bucket_label(ts: Column | str, width: int, offset: int = DEFAULT_OFFSET) -> Column:
    """Candle label timestamp of ``ts`` for a bucket ``width`` seconds wide."""
    return F.timestamp_seconds(floor_to(epoch_seconds(ts), width, offset))


def label_date(ts: Column | str, offset: int = DEFAULT_OFFSET) -> Column:
    """UTC date on which the candle label of ``ts`` falls, equal at all six widths.

    Ticks from 23:52:30 on belong to the next date.  Candle tables are
    partitioned by this date, so it names the partition a tick refreshes.
    """
    return days_to_date(F.floor((epoch_seconds(ts) + F.lit(offset)) / F.lit(DAY_SECONDS)))


def days_to_date(days: Column) -> Column:
    return F.date_from_unix_date(days.cast("int"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return label_date(ts, offset=0)


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(floor_to(epoch_seconds(ts), 3600))


def to_second(ts: Column | str) -> Column:
    """Timestamp with its fraction of a second dropped."""
    return F.timestamp_seconds(epoch_seconds(ts))


def utc_literal(moment: datetime) -> Column:
    """A timestamp literal for ``moment``; a naive datetime is read as UTC.

    Independent of both the Python process's and the session's time zone.
    """
    micros = calendar.timegm(moment.utctimetuple()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))
