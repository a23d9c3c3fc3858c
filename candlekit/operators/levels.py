"""Level shifts in the volume of ticks.

A series of hourly counts is cut into spans of steady volume.  A span of ``h``
hours with ``n`` ticks costs ``n * ln(h / n)``, the part of a Poisson
likelihood that depends on the cuts, plus ``3 * ln(H)`` for a series of ``H``
hours, so a cut must explain more than chance does.  The cheapest cuts of all
are found, not only good ones.

Ticks are folded to one row per symbol and hour before any series meets in one
task.  So a task holds the hours of a series, however many ticks they had.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekit.functions.buckets import utc_hour

HOUR_SECONDS = 3600


def steady_spans(counts: np.ndarray) -> list[tuple[int, int, int]]:
    """The cheapest spans of an hourly series as ``(first, end, ticks)``, ``end`` excluded.

    Of equally cheap cuts the fewest win, then those with the earlier first
    difference.  A cut inside a run of equal counts is never cheapest, so only
    the borders of such runs are tried.  An end that is dearer than cutting
    at the present border stays so for every earlier start, and is dropped.
    """
    hours = len(counts)
    borders = np.concatenate([[0], np.flatnonzero(np.diff(counts)) + 1, [hours]])
    before = np.concatenate([[0], np.cumsum(counts)])[borders]
    total, penalty = int(before[-1]), 3 * math.log(hours)
    if not total:
        return [(0, hours, 0)]
    usual = total / hours
    last = len(borders) - 1
    best, spans, following = np.zeros(last + 1), np.zeros(last + 1, dtype=int), np.zeros(last + 1, dtype=int)
    ends = np.array([last])
    for start in range(last - 1, -1, -1):
        n, h = before[ends] - before[start], borders[ends] - borders[start]
        # Rates relative to the usual one shift all sums alike and keep them small.
        rest = best[ends] - n * np.log(np.maximum(n, 1) / (h * usual))
        least = rest.min()
        slack = 1e-9 + 1e-12 * abs(least)
        ties = ends[rest <= least + slack]
        chosen = ties[np.lexsort((ties, spans[ties]))[0]]
        best[start], spans[start], following[start] = least + penalty, spans[chosen] + 1, chosen
        ends = np.append(ends[rest <= best[start] + slack], start)
    found, start = [], 0
    while start < last:
        end = following[start]
        found.append((int(borders[start]), int(borders[end]), int(before[end] - before[start])))
        start = end
    return found


def _series_spans(series: pd.DataFrame) -> pd.DataFrame:
    first, last = int(series["first"].iloc[0]), int(series["last"].iloc[0])
    counts = np.zeros((last - first) // HOUR_SECONDS + 1, dtype=np.int64)
    counts[((series["hour"] - first) // HOUR_SECONDS).to_numpy()] = series["ticks"].to_numpy()
    spans = pd.DataFrame(steady_spans(counts), columns=["start", "end", "ticks"])
    return pd.DataFrame(
        {
            "symbol": series["symbol"].iloc[0],
            "first": first + spans["start"] * HOUR_SECONDS,
            "last": first + (spans["end"] - 1) * HOUR_SECONDS,
            "ticks": spans["ticks"],
        }
    )


def level_shifts(ticks: DataFrame) -> DataFrame:
    """Spans of steady hourly volume: ``symbol, first_hour, last_hour, ticks, per_hour``.

    One series for each exact symbol, and one with a NULL symbol for all rows
    together.  Every series lasts from the first to the last hour that has any
    row; hours without ticks count as 0.  A steady series has one span.  Rows
    without ``created_at`` are left out, repeated rows count each time, and no
    rows give no spans.
    """
    hour = F.unix_seconds(utc_hour("created_at"))
    timed = ticks.where("created_at IS NOT NULL")
    ends = timed.agg(F.min(hour).alias("first"), F.max(hour).alias("last"))
    hourly = timed.groupBy("symbol", hour.alias("hour")).agg(F.count("*").alias("ticks"))
    # Every count belongs to the series of all rows too, and one without a symbol to that series alone.
    owners = F.explode(F.array_distinct(F.array("symbol", F.lit(None).cast("string"))))
    counts = hourly.select(owners.alias("symbol"), "hour", "ticks").groupBy("symbol", "hour").agg(F.sum("ticks").alias("ticks"))
    series = counts.crossJoin(F.broadcast(ends))
    spans = series.groupBy("symbol").applyInPandas(_series_spans, "symbol string, first long, last long, ticks long")
    return spans.select(
        "symbol",
        F.timestamp_seconds("first").alias("first_hour"),
        F.timestamp_seconds("last").alias("last_hour"),
        "ticks",
        (F.col("ticks") * HOUR_SECONDS / (F.col("last") - F.col("first") + HOUR_SECONDS)).alias("per_hour"),
    )
