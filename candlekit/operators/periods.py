"""Candles of arbitrary periods from a tree of merged candles.

Ticks are folded into cells of five minutes, eight cells into the next larger
one, and so on.  Any period consists of a few whole cells of each size and of
ticks in the two smallest cells that it cuts.  So long periods cost little
more than short ones, and the tree is built once for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlekit.functions.ordering import earliest_value, latest_value
from candlekit.operators.candles import complete_ticks

CELL_SECONDS = 300
FANOUT = 8
#: Sizes of cells; the largest spans 19 years, and fewer than ``FANOUT`` of them have passed since 1970.
LEVELS = 8


def _merged() -> list[Column]:
    return [
        earliest_value("open", "open_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        latest_value("close", "close_time").alias("close"),
        F.min("open_time").alias("open_time"),
        F.max("close_time").alias("close_time"),
    ]


def _as_candles(ticks: DataFrame) -> DataFrame:
    """Every tick as a candle of its own."""
    return ticks.withColumns(
        {**{c: F.col("price") for c in ("open", "high", "low", "close")}, **{c: F.col("created_at") for c in ("open_time", "close_time")}}
    )


def _cell(time: str) -> Column:
    return F.floor(F.unix_seconds(time) / CELL_SECONDS)


def candle_tree(ticks: DataFrame) -> DataFrame:
    """Candles of all whole cells: ``symbol``, ``level``, ``cell`` (number since 1970), prices and their times."""
    cells = _as_candles(complete_ticks(ticks)).groupBy("symbol", _cell("created_at").alias("cell")).agg(*_merged())
    sizes = F.explode(F.array(*[F.struct(F.lit(k).alias("level"), F.lit(FANOUT**k).alias("size")) for k in range(LEVELS)]))
    return (
        cells.withColumn("_size", sizes)
        .groupBy("symbol", F.col("_size.level").alias("level"), F.floor(F.col("cell") / F.col("_size.size")).alias("cell"))
        .agg(*_merged())
    )


def _whole_cells(first: Column, end: Column) -> Column:
    """The largest cells that together make up the smallest cells from ``first`` up to but not including ``end``."""

    def run(level: int, low: Column, high: Column) -> Column:
        cells = F.when(low < high, F.sequence(low, high - 1)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(cells, lambda cell: F.struct(F.lit(level).alias("level"), cell.alias("cell")))

    parts = []
    for level in range(LEVELS):
        size = FANOUT**level
        low, high = F.ceil(first / size), F.floor(end / size)
        left = F.least(high, F.ceil(low / FANOUT) * FANOUT)
        parts += [run(level, low, left), run(level, F.greatest(F.floor(high / FANOUT) * FANOUT, left), high)]
    return F.flatten(F.array(*parts))


def period_candles(periods: DataFrame, tree: DataFrame, ticks: DataFrame) -> DataFrame:
    """The rows of ``periods`` that have ticks, with ``open``, ``high``, ``low`` and ``close``.

    ``periods`` have a ``symbol`` and last from ``since`` up to but not
    including ``until``.  Open is the price of the earliest tick, ties to the
    lowest; close that of the latest, ties to the highest.
    """
    keys = periods.columns
    micros = CELL_SECONDS * 1_000_000
    first, end = F.ceil(F.unix_micros("since") / micros), F.floor(F.unix_micros("until") / micros)
    periods = periods.where("since < until").withColumns({"_first": first, "_end": end})
    whole = periods.withColumn("_at", F.explode(_whole_cells(F.col("_first"), F.col("_end")))).select(*keys, "_at.level", "_at.cell")
    # The cells that the period's ends cut; ends that fall on a border cut none.
    cut = periods.select(*keys, F.explode(F.array_distinct(F.array(_cell("since"), _cell("until")))).alias("cell"), "_first", "_end")
    cut = cut.where("cell < _first OR cell >= _end").drop("_first", "_end")
    inside = (
        _as_candles(complete_ticks(ticks).withColumn("cell", _cell("created_at")))
        .join(cut, ["symbol", "cell"])
        .where("created_at >= since AND created_at < until")
    )
    prices = ["open", "high", "low", "close", "open_time", "close_time"]
    found = whole.join(tree, ["symbol", "level", "cell"]).select(*keys, *prices).unionByName(inside.select(*keys, *prices))
    return found.groupBy(*keys).agg(*_merged()).drop("open_time", "close_time")
