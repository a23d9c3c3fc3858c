"""Prices of every symbol in units of another one."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from candlekit.operators.candles import DEFAULT_SYMBOL, complete_ticks
from candlekit.sources.workspace import shared_dir

_PRICED = "symbol string, price double, created_at timestamp, rate double, part int"


def _with_last_rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give every tick the last rate before it in this partition, and add a row with the partition's last one."""
    part, last, schema = pa.scalar(TaskContext.get().partitionId(), pa.int32()), pa.scalar(None, pa.float64()), None
    for batch in batches:
        rate = pc.coalesce(pc.fill_null_forward(batch["rate"]), last)
        last = rate[-1] if len(rate) else last
        schema = batch.schema.append(pa.field("part", pa.int32()))
        columns = [*batch.columns[:-1], rate, pa.repeat(part, len(rate))]
        yield pa.RecordBatch.from_arrays(columns, schema=schema).filter(pc.is_valid(batch["symbol"]))
    if schema is not None:
        values = [*[None] * (len(schema) - 2), last.as_py(), part.as_py()]
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema, strict=True)], schema=schema)


def priced_in(ticks: DataFrame, base: str = DEFAULT_SYMBOL) -> DataFrame:
    """Ticks of all symbols but ``base``, each price divided by the rate of ``base`` at that moment.

    The rate is the latest usable price (finite and above zero) at or before
    the tick, ties to the highest, however old it is.  Ticks before the first
    rate are left out.

    Ticks and rates are put in order of time over all tasks.  Each task
    carries rates forward through its own stretch, and a stretch that begins
    without a rate takes the last one of those before it: one row per task.
    Every tick stays one row, and a busy moment spreads over several tasks.
    The ordered ticks are checkpointed, since both steps must see the same
    stretches.
    """
    is_rate = (F.col("symbol") == base) & (F.col("price") > 0) & (F.col("price") < float("inf"))
    rows = (
        complete_ticks(ticks)
        .where((F.col("symbol") != base) | is_rate)
        .select(
            F.when(F.col("symbol") != base, F.col("symbol")).alias("symbol"),
            "price",
            "created_at",
            F.when(F.col("symbol") == base, F.col("price")).alias("rate"),
        )
    )
    # Of equal times rates come first, the highest last; the row id parts rows that are equal in all.
    order = ["created_at", F.col("symbol").isNotNull(), "price", "_row"]
    ordered = rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    shared_dir(ticks.sparkSession)
    priced = ordered.drop("_row").mapInArrow(_with_last_rate, _PRICED).checkpoint()
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    carried = priced.where("symbol IS NULL").select("part", F.last("rate", ignorenulls=True).over(before).alias("carried"))
    rate = F.coalesce("rate", "carried")
    return (
        priced.where("symbol IS NOT NULL")
        .join(F.broadcast(carried), "part", "left")
        .where(rate.isNotNull())
        .select("symbol", (F.col("price") / rate).alias("price"), "created_at")
    )
