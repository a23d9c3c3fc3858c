"""Keeping the stores in shape: upkeep for a refresh loop, repair from the landed responses, and retraction of ticks."""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlekit.functions.buckets import TIMEFRAMES, utc_date
from candlekit.operators import quotes
from candlekit.operators.candles import ohlc_all
from candlekit.plans.refresh import (
    CANDLE_COUNTS,
    CANDLE_COUNTS_SCHEMA,
    CANDLE_STORE,
    CANDLE_STORE_SCHEMA,
    collect_touched_dates,
    published_candle_sets,
    read_candle_store,
    read_dated_candle_store,
    rebuild_candle_store,
    seed_tick_store,
    store_ticks,
    ticks_for_label_dates,
    update_candle_store,
)
from candlekit.plans.store_checks import count_both, differing_label_dates
from candlekit.sources.files import remove_made
from candlekit.sources.schemas import ARCHIVE_TICKS, STORED_CANDLES, TICKS
from candlekit.sources.tables import overwrite_partitions, overwrite_table, read_table, table_path
from candlekit.sources.tickstore import (
    LOAD_COLUMN,
    append_load,
    append_ticks,
    fold_loads,
    load_log,
    read_loads,
    read_ticks,
    replace_loads,
    unused_loads,
)
from candlekit.sources.workspace import run_dir

# --- upkeep --------------------------------------------------------------------------------


def upkeep(spark: SparkSession, store_root: str, keep: timedelta = timedelta(days=1)) -> list[str]:
    """Fold the tick store's small loads and retire what nobody reads any more.

    Superseded candle sets and folded tick loads stay readable for the time
    ``keep``.  After that those made by this process are removed.  Folders
    that other processes made are never touched: their paths are returned, so
    that whoever runs the storage can remove them.  The current candle set and
    every stored tick stay.
    """
    fold_loads(spark, store_root, TICKS)
    before = datetime.now() - keep
    sets = published_candle_sets(spark, store_root)
    superseded = [old.path for old, new in zip(sets, sets[1:], strict=False) if new.published_at <= before]
    return [path for path in superseded + unused_loads(spark, store_root, before) if not remove_made(spark, path)]


# --- repair --------------------------------------------------------------------------------

QUARANTINE = "quarantine"
QUARANTINED_TICKS = T.StructType([*ARCHIVE_TICKS.fields, T.StructField("reason", T.StringType())])


def repeated(rows: DataFrame, times: Column) -> DataFrame:
    """Every row as often as ``times`` says, also not at all.  Long repeats are made in pieces."""
    piece = 10_000
    columns = rows.columns
    pieces = rows.withColumn("_n", times.cast("long")).where("_n > 0").withColumn("_piece", F.explode(F.expr(f"sequence(0, (_n - 1) div {piece})")))
    last = F.least(F.lit(piece), F.col("_n") - F.col("_piece") * piece)
    return pieces.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), last))).select(columns)


def _same(a: DataFrame, b: DataFrame) -> Column:
    same = F.lit(True)
    for name in TICKS.fieldNames():
        same = same & a[name].eqNullSafe(b[name])
    return same


def repair_ticks(spark: SparkSession, expected: DataFrame, store_root: str) -> bool:
    """Make the tick store hold exactly the ``expected`` ticks, each as often; whether anything had to change.

    Equal ticks are numbered in the order they were loaded.  Those beyond the
    expected number go to table ``quarantine``, with the reason ``surplus``, or
    ``unexplained`` when none is expected.  Lost ticks are added.  Only loads
    that hold a tick too many are rewritten, and readers see the repaired
    store at once or not at all.
    """
    log = load_log(spark, store_root)
    stored = read_ticks(spark, store_root, ARCHIVE_TICKS)
    repair_id = f"repair-{zlib.crc32(','.join(sorted(log.live)).encode()):08x}"
    count_both(expected, stored.select(*TICKS.fieldNames())).where("expected <> stored").write.mode("overwrite").parquet(
        table_path(store_root, f"{repair_id}-differences")
    )
    differences = spark.read.parquet(table_path(store_root, f"{repair_id}-differences"))
    n_lost, n_surplus = differences.agg(
        *[F.coalesce(F.sum(F.greatest(F.expr(d), F.lit(0))), F.lit(0)) for d in ("expected - stored", "stored - expected")]
    ).first()
    if not n_lost + n_surplus:
        return False
    lost = repeated(differences.withColumn("loaded_at", F.current_timestamp()), F.col("expected") - F.col("stored"))
    lost = lost.select(*ARCHIVE_TICKS.fieldNames())
    if not n_surplus:
        append_ticks(lost, store_root, repair_id)
        return True

    many = differences.where("stored > expected").drop("stored")
    marked = read_ticks(spark, store_root, TICKS, with_load=True)
    touched = [r[0] for r in marked.join(many, _same(marked, many), "left_semi").select(LOAD_COLUMN).distinct().collect()]
    rows = read_ticks(spark, store_root, ARCHIVE_TICKS, load_ids=touched)
    doubtful = rows.join(many, _same(rows, many)).select(*[rows[c] for c in ARCHIVE_TICKS.fieldNames()], "expected")
    copies = doubtful.groupBy(*ARCHIVE_TICKS.fieldNames(), "expected").agg(F.count("*").alias("n"))
    earlier = W.partitionBy(*TICKS.fieldNames()).orderBy("loaded_at").rowsBetween(W.unboundedPreceding, -1)
    left = F.greatest(F.col("expected") - F.coalesce(F.sum("n").over(earlier), F.lit(0)), F.lit(0))
    copies = copies.withColumn("kept", F.least("n", left))
    surplus = repeated(copies.withColumn("reason", F.expr("if(expected = 0, 'unexplained', 'surplus')")), F.col("n") - F.col("kept"))
    append_load(surplus.select(*QUARANTINED_TICKS.fieldNames()), store_root, QUARANTINE, repair_id)
    good = rows.join(many, _same(rows, many), "left_anti")
    kept = repeated(copies, F.col("kept")).select(*ARCHIVE_TICKS.fieldNames())
    n_rows = sum(log.live[i].rows for i in touched) - n_surplus + n_lost
    replace_loads(good.unionByName(kept).unionByName(lost), store_root, touched, repair_id, n_rows)
    return True


def _empty_partitions(spark: SparkSession, store_root: str, partitions: Iterable[tuple[str, date]]) -> None:
    """Leave no candles in the given (timeframe, label date) partitions."""
    nothing = spark.createDataFrame([], CANDLE_STORE_SCHEMA).drop("label_date", "timeframe")
    for timeframe, day in partitions:
        path = f"{table_path(store_root, CANDLE_STORE)}/label_date={day}/timeframe={timeframe}"
        nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def repair_candles(spark: SparkSession, ticks: DataFrame, store_root: str) -> list[tuple[str, date]]:
    """Make the candle store equal a rebuild from ``ticks``; the (timeframe, label date) partitions rewritten.

    All other partitions keep their files.  ``ticks`` may carry the tick
    store's ``tick_date``, so that only the days concerned are read again.
    """
    stored = read_dated_candle_store(spark, store_root)
    wrong = [tuple(r) for r in differing_label_dates(stored, ticks).select("timeframe", "label_date").collect()]
    if not wrong:
        return []
    named = F.concat_ws(" ", "timeframe", "label_date").isin([f"{timeframe} {day}" for timeframe, day in wrong])
    rebuilt = ohlc_all(ticks_for_label_dates(ticks, sorted({day for _, day in wrong})), times=True)
    rebuilt = rebuilt.withColumn("label_date", utc_date("timestamp")).where(named)
    keys = ["label_date", "timeframe"]
    overwrite_partitions(rebuilt.repartition(*keys), store_root, CANDLE_STORE, keys)
    # A partition that no tick explains gets no rows above.
    filled = {tuple(r) for r in rebuilt.select("timeframe", "label_date").distinct().collect()}
    _empty_partitions(spark, store_root, set(wrong) - filled)
    counts = read_dated_candle_store(spark, store_root).groupBy(*keys).agg(F.count("*").alias("candles"))
    overwrite_table(counts, store_root, CANDLE_COUNTS, ["label_date"])
    return wrong


def store_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair a copy of the archived ticks and candles from the archived responses; the whole candle store afterwards."""
    store_root = run_dir(spark, "store_repair")
    append_ticks(read_table(spark, tables_dir, "archive_ticks"), store_root, "archive")
    candles = read_table(spark, tables_dir, "archive_candles")
    for name in ("open_time", "close_time"):
        candles = candles.withColumn(name, F.lit(None).cast("timestamp"))
    overwrite_table(candles.repartition("label_date", "timeframe"), store_root, CANDLE_STORE, ["label_date", "timeframe"])
    responses = read_table(spark, tables_dir, "archive_payloads").dropDuplicates(["payload_id"])
    repair_ticks(spark, quotes.decode_ticks(responses), store_root)
    repair_candles(spark, read_ticks(spark, store_root, TICKS, with_date=True), store_root)
    return read_dated_candle_store(spark, store_root).select(*STORED_CANDLES.fieldNames())


# --- retraction ----------------------------------------------------------------------------

RETRACTED = "retracted"
#: How many copies of a tick a load held, and how many of them were taken out.
RETRACTED_TICKS = T.StructType(
    [*TICKS.fields, T.StructField("held_by", T.StringType()), T.StructField("copies", T.LongType()), T.StructField("taken", T.LongType())]
)
UNMATCHED = "unmatched_retractions"
UNMATCHED_TICKS = T.StructType([*TICKS.fields, T.StructField("unmatched", T.LongType())])


def _take_out(spark: SparkSession, retractions: DataFrame, store_root: str, retraction_id: str) -> None:
    """Replace the loads that hold retracted ticks by one load without them, and list what was and wasn't found."""
    names = TICKS.fieldNames()
    asked = retractions.groupBy(*names).agg(F.count("*").alias("asked"))
    stored = read_ticks(spark, store_root, TICKS, with_load=True)
    held = stored.join(asked, _same(stored, asked)).select(*[stored[c] for c in names], F.col(LOAD_COLUMN).alias("held_by"), "asked")
    held = held.groupBy(*names, "held_by", "asked").agg(F.count("*").alias("copies"))
    earlier = W.partitionBy(*names).orderBy("held_by").rowsBetween(W.unboundedPreceding, -1)
    left = F.greatest(F.col("asked") - F.coalesce(F.sum("copies").over(earlier), F.lit(0)), F.lit(0))
    append_load(held.withColumn("taken", F.least("copies", left)).drop("asked"), store_root, RETRACTED, retraction_id)

    found = read_loads(spark, store_root, RETRACTED, RETRACTED_TICKS, retraction_id)
    taken = found.groupBy(*names).agg(F.sum("taken").alias("taken"))
    missing = F.col("asked") - F.coalesce("taken", F.lit(0))
    unmatched = asked.join(taken, _same(asked, taken), "left").select(*[asked[c] for c in names], missing.alias("unmatched"))
    append_load(unmatched.where("unmatched > 0"), store_root, UNMATCHED, retraction_id)

    touched = {r.held_by: r.n for r in found.where("taken > 0").groupBy("held_by").agg(F.sum("taken").alias("n")).collect()}
    if touched:
        copies = found.where(F.col("held_by").isin(list(touched)))
        rows = read_ticks(spark, store_root, TICKS, load_ids=list(touched))
        others = rows.join(copies, _same(rows, copies), "left_anti")
        kept = repeated(copies, F.col("copies") - F.col("taken")).select(*names)
        live = load_log(spark, store_root).live
        n_rows = sum(live[i].rows - n for i, n in touched.items())
        replace_loads(others.unionByName(kept), store_root, list(touched), retraction_id, n_rows)


def retract_ticks(spark: SparkSession, retractions: DataFrame, store_root: str, retraction_id: str) -> list[date]:
    """Take wrongly delivered ticks out of the tick store and correct the BTC candles they had touched.

    Each row of ``retractions`` takes out one equal tick, if one is left; NULL
    equals NULL and NaN equals NaN.  Table ``retracted`` lists the ticks found,
    ``unmatched_retractions`` those that the store didn't hold.  Only loads
    that held such ticks are rewritten, and only label dates that a retracted
    tick touches are recomputed.  Running the same ``retraction_id`` again,
    such as after a stop, takes nothing more out.  Returns the label dates.
    """
    if retraction_id not in load_log(spark, store_root).entries:
        _take_out(spark, retractions, store_root, retraction_id)
    taken = read_loads(spark, store_root, RETRACTED, RETRACTED_TICKS, retraction_id).where("taken > 0")
    dates = update_candle_store(spark, store_root, None, taken.select(*TICKS.fieldNames()), merge=False)
    if dates:
        ticks = ticks_for_label_dates(store_ticks(spark, store_root, with_date=True), dates)
        gone = [(timeframe, day) for day in set(dates) - set(collect_touched_dates(ticks)) for timeframe, _ in TIMEFRAMES]
        if gone:
            _empty_partitions(spark, store_root, gone)
            counts = spark.createDataFrame([(timeframe, 0, day) for timeframe, day in gone], CANDLE_COUNTS_SCHEMA)
            overwrite_partitions(counts, store_root, CANDLE_COUNTS, ["label_date"])
    return dates


def tick_retraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The BTC candles after the rows of ``tick_arrivals`` were taken out of a store holding ``ticks``."""
    store_root = run_dir(spark, "tick_retraction")
    seed_tick_store(read_table(spark, tables_dir, "ticks"), store_root)
    rebuild_candle_store(spark, store_root)
    retract_ticks(spark, read_table(spark, tables_dir, "tick_arrivals"), store_root, "retraction")
    return read_candle_store(spark, store_root)
