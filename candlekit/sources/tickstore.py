"""An append-only table whose appends are idempotent.

Each append is a *load*, written to its own folder ``load_id=<id>``.  Writing
the same load again (a retried task, a replayed micro-batch, a rerun after a
restart) replaces that folder wholly, also when the load has become smaller
or empty, while every other load stays untouched.
Duplicate rows inside or across loads are kept: the tick table is
append-only and never deduplicated by value.

A tick table consists of the loads that its log ``<name>_counts`` names.  A
load gets its log entry, one small file, once its rows are written and
counted, so a half-written load is never read.  ``fold_loads`` rewrites many
loads as one whose entry names the loads it stands for; from then on readers
take the new load instead.  A load that was folded stays so: writing it again
changes nothing.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlekit.functions.buckets import utc_date
from candlekit.sources.files import exists, note_made
from candlekit.sources.tables import table_path

LOAD_COLUMN = "load_id"


def new_load_id() -> str:
    """A load id that no other load has."""
    return uuid.uuid4().hex


def load_path(root: str, name: str, load_id: str) -> str:
    return f"{table_path(root, name)}/{LOAD_COLUMN}={quote(str(load_id), safe='')}"


def append_load(df: DataFrame, root: str, name: str, load_id: str, options: dict[str, int] | None = None) -> str:
    """Write ``df`` as load ``load_id`` of table ``name``, with Parquet ``options``; rewriting a load replaces it."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").options(**options or {})
    writer.parquet(load_path(root, name, load_id))
    return table_path(root, name)


def read_loads(
    spark: SparkSession, root: str, name: str, schema: T.StructType, load_id: str | None = None
) -> DataFrame:
    """Every row of every load (or of load ``load_id`` only), with the declared columns."""
    full = T.StructType(list(schema.fields) + [T.StructField(LOAD_COLUMN, T.StringType())])
    df = spark.read.schema(full).parquet(table_path(root, name))
    if load_id is not None:
        df = df.where(F.col(LOAD_COLUMN) == load_id)
    return df.select(*schema.fieldNames())


TICK_DATE = "tick_date"

# One entry per load of a tick table: its rows, its latest tick time, the loads it stands for, and when it was written.
LOAD_COUNTS = T.StructType(
    [
        T.StructField("rows", T.LongType()),
        T.StructField("latest", T.TimestampType()),
        T.StructField("folds", T.ArrayType(T.StringType())),
        T.StructField("written_at", T.TimestampType()),
    ]
)


def _write_ticks(df: DataFrame, path: str) -> tuple[int, datetime | None]:
    """Write ticks partitioned by UTC ``tick_date``; their number and latest time, observed on the way."""
    seen = Observation()
    (
        df.withColumn(TICK_DATE, utc_date("created_at"))
        .hint("rebalance", TICK_DATE)
        .observe(seen, F.count(F.lit(1)).alias("rows"), F.max("created_at").alias("latest"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(TICK_DATE)
        .parquet(path)
    )
    return seen.get.get("rows", 0), seen.get.get("latest")


def _log_load(spark: SparkSession, root: str, name: str, load_id: str, rows: int, latest: datetime | None, folds: list[str]) -> None:
    # Literals instead of rows from Python: those would start Python workers for every load.
    values = [F.lit(rows), F.lit(latest), F.array(*map(F.lit, folds)), F.current_timestamp()]
    entry = spark.range(1, numPartitions=1).select(*[v.cast(f.dataType).alias(f.name) for v, f in zip(values, LOAD_COUNTS, strict=True)])
    append_load(entry, root, f"{name}_counts", load_id)
    note_made(load_path(root, f"{name}_counts", load_id))


def append_ticks(df: DataFrame, root: str, load_id: str, name: str = "ticks") -> str:
    """Write ticks as load ``load_id``, partitioned by UTC ``tick_date`` within the load.

    Readers that need only some days prune to them by ``tick_date``.  Rows are
    clustered by date before they are written: small dates get one file, a
    large date is written by several tasks.
    """
    rows, latest = _write_ticks(df, note_made(load_path(root, name, load_id)))
    _log_load(df.sparkSession, root, name, load_id, rows, latest, [])
    return table_path(root, name)


class LoadLog(NamedTuple):
    """All log entries by load id, those the table consists of, and the load that every folded one went into."""

    entries: dict[str, Row]
    live: dict[str, Row]
    folded_into: dict[str, str]


def load_log(spark: SparkSession, root: str, name: str = "ticks") -> LoadLog:
    """The state of a tick table.  The log has one row per load.

    Of two foldings that ran at the same time and share a load, the first one counts and the other is void, so no
    row is lost or doubled.
    """
    path = table_path(root, f"{name}_counts")
    if not exists(spark, path):
        return LoadLog({}, {}, {})
    full = T.StructType([*LOAD_COUNTS.fields, T.StructField(LOAD_COLUMN, T.StringType())])
    entries = {e[LOAD_COLUMN]: e for e in spark.read.schema(full).parquet(path).collect()}
    live, folded = dict(entries), {}
    for entry in sorted((e for e in entries.values() if e.folds), key=lambda e: (e.written_at, e[LOAD_COLUMN])):
        into = entry[LOAD_COLUMN]
        if folded.keys().isdisjoint(entry.folds):
            folded.update(dict.fromkeys(entry.folds, into))
        else:
            live.pop(into)
    return LoadLog(entries, {i: e for i, e in live.items() if i not in folded}, folded)


def read_load_counts(spark: SparkSession, root: str, name: str = "ticks") -> DataFrame:
    """Row count and latest tick time of every load that tick table ``name`` consists of."""
    live = load_log(spark, root, name).live.values()
    return spark.createDataFrame([(e.rows, e.latest) for e in live], T.StructType(LOAD_COUNTS.fields[:2]))


def read_ticks(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    name: str = "ticks",
    with_date: bool = False,
    load_id: str | None = None,
    load_ids: list[str] | None = None,
    with_load: bool = False,
) -> DataFrame:
    """Ticks of every load that the table consists of, or only of ``load_id`` or ``load_ids``.

    With ``with_date`` the ``tick_date`` partition column is kept, so callers
    can prune to the days they need, and with ``with_load`` the ``load_id``.
    A table without loads is empty.
    """
    full = T.StructType([*schema.fields, T.StructField(TICK_DATE, T.DateType()), T.StructField(LOAD_COLUMN, T.StringType())])
    if load_ids is None:
        load_ids = list(load_log(spark, root, name).live) if load_id is None else [load_id]
    if load_ids:
        paths = [load_path(root, name, i) for i in load_ids]
        df = spark.read.schema(full).option("basePath", table_path(root, name)).parquet(*paths)
    else:
        df = spark.createDataFrame([], full)
    return df.select(*schema.fieldNames(), *([TICK_DATE] if with_date else []), *([LOAD_COLUMN] if with_load else []))


def small_loads(rows: dict[str, int]) -> list[str]:
    """The loads worth folding together: each holds at most as many rows as all smaller ones together.

    So a row is rewritten only when its load at least doubles, and large loads stay as they are.
    """
    chosen, total, ordered = 0, 0, sorted(rows, key=lambda i: (rows[i], i))
    for place, load in enumerate(ordered):
        if place and rows[load] <= total:
            chosen = place + 1
        total += rows[load]
    return ordered[:chosen]


def replace_loads(ticks: DataFrame, root: str, load_ids: list[str], load_id: str, n_rows: int, name: str = "ticks") -> None:
    """Write ``ticks`` as load ``load_id``, which readers take instead of ``load_ids`` once it holds ``n_rows`` rows."""
    rows, latest = _write_ticks(ticks, note_made(load_path(root, name, load_id)))
    if rows != n_rows:
        raise RuntimeError(f"load {load_id} has {rows} rows instead of {n_rows}; the loads it was to replace stay in use")
    _log_load(ticks.sparkSession, root, name, load_id, rows, latest, load_ids)


def fold_loads(spark: SparkSession, root: str, schema: T.StructType, name: str = "ticks") -> str | None:
    """Rewrite the small loads of a tick table as one load; its id, or None where there is nothing to gain.

    Loads appended meanwhile stay beside it.
    """
    live = load_log(spark, root, name).live
    chosen = small_loads({i: e.rows for i, e in live.items()})
    if not chosen:
        return None
    load_id = f"fold-{new_load_id()}"
    replace_loads(read_ticks(spark, root, schema, name, load_ids=chosen), root, chosen, load_id, sum(live[i].rows for i in chosen), name)
    return load_id


def unused_loads(spark: SparkSession, root: str, folded_before: datetime, name: str = "ticks") -> list[str]:
    """Folders of loads that were folded into others before the given time."""
    log = load_log(spark, root, name)
    old = [i for i, into in log.folded_into.items() if i in log.entries and log.entries[into].written_at <= folded_before]
    # The log entry of a load that stands for others must stay; it keeps those from coming back.
    return [load_path(root, table, i) for i in old for table in (name, f"{name}_counts") if table == name or not log.entries[i].folds]
