"""Ingest jobs: landed quote responses to ticks, rejects and metric points.

Decoding happens once per job (``operators.quotes.decode_responses``); the
decoded frame is persisted while the job writes ticks, rejects and points
from it, so each response body is parsed once however many tables it feeds.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlekit.functions.buckets import to_second, utc_date, utc_hour, utc_literal
from candlekit.operators import quotes
from candlekit.operators.candles import DEFAULT_SYMBOL, ohlc_all
from candlekit.operators.metrics import DEFAULT_TAGS, flat_ingest_points, ingest_points
from candlekit.sources.schemas import REJECTS, TICKS
from candlekit.sources.tables import append_table, read_table, table_path
from candlekit.sources.tickstore import (
    LOAD_COLUMN,
    append_load,
    append_ticks,
    new_load_id,
    read_loads,
    read_ticks,
)
from candlekit.sources.workspace import run_dir
from candlekit.operators.joins import bounded_broadcast


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_payloads")


def payload_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses with their declared schema, every row kept, bodies untouched."""
    return _payloads(spark, tables_dir).select("payload_id", "body", "fetched_at")


def quote_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of every response's ``data`` object, good or bad."""
    return quotes.quote_entries(_payloads(spark, tables_dir))


def ingest_payloads(
    spark: SparkSession,
    payloads: DataFrame,
    store_root: str,
    load_id: str,
    tags=DEFAULT_TAGS,
) -> DataFrame:
    """Decode responses; append ticks, rejects and ``crypto_rows`` points as load ``load_id``.

    The three outputs go to tables ``ticks``, ``rejects`` and
    ``metric_points`` under ``store_root``.  Writing the same ``load_id``
    again replaces that load, so a retried ingest stores nothing twice.
    Returns the ticks of this load, read back.
    """
    decoded = quotes.keep_rejected_bodies(quotes.decode_responses(payloads)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_ticks(quotes.accepted_ticks(decoded), store_root, load_id)
        append_load(quotes.response_rejects(decoded), store_root, "rejects", load_id)
        append_load(ingest_points(quotes.ingest_counts(decoded), tags), store_root, "metric_points", load_id)
    finally:
        decoded.unpersist()
    return read_ticks(spark, store_root, TICKS, load_id=load_id)


def quote_ingest(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Ingest every landed response: ticks appended, rejects and row-count points written."""
    out_root = out_root or run_dir(spark, "quote_ingest")
    return ingest_payloads(spark, _payloads(spark, tables_dir), out_root, "quote_payloads")


def tick_rejects(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """All input that cannot be stored as ticks: bad responses and NULL-field delivered ticks."""
    out_root = out_root or run_dir(spark, "tick_rejects")
    decoded = quotes.decode_responses(_payloads(spark, tables_dir))
    _, null_rejects = quotes.split_complete(read_table(spark, tables_dir, "tick_arrivals"))
    rejects = quotes.response_rejects(decoded).unionByName(null_rejects)
    append_load(rejects, out_root, "rejects", new_load_id())
    return read_loads(spark, out_root, "rejects", REJECTS)


def watched_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset ids the polls request, as the decimal text used for keys in ``data``."""
    assets = read_table(spark, tables_dir, "watched_assets")
    return assets.where(F.col("watched")).select(
        F.col("asset_id").cast("string").alias("asset_key"), "asset_id", "symbol"
    )


_WATCHED_TICKS = "payload_id bigint, asset_id bigint, symbol string, price double, created_at timestamp"


def watched_asset_ticks(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Ticks of the watched asset ids only, as the quote request's id list would return.

    A response is judged on its kept records only.  Returns ``payload_id,
    asset_id, symbol, price, created_at``; ticks and rejects are written.
    The watched ids are what a poll names in its request, so they fit a list.
    """
    out_root = out_root or run_dir(spark, "watched_asset_ticks")
    ids = [r.asset_key for r in watched_ids(spark, tables_dir).select("asset_key").collect()]
    decoded = quotes.decode_responses(_payloads(spark, tables_dir))
    restricted = quotes.keep_rejected_bodies(quotes.restrict_to_id_list(decoded, ids))
    restricted = restricted.persist(StorageLevel.MEMORY_AND_DISK)
    load_id = new_load_id()
    try:
        ticks = quotes.accepted_ticks(restricted, keep=["payload_id", "asset_key"]).select(
            "payload_id", F.col("asset_key").cast("bigint").alias("asset_id"), "symbol", "price", "created_at"
        )
        append_table(ticks, out_root, "watched_ticks")
        append_ticks(ticks.select(*TICKS.fieldNames()), out_root, load_id)
        append_load(quotes.response_rejects(restricted), out_root, "rejects", load_id)
    finally:
        restricted.unpersist()
    return spark.read.schema(_WATCHED_TICKS).parquet(f"{out_root}/watched_ticks.parquet")


def ingest_row_count(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """One ``crypto_rows`` point per accepted response row, appended to the metric table.

    The points go to ``metric_points`` (measurement, tags, fields, time);
    the returned rows flatten them and keep the response's ``payload_id``.
    """
    out_root = out_root or run_dir(spark, "ingest_row_count")
    decoded = quotes.decode_responses(_payloads(spark, tables_dir)).drop("body")
    counts = quotes.ingest_counts(decoded).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_load(ingest_points(counts), out_root, "metric_points", new_load_id())
        append_table(flat_ingest_points(counts), out_root, "crypto_rows_points")
    finally:
        counts.unpersist()
    return spark.read.schema(
        "payload_id bigint, measurement string, host string, rows bigint, time timestamp"
    ).parquet(f"{out_root}/crypto_rows_points.parquet")


def ingest_rows_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch hour: responses, accepted, rejects by reason and ticks produced."""
    decoded = quotes.decode_responses(_payloads(spark, tables_dir))
    accepted = F.col("status") == quotes.ACCEPTED
    return decoded.groupBy(utc_hour("fetched_at").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"),
        F.sum(accepted.cast("int")).cast("bigint").alias("accepted"),
        F.sum((F.col("status") == quotes.NO_DATA).cast("int")).cast("bigint").alias("no_data"),
        F.sum((F.col("status") == quotes.BAD_QUOTE).cast("int")).cast("bigint").alias("bad_quote"),
        F.sum(F.when(accepted, F.size("data")).otherwise(0)).cast("bigint").alias("ticks"),
    )


def payload_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch date: responses, how many landed over an hour or a day late, and the worst delay."""
    p = _payloads(spark, tables_dir)
    delay = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000.0)
    return (
        p.select(utc_date("fetched_at").alias("fetch_date"), delay.alias("delay"))
        .groupBy("fetch_date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("responses"),
            F.sum((F.col("delay") > 3600).cast("int")).cast("bigint").alias("over_1h"),
            F.sum((F.col("delay") > 86400).cast("int")).cast("bigint").alias("over_1d"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


# One row per response ever merged: its status, its ticks, and its body when it was rejected.
MERGED = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("raw", T.StringType()),
        T.StructField("ticks", T.ArrayType(TICKS)),
    ]
)


def merge_by_payload(spark: SparkSession, payloads: DataFrame, store_root: str) -> DataFrame:
    """Idempotent ingest keyed by ``payload_id``: known ids add nothing.

    New responses are decoded and written, with status and ticks, to table
    ``merged_payloads`` in one commit; that table also tells which ids are
    known.  Their ticks, rejects and row-count points then go to the stores
    under the same load id.  A run that stops between the two leaves loads that the next run stores, so
    each id counts once however often and with whatever input it is repeated.
    Returns ``payload_id`` and the tick columns of all merged responses.
    """
    known = _merged(spark, store_root)
    fresh = payloads.join(known.select("payload_id"), "payload_id", "left_anti").dropDuplicates(["payload_id"])
    decoded = quotes.decode_responses(fresh)
    tick = lambda _, rec: F.struct(
        quotes.record_symbol(rec).alias("symbol"),
        quotes.record_price(rec).alias("price"),
        to_second("fetched_at").alias("created_at"),
    )
    accepted = F.col("status") == quotes.ACCEPTED
    ticks = F.map_values(F.transform_values("data", tick))
    merged = decoded.select(
        "payload_id",
        "fetched_at",
        "status",
        F.when(~accepted, F.col("body")).alias("raw"),
        F.when(accepted, ticks).alias("ticks"),
    )
    append_load(merged, store_root, "merged_payloads", new_load_id())
    merged = _merged(spark, store_root)
    stored = _loads(spark, store_root, "ticks_counts", T.StructType([]))
    for (load_id,) in merged.select(LOAD_COLUMN).distinct().join(stored, LOAD_COLUMN, "left_anti").collect():
        part = merged.where(F.col(LOAD_COLUMN) == load_id)
        counts = part.where(accepted).select("payload_id", F.size("ticks").cast("bigint").alias("rows"), to_second("fetched_at").alias("time"))
        append_load(_rejects(part), store_root, "rejects", load_id)
        append_load(ingest_points(counts), store_root, "metric_points", load_id)
        append_ticks(part.select(F.inline("ticks")), store_root, load_id)  # last, since it marks the load as stored
    return merged.select("payload_id", F.inline("ticks"))


def merged_rejects(spark: SparkSession, store_root: str) -> DataFrame:
    """One reject per merged response that could not be used."""
    return _rejects(_merged(spark, store_root))


def _rejects(merged: DataFrame) -> DataFrame:
    rejected = merged.where(F.col("status") != quotes.ACCEPTED)
    return rejected.select("payload_id", "raw", "fetched_at", F.col("status").alias("reason"))


def _merged(spark: SparkSession, store_root: str) -> DataFrame:
    return _loads(spark, store_root, "merged_payloads", MERGED)


def _loads(spark: SparkSession, store_root: str, name: str, schema: T.StructType) -> DataFrame:
    """Rows of table ``name`` with their load id; none when it doesn't exist yet."""
    full = T.StructType([*schema.fields, T.StructField(LOAD_COLUMN, T.StringType())])
    try:
        return spark.read.schema(full).parquet(table_path(store_root, name))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def ingest_upsert_by_payload(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Ingest the landed responses twice by payload id; the second pass adds nothing."""
    out_root = out_root or run_dir(spark, "ingest_upsert_by_payload")
    payloads = _payloads(spark, tables_dir)
    merge_by_payload(spark, payloads, out_root)
    return merge_by_payload(spark, payloads, out_root)


def watched_asset_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per watched asset: how many response rows quoted it, and when last.

    Keys are taken from every response whose ``data`` is an object, accepted
    or not; a key repeated inside one response counts once for it.
    """
    decoded = quotes.decode_responses(_payloads(spark, tables_dir))
    keys = decoded.where(F.col("data").isNotNull()).select(
        "fetched_at", F.explode(F.array_distinct(F.map_keys("data"))).alias("asset_key")
    )
    watched = watched_ids(spark, tables_dir)
    hits = keys.join(bounded_broadcast(watched.select("asset_key"), max_rows=1_000_000), "asset_key", "left_semi")
    per_asset = hits.groupBy("asset_key").agg(
        F.count(F.lit(1)).alias("quotes"), F.max("fetched_at").alias("last_quoted_at")
    )
    return watched.join(per_asset, "asset_key", "left").select(
        "asset_id",
        "symbol",
        F.coalesce(F.col("quotes"), F.lit(0)).cast("bigint").alias("quotes"),
        "last_quoted_at",
    )


def asset_id_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-timeframe candles per asset key of the responses, so shared symbols never mix."""
    decoded = quotes.decode_responses(_payloads(spark, tables_dir))
    ticks = quotes.accepted_ticks(decoded, keep=["asset_key"])
    return ohlc_all(ticks, symbol=None, key="asset_key")


DEFAULT_AS_OF = datetime(2024, 3, 10, 0, 0, 0)


def candles_as_of(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    symbol: str = DEFAULT_SYMBOL,
) -> DataFrame:
    """BTC candles as they stood at ``as_of`` (UTC), from responses landed by then."""
    landed = _payloads(spark, tables_dir).where(
        F.col("landed_at") <= utc_literal(as_of)
    )
    return ohlc_all(quotes.decode_ticks(landed), symbol)


# DuckDB SQL stating what the payload jobs return, over the tables registered as views.
PAYLOAD_SCAN_SQL = "SELECT payload_id, body, fetched_at FROM quote_payloads"

PAYLOAD_LATENESS_SQL = """
WITH d AS (
  SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_date,
         (epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000.0 AS delay
  FROM quote_payloads
)
SELECT fetch_date, count(*)::BIGINT AS responses,
       count(*) FILTER (WHERE delay > 3600)::BIGINT AS over_1h,
       count(*) FILTER (WHERE delay > 86400)::BIGINT AS over_1d,
       max(delay) AS max_delay_seconds
FROM d GROUP BY fetch_date
"""
