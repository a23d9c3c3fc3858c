"""Jobs over the tick table: profiles, quality checks, appends and compaction.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame; jobs that write put their tables into a fresh run folder
inside the session's shared checkpoint folder unless ``out_root`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlekit.functions.buckets import utc_date
from candlekit.operators import profiles
from candlekit.operators.anomalies import flag_price_anomalies
from candlekit.operators.joins import bounded_broadcast
from candlekit.operators.quotes import split_complete
from candlekit.sources.schemas import REJECTS, TICKS
from candlekit.sources.tables import append_table, read_table, table_path
from candlekit.sources.tickstore import append_load, append_ticks, new_load_id, read_loads, read_ticks
from candlekit.sources.workspace import run_dir


def _ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticks")


def latest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest known price of every exact symbol in the tick history."""
    return profiles.latest_prices(_ticks(spark, tables_dir))


def top_symbols_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, the ten symbols with most ticks."""
    return profiles.top_symbols_daily(_ticks(spark, tables_dir))


def duplicate_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick rows repeated by reruns and replays, with their number of copies."""
    return profiles.duplicate_ticks(_ticks(spark, tables_dir))


def tick_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily data-quality profile of the tick table."""
    return profiles.tick_quality_daily(_ticks(spark, tables_dir))


def poll_gaps(spark: SparkSession, tables_dir: str, symbol: str = "BTC", min_gap_seconds: float = 240) -> DataFrame:
    """Stretches longer than two poll intervals without a tick of ``symbol``."""
    return profiles.poll_gaps(_ticks(spark, tables_dir), symbol, min_gap_seconds)


def symbol_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols written inconsistently (case, outer spaces), which the exact filter drops."""
    return profiles.symbol_variants(_ticks(spark, tables_dir))


def symbol_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: first and last tick, tick count and active days."""
    return profiles.symbol_activity(_ticks(spark, tables_dir))


def approx_symbol_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct symbols ticking per UTC day."""
    return profiles.approx_symbol_cardinality(_ticks(spark, tables_dir))


def approx_daily_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 99th-percentile price per symbol and UTC day."""
    return profiles.approx_daily_price_quantiles(_ticks(spark, tables_dir))


def touched_label_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candle label dates that the delivery in ``tick_arrivals`` touches."""
    return profiles.touched_label_dates(read_table(spark, tables_dir, "tick_arrivals"))


def asset_symbol_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols held by several listed assets, with the tick rows carrying them.

    Tick counts are aggregated per symbol first (one partial state per
    symbol and task), then joined to the few conflicting symbols.
    """
    assets = read_table(spark, tables_dir, "watched_assets")
    conflicts = (
        assets.groupBy("symbol")
        .agg(
            F.array_sort(F.collect_list("asset_id")).alias("asset_ids"),
            F.max(F.col("watched").cast("int")).cast("boolean").alias("watched"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    # Conflicting symbols number at most the listed assets: broadcast them after
    # a size check, so ticks are filtered where they lie and never shuffled by symbol.
    shared = bounded_broadcast(conflicts.select("symbol"), max_rows=1_000_000)
    counts = (
        _ticks(spark, tables_dir)
        .join(shared, "symbol", "left_semi")
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("ticks"))
    )
    return conflicts.join(counts, "symbol", "left").select(
        "symbol", "asset_ids", "watched", F.coalesce(F.col("ticks"), F.lit(0)).cast("bigint").alias("ticks")
    )


def tick_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks whose price departs from its symbol's usual level (see ``operators.anomalies``)."""
    return flag_price_anomalies(_ticks(spark, tables_dir))


def append_delivery(
    spark: SparkSession,
    delivery: DataFrame,
    store_root: str,
    load_id: str,
) -> tuple[str, str]:
    """Append a delivery of ticks to the tick store by position; reject NULL-field rows.

    Complete rows go to ``ticks`` as load ``load_id`` (rewriting the same load
    replaces it, so a retried delivery is not stored twice); rows with a NULL
    field go to ``rejects`` as ``null_field``.  Duplicates are kept.
    """
    from candlekit.sources.tables import append_by_position

    positioned = append_by_position(delivery, TICKS)
    complete, rejects = split_complete(positioned)
    ticks_path = append_ticks(complete, store_root, load_id)
    rejects_path = append_load(rejects, store_root, "rejects", load_id)
    return ticks_path, rejects_path


def read_store_ticks(spark: SparkSession, store_root: str) -> DataFrame:
    return read_ticks(spark, store_root, TICKS)


def read_store_rejects(spark: SparkSession, store_root: str) -> DataFrame:
    return read_loads(spark, store_root, "rejects", REJECTS)


def tick_append(spark: SparkSession, store_root: str, delivery: DataFrame, load_id: str | None = None) -> DataFrame:
    """Append ``delivery`` to the tick store at ``store_root`` and return the whole table.

    Each call adds its rows, repeated deliveries too.  Pass a ``load_id`` to
    make retries of one delivery replace each other.
    """
    append_delivery(spark, delivery, store_root, load_id or new_load_id())
    return read_store_ticks(spark, store_root)


def compact_ticks(
    spark: SparkSession,
    ticks: DataFrame,
    out_root: str,
    rows_per_file: int = 5_000_000,
) -> DataFrame:
    """Rewrite ``ticks`` into table ``ticks_by_date`` partitioned by UTC ``tick_date``.

    Rows are range-partitioned on ``(tick_date, created_at, row id)``, so each task
    writes a time slice of one or two dates and files come out sorted by
    time (tight min/max statistics for later pruning); a hot date is spread
    over as many tasks as its size needs, never one.  The new layout is
    counted against the input before the job reports success: a mismatch
    raises and the caller keeps reading the old files.
    """
    dated = ticks.withColumn("tick_date", utc_date("created_at"))
    n_in = dated.count()
    path = f"{table_path(out_root, 'ticks_by_date')}/{new_load_id()}"  # earlier layouts stay readable
    # The row id breaks ties, so even one timestamp repeated across a third of
    # the table is cut into many ranges.  It is deterministic for a given scan,
    # so a retried stage partitions its rows the same way.
    (
        dated.withColumn("_row", F.monotonically_increasing_id())
        .repartitionByRange("tick_date", "created_at", "_row")
        .sortWithinPartitions("tick_date", "created_at")
        .drop("_row")
        .write.option("maxRecordsPerFile", rows_per_file)
        .partitionBy("tick_date")
        .parquet(path)
    )
    dated_schema = T.StructType(list(TICKS.fields) + [T.StructField("tick_date", T.DateType())])
    written = spark.read.schema(dated_schema).parquet(path)
    n_out = written.count()
    if n_out != n_in:
        raise RuntimeError(f"compacted table has {n_out} rows, source has {n_in}; old files must stay in use")
    logged = spark.createDataFrame([(path, n_out)], "layout string, rows long")
    append_table(logged.withColumn("compacted_at", F.current_timestamp()), out_root, "compaction_log")
    return written.select("symbol", "price", "created_at", "tick_date")


def current_tick_layout(spark: SparkSession, out_root: str, fallback: str) -> str:
    """Path readers should use for the tick table: the latest counted compaction, else ``fallback``.

    A compaction is logged only after its row count matched the source, so
    switching readers through this log retires the old files only once the
    new layout is complete.  The log has one row per compaction.
    """
    log = table_path(out_root, "compaction_log")
    try:
        rows = (
            spark.read.schema("layout string, rows long, compacted_at timestamp")
            .parquet(log)
            .orderBy(F.col("compacted_at").desc())
            .take(1)
        )
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return fallback
        raise
    return rows[0].layout if rows else fallback


def tick_compaction(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Compact the tick table into one partition per UTC tick date."""
    out_root = out_root or run_dir(spark, "tick_compaction")
    return compact_ticks(spark, _ticks(spark, tables_dir), out_root)


def tick_append_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tick table after appending the ``tick_arrivals`` delivery to a store holding ``ticks``."""
    store_root = run_dir(spark, "tick_append")
    append_ticks(_ticks(spark, tables_dir).select(*TICKS.fieldNames()), store_root, "initial")
    return tick_append(spark, store_root, read_table(spark, tables_dir, "tick_arrivals"), "arrivals")


# DuckDB SQL stating what the tick jobs return, over the tables registered as views.
_UTC_DATE = "(created_at AT TIME ZONE 'UTC')::DATE"

LATEST_PRICES_SQL = """
SELECT symbol, max_by(price, (created_at, price)) AS price, max(created_at) AS created_at
FROM ticks WHERE symbol IS NOT NULL AND price IS NOT NULL AND created_at IS NOT NULL
GROUP BY symbol
"""

TOP_SYMBOLS_DAILY_SQL = f"""
WITH c AS (
  SELECT {_UTC_DATE} AS tick_date, symbol, count(*) AS ticks FROM ticks
  WHERE symbol IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
)
SELECT tick_date, rank::INTEGER AS rank, symbol, ticks::BIGINT AS ticks FROM (
  SELECT *, row_number() OVER (PARTITION BY tick_date ORDER BY ticks DESC, symbol COLLATE "binary") AS rank FROM c
) WHERE rank <= 10
"""

DUPLICATE_TICKS_SQL = """
SELECT symbol, price, created_at, count(*)::BIGINT AS copies FROM ticks
GROUP BY symbol, price, created_at HAVING count(*) > 1
"""

TICK_QUALITY_DAILY_SQL = f"""
WITH g AS (
  SELECT {_UTC_DATE} AS tick_date, symbol, price, created_at, count(*) AS n FROM ticks GROUP BY ALL
)
SELECT tick_date,
       sum(n)::BIGINT AS "rows",
       coalesce(sum(n) FILTER (WHERE symbol IS NULL), 0)::BIGINT AS null_symbol,
       coalesce(sum(n) FILTER (WHERE price IS NULL), 0)::BIGINT AS null_price,
       coalesce(sum(n) FILTER (WHERE isnan(price)), 0)::BIGINT AS nan_price,
       coalesce(sum(n) FILTER (WHERE price = 0), 0)::BIGINT AS zero_price,
       (sum(n) - count(*))::BIGINT AS repeats,
       count(DISTINCT symbol)::BIGINT AS symbols
FROM g GROUP BY tick_date
"""

BTC_POLL_GAPS_SQL = """
WITH t AS (
  SELECT DISTINCT symbol, created_at FROM ticks
  WHERE symbol = 'BTC' AND created_at IS NOT NULL
), p AS (
  SELECT symbol, lag(created_at) OVER (PARTITION BY symbol ORDER BY created_at) AS gap_start,
         created_at AS gap_end FROM t
)
SELECT symbol, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 > 240
"""

SYMBOL_VARIANTS_SQL = r"""
WITH s AS (
  SELECT symbol, count(*)::BIGINT AS ticks,
         upper(regexp_replace(symbol, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g')) AS norm
  FROM ticks WHERE symbol IS NOT NULL GROUP BY symbol
)
SELECT symbol, norm, ticks FROM s
WHERE norm IN (SELECT norm FROM s GROUP BY norm HAVING count(*) > 1)
"""

ASSET_SYMBOL_CONFLICTS_SQL = """
WITH c AS (
  SELECT symbol, list_sort(list(asset_id)) AS asset_ids, bool_or(watched) AS watched
  FROM watched_assets GROUP BY symbol HAVING count(*) > 1
)
SELECT c.symbol, c.asset_ids, c.watched,
       (SELECT count(*) FROM ticks t WHERE t.symbol = c.symbol)::BIGINT AS ticks
FROM c
"""

SYMBOL_ACTIVITY_SQL = f"""
SELECT symbol, min(created_at) AS first_at, max(created_at) AS last_at, count(*)::BIGINT AS ticks,
       count(DISTINCT {_UTC_DATE})::BIGINT AS active_days
FROM ticks WHERE symbol IS NOT NULL AND created_at IS NOT NULL GROUP BY symbol
"""

TOUCHED_LABEL_DATES_SQL = """
SELECT (to_timestamp(epoch_us(created_at) // 1000000 + 450) AT TIME ZONE 'UTC')::DATE AS label_date,
       count(*)::BIGINT AS ticks, min(created_at) AS first_tick_at, max(created_at) AS last_tick_at
FROM tick_arrivals
WHERE symbol = 'BTC' AND price IS NOT NULL AND created_at IS NOT NULL
GROUP BY 1
"""

TICKS_AFTER_APPEND_SQL = """
SELECT symbol, price, created_at FROM ticks
UNION ALL
SELECT symbol, price, created_at FROM tick_arrivals
WHERE symbol IS NOT NULL AND price IS NOT NULL AND created_at IS NOT NULL
"""

TICKS_WITH_DATE_SQL = f"""
SELECT symbol, price, created_at, {_UTC_DATE} AS tick_date FROM ticks
"""

DELIVERED_LATEST_PRICES_SQL = LATEST_PRICES_SQL.replace(
    "FROM ticks", "FROM (SELECT * FROM ticks UNION ALL SELECT * FROM tick_arrivals)"
)
