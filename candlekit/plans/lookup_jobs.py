"""Looking up the whole history of a few symbols without reading the whole store.

The look-up store keeps ticks in the order of their symbols.  Parquet records
the least and greatest symbol of every row group and page, so a look-up reads
only the few that can hold the symbols asked for.  A delivery is added as a load
of its own, in the same order, and leaves all earlier files as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit.operators.quotes import split_complete
from candlekit.sources.schemas import TICKS
from candlekit.sources.tables import append_by_position, read_table
from candlekit.sources.tickstore import append_load, read_loads
from candlekit.sources.workspace import run_dir

LOOKUP = "ticks_by_symbol"
#: Rows of a page, the least that a look-up reads of a file.
PAGE_ROWS = 5_000

RARE_SYMBOLS = ("ÆTHR", "ĐOGEX", "ŁUNA2", "币安链", "BTC/USD")


def add_ticks(ticks: DataFrame, store_root: str, load_id: str) -> None:
    """File ``ticks`` by symbol as load ``load_id``; writing a load again replaces it.

    The time and a row number split symbols with very many ticks among tasks.
    """
    rows = ticks.select(*TICKS.fieldNames()).withColumn("_row", F.monotonically_increasing_id())
    ordered = rows.repartitionByRange("symbol", "created_at", "_row").sortWithinPartitions("symbol", "created_at").drop("_row")
    append_load(ordered, store_root, LOOKUP, load_id, {"parquet.page.row.count.limit": PAGE_ROWS})


def symbol_history(spark: SparkSession, store_root: str, symbols: Sequence[str]) -> DataFrame:
    """Every stored tick of exactly these symbols, as often as it is stored."""
    return read_loads(spark, store_root, LOOKUP, TICKS).where(F.col("symbol").isin(list(symbols)))


def symbol_lookup(spark: SparkSession, tables_dir: str, symbols: Sequence[str] = RARE_SYMBOLS, store_root: str | None = None) -> DataFrame:
    """The history of rarely quoted symbols from a store of ``ticks`` to which ``tick_arrivals`` were added."""
    store_root = store_root or run_dir(spark, "symbol_lookup")
    add_ticks(read_table(spark, tables_dir, "ticks"), store_root, "initial")
    delivered, _ = split_complete(append_by_position(read_table(spark, tables_dir, "tick_arrivals"), TICKS))
    add_ticks(delivered, store_root, "arrivals")
    return symbol_history(spark, store_root, symbols)


# DuckDB SQL stating what the look-up returns, over the tables registered as views.
RARE_SYMBOLS_SQL = f"""
SELECT * FROM (
  SELECT symbol, price, created_at FROM ticks
  UNION ALL
  SELECT symbol, price, created_at FROM tick_arrivals WHERE price IS NOT NULL AND created_at IS NOT NULL
) WHERE symbol IN {RARE_SYMBOLS}
"""
