"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets.

Timestamps compare as epoch microseconds, dates as ISO text, floats exactly
with NaN equal to NaN, lists element by element.
"""

from __future__ import annotations

import collections
import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("ticks", "tick_arrivals", "quote_payloads", "watched_assets", "events", "archive_ticks")


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> collections.Counter:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return collections.Counter(tuple(_norm(v) for v in r) for r in df.select(*cols).collect())


def duck_rows(tables_dir: str, sql: str, columns: list[str]) -> collections.Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    con.execute(f"CREATE TEMP TABLE result AS {sql}")
    described = {r[0]: r[1] for r in con.execute("DESCRIBE result").fetchall()}
    exprs = []
    for c in columns:
        kind = described[c]
        if kind.startswith("TIMESTAMP"):
            exprs.append(f'epoch_us("{c}")')
        elif kind == "DATE":
            exprs.append(f'strftime("{c}", \'%Y-%m-%d\')')
        else:
            exprs.append(f'"{c}"')
    rows = con.execute(f"SELECT {', '.join(exprs)} FROM result").fetchall()
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df: DataFrame, tables_dir: str, sql: str) -> int:
    got = spark_rows(df)
    want = duck_rows(tables_dir, sql, df.columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
    return sum(got.values())
