from __future__ import annotations

import collections
import math
import random
from datetime import datetime, timedelta

import duckdb

from candlekit.operators.anomalies import flag_price_anomalies
from candlekit.plans import tick_jobs as K
from candlekit.sources.schemas import TICKS


def _exact_quantile(values, q):
    values = sorted(values)
    need = q * len(values)
    for i, v in enumerate(values, 1):
        if i >= need:
            return v
    return values[-1]


def test_approx_quantiles_within_allowed_error(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = {(r.symbol, str(r.tick_date)): r for r in K.approx_daily_price_quantiles(spark, tables).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(
        f"SELECT symbol, (created_at AT TIME ZONE 'UTC')::DATE::VARCHAR, price FROM read_parquet('{tables}/ticks.parquet') "
        "WHERE symbol IS NOT NULL AND price IS NOT NULL AND created_at IS NOT NULL AND NOT isnan(price)"
    ).fetchall()
    groups = collections.defaultdict(list)
    for s, d, p in rows:
        groups[(s, d)].append(p)
    assert set(got) == set(groups)
    for key, values in groups.items():
        r = got[key]
        assert r.ticks == len(values)
        ordered = sorted(values)
        for q, est in ((0.5, r.p50), (0.99, r.p99)):
            exact = _exact_quantile(values, q)
            if abs(est - exact) <= 0.01 * abs(exact):
                continue
            rank_exact = ordered.index(exact)
            rank_est = ordered.index(est)
            assert abs(rank_est - rank_exact) <= max(1, 0.01 * len(values)), (key, q, est, exact)


def test_approx_cardinality_within_five_percent(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = {str(r.tick_date): r.distinct_symbols for r in K.approx_symbol_cardinality(spark, tables).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    exact = dict(
        con.execute(
            f"SELECT (created_at AT TIME ZONE 'UTC')::DATE::VARCHAR, count(DISTINCT symbol) FROM read_parquet('{tables}/ticks.parquet') "
            "WHERE symbol IS NOT NULL AND created_at IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_anomaly_model_finds_injected_scale_errors(spark):
    # Made-up price series: three symbols drifting slowly, with injected errors.
    rng = random.Random(5)
    rows, injected = [], set()
    start = datetime(2024, 1, 1)
    for sym, level in (("AAA", 50_000.0), ("BBB", 2.5), ("CCC", 0.0004)):
        price = level
        for i in range(2000):
            price *= math.exp(rng.gauss(0, 0.002))
            ts = start + timedelta(minutes=2 * i)
            p = price
            if i % 97 == 13:
                p = price * rng.choice([10.0, 1000.0, 0.001])
                injected.add((sym, ts))
            rows.append((sym, p, ts))
    flagged = {(r.symbol, r.created_at) for r in flag_price_anomalies(spark.createDataFrame(rows, TICKS)).collect()}
    assert flagged == injected


def test_anomaly_model_recall_on_real_ticks_with_injected_errors(spark, data_dir):
    from pyspark.sql import functions as F

    from candlekit.sources.tables import read_table

    ticks = read_table(spark, f"{data_dir}/sf0.01", "ticks").withColumn("_row", F.monotonically_increasing_id())
    # Corrupt every 97th usable tick by a factor of 1,000 or 1/1,000, as a bad feed would.
    usable = F.col("price").isNotNull() & (F.col("price") > 0) & ~F.isnan("price") & F.col("symbol").isNotNull() & F.col("created_at").isNotNull()
    hit = usable & (F.col("_row") % 97 == 13)
    factor = F.when(F.col("_row") % 2 == 0, F.lit(1000.0)).otherwise(F.lit(0.001))
    corrupted = ticks.withColumn("injected", hit).withColumn("price", F.when(hit, F.col("price") * factor).otherwise(F.col("price")))
    flagged = flag_price_anomalies(corrupted.drop("injected", "_row"))
    keys = ["symbol", "created_at", "price"]
    injected = corrupted.where("injected").select(*keys)
    caught = injected.join(flagged.select(*keys).distinct(), keys, "left_semi").count()
    total = injected.count()
    assert total > 500 and caught / total >= 0.98
    # Untouched ticks are rarely flagged: the table's own bad prices are a small share.
    assert flagged.count() - caught <= 0.01 * ticks.count()
