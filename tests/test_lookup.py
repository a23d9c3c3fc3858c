"""The look-up store returns whole histories and skips what can't hold them."""

from __future__ import annotations

import pytest

from candlekit.plans import lookup_jobs as L
from candlekit.sources.schemas import TICKS
from candlekit.sources.tables import read_table
from tests.compare import assert_same, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lookup_matches_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    assert assert_same(L.symbol_lookup(spark, tables), tables, L.RARE_SYMBOLS_SQL) > 0


def test_lookup_skips_most_of_the_store(spark, data_dir, scratch):
    ticks = read_table(spark, f"{data_dir}/sf0.01", "ticks")
    L.add_ticks(ticks, scratch, "initial")
    rare = ticks.groupBy("symbol").count().where("symbol IS NOT NULL").orderBy("count", "symbol").first()
    found = L.symbol_history(spark, scratch, [rare.symbol])
    assert len(found.collect()) == rare["count"]
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < ticks.count() / 4


def test_deliveries_are_added_and_replaced(spark, scratch):
    # Made-up ticks; only the exact symbol is found.
    first = spark.createDataFrame([("A", 1.0, None), ("a", 2.0, None), (None, 3.0, None), ("A", None, None)], TICKS)
    L.add_ticks(first, scratch, "first")
    for _ in range(2):
        L.add_ticks(first.limit(0).unionByName(spark.createDataFrame([("A", float("nan"), None)] * 2, TICKS)), scratch, "second")
    assert spark_rows(L.symbol_history(spark, scratch, ["A", "missing"])) == {("A", 1.0, None): 1, ("A", None, None): 1, ("A", "NaN", None): 2}
    assert L.symbol_history(spark, scratch, []).count() == 0
