"""Physical plans: filters reach the scan, partitions are pruned, no Python runs per row."""

from __future__ import annotations

from datetime import date

from candlekit.operators import profiles, quotes
from candlekit.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _no_python(plan: str) -> None:
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_decoding_stays_in_the_jvm(spark, data_dir):
    payloads = read_table(spark, f"{data_dir}/sf0.001", "quote_payloads")
    plan = _plan(quotes.accepted_ticks(quotes.decode_responses(payloads)))
    _no_python(plan)
    assert "Exchange" not in plan  # decoding and exploding need no shuffle


def test_profiles_read_only_needed_columns(spark, data_dir):
    ticks = read_table(spark, f"{data_dir}/sf0.001", "ticks")
    plan = _plan(profiles.poll_gaps(ticks))
    assert "ReadSchema: struct<symbol:string,created_at:timestamp>" in plan
    assert "EqualTo(symbol,BTC)" in plan
    _no_python(plan)
    plan = _plan(profiles.approx_symbol_cardinality(ticks))
    assert "ReadSchema: struct<symbol:string,created_at:timestamp>" in plan
