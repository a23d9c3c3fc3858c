"""Results do not depend on the session time zone: dates and labels are UTC throughout."""

from __future__ import annotations

import pytest

from candlekit.plans import candle_jobs as C
from candlekit.plans import ingest_jobs as I
from candlekit.plans import tick_jobs as K
from tests.compare import assert_same

CASES = [
    (C.rebuild_all_timeframes, C.BTC_CANDLES_ALL_TIMEFRAMES_SQL),
    (C.candle_completeness, C.CANDLE_COMPLETENESS_SQL),
    (C.events_stand_in, C.EVENTS_CANDLES_SQL),
    (K.touched_label_dates, K.TOUCHED_LABEL_DATES_SQL),
    (K.top_symbols_daily, K.TOP_SYMBOLS_DAILY_SQL),
    (K.tick_quality_daily, K.TICK_QUALITY_DAILY_SQL),
    (I.payload_lateness, I.PAYLOAD_LATENESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_same_result_in_another_session_zone(spark, data_dir, job, sql):
    tables = f"{data_dir}/sf0.001"
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(job(spark, tables), tables, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
