"""Laws of the bucket labels, checked on generated tick times."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlekit.functions.buckets import TIMEFRAMES, bucket_label, label_date
from candlekit.sources.schemas import TICKS

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

micros = st.integers(
    min_value=int((datetime(2020, 1, 1, tzinfo=timezone.utc) - EPOCH).total_seconds() * 1e6),
    max_value=int((datetime(2030, 1, 1, tzinfo=timezone.utc) - EPOCH).total_seconds() * 1e6),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(micros, min_size=1, max_size=300), st.sampled_from([0, 450, 1234]))
def test_each_tick_lies_in_its_bucket_and_buckets_nest(spark, stamps, offset):
    rows = [("BTC", 1.0, (EPOCH + timedelta(microseconds=m)).replace(tzinfo=None)) for m in stamps]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame(rows, TICKS).select(
        F.unix_micros("created_at").alias("t"),
        label_date("created_at", offset).alias("d"),
        *[F.unix_seconds(bucket_label("created_at", w, offset)).alias(n) for n, w in TIMEFRAMES],
    )
    for r in df.collect():
        s = r.t // 1_000_000
        for n, w in TIMEFRAMES:
            label = r[n]
            assert label % w == 0
            assert label - offset <= s < label - offset + w
        if offset == 450:
            # Coarser labels are functions of the 5-minute label, and every
            # width's label falls on the same label date.
            for n, w in TIMEFRAMES[1:]:
                assert r[n] == w * (r["5m"] // w)
            days = {(EPOCH + timedelta(seconds=r[n])).date() for n, _ in TIMEFRAMES}
            assert days == {r.d}
