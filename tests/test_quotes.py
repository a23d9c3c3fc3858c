from __future__ import annotations

import collections
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from candlekit.operators import quotes
from candlekit.sources.schemas import QUOTE_PAYLOADS
from candlekit.sources.tables import read_table
from tests.quote_model import classify

T0 = datetime(2024, 1, 1, 0, 0, 0, 250000)

# Made-up response bodies, one per documented case.
CASES = [
    ('{"data":{"1":{"symbol":"BTC","quote":{"USD":{"price":100.5}}},"2":{"symbol":"ETH","quote":{"USD":{"price":"20.25"}}}}}', "accepted", 2),
    ('{"data":{"1":{"symbol":"BTC","quote":{"USD":{"price":null}}},"2":{"symbol":"ETH","quote":{"USD":{"price":21}}}}}', "bad_quote", 0),
    ('{"data":{"1":{"symbol":"BTC","quote":{"EUR":{"price":90}}}}}', "bad_quote", 0),
    ('{"status":{"error_code":401}}', "no_data", 0),
    ('{"data":{}}', "accepted", 0),
    ("not json", "no_data", 0),
    ("", "no_data", 0),
    ('{"data":[{"symbol":"BTC"}]}', "no_data", 0),
    ('{"data":null}', "no_data", 0),
    ('{"data":{"1":{"symbol":"BTC","quote":{"USD":{"price":1}}},"1":{"symbol":"BTC","quote":{"USD":{"price":2}}}}}', "accepted", 2),
    ('{"data":{"1":{"symbol":"BTC","quote":{"USD":{"price":"N/A"}}}}}', "bad_quote", 0),
    ('{"data":{"1":{"quote":{"USD":{"price":1}}}}}', "bad_quote", 0),
    ('{"data":{"1":{"symbol":"X","quote":{"USD":{"price":"1e-05"}}}}}', "accepted", 1),
    ('{"data":{"1":"x","2":{"symbol":"B","quote":{"USD":{"price":1}}}}}', "bad_quote", 0),
    ('{"data":{"1":{"symbol":"BTC","quote":{"USD":{"price":1}}}', "no_data", 0),
    ('{"data":{"1":{"symbol":123,"quote":{"USD":{"price":1}}}}}', "bad_quote", 0),
    ('{"data":{"1":{"symbol":{"a":"BTC"},"quote":{"USD":{"price":1}}}}}', "bad_quote", 0),
    ('{"data":{"1":{"symbol":"X","quote":{"USD":{"price":"12d"}}}}}', "bad_quote", 0),
    ('{"data":{"1":{"symbol":"X","quote":{"USD":{"price":"0x1p3"}}}}}', "bad_quote", 0),
    ('{"data":{"1":{"symbol":"X","quote":{"USD":{"price":"NaN"}}}}}', "accepted", 1),
    ('{"data":{}} <html>', "no_data", 0),
    ('{"data":{}} {"data":{}}', "no_data", 0),
    ('{"data":{}}, {"data":{}}', "no_data", 0),
    ('{"data":{}}]', "no_data", 0),
    ('{"data":{}}] <html>', "no_data", 0),
    ('{"data":{}}}', "no_data", 0),
    ('{"data":{}},{"length":10}] ', "no_data", 0),
    ('{"data":{}}, ', "no_data", 0),
    (' \n{"data":{}}\n ', "accepted", 0),
    ('[{"data":{}}]', "no_data", 0),
    ('{"data":"x"}', "no_data", 0),
    ("{'data':{}}", "no_data", 0),
    ('{"data":{"1":null}}', "bad_quote", 0),
    ('{"data":{"1":{"symbol":"\\u00c9TH ","quote":{"USD":{"price":true}}}}}', "bad_quote", 0),
]


def _payloads(spark, bodies):
    rows = [(i, T0, T0, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, QUOTE_PAYLOADS)


def test_documented_cases(spark):
    decoded = quotes.decode_responses(_payloads(spark, [b for b, _, _ in CASES]))
    got = {r.payload_id: r.status for r in decoded.select("payload_id", "status").collect()}
    ticks = quotes.accepted_ticks(decoded, keep=["payload_id"]).groupBy("payload_id").count().collect()
    counts = {r.payload_id: r["count"] for r in ticks}
    for i, (body, status, n) in enumerate(CASES):
        assert got[i] == status, body
        assert counts.get(i, 0) == n, body


def test_repeated_key_keeps_both_prices(spark):
    decoded = quotes.decode_responses(_payloads(spark, [CASES[9][0]]))
    prices = sorted(r.price for r in quotes.accepted_ticks(decoded).collect())
    assert prices == [1.0, 2.0]


def test_ticks_stamped_to_the_second(spark):
    decoded = quotes.decode_responses(_payloads(spark, [CASES[0][0]]))
    stamps = {r.created_at for r in quotes.accepted_ticks(decoded).collect()}
    assert stamps == {datetime(2024, 1, 1)}


@pytest.mark.parametrize("table", ["quote_payloads", "archive_payloads"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_python_model_on_tables(spark, data_dir, folder, table):
    payloads = read_table(spark, f"{data_dir}/{folder}", table, QUOTE_PAYLOADS)
    decoded = quotes.decode_responses(payloads)
    status = {r.payload_id: r.status for r in decoded.select("payload_id", "status").collect()}
    bodies = {r.payload_id: r.body for r in payloads.select("payload_id", "body").collect()}
    model = {pid: classify(body) for pid, body in bodies.items()}
    assert status == {pid: m[0] for pid, m in model.items()}

    ticks = quotes.accepted_ticks(decoded, keep=["payload_id"]).select("payload_id", "symbol", "price")
    got = collections.Counter((r.payload_id, r.symbol, r.price) for r in ticks.collect())
    mult = collections.Counter(r.payload_id for r in payloads.select("payload_id").collect())
    want = collections.Counter()
    for pid, (st, recs) in model.items():
        if st == "accepted":
            for _, sym, price in recs:
                want[(pid, sym, price)] += mult[pid]
    assert got == want


def test_null_field_rejects_keep_the_tick_as_json(spark):
    df = spark.createDataFrame(
        [("BTC", None, T0), (None, 1.0, T0), ("BTC", 1.0, None), ("BTC", 1.0, T0)],
        "symbol string, price double, created_at timestamp",
    )
    complete, rejects = quotes.split_complete(df)
    assert complete.count() == 1
    rows = rejects.collect()
    assert len(rows) == 3 and {r.reason for r in rows} == {"null_field"}
    assert all(r.raw.startswith("{") and '"price"' in r.raw for r in rows)
    assert rejects.where(F.col("payload_id").isNotNull()).count() == 0
