"""A plain-Python model of response acceptance, used as the brute-force check.

It follows the documented rules with the standard ``json`` module, keeping
every occurrence of a repeated key through ``object_pairs_hook``.
"""

from __future__ import annotations

import json
import math


def _pairs(obj):
    return obj


def _numeric(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str):
        try:
            return float(value)
        except ValueError:
            return None
    return None


def classify(body: str):
    """``(status, records)`` with records as ``(key, symbol, price)`` tuples."""
    try:
        doc = json.loads(body, object_pairs_hook=_pairs)
    except ValueError:
        return "no_data", []
    if not isinstance(doc, list):
        return "no_data", []
    data = [v for k, v in doc if k == "data"]
    if not data or not isinstance(data[-1], list) or (data[-1] and not isinstance(data[-1][0], tuple)):
        return "no_data", []
    records = []
    ok = True
    for key, rec in data[-1]:
        if not isinstance(rec, list):
            ok = False
            records.append((key, None, None))
            continue
        r = dict(rec)
        sym = r.get("symbol")
        sym = sym if isinstance(sym, str) else None
        price = None
        quote = r.get("quote")
        if isinstance(quote, list):
            usd = dict(quote).get("USD")
            if isinstance(usd, list):
                price = _numeric(dict(usd).get("price"))
        if sym is None or price is None:
            ok = False
        records.append((key, sym, price))
    return ("accepted" if ok else "bad_quote"), records


def same_price(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if math.isnan(a) and math.isnan(b):
        return True
    return a == b
