"""Ordered aggregates: the price at the earliest or latest tick of a group.

Open and close must not depend on the order rows reach an aggregate, because
ticks sharing a ``created_at`` are common.  Ordering by the pair
``(created_at, price)`` makes both deterministic: open takes the lowest of the
tied prices and close the highest.  Spark orders NaN above every number, in
structs as well as in ``max``/``min``, which is the rule the candle tables use.

These aggregates keep one struct per group (constant state, no
``collect_list``), so the partial aggregate before the shuffle stays small
whatever the group size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def earliest_value(value: Column | str, ts: Column | str) -> Column:
    """Value at the smallest ``ts``; ties go to the smallest value."""
    return F.min(F.struct(_c(ts).alias("t"), _c(value).alias("v")))["v"]


def latest_value(value: Column | str, ts: Column | str) -> Column:
    """Value at the largest ``ts``; ties go to the largest value (NaN above all)."""
    return F.max(F.struct(_c(ts).alias("t"), _c(value).alias("v")))["v"]


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
