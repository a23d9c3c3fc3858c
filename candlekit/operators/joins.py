"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(small: DataFrame, max_rows: int) -> DataFrame:
    """``small`` marked for broadcast only when it has at most ``max_rows`` rows.

    The count is a cheap action on the small side; beyond the bound the frame
    is returned unmarked and Spark plans a shuffle join (with adaptive
    execution still free to broadcast it at run time if it turns out small).
    """
    return F.broadcast(small) if small.count() <= max_rows else small
