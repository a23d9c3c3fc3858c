"""Conversations as one row each, their turns in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` (array of ``role``, ``text``), from one row per turn.

    Turns are ordered by ``turn``, null first; equal numbers by role and text.  Null roles and texts become empty,
    repeated rows stay, and rows without a ``conv_id`` are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_list(turn))
    return (
        conversations.filter("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    )
