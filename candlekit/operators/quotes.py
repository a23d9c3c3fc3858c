"""Decoding landed quote responses into ticks, rejects and ingest counts.

A response body is accepted when it is a JSON object whose ``data`` is an
object in which every record has a non-null string ``symbol`` and a
``quote.USD.price`` that is a JSON number or a numeric string (``"20.25"``,
``"1e-05"``).  Otherwise it is rejected as a whole, even its good records:

* ``no_data``   the body is not a JSON object, or ``data`` is missing or not an object;
* ``bad_quote`` some record lacks a symbol or a numeric USD price.

An accepted response yields one tick per record (a key repeated inside
``data`` yields one tick per occurrence), stamped with ``fetched_at``
truncated to the second so that replays give identical ticks.

Decoding is a ``from_json`` per body into a declared schema; validation
uses higher-order functions over the decoded map, so everything runs inside
the JVM with no Python per row and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlekit.functions.buckets import to_second

# Only the fields the job reads are declared; other fields and currencies are skipped
# by the parser.  Price is read as text so that numeric strings survive decoding; the
# symbol is kept as a variant so that only a JSON string counts as a symbol.
_RECORD = "struct<symbol: variant, quote: struct<USD: struct<price: string>>>"
BODY_SCHEMA = f"array<struct<data: map<string, {_RECORD}>, length: int>>"
# The same with records of any shape, for bodies in which some record is not an object.
ANY_BODY_SCHEMA = "array<struct<data: map<string, variant>, length: int>>"
STRICT = {"allowSingleQuotes": "false"}

# Digits with an optional point and exponent, or the names of the special floats.
NUMBER = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf(inity)?)\s*$"

ACCEPTED = "accepted"
NO_DATA = "no_data"
BAD_QUOTE = "bad_quote"


def record_price(rec: Column) -> Column:
    price = rec["quote"]["USD"]["price"]
    return F.when(price.rlike(NUMBER), price.try_cast("double"))


def record_symbol(rec: Column) -> Column:
    """The record's symbol when it is a JSON string; NULL for a number, object, null or none."""
    symbol = rec["symbol"]
    return F.when(F.schema_of_variant(symbol) == F.lit("STRING"), F.variant_get(symbol, "$", "string"))


def _record_ok(rec: Column) -> Column:
    return record_symbol(rec).isNotNull() & record_price(rec).isNotNull()


def _data(body: Column) -> Column:
    """The ``data`` map of ``body`` when that is exactly one JSON object, else NULL.

    The body is parsed as the first element of an array whose second element
    states the body's length.  Text or a second value after the object, even
    one that closes the array, leaves that element in another place or out.
    Only when the records do not fit the declared struct are they decoded one
    by one.
    """
    length = F.length(body)
    wrapped = F.concat(F.lit("["), body, F.lit(',{"length":'), length.cast("string"), F.lit("}]"))

    def only(schema: str) -> Column:
        parsed = F.from_json(wrapped, schema, STRICT)
        alone = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))["length"] == length)
        return F.when(alone, F.get(parsed, F.lit(0))["data"])

    def record(_: Column, value: Column) -> Column:
        price = F.struct(F.try_variant_get(value, "$.quote.USD.price", "string").alias("price"))
        return F.struct(
            F.try_variant_get(value, "$.symbol", "variant").alias("symbol"), F.struct(price.alias("USD")).alias("quote")
        )

    return F.coalesce(only(BODY_SCHEMA), F.transform_values(only(ANY_BODY_SCHEMA), record))


def decode_responses(payloads: DataFrame) -> DataFrame:
    """Adds ``data`` (the decoded record map) and ``status`` to each response row.

    ``status`` is ``accepted``, ``no_data`` or ``bad_quote``.  Every input row
    stays, repeated rows included; other columns pass through.
    """
    status = (
        F.when(F.col("data").isNull(), F.lit(NO_DATA))
        .when(F.forall(F.map_values("data"), _record_ok), F.lit(ACCEPTED))
        .otherwise(F.lit(BAD_QUOTE))
    )
    return payloads.withColumn("data", _data(F.col("body"))).withColumn("status", status)


def keep_rejected_bodies(decoded: DataFrame) -> DataFrame:
    """Drop the body of accepted responses, which nothing downstream reads.

    Rejects keep the raw body; accepted rows only need the decoded map.  Use
    it before persisting a decoded frame, so that the cached rows do not
    carry every response body twice.
    """
    return decoded.withColumn("body", F.when(F.col("status") != ACCEPTED, F.col("body")))


def quote_entries(payloads: DataFrame) -> DataFrame:
    """One row per record of every response whose ``data`` is an object, good or bad.

    Columns: ``payload_id, fetched_at, asset_key, symbol, usd_price``;
    ``usd_price`` is NULL when the price is missing, null or not numeric.
    """
    decoded = decode_responses(payloads).where(F.col("data").isNotNull())
    return decoded.select(
        "payload_id",
        "fetched_at",
        F.explode("data").alias("asset_key", "rec"),
    ).select(
        "payload_id",
        "fetched_at",
        "asset_key",
        record_symbol(F.col("rec")).alias("symbol"),
        record_price(F.col("rec")).alias("usd_price"),
    )


def accepted_ticks(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Ticks of accepted responses from :func:`decode_responses` output.

    ``keep`` names extra columns carried onto each tick (``payload_id``,
    ``asset_key``); ``asset_key`` is the record's key in ``data``.
    """
    keep = keep or []
    exploded = decoded.where(F.col("status") == ACCEPTED).select(
        *[c for c in keep if c != "asset_key"],
        "fetched_at",
        F.explode("data").alias("asset_key", "rec"),
    )
    return exploded.select(
        *keep,
        record_symbol(F.col("rec")).alias("symbol"),
        record_price(F.col("rec")).alias("price"),
        to_second("fetched_at").alias("created_at"),
    )


def decode_ticks(payloads: DataFrame) -> DataFrame:
    """``symbol, price, created_at`` for every record of every accepted response."""
    return accepted_ticks(decode_responses(payloads))


def response_rejects(decoded: DataFrame) -> DataFrame:
    """One reject per rejected response row: ``payload_id, raw, fetched_at, reason``."""
    return decoded.where(F.col("status") != ACCEPTED).select(
        F.col("payload_id").cast("bigint"),
        F.col("body").alias("raw"),
        "fetched_at",
        F.col("status").alias("reason"),
    )


def tick_null_rejects(ticks: DataFrame) -> DataFrame:
    """Delivered ticks with a NULL field, as ``null_field`` rejects.

    ``raw`` is the tick as a JSON object; payload_id and fetched_at are NULL.
    """
    return ticks.where(
        F.col("symbol").isNull() | F.col("price").isNull() | F.col("created_at").isNull()
    ).select(
        F.lit(None).cast("bigint").alias("payload_id"),
        F.to_json(F.struct("symbol", "price", "created_at"), {"ignoreNullFields": "false"}).alias("raw"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit("null_field").alias("reason"),
    )


def split_complete(ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(complete, rejects)``: ticks with every field, and null_field rejects for the rest."""
    complete = ticks.where(
        F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("created_at").isNotNull()
    )
    return complete, tick_null_rejects(ticks)


def ingest_counts(decoded: DataFrame) -> DataFrame:
    """Records submitted per accepted response row: ``payload_id, rows, time``.

    ``rows`` counts every record, a repeated key once per occurrence; an empty
    ``data`` object gives 0.  ``time`` is fetched_at truncated to the second.
    """
    return decoded.where(F.col("status") == ACCEPTED).select(
        "payload_id",
        F.size("data").cast("bigint").alias("rows"),
        to_second("fetched_at").alias("time"),
    )


def restrict_to_id_list(decoded: DataFrame, ids: list[str]) -> DataFrame:
    """Each response's ``data`` limited to the asset keys in ``ids``, with its status recomputed.

    ``ids`` is the list a quote request names.  The keys are tested against
    an in-list that Spark turns into a hash set, inside the row, so
    restricting, validating and rejecting need no join and no shuffle.
    Records outside the ids never cause a reject, whatever they hold.
    """
    kept = F.map_filter("data", lambda key, _: key.isin(list(ids)))
    status = (
        F.when(kept.isNull(), F.lit(NO_DATA))
        .when(F.forall(F.map_values(kept), _record_ok), F.lit(ACCEPTED))
        .otherwise(F.lit(BAD_QUOTE))
    )
    return decoded.withColumn("status", status).withColumn("data", kept)
