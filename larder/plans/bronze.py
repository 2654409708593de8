"""Bronze layer: decode order messages and unify them with historical orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import json as J
from larder.functions.money import to_money
from larder.functions.time import parse_iso_timestamp

BRONZE_COLUMNS = ("order_id", "order_timestamp", "restaurant_id", "customer_id",
                  "order_type", "items", "total_amount", "payment_method", "order_status")


def decode_orders(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One bronze order row per message, in the nine-field order shape.

    The value is parsed once as UTF-8 JSON into a variant. When it is not a
    JSON object every column is NULL. Text columns take a string
    field as is and any other JSON value as its JSON text; ``total_amount``
    takes only JSON numbers. The key,
    topic metadata and any other fields are dropped, but for the message
    columns in ``keep``, which come first. The plan is a single
    projection, so it runs in the scan's stage with no shuffle, in batch and
    in streams alike.
    """
    v = F.col("_v")
    return messages.select(*keep, J.parse_object(F.col("value").cast("string")).alias("_v")).select(
        *keep,
        J.text_field(v, "order_id").alias("order_id"),
        J.text_field(v, "timestamp").alias("order_timestamp"),
        J.text_field(v, "restaurant_id").alias("restaurant_id"),
        J.text_field(v, "customer_id").alias("customer_id"),
        J.text_field(v, "order_type").alias("order_type"),
        J.text_field(v, "items").alias("items"),
        J.number_field(v, "total_amount", "double").alias("total_amount"),
        J.text_field(v, "payment_method").alias("payment_method"),
        J.text_field(v, "order_status").alias("order_status"),
    )


def live_orders(live_bronze: DataFrame, *keep: str) -> DataFrame:
    """Decoded live orders in the typed shape of ``backfill_orders``, after the columns in ``keep``."""
    return live_bronze.select(
        *keep,
        F.lit("live").alias("source"),
        "order_id",
        parse_iso_timestamp(F.col("order_timestamp")).alias("order_timestamp"),
        "restaurant_id", "customer_id", "order_type", "items",
        to_money(F.col("total_amount")).alias("total_amount"),
        "payment_method", "order_status",
    )


def history_orders(history: DataFrame) -> DataFrame:
    """Historical orders in the typed shape of ``backfill_orders``."""
    return history.select(
        F.lit("history").alias("source"),
        "order_id",
        F.col("order_timestamp").cast("timestamp").alias("order_timestamp"),
        "restaurant_id", "customer_id", "order_type", "items",
        to_money(F.col("total_amount")).alias("total_amount"),
        "payment_method", "order_status",
    )


def backfill_orders(history: DataFrame, live_bronze: DataFrame) -> DataFrame:
    """Historical and live orders in one typed bronze shape, tagged by source.

    No row is dropped or merged; live timestamps are parsed and amounts
    rounded half up to cents.
    """
    return history_orders(history).unionByName(live_orders(live_bronze))
