"""Declared schemas of the source tables and a reader that applies them.

Source tables are stored one Parquet data set per table, ``<folder>/<name>.parquet``.
Reading with the declared schema keeps later stages stable when a file
written by another tool widens or reorders a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "order_messages": "key BINARY, value BINARY, topic STRING, partition INT, "
    "offset BIGINT, timestamp TIMESTAMP, timestampType INT",
    "historical_orders": "order_id STRING, order_timestamp TIMESTAMP, restaurant_id STRING, "
    "customer_id STRING, order_type STRING, items STRING, total_amount DECIMAL(10,2), "
    "payment_method STRING, order_status STRING",
    "reviews": "review_id STRING, order_id STRING, customer_id STRING, restaurant_id STRING, "
    "review_text STRING, rating INT, review_timestamp TIMESTAMP",
    "customers": "customer_id STRING, name STRING, email STRING, phone STRING, city STRING, "
    "join_date DATE",
    "restaurants": "restaurant_id STRING, name STRING, city STRING, country STRING, "
    "address STRING, opening_date DATE, phone STRING",
    "menu_items": "restaurant_id STRING, item_id STRING, name STRING, category STRING, "
    "price DECIMAL(10,2), ingredients STRING, is_vegetarian BOOLEAN, spice_level STRING",
    "menu_prices": "restaurant_id STRING, item_id STRING, valid_from TIMESTAMP, price DECIMAL(10,2)",
    "customer_cdc": "start_lsn BINARY, end_lsn BINARY, seqval BINARY, operation INT, "
    "update_mask BINARY, customer_id STRING, name STRING, email STRING, phone STRING, "
    "city STRING, join_date DATE, command_id INT",
    "invoices": "customer_id INT, invoice_no STRING, gender STRING, age INT, category STRING, "
    "quantity INT, price DOUBLE, payment_method STRING, invoice_date DATE, "
    "shopping_mall STRING, note STRING",
    "flow_events": "id STRING, timestamp TIMESTAMP, event_type STRING, level STRING, "
    "message STRING, origin STRUCT<pipeline_name: STRING, update_id: STRING, "
    "flow_name: STRING>, details STRING",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table with its declared schema (unknown tables as stored)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """At least one task per core for CPU-heavy work on a scan with few splits.

    A small table stored in few row groups is read by few tasks; parsing it
    then leaves cores idle. Large inputs already have many splits and pass
    through untouched, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
