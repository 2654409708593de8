"""Partitioned snapshots of source tables, from JDBC or any table reader.

A first snapshot reads each table in parallel: the split column's range is
cut into ``partitions`` strides, one task per stride. For a string key the
reader hashes it into strides instead.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Source tables of the order database and the column each snapshot splits on.
SNAPSHOT_TABLES = {
    "customers": "customer_id",
    "restaurants": "restaurant_id",
    "menu_items": "item_id",
    "historical_orders": "order_id",
    "reviews": "review_id",
}


def read_jdbc(spark: SparkSession, url: str, table: str, split_column: str,
              partitions: int, properties: Mapping[str, str]) -> DataFrame:
    """Read a table over JDBC in ``partitions`` parallel ranges of a numeric column.

    The bounds come from one pushed-down ``min``/``max`` query.
    """
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) b",
        properties=dict(properties)).first()
    if bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=dict(properties))
    return spark.read.jdbc(url, table, column=split_column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=partitions,
                           properties=dict(properties))


def read_jdbc_hashed(spark: SparkSession, url: str, table: str, split_column: str,
                     partitions: int, properties: Mapping[str, str],
                     hash_sql: str = "ABS(CHECKSUM({col})) % {n}") -> DataFrame:
    """Read a table over JDBC split by a hash of a text key, one predicate per task."""
    expr = hash_sql.format(col=split_column, n=partitions)
    predicates = [f"{expr} = {i}" for i in range(partitions)]
    return spark.read.jdbc(url, table, predicates=predicates, properties=dict(properties))


def snapshot_tables(spark: SparkSession, read: Callable[[str], DataFrame],
                    tables: Mapping[str, str], target: str,
                    partitions: int | None = None) -> DataFrame:
    """Copy each source table into ``target/<name>``, spread evenly over tasks.

    Returns one row per table with its row count and the number of files
    written. The snapshot time is taken once, before the first read, and
    stored with every row so change capture can start from it.
    """
    n = partitions or spark.sparkContext.defaultParallelism
    taken_at = spark.range(1).select(F.current_timestamp().alias("t")).first()["t"]
    out = []
    for name, split in tables.items():
        df = read(name).repartition(n)
        df.withColumn("_snapshot_at", F.lit(taken_at)).write.mode("overwrite") \
            .parquet(f"{target}/{name}")
        written = spark.read.parquet(f"{target}/{name}")
        files = written.select(F.col("_metadata.file_path")).distinct().count()
        out.append((name, split, written.count(), files))
    return spark.createDataFrame(
        out, "table_name STRING, split_column STRING, row_count BIGINT, files BIGINT")
