"""Primary and foreign keys of tables, which Parquet and Spark do not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _counted(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per key, so that a key that is very common costs one row from here on."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))


def _report(keys: DataFrame, name: str, columns: Sequence[str], refers_to: str | None, bad: Column) -> DataFrame:
    missing = F.lit(False)
    for c in columns:
        missing = missing | F.col(c).isNull()
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    return keys.agg(total(F.lit(True)).alias("row_count"), total(missing).alias("null_rows"),
                    total(~missing & bad).alias("bad_rows")).select(
        F.lit(name).alias("table_name"), F.lit(",".join(columns)).alias("key_columns"),
        F.lit(refers_to).cast("string").alias("refers_to"), "row_count", "null_rows", "bad_rows")


def check_primary_key(df: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    """One row about the key ``columns`` of ``df``: its rows, those with a NULL in the key, and those that share theirs."""
    return _report(_counted(df, columns), name, columns, None, F.col("n") > 1)


def check_foreign_key(df: DataFrame, name: str, columns: Sequence[str], other: DataFrame, other_name: str) -> DataFrame:
    """One row about ``columns`` of ``df``: its rows, those with a NULL in the key, and those whose key ``other`` lacks."""
    known = other.select(*columns).distinct().withColumn("known", F.lit(True))
    return _report(_counted(df, columns).join(known, list(columns), "left"), name, columns, other_name, F.col("known").isNull())
