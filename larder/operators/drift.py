"""Schema drift between two capture points of a source table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_catalog(df: DataFrame) -> DataFrame:
    """One row per column: name, position (1-based) and type name."""
    rows = [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "column_name STRING, ordinal INT, "
                                                 "data_type STRING")


def schema_drift(before: DataFrame, after: DataFrame, feed: DataFrame,
                 position_col: str) -> DataFrame:
    """Columns added, altered (type changed) or dropped between two schemas.

    Each change carries the feed position where the new schema starts: the
    smallest ``position_col`` of ``feed``, as hex text.
    """
    b = column_catalog(before).alias("b")
    a = column_catalog(after).alias("a")
    joined = b.join(a, F.col("b.column_name") == F.col("a.column_name"), "full_outer")
    change = (F.when(F.col("b.column_name").isNull(), "added")
              .when(F.col("a.column_name").isNull(), "dropped")
              .when(F.col("b.data_type") != F.col("a.data_type"), "altered"))
    drift = joined.select(
        F.coalesce(F.col("a.column_name"), F.col("b.column_name")).alias("column_name"),
        change.alias("change"),
        F.col("b.data_type").alias("old_type"), F.col("a.data_type").alias("new_type"),
        F.col("b.ordinal").alias("old_ordinal"), F.col("a.ordinal").alias("new_ordinal"),
    ).filter(F.col("change").isNotNull())
    position = feed.agg(F.lower(F.hex(F.min(position_col)))).first()[0]
    return drift.withColumn("feed_position", F.lit(position).cast("string"))
