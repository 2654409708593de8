"""The star schema as named tables, and a profile of their columns."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources import catalog


def publish(tables: Mapping[str, DataFrame], namespace: str, folder: str) -> None:
    """Save each table under its name in ``namespace``, its files in ``folder``.

    The namespace is created if it is absent. A table that exists is replaced,
    so a rerun doubles no row; ``folder`` must be new for each run, as readers
    may still be using the old files.
    """
    spark = next(iter(tables.values())).sparkSession
    catalog.create_namespace(spark, namespace)
    for name, df in tables.items():
        catalog.external_table(df, f"{namespace}.{name}", f"{folder}/{name}")


def profile(spark: SparkSession, namespace: str, names: list[str]) -> DataFrame:
    """One row per column of the named tables: its place, type, and the table's rows and NULLs in it.

    One aggregate per table counts all its columns in a single scan.
    """
    def columns(name: str) -> DataFrame:
        table = catalog.scan_table(spark, f"{namespace}.{name}")
        counts = table.agg(F.count(F.lit(1)).alias("row_count"), F.array(*[F.count(F.col(f"`{c}`")) for c in table.columns]).alias("filled"))
        about = F.array(*[F.struct(F.lit(n).alias("position"), F.lit(c).alias("column_name"), F.lit(t).alias("data_type"))
                          for n, (c, t) in enumerate(table.dtypes, 1)])
        return (counts.select("row_count", "filled", F.explode(about).alias("c"))
                .select(F.lit(name).alias("table_name"), "c.*", "row_count",
                        (F.col("row_count") - F.get("filled", F.col("c.position") - 1)).alias("null_count")))

    return reduce(DataFrame.unionByName, map(columns, names))
