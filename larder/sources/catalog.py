"""Named tables in the session catalog: create, describe, tag, drop.

Thin compositions of Spark SQL and the DataFrame writer so jobs can address
tables as ``schema.table`` instead of paths. Managed tables live in the
warehouse folder; external tables keep their files at a caller's path.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _props(props: Mapping[str, str]) -> str:
    return ", ".join(f"'{k}' = '{v}'" for k, v in props.items())


def create_namespace(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)}")


def create_table(spark: SparkSession, name: str, schema: str,
                 partition_by: Sequence[str] = (), props: Mapping[str, str] | None = None) -> None:
    """Create the namespace if absent, then an empty Parquet table with ``schema``."""
    if "." in name:
        create_namespace(spark, name.rsplit(".", 1)[0])
    sql = f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({schema}) USING parquet"
    if partition_by:
        sql += f" PARTITIONED BY ({', '.join(partition_by)})"
    if props:
        sql += f" TBLPROPERTIES ({_props(props)})"
    spark.sql(sql)


def save_table(df: DataFrame, name: str, mode: str = "append",
               partition_by: Sequence[str] = ()) -> None:
    """Create, append to or overwrite a managed table."""
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def create_table_as(df: DataFrame, name: str, props: Mapping[str, str] | None = None) -> None:
    """Create or replace a table from a query, then tag it."""
    save_table(df, name, "overwrite")
    if props:
        set_table_properties(df.sparkSession, name, props)


def external_table(df: DataFrame, name: str, path: str) -> None:
    """A table whose files stay at ``path``; dropping it leaves the files."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.read.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def describe_table(spark: SparkSession, name: str, extended: bool = False) -> DataFrame:
    """Columns and types (and, extended, the table's details and properties)."""
    return spark.sql(f"DESCRIBE TABLE {'EXTENDED ' if extended else ''}{_quote(name)}")


def set_table_properties(spark: SparkSession, name: str, props: Mapping[str, str]) -> None:
    spark.sql(f"ALTER TABLE {_quote(name)} SET TBLPROPERTIES ({_props(props)})")


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """The table's properties, read from the catalog (metadata only)."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").collect()
    return {r["key"]: r["value"] for r in rows}


def inline_values(spark: SparkSession, rows: Sequence[Sequence], names: Sequence[str]) -> DataFrame:
    """A literal relation with column aliases, as ``VALUES ... AS t(...)``."""
    def lit(v) -> str:
        if v is None:
            return "NULL"
        if isinstance(v, str):
            return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
        if isinstance(v, dt.datetime):
            return f"TIMESTAMP '{v.isoformat(sep=' ')}'"
        if isinstance(v, dt.date):
            return f"DATE '{v.isoformat()}'"
        return str(v)
    body = ", ".join("(" + ", ".join(lit(v) for v in r) + ")" for r in rows)
    return spark.sql(f"SELECT * FROM VALUES {body} AS t({', '.join(names)})")
