"""Table-management jobs on the retail invoice table.

Each job takes ``(spark, folder)`` with the invoice table at
``<folder>/invoices.parquet`` and returns the table after the change. Jobs
that store data write under the session's shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import changes, layout, sampling, schema
from larder.operators.history import VersionedTable
from larder.session import new_work_dir
from larder.sources.tables import read_source

EPOCH = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def invoices(spark: SparkSession, folder: str) -> DataFrame:
    """The invoice table with its declared schema."""
    return read_source(spark, folder, "invoices")


def update_where(spark: SparkSession, folder: str) -> DataFrame:
    """Older customers: age + 1 and quantity 25 where age > 60 (both read the old row)."""
    return changes.update_where(invoices(spark, folder), F.col("age") > 60,
                                {"age": F.col("age") + 1, "quantity": F.lit(25)})


def delete_where(spark: SparkSession, folder: str) -> DataFrame:
    """Drop minors' and zero-quantity lines; a NULL condition keeps the row."""
    return changes.delete_where(invoices(spark, folder),
                                (F.col("age") < 18) | (F.col("quantity") == 0))


def add_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The invoice table with discount and loyalty id columns added (NULL)."""
    return schema.add_columns(invoices(spark, folder),
                              [("discount", "double"), ("loyalty_id", "string")])


def position_column(spark: SparkSession, folder: str) -> DataFrame:
    """The invoice table with region first and channel after the invoice number."""
    df = schema.position_column(invoices(spark, folder), "region", "string", first=True)
    return schema.position_column(df, "channel", "string", after="invoice_no")


def category_sales(spark: SparkSession, folder: str, customer_id: int = 201,
                   start: dt.date = dt.date(2021, 1, 1),
                   end: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Sales by category for one customer over a date range, on any layout.

    Both predicates are plain column comparisons, so they reach the Parquet
    scan as pushed filters and let clustered files be skipped.
    """
    df = invoices(spark, folder).filter(
        (F.col("customer_id") == customer_id)
        & F.col("invoice_date").between(F.lit(start), F.lit(end)))
    return sales_by_category(df)


def sales_by_category(df: DataFrame) -> DataFrame:
    """Sum of price times quantity per category."""
    return df.groupBy("category").agg(
        F.sum(F.col("price") * F.col("quantity")).cast("double").alias("total"))


def replicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The invoice table doubled until it holds more than eight times its rows."""
    df = invoices(spark, folder)
    return sampling.replicate_rows(df, 8 * df.count())


def start_history(spark: SparkSession, folder: str) -> DataFrame:
    """Take the invoice Parquet data as version 0 of a versioned table."""
    table = VersionedTable(spark, new_work_dir(spark, "invoices_history"))
    table.start(invoices(spark, folder), EPOCH)
    return table.read(0)


def optimized_write(spark: SparkSession, folder: str, upstream_tasks: int = 64) -> DataFrame:
    """Write the invoices partitioned by category after grouping rows by partition."""
    path = new_work_dir(spark, "invoices_by_category")
    spread = invoices(spark, folder).repartition(upstream_tasks)
    layout.write_optimized(spread, path, ["category"])
    return spark.read.parquet(path).select(*invoices(spark, folder).columns)


def zorder(spark: SparkSession, folder: str) -> DataFrame:
    """Store the invoices, then rewrite them ordered on customer id."""
    table = VersionedTable(spark, new_work_dir(spark, "invoices_zorder"))
    table.start(invoices(spark, folder).repartition(16), EPOCH)
    files = max(4, spark.sparkContext.defaultParallelism)
    layout.zorder(table, ["customer_id"], EPOCH + dt.timedelta(hours=1), files=files)
    return table.read()


def cluster_by(spark: SparkSession, folder: str) -> DataFrame:
    """Write the invoices clustered on (invoice_date, customer_id), no partition folders."""
    path = new_work_dir(spark, "invoices_clustered")
    files = max(4, spark.sparkContext.defaultParallelism)
    layout.write_clustered(invoices(spark, folder), path, ["invoice_date", "customer_id"], files)
    return spark.read.parquet(path)


def layout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file of the stored invoice table: rows, bytes, key ranges and skippability."""
    return layout.layout_report(invoices(spark, folder), ["customer_id", "invoice_date"],
                                {"customer_id": (201, 201)})
