"""Facts and marts that are stored once and read by every job that needs them."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.dashboard import MONTH
from larder.session import new_work_dir, shared_root
from larder.sources.files import list_files
from larder.sources.tables import table_path


def source_state(spark: SparkSession, folder: str, sources: Sequence[str]) -> str:
    """A digest of the names, sizes and times of all files of the source tables; their content is not read."""
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    states = [list_files(spark, table_path(folder, s)).agg(F.count("*"), F.sum(file)).first() for s in sorted(sources)]
    return hashlib.sha256(repr([folder, sorted(sources), *map(tuple, states)]).encode()).hexdigest()[:24]


def stored_table(spark: SparkSession, folder: str, name: str, sources: Sequence[str], build: Callable[[], DataFrame],
                 date: str | None = None) -> DataFrame:
    """The table ``name`` over the present files of ``sources``, stored in the session's shared folder.

    It is built when it is first asked for and again after a source file was
    added or changed; otherwise it is only read. With ``date``, a date column,
    rows are laid out in folders per month (the column ``order_month``) and
    sorted by date within, so that a date range reads only its own files.
    A note with the table's place is written last, so a build that was cut
    short is not read.
    """
    note = f"{shared_root(spark)}/larder/stored/{name}-{source_state(spark, folder, sources)}"
    try:
        return spark.read.parquet(spark.read.parquet(note).first()["path"])
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    path = new_work_dir(spark, name)
    table = build()
    if date:
        months = table.withColumn(MONTH, F.year(date) * 100 + F.month(date)).hint("rebalance", MONTH)
        months.sortWithinPartitions(MONTH, date).write.partitionBy(MONTH).parquet(path)
    else:
        table.write.parquet(path)
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("overwrite").parquet(note)
    return spark.read.parquet(path)
