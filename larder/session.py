"""Session helpers: shared work folders and time zone independent settings."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Folder that every executor can reach, taken from the session.

    ``spark.checkpoint.dir`` names the cluster's shared checkpoint folder; it
    is used both for ``DataFrame.checkpoint`` and for the tables that jobs
    write between stages. When it is unset the SQL warehouse folder is used,
    which is shared storage on a cluster as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    ensure_checkpoint_dir(spark)
    return f"{shared_root(spark)}/larder/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable with the session's shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/larder/checkpoints")


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int):
    """Run a block with ``spark.sql.shuffle.partitions`` set to ``n``, then restore it.

    A stateful stream fixes its number of state partitions when it first
    starts; sizing it to the cluster's parallelism avoids running hundreds of
    near-empty state tasks per micro-batch on a small cluster.
    """
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
