"""The latest row per key, kept current from a stream without rewriting the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


class LatestRows:
    """A stored table of one row per key: the whole row with the highest order values.

    A micro-batch appends its own latest row per key in a folder of its own,
    and reading takes the latest over all folders. As the latest of the latest
    is the latest, neither the order of arrival nor a repeated batch matters:
    a batch that is replayed after a restart writes the same folder again.
    Every ``fold_every`` batches the rows so far are folded into one folder,
    which bounds what a reader has to merge; a fold counts once its mark is
    written.

    Rows without a key are left out. NULL order values count as lowest.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], order: Sequence[str], schema: StructType,
                 fold_every: int = 50) -> None:
        """``schema`` gives all columns of the rows, those of ``keys`` and ``order`` included; a batch may lack some."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys, self.order, self.schema = list(keys), list(order), schema
        self.fold_every = fold_every

    def _latest(self, rows: DataFrame) -> DataFrame:
        """A plain aggregate with map-side partial results, so a key with very many rows costs one per task."""
        rows = self.spark.createDataFrame([], self.schema).unionByName(rows, allowMissingColumns=True)
        others = [c for c in rows.columns if c not in (*self.keys, *self.order)]
        last = rows.dropna(subset=self.keys).groupBy(*self.keys).agg(F.max(F.struct(*self.order, *others)).alias("_last"))
        return last.select(*[c if c in self.keys else f"_last.{c}" for c in rows.columns])

    def _folded(self) -> int | None:
        """Number of the last batch in the newest finished fold; None before ``start``."""
        try:
            return self.spark.read.parquet(f"{self.root}/folded").agg(F.max("upto")).first()[0]
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _fold(self, rows: DataFrame, upto: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/folds/{upto}")
        self.spark.range(1).write.mode("overwrite").parquet(f"{self.root}/folded/upto={upto}")

    def start(self, rows: DataFrame) -> None:
        """Load the rows that were there before the stream; does nothing if that was done."""
        if self._folded() is None:
            self._latest(rows.limit(0)).write.mode("overwrite").parquet(f"{self.root}/batches/batch=-1")
            self._fold(self._latest(rows), -1)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._latest(batch).write.mode("overwrite").parquet(f"{self.root}/batches/batch={batch_id}")
        if (batch_id + 1) % self.fold_every == 0:
            self._fold(self.read(), batch_id)

    def run(self, rows: DataFrame, checkpoint: str, trigger: dict | None = None) -> None:
        """Apply a stream of rows; a restart goes on from ``checkpoint``."""
        query = (rows.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", checkpoint)
                 .trigger(**(trigger or {"availableNow": True})).start())
        query.awaitTermination()

    def read(self) -> DataFrame:
        """The latest row per key over the newest fold and the batches after it."""
        upto = self._folded()
        newer = self.spark.read.schema(StructType([*self.schema, StructField("batch", LongType())])).parquet(f"{self.root}/batches").where(F.col("batch") > upto)
        return self._latest(self.spark.read.schema(self.schema).parquet(f"{self.root}/folds/{upto}").unionByName(newer.drop("batch")))
