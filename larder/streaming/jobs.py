"""Streaming jobs: bronze ingestion, fact streams, live order volume, replica upkeep.

Every job runs a query with a checkpoint under the caller's folder and an
``availableNow`` trigger (or any trigger the caller passes), so a restart
resumes from the last committed batch and each input row lands once.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from larder.functions.time import utc_date
from larder.operators.changes import last_change_per_key
from larder.operators.joins import bounded_broadcast
from larder.operators.quality import expect_or_drop
from larder.plans import bronze, silver
from larder.plans.gold import sales_summary
from larder.session import ensure_checkpoint_dir, shuffle_partitions

Transform = Callable[[DataFrame], DataFrame]


def run_append(stream: DataFrame, target: str, checkpoint: str,
               transform: Transform | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append ``transform(stream)`` to a Parquet table; blocks until the trigger is done.

    The file sink records each batch in its own commit log, so a batch
    replayed after a restart is not appended twice.
    """
    out = transform(stream) if transform else stream
    query = (out.writeStream.format("parquet").option("path", target)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()
    return query


def ingest_messages(messages: DataFrame, bronze_path: str, checkpoint: str,
                    trigger: dict | None = None) -> None:
    """Decode the order topic into the bronze orders table."""
    run_append(messages, bronze_path, checkpoint, bronze.decode_orders, trigger)


class RuleCounts(StreamingQueryListener):
    """Sums the observed rule counts of every micro-batch of one query.

    The observation name is unique per run, so concurrent streams in the
    same session do not mix their counts.
    """

    def __init__(self, name: str) -> None:
        self.name = name
        self.totals: dict[str, int] = {}
        self.terminated: set[str] = set()
        self.changed = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        row = event.progress.observedMetrics.get(self.name)
        if row is not None:
            for k, v in row.asDict().items():
                self.totals[k] = self.totals.get(k, 0) + int(v or 0)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self.changed:
            self.terminated.add(str(event.id))
            self.changed.notify_all()

    def wait_for(self, query_id: str, timeout: float = 120.0) -> None:
        """Block until this query's termination (posted after its last progress) arrives."""
        with self.changed:
            self.changed.wait_for(lambda: query_id in self.terminated, timeout=timeout)


def stream_fact_orders(spark: SparkSession, bronze_path: str, target: str, checkpoint: str,
                       trigger: dict | None = None,
                       metrics_path: str | None = None) -> dict[str, tuple[int, int]]:
    """Read only new bronze rows and append validated fact orders.

    Each micro-batch also counts the rows passing each rule with
    ``observe`` (computed in the same pass as the facts); the counts of this
    run are returned per rule as ``(passed, failed)`` and, with
    ``metrics_path``, appended there as one row per rule.
    """
    rules = silver.order_rules()
    src = spark.readStream.schema(BRONZE_SCHEMA).parquet(bronze_path)
    shaped = silver.shape_orders(src)
    name = f"order_rules_{uuid.uuid4().hex[:12]}"
    observed = shaped.observe(
        name, F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.coalesce(r, F.lit(False))).alias(n) for n, r in rules.items()])
    listener = RuleCounts(name)
    spark.streams.addListener(listener)
    try:
        query = run_append(observed, target, checkpoint,
                           lambda df: expect_or_drop(df, rules), trigger)
        listener.wait_for(str(query.id))
    finally:
        spark.streams.removeListener(listener)
    rows = listener.totals.get("_rows", 0)
    counts = {n: (listener.totals.get(n, 0), rows - listener.totals.get(n, 0)) for n in rules}
    if metrics_path:
        spark.createDataFrame([(n, p, f) for n, (p, f) in counts.items()],
                              "rule STRING, passed BIGINT, failed BIGINT") \
            .coalesce(1).write.mode("append").parquet(metrics_path)
    return counts


def stream_fact_order_items(spark: SparkSession, bronze_path: str, target: str,
                            checkpoint: str, trigger: dict | None = None) -> None:
    """Read only new bronze rows and append validated order lines."""
    src = spark.readStream.schema(BRONZE_SCHEMA).parquet(bronze_path)
    run_append(src, target, checkpoint, silver.fact_order_items, trigger)


BRONZE_SCHEMA = ("order_id STRING, order_timestamp STRING, restaurant_id STRING, "
                 "customer_id STRING, order_type STRING, items STRING, total_amount DOUBLE, "
                 "payment_method STRING, order_status STRING")


def hourly_volume(facts: DataFrame) -> DataFrame:
    """Orders and revenue per restaurant and whole UTC hour of order time."""
    w = F.window("order_timestamp", "1 hour")
    return facts.groupBy("restaurant_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("_rev")
    ).select("restaurant_id", F.col("w.start").alias("window_start"),
             F.col("w.end").alias("window_end"), F.col("orders").cast("bigint"),
             F.col("_rev").cast("decimal(18,2)").alias("revenue"))


def upsert_partitions(batch: DataFrame, target: str, keys: Sequence[str],
                      partition_col: str) -> None:
    """Replace rows of ``batch``'s keys in a partitioned table, touching only its partitions.

    The stored rows of the partitions the batch touches are read (partition
    pruning), rows whose key the batch carries are replaced, and the result
    is checkpointed to the shared folder before a dynamic partition
    overwrite, so the write never reads the files it replaces. Applying the
    same batch twice gives the same table.
    """
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    touched = batch.select(partition_col).distinct()
    try:
        stored = spark.read.parquet(target).select(*batch.columns)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        stored = None
    if stored is None:
        merged = batch
    else:
        kept = (stored.join(bounded_broadcast(touched, 100_000), partition_col, "left_semi")
                .join(batch.select(*keys), list(keys), "left_anti"))
        merged = kept.unionByName(batch)
    merged = merged.checkpoint()
    (merged.repartition(partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(target))


def live_order_volume(messages: DataFrame, target: str, checkpoint: str,
                      trigger: dict | None = None, state_partitions: int | None = None) -> None:
    """Keep per-restaurant hourly volume current as messages arrive, late ones included.

    The aggregation state is keyed by restaurant and hour and has no
    watermark, so a message counts however late it comes. Each micro-batch
    emits only the windows it changed (update mode), and those rows replace
    their predecessors in a table partitioned by window month, so a batch
    rewrites only the months it touched; a replayed batch writes the same
    values again.
    """
    counts = hourly_volume(silver.fact_orders(bronze.decode_orders(messages)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("window_month",
                                 F.trunc(utc_date(F.col("window_start")), "month"))
        upsert_partitions(dated, target, ["restaurant_id", "window_start"], "window_month")

    spark = messages.sparkSession
    state_partitions = state_partitions or spark.sparkContext.defaultParallelism
    with shuffle_partitions(spark, state_partitions):
        query = (counts.writeStream.outputMode("update").foreachBatch(publish)
                 .option("checkpointLocation", checkpoint)
                 .trigger(**(trigger or {"availableNow": True})).start())
        query.awaitTermination()


def read_live_volume(spark: SparkSession, target: str) -> DataFrame:
    """The live hourly volume table without its partition column."""
    return spark.read.parquet(target).select(
        "restaurant_id", "window_start", "window_end", "orders", "revenue")


class ReplicaUpkeep:
    """Keep a keyed replica current from a change stream, batch by batch.

    The state table holds, per key, the position of the last applied change,
    whether that change removed the key, and the row values; it is
    partitioned into ``buckets`` by a hash of the key. A batch reduces its
    changes to the last one per key and merges them with the stored state of
    the buckets it touches only: the higher position wins, so a late update
    cannot revive a key deleted later, and re-applying a batch changes
    nothing. Batch ids are recorded once applied, so a replayed id is skipped,
    and a restart resumes from the stream's checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str],
                 order: Sequence[str], value_cols: Sequence[str], op_col: str = "operation",
                 delete_op: int = 1, before_image_op: int = 3, buckets: int = 64) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.values = list(value_cols)
        self.op_col = op_col
        self.delete_op = delete_op
        self.before_image_op = before_image_op
        self.buckets = buckets

    @property
    def state_path(self) -> str:
        return f"{self.root}/state"

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)) \
            .cast("int")

    def _committed(self) -> list[int]:
        try:
            rows = self.spark.read.parquet(f"{self.root}/_commits").select("batch").collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return sorted(int(r["batch"]) for r in rows)

    def _commit(self, batch_id: int) -> None:
        self.spark.createDataFrame([(batch_id,)], "b BIGINT").select(F.col("b").alias("batch")) \
            .coalesce(1).write.mode("overwrite").parquet(f"{self.root}/_commits/b={batch_id}")

    def _position(self) -> Column:
        return F.struct(*[F.col(c) for c in self.order])

    def initialize(self, snapshot: DataFrame, changes_schema: DataFrame) -> None:
        """Seed the state from a snapshot (position NULL, below any change).

        ``changes_schema`` is any frame with the change feed's columns; it
        supplies the types of the position columns.
        """
        if self._committed():
            return
        types = dict(changes_schema.dtypes)
        pos_type = "struct<" + ",".join(f"{c}:{types[c]}" for c in self.order) + ">"
        state = snapshot.select(*self.keys, *self.values,
                                F.lit(None).cast(pos_type).alias("_pos"),
                                F.lit(False).alias("_deleted"), self._bucket().alias("_bucket"))
        state.repartition("_bucket").write.mode("overwrite").partitionBy("_bucket") \
            .parquet(self.state_path)
        self._commit(-1)

    def current_state(self) -> DataFrame:
        return self.spark.read.parquet(self.state_path)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in self._committed():
            return
        last = last_change_per_key(batch, self.keys, self.order,
                                   F.col(self.op_col) == self.before_image_op)
        incoming = last.select(*self.keys, *self.values, self._position().alias("_pos"),
                               (F.col(self.op_col) == self.delete_op).alias("_deleted"),
                               self._bucket().alias("_bucket"))
        touched = incoming.select("_bucket").distinct()
        stored = self.current_state().join(F.broadcast(touched), "_bucket", "left_semi")
        packed = F.struct(F.col("_pos"), F.col("_deleted"), *[F.col(c) for c in self.values])
        merged = stored.unionByName(incoming).groupBy(*self.keys, "_bucket").agg(
            F.max(packed).alias("_s")).select(
            *self.keys, *[F.col(f"_s.{c}").alias(c) for c in self.values],
            F.col("_s._pos").alias("_pos"), F.col("_s._deleted").alias("_deleted"), "_bucket")
        ensure_checkpoint_dir(self.spark)
        merged = merged.checkpoint()
        (merged.repartition("_bucket").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_bucket")
         .parquet(self.state_path))
        self._commit(batch_id)

    def run(self, changes: DataFrame, checkpoint: str, trigger: dict | None = None) -> None:
        query = (changes.writeStream.foreachBatch(self.apply_batch)
                 .option("checkpointLocation", checkpoint)
                 .trigger(**(trigger or {"availableNow": True})).start())
        query.awaitTermination()

    def replica(self) -> DataFrame:
        """Present keys with their row values."""
        return self.current_state().filter(~F.col("_deleted")).select(*self.keys, *self.values)


def refresh_dates(summary_path: str, all_facts: DataFrame, new_facts: DataFrame) -> None:
    """Recompute the daily sales rows of the dates that new fact rows touch.

    Only those date partitions of the stored summary are replaced (dynamic
    partition overwrite); other dates keep their files. Re-running the same
    batch recomputes the same rows, so it changes nothing.
    """
    touched = new_facts.select("order_date").distinct()
    rows = sales_summary(all_facts.join(bounded_broadcast(touched, 100_000), "order_date",
                                        "left_semi"))
    (rows.repartition("order_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("order_date")
     .parquet(summary_path))
