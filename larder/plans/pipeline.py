"""The whole order pipeline in dependency order: bronze, silver, gold.

Streams carry rows from layer to layer with checkpoints, so running the
pipeline again without new input adds nothing and a stopped run resumes
where it left off. Marts are recomputed from the written silver tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans import bronze, follow_up, gold, silver
from larder.sources.files import append_new, persist
from larder.sources.tables import SCHEMAS, read_source
from larder.streaming import jobs as streams
from larder.streaming.latest_rows import LatestRows
from larder.streaming.sources import file_stream

REVIEW_ANALYSIS_SCHEMA = SCHEMAS["reviews"] + ", analysis_json STRING"


class Warehouse:
    """The pipeline's tables under one folder, each kept current by its own stream."""

    def __init__(self, spark: SparkSession, source_folder: str, warehouse: str,
                 trigger: dict | None = None, messages: DataFrame | None = None) -> None:
        """``messages`` is the order topic as a stream (for example
        ``streaming.sources.kafka_messages``); by default the topic's files in
        ``source_folder`` are streamed."""
        self.spark = spark
        self.source = source_folder
        self.root = warehouse.rstrip("/")
        self.trigger = trigger
        self.messages = messages

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _ck(self, table: str) -> str:
        return f"{self.root}/_checkpoints/{table}"

    def ingest(self) -> DataFrame:
        """Append new topic messages to ``bronze_orders``, decoded."""
        topic = self.messages
        if topic is None:
            topic = file_stream(self.spark, self.source, "order_messages")
        streams.ingest_messages(topic, self.path("bronze_orders"), self._ck("bronze_orders"),
                                self.trigger)
        return self.spark.read.parquet(self.path("bronze_orders"))

    def backfill(self) -> DataFrame:
        """Historical and live orders in one typed bronze table, each loaded once.

        One streaming query unions the history table (read with its declared
        schema) and the live bronze rows and appends to ``orders_typed``; its
        checkpoint makes the history load happen once and a rerun add nothing.
        """
        self.ingest()
        history = file_stream(self.spark, self.source, "historical_orders")
        live = self.spark.readStream.schema(streams.BRONZE_SCHEMA).parquet(
            self.path("bronze_orders"))
        streams.run_append(bronze.backfill_orders(history, live), self.path("orders_typed"),
                           self._ck("orders_typed"), trigger=self.trigger)
        return self.spark.read.parquet(self.path("orders_typed"))

    def current_orders(self) -> DataFrame:
        """One row per order with its latest reported state, from order history and the live topic.

        The latest order time wins, whole row by whole row. On equal times a
        live row goes before history, and among live rows that of the later
        message. History is loaded before the first message.
        """
        place = ["timestamp", "topic", "partition", "offset"]
        topic = self.messages
        if topic is None:
            topic = file_stream(self.spark, self.source, "order_messages")
        live = bronze.live_orders(bronze.decode_orders(topic, place), *place).withColumn("is_live", F.lit(True))
        history = bronze.history_orders(read_source(self.spark, self.source, "historical_orders"))
        current = LatestRows(self.spark, self.path("current_orders"), ["order_id"], ["order_timestamp", "is_live", *place], live.schema)
        current.start(history.withColumn("is_live", F.lit(False)))
        current.run(live, self._ck("current_orders"), self.trigger)
        return current.read().select(*history.columns)

    def fact_orders(self) -> DataFrame:
        self.ingest()
        streams.stream_fact_orders(self.spark, self.path("bronze_orders"),
                                   self.path("fact_orders"), self._ck("fact_orders"),
                                   self.trigger, self.path("fact_order_rule_counts"))
        return self.spark.read.parquet(self.path("fact_orders")).select(
            *silver.FACT_ORDER_COLUMNS)

    def rejected_orders(self) -> DataFrame:
        """Append new topic messages that the fact rules reject to ``rejected_orders``.

        The stream's checkpoint makes a rerun add no message twice.
        """
        topic = self.messages
        if topic is None:
            topic = file_stream(self.spark, self.source, "order_messages")
        streams.run_append(topic, self.path("rejected_orders"), self._ck("rejected_orders"),
                           follow_up.rejected_messages, self.trigger)
        return self.spark.read.parquet(self.path("rejected_orders"))

    def replayed_orders(self) -> DataFrame:
        """Repair rejected messages and add the orders that then pass to the table of replayed fact orders.

        Messages that still fail stay in quarantine, in ``orders_beyond_repair``.
        """
        place = ["topic", "partition", "offset"]
        rejected = self.rejected_orders()
        replayed = append_new(follow_up.repaired_orders(rejected), self.path("replayed_orders"), place)
        append_new(rejected.join(replayed.select(*place), place, "left_anti").select(*rejected.columns),
                   self.path("orders_beyond_repair"), place)
        return replayed

    def fact_order_items(self) -> DataFrame:
        self.ingest()
        streams.stream_fact_order_items(self.spark, self.path("bronze_orders"),
                                        self.path("fact_order_items"),
                                        self._ck("fact_order_items"), self.trigger)
        return self.spark.read.parquet(self.path("fact_order_items"))

    def fact_reviews(self) -> DataFrame:
        """Score new reviews once (raw output stored first), then parse and validate."""
        streams.run_append(file_stream(self.spark, self.source, "reviews"),
                           self.path("review_analysis"), self._ck("review_analysis"),
                           silver.keyword_scorer, self.trigger)
        analysed = self.spark.readStream.schema(REVIEW_ANALYSIS_SCHEMA).parquet(
            self.path("review_analysis"))
        streams.run_append(analysed, self.path("fact_reviews"), self._ck("fact_reviews"),
                           silver.fact_reviews, self.trigger)
        return self.spark.read.parquet(self.path("fact_reviews")).select(
            *silver.FACT_REVIEW_COLUMNS)


    def refresh_sales_summary(self) -> DataFrame:
        """Bring the daily sales mart up to date from the fact rows added since last time.

        A stream over the fact orders table hands each micro-batch of new
        rows to ``refresh_dates``, which recomputes only the dates those rows
        touch from the whole fact table; other dates keep their files. The
        first run builds every date.
        """
        facts_path = self.path("fact_orders")
        schema = self.spark.read.parquet(facts_path).schema
        new_rows = self.spark.readStream.schema(schema).parquet(facts_path)

        def refresh(batch: DataFrame, batch_id: int) -> None:
            streams.refresh_dates(self.path("sales_summary"),
                                  self.spark.read.parquet(facts_path), batch)

        query = (new_rows.writeStream.foreachBatch(refresh)
                 .option("checkpointLocation", self._ck("sales_summary"))
                 .trigger(**(self.trigger or {"availableNow": True})).start())
        query.awaitTermination()
        return self.spark.read.parquet(self.path("sales_summary")).select(
            *gold.SALES_SUMMARY_COLUMNS)


def run_all_layers(spark: SparkSession, source_folder: str, warehouse: str,
                   trigger: dict | None = None, messages: DataFrame | None = None) -> DataFrame:
    """Run ingestion, facts and marts in order; return each written table's row count."""
    wh = Warehouse(spark, source_folder, warehouse, trigger, messages)
    wh.ingest()
    facts = wh.fact_orders()
    items = wh.fact_order_items()
    reviews = wh.fact_reviews()
    restaurants = read_source(spark, source_folder, "restaurants")
    persist(gold.sales_summary(facts).repartition("order_date"), wh.path("sales_summary"),
            ["order_date"])
    persist(gold.customer_360(read_source(spark, source_folder, "customers"), restaurants,
                              facts, items, read_source(spark, source_folder, "reviews")),
            wh.path("customer_360"))
    persist(gold.restaurant_reviews(restaurants, reviews), wh.path("restaurant_reviews"))

    tables = ["bronze_orders", "fact_orders", "fact_order_items", "fact_reviews",
              "sales_summary", "customer_360", "restaurant_reviews"]
    counts = [(t, spark.read.parquet(wh.path(t)).count()) for t in tables]
    return spark.createDataFrame(counts, "table_name STRING, row_count BIGINT").select(
        "table_name", F.col("row_count").cast("bigint"))
