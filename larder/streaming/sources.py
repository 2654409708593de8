"""Streaming sources for the order topic and the change feed.

In production the order topic is read with Spark's Kafka source; files with
the same ``key``/``value`` columns (a replay, or an archive of the topic)
use the file source. Both cap the work of one micro-batch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from larder.sources.tables import SCHEMAS, table_path

MAX_OFFSETS_PER_TRIGGER = 50_000


def kafka_options(bootstrap: str, topic: str, jaas_config: str | None = None,
                  max_offsets: int = MAX_OFFSETS_PER_TRIGGER,
                  min_partitions: int | None = None) -> dict[str, str]:
    """Options for one Kafka-protocol topic: earliest offsets, bounded batches, no data loss.

    ``min_partitions`` splits large topic partitions over more Spark tasks,
    so decoding uses every core even when the topic has few partitions.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(max_offsets),
        "failOnDataLoss": "true",
    }
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    if jaas_config:
        opts.update({"kafka.security.protocol": "SASL_SSL",
                     "kafka.sasl.mechanism": "PLAIN",
                     "kafka.sasl.jaas.config": jaas_config})
    return opts


def kafka_messages(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    return spark.readStream.format("kafka").options(**options).load()


def file_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """A table's Parquet files as a stream, read with the table's declared schema.

    When ``<folder>/<table>.parquet`` is a folder of part files, new files in it
    are streamed; when it is a single file, the files in ``folder`` that match
    ``glob`` (default ``<table>*.parquet``) are. Files are picked up in arrival
    order, at most ``max_files`` per micro-batch.
    """
    path = table_path(folder, table)
    first = (spark.read.format("binaryFile").load(path).select("path").limit(1).collect())
    is_folder = bool(first) and not first[0]["path"].rstrip("/").endswith(f"/{table}.parquet")
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if is_folder:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", glob or f"{table}*.parquet").parquet(folder)
