"""Streams: restarts add nothing, streaming equals batch, refreshes are idempotent."""

import os

from pyspark.sql import functions as F

from larder.operators.quality import expectation_metrics
from larder.plans import bronze, gold, silver
from larder.plans.pipeline import run_all_layers
from larder.sources.tables import SCHEMAS, read_source
from larder.streaming import jobs as streams


def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_run_all_layers_twice_changes_nothing(spark, tmp_path):
    first = counts(run_all_layers(spark, small_dir(), str(tmp_path / "wh")))
    second = counts(run_all_layers(spark, small_dir(), str(tmp_path / "wh")))
    assert first == second
    msgs = read_source(spark, small_dir(), "order_messages")
    assert first["bronze_orders"] == msgs.count()
    assert first["fact_orders"] == silver.fact_orders(bronze.decode_orders(msgs)).count()
    assert first["restaurant_reviews"] == read_source(spark, small_dir(), "restaurants").count()
    streamed = spark.read.parquet(str(tmp_path / "wh" / "fact_order_rule_counts"))
    batch = expectation_metrics(silver.shape_orders(bronze.decode_orders(msgs)),
                                silver.order_rules())
    first_run = streamed.groupBy("rule").agg(F.max("passed").alias("passed"),
                                             F.max("failed").alias("failed"))
    assert sorted(map(tuple, first_run.collect())) == sorted(map(tuple, batch.collect()))
    assert streamed.filter("passed + failed = 0").count() == len(silver.order_rules())


def replay(spark, tmp_path, files):
    msgs = read_source(spark, small_dir(), "order_messages")
    folder = str(tmp_path / "replay")
    msgs.repartitionByRange(files, "timestamp").write.mode("overwrite").parquet(folder)
    return msgs, spark.readStream.schema(SCHEMAS["order_messages"]) \
        .option("maxFilesPerTrigger", "1").parquet(folder)


def test_live_volume_equals_batch_and_survives_restart(spark, tmp_path):
    msgs, stream = replay(spark, tmp_path, 3)
    target, ck = str(tmp_path / "live"), str(tmp_path / "ck")
    streams.live_order_volume(stream, target, ck)
    streams.live_order_volume(stream, target, ck)
    got = streams.read_live_volume(spark, target)
    want = streams.hourly_volume(silver.fact_orders(bronze.decode_orders(msgs)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_refresh_touches_only_new_dates_and_is_idempotent(spark, tmp_path):
    msgs = read_source(spark, small_dir(), "order_messages")
    cut = F.lit("2026-01-01 00:00:00").cast("timestamp")
    early, late = msgs.filter(F.col("timestamp") < cut), msgs.filter(F.col("timestamp") >= cut)
    path = str(tmp_path / "summary")
    first = gold.sales_summary(silver.fact_orders(bronze.decode_orders(early)))
    first.write.partitionBy("order_date").parquet(path)
    all_facts = silver.fact_orders(bronze.decode_orders(msgs))
    new_facts = silver.fact_orders(bronze.decode_orders(late))
    untouched = first.join(new_facts.select("order_date").distinct(), "order_date", "left_anti")
    before = {r["order_date"]: r for r in untouched.collect()}
    for _ in range(2):
        streams.refresh_dates(path, all_facts, new_facts)
    got = spark.read.parquet(path).select(*first.columns)
    want = gold.sales_summary(all_facts)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    after = {r["order_date"]: r for r in got.collect()}
    assert all(after[d] == r for d, r in before.items())


def test_backfill_loads_history_once(spark, tmp_path):
    from larder.plans.pipeline import Warehouse
    wh = Warehouse(spark, small_dir(), str(tmp_path / "wh"))
    first = wh.backfill().count()
    again = wh.backfill().count()
    history = read_source(spark, small_dir(), "historical_orders").count()
    messages = read_source(spark, small_dir(), "order_messages").count()
    assert first == again == history + messages
