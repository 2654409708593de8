"""Stored facts are built once per state of their source files, and a date range reads only its months."""

from pyspark.sql import functions as F

from larder.plans import bronze, jobs
from larder.plans.stored import stored_table
from larder.session import new_work_dir


def test_dashboards_read_only_the_months_they_need(spark, sf001):
    plan = jobs.sales_kpis(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan and "parse_json" not in plan
    assert "items:" not in plan and "payment_method" not in plan


def test_a_table_is_built_once_per_state_of_its_sources(spark):
    folder = new_work_dir(spark, "sources")
    source = f"{folder}/reviews.parquet"
    built = []

    def build():
        built.append(1)
        return spark.read.parquet(source).withColumn("order_date", F.make_date(F.lit(2025), "month", F.lit(1)))

    spark.createDataFrame([(1,), (2,), (2,)], "month int").write.parquet(source)
    for _ in range(2):
        table = stored_table(spark, folder, "reviews_by_month", ["reviews"], build, "order_date")
        assert sorted(r["order_month"] for r in table.collect()) == [202501, 202502, 202502] and len(built) == 1
    spark.createDataFrame([(3,)], "month int").write.mode("append").parquet(source)
    assert stored_table(spark, folder, "reviews_by_month", ["reviews"], build, "order_date").count() == 4 and len(built) == 2


def test_messages_are_decoded_once_for_all_facts(spark, monkeypatch):
    folder = new_work_dir(spark, "topic")
    # A made-up order.
    order = """{"order_id": "O1", "timestamp": "2025-01-01T10:00:00Z", "restaurant_id": "R1", "customer_id": "C1", "order_type": "dine_in",
        "items": [{"item_id": "I1", "name": "Soup", "category": "Main", "quantity": 2, "unit_price": 4.5, "subtotal": 9.0}],
        "total_amount": 9.0, "payment_method": "card", "order_status": "completed"}"""
    spark.createDataFrame([(bytearray(order.encode()),)], "value binary").write.parquet(f"{folder}/order_messages.parquet")
    decoded, decode = [], bronze.decode_orders
    monkeypatch.setattr(bronze, "decode_orders", lambda *a: decoded.append(1) or decode(*a))
    assert jobs.stored_orders(spark, folder).first()["item_count"] == 1
    assert jobs.stored_order_items(spark, folder).first()["quantity"] == 2
    assert len(decoded) == 1
