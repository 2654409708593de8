"""Follow-up analyses on small made-up rows, and rejected messages on the sf0.01 topic."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from larder.plans import follow_up, jobs
from larder.plans.pipeline import Warehouse
from larder.session import new_work_dir
from larder.sources.tables import read_source


def test_rejected_messages_complete_the_facts(spark, sf001):
    warehouse = Warehouse(spark, sf001, new_work_dir(spark, "warehouse"))
    rejected = warehouse.rejected_orders()
    messages = read_source(spark, sf001, "order_messages")
    n = rejected.count()
    assert n + jobs.fact_orders(spark, sf001).count() == messages.count()
    counts = {r["rule"]: r["failed"] for r in jobs.expectation_metrics(spark, sf001).collect()}
    listed = rejected.select(F.explode("failed_rules").alias("rule")).groupBy("rule").count().collect()
    assert {r["rule"]: r["count"] for r in listed} == {k: v for k, v in counts.items() if v}
    place = ["topic", "partition", "offset", "value"]
    assert rejected.select(place).exceptAll(messages.select(place)).isEmpty()
    assert warehouse.rejected_orders().count() == n


def test_menu_price_in_force(spark):
    day = lambda d: dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc)
    lines = spark.createDataFrame(
        [("r", "i", day(d), Decimal(price)) for d, price in ((1, "10.50"), (2, "10.51"), (5, "20.00"), (9, "1.00"))]
        + [("r", "unknown", day(1), Decimal("3.00"))],
        "restaurant_id STRING, item_id STRING, order_timestamp TIMESTAMP, unit_price DECIMAL(10,2)")
    menu = spark.createDataFrame([("r", "i", Decimal("10.00"))] * 2, "restaurant_id STRING, item_id STRING, price DECIMAL(10,2)")
    changes = spark.createDataFrame([("r", "i", day(5), Decimal("20.00")), ("r", "i", day(8), None)],
                                    "restaurant_id STRING, item_id STRING, valid_from TIMESTAMP, price DECIMAL(10,2)")
    priced = follow_up.with_menu_price(lines, menu, changes)
    found = {(r["item_id"], r["unit_price"]): (r["menu_price"], r["is_off"]) for r in priced.collect()}
    assert found == {("i", Decimal("10.50")): (10, False), ("i", Decimal("10.51")): (10, True),
                     ("i", Decimal("20.00")): (20, False), ("i", Decimal("1.00")): (None, False),
                     ("unknown", Decimal("3.00")): (None, False)}
    report = {r["item_id"]: tuple(r)[2:] for r in follow_up.price_drift(priced).collect()}
    assert report == {"i": (4, 1, 1, Decimal("0.00"), Decimal("0.51")), "unknown": (1, 1, 0, None, None)}
