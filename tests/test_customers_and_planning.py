"""Linked customer records, replayed messages, review requests, key checks and forecasts; small rows are made up for the tests."""

import datetime as dt
import json
import re
from decimal import Decimal

from pyspark.sql import functions as F

from larder.operators.keys import check_foreign_key, check_primary_key
from larder.operators.links import linked_records
from larder.plans import baskets, follow_up, jobs, planning
from larder.session import new_work_dir
from tests.conftest import data_root

DAY = dt.datetime(2025, 3, 1, 18, 30, tzinfo=dt.timezone.utc)


def test_links_reach_through_chains_and_common_keys(spark):
    chain = [(f"c{n:03}", f"k{n + m}") for n in range(60) for m in (0, 1)]
    star = [(f"s{n:03}", "shared") for n in range(200)]
    alone = [("z1", "only"), ("z1", "only")]
    groups = {r["id"]: r["group_id"] for r in linked_records(
        spark.createDataFrame(chain[::-1] + star + alone, "id string, key string")).collect()}
    assert groups == {f"c{n:03}": "c000" for n in range(1, 60)} | {f"s{n:03}": "s000" for n in range(1, 200)}
    assert linked_records(spark.createDataFrame([], "id string, key string")).isEmpty()


def test_contact_keys(spark):
    rows = [("a", " Ann@Example.org ", "+999 (55) 702-46-94"), ("b", "ann@example.org", "557024694"), ("c", " ", "12345678"), ("d", None, None)]
    keys = {tuple(r) for r in follow_up.contact_keys(spark.createDataFrame(rows, "customer_id string, email string, phone string")).collect()}
    assert keys == {(i, k) for i in "ab" for k in ("e-mail ann@example.org", "phone 557024694")}


def test_only_faults_of_form_are_repaired(spark):
    good = {"order_id": "o", "timestamp": "2025-03-01T18:30:00Z", "restaurant_id": "r", "customer_id": "c", "order_type": "delivery",
            "items": [{"item_id": "i"}], "total_amount": 45.5, "payment_method": "cash", "order_status": "ready", "created_at": "2025-03-02T00:00:00Z"}
    changes = [{"total_amount": "45.50"}, {"total_amount": "45.50 USD"}, {"payment_method": " Cash "}, {"payment_method": "cheque"},
               {"timestamp": "01/03/2025 18:30"}, {"timestamp": "31/02/2025 18:30"}, {"timestamp": None}, {"timestamp": ""}, {"order_id": None}]
    values = [json.dumps(good | change) for change in changes] + ["no json", None]
    messages = spark.createDataFrame([("t", 0, n, v and v.encode()) for n, v in enumerate(values)],
                                     "topic string, partition int, offset bigint, value binary")
    found = {r["offset"]: r for r in follow_up.repaired_orders(messages).collect()}
    assert sorted(found) == [0, 2, 4, 6]
    assert found[0]["total_amount"] == Decimal("45.50") and found[2]["payment_method"] == "cash"
    assert found[4]["order_date"] == dt.date(2025, 3, 1) and found[4]["order_hour"] == 18 and found[6]["order_date"] == dt.date(2025, 3, 2)


def test_review_requests_list_all_dishes(spark):
    dishes = lambda *names: json.dumps([{"name": n} for n in names])
    rows = [("one", dishes("Soup")), ("two", dishes("Soup", "Soup")), ("three", dishes("Soup", "Rice", "Tea")), ("none", "[]"),
            ("lone", '{"name": "Tea"}'), ("reviewed", dishes("Soup"))]
    orders = spark.createDataFrame([(i, "c", "r", DAY, items, "completed") for i, items in rows] + [("open", "c", "r", DAY, dishes("Tea"), "ready")],
                                   "order_id string, customer_id string, restaurant_id string, order_timestamp timestamp, items string, order_status string")
    found = follow_up.review_requests(
        orders, spark.createDataFrame([("c", "c@example.org")], "customer_id string, email string"),
        spark.createDataFrame([("r", " Blue Door ")], "restaurant_id string, name string"), spark.createDataFrame([("reviewed",), (None,)], "order_id string"))
    begin = "How was your order from Blue Door? Tell us about "
    assert {r["order_id"]: r["message"].removeprefix(begin) for r in found.collect()} == {
        "one": "Soup.", "two": "Soup and Soup.", "three": "Soup, Rice, and Tea.", "lone": "Tea."}
    assert {r["send_on"] for r in found.collect()} == {dt.date(2025, 3, 2)}


def test_key_checks_count_rows(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), (None, 1), ("c", None)], "x string, y int")
    known = spark.createDataFrame([("a", 1), ("a", 1), (None, 1)], "x string, y int")
    assert tuple(check_primary_key(rows, "t", ["x", "y"]).first()) == ("t", "x,y", None, 5, 2, 2)
    assert tuple(check_foreign_key(rows, "t", ["x"], known, "o").first()) == ("t", "x", "o", 5, 1, 2)
    assert tuple(check_primary_key(rows.limit(0), "t", ["x"]).first())[3:] == (0, 0, 0)


def test_recommendations_leave_out_what_was_had(spark):
    lines = spark.createDataFrame([("r", o, i) for o, items in {"1": "abc", "2": "ab", "3": "a", "4": "xy"}.items() for i in items],
                                  "restaurant_id string, order_id string, item_id string")
    orders = spark.createDataFrame([("ann", "r", "3"), ("bob", "r", "2"), ("cy", "other", "1"), ("di", "r", "1")],
                                   "customer_id string, restaurant_id string, order_id string")
    found = sorted(map(tuple, baskets.recommended_items(orders, lines).collect()))
    assert found == [("ann", "r", 1, "b", 2), ("ann", "r", 2, "c", 1), ("bob", "r", 1, "c", 2)]
    assert baskets.recommended_items(orders, lines, best=1).count() == 2


def test_recommendations_with_missing_and_repeated_values(spark):
    lines = spark.createDataFrame([("r", "1", "a"), ("r", "1", "b"), ("r", "1", "b"), ("r", "2", "a"), ("r", "2", None),
                                   (None, "1", "a"), (None, "1", "b"), ("q", "1", "a"), ("q", "1", "c"), ("q", "2", "a")],
                                  "restaurant_id string, order_id string, item_id string")
    orders = spark.createDataFrame([("ann", "r", "2"), ("ann", "r", "2"), (None, "r", "2"), ("cy", None, "1"), ("di", "q", "2"), ("di", "r", "2")],
                                   "customer_id string, restaurant_id string, order_id string")
    found = {tuple(r) for r in baskets.recommended_items(orders, lines).collect()}
    assert found == {("ann", "r", 1, "b", 1), (None, "r", 1, "b", 1), ("di", "r", 1, "b", 1), ("di", "q", 1, "c", 1)}
    assert baskets.recommended_items(orders.limit(0), lines).isEmpty()


def test_recommendations_sum_scores_once_by_a_short_key(spark):
    lines = spark.createDataFrame([("r", "1", "a"), ("r", "1", "b"), ("r", "2", "a")], "restaurant_id string, order_id string, item_id string")
    orders = spark.createDataFrame([("ann", "r", "2")], "customer_id string, restaurant_id string, order_id string")
    plan = baskets.recommended_items(orders, lines)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert not [keys for keys in dealt if "item_id" in keys]
    assert not re.search(r"keys=\[[^\]]*had#", plan)


def test_forecast_beats_repeating_the_last_week(spark):
    folder = f"{data_root()}/sf0.1"
    forecast = jobs.forecast_hourly_orders(spark, folder)
    start, end = jobs.FORECAST_START, jobs.FORECAST_START + dt.timedelta(hours=jobs.FORECAST_HOURS)
    hour = F.date_trunc("hour", "order_timestamp")
    counts = jobs.stored_orders(spark, folder).groupBy("restaurant_id", hour.alias("hour_start")).count()
    week = counts.where((F.col("hour_start") >= F.lit(start - dt.timedelta(weeks=1))) & (F.col("hour_start") < F.lit(start)))
    repeats = week.select("restaurant_id", F.explode(F.array(*[
        F.col("hour_start") + F.expr(f"INTERVAL {7 * n} DAYS") for n in range(1, 6)])).alias("hour_start"), F.col("count").alias("repeated"))
    both = (forecast.join(counts, ["restaurant_id", "hour_start"], "left").join(repeats, ["restaurant_id", "hour_start"], "left")
            .fillna(0, ["count", "repeated"]))
    ours, theirs = both.agg(F.sum(F.pow(F.col("expected_orders") - F.col("count"), 2)), F.sum(F.pow(F.col("repeated") - F.col("count"), 2))).first()
    assert ours <= 0.7 * theirs
    for row in both.groupBy(F.floor(F.hour("hour_start") / 6)).agg(F.sum("expected_orders").alias("e"), F.sum("count").alias("n")).collect():
        assert abs(row["e"] - row["n"]) <= 0.25 * row["n"] + 20
    rows, least, last = forecast.agg(F.count("expected_orders"), F.min("expected_orders"), F.max("hour_start")).first()
    assert rows == forecast.select("restaurant_id").distinct().count() * jobs.FORECAST_HOURS and least >= 0
    assert last.timestamp() == end.timestamp() - 3600


def test_restaurants_without_recent_orders_expect_none(spark):
    facts = spark.createDataFrame([("r", DAY, DAY.date())], "restaurant_id string, order_timestamp timestamp, order_date date")
    demand = planning.learn_demand(facts, DAY + dt.timedelta(days=365), new_work_dir(spark, "demand"))
    assert planning.expected_orders(demand, DAY.replace(minute=0), 3).agg(F.count("*"), F.sum("expected_orders")).first()[:] == (3, 0.0)
