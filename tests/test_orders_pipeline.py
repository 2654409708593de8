"""Order messages to facts and marts, on small hand-made rows including odd ones."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder.functions.money import mean_half_up
from larder.functions.time import parse_iso_timestamp
from larder.plans import bronze, gold, silver
from larder.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def item(item_id="ITEM-1", qty=1, price=10.0, subtotal=None, name="Dal", category="Main"):
    return {"item_id": item_id, "name": name, "category": category, "quantity": qty,
            "unit_price": price, "subtotal": price * qty if subtotal is None else subtotal}


def order(order_id="O-1", ts="2025-05-01T12:00:00Z", rest="R-1", cust="C-1",
          otype="delivery", items=None, amount=10.0, pay="card", status="delivered", **extra):
    body = {"order_id": order_id, "timestamp": ts, "restaurant_id": rest, "customer_id": cust,
            "order_type": otype, "items": [item()] if items is None else items,
            "total_amount": amount, "payment_method": pay, "order_status": status}
    body.update(extra)
    return json.dumps(body).encode()


def messages(spark, values):
    # Made-up topic rows for the tests.
    rows = [(b"R-1", v, "orders", 0, i, dt.datetime(2025, 5, 1, tzinfo=UTC), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMAS["order_messages"])


def test_decode_keeps_every_message_and_nulls_non_objects(spark):
    values = [order(), b'{"order_id": "O-2", "timest', b"ping", b"{}", None,
              b"\xff\xfe garbage", b"[1, 2]",
              json.dumps({"order_id": 7, "total_amount": "45.50", "items": {"item_id": "X"},
                          "notes": "x" * 3000}).encode()]
    out = bronze.decode_orders(messages(spark, values)).collect()
    assert len(out) == len(values)
    assert out[0]["order_id"] == "O-1" and out[0]["total_amount"] == 10.0
    for r in out[1:7]:
        assert all(v is None for v in r), r
    odd = out[7]
    assert odd["order_id"] == "7"
    assert odd["total_amount"] is None
    assert json.loads(odd["items"]) == {"item_id": "X"}


@pytest.mark.parametrize("text,expected", [
    ("2025-01-01T10:00:00Z", dt.datetime(2025, 1, 1, 10)),
    ("2025-01-01T10:00:00.123456Z", dt.datetime(2025, 1, 1, 10, 0, 0, 123456)),
    ("2025-01-01 10:00:00", dt.datetime(2025, 1, 1, 10)),
    ("2025-01-01T14:00:00+04:00", dt.datetime(2025, 1, 1, 10)),
    ("2025-01-01T10:00:00", dt.datetime(2025, 1, 1, 10)),
    ("01/01/2025 10:00", None),
    ("2025-01-01", None),
    ("soon", None),
    (None, None),
])
def test_parse_iso_timestamp(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t STRING").select(
        parse_iso_timestamp(F.col("t")).alias("ts")).first()["ts"]
    assert got == expected


def test_each_order_rule_drops_alone(spark):
    values = [
        order("OK"),
        order(None),
        order("BAD-TS", ts="31/12/2025 10:00"),
        order("NO-CUST", cust=None),
        order("NO-REST", rest=None),
        order("NO-ITEMS", items=[]),
        order("ZERO", amount=0),
        order("TINY", amount=0.004),
        order("STATUS", status="Delivered"),
        order("PAY", pay=" card"),
        order("TEXT-AMOUNT", amount="10.00"),
    ]
    facts = silver.fact_orders(bronze.decode_orders(messages(spark, values)))
    assert [r["order_id"] for r in facts.collect()] == ["OK"]
    metrics = {r["rule"]: (r["passed"], r["failed"]) for r in gold_metrics(spark, values)}
    assert metrics["valid_order_id"] == (10, 1)
    assert metrics["valid_amount"] == (8, 3)
    assert all(p + f == len(values) for p, f in metrics.values())


def gold_metrics(spark, values):
    from larder.operators.quality import expectation_metrics
    shaped = silver.shape_orders(bronze.decode_orders(messages(spark, values)))
    return expectation_metrics(shaped, silver.order_rules()).collect()


def test_calendar_fields_are_utc_and_items_count_lines(spark):
    values = [order("A", ts="2025-05-04T01:30:00+04:00", items=item()),
              order("B", ts="2025-05-03 23:59:59", items=[item(), item("ITEM-2")])]
    rows = {r["order_id"]: r for r in
            silver.fact_orders(bronze.decode_orders(messages(spark, values))).collect()}
    a, b = rows["A"], rows["B"]
    assert a["order_date"] == dt.date(2025, 5, 3) and a["order_hour"] == 21
    assert a["day_of_week"] == "Saturday" and a["is_weekend"]
    assert a["item_count"] == 1 and b["item_count"] == 2
    assert b["order_hour"] == 23


def test_order_items_trust_subtotal_and_drop_text_prices(spark):
    lines = [item("I-1", 2, 5.0, subtotal=99.99), item("I-2", 1, 4.0),
             {"item_id": "I-3", "quantity": 1, "unit_price": "4.50", "subtotal": 4.5},
             item("I-4", 0, 3.0), item("I-5", 1, 1.005, subtotal=1.005)]
    values = [order("O", items=lines, amount=0)]
    facts = silver.fact_order_items(bronze.decode_orders(messages(spark, values)))
    rows = {r["item_id"]: r for r in facts.collect()}
    assert set(rows) == {"I-1", "I-2", "I-5"}
    assert rows["I-1"]["subtotal"] == Decimal("99.99")
    assert rows["I-5"]["unit_price"] == Decimal("1.01")


def test_mean_half_up_is_exact(spark):
    df = spark.createDataFrame([(Decimal("0.01"),), (Decimal("0.02"),)], "x DECIMAL(10,2)")
    got = df.agg(mean_half_up(F.sum("x"), F.count("x")).alias("m")).first()["m"]
    assert got == Decimal("0.02")
    neg = spark.createDataFrame([(Decimal("-0.01"),), (Decimal("-0.02"),)], "x DECIMAL(10,2)")
    assert neg.agg(mean_half_up(F.sum("x"), F.count("x")).alias("m")).first()["m"] == \
        Decimal("-0.02")


def facts_of(spark, values):
    return silver.fact_orders(bronze.decode_orders(messages(spark, values)))


def test_sales_summary_counts_repeats_in_revenue_only(spark):
    values = [order("A", amount=10.0), order("A", amount=10.0, status="ready"),
              order("B", cust="C-2", otype="Dine_in", amount=5.0)]
    row = gold.sales_summary(facts_of(spark, values)).first()
    assert row["total_orders"] == 2
    assert row["total_revenue"] == Decimal("25.00")
    assert row["avg_order_value"] == Decimal("8.33")
    assert row["unique_customers"] == 2
    assert row["delivery_orders"] == 2 and row["dine_in_orders"] == 0


def test_customer_360_tiers_ties_and_missing_customers(spark):
    # Made-up customers, restaurants and reviews for the tier and favourite rules.
    customers = spark.createDataFrame(
        [("C-1", "Ann", "a@x", "Doha", dt.date(2024, 1, 1)),
         ("C-2", "Bo", None, None, None), ("C-3", "Cy", "c@x", "Rome", dt.date(2024, 2, 1))],
        SCHEMAS["customers"].replace(" phone STRING,", ""))
    restaurants = spark.createDataFrame(
        [("R-1", "First", "Doha", None, None, None, None),
         ("R-2", "Second", "Doha", None, None, None, None)], SCHEMAS["restaurants"])
    values = [order("A", rest="R-2", amount=4999.99, items=[item("I", 1, 4999.99, name="Zeta")]),
              order("B", rest="R-1", amount=0.01, items=[item("J", 1, 0.01, name="Alpha")]),
              order("C", cust="C-3", amount=5000.0, items=[item("K", 2, 2500.0, name="Kofta")])]
    bronze_df = bronze.decode_orders(messages(spark, values))
    reviews = spark.createDataFrame(
        [("V-1", "A", "C-1", "R-2", "ok", 4, None), ("V-2", "B", "C-1", "R-1", "meh", 3, None),
         ("V-3", "B", "C-1", "R-1", "bad", -1, None)], SCHEMAS["reviews"])
    out = {r["customer_id"]: r for r in gold.customer_360(
        customers, restaurants, silver.fact_orders(bronze_df), silver.fact_order_items(bronze_df),
        reviews).collect()}
    c1, c2, c3 = out["C-1"], out["C-2"], out["C-3"]
    assert c1["lifetime_spend"] == Decimal("5000.00") and c1["loyalty_tier"] == "Platinum"
    assert c1["favorite_restaurant"] == "First"
    assert c1["favorite_item"] == "Alpha"
    assert c1["total_reviews"] == 2 and c1["avg_rating_given"] == Decimal("3.50")
    assert c2["total_orders"] == 0 and c2["lifetime_spend"] == Decimal("0.00")
    assert c2["loyalty_tier"] == "Bronze" and not c2["is_vip"]
    assert c2["favorite_item"] is None and c2["last_order_date"] is None
    assert c3["is_vip"] and c3["favorite_restaurant"] == "First"


def test_loyalty_thresholds(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in
                                ["499.99", "500.00", "1999.99", "2000", "4999.99", "5000"]],
                               "s DECIMAL(18,2)")
    tiers = [r[0] for r in df.select(gold.loyalty_tier(F.col("s"))).collect()]
    assert tiers == ["Bronze", "Silver", "Silver", "Gold", "Gold", "Platinum"]


def test_keyword_scorer_and_review_rules(spark):
    # Made-up review texts covering case, padding, emoji and NULL.
    reviews = spark.createDataFrame([
        ("V-1", None, None, "R", "  The DRIVER was late!! 😡 ", 1, None),
        ("V-2", None, None, "R", "Tiny portion, overpriced.", 3, None),
        ("V-3", None, None, "R", None, 5, None),
        ("V-4", None, None, "R", "lately fine", None, None),
        ("V-5", None, None, "R", "pricey", 0, None),
        ("V-6", None, None, "R", "cold food", -1, None),
    ], SCHEMAS["reviews"])
    out = {r["review_id"]: r for r in silver.fact_reviews(silver.keyword_scorer(reviews)).collect()}
    assert set(out) == {"V-1", "V-2", "V-3", "V-5"}
    v1, v2, v3 = out["V-1"], out["V-2"], out["V-3"]
    assert v1["sentiment"] == "negative" and v1["issue_delivery"]
    assert v1["issue_delivery_reason"] != "" and v1["issue_pricing_reason"] == ""
    assert v2["sentiment"] == "neutral" and v2["issue_portion_size"] and v2["issue_pricing"]
    assert v3["sentiment"] == "positive" and not any(
        v3[f"issue_{i}"] for i in silver.ISSUES)
    assert out["V-5"]["sentiment"] == "negative" and not out["V-5"]["issue_pricing"]
    parsed = json.loads(v1["analysis_json"])
    assert parsed["issue_delivery"] is True


def test_broken_scorer_output_is_dropped(spark):
    scored = spark.createDataFrame(
        [("V-1", None, None, "R", "x", 4, None, "```json {}```"),
         ("V-2", None, None, "R", "x", 4, None, '{"sentiment": "Positive"}')],
        SCHEMAS["reviews"] + ", analysis_json STRING")
    assert silver.fact_reviews(scored).count() == 0


def test_model_scorer_runs_a_callers_model_per_batch(spark):
    # Made-up reviews and a made-up model that only looks at the text length.
    reviews = spark.createDataFrame(
        [("V-1", None, None, "R", "short", 5, None), ("V-2", None, None, "R", None, 2, None)],
        SCHEMAS["reviews"])

    def fake_model(texts):
        out = []
        for t in texts:
            body = {"sentiment": "positive" if t else "negative"}
            for issue in silver.ISSUES:
                body[f"issue_{issue}"] = False
                body[f"issue_{issue}_reason"] = ""
            out.append(json.dumps(body))
        return out

    facts = silver.fact_reviews(silver.model_scorer(reviews, fake_model))
    assert {r["review_id"]: r["sentiment"] for r in facts.collect()} == {
        "V-1": "positive", "V-2": "negative"}


def test_peak_hours_grid_has_every_hour(spark):
    from larder.plans.dashboard import peak_hours_grid
    values = [order("A", ts="2025-05-05T09:10:00Z"), order("B", ts="2025-05-05T09:50:00Z"),
              order("C", ts="2025-05-06T23:00:00Z")]
    grid = {r["day_of_week"]: r for r in peak_hours_grid(
        facts_of(spark, values), dt.date(2025, 5, 1), dt.date(2025, 5, 31)).collect()}
    assert grid["Monday"]["h09"] == 2 and grid["Monday"]["h10"] == 0
    assert grid["Tuesday"]["h23"] == 1
    assert len(grid["Monday"]) == 25
