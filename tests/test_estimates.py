"""Queries without stated SQL, checked against exact or brute-force versions."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from larder.plans import jobs, tables


def test_daily_unique_customers_within_five_percent(spark, sf001):
    est = jobs.approx_daily_unique_customers(spark, sf001)
    exact = jobs.fact_orders(spark, sf001).groupBy("order_date").agg(
        F.countDistinct("customer_id").alias("exact"))
    rows = est.join(exact, "order_date", "full_outer").collect()
    assert rows and all(r["unique_customers"] is not None and r["exact"] is not None
                        for r in rows)
    assert all(abs(r["unique_customers"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)


def test_order_value_quantiles_within_rank_error(spark, sf001):
    est = jobs.approx_order_value_quantiles(spark, sf001)
    facts = jobs.fact_orders(spark, sf001).select("restaurant_id", "total_amount")
    below = facts.alias("f").join(est.alias("e"), "restaurant_id").groupBy(
        "restaurant_id", "e.orders", "e.p50", "e.p90", "e.p99").agg(
        *[F.count_if(F.col("f.total_amount") < F.col(f"e.{p}")).alias(f"lt_{p}") for p in
          ("p50", "p90", "p99")],
        *[F.count_if(F.col("f.total_amount") <= F.col(f"e.{p}")).alias(f"le_{p}") for p in
          ("p50", "p90", "p99")])
    for r in below.collect():
        n = r["orders"]
        for p, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            # Some rank in [lt + 1, le] of the value lies within 0.01 n of q n.
            lo, hi = r[f"lt_{p}"] + 1, r[f"le_{p}"]
            target = q * n
            gap = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            # With few orders no whole rank may lie within 0.01 n of q n; the
            # nearest rank is then the best any value can do.
            best = abs(round(target) - target)
            assert gap <= max(0.01 * n, best) + 1e-9, (r["restaurant_id"], p)
    assert below.count() == facts.select("restaurant_id").distinct().count()


def test_weighted_sample_is_stable_and_within_bounds(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    a = jobs.sample_weighted_reviews(spark, folder)
    b = jobs.sample_weighted_reviews(spark, folder)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n_orders = spark.read.parquet(f"{folder}/historical_orders.parquet").count()
    n = a.count()
    assert abs(n - 0.01 * n_orders) <= 4 * (n_orders * 0.01 * 0.99) ** 0.5
    weights = {5: 0.50, 4: 0.25, 3: 0.12, 2: 0.08, 1: 0.05}
    counts = {r["rating"]: r["count"] for r in a.groupBy("rating").count().collect()}
    for rating, w in weights.items():
        assert abs(counts.get(rating, 0) - w * n) <= 4 * (n * w * (1 - w)) ** 0.5


def test_price_list_pairs_and_bounds(spark, sf001):
    out = jobs.expand_price_list(spark, sf001)
    restaurants = spark.read.parquet(f"{sf001}/restaurants.parquet").count()
    base = spark.read.parquet(f"{sf001}/menu_items.parquet").filter(
        "restaurant_id = 'REST-QAS-001'").count()
    assert out.count() == restaurants * base
    assert out.select("restaurant_id", "item_id").distinct().count() == out.count()
    bad = out.filter((F.abs(F.col("price") - F.col("base_price")) > F.col("base_price") * 0.05)
                     | (F.col("price").isNull() != F.col("base_price").isNull()))
    assert bad.count() == 0


def test_layout_report_counts_every_row(spark, sf001):
    report = tables.layout_report(spark, sf001)
    total = report.agg(F.sum("rows")).first()[0]
    assert total == spark.read.parquet(f"{sf001}/invoices.parquet").count()
    w = Window.orderBy("file")
    assert report.select(F.row_number().over(w)).count() == report.count()
