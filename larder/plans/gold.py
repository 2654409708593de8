"""Gold marts: daily sales, customer profiles and restaurant reviews.

Every mart aggregates before it joins, so joins see one row per key. Hot
keys (a restaurant with a tenth of all orders, a customer with 2%) are
absorbed by map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.money import mean_half_up
from larder.operators.joins import bounded_broadcast

ORDER_TYPES = ["dine_in", "takeaway", "delivery"]
SALES_SUMMARY_COLUMNS = ["order_date", "total_orders", "total_revenue", "avg_order_value",
                         "unique_customers", "unique_restaurants", "dine_in_orders",
                         "takeaway_orders", "delivery_orders"]


def sales_summary(facts: DataFrame) -> DataFrame:
    """One row per order date: distinct orders, revenue, mean amount, reach, channels.

    Revenue sums every row, so a repeated order id adds again; distinct counts
    compare text exactly.
    """
    typed = [F.count_if(F.col("order_type") == t).alias(f"{t}_orders") for t in ORDER_TYPES]
    agg = facts.groupBy("order_date").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("total_amount").alias("_sum"),
        F.count("total_amount").alias("_n"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.countDistinct("restaurant_id").alias("unique_restaurants"),
        *typed,
    )
    return agg.select(
        "order_date",
        F.col("total_orders").cast("bigint"),
        F.col("_sum").cast("decimal(18,2)").alias("total_revenue"),
        mean_half_up(F.col("_sum"), F.col("_n")).alias("avg_order_value"),
        F.col("unique_customers").cast("bigint"),
        F.col("unique_restaurants").cast("bigint"),
        *[F.col(f"{t}_orders").cast("bigint") for t in ORDER_TYPES],
    )


def loyalty_tier(spend: Column) -> Column:
    """Platinum from 5000, Gold from 2000, Silver from 500, else Bronze."""
    return (F.when(spend >= 5000, "Platinum").when(spend >= 2000, "Gold")
            .when(spend >= 500, "Silver").otherwise("Bronze"))


def customer_order_stats(facts: DataFrame) -> DataFrame:
    """Per customer: distinct orders, spend, mean order value, last order date."""
    agg = facts.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("total_amount").alias("_sum"),
        F.count("total_amount").alias("_n"),
        F.max("order_date").alias("last_order_date"),
    )
    return agg.select(
        "customer_id", "total_orders",
        F.col("_sum").cast("decimal(18,2)").alias("lifetime_spend"),
        mean_half_up(F.col("_sum"), F.col("_n")).alias("avg_order_value"),
        "last_order_date",
    )


def favorite_restaurant(facts: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Name of the restaurant with the customer's most distinct orders.

    Ties go to the smallest restaurant id; the name is NULL when the id is no
    restaurant. The top pick is a min over a (negated count, id) struct, a
    plain aggregate rather than a sorted window.
    """
    per_pair = facts.groupBy("customer_id", "restaurant_id").agg(
        F.countDistinct("order_id").alias("n"))
    best = per_pair.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("restaurant_id").alias("rid")))
        .alias("b")).select("customer_id", F.col("b.rid").alias("restaurant_id"))
    names = bounded_broadcast(restaurants.select("restaurant_id", F.col("name").alias(
        "favorite_restaurant")))
    return best.join(names, "restaurant_id", "left").select("customer_id", "favorite_restaurant")


def favorite_item(facts: DataFrame, items: DataFrame) -> DataFrame:
    """Item name with the customer's largest quantity over (order, line) pairs.

    Both sides are pre-aggregated to one row per order (per customer, and per
    item name) before the join on ``order_id``, so repeated messages multiply
    counts without ever emitting every row pair. Ties go to the smallest name.
    """
    order_rows = facts.groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("c"))
    order_items = items.groupBy("order_id", "item_name").agg(F.sum("quantity").alias("q"))
    pairs = order_rows.join(order_items, "order_id")
    per_item = pairs.groupBy("customer_id", "item_name").agg(
        F.sum(F.col("c") * F.col("q")).alias("qty"))
    best = per_item.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("qty")).alias("neg"), F.col("item_name").alias("name")))
        .alias("b"))
    return best.select("customer_id", F.col("b.name").alias("favorite_item"))


def customer_review_stats(reviews: DataFrame) -> DataFrame:
    """Per customer: distinct reviews and mean rating, ratings of 0 or more."""
    valid = reviews.filter(F.col("rating") >= 0)
    agg = valid.groupBy("customer_id").agg(
        F.countDistinct("review_id").alias("total_reviews"),
        F.sum("rating").alias("_sum"),
        F.count("rating").alias("_n"),
    )
    return agg.select("customer_id", "total_reviews",
                      mean_half_up(F.col("_sum"), F.col("_n")).alias("avg_rating_given"))


def customer_360(customers: DataFrame, restaurants: DataFrame, facts: DataFrame,
                 items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every customer with order and review statistics, tier, VIP flag and favourites."""
    zero_money = F.lit(0).cast("decimal(18,2)")
    base = customers.select("customer_id", F.col("name").alias("customer_name"), "email",
                            "city", "join_date")
    out = (base
           .join(customer_order_stats(facts), "customer_id", "left")
           .join(favorite_restaurant(facts, restaurants), "customer_id", "left")
           .join(favorite_item(facts, items), "customer_id", "left")
           .join(customer_review_stats(reviews), "customer_id", "left"))
    spend = F.coalesce(F.col("lifetime_spend"), zero_money)
    return out.select(
        "customer_id", "customer_name", "email", "city", "join_date",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        spend.cast("decimal(18,2)").alias("lifetime_spend"),
        F.coalesce(F.col("avg_order_value"), F.lit(0)).cast("decimal(10,2)")
        .alias("avg_order_value"),
        "last_order_date",
        loyalty_tier(spend).alias("loyalty_tier"),
        "favorite_restaurant",
        "favorite_item",
        F.coalesce(F.col("avg_rating_given"), F.lit(0)).cast("decimal(10,2)")
        .alias("avg_rating_given"),
        F.coalesce(F.col("total_reviews"), F.lit(0)).cast("bigint").alias("total_reviews"),
        (spend >= 5000).alias("is_vip"),
    )


def customers_at_risk(profiles: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Customers whose last order (or join date, if they never ordered) is ``days`` old."""
    ref = F.coalesce(F.col("last_order_date"), F.col("join_date"))
    since = F.datediff(F.lit(as_of), ref)
    return profiles.filter(since >= days).select(
        "customer_id", "customer_name", "last_order_date", since.cast("int").alias("days_since"))


def restaurant_reviews(restaurants: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    """Per restaurant: review count, mean rating, counts per rating and sentiment."""
    r = F.col("rating")
    s = F.col("sentiment")
    agg = fact_reviews.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.sum(r).alias("_sum"),
        F.count(r).alias("_n"),
        *[F.count_if(r == k).alias(f"rating_{k}_count") for k in (5, 4, 3, 2, 1)],
        *[F.count_if(s == k).alias(f"sentiment_{k}_count")
          for k in ("positive", "neutral", "negative")],
    )
    counts = ["total_reviews"] + [f"rating_{k}_count" for k in (5, 4, 3, 2, 1)] + [
        f"sentiment_{k}_count" for k in ("positive", "neutral", "negative")]
    out = restaurants.select("restaurant_id", F.col("name").alias("restaurant_name"), "city") \
        .join(agg, "restaurant_id", "left")
    cols = [F.col("restaurant_id"), F.col("restaurant_name"), F.col("city"),
            F.coalesce(F.col("total_reviews"), F.lit(0)).cast("bigint").alias("total_reviews"),
            F.coalesce(mean_half_up(F.col("_sum"), F.col("_n")), F.lit(0))
            .cast("decimal(10,2)").alias("avg_rating")]
    cols += [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts[1:]]
    return out.select(*cols)
