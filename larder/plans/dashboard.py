"""Dashboard queries over the facts and marts.

Date-range queries filter on ``order_date`` first so the predicate reaches
the scan (and prunes date partitions when the facts are stored partitioned).
Restaurant-name queries select the chosen restaurants from the fixed-size
restaurant table and apply them as a broadcast semi join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.money import mean_half_up
from larder.functions.time import utc_period_start
from larder.operators.joins import bounded_broadcast
from larder.plans.silver import ISSUES


#: Folder column of facts that are stored by month, as year * 100 + month.
MONTH = "order_month"


def in_range(df: DataFrame, start: dt.date, end: dt.date, col: str = "order_date") -> DataFrame:
    """Rows whose date column lies in the inclusive range; of facts stored by month, only its months are read."""
    if MONTH in df.columns:
        df = df.filter(F.col(MONTH).between(start.year * 100 + start.month, end.year * 100 + end.month))
    return df.filter(F.col(col).between(F.lit(start), F.lit(end)))


def sales_kpis(facts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct orders, revenue, revenue per distinct order and distinct customers."""
    f = in_range(facts, start, end)
    agg = f.agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("total_amount").alias("_sum"),
        F.countDistinct("customer_id").alias("unique_customers"),
    )
    revenue = F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(18,2)")
    return agg.select(
        F.col("total_orders").cast("bigint"),
        revenue.alias("total_revenue"),
        mean_half_up(revenue, F.col("total_orders"), 2, 18).alias("average_order_value"),
        F.col("unique_customers").cast("bigint"),
    )


def active_customers(facts: DataFrame, start: dt.date, end: dt.date, days: int = 90) -> DataFrame:
    """Distinct customers with an in-range order less than ``days`` before the range end."""
    window_start = max(start, end - dt.timedelta(days=days - 1))
    f = in_range(facts, window_start, end)
    return f.agg(F.countDistinct("customer_id").cast("bigint").alias("active_customers"))


def daily_sales(summary: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Revenue and orders per day of the range, read from the daily mart."""
    return in_range(summary, start, end).select("order_date", "total_revenue", "total_orders")


def best_selling_items(items: DataFrame, start: dt.date, end: dt.date, k: int = 10) -> DataFrame:
    """Top ``k`` item names by quantity, ties by name; a top-k over one row per name."""
    per_item = (in_range(items, start, end).filter(F.col("item_name").isNotNull())
                .groupBy("item_name").agg(F.sum("quantity").cast("bigint").alias("quantity")))
    top = per_item.orderBy(F.desc("quantity"), F.asc("item_name")).limit(k)
    w = Window.orderBy(F.desc("quantity"), F.asc("item_name"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item_name", "quantity")


def orders_by_weekday(facts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct orders per weekday."""
    return in_range(facts, start, end).groupBy("day_of_week").agg(
        F.countDistinct("order_id").cast("bigint").alias("orders"))


def peak_hours(facts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct orders per weekday and UTC hour (pairs without orders absent)."""
    return in_range(facts, start, end).groupBy("day_of_week", "order_hour").agg(
        F.countDistinct("order_id").cast("bigint").alias("orders"))


def peak_hours_grid(facts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct orders per weekday (rows) and UTC hour (columns ``h00`` to ``h23``).

    The hour values are fixed, so the pivot needs no extra job to find them;
    missing cells are 0.
    """
    per_cell = peak_hours(facts, start, end)
    grid = per_cell.groupBy("day_of_week").pivot("order_hour", list(range(24))).agg(
        F.first("orders"))
    return grid.select("day_of_week", *[F.coalesce(F.col(str(h)), F.lit(0)).cast("bigint")
                                        .alias(f"h{h:02d}") for h in range(24)])


def revenue_by_order_type(facts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Revenue and distinct orders per channel (NULL is its own group)."""
    return in_range(facts, start, end).groupBy("order_type").agg(
        F.sum("total_amount").cast("decimal(18,2)").alias("revenue"),
        F.countDistinct("order_id").cast("bigint").alias("orders"))


def revenue_by_category(items: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Line revenue per category (NULL is its own group)."""
    return in_range(items, start, end).groupBy("category").agg(
        F.sum("subtotal").cast("decimal(18,2)").alias("revenue"))


RestaurantName = str | DataFrame


def name_of(restaurants: DataFrame, restaurant_id: str) -> DataFrame:
    """One-row frame with the trimmed name of a restaurant.

    Passing it where a name is expected keeps the lookup inside the plan
    instead of collecting the name to the driver first.
    """
    return restaurants.filter(F.col("restaurant_id") == restaurant_id).select(
        F.trim(F.col("name")).alias("_chosen_name"))


def _named(restaurants: DataFrame, name: RestaurantName) -> DataFrame:
    trimmed = F.trim(F.col("name"))
    if isinstance(name, str):
        return restaurants.filter(trimmed == F.lit(name))
    return restaurants.join(F.broadcast(name.limit(1)), trimmed == F.col("_chosen_name"),
                            "left_semi")


def chosen_restaurants(restaurants: DataFrame, name: RestaurantName) -> DataFrame:
    """Ids of the restaurants whose trimmed name equals ``name`` exactly."""
    return _named(restaurants, name).select("restaurant_id")


def for_restaurants(rows: DataFrame, restaurants: DataFrame, name: RestaurantName) -> DataFrame:
    """Rows of the chosen restaurants, as a broadcast semi join."""
    ids = bounded_broadcast(chosen_restaurants(restaurants, name))
    return rows.join(ids, "restaurant_id", "left_semi")


def rated(reviews: DataFrame) -> DataFrame:
    """Reviews with a rating of 0 or more."""
    return reviews.filter(F.col("rating") >= 0)


def review_volume(reviews: DataFrame, restaurants: DataFrame, name: RestaurantName,
                  grain: str = "month") -> DataFrame:
    """Reviews per period (UTC), the period named by its first day."""
    r = for_restaurants(rated(reviews), restaurants, name)
    return r.groupBy(utc_period_start(F.col("review_timestamp"), grain).alias(grain)).agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"))


def average_rating(reviews: DataFrame, restaurants: DataFrame, name: RestaurantName) -> DataFrame:
    """Review count and mean rating (NULL when there are none)."""
    r = for_restaurants(rated(reviews), restaurants, name)
    return r.agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")).select(
        F.col("n").cast("bigint").alias("reviews"),
        mean_half_up(F.col("s"), F.col("n")).alias("avg_rating"))


def restaurant_city(restaurants: DataFrame, name: RestaurantName) -> DataFrame:
    """Id and city of each chosen restaurant."""
    return _named(restaurants, name).select("restaurant_id", "city")


def review_sentiment_counts(fact_reviews: DataFrame, restaurants: DataFrame,
                            name: RestaurantName) -> DataFrame:
    """Positive, neutral and negative counts (0 when none)."""
    r = for_restaurants(fact_reviews, restaurants, name)
    return r.agg(*[F.count_if(F.col("sentiment") == s).cast("bigint").alias(f"{s}_reviews")
                   for s in ("positive", "neutral", "negative")])


def sentiment_trend(fact_reviews: DataFrame, restaurants: DataFrame, name: RestaurantName,
                    grain: str = "month") -> DataFrame:
    """Reviews per period (UTC) and sentiment."""
    r = for_restaurants(fact_reviews, restaurants, name)
    period = utc_period_start(F.col("review_timestamp"), grain).alias(grain)
    return r.groupBy(period, "sentiment").agg(F.count(F.lit(1)).cast("bigint").alias("reviews"))


def rating_distribution(reviews: DataFrame, restaurants: DataFrame,
                        name: RestaurantName) -> DataFrame:
    """Reviews per rating value, values outside 1-5 included."""
    r = for_restaurants(rated(reviews), restaurants, name)
    return r.groupBy("rating").agg(F.count(F.lit(1)).cast("bigint").alias("reviews"))


def issue_categories(fact_reviews: DataFrame, restaurants: DataFrame,
                     name: RestaurantName) -> DataFrame:
    """Exactly one row per issue with the number of flagged reviews (overlaps allowed)."""
    r = for_restaurants(fact_reviews, restaurants, name)
    counts = r.agg(*[F.count_if(F.col(f"issue_{i}")).alias(i) for i in ISSUES])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("issue"), F.col(i).cast("bigint").alias("reviews"))
        for i in ISSUES])).alias("x")).select("x.issue", "x.reviews")


def recent_reviews(fact_reviews: DataFrame, restaurants: DataFrame, name: RestaurantName,
                   k: int = 10) -> DataFrame:
    """Latest ``k`` positive and ``k`` negative reviews, ties by id, NULL times last.

    ``row_number() <= k`` over a window is planned as a per-partition group
    limit, so only ``k`` rows per sentiment survive each task before the
    shuffle.
    """
    r = for_restaurants(fact_reviews, restaurants, name).filter(
        F.col("sentiment").isin("positive", "negative"))
    w = Window.partitionBy("sentiment").orderBy(
        F.col("review_timestamp").desc_nulls_last(), F.col("review_id").asc())
    ranked = r.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("sentiment", "rank", "review_id", "review_timestamp", "rating",
                         "review_text")
