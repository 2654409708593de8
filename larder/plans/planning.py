"""Looking back and ahead: growth over the year before, and orders to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.time import utc_hour
from larder.sources.files import persist

#: Weeks of orders that a forecast learns from.
WEEKS = 13
#: A restaurant's own times of day and week count as much as the chain's once it has so many orders.
TYPICAL_ORDERS = 200


def monthly_growth(facts: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Revenue per month of the chain, each city and each restaurant, and its growth over a year.

    ``level`` tells the three apart. Cities are compared without case and
    outer spaces; restaurants that are unknown or have none form a group of
    their own. Orders are summed per restaurant and month before anything else.
    """
    city = F.lower(F.trim("city"))
    sums = facts.groupBy("restaurant_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("total_amount").alias("revenue"))
    placed = sums.join(restaurants.select("restaurant_id", F.when(city != "", city).alias("city")), "restaurant_id", "left")
    chain, place = F.lit(None).cast("string"), F.col("city")
    level = lambda name, city, restaurant: F.struct(F.lit(name).alias("level"), city.alias("city"), restaurant.alias("restaurant_id"))
    groups = F.array(level("chain", chain, chain), level("city", place, chain), level("restaurant", place, F.col("restaurant_id")))
    months = (placed.select("month", "revenue", F.inline(groups)).groupBy("month", "level", "city", "restaurant_id")
              .agg(F.sum("revenue").cast("decimal(18,2)").alias("revenue")))
    number = F.year("month") * 12 + F.month("month")
    year_ago = F.sum("revenue").over(Window.partitionBy("level", "city", "restaurant_id").orderBy(number).rangeBetween(-12, -12))
    return months.withColumn("revenue_year_ago", year_ago.cast("decimal(18,2)")).select(
        "month", "level", "city", "restaurant_id", "revenue", "revenue_year_ago",
        (F.col("revenue").cast("double") / F.col("revenue_year_ago").cast("double") - 1).alias("growth"))


def learn_demand(facts: DataFrame, until: dt.datetime, path: str) -> DataFrame:
    """Store at ``path``, and return, when each restaurant's orders come, from those before ``until``.

    A row per restaurant: ``per_hour``, its mean orders an hour over the last
    ``WEEKS`` weeks, and how much more or less than that comes on each of the
    7 ``weekdays`` (Sunday first) and 24 ``hours`` (UTC). Restaurants with few
    orders take most of these from the whole chain.
    """
    recent = F.col("order_timestamp") >= F.lit(until - dt.timedelta(weeks=WEEKS))
    tally = lambda value, values: F.array(*[F.count_if(recent & (value == v)) for v in values])
    counts = facts.where(F.col("order_timestamp") < F.lit(until)).groupBy("restaurant_id").agg(
        F.count_if(recent).alias("orders"), tally(F.dayofweek("order_date"), range(1, 8)).alias("weekdays"),
        tally(utc_hour(F.col("order_timestamp")), range(24)).alias("hours"))
    chain = counts.agg(F.sum("orders"), *[F.sum(F.col("weekdays")[k]) for k in range(7)], *[F.sum(F.col("hours")[k]) for k in range(24)]).first()
    orders = chain[0] or 1

    def factors(name: str, usual: list[int | None]) -> Column:
        return F.array(*[len(usual) * (F.col(name)[k] + TYPICAL_ORDERS * (n or 0) / orders) / (F.col("orders") + TYPICAL_ORDERS)
                         for k, n in enumerate(usual)]).alias(name)

    return persist(counts.select("restaurant_id", (F.col("orders") / (WEEKS * 7 * 24)).alias("per_hour"),
                                 factors("weekdays", chain[1:8]), factors("hours", chain[8:])), path)


def expected_orders(demand: DataFrame, start: dt.datetime, hours: int) -> DataFrame:
    """Orders to expect at each restaurant in each of the ``hours`` hours from ``start``, a full UTC hour."""
    at = [start + dt.timedelta(hours=n) for n in range(hours)]
    expected = lambda t: F.col("per_hour") * F.col("weekdays")[t.isoweekday() % 7] * F.col("hours")[t.hour]
    week = F.array(*[expected(t) for t in at[:7 * 24]])  # the same from week to week
    first = int(start.timestamp())
    return (demand.select("restaurant_id", week.alias("week"), F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("n"))
            .select("restaurant_id", F.timestamp_seconds(F.lit(first) + F.col("n") * 3600).alias("hour_start"),
                    F.get("week", F.col("n") % (7 * 24)).alias("expected_orders")))
