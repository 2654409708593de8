"""Follow-up of orders: rejected messages, status times, prices, reviews, retention and totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import json as J
from larder.functions.time import MICROS_PER_DAY, parse_iso_timestamp, utc_date
from larder.operators.quality import expect_or_drop, failed_rules
from larder.plans import bronze, silver

MESSAGE_COLUMNS = ("topic", "partition", "offset", "value")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that fail a rule of the fact orders, with the rules' names and their original bytes."""
    shaped = silver.shape_orders(bronze.decode_orders(messages, MESSAGE_COLUMNS), MESSAGE_COLUMNS)
    return failed_rules(shaped, silver.order_rules()).select(
        "topic", "partition", "offset", "order_id", "failed_rules", "value")


def repaired_orders(rejected: DataFrame) -> DataFrame:
    """Fact orders from rejected messages whose fault is only one of form, behind their place in the topic.

    Payment methods and statuses lose outer spaces and capitals, an amount
    written as text becomes a number, ``created_at`` stands in for a missing
    time, and times such as 31/12/2025 18:30 are read as UTC. Messages that still
    fail a rule are left out.
    """
    place = ["topic", "partition", "offset"]
    message = J.parse_object(F.col("value").cast("string"))
    orders = bronze.decode_orders(rejected.withColumn("_message", message), [*place, "_message"])
    amount = F.try_variant_get("_message", "$.total_amount", "variant")
    digits = F.when(F.schema_of_variant(amount) == "STRING", F.try_variant_get(amount, "$", "string"))
    time = F.coalesce("order_timestamp", J.text_field(F.col("_message"), "created_at"))
    repaired = orders.withColumns({
        "total_amount": F.coalesce("total_amount", F.when(digits.rlike(r"^[0-9]+(\.[0-9]+)?\z"), digits.try_cast("double"))),
        "order_timestamp": F.regexp_replace(time, r"^(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z", "$3-$2-$1T$4:00Z"),
        "payment_method": F.lower(F.trim("payment_method")),
        "order_status": F.lower(F.trim("order_status")),
    })
    return expect_or_drop(silver.shape_orders(repaired, place), silver.order_rules())


FINISHED = ["delivered", "completed"]


def review_requests(orders: DataFrame, customers: DataFrame, restaurants: DataFrame, reviews: DataFrame) -> DataFrame:
    """A message to the customer of each finished order without a review, to be sent the day after the order.

    It names the restaurant and all dishes. Orders without a time, a dish, an
    e-mail address or a restaurant's name get none.
    """
    dishes = F.array_compact(F.transform(J.parse_objects(F.col("items"), "name STRING"), lambda item: item["name"]))
    finished = (orders.where(F.col("order_status").isin(FINISHED) & F.col("order_timestamp").isNotNull())
                .select("order_id", "customer_id", "restaurant_id", "order_timestamp", dishes.alias("dishes")).where(F.size("dishes") > 0)
                .join(reviews.select("order_id"), "order_id", "left_anti")
                .join(customers.select("customer_id", "email").where("email is not null"), "customer_id")
                .join(restaurants.select("restaurant_id", "name").where("name is not null"), "restaurant_id"))
    count = F.size("dishes")
    last = F.element_at("dishes", -1)
    listed = F.when(count == 1, last).otherwise(F.concat(
        F.array_join(F.slice("dishes", 1, count - 1), ", "), F.when(count > 2, ", and ").otherwise(" and "), last))
    return finished.select(
        "order_id", "customer_id", "email", F.date_add(utc_date(F.col("order_timestamp")), 1).alias("send_on"),
        F.concat(F.lit("How was your order from "), F.trim("name"), F.lit("? Tell us about "), listed, F.lit(".")).alias("message"))


def contact_keys(customers: DataFrame) -> DataFrame:
    """The values by which customer records belong to the same person: ``id`` and ``key``.

    These are e-mail addresses without outer spaces and case, and the last
    nine digits of phone numbers, so that a country code makes no difference.
    """
    email = F.lower(F.trim("email"))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    keys = F.array(F.when(email != "", F.concat(F.lit("e-mail "), email)),
                   F.when(F.length(digits) >= 9, F.concat(F.lit("phone "), F.right(digits, F.lit(9)))))
    return customers.select(F.col("customer_id").alias("id"), F.explode(F.array_compact(keys)).alias("key"))


def _micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def status_timeline(bronze_orders: DataFrame) -> DataFrame:
    """One row per order, time and status reported, numbered in order of time.

    Redelivered messages fold into one step before the window, so an order
    costs its distinct steps. Rows without an id, a time or a status have no
    place in a sequence and are left out.
    """
    steps = bronze_orders.select(
        "order_id", "order_status",
        parse_iso_timestamp(F.col("order_timestamp")).alias("reported_at")).dropna().distinct()
    in_order = Window.partitionBy("order_id").orderBy("reported_at", "order_status")
    lasted = _micros_between(F.col("reported_at"), F.lead("reported_at").over(in_order)) / 1e6
    return steps.select("order_id", F.row_number().over(in_order).alias("step"), "order_status",
                        "reported_at", lasted.alias("seconds_in_status"))


def with_menu_price(lines: DataFrame, menu: DataFrame, changes: DataFrame) -> DataFrame:
    """Order lines with the menu price in force when they were ordered, and whether they are off it.

    The menu's own price holds until the first change. An item's few prices
    are gathered in one array, so every line meets exactly one row. ``is_off``
    marks lines more than 5 % above or below their menu price.
    """
    key = ["restaurant_id", "item_id"]
    prices = menu.select(*key, F.lit(None).cast("timestamp").alias("valid_from"), "price").unionByName(
        changes.select(*key, "valid_from", "price"))
    per_item = prices.groupBy(*key).agg(F.collect_set(F.struct("valid_from", "price")).alias("_prices"))
    # A price without a start sorts before all others.
    in_force = F.array_max(F.filter("_prices", lambda p: p["valid_from"].isNull() | (
        p["valid_from"] <= F.col("order_timestamp"))))["price"]
    priced = lines.join(per_item, key, "left").withColumn("menu_price", in_force.cast("decimal(10,2)")).drop("_prices")
    off = F.abs(F.col("unit_price") - F.col("menu_price")) * 20 > F.col("menu_price")
    return priced.withColumn("is_off", F.coalesce(off, F.lit(False)))


def price_drift(priced: DataFrame) -> DataFrame:
    """Per restaurant and item: lines, those without a menu price, those off it, and the extreme gaps."""
    gap = (F.col("unit_price") - F.col("menu_price")).cast("decimal(10,2)")
    return priced.groupBy("restaurant_id", "item_id").agg(
        F.count("*").alias("lines"), F.count_if(F.col("menu_price").isNull()).alias("lines_unpriced"),
        F.count_if("is_off").alias("lines_off"), F.min(gap).alias("min_gap"), F.max(gap).alias("max_gap"))


def review_lag(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Per restaurant, how many days after (or before) their order reviews were written.

    An order's time is its earliest. The median is read from ranks of a
    window that sorts and spills, so a restaurant with very many reviews
    needs no more memory than others.
    """
    placed = orders.groupBy("order_id").agg(F.min("order_timestamp").alias("placed_at"))
    lag = _micros_between(F.col("placed_at"), F.col("review_timestamp")) / MICROS_PER_DAY
    lags = reviews.join(placed, "order_id", "left").select(
        "restaurant_id", lag.alias("lag"), (lag >= 0).alias("after"))
    group = Window.partitionBy("restaurant_id", "after")
    rank, size = F.row_number().over(group.orderBy("lag")), F.count("*").over(group)
    ranked = lags.select("*", rank.alias("rank"), size.alias("size"))
    middle = F.col("after") & (F.abs(2 * F.col("rank") - F.col("size") - 1) <= 1)
    before = ~F.col("after")
    return ranked.groupBy("restaurant_id").agg(
        F.count_if("after").alias("reviews_after"),
        F.avg(F.when(F.col("after"), F.col("lag"))).alias("avg_days_after"),
        F.avg(F.when(middle, F.col("lag"))).alias("median_days_after"),
        F.count_if(before).alias("reviews_before"),
        F.avg(F.when(before, -F.col("lag"))).alias("avg_days_before"),
        F.count_if(F.col("lag").isNull()).alias("reviews_unmatched"))


def retention(facts: DataFrame) -> DataFrame:
    """Per month of first order and months since, how many of its customers ordered.

    Orders fold into one row per customer and month first.
    """
    months = facts.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    active = (months.select("month", first.alias("cohort_month"))
              .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
              .agg(F.count("*").alias("active_customers")))
    # Every customer is active in the month of the first order.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).withColumn(
        "retention", F.col("active_customers") / F.col("cohort_size"))


def unreconciled_orders(facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders that lack a total or lines, or whose total is not the sum of their lines."""
    money = "decimal(18,2)"
    totals = facts.groupBy("order_id").agg(F.sum("total_amount").cast(money).alias("order_total"))
    sums = lines.groupBy("order_id").agg(F.sum("subtotal").cast(money).alias("line_total"))
    problem = (F.when(F.col("line_total").isNull(), "no_lines").when(F.col("order_total").isNull(), "no_order")
               .when(F.col("order_total") != F.col("line_total"), "amount"))
    zero = F.lit(0).cast(money)
    difference = (F.coalesce("order_total", zero) - F.coalesce("line_total", zero)).cast(money)
    return totals.join(sums, "order_id", "full").select(
        "order_id", problem.alias("problem"), "order_total", "line_total",
        difference.alias("difference")).where("problem is not null")
