"""Runnable jobs: each reads the source tables from a folder and returns its result.

Every job takes ``(spark, folder)``, where ``folder`` holds one Parquet data
set per source table. Jobs that publish a table write it under the session's
shared folder (``spark.checkpoint.dir``) and return the written table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.money import mean_half_up
from larder.functions.json import parse_object
from larder.functions.time import parse_iso_timestamp
from larder.operators.changes import apply_changes
from larder.operators.keys import check_foreign_key, check_primary_key
from larder.operators.layout import write_optimized
from larder.operators.links import linked_records
from larder.operators.quality import expectation_metrics as rule_metrics
from larder.operators.periods import value_periods
from larder.plans import baskets, bronze, dashboard, events, follow_up, gold, pipeline, planning, reshape, sentiment, silver, star_schema
from larder.plans.stored import stored_table
from larder.session import new_work_dir
from larder.sources.files import append_new, persist, scan_csv, write_csv
from larder.sources.jdbc import SNAPSHOT_TABLES, snapshot_tables
from larder.sources.tables import SCHEMAS, read_source, spread

RANGE_START = dt.date(2025, 4, 1)
RANGE_END = dt.date(2025, 9, 30)
AT_RISK_AS_OF = dt.date(2026, 7, 1)
FEATURED_RESTAURANT = "REST-QAS-001"


def bronze_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded order messages (batch), spread over all cores for parsing."""
    return bronze.decode_orders(spread(read_source(spark, folder, "order_messages")))


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Validated fact orders computed from the order messages in one batch plan."""
    return silver.fact_orders(bronze_orders(spark, folder))


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Validated order lines computed from the order messages in one batch plan."""
    return silver.fact_order_items(bronze_orders(spark, folder))


def scored_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews with the keyword scorer's JSON analysis."""
    return silver.keyword_scorer(read_source(spark, folder, "reviews"))


def fact_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Validated fact reviews computed from the reviews in one batch plan."""
    return silver.fact_reviews(scored_reviews(spark, folder))


def stored_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded order messages as they are stored; each message is parsed once for all facts."""
    return stored_table(spark, folder, "bronze_orders", ["order_messages"], lambda: bronze_orders(spark, folder))


def stored_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Fact orders as they are stored, by month; the messages are parsed only when there are new ones."""
    return stored_table(spark, folder, "fact_orders", ["order_messages"],
                        lambda: silver.fact_orders(spread(stored_bronze(spark, folder))), "order_date")


def stored_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Fact order lines as they are stored, by month."""
    return stored_table(spark, folder, "fact_order_items", ["order_messages"],
                        lambda: silver.fact_order_items(spread(stored_bronze(spark, folder))), "order_date")


def stored_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Fact reviews as they are stored; each review is scored once."""
    return stored_table(spark, folder, "fact_reviews", ["reviews"], lambda: fact_reviews(spark, folder))


# --- ingestion and silver -------------------------------------------------

def _warehouse(spark: SparkSession, folder: str):
    return pipeline.Warehouse(spark, folder, new_work_dir(spark, "warehouse"))


def ingest_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every message of the order topic into the bronze orders table.

    The stream starts from the earliest data, appends through a checkpointed
    file sink (each message lands once, a restart resumes) and the written
    table is returned.
    """
    return _warehouse(spark, folder).ingest()


def backfill_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Historical and live orders streamed once into one typed bronze table."""
    return _warehouse(spark, folder).backfill()


def build_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the topic, then stream new bronze rows into validated fact orders."""
    return _warehouse(spark, folder).fact_orders()


def build_fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the topic, then stream new bronze rows into validated order lines."""
    return _warehouse(spark, folder).fact_order_items()


def classify_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews with the scorer's JSON analysis; the keyword scorer stands in for a model."""
    return scored_reviews(spark, folder).select(
        "review_id", "order_id", "customer_id", "restaurant_id", "rating", "review_text",
        "review_timestamp", "analysis_json")


def build_fact_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Score each review once, store the raw analysis, then keep valid fact reviews."""
    return _warehouse(spark, folder).fact_reviews()


def build_dim_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the typed restaurant dimension table."""
    dim = silver.dim_restaurants(read_source(spark, folder, "restaurants"))
    return persist(dim, new_work_dir(spark, "dim_restaurants"))


def build_dim_menu_items(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the typed menu dimension table, keyed by restaurant and item."""
    dim = silver.dim_menu_items(read_source(spark, folder, "menu_items"))
    return persist(dim, new_work_dir(spark, "dim_menu_items"))


def expectation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Passes and failures of each fact-order rule over the bronze rows."""
    return rule_metrics(silver.shape_orders(bronze_orders(spark, folder)), silver.order_rules())


# --- gold marts -----------------------------------------------------------

def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales mart, written partitioned by order date."""
    summary = gold.sales_summary(stored_orders(spark, folder))
    path = new_work_dir(spark, "sales_summary")
    # The rows are few and the folders many, so the number of writing tasks is fixed.
    writers = 4 * spark.sparkContext.defaultParallelism
    return persist(summary.repartition(writers, "order_date"), path, ["order_date"])


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    """Customer profile mart, written and read back."""
    profiles = gold.customer_360(
        read_source(spark, folder, "customers"), read_source(spark, folder, "restaurants"),
        stored_orders(spark, folder), stored_order_items(spark, folder), read_source(spark, folder, "reviews"))
    return persist(profiles, new_work_dir(spark, "customer_360"))


def restaurant_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Restaurant review mart, written and read back."""
    mart = gold.restaurant_reviews(read_source(spark, folder, "restaurants"),
                                   stored_reviews(spark, folder))
    return persist(mart, new_work_dir(spark, "restaurant_reviews"))


def customers_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Customers without an order in the 90 days before the as-of date."""
    mart = stored_table(spark, folder, "customer_360", ["customers", "restaurants", "order_messages", "reviews"],
                        lambda: customer_360(spark, folder))
    return gold.customers_at_risk(mart, AT_RISK_AS_OF, 90)


# --- dashboards -----------------------------------------------------------

def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures over the dashboard date range."""
    return dashboard.sales_kpis(stored_orders(spark, folder), RANGE_START, RANGE_END)


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with an order in the last 90 days of the dashboard range."""
    return dashboard.active_customers(stored_orders(spark, folder), RANGE_START, RANGE_END)


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and orders per day of the dashboard range, from the daily mart."""
    summary = stored_table(spark, folder, "daily_sales", ["order_messages"],
                           lambda: gold.sales_summary(stored_orders(spark, folder)), "order_date")
    return dashboard.daily_sales(summary, RANGE_START, RANGE_END)


def best_selling_items(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten item names by quantity over the dashboard range."""
    return dashboard.best_selling_items(stored_order_items(spark, folder), RANGE_START, RANGE_END)


def orders_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders per weekday over the dashboard range."""
    return dashboard.orders_by_weekday(stored_orders(spark, folder), RANGE_START, RANGE_END)


def peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders per weekday and UTC hour over the dashboard range."""
    return dashboard.peak_hours(stored_orders(spark, folder), RANGE_START, RANGE_END)


def revenue_by_order_type(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and distinct orders per channel over the dashboard range."""
    return dashboard.revenue_by_order_type(stored_orders(spark, folder), RANGE_START, RANGE_END)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Line revenue per food category over the dashboard range."""
    return dashboard.revenue_by_category(stored_order_items(spark, folder), RANGE_START, RANGE_END)


def _restaurants_and_name(spark: SparkSession, folder: str):
    restaurants = read_source(spark, folder, "restaurants")
    return restaurants, dashboard.name_of(restaurants, FEATURED_RESTAURANT)


def review_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly review counts for the featured restaurant's name."""
    restaurants, name = _restaurants_and_name(spark, folder)
    return dashboard.review_volume(read_source(spark, folder, "reviews"), restaurants, name)


def average_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating and review count for the featured restaurant's name."""
    restaurants, name = _restaurants_and_name(spark, folder)
    return dashboard.average_rating(read_source(spark, folder, "reviews"), restaurants, name)


def restaurant_city(spark: SparkSession, folder: str) -> DataFrame:
    """City of each restaurant with the featured restaurant's name."""
    restaurants, name = _restaurants_and_name(spark, folder)
    return dashboard.restaurant_city(restaurants, name)


def review_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment counts for the featured restaurant's name."""
    restaurants, name = _restaurants_and_name(spark, folder)
    return dashboard.review_sentiment_counts(stored_reviews(spark, folder), restaurants, name)


def sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sentiment counts for the featured restaurant's name."""
    restaurants, name = _restaurants_and_name(spark, folder)
    return dashboard.sentiment_trend(stored_reviews(spark, folder), restaurants, name)


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per rating value for the featured restaurant's name."""
    restaurants, name = _restaurants_and_name(spark, folder)
    return dashboard.rating_distribution(read_source(spark, folder, "reviews"), restaurants, name)


def issue_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged reviews per issue for the featured restaurant's name."""
    restaurants, name = _restaurants_and_name(spark, folder)
    return dashboard.issue_categories(stored_reviews(spark, folder), restaurants, name)


def recent_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Latest positive and negative reviews for the featured restaurant's name."""
    restaurants, name = _restaurants_and_name(spark, folder)
    return dashboard.recent_reviews(stored_reviews(spark, folder), restaurants, name)


def refresh_log(spark: SparkSession, folder: str) -> DataFrame:
    """Latest ten refresh events that carry planning information."""
    return events.refresh_log(read_source(spark, folder, "flow_events"), 10)


# --- estimates ------------------------------------------------------------

def approx_daily_unique_customers(spark: SparkSession, folder: str,
                                  relative_error: float = 0.01) -> DataFrame:
    """Distinct customers per order date from mergeable sketches (HyperLogLog++)."""
    return stored_orders(spark, folder).groupBy("order_date").agg(
        F.approx_count_distinct("customer_id", relative_error).cast("bigint")
        .alias("unique_customers"))


def approx_order_value_quantiles(spark: SparkSession, folder: str,
                                 quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Median, 90th and 99th percentile of order value per restaurant.

    Each quantile is the value at the rank nearest to ``q * n`` (rank error
    at most one half), read from a per-restaurant frequency table: a partial
    aggregate folds the orders into one row per distinct amount, and the
    cumulative window runs over those rows only. A restaurant holding a large
    share of the orders therefore costs its number of distinct amounts, not
    its number of orders. (``percentile_approx`` picks the rank ``ceil(q * n)``,
    which misses the bound on small restaurants.)
    """
    freq = stored_orders(spark, folder).groupBy("restaurant_id", "total_amount").agg(
        F.count(F.lit(1)).alias("c"))
    by_value = Window.partitionBy("restaurant_id").orderBy("total_amount").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("restaurant_id")
    cum = freq.select("restaurant_id", "total_amount",
                      F.sum("c").over(by_value).alias("cum"), F.sum("c").over(whole).alias("n"))
    names = ["p50", "p90", "p99"] if len(quantiles) == 3 else [
        f"p{int(round(q * 100))}" for q in quantiles]
    picks = []
    for name, q in zip(names, quantiles):
        rank = F.greatest(F.lit(1), F.least(F.col("n"), F.floor(F.col("n") * q + 0.5)))
        picks.append(F.min(F.when(F.col("cum") >= rank, F.col("total_amount")))
                     .cast("decimal(10,2)").alias(name))
    return cum.groupBy("restaurant_id").agg(F.max("n").cast("bigint").alias("orders"), *picks)


# --- reshaping ------------------------------------------------------------

def nest_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines packed back into one JSON order per order id."""
    return reshape.nest_order_lines(stored_order_items(spark, folder))


def expand_price_list(spark: SparkSession, folder: str) -> DataFrame:
    """The featured restaurant's menu offered at every restaurant."""
    menu = read_source(spark, folder, "menu_items")
    base = menu.filter(F.col("restaurant_id") == FEATURED_RESTAURANT)
    return reshape.expand_price_list(read_source(spark, folder, "restaurants"), base)


def sample_weighted_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """About one percent of historical orders with weighted ratings."""
    return reshape.sample_weighted_reviews(read_source(spark, folder, "historical_orders"))


# --- replicas -------------------------------------------------------------

CUSTOMER_COLUMNS = ["customer_id", "name", "email", "phone", "city", "join_date"]
CHANGE_ORDER = ["start_lsn", "seqval", "operation"]


def apply_customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The customer replica after applying every change row to the snapshot."""
    current = apply_changes(read_source(spark, folder, "customers"),
                            read_source(spark, folder, "customer_cdc"),
                            ["customer_id"], CHANGE_ORDER)
    return persist(current.select(*CUSTOMER_COLUMNS), new_work_dir(spark, "customers_current"))


def snapshot_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """First snapshot of the five source tables, each read in parallel by a split column.

    The source here is the tables' Parquet export; ``larder.sources.jdbc``
    reads the same tables from the operational database.
    """
    out = new_work_dir(spark, "snapshot")
    return snapshot_tables(spark, lambda name: read_source(spark, folder, name),
                           SNAPSHOT_TABLES, out)


# --- files ----------------------------------------------------------------

def export_orders_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export historical orders as one sorted CSV data set with a single header line, then read it back.

    Ranges of the order time are written in parallel, so no task holds the whole history.
    """
    path = new_work_dir(spark, "historical_orders_csv")
    write_csv(read_source(spark, folder, "historical_orders"), path,
              ["order_timestamp", "order_id"], one_header=True)
    return scan_csv(spark, path, SCHEMAS["historical_orders"], one_header=True)


def partitioned_order_write(spark: SparkSession, folder: str,
                            split: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Fact orders as a date-partitioned table: overwrite earlier dates, append later ones.

    Rows are rebalanced by date before each write, so every date folder gets
    few files and a date holding a large share of the rows is split over
    several tasks.
    """
    facts = stored_orders(spark, folder)
    path = new_work_dir(spark, "fact_orders_by_date")
    before = facts.filter(F.col("order_date") < F.lit(split))
    after = facts.filter(F.col("order_date") >= F.lit(split))
    write_optimized(before, path, ["order_date"], "overwrite")
    write_optimized(after, path, ["order_date"], "append")
    return spark.read.parquet(path).select(*silver.FACT_ORDER_COLUMNS)


def run_all_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Run every layer into a fresh warehouse and report table row counts."""
    return pipeline.run_all_layers(spark, folder, new_work_dir(spark, "warehouse"))


# --- additional views of the order topic ------------------------------------

def message_delivery_quality(spark: SparkSession, folder: str,
                             late_after_minutes: int = 60) -> DataFrame:
    """Per topic partition: messages, redeliveries, undecodable and late messages.

    A redelivery is a message whose key and value bytes equal an earlier
    offset's in the same partition; a late message reached the broker more
    than ``late_after_minutes`` after its order time. Redeliveries are found
    with one aggregate per (partition, key, value digest) group, never by
    pairing messages; the SHA-256 digest keeps the shuffle narrow.
    """
    msgs = spread(read_source(spark, folder, "order_messages"))
    orders = msgs.select("topic", "partition", "key", "value", "timestamp",
                         F.col("value").cast("string").alias("_s"))
    parsed = orders.select(
        "topic", "partition", "key", "value", "timestamp",
        parse_object(F.col("_s")).alias("_v"))
    order_time = parse_iso_timestamp(F.try_variant_get("_v", "$.timestamp", "string"))
    flagged = parsed.select(
        "topic", "partition", "key", F.sha2(F.col("value"), 256).alias("value_digest"),
        F.col("_v").isNull().alias("undecodable"),
        (F.col("timestamp") > order_time + F.expr(f"INTERVAL {late_after_minutes} MINUTES"))
        .alias("late"))
    copies = flagged.groupBy("topic", "partition", "key", "value_digest").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("undecodable").alias("bad"),
        F.count_if("late").alias("late"))
    return copies.groupBy("topic", "partition").agg(
        F.sum("n").cast("bigint").alias("messages"),
        F.sum(F.col("n") - 1).cast("bigint").alias("redeliveries"),
        F.sum("bad").cast("bigint").alias("undecodable"),
        F.sum("late").cast("bigint").alias("late"))


def restaurant_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per restaurant and order date: distinct orders, revenue and mean order value."""
    agg = stored_orders(spark, folder).groupBy("restaurant_id", "order_date").agg(
        F.countDistinct("order_id").cast("bigint").alias("orders"),
        F.sum("total_amount").alias("_sum"), F.count("total_amount").alias("_n"))
    return agg.select("restaurant_id", "order_date", "orders",
                      F.col("_sum").cast("decimal(18,2)").alias("revenue"),
                      mean_half_up(F.col("_sum"), F.col("_n")).alias("avg_order_value"))


# --- follow-up of orders ----------------------------------------------------

def build_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the customer dimension as it stands after all changes; join dates are text."""
    dim = silver.dim_customers(apply_customer_changes(spark, folder)).withColumn(
        "join_date", F.col("join_date").cast("string"))
    return persist(dim, new_work_dir(spark, "dim_customers"))


def order_status_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """The statuses each order went through, and how long each lasted."""
    return follow_up.status_timeline(bronze_orders(spark, folder))


def quarantine_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that never became a fact order, with the rules they fail, stored for repair and replay."""
    return _warehouse(spark, folder).rejected_orders()


def menu_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far charged prices are off the menu; the lines that are off are stored beside the report.

    Priced lines are written once, so the messages are parsed once for both.
    """
    priced = follow_up.with_menu_price(stored_order_items(spark, folder),
                                       read_source(spark, folder, "menu_items"),
                                       read_source(spark, folder, "menu_prices"))
    priced = persist(priced, new_work_dir(spark, "priced_order_lines"))
    persist(priced.filter("is_off").drop("is_off"), new_work_dir(spark, "order_lines_off_menu_price"))
    return follow_up.price_drift(priced)


def review_response_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days between orders and their reviews per restaurant."""
    orders = bronze.backfill_orders(read_source(spark, folder, "historical_orders"),
                                    bronze_orders(spark, folder))
    return follow_up.review_lag(read_source(spark, folder, "reviews"), orders)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's new customers that order again in later months."""
    return follow_up.retention(stored_orders(spark, folder))


def reconcile_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose stored total differs from the sum of their stored lines."""
    warehouse = _warehouse(spark, folder)
    return follow_up.unreconciled_orders(warehouse.fact_orders(), warehouse.fact_order_items())


def track_current_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order with its latest reported state, from order history and the streamed topic."""
    return _warehouse(spark, folder).current_orders()


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's periods of unchanged values, from the snapshot and the change rows, as a written table."""
    periods = value_periods(read_source(spark, folder, "customers").select(*CUSTOMER_COLUMNS),
                            read_source(spark, folder, "customer_cdc"), ["customer_id"], CHANGE_ORDER)
    return persist(periods.select(
        "customer_id", "version", *CUSTOMER_COLUMNS[1:], F.hex("opened_at.start_lsn").alias("valid_from"),
        F.hex("closed_at.start_lsn").alias("valid_to"), F.col("closed_at").isNull().alias("is_current")),
        new_work_dir(spark, "customer_history"))


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of items that share orders, per restaurant, with their lift."""
    return baskets.items_bought_together(stored_order_items(spark, folder))


SENTIMENT_LEARNED_UNTIL = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def predict_review_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment of the reviews since a time, by a stored model that learned from the rated ones before it."""
    reviews = read_source(spark, folder, "reviews")
    past = F.coalesce(F.col("review_timestamp") < F.lit(SENTIMENT_LEARNED_UNTIL), F.lit(False))
    model = new_work_dir(spark, "sentiment_model")
    sentiment.learn(reviews.where(past), model)
    return sentiment.predict(reviews.where(~past), model).select(
        "review_id", sentiment.rated_sentiment(F.col("rating")).alias("actual_sentiment"), "predicted_sentiment")


STAR_SCHEMA = "order_analytics"


def _star_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    warehouse = _warehouse(spark, folder)
    return {
        "fact_orders": warehouse.fact_orders(),
        "fact_order_items": warehouse.fact_order_items(),
        "fact_reviews": warehouse.fact_reviews(),
        "dim_customers": build_dim_customers(spark, folder),
        "dim_restaurants": build_dim_restaurants(spark, folder),
        "dim_menu_items": build_dim_menu_items(spark, folder),
    }


def publish_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Save the three facts and three dimensions under their names and profile every column."""
    tables = _star_tables(spark, folder)
    star_schema.publish(tables, STAR_SCHEMA, new_work_dir(spark, "star_schema"))
    return star_schema.profile(spark, STAR_SCHEMA, list(tables))


PRIMARY_KEYS = {
    "fact_orders": ["order_id"],
    "fact_order_items": ["order_id", "item_id"],
    "fact_reviews": ["review_id"],
    "dim_customers": ["customer_id"],
    "dim_restaurants": ["restaurant_id"],
    "dim_menu_items": ["restaurant_id", "item_id"],
}
FOREIGN_KEYS = [
    ("fact_orders", ["customer_id"], "dim_customers"),
    ("fact_reviews", ["customer_id"], "dim_customers"),
    ("fact_orders", ["restaurant_id"], "dim_restaurants"),
    ("fact_reviews", ["restaurant_id"], "dim_restaurants"),
    ("fact_order_items", ["order_id"], "fact_orders"),
    ("fact_reviews", ["order_id"], "fact_orders"),
    ("fact_order_items", ["restaurant_id", "item_id"], "dim_menu_items"),
]


def check_table_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the star schema that break its primary and foreign keys, one row per key."""
    tables = _star_tables(spark, folder)
    checks = [check_primary_key(tables[name], name, key) for name, key in PRIMARY_KEYS.items()]
    checks += [check_foreign_key(tables[name], name, key, tables[other], other) for name, key, other in FOREIGN_KEYS]
    return reduce(DataFrame.unionByName, checks)


# --- customers, growth and planning -------------------------------------------

def replay_rejected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Fact orders won back from rejected messages whose fault is only one of form."""
    return _warehouse(spark, folder).replayed_orders()


def link_customer_records(spark: SparkSession, folder: str) -> DataFrame:
    """The person behind each customer record, told by shared e-mail addresses and phone numbers."""
    customers = build_dim_customers(spark, folder)
    groups = linked_records(follow_up.contact_keys(customers)).toDF("customer_id", "group_id")
    people = persist(customers.select("customer_id").join(groups, "customer_id", "left").select(
        "customer_id", F.coalesce("group_id", "customer_id").alias("person_id")), new_work_dir(spark, "people"))
    sizes = people.groupBy("person_id").agg(F.count("*").alias("records"))
    return persist(people.join(sizes, "person_id").select("customer_id", "person_id", "records"),
                   new_work_dir(spark, "customer_links"))


def request_reviews(spark: SparkSession, folder: str, sent: str | None = None) -> DataFrame:
    """Messages that ask for a review of each finished order without one, added to the table at ``sent``.

    An order that the table holds already is not asked for again. Without a
    path, a new table is started.
    """
    messages = follow_up.review_requests(track_current_orders(spark, folder), build_dim_customers(spark, folder),
                                         read_source(spark, folder, "restaurants"), read_source(spark, folder, "reviews"))
    return append_new(messages, sent or new_work_dir(spark, "review_requests"), ["order_id"])


def recommend_items(spark: SparkSession, folder: str) -> DataFrame:
    """Five dishes per customer and restaurant that go best with what they had there."""
    advice = baskets.recommended_items(stored_orders(spark, folder), stored_order_items(spark, folder))
    return persist(advice, new_work_dir(spark, "recommended_items"))


def monthly_sales_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue of the chain, its cities and restaurants, and the growth over a year."""
    return planning.monthly_growth(stored_orders(spark, folder), read_source(spark, folder, "restaurants"))


FORECAST_START = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
FORECAST_HOURS = 30 * 24


def forecast_hourly_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders to expect at each restaurant in every hour of a month, by a stored model of the time before it."""
    demand = planning.learn_demand(stored_orders(spark, folder), FORECAST_START, new_work_dir(spark, "demand_model"))
    return persist(planning.expected_orders(demand, FORECAST_START, FORECAST_HOURS), new_work_dir(spark, "order_forecast"))
