"""Silver layer: validated facts and typed dimensions.

Each fact builder is one narrow plan (projection, generate, filter) with no
shuffle, so the same function serves a batch read and a stream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions import json as J
from larder.functions.money import to_money
from larder.functions.text import has_any_word, letter_words, review_prompt
from larder.functions.time import is_weekend, parse_iso_timestamp, utc_date, utc_hour, weekday_name
from larder.operators.quality import expect_or_drop

ORDER_STATUSES = ["completed", "pending", "ready", "delivered", "preparing", "confirmed"]
PAYMENT_METHODS = ["cash", "card", "wallet"]

FACT_ORDER_COLUMNS = ["order_id", "order_timestamp", "order_date", "order_hour", "day_of_week",
                      "is_weekend", "restaurant_id", "customer_id", "order_type", "item_count",
                      "total_amount", "payment_method", "order_status"]


def order_rules() -> dict[str, Column]:
    """The eight quality rules of the fact orders table, over its output columns."""
    c = F.col
    return {
        "valid_order_id": c("order_id").isNotNull(),
        "valid_order_timestamp": c("order_timestamp").isNotNull(),
        "valid_customer_id": c("customer_id").isNotNull(),
        "valid_restaurant_id": c("restaurant_id").isNotNull(),
        "valid_item_count": c("item_count") > 0,
        "valid_order_status": c("order_status").isin(ORDER_STATUSES),
        "valid_payment_method": c("payment_method").isin(PAYMENT_METHODS),
        "valid_amount": c("total_amount") > 0,
    }


def shape_orders(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Bronze orders with calendar fields, item counts and rounded amounts, behind the columns in ``keep``."""
    ts = parse_iso_timestamp(F.col("order_timestamp")) \
        if dict(bronze.dtypes)["order_timestamp"] == "string" else F.col("order_timestamp")
    with_ts = bronze.withColumn("order_timestamp", ts)
    d = utc_date(F.col("order_timestamp"))
    return with_ts.select(
        *keep,
        "order_id",
        "order_timestamp",
        d.alias("order_date"),
        utc_hour(F.col("order_timestamp")).alias("order_hour"),
        weekday_name(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
        "restaurant_id",
        "customer_id",
        "order_type",
        F.size(J.parse_objects(F.col("items"))).cast("int").alias("item_count"),
        to_money(F.col("total_amount")).alias("total_amount"),
        "payment_method",
        "order_status",
    )


def fact_orders(bronze: DataFrame) -> DataFrame:
    """Validated fact orders: one row per bronze row that passes every rule."""
    return expect_or_drop(shape_orders(bronze), order_rules())


# One element of an order's item array. Prices are read as JSON numbers and
# rounded half up to cents from their shortest decimal form.
ITEM_SCHEMA = ("item_id STRING, name STRING, category STRING, quantity INT, "
               "unit_price DOUBLE, subtotal DOUBLE")


def item_rules() -> dict[str, Column]:
    """The seven quality rules of the order lines table."""
    c = F.col
    return {
        "valid_order_id": c("order_id").isNotNull(),
        "valid_order_timestamp": c("order_timestamp").isNotNull(),
        "valid_item_id": c("item_id").isNotNull(),
        "valid_restaurant_id": c("restaurant_id").isNotNull(),
        "valid_quantity": c("quantity") > 0,
        "valid_unit_price": c("unit_price") > 0,
        "valid_subtotal": c("subtotal") > 0,
    }


def shape_order_items(bronze: DataFrame) -> DataFrame:
    """One row per element of each bronze order's item array."""
    ts = parse_iso_timestamp(F.col("order_timestamp")) \
        if dict(bronze.dtypes)["order_timestamp"] == "string" else F.col("order_timestamp")
    lines = bronze.select(
        "order_id", "restaurant_id", ts.alias("order_timestamp"),
        F.explode(J.parse_objects(F.col("items"), ITEM_SCHEMA)).alias("_e"),
    )
    return lines.select(
        "order_id",
        F.col("_e.item_id").alias("item_id"),
        "restaurant_id",
        "order_timestamp",
        utc_date(F.col("order_timestamp")).alias("order_date"),
        F.col("_e.name").alias("item_name"),
        F.col("_e.category").alias("category"),
        F.col("_e.quantity").alias("quantity"),
        to_money(F.col("_e.unit_price")).alias("unit_price"),
        to_money(F.col("_e.subtotal")).alias("subtotal"),
    )


def fact_order_items(bronze: DataFrame) -> DataFrame:
    """Validated order lines; order validity is not checked, subtotal is trusted."""
    return expect_or_drop(shape_order_items(bronze), item_rules())


# Words that raise each issue flag of the stand-in review scorer.
ISSUE_WORDS = {
    "delivery": ["late", "delivery", "driver"],
    "food_quality": ["cold", "undercooked", "stale", "burnt", "oily"],
    "pricing": ["expensive", "overpriced", "price"],
    "portion_size": ["portion", "tiny", "small"],
}
ISSUES = list(ISSUE_WORDS)
SENTIMENTS = ["positive", "neutral", "negative"]


def keyword_scorer(reviews: DataFrame) -> DataFrame:
    """Stand-in for a language model: adds ``analysis_json`` to each review.

    Sentiment follows the rating (4-5 positive, 3 neutral, 0-2 negative,
    NULL for NULL); each issue flag is set when the review's lower-cased
    letter words include one of the issue's words, and its reason names the
    words found. Everything is a built-in expression, so scoring runs inside
    the scan's stage with whole-stage code generation.
    """
    words = letter_words(F.col("review_text"))
    r = F.col("rating")
    sentiment = (F.when(r >= 4, "positive").when(r == 3, "neutral")
                 .when(r.isNotNull(), "negative"))
    parts = [sentiment.alias("sentiment")]
    for issue, vocab in ISSUE_WORDS.items():
        found = F.array_intersect(words, F.array(*[F.lit(w) for w in vocab]))
        flag = has_any_word(words, vocab)
        reason = F.when(flag, F.concat(F.lit("mentions "), F.array_join(found, ", "))) \
            .otherwise(F.lit(""))
        parts += [flag.alias(f"issue_{issue}"), reason.alias(f"issue_{issue}_reason")]
    return reviews.withColumn("analysis_json", F.to_json(F.struct(*parts)))


def model_scorer(reviews: DataFrame,
                 score_texts: Callable[[list[str | None]], list[str | None]]) -> DataFrame:
    """Add ``analysis_json`` from a caller's model, called on Arrow batches of prompts.

    ``score_texts`` receives the prompts (``review_prompt`` of each review
    text, NULL for NULL text) of one batch and returns one
    JSON analysis per text (sentiment, four flags and four reasons), or any
    text at all: unparseable output simply fails the review rules later. The
    model runs inside ``mapInPandas`` tasks, so each executor scores its own
    partitions and no text passes through the driver. Store the result before
    parsing it, so that each review is scored once.
    """
    out_schema = T.StructType(list(reviews.schema.fields) + [
        T.StructField("analysis_json", T.StringType())])

    def score(batches):
        for pdf in batches:
            prompts = pdf.pop("_prompt")
            yield pdf.assign(analysis_json=score_texts(prompts.where(prompts.notna(), None)
                                                       .tolist()))

    prompted = reviews.withColumn("_prompt", review_prompt(F.col("review_text")))
    return prompted.mapInPandas(score, out_schema)


ANALYSIS_SCHEMA = ("sentiment STRING, " + ", ".join(
    f"issue_{i} STRING, issue_{i}_reason STRING" for i in ISSUES))

FACT_REVIEW_COLUMNS = (["review_id", "order_id", "customer_id", "restaurant_id", "rating",
                        "review_text", "analysis_json", "sentiment"]
                       + [c for i in ISSUES for c in (f"issue_{i}", f"issue_{i}_reason")]
                       + ["review_timestamp"])


def parse_analysis(scored: DataFrame) -> DataFrame:
    """Pull sentiment, flags and reasons out of ``analysis_json`` (kept as well).

    Broken or fenced scorer output parses to NULL fields, which fail the
    sentiment rule downstream.
    """
    a = F.from_json(F.col("analysis_json"), ANALYSIS_SCHEMA)
    cols = [F.col(c) for c in ["review_id", "order_id", "customer_id", "restaurant_id",
                               "rating", "review_text", "analysis_json"]]
    cols.append(a["sentiment"].alias("sentiment"))
    for i in ISSUES:
        cols.append(a[f"issue_{i}"].try_cast("boolean").alias(f"issue_{i}"))
        cols.append(a[f"issue_{i}_reason"].alias(f"issue_{i}_reason"))
    cols.append(F.col("review_timestamp"))
    return scored.select(*cols)


def review_rules() -> dict[str, Column]:
    """The two quality rules of the fact reviews table."""
    return {
        "valid_sentiment": F.col("sentiment").isin(SENTIMENTS),
        "valid_rating": F.col("rating") >= 0,
    }


def fact_reviews(scored: DataFrame) -> DataFrame:
    """Validated fact reviews from reviews that already carry ``analysis_json``."""
    return expect_or_drop(parse_analysis(scored), review_rules())


def dim_restaurants(src: DataFrame) -> DataFrame:
    """Typed restaurant dimension: rows with an id, values as stored."""
    return src.filter(F.col("restaurant_id").isNotNull()).select(
        "restaurant_id", "name", "city", "country", "address",
        F.col("opening_date").cast("date").alias("opening_date"), "phone")


def dim_menu_items(src: DataFrame) -> DataFrame:
    """Typed menu dimension keyed by restaurant and item, values as stored."""
    return src.filter(F.col("restaurant_id").isNotNull() & F.col("item_id").isNotNull()).select(
        "restaurant_id", "item_id", "name", "category",
        F.col("price").cast("decimal(10,2)").alias("price"), "ingredients",
        F.col("is_vegetarian").cast("boolean").alias("is_vegetarian"), "spice_level")


def dim_customers(src: DataFrame) -> DataFrame:
    """Typed customer dimension: rows with an id, values as stored."""
    return src.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "name", "email", "phone", "city",
        F.col("join_date").cast("date").alias("join_date"))
