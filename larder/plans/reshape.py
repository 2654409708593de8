"""Menu and order reshaping jobs: nested orders, site price lists, review samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import bounded_broadcast
from larder.operators.sampling import sample_weighted, unit_hash

LINE_FIELDS = ["item_id", "name", "category", "quantity", "unit_price", "subtotal"]


def nest_order_lines(lines: DataFrame) -> DataFrame:
    """Pack flat order lines into one JSON order per order id, repeated lines kept.

    Identical copies of a line (a redelivered order) are first folded into
    one row with a count by a partial aggregate, so the shuffle and the
    per-order buffer hold distinct lines only, however many copies arrive;
    the copies are laid back out with ``array_repeat`` when the JSON is built.
    """
    line = F.struct(F.col("item_id"), F.col("item_name").alias("name"), F.col("category"),
                    F.col("quantity"), F.col("unit_price"), F.col("subtotal"))
    copies = lines.groupBy("order_id", line.alias("line")).agg(F.count(F.lit(1)).alias("n"))
    per_order = copies.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("line", "n"))).alias("_runs"),
        F.sum("n").alias("_n"),
        F.sum(F.col("line.subtotal") * F.col("n")).alias("_total"))
    items = F.flatten(F.transform("_runs", lambda r: F.array_repeat(r["line"], r["n"].cast("int"))))
    return per_order.select("order_id", F.to_json(items, {"ignoreNullFields": "false"}).alias("items"),
                            F.col("_n").cast("int").alias("item_count"),
                            F.col("_total").cast("decimal(18,2)").alias("total_amount"))


def expand_price_list(restaurants: DataFrame, base_menu: DataFrame,
                      max_change: float = 0.05) -> DataFrame:
    """Every base item at every restaurant, priced within ``max_change`` of the base.

    The site factor is a hash of (restaurant, item), so prices are stable
    across runs. The base menu is the small side of the pairing and is
    broadcast behind a size check.
    """
    base = bounded_broadcast(base_menu.select(
        "item_id", "name", "category", F.col("price").alias("base_price")))
    pairs = restaurants.select("restaurant_id").join(base, how="inner")
    u = unit_hash(F.col("restaurant_id"), F.col("item_id"), seed=7)
    factor = F.lit(1 - max_change) + u * F.lit(2 * max_change)
    price = F.round(F.col("base_price") * factor, 2)
    low = F.col("base_price") * F.lit(1 - max_change)
    high = F.col("base_price") * F.lit(1 + max_change)
    clamped = F.least(F.greatest(price, F.ceil(low * 100) / 100), F.floor(high * 100) / 100)
    return pairs.select("restaurant_id", "item_id", "name", "category",
                        F.col("base_price").cast("decimal(10,2)"),
                        clamped.cast("decimal(10,2)").alias("price"))


# Rating weights of sampled reviews: 5 down to 1 stars.
RATING_WEIGHTS = {5: 0.50, 4: 0.25, 3: 0.12, 2: 0.08, 1: 0.05}


def sample_weighted_reviews(orders: DataFrame, fraction: float = 0.01) -> DataFrame:
    """About ``fraction`` of orders, each with a rating drawn by the fixed weights."""
    out = sample_weighted(orders, ["order_id"], fraction, list(RATING_WEIGHTS),
                          list(RATING_WEIGHTS.values()), "rating")
    return out.select("order_id", F.col("rating").cast("int"))
