"""Items that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.session import ensure_checkpoint_dir

#: Items of a basket that are paired in one go; a larger basket is dealt out in parts.
PART_ITEMS = 64


def basket_kinds(lines: DataFrame) -> DataFrame:
    """The different baskets of each restaurant as sorted ``items``, and ``n``, how often each was ordered.

    A popular choice costs one row from here on, however often it is ordered.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    return (lines.groupBy("restaurant_id", "order_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
            .groupBy("restaurant_id", "items").agg(F.count("*").alias("n")).checkpoint())


def pair_counts(kinds: DataFrame) -> DataFrame:
    """Per restaurant and two items (``item_a`` has the smaller id), how many ``baskets`` hold both.

    A basket of very many items is cut into parts, and tasks share the pairs of parts.
    """
    begins = F.sequence(F.lit(1), F.size("items"), F.lit(PART_ITEMS))
    parts = kinds.select("restaurant_id", "n", F.transform(begins, lambda i: F.slice("items", i, PART_ITEMS)).alias("parts"))
    return (parts.select("restaurant_id", "n", "parts", F.posexplode("parts").alias("nth", "left"))
            .select("restaurant_id", "n", "left", F.explode(F.slice("parts", F.col("nth") + 1, F.size("parts"))).alias("right"))
            .repartition("restaurant_id", "left", "right")
            .select("restaurant_id", "n", "right", F.explode("left").alias("item_a"))
            .select("restaurant_id", "n", "item_a", F.explode("right").alias("item_b")).where("item_a < item_b")
            .groupBy("restaurant_id", "item_a", "item_b").agg(F.sum("n").alias("baskets")))


def items_bought_together(lines: DataFrame) -> DataFrame:
    """How often two items share a basket, per restaurant, and how much more often than by chance.

    A basket is the set of items of one order at one restaurant. Returns one
    row per restaurant and pair of items that share a basket: ``item_a``
    (the smaller id), ``item_b``, ``baskets`` with both, ``baskets_a`` and
    ``baskets_b`` with either, and ``lift``: the share of baskets with both
    over what it would be if the items were chosen independently.
    """
    kinds = basket_kinds(lines)
    items = (kinds.select("restaurant_id", "n", F.explode("items").alias("item"))
             .groupBy("restaurant_id", "item").agg(F.sum("n").alias("n")))
    restaurants = kinds.groupBy("restaurant_id").agg(F.sum("n").alias("all_baskets"))
    return (pair_counts(kinds).join(items.toDF("restaurant_id", "item_a", "baskets_a"), ["restaurant_id", "item_a"])
            .join(items.toDF("restaurant_id", "item_b", "baskets_b"), ["restaurant_id", "item_b"])
            .join(restaurants, "restaurant_id")
            .select("restaurant_id", "item_a", "item_b", "baskets", "baskets_a", "baskets_b",
                    (F.col("baskets").cast("double") * F.col("all_baskets") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift")))


def recommended_items(orders: DataFrame, lines: DataFrame, best: int = 5) -> DataFrame:
    """The ``best`` items of each restaurant that a customer has not had there, by how well they go with those they had.

    An item's score is the number of baskets that it shares with each item the
    customer had, summed up; items that share none are left out, and on equal
    scores the smaller id goes first. Customers who had the same items at a
    restaurant get the same advice, so it is worked out once for all of them.
    """
    place = ["restaurant_id", "order_id"]
    kinds = basket_kinds(lines)
    baskets = lines.groupBy(*place).agg(F.collect_set("item_id").alias("items"))
    had = (orders.select("customer_id", *place).distinct().join(baskets, place)
           .groupBy("restaurant_id", "customer_id")
           .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.array_sort("items"))))).alias("had")).checkpoint())
    pairs = pair_counts(kinds)
    both = pairs.union(pairs.select("restaurant_id", "item_b", "item_a", "baskets")).toDF("restaurant_id", "known", "item_id", "baskets")
    # A set of items is told by a number from here on: rows that carry the whole set fill a task's memory.
    sets = had.select("restaurant_id", "had").distinct().withColumn("set_id", F.monotonically_increasing_id()).checkpoint()
    shared = (sets.withColumn("known", F.explode("had")).join(both, ["restaurant_id", "known"])
              .where(~F.array_contains("had", F.col("item_id"))).select("set_id", "item_id", "baskets"))
    # Items that a set knows lie in different tasks, so summing before the shuffle would merge next to nothing.
    scores = shared.repartition("set_id").groupBy("set_id", "item_id").agg(F.sum("baskets").alias("score"))
    order = Window.partitionBy("set_id").orderBy(F.desc("score"), "item_id")
    advice = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return (had.join(sets, ["restaurant_id", "had"]).join(advice, "set_id")
            .select("customer_id", "restaurant_id", "rank", "item_id", "score"))
