"""Item pairs, learned sentiment, named tables and the latest state per order."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from larder.plans import baskets, jobs, sentiment
from larder.plans.pipeline import Warehouse
from larder.session import new_work_dir
from larder.sources import catalog
from larder.sources.tables import read_source


@pytest.mark.parametrize("part", [1, 3, 64])
def test_every_pair_of_items_counts(spark, monkeypatch, part):
    monkeypatch.setattr(baskets, "PART_ITEMS", part)
    rnd = random.Random(3)
    orders = {(rnd.choice("RS"), f"o{n}"): rnd.choices("abcdefgh", k=rnd.randint(1, 8)) for n in range(40)}
    lines = [(r, o, i) for (r, o), items in orders.items() for i in items]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in baskets.items_bought_together(
        spark.createDataFrame(lines, "restaurant_id string, order_id string, item_id string")).collect()}
    sets = [(r, set(items)) for (r, _), items in orders.items()]
    pairs = Counter((r, *pair) for r, items in sets for pair in combinations(sorted(items), 2))
    one = Counter((r, i) for r, items in sets for i in items)
    total = Counter(r for r, _ in sets)
    assert got == {(r, a, b): (n, one[r, a], one[r, b], pytest.approx(n * total[r] / (one[r, a] * one[r, b]))) for (r, a, b), n in pairs.items()}


def test_sentiment_is_learned_from_words(spark, sf001):
    reviews = read_source(spark, sf001, "reviews")
    path = new_work_dir(spark, "sentiment")
    held_out = F.xxhash64("review_id") % 3 == 0
    sentiment.learn(reviews.where(~held_out), path)
    scored = sentiment.predict(reviews.where(held_out), path).withColumn("actual", sentiment.rated_sentiment(F.col("rating")))
    assert scored.where("predicted_sentiment IS NULL").isEmpty()
    judged = scored.where("actual IS NOT NULL AND trim(review_text) <> ''").groupBy("actual").agg(
        F.count("*").alias("n"), F.sum((F.col("actual") == F.col("predicted_sentiment")).cast("int")).alias("right")).collect()
    assert sum(r["right"] for r in judged) >= 0.9 * sum(r["n"] for r in judged)
    assert all(r["right"] >= 0.75 * r["n"] for r in judged) and len(judged) == 3


def test_sentiment_without_reviews_to_learn_from(spark):
    none = spark.createDataFrame([], "review_text string, rating int")
    path = new_work_dir(spark, "sentiment")
    sentiment.learn(none, path)
    scored = sentiment.predict(spark.createDataFrame([("fine", 3), (None, None)], "review_text string, rating int"), path)
    assert scored.where("predicted_sentiment IS NOT NULL").count() == 2


def test_star_schema_is_saved_by_name(spark, sf001):
    first = sorted(map(tuple, jobs.publish_star_schema(spark, sf001).collect()))
    assert sorted(map(tuple, jobs.publish_star_schema(spark, sf001).collect())) == first
    orders = catalog.scan_table(spark, f"{jobs.STAR_SCHEMA}.fact_orders")
    counted = {c: n for t, _, c, _, _, n in first if t == "fact_orders"}
    assert counted == {c: orders.where(F.col(c).isNull()).count() for c in orders.columns}
    assert {t for t, *_ in first} == {r["tableName"] for r in spark.sql(f"SHOW TABLES IN {jobs.STAR_SCHEMA}").collect()}
    # The files of a table saved at a caller's own path stay when it is dropped.
    path = orders.inputFiles()[0]
    catalog.drop_table(spark, f"{jobs.STAR_SCHEMA}.fact_orders")
    assert spark.read.parquet(path).count() > 0


def test_current_orders_do_not_depend_on_arrival(spark, sf001):
    expected = sorted(map(str, jobs.track_current_orders(spark, sf001).collect()))
    messages = read_source(spark, sf001, "order_messages")
    for order in (F.col("timestamp"), F.xxhash64("offset", "partition")):
        topic = new_work_dir(spark, "topic")
        messages.repartitionByRange(5, order).write.parquet(topic)
        stream = spark.readStream.schema(messages.schema).option("maxFilesPerTrigger", "1").parquet(topic)
        warehouse = Warehouse(spark, sf001, new_work_dir(spark, "warehouse"), messages=stream)
        assert sorted(map(str, warehouse.current_orders().collect())) == expected
        messages.limit(50).write.mode("append").parquet(topic)  # old messages, sent again
        assert sorted(map(str, warehouse.current_orders().collect())) == expected


def test_folding_keeps_the_latest_rows(spark):
    from larder.streaming.latest_rows import LatestRows

    state = spark.createDataFrame([], "id int, at int, name string").schema
    table = LatestRows(spark, new_work_dir(spark, "latest"), ["id"], ["at"], state, fold_every=2)
    table.start(spark.createDataFrame([(1, None, "old"), (2, 5, "b")], state))
    for number, batch in enumerate([[(1, 1, "a"), (2, 4, "late")], [(3, 1, "c"), (3, 2, "d")], [(None, 9, "no key"), (1, 2, "e")]]):
        for _ in range(2):  # a restart may repeat a batch
            table.apply_batch(spark.createDataFrame(batch, state), number)
    assert sorted(map(tuple, table.read().collect())) == [(1, 2, "e"), (2, 5, "b"), (3, 2, "d")]
