"""Records that belong together because they share a value, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import new_work_dir
from larder.sources.files import persist


def linked_records(keys: DataFrame) -> DataFrame:
    """Groups of records linked by shared keys, over any number of steps.

    ``keys`` has the columns ``id`` and ``key``, a row for each value by which
    a record can be linked; none may be NULL. Returns ``id`` and ``group_id``, the smallest id
    of the group, for every record that is linked to one with a smaller id.

    Each key links its records to the smallest of them, so a key of very many
    records gives as many links and not their square. The links are then
    rewired in turns: first every node hands its larger neighbours to its
    smallest one, then its smaller neighbours. Groups become stars around
    their smallest id, in few turns also where they are long chains.
    """
    first = keys.groupBy("key").agg(F.min("id").alias("low"))
    links = _stored(keys.join(first, "key").where("id > low").select("id", "low"))
    state = None
    while state != (state := _digest(links)):
        both = links.union(links.select("low", "id"))
        lowest = both.groupBy("id").agg(F.min("low").alias("least")).select("id", F.least("id", "least").alias("least"))
        links = both.join(lowest, "id").where("low > id").select(F.col("low").alias("id"), F.col("least").alias("low")).distinct()
        lowest = links.groupBy("id").agg(F.min("low").alias("least"))
        links = _stored(links.join(lowest, "id").where("low > least").select(F.col("low").alias("id"), F.col("least").alias("low"))
                        .union(lowest))
    return links.withColumnRenamed("low", "group_id")


def _stored(links: DataFrame) -> DataFrame:
    return persist(links.distinct(), new_work_dir(links.sparkSession, "links"))


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("id", "low").cast("decimal(38,0)"))).first())
