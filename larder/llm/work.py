"""Tables that a job writes between its steps, and connected components over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    The table outlives lost executors and is computed once, however many
    later steps read it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    # Spark removes shuffle files of finished steps only after the driver has collected its garbage.
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    ``links`` has the node columns ``a`` and ``b`` (longs). Returns one row
    per linked node: ``node`` and ``component_id``, the smallest node that it
    can reach. Each round every node points at the neighbour (or itself) with
    the lowest random rank and the graph is contracted along the pointers, so
    a long chain shrinks as fast as a star, and a node with very many links
    is only ever an aggregation key.
    """
    edges = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("at", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        # The first turn ranks nodes by id, which settles groups that are all linked to their smallest id.
        rank = lambda c: F.struct((F.xxhash64(F.lit(turn), c) if turn else F.col(c)).alias("rank"), F.col(c).alias("to"))
        both = edges.select("a", "b").union(edges.select("b", "a"))
        step = stored(both.groupBy("a").agg(F.min(rank("b")).alias("low"))
                      .select(F.col("a").alias("at"), F.least("low", rank("a"))["to"].alias("to")), "steps")
        labels = labels.join(step, "at", "left").select("node", F.coalesce("to", "at").alias("at"))
        edges = stored(edges.join(step.toDF("a", "a2"), "a").join(step.toDF("b", "b2"), "b")
                       .where("a2 <> b2")
                       .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
                       .distinct(), "links")
        turn += 1
        if turn % 4 == 0:
            labels = stored(labels, "labels")
    labels = stored(labels, "labels")
    lowest = labels.groupBy("at").agg(F.min("node").alias("component_id"))
    return labels.join(lowest, "at").select("node", "component_id")
