"""The full history of keyed rows: one row per period in which a key's values did not change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_periods(snapshot: DataFrame, changes: DataFrame, keys: Sequence[str], order: Sequence[str],
                  op_col: str = "operation", delete_op: int = 1, before_image_op: int = 3) -> DataFrame:
    """Periods of unchanged values per key, from a snapshot taken before all changes.

    A snapshot row opens its key's first period. A change that brings other
    values closes the open period and opens the next; one with the same values
    (NULL equals NULL) does nothing, and a delete only closes. Replayed changes
    (equal in key and ``order``) count once, and the feed's row order does not
    matter. Returns the snapshot's columns with ``version`` (from 1 per key),
    ``opened_at`` and ``closed_at``: the ``order`` columns of the change that
    began and ended the period, NULL for a snapshot row and an open period.

    One shuffle by key orders each key's changes; every step looks at the
    neighbouring row only, so a key with very many changes takes no memory.
    """
    values = F.struct(*[c for c in snapshot.columns if c not in keys])
    position = F.struct(*order)
    events = changes.where(~F.col(op_col).eqNullSafe(before_image_op)).dropDuplicates([*keys, *order]).select(
        *keys, position.alias("opened_at"), F.when(~F.col(op_col).eqNullSafe(delete_op), values).alias("values"))
    first = snapshot.select(*keys, F.lit(None).cast(events.schema["opened_at"].dataType).alias("opened_at"), values.alias("values"))

    by_key = Window.partitionBy(*keys).orderBy("opened_at")
    turns = (first.unionByName(events).withColumn("before", F.lag("values").over(by_key))
             .where(~F.col("values").eqNullSafe(F.col("before")))
             .withColumn("closed_at", F.lead("opened_at").over(by_key))
             .withColumn("version", F.count("values").over(by_key).cast("int")))
    return turns.where("values IS NOT NULL").select(
        *[c if c in keys else F.col("values")[c].alias(c) for c in snapshot.columns], "version", "opened_at", "closed_at")
