"""Sampling and replication operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unit_hash(*cols: Column, seed: int = 0) -> Column:
    """A value in [0, 1) that depends only on the given columns (and a seed)."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))


def sample_weighted(df: DataFrame, key: Sequence[str], fraction: float,
                    labels: Sequence, weights: Sequence[float], label_name: str,
                    seed: int = 42) -> DataFrame:
    """Keep each row with probability ``fraction`` and give it a label drawn by weight.

    Both draws are hashes of the row's key, so reruns give the same sample
    with no shuffle and no driver state: the keep draw and the label draw use
    different seeds, so they are independent.
    """
    keys = [F.col(k) for k in key]
    keep = unit_hash(*keys, seed=seed) < F.lit(fraction)
    u = unit_hash(*keys, seed=seed + 1)
    total = float(sum(weights))
    label = None
    acc = 0.0
    for value, w in zip(labels, weights):
        acc += w / total
        cond = u < F.lit(acc)
        label = F.when(cond, F.lit(value)) if label is None else label.when(cond, F.lit(value))
    label = label.otherwise(F.lit(labels[-1]))
    return df.filter(keep).withColumn(label_name, label)


def replicate_rows(df: DataFrame, min_rows: int) -> DataFrame:
    """Double the table until it holds more than ``min_rows`` rows.

    One count decides the number of doublings ``k``; the copies come from
    exploding a ``2**k``-element sequence per row, a narrow operation with no
    join and no shuffle. Empty input is refused.
    """
    n = df.count()
    if n == 0:
        raise ValueError("cannot replicate an empty table")
    k = 0
    while n * (1 << k) <= min_rows:
        k += 1
    if k == 0:
        return df
    copies = F.explode(F.sequence(F.lit(1), F.lit(1 << k)))
    return df.select("*", copies.alias("_copy")).drop("_copy")
