"""Near-duplicate vectors by a range join on low-dimensional blocks.

Vectors are scaled to length one, rotated at random and split into blocks.
Cosine similarity bounds the squared distance of two vectors, so of their
blocks at least one must lie within an equal share of that budget. Every block
is joined on its own: its leading coordinates must fall into the same or the
next cell of a grid, and its squared distance must stay within the budget.
Candidates, the union over all blocks, are verified on the exact cosine of the
given vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.work import components, stored

#: Coordinates of a block.
BLOCK = 8
#: Leading coordinates of a block that form its grid cell.
GRID = 3


def budget(similarity: float, dims: int, start: int) -> float:
    """Squared distance that the block beginning at ``start`` may have, its share of all dimensions; rounding included."""
    return (2 - 2 * similarity) * min(BLOCK, dims - start) / dims + 1e-9


def _cells(similarity: float):
    """Home cells (``home`` true) and cells in reach of each vector, for every block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            sizes = batch.column("dims").to_numpy()
            vectors = np.array(batch.column("vector").flatten().to_numpy(zero_copy_only=False))
            ends = np.cumsum(sizes)
            for dims in np.unique(sizes):
                rows = np.flatnonzero(sizes == dims)
                x = vectors[(ends[rows] - dims)[:, None] + np.arange(dims)]
                x = x / np.linalg.norm(x / np.abs(x).max(1, keepdims=True), axis=1, keepdims=True) / np.abs(x).max(1, keepdims=True)
                turn, _ = np.linalg.qr(np.random.default_rng(5).normal(size=(dims, dims)))
                x = x @ turn
                for k in range(0, dims, BLOCK):
                    block = np.zeros((len(rows), BLOCK))
                    block[:, :min(BLOCK, dims - k)] = x[:, k:k + BLOCK]
                    radius = np.sqrt(budget(similarity, dims, k))
                    # Cells are two radii wide, so a ball of one radius reaches at most the next cell of each axis.
                    spots = block[:, :GRID] / (2 * radius)
                    home = np.floor(spots).astype(np.int64)
                    side = np.where(spots - home < 0.5, -1, 1)
                    for steps in product((0, 1), repeat=GRID):
                        code = np.full(len(rows), k, np.int64)
                        for axis in (home + side * np.array(steps)).T:
                            code = code * (1 << 16) + axis + (1 << 15)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids[rows]), pa.array(np.full(len(rows), dims, np.int32)), pa.array(code),
                             pa.array(np.full(len(rows), not any(steps))), pa.array(np.full(len(rows), radius**2)),
                             *(pa.array(y) for y in block.T)],
                            names=["id", "dims", "cell", "home", "most", *(f"y{i}" for i in range(BLOCK))])

    return run, ("id long, dims int, cell long, home boolean, most double, "
                 + ", ".join(f"y{i} double" for i in range(BLOCK)))


def _verified(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(c).to_pylist() for c in ("va", "vb"))
            keep = []
            for a, b in zip(left, right):
                a, b = np.array(a, np.float64), np.array(b, np.float64)
                a, b = a / np.abs(a).max(), b / np.abs(b).max()
                keep.append(bool(a @ b / np.sqrt((a @ a) * (b @ b)) >= similarity))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", similarity: float = 0.98) -> DataFrame:
    """Links between vectors of one label whose cosine reaches ``similarity``.

    Returns one row per vector: ``id_col``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable by links, itself
    included) and ``kept``, true for that smallest one. A vector that is null,
    empty, all zero or holds a null or non-finite component, and one without a
    label, links with nothing; so do vectors of different length. Equal
    vectors are folded first, so a group of copies costs one row. Ids must be
    unique integers.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(rows.withColumn("sound", F.coalesce(
        F.col("label").isNotNull() & sound & F.exists("vector", lambda x: x != 0), F.lit(False))), "vectors")
    usable = rows.where("sound").select("id", "label", "vector", F.transform("vector", lambda x: x + F.lit(0.0)).alias("same"))
    groups = stored(usable.groupBy("label", "same").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                    .select(F.col("first").alias("id"), "label", F.col("same").alias("vector"), "copies"), "distinct")
    members = stored(usable.join(groups.select(F.col("id").alias("first"), "label", F.col("vector").alias("same"), "copies"),
                                 ["label", "same"]).select("id", "first", "copies"), "members")

    run, schema = _cells(similarity)
    cells = (groups.select("id", F.size("vector").alias("dims"), "vector").mapInArrow(run, schema)
             .join(groups.select("id", "label"), "id"))
    axes = [f"y{i}" for i in range(BLOCK)]
    left = cells.where("home").select("label", "dims", "cell", "most", F.col("id").alias("a"), *[F.col(y).alias(f"a{y}") for y in axes])
    right = cells.select(*[F.col(c).alias(f"{c}2") for c in ("label", "dims", "cell")], F.col("id").alias("b"), *axes)
    distance = sum((F.col(f"a{y}") - F.col(y)) * (F.col(f"a{y}") - F.col(y)) for y in axes)
    near = (left.join(right, (F.col("label") == F.col("label2")) & (F.col("dims") == F.col("dims2"))
                      & (F.col("cell") == F.col("cell2")) & (F.col("a") != F.col("b")) & (distance <= F.col("most")))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    pairs = (near.join(groups.select(F.col("id").alias("a"), F.col("vector").alias("va")), "a")
             .join(groups.select(F.col("id").alias("b"), F.col("vector").alias("vb")), "b").select("a", "b", "va", "vb"))
    links = stored(pairs.mapInArrow(_verified(similarity), "a long, b long"), "links")

    both = links.union(links.select("b", "a"))
    counts = (both.join(groups.select(F.col("id").alias("b"), "copies"), "b")
              .groupBy(F.col("a").alias("first")).agg(F.sum("copies").alias("others")))
    found = components(links).withColumnRenamed("node", "first")
    linked = (members.join(counts, "first", "left").join(found, "first", "left")
              .select("id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                      F.coalesce("component_id", "first").alias("component_id")))
    return (rows.select("id").join(linked, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
