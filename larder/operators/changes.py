"""Row changes as pure functions from DataFrames to the next state of a table.

Inserts, updates, deletes, merges and change-feed application. Each returns
the table's next state; callers persist it (see ``larder.operators.history``
for versioned tables). Merges aggregate or count per key before joining, so
no step emits every pair of rows that share a key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.joins import DEFAULT_BROADCAST_ROWS
from larder.operators.schema import conform_by_name, conform_by_position, evolve_schema, refuse


def insert_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    """Append ``source`` by column position; repeated rows stay."""
    return target.union(conform_by_position(source, target.schema))


def update_where(target: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns where ``cond`` is true; every expression reads the old row.

    A false or NULL condition leaves the row as it is.
    """
    hit = F.coalesce(cond, F.lit(False))
    cols = []
    for name in target.columns:
        if name in assignments:
            new = assignments[name].cast(dict(target.dtypes)[name])
            cols.append(F.when(hit, new).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return target.select(*cols)


def delete_where(target: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; a NULL condition keeps the row."""
    return target.filter(~F.coalesce(cond, F.lit(False)))


DUPLICATE_MATCH = "merge refused: several source rows match one target row"


def match_source(target: DataFrame, source: DataFrame, on: Sequence[str], how: str = "left",
                 broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Pair each target row with the source row of its key: the struct columns ``target`` and ``source``.

    ``source`` is NULL for a row without a match; NULL keys never match. Two
    source rows for one target row make the result fail when it is computed.
    The source is first reduced to one row per key with its row count (a
    partial aggregate, so a hot key costs one row per task). It is broadcast
    when it has at most ``broadcast_rows`` rows, otherwise adaptive execution
    can split a key that holds a large share of the target.
    """
    per_key = source.groupBy(*on).agg(
        F.count(F.lit(1)).alias("_n"),
        F.first(F.struct(*source.columns), ignorenulls=False).alias("_source"))
    if source.limit(broadcast_rows + 1).count() <= broadcast_rows:
        per_key = F.broadcast(per_key)
    joined = refuse(target.join(per_key, list(on), how), F.col("_n") > 1, DUPLICATE_MATCH)
    return joined.select(F.struct(*target.columns).alias("target"), F.col("_source").alias("source"))


def take_assignments(matched: DataFrame, schema: T.StructType, on: Sequence[str],
                     assignments: Mapping[str, Column] | None) -> DataFrame:
    """The table's rows after a merge, from pairs of ``match_source``; see ``merge_upsert``."""
    if assignments is None:
        assignments = {f.name: F.col(f"source.`{f.name}`") for f in schema if f.name not in on}
    old = lambda f: F.col(f"target.`{f.name}`")
    return matched.select(*[
        (F.when(F.col("source").isNotNull(), assignments[f.name].cast(f.dataType)).otherwise(old(f))
         if f.name in assignments else old(f)).alias(f.name) for f in schema])


def merge_upsert(target: DataFrame, source: DataFrame, on: Sequence[str],
                 broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                 assignments: Mapping[str, Column] | None = None) -> DataFrame:
    """Update matching target rows from the source by column name; insert the rest.

    Every target row whose key equals a source row's key takes that row's
    values (repeated target rows all update), or those of ``assignments``:
    expressions per column that read the pair as ``target.<column>`` and
    ``source.<column>``, while other columns stay. Source rows matching no
    target row are inserted whole, copies included. NULL keys never match, and
    two source rows for one target row fail the merge (see ``match_source``).
    """
    src = conform_by_name(source, target.schema)
    updated = take_assignments(match_source(target, src, on, "left", broadcast_rows), target.schema, on, assignments)
    return updated.unionByName(src.join(target.select(*on).distinct(), list(on), "left_anti"))


def merge_insert_only(target: DataFrame, source: DataFrame, on: Sequence[str]) -> DataFrame:
    """Insert the source rows whose key the target lacks; extra columns are ignored."""
    on = list(on)
    src = conform_by_name(source, target.schema)
    new_rows = src.join(target.select(*on).distinct(), on, "left_anti").select(*target.columns)
    return target.unionByName(new_rows)


def last_change_per_key(changes: DataFrame, keys: Sequence[str], order: Sequence[str],
                        ignore: Column | None = None) -> DataFrame:
    """The latest change row per key by ``order`` (binary positions compare unsigned).

    A ``max`` over a struct that leads with the ordering columns is a plain
    aggregate with map-side partial results, so a hot key costs one row per
    task before the shuffle.
    """
    rows = changes if ignore is None else changes.filter(~F.coalesce(ignore, F.lit(False)))
    others = [c for c in rows.columns if c not in keys]
    packed = F.struct(*[F.col(c).alias(c) for c in list(order) + [
        c for c in others if c not in order]])
    last = rows.groupBy(*keys).agg(F.max(packed).alias("_last"))
    return last.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in others])


def apply_changes(snapshot: DataFrame, changes: DataFrame, keys: Sequence[str],
                  order: Sequence[str], op_col: str = "operation", delete_op: int = 1,
                  before_image_op: int = 3) -> DataFrame:
    """Bring a replica up to date: the last change per key wins, deletes remove the key.

    Keys without changes keep their snapshot row; inserts and updates of keys
    missing from the snapshot (or deleted earlier) add them.
    """
    keys = list(keys)
    last = last_change_per_key(changes, keys, order, F.col(op_col) == before_image_op)
    kept = snapshot.join(last.select(*keys), keys, "left_anti")
    upserts = last.filter(F.col(op_col) != delete_op).select(*snapshot.columns)
    return kept.unionByName(upserts)


def shared_columns(a: DataFrame, b: DataFrame) -> list[str]:
    """Columns present in both frames with the same name and type."""
    bt = dict(b.dtypes)
    return [c for c, t in a.dtypes if bt.get(c) == t]


def merge_change_feeds(old: DataFrame, new: DataFrame, position: Sequence[str],
                       cursor_col: str = "start_lsn") -> DataFrame:
    """Carry old-feed rows past the new feed's cursor into the new feed.

    The cursor is the smallest ``cursor_col`` in ``new`` (an empty new feed has
    no cursor, and every old row is past it). Old rows after the cursor whose
    position matches no new row are added, carrying only the columns the two
    feeds share by name and type; other columns are NULL. Repeated old rows
    are each added.
    """
    position = list(position)
    cursor = new.agg(F.min(cursor_col)).first()[0]
    past = old if cursor is None else old.filter(F.col(cursor_col) > F.lit(cursor))
    missing = past.join(new.select(*position).distinct(), position, "left_anti")
    shared = set(shared_columns(missing, new))
    carried = missing.select(*[
        (F.col(c) if c in shared else F.lit(None)).cast(t).alias(c) for c, t in new.dtypes])
    return new.unionByName(carried)


def merge_evolve(target: DataFrame, source: DataFrame, on: Sequence[str],
                 broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Upsert by name, first adding the source's new columns at the end of the table."""
    return merge_upsert(evolve_schema(target, source), source, on, broadcast_rows)
