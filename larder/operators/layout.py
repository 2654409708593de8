"""File layout jobs: compaction, optimized writes, Z-order clustering and file reports.

Layout jobs change files, never rows. On a versioned table they write the
new files first and then record a version whose file list swaps the old
partition folders for the new ones, so readers see either the old layout or
the new one, never a half-written state. Row identities are kept, so
removal marks still apply after a rewrite.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.history import ID_COLS, Version, VersionedTable, partition_value

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024
Z_BITS = 7


def file_sizes(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Data files in the leaf folders: ``folder``, ``path`` and ``length``.

    One listing job covers all folders (their parent write folders are
    listed together); file content is never read.
    """
    roots = sorted({f.rstrip("/").rsplit("/", 1)[0] for f in folders})
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", "true").load(roots).select("path", "length"))
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    wanted = [_normalized(f) for f in folders]
    return files.select(folder.alias("folder"), "path", "length") \
        .filter(F.regexp_replace("folder", "^file:", "").isin(wanted))


def _normalized(folder: str) -> str:
    return folder.rstrip("/").removeprefix("file:")


def partition_stats(table: VersionedTable, version: Version | None = None) -> list[dict]:
    """Files and bytes per partition of a version (driver-side metadata only)."""
    v = version or table.latest()
    sizes = file_sizes(table.spark, v.row_folders)
    rows = sizes.groupBy("folder").agg(F.count(F.lit(1)).alias("files"),
                                       F.sum("length").alias("bytes")).collect()
    by_norm = {_normalized(f): f for f in v.row_folders}
    per_part: dict[str, dict] = {}
    for r in rows:
        p = partition_value(r["folder"])
        s = per_part.setdefault(p, {"partition": p, "files": 0, "bytes": 0, "folders": []})
        s["files"] += int(r["files"])
        s["bytes"] += int(r["bytes"])
        s["folders"].append(by_norm[_normalized(r["folder"]).removeprefix("file:")])
    return sorted(per_part.values(), key=lambda s: s["partition"])


def _rewrite_partitions(table: VersionedTable, parts: Sequence[dict], operation: str,
                        at: dt.datetime, shape) -> Version:
    """Rewrite the chosen partitions' rows (identities kept) and record a new version."""
    prev = table.latest()
    stored = table._stored_schema(prev.schema)
    replace = {f for p in parts for f in p["folders"]}
    new_folders: list[str] = []
    for p in parts:
        rows = table._read_folders(p["folders"], stored)
        new_folders += table._write_partitioned(shape(rows, p), prev.version + 1)
    kept = [f for f in prev.row_folders if f not in replace]
    return table._commit(prev, at, operation, prev.row_count, prev.schema,
                         kept + new_folders, prev.tomb_folders)


def _file_count(bytes_: int, target_bytes: int) -> int:
    return max(1, math.ceil(bytes_ / target_bytes))


def compact(table: VersionedTable, at: dt.datetime, target_bytes: int = DEFAULT_TARGET_BYTES,
            partitions: Sequence[str] | None = None, min_files: int = 2) -> Version:
    """Rewrite each partition's small files as files near ``target_bytes``.

    ``partitions`` limits the job to chosen partition values; partitions with
    fewer than ``min_files`` files are left alone.
    """
    return _compact(table, at, target_bytes, [
        s for s in partition_stats(table)
        if (partitions is None or s["partition"] in partitions) and s["files"] >= min_files])


def _compact(table: VersionedTable, at: dt.datetime, target_bytes: int, chosen: Sequence[dict]) -> Version:
    """Rewrite the chosen partitions in one job, in which each new file is written by its own task."""
    prev = table.latest()
    replace = {f for p in chosen for f in p["folders"]}
    new_folders: list[str] = []
    if chosen:
        places, files = [], 0
        for p in chosen:
            places.append((p["partition"], files, _file_count(p["bytes"], target_bytes)))
            files += places[-1][2]
        rows = table._read_folders(sorted(replace), table._stored_schema(prev.schema))
        spread = F.xxhash64(*ID_COLS)
        # A row of no listed partition can only come from a clone that is partitioned anew.
        task = F.coalesce(F.col("_first") + F.pmod(spread, F.col("_files")), F.pmod(spread, F.lit(files))).cast("int")
        placed = rows.withColumn("_place", table._partition()).join(
            F.broadcast(table.spark.createDataFrame(places, "_place string, _first long, _files long")), "_place", "left")
        new_folders = table._write_partitioned(
            placed.repartitionById(files, task).select(*rows.columns), prev.version + 1)
    kept = [f for f in prev.row_folders if f not in replace]
    return table._commit(prev, at, "OPTIMIZE", prev.row_count, prev.schema, kept + new_folders, prev.tomb_folders)


def auto_compact(table: VersionedTable, at: dt.datetime, min_files: int = 50,
                 target_bytes: int = DEFAULT_TARGET_BYTES) -> Version | None:
    """Compact the partitions whose file count has reached ``min_files``."""
    chosen = [s for s in partition_stats(table) if s["files"] >= min_files]
    return _compact(table, at, target_bytes, chosen) if chosen else None


def _rank(col: Column, bounds: Sequence[float]) -> Column:
    """How many of the ascending ``bounds`` are at or below a value; a search tree of conditions."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low).cast("long")
        middle = (low + high) // 2
        return F.when(col < bounds[middle], search(low, middle)).otherwise(search(middle + 1, high))

    return F.when(col.isNull(), F.lit(0).cast("long")).otherwise(search(0, len(bounds)))


def _as_number(df: DataFrame, col: str) -> Column:
    t = dict(df.dtypes)[col]
    if t == "date":
        return F.unix_date(F.col(col)).cast("long")
    if t.startswith("timestamp"):
        return F.unix_seconds(F.col(col)).cast("long")
    return F.col(col).cast("double")


def z_value(df: DataFrame, cols: Sequence[str]) -> Column:
    """Bit-interleaved Z-order key of the columns' quantile ranks.

    Ranks follow the real order of the values, so neither outliers nor uneven
    values crowd the rows into few keys. One pass finds the quantiles; the key
    itself is a built-in expression. One column is its own key (a range sort).
    """
    nums = {c: _as_number(df, c) for c in cols}
    if len(cols) == 1:
        return nums[cols[0]]
    parts = 1 << Z_BITS
    quantiles = df.select(*[nums[c].cast("double").alias(c) for c in cols]).approxQuantile(
        list(cols), [k / parts for k in range(1, parts)], 0.25 / parts)
    scaled = [_rank(nums[c], sorted(set(q))) for c, q in zip(cols, quantiles)]
    z = F.lit(0).cast("long")
    k = len(scaled)
    for bit in range(Z_BITS):
        for i, s in enumerate(scaled):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(s, bit).bitwiseAND(F.lit(1)), bit * k + i))
    return z


def _file_on_curve(keyed: DataFrame, files: int) -> Column:
    """The file of each row by its Z-order key ``_z``; a key that fills several files is spread by ``_tie``.

    A file ends at the roundest key near its even share of the rows: there the
    curve leaves a square, so files do not reach into their neighbours' ranges.
    """
    near = keyed.approxQuantile("_z", [(k + side) / files for k in range(1, files) for side in (-0.2, 0.2)], 0.05 / files)
    ends = []
    for low, high in zip(map(int, near[::2]), map(int, near[1::2])):
        free = max((low ^ high).bit_length() - 1, 0)
        ends.append(high >> free << free)
    starts = sorted(set(ends))
    ends.sort()
    first = F.array(F.lit(0), *[F.lit(ends.index(z) + 1) for z in starts])
    width = F.array(F.lit(1), *[F.lit(ends.count(z)) for z in starts])
    rank = _rank(F.col("_z"), starts).cast("int")
    return (first[rank] + F.pmod("_tie", width[rank])).cast("int")


def cluster(df: DataFrame, cols: Sequence[str], files: int) -> DataFrame:
    """Deal rows by ranges of their Z-order key to ``files`` sorted partitions.

    A hash of the whole row breaks ties in the range key, so a key value that
    holds a large share of the rows is spread over several files instead of
    landing in one task.
    """
    z = z_value(df, cols)
    keyed = df.withColumn("_z", z).withColumn("_tie", F.xxhash64(*[F.col(c) for c in df.columns]))
    dealt = (keyed.repartitionByRange(files, "_z", "_tie") if len(cols) == 1 or files == 1
             else keyed.repartitionById(files, _file_on_curve(keyed, files)))
    return dealt.sortWithinPartitions("_z", "_tie").drop("_z", "_tie")


def zorder(table: VersionedTable, cols: Sequence[str], at: dt.datetime,
           target_bytes: int = DEFAULT_TARGET_BYTES, partitions: Sequence[str] | None = None,
           files: int | None = None) -> Version:
    """Rewrite partitions so rows with close key values share files.

    ``partitions`` limits the rewrite to chosen partition values (for example
    yesterday's date); other partitions keep their files.
    """
    stats = partition_stats(table)
    chosen = [s for s in stats if partitions is None or s["partition"] in partitions]
    return _rewrite_partitions(
        table, chosen, f"ZORDER BY {', '.join(cols)}", at,
        lambda rows, p: cluster(rows, cols, files or _file_count(p["bytes"], target_bytes)))


def write_optimized(df: DataFrame, path: str, partition_by: Sequence[str],
                    mode: str = "overwrite") -> None:
    """Shuffle rows by partition value before a partitioned write.

    The rebalance hint groups each partition's rows into few tasks, and
    adaptive execution splits a partition that is larger than the advisory
    size, so each folder gets a few files of useful size instead of one per
    upstream task.
    """
    df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by).parquet(path)


def write_clustered(df: DataFrame, path: str, cols: Sequence[str], files: int,
                    mode: str = "overwrite") -> None:
    """Write without partition folders, clustered on the Z-order of ``cols``."""
    cluster(df, cols, files).write.mode(mode).parquet(path)


def layout_report(df: DataFrame, cols: Sequence[str],
                  skip_if: dict[str, tuple] | None = None) -> DataFrame:
    """Per data file: rows, bytes, min and max of ``cols``, and whether a filter skips it.

    ``skip_if`` maps a column to an inclusive ``(low, high)`` range; a file can
    be skipped when its min/max range for any such column misses the range.
    """
    meta = df.select("*", F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_size").alias("bytes"))
    agg = meta.groupBy("file").agg(
        F.count(F.lit(1)).alias("rows"), F.max("bytes").alias("bytes"),
        *[F.min(c).alias(f"min_{c}") for c in cols], *[F.max(c).alias(f"max_{c}") for c in cols])
    skip = F.lit(False)
    for c, (lo, hi) in (skip_if or {}).items():
        skip = skip | (F.col(f"max_{c}") < F.lit(lo)) | (F.col(f"min_{c}") > F.lit(hi))
    return agg.withColumn("can_skip", skip)
