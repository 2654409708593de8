"""Versioned tables over plain Parquet: history, time travel, clones and retention.

A versioned table is a folder holding

* row folders: Parquet rows with a generated identity ``(_origin, _added_in,
  _rid)``, written once per change and partitioned by ``_part`` (the table's
  partition value, or 0); ``_origin`` tells a clone's own rows from those it
  shares with its source;
* tombstone folders: marks of removed rows, their identity and ``_removed_in``;
* rewritten folders: the same marks for rows that a rewrite left out. Reads
  need none of them; they tell an expiry which versions still hold such rows;
* ``_log``: one small Parquet record per version with its time, operation,
  row count, schema and the list of row and tombstone folders that make up
  the version.

The state at version ``v`` is the rows of ``v``'s folders minus its
tombstones (an anti join on the row identity). Deletes and updates either
append tombstones (merge-on-read) or rewrite only the partitions holding
matching rows (copy-on-write). A version's log record is written last, so a
failed change leaves no visible trace and a retry replaces it. Only the log
is read on the driver; all row work is Spark jobs. Files are never deleted:
a rewrite or expiry drops folders from the log, and unreferenced folders are
left for the storage's own lifecycle rules.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from urllib.parse import unquote
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.changes import match_source, take_assignments, update_where
from larder.operators.schema import SchemaMismatch, conform_by_name, enforce_columns, enforce_types, extra_columns

ID_COLS = ["_origin", "_added_in", "_rid"]
#: Folder value of rows whose partition value is NULL or empty text.
NO_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MIN_RETENTION_HOURS = 168

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("at_micros", T.LongType()),
    T.StructField("operation", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("row_folders", T.ArrayType(T.StringType())),
    T.StructField("tomb_folders", T.ArrayType(T.StringType())),
    T.StructField("expired", T.BooleanType()),
    T.StructField("parent", T.StringType()),
])


class VersionError(ValueError):
    """A version or time that cannot be read."""


@dataclass
class Version:
    version: int
    at: dt.datetime
    operation: str
    row_count: int
    schema_json: str
    row_folders: list[str] = field(default_factory=list)
    tomb_folders: list[str] = field(default_factory=list)
    expired: bool = False
    parent: str | None = None

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.schema_json))

    @property
    def masks(self) -> list[str]:
        """Tombstone folders that reads apply to the row folders."""
        return [f for f in self.tomb_folders if f.rsplit("/", 2)[-2] != "rewritten"]


def partition_value(folder: str) -> str:
    """The ``_part`` value a leaf row folder holds, unescaped."""
    tail = folder.rstrip("/").rsplit("/", 1)[-1]
    return unquote(tail.split("=", 1)[1]) if tail.startswith("_part=") else ""


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _to_micros(at: dt.datetime) -> int:
    """Epoch microseconds; the log stores instants as numbers so no time zone applies."""
    return (_utc(at) - EPOCH) // dt.timedelta(microseconds=1)


def _from_micros(micros: int) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=int(micros))


def _utc(at: dt.datetime) -> dt.datetime:
    if at.tzinfo is None:
        return at.replace(tzinfo=dt.timezone.utc)
    return at.astimezone(dt.timezone.utc)


class VersionedTable:
    """A table with numbered, timestamped versions stored under ``root``.

    ``partition_by`` optionally names a column expression whose value groups
    rows into partitions; copy-on-write changes rewrite only the partitions
    that hold matching rows.
    """

    def __init__(self, spark: SparkSession, root: str,
                 partition_by: Column | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = partition_by
        self.origin = int.from_bytes(hashlib.sha256(self.root.encode()).digest()[:8], "big", signed=True)

    # --- log -----------------------------------------------------------

    def _log_path(self, version: int) -> str:
        return f"{self.root}/_log/version={version}"

    def versions(self) -> list[Version]:
        try:
            rows = self.spark.read.parquet(f"{self.root}/_log").collect()
        except Exception as exc:  # no log yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        out = []
        for r in rows:
            out.append(Version(int(r["version"]), _from_micros(r["at_micros"]), r["operation"],
                               int(r["row_count"]), r["schema_json"], list(r["row_folders"]),
                               list(r["tomb_folders"]), bool(r["expired"]), r["parent"]))
        return sorted(out, key=lambda v: v.version)

    def _write_log(self, v: Version) -> None:
        row = (v.version, _to_micros(v.at), v.operation, v.row_count, v.schema_json, v.row_folders,
               v.tomb_folders, v.expired, v.parent)
        (self.spark.createDataFrame([row], LOG_SCHEMA).drop("version").coalesce(1)
         .write.mode("overwrite").parquet(self._log_path(v.version)))

    def latest(self) -> Version:
        vs = self.versions()
        if not vs:
            raise VersionError(f"no versions in {self.root}")
        return vs[-1]

    def get(self, version: int | dt.datetime) -> Version:
        """A version by its number or as of a time."""
        if isinstance(version, dt.datetime):
            version = self.version_at(version)
        for v in self.versions():
            if v.version == version:
                return v
        raise VersionError(f"version {version} does not exist")

    # --- reading -------------------------------------------------------

    def _read_folders(self, folders: Sequence[str], schema: T.StructType) -> DataFrame:
        """Rows of leaf folders with the recorded schema."""
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders).select(*schema.fieldNames())

    def _stored_schema(self, schema: T.StructType) -> T.StructType:
        return T.StructType(list(schema.fields) + [
            T.StructField(c, T.LongType()) for c in ID_COLS])

    _TOMB_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in [*ID_COLS, "_removed_in"]])

    def _state(self, v: Version) -> DataFrame:
        """Rows of a version with their identity columns."""
        rows = self._read_folders(v.row_folders, self._stored_schema(v.schema))
        if v.masks:
            tombs = self._read_folders(v.masks, self._TOMB_SCHEMA)
            rows = rows.join(tombs.select(*ID_COLS), ID_COLS, "left_anti")
        return rows

    def read(self, version: int | dt.datetime | None = None) -> DataFrame:
        """Rows of ``version``, a number or a time (default: the latest), in its own columns; an expired version raises."""
        v = self.latest() if version is None else self.get(version)
        if v.expired:
            raise VersionError(f"version {v.version} has expired and can no longer be read")
        return self._state(v).select(*v.schema.fieldNames())

    def version_at(self, at: dt.datetime) -> int:
        """Latest version at or before ``at``; a time before version 0 raises."""
        at = _utc(at)
        eligible = [v.version for v in self.versions() if v.at <= at]
        if not eligible:
            raise VersionError(f"no version at or before {at.isoformat()}")
        return max(eligible)

    def read_at(self, at: dt.datetime) -> DataFrame:
        return self.read(self.version_at(at))

    def _only_in(self, v: Version, other: Version) -> DataFrame:
        """Rows of ``v`` that ``other`` does not share with it; only they are read where folders differ."""
        stored = self._stored_schema(v.schema)
        own = [f for f in v.row_folders if f not in other.row_folders]
        shared = [f for f in v.row_folders if f in other.row_folders]
        marks = self._read_folders([f for f in other.masks if f not in v.masks], self._TOMB_SCHEMA).select(*ID_COLS).distinct()
        rows = self._read_folders(own, stored).unionByName(self._read_folders(shared, stored).join(marks, ID_COLS, "left_semi"))
        masked = self._read_folders(v.masks, self._TOMB_SCHEMA).select(*ID_COLS)
        return rows.join(masked, ID_COLS, "left_anti").select(*v.schema.fieldNames())

    def difference(self, old: int | dt.datetime, new: int | dt.datetime) -> DataFrame:
        """Rows of which ``new`` has more copies than ``old`` or fewer.

        Both are read as multisets of whole rows in which NULL equals NULL.
        Returns one row per distinct row whose number of copies differs:
        ``copies``, above 0 where ``new`` has more and below 0 where it has
        fewer, then the table's columns (NULL where a version lacks one).
        """
        a, b = self.get(old), self.get(new)
        for v in (a, b):
            if v.expired:
                raise VersionError(f"version {v.version} has expired and can no longer be read")
        signed = self._only_in(b, a).withColumn("_sign", F.lit(1)).unionByName(
            self._only_in(a, b).withColumn("_sign", F.lit(-1)), allowMissingColumns=True)
        names = [c for c in signed.columns if c != "_sign"]
        return signed.groupBy(*names).agg(F.sum("_sign").alias("copies")).where("copies <> 0").select("copies", *names)

    def history(self) -> DataFrame:
        """Version, time, operation and row count, newest first."""
        rows = [(v.version, _to_micros(v.at), v.operation, v.row_count) for v in self.versions()]
        df = self.spark.createDataFrame(
            rows, "version BIGINT, at_micros BIGINT, operation STRING, row_count BIGINT")
        return df.select("version", F.timestamp_micros("at_micros").alias("at"), "operation",
                         "row_count").orderBy(F.desc("version"))

    # --- writing -------------------------------------------------------

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.root}/{kind}/v{version}-{uuid.uuid4().hex[:10]}"

    def _partition(self) -> Column:
        """The partition a row belongs to, as its folder is named."""
        part = (self.partition_by if self.partition_by is not None else F.lit(0)).cast("string")
        return F.when(part != "", part).otherwise(NO_PARTITION)

    def _write_partitioned(self, df: DataFrame, version: int) -> list[str]:
        """Write rows (identity columns included) and return their leaf folders."""
        folder = self._folder("rows", version)
        df.select("*", self._partition().alias("_part")).write.mode("overwrite") \
            .partitionBy("_part").parquet(folder)
        return [d for _, d in self._partition_folders([folder])]

    def _write_rows(self, df: DataFrame, version: int) -> tuple[list[str], int]:
        out = df.select("*", F.lit(self.origin).alias("_origin"),
                        F.lit(version).cast("long").alias("_added_in"),
                        F.monotonically_increasing_id().alias("_rid"))
        folders = self._write_partitioned(out, version)
        stored = self._stored_schema(df.schema)
        n = self._read_folders(folders, stored).count() if folders else 0
        return folders, n

    def _write_tombs(self, ids: DataFrame, version: int, kind: str = "tombstones") -> tuple[str, int]:
        folder = self._folder(kind, version)
        ids.select(*ID_COLS, F.lit(version).cast("long").alias("_removed_in")) \
            .write.mode("overwrite").parquet(folder)
        n = self.spark.read.parquet(folder).count()
        return folder, n

    def _commit(self, prev: Version | None, at: dt.datetime, operation: str, row_count: int,
                schema: T.StructType, row_folders: list[str], tomb_folders: list[str],
                parent: str | None = None) -> Version:
        version = 0 if prev is None else prev.version + 1
        v = Version(version, _utc(at), operation, row_count, schema.json(), row_folders,
                    tomb_folders, False, parent)
        self._write_log(v)
        return v

    def start(self, df: DataFrame, at: dt.datetime, operation: str = "CREATE") -> Version:
        """Take ``df`` as version 0; repeated rows stay separate rows."""
        if self.versions():
            raise VersionError(f"{self.root} already has versions")
        folders, n = self._write_rows(df, 0)
        return self._commit(None, at, operation, n, df.schema, folders, [])

    def insert(self, df: DataFrame, at: dt.datetime, evolve: bool = False) -> Version:
        """Append rows by column name, converted to the table's types.

        A value that does not fit its column, or a NULL in a required one,
        refuses the whole insert: the rows are staged first, and the version
        that shows them is recorded last.

        A column that the table lacks refuses the insert, unless ``evolve`` is
        on: then the table gets it, NULL in earlier rows, and columns that
        ``df`` lacks are NULL in its rows.
        """
        prev = self.latest()
        enforce_columns(df, prev.schema, evolve)
        schema = prev.schema
        if evolve:
            new = {name for name, _ in extra_columns(df, schema)}
            df = df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema if f.name not in df.columns])
            schema = T.StructType([*schema, *(T.StructField(f.name, f.dataType) for f in df.schema if f.name in new)])
        given = {f.name: f.dataType for f in df.schema}
        changing = {f.name: f.dataType.simpleString() for f in schema
                    if isinstance(f.dataType, T.AtomicType) and given.get(f.name, f.dataType) != f.dataType}
        folders, n = self._write_rows(conform_by_name(enforce_types(df, changing), schema), prev.version + 1)
        return self._commit(prev, at, "WRITE", prev.row_count + n, schema,
                            prev.row_folders + folders, prev.tomb_folders)

    def alter(self, change: Callable[[DataFrame], DataFrame], at: dt.datetime, operation: str = "ALTER") -> Version:
        """Record other columns for the same rows, without touching a data file.

        ``change`` is a schema operator such as ``add_columns`` or
        ``widen_type``; it is applied to an empty frame with the table's
        columns. It may add, move or widen columns but not drop any. Earlier
        versions keep their own columns.
        """
        prev = self.latest()
        schema = change(self.spark.createDataFrame([], prev.schema)).schema
        lost = set(prev.schema.fieldNames()) - set(schema.fieldNames())
        if lost:
            raise SchemaMismatch(f"stored columns cannot be dropped: {', '.join(sorted(lost))}")
        return self._commit(prev, at, operation, prev.row_count, schema, prev.row_folders, prev.tomb_folders)

    def require(self, columns: Sequence[str], at: dt.datetime) -> Version:
        """Declare columns NOT NULL from now on; refused if the table holds a NULL in one."""
        prev = self.latest()
        for name in columns:
            if not self.read().where(F.col(f"`{name}`").isNull()).isEmpty():
                raise SchemaMismatch(f"column {name} holds NULL")
        schema = T.StructType([T.StructField(f.name, f.dataType, f.nullable and f.name not in columns) for f in prev.schema])
        return self._commit(prev, at, "SET NOT NULL", prev.row_count, schema, prev.row_folders, prev.tomb_folders)

    def merge(self, source: DataFrame, on: Sequence[str], at: dt.datetime,
              assignments: Mapping[str, Column] | None = None) -> Version:
        """Merge-on-read upsert by key, with the rules of ``changes.merge_upsert``.

        Matching rows are marked and written anew; the rest of the source is
        inserted. Two source rows for one table row fail the merge, and the
        table stays as it was.
        """
        self._checkpointable()
        prev = self.latest()
        version = prev.version + 1
        state = self._state(prev)
        source = conform_by_name(source, prev.schema).checkpoint()
        matched = match_source(state, source, on, "inner").checkpoint()
        tomb_folder, removed = self._write_tombs(matched.select("target.*"), version)
        added = source.join(state.select(*on).distinct(), list(on), "left_anti").select(*prev.schema.fieldNames())
        row_folders, written = self._write_rows(
            take_assignments(matched, prev.schema, on, assignments).unionByName(added), version)
        return self._commit(prev, at, "MERGE", prev.row_count - removed + written, prev.schema,
                            prev.row_folders + row_folders, prev.tomb_folders + [tomb_folder])

    def delete(self, cond: Column, at: dt.datetime) -> Version:
        """Merge-on-read delete: mark matching rows; data files stay as they are."""
        prev = self.latest()
        hit = self._state(prev).filter(F.coalesce(cond, F.lit(False)))
        folder, n = self._write_tombs(hit, prev.version + 1)
        return self._commit(prev, at, "DELETE", prev.row_count - n, prev.schema,
                            prev.row_folders, prev.tomb_folders + [folder])

    def update(self, cond: Column, assignments: Mapping[str, Column],
               at: dt.datetime) -> Version:
        """Merge-on-read update: a mark for each matching row plus its new version."""
        prev = self.latest()
        version = prev.version + 1
        names = prev.schema.fieldNames()
        hit = self._state(prev).filter(F.coalesce(cond, F.lit(False)))
        hit = hit.checkpoint() if self._checkpointable() else hit
        tomb_folder, n = self._write_tombs(hit, version)
        changed = update_where(hit.select(*names), F.lit(True), assignments)
        row_folders, _ = self._write_rows(changed, version)
        return self._commit(prev, at, "UPDATE", prev.row_count, prev.schema,
                            prev.row_folders + row_folders, prev.tomb_folders + [tomb_folder])

    def _checkpointable(self) -> bool:
        from larder.session import ensure_checkpoint_dir
        ensure_checkpoint_dir(self.spark)
        return True

    def restore(self, version: int | dt.datetime, at: dt.datetime) -> Version:
        """Make the rows of ``version``, a number or a time, current again, recorded as a new version.

        The table gets that version's columns back; those widened since keep their wider type.
        """
        prev = self.latest()
        old = self.get(version)
        if old.expired:
            raise VersionError(f"version {old.version} has expired and cannot be restored")
        new_version = prev.version + 1
        current = self._state(prev)
        wanted = self._state(old)
        widest = {f.name: f for f in prev.schema}
        schema = T.StructType([widest.get(f.name, f) for f in old.schema])
        gone = current.join(wanted.select(*ID_COLS), ID_COLS, "left_anti")
        back = wanted.join(current.select(*ID_COLS), ID_COLS, "left_anti")
        tomb_folder, _ = self._write_tombs(gone, new_version)
        row_folders, _ = self._write_rows(back.select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in schema]), new_version)
        return self._commit(prev, at, f"RESTORE {old.version}", old.row_count, schema,
                            prev.row_folders + row_folders, prev.tomb_folders + [tomb_folder])

    # --- copy-on-write -------------------------------------------------

    def _partition_folders(self, folders: Sequence[str]) -> list[tuple[str, str]]:
        """(partition value, partition folder) pairs of the row folders."""
        out = []
        for folder in folders:
            files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                     .option("pathGlobFilter", "*.parquet").load(folder).select("path"))
            parts = files.select(F.regexp_extract("path", r"/_part=([^/]*)/", 1).alias("p"),
                                 F.regexp_extract("path", r"^(.*/_part=[^/]*)/", 1).alias("d"))
            for r in parts.distinct().collect():
                out.append((unquote(r["p"]), r["d"]))
        return out

    def rewrite(self, cond: Column, at: dt.datetime,
                assignments: Mapping[str, Column] | None = None) -> Version:
        """Copy-on-write delete (no ``assignments``) or update.

        Only partitions that hold matching rows are rewritten; the folders of
        other partitions stay in the new version untouched.
        """
        if self.partition_by is None:
            raise VersionError("copy-on-write needs a partitioned table")
        prev = self.latest()
        version = prev.version + 1
        names = prev.schema.fieldNames()
        hit = F.coalesce(cond, F.lit(False))
        state = self._state(prev).withColumn("_part", self._partition())
        touched = [r["_part"] for r in
                   state.filter(hit).select("_part").distinct().collect()]
        if not touched:
            return self._commit(prev, at, "DELETE" if assignments is None else "UPDATE",
                                prev.row_count, prev.schema, prev.row_folders,
                                prev.tomb_folders)
        affected = state.filter(F.col("_part").isin(touched)).select(*names)
        if assignments is None:
            changed = affected.filter(~hit)
        else:
            changed = update_where(affected, cond, assignments)
        new_parts, _ = self._write_rows(changed, version)
        gone, _ = self._write_tombs(state.filter(hit), version, "rewritten")
        kept = [d for d in prev.row_folders if partition_value(d) not in touched]
        count = self._state_count(kept + new_parts, prev)
        return self._commit(prev, at, "DELETE" if assignments is None else "UPDATE", count,
                            prev.schema, kept + new_parts, [*prev.tomb_folders, gone])

    def _state_count(self, row_folders: list[str], prev: Version) -> int:
        v = Version(prev.version, prev.at, "", 0, prev.schema_json, row_folders,
                    prev.tomb_folders)
        return self._state(v).count()

    # --- clones, purge and retention ------------------------------------

    def shallow_clone(self, target_root: str, version: int | dt.datetime | None, at: dt.datetime,
                      partition_by: Column | None = None) -> VersionedTable:
        """A branch at ``version`` (a number or a time) that copies no rows and has its own history."""
        src = self.latest() if version is None else self.get(version)
        clone = VersionedTable(self.spark, target_root, partition_by or self.partition_by)
        if clone.versions():
            raise VersionError(f"{target_root} already has versions")
        clone._commit(None, at, f"SHALLOW CLONE {src.version}", src.row_count, src.schema,
                      list(src.row_folders), list(src.tomb_folders), parent=self.root)
        return clone

    def deep_clone(self, target_root: str, version: int | dt.datetime | None, at: dt.datetime) -> VersionedTable:
        """A fully independent copy of ``version``'s rows."""
        clone = VersionedTable(self.spark, target_root, self.partition_by)
        clone.start(self.read(version), at, "DEEP CLONE")
        return clone

    def _without(self, folders: Sequence[str], drop: DataFrame, schema: T.StructType,
                 version: int) -> dict[str, list[str]]:
        """Rewrite the leaf folders that hold rows of ``drop`` without them.

        Returns each folder's replacement list (itself when untouched, empty
        when no row is left).
        """
        stored = self._stored_schema(schema)
        drop_ids = drop.select(*ID_COLS)
        out = {f: [f] for f in folders}
        if not folders:
            return out
        # One job finds the folders that hold dropped rows.
        scan = self.spark.read.schema(stored).parquet(*folders).select(
            *ID_COLS, F.col("_metadata.file_path").alias("_file"))
        hit_dirs = {r["d"].removeprefix("file:") for r in
                    scan.join(drop_ids, ID_COLS, "left_semi")
                    .select(F.regexp_extract("_file", r"^(.*)/[^/]*$", 1).alias("d"))
                    .distinct().collect()}
        for folder in folders:
            if folder.rstrip("/").removeprefix("file:") not in hit_dirs:
                continue
            rows = self._read_folders([folder], stored)
            kept = rows.join(drop_ids, ID_COLS, "left_anti")
            out[folder] = self._write_partitioned(kept, version)
        return out

    def purge(self, at: dt.datetime) -> Version:
        """Fold removal marks into the data: a new version with no tombstones."""
        prev = self.latest()
        tombs = self._read_folders(prev.masks, self._TOMB_SCHEMA)
        replaced = self._without(prev.row_folders, tombs, prev.schema, prev.version + 1)
        folders = [f for old in prev.row_folders for f in replaced[old]]
        return self._commit(prev, at, "PURGE", prev.row_count, prev.schema, folders, [])

    def expire(self, retain_hours: float, now: dt.datetime, force: bool = False) -> list[int]:
        """Drop rows removed before ``now - retain_hours``; return the expired versions.

        Retention under 168 hours is refused unless ``force``. A version that
        needed a dropped row is marked expired and raises on read; the other
        versions keep their rows, read from rewritten folders.
        """
        if retain_hours < MIN_RETENTION_HOURS and not force:
            raise VersionError(
                f"retention of {retain_hours} hours is under {MIN_RETENTION_HOURS}; pass force")
        cutoff = _utc(now) - dt.timedelta(hours=retain_hours)
        versions = self.versions()
        latest = versions[-1]
        old_versions = [v.version for v in versions if v.at <= cutoff]
        # Purged versions list no marks, so those of all versions count; a source's marks are its own.
        marks = sorted({f for v in versions for f in v.tomb_folders if f.startswith(f"{self.root}/")})
        tombs = self._read_folders(marks, self._TOMB_SCHEMA)
        dropped = tombs.filter(F.col("_removed_in").isin(old_versions)) if old_versions \
            else tombs.limit(0)
        added = F.when(F.col("_origin") == self.origin, F.col("_added_in")).otherwise(0)  # shared rows came with the clone
        spans = [(int(r["added"]), int(r["_removed_in"])) for r in
                 dropped.select(added.alias("added"), "_removed_in").distinct().collect()]
        expired = {v.version for v in versions
                   if any(a <= v.version < r for a, r in spans)}
        if not spans:
            return sorted(v.version for v in versions if v.expired)
        # A folder is rewritten with the columns of the first version that has it, so that all of them can read it.
        columns: dict[str, str] = {}
        for v in versions:
            for folder in v.row_folders:
                columns.setdefault(folder, v.schema_json)
        rewritten: dict[str, list[str]] = {}
        for schema_json in set(columns.values()):
            rewritten |= self._without(sorted(f for f, own in columns.items() if own == schema_json), dropped,
                                       T.StructType.fromJson(json.loads(schema_json)), latest.version)
        for v in versions:
            v.row_folders = [f for old in v.row_folders for f in rewritten.get(old, [old])]
            v.expired = v.expired or v.version in expired
            self._write_log(v)
        return sorted(v.version for v in versions if v.expired)
