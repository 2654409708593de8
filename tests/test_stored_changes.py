"""Stored tables that change their columns, are merged into, restored by time and compared; and full row histories."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from larder.operators import schema
from larder.operators.history import VersionedTable, VersionError
from larder.operators.periods import value_periods
from larder.session import new_work_dir

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def table(spark):
    stored = VersionedTable(spark, new_work_dir(spark, "changing"))
    stored.start(spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "n")], "id int, name string"), T0)
    return stored


def test_every_version_keeps_its_own_columns(spark, table):
    table.alter(lambda t: schema.add_columns(t, [("qty", "int")]), T0 + HOUR)
    table.insert(spark.createDataFrame([(3, 7, "web")], "id int, qty int, channel string"), T0 + 2 * HOUR, evolve=True)
    table.alter(lambda t: schema.widen_type(t, "id", "bigint"), T0 + 3 * HOUR)
    source = spark.createDataFrame([(1, "x", 9, "app"), (10**12, "y", 1, "app"), (None, "z", 0, "app")], "id long, name string, qty int, channel string")
    table.merge(source, ["id"], T0 + 4 * HOUR, {"qty": F.col("source.qty") + F.length("target.name")})
    old = [(1, "a"), (1, "a"), (2, None), (None, "n")]
    assert [v.schema.fieldNames() for v in table.versions()] == [
        ["id", "name"], ["id", "name", "qty"], *[["id", "name", "qty", "channel"]] * 3]
    assert rows(table.read(0)) == sorted(old, key=str)
    assert rows(table.read(1)) == sorted([(*r, None) for r in old], key=str)
    assert rows(table.read(3)) == rows(table.read(2)) == sorted([*[(*r, None, None) for r in old], (3, None, 7, "web")], key=str)
    assert rows(table.read()) == sorted([
        (1, "a", 10, None), (1, "a", 10, None), (2, None, None, None), (None, "n", None, None), (3, None, 7, "web"),
        (10**12, "y", 1, "app"), (None, "z", 0, "app")], key=str)
    assert [v.row_count for v in table.versions()] == [4, 4, 5, 5, 7]
    # Going back keeps the wider type, and rows dropped for good leave every other version readable.
    table.restore(0, T0 + 5 * HOUR)
    assert rows(table.read()) == sorted(old, key=str) and table.read().schema["id"].dataType.simpleString() == "bigint"
    table.expire(0, T0 + 6 * HOUR, force=True)
    assert rows(table.read()) == sorted(old, key=str)


def test_refused_writes_leave_the_table_as_it_was(spark, table):
    with pytest.raises(PySparkException, match="several source rows"):
        table.merge(spark.createDataFrame([(1, "x"), (1, "y")], "id int, name string"), ["id"], T0 + HOUR)
    with pytest.raises(schema.SchemaMismatch):
        table.insert(spark.createDataFrame([(1, "x", 2)], "id int, name string, qty int"), T0 + HOUR)
    with pytest.raises(schema.SchemaMismatch):
        table.alter(lambda t: t.drop("name"), T0 + HOUR)
    with pytest.raises(PySparkException):
        table.insert(spark.createDataFrame([(10**12, "x")], "id long, name string"), T0 + HOUR)
    with pytest.raises(PySparkException):
        table.insert(spark.createDataFrame([("7", "x"), ("C7", "x")], "id string, name string"), T0 + HOUR)
    with pytest.raises(schema.SchemaMismatch):
        table.require(["id"], T0 + HOUR)
    assert [v.version for v in table.versions()] == [0] and table.read().count() == 4
    table.delete(F.col("id").isNull(), T0 + HOUR)
    table.require(["id"], T0 + 2 * HOUR)
    with pytest.raises(PySparkException):
        table.insert(spark.createDataFrame([(None, "x"), (8, None)], "id int, name string"), T0 + 3 * HOUR)
    table.insert(spark.createDataFrame([("8", None)], "id string, name string"), T0 + 3 * HOUR)
    assert table.latest().version == 3 and rows(table.read()) == sorted([(1, "a"), (1, "a"), (2, None), (8, None)], key=str)


def test_recovery_by_time(spark, table):
    table.update(F.col("id") == 1, {"name": F.lit("wrong")}, T0 + 2 * HOUR)
    table.insert(spark.createDataFrame([(2, None), (5, "e")], "id int, name string"), T0 + 3 * HOUR)
    branch = table.shallow_clone(new_work_dir(spark, "branch"), T0 + HOUR, T0 + 4 * HOUR)
    assert rows(table.difference(0, 2)) == sorted([(-2, 1, "a"), (2, 1, "wrong"), (1, 2, None), (1, 5, "e")], key=str)
    table.restore(T0 + HOUR, T0 + 4 * HOUR)
    assert rows(table.difference(2, 3)) == sorted([(2, 1, "a"), (-2, 1, "wrong"), (-1, 2, None), (-1, 5, "e")], key=str)
    assert table.difference(0, 3).isEmpty()
    assert rows(branch.read()) == rows(table.read(0)) and table.read(2).count() == 6
    with pytest.raises(VersionError):
        table.restore(T0 - HOUR, T0 + 5 * HOUR)


def test_periods_of_unchanged_values(spark):
    snapshot = spark.createDataFrame([("a", "x"), ("b", None)], "id string, city string")
    changes = spark.createDataFrame([  # position, operation (1 delete, 2 insert, 3 value before, 4 value after), id, city
        (1, 4, "a", "x"), (2, 3, "a", "x"), (2, 4, "a", "y"), (2, 4, "a", "y"), (3, 1, "a", "y"), (4, 1, "a", "y"), (5, 2, "a", "y"),
        (1, 4, "b", None), (1, 1, "c", "z"), (2, 2, "c", None), (3, 4, "c", "w")], "at int, operation int, id string, city string")
    for feed in (changes, changes.orderBy(F.desc("at"))):
        got = value_periods(snapshot, feed, ["id"], ["at", "operation"])
        assert rows(got.select("id", "city", "version", "opened_at.at", "closed_at.at")) == sorted([
            ("a", "x", 1, None, 2), ("a", "y", 2, 2, 3), ("a", "y", 3, 5, None), ("b", None, 1, None, None),
            ("c", None, 1, 2, 3), ("c", "w", 2, 3, None)], key=str)


def test_an_outlier_does_not_undo_clustering(spark):
    from larder.operators import layout

    # Made-up rows with one key far above all others.
    df = spark.range(20_000).select(F.when(F.col("id") == 0, 10**9).otherwise(F.pmod(F.xxhash64("id"), F.lit(1000))).alias("a"),
                                    F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1000)).alias("b"))
    for cols in (["a"], ["a", "b"]):
        path = new_work_dir(spark, "clustered")
        layout.write_clustered(df, path, cols, 16)
        files = spark.read.parquet(path).groupBy(F.col("_metadata.file_path")).agg(F.min("a").alias("low"), F.max("a").alias("high")).collect()
        assert len(files) == 16 and sum(f["low"] <= 500 <= f["high"] for f in files) <= 6
