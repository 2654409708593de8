"""Row changes, merges, change feeds and schema rules on small hand-made tables."""


import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from larder.operators import changes, schema
from larder.streaming.jobs import ReplicaUpkeep

TABLE = "id INT, name STRING, qty INT"


@pytest.fixture()
def target(spark):
    # Made-up rows; id 2 repeats and one id is NULL.
    return spark.createDataFrame([(1, "a", 1), (2, "b", 2), (2, "b", 2), (None, "n", 0)], TABLE)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_update_reads_old_row_and_null_condition_keeps(spark, target):
    out = changes.update_where(target, F.col("qty") >= 1,
                               {"qty": F.col("qty") + 10, "name": F.concat("name", F.col("qty"))})
    assert rows(out) == rows(spark.createDataFrame(
        [(1, "a1", 11), (2, "b2", 12), (2, "b2", 12), (None, "n", 0)], TABLE))
    kept = changes.update_where(target, F.col("id") > 1, {"qty": F.lit(0)})
    assert (None, "n", 0) in rows(kept)


def test_delete_keeps_null_condition(spark, target):
    out = changes.delete_where(target, F.col("id") == 2)
    assert rows(out) == rows(spark.createDataFrame([(1, "a", 1), (None, "n", 0)], TABLE))


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_merge_upsert_by_name(spark, target, broadcast_rows):
    source = spark.createDataFrame([(5, "new", 2), (9, "z", 1), (1, "x", None)],
                                   "qty INT, name STRING, id INT")
    out = changes.merge_upsert(target, source, ["id"], broadcast_rows)
    assert out.columns == ["id", "name", "qty"]
    assert rows(out) == rows(spark.createDataFrame(
        [(1, "z", 9), (2, "new", 5), (2, "new", 5), (None, "n", 0), (None, "x", 1)], TABLE))


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_merge_refuses_two_source_rows_for_one_target(spark, target, broadcast_rows):
    source = spark.createDataFrame([(1, "x", 1), (1, "y", 2)], TABLE)
    with pytest.raises(PySparkException, match="several source rows"):
        changes.merge_upsert(target, source, ["id"], broadcast_rows).collect()


def test_merge_duplicate_source_keys_without_match_are_inserted(spark, target):
    source = spark.createDataFrame([(7, "x", 1), (7, "y", 2)], TABLE)
    assert changes.merge_upsert(target, source, ["id"]).count() == 6


def test_merge_insert_only_ignores_extra_columns(spark, target):
    source = spark.createDataFrame([(1, "x", 9, "web"), (3, "c", 3, "web"), (3, "c", 3, "web")],
                                   "id INT, name STRING, qty INT, channel STRING")
    out = changes.merge_insert_only(target, source, ["id"])
    assert out.columns == ["id", "name", "qty"]
    assert out.count() == 6


def test_merge_evolve_adds_column_last(spark, target):
    source = spark.createDataFrame([("web", 1, "x", 5)], "channel STRING, id INT, name STRING, qty INT")
    out = changes.merge_evolve(target, source, ["id"])
    assert out.columns == ["id", "name", "qty", "channel"]
    got = {r["id"]: r["channel"] for r in out.collect() if r["id"] is not None}
    assert got == {1: "web", 2: None}


def test_conformance_by_position_and_by_name(spark):
    src = spark.createDataFrame([(99999, "I-1", 10)], "quantity INT, invoice_no STRING, id INT")
    by_pos = schema.conform_by_position(src, "id INT NOT NULL, invoice_no STRING, quantity INT")
    assert by_pos.first() == (99999, "I-1", 10)
    by_name = schema.conform_by_name(src, "id INT NOT NULL, invoice_no STRING, quantity INT")
    assert by_name.first() == (10, "I-1", 99999)
    with pytest.raises(schema.SchemaMismatch):
        schema.conform_by_name(src.drop("id"), "id INT, invoice_no STRING, quantity INT")
    nulls = spark.createDataFrame([(None, "I-2", 1)], "quantity INT, invoice_no STRING, id INT")
    with pytest.raises(PySparkException, match="NULL in required column"):
        schema.conform_by_position(nulls, "id INT NOT NULL, invoice_no STRING, q INT").collect()


def test_type_enforcement(spark):
    ok = spark.createDataFrame([("99499",)], "id STRING")
    assert schema.enforce_types(ok, {"id": "int"}).first()["id"] == 99499
    for bad in ["ABC", "123456789012345"]:
        df = spark.createDataFrame([(bad,)], "id STRING")
        with pytest.raises(PySparkException, match="does not fit"):
            schema.enforce_types(df, {"id": "int"}).collect()
        assert schema.enforce_types_report(df, "id", "int", ["id"]).count() == 1


def test_not_null_and_extra_columns(spark):
    df = spark.createDataFrame([(None, "x"), (1, None)], "id INT, name STRING")
    with pytest.raises(PySparkException):
        schema.enforce_not_null(df, ["id"]).collect()
    assert schema.enforce_not_null(df.filter("id IS NOT NULL"), ["id"]).count() == 1
    wide = df.withColumn("discount", F.lit(0.1))
    with pytest.raises(schema.SchemaMismatch):
        schema.enforce_columns(wide, df.schema)
    schema.enforce_columns(wide, df.schema, evolve=True)
    assert schema.extra_columns(wide, df.schema) == [("discount", "double")]


def test_widening_is_lossless_only(spark):
    df = spark.createDataFrame([(1, 1.5)], "id INT, f FLOAT")
    assert dict(schema.widen_type(df, "id", "bigint").dtypes)["id"] == "bigint"
    assert dict(schema.widen_type(df, "f", "double").dtypes)["f"] == "double"
    with pytest.raises(schema.SchemaMismatch):
        schema.widen_type(df, "id", "smallint")
    with pytest.raises(schema.SchemaMismatch):
        schema.widen_type(df, "f", "int")


def test_nested_fields_keep_null_structs(spark):
    df = spark.createDataFrame([("I-1", ("card", 1.5)), ("I-2", None)],
                               "invoice_no STRING, payment STRUCT<method: STRING, amount: FLOAT>")
    added = schema.add_nested_field(df, "payment", "currency", "string").collect()
    assert added[0]["payment"]["currency"] is None and added[0]["payment"]["method"] == "card"
    assert added[1]["payment"] is None
    widened = schema.widen_nested_field(df, "payment", "amount", "double")
    assert widened.schema["payment"].dataType["amount"].dataType.simpleString() == "double"
    assert widened.collect()[1]["payment"] is None


def test_position_column(spark, target):
    out = schema.position_column(target, "region", "string", first=True)
    out = schema.position_column(out, "channel", "string", after="id")
    assert out.columns == ["region", "id", "channel", "name", "qty"]


CDC = ("start_lsn BINARY, seqval BINARY, operation INT, customer_id STRING, city STRING")


def cdc_rows(spark):
    # Made-up change rows: an update arriving after its key's delete, a replay,
    # a reinsert, a before-image and an insert of an unknown key.
    b = bytes.fromhex
    return spark.createDataFrame([
        (b("0001"), b("01"), 4, "C-1", "Doha"),
        (b("0003"), b("01"), 1, "C-1", None),
        (b("0002"), b("01"), 4, "C-1", "Late"),
        (b("0002"), b("01"), 4, "C-1", "Late"),
        (b("0004"), b("01"), 2, "C-2", "Oslo"),
        (b("0004"), b("02"), 3, "C-3", "Before"),
        (b("0004"), b("03"), 4, "C-3", "After"),
        (b("ff00"), b("01"), 4, "C-4", "Unsigned"),
        (b("0100"), b("01"), 4, "C-4", "Lower"),
    ], CDC)


def test_apply_changes(spark):
    snapshot = spark.createDataFrame([("C-1", "Rome"), ("C-3", "Pisa"), ("C-5", "Kyiv")],
                                     "customer_id STRING, city STRING")
    out = changes.apply_changes(snapshot, cdc_rows(spark), ["customer_id"],
                                ["start_lsn", "seqval", "operation"])
    assert dict(rows(out)) == {"C-2": "Oslo", "C-3": "After", "C-4": "Unsigned", "C-5": "Kyiv"}


def test_replica_upkeep_is_order_and_replay_safe(spark, tmp_path):
    snapshot = spark.createDataFrame([("C-1", "Rome"), ("C-3", "Pisa"), ("C-5", "Kyiv")],
                                     "customer_id STRING, city STRING")
    feed = cdc_rows(spark)
    upkeep = ReplicaUpkeep(spark, str(tmp_path / "replica"), ["customer_id"],
                           ["start_lsn", "seqval", "operation"], ["city"])
    upkeep.initialize(snapshot, feed)
    parts = feed.randomSplit([1.0, 1.0, 1.0], seed=3)
    for batch_id, part in enumerate(reversed(parts)):
        upkeep.apply_batch(part, batch_id)
    upkeep.apply_batch(parts[0], 1)
    expected = changes.apply_changes(snapshot, feed, ["customer_id"],
                                     ["start_lsn", "seqval", "operation"])
    assert rows(upkeep.replica()) == rows(expected)


def test_merge_change_feeds(spark):
    old = cdc_rows(spark)
    new = old.filter("operation = 4 AND start_lsn >= X'0002'").drop("city") \
        .withColumn("city", F.lit(1))
    out = changes.merge_change_feeds(old, new, ["start_lsn", "seqval", "operation"])
    carried = out.filter(F.col("city").isNull()).collect()
    assert {(r["start_lsn"].hex(), r["operation"]) for r in carried} == {
        ("0003", 1), ("0004", 2), ("0004", 3)}
    empty = changes.merge_change_feeds(old, new.limit(0), ["start_lsn", "seqval", "operation"])
    assert empty.count() == old.count()


def test_refusals_do_not_depend_on_the_columns_read(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id INT, name STRING")
    twice = spark.createDataFrame([(1, "x"), (1, "y")], "id INT, name STRING")
    with pytest.raises(Exception, match="several source rows"):
        changes.merge_upsert(target, twice, ["id"]).count()
    with pytest.raises(Exception, match="NULL in required column name"):
        schema.enforce_not_null(target.union(spark.sql("SELECT 3, NULL")), ["name"]).count()
