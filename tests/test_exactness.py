"""Values that must survive unchanged: long ids, typed literals, empty text and odd JSON."""

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from larder.functions.json import parse_object
from larder.functions.text import format_id
from larder.operators.schema import SchemaMismatch, widen_type
from larder.plans.reshape import nest_order_lines
from larder.sources.catalog import inline_values


def test_long_numbers_stay_whole_in_ids(spark):
    ids = spark.createDataFrame([(42,), (1234567,), (1234568,)], "n long").select(format_id("ORD", None, F.col("n")))
    assert [r[0] for r in ids.collect()] == ["ORD-000042", "ORD-1234567", "ORD-1234568"]


def test_inline_values_keep_types(spark):
    row = (dt.date(2021, 5, 3), dt.datetime(2021, 5, 3, 4, 5), "it's a \\n", None, 7)
    assert tuple(inline_values(spark, [row], ["a", "b", "c", "d", "e"]).first()) == row


def test_only_a_lone_json_object_is_one(spark):
    texts = ['{"a": 1}', '\n\t{"a": 1} ', '{"a": 1} junk', '{"a": 1},{"a": 2}', "[1]", "5", '{"a"', "", None]
    df = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n int, t string")
    found = df.where(parse_object(F.col("t")).isNotNull()).collect()
    assert {r["n"] for r in found} == {0, 1}


def test_an_int_does_not_widen_to_double(spark):
    with pytest.raises(SchemaMismatch):
        widen_type(spark.range(1).select(F.col("id").cast("int")), "id", "double")


def test_nested_lines_keep_null_fields(spark):
    lines = spark.createDataFrame([("o", "i", None, None, 1, 2.0, 2.0)], "order_id string, item_id string, item_name string, "
                                  "category string, quantity int, unit_price double, subtotal double")
    assert '"name":null,"category":null' in nest_order_lines(lines).first()["items"]
