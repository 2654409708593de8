"""Scalar helpers: name lists, templates, ids, prompts, day shifts, words."""

import datetime as dt

from pyspark.sql import functions as F

from larder.functions.text import (format_id, letter_words, list_names, render_text,
                                   review_prompt)
from larder.functions.time import shift_days


def test_list_names_and_render(spark):
    df = spark.createDataFrame([(["Dal"],), (["Dal", "Naan"],), (["Dal", "Naan", "Raita"],),
                                ([],)], "names ARRAY<STRING>")
    got = [r[0] for r in df.select(list_names(F.col("names"))).collect()]
    assert got == ["Dal", "Dal and Naan", "Dal, Naan, and Raita", None]
    rendered = df.select(render_text(F.lit("Loved the {items}, truly."), F.col("names"))).first()[0]
    assert rendered == "Loved the Dal  truly."


def test_ids_prompts_and_shifts(spark):
    row = spark.range(1).select(
        format_id("ORD", F.lit(dt.date(2025, 1, 31)), F.lit(42)).alias("a"),
        format_id("REV", None, F.lit(7), 4).alias("b"),
        review_prompt(F.lit(None).cast("string")).alias("p"),
        shift_days(F.lit(dt.datetime(2025, 1, 1, 12)), -2).alias("s"),
        letter_words(F.lit("Late, COLD—naan!")).alias("w")).first()
    assert row["a"] == "ORD-20250131-000042" and row["b"] == "REV-0007"
    assert row["p"] is None
    assert row["s"] == dt.datetime(2024, 12, 30, 12)
    assert row["w"] == ["late", "cold", "naan"]
