"""Plan checks: no Python evaluation on default paths, filters reach the scan."""

import re

import pytest

from larder.plans import jobs, tables

PIPELINE_JOBS = ["bronze_orders", "fact_orders", "fact_order_items",
                 "fact_reviews", "expectation_metrics", "sales_kpis",
                 "best_selling_items", "peak_hours", "recent_reviews", "issue_categories",
                 "approx_order_value_quantiles", "nest_order_lines", "restaurant_daily_sales"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PIPELINE_JOBS)
def test_no_python_evaluation(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert node not in text


def test_category_sales_pushes_filters_to_scan(spark, sf001):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        text = plan_text(tables.category_sales(spark, sf001))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    pushed = re.findall(r"PushedFilters: \[[^\]]*\]", text)
    assert pushed and "EqualTo(customer_id,201)" in pushed[0]
    assert "GreaterThanOrEqual(invoice_date,2021-01-01)" in pushed[0]
    assert "LessThanOrEqual(invoice_date,2023-12-31)" in pushed[0]
    assert "ReadSchema: struct<customer_id:int,category:string,quantity:int,price:double," \
           "invoice_date:date>" in text


def test_fact_rules_run_after_the_parse_not_inside_the_scan(spark, sf001):
    text = plan_text(jobs.fact_orders(spark, sf001))
    assert "Generate inline" in text
    assert text.count("try_parse_json") + text.count("parseJson") <= 1
