"""Named tables: create, write, describe, tag and drop (external files stay)."""

import os

from larder.sources import catalog


def test_table_lifecycle(spark, tmp_path):
    spark.conf.set("spark.sql.legacy.allowNonEmptyLocationInCTAS", "true")
    catalog.create_table(spark, "shop.invoices", "invoice_no STRING NOT NULL, quantity INT",
                         props={"layer": "bronze"})
    rows = catalog.inline_values(spark, [("I-1", 2), ("I-2", None), ("O'Neil", 1)],
                                 ["invoice_no", "quantity"])
    catalog.save_table(rows, "shop.invoices", "append")
    catalog.save_table(rows, "shop.invoices", "append")
    assert catalog.scan_table(spark, "shop.invoices").count() == 6
    cols = [r["col_name"] for r in catalog.describe_table(spark, "shop.invoices").collect()]
    assert cols[:2] == ["invoice_no", "quantity"]
    catalog.set_table_properties(spark, "shop.invoices", {"team": "sales"})
    props = catalog.table_properties(spark, "shop.invoices")
    assert props["layer"] == "bronze" and props["team"] == "sales"

    catalog.create_table_as(rows, "shop.copy", {"kind": "ctas"})
    assert catalog.scan_table(spark, "shop.copy").count() == 3
    path = str(tmp_path / "external")
    catalog.external_table(rows, "shop.ext", path)
    catalog.drop_table(spark, "shop.ext")
    assert any(f.endswith(".parquet") for f in os.listdir(path))
    assert spark.read.parquet(path).count() == 3
    for t in ("shop.invoices", "shop.copy"):
        catalog.drop_table(spark, t)
