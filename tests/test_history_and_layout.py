"""Versioned tables, clones, retention and layout jobs on small hand-made tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.operators import layout, sampling
from larder.operators.history import VersionError, VersionedTable

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
H = dt.timedelta(hours=1)
SCHEMA = "invoice_id INT, category STRING, quantity INT, invoice_date DATE"


def invoices(spark, first=1, last=100):
    # Made-up invoices; every tenth row repeats an earlier one exactly.
    rows = [(i, ["Books", "Toys", "Food"][i % 3], i % 7, dt.date(2021 + i % 3, 1 + i % 12, 1))
            for i in range(first, last + 1)]
    rows += rows[::10]
    return spark.createDataFrame(rows, SCHEMA)


def multiset(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_versions_time_travel_and_restore(spark, tmp_path):
    src = invoices(spark)
    t = VersionedTable(spark, str(tmp_path / "t"))
    t.start(src, T0)
    t.delete(F.col("invoice_id") == 2, T0 + H)
    t.update(F.col("invoice_id") == 5, {"quantity": F.lit(25)}, T0 + 2 * H)
    t.insert(invoices(spark, 101, 200), T0 + 3 * H)
    t.restore(0, T0 + 4 * H)
    n = src.count()
    extra = invoices(spark, 101, 200).count()
    counts = [r["row_count"] for r in t.history().orderBy("version").collect()]
    assert counts == [n, n - 1, n - 1, n - 1 + extra, n]
    assert [r["version"] for r in t.history().collect()] == [4, 3, 2, 1, 0]
    assert multiset(t.read()) == multiset(src)
    assert t.read(2).filter("invoice_id = 5").first()["quantity"] == 25
    assert t.version_at(T0 + 2 * H) == 2
    assert t.version_at(T0 + 2 * H + dt.timedelta(seconds=4)) == 2
    with pytest.raises(VersionError):
        t.version_at(T0 - H)
    with pytest.raises(VersionError):
        t.read(9)


def test_copy_on_write_equals_merge_on_read(spark, tmp_path):
    src = invoices(spark)
    cow = VersionedTable(spark, str(tmp_path / "cow"), F.year("invoice_date"))
    mor = VersionedTable(spark, str(tmp_path / "mor"))
    for t in (cow, mor):
        t.start(src, T0)
    before = set(cow.latest().row_folders)
    cow.rewrite(F.col("invoice_date") == dt.date(2021, 4, 1), T0 + H)
    after = set(cow.latest().row_folders)
    assert len(before - after) == 1, "only the 2021 partition is rewritten"
    cow.rewrite(F.col("category") == "Toys", T0 + 2 * H, {"quantity": F.lit(10)})
    mor.delete(F.col("invoice_date") == dt.date(2021, 4, 1), T0 + H)
    mor.update(F.col("category") == "Toys", {"quantity": F.lit(10)}, T0 + 2 * H)
    assert mor.latest().row_folders[0] == mor.get(0).row_folders[0]
    assert multiset(cow.read()) == multiset(mor.read())
    mor.purge(T0 + 3 * H)
    assert mor.latest().tomb_folders == []
    assert multiset(mor.read()) == multiset(cow.read())


def test_clones_stay_separate(spark, tmp_path):
    src = VersionedTable(spark, str(tmp_path / "src"))
    src.start(invoices(spark), T0)
    shallow = src.shallow_clone(str(tmp_path / "shallow"), 0, T0 + H)
    deep = src.deep_clone(str(tmp_path / "deep"), 0, T0 + H)
    src.update(F.col("category") == "Books", {"quantity": F.lit(10)}, T0 + 2 * H)
    shallow.delete(F.col("category") == "Toys", T0 + 2 * H)
    assert shallow.get(0).row_folders == src.get(0).row_folders
    assert shallow.read().filter("category = 'Books' AND quantity = 10").count() == 0
    assert src.read().filter("category = 'Toys'").count() > 0
    src.delete(F.lit(True), T0 + 3 * H)
    src.expire(0, T0 + 4 * H, force=True)
    assert shallow.read().count() > 0
    assert multiset(deep.read()) == multiset(invoices(spark))


def test_expiry(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "e"))
    t.start(invoices(spark, 101, 150), T0)
    t.insert(invoices(spark, 151, 200), T0 + H)
    t.delete(F.col("invoice_id") > 150, T0 + 2 * H)
    with pytest.raises(VersionError, match="168"):
        t.expire(0, T0 + 3 * H)
    assert t.expire(200, T0 + 3 * H) == []
    assert t.expire(0, T0 + 3 * H, force=True) == [1]
    with pytest.raises(VersionError, match="expired"):
        t.read(1)
    assert t.read(0).count() == t.read(2).count() == invoices(spark, 101, 150).count()


def test_rewrite_of_rows_without_a_partition_value(spark, tmp_path):
    rows = [(1, None, 1, None), (2, "", 2, None), (3, "Toys", 3, None), (4, None, 4, None)]
    t = VersionedTable(spark, str(tmp_path / "n"), F.col("category"))
    t.start(spark.createDataFrame(rows, SCHEMA), T0)
    t.rewrite(F.col("invoice_id") == 1, T0 + H)
    t.rewrite(F.col("category").isNull(), T0 + 2 * H, {"quantity": F.lit(9)})
    t.rewrite(F.col("category") == "", T0 + 3 * H, {"quantity": F.lit(7)})
    assert sorted((r["invoice_id"], r["quantity"]) for r in t.read().collect()) == [(2, 7), (3, 3), (4, 9)]
    assert t.expire(0, T0 + 4 * H, force=True) == [0, 1, 2]
    assert t.read().count() == 3


def test_versions_before_a_purge_expire(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "p"))
    t.start(invoices(spark), T0)
    t.delete(F.col("invoice_id") > 50, T0 + H)
    t.purge(T0 + 2 * H)
    assert t.expire(0, T0 + 3 * H, force=True) == [0]
    assert t.read(1).count() == t.read().count() == invoices(spark).filter("invoice_id <= 50").count()


def test_changed_clone_keeps_the_rows_of_its_source(spark, tmp_path):
    src = VersionedTable(spark, str(tmp_path / "s"))
    src.start(invoices(spark, 1, 2), T0)
    src.insert(invoices(spark, 3, 3).limit(1), T0 + H)
    clone = src.shallow_clone(str(tmp_path / "c"), 1, T0 + 2 * H)
    before = multiset(clone.read())
    clone.insert(invoices(spark, 9, 9).limit(1), T0 + 3 * H)
    clone.delete(F.col("invoice_id") == 9, T0 + 4 * H)
    assert multiset(clone.read()) == before
    clone.delete(F.col("invoice_id") == 3, T0 + 5 * H)
    assert clone.expire(0, T0 + 6 * H, force=True) == [0, 1, 2]
    assert clone.read().count() == len(before) - 1 and multiset(src.read()) == before


def test_insert_refuses_values_of_another_type(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "i"))
    t.start(invoices(spark, 1, 5), T0)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        t.insert(invoices(spark, 6, 6).withColumn("quantity", F.lit("many")), T0 + H)
    assert len(t.versions()) == 1 and t.read().count() == invoices(spark, 1, 5).count()


def test_compaction_and_zorder_keep_rows(spark, tmp_path):
    src = invoices(spark, 1, 400)
    t = VersionedTable(spark, str(tmp_path / "c"), F.col("category"))
    t.start(src.repartition(20), T0)
    files_before = {s["partition"]: s["files"] for s in layout.partition_stats(t)}
    layout.compact(t, T0 + H, partitions=["Books"])
    files_after = {s["partition"]: s["files"] for s in layout.partition_stats(t)}
    assert files_after["Books"] == 1 and files_after["Toys"] == files_before["Toys"]
    layout.zorder(t, ["invoice_id"], T0 + 2 * H, files=4)
    assert multiset(t.read()) == multiset(src)
    report = layout.layout_report(
        spark.read.parquet(*[f for f in t.latest().row_folders if "Food" in f]),
        ["invoice_id"], {"invoice_id": (10, 10)}).collect()
    assert len(report) == 4 and sum(not r["can_skip"] for r in report) == 1


def test_compaction_writes_all_partitions_in_one_job(spark, tmp_path):
    src = invoices(spark, 1, 900)
    t = VersionedTable(spark, str(tmp_path / "w"), F.col("category"))
    t.start(src.repartition(6), T0)
    size = {s["partition"]: s["bytes"] for s in layout.partition_stats(t)}
    layout.compact(t, T0 + H, target_bytes=max(size.values()) // 2 + 1)
    assert {s["partition"]: s["files"] for s in layout.partition_stats(t)} == dict.fromkeys(size, 2)
    assert len({f.rsplit("/", 1)[0] for f in t.latest().row_folders}) == 1 and multiset(t.read()) == multiset(src)


def test_auto_compact_threshold(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "a"), F.col("category"))
    t.start(invoices(spark).repartition(3), T0)
    assert layout.auto_compact(t, T0 + H, min_files=5) is None
    t.insert(invoices(spark).repartition(3), T0 + 2 * H)
    layout.auto_compact(t, T0 + 3 * H, min_files=5)
    assert all(s["files"] < 5 for s in layout.partition_stats(t))


def test_clustered_write_narrows_file_ranges(spark, tmp_path):
    src = invoices(spark, 1, 2000)
    path = str(tmp_path / "clustered")
    layout.write_clustered(src, path, ["invoice_date", "invoice_id"], 8)
    df = spark.read.parquet(path)
    assert multiset(df) == multiset(src)
    report = layout.layout_report(df, ["invoice_id"], {"invoice_id": (5, 5)}).collect()
    assert sum(not r["can_skip"] for r in report) < len(report)


def test_replicate_and_sample(spark):
    src = invoices(spark, 1, 10)
    out = sampling.replicate_rows(src, 8 * src.count())
    assert out.count() == 16 * src.count()
    with pytest.raises(ValueError):
        sampling.replicate_rows(src.limit(0), 10)
    big = spark.range(20000).withColumn("order_id", F.col("id").cast("string"))
    s1 = sampling.sample_weighted(big, ["order_id"], 0.1, [5, 4, 3, 2, 1],
                                  [0.5, 0.25, 0.12, 0.08, 0.05], "rating")
    s2 = sampling.sample_weighted(big, ["order_id"], 0.1, [5, 4, 3, 2, 1],
                                  [0.5, 0.25, 0.12, 0.08, 0.05], "rating")
    assert multiset(s1) == multiset(s2)
    n = s1.count()
    assert abs(n - 2000) < 4 * (20000 * 0.1 * 0.9) ** 0.5
    fives = s1.filter("rating = 5").count()
    assert abs(fives - 0.5 * n) < 4 * (n * 0.25) ** 0.5
