"""Reconciliation, audit, upkeep and running-share rules (all rows here are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from erpflow.operators import audit, reconcile
from erpflow.operators.ranking import running_share_desc
from erpflow.sources import upkeep
from erpflow.sources.tables import SCHEMAS
from erpflow.sources.warehouse import Warehouse


def test_key_counts_count_null_parts_as_values(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", "b"), ("a", "b"), (None, None)], "k1 string, k2 string")
    row = reconcile.key_counts({"t": (df, ["k1", "k2"])}).collect()[0]
    assert (row.table_name, row.row_count, row.distinct_keys) == ("t", 5, 4)
    approx = reconcile.approx_key_counts({"t": (df, ["k1", "k2"])}).collect()[0]
    assert approx.approx_distinct_keys == 4.0


def test_missing_plus_matched_keys_are_all_keys(spark):
    left = spark.createDataFrame([("m1", "p1"), ("m1", "p1"), ("m2", None), ("M1", "p1"), ("m3", "p3")], "matnr string, werks string")
    right = spark.createDataFrame([("m1", "p1"), (None, None), ("m2", None)], "m string, p string")
    missing = {tuple(r) for r in reconcile.missing_keys(left, right, ["matnr", "werks"], ["m", "p"]).collect()}
    matched = {tuple(r) for r in reconcile.matched_keys(left, right, ["matnr", "werks"], ["m", "p"]).collect()}
    assert matched == {("m1", "p1")}
    assert missing == {("m2", None), ("M1", "p1"), ("m3", "p3")}


def test_table_diff_normalises_sentinels_one_way(spark):
    schema = "k string, q decimal(18,3), d date, t string"
    got = spark.createDataFrame([("1", Decimal("0"), dt.date(1970, 1, 1), ""), ("2", Decimal("1"), None, "x"),
                                 ("2", Decimal("1"), None, "x")], schema)
    expected = spark.createDataFrame([("1", None, None, None), ("3", Decimal("5"), None, None)], schema)
    diff = [tuple(r) for r in reconcile.table_diff(got, expected).collect()]
    assert diff == [("2", Decimal("1.000"), None, "x")]
    assert reconcile.table_diff(got, got).count() == 0


def items(spark, rows):
    return spark.createDataFrame(
        [("MATERIAL", o, c, "MARA", "F", k, "U", old, new, None) for o, c, k, old, new in rows], SCHEMAS["change_doc_items"])


def test_change_counts(spark):
    it = items(spark, [
        ("O1", "C1", "K1", "a", "b"), ("O1", "C1", "K1", "a", "b"), ("O1", "C2", "K2", "a", "a"),
        ("O1", "C3", "K3", None, "b"), ("O2", "C4", "K1", "x", "x "), ("O3", "C5", "K1", "y", "y"),
    ])
    assert [tuple(r) for r in audit.changes_per_object(it).collect()] == [("O1", 2), ("O2", 1)]
    assert {tuple(r) for r in audit.changes_per_object(it, null_safe=True).collect()} == {("O1", 3), ("O2", 1)}
    assert {tuple(r) for r in audit.change_document_count(it).collect()} == {("O1", 3), ("O2", 1), ("O3", 1)}
    assert {tuple(r) for r in audit.changed_key_count(it).collect()} == {("O1", 1), ("O2", 1)}
    assert audit.change_history(it, "O1").count() == 4


@pytest.mark.parametrize("seed,buckets", [(1, 1), (2, 4), (3, 16)])
def test_running_share_equals_a_global_window(spark, seed, buckets):
    rnd = random.Random(seed)
    rows = [(f"M{i}", float(rnd.choice([0, 1, 5, 5, 7, 100, -3, rnd.randint(-50, 500)]))) for i in range(300)]
    df = spark.createDataFrame(rows, "m string, v double")
    fast = {r.m: (r.cum, r.total) for r in running_share_desc(df, "v", "cum", "total", buckets=buckets).collect()}
    w = Window.orderBy(F.col("v").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    slow = {r.m: (r.cum, r.total) for r in df.select("m", F.sum("v").over(w).alias("cum"),
                                                      F.sum("v").over(Window.partitionBy()).alias("total")).collect()}
    assert fast.keys() == slow.keys()
    for k in fast:
        assert fast[k][0] == pytest.approx(slow[k][0]) and fast[k][1] == pytest.approx(slow[k][1])


def test_purge_append_and_checked_table(spark, warehouse_dir):
    wh = Warehouse(spark, os.path.join(warehouse_dir, "upkeep-test"))
    df = spark.createDataFrame([("M1", 1), ("M2", 2), (None, 3), ("M1", 4)], "m string, n int")
    counts = {tuple(r) for r in upkeep.purge_counts({"t": (df, "m")}, "M1").collect()}
    assert counts == {("t", 2)}
    report = upkeep.purge_value(wh, {"t": (df, "m")}, "M1").collect()
    assert [tuple(r) for r in report] == [("t", 2, 2)]
    assert sorted(r.n for r in wh.read("t").collect()) == [2, 3]
    wh.write(df, "copy")
    renamed = df.select(F.col("m").alias("x"), F.col("n").alias("y"))
    assert upkeep.append_by_position(wh, renamed, "copy").count() == 8
    spark.sql("CREATE NAMESPACE IF NOT EXISTS upkeep_test")
    bad = spark.createDataFrame([("T1", None)], "tranid string, objvers string")
    with pytest.raises(ValueError):
        upkeep.create_checked_table(spark, bad, "upkeep_test.t", wh.path("checked"), {}, ["tranid", "objvers"])
    assert not wh.exists("checked")
    good = spark.createDataFrame([("T1", "A")], "tranid string, objvers string")
    table = upkeep.create_checked_table(
        spark, good, "upkeep_test.t", wh.path("checked"), {"tranid": "Id of it"}, ["tranid", "objvers"])
    assert table.count() == 1
    comments = {r.col_name: r.comment for r in spark.sql("DESCRIBE TABLE upkeep_test.t").collect()}
    assert comments["tranid"] == "Id of it"


def test_migrate_table_sets_properties(spark, warehouse_dir):
    wh = Warehouse(spark, os.path.join(warehouse_dir, "migrate-test"))
    df = spark.createDataFrame([("M1", "Bolt")], "m string, t string")
    for _ in range(2):  # a second run drops and recreates the older target
        out = upkeep.migrate_table(spark, df, "migrate_ns", "texts", wh.path("texts"), "parquet", {"format-version": "2"})
    assert out.count() == 1
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES migrate_ns.texts").collect()}
    assert props.get("format-version") == "2"


def test_table_diff_both_ways(spark):
    schema = "k string, t string"
    got = spark.createDataFrame([("1", "a"), ("2", "")], schema)
    expected = spark.createDataFrame([("1", "a"), ("3", "b")], schema)
    rows = {tuple(r) for r in reconcile.table_diff(got, expected, both_ways=True).collect()}
    assert rows == {("2", None, "got"), ("3", "b", "expected")}


def test_approximate_layer_counts_within_five_percent(spark):
    from erpflow.plans import reconcile as layers
    from tests.conftest import tables_dir

    for scale in ["sf0.01", "odd"]:
        exact = {r.table_name: r.distinct_keys for r in layers.layer_key_counts(spark, tables_dir(scale)).collect()}
        approx = {r.table_name: r for r in layers.approx_layer_key_counts(spark, tables_dir(scale)).collect()}
        for name, n in exact.items():
            assert abs(approx[name].approx_distinct_keys - n) <= 0.05 * n


def test_purge_several_values(spark):
    df = spark.createDataFrame([("M1",), ("M2",), ("M3",), (None,)], "m string")
    assert upkeep.purge_counts({"t": (df, "m")}, ["M1", "M2"]).collect()[0].row_count == 2
    assert upkeep.without_value(df, "m", ["M1", "M2"]).count() == 2


@pytest.mark.parametrize("kind", ["bigint", "decimal(20,2)"])
def test_running_share_keeps_integer_and_decimal_types(spark, kind):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 1), ("d", 0)], "m string, v int").select(
        "m", F.col("v").cast(kind).alias("v"))
    got = {r.m: (float(r.cum), float(r.total)) for r in running_share_desc(df, "v", "cum", "total", buckets=3).collect()}
    assert got == {"a": (10.0, 11.0), "b": (10.0, 11.0), "c": (11.0, 11.0), "d": (11.0, 11.0)}
