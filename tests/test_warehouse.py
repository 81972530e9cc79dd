"""Result tables of jobs that run at the same time or one after another stay apart."""

from __future__ import annotations

import os

from erpflow.plans import inventory, upkeep
from erpflow.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import tables_dir


def test_an_earlier_result_stays_readable_after_a_later_run(spark, warehouse_dir):
    src, warehouse = tables_dir("sf0.001"), os.path.join(warehouse_dir, "in-turn")
    first = inventory.overdue_po_build(spark, src, warehouse=warehouse)
    before = spark_rows(first)
    inventory.overdue_po_build_strict(spark, src, warehouse=warehouse)
    assert_same_rows(spark_rows(first), before)


def test_append_shares_the_files_of_the_current_version(spark, warehouse_dir):
    wh = Warehouse(spark, os.path.join(warehouse_dir, "versions"))
    assert not wh.exists("t")
    first = wh.write(spark.range(3), "t")
    assert wh.append(spark.range(2), "t").count() == 5
    assert (first.count(), wh.read("t").count()) == (3, 5)
    assert wh.write(spark.range(1), "t").count() == wh.read("t").count() == 1


def test_reports_read_the_stored_table_of_a_warehouse(spark, warehouse_dir):
    src, folder = tables_dir("sf0.001"), os.path.join(warehouse_dir, "stored")
    computed = spark_rows(inventory.critical_shortages(spark, src))
    wh = Warehouse(spark, folder)
    built = inventory.safety_obsolete_stock_build(spark, src, warehouse=folder)
    assert_same_rows(spark_rows(inventory.critical_shortages(spark, src, warehouse=folder)), computed)
    wh.write(built.limit(0), inventory.SAFETY_OBSOLETE_TABLE)
    assert inventory.critical_shortages(spark, src, warehouse=folder).count() == 0


def test_purging_the_reporting_tables_twice_removes_nothing_more(spark, warehouse_dir):
    wh = Warehouse(spark, os.path.join(warehouse_dir, "purge-reports"))
    for name, column in upkeep.REPORTING_TABLES.items():
        wh.write(spark.createDataFrame([("m1",), ("m1",), ("m2",), (None,), ("m11",)], f"{column} string"), name)
    first = {r.table_name: (r.rows_removed, r.rows_remaining) for r in upkeep.purge_reporting_tables(wh, ["m1", "m2"]).collect()}
    assert first == dict.fromkeys(("late_shipments", "safety_obsolete_stock", "overdue_purchase_orders"), (3, 2))
    assert {r.rows_removed for r in upkeep.purge_reporting_tables(wh, ["m1", "m2"]).collect()} == {0}
