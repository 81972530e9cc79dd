"""Reading tables and writing result tables."""

from __future__ import annotations

import os

from erpflow.sources.tables import SCHEMAS, Tables, table_path
from erpflow.sources.warehouse import Warehouse, checkpoint_dir, path_exists, read_text, write_text
from tests.conftest import tables_dir


def test_tables_use_declared_schemas(spark):
    t = Tables(spark, tables_dir("sf0.001"))
    assert t.matdoc.schema == SCHEMAS["matdoc"]
    assert t.table("ar_invoices").columns == SCHEMAS["ar_invoices"].fieldNames()


def test_table_stored_as_folder_of_files(spark, warehouse_dir):
    folder = os.path.join(warehouse_dir, "folder-tables")
    source = Tables(spark, tables_dir("sf0.001")).po_items
    source.repartition(3).write.mode("overwrite").parquet(table_path(folder, "po_items"))
    assert Tables(spark, folder).po_items.count() == source.count()


def test_warehouse_write_append_and_text(spark, warehouse_dir):
    wh = Warehouse(spark, os.path.join(warehouse_dir, "wh-test"))
    df = spark.createDataFrame([(1,), (2,)], "n int")
    assert wh.write(df, "t").count() == 2
    assert wh.write(df, "t").count() == 2  # replaces
    assert wh.append(df, "t").count() == 4  # adds
    assert wh.exists("t") and not wh.exists("missing")
    note = wh.path("notes/a.txt")
    write_text(spark, note, "1234567")
    assert path_exists(spark, note) and read_text(spark, note) == "1234567"
    assert checkpoint_dir(spark)


def test_default_warehouse_is_under_the_session_warehouse(spark):
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    assert Warehouse(spark).root == f"{base}/erpflow"
