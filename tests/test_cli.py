"""The command-line runner resolves jobs and writes their results."""

from __future__ import annotations

import os

from erpflow.__main__ import main, resolve
from erpflow.plans import inventory
from erpflow.streaming import jobs as streaming
from tests.conftest import tables_dir


def test_resolve_jobs():
    assert resolve("inventory.blocked_stock") is inventory.blocked_stock
    assert resolve("streaming.cdc_stream_matdoc") is streaming.cdc_stream_matdoc


def test_run_job_to_output(spark, warehouse_dir):
    out = os.path.join(warehouse_dir, "cli-out")
    main(["inventory.blocked_stock", tables_dir("sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() == inventory.blocked_stock(spark, tables_dir("sf0.001")).count()


def test_run_job_with_warehouse_prints_count(spark, warehouse_dir, capsys):
    main(["inventory.overdue_po_build", tables_dir("sf0.001"), "--warehouse", os.path.join(warehouse_dir, "cli-wh")])
    assert int(capsys.readouterr().out.strip()) >= 0
