"""Streaming jobs resume from their checkpoint without losing or double-counting rows."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from erpflow.operators import audit
from erpflow.sources import warehouse
from erpflow.sources.tables import Tables
from erpflow.streaming import cdc_stream_matdoc, changes_per_object_stream, jobs
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import tables_dir


def _split_copy(source_file: str, target_dir: str, parts: int) -> list:
    table = pq.read_table(source_file)
    os.makedirs(target_dir, exist_ok=True)
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def test_change_counts_stream_restarts_without_loss(spark, warehouse_dir):
    src = tables_dir("sf0.01")
    folder = tempfile.mkdtemp(prefix="stream-src-", dir=warehouse_dir)
    target = os.path.join(folder, "change_doc_items.parquet")
    chunks = _split_copy(os.path.join(src, "change_doc_items.parquet"), target, 4)
    for i, chunk in enumerate(chunks[:3]):
        pq.write_table(chunk, os.path.join(target, f"part-{i}.parquet"))
    wh = os.path.join(warehouse_dir, "stream-wh")
    first = changes_per_object_stream(spark, folder, warehouse=wh, max_files_per_trigger=1)
    assert_same_rows(spark_rows(first), spark_rows(audit.changes_per_object(Tables(spark, folder).change_doc_items)))
    pq.write_table(chunks[3], os.path.join(target, "part-3.parquet"))
    again = changes_per_object_stream(spark, folder, warehouse=wh)
    whole = audit.changes_per_object(Tables(spark, src).change_doc_items)
    assert_same_rows(spark_rows(again), spark_rows(whole))


def test_batch_log_keeps_the_last_rows_of_a_key(spark, warehouse_dir, monkeypatch):
    monkeypatch.setattr(jobs, "MERGE_EVERY", 3)
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    log = jobs.BatchLog(spark, os.path.join(warehouse_dir, "batch-log"), ["k"], schema)
    assert log.current().count() == 0
    for batch_id, rows in enumerate([[("a", 1, False), ("b", 1, False)], [("a", 2, False)], [("b", None, True)], [("c", 4, False)]]):
        log.publish(batch_id, spark.createDataFrame(rows, "k string, v long, __gone boolean"))
    assert log.has(3) and not log.has(4)
    assert sorted((r.k, r.v, r["__gone"]) for r in log.current().collect()) == [("a", 2, False), ("b", None, True), ("c", 4, False)]
