"""Incremental jobs as Structured Streaming queries.

Both jobs read an extract table as a stream of Parquet files and keep their
progress in a checkpoint folder on the warehouse's shared storage, so a
restarted run resumes where the last one stopped: files already processed are
not read again and none is skipped.

Their result is a :class:`BatchLog`: every micro-batch writes the rows of the keys that it
changed, and nothing else, to a folder of its own. Publishing one small file then
makes the batch count. A run that stops anywhere before that leaves the old result, and
Spark runs the batch again; one that stops after it finds the batch published.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erpflow.operators import audit, cdc
from erpflow.sources.tables import MATDOC_KEYS, Tables, stream_table
from erpflow.sources.warehouse import Warehouse, list_names, publish_text, read_text

BATCH = "__batch"
GONE = "__gone"

# Batches after which the changed rows of all batches so far are written together.
MERGE_EVERY = 50


class BatchLog:
    """The rows of the keys that each micro-batch changed; the last batch of a key holds its current rows."""

    def __init__(self, spark: SparkSession, home: str, keys: Sequence[str], schema: T.StructType):
        self.spark, self.home, self.keys = spark, home, list(keys)
        extra = [T.StructField(GONE, T.BooleanType()), T.StructField(BATCH, T.LongType())]
        self.schema = T.StructType([*schema.fields, *extra])

    def has(self, batch_id: int) -> bool:
        return f"{batch_id:012d}" in list_names(self.spark, f"{self.home}/published")

    def current(self) -> DataFrame:
        """The current rows of all changed keys; one row marked as gone stands for a key without rows."""
        folders: list[str] = []
        for name in reversed(list_names(self.spark, f"{self.home}/published")):
            kind, folder = read_text(self.spark, f"{self.home}/published/{name}").split(" ")
            folders.append(f"{self.home}/rows/{folder}")
            if kind == "all":
                break
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*folders)
        last = rows.groupBy(*self.keys).agg(F.max(BATCH).alias(BATCH))
        return rows.join(last, [*self.keys, BATCH], "left_semi")

    def publish(self, batch_id: int, rows: DataFrame) -> None:
        """Write a batch's rows (with the mark for gone keys) and make them count."""
        rows = rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
        kind = "some"
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            kind, earlier = "all", self.current().join(rows.select(*self.keys).distinct(), self.keys, "left_anti")
            rows = rows.unionByName(earlier)
        folder = uuid.uuid4().hex
        rows.select(*self.schema.fieldNames()).write.parquet(f"{self.home}/rows/{folder}")
        publish_text(self.spark, f"{self.home}/published/{batch_id:012d}", f"{kind} {folder}")


def _stream_home(warehouse: Warehouse, job: str, tables_dir: str) -> str:
    """Folder of one streaming job over one source folder (checkpoint and output)."""
    source_id = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return warehouse.path(f"streams/{job}/{source_id}")


def changes_per_object_stream(
    spark: SparkSession,
    tables_dir: str,
    warehouse: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running count of real value changes per object over change-document items read as a stream.

    Runs until all available files are consumed (``availableNow``), then
    returns the result table: one row per object with at least one change.
    The aggregation runs in update mode: each batch hands over the new totals of
    the objects whose count changed.
    """
    home = _stream_home(Warehouse(spark, warehouse), "changes_per_object", tables_dir)
    schema = T.StructType([T.StructField("object_value", T.StringType()), T.StructField("changes", T.LongType())])
    log = BatchLog(spark, home, ["object_value"], schema)
    items = stream_table(spark, tables_dir, "change_doc_items", max_files_per_trigger)
    counts = items.filter(audit.value_changed()).groupBy("object_value").agg(F.count(F.lit(1)).alias("changes"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Totals are the same when a batch runs again, and Spark wants every batch to be read.
        log.publish(batch_id, batch.withColumn(GONE, F.lit(False)))

    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{home}/_checkpoint")
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return log.current().select(*schema.fieldNames())


def cdc_stream_matdoc(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merge the material-document change log into the current state continuously.

    The state is the material documents as extracted, except for the keys that the log of
    batches holds. Each micro-batch runs the refresh (mark, winner per key, apply) on the
    current rows of the keys in it and writes those keys only. Runs until the available
    files are consumed and returns the newest state.
    """
    home = _stream_home(Warehouse(spark, warehouse), "matdoc", tables_dir)
    initial = Tables(spark, tables_dir).matdoc
    log = BatchLog(spark, home, MATDOC_KEYS, initial.schema)

    def state() -> DataFrame:
        changed = log.current()
        untouched = initial.join(changed.select(*MATDOC_KEYS).distinct(), MATDOC_KEYS, "left_anti")
        return untouched.unionByName(changed.filter(~F.col(GONE)).select(*initial.columns))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if log.has(batch_id):
            return
        current = state()
        changes = cdc.new_changes(batch, cdc.change_mark(current), MATDOC_KEYS)
        touched = changes.select(*MATDOC_KEYS).distinct()
        rows = cdc.merge_changes(current.join(touched, MATDOC_KEYS, "left_semi"), changes, MATDOC_KEYS, mark=cdc.EMPTY_TARGET_MARK)
        rows = rows.withColumn(GONE, F.lit(False))
        gone = touched.join(rows, MATDOC_KEYS, "left_anti").withColumn(GONE, F.lit(True))
        log.publish(batch_id, rows.unionByName(gone, allowMissingColumns=True))

    query = (
        stream_table(spark, tables_dir, "matdoc_raw", max_files_per_trigger)
        .writeStream.option("checkpointLocation", f"{home}/_checkpoint")
        .foreachBatch(merge_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state()
