"""Change-document audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erpflow.operators import audit
from erpflow.plans.common import FOCUS_MATERIAL
from erpflow.sources.tables import Tables


def changes_per_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real value changes per object (both values present and different), most changed first."""
    return audit.changes_per_object(Tables(spark, tables_dir).change_doc_items)


def changes_per_object_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value changes per object, counting changes to or from NULL."""
    return audit.changes_per_object(Tables(spark, tables_dir).change_doc_items, null_safe=True)


def change_document_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct change documents per object, no-op changes included."""
    return audit.change_document_count(Tables(spark, tables_dir).change_doc_items)


def change_history(spark: SparkSession, tables_dir: str, object_value: str = FOCUS_MATERIAL) -> DataFrame:
    """All change rows of one object."""
    return audit.change_history(Tables(spark, tables_dir).change_doc_items, object_value)


def changed_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct table keys per object with a real value change."""
    return audit.changed_key_count(Tables(spark, tables_dir).change_doc_items)
