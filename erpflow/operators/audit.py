"""Change-document statistics: how often and where objects really changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpflow.functions.exprs import null_safe_changed


def value_changed(null_safe: bool = False) -> Column:
    """Row predicate: old and new value differ.

    By default both must be present (``old <> new``), so changes to or from
    NULL do not count; with ``null_safe`` NULL is compared as a value.
    Comparison is exact: case and trailing blanks count.
    """
    if null_safe:
        return null_safe_changed("old_value", "new_value")
    return F.coalesce(F.col("old_value") != F.col("new_value"), F.lit(False))


def changes_per_object(items: DataFrame, null_safe: bool = False) -> DataFrame:
    """Number of change rows with a real value change per object, most changed first."""
    return (
        items.filter(value_changed(null_safe))
        .groupBy("object_value")
        .agg(F.count(F.lit(1)).alias("changes"))
        .orderBy(F.col("changes").desc(), F.col("object_value"))
    )


def change_document_count(items: DataFrame) -> DataFrame:
    """Distinct change documents per object, including changes that kept the value."""
    return items.groupBy("object_value").agg(F.count_distinct("change_number").alias("change_documents"))


def change_history(items: DataFrame, object_value: str) -> DataFrame:
    """All change rows of one object, repeated rows kept."""
    return items.filter(F.col("object_value") == object_value)


def changed_key_count(items: DataFrame, null_safe: bool = False) -> DataFrame:
    """Distinct table keys per object with a real value change."""
    return (
        items.filter(value_changed(null_safe))
        .groupBy("object_value")
        .agg(F.count_distinct("table_key").alias("changed_keys"))
    )
