"""Lineage jobs over the warehouse's transformation metadata."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from erpflow.operators import lineage as lin
from erpflow.plans.common import context
from erpflow.sources.tables import Tables
from erpflow.sources.upkeep import create_checked_table
from erpflow.sources.warehouse import Warehouse

# Columns of the object-graph tables with their descriptions, and those that must be filled.
OBJECT_COLUMNS = {
    "Object_ID": "Technical name of the warehouse object.",
    "Object_Type": "Type of the object.",
    "Object_Description": "What the object is.",
}
RELATIONSHIP_TYPE_COLUMNS = {
    "Relationship_ID": "Short name of the kind of relationship.",
    "Relationship_Description": "What the source object does to the target object.",
    "Relation_Type": "Category of the relationship.",
}
RELATIONSHIP_COLUMNS = {
    "Source_Object_ID": "Object that the relationship starts from.",
    "Relationship_ID": "Kind of relationship.",
    "Target_Object_ID": "Object that the relationship leads to.",
}

# Source-name patterns of the extractors the lineage reports start from (LIKE syntax).
HOPS_PATTERN = "ZAA_DS_000%"
DOWNSTREAM_PATTERNS = ("Z%_DS_000%",)
RESOLVE_PATTERN = "ZAA_DS_0000"


def lineage_hops(spark: SparkSession, tables_dir: str, pattern: str = HOPS_PATTERN, hops: int = 3) -> DataFrame:
    """Active data-flow edges exactly 1, 2 or 3 hops downstream of matching sources."""
    return lin.lineage_hops(Tables(spark, tables_dir).bw_transformations, pattern, hops)


def downstream_lineage(
    spark: SparkSession, tables_dir: str, patterns: Sequence[str] = DOWNSTREAM_PATTERNS
) -> DataFrame:
    """Every edge downstream of each matching seed source at any depth, with its smallest hop."""
    return lin.downstream_lineage(Tables(spark, tables_dir).bw_transformations, list(patterns))


def lineage_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active data-flow edges lying on a directed cycle."""
    return lin.lineage_cycles(Tables(spark, tables_dir).bw_transformations)


def resolve_transformation(spark: SparkSession, tables_dir: str, pattern: str = RESOLVE_PATTERN) -> DataFrame:
    """The infosource fed by a source (by name pattern) and the transformation between them, as one row.

    Fails with :class:`erpflow.operators.lineage.AmbiguousLookup` when either
    lookup finds more than one row.
    """
    infosource, transformation = lin.resolve_transformation(Tables(spark, tables_dir).bw_transformations, pattern)
    return spark.createDataFrame([(infosource, transformation)], "infosource string, transformation string")


def _fill(warehouse: Warehouse, rows: DataFrame, name: str, columns: dict[str, str], required: list[str]) -> DataFrame:
    spark, namespace = rows.sparkSession, "erp_graph"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    # A table of its own for each run, so that a later run leaves earlier results alone.
    table = f"{namespace}.{name}_{uuid.uuid4().hex}"
    return create_checked_table(spark, rows, table, warehouse.path(f"{namespace}/{name}"), columns, required)


def object_master(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every object in the active data flows, once, with its type, written as a described table."""
    tables, wh = context(spark, tables_dir, warehouse)
    return _fill(wh, lin.flow_objects(tables.bw_transformations), "object_master", OBJECT_COLUMNS, ["Object_ID"])


def relationship_master(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """The kinds of relationship that the transformations hold, with how many there are of each, as a described table."""
    tables, wh = context(spark, tables_dir, warehouse)
    kinds = lin.relationship_kinds(tables.bw_transformations)
    columns = RELATIONSHIP_TYPE_COLUMNS | {"Relationships": "Number of active relationships of this kind."}
    return _fill(wh, kinds, "relationship_master", columns, ["Relationship_ID"])


def object_graph(
    transformations: DataFrame, transfers: DataFrame, packages: DataFrame, warehouse: str | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fill the object, relationship-type and relationship tables; returns all three as stored."""
    _, wh = context(transformations.sparkSession, "", warehouse)
    # A relationship may name an object that metadata no longer has: rows without one are not relationships.
    objects, types, relationships = lin.object_graph(transformations, transfers, packages)
    ends = relationships.dropna(subset=list(RELATIONSHIP_COLUMNS))
    return (
        _fill(wh, objects.dropna(subset=["Object_ID"]), "objects", OBJECT_COLUMNS, ["Object_ID"]),
        _fill(wh, types, "relationship_types", RELATIONSHIP_TYPE_COLUMNS, ["Relationship_ID"]),
        _fill(wh, ends, "relationships", RELATIONSHIP_COLUMNS, list(RELATIONSHIP_COLUMNS)),
    )


def migration_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order in which warehouse objects can migrate, each after everything that feeds it."""
    return lin.migration_waves(Tables(spark, tables_dir).bw_transformations)
