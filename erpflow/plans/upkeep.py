"""Table upkeep jobs: purge a material, append, create checked tables, migrate formats."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.plans.common import FOCUS_MATERIAL, context
from erpflow.plans.inventory import LATE_SHIPMENTS_TABLE, OVERDUE_PO_TABLE, SAFETY_OBSOLETE_TABLE
from erpflow.sources import upkeep
from erpflow.sources.tables import MATDOC_KEYS, Tables
from erpflow.sources.warehouse import Warehouse

# Reporting tables holding material rows, with the name of their material column.
MATERIAL_TABLES = {
    "stock_weekly": "materialnumber_matnr",
    "stock_monthly": "materialnumber_matnr",
    "po_items": "matnr",
    "material_ledger": "materialnumber_matnr",
    "material_texts": "materialnumber_matnr",
}

# Built reporting tables with their material column, and the materials last purged from them.
REPORTING_TABLES = {
    LATE_SHIPMENTS_TABLE: "material_number",
    SAFETY_OBSOLETE_TABLE: "MaterialNumber",
    OVERDUE_PO_TABLE: "materialnumber",
}
PURGED_MATERIALS = ("000000000000000004", FOCUS_MATERIAL)

# Column descriptions of the checked transformation table.
TRANSFORMATION_DESCRIPTIONS = {
    "tranid": "Unique identifier of the transformation.",
    "objvers": "Object version: A active, M modified, D delivered.",
    "sourcetype": "Type of the source object (data source, DataStore object, InfoCube, InfoObject).",
    "sourcename": "Technical name of the source object.",
    "targettype": "Type of the target object.",
    "targetname": "Technical name of the target object.",
    "changed_at": "Time of the last change to the transformation.",
}
TRANSFORMATION_REQUIRED = ["tranid", "objvers", "sourcename", "targetname"]

# Properties of a table recreated in an open table format.
MIGRATION_PROPERTIES = {"format-version": "2"}


# The tables of a full migration with the columns that identify a row.
MIGRATED_TABLES = {
    "matdoc": MATDOC_KEYS,
    "material_ledger": ["materialnumber_matnr", "valuationarea_bwkey", "fiscalyear", "postingperiod"],
    "material_texts": ["materialnumber_matnr"],
    "po_headers": ["ebeln"],
    "po_items": ["ebeln", "ebelp"],
    "po_schedule": ["ebeln", "ebelp", "etenr"],
    "ar_invoices": ["invoice_id"],
    "bw_transformations": ["tranid", "objvers"],
}
MIGRATION_COUNTS = ["rows_read", "repeats_dropped", "rows_quarantined", "rows_migrated"]


def _material_tables(tables: Tables) -> dict:
    return {name: (tables.table(name), col) for name, col in MATERIAL_TABLES.items()}


def purge_material_preview(spark: SparkSession, tables_dir: str, material: str = FOCUS_MATERIAL) -> DataFrame:
    """Rows each reporting table holds for a material, before deleting it everywhere."""
    return upkeep.purge_counts(_material_tables(Tables(spark, tables_dir)), material)


def purge_material(
    spark: SparkSession, tables_dir: str, material: str = FOCUS_MATERIAL, warehouse: str | None = None
) -> DataFrame:
    """Rewrite each reporting table without the material's rows; report removed and remaining rows."""
    tables, wh = context(spark, tables_dir, warehouse)
    purged = Warehouse(spark, wh.path("purged"))
    return upkeep.purge_value(purged, _material_tables(tables), material)


def purge_reporting_tables(warehouse: Warehouse, materials: Sequence[str]) -> DataFrame:
    """Rewrite the built reporting tables without the materials' rows; report removed and remaining rows."""
    built = {name: (warehouse.read(name), column) for name, column in REPORTING_TABLES.items()}
    report = upkeep.purge_value(warehouse, built, materials)
    return report.withColumn("table_name", F.element_at(F.split("table_name", "/"), -1))


def append_rows(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Copy monthly stock into a new table, then append every monthly stock row to it by position."""
    tables, wh = context(spark, tables_dir, warehouse)
    monthly = tables.stock_monthly
    wh.write(monthly, "upkeep/stock_monthly_copy")
    return upkeep.append_by_position(wh, monthly, "upkeep/stock_monthly_copy")


def checked_transformations(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, namespace: str = "erp_meta"
) -> DataFrame:
    """Create the described transformation table with its required columns and fill it.

    Fails without writing when a required column holds NULL.
    """
    tables, wh = context(spark, tables_dir, warehouse)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    return upkeep.create_checked_table(
        spark,
        tables.bw_transformations,
        f"{namespace}.transformations",
        wh.path(f"{namespace}/transformations"),
        TRANSFORMATION_DESCRIPTIONS,
        TRANSFORMATION_REQUIRED,
    )


def migrate_table(
    spark: SparkSession,
    tables_dir: str,
    warehouse: str | None = None,
    namespace: str = "erp_open",
    table_format: str = "parquet",
    properties: Mapping[str, str] = MIGRATION_PROPERTIES,
) -> DataFrame:
    """Recreate the material texts table in a namespace with table properties and copy its rows."""
    tables, wh = context(spark, tables_dir, warehouse)
    return upkeep.migrate_table(
        spark,
        tables.material_texts,
        namespace,
        "material_texts",
        wh.path(f"{namespace}/material_texts"),
        table_format,
        properties,
    )


def migrate_erp_tables(
    spark: SparkSession,
    tables_dir: str,
    warehouse: str | None = None,
    namespace: str = "erp_unique",
    table_format: str = "parquet",
    properties: Mapping[str, str] = MIGRATION_PROPERTIES,
) -> DataFrame:
    """Migrate the ERP tables into a namespace where every key stands once, and account for every row.

    Rows of a key that contradict each other are set aside in a quarantine table.
    """
    tables, wh = context(spark, tables_dir, warehouse)
    location = wh.path(f"{namespace}/{uuid.uuid4().hex}")
    report = []
    for name, keys in MIGRATED_TABLES.items():
        counts = upkeep.migrate_unique(
            spark, tables.table(name), keys, namespace, name, location, table_format=table_format, properties=properties
        )
        report.append((name, *[counts[c] for c in MIGRATION_COUNTS]))
    return spark.createDataFrame(report, ", ".join(["table_name string", *[f"{c} bigint" for c in MIGRATION_COUNTS]]))
