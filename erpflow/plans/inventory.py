"""Scheduled inventory jobs: read the extracts, build the reporting tables, return the result.

Every job takes the Spark session and the folder holding the extract tables.
Jobs that build tables write them to the warehouse named by ``warehouse``, or else to
a new one for the run under the session's ``spark.sql.warehouse.dir``. Reports on a built
table read it from the named warehouse, and compute its rows without writing if there is none.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from erpflow.operators import inventory as inv
from erpflow.operators import supply
from erpflow.plans.common import REPORT_DAY, as_doubles, context
from erpflow.sources.tables import Tables
from erpflow.sources.warehouse import Warehouse

WEEKLY_TABLE = "reporting/weekly_consumption"
ABC_XYZ_TABLE = "reporting/abc_xyz"
SAFETY_OBSOLETE_TABLE = "reporting/safety_obsolete_stock"
OVERDUE_PO_TABLE = "reporting/overdue_purchase_orders"
LATE_SHIPMENTS_TABLE = "reporting/late_shipments"
PO_ITEMS_TABLE = "erp/po_items"

# The quarter ends of the class review: the last day of each of the last five quarters.
REVIEW_DAYS = ("2024-06-30", "2024-09-30", "2024-12-31", "2025-03-31", "2025-06-30")

WEEKLY_DOUBLE_COLUMNS = ["final_net_consumption_quantity", "final_consumption_value"]


def build_weekly_consumption(
    tables: Tables,
    warehouse: Warehouse,
    as_of: dt.date | str = REPORT_DAY,
    matdoc: DataFrame | None = None,
    table: str = WEEKLY_TABLE,
) -> DataFrame:
    """Write the weekly consumption table (exact decimal quantities) and return it as stored."""
    movements = matdoc if matdoc is not None else tables.matdoc
    priced = inv.priced_movements(movements, tables.material_ledger, as_of)
    weekly = inv.weekly_consumption(priced, tables.material_texts, as_of)
    return warehouse.write(weekly, table)


def weekly_consumption_build(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str = REPORT_DAY, warehouse: str | None = None
) -> DataFrame:
    """Zero-filled weekly net consumption quantity and value per material over the trailing 52 weeks.

    Writes the reporting table (replacing the previous one) and returns its
    rows with quantity and value as doubles.
    """
    tables, wh = context(spark, tables_dir, warehouse)
    return as_doubles(build_weekly_consumption(tables, wh, as_of), WEEKLY_DOUBLE_COLUMNS)


def build_abc_xyz(weekly: DataFrame, warehouse: Warehouse, table: str = ABC_XYZ_TABLE) -> DataFrame:
    return warehouse.write(inv.abc_xyz(weekly), table)


def abc_xyz_build(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str = REPORT_DAY, warehouse: str | None = None
) -> DataFrame:
    """ABC class by consumption value and XYZ class by demand steadiness, one row per moved material.

    Rebuilds the weekly consumption table, classifies from it, writes the
    ABC/XYZ table (replacing the previous one) and returns it.
    """
    tables, wh = context(spark, tables_dir, warehouse)
    weekly = build_weekly_consumption(tables, wh, as_of)
    return build_abc_xyz(weekly, wh)


def abc_xyz_matrix(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str = REPORT_DAY, warehouse: str | None = None
) -> DataFrame:
    """Materials and consumption value per ABC/XYZ cell, from a fresh ABC/XYZ build."""
    return inv.abc_xyz_matrix(abc_xyz_build(spark, tables_dir, as_of, warehouse))


def abc_xyz_changes(spark: SparkSession, tables_dir: str, days: Sequence[dt.date | str] = REVIEW_DAYS) -> DataFrame:
    """Quarterly review: materials whose ABC or XYZ class changed from one quarter end to the next."""
    t = Tables(spark, tables_dir)
    weekly = inv.weekly_consumption_windows(t.matdoc, t.material_ledger, t.material_texts, days)
    return inv.class_changes(inv.abc_xyz(weekly, by="as_of"), days)


def shortage_supply_cover(spark: SparkSession, tables_dir: str, as_of: dt.date | str = REPORT_DAY) -> DataFrame:
    """What each short material lacks, what is on order, and the day on which the orders cover it."""
    t = Tables(spark, tables_dir)
    return supply.supply_cover(supply.stock_shortages(t.stock_weekly), supply.open_receipts(t.po_items, t.po_schedule, as_of))


def unpriced_movements(spark: SparkSession, tables_dir: str, as_of: dt.date | str = REPORT_DAY) -> DataFrame:
    """Consumption movements of the trailing 52 weeks that the valuation cannot price, by reason."""
    t = Tables(spark, tables_dir)
    return inv.unpriced_movements(t.matdoc, t.material_ledger, as_of)


def safety_obsolete_rows(tables: Tables, as_of: dt.date | str = REPORT_DAY) -> DataFrame:
    """The rows of the safety and obsolete stock table, computed but not written."""
    position = inv.stock_position(tables.stock_weekly)
    obsolete = inv.obsolete_stock(tables.stock_monthly, as_of)
    return inv.safety_obsolete_stock(position, obsolete)


def build_safety_obsolete_stock(
    tables: Tables, warehouse: Warehouse, as_of: dt.date | str = REPORT_DAY
) -> DataFrame:
    return warehouse.write(safety_obsolete_rows(tables, as_of), SAFETY_OBSOLETE_TABLE)


def read_safety_obsolete_stock(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str, warehouse: str | None
) -> DataFrame:
    """The stored table if the named warehouse has one, else its rows computed from the extracts."""
    if warehouse is not None and (stored := Warehouse(spark, warehouse)).exists(SAFETY_OBSOLETE_TABLE):
        return stored.read(SAFETY_OBSOLETE_TABLE)
    return safety_obsolete_rows(Tables(spark, tables_dir), as_of)


def safety_obsolete_stock_build(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str = REPORT_DAY, warehouse: str | None = None
) -> DataFrame:
    """Stock in hand and blocked per material and week, with critical-shortage flag and obsolete marker."""
    tables, wh = context(spark, tables_dir, warehouse)
    return build_safety_obsolete_stock(tables, wh, as_of)


def obsolete_materials(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str = REPORT_DAY, warehouse: str | None = None
) -> DataFrame:
    """Distinct materials carrying an obsolete-stock marker in the safety and obsolete stock table."""
    return inv.obsolete_materials(read_safety_obsolete_stock(spark, tables_dir, as_of, warehouse))


def critical_shortages(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str = REPORT_DAY, warehouse: str | None = None
) -> DataFrame:
    """Latest critical-shortage row per material, including materials that recovered since."""
    return inv.critical_shortages(read_safety_obsolete_stock(spark, tables_dir, as_of, warehouse))


def critical_shortages_current(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str = REPORT_DAY, warehouse: str | None = None
) -> DataFrame:
    """Materials short of safety stock in their latest week; recovered materials are left out."""
    return inv.critical_shortages_current(read_safety_obsolete_stock(spark, tables_dir, as_of, warehouse))


def blocked_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Material, name, plant, week and stock of weekly stock rows that are Blocked."""
    return inv.blocked_stock(Tables(spark, tables_dir).stock_weekly)


def high_volume_movements(spark: SparkSession, tables_dir: str, min_qty: float = 1500) -> DataFrame:
    """All movements of materials with at least one movement of ``min_qty`` units or more."""
    return inv.high_volume_movements(Tables(spark, tables_dir).matdoc, min_qty)


def movement_types_in_window(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str = REPORT_DAY, types: tuple[str, ...] = ("101",)
) -> DataFrame:
    """Which of the listed movement types were posted in the trailing 52-week window."""
    return inv.movement_types_in_window(Tables(spark, tables_dir).matdoc, as_of, list(types))


def zero_consumption_months(spark: SparkSession, tables_dir: str, as_of: dt.date | str = REPORT_DAY) -> DataFrame:
    """Stock and consumption per month end and material over recent snapshots without consumption."""
    return inv.zero_consumption_months(Tables(spark, tables_dir).stock_monthly, as_of)


def stock_turnover(spark: SparkSession, tables_dir: str, as_of: dt.date | str = REPORT_DAY) -> DataFrame:
    """Turnover and days of supply per material over the last twelve month ends."""
    return inv.stock_turnover(Tables(spark, tables_dir).stock_monthly, as_of)


def dead_stock_value(spark: SparkSession, tables_dir: str, as_of: dt.date | str = REPORT_DAY) -> DataFrame:
    """Material/plant pairs with stock but no consumption over the last twelve month ends, with their value."""
    t = Tables(spark, tables_dir)
    return inv.dead_stock_value(t.stock_monthly, t.stock_weekly, as_of)


def build_overdue_purchase_orders(
    tables: Tables, warehouse: Warehouse, as_of: dt.date | str, null_deletion_is_live: bool
) -> DataFrame:
    overdue = inv.overdue_purchase_orders(tables.po_items, tables.po_schedule, as_of, null_deletion_is_live)
    return warehouse.write(overdue, OVERDUE_PO_TABLE)


def overdue_po_build(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str = REPORT_DAY, warehouse: str | None = None
) -> DataFrame:
    """Overdue purchase order schedule lines (items neither delivered in full nor deleted); written and returned."""
    tables, wh = context(spark, tables_dir, warehouse)
    return build_overdue_purchase_orders(tables, wh, as_of, null_deletion_is_live=True)


def overdue_po_build_strict(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str = REPORT_DAY, warehouse: str | None = None
) -> DataFrame:
    """As :func:`overdue_po_build`, but an item with a NULL deletion flag counts as deleted."""
    tables, wh = context(spark, tables_dir, warehouse)
    return build_overdue_purchase_orders(tables, wh, as_of, null_deletion_is_live=False)


def overdue_po_by_supplier(spark: SparkSession, tables_dir: str, as_of: dt.date | str = REPORT_DAY) -> DataFrame:
    """Overdue purchase order lines and their quantity per supplier and plant, for expediting."""
    t = Tables(spark, tables_dir)
    return inv.overdue_by_supplier(t.po_headers, t.po_items, t.po_schedule, as_of)


def overdue_po_flag_reset(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str = REPORT_DAY,
    limit: int = 100,
    warehouse: str | None = None,
) -> DataFrame:
    """Blank the delivery-complete flag on all items of the ``limit`` smallest overdue documents.

    Writes the updated purchase order items as their new version and returns them.
    """
    tables, wh = context(spark, tables_dir, warehouse)
    overdue = build_overdue_purchase_orders(tables, wh, as_of, null_deletion_is_live=True)
    return wh.write(inv.reset_delivery_flag(tables.po_items, overdue, limit), PO_ITEMS_TABLE)


def late_shipments(
    delivery_items: DataFrame, deliveries: DataFrame, order_items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Delivery items shipped after the sales order's planned delivery date."""
    return inv.late_shipments(delivery_items, deliveries, order_items, orders)



def inventory_kpi_board(warehouse: Warehouse) -> DataFrame:
    """Every material with a finding in the built reporting tables: obsolete, short, overdue from suppliers or shipped late.

    Reads the stock, purchase order and late shipment tables of the warehouse and changes none of them.
    """
    tables = (warehouse.read(name) for name in (SAFETY_OBSOLETE_TABLE, OVERDUE_PO_TABLE, LATE_SHIPMENTS_TABLE))
    return inv.kpi_board(*tables)
