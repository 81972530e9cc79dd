"""When open purchase orders make up for stock below its safety level."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erpflow.functions.dates import to_date_value
from erpflow.operators.inventory import DELIVERY_COMPLETE, UNRESTRICTED

QUANTITY = "decimal(28,3)"
PLACE = ["materialnumber", "plant"]


def stock_shortages(stock_weekly: DataFrame) -> DataFrame:
    """``materialnumber, plant, shortage`` where unrestricted stock is below safety stock in the latest week.

    Repeated rows count once; a missing quantity is 0, and without a safety stock nothing is short.
    """
    quantity = F.when(F.col("stockcharacteristic") == UNRESTRICTED, F.col("quantityweeklycumulative"))
    weeks = (
        stock_weekly.distinct()
        .groupBy(F.col("materialnumber_matnr").alias("materialnumber"), F.col("plant_werks").alias("plant"), "weekenddate")
        .agg(F.coalesce(F.sum(quantity), F.lit(0)).alias("stock"), F.max("safetystock_eisbe").alias("safety"))
    )
    latest = weeks.groupBy(*PLACE).agg(F.max(F.struct("weekenddate", "stock", "safety")).alias("__last"))
    missing = (F.col("__last.safety") - F.col("__last.stock")).cast(QUANTITY)
    return latest.select(*PLACE, missing.alias("shortage")).filter("shortage > 0")


def open_receipts(po_items: DataFrame, po_schedule: DataFrame, as_of: dt.date | str) -> DataFrame:
    """``materialnumber, plant, due, quantity``: what is still to come on each day from ``as_of`` on.

    Items delivered in full or deleted bring nothing, nor do items without a delivery flag.
    """
    due = po_schedule.filter(F.col("eindt") >= F.lit(to_date_value(as_of))).distinct()
    live = po_items.filter((F.col("elikz") != DELIVERY_COMPLETE) & (F.coalesce("loekz", F.lit("")) == "")).distinct()
    left = F.coalesce("__due", F.lit(0)) - F.coalesce("wemng", F.lit(0))
    return (
        live.select("ebeln", "ebelp", F.col("matnr").alias("materialnumber"), F.col("werks").alias("plant"))
        .join(due.select("ebeln", "ebelp", "eindt", F.col("menge").alias("__due"), "wemng"), ["ebeln", "ebelp"])
        .groupBy(*PLACE, F.col("eindt").alias("due"))
        .agg(F.sum(F.greatest(left, F.lit(0))).cast(QUANTITY).alias("quantity"))
    )


def supply_cover(shortages: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each shortage with ``incoming`` (all receipts) and ``covered_on``, the first day on which they reach it.

    Receipts of a day count together. They are summed per day first, so the
    running total of a much-ordered material has one row for each day.
    """
    so_far = Window.partitionBy(*PLACE).orderBy("due").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    coming = shortages.join(receipts, PLACE, "left").withColumn("__total", F.sum("quantity").over(so_far))
    return coming.groupBy(*PLACE, "shortage").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast(QUANTITY).alias("incoming"),
        F.min(F.when(F.col("__total") >= F.col("shortage"), F.col("due"))).alias("covered_on"),
    )
