"""Layer reconciliation jobs: counts and key coverage between change-capture, reporting and valuation layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erpflow.operators import reconcile as rec
from erpflow.sources.tables import Tables


def _layers(tables: Tables) -> dict:
    """Each layer with its material/plant key columns."""
    return {
        "matdoc": (tables.matdoc, ["matnr", "werks"]),
        "matdoc_raw": (tables.matdoc_raw, ["matnr", "werks"]),
        "stock_weekly": (tables.stock_weekly, ["materialnumber_matnr", "plant_werks"]),
        "material_ledger": (tables.material_ledger, ["materialnumber_matnr", "valuationarea_bwkey"]),
    }


def layer_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and exact distinct material/plant keys per layer (NULL parts counted)."""
    return rec.key_counts(_layers(Tables(spark, tables_dir)))


def approx_layer_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and a HyperLogLog estimate of distinct material/plant keys per layer."""
    return rec.approx_key_counts(_layers(Tables(spark, tables_dir)))


def layer_missing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Material/plant keys of the change-capture layer absent from weekly stock reporting."""
    t = Tables(spark, tables_dir)
    return rec.missing_keys(t.matdoc, t.stock_weekly, ["matnr", "werks"], ["materialnumber_matnr", "plant_werks"])


def layer_matched_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Material/plant keys of the change-capture layer present in weekly stock reporting."""
    t = Tables(spark, tables_dir)
    return rec.matched_keys(t.matdoc, t.stock_weekly, ["matnr", "werks"], ["materialnumber_matnr", "plant_werks"])
