"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations
from erpflow.operators import inventory as inv
from erpflow.sources.tables import Tables
from tests.conftest import tables_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_movement_filters_and_columns_reach_the_scan(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    text = formatted_plan(inv.priced_movements(t.matdoc, t.material_ledger, "2025-06-30"))
    sections = text.split("\n\n")
    scan = next(sec for sec in sections if "Scan parquet" in sec and "matdoc.parquet" in sec)
    pushed = next(line for line in scan.splitlines() if line.startswith("PushedFilters"))
    assert "GreaterThanOrEqual(budat,2024-07-01)" in pushed and "In(bwart," in pushed
    read_schema = next(line for line in scan.splitlines() if line.startswith("ReadSchema"))
    assert "dmbtr" not in read_schema and "recordstamp" not in read_schema


def test_long_price_ledger_in_a_small_file_is_not_broadcast(spark, tmp_path):
    t = Tables(spark, tables_dir("sf0.01"))
    one = t.material_ledger.limit(1).drop("materialnumber_matnr")
    path = str(tmp_path / "ledger")
    spark.range(250_000).selectExpr("CAST(id AS string) AS materialnumber_matnr").crossJoin(one).write.parquet(path)
    plan = plan_of(inv.priced_movements(t.matdoc, spark.read.parquet(path), "2025-06-30"))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_weekly_grid_reads_movements_once(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    weekly = inv.weekly_consumption(inv.priced_movements(t.matdoc, t.material_ledger, "2025-06-30"), t.material_texts, "2025-06-30")
    plan = plan_of(weekly)
    assert sum(1 for line in plan.splitlines() if "FileScan parquet" in line and "matdoc.parquet" in line) == 1
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
