"""Settings shared by the scheduled jobs."""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.sources.tables import Tables
from erpflow.sources.warehouse import Warehouse

# The reporting day of the scheduled runs unless a job is given another:
# the close of the 2024/25 fiscal year the extracts cover.
REPORT_DAY = "2025-06-30"

# The material most often purged and audited in the scheduled runs.
FOCUS_MATERIAL = "000000000000100001"

_SQL_DIR = Path(__file__).parent


def result_sql(name: str) -> str:
    """The plain-SQL statement of what job ``name`` returns, over tables named as in the extracts.

    Used to cross-check the Spark jobs against an independent SQL engine.
    """
    return (_SQL_DIR / f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def context(spark: SparkSession, tables_dir: str, warehouse: str | None) -> tuple[Tables, Warehouse]:
    """The tables of a folder, and the named warehouse or else one for this run alone."""
    if warehouse is None:
        warehouse = Warehouse(spark).path(f"runs/{uuid.uuid4().hex}")
    return Tables(spark, tables_dir), Warehouse(spark, warehouse)


def as_doubles(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast the given columns to double, keeping column order."""
    return df.select(*[F.col(c).cast("double").alias(c) if c in columns else F.col(c) for c in df.columns])
