"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.sources.warehouse import checkpoint_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def text_or_empty(column: str) -> Column:
    """The text column with NULL read as an empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def cut(df: DataFrame) -> DataFrame:
    """The same rows, computed once and read back from the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
